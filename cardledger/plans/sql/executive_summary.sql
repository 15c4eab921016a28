WITH totals AS (
    SELECT
        min(data) AS d0,
        max(data) AS d1,
        count(*) AS n,
        sum(valor_brl) FILTER (WHERE valor_brl > 0) AS compras,
        count(*) FILTER (WHERE valor_brl > 0) AS n_compras,
        sum(valor_brl) FILTER (WHERE valor_brl < 0) AS estornos,
        sum(valor_brl) AS saldo,
        count(DISTINCT {'nome': nome_titular, 'cartao': final_cartao}) AS cartoes,
        count(DISTINCT nome_categoria) AS categorias,
        count(DISTINCT nome_estabelecimento) AS estabelecimentos,
        count(*) FILTER (WHERE valor_brl > 0 AND num_parcela IS NOT NULL) AS parceladas,
        count(*) FILTER (WHERE valor_brl > 0 AND valor_usd IS NOT NULL) AS dolar
    FROM loaded_lines
), ticket AS (
    SELECT *, CASE WHEN n_compras > 0 THEN ((2 * CAST(compras * 100 AS HUGEINT) + n_compras) // (2 * n_compras)) * 0.01 END AS tk FROM totals
)
SELECT kpi, valor FROM (
    SELECT 1 AS o, 'Período' AS kpi, strftime(d0, '%Y-%m-%d') || ' a ' || strftime(d1, '%Y-%m-%d') AS valor FROM ticket
    UNION ALL SELECT 2, 'Total de transações', CAST(n AS VARCHAR) FROM ticket
    UNION ALL SELECT 3, 'Total de compras (R$)', format('{:,.2f}', compras) FROM ticket
    UNION ALL SELECT 4, 'Total de estornos (R$)', CASE WHEN estornos IS NOT NULL THEN format('{:,.2f}', estornos) END FROM ticket
    UNION ALL SELECT 5, 'Saldo líquido (R$)', format('{:,.2f}', saldo) FROM ticket
    UNION ALL SELECT 6, 'Ticket médio por compra (R$)', CASE WHEN tk IS NOT NULL THEN format('{:,.2f}', tk) END FROM ticket
    UNION ALL SELECT 7, 'Titulares distintos', CAST(cartoes AS VARCHAR) FROM ticket
    UNION ALL SELECT 8, 'Categorias distintas', CAST(categorias AS VARCHAR) FROM ticket
    UNION ALL SELECT 9, 'Estabelecimentos distintos', CAST(estabelecimentos AS VARCHAR) FROM ticket
    UNION ALL SELECT 10, 'Transações parceladas', CAST(parceladas AS VARCHAR) FROM ticket
    UNION ALL SELECT 11, 'Transações em dólar', CAST(dolar AS VARCHAR) FROM ticket
) ORDER BY o

SELECT
    nome_titular,
    final_cartao,
    count(*) AS qtd_transacoes,
    CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS saldo_liquido_brl,
    CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DECIMAL(22, 2)) AS total_compras_brl,
    CAST(sum(valor_brl) FILTER (WHERE valor_brl < 0) AS DECIMAL(22, 2)) AS total_estornos_brl,
    CASE WHEN count(*) FILTER (WHERE valor_brl > 0) > 0 THEN CAST(((2 * CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) * 100 AS HUGEINT) + count(*) FILTER (WHERE valor_brl > 0)) // (2 * count(*) FILTER (WHERE valor_brl > 0))) * 0.01 AS DECIMAL(22, 2)) END AS ticket_medio_brl
FROM loaded_lines
GROUP BY nome_titular, final_cartao

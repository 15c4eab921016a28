WITH per_category AS (
    SELECT
        nome_categoria,
        count(*) AS qtd_transacoes,
        sum(valor_brl) AS total,
        CASE WHEN count(*) FILTER (WHERE valor_brl > 0) > 0 THEN CAST(((2 * CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) * 100 AS HUGEINT) + count(*) FILTER (WHERE valor_brl > 0)) // (2 * count(*) FILTER (WHERE valor_brl > 0))) * 0.01 AS DECIMAL(22, 2)) END AS ticket_medio_brl
    FROM loaded_lines
    WHERE valor_brl > 0
    GROUP BY nome_categoria
), everything AS (
    SELECT CAST(sum(total) * 100 AS HUGEINT) AS all_cents FROM per_category
)
SELECT
    nome_categoria,
    qtd_transacoes,
    CAST(total AS DECIMAL(22, 2)) AS total_compras_brl,
    ticket_medio_brl,
    CAST(((2 * 10000 * CAST(total * 100 AS HUGEINT) + all_cents) // (2 * all_cents)) * 0.01 AS DECIMAL(22, 2)) AS pct_do_total
FROM per_category, everything
ORDER BY total DESC, nome_categoria
LIMIT 10

WITH per_type AS (
    SELECT
        CASE WHEN num_parcela IS NOT NULL THEN 'Parcelada' ELSE 'À vista (Única)' END AS tipo_pagamento,
        count(*) AS qtd_transacoes,
        CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_compras_brl,
        CASE WHEN count(*) FILTER (WHERE valor_brl > 0) > 0 THEN CAST(((2 * CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) * 100 AS HUGEINT) + count(*) FILTER (WHERE valor_brl > 0)) // (2 * count(*) FILTER (WHERE valor_brl > 0))) * 0.01 AS DECIMAL(22, 2)) END AS ticket_medio_brl
    FROM loaded_lines
    WHERE valor_brl > 0
    GROUP BY 1
)
SELECT
    tipo_pagamento,
    qtd_transacoes,
    CAST(((2 * 10000 * CAST(qtd_transacoes AS HUGEINT) + sum(qtd_transacoes) OVER ()) // (2 * sum(qtd_transacoes) OVER ())) * 0.01 AS DECIMAL(22, 2)) AS pct_quantidade,
    total_compras_brl,
    ticket_medio_brl
FROM per_type

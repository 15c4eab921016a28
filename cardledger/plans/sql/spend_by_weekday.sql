SELECT
    CAST(isodow(data) AS SMALLINT) AS dia_semana,
    any_value(['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo'][isodow(data)]) AS nome_dia,
    count(*) AS qtd_transacoes,
    CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_compras_brl,
    CASE WHEN count(*) FILTER (WHERE valor_brl > 0) > 0 THEN CAST(((2 * CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) * 100 AS HUGEINT) + count(*) FILTER (WHERE valor_brl > 0)) // (2 * count(*) FILTER (WHERE valor_brl > 0))) * 0.01 AS DECIMAL(22, 2)) END AS ticket_medio_brl
FROM loaded_lines
WHERE valor_brl > 0
GROUP BY 1

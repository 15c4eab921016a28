SELECT
    count(*) FILTER (WHERE valor_brl < 0) AS qtd_estornos,
    CAST(sum(valor_brl) FILTER (WHERE valor_brl < 0) AS DECIMAL(22, 2)) AS total_estornos_brl
FROM loaded_lines

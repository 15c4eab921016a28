SELECT nome_categoria, count(*) AS qtd_estornos, CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_estornos_brl
FROM loaded_lines
WHERE valor_brl < 0
GROUP BY nome_categoria

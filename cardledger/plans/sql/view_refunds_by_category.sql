SELECT nome_categoria, count(*) AS qtd, CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_estorno, CAST(abs(sum(valor_brl)) AS DECIMAL(22, 2)) AS total_estorno_abs
FROM loaded_lines
WHERE valor_brl < 0
GROUP BY nome_categoria

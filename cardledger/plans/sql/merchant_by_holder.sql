SELECT nome_titular, nome_estabelecimento, count(*) AS qtd_visitas, CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_brl
FROM loaded_lines
WHERE valor_brl > 0
GROUP BY nome_titular, nome_estabelecimento

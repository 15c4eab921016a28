SELECT nome_estabelecimento, CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_brl, count(*) AS qtd
FROM loaded_lines
WHERE valor_brl > 0
GROUP BY nome_estabelecimento
ORDER BY total_brl DESC, nome_estabelecimento
LIMIT 10

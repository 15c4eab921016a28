SELECT nome_categoria, nome_titular, final_cartao, count(*) AS qtd_transacoes, CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_brl
FROM loaded_lines
WHERE valor_brl > 0
GROUP BY nome_categoria, nome_titular, final_cartao

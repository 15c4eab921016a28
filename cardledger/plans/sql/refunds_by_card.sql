SELECT nome_titular, final_cartao, count(*) AS qtd_estornos, CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_estornos_brl, min(valor_brl) AS maior_estorno_brl
FROM loaded_lines
WHERE valor_brl < 0
GROUP BY nome_titular, final_cartao

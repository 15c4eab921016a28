SELECT
    arquivo_origem,
    count(*) AS qtd_transacoes,
    CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_brl,
    min(data) AS data_mais_antiga,
    max(data) AS data_mais_recente
FROM loaded_lines
GROUP BY arquivo_origem

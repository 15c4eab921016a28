WITH latest AS (
    SELECT arquivo, data_fechamento FROM fatura_arquivos
    QUALIFY data_fechamento = max(data_fechamento) OVER (PARTITION BY id_conta)
),
to_come AS (
    SELECT nome_titular, final_cartao, valor_brl, data_fechamento, unnest(range(1, total_parcelas - num_parcela + 1)) AS step
    FROM loaded_lines JOIN latest ON arquivo = arquivo_origem
    WHERE valor_brl > 0 AND num_parcela < total_parcelas
)
SELECT
    nome_titular,
    final_cartao,
    strftime(date_trunc('month', data_fechamento) + to_months(CAST(step AS INTEGER)), '%Y-%m') AS ano_mes,
    count(*) AS qtd_parcelas,
    CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_brl
FROM to_come
GROUP BY ALL

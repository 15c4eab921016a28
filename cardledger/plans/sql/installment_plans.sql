WITH statements AS (
    SELECT arquivo, id_conta, CAST(year(data_fechamento) * 12 + month(data_fechamento) AS INTEGER) AS mes FROM fatura_arquivos
),
plan_lines AS (
    SELECT id_conta, nome_titular, final_cartao, nome_estabelecimento, data, total_parcelas, num_parcela, valor_brl, mes
    FROM loaded_lines JOIN statements ON arquivo = arquivo_origem
    WHERE valor_brl > 0 AND num_parcela BETWEEN 1 AND total_parcelas
),
counted AS (
    SELECT * EXCLUDE (valor_brl, mes), count(*) AS lines, sum(valor_brl) AS total, min(mes) AS mes FROM plan_lines GROUP BY ALL
),
plans AS (
    SELECT
        id_conta, nome_titular, final_cartao, nome_estabelecimento, data, total_parcelas,
        count(*) AS qtd_parcelas,
        CAST(sum(total) AS DECIMAL(22, 2)) AS total_brl,
        list(num_parcela ORDER BY num_parcela) AS billed,
        coalesce(list(num_parcela ORDER BY num_parcela) FILTER (WHERE lines > 1), []) AS parcelas_repetidas,
        arg_min(mes, num_parcela) - min(num_parcela) AS start
    FROM counted
    GROUP BY id_conta, nome_titular, final_cartao, nome_estabelecimento, data, total_parcelas
),
months AS (SELECT id_conta, list(DISTINCT mes) AS months FROM statements GROUP BY id_conta)
SELECT
    id_conta, nome_titular, final_cartao, nome_estabelecimento, data, total_parcelas, qtd_parcelas, total_brl, parcelas_repetidas,
    list_filter(range(1, total_parcelas + 1), lambda j: NOT list_contains(billed, j) AND list_contains(months, start + j)) AS parcelas_faltantes
FROM plans JOIN months USING (id_conta)

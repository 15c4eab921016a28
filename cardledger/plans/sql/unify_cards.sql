WITH cards AS (
    SELECT nome_titular, final_cartao, count(*) AS qtd_transacoes,
           CASE WHEN final_cartao IS NULL THEN nome_titular ELSE strip_accents(nome_titular) END AS plain
    FROM loaded_lines
    GROUP BY nome_titular, final_cartao
)
SELECT
    nome_titular,
    final_cartao,
    qtd_transacoes,
    first_value(nome_titular) OVER (PARTITION BY plain, final_cartao ORDER BY qtd_transacoes DESC, nome_titular DESC) AS nome_unificado,
    count(*) OVER (PARTITION BY plain, final_cartao) AS qtd_variantes
FROM cards

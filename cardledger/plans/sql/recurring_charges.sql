WITH months AS (
    SELECT nome_titular, final_cartao, nome_estabelecimento, date_trunc('month', data) AS mes, count(*) AS qtd, sum(valor_brl) AS total
    FROM loaded_lines
    WHERE valor_brl > 0 AND nome_estabelecimento <> 'Não Informado'
    GROUP BY ALL
),
starts AS (
    SELECT *, coalesce(lag(mes) OVER pair + INTERVAL 1 MONTH = mes, false) AS goes_on
    FROM months
    WINDOW pair AS (PARTITION BY nome_titular, final_cartao, nome_estabelecimento ORDER BY mes)
),
streaks AS (
    SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY nome_titular, final_cartao, nome_estabelecimento ORDER BY mes) AS streak
    FROM starts
)
SELECT
    nome_titular,
    final_cartao,
    nome_estabelecimento,
    strftime(min(mes), '%Y-%m') AS mes_inicio,
    strftime(max(mes), '%Y-%m') AS mes_fim,
    CAST(count(*) AS INTEGER) AS qtd_meses,
    CAST(sum(qtd) AS BIGINT) AS qtd_compras,
    CAST(sum(total) AS DECIMAL(22, 2)) AS total_brl
FROM streaks
GROUP BY nome_titular, final_cartao, nome_estabelecimento, streak
HAVING count(*) >= 3

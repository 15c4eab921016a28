SELECT
    CAST(year(data) AS SMALLINT) AS ano,
    CAST(month(data) AS SMALLINT) AS mes,
    any_value(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)]) AS nome_mes,
    count(*) AS qtd_transacoes_usd,
    CASE WHEN count(cotacao) > 0
         THEN CAST(((2 * CAST(sum(cotacao) * 10000 AS HUGEINT) + count(cotacao)) // (2 * count(cotacao))) * 0.0001 AS DECIMAL(10, 4))
    END AS cotacao_media,
    min(cotacao) AS cotacao_min,
    max(cotacao) AS cotacao_max,
    CAST(sum(valor_usd) AS DECIMAL(22, 2)) AS total_usd,
    CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_brl_convertido
FROM loaded_lines
WHERE valor_usd IS NOT NULL AND valor_brl > 0
GROUP BY 1, 2

WITH monthly AS (
    SELECT
        CAST(year(data) AS SMALLINT) AS ano,
        CAST(month(data) AS SMALLINT) AS mes,
        any_value(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)]) AS nome_mes,
        CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DECIMAL(22, 2)) AS total_compras_brl
    FROM loaded_lines
    GROUP BY 1, 2
), paired AS (
    SELECT *, lag(total_compras_brl) OVER (ORDER BY ano, mes) AS mes_anterior_brl FROM monthly
), cents AS (
    SELECT *,
        10000 * (CAST(total_compras_brl * 100 AS HUGEINT) - CAST(mes_anterior_brl * 100 AS HUGEINT)) AS num,
        CAST(mes_anterior_brl * 100 AS HUGEINT) AS den
    FROM paired
)
SELECT
    ano, mes, nome_mes, total_compras_brl, mes_anterior_brl,
    CASE WHEN num IS NULL OR den IS NULL OR den = 0 THEN NULL
         WHEN num >= 0 THEN CAST(((2 * num + den) // (2 * den)) * 0.01 AS DECIMAL(22, 2))
         ELSE CAST(-((2 * (-num) + den) // (2 * den)) * 0.01 AS DECIMAL(22, 2))
    END AS variacao_pct
FROM cents

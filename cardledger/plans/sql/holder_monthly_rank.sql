WITH per_holder AS (
    SELECT
        CAST(year(data) AS SMALLINT) AS ano,
        CAST(month(data) AS SMALLINT) AS mes,
        any_value(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)]) AS nome_mes,
        nome_titular,
        CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DECIMAL(22, 2)) AS total_compras_brl
    FROM loaded_lines
    GROUP BY 1, 2, nome_titular
)
SELECT
    ano, mes, nome_mes, nome_titular, total_compras_brl,
    CAST(rank() OVER (PARTITION BY ano, mes ORDER BY total_compras_brl DESC NULLS FIRST) AS INTEGER) AS ranking_mes
FROM per_holder

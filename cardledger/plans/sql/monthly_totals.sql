SELECT
    CAST(year(data) AS SMALLINT) AS ano,
    CAST(month(data) AS SMALLINT) AS mes,
    any_value(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)]) AS nome_mes,
    any_value(strftime(data, '%Y-%m')) AS ano_mes,
    count(*) AS qtd_transacoes,
    CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0) AS DECIMAL(22, 2)) AS total_compras_brl,
    CAST(sum(valor_brl) FILTER (WHERE valor_brl < 0) AS DECIMAL(22, 2)) AS total_estornos_brl,
    CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS saldo_liquido_brl
FROM loaded_lines
GROUP BY 1, 2

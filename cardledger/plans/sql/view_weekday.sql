SELECT
    CAST(isodow(data) AS SMALLINT) AS dia_semana,
    any_value(['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo'][isodow(data)]) AS nome_dia,
    count(*) AS qtd,
    CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_brl
FROM loaded_lines
WHERE valor_brl > 0
GROUP BY 1

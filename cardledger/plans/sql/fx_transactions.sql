SELECT
    nome_titular,
    CAST(year(data) AS SMALLINT) AS ano,
    CAST(month(data) AS SMALLINT) AS mes,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)] AS nome_mes,
    nome_estabelecimento,
    valor_usd,
    cotacao,
    valor_brl
FROM loaded_lines
WHERE valor_usd IS NOT NULL AND valor_brl > 0

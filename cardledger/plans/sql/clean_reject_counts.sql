SELECT 'data_invalida' AS motivo, count(*) FILTER (WHERE data IS NULL) AS qtd_linhas FROM staged_lines
UNION ALL
SELECT 'valor_invalido' AS motivo, count(*) FILTER (WHERE data IS NOT NULL AND valor_brl IS NULL) AS qtd_linhas FROM staged_lines

SELECT DISTINCT nome_categoria FROM staged_lines WHERE data IS NOT NULL AND valor_brl IS NOT NULL

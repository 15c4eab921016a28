SELECT arquivo_origem, data, final_cartao, nome_categoria, nome_estabelecimento, valor_brl, 'titular_ausente' AS motivo
FROM staged_lines
WHERE data IS NOT NULL AND valor_brl IS NOT NULL AND nome_titular IS NULL

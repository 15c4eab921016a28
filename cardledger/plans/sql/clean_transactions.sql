SELECT data, nome_titular, final_cartao, nome_categoria, nome_estabelecimento, parcela_texto, num_parcela, total_parcelas, valor_brl, valor_usd, cotacao, arquivo_origem
FROM staged_lines
WHERE data IS NOT NULL AND valor_brl IS NOT NULL

SELECT arquivo_origem, data_compra, nome_titular, final_cartao, categoria, descricao, parcela_texto, valor_usd_str, cotacao_str, valor_brl_str
FROM tokens

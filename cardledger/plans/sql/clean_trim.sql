SELECT nome_titular, final_cartao, categoria, descricao, parcela_texto FROM trimmed

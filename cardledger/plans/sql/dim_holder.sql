SELECT DISTINCT nome_titular, final_cartao FROM loaded_lines

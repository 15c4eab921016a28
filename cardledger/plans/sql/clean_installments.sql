SELECT raw_parcela_texto AS parcela_raw, parcela_texto, num_parcela, total_parcelas FROM staged_lines

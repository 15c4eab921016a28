SELECT raw_final_cartao AS final_raw, final_cartao FROM staged_lines

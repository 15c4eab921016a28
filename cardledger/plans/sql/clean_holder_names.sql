SELECT raw_nome_titular AS nome_raw, nome_titular FROM staged_lines

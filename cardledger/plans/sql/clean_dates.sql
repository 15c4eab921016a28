SELECT raw_data_compra AS data_compra, data FROM staged_lines

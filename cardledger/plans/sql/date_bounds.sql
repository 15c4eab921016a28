SELECT min(data) AS data_min, max(data) AS data_max FROM loaded_lines

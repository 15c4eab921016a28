SELECT nome_categoria, nome_estabelecimento FROM staged_lines

SELECT valor_brl, valor_usd, cotacao FROM staged_lines

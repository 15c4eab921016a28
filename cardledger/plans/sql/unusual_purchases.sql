WITH ordered AS (
    SELECT nome_titular, final_cartao, data, nome_estabelecimento, valor_brl,
           row_number() OVER (PARTITION BY nome_titular, final_cartao ORDER BY valor_brl) AS place,
           count(*) OVER (PARTITION BY nome_titular, final_cartao) AS n
    FROM loaded_lines
    WHERE valor_brl > 0
),
medians AS (
    SELECT *, CAST(sum(CASE WHEN place = (n + 1) // 2 THEN valor_brl ELSE 0 END + CASE WHEN place = n // 2 + 1 THEN valor_brl ELSE 0 END)
                   OVER (PARTITION BY nome_titular, final_cartao) * 0.5 AS DECIMAL(13, 3)) AS mediana_brl
    FROM ordered
)
SELECT nome_titular, final_cartao, data, nome_estabelecimento, valor_brl, mediana_brl
FROM medians
WHERE valor_brl > 10 * mediana_brl

WITH votes AS (
    SELECT nome_estabelecimento, nome_categoria, count(*) AS qtd,
           row_number() OVER (PARTITION BY nome_estabelecimento ORDER BY count(*) DESC, nome_categoria) AS place
    FROM loaded_lines
    WHERE nome_categoria <> 'Não Categorizado'
    GROUP BY nome_estabelecimento, nome_categoria
),
open AS (
    SELECT nome_estabelecimento, count(*) AS qtd_sem_categoria, CAST(sum(valor_brl) AS DECIMAL(22, 2)) AS total_brl
    FROM loaded_lines
    WHERE nome_categoria = 'Não Categorizado' AND nome_estabelecimento <> 'Não Informado'
    GROUP BY nome_estabelecimento
)
SELECT open.*, votes.nome_categoria AS categoria_sugerida, coalesce(votes.qtd, 0) AS qtd_apoio
FROM open LEFT JOIN votes ON votes.nome_estabelecimento = open.nome_estabelecimento AND votes.place = 1

WITH scope AS (
    SELECT nome_estabelecimento, valor_brl, data >= DATE '2025-09-01' AS agora
    FROM loaded_lines
    WHERE valor_brl > 0
      AND data BETWEEN DATE '2025-06-02' AND DATE '2025-11-30'
      AND nome_categoria IN ('Supermercado', 'Restaurante', 'Farmácia')
      AND (nome_titular, final_cartao) IN (SELECT (nome_titular, final_cartao) FROM titulares_existentes)
),
sums AS (
    SELECT
        nome_estabelecimento,
        count(*) FILTER (WHERE NOT agora) AS qtd_antes,
        coalesce(sum(valor_brl) FILTER (WHERE NOT agora), 0) AS compras_antes,
        count(*) FILTER (WHERE agora) AS qtd_agora,
        coalesce(sum(valor_brl) FILTER (WHERE agora), 0) AS compras_agora
    FROM scope
    GROUP BY nome_estabelecimento
)
SELECT
    nome_estabelecimento, qtd_antes, CAST(compras_antes AS DECIMAL(22, 2)) AS compras_antes, qtd_agora,
    CAST(compras_agora AS DECIMAL(22, 2)) AS compras_agora,
    CASE WHEN compras_antes > 0 THEN CAST(sign(compras_agora - compras_antes)
        * ((CAST(abs(compras_agora - compras_antes) * 100 AS HUGEINT) * 20000 + CAST(compras_antes * 100 AS HUGEINT)) // (2 * CAST(compras_antes * 100 AS HUGEINT)))
        AS DECIMAL(22, 2)) * 0.01 END AS variacao_pct
FROM sums

SELECT
    nome_titular,
    count(*) FILTER (WHERE valor_brl > 0 AND num_parcela IS NULL) AS qtd_a_vista,
    count(*) FILTER (WHERE valor_brl > 0 AND num_parcela IS NOT NULL) AS qtd_parceladas,
    CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0 AND num_parcela IS NULL) AS DECIMAL(22, 2)) AS valor_a_vista,
    CAST(sum(valor_brl) FILTER (WHERE valor_brl > 0 AND num_parcela IS NOT NULL) AS DECIMAL(22, 2)) AS valor_parcelado
FROM loaded_lines
GROUP BY nome_titular

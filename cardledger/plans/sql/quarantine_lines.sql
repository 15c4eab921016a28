SELECT
    arquivo_origem,
    raw_data_compra AS data_compra,
    raw_nome_titular AS nome_titular,
    raw_final_cartao AS final_cartao,
    raw_categoria AS categoria,
    raw_descricao AS descricao,
    raw_parcela_texto AS parcela_texto,
    raw_valor_usd_str AS valor_usd_str,
    raw_cotacao_str AS cotacao_str,
    raw_valor_brl_str AS valor_brl_str,
    CASE WHEN data IS NULL THEN 'data_invalida' WHEN valor_brl IS NULL THEN 'valor_invalido' ELSE 'titular_ausente' END AS motivo
FROM staged_lines
WHERE data IS NULL OR valor_brl IS NULL OR nome_titular IS NULL

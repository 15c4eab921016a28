SELECT
    raw_valor_brl_str AS valor_brl_str,
    raw_valor_usd_str AS valor_usd_str,
    raw_cotacao_str AS cotacao_str,
    CASE WHEN regexp_full_match(brl, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(round(TRY_CAST(brl AS DECIMAL(38, 10)), 2) AS DECIMAL(12, 2)) END AS valor_brl,
    CASE WHEN regexp_full_match(usd, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(round(TRY_CAST(usd AS DECIMAL(38, 10)), 2) AS DECIMAL(12, 2)) END AS valor_usd,
    CASE WHEN regexp_full_match(rate, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(round(TRY_CAST(rate AS DECIMAL(38, 10)), 4) AS DECIMAL(10, 4)) END AS cotacao
FROM trimmed

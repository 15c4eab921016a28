-- Every landed line with its cleaned columns, then the lines that become facts.
tokens AS (
    SELECT
        arquivo_origem,
        data_compra AS raw_data_compra,
        nome_titular AS raw_nome_titular,
        final_cartao AS raw_final_cartao,
        categoria AS raw_categoria,
        descricao AS raw_descricao,
        parcela_texto AS raw_parcela_texto,
        valor_usd_str AS raw_valor_usd_str,
        cotacao_str AS raw_cotacao_str,
        valor_brl_str AS raw_valor_brl_str,
        CASE WHEN data_compra IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE data_compra END AS data_compra,
        CASE WHEN nome_titular IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nome_titular END AS nome_titular,
        CASE WHEN final_cartao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE final_cartao END AS final_cartao,
        CASE WHEN categoria IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE categoria END AS categoria,
        CASE WHEN descricao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE descricao END AS descricao,
        CASE WHEN parcela_texto IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE parcela_texto END AS parcela_texto,
        CASE WHEN valor_usd_str IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE valor_usd_str END AS valor_usd_str,
        CASE WHEN cotacao_str IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cotacao_str END AS cotacao_str,
        CASE WHEN valor_brl_str IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE valor_brl_str END AS valor_brl_str
    FROM fatura_linhas
),
trimmed AS (
    SELECT
        arquivo_origem,
        raw_data_compra,
        raw_nome_titular,
        raw_final_cartao,
        raw_categoria,
        raw_descricao,
        raw_parcela_texto,
        raw_valor_usd_str,
        raw_cotacao_str,
        raw_valor_brl_str,
        regexp_replace(data_compra, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS data_compra,
        regexp_replace(nome_titular, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS nome_titular,
        regexp_replace(final_cartao, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS final_cartao,
        regexp_replace(categoria, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS categoria,
        regexp_replace(descricao, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS descricao,
        regexp_replace(parcela_texto, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS parcela_texto,
        replace(regexp_replace(valor_usd_str, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ',', '.') AS usd,
        replace(regexp_replace(cotacao_str, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ',', '.') AS rate,
        replace(regexp_replace(valor_brl_str, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ',', '.') AS brl
    FROM tokens
),
staged_lines AS (
    SELECT
        arquivo_origem,
        raw_data_compra,
        raw_nome_titular,
        raw_final_cartao,
        raw_categoria,
        raw_descricao,
        raw_parcela_texto,
        raw_valor_usd_str,
        raw_cotacao_str,
        raw_valor_brl_str,
        CASE WHEN regexp_full_match(data_compra, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN TRY_CAST(split_part(data_compra, '/', 3) || '-' || lpad(split_part(data_compra, '/', 2), 2, '0') || '-' || lpad(split_part(data_compra, '/', 1), 2, '0') AS DATE)
        END AS data,
        CASE WHEN nome_titular IS NOT NULL
             THEN array_to_string(list_transform(regexp_extract_all(nome_titular, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')
        END AS nome_titular,
        CASE WHEN length(final_cartao) < 4 THEN lpad(final_cartao, 4, '0') ELSE final_cartao END AS final_cartao,
        CASE WHEN categoria IS NULL OR categoria IN ('', '-') THEN 'Não Categorizado' ELSE categoria END AS nome_categoria,
        CASE WHEN descricao IS NULL OR descricao IN ('', '-') THEN 'Não Informado' ELSE descricao END AS nome_estabelecimento,
        NULLIF(parcela_texto, '') AS parcela_texto,
        CASE WHEN regexp_full_match(parcela_texto, '[0-9]+/[0-9]+') THEN TRY_CAST(split_part(parcela_texto, '/', 1) AS SMALLINT) END AS num_parcela,
        CASE WHEN regexp_full_match(parcela_texto, '[0-9]+/[0-9]+') THEN TRY_CAST(split_part(parcela_texto, '/', 2) AS SMALLINT) END AS total_parcelas,
        CASE WHEN regexp_full_match(brl, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(round(TRY_CAST(brl AS DECIMAL(38, 10)), 2) AS DECIMAL(12, 2))
        END AS valor_brl,
        CASE WHEN regexp_full_match(usd, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT regexp_full_match(usd, '[+-]?(0+[.]?0*|[.]0+)([eE][+-]?[0-9]+)?')
             THEN CAST(round(TRY_CAST(usd AS DECIMAL(38, 10)), 2) AS DECIMAL(12, 2))
        END AS valor_usd,
        CASE WHEN regexp_full_match(rate, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT regexp_full_match(rate, '[+-]?(0+[.]?0*|[.]0+)([eE][+-]?[0-9]+)?')
             THEN CAST(round(TRY_CAST(rate AS DECIMAL(38, 10)), 4) AS DECIMAL(10, 4))
        END AS cotacao
    FROM trimmed
),
loaded_lines AS (
    SELECT * FROM staged_lines
    WHERE data IS NOT NULL AND valor_brl IS NOT NULL AND nome_titular IS NOT NULL
)

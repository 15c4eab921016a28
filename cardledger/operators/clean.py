"""From landed statement text to typed staging rows, with every dropped line kept.

All cleaning is one narrow projection over the lines (no shuffle), so it runs in
the same stage as the scan and Catalyst prunes what a caller does not use.  A
line is dropped for an invalid date, then for an unreadable BRL amount; a kept
line with no holder name yields no fact either.  None of them is lost: each
reason is visible to the quarantine and to the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions import cleaning as C

# Columns of the typed staging rows, in order.
CLEAN_COLUMNS = (
    "data",
    "nome_titular",
    "final_cartao",
    "nome_categoria",
    "nome_estabelecimento",
    "parcela_texto",
    "num_parcela",
    "total_parcelas",
    "valor_brl",
    "valor_usd",
    "cotacao",
    "arquivo_origem",
)


def _text(name: str) -> Column:
    return C.base_text(F.col(name))


def _number(name: str) -> Column:
    return C.number_text(_text(name))


def clean_expressions(text: Callable[[str], Column] = _text, number: Callable[[str], Column] = _number) -> dict[str, Column]:
    """Cleaned value of each staging column, computed from the raw text columns.

    Money, rate and instalments are wide here; `narrow_types` casts them to the
    warehouse types once the constraint checks have seen them.  `text` and `number`
    give a column's trimmed text and number text, where these are computed already.
    """
    usd = number("valor_usd_str")
    rate = number("cotacao_str")
    instalment = text("parcela_texto")
    return {
        "data": C.parse_date(text("data_compra")),
        "nome_titular": C.title_case(text("nome_titular")),
        "final_cartao": C.card_suffix(text("final_cartao")),
        "nome_categoria": C.category_name(text("categoria")),
        "nome_estabelecimento": C.merchant_name(text("descricao")),
        "parcela_texto": C.instalment_text(instalment),
        "num_parcela": C.wide_instalment_part(instalment, 1),
        "total_parcelas": C.wide_instalment_part(instalment, 2),
        "valor_brl": C.parse_decimal(number("valor_brl_str"), 2),
        "valor_usd": F.when(~C.is_zero(usd), C.parse_decimal(usd, 2)),
        "cotacao": F.when(~C.is_zero(rate), C.parse_decimal(rate, 4)),
        "arquivo_origem": F.col("arquivo_origem"),
    }


def reason(data: Column, valor_brl: Column, nome_titular: Column) -> Column:
    """Why a line yields no fact, or NULL for a loaded line."""
    return (
        F.when(data.isNull(), F.lit(schemas.REASON_BAD_DATE))
        .when(valor_brl.isNull(), F.lit(schemas.REASON_BAD_AMOUNT))
        .when(nome_titular.isNull(), F.lit(schemas.REASON_NO_HOLDER))
    )


def stage(lines: DataFrame, keep_raw: bool = False, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Every landed line with its cleaned `columns` and `motivo` (NULL when loaded).

    `columns` must include those that `reason` reads.  With `keep_raw`, the ten stored
    texts come along as ``raw_<name>``.

    Each text is trimmed once and each number checked once, in projections of their own.  The values
    leave as one struct per line, so that a filter on them doesn't compute them a second time.
    """
    raw = ["raw_" + c for c in schemas.STATEMENT_LINE.fieldNames()] if keep_raw else []
    stored = [F.col(name.removeprefix("raw_")).alias(name) for name in raw]
    texts = spread(lines).select("arquivo_origem", *[_text(c).alias(c) for c in schemas.STAGING_COLUMNS], *stored)
    texts = texts.withColumns({c: C.number_text(F.col(c)) for c in ("valor_brl_str", "valor_usd_str", "cotacao_str")})
    exprs = clean_expressions(F.col, F.col)
    values = F.struct(*[exprs[c].alias(c) for c in columns], *raw)
    staged = texts.select(F.inline(F.array(values)))
    return staged.withColumn(
        "motivo", reason(F.col("data"), F.col("valor_brl"), F.col("nome_titular"))
    )


def narrow_types(df: DataFrame) -> DataFrame:
    """Cast money to decimal(12,2), the rate to decimal(10,4) and instalments to smallint, failing on overflow."""
    casts = {
        "valor_brl": (12, 2, C.MONEY_LIMIT),
        "valor_usd": (12, 2, C.MONEY_LIMIT),
        "cotacao": (10, 4, C.RATE_LIMIT),
    }
    narrowed = {name: C.narrow(F.col(name), *spec) for name, spec in casts.items()}
    narrowed |= {name: C.narrow_instalment(F.col(name)) for name in ("num_parcela", "total_parcelas")}
    return df.withColumns({name: value for name, value in narrowed.items() if name in df.columns})


def kept(staged: DataFrame) -> DataFrame:
    """Staged lines with a valid date and BRL amount, holder name or not."""
    return staged.filter(F.col("data").isNotNull() & F.col("valor_brl").isNotNull())


def _keeps() -> Column:
    """Raw-column test for a kept line: the same outcome as cleaning and checking.

    Filtering on the raw columns before the cleaning projection lets Catalyst
    skip the cleaning of every column a caller does not select.
    """
    date_ok = C.parse_date(_text("data_compra")).isNotNull()
    return date_ok & C.number_text(_text("valor_brl_str")).isNotNull()


def _has_holder() -> Column:
    return _text("nome_titular").isNotNull()


def _cleaned(lines: DataFrame) -> DataFrame:
    exprs = clean_expressions()
    return narrow_types(lines.select(*[exprs[c].alias(c) for c in CLEAN_COLUMNS]))


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Typed staging rows of every line with a valid date and amount; nothing de-duplicated."""
    return _cleaned(spread(lines).filter(_keeps()))


def loaded_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that become facts: kept lines with a holder name."""
    return _cleaned(spread(lines).filter(_keeps() & _has_holder()))


def spread(lines: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores over all of them.

    Cleaning is CPU-bound, so a landing table stored as a handful of row groups
    would otherwise run on a handful of cores.  A large table already scans in
    many partitions and is left alone.
    """
    if lines.isStreaming:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores)


def reject_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines dropped for a bad date and, of the rest, for a bad amount; both rows always."""
    totals = quarantined.agg(
        F.count_if(F.col("motivo") == schemas.REASON_BAD_DATE).alias(schemas.REASON_BAD_DATE),
        F.count_if(F.col("motivo") == schemas.REASON_BAD_AMOUNT).alias(schemas.REASON_BAD_AMOUNT),
    )
    return totals.unpivot(
        [], [schemas.REASON_BAD_DATE, schemas.REASON_BAD_AMOUNT], "motivo", "qtd_linhas"
    ).select("motivo", F.col("qtd_linhas").cast("long"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every line that yields no fact, its ten stored texts unchanged, with the reason."""
    staged = stage(lines, keep_raw=True, columns=("data", "valor_brl", "nome_titular")).filter(F.col("motivo").isNotNull())
    return staged.select(
        *[F.col("raw_" + c).alias(c) for c in schemas.STATEMENT_LINE.fieldNames()], "motivo"
    )


def without_holder(quarantined: DataFrame) -> DataFrame:
    """Cleaned values of the quarantined lines that are valid but name no holder, so resolve to no card."""
    lines = quarantined.filter(F.col("motivo") == schemas.REASON_NO_HOLDER).drop("motivo")
    return narrow_types(stage(lines)).select(
        "arquivo_origem", "data", "final_cartao", "nome_categoria", "nome_estabelecimento", "valor_brl", "motivo"
    )


# Column-level views of single cleaning steps, each one row per landed line.


def null_token_view(lines: DataFrame) -> DataFrame:
    return lines.select(
        "arquivo_origem", *[C.null_tokens(F.col(c)).alias(c) for c in schemas.STAGING_COLUMNS]
    )


def trim_view(lines: DataFrame) -> DataFrame:
    names = ("nome_titular", "final_cartao", "categoria", "descricao", "parcela_texto")
    return lines.select(*[_text(c).alias(c) for c in names])


def date_view(lines: DataFrame) -> DataFrame:
    return lines.select("data_compra", C.parse_date(_text("data_compra")).alias("data"))


def holder_name_view(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("nome_titular").alias("nome_raw"),
        C.title_case(_text("nome_titular")).alias("nome_titular"),
    )


def card_suffix_view(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("final_cartao").alias("final_raw"),
        C.card_suffix(_text("final_cartao")).alias("final_cartao"),
    )


def default_label_view(lines: DataFrame) -> DataFrame:
    return lines.select(
        C.category_name(_text("categoria")).alias("nome_categoria"),
        C.merchant_name(_text("descricao")).alias("nome_estabelecimento"),
    )


def amount_view(lines: DataFrame) -> DataFrame:
    """Parsed amounts with zeros kept, in the warehouse types."""
    brl = C.parse_decimal(C.number_text(_text("valor_brl_str")), 2)
    usd = C.parse_decimal(C.number_text(_text("valor_usd_str")), 2)
    rate = C.parse_decimal(C.number_text(_text("cotacao_str")), 4)
    return lines.select(
        "valor_brl_str",
        "valor_usd_str",
        "cotacao_str",
        C.narrow(brl, 12, 2, C.MONEY_LIMIT).alias("valor_brl"),
        C.narrow(usd, 12, 2, C.MONEY_LIMIT).alias("valor_usd"),
        C.narrow(rate, 10, 4, C.RATE_LIMIT).alias("cotacao"),
    )


def fx_zero_view(lines: DataFrame) -> DataFrame:
    exprs = clean_expressions()
    return narrow_types(
        lines.select(*[exprs[c].alias(c) for c in ("valor_brl", "valor_usd", "cotacao")])
    )


def instalment_view(lines: DataFrame) -> DataFrame:
    text = _text("parcela_texto")
    return narrow_types(
        lines.select(
            F.col("parcela_texto").alias("parcela_raw"),
            C.instalment_text(text).alias("parcela_texto"),
            C.wide_instalment_part(text, 1).alias("num_parcela"),
            C.wide_instalment_part(text, 2).alias("total_parcelas"),
        )
    )

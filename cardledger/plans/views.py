"""The dashboard's data: filter pickers, a filtered base and one DataFrame per panel.

A `Filters` selection turns into one predicate on the loaded lines (cards by
their masked label, categories by name, an inclusive date range).  An empty
selection adds no predicate at all, so Catalyst sees the unfiltered plan.  Each
view aggregates the filtered base; callers that draw several views from one
selection can persist that base once (see `dashboard_refresh`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import calendar as cal
from cardledger.functions import money as M

# Above this many picked labels the filter becomes a semi join instead of an IN list.
IN_LIST_LIMIT = 1000


@dataclass(frozen=True)
class Filters:
    """A dashboard selection. Empty lists mean everything; missing dates mean the data's bounds."""

    cards: tuple[str, ...] = field(default_factory=tuple)
    categories: tuple[str, ...] = field(default_factory=tuple)
    date_from: dt.date | None = None
    date_to: dt.date | None = None


CARD = ("nome_titular", "final_cartao")


def _card_label() -> Column:
    return M.card_label(F.col("nome_titular"), F.col("final_cartao"))


def list_cards(holders: DataFrame) -> DataFrame:
    """Every card of the card dimension with its masked label, by name and digits."""
    return holders.select(
        "id_titular", "nome_titular", "final_cartao", _card_label().alias("titular")
    ).orderBy("nome_titular", "final_cartao")


def list_categories(categories: DataFrame) -> DataFrame:
    return categories.select("id_categoria", "nome_categoria").orderBy("nome_categoria")


def date_bounds(lines: DataFrame) -> DataFrame:
    """First and last purchase date of the loaded lines."""
    return lines.agg(F.min("data").alias("data_min"), F.max("data").alias("data_max"))


def resolve_dates(lines: DataFrame, filters: Filters) -> tuple[dt.date | None, dt.date | None]:
    """The selection's date range with missing ends taken from `date_bounds`."""
    if filters.date_from is not None and filters.date_to is not None:
        return filters.date_from, filters.date_to
    bounds = date_bounds(lines).first()
    return (
        filters.date_from if filters.date_from is not None else bounds["data_min"],
        filters.date_to if filters.date_to is not None else bounds["data_max"],
    )


def _member_filter(df: DataFrame, column: Column, values: tuple[str, ...]) -> DataFrame:
    if not values:
        return df
    if len(values) <= IN_LIST_LIMIT:
        return df.filter(column.isin(*values))
    spark = df.sparkSession
    picked = spark.createDataFrame([(v,) for v in values], "_picked string")
    return df.join(picked, column == F.col("_picked"), "left_semi")


def apply_filters(lines: DataFrame, filters: Filters, use_categories: bool = True) -> DataFrame:
    """Loaded lines inside the selection, dates inclusive.

    Only the date ends that the caller left open are looked up (one small
    aggregate); a full selection costs no extra job.
    """
    scoped = _member_filter(lines, _card_label(), tuple(filters.cards))
    if use_categories:
        scoped = _member_filter(scoped, F.col("nome_categoria"), tuple(filters.categories))
    if filters.date_from is None and filters.date_to is None:
        return scoped
    start, end = resolve_dates(lines, filters)
    if start is None or end is None:
        return scoped.limit(0)
    return scoped.filter(F.col("data").between(F.lit(start), F.lit(end)))


def filtered_lines(lines: DataFrame, filters: Filters) -> DataFrame:
    """The filtered base every view reads, with the columns a view may show."""
    return apply_filters(lines, filters).select(
        "data",
        "nome_titular",
        "final_cartao",
        "nome_categoria",
        "nome_estabelecimento",
        "parcela_texto",
        "num_parcela",
        "valor_brl",
        "valor_usd",
        "cotacao",
    )


def _brl() -> Column:
    return F.col("valor_brl")


def _purchases(base: DataFrame) -> DataFrame:
    return base.filter(M.is_purchase(_brl()))


def _money(c: Column, name: str) -> Column:
    return c.cast(M.MONEY).alias(name)


def view_kpis(base: DataFrame) -> DataFrame:
    """One row of headline counts and sums; money is 0 when there is nothing to sum."""
    buy = M.is_purchase(_brl())
    back = M.is_refund(_brl())
    zero = F.lit(0).cast(M.MONEY)
    agg = base.agg(
        F.count(F.lit(1)).alias("qtd_transacoes"),
        F.count_if(buy).alias("qtd_compras"),
        F.count_if(back).alias("qtd_estornos"),
        F.coalesce(M.sum_if(buy, _brl()).cast(M.MONEY), zero).alias("total_compras"),
        F.coalesce(M.sum_if(back, _brl()).cast(M.MONEY), zero).alias("total_estornos"),
        F.coalesce(F.sum(_brl()).cast(M.MONEY), zero).alias("saldo_liquido"),
    )
    ticket = F.when(
        F.col("qtd_compras") > 0, F.col("total_compras").cast("double") / F.col("qtd_compras")
    ).otherwise(F.lit(0.0))
    return agg.withColumn("ticket_medio", ticket)


def view_top_categories(base: DataFrame, limit: int = 8) -> DataFrame:
    """The eight categories with the largest purchases; `pct` is the share among those eight."""
    top = (
        _purchases(base)
        .groupBy("nome_categoria")
        .agg(_money(F.sum(_brl()), "total_brl"))
        .orderBy(F.col("total_brl").desc(), "nome_categoria")
        .limit(limit)
    )
    share = F.col("total_brl").cast("double") * 100.0 / F.sum(F.col("total_brl").cast("double")).over(
        Window.partitionBy()
    )
    return top.withColumn("pct", share).orderBy(F.col("total_brl").desc(), "nome_categoria")


def view_spend_by_card(base: DataFrame) -> DataFrame:
    """Purchase value and count per card; largest first, no purchases first of all.

    A card is its holder's name and digits, here as in the other views: those without digits have no label but
    stay apart.
    """
    buy = M.is_purchase(_brl())
    return (
        base.groupBy(*CARD)
        .agg(_money(M.sum_if(buy, _brl()), "total_compras"), F.count_if(buy).alias("qtd_compras"))
        .select(_card_label().alias("titular"), "total_compras", "qtd_compras")
        .orderBy(F.col("total_compras").desc_nulls_first(), "titular")
    )


def view_payment_mix(base: DataFrame) -> DataFrame:
    """Paid at once against instalments, with the count and value shares of both pies."""
    kind = F.when(F.col("num_parcela").isNotNull(), F.lit("Parcelado")).otherwise(F.lit("À vista"))
    groups = (
        _purchases(base)
        .groupBy(kind.alias("tipo"))
        .agg(F.count(F.lit(1)).alias("qtd"), _money(F.sum(_brl()), "total_brl"))
    )
    everything = Window.partitionBy()
    return groups.select(
        "tipo",
        "qtd",
        "total_brl",
        (F.col("qtd") * 100.0 / F.sum("qtd").over(everything)).alias("pct_qtd"),
        (
            F.col("total_brl").cast("double") * 100.0
            / F.sum(F.col("total_brl").cast("double")).over(everything)
        ).alias("pct_valor"),
    )


def view_top_merchants(base: DataFrame, top_n: int = 10) -> DataFrame:
    """The `top_n` (5 to 30) merchants with the largest purchases."""
    if not 5 <= top_n <= 30:
        raise ValueError("top_n must lie between 5 and 30")
    return (
        _purchases(base)
        .groupBy("nome_estabelecimento")
        .agg(_money(F.sum(_brl()), "total_brl"), F.count(F.lit(1)).alias("qtd"))
        .orderBy(F.col("total_brl").desc(), "nome_estabelecimento")
        .limit(top_n)
    )


def view_weekday(base: DataFrame) -> DataFrame:
    """Purchase count and value per ISO weekday, Monday first."""
    return (
        _purchases(base)
        .groupBy(cal.iso_weekday(F.col("data")).alias("dia_semana"))
        .agg(F.count(F.lit(1)).alias("qtd"), _money(F.sum(_brl()), "total_brl"))
        .select("dia_semana", cal.weekday_name(F.col("dia_semana")).alias("nome_dia"), "qtd", "total_brl")
        .orderBy("dia_semana")
    )


def _card_months(base: DataFrame) -> DataFrame:
    months = base.groupBy(*CARD, cal.year_month(F.col("data")).alias("ano_mes"))
    return months.agg(_money(M.sum_if(M.is_purchase(_brl()), _brl()), "total_compras"))


def view_card_month(base: DataFrame) -> DataFrame:
    """Purchase value per card and purchase month."""
    return _card_months(base).select(_card_label().alias("titular"), "ano_mes", "total_compras").orderBy("ano_mes", "titular")


def view_card_month_matrix(base: DataFrame, months: list[str]) -> DataFrame:
    """`view_card_month` as one row per card and one column per listed month; gaps are 0.

    The month list is explicit so that the pivot needs no extra pass to find it.
    """
    return (
        _card_months(base)
        .groupBy(*CARD)
        .pivot("ano_mes", months)
        .agg(F.first("total_compras"))
        .fillna(0)
        .select(_card_label().alias("titular"), *[F.col(f"`{month}`") for month in months])
        .orderBy("titular")
    )


def _refunds(lines: DataFrame, filters: Filters) -> DataFrame:
    """Refund lines in scope; the category selection is deliberately ignored here."""
    return apply_filters(lines, filters, use_categories=False).filter(M.is_refund(_brl()))


def view_refunds_by_card(lines: DataFrame, filters: Filters) -> DataFrame:
    """Refund count and total per card; the category filter does not apply."""
    return (
        _refunds(lines, filters)
        .groupBy(*CARD)
        .agg(F.count(F.lit(1)).alias("qtd"), _money(F.sum(_brl()), "total_estorno"))
        .select(_card_label().alias("titular"), "qtd", "total_estorno")
        .withColumn("total_estorno_abs", F.abs("total_estorno"))
        .orderBy("total_estorno", "titular")
    )


def view_refunds_by_category(lines: DataFrame, filters: Filters) -> DataFrame:
    """Refund count and total per category; the category filter does not apply."""
    return (
        _refunds(lines, filters)
        .groupBy("nome_categoria")
        .agg(F.count(F.lit(1)).alias("qtd"), _money(F.sum(_brl()), "total_estorno"))
        .withColumn("total_estorno_abs", F.abs("total_estorno"))
        .orderBy("total_estorno", "nome_categoria")
    )


def view_latest_transactions(base: DataFrame, limit: int = 500) -> DataFrame:
    """The latest 500 lines in scope, with display column names."""
    return (
        base.select(
            F.col("data").alias("Data"),
            F.col("nome_titular").alias("Titular"),
            F.col("final_cartao").alias("Cartão"),
            F.col("nome_categoria").alias("Categoria"),
            F.col("nome_estabelecimento").alias("Estabelecimento"),
            F.col("parcela_texto").alias("Parcela"),
            F.col("valor_brl").alias("Valor (R$)"),
            F.col("valor_usd").alias("Valor (US$)"),
            F.col("cotacao").alias("Cotação"),
        )
        .orderBy(
            F.col("Data").desc(),
            "Titular",
            "Cartão",
            "Categoria",
            "Estabelecimento",
            "Parcela",
            "Valor (R$)",
            "Valor (US$)",
            "Cotação",
        )
        .limit(limit)
    )


def view_monthly(base: DataFrame) -> DataFrame:
    """Monthly purchases and refunds for the trend chart, in calendar order."""
    return (
        base.groupBy(cal.year(F.col("data")).alias("ano"), cal.month(F.col("data")).alias("mes"))
        .agg(
            _money(M.sum_if(M.is_purchase(_brl()), _brl()), "total_compras"),
            _money(M.sum_if(M.is_refund(_brl()), _brl()), "total_estornos"),
        )
        .select(
            "ano",
            "mes",
            cal.month_name(F.col("mes")).alias("nome_mes"),
            F.format_string("%04d-%02d", F.col("ano"), F.col("mes")).alias("ano_mes"),
            "total_compras",
            "total_estornos",
        )
        .orderBy("ano", "mes")
    )


# Labels of the KPI cards, in display order.
KPI_CARD_LABELS = ("Período", "Transações", "Total Compras", "Estornos", "Saldo Líquido", "Ticket Médio")


def view_kpi_cards(lines: DataFrame, filters: Filters) -> DataFrame:
    """The resolved period and five headline figures as Brazilian display text."""
    start, end = resolve_dates(lines, filters)
    kpis = view_kpis(filtered_lines(lines, Filters(filters.cards, filters.categories, start, end)))
    period = F.concat(
        F.date_format(F.lit(start).cast("date"), "dd/MM/yyyy"),
        F.lit(" a "),
        F.date_format(F.lit(end).cast("date"), "dd/MM/yyyy"),
    )
    ticket = F.coalesce(M.mean(F.col("total_compras"), F.col("qtd_compras")), F.lit(0))
    values = [
        period,
        M.brl_count_text(F.col("qtd_transacoes")),
        M.brl_text(F.col("total_compras")),
        M.brl_text(F.abs(F.col("total_estornos"))),
        M.brl_text(F.col("saldo_liquido")),
        M.brl_text(ticket),
    ]
    pairs = [F.struct(F.lit(k).alias("kpi"), v.alias("valor")) for k, v in zip(KPI_CARD_LABELS, values)]
    return kpis.select(F.inline(F.array(*pairs)))

"""Analytical reports over the loaded statement lines.

Every report takes the loaded lines (one row per fact, with its natural keys:
date, holder name, card digits, category and merchant) and returns a lazy
DataFrame.  The lines come either straight from cleaning or from the warehouse's
fact joined to its dimensions; both give the same rows.

Scale notes: each report is a grouping with partial (map-side) aggregation, so a
merchant or card that holds a large share of all lines is reduced to one row per
task before the shuffle.  Windows only ever run over grouped results whose size
is bounded by months or categories, never over raw lines or holders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import calendar as cal
from cardledger.functions import money as M
from cardledger.operators.keys import rank_desc

CARD = ("nome_titular", "final_cartao")


def _brl() -> Column:
    return F.col("valor_brl")


def _purchase() -> Column:
    return M.is_purchase(_brl())


def _refund() -> Column:
    return M.is_refund(_brl())


def _money(c: Column, name: str) -> Column:
    return c.cast(M.MONEY).alias(name)


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"ano": cal.year(F.col("data")), "mes": cal.month(F.col("data"))})


def _month_name() -> Column:
    return cal.month_name(F.col("mes")).alias("nome_mes")


def check_refunds(lines: DataFrame) -> DataFrame:
    """Count and total of all refund lines; one row, (0, NULL) without refunds."""
    return lines.agg(
        F.count_if(_refund()).alias("qtd_estornos"),
        _money(M.sum_if(_refund(), _brl()), "total_estornos_brl"),
    )


def check_source_files(lines: DataFrame) -> DataFrame:
    """Per source file: loaded lines, BRL total and purchase date range."""
    return (
        lines.groupBy("arquivo_origem")
        .agg(
            F.count(F.lit(1)).alias("qtd_transacoes"),
            _money(F.sum(_brl()), "total_brl"),
            F.min("data").alias("data_mais_antiga"),
            F.max("data").alias("data_mais_recente"),
        )
        .orderBy("arquivo_origem")
    )


def spend_by_card(lines: DataFrame) -> DataFrame:
    """Per card: lines, net, purchases, refunds and mean purchase; largest purchases first."""
    return (
        lines.groupBy(*CARD)
        .agg(
            F.count(F.lit(1)).alias("qtd_transacoes"),
            _money(F.sum(_brl()), "saldo_liquido_brl"),
            M.sum_if(_purchase(), _brl()).alias("_compras"),
            F.count_if(_purchase()).alias("_n_compras"),
            _money(M.sum_if(_refund(), _brl()), "total_estornos_brl"),
        )
        .select(
            *CARD,
            "qtd_transacoes",
            "saldo_liquido_brl",
            _money(F.col("_compras"), "total_compras_brl"),
            "total_estornos_brl",
            _money(M.mean(F.col("_compras"), F.col("_n_compras")), "ticket_medio_brl"),
        )
        .orderBy(F.col("total_compras_brl").desc_nulls_first(), *CARD)
    )


def spend_by_card_month(lines: DataFrame) -> DataFrame:
    """Per purchase month and card: lines, net and purchases."""
    return (
        _with_month(lines)
        .groupBy("ano", "mes", *CARD)
        .agg(
            F.count(F.lit(1)).alias("qtd_transacoes"),
            _money(F.sum(_brl()), "saldo_liquido_brl"),
            _money(M.sum_if(_purchase(), _brl()), "total_compras_brl"),
        )
        .select("ano", "mes", _month_name(), *CARD, "qtd_transacoes", "saldo_liquido_brl", "total_compras_brl")
        .orderBy("ano", "mes", F.col("total_compras_brl").desc_nulls_first(), *CARD)
    )


def _purchase_groups(lines: DataFrame, keys: list, count_name: str, total_name: str) -> DataFrame:
    return (
        lines.filter(_purchase())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name), _money(F.sum(_brl()), total_name))
    )


def top_categories(lines: DataFrame, limit: int = 10) -> DataFrame:
    """The ten categories with the largest purchases, with their share of all purchases.

    The share's denominator is the total over every category, taken before the
    limit, by a window over the grouped categories (one row per category).
    """
    groups = _purchase_groups(lines, ["nome_categoria"], "qtd_transacoes", "total_compras_brl")
    everything = F.sum("total_compras_brl").over(Window.partitionBy())
    return (
        groups.select(
            "nome_categoria",
            "qtd_transacoes",
            "total_compras_brl",
            _money(M.mean(F.col("total_compras_brl"), F.col("qtd_transacoes")), "ticket_medio_brl"),
            _money(M.ratio(F.col("total_compras_brl"), everything, 2, factor=100), "pct_do_total"),
        )
        .orderBy(F.col("total_compras_brl").desc(), "nome_categoria")
        .limit(limit)
    )


def category_by_card(lines: DataFrame) -> DataFrame:
    """Purchase count and value per category and card; every group."""
    return (
        _purchase_groups(lines, ["nome_categoria", *CARD], "qtd_transacoes", "total_brl")
        .orderBy("nome_categoria", F.col("total_brl").desc(), *CARD)
    )


def _monthly(lines: DataFrame) -> DataFrame:
    return (
        _with_month(lines)
        .groupBy("ano", "mes")
        .agg(
            F.count(F.lit(1)).alias("qtd_transacoes"),
            _money(M.sum_if(_purchase(), _brl()), "total_compras_brl"),
            _money(M.sum_if(_refund(), _brl()), "total_estornos_brl"),
            _money(F.sum(_brl()), "saldo_liquido_brl"),
        )
    )


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Per purchase month: lines, purchases, refunds and net, in calendar order."""
    return (
        _monthly(lines)
        .select(
            "ano",
            "mes",
            _month_name(),
            F.format_string("%04d-%02d", F.col("ano"), F.col("mes")).alias("ano_mes"),
            "qtd_transacoes",
            "total_compras_brl",
            "total_estornos_brl",
            "saldo_liquido_brl",
        )
        .orderBy("ano", "mes")
    )


def month_over_month(lines: DataFrame) -> DataFrame:
    """Purchases against the previous month present, as a percent change.

    The lag runs over one row per month, so its single partition stays tiny.
    """
    previous = F.lag("total_compras_brl").over(Window.orderBy("ano", "mes"))
    monthly = _monthly(lines).select("ano", "mes", "total_compras_brl")
    return (
        monthly.withColumn("mes_anterior_brl", previous)
        .select(
            "ano",
            "mes",
            _month_name(),
            "total_compras_brl",
            "mes_anterior_brl",
            _money(
                M.ratio(F.col("total_compras_brl") - F.col("mes_anterior_brl"), F.col("mes_anterior_brl"), 2, 100),
                "variacao_pct",
            ),
        )
        .orderBy("ano", "mes")
    )


def card_kpis(lines: DataFrame) -> DataFrame:
    """Per card: line, purchase and refund counts, purchase total, mean and extremes."""
    return (
        lines.groupBy(*CARD)
        .agg(
            F.count(F.lit(1)).alias("qtd_total_transacoes"),
            F.count_if(_purchase()).alias("qtd_compras"),
            F.count_if(_refund()).alias("qtd_estornos"),
            _money(M.sum_if(_purchase(), _brl()), "total_compras_brl"),
            F.max(F.when(_purchase(), _brl())).alias("maior_compra_brl"),
            F.min(F.when(_purchase(), _brl())).alias("menor_compra_brl"),
        )
        .select(
            *CARD,
            "qtd_total_transacoes",
            "qtd_compras",
            "qtd_estornos",
            "total_compras_brl",
            _money(M.mean(F.col("total_compras_brl"), F.col("qtd_compras")), "ticket_medio_brl"),
            "maior_compra_brl",
            "menor_compra_brl",
        )
        .orderBy(F.col("total_compras_brl").desc_nulls_first(), *CARD)
    )


def holder_monthly_rank(lines: DataFrame) -> DataFrame:
    """Rank holders within each purchase month by purchases; no purchases ranks first.

    Ties share a rank and the next rank skips.  A month can hold very many
    holders, so the rank is not a window partitioned by month (one task per
    month) but `keys.rank_desc`, which spreads each month over many tasks.
    """
    by_holder = (
        _with_month(lines)
        .groupBy("ano", "mes", "nome_titular")
        .agg(_money(M.sum_if(_purchase(), _brl()), "total_compras_brl"))
    )
    ranked = rank_desc(by_holder, ["ano", "mes"], "total_compras_brl", "ranking_mes")
    return (
        ranked.select("ano", "mes", _month_name(), "nome_titular", "total_compras_brl", "ranking_mes")
        .orderBy("ano", "mes", "ranking_mes", "nome_titular")
    )


def top_merchants(lines: DataFrame, limit: int = 15) -> DataFrame:
    """The fifteen merchants with the largest purchases."""
    groups = _purchase_groups(lines, ["nome_estabelecimento"], "qtd_transacoes", "total_compras_brl")
    return (
        groups.select(
            "nome_estabelecimento",
            "qtd_transacoes",
            "total_compras_brl",
            _money(M.mean(F.col("total_compras_brl"), F.col("qtd_transacoes")), "ticket_medio_brl"),
        )
        .orderBy(F.col("total_compras_brl").desc(), "nome_estabelecimento")
        .limit(limit)
    )


def merchant_by_holder(lines: DataFrame) -> DataFrame:
    """Purchase visits and value per holder and merchant; every group."""
    return (
        _purchase_groups(lines, ["nome_titular", "nome_estabelecimento"], "qtd_visitas", "total_brl")
        .orderBy("nome_titular", F.col("total_brl").desc(), "nome_estabelecimento")
    )


def _payment_type(instalment_label: str, once_label: str) -> Column:
    return F.when(F.col("num_parcela").isNotNull(), F.lit(instalment_label)).otherwise(F.lit(once_label))


def payment_type_mix(lines: DataFrame) -> DataFrame:
    """Purchases paid at once against in instalments: count, share, total and mean."""
    groups = (
        lines.filter(_purchase())
        .groupBy(_payment_type("Parcelada", "À vista (Única)").alias("tipo_pagamento"))
        .agg(F.count(F.lit(1)).alias("qtd_transacoes"), _money(F.sum(_brl()), "total_compras_brl"))
    )
    everything = F.sum("qtd_transacoes").over(Window.partitionBy())
    return groups.select(
        "tipo_pagamento",
        "qtd_transacoes",
        _money(M.ratio(F.col("qtd_transacoes"), everything, 2, factor=100), "pct_quantidade"),
        "total_compras_brl",
        _money(M.mean(F.col("total_compras_brl"), F.col("qtd_transacoes")), "ticket_medio_brl"),
    ).orderBy(F.col("qtd_transacoes").desc(), "tipo_pagamento")


def installments_by_holder(lines: DataFrame) -> DataFrame:
    """Per holder: purchases paid at once against in instalments, counts and values."""
    once = _purchase() & F.col("num_parcela").isNull()
    split = _purchase() & F.col("num_parcela").isNotNull()
    return (
        lines.groupBy("nome_titular")
        .agg(
            F.count_if(once).alias("qtd_a_vista"),
            F.count_if(split).alias("qtd_parceladas"),
            _money(M.sum_if(once, _brl()), "valor_a_vista"),
            _money(M.sum_if(split, _brl()), "valor_parcelado"),
        )
        .orderBy("nome_titular")
    )


def spend_by_weekday(lines: DataFrame) -> DataFrame:
    """Purchase count, value and mean per ISO weekday, Monday first."""
    groups = _purchase_groups(
        lines.withColumn("dia_semana", cal.iso_weekday(F.col("data"))),
        ["dia_semana"],
        "qtd_transacoes",
        "total_compras_brl",
    )
    return groups.select(
        "dia_semana",
        cal.weekday_name(F.col("dia_semana")).alias("nome_dia"),
        "qtd_transacoes",
        "total_compras_brl",
        _money(M.mean(F.col("total_compras_brl"), F.col("qtd_transacoes")), "ticket_medio_brl"),
    ).orderBy("dia_semana")


def weekend_vs_weekday(lines: DataFrame) -> DataFrame:
    """Purchases on weekends against working days: count, value and mean."""
    label = F.when(cal.is_weekend(cal.iso_weekday(F.col("data"))), F.lit("Fim de semana")).otherwise(
        F.lit("Dia útil")
    )
    groups = _purchase_groups(lines.withColumn("tipo_dia", label), ["tipo_dia"], "qtd_transacoes", "total_compras_brl")
    return groups.select(
        "tipo_dia",
        "qtd_transacoes",
        "total_compras_brl",
        _money(M.mean(F.col("total_compras_brl"), F.col("qtd_transacoes")), "ticket_medio_brl"),
    ).orderBy("tipo_dia")


def refunds_by_card(lines: DataFrame) -> DataFrame:
    """Per card with a refund: count, total and the largest (most negative) refund."""
    return (
        lines.filter(_refund())
        .groupBy(*CARD)
        .agg(
            F.count(F.lit(1)).alias("qtd_estornos"),
            _money(F.sum(_brl()), "total_estornos_brl"),
            F.min(_brl()).alias("maior_estorno_brl"),
        )
        .orderBy("total_estornos_brl", *CARD)
    )


def refunds_by_category(lines: DataFrame) -> DataFrame:
    """Per category with a refund: count and total."""
    return (
        lines.filter(_refund())
        .groupBy("nome_categoria")
        .agg(F.count(F.lit(1)).alias("qtd_estornos"), _money(F.sum(_brl()), "total_estornos_brl"))
        .orderBy("total_estornos_brl", "nome_categoria")
    )


def refund_impact_monthly(lines: DataFrame) -> DataFrame:
    """Per purchase month: gross purchases, refunds and net."""
    return (
        _monthly(lines)
        .select(
            "ano",
            "mes",
            _month_name(),
            F.col("total_compras_brl").alias("total_bruto_brl"),
            "total_estornos_brl",
            "saldo_liquido_brl",
        )
        .orderBy("ano", "mes")
    )


def _foreign(lines: DataFrame) -> DataFrame:
    return _with_month(lines.filter(F.col("valor_usd").isNotNull() & _purchase()))


def fx_transactions(lines: DataFrame) -> DataFrame:
    """Every foreign-currency purchase line; month, then largest USD first."""
    return (
        _foreign(lines)
        .select(
            "nome_titular",
            "ano",
            "mes",
            _month_name(),
            "nome_estabelecimento",
            "valor_usd",
            "cotacao",
            "valor_brl",
        )
        .orderBy("ano", "mes", F.col("valor_usd").desc(), "nome_titular", "nome_estabelecimento", "valor_brl")
    )


def fx_monthly_rates(lines: DataFrame) -> DataFrame:
    """Per month with a foreign purchase: count, mean, lowest and highest rate, totals.

    The mean rate is unweighted over the non-NULL rates, rounded once to four places.
    """
    return (
        _foreign(lines)
        .groupBy("ano", "mes")
        .agg(
            F.count(F.lit(1)).alias("qtd_transacoes_usd"),
            F.sum("cotacao").alias("_soma_cotacao"),
            F.count("cotacao").alias("_n_cotacao"),
            F.min("cotacao").alias("cotacao_min"),
            F.max("cotacao").alias("cotacao_max"),
            _money(F.sum("valor_usd"), "total_usd"),
            _money(F.sum("valor_brl"), "total_brl_convertido"),
        )
        .select(
            "ano",
            "mes",
            _month_name(),
            "qtd_transacoes_usd",
            M.mean(F.col("_soma_cotacao"), F.col("_n_cotacao"), 4).cast("decimal(10,4)").alias("cotacao_media"),
            "cotacao_min",
            "cotacao_max",
            "total_usd",
            "total_brl_convertido",
        )
        .orderBy("ano", "mes")
    )


# Labels of the executive summary, in report order.
SUMMARY_LABELS = (
    "Período",
    "Total de transações",
    "Total de compras (R$)",
    "Total de estornos (R$)",
    "Saldo líquido (R$)",
    "Ticket médio por compra (R$)",
    "Titulares distintos",
    "Categorias distintas",
    "Estabelecimentos distintos",
    "Transações parceladas",
    "Transações em dólar",
)


def summary_text(figures: DataFrame, *keys: str) -> DataFrame:
    """Headline figures, one column each, as (kpi, valor) text, eleven rows for each row and its `keys`."""
    values = [
        F.concat(F.col("d0").cast("string"), F.lit(" a "), F.col("d1").cast("string")),
        F.col("n").cast("string"),
        M.money_text(F.col("compras")),
        M.money_text(F.col("estornos")),
        M.money_text(F.col("saldo")),
        M.money_text(M.ratio(F.col("compras"), F.col("n_compras"), 2)),
        F.col("cartoes").cast("string"),
        F.col("categorias").cast("string"),
        F.col("estabelecimentos").cast("string"),
        F.col("parceladas").cast("string"),
        F.col("dolar").cast("string"),
    ]
    pairs = [F.struct(F.lit(k).alias("kpi"), v.alias("valor")) for k, v in zip(SUMMARY_LABELS, values)]
    return figures.select(*keys, F.inline(F.array(*pairs)))


def executive_summary(lines: DataFrame) -> DataFrame:
    """Eleven headline figures as (kpi, valor) text, from a single aggregate.

    The distinct counts are exact; Spark plans them with one expand-and-aggregate
    over the lines rather than one scan per figure.
    """
    purchases = M.sum_if(_purchase(), _brl())
    agg = lines.agg(
        F.min("data").alias("d0"),
        F.max("data").alias("d1"),
        F.count(F.lit(1)).alias("n"),
        purchases.alias("compras"),
        F.count_if(_purchase()).alias("n_compras"),
        M.sum_if(_refund(), _brl()).alias("estornos"),
        F.sum(_brl()).alias("saldo"),
        F.count_distinct(F.struct(*CARD)).alias("cartoes"),
        F.count_distinct("nome_categoria").alias("categorias"),
        F.count_distinct("nome_estabelecimento").alias("estabelecimentos"),
        F.count_if(_purchase() & F.col("num_parcela").isNotNull()).alias("parceladas"),
        F.count_if(_purchase() & F.col("valor_usd").isNotNull()).alias("dolar"),
    )
    return summary_text(agg)


def approx_distinct_counts(lines: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimates of distinct cards, holders, categories and merchants.

    One pass with fixed-size sketches per task, merged in the final aggregate:
    the cost does not grow with the number of distinct values.  The default
    relative standard deviation of 1.5% (2^13 registers) keeps a 5% error more
    than four standard deviations away; halving it would quadruple the sketch.
    """
    card = F.xxhash64(*CARD)
    agg = lines.agg(
        F.approx_count_distinct(card, rsd).alias("cartoes"),
        F.approx_count_distinct("nome_titular", rsd).alias("titulares"),
        F.approx_count_distinct("nome_categoria", rsd).alias("categorias"),
        F.approx_count_distinct("nome_estabelecimento", rsd).alias("estabelecimentos"),
    )
    names = ["cartoes", "titulares", "categorias", "estabelecimentos"]
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("medida"), F.col(n).cast("double").alias("estimativa")) for n in names]))
    )

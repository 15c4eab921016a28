"""Findings for the people who hold the cards: habits, split cards, missing categories, changes and outliers.

Every report first adds its lines up by the finest key it needs, with partial sums in each task, so that a
merchant or card on a large share of all lines reaches the later steps as a few rows.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions import calendar as cal
from cardledger.functions import money as M
from cardledger.operators.keys import lookup, with_rows_ahead
from cardledger.schemas import NO_CATEGORY, NO_MERCHANT
from cardledger.session import materialize

CARD = ("nome_titular", "final_cartao")

# Calendar months in a row that make a habit of a merchant.
LEAST_STREAK = 3
# A purchase is unusual above this many times its card's median.
UNUSUAL_FACTOR = 10


def _brl() -> Column:
    return F.col("valor_brl")


def _money(c: Column) -> Column:
    return c.cast(M.MONEY)


def recurring_charges(lines: DataFrame, least_months: int = LEAST_STREAK) -> DataFrame:
    """Unbroken runs of calendar months in which a card bought at the same merchant, with their purchases.

    Months are numbered through the years, so a run may pass New Year. Within a card and merchant, a month's
    number less its place among the months present stays the same exactly as long as no month is missing.
    The window holds one row per month, however many purchases a month has.
    """
    month = F.year("data") * 12 + F.month("data") - 1
    pair = [*CARD, "nome_estabelecimento"]
    monthly = (
        lines.filter(M.is_purchase(_brl()) & (F.col("nome_estabelecimento") != NO_MERCHANT))
        .groupBy(*pair, month.alias("mes"))
        .agg(F.count(F.lit(1)).alias("qtd"), F.sum(_brl()).alias("total"))
    )
    place = F.row_number().over(Window.partitionBy(*pair).orderBy("mes"))
    streaks = (
        monthly.withColumn("streak", F.col("mes") - place)
        .groupBy(*pair, "streak")
        .agg(
            F.min("mes").alias("first"),
            F.max("mes").alias("last"),
            F.count(F.lit(1)).cast("int").alias("qtd_meses"),
            F.sum("qtd").alias("qtd_compras"),
            _money(F.sum("total")).alias("total_brl"),
        )
        .filter(F.col("qtd_meses") >= least_months)
    )
    label = lambda c: F.format_string("%04d-%02d", F.floor(F.col(c) / 12), F.col(c) % 12 + 1)
    return streaks.select(
        *pair, label("first").alias("mes_inicio"), label("last").alias("mes_fim"), "qtd_meses", "qtd_compras", "total_brl"
    )


@F.pandas_udf(T.StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Each name in canonical decomposition without its combining marks."""

    def plain(name: str | None) -> str | None:
        if name is None or name.isascii():
            return name
        return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))

    return names.map(plain)


def unify_cards(lines: DataFrame) -> DataFrame:
    """One common name for cards of equal digits whose holder names differ in accents alone.

    The name with most lines wins, ties going to the last in code-point order. Names are decomposed after the
    lines are counted, so Python sees each card once. Cards without digits can't be told apart by them and keep
    their own names.
    """
    cards = lines.groupBy(*CARD).agg(F.count(F.lit(1)).alias("qtd_transacoes"))
    known = F.col("final_cartao").isNotNull()
    cards = cards.withColumn("plain", F.when(known, without_accents("nome_titular")).otherwise(F.col("nome_titular")))
    variants = Window.partitionBy("plain", "final_cartao")
    best = F.max(F.struct("qtd_transacoes", "nome_titular")).over(variants)
    return cards.select(
        *CARD,
        "qtd_transacoes",
        best["nome_titular"].alias("nome_unificado"),
        F.count(F.lit(1)).over(variants).alias("qtd_variantes"),
    )


def suggest_categories(lines: DataFrame) -> DataFrame:
    """For each merchant with uncategorised lines, the category that most of its other lines carry.

    Ties go to the first name in code-point order. Two aggregates do it: lines per merchant and category, then
    the least pair of (negated count, name) per merchant.
    """
    missing = F.col("nome_categoria") == NO_CATEGORY
    per_category = (
        lines.filter(F.col("nome_estabelecimento") != NO_MERCHANT)
        .groupBy("nome_estabelecimento", "nome_categoria")
        .agg(F.count(F.lit(1)).alias("qtd"), F.sum(_brl()).alias("total"))
    )
    best = F.min(F.when(~missing, F.struct((-F.col("qtd")).alias("menos_qtd"), "nome_categoria")))
    return (
        per_category.groupBy("nome_estabelecimento")
        .agg(
            F.sum(F.when(missing, F.col("qtd"))).alias("qtd_sem_categoria"),
            _money(F.sum(F.when(missing, F.col("total")))).alias("total_brl"),
            best.alias("best"),
        )
        .filter("qtd_sem_categoria IS NOT NULL")
        .select(
            "nome_estabelecimento",
            "qtd_sem_categoria",
            "total_brl",
            F.col("best.nome_categoria").alias("categoria_sugerida"),
            F.coalesce(-F.col("best.menos_qtd"), F.lit(0)).cast("long").alias("qtd_apoio"),
        )
    )


def compare_periods(
    lines: DataFrame,
    date_from: dt.date,
    date_to: dt.date,
    categories: Sequence[str] = (),
    card_labels: DataFrame | None = None,
) -> DataFrame:
    """Purchases per merchant from `date_from` to `date_to` against as many days just before, in one pass.

    Without `categories` or `card_labels` (a column `titular` of masked labels) all of them count. The lines are
    added up per card and merchant before they meet the labels, so a busy card is no heavier than others.
    """
    if date_to < date_from:
        raise ValueError("date_to lies before date_from")
    before = date_from - (date_to - date_from) - dt.timedelta(days=1)
    scope = lines.filter(M.is_purchase(_brl()) & F.col("data").between(F.lit(before), F.lit(date_to)))
    if categories:
        scope = scope.filter(F.col("nome_categoria").isin(*categories))
    now = F.col("data") >= F.lit(date_from)
    sums = scope.groupBy("nome_estabelecimento", *CARD).agg(
        F.count_if(~now).alias("qtd_antes"),
        F.sum(F.when(~now, _brl())).alias("compras_antes"),
        F.count_if(now).alias("qtd_agora"),
        F.sum(F.when(now, _brl())).alias("compras_agora"),
    )
    if card_labels is not None:
        picked = card_labels.select(F.col("titular").alias("picked")).distinct()
        sums = sums.join(picked, M.card_label(F.col("nome_titular"), F.col("final_cartao")) == F.col("picked"), "left_semi")
    total = lambda c: _money(F.coalesce(F.sum(c), F.lit(0))).alias(c)
    merged = sums.groupBy("nome_estabelecimento").agg(
        F.sum("qtd_antes").alias("qtd_antes"), total("compras_antes"), F.sum("qtd_agora").alias("qtd_agora"), total("compras_agora")
    )
    change = M.ratio(F.col("compras_agora") - F.col("compras_antes"), F.col("compras_antes"), 2, 100)
    return merged.withColumn("variacao_pct", _money(change))


def card_medians(purchases: DataFrame) -> DataFrame:
    """The exact median purchase of each card: the middle one, or the mean of the middle two.

    Equal amounts of a card are counted first and the counts are spread by range, so no task holds a whole card.
    """
    counts = purchases.groupBy(*CARD, "valor_brl").agg(F.count(F.lit(1)).alias("rows"))
    placed = with_rows_ahead(counts, CARD, [_brl().asc()], "rows", "ahead", "total")
    holds = lambda place: (F.col("ahead") < place) & (place <= F.col("ahead") + F.col("rows"))
    low, high = holds(F.floor((F.col("total") + 1) / 2)), holds(F.floor(F.col("total") / 2) + 1)
    middle = placed.filter(low | high).groupBy(*CARD).agg(
        F.max(F.when(low, _brl())).alias("low"), F.max(F.when(high, _brl())).alias("high")
    )
    half = F.lit("0.5").cast("decimal(2,1)")
    return middle.select(*CARD, ((F.col("low") + F.col("high")) * half).cast("decimal(13,3)").alias("mediana_brl"))


def unusual_purchases(lines: DataFrame, factor: int = UNUSUAL_FACTOR) -> DataFrame:
    """Purchases of more than `factor` times the exact median of their card's purchases, repeated lines each time."""
    purchases = lines.filter(M.is_purchase(_brl())).select(*CARD, "data", "nome_estabelecimento", "valor_brl")
    medians = materialize(card_medians(purchases))
    return lookup(purchases, medians, CARD, "mediana_brl").filter(_brl() > F.col("mediana_brl") * factor)

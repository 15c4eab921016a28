"""The four dimensions: distinct members of the cleaned lines, and their upsert.

Distinct members come from a grouping with map-side de-duplication, so a member
that appears on a third of all lines costs one row per task before the shuffle.
An upsert appends only unseen natural keys; stored members keep their ids and new
ones get max(stored id)+1 .. max(stored id)+k with no gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions import calendar as cal
from cardledger.operators.keys import join_members, number_rows

HOLDER_KEY = ("nome_titular", "final_cartao")
CATEGORY_KEY = ("nome_categoria",)
MERCHANT_KEY = ("nome_estabelecimento",)
DATE_KEY = ("data",)


def holder_members(kept: DataFrame) -> DataFrame:
    """Distinct cards of the kept lines that have a holder name."""
    return kept.filter(F.col("nome_titular").isNotNull()).select(*HOLDER_KEY).distinct()


def category_members(kept: DataFrame) -> DataFrame:
    return kept.select(*CATEGORY_KEY).distinct()


def merchant_members(kept: DataFrame) -> DataFrame:
    return kept.select(*MERCHANT_KEY).distinct()


def date_members(kept: DataFrame) -> DataFrame:
    return kept.select(*DATE_KEY).distinct()


def date_attributes(dates: DataFrame) -> DataFrame:
    """Day, month, quarter, year, ISO weekday, Portuguese names and weekend flag."""
    d = F.col("data")
    weekday = cal.iso_weekday(d)
    return dates.select(
        "id_data",
        "data",
        F.dayofmonth(d).cast("smallint").alias("dia"),
        cal.month(d).alias("mes"),
        cal.month_name(F.month(d)).alias("nome_mes"),
        F.quarter(d).cast("smallint").alias("trimestre"),
        cal.year(d).alias("ano"),
        weekday.alias("dia_semana"),
        cal.weekday_name(weekday).alias("nome_dia"),
        cal.is_weekend(weekday).alias("eh_fim_semana"),
        *[c for c in dates.columns if c not in ("id_data", "data")],
    )


def _max_id(stored: DataFrame, id_col: str) -> int:
    value = stored.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def upsert(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Stored members with `novo` false plus unseen incoming keys with new ids and `novo` true.

    Keys match exactly (case, accents and spaces count; missing matches missing).  The new members are
    numbered in key order after the largest stored id.
    """
    keys = list(keys)
    if stored is None:
        new = incoming.select(*keys)
        start = 0
        kept = None
    else:
        new = join_members(incoming.select(*keys), stored.select(*keys), keys, "left_anti")
        start = _max_id(stored, id_col)
        kept = stored.select(F.col(id_col).cast("long").alias(id_col), *keys, F.lit(False).alias("novo"))
    numbered = number_rows(new, keys, start, id_col).select(id_col, *keys, F.lit(True).alias("novo"))
    return numbered if kept is None else kept.unionByName(numbered)


def dim_date(kept: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The date dimension of the kept lines' dates (not a dense calendar), ids without gaps."""
    return date_attributes(upsert(stored, date_members(kept), DATE_KEY, "id_data"))

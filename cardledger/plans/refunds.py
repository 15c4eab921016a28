"""Refunds matched one to one with the purchases they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.schemas import NO_MERCHANT

# What a refund and its purchase have in common, besides the amount.
SHARED = ("nome_titular", "final_cartao", "nome_estabelecimento")


def match_refunds(lines: DataFrame) -> DataFrame:
    """Each refund with the date of the purchase it cancels, NULL if none is left.

    Refunds take their turn by date, and each cancels the latest free purchase of the same card, merchant and
    amount. So free purchases form a stack: a purchase goes on top and a refund takes the top one off. A refund at
    some height of the stack cancels the purchase that last reached this height.

    The lines are counted per day first, so the heights are running sums over days. Only purchases that a later
    refund takes off get a row for each height, and the heights of one busy merchant are dealt over all tasks.
    """
    group = [*SHARED, "valor"]
    is_refund = F.col("valor_brl") < 0
    known = F.col("nome_estabelecimento") != NO_MERCHANT
    days = (
        lines.filter(is_refund | ((F.col("valor_brl") > 0) & known))
        .groupBy(*SHARED, F.abs("valor_brl").alias("valor"), "data")
        .agg(F.count_if(~is_refund).alias("bought"), F.count_if(is_refund).alias("refunded"))
    )
    so_far = Window.partitionBy(*group).orderBy("data").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = Window.partitionBy(*group).orderBy("data").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    in_order = Window.partitionBy(*group).orderBy("data")
    # Height of the stack after each day: the balance, lifted by what refunds without a purchase took it below zero.
    days = days.withColumn("balance", F.sum(F.col("bought") - F.col("refunded")).over(so_far))
    days = days.withColumn("after", F.col("balance") - F.least(F.lit(0), F.min("balance").over(so_far)))
    days = days.withColumn("before", F.coalesce(F.lag("after").over(in_order), F.lit(0)))
    days = days.withColumn("stays", F.greatest("before", F.min("after").over(to_come)))
    top = F.col("before") + F.col("bought")
    matched = F.least(top, F.col("refunded"))

    def heights(low, high, kind: int) -> DataFrame:
        rows = days.filter(low < high).withColumn("height", F.explode(F.sequence(low + 1, high)))
        return rows.select(*group, "data", "height", F.lit(kind).alias("kind"))

    moves = heights(F.col("stays"), top, 0).unionByName(heights(top - matched, top, 1))
    last = F.lag("data").over(Window.partitionBy(*group, "height").orderBy("data", "kind"))
    found = moves.withColumn("data_compra", last).filter("kind = 1").select(*group, "data", "data_compra")
    unmatched = F.col("refunded") - matched
    alone = days.filter(unmatched > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), unmatched)))
    alone = alone.select(*group, "data", F.lit(None).cast("date").alias("data_compra"))
    return found.unionByName(alone).select(
        *SHARED, F.col("data").alias("data_estorno"), (-F.col("valor")).cast("decimal(12,2)").alias("valor_brl"), "data_compra"
    )

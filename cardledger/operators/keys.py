"""Surrogate keys and key lookups that hold up at scale.

`number_rows` hands out gapless ids without a global single-task window: the
rows are range-partitioned and sorted, every row gets its position inside its
partition, the partition sizes (one row per partition) give each partition its
offset, and a broadcast of those few offsets finishes the ids.

`lookup` swaps natural keys for ids.  A dimension below a checked row count is
broadcast; a larger one is joined by shuffle, with the keys that carry a large
share of the fact rows split over several salted tasks so that no single task
receives a hot key's rows whole.  A missing key part matches a missing key part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import materialize

# Broadcast a dimension only below this many rows.
BROADCAST_ROWS = 2_000_000
# A key is hot when it holds at least this share of the fact rows.
HOT_KEY_SHARE = 0.001
# How many tasks share the rows of one hot key.
SALT_BUCKETS = 32

_LOW_BITS = (1 << 33) - 1


def join_members(rows: DataFrame, members: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on `keys`, where NULL equals NULL, keeping the key columns of `rows` only."""
    renamed = members.withColumnsRenamed({k: f"_member_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_member_{k}")) for k in keys])
    return rows.join(renamed, same, how).drop(*[f"_member_{k}" for k in keys])


def number_rows(df: DataFrame, order_by: Sequence[str], start: int, id_col: str) -> DataFrame:
    """Add `id_col` = start+1 .. start+n, in `order_by` order, computed in parallel."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ordered = materialize(ordered.withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    ident = F.lit(start) + F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return numbered.withColumn(id_col, ident.cast("long")).drop("_pos", "_part", "_offset")


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    id_col: str,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join `dim`'s `id_col` onto `fact` by the natural `keys`.

    The dimension must be unique on `keys`; the row count check is one small
    action on the (already materialised) dimension.
    """
    members = dim.select(*keys, id_col)
    if members.count() <= broadcast_rows:
        return join_members(fact, F.broadcast(members), keys)
    return salted_lookup(fact, members, keys, id_col)


def salted_lookup(fact: DataFrame, members: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Shuffle join that spreads each hot key's fact rows over `SALT_BUCKETS` tasks.

    Hot keys are found exactly by a partial aggregate; there are at most
    1 / HOT_KEY_SHARE of them, so their list is safe to broadcast.  Only their
    dimension rows are copied once per salt value.
    """
    total = fact.count()
    threshold = max(1, int(total * HOT_KEY_SHARE))
    hot = (
        fact.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= threshold)
        .select(*keys, F.lit(True).alias("_hot"))
    )
    hot = materialize(hot)
    tagged = join_members(fact, F.broadcast(hot), keys)
    row_salt = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(SALT_BUCKETS))
    tagged = tagged.withColumn("_salt", F.when(F.col("_hot"), row_salt).otherwise(F.lit(0)))
    spread = (
        join_members(members, F.broadcast(hot), keys)
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .drop("_hot")
    )
    return join_members(tagged, spread, [*keys, "_salt"]).drop("_salt", "_hot")


def with_rows_ahead(
    counts: DataFrame, groups: Sequence[str], order: Sequence[Column], count_col: str, ahead_col: str, total_col: str
) -> DataFrame:
    """Add how many rows of its group come before each row in `order`, and how many the group has.

    `counts` has one row per group and ordering value, which stands for `count_col` rows. They are spread by range
    and summed within each partition. Only a group that reaches over partitions needs the sums of the others, and
    there are fewer such groups than partitions, so these sums are few and broadcast.
    """
    groups = list(groups)
    ordered = counts.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    ordered = materialize(ordered.withColumn("_part", F.spark_partition_id()))
    here = Window.partitionBy("_part", *groups)
    before = here.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("_part", *groups).agg(F.sum(count_col).alias("_size"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    wide = (
        sizes.withColumns(
            {
                "_parts": F.count(F.lit(1)).over(whole),
                "_earlier": F.coalesce(F.sum("_size").over(earlier), F.lit(0)),
                "_whole": F.sum("_size").over(whole),
            }
        )
        .filter("_parts > 1")
        .drop("_parts", "_size")
    )
    placed = ordered.withColumns(
        {"_ahead": F.coalesce(F.sum(count_col).over(before), F.lit(0)), "_size": F.sum(count_col).over(here)}
    )
    placed = join_members(placed, F.broadcast(wide), ["_part", *groups])
    return placed.withColumns(
        {
            ahead_col: F.col("_ahead") + F.coalesce("_earlier", F.lit(0)),
            total_col: F.coalesce("_whole", "_size"),
        }
    ).drop("_part", "_ahead", "_size", "_earlier", "_whole")


def rank_desc(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add `rank_col` = rank() within `group_cols` by `value_col` descending, NULL ranking first.

    Same result as a window partitioned by the groups, without putting a whole group in one task: `df`, written once,
    is reduced to one row per (group, value) with its count, and the rows ahead of each make its rank. The ranks are
    then looked up by (group, value), splitting values shared by very many rows over several tasks.
    """
    groups = list(group_cols)
    missing = F.col(value_col).isNull()
    keyed = materialize(df.withColumns({"_has": ~missing, "_val": F.coalesce(F.col(value_col), F.lit(0))}))
    per_value = keyed.groupBy(*groups, "_has", "_val").agg(F.count(F.lit(1)).alias("_n"))
    placed = with_rows_ahead(per_value, groups, [F.col("_has").asc(), F.col("_val").desc()], "_n", "_before", "_all")
    ranks = placed.select(*groups, "_has", "_val", (F.col("_before") + 1).cast("int").alias(rank_col))
    return lookup(keyed, ranks, [*groups, "_has", "_val"], rank_col, broadcast_rows).drop("_has", "_val")

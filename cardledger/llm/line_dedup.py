"""Removal of boilerplate lines that many sites share, with DataFrame functions only.

The spread of a line over sites is kept as a HyperLogLog sketch per line hash; sketches merge while they aggregate, so a
line that stands in a third of all documents reaches its reducer as one small sketch from each task. Only lines whose
estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tables import light
from cardledger.session import materialize

# Short lines are boilerplate from MIN_SITES sites on, however many sites there are; lines of LONG_WORDS words hardly repeat
# by chance, and FEW_SITES are enough.
MIN_SITES = 4
FEW_SITES = 3
LONG_WORDS = 50
LOG_BUCKETS = 11
ERROR = 3 * 1.04 / 2 ** (LOG_BUCKETS / 2)


def _hashed(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _site() -> Column:
    return F.xxhash64(F.coalesce(F.col("source").cast("string"), F.lit("")))


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line that is not blank: its hash, whether it is long, its site and document."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    long = lambda line: (F.length(line) >= 2 * LONG_WORDS - 1) & (F.size(F.split(F.trim(line), r"\s+")) >= LONG_WORDS)
    each = F.transform(lines, lambda line: F.struct(_hashed(line).alias("line"), long(line).alias("long")))
    return documents.select("doc_id", _site().alias("site"), F.explode(each).alias("each")).select("doc_id", "site", "each.*")


def boilerplate(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that enough sites share: line, first_doc (the least doc_id that has it).

    Enough are ``min_sites``, and FEW_SITES for long lines.
    """
    lines = _lines(documents)
    least = F.when(F.col("long"), min(FEW_SITES, min_sites)).otherwise(min_sites)
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", LOG_BUCKETS).alias("sites"), F.min("doc_id").alias("first_doc"), F.max("long").alias("long"))
    spread = spread.select("line", "first_doc", least.alias("least"), F.hll_sketch_estimate("sites").alias("about"))
    spread = materialize(spread.filter(F.col("about") >= F.col("least") * (1 - ERROR) - 1))
    near = F.col("about") <= F.col("least") * (1 + ERROR) + 1
    exact = lines.join(light(spread.filter(near).select("line")), "line", "left_semi").select("line", "long", "site").distinct()
    exact = exact.groupBy("line", "long").count().filter(F.col("count") >= least).select("line")
    found = spread.select("line", "first_doc")
    return spread.filter(~near).select("line", "first_doc").unionByName(found.join(exact, "line", "left_semi"))


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` (doc_id, text, source, any others) without the lines that ``boilerplate`` finds.

    The document with the least doc_id keeps such a line, so that no text is lost altogether. Lines are compared without
    outer spaces; blank lines stay. A last column, removed_lines, counts what went from each document and takes the place of any of that name. Null texts stay
    null, a null source is a site of its own, and rows without a doc_id stay as they are. Every row is kept.
    """
    lines = _lines(documents)
    common = light(boilerplate(documents, min_sites))
    hits = lines.join(common, "line").filter(F.col("doc_id") > F.col("first_doc"))
    hits = hits.groupBy(F.col("doc_id").alias("hit_doc")).agg(F.collect_set("line").alias("hit_lines"))
    # The columns of a document travel as one, so that no name among them can clash with those made here.
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"))
    joined = rows.join(hits, F.col("document.doc_id") == F.col("hit_doc"), "left")
    whole = F.col("document.text")
    stays = F.filter(F.split(whole, "\n"), lambda line: ~F.array_contains("hit_lines", _hashed(line)) | (F.trim(line) == ""))
    cleaned = F.when(F.col("hit_lines").isNull(), whole).otherwise(F.array_join(stays, "\n"))
    joined = joined.select("document", cleaned.alias("cleaned"))
    count = lambda text: F.coalesce(F.size(F.split(text, "\n")), F.lit(0))
    removed = F.when(F.col("cleaned") == "", F.size(F.filter(F.split(whole, "\n"), lambda line: F.trim(line) != "")))
    removed = removed.otherwise(count(whole) - count(F.col("cleaned"))).cast("long").alias("removed_lines")
    columns = [F.col("cleaned").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns if c != "removed_lines"]
    return joined.select(*columns, removed)

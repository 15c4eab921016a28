"""Cleaned lines written once per session and landing folder, then shared by every job.

Cleaning statement text (trimming, parsing dates and amounts, title-casing
names) is the expensive, CPU-bound part of every report and load.  The first job
on a folder writes the kept lines as typed Parquet under the session's
checkpoint folder, sorted by purchase date within each file so date filters skip
row groups; later jobs scan only the typed columns they use.  The stored copy is
keyed by the folder's path, size and modification time, so new landings
invalidate it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import clean
from cardledger.session import scratch_path, small_methods, small_scans
from cardledger.sources import landing

_STORED: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return (summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime())


def written_once(spark: SparkSession, folder: str, tables: Sequence[str], name: str, write: Callable[[str], object]) -> str:
    """The path where `write` put what it derives from the folder's `tables`, once per session as long as these don't change."""
    sources = [f"{folder.rstrip('/')}/{table}.parquet" for table in tables]
    key = (spark.sparkContext.applicationId, name, *sources, *(_fingerprint(spark, source) for source in sources))
    if key not in _STORED:
        path = scratch_path(spark, name)
        write(path)
        _STORED[key] = path
    return _STORED[key]


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's kept lines (valid date and amount, holder name or not), stored on first use.

    Money and rate keep their wide parsed types so the load's constraint checks
    still see values too large for the warehouse.
    """

    def write(path: str) -> None:
        # The lines are read in here too, since the size of their tasks decides whether they are spread.
        with small_methods(spark), small_scans(spark):
            kept = clean.kept(clean.stage(landing.read_lines(spark, folder))).drop("motivo")
            kept.sortWithinPartitions("data").write.parquet(path)

    return spark.read.parquet(written_once(spark, folder, ["fatura_linhas"], "kept-lines", write))


def loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's loaded lines (kept lines with a holder name) in the warehouse types."""
    kept = kept_lines(spark, folder)
    return clean.narrow_types(kept.filter(kept["nome_titular"].isNotNull())).select(*clean.CLEAN_COLUMNS)

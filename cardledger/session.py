"""Session helpers: where lineage-cutting checkpoints and scratch tables go."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.  Only
    a local session without that setting gets a fresh temporary folder, since a
    machine-local folder would not survive the loss of an executor elsewhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardledger-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the reliable checkpoint folder and read it back.

    Used where two passes must see exactly the same rows (numbering, counts
    against ids); the saved files also cut the lineage, so a lost executor does not
    force the upstream shuffles to run again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint folder for a written table."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run in here have very wide projections generated as several methods.

    The JVM never compiles a method of more than 8000 bytes of bytecode, so one that large is interpreted for every row.
    """
    return _setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def small_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run in here read stored tables in tasks of at most 8 MB, or one row group.

    Statement lines take about 12 bytes each in Parquet, so a task of the usual 128 MB would clean and sort ten million.
    """
    return _setting(spark, "spark.sql.files.maxPartitionBytes", "8MB")


def few_groups(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run, and streams started, in here group into eight partitions, for results of a few rows.

    A stream keeps a state store for each partition, which it writes in every micro-batch, however little it holds.
    """
    return _setting(spark, "spark.sql.shuffle.partitions", "8")

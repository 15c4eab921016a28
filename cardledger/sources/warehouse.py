"""The warehouse on Parquet: typed tables partitioned by load run, published by the log.

Every table is a folder of Parquet files partitioned by ``id_carga`` (the run that
wrote the rows; the fact also by purchase year ``ano``).  A run writes its rows
into its own partitions: its file claims first, which take the run id for good
even if the run stops, and its load log row last; readers keep only partitions of
runs logged as SUCESSO or PARCIAL, which makes a run's tables appear together or
not at all.  This assumes one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas

RUN = "id_carga"

# Extra partition columns per table, after the run id.
PARTITIONS = {"fato_transacao": ("ano",)}

QUARANTINE_TABLE = "linhas_quarentena"
CLAIMS_TABLE = "arquivos_carga"
TOTALS_TABLE = "totais_mensais"

TABLES = dict(schemas.WAREHOUSE_TABLES)
TABLES[QUARANTINE_TABLE] = schemas.QUARANTINE
TABLES[CLAIMS_TABLE] = schemas.FILE_CLAIMS
TABLES[TOTALS_TABLE] = schemas.MONTHLY_TOTALS


def _with_run(schema: T.StructType) -> T.StructType:
    if RUN in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(RUN, T.LongType())])


class Warehouse:
    """A warehouse rooted at one folder (local, HDFS or object storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, table: str) -> bool:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(path)

    def create(self) -> None:
        """Create the six tables empty and typed, if they do not exist yet."""
        for name, schema in TABLES.items():
            if not self._exists(name):
                self.write(name, self.spark.createDataFrame([], schema), run_id=0)

    def write(self, table: str, rows: DataFrame, run_id: int) -> None:
        """Write `rows` as run `run_id`'s partitions of `table`, replacing only those partitions."""
        schema = _with_run(TABLES[table])
        typed = rows.withColumn(RUN, F.lit(run_id).cast("long")).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
        (
            typed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN, *PARTITIONS.get(table, ()))
            .parquet(self.path(table))
        )

    def raw(self, table: str) -> DataFrame:
        """Every row of `table` on disk, published or not."""
        schema = _with_run(TABLES[table])
        if not self._exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def log(self) -> DataFrame:
        return self.raw("meta_carga")

    def published_runs(self, extra_log: DataFrame | None = None) -> list[int]:
        """Ids of runs logged as SUCESSO or PARCIAL (a short list: one id per run)."""
        log = self.log().select(RUN, "status")
        if extra_log is not None:
            log = log.unionByName(extra_log.select(RUN, "status"))
        rows = log.filter(F.col("status").isin(*schemas.PUBLISHED_STATUSES)).select(RUN).distinct().collect()
        return sorted(r[0] for r in rows)

    def published(self, table: str, runs: list[int] | None = None) -> DataFrame:
        """Rows of published runs only; the run filter prunes partitions at the scan."""
        runs = self.published_runs() if runs is None else runs
        return self.raw(table).filter(F.col(RUN).isin(*runs)) if runs else self.raw(table).limit(0)

    def register_views(self, prefix: str = "dw_") -> list[str]:
        """Expose every table's published rows as a temporary view (`dw_fato_transacao`, ...) for SQL."""
        runs = self.published_runs()
        names = []
        for table in TABLES:
            rows = self.log() if table == "meta_carga" else self.published(table, runs)
            rows.createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    def taken_run_ids(self) -> DataFrame:
        """The ids that runs took, whether they were logged or stopped after claiming their files."""
        return self.log().select(RUN).unionByName(self.raw(CLAIMS_TABLE).select(RUN))

"""The landing zone: statement lines, the file manifest and the state of earlier loads.

Each table is read from Parquet under its fixed schema, so nothing is inferred and
text stays text.  Parquet column pruning and filter pushdown apply to every read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas


@dataclass(frozen=True)
class Landing:
    """Landed statement lines and the manifest of the files they came from."""

    lines: DataFrame
    files: DataFrame


@dataclass(frozen=True)
class StoredState:
    """Dimensions and the load log as earlier runs left them."""

    holders: DataFrame
    categories: DataFrame
    merchants: DataFrame
    loads: DataFrame


def _table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed statement line, all ten columns as stored text."""
    return _table(spark, folder, "fatura_linhas", schemas.STATEMENT_LINE)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "fatura_arquivos", schemas.STATEMENT_FILE)


def read_received(spark: SparkSession, folder: str) -> DataFrame:
    """Statement files just received, each with its whole text."""
    return _table(spark, folder, "faturas_recebidas", schemas.RECEIVED_FILE)


def read_landing(spark: SparkSession, folder: str) -> Landing:
    return Landing(read_lines(spark, folder), read_files(spark, folder))


def read_stored_state(spark: SparkSession, folder: str) -> StoredState:
    return StoredState(
        holders=_table(spark, folder, "titulares_existentes", schemas.STORED_HOLDERS),
        categories=_table(spark, folder, "categorias_existentes", schemas.STORED_CATEGORIES),
        merchants=_table(spark, folder, "estabelecimentos_existentes", schemas.STORED_MERCHANTS),
        loads=_table(spark, folder, "cargas_anteriores", schemas.LOAD_LOG),
    )


def scan_statements(lines: DataFrame) -> DataFrame:
    """The landed lines exactly as stored; an empty landing zone is an error."""
    if lines.isEmpty():
        raise FileNotFoundError("no statement line has landed")
    return lines.select(*schemas.STATEMENT_LINE.fieldNames())


def source_lineage(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Raw line count per manifest file, 0 for a file without lines.

    Lines are counted per file first (a partial aggregate per task, so a very
    large file never reaches one task whole) and only the per-file counts meet the
    manifest.
    """
    counts = lines.groupBy("arquivo_origem").agg(F.count(F.lit(1)).alias("qtd_linhas"))
    return (
        files.select(F.col("arquivo").alias("arquivo_origem"))
        .join(counts, "arquivo_origem", "left")
        .select("arquivo_origem", F.coalesce("qtd_linhas", F.lit(0)).cast("long").alias("qtd_linhas"))
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Per file: is its header the nine standard names in order, or in any order?

    The header is split on ';' without trimming and names compare exactly.
    """
    fields = F.split(F.col("cabecalho"), ";", -1)
    standard = F.array(*[F.lit(h) for h in schemas.STATEMENT_HEADERS])
    same_set = (F.size(fields) == len(schemas.STATEMENT_HEADERS)) & (
        F.size(F.array_distinct(fields)) == len(schemas.STATEMENT_HEADERS)
    ) & (F.size(F.array_except(fields, standard)) == 0)
    return files.select(
        "arquivo",
        (F.coalesce(fields == standard, F.lit(False))).alias("ordem_padrao"),
        F.coalesce(same_set, F.lit(False)).alias("cabecalho_valido"),
    )

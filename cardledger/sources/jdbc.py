"""Export of the warehouse tables to a relational database over JDBC, and reading results back.

The caller supplies the JDBC URL, the driver class and credentials; nothing is
hard-coded.  Writes go in batches from every partition in parallel; reads can be
split over a numeric column so they too run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.plans import load
from cardledger.sources.warehouse import Warehouse

EXPORTED = ("dim_data", "dim_titular", "dim_categoria", "dim_estabelecimento", "fato_transacao", "meta_carga")


def export_tables(warehouse: Warehouse, url: str, properties: dict[str, str], schema: str = "dw", batch_size: int = 10_000) -> None:
    """Write every published table to `<schema>.<table>`, replacing what is there."""
    runs = warehouse.published_runs()
    for table in EXPORTED:
        df = warehouse.log() if table == "meta_carga" else warehouse.published(table, runs)
        (
            df.write.mode("overwrite")
            .option("batchsize", batch_size)
            .jdbc(url, f"{schema}.{table}", properties=properties)
        )


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str],
    split_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Run `query` in the database and read its rows, split over `split_column` when given."""
    table = f"({query}) AS q"
    if split_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    low, high = bounds if bounds is not None else (0, 0)
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=low, upperBound=high, numPartitions=partitions, properties=properties
    )


def facts_with_keys(warehouse: Warehouse) -> DataFrame:
    """The published facts with natural keys, as exported for reporting tools."""
    return load.published_facts(warehouse)

"""Storage round trip of loaded lines: partitioned Parquet out, the same rows and types back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions import calendar as cal

# The stored layout of loaded lines, with the partition columns last.
LOADED_LINE = T.StructType(
    [
        T.StructField("data", T.DateType()),
        T.StructField("nome_titular", T.StringType()),
        T.StructField("final_cartao", T.StringType()),
        T.StructField("nome_categoria", T.StringType()),
        T.StructField("nome_estabelecimento", T.StringType()),
        T.StructField("valor_brl", T.DecimalType(12, 2)),
        T.StructField("valor_usd", T.DecimalType(12, 2)),
        T.StructField("cotacao", T.DecimalType(10, 4)),
        T.StructField("parcela_texto", T.StringType()),
        T.StructField("num_parcela", T.ShortType()),
        T.StructField("total_parcelas", T.ShortType()),
        T.StructField("arquivo_origem", T.StringType()),
        T.StructField("id_carga", T.LongType()),
        T.StructField("ano", T.ShortType()),
    ]
)


def write_and_read(lines: DataFrame, path: str, run_id: int) -> DataFrame:
    """Write `lines` partitioned by run and purchase year, then scan them back from `path`.

    The read uses the declared schema, so partition columns come back with their
    written types instead of inferred ones.
    """
    typed = lines.withColumns(
        {"id_carga": F.lit(run_id).cast("long"), "ano": cal.year(F.col("data"))}
    ).select(*[F.col(f.name).cast(f.dataType) for f in LOADED_LINE.fields])
    typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "id_carga", "ano"
    ).parquet(path)
    back = lines.sparkSession.read.schema(LOADED_LINE).parquet(path)
    return back.select(*[f.name for f in LOADED_LINE.fields if f.name not in ("id_carga", "ano")])

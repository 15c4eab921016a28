"""Purchases paid in instalments: what is still to be billed, and how each one was billed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions import money as M

CARD = ("nome_titular", "final_cartao")


def upcoming_installments(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Instalments still to come per card and month, going by each account's latest statement.

    A line 'k/n' has n - k instalments of its amount to come, one in each month after the statement's. Lines of
    one file, card and number of instalments to come are added up before they meet the manifest.
    """
    latest = files.groupBy("id_conta").agg(F.max("data_fechamento").alias("data_fechamento"))
    latest = files.join(latest, ["id_conta", "data_fechamento"]).select(F.col("arquivo").alias("arquivo_origem"), "data_fechamento")
    ahead = (F.col("total_parcelas") - F.col("num_parcela")).cast("int")
    open_lines = lines.filter(M.is_purchase(F.col("valor_brl")) & (ahead > 0))
    billed = open_lines.groupBy("arquivo_origem", *CARD, ahead.alias("ahead")).agg(
        F.count(F.lit(1)).alias("qtd"), F.sum("valor_brl").alias("total")
    )
    month = F.add_months(F.trunc("data_fechamento", "month"), F.col("step"))
    return (
        billed.join(latest, "arquivo_origem")
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.col("ahead"))))
        .groupBy(*CARD, F.date_format(month, "yyyy-MM").alias("ano_mes"))
        .agg(F.sum("qtd").alias("qtd_parcelas"), F.sum("total").cast(M.MONEY).alias("total_brl"))
    )


def installment_plans(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each purchase in instalments across its account's statements, with those billed twice or never.

    A plan is an account's lines of one card, merchant, purchase date and number of instalments. Its lowest
    instalment, k, dates the others: instalment j is due j - k months after the first statement that bills k. An
    instalment on no line is missing if the account has a statement that closes in the month it is due.
    """
    number = F.col("num_parcela")
    month = (F.year("data_fechamento") * 12 + F.month("data_fechamento")).alias("mes")
    statements = files.select(F.col("arquivo").alias("arquivo_origem"), "id_conta", month)
    plan = [*CARD, "nome_estabelecimento", "data", "total_parcelas"]
    billed = (
        lines.filter(M.is_purchase(F.col("valor_brl")) & number.between(1, F.col("total_parcelas")))
        .groupBy("arquivo_origem", *plan, "num_parcela")
        .agg(F.count(F.lit(1)).alias("qtd"), F.sum("valor_brl").alias("total"))
        .join(statements, "arquivo_origem")
        .groupBy("id_conta", *plan, "num_parcela")
        .agg(F.sum("qtd").alias("qtd"), F.sum("total").alias("total"), F.min("mes").alias("mes"))
    )
    plans = billed.groupBy("id_conta", *plan).agg(
        F.count(F.lit(1)).alias("qtd_parcelas"),
        F.sum("total").cast(M.MONEY).alias("total_brl"),
        F.sort_array(F.collect_list(number)).alias("billed"),
        F.sort_array(F.collect_list(F.when(F.col("qtd") > 1, number))).alias("parcelas_repetidas"),
        F.min(F.struct("num_parcela", "mes")).alias("first"),
    )
    months = statements.groupBy("id_conta").agg(F.collect_set("mes").alias("months"))
    due = lambda j: F.col("first.mes") + j - F.col("first.num_parcela")
    every = F.sequence(F.lit(1).cast("smallint"), F.col("total_parcelas"))
    missing = F.filter(F.array_except(every, "billed"), lambda j: F.array_contains("months", due(j)))
    return plans.join(months, "id_conta").select(
        "id_conta", *plan, "qtd_parcelas", "total_brl", "parcelas_repetidas", missing.alias("parcelas_faltantes")
    )

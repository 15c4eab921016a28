"""Report plans stay on built-in expressions: no Python UDF, no cartesian product, pruned scans."""

import os

import pytest

from cardledger.operators import clean
from cardledger.plans import reports
from cardledger.sources import landing

REPORTS = [
    "spend_by_card", "top_categories", "monthly_totals", "month_over_month", "card_kpis",
    "holder_monthly_rank", "top_merchants", "payment_type_mix", "executive_summary", "fx_monthly_rates",
]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, data_dir, name):
    lines = clean.loaded_lines(landing.read_lines(spark, os.path.join(data_dir, "sf0.001")))
    plan = getattr(reports, name)(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_the_columns_used(spark, data_dir):
    lines = clean.loaded_lines(landing.read_lines(spark, os.path.join(data_dir, "sf0.001")))
    plan = reports.refunds_by_category(lines)._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "descricao" not in read and "valor_usd_str" not in read and "parcela_texto" not in read


def test_approximate_distinct_counts_lie_within_five_percent(spark, data_dir):
    from pyspark.sql import functions as F

    lines = clean.loaded_lines(landing.read_lines(spark, os.path.join(data_dir, "sf0.01")))
    exact = lines.agg(
        F.count_distinct(F.struct("nome_titular", "final_cartao")).alias("cartoes"),
        F.count_distinct("nome_titular").alias("titulares"),
        F.count_distinct("nome_categoria").alias("categorias"),
        F.count_distinct("nome_estabelecimento").alias("estabelecimentos"),
    ).first().asDict()
    for row in reports.approx_distinct_counts(lines).collect():
        assert abs(row.estimativa - exact[row.medida]) <= 0.05 * exact[row.medida]

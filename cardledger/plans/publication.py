"""The standing reports, made from a published load and published together.

Every run's reports have a folder of their own under the warehouse, and a row for each report in the index is written last.
Readers take the latest run of the index, so they see the reports of one run, all of them, at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import quality
from cardledger.plans import load, reports
from cardledger.sources.landing import StoredState
from cardledger.sources.warehouse import RUN, Warehouse

# Reports over the loaded lines, in the order of the standing list.
LINE_REPORTS: tuple[Callable[[DataFrame], DataFrame], ...] = (
    reports.check_source_files,
    reports.check_refunds,
    reports.spend_by_card,
    reports.spend_by_card_month,
    reports.top_categories,
    reports.category_by_card,
    reports.monthly_totals,
    reports.month_over_month,
    reports.card_kpis,
    reports.holder_monthly_rank,
    reports.top_merchants,
    reports.merchant_by_holder,
    reports.payment_type_mix,
    reports.installments_by_holder,
    reports.spend_by_weekday,
    reports.weekend_vs_weekday,
    reports.refunds_by_card,
    reports.refunds_by_category,
    reports.refund_impact_monthly,
    reports.fx_transactions,
    reports.fx_monthly_rates,
    reports.executive_summary,
)

INDEX = "relatorios"
INDEX_SCHEMA = "relatorio string, linhas bigint, id_carga bigint"


def _folder(warehouse: Warehouse, run_id: int, name: str) -> str:
    return f"{warehouse.root}/relatorios_por_carga/{run_id}/{name}"


def publish_reports(spark: SparkSession, warehouse: Warehouse, state: StoredState, run_id: int) -> DataFrame:
    """Make every standing report from the facts of published run `run_id`: relatorio, linhas (its number of rows).

    The facts meet their dimensions once and are stored for all reports.
    """
    fact = warehouse.published("fato_transacao", [run_id])
    lines = load.stage_table(load.published_facts(warehouse, state).filter(F.col(RUN) == run_id), "published-lines")
    stored = load.stored_dimensions(state, warehouse)
    tables = (stored["dates"], stored["holders"], stored["categories"], stored["merchants"], fact)
    made = {"check_row_counts": quality.check_row_counts(*tables), "check_orphan_keys": quality.check_orphan_keys(*tables)}
    made |= {report.__name__: report(lines) for report in LINE_REPORTS}
    counts = []
    for name, report in made.items():
        report.write.mode("overwrite").parquet(_folder(warehouse, run_id, name))
        counts.append((name, spark.read.schema(report.schema).parquet(_folder(warehouse, run_id, name)).count(), run_id))
    index = spark.createDataFrame(counts, INDEX_SCHEMA)
    index.coalesce(1).write.mode("append").parquet(warehouse.path(INDEX))
    return index.drop(RUN)


def published_report(warehouse: Warehouse, name: str) -> DataFrame:
    """A report as last published."""
    index = warehouse.spark.read.schema(INDEX_SCHEMA).parquet(warehouse.path(INDEX))
    latest = index.agg(F.max(RUN)).first()[0]
    return warehouse.spark.read.parquet(_folder(warehouse, latest, name))


def reports_of(spark: SparkSession, result: load.LoadResult, warehouse: Warehouse, state: StoredState) -> DataFrame:
    """The reports of a finished load; none, and those of earlier runs stay, if it published nothing."""
    if result.status not in schemas.PUBLISHED_STATUSES:
        return spark.createDataFrame([], "relatorio string, linhas bigint")
    return publish_reports(spark, warehouse, state, result.run_id)

"""Received files, repaired lines and published reports on a small warehouse; holders and merchants are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cardledger.functions import cleaning as C
from cardledger.plans import load, publication, reports
from cardledger.session import scratch_path
from cardledger.sources.warehouse import Warehouse
from tests.statements import HEADER, landed

STORED = [
    "1/3/2025;ANA;1;Casa;LOJA;Única;0;0;100", "2/4/2025;ANA;1;Casa;LOJA;Única;0;0;-10",
    "2025-04-03;ANA;1;Casa;LOJA;Única;0;0;R$ 1.234,50", "x;ANA;1;Casa;LOJA;Única;0;0;1", "1/3/2025;;1;Casa;LOJA;Única;0;0;7",
]


@pytest.fixture()
def warehouse(spark):
    """A warehouse with one published run over one file."""
    house = Warehouse(spark, scratch_path(spark, "warehouse"))
    files = spark.createDataFrame([("Fatura_a.csv", HEADER, None)], "arquivo string, cabecalho string, id_carga long")
    load.run_load(spark, landed(spark, STORED, "Fatura_a.csv"), files, load.empty_state(spark), house)
    return house


def test_dates_and_amounts_are_read_in_more_forms(spark):
    read = lambda values, fn: [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(fn(F.col("v"))).collect()]
    assert read(["5/3/25", "2025-03-05", "2025-3-5", "31/2/25", "2025-02-31", "5/3/2025", "0000-01-01", None], C.parse_any_date) == [
        dt.date(2025, 3, 5), dt.date(2025, 3, 5), None, None, None, dt.date(2025, 3, 5), None, None,
    ]
    texts = ["1.234,56", "1,234.56", "R$ -1.234,50", "R$\u00a010", "1.234.567", "1.234.567,8", "12.34,5", "1,234", "R$", "US$ 1", "1.234,", "-R$ 5", None]
    assert read(texts, C.any_number_text) == ["1234.56", "1234.56", "-1234.50", "10", None, "1234567.8", None, "1.234", None, None, None, None, None]


def test_reports_are_published_together_from_the_warehouse(spark, warehouse):
    state, run = load.empty_state(spark), warehouse.published_runs()[-1]
    counts = {r.relatorio: r.linhas for r in publication.publish_reports(spark, warehouse, state, run).collect()}
    assert len(counts) == 24 and counts["fx_transactions"] == 0 and counts["spend_by_card"] == 1 and counts["check_orphan_keys"] == 4
    lines = load.published_facts(warehouse)
    assert publication.published_report(warehouse, "executive_summary").collect() == reports.executive_summary(lines).collect()
    failed = load.LoadResult(run + 1, "ERRO", None, [], None)
    assert publication.reports_of(spark, failed, warehouse, state).count() == 0
    assert publication.published_report(warehouse, "monthly_totals").count() == 2

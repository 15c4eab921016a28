"""End to end on two small statement files: read, clean, load, report, reload."""

import datetime as dt
import os

import pytest

from cardledger import schemas
from cardledger.plans import load
from cardledger.sources import landing
from cardledger.sources.warehouse import Warehouse
from tests import statements

NOW = dt.datetime(2025, 6, 1, 12, 0, 0)


def empty_state(spark):
    return landing.StoredState(
        holders=spark.createDataFrame([], schemas.STORED_HOLDERS),
        categories=spark.createDataFrame([], schemas.STORED_CATEGORIES),
        merchants=spark.createDataFrame([], schemas.STORED_MERCHANTS),
        loads=spark.createDataFrame([], schemas.LOAD_LOG),
    )


def test_statement_folder_pipeline_and_safe_rerun(spark, scratch):
    folder = os.path.join(scratch, "landing")
    statements.write_golden(folder)
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    first = load.run_statement_folder(spark, folder, warehouse, now=NOW)
    assert first.status == "SUCESSO" and first.audit.registros_cargados == 8
    again = load.run_statement_folder(spark, folder, warehouse, incremental=True, now=NOW)
    assert again.per_file.count() == 0
    assert warehouse.published("fato_transacao").count() == 8

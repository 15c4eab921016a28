"""Each job with a DuckDB statement gives the same rows as that statement (sf0.01 and the odd copy)."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from cardledger.plans import jobs
from cardledger.plans import sql as oracle

TABLES = ("fatura_linhas", "fatura_arquivos", "titulares_existentes", "categorias_existentes",
          "estabelecimentos_existentes", "cargas_anteriores")


def normal(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, list):
        return tuple(map(normal, value))
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", oracle.names())
def test_job_matches_its_statement(spark, duck, folder, name):
    expected = rows_of(duck.execute(oracle.statement(name)).fetchall())
    df = getattr(jobs, name)(spark, folder)
    got = rows_of(df.collect())
    assert len(got) == len(expected)
    assert got == expected

"""Load runs on the landing tables: upserts, audit, incremental resumption, failed loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import clean
from cardledger.operators import dimensions as D
from cardledger.plans import jobs, load, reports
from cardledger.sources import landing
from cardledger.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_holder_upsert_keeps_ids_and_numbers_new_cards_without_gaps(spark, folder):
    stored = landing.read_stored_state(spark, folder).holders
    out = jobs.dim_holder_upsert(spark, folder)
    before = {(r.nome_titular, r.final_cartao): r.id_titular for r in stored.collect()}
    after = {(r.nome_titular, r.final_cartao): (r.id_titular, r.novo) for r in out.collect()}
    assert all(after[k] == (v, False) for k, v in before.items())
    new_ids = sorted(i for i, novo in after.values() if novo)
    top = max(before.values())
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    members = D.holder_members(clean.kept(clean.stage(landing.read_lines(spark, folder)))).count()
    assert len(after) == len(before) + len([k for k in after if k not in before])
    assert len([k for k in after if k not in before]) <= members


def test_merchant_upsert_keeps_stored_gaps(spark, folder):
    stored = {r.nome_estabelecimento: r.id_estabelecimento for r in landing.read_stored_state(spark, folder).merchants.collect()}
    out = {r.nome_estabelecimento: (r.id_estabelecimento, r.novo) for r in jobs.dim_merchant_upsert(spark, folder).collect()}
    assert all(out[k] == (v, False) for k, v in stored.items())
    new_ids = sorted(i for i, novo in out.values() if novo)
    assert new_ids == list(range(max(stored.values()) + 1, max(stored.values()) + 1 + len(new_ids)))


def test_full_load_audit_and_counts(spark, folder):
    audit = jobs.load_audit(spark, folder).first()
    kept = clean.clean_transactions(landing.read_lines(spark, folder))
    read = kept.count()
    rejected = kept.filter(F.col("nome_titular").isNull()).count()
    runs = landing.read_stored_state(spark, folder).loads.agg(F.max("id_carga")).first()[0]
    files = landing.read_files(spark, folder).agg(F.max("id_carga")).first()[0]
    assert audit.id_carga > max(runs, files or 0)
    assert (audit.registros_lidos, audit.registros_rejeitados, audit.registros_cargados) == (read, rejected, read - rejected)
    assert audit.status == ("PARCIAL" if rejected else "SUCESSO")
    assert audit.observacao is None


def test_checks_after_load(spark, folder):
    assert jobs.constraint_violations(spark, folder).count() == 0
    assert {r.verificacao: r.ocorrencias for r in jobs.check_orphan_keys(spark, folder).collect()} == {
        "FK id_data órfã": 0, "FK id_titular órfã": 0, "FK id_categoria órfã": 0, "FK id_estabelecimento órfã": 0,
    }
    counts = {r.tabela: r.total for r in jobs.check_row_counts(spark, folder).collect()}
    loaded = clean.loaded_lines(landing.read_lines(spark, folder)).count()
    assert counts["fato_transacao"] == loaded


def test_dimensions_of_a_load_are_stored_before_they_are_used(spark, folder):
    state = landing.read_stored_state(spark, folder)
    kept = clean.kept(clean.stage(landing.read_lines(spark, folder)))
    star = load.build_star(kept, load.stored_dimensions(state, None), 1, 0, dt.datetime(2025, 1, 1))
    for table in (star.dates, star.holders, star.categories, star.merchants):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Union" not in plan


def test_incremental_load_resumes_and_then_loads_nothing(spark, folder, scratch):
    land = landing.read_landing(spark, folder)
    state = landing.read_stored_state(spark, folder)
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    first = load.run_load(spark, land.lines, land.files, state, warehouse, incremental=True)
    published = state.loads.filter(F.col("status").isin("SUCESSO", "PARCIAL")).select("id_carga")
    skipped = land.files.join(published, "id_carga", "left_semi").select("arquivo")
    loaded_files = {r.arquivo for r in first.per_file.collect()}
    assert loaded_files.isdisjoint({r.arquivo for r in skipped.collect()})
    assert len(loaded_files) == land.files.count() - skipped.count()
    second = load.run_load(spark, land.lines, land.files, state, warehouse, incremental=True)
    assert second.per_file.count() == 0
    facts = warehouse.published("fato_transacao")
    assert facts.count() == sum(r.registros_cargados for r in first.per_file.collect())


def test_odd_rows_fail_the_load_and_publish_nothing(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd folder")
    land = landing.read_landing(spark, folder)
    state = landing.read_stored_state(spark, folder)
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    violations = {(r.tabela, r.coluna, r.regra) for r in jobs.constraint_violations(spark, folder).collect()}
    assert violations == {("dim_titular", "final_cartao", "not_null")}
    result = load.run_load(spark, land.lines, land.files, state, warehouse)
    assert result.status == "ERRO"
    assert warehouse.published("fato_transacao").count() == 0


def small_landing(spark, name, rows):
    """Landed lines and manifest of one file; the holders and merchants are made up for the test."""
    lines = spark.createDataFrame([(name, *row.split(";")) for row in rows], schemas.STATEMENT_LINE)
    files = spark.createDataFrame([(name, ";".join(schemas.STATEMENT_HEADERS), None)], "arquivo string, cabecalho string, id_carga long")
    return lines, files


def test_a_stopped_run_is_never_published(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    state = load.empty_state(spark)
    first = small_landing(spark, "Fatura_a.csv", ["1/2/2023;ANA;1;c;LOJA A;1/2;0;0;10", "1/2/2024;ANA;1;c;LOJA B;1/2;0;0;10"])
    second = small_landing(spark, "Fatura_b.csv", ["1/2/2025;RUI;2;c;LOJA C;1/2;0;0;20", "x;RUI;2;c;LOJA C;1/2;0;0;20"])
    write = Warehouse.write

    def stop_before_the_log(self, table, rows, run_id):
        if table == "meta_carga":
            raise KeyboardInterrupt
        write(self, table, rows, run_id)

    monkeypatch.setattr(Warehouse, "write", stop_before_the_log)
    with pytest.raises(KeyboardInterrupt):
        load.run_load(spark, *first, state, warehouse)
    monkeypatch.undo()
    result = load.run_load(spark, *second, state, warehouse)
    assert result.dropped == {"data_invalida": 1, "valor_invalido": 0}
    assert [r.arquivo_origem for r in warehouse.published("fato_transacao").collect()] == ["Fatura_b.csv"]
    assert [r.nome_titular for r in warehouse.published("dim_titular").collect()] == ["Rui"]


def test_an_amount_beyond_every_type_fails_the_load(spark, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    landed = small_landing(spark, "Fatura_a.csv", ["1/2/2023;ANA;1;c;LOJA A;1/2;0;0;1e40"])
    result = load.run_load(spark, *landed, load.empty_state(spark), warehouse)
    assert result.status == "ERRO" and "valor_brl numeric" in result.audit.observacao


def test_the_log_holds_counts_beyond_32_bits(spark, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    row = (1, "ETL_FULL", 3_000_000_000, 3_000_000_000, 0, None, None, "SUCESSO", None)
    warehouse.write("meta_carga", spark.createDataFrame([row], schemas.LOAD_LOG), 1)
    assert warehouse.log().first().registros_lidos == 3_000_000_000


def test_rejected_lines_come_from_the_quarantine(spark, folder):
    kept = clean.clean_transactions(landing.read_lines(spark, folder)).filter("nome_titular IS NULL")
    rejects = jobs.fact_rejects(spark, folder)
    columns = rejects.columns[:-1]
    assert sorted(map(str, rejects.drop("motivo").collect())) == sorted(map(str, kept.select(*columns).collect()))
    assert {r.motivo for r in rejects.select("motivo").distinct().collect()} <= {"titular_ausente"}


def test_an_instalment_too_large_fails_the_load_but_no_report(spark, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    landed = small_landing(spark, "Fatura_a.csv", ["1/2/2023;ANA;1;c;LOJA A;1/99999;0;0;10", "1/2/2023;ANA;1;c;LOJA A;99999999999/2;0;0;5"])
    result = load.run_load(spark, *landed, load.empty_state(spark), warehouse)
    assert result.status == "ERRO" and "num_parcela numeric x1" in result.audit.observacao and "total_parcelas numeric x1" in result.audit.observacao
    assert [(r.nome_categoria, r.total_compras_brl) for r in reports.top_categories(clean.loaded_lines(landed[0])).collect()] == [("c", 15)]


def test_a_run_that_breaks_leaves_its_error_in_the_log(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    landed = small_landing(spark, "Fatura_a.csv", ["1/2/2023;ANA;1;c;LOJA A;1/2;0;0;10"])

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(load, "_publish", fail)
    with pytest.raises(OSError, match="disk full"):
        load.run_load(spark, *landed, load.empty_state(spark), warehouse)
    monkeypatch.undo()
    row = warehouse.log().first()
    assert (row.status, row.registros_lidos, row.registros_cargados, row.observacao) == ("ERRO", 0, 0, "disk full")
    assert load.run_load(spark, *landed, load.empty_state(spark), warehouse).run_id == row.id_carga + 1

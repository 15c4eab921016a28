"""Runnable jobs: each takes a session and the folder of the landing tables.

These are the entry points a scheduler calls.  A job reads the landed statement
lines (and, where it needs them, the manifest and the stored warehouse state)
from ``<folder>/<table>.parquet`` and returns a lazy DataFrame.  Jobs that write
(loads, round trips, streams) put their tables in a new folder under the
session's checkpoint folder unless a location is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import clean, facts
from cardledger.operators import dimensions as D
from cardledger.plans import dashboard, history, insights, instalments, load, publication, received, refunds, repair, reports, views
from cardledger.session import scratch_path
from cardledger.sources import landing, roundtrip, staging, statement_files
from cardledger.sources.warehouse import QUARANTINE_TABLE, TABLES, Warehouse


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's loaded lines, cleaned once per session and shared by the reports."""
    return staging.loaded_lines(spark, folder)


# Cleaning steps, one row per landed line.


def clean_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return clean.null_token_view(landing.read_lines(spark, folder))


def clean_trim(spark: SparkSession, folder: str) -> DataFrame:
    return clean.trim_view(landing.read_lines(spark, folder))


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    return clean.date_view(landing.read_lines(spark, folder))


def clean_holder_names(spark: SparkSession, folder: str) -> DataFrame:
    return clean.holder_name_view(landing.read_lines(spark, folder))


def clean_card_suffix(spark: SparkSession, folder: str) -> DataFrame:
    return clean.card_suffix_view(landing.read_lines(spark, folder))


def clean_default_labels(spark: SparkSession, folder: str) -> DataFrame:
    return clean.default_label_view(landing.read_lines(spark, folder))


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.amount_view(landing.read_lines(spark, folder))


def clean_fx_zero(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fx_zero_view(landing.read_lines(spark, folder))


def clean_installments(spark: SparkSession, folder: str) -> DataFrame:
    return clean.instalment_view(landing.read_lines(spark, folder))


def clean_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantines every line that yields no fact and counts those with a bad date or amount."""
    return clean.reject_counts(quarantine_lines(spark, folder))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_transactions(landing.read_lines(spark, folder))


# Landing zone.


def scan_statements(spark: SparkSession, folder: str) -> DataFrame:
    return landing.scan_statements(landing.read_lines(spark, folder))


def source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    land = landing.read_landing(spark, folder)
    return landing.source_lineage(land.lines, land.files)


def align_statements(spark: SparkSession, folder: str) -> DataFrame:
    return landing.check_headers(landing.read_files(spark, folder))


def received_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the statement files just received and returns their cleaned lines, columns matched by header name."""
    landed = scratch_path(spark, "received")
    statement_files.land_files(landing.read_received(spark, folder), landed)
    return clean.clean_transactions(statement_files.read_statement_files(spark, landed))


# Reports over the loaded lines.


def check_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.check_refunds(_loaded(spark, folder))


def check_source_files(spark: SparkSession, folder: str) -> DataFrame:
    return reports.check_source_files(_loaded(spark, folder))


def spend_by_card(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_card(_loaded(spark, folder))


def spend_by_card_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_card_month(_loaded(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories(_loaded(spark, folder))


def category_by_card(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_by_card(_loaded(spark, folder))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_totals(_loaded(spark, folder))


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_over_month(_loaded(spark, folder))


def card_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.card_kpis(_loaded(spark, folder))


def holder_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holder_monthly_rank(_loaded(spark, folder))


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_merchants(_loaded(spark, folder))


def merchant_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merchant_by_holder(_loaded(spark, folder))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_type_mix(_loaded(spark, folder))


def installments_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    return reports.installments_by_holder(_loaded(spark, folder))


def spend_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_weekday(_loaded(spark, folder))


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekend_vs_weekday(_loaded(spark, folder))


def refunds_by_card(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refunds_by_card(_loaded(spark, folder))


def refunds_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refunds_by_category(_loaded(spark, folder))


def refund_impact_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refund_impact_monthly(_loaded(spark, folder))


def fx_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fx_transactions(_loaded(spark, folder))


def fx_monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fx_monthly_rates(_loaded(spark, folder))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.executive_summary(_loaded(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_counts(_loaded(spark, folder))


# Findings on cards and merchants.


def recurring_charges(spark: SparkSession, folder: str) -> DataFrame:
    return insights.recurring_charges(_loaded(spark, folder))


def unify_cards(spark: SparkSession, folder: str) -> DataFrame:
    return insights.unify_cards(_loaded(spark, folder))


def suggest_categories(spark: SparkSession, folder: str) -> DataFrame:
    return insights.suggest_categories(_loaded(spark, folder))


def unusual_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return insights.unusual_purchases(_loaded(spark, folder))


def compare_periods(
    spark: SparkSession,
    folder: str,
    date_from: dt.date = dt.date(2025, 9, 1),
    date_to: dt.date = dt.date(2025, 11, 30),
    categories: tuple[str, ...] = ("Supermercado", "Restaurante", "Farmácia"),
) -> DataFrame:
    """Everyday purchases of all stored cards in a period (by default autumn 2025) against as many days before."""
    cards = views.list_cards(landing.read_stored_state(spark, folder).holders)
    return insights.compare_periods(_loaded(spark, folder), date_from, date_to, categories, cards)


def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return refunds.match_refunds(_loaded(spark, folder))


def upcoming_installments(spark: SparkSession, folder: str) -> DataFrame:
    return instalments.upcoming_installments(_loaded(spark, folder), landing.read_files(spark, folder))


def installment_plans(spark: SparkSession, folder: str) -> DataFrame:
    return instalments.installment_plans(_loaded(spark, folder), landing.read_files(spark, folder))


# Dimensions, facts and checks of one load, computed without publishing.


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return staging.kept_lines(spark, folder)


def _stored(spark: SparkSession, folder: str) -> dict:
    return load.stored_dimensions(landing.read_stored_state(spark, folder), None)


def _star(spark: SparkSession, folder: str) -> load.Star:
    land = landing.read_landing(spark, folder)
    state = landing.read_stored_state(spark, folder)
    run_id = load.next_run_id(land.files, state, None)
    return load.build_star(_kept(spark, folder), load.stored_dimensions(state, None), run_id, 0, dt.datetime.now())


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return D.dim_date(_kept(spark, folder)).drop("novo")


def dim_holder(spark: SparkSession, folder: str) -> DataFrame:
    return D.holder_members(_kept(spark, folder))


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return D.category_members(_kept(spark, folder))


def dim_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return D.merchant_members(_kept(spark, folder))


def dim_holder_upsert(spark: SparkSession, folder: str) -> DataFrame:
    stored = _stored(spark, folder)["holders"]
    return D.upsert(stored, D.holder_members(_kept(spark, folder)), D.HOLDER_KEY, "id_titular")


def dim_category_upsert(spark: SparkSession, folder: str) -> DataFrame:
    stored = _stored(spark, folder)["categories"]
    return D.upsert(stored, D.category_members(_kept(spark, folder)), D.CATEGORY_KEY, "id_categoria")


def dim_merchant_upsert(spark: SparkSession, folder: str) -> DataFrame:
    stored = _stored(spark, folder)["merchants"]
    return D.upsert(stored, D.merchant_members(_kept(spark, folder)), D.MERCHANT_KEY, "id_estabelecimento")


def list_cards(spark: SparkSession, folder: str) -> DataFrame:
    return views.list_cards(dim_holder_upsert(spark, folder))


def list_categories(spark: SparkSession, folder: str) -> DataFrame:
    return views.list_categories(dim_category_upsert(spark, folder))


def fact_resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    return clean.narrow_types(_star(spark, folder).resolved).select(
        "data",
        "nome_titular",
        "final_cartao",
        "nome_categoria",
        "nome_estabelecimento",
        "valor_brl",
        "id_data",
        "id_titular",
        "id_categoria",
        "id_estabelecimento",
    )


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantines every line that yields no fact and returns those without a holder, cleaned."""
    return clean.without_holder(quarantine_lines(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return load.star_violations(_star(spark, folder))


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return load.star_row_counts(_star(spark, folder))


def check_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    return load.star_orphans(_star(spark, folder))


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every line that yields no fact to the quarantine table and reads it back.

    The lines are written as their own run's partition of a new warehouse's
    quarantine table; a full load writes the same rows as part of its run.
    """
    land = landing.read_landing(spark, folder)
    state = landing.read_stored_state(spark, folder)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    run_id = load.next_run_id(land.files, state, warehouse)
    warehouse.write(QUARANTINE_TABLE, clean.quarantine(land.lines), run_id)
    return warehouse.raw(QUARANTINE_TABLE).filter(F.col("id_carga") == run_id).drop("id_carga")


# Load runs into a new warehouse folder on top of the stored state.


def _full_load(spark: SparkSession, folder: str, root: str | None = None, record_violations: bool = False):
    land = landing.read_landing(spark, folder)
    state = landing.read_stored_state(spark, folder)
    warehouse = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    return warehouse, load.run_load(
        spark, land.lines, land.files, state, warehouse, kept=_kept(spark, folder), record_violations=record_violations
    )


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    _, result = _full_load(spark, folder)
    return load.result_tables(spark, result)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    warehouse, result = _full_load(spark, folder)
    return (
        warehouse.log()
        .filter(F.col("id_carga") == result.run_id)
        .select(
            "id_carga",
            "arquivo",
            F.col("registros_lidos").cast("int"),
            F.col("registros_cargados").cast("int"),
            F.col("registros_rejeitados").cast("int"),
            "status",
            "observacao",
        )
    )


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Runs a full load and reads the appended facts back with their natural keys."""
    warehouse, result = _full_load(spark, folder)
    state = landing.read_stored_state(spark, folder)
    return load.published_facts(warehouse, state).filter(F.col("id_carga") == result.run_id).select(
        "id_transacao",
        "id_carga",
        "data",
        "nome_titular",
        "final_cartao",
        "nome_categoria",
        "nome_estabelecimento",
        "valor_brl",
        "valor_usd",
        "cotacao",
        "parcela_texto",
        "num_parcela",
        "total_parcelas",
        "arquivo_origem",
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    land = landing.read_landing(spark, folder)
    state = landing.read_stored_state(spark, folder)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    result = load.run_load(spark, land.lines, land.files, state, warehouse, incremental=True, kept=_kept(spark, folder))
    if result.per_file is None:
        return spark.createDataFrame(
            [], "arquivo string, registros_lidos bigint, registros_cargados bigint, registros_rejeitados bigint"
        )
    return result.per_file


def publish_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Loads every statement, then makes and publishes all standing reports: their names and numbers of rows."""
    warehouse, result = _full_load(spark, folder, root)
    return publication.reports_of(spark, result, warehouse, landing.read_stored_state(spark, folder))


def load_received(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Loads the files just received and returns the totals per month, updated from their lines alone.

    Without a warehouse at `root`, the landed statements are loaded into a new one first, broken rules being noted only.
    """
    if root is None:
        root = scratch_path(spark, "warehouse")
        _full_load(spark, folder, root, record_violations=True)
    warehouse, landed = Warehouse(spark, root), scratch_path(spark, "received")
    run = None
    if statement_files.land_files(landing.read_received(spark, folder), landed):
        run = received.load_received(spark, landed, landing.read_stored_state(spark, folder), warehouse)
    return received.monthly_totals(warehouse, run)


def repair_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Appends quarantined lines that can be read after all to the facts, and tells what became of each line.

    Without a warehouse at `root`, the landed statements are loaded into a new one first, broken rules being noted only.
    """
    if root is None:
        root = scratch_path(spark, "warehouse")
        _full_load(spark, folder, root, record_violations=True)
    warehouse = Warehouse(spark, root)
    quarantined = load.stage_table(warehouse.published(QUARANTINE_TABLE), "quarantined")
    repair.repair(spark, landing.read_stored_state(spark, folder), warehouse)
    return repair.repair_report(quarantined)


def _rebuilt(spark: SparkSession, folder: str) -> str:
    """The root of a warehouse rebuilt month by month, once per session and state of the folder."""
    tables = ["fatura_linhas", "fatura_arquivos"]
    return staging.written_once(spark, folder, tables, "history", lambda root: rebuild_history(spark, folder, root))


def rebuild_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuilds the warehouse from nothing, one load run per month of file arrival; one row per run."""
    warehouse = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    land = landing.read_landing(spark, folder)
    return history.rebuild(spark, land.lines, land.files, warehouse, _kept(spark, folder))


def restated_months(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How each run of a rebuilt warehouse changed months already reported; without `root`, of the session's own."""
    return history.restated_months(Warehouse(spark, root or _rebuilt(spark, folder)))


def summary_as_of(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The headline figures after each run of a rebuilt warehouse; without `root`, of the session's own."""
    return history.summary_as_of(Warehouse(spark, root or _rebuilt(spark, folder)))


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Creates an empty warehouse and lists its tables with their row counts."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.create()
    rows = [(name, warehouse.raw(name).count()) for name in TABLES]
    return spark.createDataFrame(rows, "tabela string, linhas bigint")


def warehouse_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the loaded lines partitioned by load and purchase year, then reads them back."""
    path = scratch_path(spark, "loaded-lines")
    return roundtrip.write_and_read(_loaded(spark, folder), path, run_id=1)


# Dashboard views of one selection; by default all cards, categories and dates.

ALL = views.Filters()


def _base(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.filtered_lines(_loaded(spark, folder), filters)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return views.date_bounds(_loaded(spark, folder))


def apply_filters(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return _base(spark, folder, filters)


def view_kpis(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_kpis(_base(spark, folder, filters))


def view_top_categories(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_top_categories(_base(spark, folder, filters))


def view_spend_by_card(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_spend_by_card(_base(spark, folder, filters))


def view_payment_mix(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_payment_mix(_base(spark, folder, filters))


def view_top_merchants(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_top_merchants(_base(spark, folder, filters))


def view_weekday(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_weekday(_base(spark, folder, filters))


def view_card_month(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_card_month(_base(spark, folder, filters))


def view_refunds_by_card(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_refunds_by_card(_loaded(spark, folder), filters)


def view_refunds_by_category(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_refunds_by_category(_loaded(spark, folder), filters)


def view_monthly(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_monthly(_base(spark, folder, filters))


def view_kpi_cards(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_kpi_cards(_loaded(spark, folder), filters)


def view_latest_transactions(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    return views.view_latest_transactions(_base(spark, folder, filters))


def view_card_month_matrix(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    """The card-by-month matrix over every month present (one small distinct aggregate finds them)."""
    base = _base(spark, folder, filters)
    months = [r[0] for r in base.select(F.date_format("data", "yyyy-MM")).distinct().orderBy(1).collect()]
    return views.view_card_month_matrix(base, months)


def dashboard_refresh(spark: SparkSession, folder: str, filters: views.Filters = ALL) -> DataFrame:
    """Every row of every panel for one selection, from one shared base that is released again."""
    panels = dashboard.refresh(_loaded(spark, folder), filters)
    path = scratch_path(spark, "panels")
    try:
        dashboard.panel_rows(panels).write.parquet(path)
    finally:
        panels.release()
    return spark.read.parquet(path)

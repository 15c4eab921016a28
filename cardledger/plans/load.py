"""Load runs: landed statement lines into the star schema, all tables or none.

A run validates before it writes: every file header must be the nine standard
names, and the tables it would publish must pass `constraint_violations`.  Then
it writes its new dimension members, facts, quarantined lines and file claims
into partitions of its own run id, and appends the load-log row last.  Readers
only see runs the log marks SUCESSO or PARCIAL, so a failed or interrupted run
publishes nothing; an ERRO run logs zero counts and the error text.

Intermediate results that several steps read (the kept lines, the resolved
facts) are written once as Parquet under the session's checkpoint folder, which
both avoids re-running the cleaning and cuts lineage, so a lost executor costs
only its own tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions import calendar as cal
from cardledger.functions import money as M
from cardledger.operators import clean
from cardledger.operators import dimensions as D
from cardledger.operators import facts, quality
from cardledger.operators.keys import BROADCAST_ROWS
from cardledger.session import checkpoint_dir, scratch_path, small_methods, small_scans
from cardledger.sources import statement_files
from cardledger.sources.landing import StoredState, check_headers
from cardledger.sources.warehouse import CLAIMS_TABLE, QUARANTINE_TABLE, RUN, TOTALS_TABLE, Warehouse

TABLE_ORDER = ("dim_data", "dim_titular", "dim_categoria", "dim_estabelecimento", "fato_transacao")


class LoadError(RuntimeError):
    """A run that must publish nothing: an invalid header or a broken constraint."""


@dataclass(frozen=True)
class Star:
    """The tables a run would publish: upserted dimensions (with `novo`) and its facts."""

    dates: DataFrame
    holders: DataFrame
    categories: DataFrame
    merchants: DataFrame
    facts: DataFrame
    resolved: DataFrame


@dataclass(frozen=True)
class LoadResult:
    run_id: int
    status: str
    audit: Row
    tables: list[Row]
    per_file: DataFrame | None
    # Lines dropped for a bad date and for a bad amount, by reason; None when nothing was published.
    dropped: dict[str, int] | None = None


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def next_run_id(files: DataFrame, state: StoredState, warehouse: Warehouse | None) -> int:
    """One more than every run id seen anywhere, so a stopped run's id is never reused."""
    seen = files.select(RUN).union(state.loads.select(RUN))
    if warehouse is not None:
        seen = seen.union(warehouse.taken_run_ids())
    return int(seen.agg(F.max(RUN)).first()[0] or 0) + 1


def stored_dimensions(state: StoredState, warehouse: Warehouse | None) -> dict[str, DataFrame | None]:
    """Stored members: the given state plus what published runs of `warehouse` added."""
    holders = state.holders.select("id_titular", *D.HOLDER_KEY)
    categories = state.categories.select("id_categoria", *D.CATEGORY_KEY)
    merchants = state.merchants.select("id_estabelecimento", *D.MERCHANT_KEY)
    dates = None
    if warehouse is not None:
        runs = warehouse.published_runs()
        if runs:
            holders = holders.unionByName(warehouse.published("dim_titular", runs).select(*holders.columns))
            categories = categories.unionByName(
                warehouse.published("dim_categoria", runs).select(*categories.columns)
            )
            merchants = merchants.unionByName(
                warehouse.published("dim_estabelecimento", runs).select(*merchants.columns)
            )
            dates = warehouse.published("dim_data", runs).select("id_data", "data")
    return {"holders": holders, "categories": categories, "merchants": merchants, "dates": dates}


def build_star(
    kept: DataFrame,
    stored: dict[str, DataFrame | None],
    run_id: int,
    first_fact_id: int,
    loaded_at: dt.datetime,
    broadcast_rows: int = BROADCAST_ROWS,
) -> Star:
    """Upsert the four dimensions from `kept` lines and resolve every kept line's keys.

    Each dimension is written once, since the lookups, the checks and the publication all read it.
    """
    upserts = {
        "dates": lambda: D.dim_date(kept, stored["dates"]),
        "holders": lambda: D.upsert(stored["holders"], D.holder_members(kept), D.HOLDER_KEY, "id_titular"),
        "categories": lambda: D.upsert(stored["categories"], D.category_members(kept), D.CATEGORY_KEY, "id_categoria"),
        "merchants": lambda: D.upsert(stored["merchants"], D.merchant_members(kept), D.MERCHANT_KEY, "id_estabelecimento"),
    }
    # The dimensions don't depend on each other, so their jobs share the cluster.
    checkpoint_dir(kept.sparkSession)
    with ThreadPoolExecutor(len(upserts)) as pool:
        written = {name: pool.submit(lambda name=name: stage_table(upserts[name](), name)) for name in upserts}
        dims = facts.Dimensions(**{name: table.result() for name, table in written.items()})
    resolved = stage_table(facts.resolve_keys(kept, dims, broadcast_rows), "resolved")
    loaded = resolved.filter(F.col("nome_titular").isNotNull())
    return Star(
        dates=dims.dates,
        holders=dims.holders,
        categories=dims.categories,
        merchants=dims.merchants,
        facts=facts.fact_rows(loaded, run_id, first_fact_id, loaded_at),
        resolved=resolved,
    )


def star_violations(star: Star) -> DataFrame:
    return quality.constraint_violations(star.dates, star.holders, star.categories, star.merchants, star.facts)


def star_row_counts(star: Star) -> DataFrame:
    return quality.check_row_counts(star.dates, star.holders, star.categories, star.merchants, star.facts)


def star_orphans(star: Star) -> DataFrame:
    return quality.check_orphan_keys(star.dates, star.holders, star.categories, star.merchants, star.facts)


def files_to_load(files: DataFrame, state: StoredState, warehouse: Warehouse | None) -> DataFrame:
    """Manifest files not yet published: unclaimed, or claimed only by ERRO or stopped runs."""
    claims = files.select("arquivo", F.col("id_carga").alias(RUN)).filter(F.col(RUN).isNotNull())
    published_runs = state.loads.filter(F.col("status").isin(*schemas.PUBLISHED_STATUSES)).select(RUN)
    if warehouse is not None:
        claims = claims.unionByName(warehouse.raw(CLAIMS_TABLE).select("arquivo", RUN))
        published_runs = published_runs.unionByName(
            warehouse.log().filter(F.col("status").isin(*schemas.PUBLISHED_STATUSES)).select(RUN)
        )
    done = claims.join(F.broadcast(published_runs.distinct()), RUN, "left_semi").select("arquivo")
    return files.select("arquivo").join(done, "arquivo", "left_anti")


def _first_fact_id(warehouse: Warehouse | None) -> int:
    if warehouse is None:
        return 0
    for run in sorted(warehouse.published_runs(), reverse=True):
        value = warehouse.published("fato_transacao", [run]).agg(F.max("id_transacao")).first()[0]
        if value is not None:
            return int(value) + 1
    return 0


def _audit_row(run_id, name, read, loaded, rejected, started, ended, status, note) -> Row:
    return Row(
        id_carga=run_id,
        arquivo=name,
        registros_lidos=read,
        registros_cargados=loaded,
        registros_rejeitados=rejected,
        inicio_carga=started,
        fim_carga=ended,
        status=status,
        observacao=note,
    )


def run_load(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    state: StoredState,
    warehouse: Warehouse,
    incremental: bool = False,
    now: dt.datetime | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    run_name: str | None = None,
    kept: DataFrame | None = None,
    record_violations: bool = False,
    faulty_files: DataFrame | None = None,
) -> LoadResult:
    """Load the landed lines (all files, or with `incremental` only unpublished ones).

    `files` is the manifest of the landed files (arquivo, cabecalho, id_carga).
    `kept` may carry the already cleaned kept lines of `lines`, to skip cleaning.
    With `record_violations`, broken rules are noted in the log row of a run that is
    published all the same, unless a value does not fit the warehouse's types.
    With `faulty_files` (arquivo, observacao), files that the caller left out of `files`,
    a published run's log has one row for each file instead of one for all.
    A run that fails for any other reason logs an ERRO row with its message, then raises.
    """
    clock = (lambda: now) if now is not None else dt.datetime.now
    started = clock()
    run_id = next_run_id(files, state, warehouse)
    if run_name is None:
        run_name = "ETL_INCREMENTAL" if incremental else schemas.FULL_RUN_NAME
    run = _Run(spark, warehouse, run_id, run_name, started, clock)
    try:
        with small_methods(spark), small_scans(spark):
            return _load(run, lines, files, state, incremental, broadcast_rows, kept, record_violations, faulty_files)
    except Exception as error:
        run.log_error(str(error))
        raise


@dataclass(frozen=True)
class _Run:
    """A load run in progress and its way to the load log."""

    spark: SparkSession
    warehouse: Warehouse
    run_id: int
    name: str
    started: dt.datetime
    clock: Callable[[], dt.datetime]

    def row(self, read: int, loaded: int, rejected: int, status: str, note: str | None) -> Row:
        return _audit_row(self.run_id, self.name, read, loaded, rejected, self.started, self.clock(), status, note)

    def log(self, *outcome: int | str | None) -> Row:
        audit = self.row(*outcome)
        self.warehouse.write("meta_carga", self.spark.createDataFrame([audit], schemas.LOAD_LOG), self.run_id)
        return audit

    def log_files(self, loaded: DataFrame, faulty: DataFrame) -> None:
        """One row for each file: those loaded with their counts, faulty ones as ERRO with their fault."""
        partly = F.col("registros_rejeitados") > 0
        status = F.when(partly, schemas.STATUS_PARTIAL).otherwise(schemas.STATUS_OK)
        rows = loaded.withColumns({"status": status, "observacao": F.lit(None).cast("string")})
        none = {c: F.lit(0) for c in ("registros_lidos", "registros_cargados", "registros_rejeitados")}
        rows = rows.unionByName(faulty.select("arquivo", "observacao").withColumns({**none, "status": F.lit(schemas.STATUS_ERROR)}))
        times = {"inicio_carga": F.lit(self.started), "fim_carga": F.lit(self.clock())}
        self.warehouse.write("meta_carga", rows.withColumns(times), self.run_id)

    def log_error(self, note: str) -> Row:
        return self.log(0, 0, 0, schemas.STATUS_ERROR, note)


def _load(
    run: _Run,
    lines: DataFrame,
    files: DataFrame,
    state: StoredState,
    incremental: bool,
    broadcast_rows: int,
    kept: DataFrame | None,
    record_violations: bool,
    faulty_files: DataFrame | None,
) -> LoadResult:
    warehouse, run_id = run.warehouse, run.run_id
    stored = stored_dimensions(state, warehouse)

    scope = files.select("arquivo")
    if incremental:
        scope = stage_table(files_to_load(files, state, warehouse), "scope")
        lines = lines.join(scope, lines["arquivo_origem"] == scope["arquivo"], "left_semi")
        if kept is not None:
            kept = kept.join(scope, kept["arquivo_origem"] == scope["arquivo"], "left_semi")

    note = None
    recorded = None
    checked = files.join(scope, "arquivo", "left_semi") if incremental else files
    bad_headers = check_headers(checked).filter(~F.col("cabecalho_valido"))
    n_bad = bad_headers.count()
    if n_bad:
        note = f"{n_bad} statement file(s) with an invalid header"

    star = None
    counts = Row(lidos=0, rejeitados=0)
    if note is None:
        if kept is None:
            kept = stage_table(clean.kept(clean.stage(lines)).drop("motivo"), "kept")
        star = build_star(kept, stored, run_id, _first_fact_id(warehouse), run.started, broadcast_rows)
        violations = star_violations(star).collect()
        if violations:
            recorded = "constraint violations: " + "; ".join(
                f"{v.tabela}.{v.coluna} {v.regra} x{v.qtd_violacoes}" for v in violations
            )
        if violations and (not record_violations or any(v.regra == "numeric" for v in violations)):
            note = recorded
        else:
            counts = kept.agg(
                F.count(F.lit(1)).alias("lidos"), F.count_if(F.col("nome_titular").isNull()).alias("rejeitados")
            ).first()

    if note is not None:
        audit = run.log_error(note)
        tables = _table_counts(stored, None)
        return LoadResult(run_id, schemas.STATUS_ERROR, audit, tables, None)

    _publish(warehouse, star, lines, scope, run_id)
    read, rejected = int(counts.lidos), int(counts.rejeitados)
    status = schemas.STATUS_OK if rejected == 0 and recorded is None else schemas.STATUS_PARTIAL
    per_file = _per_file(warehouse, run_id, scope)
    if faulty_files is None:
        audit = run.log(read, read - rejected, rejected, status, recorded)
    else:
        audit = run.row(read, read - rejected, rejected, status, recorded)
        run.log_files(per_file, faulty_files)
    dropped = {
        r.motivo: r.qtd_linhas for r in clean.reject_counts(warehouse.published(QUARANTINE_TABLE, [run_id])).collect()
    }
    return LoadResult(run_id, status, audit, _table_counts(stored, star), per_file, dropped)


def _publish(warehouse: Warehouse, star: Star, lines: DataFrame, scope: DataFrame, run_id: int) -> None:
    """Write the run's partitions, file claims first; they stay invisible until the log row exists."""
    warehouse.write(CLAIMS_TABLE, scope, run_id)
    tables = {
        "dim_data": star.dates.filter("novo").drop("novo"),
        "dim_titular": star.holders.filter("novo").drop("novo"),
        "dim_categoria": star.categories.filter("novo").drop("novo"),
        "dim_estabelecimento": star.merchants.filter("novo").drop("novo"),
        "fato_transacao": clean.narrow_types(star.facts),
        QUARANTINE_TABLE: clean.quarantine(lines),
        TOTALS_TABLE: monthly_sums(star.facts),
    }
    # The tables don't depend on each other, so their jobs share the cluster.
    with ThreadPoolExecutor(len(tables)) as pool:
        for written in [pool.submit(warehouse.write, name, rows, run_id) for name, rows in tables.items()]:
            written.result()


def monthly_sums(lines: DataFrame) -> DataFrame:
    """Lines, purchases, refunds and the largest purchase per month of the purchase date."""
    brl = F.col("valor_brl")
    buy = M.is_purchase(brl)
    return lines.groupBy(cal.year_month(F.col("data")).alias("ano_mes")).agg(
        F.count(F.lit(1)).alias("linhas"),
        M.sum_if(buy, brl).alias("total_compras_brl"),
        M.sum_if(M.is_refund(brl), brl).alias("total_estornos_brl"),
        F.max(F.when(buy, brl)).alias("maior_compra_brl"),
    )


def _table_counts(stored: dict, star: Star | None) -> list[Row]:
    """(tabela, linhas_total, linhas_novas) per published table."""
    stored_rows = {
        "dim_data": stored["dates"],
        "dim_titular": stored["holders"],
        "dim_categoria": stored["categories"],
        "dim_estabelecimento": stored["merchants"],
    }
    if star is None:
        out = []
        for name in TABLE_ORDER:
            df = stored_rows.get(name)
            total = df.count() if df is not None else 0
            out.append(Row(tabela=name, linhas_total=total, linhas_novas=0))
        return out
    tables = (star.dates, star.holders, star.categories, star.merchants, star.facts.withColumn("novo", F.lit(True)))
    counts = [
        table.agg(F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas_total"), F.count_if("novo").alias("linhas_novas"))
        for name, table in zip(TABLE_ORDER, tables, strict=True)
    ]
    return reduce(DataFrame.union, counts).collect()


def _per_file(warehouse: Warehouse, run_id: int, scope: DataFrame) -> DataFrame:
    """Per loaded file: kept lines, rejected (no holder) and loaded; 0 for a file without lines."""
    facts_per_file = (
        warehouse.published("fato_transacao", [run_id])
        .groupBy("arquivo_origem")
        .agg(F.count(F.lit(1)).alias("cargados"))
    )
    rejected = (
        warehouse.published(QUARANTINE_TABLE, [run_id])
        .filter(F.col("motivo") == schemas.REASON_NO_HOLDER)
        .groupBy("arquivo_origem")
        .agg(F.count(F.lit(1)).alias("rejeitados"))
    )
    return (
        scope.withColumnRenamed("arquivo", "arquivo_origem")
        .join(facts_per_file, "arquivo_origem", "left")
        .join(rejected, "arquivo_origem", "left")
        .select(
            F.col("arquivo_origem").alias("arquivo"),
            (F.coalesce("cargados", F.lit(0)) + F.coalesce("rejeitados", F.lit(0))).cast("long").alias("registros_lidos"),
            F.coalesce("cargados", F.lit(0)).cast("long").alias("registros_cargados"),
            F.coalesce("rejeitados", F.lit(0)).cast("long").alias("registros_rejeitados"),
        )
    )


def result_tables(spark: SparkSession, result: LoadResult) -> DataFrame:
    return spark.createDataFrame(result.tables, "tabela string, linhas_total bigint, linhas_novas bigint")


def published_facts(warehouse: Warehouse, state: StoredState | None = None) -> DataFrame:
    """The published facts with their natural keys, by joining the published dimensions.

    `state` adds the stored members the warehouse was loaded on top of.  Dates
    are bounded by the calendar; the other members are left to the optimizer
    (broadcast when their statistics are small, else a shuffle join with
    adaptive skew handling).
    """
    runs = warehouse.published_runs()
    fact = warehouse.published("fato_transacao", runs)
    dates = warehouse.published("dim_data", runs).select("id_data", "data")
    holders = warehouse.published("dim_titular", runs).select("id_titular", *D.HOLDER_KEY)
    categories = warehouse.published("dim_categoria", runs).select("id_categoria", *D.CATEGORY_KEY)
    merchants = warehouse.published("dim_estabelecimento", runs).select("id_estabelecimento", *D.MERCHANT_KEY)
    if state is not None:
        holders = holders.unionByName(state.holders.select(*holders.columns))
        categories = categories.unionByName(state.categories.select(*categories.columns))
        merchants = merchants.unionByName(state.merchants.select(*merchants.columns))
    return (
        fact.join(F.broadcast(dates), "id_data")
        .join(holders, "id_titular")
        .join(categories, "id_categoria")
        .join(merchants, "id_estabelecimento")
    )


def empty_state(spark: SparkSession) -> StoredState:
    """No stored members and no earlier runs: the state of a new warehouse."""
    return StoredState(
        holders=spark.createDataFrame([], schemas.STORED_HOLDERS),
        categories=spark.createDataFrame([], schemas.STORED_CATEGORIES),
        merchants=spark.createDataFrame([], schemas.STORED_MERCHANTS),
        loads=spark.createDataFrame([], schemas.LOAD_LOG),
    )


def run_statement_folder(
    spark: SparkSession,
    csv_dir: str,
    warehouse: Warehouse,
    state: StoredState | None = None,
    incremental: bool = False,
    now: dt.datetime | None = None,
) -> LoadResult:
    """Extract, clean and load every `Fatura_*.csv` in `csv_dir` into `warehouse`.

    The files' lines are first checked for extra fields and invalid UTF-8 (an
    error, before anything is written); their headers are checked by the load.
    Stored members and earlier runs come from `warehouse` itself, plus `state`
    when the warehouse continues one kept elsewhere.
    """
    statement_files.check_statement_files(spark, csv_dir)
    lines = statement_files.read_statement_files(spark, csv_dir)
    files = statement_files.statement_manifest(spark, csv_dir).withColumn("id_carga", F.lit(None).cast("long"))
    return run_load(
        spark, lines, files, state if state is not None else empty_state(spark), warehouse, incremental=incremental, now=now
    )

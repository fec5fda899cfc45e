"""Loading the curated table: full and delta loads driven by the run ledger.

Every job with a pending run is loaded in one cycle, and a cycle's cost does
not grow with the number of jobs. Curated rows are stored once, as a batch, and
each run records which part it loaded (all of it for a full load, the rows dated
after its mark for a delta). A job's target is the rows its committed loads name.

A cycle stores only days that changed. It counts and sums up the rows of each day
it needs; a day whose figures equal those of a day stored before refers to that
batch, and only the others are written.

Storage layout under one store folder (any Hadoop-compatible path), each table with
a folder per cycle:

* ``batches``: curated rows of the days the cycle wrote, in the order they came.
* ``days``: for each day the cycle needed, its rows and the cycle whose batch
  holds them.
* ``cycles``: one row per run: mode, marks, rows loaded and status.
* ``ledger_changes``: ledger rows the cycle adds or rewrites. Parquet has no
  UPDATE, so closing a run writes a new version of its row; the current ledger is
  the highest version of each id over the base ledger.
* ``failure_changes``: failure-log rows.
* ``commits``: the finished cycles, numbered.

A cycle writes its own folders only and commits last, with one row in ``commits``.
Readers take committed cycles alone. So a cycle that stops or fails before, also one
that replays a closed run, changes no target, ledger or log, and running it again
starts from the same state. One cycle at a time may run on a store. Folders of
cycles that were not committed, and batches that no target reads any more, stay in
place; ``LoadStore.unused_batches`` lists them for a cleanup.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart import schemas
from flightmart.functions import parse_iso_date
from flightmart.operators.dimensions import bounded_broadcast
from flightmart.plans.curate import CURATED_FLIGHTS_SQL, after_mark, parse_mark
from flightmart.plans.ledger import (
    LEDGER_PENDING_SQL,
    failure_rows,
    ledger_pending,
    max_id,
    successor_rows,
)
from flightmart.sources.tables import read_table_or_empty
from flightmart.workspace import shared_dir

# Largest number of committed loads, or of calendar days, sent whole to
# every executor when reading targets or counting rows per run.
LOADS_BROADCAST_ROWS = 1_000_000

_CYCLE = T.StructField("cycle", T.StringType())
_COMMITS = T.StructType([T.StructField("version", T.LongType()), _CYCLE])
_ROW_HASH = T.StructField("row_hash", T.LongType())
_SUM = T.DecimalType(38, 0)
_DAYS = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("hashes", _SUM),
        T.StructField("held_in", T.StringType()),
    ]
)
CYCLE_RESULTS = T.StructType(
    [
        T.StructField("etl_name", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("mark_in", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("mark_out", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
CYCLE_COLUMNS = [f.name for f in CYCLE_RESULTS.fields if f.name != "message"]


class LoadError(RuntimeError):
    """A load that was refused or failed; it has been logged before raising."""


def _write(df: DataFrame, root: str, table: str, cycle: str) -> None:
    """Writes a cycle's part of a table; every cycle has folders of its own."""
    df.write.parquet(posixpath.join(root, table, f"cycle={cycle}"))


def _latest_versions(base: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Base rows not rewritten by any change, plus the newest change per id."""
    changed = changes.select("id").distinct()
    unchanged = base.select(*columns).join(changed, "id", "left_anti")
    others = [c for c in columns if c != "id"]
    newest = changes.groupBy("id").agg(
        F.max_by(F.struct(*others), F.col("version")).alias("_row")
    )
    return unchanged.unionByName(
        newest.select(*[F.col("id") if c == "id" else F.col(f"_row.{c}").alias(c) for c in columns])
    )


def _day_figures(rows: DataFrame) -> DataFrame:
    """Rows of each day and the sum of their hashes."""
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("row_hash").cast("decimal(20,0)")).cast(_SUM).alias("hashes")
    )


@dataclass
class LoadStore:
    """Batches, manifests and control-table changes under one folder.

    ``ledger_base`` and ``failure_base`` are the ledger and failure log as
    they were before this store recorded any change (for example tables
    kept by an earlier system); they are only read.
    """

    spark: SparkSession
    root: str
    ledger_base: DataFrame
    failure_base: DataFrame

    def commits(self) -> DataFrame:
        """(``version``, ``cycle``) of the finished cycles."""
        return read_table_or_empty(self.spark, posixpath.join(self.root, "commits"), _COMMITS)

    def commit(self, cycle: str) -> None:
        """Makes everything that ``cycle`` wrote visible, by one small file."""
        row = self.spark.createDataFrame([(max_id(self.commits(), "version") + 1, cycle)], _COMMITS)
        row.coalesce(1).write.mode("append").parquet(posixpath.join(self.root, "commits"))

    def _written(self, table: str, schema: T.StructType) -> DataFrame:
        fields = T.StructType([*schema.fields, _CYCLE])
        return read_table_or_empty(self.spark, posixpath.join(self.root, table), fields)

    def _committed(self, table: str, schema: T.StructType) -> DataFrame:
        """Rows of finished cycles, with the ``version`` of their cycle."""
        return self._written(table, schema).join(bounded_broadcast(self.commits(), LOADS_BROADCAST_ROWS), "cycle")

    def ledger_changes(self) -> DataFrame:
        return self._committed("ledger_changes", schemas.LEDGER)

    def failure_changes(self) -> DataFrame:
        return self._committed("failure_changes", schemas.FAILURE_LOG)

    def ledger(self) -> DataFrame:
        """The current ledger: the newest version of every row."""
        return _latest_versions(self.ledger_base, self.ledger_changes(), schemas.LEDGER_COLUMNS)

    def failure_log(self) -> DataFrame:
        """The current failure log."""
        return self.failure_base.select(*schemas.FAILURE_LOG_COLUMNS).unionByName(
            self.failure_changes().select(*schemas.FAILURE_LOG_COLUMNS)
        )

    def cycles(self) -> DataFrame:
        return self._committed("cycles", CYCLE_RESULTS)

    def batches(self) -> DataFrame:
        """Every stored curated row, with the ``cycle`` that wrote it."""
        return self._written("batches", T.StructType([*schemas.CURATED.fields, _ROW_HASH]))

    def days(self) -> DataFrame:
        """The days that each finished cycle needed, and where their rows are."""
        return self._committed("days", _DAYS)

    def committed_loads(self) -> DataFrame:
        """(``etl_name``, ``load_id``, ``cycle``, ``mode``, ``mark_in``) of the
        loads that make up each job's target: runs that finished cycles loaded,
        from the job's latest full load on. A run that was replayed counts by its
        newest load, but keeps the place in which it was first loaded, so replaying
        an old delta never adds it to a later full load."""
        loaded = (
            self.cycles()
            .where(F.col("status") == "loaded")
            .groupBy("etl_name", "run_id")
            .agg(
                F.max_by(F.struct("cycle", "mode", "mark_in"), "version").alias("_load"),
                F.min("version").alias("_first"),
            )
            .select("etl_name", "run_id", "_first", "_load.*")
        )
        base = loaded.where(F.col("mode") == "full").groupBy("etl_name").agg(F.max("_first").alias("_base"))
        return (
            loaded.join(base, "etl_name", "left")
            .where(F.col("_base").isNull() | (F.col("_first") >= F.col("_base")))
            .select("etl_name", F.col("run_id").alias("load_id"), "cycle", "mode", "mark_in")
        )

    def unused_batches(self) -> DataFrame:
        """``cycle`` of every stored batch that no job's target reads any more.
        Their folders may be deleted while no cycle runs. Later cycles may still
        refer to the others."""
        written = self.batches().select("cycle").distinct()
        held = self.days().join(self.committed_loads().select("cycle"), "cycle", "left_semi")
        return written.join(held.select(F.col("held_in").alias("cycle")), "cycle", "left_anti")

    def _read_loads(self, loads: DataFrame) -> DataFrame:
        """Curated rows of ``loads``, with the loads' other columns."""
        taken = (F.col("mode") == "full") | (F.col("event_date") > F.col("mark_in"))
        days = self.days().select("cycle", "event_date", "held_in").join(loads, "cycle").where(taken)
        places = days.select(F.col("event_date").alias("_day"), F.col("held_in").alias("_at"), *loads.columns[:-3])
        side = bounded_broadcast(places, LOADS_BROADCAST_ROWS)
        here = (F.col("cycle") == F.col("_at")) & F.col("event_date").eqNullSafe(F.col("_day"))
        return self.batches().join(side, here).select(*schemas.CURATED_COLUMNS, *loads.columns[:-3])

    def job_targets(self) -> DataFrame:
        """Every job's curated target, with its ``etl_name`` and ``load_id``."""
        return self._read_loads(self.committed_loads())

    def job_target(self, etl_name: str) -> DataFrame:
        """One job's curated target, 45 columns."""
        loads = self.committed_loads().where(F.col("etl_name") == F.lit(etl_name))
        return self._read_loads(loads.select("cycle", "mode", "mark_in"))

    def load_rows(self, etl_name: str, run_id: int) -> DataFrame:
        """The rows that one run's newest load took, 45 columns."""
        own = (F.col("etl_name") == F.lit(etl_name)) & (F.col("run_id") == F.lit(run_id)) & (F.col("status") == "loaded")
        return self._read_loads(
            self.cycles().where(own).orderBy(F.desc("version")).limit(1).select("cycle", "mode", "mark_in")
        )


def plan_runs(pending: DataFrame) -> DataFrame:
    """Mode, input mark and refusal reason of each pending run.

    Full when ``full_load`` is Y in any case, else delta. A delta needs the
    filter column EVENT_DATE (any case) and a valid YYYY-MM-DD mark.
    """
    full = F.upper("full_load") == F.lit("Y")
    column_ok = F.coalesce(F.upper("filter_col1_name") == F.lit(schemas.MARK_COLUMN), F.lit(False))
    mark = parse_iso_date("filter_col1_value")
    error = (
        F.when(full, F.lit(None).cast("string"))
        .when(
            ~column_ok,
            F.concat(
                F.lit("delta filter column is not EVENT_DATE: "),
                F.coalesce(F.col("filter_col1_name"), F.lit("NULL")),
            ),
        )
        .when(
            mark.isNull(),
            F.concat(
                F.lit("delta mark is not a YYYY-MM-DD date: "),
                F.coalesce(F.col("filter_col1_value"), F.lit("NULL")),
            ),
        )
    )
    return pending.select(
        "etl_name",
        F.col("id").alias("run_id"),
        F.when(full, F.lit("full")).otherwise(F.lit("delta")).alias("mode"),
        F.when(~full, mark).alias("mark_in"),
        error.alias("error"),
    )


def _rows_after_marks(days: DataFrame, runs: DataFrame) -> DataFrame:
    """Per valid run (``etl_name``, ``run_id``, ``mode``, ``mark_in``): the
    number of rows it loads of the given ``days`` and the latest date among them.

    Rows after a mark are the dated rows less those on or before it. Cumulative
    counts over the days and marks that occur turn that into an equality join
    on the mark, so the cost grows with days plus runs, never with days times
    runs.
    """
    is_dated = F.col("event_date").isNotNull()
    totals = days.agg(
        F.sum("rows").alias("all_rows"),
        F.sum(F.when(is_dated, F.col("rows"))).alias("dated"),
        F.min("event_date").alias("first"),
        F.max("event_date").alias("last"),
    ).first()
    all_rows, dated, first, last = (totals[0] or 0), (totals[1] or 0), totals[2], totals[3]
    # Only days and marks that occur: one mistyped year adds one row, not an era.
    points = days.where(is_dated).select("event_date", "rows").unionByName(
        runs.where(F.col("mark_in").isNotNull()).select(
            F.col("mark_in").alias("event_date"), F.lit(0).cast("long").alias("rows")
        )
    )
    upto = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = (
        points.groupBy("event_date")
        .agg(F.sum("rows").alias("rows"))
        .select(F.col("event_date").alias("mark_in"), F.sum("rows").over(upto).alias("_on_or_before"))
    )
    full, mark = F.col("mode") == "full", F.col("mark_in")
    rows = (
        F.when(full, F.lit(all_rows))
        .when(mark < F.lit(first), F.lit(dated))
        .when(mark < F.lit(last), F.lit(dated) - F.col("_on_or_before"))
        .otherwise(F.lit(0))
    )
    return (
        runs.join(bounded_broadcast(calendar, LOADS_BROADCAST_ROWS), "mark_in", "left")
        .withColumn("_rows", rows.cast("long"))
        .select("etl_name", "run_id", "_rows", F.when(F.col("_rows") > 0, F.lit(last).cast("date")).alias("_last"))
    )


def _store_days(store: LoadStore, rows: DataFrame, cycle: str) -> DataFrame:
    """Stores the curated ``rows`` a cycle needs and returns its ``days``.

    Rows are written as they come, without sorting or moving them. The first cycle
    of a store writes all. Later ones first compare each day with the newest stored
    figures of it, and write only the days that differ."""
    hashed = rows.select(*schemas.CURATED_COLUMNS, F.xxhash64(*schemas.CURATED_COLUMNS).alias("row_hash"))
    earlier = store.days()
    if earlier.isEmpty():
        _write(hashed, store.root, "batches", cycle)
        written = store.batches().where(F.col("cycle") == F.lit(cycle))
        days = _day_figures(written).withColumn("held_in", F.lit(cycle))
    else:
        stored = earlier.groupBy("event_date").agg(
            F.max_by(F.struct("rows", "hashes", "held_in"), "version").alias("stored")
        )
        figures = _day_figures(hashed).alias("f")
        same_day = F.col("f.event_date").eqNullSafe(F.col("s.event_date"))
        same_rows = (F.col("rows") == F.col("stored.rows")) & (F.col("hashes") == F.col("stored.hashes"))
        days = (
            figures.join(stored.alias("s"), same_day, "left")
            .select("f.*", F.when(same_rows, F.col("stored.held_in")).otherwise(F.lit(cycle)).alias("held_in"))
            .checkpoint(eager=True)
        )
        changed = days.where(F.col("held_in") == F.lit(cycle)).select(F.col("event_date").alias("_day"))
        if not changed.isEmpty():
            side = bounded_broadcast(changed, LOADS_BROADCAST_ROWS)
            differing = hashed.join(side, F.col("event_date").eqNullSafe(F.col("_day")), "left_semi")
            _write(differing, store.root, "batches", cycle)
    _write(days, store.root, "days", cycle)
    return store._written("days", _DAYS).where(F.col("cycle") == F.lit(cycle))


def run_loads(
    spark: SparkSession,
    curated: DataFrame,
    plan: DataFrame,
    store: LoadStore,
    clock: dt.datetime,
    ledger: DataFrame,
) -> DataFrame:
    """Executes planned runs as one cycle and returns their outcomes.

    ``plan`` is as :func:`plan_runs` gives it, ``ledger`` the store's current
    ledger. The days the valid runs need are stored once, and each run's count and
    latest date are read off them. Refused runs stay pending and get a failure-log
    row; loaded runs are closed and get a successor carrying the new mark (a full
    load when there is none).
    """
    shared_dir(spark)
    cycle = uuid.uuid4().hex
    # The plan is small; checkpointing it (into the shared checkpoint folder)
    # computes it once for all that follows.
    plan = plan.checkpoint(eager=True)
    ok = F.col("error").isNull()
    need = plan.agg(
        F.count_if(ok).alias("runs"),
        F.count_if(ok & (F.col("mode") == "full")).alias("any_full"),
        F.min(F.when(ok, F.col("mark_in"))).alias("first_mark"),
        F.count_if(~ok).alias("refused"),
    ).first()
    days = spark.createDataFrame([], _DAYS)
    if need["runs"] > 0:
        rows = curated if need["any_full"] else after_mark(curated, need["first_mark"])
        days = _store_days(store, rows, cycle)
    counted = _rows_after_marks(days, plan.where(ok).select("etl_name", "run_id", "mode", "mark_in"))
    outcomes = plan.join(counted, ["etl_name", "run_id"], "left").select(
        "etl_name",
        "run_id",
        "mode",
        "mark_in",
        F.when(ok, F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
        F.when(ok, F.coalesce("_last", "mark_in")).otherwise(F.col("mark_in")).alias("mark_out"),
        F.when(ok, F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.col("error").alias("message"),
    )
    _write(outcomes, store.root, "cycles", cycle)
    outcomes = store._written("cycles", CYCLE_RESULTS).where(F.col("cycle") == F.lit(cycle))

    if need["refused"]:
        failures = outcomes.where(F.col("status") == "failed").select("etl_name", "run_id", "message")
        log = store.failure_log()
        _write(failure_rows(log, failures, clock, start_id=max_id(log)), store.root, "failure_changes", cycle)

    loaded = outcomes.where(F.col("status") == "loaded")
    closes = (
        ledger.join(loaded.select("etl_name", F.col("run_id").alias("id")), ["etl_name", "id"], "left_semi")
        .withColumn("is_active", F.lit("N"))
        .select(*schemas.LEDGER_COLUMNS)
    )
    # A run that is loaded again keeps the successor it has.
    open_runs = ledger.where(F.col("is_active") != "N").select("etl_name", F.col("id").alias("run_id"))
    successors = successor_rows(
        ledger,
        loaded.join(open_runs, ["etl_name", "run_id"], "left_semi").select(
            "etl_name", F.col("mark_out").alias("mark")
        ),
        clock,
        start_id=max_id(ledger),
    ).unionByName(_moved_marks(ledger, loaded))
    _write(closes.unionByName(successors), store.root, "ledger_changes", cycle)
    store.commit(cycle)
    return outcomes.select(*CYCLE_COLUMNS)


def _moved_marks(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """Pending successors of runs that were loaded again, with the mark the
    new load leaves. A successor follows the job's last closed run; where
    later runs have closed since, the pending mark is theirs and stays."""
    last = (
        ledger.where(F.col("is_active") == "N").groupBy("etl_name").agg(F.max("id").alias("run_id"))
    )
    again = loaded.join(last, ["etl_name", "run_id"], "left_semi").select(
        "etl_name", "run_id", F.col("mark_out").alias("_mark")
    )
    moved = (
        ledger_pending(ledger)
        .join(again, "etl_name")
        .where((F.col("id") > F.col("run_id")) & F.col("_mark").isNotNull())
        .withColumn("full_load", F.lit("N"))
        .withColumn("filter_col1_name", F.lit(schemas.MARK_COLUMN))
        .withColumn("filter_col1_value", F.date_format("_mark", "yyyy-MM-dd"))
    )
    return moved.select(*schemas.LEDGER_COLUMNS)


# Curated rows, or a function that opens their source. A function is called
# inside the load, so that a source which cannot be read is logged as well.
Source = DataFrame | Callable[[], DataFrame]


def _opened(source: Source) -> DataFrame:
    return source() if callable(source) else source


def incremental_run(
    spark: SparkSession,
    curated: Source,
    store: LoadStore,
    clock: dt.datetime,
) -> DataFrame:
    """One ledger-driven cycle for every job with a pending run: full or
    delta load, close the run, open the next, log refusals. Returns one row
    per job: ``etl_name, run_id, mode, mark_in, rows_loaded, mark_out,
    status``. Jobs with nothing pending do nothing.

    If the cycle fails as a whole, every pending run gets a failure-log row
    (one row with run id 0 if the ledger cannot be read either), ledger and
    targets stay as they were, and a :class:`LoadError` is raised.
    """
    pending = None
    try:
        ledger = _current_ledger(store)
        pending = ledger_pending(ledger)
        return run_loads(spark, _opened(curated), plan_runs(pending), store, clock, ledger)
    except Exception as error:
        message = f"load cycle failed: {error}"
        if pending is None:
            _log_and_raise(store, "incremental-run", None, message, clock)
        runs = pending.select("etl_name", F.col("id").alias("run_id"), F.lit(message).alias("message"))
        _log_failures(store, runs, clock)
        raise LoadError(message) from error


def _current_ledger(store: LoadStore) -> DataFrame:
    """The ledger as a cycle finds it, computed once."""
    shared_dir(store.spark)
    return store.ledger().checkpoint(eager=True)


def _log_failures(store: LoadStore, failures: DataFrame, clock: dt.datetime) -> None:
    """Appends (``etl_name``, ``run_id``, ``message``) to the failure log."""
    shared_dir(store.spark)
    log, cycle = store.failure_log(), uuid.uuid4().hex
    _write(failure_rows(log, failures, clock, start_id=max_id(log)), store.root, "failure_changes", cycle)
    store.commit(cycle)


def _log_and_raise(store: LoadStore, etl_name: str, run_id: int | None, message: str, clock) -> None:
    failure = store.spark.createDataFrame(
        [(etl_name, run_id, message)], "etl_name string, run_id long, message string"
    )
    _log_failures(store, failure, clock)
    raise LoadError(message)


def _run_by_id(ledger: DataFrame, etl_name: str, run_id: int):
    """The job's ledger row with this id, or None."""
    return ledger.where((F.col("etl_name") == F.lit(etl_name)) & (F.col("id") == F.lit(run_id))).first()


def _pending_run(ledger: DataFrame, etl_name: str):
    return ledger_pending(ledger).where(F.col("etl_name") == F.lit(etl_name)).first()


def full_load(
    spark: SparkSession,
    curated: Source,
    store: LoadStore,
    etl_name: str,
    clock: dt.datetime,
) -> DataFrame:
    """Replaces the job's target with every curated row, whatever mark the
    ledger holds, closes the job's pending run and opens the next one.
    Returns the job's target as read back."""
    ledger = _current_ledger(store)
    run = _pending_run(ledger, etl_name)
    if run is None:
        _log_and_raise(store, etl_name, None, f"no pending run for {etl_name}", clock)
    plan = spark.createDataFrame(
        [(etl_name, run["id"], "full", None, None)],
        "etl_name string, run_id long, mode string, mark_in date, error string",
    )
    try:
        run_loads(spark, _opened(curated), plan, store, clock, ledger)
    except Exception as error:
        _log_and_raise(store, etl_name, run["id"], f"full load failed: {error}", clock)
    return store.job_target(etl_name)


def delta_load(
    spark: SparkSession,
    curated: Source,
    store: LoadStore,
    etl_name: str,
    mark: str | dt.date,
    clock: dt.datetime,
    load_id: int | None = None,
) -> DataFrame:
    """Loads the curated rows dated strictly after ``mark`` as one
    replaceable load of the job, then closes its run and opens the next
    with the latest loaded date (the old mark when nothing loaded).

    The mark and the run's filter column are checked before anything is
    written; a refusal is logged and raised. ``load_id`` names the run to load
    and defaults to the job's pending one. A run that is already closed is
    loaded again: its rows are replaced, and it gets no second successor. An id
    the job's ledger lacks is refused. Returns the rows this load wrote, as
    read back.
    """
    ledger = _current_ledger(store)
    run = _pending_run(ledger, etl_name) if load_id is None else _run_by_id(ledger, etl_name, load_id)
    run_id = load_id if run is None else run["id"]
    try:
        day = parse_mark(mark)
        if day is None:
            raise ValueError("a delta load needs a mark")
        column = run["filter_col1_name"] if run is not None else None
        if run is None:
            named = "pending run" if load_id is None else f"run {load_id}"
            raise ValueError(f"no {named} for {etl_name}")
        if column is None or column.upper() != schemas.MARK_COLUMN:
            raise ValueError(f"delta filter column is not EVENT_DATE: {column}")
    except ValueError as error:
        _log_and_raise(store, etl_name, run_id, str(error), clock)
    plan = spark.createDataFrame(
        [(etl_name, run_id, "delta", day, None)],
        "etl_name string, run_id long, mode string, mark_in date, error string",
    )
    try:
        run_loads(spark, _opened(curated), plan, store, clock, ledger)
    except Exception as error:
        _log_and_raise(store, etl_name, run_id, f"delta load failed: {error}", clock)
    return store.load_rows(etl_name, run_id)


def _incremental_run_sql() -> str:
    loads = "c.event_date > plan.mark_in OR plan.mode = 'full'"
    return (
        f"WITH curated AS ({CURATED_FLIGHTS_SQL}), pending AS ({LEDGER_PENDING_SQL}), "
        "plan AS (SELECT etl_name, id AS run_id, "
        "CASE WHEN upper(full_load) = 'Y' THEN 'full' ELSE 'delta' END AS mode, "
        "CASE WHEN upper(full_load) <> 'Y' AND regexp_full_match(filter_col1_value, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(filter_col1_value, '%Y-%m-%d')::DATE END "
        "AS mark_in, upper(full_load) = 'Y' OR coalesce(upper(filter_col1_name) = 'EVENT_DATE', false) "
        "AND regexp_full_match(filter_col1_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "AND try_strptime(filter_col1_value, '%Y-%m-%d') IS NOT NULL AS ok FROM pending) "
        "SELECT etl_name, run_id, mode, mark_in, "
        f"CASE WHEN ok THEN (SELECT count(*) FROM curated c WHERE {loads}) ELSE 0 END::BIGINT "
        "AS rows_loaded, "
        f"CASE WHEN ok THEN coalesce((SELECT max(c.event_date) FROM curated c WHERE {loads}), "
        "mark_in) ELSE mark_in END AS mark_out, "
        "CASE WHEN ok THEN 'loaded' ELSE 'failed' END AS status FROM plan"
    )


# DuckDB statement giving the outcome rows of one incremental cycle over
# tables named flights, airlines, airports and run_history.
INCREMENTAL_RUN_SQL = _incremental_run_sql()

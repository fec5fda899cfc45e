"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<data_dir>/<table>.parquet``) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls. The functions they
wrap take DataFrames and column arguments and work on any source.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.operators import quality
from flightmart.operators.dimensions import fits_broadcast
from flightmart.plans import ledger as ledger_ops
from flightmart.plans import backfill, connections, deliveries, forecast, landing, load, reports, rotations, views
from flightmart.functions import event_date
from flightmart.plans.curate import CURATED_FLIGHTS_SQL, curate_flights
from flightmart.plans.curate import join_airline as curate_join_airline
from flightmart.plans.curate import join_destination as curate_join_destination
from flightmart.plans.curate import join_origin as curate_join_origin
from flightmart.sources import csv, feed, sinks
from flightmart.sources.queries import table_query_scan
from flightmart.streaming import streams
from flightmart.sources.tables import (
    read_airlines,
    read_airports,
    read_failure_log,
    read_flights,
    read_landed_lines,
    read_ledger,
    read_table,
    table_path,
)
from flightmart.workspace import new_run_dir


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flights, airlines and airports read with their fixed schemas."""
    return (
        read_flights(spark, table_path(data_dir, "flights")),
        read_airlines(spark, table_path(data_dir, "airlines")),
        read_airports(spark, table_path(data_dir, "airports")),
    )


def curated(spark: SparkSession, data_dir: str, mark: str | dt.date | None = None) -> DataFrame:
    """The curated flights table, optionally only past ``mark``."""
    flights, airlines, airports = load_inputs(spark, data_dir)
    return curate_flights(flights, airlines, airports, mark)


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed file lines with their fixed schema."""
    return read_landed_lines(spark, table_path(data_dir, "landed_lines"))


# --- curation and reports --------------------------------------------------------


def curate_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated flights table, no mark."""
    return curated(spark, data_dir)


def monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per year, month, carrier and origin airport."""
    return reports.monthly_flights(curated(spark, data_dir))


def on_time_ratio(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Each carrier's share of flights that arrived on time, in one year if given."""
    return reports.on_time_ratio(curated(spark, data_dir), year)


def on_time_ratio_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The on-time share per year and carrier."""
    return reports.on_time_ratio_by_year(curated(spark, data_dir))


def monthly_on_time_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flights, on-time and delayed flights and on-time share per carrier."""
    return reports.monthly_on_time_ratio(curated(spark, data_dir))


def delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed flights per carrier, most first."""
    return reports.delays_by_airline(curated(spark, data_dir))


def most_delayed_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier or carriers with the most delayed flights."""
    return reports.most_delayed_airline(curated(spark, data_dir))


def cancellations_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per reason in words and origin airport."""
    return reports.cancellations_by_airport(curated(spark, data_dir))


def cancellations_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per carrier and reason, with their share of its flights."""
    return reports.cancellations_by_airline(curated(spark, data_dir))


def routes_flown_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed routes with exactly one curated flight."""
    return reports.routes_flown_once(curated(spark, data_dir))


def once_flown_route_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single flight of each once-flown route."""
    return reports.once_flown_route_flights(curated(spark, data_dir))


def unique_routes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Once-flown routes per carrier that operated them."""
    return reports.unique_routes_by_airline(curated(spark, data_dir))


def most_unique_routes_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier or carriers with the most once-flown routes."""
    return reports.most_unique_routes_airline(curated(spark, data_dir))


def delays_by_origin_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, delayed departures and mean total delay per origin airport."""
    return reports.delays_by_origin_airport(curated(spark, data_dir))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and distinct carriers per directed route."""
    return reports.route_traffic(curated(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per airport code."""
    return reports.airport_traffic(curated(spark, data_dir))


def daily_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations, diversions and delays per event date."""
    return reports.daily_flight_counts(curated(spark, data_dir))


def delay_causes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes per cause, summed per carrier."""
    return reports.delay_causes_by_airline(curated(spark, data_dir))


def delay_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival, departure and total delay of each curated flight."""
    return reports.delay_projection(curated(spark, data_dir))


def cancelled_flights_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights with their reason in words."""
    return reports.cancelled_flights_labeled(curated(spark, data_dir))


def late_rows_skipped(
    spark: SparkSession, data_dir: str, mark: str | dt.date = reports.DEFAULT_LATE_MARK
) -> DataFrame:
    """Per date, the curated rows a delta past ``mark`` leaves out."""
    return reports.late_rows_skipped(curated(spark, data_dir), mark)


def max_event_date(
    spark: SparkSession, data_dir: str, mark: str | dt.date | None = None
) -> DataFrame:
    """The latest event date of the curated rows past ``mark``."""
    return reports.max_event_date(curated(spark, data_dir, mark))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile arrival delay per carrier."""
    return reports.approx_delay_quantiles(curated(spark, data_dir))


def approx_distinct_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and estimated distinct aircraft per carrier."""
    return reports.approx_distinct_tails(curated(spark, data_dir))


# --- data quality ----------------------------------------------------------------


def unmatched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines the flights curation drops, with the codes that failed to match."""
    return _kept_apart(spark, quality.unmatched_flights(*load_inputs(spark, data_dir)), "unmatched-flights")


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several codes and codes listed twice in the reference lists."""
    _, airlines, airports = load_inputs(spark, data_dir)
    return quality.dimension_conflicts(airlines, airports)


def duplicate_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows received more than once, with their copies."""
    flights, _, _ = load_inputs(spark, data_dir)
    return quality.duplicate_flight_rows(flights)


# --- landed feed -----------------------------------------------------------------


def flight_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight rows from the landed lines, quoting off."""
    return feed.flight_feed_scan(landed_lines(spark, data_dir))


def flight_feed_scan_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight rows from the landed lines, double-quote quoting."""
    return feed.flight_feed_scan_quoted(landed_lines(spark, data_dir))


def _landed_csv(spark: SparkSession, data_dir: str, quoting: bool) -> DataFrame:
    folder = posixpath.join(new_run_dir(spark, "landed-files"), "files")
    csv.write_landed_files(landed_lines(spark, data_dir), folder)
    return csv.csv_scan(spark, folder, schemas.FLIGHTS, quoting=quoting).select(*schemas.FLIGHT_COLUMNS)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines, written out as files and read as CSV with quoting off."""
    return _landed_csv(spark, data_dir, quoting=False)


def csv_scan_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines, written out as files and read as CSV with
    double-quote quoting."""
    return _landed_csv(spark, data_dir, quoting=True)


def _kept_apart(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Stores rows a load leaves out as a table of their own and reads it."""
    target = new_run_dir(spark, label)
    sinks.table_overwrite(rows, target)
    return sinks.read_target(spark, target, rows.schema)


def feed_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines the landed lines that do not fit the flight schema."""
    return _kept_apart(spark, feed.feed_parse_errors(landed_lines(spark, data_dir)), "misfit-lines")


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, data rows and header checks per landed file."""
    return feed.feed_file_summary(landed_lines(spark, data_dir))


# DuckDB statement giving scan_or_empty's rows: the first landed file's typed rows.
SCAN_OR_EMPTY_SQL = (
    f"SELECT * FROM ({feed.FLIGHT_FEED_SCAN_SQL}) "
    "WHERE file_path = (SELECT min(file_path) FROM landed_lines)"
)


def scan_or_empty(
    spark: SparkSession,
    data_dir: str,
    file_path: str | None = None,
    allow_missing: bool = False,
) -> DataFrame:
    """Typed rows of one landed file (by default the first by name), or a
    typed empty table for a missing file when ``allow_missing`` is set."""
    lines = landed_lines(spark, data_dir)
    if file_path is None:
        file_path = lines.agg(F.min("file_path")).first()[0]
    return feed.feed_file_scan(spark, lines, file_path, allow_missing)


# --- ledger and failure log -------------------------------------------------------


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run ledger with its fixed schema."""
    return read_ledger(spark, table_path(data_dir, "run_history"))


def exception_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure log with its fixed schema."""
    return read_failure_log(spark, table_path(data_dir, "exception_log"))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def ledger_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the pending run to execute next."""
    return ledger_ops.ledger_pending(run_history(spark, data_dir))


def ledger_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with each job's pending run closed."""
    ledger = run_history(spark, data_dir)
    return ledger_ops.ledger_close(ledger, ledger_ops.ledger_pending(ledger))


def ledger_open(
    spark: SparkSession, data_dir: str, clock: dt.datetime | None = None
) -> DataFrame:
    """Appends the next pending run of every finished job to a copy of the
    ledger and returns the appended rows. A job the ledger lacks gets a
    full-load seed row, whatever mark it reports."""
    ledger = run_history(spark, data_dir)
    finished = read_table(spark, table_path(data_dir, "finished_runs"), schemas.FINISHED_RUNS)
    known = ledger.select("etl_name").distinct()
    target = new_run_dir(spark, "ledger")
    sinks.table_overwrite(ledger, target)
    opened = ledger_ops.ledger_open(
        ledger,
        finished.join(known, "etl_name", "left_semi"),
        clock or _now(),
        finished.select("etl_name"),
    )
    return sinks.read_target(spark, target, schemas.LEDGER, folder=sinks.table_append(opened, target))


def failure_log(
    spark: SparkSession, data_dir: str, clock: dt.datetime | None = None
) -> DataFrame:
    """Appends the failures not yet logged to a copy of the failure log and
    returns the whole log."""
    log = exception_log(spark, data_dir)
    failures = read_table(spark, table_path(data_dir, "failed_runs"), schemas.FAILED_RUNS)
    target = new_run_dir(spark, "failure-log")
    sinks.table_overwrite(log, target)
    sinks.table_append(ledger_ops.failure_rows(log, failures, clock or _now()), target)
    return sinks.read_target(spark, target, schemas.FAILURE_LOG)


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, closed, pending and skipped counts, latest mark and last run per job."""
    return ledger_ops.ledger_summary(run_history(spark, data_dir))


def conflicting_pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs with more than one pending run."""
    return ledger_ops.conflicting_pending_runs(run_history(spark, data_dir))


def invalid_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows a load cycle cannot act on, with the rule each breaks."""
    return ledger_ops.invalid_ledger_rows(run_history(spark, data_dir))


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures, first and last failure time and latest message per job."""
    return ledger_ops.failure_summary(exception_log(spark, data_dir))


# --- loads ------------------------------------------------------------------------


def new_store(spark: SparkSession, data_dir: str, root: str | None = None) -> load.LoadStore:
    """A load store in a fresh folder, starting from the given ledger and log."""
    return load.LoadStore(
        spark,
        root or new_run_dir(spark, "loads"),
        run_history(spark, data_dir),
        exception_log(spark, data_dir),
    )


def first_pending_job(store: load.LoadStore) -> str:
    """The first job, by name, with a pending run in the store's ledger."""
    return ledger_ops.ledger_pending(store.ledger()).agg(F.min("etl_name")).first()[0]


def incremental_run(
    spark: SparkSession, data_dir: str, clock: dt.datetime | None = None
) -> DataFrame:
    """One load cycle for every job with a pending run, into a fresh store."""
    store = new_store(spark, data_dir)
    return load.incremental_run(spark, lambda: curated(spark, data_dir), store, clock or _now())


def missing_source_cycle(
    spark: SparkSession, data_dir: str, clock: dt.datetime = dt.datetime(2019, 1, 1)
) -> DataFrame:
    """What a load cycle logs whose flights cannot be opened: one failure per
    pending run. Ledger and targets stay as they were."""
    store = new_store(spark, data_dir)
    _, airlines, airports = load_inputs(spark, data_dir)
    missing = posixpath.join(store.root, "no-such-source")
    try:
        load.incremental_run(
            spark, lambda: curate_flights(read_flights(spark, missing), airlines, airports), store, clock
        )
    except load.LoadError:
        return store.failure_changes().select(*schemas.FAILURE_LOG_COLUMNS)
    raise AssertionError("a cycle without its source must fail")


def full_load(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """A full load of the first pending job (by name), into a fresh store."""
    store = new_store(spark, data_dir)
    return load.full_load(
        spark, lambda: curated(spark, data_dir), store, first_pending_job(store), clock or _now()
    )


def delta_load(
    spark: SparkSession,
    data_dir: str,
    mark: str | dt.date = reports.DEFAULT_LATE_MARK,
    clock: dt.datetime | None = None,
    load_id: int | None = None,
) -> DataFrame:
    """A delta past ``mark`` for the first pending job whose filter column is
    EVENT_DATE, or for its run ``load_id``, into a fresh store; returns the
    rows it loaded."""
    store = new_store(spark, data_dir)
    pending = ledger_ops.ledger_pending(store.ledger())
    job = (
        pending.where(F.upper("filter_col1_name") == F.lit(schemas.MARK_COLUMN))
        .agg(F.min("etl_name"))
        .first()[0]
    )
    return load.delta_load(
        spark, lambda: curated(spark, data_dir), store, job, mark, clock or _now(), load_id
    )


# DuckDB statement giving delta_load's rows with its default mark.
DELTA_LOAD_SQL = (
    f"SELECT * FROM ({CURATED_FLIGHTS_SQL}) "
    f"WHERE event_date > DATE '{reports.DEFAULT_LATE_MARK.isoformat()}'"
)

# DuckDB statement giving append_curated's target after its default two runs.
APPEND_CURATED_SQL = f"{CURATED_FLIGHTS_SQL} UNION ALL {CURATED_FLIGHTS_SQL}"


def append_curated(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Curates every flight and appends it to an empty target ``runs`` times."""
    target = new_run_dir(spark, "append-curated")
    for _ in range(runs):
        sinks.table_append(curated(spark, data_dir), target)
    return sinks.read_target(spark, target, schemas.CURATED)


# DuckDB statement giving the curated rows in the declared column order.
CONFORM_TO_TABLE_SQL = (
    f"SELECT {', '.join(schemas.DECLARED_TARGET_COLUMNS)} FROM ({CURATED_FLIGHTS_SQL})"
)


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows in the declared target layout."""
    return sinks.conform_to_table(curated(spark, data_dir))


# DuckDB statements giving the targets of table_overwrite and table_append.
TABLE_OVERWRITE_SQL = "SELECT * FROM flights"
TABLE_APPEND_SQL = "SELECT * FROM flights UNION ALL SELECT * FROM flights"


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes flights to a new target, then replaces it with flights again."""
    flights, _, _ = load_inputs(spark, data_dir)
    target = new_run_dir(spark, "overwrite")
    sinks.table_overwrite(flights, target)
    sinks.table_overwrite(flights, target)
    return sinks.read_target(spark, target, schemas.FLIGHTS)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes flights to a new target, then appends flights to it."""
    flights, _, _ = load_inputs(spark, data_dir)
    target = new_run_dir(spark, "append")
    sinks.table_overwrite(flights, target)
    sinks.table_append(flights, target)
    return sinks.read_target(spark, target, schemas.FLIGHTS)


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the five report views and gives each one's row count."""
    return views.report_view_counts(spark, curated(spark, data_dir))


# Delayed departures by the state they leave from, worst first.
DELAYS_BY_STATE_QUERY = (
    "SELECT origin_airport_state AS state, count(*) AS departures, "
    "count_if(departure_delay > 0) AS late_departures "
    "FROM airline_aggregated WHERE cancelled = 0 GROUP BY ALL ORDER BY late_departures DESC, state"
)
# DuckDB statement giving the same rows over the input tables.
DELAYS_BY_STATE_SQL = reports.over_curated(
    "SELECT origin_airport_state AS state, CAST(count(*) AS BIGINT) AS departures, "
    "CAST(count(*) FILTER (WHERE departure_delay > 0) AS BIGINT) AS late_departures "
    "FROM curated WHERE cancelled = 0 GROUP BY origin_airport_state"
)


def table_query_scan_job(
    spark: SparkSession, data_dir: str, query: str = DELAYS_BY_STATE_QUERY
) -> DataFrame:
    """Runs query text over the loaded tables and the curated table, which
    is registered as ``airline_aggregated``."""
    flights, airlines, airports = load_inputs(spark, data_dir)
    tables = {
        "flights": flights,
        "airlines": airlines,
        "airports": airports,
        "airline_aggregated": curate_flights(flights, airlines, airports),
    }
    return table_query_scan(spark, query, tables)


# --- streams ----------------------------------------------------------------------


def _stream_path(data_dir: str, name: str) -> str:
    """A table as a stream's source. A stream cannot read a single file by
    its path; as a glob, the path stands for one file or a folder of them."""
    return posixpath.join(data_dir, f"{{{name}.parquet}}")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the landed lines into a typed flights table; returns the table."""
    return streams.run_feed_ingest(
        spark,
        _stream_path(data_dir, "landed_lines"),
        new_run_dir(spark, "stream-feed"),
    )


def _stream_inputs(spark: SparkSession, data_dir: str):
    _, airlines, airports = load_inputs(spark, data_dir)
    return _stream_path(data_dir, "flights"), airlines, airports


def stream_curate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams flights into a curated table; returns the table."""
    return streams.run_curate(
        spark,
        *_stream_inputs(spark, data_dir),
        new_run_dir(spark, "stream-curate"),
    )


def stream_monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams flights into the running monthly report; returns its latest state."""
    return streams.run_monthly_counts(
        spark,
        *_stream_inputs(spark, data_dir),
        new_run_dir(spark, "stream-monthly"),
    )


def stream_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams flights into running daily delay counts; returns the latest state."""
    return streams.run_daily_delays(
        spark,
        *_stream_inputs(spark, data_dir),
        new_run_dir(spark, "stream-daily"),
    )


def stream_watermarked_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams flights into daily counts closed by a watermark; returns the closed days."""
    return streams.run_watermarked_daily_counts(
        spark,
        *_stream_inputs(spark, data_dir),
        new_run_dir(spark, "stream-watermark"),
    )


# --- backfill and report upkeep -----------------------------------------------------


def monthly_backfill(
    spark: SparkSession, data_dir: str, clock: dt.datetime | None = None
) -> DataFrame:
    """Backfills a fresh curated target month by month; one row per cycle."""
    return backfill.monthly_backfill(
        spark, *load_inputs(spark, data_dir), new_run_dir(spark, "backfill"), clock or _now()
    )


def monthly_flights_upsert(
    spark: SparkSession, data_dir: str, mark: str | dt.date = reports.DEFAULT_LATE_MARK
) -> DataFrame:
    """Stores the monthly report up to ``mark`` and merges the later counts into it."""
    return backfill.monthly_flights_upsert(
        spark, curated(spark, data_dir), new_run_dir(spark, "upsert"), mark
    )


# --- deliveries and landed files ----------------------------------------------------


def _deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    _, airlines, airports = load_inputs(spark, data_dir)
    return read_table(spark, table_path(data_dir, "flight_deliveries"), schemas.DELIVERIES), airlines, airports


def recover_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every delivery past its mark into a fresh target, then appends the
    flights those loads left out; returns the appended rows."""
    curated_deliveries = deliveries.curate_deliveries(*_deliveries(spark, data_dir))
    target = new_run_dir(spark, "deliveries")
    marks = _kept_apart(spark, deliveries.delivery_marks(curated_deliveries), "delivery-marks")
    deliveries.load_deliveries(curated_deliveries, marks, target)
    recovered = deliveries.recover_late_flights(spark, curated_deliveries, marks, target)
    return recovered.select(*deliveries.RECOVERED_COLUMNS)


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges all deliveries into a fresh target with one current row per
    flight; returns the target."""
    curated_deliveries = deliveries.curate_with_code(*_deliveries(spark, data_dir))
    return deliveries.merge_arrived(spark, curated_deliveries, new_run_dir(spark, "merged-deliveries"))


def load_landed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces a curated target with the flights of all landed files; returns
    the target."""
    _, airlines, airports = load_inputs(spark, data_dir)
    target = new_run_dir(spark, "landed-feed")
    landing.load_landed_feed(landed_lines(spark, data_dir), airlines, airports, target)
    return sinks.read_target(spark, target, schemas.CURATED)


def feed_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every landed line, counted per file."""
    _, airlines, airports = load_inputs(spark, data_dir)
    return landing.feed_load_audit(landed_lines(spark, data_dir), airlines, airports)


def inherited_delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each carrier's late departures follow a late arrival of the
    same aircraft."""
    return rotations.inherited_delays_by_airline(curated(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections between a carrier's flights, and those missed because of delays."""
    return connections.missed_connections(curated(spark, data_dir))


def airport_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest flights between every two airports."""
    return connections.airport_journeys(spark, curated(spark, data_dir))


def predict_on_time(
    spark: SparkSession, data_dir: str, mark: str | dt.date = reports.DEFAULT_LATE_MARK
) -> DataFrame:
    """How likely each flight after ``mark`` is to arrive on time, learned from
    those before."""
    return forecast.predict_on_time(curated(spark, data_dir), mark).select(
        "event_date",
        "airline_name",
        "flight_number",
        "origin_airport",
        "destination_airport",
        "scheduled_departure",
        "arrival_delay",
        "ontime_probability",
    )


# --- single operators of the curation job ---------------------------------------


def load_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier reference list with its fixed schema."""
    return load_inputs(spark, data_dir)[1]


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport reference list with its fixed schema."""
    return load_inputs(spark, data_dir)[2]


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights with their fixed schema and derived ``event_date``."""
    return load_inputs(spark, data_dir)[0].withColumn("event_date", event_date())


LOAD_AIRLINES_SQL = "SELECT * FROM airlines"
LOAD_AIRPORTS_SQL = "SELECT * FROM airports"
LOAD_FLIGHTS_SQL = "SELECT *, try(make_date(year, month, day)) AS event_date FROM flights"


def after_mark(
    spark: SparkSession, data_dir: str, mark: str | dt.date = reports.DEFAULT_LATE_MARK
) -> DataFrame:
    """Curated rows dated strictly after ``mark``."""
    return curated(spark, data_dir, mark)


def on_time_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated flights that arrived on time."""
    return reports.on_time_flights(curated(spark, data_dir))


def delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated flights with a positive total delay."""
    return reports.delayed_flights(curated(spark, data_dir))


def cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated flights with a cancellation reason."""
    return reports.cancelled_flights(curated(spark, data_dir))


def join_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with their carrier name in place of the carrier code."""
    flights, airlines, _ = load_inputs(spark, data_dir)
    columns = [c for c in schemas.FLIGHT_COLUMNS if c != "airline"] + ["airline_name"]
    return curate_join_airline(flights, airlines, fits_broadcast(airlines)).select(*columns)


def _airport_columns(role: str) -> list[str]:
    return schemas.FLIGHT_COLUMNS + [f"{role}_{s}" for s in schemas.ROLE_SUFFIXES]


def join_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with their origin airport's details."""
    flights, _, airports = load_inputs(spark, data_dir)
    joined = curate_join_origin(flights, airports, fits_broadcast(airports))
    return joined.select(*_airport_columns("origin_airport"))


def join_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with their destination airport's details."""
    flights, _, airports = load_inputs(spark, data_dir)
    joined = curate_join_destination(flights, airports, fits_broadcast(airports))
    return joined.select(*_airport_columns("destination_airport"))


def join_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and on-time flights per carrier, from two aggregates joined."""
    return reports.join_aggregates(curated(spark, data_dir))


def join_back_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of the routes flown only once."""
    return reports.once_flown_route_rows(curated(spark, data_dir))


def rank_by_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed-flight counts per carrier, most first."""
    return reports.delays_by_airline(curated(spark, data_dir))

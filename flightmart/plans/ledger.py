"""The run ledger and failure log of the load cycle, as table transformations.

Every operation takes and returns DataFrames and handles any number of jobs
at once. Per-job choices use aggregates (``min`` of a struct led by the id)
rather than windows, so a job holding a large share of the ledger is still
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.functions import as_utc, parse_iso_date
from flightmart.operators.ids import assign_ids


def is_pending() -> Column:
    """Active and not skipped, with the flags compared exactly."""
    return (F.col("is_active") == F.lit("Y")) & (F.col("skip_execution") == F.lit("N"))


def ledger_pending(ledger: DataFrame) -> DataFrame:
    """Per job, the pending row with the lowest id, all ten columns unchanged."""
    others = [c for c in schemas.LEDGER_COLUMNS if c not in ("id", "etl_name")]
    first = (
        ledger.where(is_pending())
        .groupBy("etl_name")
        .agg(F.min(F.struct("id", *others)).alias("_run"))
    )
    return first.select(
        *[
            F.col("etl_name") if c == "etl_name" else F.col(f"_run.{c}").alias(c)
            for c in schemas.LEDGER_COLUMNS
        ]
    )


LEDGER_PENDING_SQL = (
    "SELECT * FROM run_history WHERE is_active = 'Y' AND skip_execution = 'N' "
    "QUALIFY row_number() OVER (PARTITION BY etl_name ORDER BY id) = 1"
)


def ledger_close(ledger: DataFrame, finished: DataFrame) -> DataFrame:
    """The whole ledger with ``is_active = 'N'`` on each row whose id and job
    name both equal those of a finished run; every other value unchanged."""
    done = finished.select("id", "etl_name").distinct().withColumn("_done", F.lit(True))
    joined = ledger.join(done, ["id", "etl_name"], "left")
    return joined.select(
        *[
            F.when(F.col("_done"), F.lit("N")).otherwise(F.col("is_active")).alias(c)
            if c == "is_active"
            else F.col(c)
            for c in schemas.LEDGER_COLUMNS
        ]
    )


LEDGER_CLOSE_SQL = (
    "SELECT r.id, r.etl_name, r.skip_execution, r.full_load, "
    "CASE WHEN p.id IS NOT NULL THEN 'N' ELSE r.is_active END AS is_active, "
    "r.run_date, r.filter_col1_name, r.filter_col1_value, r.filter_col2_name, r.filter_col2_value "
    f"FROM run_history r LEFT JOIN ({LEDGER_PENDING_SQL}) p ON r.id = p.id AND r.etl_name = p.etl_name"
)


def max_id(df: DataFrame, column: str = "id") -> int:
    """The largest id in ``df``, 0 for an empty table: one value to the driver."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def successor_rows(
    ledger: DataFrame,
    marks: DataFrame,
    clock: dt.datetime,
    new_jobs: DataFrame | None = None,
    start_id: int | None = None,
) -> DataFrame:
    """The next pending run per finished job, and a seed row per new job.

    ``marks`` holds (``etl_name``, ``mark``) with a date or NULL mark per
    finished job: a date gives a delta run past it, NULL a full load.
    ``new_jobs`` holds ``etl_name`` values; those the ledger lacks get a
    full-load seed row. Ids continue after ``start_id`` (default: the
    ledger's largest id) in job-name order.
    """
    full = F.col("mark").isNull()
    rows = marks.select(
        "etl_name",
        F.when(full, F.lit("Y")).otherwise(F.lit("N")).alias("full_load"),
        F.date_format("mark", "yyyy-MM-dd").alias("filter_col1_value"),
    )
    if new_jobs is not None:
        known = ledger.select("etl_name").distinct()
        seeds = (
            new_jobs.select("etl_name")
            .distinct()
            .join(known, "etl_name", "left_anti")
            .select(
                "etl_name",
                F.lit("Y").alias("full_load"),
                F.lit(None).cast("string").alias("filter_col1_value"),
            )
        )
        rows = rows.unionByName(seeds)
    first_id = max_id(ledger) if start_id is None else start_id
    numbered = assign_ids(rows, ["etl_name", "full_load", "filter_col1_value"], first_id)
    return numbered.select(
        "id",
        "etl_name",
        F.lit("N").alias("skip_execution"),
        "full_load",
        F.lit("Y").alias("is_active"),
        F.lit(as_utc(clock)).cast("timestamp").alias("run_date"),
        F.lit(schemas.MARK_COLUMN).alias("filter_col1_name"),
        "filter_col1_value",
        F.lit(None).cast("string").alias("filter_col2_name"),
        F.lit(None).cast("string").alias("filter_col2_value"),
    )


def ledger_open(
    ledger: DataFrame,
    marks: DataFrame,
    clock: dt.datetime,
    new_jobs: DataFrame | None = None,
) -> DataFrame:
    """The rows to append to the ledger: one successor per finished job and
    a full-load seed per new job, with ids above every existing id."""
    return successor_rows(ledger, marks, clock, new_jobs)


def failure_rows(
    log: DataFrame, failures: DataFrame, clock: dt.datetime, start_id: int | None = None
) -> DataFrame:
    """Failure-log rows for (``etl_name``, ``run_id``, ``message``) failures.

    Job names are right-padded with spaces to the log's width (longer names
    stay whole); a missing run id becomes 0, for failures before a run was
    chosen. Ids continue after ``start_id`` (default: the log's largest id).
    """
    width = schemas.FAILURE_LOG_NAME_WIDTH
    name = F.col("etl_name")
    rows = failures.select(
        F.when(F.length(name) >= width, name).otherwise(F.rpad(name, width, " ")).alias("etl_name"),
        F.coalesce(F.col("run_id").cast("long"), F.lit(0).cast("long")).alias("run_id"),
        F.col("message").alias("exception_message"),
    )
    first_id = max_id(log) if start_id is None else start_id
    numbered = assign_ids(rows, ["etl_name", "run_id", "exception_message"], first_id)
    return numbered.select(
        "id",
        "etl_name",
        "run_id",
        F.lit(as_utc(clock)).cast("timestamp").alias("date_time"),
        "exception_message",
    )


def failure_log_append(log: DataFrame, failures: DataFrame, clock: dt.datetime) -> DataFrame:
    """The failure log after appending one row per failure; nothing is deduplicated."""
    return log.select(*schemas.FAILURE_LOG_COLUMNS).unionByName(
        failure_rows(log, failures, clock)
    )


# --- ledger and failure-log reports -------------------------------------------


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per job: runs, closed, pending and skipped counts, the latest valid
    mark and the last run time. Flags compare exactly."""
    return ledger.groupBy("etl_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("is_active") == "N").alias("closed"),
        F.count_if(is_pending()).alias("pending"),
        F.count_if(F.col("skip_execution") == "Y").alias("skipped"),
        F.max(parse_iso_date("filter_col1_value")).alias("latest_mark"),
        F.max("run_date").alias("last_run_date"),
    )


LEDGER_SUMMARY_SQL = (
    "SELECT etl_name, CAST(count(*) AS BIGINT) AS runs, "
    "CAST(count(*) FILTER (WHERE is_active = 'N') AS BIGINT) AS closed, "
    "CAST(count(*) FILTER (WHERE is_active = 'Y' AND skip_execution = 'N') AS BIGINT) AS pending, "
    "CAST(count(*) FILTER (WHERE skip_execution = 'Y') AS BIGINT) AS skipped, "
    "max(CASE WHEN regexp_full_match(filter_col1_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(filter_col1_value, '%Y-%m-%d')::DATE END) AS latest_mark, "
    "max(run_date) AS last_run_date FROM run_history GROUP BY etl_name"
)


def conflicting_pending_runs(ledger: DataFrame) -> DataFrame:
    """Jobs with two or more pending runs, with their ids in ascending order."""
    return (
        ledger.where(is_pending())
        .groupBy("etl_name")
        .agg(F.count(F.lit(1)).alias("pending_runs"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("pending_runs") >= 2)
    )


CONFLICTING_PENDING_RUNS_SQL = (
    "SELECT etl_name, CAST(count(*) AS BIGINT) AS pending_runs, list_sort(list(id)) AS ids "
    "FROM run_history WHERE is_active = 'Y' AND skip_execution = 'N' "
    "GROUP BY etl_name HAVING count(*) >= 2"
)


def invalid_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows a load cycle cannot act on reliably, with the first rule
    each one breaks."""
    flags_ok = None
    for flag in ("skip_execution", "full_load", "is_active"):
        ok = F.col(flag).isin("Y", "N")
        flags_ok = ok if flags_ok is None else flags_ok & ok
    delta = F.col("full_load") == "N"
    value = F.col("filter_col1_value")
    problem = (
        F.when(~F.coalesce(flags_ok, F.lit(False)), F.lit("bad_flag"))
        .when(
            delta
            & (
                F.col("filter_col1_name").isNull()
                | (F.upper("filter_col1_name") != F.lit(schemas.MARK_COLUMN))
            ),
            F.lit("bad_filter_column"),
        )
        .when(delta & (value.isNull() | (value == "")), F.lit("missing_mark"))
        .when(delta & parse_iso_date(value).isNull(), F.lit("bad_mark"))
        .when((F.col("full_load") == "Y") & value.isNotNull(), F.lit("mark_on_full_load"))
    )
    return (
        ledger.select("id", "etl_name", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


INVALID_LEDGER_ROWS_SQL = (
    "SELECT id, etl_name, problem FROM (SELECT id, etl_name, CASE "
    "WHEN NOT (coalesce(skip_execution IN ('Y', 'N'), false) AND coalesce(full_load IN ('Y', 'N'), false) "
    "AND coalesce(is_active IN ('Y', 'N'), false)) THEN 'bad_flag' "
    "WHEN full_load = 'N' AND (filter_col1_name IS NULL OR upper(filter_col1_name) <> 'EVENT_DATE') "
    "THEN 'bad_filter_column' "
    "WHEN full_load = 'N' AND (filter_col1_value IS NULL OR filter_col1_value = '') THEN 'missing_mark' "
    "WHEN full_load = 'N' AND NOT coalesce(regexp_full_match(filter_col1_value, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(filter_col1_value, '%Y-%m-%d') IS NOT NULL, false) "
    "THEN 'bad_mark' "
    "WHEN full_load = 'Y' AND filter_col1_value IS NOT NULL THEN 'mark_on_full_load' END AS problem "
    "FROM run_history) WHERE problem IS NOT NULL"
)


def failure_summary(log: DataFrame) -> DataFrame:
    """Per job (trailing spaces removed): failures, first and last failure
    time and the latest message.

    The latest message is the one with the greatest time, ties broken by the
    greatest id; rows without a time count only when the job has no other.
    ``max_by`` keeps this a mergeable aggregate, so a job with very many
    failures never gathers its rows in one place.
    """
    order = F.struct(F.col("date_time").isNotNull(), F.col("date_time"), F.col("id"))
    return log.groupBy(F.rtrim("etl_name").alias("etl_name")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("date_time").alias("first_failure"),
        F.max("date_time").alias("last_failure"),
        F.max_by("exception_message", order).alias("last_message"),
    )


FAILURE_SUMMARY_SQL = (
    "SELECT rtrim(etl_name, ' ') AS etl_name, CAST(count(*) AS BIGINT) AS failures, "
    "min(date_time) AS first_failure, max(date_time) AS last_failure, "
    "arg_max(exception_message, (date_time IS NOT NULL, coalesce(date_time, TIMESTAMPTZ '1970-01-01'), id)) "
    "AS last_message FROM exception_log GROUP BY rtrim(etl_name, ' ')"
)

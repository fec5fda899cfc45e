"""Month-by-month backfill of the curated target, and merging a delta's
counts into a stored monthly report.

Backfill: flights are offered as (year, month) batches in calendar order.
Each batch is one load cycle: its rows past the mark are appended to the
target, the next mark is read from what was written, and the ledger gets the
closed run and its successor.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart import schemas
from flightmart.functions import as_utc
from flightmart.plans import reports
from flightmart.plans.curate import CURATED_FLIGHTS_SQL, after_mark, curate_flights, parse_mark
from flightmart.workspace import shared_dir

BACKFILL_JOB = "monthly-backfill"
CYCLES = T.StructType(
    [
        T.StructField("cycle", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("mark_in", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("mark_out", T.DateType()),
    ]
)


def _ledger_row(run_id: int, mark: dt.date | None, active: str, clock: dt.datetime) -> tuple:
    full = "Y" if mark is None else "N"
    value = mark.isoformat() if mark else None
    return (run_id, BACKFILL_JOB, "N", full, active, as_utc(clock), schemas.MARK_COLUMN, value, None, None)


def monthly_backfill(
    spark: SparkSession,
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    root: str,
    clock: dt.datetime,
) -> DataFrame:
    """Loads a fresh curated target month by month.

    A month is one cycle, also if all its flights drop. While no date has been
    loaded, a cycle takes all curated rows of its month, undated ones included;
    later ones take those dated after the latest date loaded so far. The filter
    on year and month reaches the scan, so flights are read about once overall.

    Returns one row per cycle: ``cycle, year, month, mark_in, rows_loaded,
    mark_out``, counted from the rows written. The target is ``root/target``,
    partitioned by ``load_id`` (the cycle's ledger id). The ledger is
    ``root/ledger``: each cycle adds its closed run, the last one also the run
    that is pending next.
    """
    curated = curate_flights(flights, airlines, airports)
    target, ledger = posixpath.join(root, "target"), posixpath.join(root, "ledger")
    # One row per calendar month, however many flights there are.
    months = flights.select("year", "month").distinct().orderBy("year", "month").collect()
    cycles, mark = [], None
    for cycle, (year, month) in enumerate(months, start=1):
        batch = curated.where(F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)))
        load = posixpath.join(target, f"load_id={cycle}")
        after_mark(batch, mark).write.parquet(load)
        loaded, last = (
            spark.read.schema(schemas.CURATED).parquet(load).agg(F.count(F.lit(1)), F.max("event_date")).first()
        )
        cycles.append((cycle, year, month, mark, loaded, last or mark))
        closed = spark.createDataFrame([_ledger_row(cycle, mark, "N", clock)], schemas.LEDGER)
        closed.write.mode("append").parquet(ledger)
        mark = last or mark
    pending = spark.createDataFrame([_ledger_row(len(months) + 1, mark, "Y", clock)], schemas.LEDGER)
    pending.write.mode("append").parquet(ledger)
    return spark.createDataFrame(cycles, CYCLES)


MONTHLY_BACKFILL_SQL = (
    f"WITH curated AS ({CURATED_FLIGHTS_SQL}), "
    "m AS (SELECT b.year, b.month, (SELECT max(event_date) FROM curated c WHERE c.year = b.year "
    "AND c.month = b.month) AS last FROM (SELECT DISTINCT year, month FROM flights) b), "
    "c AS (SELECT CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS cycle, year, month, "
    "max(last) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS mark_out FROM m), "
    "d AS (SELECT cycle, year, month, lag(mark_out) OVER (ORDER BY cycle) AS mark_in, mark_out FROM c) "
    "SELECT cycle, year, month, mark_in, (SELECT count(*) FROM curated x WHERE x.year = d.year "
    "AND x.month = d.month AND (d.mark_in IS NULL OR x.event_date > d.mark_in))::BIGINT AS rows_loaded, "
    "mark_out FROM d"
)


def merge_counts(
    stored: DataFrame, delta: DataFrame, keys: list[str], count: str
) -> DataFrame:
    """Adds each delta group's ``count`` to the stored row with equal keys
    (NULL equals NULL) and inserts groups the stored report lacks."""
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(count).alias("_s_n"))
    d = delta.select(*[F.col(k).alias(f"_d_{k}") for k in keys], F.col(count).alias("_d_n"))
    on = None
    for k in keys:
        same = F.col(f"_s_{k}").eqNullSafe(F.col(f"_d_{k}"))
        on = same if on is None else on & same
    merged = s.join(d, on, "full_outer")
    matched = F.col("_s_n").isNotNull()
    return merged.select(
        (F.coalesce("_s_n", F.lit(0)) + F.coalesce("_d_n", F.lit(0))).cast("long").alias(count),
        *[F.when(matched, F.col(f"_s_{k}")).otherwise(F.col(f"_d_{k}")).alias(k) for k in keys],
    )


_MONTHLY_KEYS = ["year", "month", "airline_name", "origin_airport_name"]


def monthly_flights_upsert(
    spark: SparkSession,
    curated: DataFrame,
    root: str,
    mark: str | dt.date = reports.DEFAULT_LATE_MARK,
) -> DataFrame:
    """Stores the monthly report over rows up to ``mark`` (and undated rows),
    then merges the counts of the delta past ``mark`` into it.

    The report is partitioned by month, and the merge rewrites only the months
    the delta has rows in. Only report-sized data is shuffled, never the rows
    already counted. Returns the merged report as read back.
    """
    day = parse_mark(mark)
    shared_dir(spark)
    report = posixpath.join(root, "monthly_flights")
    earlier = curated.where(F.col("event_date").isNull() | (F.col("event_date") <= F.lit(day)))
    months = ["year", "month"]
    reports.monthly_flights(earlier).write.partitionBy(*months).parquet(report)
    delta = reports.monthly_flights(after_mark(curated, day)).checkpoint(eager=True)
    stored = spark.read.schema(delta.schema).parquet(report)
    touched = stored.join(delta.select(*months).distinct(), months, "left_semi")
    # Fixed first: the write replaces the partitions that the merge reads.
    merged = merge_counts(touched, delta, _MONTHLY_KEYS, "flight_count").checkpoint(eager=True)
    dynamic = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    dynamic.partitionBy(*months).parquet(report)
    return spark.read.schema(delta.schema).parquet(report).select("flight_count", *_MONTHLY_KEYS)

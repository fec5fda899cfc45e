"""Curated targets fed by deliveries that bring flights late or more than once.

A delta load takes only flights dated after the latest date loaded so far, its
delivery's mark. Flights that come later than that, or without a valid date, stay
out. :func:`load_deliveries` loads that way, and :func:`recover_late_flights` adds
what such loads left out, each record once.

:func:`merge_deliveries` keeps another kind of target, with one current row per
flight: a flight that is delivered again replaces its older row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart import schemas
from flightmart.operators.dimensions import bounded_broadcast
from flightmart.plans.curate import CURATED_FLIGHTS_SQL, curate_flights
from flightmart.sources import sinks

DELIVERY_COLUMNS = tuple(name for name, _ in schemas.DELIVERY_KEY_FIELDS)


def curate_deliveries(deliveries: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Delivered flights, curated, with their ``record_id`` and ``delivered_on``."""
    return curate_flights(deliveries, airlines, airports, keep=DELIVERY_COLUMNS)


def delivery_marks(curated: DataFrame) -> DataFrame:
    """(``delivered_on``, ``mark_in``): the latest date that earlier deliveries
    loaded, null if none did.

    Rows that a load leaves out are never later than its mark, so the latest date
    loaded is the latest date delivered. The window runs over one row a delivery.
    """
    earlier = Window.orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1)
    latest = curated.groupBy("delivered_on").agg(F.max("event_date").alias("_latest"))
    return latest.select("delivered_on", F.max("_latest").over(earlier).alias("mark_in"))


def _left_out() -> Column:
    """Whether a load past ``mark_in`` leaves the row out."""
    dated_after = F.coalesce(F.col("event_date") > F.col("mark_in"), F.lit(False))
    return F.col("mark_in").isNotNull() & ~dated_after


def load_deliveries(curated: DataFrame, marks: DataFrame, target: str) -> None:
    """Appends to ``target`` what one delta load per delivery, in order of
    delivery, takes of the curated rows. All loads are one write."""
    taken = curated.join(bounded_broadcast(marks), "delivered_on").where(~_left_out())
    sinks.table_append(taken.select(*schemas.CURATED_DELIVERIES.fieldNames()), target)


def recover_late_flights(spark: SparkSession, curated: DataFrame, marks: DataFrame, target: str) -> DataFrame:
    """Appends to ``target`` the curated rows that its delta loads left out and
    that it does not hold yet. Returns them as stored, with their ``mark_in``.

    Only rows that a load leaves out are compared with the target, by record id,
    and only with the same kind of rows there, so the bulk of both tables is neither
    shuffled nor read beyond the columns that tell. A second run, also after one that
    was stopped, appends what is still missing and nothing twice.
    """
    marks = bounded_broadcast(marks)
    held = sinks.read_target(spark, target, schemas.CURATED_DELIVERIES)
    recovered = held.join(marks, "delivered_on").where(_left_out()).select("record_id")
    late = curated.join(marks, "delivered_on").where(_left_out())
    missing = late.join(recovered, "record_id", "left_anti").select(*schemas.CURATED_DELIVERIES.fieldNames())
    written = sinks.table_append(missing, target)
    return sinks.read_target(spark, target, schemas.CURATED_DELIVERIES, folder=written).join(marks, "delivered_on")


# Columns of the rows that recover_late_flights reports.
RECOVERED_COLUMNS = [
    "record_id",
    "delivered_on",
    "mark_in",
    "event_date",
    "airline_name",
    "flight_number",
    "origin_airport",
    "destination_airport",
]

_CURATED_DELIVERIES_SQL = CURATED_FLIGHTS_SQL.replace("SELECT f.", "SELECT f.record_id, f.delivered_on, f.", 1).replace(
    "FROM flights f", "FROM flight_deliveries f"
)

# DuckDB statement giving the recovered rows over tables named
# flight_deliveries, airlines and airports.
RECOVER_LATE_FLIGHTS_SQL = (
    f"WITH curated AS ({_CURATED_DELIVERIES_SQL}), marked AS (SELECT *, (SELECT max(event_date) FROM curated e "
    "WHERE e.delivered_on < d.delivered_on) AS mark_in FROM (SELECT DISTINCT delivered_on FROM curated) d) "
    f"SELECT {', '.join(RECOVERED_COLUMNS)} FROM curated JOIN marked USING (delivered_on) "
    "WHERE mark_in IS NOT NULL AND (event_date IS NULL OR event_date <= mark_in)"
)


# --- one current row per flight -----------------------------------------------------

# What makes two delivered rows the same flight; the carrier by its code.
FLIGHT_KEY = [
    "year",
    "month",
    "day",
    "airline",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
]
# A stored row is a flight's row or, with ``replaced``, says that the row with its
# record id is no longer current.
_STORED = T.StructType(
    [
        *schemas.CURATED_DELIVERIES.fields,
        T.StructField("airline", T.StringType()),
        T.StructField("replaced", T.BooleanType()),
    ]
)
_MONTH = ["year", "month"]


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The current row of every flight that was merged into ``target``."""
    stored = sinks.read_target(spark, target, _STORED)
    replaced = stored.where("replaced").select("record_id")
    current = stored.where("not replaced").join(replaced, "record_id", "left_anti")
    return current.select(*schemas.CURATED_DELIVERIES.fieldNames())


def merge_deliveries(spark: SparkSession, delivered: DataFrame, target: str) -> None:
    """Merges one or more curated deliveries, which also carry the ``airline``
    code, into ``target``: of each flight's rows, the last delivered one stays, whole; of
    several, the one with the greatest record id.

    One write adds the new rows and names the rows they replace, so its
    size follows the delivery, not the target. Only the months that the delivery
    has flights in are compared, by key and record id. Merging a delivery again,
    also an old one after newer ones, changes nothing.
    """
    # One row per month.
    months = delivered.select(*_MONTH).distinct().collect()
    in_months = reduce(
        Column.__or__,
        [F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)) for y, m in months],
        F.lit(False),
    )
    heads = [*FLIGHT_KEY, *DELIVERY_COLUMNS]
    held = sinks.read_target(spark, target, _STORED).where(in_months & ~F.col("replaced")).select(*heads)
    offered = delivered.withColumn("held", F.lit(False)).unionByName(
        held.withColumn("held", F.lit(True)), allowMissingColumns=True
    )
    # The newest row of each flight is found in every task first, so a flight that
    # is sent again and again reaches the shuffle as one row a task. Rows that were
    # replaced before are older than the current one and change nothing.
    order = F.struct("delivered_on", "record_id", "held")
    values = [c for c in offered.columns if c not in FLIGHT_KEY]
    flights = (
        offered.groupBy(*FLIGHT_KEY)
        .agg(
            F.max_by(F.struct(*values), order).alias("newest"),
            F.max_by(F.when(F.col("held"), F.col("record_id")), F.when(F.col("held"), order)).alias("old_id"),
        )
        .where("not newest.held")
    )
    added = flights.select(*FLIGHT_KEY, "newest.*").withColumn("replaced", F.lit(False)).drop("held")
    replaced = flights.where("old_id is not null").select(F.col("old_id").alias("record_id"), *_MONTH)
    changes = added.unionByName(replaced.withColumn("replaced", F.lit(True)), allowMissingColumns=True)
    sinks.table_append(changes.select(*_STORED.fieldNames()), target, partition_by=_MONTH)


def curate_with_code(deliveries: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Curated deliveries that keep their carrier's code as ``airline``."""
    coded = deliveries.withColumn("_code", F.col("airline"))
    curated = curate_flights(coded, airlines, airports, keep=(*DELIVERY_COLUMNS, "_code"))
    return curated.withColumnRenamed("_code", "airline")


def merge_arrived(spark: SparkSession, curated: DataFrame, target: str) -> DataFrame:
    """Merges all arrived deliveries of curated rows (see :func:`curate_with_code`)
    into ``target`` and returns the target.

    The newest delivery is merged on its own, as it is when deliveries are merged as
    they come. Those before it go in as one step: the last delivered row of a flight
    stays whether its deliveries merge together or one after the other.
    """
    latest = F.lit(curated.agg(F.max("delivered_on")).first()[0]).cast("date")
    merge_deliveries(spark, curated.where(F.col("delivered_on") < latest), target)
    merge_deliveries(spark, curated.where(F.col("delivered_on") == latest), target)
    return read_merged(spark, target)


# DuckDB statement giving the merged target over the same tables.
MERGE_DELIVERIES_SQL = (
    f"SELECT {', '.join(schemas.CURATED_DELIVERIES.fieldNames())} FROM ("
    + _CURATED_DELIVERIES_SQL.replace("SELECT f.", "SELECT f.airline, f.", 1)
    + f") QUALIFY row_number() OVER (PARTITION BY {', '.join(FLIGHT_KEY)} ORDER BY delivered_on DESC, record_id DESC) = 1"
)

"""Delays along an aircraft's day: which late departures were inherited from the
flight before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.plans.reports import over_curated


def inherited_delays_by_airline(curated: DataFrame) -> DataFrame:
    """Per carrier, its legs, those with a previous leg, its late departures and
    those of them whose aircraft had arrived late before.

    A leg is a flight that was not cancelled, with an aircraft and a date. Its
    previous legs are those of the same aircraft and day, of any carrier, with the
    latest scheduled departure below its own. Of several, the greatest arrival delay
    counts; unknown ones only if there is no other.

    Legs of equal aircraft, day, departure and carrier are added up before the
    shuffle. An aircraft's day then has at most one row per carrier and minute,
    however many flights an aircraft is said to have flown.
    """
    legs = curated.where((F.col("cancelled") == 0) & F.col("tail_number").isNotNull() & F.col("event_date").isNotNull())
    slots = legs.groupBy("tail_number", "event_date", "scheduled_departure", "airline_name").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("departure_delay") > 0).alias("late"),
        F.max("arrival_delay").alias("arrived"),
    )
    before = (
        Window.partitionBy("tail_number", "event_date")
        .orderBy("scheduled_departure")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # The greatest departure comes first in the struct, then the greatest known delay.
    leg = F.when(F.col("scheduled_departure").isNotNull(), F.struct("scheduled_departure", "arrived"))
    previous = slots.withColumn("previous", F.max(leg).over(before))
    late = F.sum("late")
    inherited = F.coalesce(F.sum(F.when(F.col("previous.arrived") > 0, F.col("late"))), F.lit(0))
    return previous.groupBy("airline_name").agg(
        F.sum("legs").alias("legs"),
        F.coalesce(F.sum(F.when(F.col("previous").isNotNull(), F.col("legs"))), F.lit(0)).alias("with_previous"),
        late.alias("late_departures"),
        inherited.alias("inherited"),
        F.when(late > 0, inherited / late).alias("inherited_share"),
    )


# DuckDB statement giving the same rows, by looking up every leg's previous ones.
INHERITED_DELAYS_BY_AIRLINE_SQL = over_curated(
    ", legs AS (SELECT tail_number, event_date, scheduled_departure, airline_name, departure_delay, arrival_delay "
    "FROM curated WHERE cancelled = 0 AND tail_number IS NOT NULL AND event_date IS NOT NULL), "
    "times AS (SELECT l.*, (SELECT max(p.scheduled_departure) FROM legs p WHERE p.tail_number = l.tail_number "
    "AND p.event_date = l.event_date AND p.scheduled_departure < l.scheduled_departure) AS previous FROM legs l), "
    "inbound AS (SELECT t.*, (SELECT max(p.arrival_delay) FROM legs p WHERE p.tail_number = t.tail_number "
    "AND p.event_date = t.event_date AND p.scheduled_departure = t.previous) AS inbound FROM times t), "
    "counted AS (SELECT airline_name, count(*) AS legs, count(previous) AS with_previous, "
    "count(*) FILTER (WHERE departure_delay > 0) AS late_departures, "
    "count(*) FILTER (WHERE departure_delay > 0 AND inbound > 0) AS inherited FROM inbound GROUP BY airline_name) "
    "SELECT *, CASE WHEN late_departures > 0 THEN inherited / late_departures END AS inherited_share FROM counted"
)

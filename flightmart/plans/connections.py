"""Passengers' ways through the network: connections missed because of delays, and
the fewest flights between any two airports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.dimensions import bounded_broadcast
from flightmart.plans.reports import over_curated
from flightmart.workspace import shared_dir

# Minutes between a scheduled arrival and a departure that make a connection, and
# those a passenger needs to change.
SHORTEST, LONGEST = 30, 180


def _minute(clock: str, next_day: Column) -> Column:
    """The minute of an HHMM clock time on the flight's date or the day after."""
    day = F.unix_date("event_date").cast("long") + next_day.cast("int")
    return day * 1440 + F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def _pairs(arrivals: DataFrame, departures: DataFrame, keys: list[str], sign: int) -> DataFrame:
    """Connections between arrivals and departures with equal ``keys``,
    counted with ``sign``.

    Flights with the same minute and delay are counted first, so the pairs that meet
    are bounded by minutes and delays, not by flights. A connection's two ends are in
    the same span of ``LONGEST`` minutes or in neighbouring ones."""
    span = F.floor(F.col("minute") / LONGEST)
    cells = [*keys, "minute", "delay"]
    first = arrivals.groupBy(*cells).agg(F.count(F.lit(1)).alias("n")).withColumn("span", F.explode(F.array(span, span + 1)))
    second = departures.groupBy(*cells).agg(F.count(F.lit(1)).alias("m")).withColumn("span", span)
    second = second.withColumnsRenamed({"minute": "leaves", "delay": "late"})
    gap = F.col("leaves") - F.col("minute")
    met = first.join(second, [*keys, "span"]).where(gap.between(SHORTEST, LONGEST))
    number = F.lit(sign) * F.col("n") * F.col("m")
    left = gap + F.col("late") - F.col("delay")
    return met.groupBy("airport", "airline_name").agg(
        F.sum(number).alias("connections"),
        F.sum(F.when(left.isNull(), number).otherwise(0)).alias("unknown"),
        F.sum(F.when(left < SHORTEST, number).otherwise(0)).alias("missed"),
    )


def missed_connections(curated: DataFrame) -> DataFrame:
    """Per airport and carrier, the scheduled connections between two of its
    flights, those with an unknown delay, and those missed because of delays.

    The second flight leaves 30 to 180 minutes after the scheduled arrival of the
    first, and does not go back to where that came from. It is missed if delays leave
    less than 30 minutes. Ways back are counted apart and subtracted, which lets all
    other connections be counted without regard to where the flights come from and go.
    """
    dated = curated.where(F.col("event_date").isNotNull())
    overnight = F.col("scheduled_arrival") < F.col("scheduled_departure")
    arrivals = dated.where(F.col("scheduled_arrival").isNotNull()).select(
        F.col("destination_airport").alias("airport"),
        "airline_name",
        F.col("origin_airport").alias("other"),
        _minute("scheduled_arrival", F.coalesce(overnight, F.lit(False))).alias("minute"),
        F.col("arrival_delay").alias("delay"),
    )
    departures = dated.select(
        F.col("origin_airport").alias("airport"),
        "airline_name",
        F.col("destination_airport").alias("other"),
        _minute("scheduled_departure", F.lit(False)).alias("minute"),
        F.col("departure_delay").alias("delay"),
    )
    place = ["airport", "airline_name"]
    counts = _pairs(arrivals, departures, place, 1).unionByName(_pairs(arrivals, departures, [*place, "other"], -1))
    totals = counts.groupBy(*place).agg(*[F.sum(c).alias(c) for c in ("connections", "unknown", "missed")])
    known = F.col("connections") - F.col("unknown")
    return totals.where("connections > 0").withColumn("missed_share", F.when(known > 0, F.col("missed") / known))


# DuckDB statement giving the same rows by pairing the flights themselves.
MISSED_CONNECTIONS_SQL = over_curated(
    ", timed AS (SELECT *, epoch(event_date)::BIGINT // 60 + scheduled_departure // 100 * 60 + scheduled_departure % 100 "
    "AS leaves, epoch(event_date)::BIGINT // 60 + scheduled_arrival // 100 * 60 + scheduled_arrival % 100 "
    "+ CASE WHEN scheduled_arrival < scheduled_departure THEN 1440 ELSE 0 END AS arrives "
    "FROM curated WHERE event_date IS NOT NULL), "
    "pairs AS (SELECT b.origin_airport AS airport, b.airline_name, "
    "b.leaves - a.arrives + b.departure_delay - a.arrival_delay AS remaining FROM timed a JOIN timed b "
    "ON a.destination_airport = b.origin_airport AND a.airline_name = b.airline_name "
    "AND b.destination_airport <> a.origin_airport AND b.leaves BETWEEN a.arrives + 30 AND a.arrives + 180), "
    "counted AS (SELECT airport, airline_name, count(*) AS connections, count(*) - count(remaining) AS unknown, "
    "count(*) FILTER (WHERE remaining < 30) AS missed FROM pairs GROUP BY airport, airline_name) "
    "SELECT *, CASE WHEN connections > unknown THEN missed / (connections - unknown) END AS missed_share FROM counted"
)


def airport_journeys(spark: SparkSession, curated: DataFrame) -> DataFrame:
    """For every two airports that flights link, the fewest ``flights`` from
    one to the other, the smallest total ``distance`` with so many, and the airports
    between (``via``).

    Flights that were cancelled or diverted make no route. The fact is read once, for
    the routes. Each round then extends the journeys of the round before by one route,
    so a round handles pairs of airports only, and there are as many rounds as the
    longest journey has flights.
    """
    shared_dir(spark)
    flown = F.coalesce(F.col("cancelled") != 1, F.lit(True)) & F.coalesce(F.col("diverted") != 1, F.lit(True))
    routes = (
        curated.where(flown & (F.col("origin_airport") != F.col("destination_airport")))
        .groupBy("origin_airport", "destination_airport")
        .agg(F.min("distance").cast("long").alias("distance"))
        .checkpoint(eager=True)
    )
    onward = bounded_broadcast(
        routes.select(F.col("origin_airport").alias("change"), F.col("destination_airport").alias("to"), F.col("distance").alias("more"))
    )
    pair = ["origin_airport", "destination_airport"]
    latest = routes.select(*pair, F.lit(1).alias("flights"), "distance", F.array().cast("array<string>").alias("via"))
    journeys = latest
    while True:
        further = (
            latest.join(onward, F.col("destination_airport") == F.col("change"))
            .where(F.col("to") != F.col("origin_airport"))
            .select(
                "origin_airport",
                F.col("to").alias("destination_airport"),
                (F.col("flights") + 1).alias("flights"),
                (F.col("distance") + F.col("more")).alias("distance"),
                F.array_append("via", F.col("change")).alias("via"),
            )
            .join(journeys.select(*pair), pair, "left_anti")
        )
        best = F.min(F.struct("flights", "distance", "via")).alias("best")
        latest = further.groupBy(*pair).agg(best).select(*pair, "best.*").checkpoint(eager=True)
        if latest.isEmpty():
            return journeys
        journeys = journeys.unionByName(latest)

"""Reports over the curated flights table.

Every report is a single scan of the curated table followed by a partial
(map-side) aggregate and a final aggregate, so a carrier or hub holding a
large share of the rows is pre-aggregated in each task before the shuffle.
Reports group by trimmed names, not codes: two codes sharing a name merge.

Each report has a DuckDB statement (``*_SQL``) that states the same result
over tables named ``flights``, ``airlines`` and ``airports``; the tests
compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import cancellation_label, is_delayed, is_on_time
from flightmart.operators.bitmaps import key_bitmap, matching_rows
from flightmart.plans.curate import CURATED_FLIGHTS_SQL, parse_mark


def over_curated(body: str) -> str:
    """A DuckDB statement with the curated table available as ``curated``."""
    return f"WITH curated AS ({CURATED_FLIGHTS_SQL}) {body}"


def _count(predicate=None):
    return F.count(F.lit(1)) if predicate is None else F.count_if(predicate)


# --- row filters ------------------------------------------------------------


def on_time_flights(curated: DataFrame) -> DataFrame:
    """Curated rows that arrived on time (arrival delay of zero or less)."""
    return curated.where(is_on_time())


def delayed_flights(curated: DataFrame) -> DataFrame:
    """Curated rows with a positive total delay; a row can also be on time."""
    return curated.where(is_delayed())


def cancelled_flights(curated: DataFrame) -> DataFrame:
    """Curated rows with a cancellation reason, empty text included; the
    cancelled flag is not consulted."""
    return curated.where(F.col("cancellation_reason").isNotNull())


ON_TIME_FLIGHTS_SQL = over_curated("SELECT * FROM curated WHERE arrival_delay <= 0")
DELAYED_FLIGHTS_SQL = over_curated("SELECT * FROM curated WHERE total_delay > 0")
CANCELLED_FLIGHTS_SQL = over_curated("SELECT * FROM curated WHERE cancellation_reason IS NOT NULL")


# --- the five published reports ------------------------------------------------


def monthly_flights(curated: DataFrame) -> DataFrame:
    """Flights per year, month, carrier name and origin airport name,
    cancelled, diverted and repeated rows included."""
    keys = ["year", "month", "airline_name", "origin_airport_name"]
    return curated.groupBy(*keys).agg(_count().alias("flight_count")).select(
        "flight_count", *keys
    )


MONTHLY_FLIGHTS_SQL = over_curated(
    "SELECT CAST(count(*) AS BIGINT) AS flight_count, year, month, airline_name, "
    "origin_airport_name FROM curated GROUP BY year, month, airline_name, origin_airport_name"
)


def on_time_ratio(curated: DataFrame, year: int | None = None) -> DataFrame:
    """Each carrier's share of flights that arrived on time, as a fraction.

    A NULL arrival delay counts in the total but is not on time; carriers with
    no on-time flight are absent. With ``year``, only that year's rows count.
    One scan and one aggregate instead of two aggregates joined.
    """
    rows = curated if year is None else curated.where(F.col("year") == F.lit(year))
    counted = rows.groupBy("airline_name").agg(
        _count(is_on_time()).alias("on_time"), _count().alias("flights")
    )
    return counted.where(F.col("on_time") > 0).select(
        (F.col("on_time") / F.col("flights")).alias("ontime_percnt"), "airline_name"
    )


ON_TIME_RATIO_SQL = over_curated(
    "SELECT count(*) FILTER (WHERE arrival_delay <= 0) / count(*) AS ontime_percnt, airline_name "
    "FROM curated GROUP BY airline_name HAVING count(*) FILTER (WHERE arrival_delay <= 0) > 0"
)


def rank_by_count(counts: DataFrame, count: str, name: str) -> DataFrame:
    """Rows ordered by ``count``, largest first, ties by ``name``; no limit."""
    return counts.orderBy(F.desc(count), F.asc(name))


def delays_by_airline(curated: DataFrame) -> DataFrame:
    """Delayed flights (positive total delay) per carrier, most first.

    Ties are ordered by name. Carriers with no delayed flight are absent.
    """
    counted = (
        delayed_flights(curated)
        .groupBy("airline_name")
        .agg(_count().alias("delayed_flights_count"))
    )
    return rank_by_count(
        counted.select("delayed_flights_count", "airline_name"),
        "delayed_flights_count",
        "airline_name",
    )


DELAYS_BY_AIRLINE_SQL = over_curated(
    "SELECT CAST(count(*) AS BIGINT) AS delayed_flights_count, airline_name FROM curated "
    "WHERE total_delay > 0 GROUP BY airline_name "
    "ORDER BY delayed_flights_count DESC, airline_name"
)


def cancellations_by_airport(curated: DataFrame) -> DataFrame:
    """Cancelled flights per reason in words and origin airport name.

    A row is cancelled when its reason is not NULL, whatever the flag says;
    unknown codes of one airport share one NULL-label row.
    """
    return (
        curated.where(F.col("cancellation_reason").isNotNull())
        .groupBy(cancellation_label().alias("cancellation_reason"), "origin_airport_name")
        .agg(_count().alias("total_cancelled"))
        .select("total_cancelled", "cancellation_reason", "origin_airport_name")
    )


_LABEL_SQL = (
    "CASE WHEN cancellation_reason = 'A' THEN 'Airline/Carrier' "
    "WHEN cancellation_reason = 'B' THEN 'Weather' "
    "WHEN cancellation_reason = 'C' THEN 'National Air System' "
    "WHEN cancellation_reason = 'D' THEN 'Security' END"
)

CANCELLATIONS_BY_AIRPORT_SQL = over_curated(
    f"SELECT CAST(count(*) AS BIGINT) AS total_cancelled, {_LABEL_SQL} AS cancellation_reason, "
    "origin_airport_name FROM curated WHERE cancellation_reason IS NOT NULL "
    f"GROUP BY {_LABEL_SQL}, origin_airport_name"
)


def routes_flown_once(curated: DataFrame) -> DataFrame:
    """Directed routes (origin, destination codes) with exactly one curated row."""
    return (
        curated.groupBy("origin_airport", "destination_airport")
        .agg(_count().alias("no_of_flights"))
        .where(F.col("no_of_flights") == 1)
        .select("no_of_flights", "origin_airport", "destination_airport")
    )


ROUTES_FLOWN_ONCE_SQL = over_curated(
    "SELECT CAST(count(*) AS BIGINT) AS no_of_flights, origin_airport, destination_airport "
    "FROM curated GROUP BY origin_airport, destination_airport HAVING count(*) = 1"
)


def once_flown_route_rows(curated: DataFrame) -> DataFrame:
    """The curated rows of once-flown routes.

    Routes are counted with a hash aggregate, which a hub route enters as one
    partial count per task. The once-flown ones go back to the fact as a bitmap of
    fixed size, so other rows are dropped where they are read. A route passes the
    bitmap with all of its rows or none, so counting those that pass is exact.
    """
    route = ["origin_airport", "destination_airport"]
    passed = matching_rows(curated, key_bitmap(routes_flown_once(curated), route), route)
    counted = passed.withColumn("_flights", F.count(F.lit(1)).over(Window.partitionBy(*route)))
    return counted.where(F.col("_flights") == 1).select(*curated.columns)


ONCE_FLOWN_ROUTE_ROWS_SQL = over_curated(
    "SELECT c.* FROM curated c WHERE (c.origin_airport, c.destination_airport) IN ("
    "SELECT (origin_airport, destination_airport) FROM curated "
    "GROUP BY origin_airport, destination_airport HAVING count(*) = 1)"
)


def join_aggregates(curated: DataFrame) -> DataFrame:
    """All flights and on-time flights of each carrier, counted apart and
    joined by name. Carriers with no on-time flight are absent."""
    totals = curated.groupBy("airline_name").agg(_count().alias("total_count"))
    on_time = on_time_flights(curated).groupBy("airline_name").agg(_count().alias("ontime_count"))
    return totals.join(on_time, "airline_name")


JOIN_AGGREGATES_SQL = over_curated(
    "SELECT t.airline_name, t.total_count, o.ontime_count FROM "
    "(SELECT airline_name, CAST(count(*) AS BIGINT) AS total_count FROM curated GROUP BY airline_name) t "
    "JOIN (SELECT airline_name, CAST(count(*) AS BIGINT) AS ontime_count FROM curated "
    "WHERE arrival_delay <= 0 GROUP BY airline_name) o ON t.airline_name = o.airline_name"
)


def once_flown_route_flights(curated: DataFrame) -> DataFrame:
    """The single flight of each once-flown route, with carrier, date and aircraft."""
    return once_flown_route_rows(curated).select(
        "origin_airport",
        "destination_airport",
        "airline_name",
        "event_date",
        "flight_number",
        "tail_number",
        "cancelled",
    )


ONCE_FLOWN_ROUTE_FLIGHTS_SQL = over_curated(
    "SELECT origin_airport, destination_airport, min(airline_name) AS airline_name, "
    "min(event_date) AS event_date, min(flight_number) AS flight_number, "
    "min(tail_number) AS tail_number, min(cancelled) AS cancelled FROM curated "
    "GROUP BY origin_airport, destination_airport HAVING count(*) = 1"
)


def unique_routes_by_airline(curated: DataFrame) -> DataFrame:
    """Once-flown routes per carrier whose single flight it operated.

    Flights are first counted by route and carrier with a hash aggregate. The
    carrier of a once-flown route is then read off that much smaller table,
    with one scan of the fact.
    """
    flown = curated.groupBy("origin_airport", "destination_airport", "airline_name").agg(
        _count().alias("n")
    )
    routes = (
        flown.groupBy("origin_airport", "destination_airport")
        .agg(F.sum("n").alias("n"), F.min("airline_name").alias("airline_name"))
        .where(F.col("n") == 1)
    )
    return (
        routes.groupBy("airline_name")
        .agg(F.sum("n").cast("long").alias("total_unique_routes"))
        .select("total_unique_routes", "airline_name")
    )


UNIQUE_ROUTES_BY_AIRLINE_SQL = over_curated(
    "SELECT CAST(sum(r.no_of_flights) AS BIGINT) AS total_unique_routes, c.airline_name "
    "FROM (SELECT count(*) AS no_of_flights, origin_airport, destination_airport FROM curated "
    "GROUP BY origin_airport, destination_airport HAVING count(*) = 1) r "
    "JOIN curated c ON c.origin_airport = r.origin_airport "
    "AND c.destination_airport = r.destination_airport GROUP BY c.airline_name"
)


def _top_rows(ranked: DataFrame, measure: str) -> DataFrame:
    """Rows of ``ranked`` whose ``measure`` equals its largest value, ties kept.

    The maximum is one row, so it is broadcast and joined on the value: no
    window moves the rows into one task.
    """
    best = ranked.agg(F.max(measure).alias("_best"))
    return ranked.join(F.broadcast(best), F.col(measure) == F.col("_best"), "left_semi")


def most_delayed_airline(curated: DataFrame) -> DataFrame:
    """The carrier or carriers with the most delayed flights."""
    return _top_rows(delays_by_airline(curated), "delayed_flights_count")


MOST_DELAYED_AIRLINE_SQL = over_curated(
    "SELECT * FROM (SELECT CAST(count(*) AS BIGINT) AS delayed_flights_count, airline_name "
    "FROM curated WHERE total_delay > 0 GROUP BY airline_name) "
    "QUALIFY delayed_flights_count = max(delayed_flights_count) OVER ()"
)


def most_unique_routes_airline(curated: DataFrame) -> DataFrame:
    """The carrier or carriers that operated the most once-flown routes."""
    return _top_rows(unique_routes_by_airline(curated), "total_unique_routes")


MOST_UNIQUE_ROUTES_AIRLINE_SQL = (
    f"SELECT * FROM ({UNIQUE_ROUTES_BY_AIRLINE_SQL}) "
    "QUALIFY total_unique_routes = max(total_unique_routes) OVER ()"
)


# --- further reports over the same table --------------------------------------


def on_time_ratio_by_year(curated: DataFrame) -> DataFrame:
    """The on-time share per year and carrier."""
    counted = curated.groupBy("year", "airline_name").agg(
        _count(is_on_time()).alias("on_time"), _count().alias("flights")
    )
    return counted.where(F.col("on_time") > 0).select(
        "year", "airline_name", (F.col("on_time") / F.col("flights")).alias("ontime_percnt")
    )


ON_TIME_RATIO_BY_YEAR_SQL = over_curated(
    "SELECT year, airline_name, count(*) FILTER (WHERE arrival_delay <= 0) / count(*) AS ontime_percnt "
    "FROM curated GROUP BY year, airline_name HAVING count(*) FILTER (WHERE arrival_delay <= 0) > 0"
)


def monthly_on_time_ratio(curated: DataFrame) -> DataFrame:
    """Monthly punctuality per carrier: flights, on-time, delayed and on-time share."""
    counted = curated.groupBy("year", "month", "airline_name").agg(
        _count().alias("flights"),
        _count(is_on_time()).alias("on_time"),
        _count(is_delayed()).alias("delayed"),
    )
    return counted.withColumn("ontime_percnt", F.col("on_time") / F.col("flights"))


MONTHLY_ON_TIME_RATIO_SQL = over_curated(
    "SELECT year, month, airline_name, CAST(count(*) AS BIGINT) AS flights, "
    "CAST(count(*) FILTER (WHERE arrival_delay <= 0) AS BIGINT) AS on_time, "
    "CAST(count(*) FILTER (WHERE total_delay > 0) AS BIGINT) AS delayed, "
    "count(*) FILTER (WHERE arrival_delay <= 0) / count(*) AS ontime_percnt "
    "FROM curated GROUP BY year, month, airline_name"
)


def delays_by_origin_airport(curated: DataFrame) -> DataFrame:
    """Per origin airport name: departures, delayed departures, mean total delay."""
    return curated.groupBy("origin_airport_name").agg(
        _count().alias("flights"),
        _count(is_delayed()).alias("delayed_flights"),
        F.avg("total_delay").alias("avg_total_delay"),
    )


DELAYS_BY_ORIGIN_AIRPORT_SQL = over_curated(
    "SELECT origin_airport_name, CAST(count(*) AS BIGINT) AS flights, "
    "CAST(count(*) FILTER (WHERE total_delay > 0) AS BIGINT) AS delayed_flights, "
    "avg(total_delay) AS avg_total_delay FROM curated GROUP BY origin_airport_name"
)


def cancellations_by_airline(curated: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and reason in words, with their share of
    the carrier's flights.

    One aggregate counts every (carrier, has-reason, label) group; the
    carrier totals come from summing those few rows per carrier, so the fact
    is scanned once.
    """
    has_reason = F.col("cancellation_reason").isNotNull()
    groups = curated.groupBy(
        "airline_name",
        has_reason.alias("_cancelled"),
        cancellation_label().alias("cancellation_reason"),
    ).agg(_count().alias("total_cancelled"))
    per_airline = Window.partitionBy("airline_name")
    return (
        groups.withColumn("_all", F.sum("total_cancelled").over(per_airline))
        .where(F.col("_cancelled"))
        .select(
            "airline_name",
            "cancellation_reason",
            "total_cancelled",
            (F.col("total_cancelled") / F.col("_all")).alias("share"),
        )
    )


CANCELLATIONS_BY_AIRLINE_SQL = over_curated(
    f"SELECT c.airline_name, {_LABEL_SQL} AS cancellation_reason, "
    "CAST(count(*) AS BIGINT) AS total_cancelled, count(*) / any_value(t.n) AS share "
    "FROM curated c JOIN (SELECT airline_name, count(*) AS n FROM curated GROUP BY airline_name) t "
    "ON c.airline_name = t.airline_name WHERE cancellation_reason IS NOT NULL "
    f"GROUP BY c.airline_name, {_LABEL_SQL}"
)


def route_traffic(curated: DataFrame) -> DataFrame:
    """Per directed route: flights, cancellations and distinct carrier names."""
    return curated.groupBy("origin_airport", "destination_airport").agg(
        _count().alias("flights"),
        _count(F.col("cancelled") == 1).alias("cancelled"),
        F.countDistinct("airline_name").alias("airlines"),
    )


ROUTE_TRAFFIC_SQL = over_curated(
    "SELECT origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS flights, "
    "CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled, "
    "CAST(count(DISTINCT airline_name) AS BIGINT) AS airlines "
    "FROM curated GROUP BY origin_airport, destination_airport"
)


def airport_traffic(curated: DataFrame) -> DataFrame:
    """Departures and arrivals per airport code seen in the curated table.

    Flights are counted once, by route. Each route's count then goes to its
    two airports.
    """
    roles = ("origin_airport", "destination_airport")
    routes = curated.groupBy(*roles, *(f"{role}_name" for role in roles)).agg(_count().alias("n"))
    none = F.lit(0).cast("long")

    def end(role: str, departures: Column, arrivals: Column) -> Column:
        return F.struct(
            F.col(role).alias("airport_code"),
            F.col(f"{role}_name").alias("airport_name"),
            departures.alias("departures"),
            arrivals.alias("arrivals"),
        )

    ends = F.array(end(roles[0], F.col("n"), none), end(roles[1], none, F.col("n")))
    return (
        routes.select(F.inline(ends))
        .groupBy("airport_code")
        .agg(
            F.max("airport_name").alias("airport_name"),
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
        )
    )


AIRPORT_TRAFFIC_SQL = over_curated(
    "SELECT airport_code, max(airport_name) AS airport_name, "
    "CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals FROM ("
    "SELECT origin_airport AS airport_code, origin_airport_name AS airport_name, 1 AS dep, 0 AS arr "
    "FROM curated UNION ALL SELECT destination_airport, destination_airport_name, 0, 1 "
    "FROM curated) GROUP BY airport_code"
)


def daily_flight_counts(curated: DataFrame) -> DataFrame:
    """Per event date (NULL dates as one row): flights, cancellations,
    diversions and delayed flights."""
    return curated.groupBy("event_date").agg(
        _count().alias("flights"),
        _count(F.col("cancelled") == 1).alias("cancelled"),
        _count(F.col("diverted") == 1).alias("diverted"),
        _count(is_delayed()).alias("delayed"),
    )


DAILY_FLIGHT_COUNTS_SQL = over_curated(
    "SELECT event_date, CAST(count(*) AS BIGINT) AS flights, "
    "CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled, "
    "CAST(count(*) FILTER (WHERE diverted = 1) AS BIGINT) AS diverted, "
    "CAST(count(*) FILTER (WHERE total_delay > 0) AS BIGINT) AS delayed FROM curated GROUP BY event_date"
)

_CAUSES = ["air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay", "weather_delay"]


def delay_causes_by_airline(curated: DataFrame) -> DataFrame:
    """Delay minutes per cause, summed per carrier, and rows that carry causes."""
    return curated.groupBy("airline_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in _CAUSES],
        F.count("air_system_delay").alias("rows_with_causes"),
    )


DELAY_CAUSES_BY_AIRLINE_SQL = over_curated(
    "SELECT airline_name, "
    + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _CAUSES)
    + ", CAST(count(air_system_delay) AS BIGINT) AS rows_with_causes "
    "FROM curated GROUP BY airline_name"
)


def delay_projection(curated: DataFrame) -> DataFrame:
    """Each curated flight's arrival, departure and total delay."""
    return curated.select("arrival_delay", "departure_delay", "total_delay")


DELAY_PROJECTION_SQL = over_curated(
    "SELECT arrival_delay, departure_delay, total_delay FROM curated"
)


def cancelled_flights_labeled(curated: DataFrame) -> DataFrame:
    """Cancelled flights (reason not NULL) with their reason in words."""
    return curated.where(F.col("cancellation_reason").isNotNull()).select(
        "year",
        "month",
        "day",
        "airline_name",
        "flight_number",
        "origin_airport_name",
        "destination_airport_name",
        "cancellation_reason",
        cancellation_label().alias("reason_label"),
    )


CANCELLED_FLIGHTS_LABELED_SQL = over_curated(
    "SELECT year, month, day, airline_name, flight_number, origin_airport_name, "
    f"destination_airport_name, cancellation_reason, {_LABEL_SQL} AS reason_label "
    "FROM curated WHERE cancellation_reason IS NOT NULL"
)

# Mark the skipped-rows report uses when none is given.
DEFAULT_LATE_MARK = dt.date(2017, 6, 30)


def late_rows_skipped(curated: DataFrame, mark: str | dt.date = DEFAULT_LATE_MARK) -> DataFrame:
    """Per date, the curated rows a delta past ``mark`` leaves out: rows dated
    on or before the mark and rows with no date (one NULL-date row)."""
    day = parse_mark(mark)
    skipped = curated.where(F.col("event_date").isNull() | (F.col("event_date") <= F.lit(day)))
    return skipped.groupBy("event_date").agg(_count().alias("skipped_rows"))


LATE_ROWS_SKIPPED_SQL = over_curated(
    "SELECT event_date, CAST(count(*) AS BIGINT) AS skipped_rows FROM curated "
    f"WHERE event_date IS NULL OR event_date <= DATE '{DEFAULT_LATE_MARK.isoformat()}' "
    "GROUP BY event_date"
)


def max_event_date(curated: DataFrame) -> DataFrame:
    """One row: the latest event date of the given curated rows, or NULL."""
    return curated.agg(F.max("event_date").alias("max_event_date"))


MAX_EVENT_DATE_SQL = over_curated("SELECT max(event_date) AS max_event_date FROM curated")


# --- estimates -------------------------------------------------------------


def approx_delay_quantiles(curated: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay per carrier.

    Uses Spark's mergeable quantile sketch (partial aggregation per task), so
    no carrier's delays are ever collected in one place. Each value is an
    actual delay whose rank is within ``rank_error * n`` of the exact rank.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    rows = curated.where(F.col("arrival_delay").isNotNull())
    sketch = rows.groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("arrival_delay", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return sketch.select(
        "airline_name",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_distinct_tails(curated: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Flights and estimated distinct aircraft (tail numbers) per carrier,
    from a HyperLogLog++ sketch merged across tasks."""
    return curated.groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("tail_number", relative_sd).alias("tails"),
    )

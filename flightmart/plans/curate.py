"""Curated flights: each flight with its carrier name, both airports' details,
its calendar date and total delay, optionally only past a load mark.

The plan is one fact scan and three broadcast hash joins against the
reference lists, so at any scale the fact is read once and never shuffled.
A mark adds a date filter plus a ``year`` filter that the Parquet scan can
use to skip row groups and partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.functions import event_date, strip_spaces, total_delay
from flightmart.operators.dimensions import (
    DEFAULT_BROADCAST_ROWS,
    all_fit_broadcast,
    enrich,
    role_projection,
)


def parse_mark(mark: str | dt.date | None) -> dt.date | None:
    """A load mark as a date. Text must be exactly YYYY-MM-DD and a real day."""
    if mark is None or isinstance(mark, dt.date):
        return mark
    text = str(mark)
    if len(text) != 10 or text[4] != "-" or text[7] != "-":
        raise ValueError(f"mark {text!r} is not a YYYY-MM-DD date")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"mark {text!r} is not a valid date") from error


def after_mark(df: DataFrame, mark: str | dt.date | None, column: str = "event_date") -> DataFrame:
    """Rows strictly after ``mark``; NULL dates drop. No mark keeps every row.

    When filtering ``event_date`` of flights, a ``year >= mark.year`` filter is
    added too: it follows from the date filter and, unlike a derived date, it
    reaches the Parquet scan.
    """
    day = parse_mark(mark)
    if day is None:
        return df
    kept = df.where(F.col(column) > F.lit(day))
    if column == "event_date" and "year" in df.columns:
        kept = kept.where(F.col("year") >= F.lit(day.year))
    return kept


def airline_names(airlines: DataFrame) -> DataFrame:
    """Carrier code and trimmed name, keyed as the fact's ``airline`` column."""
    return role_projection(
        airlines, "iata_code", "airline", {"airline_name": strip_spaces("airline")}
    )


def airport_role(airports: DataFrame, role: str) -> DataFrame:
    """Airport attributes renamed for one role of the fact (origin or destination)."""
    columns: dict = {f"{role}_name": strip_spaces("airport")}
    for attribute in schemas.AIRPORT_ATTRIBUTES:
        columns[f"{role}_{attribute}"] = attribute
    return role_projection(airports, "iata_code", role, columns)


def join_airline(fact: DataFrame, airlines: DataFrame, broadcast_dim: bool = True) -> DataFrame:
    """Adds ``airline_name`` by the exact carrier code and drops the code column."""
    return enrich(fact, airline_names(airlines), "airline", broadcast_dim=broadcast_dim, drop_key=True)


def join_origin(fact: DataFrame, airports: DataFrame, broadcast_dim: bool = True) -> DataFrame:
    """Adds the origin airport's name, city, state, country and coordinates."""
    return enrich(fact, airport_role(airports, "origin_airport"), "origin_airport", broadcast_dim)


def join_destination(fact: DataFrame, airports: DataFrame, broadcast_dim: bool = True) -> DataFrame:
    """Adds the destination airport's name, city, state, country and coordinates."""
    return enrich(
        fact, airport_role(airports, "destination_airport"), "destination_airport", broadcast_dim
    )


def curate_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    mark: str | dt.date | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The 45-column curated table, after the ``keep`` columns of ``flights``.

    One row per flight whose carrier code and both airport codes equal a
    reference code exactly (case and spaces count); other rows, NULL codes
    included, drop. Repeated flights stay repeated. ``event_date`` is NULL
    for an impossible date; ``total_delay`` is NULL when either delay is.
    The mark, if given, keeps only rows dated strictly after it.
    """
    fact = flights.select(*keep, *schemas.FLIGHT_COLUMNS).withColumn("event_date", event_date())
    fact = after_mark(fact, mark)
    small_carriers, small_airports = all_fit_broadcast([airlines, airports], broadcast_rows)
    joined = join_airline(fact, airlines, small_carriers).withColumn("total_delay", total_delay())
    joined = join_origin(joined, airports, small_airports)
    joined = join_destination(joined, airports, small_airports)
    return joined.select(*keep, *schemas.CURATED_COLUMNS)


def _curated_select_sql() -> str:
    flight_cols = ", ".join(f"f.{c}" for c in schemas.FLIGHT_COLUMNS if c != "airline")
    airport_cols = []
    for alias, role in (("o", "origin_airport"), ("d", "destination_airport")):
        airport_cols.append(f"trim({alias}.airport, ' ') AS {role}_name")
        airport_cols += [f"{alias}.{a} AS {role}_{a}" for a in schemas.AIRPORT_ATTRIBUTES]
    return (
        f"SELECT {flight_cols}, "
        "try(make_date(f.year, f.month, f.day)) AS event_date, "
        "trim(a.airline, ' ') AS airline_name, "
        "try_cast(CAST(f.arrival_delay AS BIGINT) + f.departure_delay AS INTEGER) AS total_delay, "
        + ", ".join(airport_cols)
        + " FROM flights f"
        " JOIN airlines a ON f.airline = a.iata_code"
        " JOIN airports o ON f.origin_airport = o.iata_code"
        " JOIN airports d ON f.destination_airport = d.iata_code"
    )


# DuckDB statement giving the curated table with no mark, over tables named
# flights, airlines and airports.
CURATED_FLIGHTS_SQL = _curated_select_sql()


# DuckDB statements giving each single reference-list join of the flights.
JOIN_AIRLINE_SQL = (
    f"SELECT {', '.join('f.' + c for c in schemas.FLIGHT_COLUMNS if c != 'airline')}, "
    "trim(a.airline, ' ') AS airline_name FROM flights f JOIN airlines a ON f.airline = a.iata_code"
)


def _airport_join_sql(role: str) -> str:
    cols = ", ".join(f"f.{c}" for c in schemas.FLIGHT_COLUMNS)
    attrs = ", ".join(f"p.{a} AS {role}_{a}" for a in schemas.AIRPORT_ATTRIBUTES)
    return (
        f"SELECT {cols}, trim(p.airport, ' ') AS {role}_name, {attrs} "
        f"FROM flights f JOIN airports p ON f.{role} = p.iata_code"
    )


JOIN_ORIGIN_SQL = _airport_join_sql("origin_airport")
JOIN_DESTINATION_SQL = _airport_join_sql("destination_airport")

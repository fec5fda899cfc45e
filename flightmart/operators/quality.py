"""Data-quality checks: rows that curation drops, reference-list entries that
merge or multiply report rows, and fact rows received more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.operators.bitmaps import key_bitmap, matching_rows
from flightmart.functions import strip_spaces
from flightmart.operators.dimensions import DEFAULT_BROADCAST_ROWS, all_fit_broadcast


def _code_flag(
    fact: DataFrame, codes: DataFrame, fact_key: str, flag: str, broadcast_codes: bool
) -> DataFrame:
    """Adds boolean ``flag``: True when ``fact_key`` has no equal code.

    The distinct code list is left-joined, so a code listed twice never
    multiplies the fact row.
    """
    known = codes.select(F.col("iata_code").alias("_code")).distinct().withColumn("_hit", F.lit(1))
    side = F.broadcast(known) if broadcast_codes else known
    joined = fact.join(side, fact[fact_key] == side["_code"], "left")
    return joined.withColumn(flag, F.col("_hit").isNull()).drop("_code", "_hit")


# Flags of codes without a reference row, by the flight column they are about.
CODE_FLAGS = {
    "airline": "airline_unmatched",
    "origin_airport": "origin_unmatched",
    "destination_airport": "destination_unmatched",
}


def flag_codes(
    rows: DataFrame, airlines: DataFrame, airports: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``rows`` with a flag for each of the three codes that curation joins by,
    true where no reference code equals it."""
    small_airlines, small_airports = all_fit_broadcast([airlines, airports], broadcast_rows)
    for column, flag in CODE_FLAGS.items():
        codes, small = (airlines, small_airlines) if column == "airline" else (airports, small_airports)
        rows = _code_flag(rows, codes, column, flag, small)
    return rows


def unmatched_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Flights that curation drops, with which of their three codes failed.

    NULL codes are unmatched; codes compare exactly, case and spaces
    included. With reference codes listed once, these rows plus the curated
    rows account for every flights row.
    """
    keep = [
        "year",
        "month",
        "day",
        "airline",
        "flight_number",
        "origin_airport",
        "destination_airport",
    ]
    flags = list(CODE_FLAGS.values())
    rows = flag_codes(flights.select(*keep), airlines, airports, broadcast_rows)
    return rows.where(reduce(Column.__or__, map(F.col, flags))).select(*keep, *flags)


UNMATCHED_FLIGHTS_SQL = (
    "SELECT year, month, day, airline, flight_number, origin_airport, destination_airport, "
    "airline NOT IN (SELECT iata_code FROM airlines) IS NOT FALSE AS airline_unmatched, "
    "origin_airport NOT IN (SELECT iata_code FROM airports) IS NOT FALSE AS origin_unmatched, "
    "destination_airport NOT IN (SELECT iata_code FROM airports) IS NOT FALSE "
    "AS destination_unmatched FROM flights WHERE "
    "airline NOT IN (SELECT iata_code FROM airlines) IS NOT FALSE OR "
    "origin_airport NOT IN (SELECT iata_code FROM airports) IS NOT FALSE OR "
    "destination_airport NOT IN (SELECT iata_code FROM airports) IS NOT FALSE"
)


def _conflicts(dim: DataFrame, dimension: str, name_column: str) -> DataFrame:
    shared = (
        dim.groupBy(strip_spaces(name_column).alias("value"))
        .agg(F.countDistinct("iata_code").alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit("shared_name").alias("kind"), "value", "n")
    )
    repeated = (
        dim.groupBy(F.col("iata_code").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit("repeated_code").alias("kind"), "value", "n")
    )
    return shared.unionByName(repeated).select(
        F.lit(dimension).alias("dimension"), "kind", "value", "n"
    )


def dimension_conflicts(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Reference-list entries that make reports merge or multiply rows.

    ``shared_name``: a trimmed name held by two or more distinct codes, so
    reports grouped by name merge those codes. ``repeated_code``: a code
    listed in two or more rows, so joins multiply the fact rows.
    """
    return _conflicts(airlines, "airlines", "airline").unionByName(
        _conflicts(airports, "airports", "airport")
    )


def _conflicts_sql(table: str, name_column: str) -> str:
    return (
        f"SELECT '{table}' AS dimension, 'shared_name' AS kind, trim({name_column}, ' ') AS value, "
        f"CAST(count(DISTINCT iata_code) AS BIGINT) AS n FROM {table} "
        f"GROUP BY trim({name_column}, ' ') HAVING count(DISTINCT iata_code) >= 2 "
        f"UNION ALL SELECT '{table}', 'repeated_code', iata_code, CAST(count(*) AS BIGINT) "
        f"FROM {table} GROUP BY iata_code HAVING count(*) >= 2"
    )


DIMENSION_CONFLICTS_SQL = (
    _conflicts_sql("airlines", "airline") + " UNION ALL " + _conflicts_sql("airports", "airport")
)


def duplicate_rows(df: DataFrame, columns: list[str], count_column: str = "copies") -> DataFrame:
    """Distinct rows over ``columns`` that occur two or more times, with their
    number of copies. NULL equals NULL.

    Most rows are distinct, so row hashes are counted first, and only rows that
    may have a repeated one are shuffled and compared in full. The table is read
    twice. Repeats are counted per task before each shuffle, so heavily repeated rows
    do not pile up in one task.
    """
    repeated = df.groupBy(F.xxhash64(*columns).alias("_hash")).count().where("count > 1")
    suspects = matching_rows(
        df.select(*columns, F.xxhash64(*columns).alias("_hash")), key_bitmap(repeated, ["_hash"]), ["_hash"]
    )
    return suspects.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_column)).where(F.col(count_column) >= 2)


def duplicate_flight_rows(flights: DataFrame) -> DataFrame:
    """Flight rows received more than once, all 31 columns compared."""
    return duplicate_rows(flights, schemas.FLIGHT_COLUMNS)


DUPLICATE_FLIGHT_ROWS_SQL = (
    f"SELECT {', '.join(schemas.FLIGHT_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies "
    f"FROM flights GROUP BY ALL HAVING count(*) >= 2"
)

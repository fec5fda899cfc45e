"""From landed text files to the curated target, and what became of every line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.quality import CODE_FLAGS, flag_codes
from flightmart.plans.curate import CURATED_FLIGHTS_SQL, curate_flights
from flightmart.sources import sinks
from flightmart.sources.feed import FEED_PARSE_ERRORS_SQL, FLIGHT_FEED_SCAN_SQL, checked_lines, flight_feed_scan


def load_landed_feed(lines: DataFrame, airlines: DataFrame, airports: DataFrame, target: str) -> None:
    """Replaces ``target`` with the curated flights of all landed ``lines``.

    A line with fields that cannot be read loads with null in them; a line whose
    carrier or airports have no reference row drops (:func:`feed_load_audit` counts
    both). Equal lines load as often as they landed. The old contents stay readable
    until the new ones are complete.
    """
    sinks.table_overwrite(curate_flights(flight_feed_scan(lines), airlines, airports), target)


def feed_load_audit(lines: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Per landed file: its data lines, how many of them load, how many drop
    because a code has no reference row, how many load without a valid date, and how
    many do not fit the schema, loaded or not.

    Every line gets its outcome where it is read, in one pass, so a file of any
    size is counted in parallel and only counts are shuffled. A file without data
    lines has a row of zeros. A reference code that is listed twice loads a line
    twice, but the line counts once.
    """
    rows = flag_codes(checked_lines(lines), airlines, airports)
    data = F.col("is_data")
    unmatched = reduce(Column.__or__, map(F.col, CODE_FLAGS.values()))
    return rows.groupBy("file_path").agg(
        F.count_if(data).alias("data_lines"),
        F.count_if(data & ~unmatched).alias("loaded"),
        F.count_if(data & unmatched).alias("unmatched"),
        F.count_if(data & ~unmatched & F.col("event_date").isNull()).alias("undated"),
        F.count_if("misfit").alias("misfit"),
    )


# DuckDB statements giving the loaded rows and the counts over tables named
# landed_lines, airlines and airports.
LOAD_LANDED_FEED_SQL = CURATED_FLIGHTS_SQL.replace("FROM flights f", f"FROM ({FLIGHT_FEED_SCAN_SQL}) f")
_KNOWN_SQL = (
    "coalesce(airline IN (SELECT iata_code FROM airlines), false) "
    "AND coalesce(origin_airport IN (SELECT iata_code FROM airports), false) "
    "AND coalesce(destination_airport IN (SELECT iata_code FROM airports), false)"
)
FEED_LOAD_AUDIT_SQL = (
    f"WITH scanned AS (SELECT *, {_KNOWN_SQL} AS known FROM ({FLIGHT_FEED_SCAN_SQL})), "
    "loads AS (SELECT file_path, count(*) AS data_lines, count(*) FILTER (WHERE known) AS loaded, "
    "count(*) FILTER (WHERE NOT known) AS unmatched, "
    "count(*) FILTER (WHERE known AND event_date IS NULL) AS undated FROM scanned GROUP BY file_path), "
    f"misfits AS (SELECT file_path, count(*) AS misfit FROM ({FEED_PARSE_ERRORS_SQL}) GROUP BY file_path) "
    "SELECT file_path, coalesce(data_lines, 0) AS data_lines, coalesce(loaded, 0) AS loaded, "
    "coalesce(unmatched, 0) AS unmatched, coalesce(undated, 0) AS undated, coalesce(misfit, 0) AS misfit "
    "FROM (SELECT DISTINCT file_path FROM landed_lines) LEFT JOIN loads USING (file_path) "
    "LEFT JOIN misfits USING (file_path)"
)

"""The five published reports as named views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.plans import reports

# View names and column lists of the published reports. There is no
# fifth report; the numbering skips it.
REPORT_VIEWS = {
    "task1_view": ["flight_count", "year", "month", "airline_name", "origin_airport_name"],
    "task2_view": ["ontime_percnt", "airline_name"],
    "task3_view": ["delayed_flights_count", "airline_name"],
    "task4_view": ["total_cancelled", "CANCELLATION_REASON", "ORIGIN_AIRPORT_NAME"],
    "task6_view": ["total_unique_routes", "airline_name"],
}

_BUILDERS = {
    "task1_view": reports.monthly_flights,
    "task2_view": reports.on_time_ratio,
    "task3_view": reports.delays_by_airline,
    "task4_view": reports.cancellations_by_airport,
    "task6_view": reports.unique_routes_by_airline,
}


def register_report_views(curated: DataFrame) -> list[str]:
    """Registers the five reports over ``curated`` as temporary views with
    their published view and column names; returns the view names."""
    for name, columns in REPORT_VIEWS.items():
        _BUILDERS[name](curated).toDF(*columns).createOrReplaceTempView(name)
    return list(REPORT_VIEWS)


def report_view_counts(spark: SparkSession, curated: DataFrame) -> DataFrame:
    """Registers the views and gives each one's name and row count, read
    through the views themselves."""
    names = register_report_views(curated)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        for name in names
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


REPORT_VIEW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in [
        ("task1_view", reports.MONTHLY_FLIGHTS_SQL),
        ("task2_view", reports.ON_TIME_RATIO_SQL),
        ("task3_view", reports.DELAYS_BY_AIRLINE_SQL),
        ("task4_view", reports.CANCELLATIONS_BY_AIRPORT_SQL),
        ("task6_view", reports.UNIQUE_ROUTES_BY_AIRLINE_SQL),
    ]
)

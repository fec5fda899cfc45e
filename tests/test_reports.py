"""Curation and every report against its DuckDB statement, on the regular
tables and on the small copy full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from flightmart import jobs
from flightmart.operators import quality
from flightmart.plans import reports
from flightmart.plans.curate import CURATED_FLIGHTS_SQL

CASES = [
    (jobs.curate_flights_job, CURATED_FLIGHTS_SQL),
    (jobs.monthly_flights, reports.MONTHLY_FLIGHTS_SQL),
    (jobs.on_time_ratio, reports.ON_TIME_RATIO_SQL),
    (jobs.on_time_ratio_by_year, reports.ON_TIME_RATIO_BY_YEAR_SQL),
    (jobs.monthly_on_time_ratio, reports.MONTHLY_ON_TIME_RATIO_SQL),
    (jobs.delays_by_airline, reports.DELAYS_BY_AIRLINE_SQL),
    (jobs.most_delayed_airline, reports.MOST_DELAYED_AIRLINE_SQL),
    (jobs.cancellations_by_airport, reports.CANCELLATIONS_BY_AIRPORT_SQL),
    (jobs.cancellations_by_airline, reports.CANCELLATIONS_BY_AIRLINE_SQL),
    (jobs.routes_flown_once, reports.ROUTES_FLOWN_ONCE_SQL),
    (jobs.once_flown_route_flights, reports.ONCE_FLOWN_ROUTE_FLIGHTS_SQL),
    (jobs.unique_routes_by_airline, reports.UNIQUE_ROUTES_BY_AIRLINE_SQL),
    (jobs.most_unique_routes_airline, reports.MOST_UNIQUE_ROUTES_AIRLINE_SQL),
    (jobs.delays_by_origin_airport, reports.DELAYS_BY_ORIGIN_AIRPORT_SQL),
    (jobs.route_traffic, reports.ROUTE_TRAFFIC_SQL),
    (jobs.airport_traffic, reports.AIRPORT_TRAFFIC_SQL),
    (jobs.daily_flight_counts, reports.DAILY_FLIGHT_COUNTS_SQL),
    (jobs.delay_causes_by_airline, reports.DELAY_CAUSES_BY_AIRLINE_SQL),
    (jobs.delay_projection, reports.DELAY_PROJECTION_SQL),
    (jobs.cancelled_flights_labeled, reports.CANCELLED_FLIGHTS_LABELED_SQL),
    (jobs.late_rows_skipped, reports.LATE_ROWS_SKIPPED_SQL),
    (jobs.max_event_date, reports.MAX_EVENT_DATE_SQL),
    (jobs.unmatched_flights, quality.UNMATCHED_FLIGHTS_SQL),
    (jobs.dimension_conflicts, quality.DIMENSION_CONFLICTS_SQL),
    (jobs.on_time_flights, reports.ON_TIME_FLIGHTS_SQL),
    (jobs.delayed_flights, reports.DELAYED_FLIGHTS_SQL),
    (jobs.cancelled_flights, reports.CANCELLED_FLIGHTS_SQL),
    (jobs.join_aggregates, reports.JOIN_AGGREGATES_SQL),
    (jobs.join_back_routes, reports.ONCE_FLOWN_ROUTE_ROWS_SQL),
    (jobs.duplicate_flight_rows, quality.DUPLICATE_FLIGHT_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_oracle(spark, job, sql, folder):
    from conftest import data_dir

    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)


def test_delays_ranked_most_first(spark, sf01):
    assert_same_rows(
        jobs.delays_by_airline(spark, sf01), reports.DELAYS_BY_AIRLINE_SQL, sf01, ordered=True
    )


def test_on_time_ratio_of_one_year(spark, sf001):
    one = {r["airline_name"]: r["ontime_percnt"] for r in jobs.on_time_ratio(spark, sf001, 2016).collect()}
    every = jobs.on_time_ratio_by_year(spark, sf001).where("year = 2016").collect()
    assert one == {r["airline_name"]: r["ontime_percnt"] for r in every} and one

"""The physical plans keep the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from flightmart import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _operators(plan: str, name: str) -> int:
    """Operators of one kind in the plan's numbered details section."""
    return len(re.findall(rf"^\(\d+\) {name}\s*$", plan, re.MULTILINE))


def test_curation_is_broadcast_joins_without_shuffle(spark, sf01):
    plan = _plan(jobs.curated(spark, sf01))
    assert _operators(plan, "BroadcastHashJoin") == 3
    assert _operators(plan, "Exchange") == 0


def test_mark_reaches_the_scan(spark, sf01):
    plan = _plan(jobs.curated(spark, sf01, "2017-06-30"))
    assert "GreaterThanOrEqual(year,2017)" in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.on_time_ratio,
        jobs.unique_routes_by_airline,
        jobs.cancellations_by_airline,
        jobs.airport_traffic,
    ],
)
def test_reports_scan_flights_once(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert len(re.findall(r"flights\.parquet", plan)) == 1
    assert _operators(plan, "SortMergeJoin") == 0


@pytest.mark.parametrize(
    "job", [jobs.join_back_routes, jobs.once_flown_route_flights, jobs.duplicate_flight_rows]
)
def test_bitmaps_prune_the_second_of_two_scans(spark, sf01, job, monkeypatch):
    from pyspark.sql import DataFrame

    # Jobs that run while the plan is built would scan the fact as well.
    eager = []
    count = DataFrame.count
    monkeypatch.setattr(DataFrame, "count", lambda df: eager.append(_plan(df)) or count(df))
    plan = _plan(job(spark, sf01))
    assert len(re.findall(r"flights\.parquet", plan)) == 2 and not re.search(r"flights\.parquet", "".join(eager))
    assert _operators(plan, "SortAggregate") == 0 and _operators(plan, "SortMergeJoin") == 0


def test_on_time_ratio_reads_only_needed_columns(spark, sf01):
    plan = _plan(jobs.on_time_ratio(spark, sf01))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact = [s for s in schemas if "arrival_delay" in s]
    assert fact and len(fact[0].split(",")) == 4


ALL_JOBS = [
    jobs.curate_flights_job,
    jobs.monthly_flights,
    jobs.on_time_ratio,
    jobs.delays_by_airline,
    jobs.cancellations_by_airport,
    jobs.unique_routes_by_airline,
    jobs.route_traffic,
    jobs.approx_delay_quantiles,
    jobs.unmatched_flights,
    jobs.duplicate_flight_rows,
    jobs.flight_feed_scan,
    jobs.flight_feed_scan_quoted,
    jobs.feed_parse_errors,
    jobs.ledger_summary,
    jobs.failure_summary,
]


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_python_in_plans(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert not re.search(r"PythonUDF|EvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_large_dimensions_fall_back_to_shuffle_joins(spark, sf001):
    from flightmart.plans.curate import curate_flights

    flights, airlines, airports = jobs.load_inputs(spark, sf001)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small_cap = curate_flights(flights, airlines, airports, broadcast_rows=10)
        plan = _plan(small_cap)
        assert _operators(plan, "BroadcastHashJoin") == 0
        assert _operators(plan, "SortMergeJoin") == 3
        rows = sorted((tuple(r) for r in small_cap.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    broadcast = sorted((tuple(r) for r in jobs.curated(spark, sf001).collect()), key=repr)
    assert rows == broadcast

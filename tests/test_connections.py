"""Missed connections, journeys between airports and on-time forecasts."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from flightmart import jobs
from flightmart.plans import connections, forecast


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_connections_match_statement(spark, folder):
    from conftest import data_dir

    path = data_dir(folder)
    assert_same_rows(jobs.missed_connections(spark, path), connections.MISSED_CONNECTIONS_SQL, path)


def _plain_journeys(routes: dict[tuple[str, str], int]) -> dict[tuple[str, str], tuple[int, int]]:
    """Fewest flights and their smallest distance, by extending journeys route by route."""
    found = {pair: (1, distance) for pair, distance in routes.items()}
    latest = dict(found)
    while latest:
        further: dict = {}
        for (start, change), (flights, distance) in latest.items():
            for (at, to), more in routes.items():
                if at == change and to != start and (start, to) not in found:
                    further[start, to] = min(further.get((start, to), (flights + 1, 1 << 60)), (flights + 1, distance + more))
        found |= further
        latest = further
    return found


def test_journeys_on_a_small_network(spark):
    # Made-up routes: a long way round, a tie, an island and a one-way street.
    routes = {("A", "B"): 5, ("B", "C"): 5, ("A", "D"): 3, ("D", "C"): 6, ("C", "E"): 1, ("E", "F"): 1, ("F", "A"): 9, ("X", "Y"): 2}
    rows = [(a, b, d + extra, 0, 0) for (a, b), d in routes.items() for extra in (0, 4)]
    rows += [("A", "E", 1, 1, 0), ("A", "F", 1, 0, 1), ("A", "A", 1, 0, 0)]
    columns = "origin_airport string, destination_airport string, distance int, cancelled int, diverted int"
    found = connections.airport_journeys(spark, spark.createDataFrame(rows, columns)).collect()
    assert {(r[0], r[1]): (r["flights"], r["distance"]) for r in found} == _plain_journeys(routes)
    for r in found:
        stops = [r["origin_airport"], *r["via"], r["destination_airport"]]
        assert sum(routes[pair] for pair in zip(stops, stops[1:], strict=False)) == r["distance"]


def test_journeys_job(spark, sf001):
    rows = jobs.curated(spark, sf001).where("cancelled = 0 and diverted = 0 and origin_airport <> destination_airport")
    routes = {(r[0], r[1]): r[2] for r in rows.groupBy("origin_airport", "destination_airport").agg(F.min("distance")).collect()}
    found = jobs.airport_journeys(spark, sf001).collect()
    assert {(r[0], r[1]): (r["flights"], r["distance"]) for r in found} == _plain_journeys(routes)


def test_forecasts_are_calibrated_and_know_no_outcome(spark, sf01):
    mark = "2017-06-30"
    curated = jobs.curated(spark, sf01)
    found = forecast.predict_on_time(curated, mark)
    assert found.count() == curated.where(f"event_date > '{mark}'").count()
    assert found.where("ontime_probability is null or not ontime_probability between 0 and 1").count() == 0
    known = found.where("arrival_delay is not null").agg(
        F.avg("ontime_probability"), F.avg((F.col("arrival_delay") <= 0).cast("int"))
    )
    predicted, actual = known.first()
    assert abs(predicted - actual) < 0.05
    # Other outcomes of the predicted flights change nothing.
    after = F.col("event_date") > mark
    other = curated.withColumn("arrival_delay", F.when(after, 999).otherwise(F.col("arrival_delay"))).withColumn(
        "cancelled", F.when(after, 1).otherwise(F.col("cancelled"))
    )
    keys = ["flight_number", "event_date", "origin_airport", "destination_airport", "airline_name", "scheduled_departure"]
    chance = F.round("ontime_probability", 9).alias("chance")
    assert found.select(*keys, chance).exceptAll(forecast.predict_on_time(other, mark).select(*keys, chance)).count() == 0
    nothing = forecast.predict_on_time(curated, "2000-01-01")
    assert nothing.where("ontime_probability is not null").count() == 0 and nothing.count() > 0

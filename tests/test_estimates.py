"""Quantile and distinct-count estimates against exact values."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from conftest import data_dir

from flightmart import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    delays = defaultdict(list)
    for row in jobs.curated(spark, path).select("airline_name", "arrival_delay").collect():
        if row["arrival_delay"] is not None:
            delays[row["airline_name"]].append(row["arrival_delay"])
    got = {r["airline_name"]: r for r in jobs.approx_delay_quantiles(spark, path).collect()}
    assert set(got) == set(delays)
    for name, values in delays.items():
        values.sort()
        n = len(values)
        assert got[name]["n"] == n
        for q, column in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[name][column]
            below = bisect.bisect_left(values, v)
            at_or_below = bisect.bisect_right(values, v)
            assert at_or_below > below, (name, column, v)
            assert below <= q * n + 0.01 * n, (name, column)
            assert at_or_below >= q * n - 0.01 * n, (name, column)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_tails_within_five_percent(spark, folder):
    path = data_dir(folder)
    tails = defaultdict(set)
    flights = defaultdict(int)
    for row in jobs.curated(spark, path).select("airline_name", "tail_number").collect():
        flights[row["airline_name"]] += 1
        if row["tail_number"] is not None:
            tails[row["airline_name"]].add(row["tail_number"])
    got = {r["airline_name"]: r for r in jobs.approx_distinct_tails(spark, path).collect()}
    assert set(got) == set(flights)
    for name, count in flights.items():
        exact = len(tails[name])
        assert got[name]["flights"] == count
        if exact == 0:
            assert got[name]["tails"] == 0
        else:
            assert abs(got[name]["tails"] - exact) <= 0.05 * exact, (name, got[name]["tails"], exact)

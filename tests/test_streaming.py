"""Streams: several micro-batches, a stop and a restart from the checkpoint
must give the same final tables as the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flightmart import jobs, schemas
from flightmart.plans import reports
from flightmart.sources import feed
from flightmart.streaming import streams


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(table_path: str, folder: str, parts: int, first: int, last: int) -> None:
    """Copies slices ``first..last-1`` of the table, in row order, as files."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def _run_twice(land, run, parts=4):
    land(0, 2)
    run()
    land(2, parts)
    return run()


def test_feed_ingest_restarts(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "out")
    source = os.path.join(sf001, "landed_lines.parquet")
    result = _run_twice(
        lambda a, b: _land(source, landing, 4, a, b),
        lambda: streams.run_feed_ingest(spark, landing, root, files_per_trigger=1),
    )
    expected = feed.flight_feed_scan(jobs.landed_lines(spark, sf001))
    assert _multiset(result) == _multiset(expected)


def test_curate_stream_restarts(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "out")
    flights, airlines, airports = jobs.load_inputs(spark, sf001)
    source = os.path.join(sf001, "flights.parquet")
    result = _run_twice(
        lambda a, b: _land(source, landing, 4, a, b),
        lambda: streams.run_curate(spark, landing, airlines, airports, root, files_per_trigger=1),
    )
    assert _multiset(result) == _multiset(jobs.curated(spark, sf001))


def test_running_counts_restart(spark, sf001, scratch_dir):
    _, airlines, airports = jobs.load_inputs(spark, sf001)
    source = os.path.join(sf001, "flights.parquet")
    curated = jobs.curated(spark, sf001)
    for name, run, expected in [
        ("monthly", streams.run_monthly_counts, reports.monthly_flights(curated)),
        ("daily", streams.run_daily_delays, streams.daily_delay_counts(curated)),
    ]:
        landing = os.path.join(scratch_dir, name, "landing")
        root = os.path.join(scratch_dir, name, "out")
        result = _run_twice(
            lambda a, b: _land(source, landing, 4, a, b),
            lambda: run(spark, landing, airlines, airports, root, files_per_trigger=1),
        )
        assert _multiset(result) == _multiset(expected), name


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_watermark_closes_days_once(spark, sf001, scratch_dir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _closes_days_once(spark, sf001, scratch_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _closes_days_once(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "out")
    _, airlines, airports = jobs.load_inputs(spark, sf001)
    _land(os.path.join(sf001, "flights.parquet"), landing, 6, 0, 6)
    closed = streams.run_watermarked_daily_counts(
        spark, landing, airlines, airports, root, lateness="1 day", files_per_trigger=1
    )
    exact = {
        (r["event_date"], r["airline_name"]): r["flights"]
        for r in streams.daily_delay_counts(jobs.curated(spark, sf001)).collect()
    }
    rows = closed.collect()
    keys = [(r["event_date"], r["airline_name"]) for r in rows]
    assert len(keys) == len(set(keys)) and len(keys) > 0
    assert all(0 < r["flights"] <= exact[(r["event_date"], r["airline_name"])] for r in rows)
    assert closed.schema == streams.WATERMARKED_DAILY
    assert closed.where(F.col("event_date").isNull()).count() == 0


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    """The small tables, with flights and landed lines as folders of files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("airlines", "airports"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    for name in ("flights", "landed_lines"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("layout", ["sf001", "folder_tables"])
def test_stream_jobs_on_tables(spark, request, layout):
    path = request.getfixturevalue(layout)
    curated = jobs.curated(spark, path)
    assert _multiset(jobs.stream_curate_flights(spark, path)) == _multiset(curated)
    assert _multiset(jobs.stream_feed_ingest(spark, path)) == _multiset(jobs.flight_feed_scan(spark, path))
    assert _multiset(jobs.stream_monthly_flights(spark, path)) == _multiset(reports.monthly_flights(curated))
    assert _multiset(jobs.stream_daily_delays(spark, path)) == _multiset(streams.daily_delay_counts(curated))
    assert jobs.stream_watermarked_daily_counts(spark, path).count() > 0


def test_stored_groups_survive_a_stop_during_a_write(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "report")
    schema = streams.MONTHLY_COUNTS

    def store(version, rows):
        streams.store_changed_groups(spark.createDataFrame(rows, schema), folder, version)

    store(0, [(1, 2016, 1, "A", "X"), (2, 2016, 2, "A", "X"), (3, 2016, 1, "A", None)])
    second = [(5, 2016, 1, "A", "X"), (1, 2016, 1, "B", "Y")]
    store(1, second)
    # A commit that stopped half-way: the version's files are gone.
    half_written = os.path.join(folder, "version=1")
    for name in os.listdir(half_written):
        os.remove(os.path.join(half_written, name))
    store(1, second)
    stored = streams.newest_groups(spark, folder, streams.MONTHLY_KEYS, schema)
    assert _multiset(stored) == sorted([*second, (3, 2016, 1, "A", None), (2, 2016, 2, "A", "X")], key=repr)


def test_watermark_drops_rows_that_arrive_too_late(spark, sf001, scratch_dir):
    import time

    import pyarrow.compute as pc

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(sf001, "flights.parquet"))
    recent = table.filter(pc.and_(pc.equal(table["year"], 2017), pc.equal(table["month"], 12)))
    old = table.filter(
        pc.and_(pc.equal(table["year"], 2016), pc.and_(pc.equal(table["month"], 1), pc.less(table["day"], 8)))
    )
    assert recent.num_rows > 0 and old.num_rows > 0
    # The watermark a batch drops late rows by is the one the batch before it
    # ended with, so the old rows arrive two batches after the recent ones.
    half = recent.num_rows // 2
    for i, part in enumerate([recent.slice(0, half), recent.slice(half), old]):
        pq.write_table(part, os.path.join(landing, f"part-{i:03d}.parquet"))
        time.sleep(1.1)
    _, airlines, airports = jobs.load_inputs(spark, sf001)
    closed = streams.run_watermarked_daily_counts(
        spark, landing, airlines, airports, os.path.join(scratch_dir, "out"),
        lateness="1 day", files_per_trigger=1,
    )
    days = {r["event_date"] for r in closed.collect()}
    assert days and all(d.year == 2017 and d.month == 12 for d in days)
    exact = {
        (r["event_date"], r["airline_name"]): r["flights"]
        for r in streams.daily_delay_counts(jobs.curated(spark, sf001)).collect()
    }
    assert all(r["flights"] == exact[(r["event_date"], r["airline_name"])] for r in closed.collect())

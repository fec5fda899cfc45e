"""Run ledger and failure log operations."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from conftest import data_dir
from oracle import assert_same_rows
from pyspark.sql import functions as F

from flightmart import jobs, schemas
from flightmart.operators.ids import assign_ids
from flightmart.plans import ledger

CLOCK = dt.datetime(2018, 1, 2, 3, 4, 5)

CASES = [
    (jobs.ledger_pending, ledger.LEDGER_PENDING_SQL),
    (jobs.ledger_close, ledger.LEDGER_CLOSE_SQL),
    (jobs.ledger_summary, ledger.LEDGER_SUMMARY_SQL),
    (jobs.conflicting_pending_runs, ledger.CONFLICTING_PENDING_RUNS_SQL),
    (jobs.invalid_ledger_rows, ledger.INVALID_LEDGER_ROWS_SQL),
    (jobs.failure_summary, ledger.FAILURE_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_oracle(spark, job, sql, folder):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, schemas.LEDGER)


def test_pending_close_and_open_on_small_ledger(spark):
    t = dt.datetime(2017, 1, 1)
    # Made-up ledger rows: flags in every form the rules must tell apart.
    rows = [
        (1, "a", "N", "Y", "N", t, "EVENT_DATE", None, None, None),
        (2, "a", "N", "N", "Y", t, "EVENT_DATE", "2016-05-01", None, None),
        (3, "a", "N", "N", "Y", t, "EVENT_DATE", "2016-06-01", None, None),
        (4, "b", "N", "N", "y", t, "EVENT_DATE", "2016-05-01", None, None),
        (5, "b", "Y", "N", "Y", t, "EVENT_DATE", "2016-05-01", None, None),
        (6, "c", "N", "Y", "Y", t, "EVENT_DATE", None, None, None),
        (7, "c ", "N", "Y", "Y", t, "EVENT_DATE", None, None, None),
    ]
    led = _ledger(spark, rows)
    pending = {r["etl_name"]: r["id"] for r in ledger.ledger_pending(led).collect()}
    assert pending == {"a": 2, "c": 6, "c ": 7}
    closed = {r["id"]: r["is_active"] for r in ledger.ledger_close(led, ledger.ledger_pending(led)).collect()}
    assert closed == {1: "N", 2: "N", 3: "Y", 4: "y", 5: "Y", 6: "N", 7: "N"}
    conflicts = ledger.conflicting_pending_runs(led).collect()
    assert [(r["etl_name"], r["pending_runs"], r["ids"]) for r in conflicts] == [("a", 2, [2, 3])]
    marks = spark.createDataFrame(
        [("a", dt.date(2016, 7, 1)), ("c", None)], "etl_name string, mark date"
    )
    new_jobs = spark.createDataFrame([("a",), ("d",)], "etl_name string")
    opened = {r["etl_name"]: r for r in ledger.ledger_open(led, marks, CLOCK, new_jobs).collect()}
    assert set(opened) == {"a", "c", "d"}
    assert sorted(r["id"] for r in opened.values()) == [8, 9, 10]
    assert opened["a"]["full_load"] == "N" and opened["a"]["filter_col1_value"] == "2016-07-01"
    assert opened["c"]["full_load"] == "Y" and opened["c"]["filter_col1_value"] is None
    assert opened["d"]["full_load"] == "Y" and opened["d"]["run_date"] == CLOCK
    assert all(r["is_active"] == "Y" and r["skip_execution"] == "N" for r in opened.values())
    assert all(r["filter_col1_name"] == "EVENT_DATE" for r in opened.values())


def test_open_on_tables(spark, sf01):
    opened = jobs.ledger_open(spark, sf01, CLOCK)
    history = jobs.run_history(spark, sf01)
    top = history.agg(F.max("id")).first()[0]
    rows = opened.collect()
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) == top + 1 and max(ids) == top + len(ids)
    names = [r["etl_name"] for r in rows]
    assert len(set(names)) == len(names)
    assert opened.columns == schemas.LEDGER_COLUMNS


def test_failure_log_appends(spark, sf01):
    log = jobs.exception_log(spark, sf01)
    after = jobs.failure_log(spark, sf01, CLOCK)
    before_rows = log.count()
    assert after.count() == before_rows + spark.read.parquet(f"{sf01}/failed_runs.parquet").count()
    new = after.where(F.col("id") > log.agg(F.max("id")).first()[0]).collect()
    assert after.count() == before_rows + len(new) and len(new) > 0
    assert all(len(r["etl_name"]) >= 60 and r["date_time"] == CLOCK for r in new)
    assert log.exceptAll(after).count() == 0
    # A name longer than the log's width stays whole; a missing run id is 0.
    failures = spark.createDataFrame(
        [("x" * 70, None, "boom"), ("short", 5, "boom")], "etl_name string, run_id long, message string"
    )
    extra = ledger.failure_log_append(log, failures, CLOCK)
    tail = extra.where(F.col("exception_message") == "boom").orderBy("etl_name").collect()
    assert tail[0]["etl_name"] == "short".ljust(60) and tail[0]["run_id"] == 5
    assert tail[1]["etl_name"] == "x" * 70 and tail[1]["run_id"] == 0


def test_assign_ids_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    rows = assign_ids(df, ["k"], 41, partitions=6).collect()
    by_key = sorted((r["k"], r["id"]) for r in rows)
    assert [i for _, i in by_key] == list(range(42, 1042))


def test_assign_ids_never_repeats_an_id(spark):
    """Many rows, a column the order leaves out, and no shared exchanges."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 300_000, 1, 8).select(F.xxhash64("id").alias("k"), F.rand(3).alias("other"))
        found = assign_ids(df, ["k"], 0).agg(F.count_distinct("id"), F.min("id"), F.max("id")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert tuple(found) == (300_000, 1, 300_000)


def test_clocks_without_a_zone_are_in_utc(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        log = spark.createDataFrame([], schemas.FAILURE_LOG)
        failures = spark.createDataFrame([("job", 1, "made up")], "etl_name string, run_id long, message string")
        for clock in (dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)):
            row = ledger.failure_rows(log, failures, clock).select(F.unix_seconds("date_time")).first()
            assert row[0] == 1_546_300_800
        assert abs(jobs._now().timestamp() - time.time()) < 5
    finally:
        monkeypatch.undo()
        time.tzset()

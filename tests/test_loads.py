"""Full, delta and ledger-driven loads, table writers and their replay safety."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import data_dir
from oracle import assert_same_rows
from pyspark.sql import functions as F

from flightmart import jobs, schemas
from flightmart.plans import load, views
from flightmart.plans.curate import CURATED_FLIGHTS_SQL, curate_flights
from flightmart.sources import sinks

CLOCK = dt.datetime(2018, 1, 2, 3, 4, 5)


def _store(spark, data, scratch):
    return jobs.new_store(spark, data, os.path.join(scratch, "store"))


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cycle_matches_oracle(spark, folder):
    path = data_dir(folder)
    assert_same_rows(jobs.incremental_run(spark, path, CLOCK), load.INCREMENTAL_RUN_SQL, path)


def test_cycle_state_after_one_run(spark, sf001, scratch_dir):
    store = _store(spark, sf001, scratch_dir)
    curated = jobs.curated(spark, sf001)
    outcome = {r["etl_name"]: r for r in load.incremental_run(spark, curated, store, CLOCK).collect()}
    ledger = store.ledger()
    for name, run in outcome.items():
        target = store.job_target(name)
        if run["status"] == "loaded":
            expected = curated if run["mode"] == "full" else jobs.curated(spark, sf001, run["mark_in"])
            assert target.count() == expected.count() == run["rows_loaded"]
            assert ledger.where(f"id = {run['run_id']}").first()["is_active"] == "N"
            successor = ledger.where((F.col("etl_name") == name) & (F.col("run_date") == CLOCK)).collect()
            assert len(successor) == 1
            assert successor[0]["filter_col1_value"] == (
                run["mark_out"].isoformat() if run["mark_out"] else None
            )
        else:
            assert target.count() == 0
            logged = (
                store.failure_log()
                .where((F.col("run_id") == run["run_id"]) & (F.col("date_time") == CLOCK))
                .collect()
            )
            assert len(logged) == 1 and logged[0]["etl_name"].rstrip() == name
    # The next cycle runs the successors: every loaded job now has nothing newer.
    second = {r["etl_name"]: r for r in load.incremental_run(spark, curated, store, CLOCK).collect()}
    for name, run in outcome.items():
        if run["status"] == "loaded" and run["mark_out"] is not None:
            assert second[name]["rows_loaded"] == 0
            assert second[name]["mark_out"] == run["mark_out"]
            assert store.job_target(name).count() == run["rows_loaded"]


class _Stop(BaseException):
    """The process ends: no error handling runs."""


def _stop_after(monkeypatch, writes: int):
    """Ends the process once a cycle has done so many of its writes."""
    real_write, done = load._write, []

    def stopping_write(*args):
        real_write(*args)
        done.append(args)
        if len(done) == writes:
            raise _Stop()

    monkeypatch.setattr(load, "_write", stopping_write)


@pytest.mark.parametrize("stop_after", [1, 2, 3, 4, 5])
def test_cycle_replays_after_stop(spark, sf001, scratch_dir, monkeypatch, stop_after):
    curated = jobs.curated(spark, sf001)
    clean = jobs.new_store(spark, sf001, os.path.join(scratch_dir, "clean"))
    load.incremental_run(spark, curated, clean, CLOCK)

    crashed = jobs.new_store(spark, sf001, os.path.join(scratch_dir, "crashed"))
    with monkeypatch.context() as patch, pytest.raises(_Stop):
        _stop_after(patch, stop_after)
        load.incremental_run(spark, curated, crashed, CLOCK)
    load.incremental_run(spark, curated, crashed, CLOCK)

    assert _multiset(crashed.ledger()) == _multiset(clean.ledger())
    assert _multiset(crashed.failure_log()) == _multiset(clean.failure_log())
    assert _multiset(crashed.job_targets()) == _multiset(clean.job_targets())


def test_stopped_replay_of_a_closed_run_changes_nothing(spark, sf001, scratch_dir, monkeypatch):
    store = _store(spark, sf001, scratch_dir)
    curated = jobs.curated(spark, sf001)
    job = jobs.first_pending_job(store)
    run_id = jobs.ledger_ops.ledger_pending(store.ledger()).where(F.col("etl_name") == job).first()["id"]
    load.delta_load(spark, curated, store, job, "2017-06-30", CLOCK)
    target, ledger = _multiset(store.job_target(job)), _multiset(store.ledger())
    changed = curated.withColumn("distance", F.col("distance") + 1)
    # A delta cycle writes its batch, days, outcomes and ledger rows, then commits.
    for writes in (1, 2, 3, 4):
        with monkeypatch.context() as patch, pytest.raises(_Stop):
            _stop_after(patch, writes)
            load.delta_load(spark, changed, store, job, "2017-10-31", CLOCK, run_id)
        assert _multiset(store.job_target(job)) == target and _multiset(store.ledger()) == ledger
    load.delta_load(spark, changed, store, job, "2017-10-31", CLOCK, run_id)
    assert _multiset(store.job_target(job)) == _multiset(changed.where("event_date > '2017-10-31'"))


def test_later_cycles_store_only_changed_days(spark, sf001, scratch_dir):
    store = _store(spark, sf001, scratch_dir)
    curated = jobs.curated(spark, sf001)
    job = jobs.first_pending_job(store)
    load.full_load(spark, curated, store, job, CLOCK)
    rows = store.batches().count()
    load.full_load(spark, curated, store, job, CLOCK)
    assert store.batches().count() == rows and _multiset(store.job_target(job)) == _multiset(curated)
    # One day loses a row, another one's rows change, and undated rows go.
    days = [r[0] for r in curated.where("event_date is not null").select("event_date").distinct().limit(2).collect()]
    kept = curated.where("event_date is not null").withColumn(
        "distance", F.when(F.col("event_date") == days[0], 1).otherwise(F.col("distance"))
    )
    kept = kept.where(F.col("event_date") != days[1]).unionByName(kept.where(F.col("event_date") == days[1]).limit(1))
    kept = kept.checkpoint()
    load.full_load(spark, kept, store, job, CLOCK)
    assert _multiset(store.job_target(job)) == _multiset(kept)
    assert store.batches().count() == rows + kept.where(F.col("event_date").isin(days)).count()


def test_full_load_replaces_and_opens_delta(spark, sf001, scratch_dir):
    store = _store(spark, sf001, scratch_dir)
    curated = jobs.curated(spark, sf001)
    job = jobs.first_pending_job(store)
    first = load.full_load(spark, curated, store, job, CLOCK)
    assert _multiset(first) == _multiset(curated)
    # A second full load of the successor run replaces, it does not add.
    again = load.full_load(spark, curated, store, job, CLOCK)
    assert _multiset(again) == _multiset(curated)
    pending = jobs.ledger_ops.ledger_pending(store.ledger()).where(F.col("etl_name") == job).first()
    assert pending["full_load"] == "N"
    assert pending["filter_col1_value"] == curated.agg(F.max("event_date")).first()[0].isoformat()


def test_delta_load_retry_and_refusals(spark, sf001, scratch_dir):
    store = _store(spark, sf001, scratch_dir)
    curated = jobs.curated(spark, sf001)
    job = jobs.first_pending_job(store)
    run_id = jobs.ledger_ops.ledger_pending(store.ledger()).where(F.col("etl_name") == job).first()["id"]
    rows = load.delta_load(spark, curated, store, job, "2017-06-30", CLOCK, load_id=run_id)
    expected = _multiset(jobs.curated(spark, sf001, "2017-06-30"))
    assert _multiset(rows) == expected
    retried = load.delta_load(spark, curated, store, job, "2017-06-30", CLOCK, load_id=run_id)
    assert _multiset(retried) == expected
    pending = store.ledger().where((F.col("etl_name") == job) & (F.col("run_date") == CLOCK)).collect()
    assert len(pending) == 1 and pending[0]["is_active"] == "Y"
    assert _multiset(store.job_target(job)) == expected
    # Another mark for the same run replaces its rows and moves the pending mark.
    load.delta_load(spark, curated.where("event_date <= '2017-10-01'"), store, job, "2017-08-31", CLOCK, run_id)
    assert store.job_target(job).agg(F.min("event_date")).first()[0] > dt.date(2017, 8, 31)
    moved = store.ledger().where(F.col("id") == pending[0]["id"]).first()
    assert moved["filter_col1_value"] == "2017-10-01"
    log_before = store.failure_log().count()
    for bad in ["2017/06/30", "2017-02-30", "", " 2017-06-30", "2017-06-30 00:00:00"]:
        with pytest.raises(load.LoadError):
            load.delta_load(spark, curated, store, job, bad, CLOCK)
    assert store.failure_log().count() == log_before + 5


def test_replayed_delta_stays_before_a_later_full_load(spark, sf001, scratch_dir):
    store = _store(spark, sf001, scratch_dir)
    curated = jobs.curated(spark, sf001)
    job = jobs.first_pending_job(store)
    run_id = jobs.ledger_ops.ledger_pending(store.ledger()).where(F.col("etl_name") == job).first()["id"]
    load.delta_load(spark, curated, store, job, "2017-06-30", CLOCK)
    load.full_load(spark, curated, store, job, CLOCK)
    load.delta_load(spark, curated, store, job, "2017-06-30", CLOCK, load_id=run_id)
    assert _multiset(store.job_target(job)) == _multiset(curated)
    # The first delta's days are still those of the full load; nothing is left over.
    assert store.unused_batches().count() == 0


def test_unknown_load_id_is_refused(spark, sf001, scratch_dir):
    store = _store(spark, sf001, scratch_dir)
    job = jobs.first_pending_job(store)
    with pytest.raises(load.LoadError, match="no run 987654321"):
        load.delta_load(spark, jobs.curated(spark, sf001), store, job, "2017-06-30", CLOCK, 987654321)
    assert store.batches().count() == 0


def test_unreadable_source_is_logged(spark, sf001, scratch_dir):
    store = _store(spark, sf001, scratch_dir)
    before, ledger = store.failure_log().count(), _multiset(store.ledger())
    job = jobs.first_pending_job(store)
    missing = os.path.join(scratch_dir, "nowhere")
    with pytest.raises(load.LoadError):
        load.full_load(spark, lambda: jobs.curated(spark, missing), store, job, CLOCK)
    assert store.failure_log().count() == before + 1
    assert _multiset(store.ledger()) == ledger and store.job_target(job).count() == 0


def test_missing_source_cycle_logs_every_pending_run(spark, sf001):
    logged = jobs.missing_source_cycle(spark, sf001).collect()
    pending = jobs.ledger_pending(spark, sf001).collect()
    assert sorted(r["run_id"] for r in logged) == sorted(r["id"] for r in pending)
    top = jobs.exception_log(spark, sf001).agg(F.max("id")).first()[0]
    assert min(r["id"] for r in logged) == top + 1 and all(r["exception_message"] for r in logged)


def test_missing_source_raises_before_writing(spark, sf001, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        jobs.curated(spark, os.path.join(scratch_dir, "nowhere"))


def test_writers(spark, sf001):
    flights, _, _ = jobs.load_inputs(spark, sf001)
    assert _multiset(jobs.table_overwrite(spark, sf001)) == _multiset(flights)
    assert _multiset(jobs.table_append(spark, sf001)) == _multiset(flights.unionAll(flights))
    curated = jobs.curated(spark, sf001)
    assert _multiset(jobs.append_curated(spark, sf001, runs=3)) == _multiset(
        curated.unionAll(curated).unionAll(curated)
    )


def test_conform_to_table(spark, sf001):
    curated = jobs.curated(spark, sf001)
    conformed = jobs.conform_to_table(spark, sf001)
    assert conformed.columns == schemas.DECLARED_TARGET_COLUMNS
    assert conformed.schema == schemas.DECLARED_TARGET or [
        (f.name, f.dataType) for f in conformed.schema.fields
    ] == [(f.name, f.dataType) for f in schemas.DECLARED_TARGET.fields]
    shouting = curated.toDF(*[c.upper() for c in curated.columns]).withColumn("EXTRA", F.lit(1))
    assert sinks.conform_to_table(shouting).columns == schemas.DECLARED_TARGET_COLUMNS
    with pytest.raises(ValueError, match="total_delay"):
        sinks.conform_to_table(curated.drop("total_delay"))


def test_report_views(spark, sf01):
    assert_same_rows(jobs.report_views(spark, sf01), views.REPORT_VIEW_COUNTS_SQL, sf01)
    assert spark.table("task4_view").columns == [
        "total_cancelled",
        "CANCELLATION_REASON",
        "ORIGIN_AIRPORT_NAME",
    ]


def test_query_scan_counts_late_departures_by_state(spark, sf01):
    assert_same_rows(jobs.table_query_scan_job(spark, sf01), jobs.DELAYS_BY_STATE_SQL, sf01)


def test_full_load_job_equals_curated(spark, sf001):
    assert_same_rows(jobs.full_load(spark, sf001, CLOCK), CURATED_FLIGHTS_SQL, sf001)


def test_monthly_backfill(spark, sf001, scratch_dir):
    from flightmart.plans import backfill

    flights, airlines, airports = jobs.load_inputs(spark, sf001)
    # In one month no flight has a carrier the reference list knows.
    months = (F.col("year") == 2016) & (F.col("month") <= 4)
    unknown = F.when(F.col("month") == 2, F.lit("??")).otherwise(F.col("airline"))
    flights = flights.where(months).withColumn("airline", unknown)
    root = os.path.join(scratch_dir, "backfill")
    cycles = backfill.monthly_backfill(spark, flights, airlines, airports, root, CLOCK).collect()
    assert [(c["cycle"], c["month"]) for c in cycles] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert cycles[1]["rows_loaded"] == 0 and cycles[1]["mark_out"] == cycles[0]["mark_out"]
    curated = curate_flights(flights, airlines, airports)
    expected = curated.where("event_date IS NOT NULL OR month = 1")
    target = spark.read.parquet(os.path.join(root, "target"))
    assert _multiset(target.select(*schemas.CURATED_COLUMNS)) == _multiset(expected)
    ledger = spark.read.parquet(os.path.join(root, "ledger"))
    assert ledger.count() == 5 and ledger.where("is_active = 'Y'").count() == 1


def test_monthly_backfill_job(spark, sf001):
    from flightmart.plans import backfill

    assert_same_rows(jobs.monthly_backfill(spark, sf001, CLOCK), backfill.MONTHLY_BACKFILL_SQL, sf001)


def test_monthly_flights_upsert(spark, sf01):
    from flightmart.plans.reports import MONTHLY_FLIGHTS_SQL

    assert_same_rows(jobs.monthly_flights_upsert(spark, sf01), MONTHLY_FLIGHTS_SQL, sf01)


def test_merge_counts_null_keys(spark):
    from flightmart.plans.backfill import merge_counts

    stored = spark.createDataFrame([(None, 2), ("a", 1)], "k string, n long")
    delta = spark.createDataFrame([(None, 3), ("b", 4)], "k string, n long")
    merged = {r["k"]: r["n"] for r in merge_counts(stored, delta, ["k"], "n").collect()}
    assert merged == {None: 5, "a": 1, "b": 4}

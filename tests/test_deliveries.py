"""Late flights, merged deliveries, landed files and inherited delays."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from oracle import assert_same_rows

from flightmart import jobs, schemas
from flightmart.plans import deliveries, landing, rotations
from flightmart.plans.curate import curate_flights
from flightmart.sources import sinks

FOLDERS = ["sf0.01", "odd"]


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.recover_late_flights, deliveries.RECOVER_LATE_FLIGHTS_SQL),
        (jobs.merge_deliveries, deliveries.MERGE_DELIVERIES_SQL),
        (jobs.load_landed_feed, landing.LOAD_LANDED_FEED_SQL),
        (jobs.feed_load_audit, landing.FEED_LOAD_AUDIT_SQL),
        (jobs.inherited_delays_by_airline, rotations.INHERITED_DELAYS_BY_AIRLINE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_matches_statement(spark, job, sql, folder):
    from conftest import data_dir

    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)


def test_recovered_target_holds_every_record_once(spark, sf001, scratch_dir, monkeypatch):
    curated = deliveries.curate_deliveries(*jobs._deliveries(spark, sf001))
    marks = deliveries.delivery_marks(curated)
    target = os.path.join(scratch_dir, "target")
    deliveries.load_deliveries(curated, marks, target)
    loaded = sinks.read_target(spark, target, schemas.CURATED_DELIVERIES).count()

    # A run that stops before its write is finished adds nothing.
    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_finish", stopped)
        with pytest.raises(RuntimeError):
            deliveries.recover_late_flights(spark, curated, marks, target)
    assert sinks.read_target(spark, target, schemas.CURATED_DELIVERIES).count() == loaded

    appended = deliveries.recover_late_flights(spark, curated, marks, target)
    assert appended.count() > 0
    assert _multiset(sinks.read_target(spark, target, schemas.CURATED_DELIVERIES)) == _multiset(curated)
    assert deliveries.recover_late_flights(spark, curated, marks, target).count() == 0


def test_merging_a_delivery_again_changes_nothing(spark, sf001, scratch_dir):
    rows = deliveries.curate_with_code(*jobs._deliveries(spark, sf001))
    days = [r[0] for r in rows.select("delivered_on").distinct().orderBy("delivered_on").limit(4).collect()]
    target = os.path.join(scratch_dir, "merged")
    for day in days:
        deliveries.merge_deliveries(spark, rows.where(rows["delivered_on"] == day), target)
    merged = _multiset(deliveries.read_merged(spark, target))
    ids = [r[0] for r in merged]
    assert len(ids) == len(set(ids))
    for day in (days[1], days[-1], days[0]):
        deliveries.merge_deliveries(spark, rows.where(rows["delivered_on"] == day), target)
    assert _multiset(deliveries.read_merged(spark, target)) == merged


def test_landed_lines_cut_into_other_files(spark, sf001, scratch_dir):
    lines = jobs.landed_lines(spark, sf001)
    _, airlines, airports = jobs.load_inputs(spark, sf001)
    # The same data lines, dealt to made-up files with a header each.
    data = [r["line"] for r in lines.where("line_no <> 1").collect()]
    random.Random(1).shuffle(data)
    rows = []
    for start in range(0, len(data), 50):
        rows += [(f"file-{start}", 1, "header"), *((f"file-{start}", i, line) for i, line in enumerate(data[start : start + 50], 2))]
    rows += [("only-a-header", 1, "header"), ("only-blank-lines", 2, "")]
    cut = spark.createDataFrame(rows, schemas.LANDED_LINES)
    target = os.path.join(scratch_dir, "landed")
    landing.load_landed_feed(lines, airlines, airports, target)
    before = _multiset(sinks.read_target(spark, target, schemas.CURATED))
    landing.load_landed_feed(cut, airlines, airports, target)
    assert _multiset(sinks.read_target(spark, target, schemas.CURATED)) == before
    audit = {r["file_path"]: r for r in landing.feed_load_audit(cut, airlines, airports).collect()}
    assert all(r["loaded"] + r["unmatched"] == r["data_lines"] for r in audit.values())
    assert sum(r["loaded"] for r in audit.values()) == len(before)
    assert tuple(audit["only-a-header"])[1:] == tuple(audit["only-blank-lines"])[1:] == (0, 0, 0, 0, 0)


def test_inherited_delays_with_ties_and_repeated_rows(spark):
    # Made-up legs: (aircraft, departure, departure delay, arrival delay).
    legs = [
        ("N1", 600, 5, 20),
        ("N1", 600, 5, None),  # as late as the first; the known delay counts
        ("N1", 900, 7, -5),
        ("N1", 900, 7, -5),  # repeated
        ("N1", 1200, 3, None),  # after an early arrival
        ("N1", 1300, 9, 1),  # after an unknown one
        ("N2", 700, -2, 50),
        (None, 800, 4, 4),
    ]
    columns = "tail_number string, scheduled_departure int, departure_delay int, arrival_delay int"
    day = dt.date(2017, 1, 2)
    frame = spark.createDataFrame(legs, columns).selectExpr(
        "*", f"date '{day}' as event_date", "0 as cancelled", "'Carrier' as airline_name"
    )
    row = rotations.inherited_delays_by_airline(frame).first()
    assert tuple(row) == ("Carrier", 7, 4, 6, 2, 2 / 6)


def test_stopped_replacement_leaves_the_old_table(spark, sf001, scratch_dir, monkeypatch):
    flights, airlines, _ = jobs.load_inputs(spark, sf001)
    path = os.path.join(scratch_dir, "airlines")
    assert sinks.read_target(spark, path, airlines.schema).count() == 0
    sinks.table_overwrite(airlines, path)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_finish", stopped)
        for write in (sinks.table_overwrite, sinks.table_append):
            with pytest.raises(RuntimeError):
                write(airlines.limit(1), path)
    assert _multiset(sinks.read_target(spark, path, airlines.schema)) == _multiset(airlines)
    # A replacement may read the table that it replaces.
    sinks.table_overwrite(sinks.read_target(spark, path, airlines.schema).limit(3), path)
    sinks.table_append(airlines.limit(1), path)
    assert sinks.read_target(spark, path, airlines.schema).count() == 4
    assert len(sinks.unused_folders(spark, path)) == 1


def test_curation_keeps_named_columns(spark, sf001):
    flights, airlines, airports = jobs.load_inputs(spark, sf001)
    kept = curate_flights(flights.withColumn("extra", flights["year"]), airlines, airports, keep=("extra",))
    assert kept.columns == ["extra", *schemas.CURATED_COLUMNS]

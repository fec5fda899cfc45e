"""CSV scans with a fixed schema, header skipped and fields bound by position."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from flightmart import jobs, schemas
from flightmart.sources import csv
from flightmart.sources.csv import csv_scan, csv_scan_or_empty

SCHEMA = T.StructType(
    [
        T.StructField("n", T.IntegerType()),
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
    ]
)


def _write(folder: str, text: str) -> str:
    path = os.path.join(folder, "cases.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_quoting_off_and_on(spark, scratch_dir):
    # Made-up lines: a header with a byte-order mark and other names, then
    # the cases a landed file can hold.
    path = _write(
        scratch_dir,
        "\ufeffx,y,z\n0005,a,b\n5.0,,c\nzz,\"p,q\",r\n7\n8,a,b,extra\n",
    )
    off = [tuple(r) for r in csv_scan(spark, path, SCHEMA).collect()]
    on = [tuple(r) for r in csv_scan(spark, path, SCHEMA, quoting=True).collect()]
    assert off == [(5, "a", "b"), (None, None, "c"), (None, '"p', 'q"'), (7, None, None), (8, "a", "b")]
    assert on == [(5, "a", "b"), (None, None, "c"), (None, "p,q", "r"), (7, None, None), (8, "a", "b")]


def test_missing_source(spark, scratch_dir):
    missing = os.path.join(scratch_dir, "absent")
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        csv_scan(spark, missing, SCHEMA)
    empty = csv_scan_or_empty(spark, missing, SCHEMA, allow_missing=True)
    assert empty.count() == 0 and empty.schema == SCHEMA


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("lines", [700, csv.CHUNK_LINES])
def test_written_files_hold_every_line_once(spark, sf01, monkeypatch, lines):
    monkeypatch.setattr(csv, "CHUNK_LINES", lines)
    parsed = jobs.flight_feed_scan(spark, sf01).select(*schemas.FLIGHT_COLUMNS)
    assert _multiset(jobs.csv_scan(spark, sf01)) == _multiset(parsed)


def test_quoted_scan_matches_line_parser(spark, sf01):
    parsed = jobs.flight_feed_scan_quoted(spark, sf01).select(*schemas.FLIGHT_COLUMNS)
    assert _multiset(jobs.csv_scan_quoted(spark, sf01)) == _multiset(parsed)

"""Landed-feed parsing: typed rows, quarantined lines and file summaries."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from conftest import data_dir
from oracle import assert_same_rows

from flightmart import jobs, schemas
from flightmart.sources import feed

HEADER = ",".join(c.upper() for c in schemas.FLIGHT_COLUMNS)
GOOD = "2016,1,1,5,KX,3,N3012C,WWI,LMG,2027,2022,-5,28,2050,151,138,91,891,2221,19,2258,2240,-18,0,0,,,,,,"


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.flight_feed_scan, feed.FLIGHT_FEED_SCAN_SQL),
        (jobs.feed_parse_errors, feed.FEED_PARSE_ERRORS_SQL),
        (jobs.feed_file_summary, feed.FEED_FILE_SUMMARY_SQL),
    ],
    ids=["scan", "errors", "summary"],
)
def test_feed_matches_oracle(spark, job, sql, folder):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)


def test_odd_lines(spark):
    # Made-up landed lines covering the dirty cases a feed can hold.
    rows = [
        ("f1", 1, "\ufeff" + HEADER),
        ("f1", 2, GOOD),
        ("f1", 3, ""),
        ("f1", 4, "0005,1,1,5,KX,+3,T,A,B,1,2,3,4,5,6,7,8,9,10,11,12,13,14,0,0,,,,,,\r"),
        ("f1", 5, "5.0,1,1,5, KX,3,T,A,B, 12,NA,-,4,5,6,7,8,9,10,11,12,13,14,0,0,,,,,,"),
        ("f1", 6, "2016,2,30,5,KX"),
        ("f1", 7, GOOD + ",extra"),
        ("f1", 8, "2016,1,1,5,KX,99999999999,\"N1,X\",A,B,1,2,3,4,5,6,7,8,9,10,11,12,13,14,0,0,,,,,,"),
        ("f2", 2, "2016,1,1,5,KX"),
    ]
    lines = _lines(spark, rows)
    scan = {r["line_no"] if r["file_path"] == "f1" else -r["line_no"]: r for r in feed.flight_feed_scan(lines).collect()}
    assert sorted(scan) == [-2, 2, 4, 5, 6, 7, 8]
    assert scan[2]["event_date"] == dt.date(2016, 1, 1) and scan[2]["departure_delay"] == -5
    assert scan[4]["year"] == 5 and scan[4]["flight_number"] == 3
    assert scan[4]["event_date"] == dt.date(5, 1, 1)
    assert scan[5]["year"] is None and scan[5]["airline"] == " KX" and scan[5]["scheduled_departure"] is None
    assert scan[6]["event_date"] is None and scan[6]["flight_number"] is None
    assert scan[7]["weather_delay"] is None and scan[7]["airline"] == "KX"
    assert scan[8]["flight_number"] is None and scan[8]["tail_number"] == '"N1'
    assert scan[8]["origin_airport"] == 'X"'
    errors = {(r["file_path"], r["line_no"]): r for r in feed.feed_parse_errors(lines).collect()}
    assert sorted(errors) == [("f1", 5), ("f1", 6), ("f1", 7), ("f1", 8), ("f2", 2)]
    assert errors[("f1", 5)]["bad_columns"] == ["year", "scheduled_departure", "departure_time", "departure_delay"]
    assert errors[("f1", 6)]["n_fields"] == 5 and errors[("f1", 6)]["bad_columns"] == []
    assert errors[("f1", 7)]["n_fields"] == 32
    assert errors[("f1", 8)]["n_fields"] == 32
    assert errors[("f1", 8)]["bad_columns"] == ["flight_number", "scheduled_departure"]
    summary = {r["file_path"]: r for r in feed.feed_file_summary(lines).collect()}
    assert (summary["f1"]["lines"], summary["f1"]["data_rows"]) == (8, 6)
    assert summary["f1"]["header_has_bom"] is True and summary["f1"]["header_ok"] is True
    assert summary["f2"]["header_has_bom"] is None and summary["f2"]["header_ok"] is None


def _python_quoted(line: str) -> list:
    text = line[:-1] if line.endswith("\r") else line
    fields = next(csv.reader([text], quotechar='"', doublequote=True))
    fields = (fields + [None] * 31)[:31]
    out = []
    for (name, dtype), value in zip(schemas.FLIGHT_FIELDS, fields):
        value = value if value != "" else None
        if dtype.typeName() == "integer" and value is not None:
            digits = value.lstrip("+-")
            ok = digits.isdigit() and value.count("-") + value.count("+") <= 1 and value[0] in "+-0123456789"
            value = int(value) if ok and -(2**31) <= int(value) < 2**31 else None
        out.append(value)
    return out


def test_quoted_scan_matches_python_csv(spark):
    # Made-up lines with quoted fields, doubled quotes and empty quoted fields.
    rows = [
        ("q", 1, HEADER),
        ("q", 2, GOOD.replace("N3012C", '"N3012C,X"')),
        ("q", 3, GOOD.replace("N3012C", '"say ""hi"""')),
        ("q", 4, GOOD.replace(",0,0,,", ',0,0,"",')),
        ("q", 5, GOOD),
        ("q", 6, GOOD.replace("KX", '"K,X"') + "\r"),
    ]
    got = {r["line_no"]: r for r in feed.flight_feed_scan_quoted(_lines(spark, rows)).collect()}
    for _, line_no, line in rows[1:]:
        assert [got[line_no][c] for c in schemas.FLIGHT_COLUMNS] == _python_quoted(line), line
    assert got[2]["tail_number"] == "N3012C,X" and got[2]["origin_airport"] == "WWI"
    assert got[4]["cancellation_reason"] is None


def test_quoted_scan_on_landed_tables(spark, sf01):
    lines = jobs.landed_lines(spark, sf01)
    got = {(r["file_path"], r["line_no"]): r for r in jobs.flight_feed_scan_quoted(spark, sf01).collect()}
    raw = feed.data_lines(lines).collect()
    assert len(got) == len(raw)
    for row in raw:
        parsed = got[(row["file_path"], row["line_no"])]
        assert [parsed[c] for c in schemas.FLIGHT_COLUMNS] == _python_quoted(row["line"])


def test_one_file_scan_or_empty(spark, sf01):
    lines = jobs.landed_lines(spark, sf01)
    first = lines.agg({"file_path": "min"}).first()[0]
    one = feed.feed_file_scan(spark, lines, first)
    assert one.count() == feed.flight_feed_scan(lines).where(f"file_path = '{first}'").count()
    empty = feed.feed_file_scan(spark, lines, "no/such/file.csv", allow_missing=True)
    assert empty.count() == 0 and empty.schema == schemas.FEED_ROWS
    with pytest.raises(FileNotFoundError):
        feed.feed_file_scan(spark, lines, "no/such/file.csv")


def test_parse_check_is_linear_on_zero_padded_lines(spark):
    import time

    # Made-up line: every integer field zero-padded and one field too many,
    # the shape that makes a backtracking pattern retry every split.
    fields = ["0000000001" if c in schemas.FLIGHT_INT_COLUMNS else "X" for c in schemas.FLIGHT_COLUMNS]
    line = ",".join(fields + ["extra"])
    lines = _lines(spark, [("z", 1, HEADER), ("z", 2, line)])
    start = time.perf_counter()
    errors = feed.feed_parse_errors(lines).collect()
    assert time.perf_counter() - start < 30
    assert [(r["line_no"], r["n_fields"], r["bad_columns"]) for r in errors] == [(2, 32, [])]

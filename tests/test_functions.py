"""Column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightmart.functions import (
    cancellation_label,
    event_date,
    parse_iso_date,
    strict_int,
    strip_spaces,
    total_delay,
)


def _python_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _python_iso_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


FIELDS = st.one_of(
    st.none(),
    st.from_regex(r"[+-]?0*[0-9]{1,12}", fullmatch=True),
    st.text(alphabet=" +-.0123456789NA\u00a0", max_size=8),
)
DATES = st.one_of(
    st.none(),
    st.from_regex(r"[0-9]{4}-[0-1][0-9]-[0-3][0-9]", fullmatch=True),
    st.text(alphabet=" -/:0123456789T", max_size=14),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(FIELDS, min_size=1, max_size=300))
def test_strict_int_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_int("v")).collect()]
    assert got == [_python_int(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(st.lists(DATES, min_size=1, max_size=300))
def test_iso_dates_match_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    assert got == [_python_iso_date(v) for v in values]


def test_event_date_delay_trim_and_labels(spark):
    # Made-up values covering impossible dates, NULL parts, overflow and
    # white space other than U+0020.
    rows = [
        (2016, 2, 29, 5, 7, " A ", "A"),
        (2017, 2, 29, None, 7, "\u00a0B ", "B"),
        (2016, 4, 31, 2**31 - 1, 1, "C", "b"),
        (None, 1, 1, -5, 3, "", ""),
        (2016, 1, 32, -10, -5, "  ", "E"),
    ]
    df = spark.createDataFrame(rows, "y int, m int, d int, a int, p int, s string, r string")
    got = df.select(
        event_date("y", "m", "d"), total_delay("a", "p"), strip_spaces("s"), cancellation_label("r")
    ).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2016, 2, 29), 12, "A", "Airline/Carrier"),
        (None, None, "\u00a0B", "Weather"),
        (None, None, "C", None),
        (None, -2, "", None),
        (None, -15, "", None),
    ]


def test_strip_keeps_inner_and_other_spaces(spark):
    df = spark.createDataFrame([(" a  b ",), ("x\u00a0",)], "s string")
    assert [r[0] for r in df.select(strip_spaces(F.col("s"))).collect()] == ["a  b", "x\u00a0"]


def test_strict_int_refuses_a_trailing_line_break(spark):
    got = spark.sql("SELECT stack(3, '1', '1\\r', '1\\n') AS v").select(strict_int("v")).collect()
    assert [r[0] for r in got] == [1, None, None]

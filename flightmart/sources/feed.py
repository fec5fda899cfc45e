"""Typed flight rows from landed comma-separated files held as text lines.

Landed files arrive as one row per line (``file_path``, ``line_no``,
``line``). Parsing works line by line with built-in string functions, so
each line is parsed where it lies and no file has to pass through a single
task: header lines are recognised by ``line_no = 1``, not by their place in
a stream or partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart import schemas
from flightmart.functions import event_date, is_strict_int, strict_int

_BOM = "\ufeff"
# One carriage return right at the end of a line, left by CRLF files.
_TRAILING_CR = "\r\\z"
_EXPECTED_HEADER = ",".join(schemas.FLIGHT_COLUMNS)
_FIELD_COUNT = len(schemas.FLIGHT_FIELDS)
# A record that certainly fits the schema under quoting off: 31 fields, each
# integer field empty or a sign and at most nine significant digits. Lines
# that do not match are checked field by field. Each field is an atomic group
# or possessive run, so a line that fails to match is rejected in linear
# time instead of retrying every way to split runs of zeros.
_SAFE_RECORD = (
    "^"
    + ",".join(
        "(?>[+-]?0*[0-9]{1,9})?" if dtype == T.IntegerType() else "[^,]*+"
        for _, dtype in schemas.FLIGHT_FIELDS
    )
    + "\\z"
)
_ALL_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in schemas.FLIGHT_COLUMNS])


def _record_text(line: Column) -> Column:
    return F.regexp_replace(line, _TRAILING_CR, "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a record: not line 1 of a file and not empty.

    A line holding only a carriage return counts as empty, as a CSV reader
    would see it.
    """
    return lines.where((F.col("line_no") != 1) & (_record_text(F.col("line")) != ""))


def _split_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_fields``: the record split at every comma, computed once per line."""
    return lines.select(
        "file_path", "line_no", F.split(_record_text(F.col("line")), ",", -1).alias("_fields")
    )


def _typed(fields: list[Column]) -> list[Column]:
    out = []
    for (name, dtype), raw in zip(schemas.FLIGHT_FIELDS, fields):
        text = F.when(raw != "", raw)
        value = strict_int(text) if dtype == T.IntegerType() else text
        out.append(value.alias(name))
    return out


def _with_event_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_date", event_date())


def flight_feed_scan(lines: DataFrame) -> DataFrame:
    """Typed flight rows from landed lines, quoting off.

    Each record splits at every comma; field ``i`` binds to the ``i``-th
    flight column, missing fields are NULL, extra fields are ignored and
    empty fields are NULL. An integer column takes its field only when it is
    a sign and digits that fit 32 bits. String fields are kept verbatim.
    """
    split = _split_fields(data_lines(lines))
    fields = F.col("_fields")
    parsed = split.select(
        "file_path", "line_no", *_typed([F.get(fields, i) for i in range(_FIELD_COUNT)])
    )
    return _with_event_date(parsed)


def flight_feed_scan_quoted(lines: DataFrame) -> DataFrame:
    """Typed flight rows from landed lines with double-quote quoting.

    A field that starts with a double quote runs to the closing quote and may
    hold commas; two quotes inside stand for one and an empty quoted field is
    NULL. Spark's own CSV parser does the tokenising, on the executors.
    """
    record = F.from_csv(
        _record_text(F.col("line")),
        _ALL_TEXT_SCHEMA.simpleString(),
        {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"},
    ).alias("record")
    parsed = data_lines(lines).select("file_path", "line_no", record)
    typed = parsed.select(
        "file_path",
        "line_no",
        *_typed([F.col("record").getField(n) for n in schemas.FLIGHT_COLUMNS]),
    )
    return _with_event_date(typed)


def _bad_columns(fields: Column) -> Column:
    """Names of the integer columns whose field is neither empty nor a number."""
    flags = []
    for i, (name, dtype) in enumerate(schemas.FLIGHT_FIELDS):
        if dtype != T.IntegerType():
            continue
        raw = F.get(fields, i)
        bad = raw.isNotNull() & (raw != "") & ~F.coalesce(is_strict_int(raw), F.lit(False))
        flags.append(F.when(bad, F.lit(name)))
    return F.array_compact(F.array(*flags))


def feed_parse_errors(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the 31-field schema under quoting off.

    A line fails when its field count is not 31 or when an integer column's
    field is non-empty but not a 32-bit sign-and-digits number. ``bad_columns``
    names the failing columns in schema order. Fitting lines are absent, so
    this quarantine and :func:`flight_feed_scan` together cover every line.

    One pattern over the whole line first passes the lines that certainly
    fit, so the field-by-field check runs only on the few suspect lines.
    """
    fields = F.col("_fields")
    suspects = data_lines(lines).where(~_record_text(F.col("line")).rlike(_SAFE_RECORD))
    checked = _split_fields(suspects).select(
        "file_path",
        "line_no",
        F.size(fields).cast("int").alias("n_fields"),
        _bad_columns(fields).alias("bad_columns"),
    )
    return checked.where((F.col("n_fields") != _FIELD_COUNT) | (F.size("bad_columns") > 0))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every landed line, headers and empty lines included: ``file_path``,
    ``is_data`` (it carries a record), ``misfit`` (:func:`feed_parse_errors` lists
    it) and the typed flight columns that :func:`flight_feed_scan` reads from it,
    with ``event_date``."""
    fields, record = F.col("_fields"), _record_text(F.col("line"))
    is_data = (F.col("line_no") != 1) & (record != "")
    suspect = is_data & ~record.rlike(_SAFE_RECORD)
    split = lines.select("file_path", is_data.alias("is_data"), suspect.alias("_suspect"), F.split(record, ",", -1).alias("_fields"))
    wrong = (F.size(fields) != _FIELD_COUNT) | (F.size(_bad_columns(fields)) > 0)
    typed = split.select(
        "file_path",
        "is_data",
        F.when(F.col("_suspect"), wrong).otherwise(F.lit(False)).alias("misfit"),
        *_typed([F.get(fields, i) for i in range(_FIELD_COUNT)]),
    )
    return _with_event_date(typed)


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """One row per landed file: line count, data rows and header checks.

    The header is line 1; ``header_ok`` compares it, less a byte-order mark
    and a trailing carriage return, with the 31 flight column names, case
    ignored. Files without a line 1 get NULL header flags.
    """
    line = F.col("line")
    is_header = F.col("line_no") == 1
    header_text = F.regexp_replace(_record_text(line), "^" + _BOM, "")
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~is_header & (_record_text(line) != "")).alias("data_rows"),
        F.max(F.when(is_header, line.startswith(_BOM))).alias("header_has_bom"),
        F.max(F.when(is_header, F.lower(header_text) == F.lit(_EXPECTED_HEADER))).alias(
            "header_ok"
        ),
    )


def feed_file_scan(
    spark: SparkSession, lines: DataFrame, file_path: str, allow_missing: bool = False
) -> DataFrame:
    """Typed rows of one landed file, or a typed empty table when opted in.

    A file with no lines raises a path-not-found error unless
    ``allow_missing`` is set. Load jobs never opt in, so an empty stand-in
    cannot replace a target.
    """
    one_file = lines.where(F.col("file_path") == F.lit(file_path))
    if one_file.limit(1).count() == 0:
        if not allow_missing:
            raise FileNotFoundError(f"PATH_NOT_FOUND: no landed lines for {file_path}")
        return spark.createDataFrame([], schemas.FEED_ROWS)
    return flight_feed_scan(one_file)


def _feed_fields_sql() -> str:
    """DuckDB select list binding split fields ``f`` to the typed flight columns."""
    out = []
    for i, (name, dtype) in enumerate(schemas.FLIGHT_FIELDS, start=1):
        if dtype == T.IntegerType():
            out.append(
                f"CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') "
                f"THEN TRY_CAST(f[{i}] AS INTEGER) END AS {name}"
            )
        else:
            out.append(f"NULLIF(f[{i}], '') AS {name}")
    return ", ".join(out)


_DATA_LINES_SQL = (
    "SELECT file_path, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f "
    "FROM landed_lines WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''"
)

# DuckDB statement giving the typed rows of flight_feed_scan over a table
# named landed_lines.
FLIGHT_FEED_SCAN_SQL = (
    f"SELECT *, try(make_date(year, month, day)) AS event_date FROM ("
    f"SELECT file_path, line_no, {_feed_fields_sql()} FROM ({_DATA_LINES_SQL}))"
)


def _bad_columns_sql() -> str:
    checks = []
    for i, (name, dtype) in enumerate(schemas.FLIGHT_FIELDS, start=1):
        if dtype != T.IntegerType():
            continue
        checks.append(
            f"CASE WHEN f[{i}] IS NOT NULL AND f[{i}] <> '' AND NOT coalesce("
            f"regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL, "
            f"false) THEN '{name}' END"
        )
    return "list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL)"


# DuckDB statement giving the quarantined lines of feed_parse_errors.
FEED_PARSE_ERRORS_SQL = (
    f"SELECT * FROM (SELECT file_path, line_no, CAST(len(f) AS INTEGER) AS n_fields, "
    f"{_bad_columns_sql()} AS bad_columns FROM ({_DATA_LINES_SQL})) "
    f"WHERE n_fields <> {_FIELD_COUNT} OR len(bad_columns) > 0"
)

# DuckDB statement giving the per-file summary of feed_file_summary.
FEED_FILE_SUMMARY_SQL = (
    "SELECT file_path, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> '') AS BIGINT) AS data_rows, "
    "bool_or(CASE WHEN line_no = 1 THEN starts_with(line, chr(65279)) END) AS header_has_bom, "
    "bool_or(CASE WHEN line_no = 1 THEN lower(regexp_replace(regexp_replace(line, '\\r$', ''), "
    f"'^' || chr(65279), '')) = '{_EXPECTED_HEADER}' END) AS header_ok "
    "FROM landed_lines GROUP BY file_path"
)

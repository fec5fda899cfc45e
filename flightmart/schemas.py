"""Fixed schemas of every table the curation job reads or writes.

Schemas are applied on read and never inferred, so a malformed file or a
drifted upstream type shows up as NULLs or an error instead of silently
changing the curated table's layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

_INT = T.IntegerType()
_STR = T.StringType()


def _struct(pairs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


# The 31 flight fields, in the order landed files and the flights table carry them.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", _INT),
    ("month", _INT),
    ("day", _INT),
    ("day_of_week", _INT),
    ("airline", _STR),
    ("flight_number", _INT),
    ("tail_number", _STR),
    ("origin_airport", _STR),
    ("destination_airport", _STR),
    ("scheduled_departure", _INT),
    ("departure_time", _INT),
    ("departure_delay", _INT),
    ("taxi_out", _INT),
    ("wheels_off", _INT),
    ("scheduled_time", _INT),
    ("elapsed_time", _INT),
    ("air_time", _INT),
    ("distance", _INT),
    ("wheels_on", _INT),
    ("taxi_in", _INT),
    ("scheduled_arrival", _INT),
    ("arrival_time", _INT),
    ("arrival_delay", _INT),
    ("diverted", _INT),
    ("cancelled", _INT),
    ("cancellation_reason", _STR),
    ("air_system_delay", _INT),
    ("security_delay", _INT),
    ("airline_delay", _INT),
    ("late_aircraft_delay", _INT),
    ("weather_delay", _INT),
]
FLIGHTS = _struct(FLIGHT_FIELDS)
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_INT_COLUMNS = [name for name, dtype in FLIGHT_FIELDS if dtype == _INT]

AIRLINES = _struct([("iata_code", _STR), ("airline", _STR)])

AIRPORT_ATTRIBUTES = ["city", "state", "country", "latitude", "longitude"]
AIRPORTS = _struct(
    [("iata_code", _STR), ("airport", _STR)] + [(c, _STR) for c in AIRPORT_ATTRIBUTES]
)

# Curated flights: the fact without its carrier code, then the derived date,
# carrier name and total delay, then six columns per airport role.
AIRPORT_ROLES = ["origin_airport", "destination_airport"]
ROLE_SUFFIXES = ["name"] + AIRPORT_ATTRIBUTES
CURATED_FIELDS: list[tuple[str, T.DataType]] = (
    [(n, t) for n, t in FLIGHT_FIELDS if n != "airline"]
    + [("event_date", T.DateType()), ("airline_name", _STR), ("total_delay", _INT)]
    + [(f"{role}_{suffix}", _STR) for role in AIRPORT_ROLES for suffix in ROLE_SUFFIXES]
)
CURATED = _struct(CURATED_FIELDS)
CURATED_COLUMNS = [name for name, _ in CURATED_FIELDS]

# The declared warehouse table orders the airport columns attribute by
# attribute, origin then destination, instead of role by role.
DECLARED_TARGET_COLUMNS = CURATED_COLUMNS[:33] + [
    f"{role}_{suffix}" for suffix in ROLE_SUFFIXES for role in AIRPORT_ROLES
]
DECLARED_TARGET = _struct(
    [(name, dict(CURATED_FIELDS)[name]) for name in DECLARED_TARGET_COLUMNS]
)

# Flights with the delivery that brought them.
DELIVERY_KEY_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_id", T.LongType()),
    ("delivered_on", T.DateType()),
]
DELIVERIES = _struct(DELIVERY_KEY_FIELDS + FLIGHT_FIELDS)
CURATED_DELIVERIES = _struct(DELIVERY_KEY_FIELDS + CURATED_FIELDS)

# Typed rows read from landed flight files, keyed by their file and line.
FEED_KEY_FIELDS: list[tuple[str, T.DataType]] = [
    ("file_path", _STR),
    ("line_no", T.LongType()),
]
FEED_ROWS = _struct(FEED_KEY_FIELDS + FLIGHT_FIELDS + [("event_date", T.DateType())])
LANDED_LINES = _struct(FEED_KEY_FIELDS + [("line", _STR)])

# Control tables of the load cycle.
LEDGER = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("etl_name", _STR, False),
        T.StructField("skip_execution", _STR, False),
        T.StructField("full_load", _STR, False),
        T.StructField("is_active", _STR, False),
        T.StructField("run_date", T.TimestampType(), True),
        T.StructField("filter_col1_name", _STR, True),
        T.StructField("filter_col1_value", _STR, True),
        T.StructField("filter_col2_name", _STR, True),
        T.StructField("filter_col2_value", _STR, True),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

FAILURE_LOG = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("etl_name", _STR, False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("date_time", T.TimestampType(), True),
        T.StructField("exception_message", _STR, True),
    ]
)
FAILURE_LOG_COLUMNS = [f.name for f in FAILURE_LOG.fields]

# Jobs whose load has just finished, with the latest date loaded, and failures
# that are not in the failure log yet.
FINISHED_RUNS = T.StructType([T.StructField("etl_name", _STR), T.StructField("mark", T.DateType())])
FAILED_RUNS = T.StructType(
    [T.StructField("etl_name", _STR), T.StructField("run_id", T.LongType()), T.StructField("message", _STR)]
)

# Width the failure log pads job names to, as its CHAR(60) column does.
FAILURE_LOG_NAME_WIDTH = 60

# The date column a delta load filters on.
MARK_COLUMN = "EVENT_DATE"

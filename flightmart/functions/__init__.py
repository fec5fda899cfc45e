"""Column expressions shared by the curation job and the reports.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never cross into a Python worker.
"""

from flightmart.functions.calendar import as_utc, event_date, is_iso_date, parse_iso_date
from flightmart.functions.delays import is_delayed, is_on_time, total_delay
from flightmart.functions.labels import CANCELLATION_LABELS, cancellation_label
from flightmart.functions.text import is_strict_int, strict_int, strip_spaces

__all__ = [
    "as_utc",
    "CANCELLATION_LABELS",
    "cancellation_label",
    "event_date",
    "is_delayed",
    "is_iso_date",
    "is_on_time",
    "is_strict_int",
    "parse_iso_date",
    "strict_int",
    "strip_spaces",
    "total_delay",
]

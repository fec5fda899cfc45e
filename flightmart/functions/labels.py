"""Cancellation reason codes in words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancellation reason codes and their labels, compared exactly; any other
# code (lower case, unknown letters, empty text) has no label.
CANCELLATION_LABELS = {
    "A": "Airline/Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}


def cancellation_label(reason: Column | str = "cancellation_reason") -> Column:
    """The reason in words, or NULL for a code outside the four known ones."""
    r = F.col(reason) if isinstance(reason, str) else reason
    label = None
    for code, text in CANCELLATION_LABELS.items():
        label = (F.when if label is None else label.when)(r == F.lit(code), F.lit(text))
    return label

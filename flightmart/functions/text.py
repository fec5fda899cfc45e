"""Text expressions: space trimming and strict integer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field is an optional sign followed by digits, nothing else.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"


def strip_spaces(text: Column | str) -> Column:
    """Removes leading and trailing U+0020 only; other white space is kept."""
    t = F.col(text) if isinstance(text, str) else text
    return F.trim(t, F.lit(" "))


def is_strict_int(field: Column | str) -> Column:
    """True when the text is a sign and digits that fit a 32-bit integer."""
    return strict_int(field).isNotNull()


def strict_int(field: Column | str) -> Column:
    """The 32-bit integer the text spells, else NULL.

    A plain cast would accept ``' 12'``, so the text must match the
    sign-and-digits pattern first. The cast sits inside the guarded branch:
    casting text that is not a number is slow, and the guard keeps it to
    fields that are digits.
    """
    f = F.col(field) if isinstance(field, str) else field
    return F.when(f.rlike(STRICT_INT_PATTERN), f.try_cast("int"))

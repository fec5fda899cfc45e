"""Date expressions: the flight's calendar date and strict date text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mark or filter value is a date only when written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(
    year: Column | str = "year", month: Column | str = "month", day: Column | str = "day"
) -> Column:
    """The calendar date year-month-day, NULL when impossible or a part is NULL.

    ``make_date`` raises on February 30 under ANSI mode, so the date is taken
    from the tolerant timestamp constructor instead.
    """
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero).cast(
        "date"
    )


def is_iso_date(text: Column | str) -> Column:
    """True when the text is exactly a valid YYYY-MM-DD date; NULL text gives False."""
    return F.coalesce(parse_iso_date(text).isNotNull(), F.lit(False))


def parse_iso_date(text: Column | str) -> Column:
    """The date the text spells as exactly YYYY-MM-DD, else NULL.

    Spaces, time parts, slashes and impossible days all give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def as_utc(clock: dt.datetime) -> dt.datetime:
    """``clock`` with its zone; one without a zone is in UTC, wherever the
    program runs."""
    return clock if clock.tzinfo else clock.replace(tzinfo=dt.timezone.utc)

"""Delay measures and the on-time and delayed predicates used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_delay(
    arrival: Column | str = "arrival_delay", departure: Column | str = "departure_delay"
) -> Column:
    """Arrival plus departure delay; NULL if either is NULL or the sum overflows."""
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    d = F.col(departure) if isinstance(departure, str) else departure
    return F.try_add(a, d)


def is_on_time(arrival: Column | str = "arrival_delay") -> Column:
    """On time means an arrival delay of zero minutes or less; NULL is not on time."""
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    return F.coalesce(a <= 0, F.lit(False))


def is_delayed(total: Column | str = "total_delay") -> Column:
    """Delayed means a positive total delay; NULL is not delayed."""
    t = F.col(total) if isinstance(total, str) else total
    return F.coalesce(t > 0, F.lit(False))

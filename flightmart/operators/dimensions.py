"""Star-schema enrichment: attach dimension columns to a fact by an exact key.

Dimensions are broadcast only after a bounded row count proves them small;
a larger dimension falls back to a shuffle join that adaptive execution can
still convert or split for skew. The fact side is never shuffled when the
dimension is broadcast, whatever its key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is sent whole to every executor. Reference
# lists of carriers and airports hold tens to thousands of rows.
DEFAULT_BROADCAST_ROWS = 100_000


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check costs the same for a
    huge table as for a small one.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def all_fit_broadcast(dims: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[bool]:
    """:func:`fits_broadcast` for several dimensions in one Spark job.

    Each dimension contributes at most ``max_rows + 1`` rows to the count.
    """
    tagged = None
    for i, dim in enumerate(dims):
        part = dim.limit(max_rows + 1).select(F.lit(i).alias("_dim"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = dict(tagged.groupBy("_dim").count().collect()) if tagged is not None else {}
    return [counts.get(i, 0) <= max_rows for i in range(len(dims))]


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint if its size is proven small, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def role_projection(
    dim: DataFrame, key: str, fact_key: str, columns: dict[str, Column | str]
) -> DataFrame:
    """The dimension renamed for one role: its key as the fact's key column
    and each attribute under a role-specific name.

    Renaming before the join lets one dimension play several roles in the
    same plan without ambiguous self-join columns.
    """
    selected = [F.col(key).alias(fact_key)]
    for alias, expr in columns.items():
        selected.append((F.col(expr) if isinstance(expr, str) else expr).alias(alias))
    return dim.select(*selected)


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    broadcast_dim: bool = True,
    drop_key: bool = False,
) -> DataFrame:
    """Inner equi-join of ``fact`` to a role-projected ``dim`` on ``fact_key``.

    Unmatched and NULL keys drop the fact row; a key listed twice in the
    dimension multiplies it. ``dim`` must already carry ``fact_key`` (see
    :func:`role_projection`). When ``drop_key`` is set the code column is
    removed after the join.
    """
    side = F.broadcast(dim) if broadcast_dim else dim
    joined = fact.join(side, on=fact_key, how="inner")
    return joined.drop(fact_key) if drop_key else joined

"""Helpers the operators share: written intermediate tables, bounded samples,
and dense numbering that never gathers a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from flightmart.workspace import new_run_dir

# Sub-groups each group is cut into while its rows are numbered.
CELLS = 1024


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    Cuts the lineage: later jobs read the table again after a lost executor
    instead of recomputing it, and every reader sees the same rows.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measured(df: DataFrame, label: str, **facts: Column) -> tuple[DataFrame, dict]:
    """``stored(df, label)`` and its ``facts``, aggregates over all rows that
    are taken while they are written, so that no other job reads them again."""
    seen = Observation()
    table = stored(df.observe(seen, *[fact.alias(name) for name, fact in facts.items()]), label)
    return table, seen.get


def sampled(df: DataFrame, key: str | Column, rows: int) -> DataFrame:
    """About ``rows`` rows (all, if fewer; at most twice as many), chosen by
    the hash of ``key`` so that a rerun chooses the same ones."""
    total = df.count()
    if total <= rows:
        return df
    key = F.col(key) if isinstance(key, str) else key
    share = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(share < F.lit(rows / total)).limit(2 * rows)


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... without gaps within each ``group`` value.

    Rows are dealt to ``CELLS`` cells per group, numbered within their cell
    and shifted by the sizes of the cells before it, so a group holding most
    rows, even equal ones, is still spread over many tasks. ``df`` is written
    once first, so all steps see the same cells. Groups must be few, as
    ``CELLS`` counts per group are broadcast.
    """
    cell = F.pmod(F.xxhash64(*order, F.spark_partition_id()), F.lit(CELLS))
    cells = stored(df.withColumn("_cell", cell), "cells")
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cells.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_at"))
        .count()
        .select("_group", "_at", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        cells.withColumn("_row", F.row_number().over(within))
        .join(
            F.broadcast(offsets),
            F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at")),
        )
        .withColumn(name, (F.col("_offset") + F.col("_row") - 1).cast("long"))
        .drop("_cell", "_row", "_group", "_at", "_offset")
    )

"""Packing documents into padded batches with optimal length buckets.

Documents of similar length share a bucket and are padded to its upper bound.
The bounds come from dynamic programming over the histogram of all lengths:
of all ways to cut it into so many buckets, the chosen one pads least. Each
bucket is then dealt into batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import numbered

# Buckets, and tokens a padded batch may hold.
BUCKETS = 16
BATCH_TOKENS = 65_536
# Lengths of more bits are counted together in steps of at most 1/128 of their
# size, which bounds the histogram whatever the longest text. The longest text
# of a step stands for it, so no bucket is wider than its longest document.
EXACT_BITS = 8


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise padding.

    ``lengths`` are distinct and ascending, with ``counts`` documents each.
    The last bound is the largest length.
    """
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    size = len(lengths)
    # padded[j]: least padded tokens of the first j lengths with the buckets so far.
    padded = np.concatenate([[0.0], lengths * below[1:]])
    cuts = [np.zeros(size + 1, np.int64)]
    for _ in range(min(buckets, size) - 1):
        best, cut = padded.copy(), np.zeros(size + 1, np.int64)
        for j in range(1, size + 1):
            costs = padded[:j] + lengths[j - 1] * (below[j] - below[:j])
            cut[j] = costs.argmin()
            best[j] = costs[cut[j]]
        padded = best
        cuts.append(cut)
    bounds, end = [], size
    for cut in reversed(cuts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = cut[end]
    return bounds[::-1]


def _counted_as(length: Column) -> Column:
    """The length rounded up to the histogram's step."""
    step = F.expr(f"shiftleft(1L, greatest(length(bin(_length)) - {EXACT_BITS}, 0))")
    return (F.ceil(length / step) * step).cast("long")


def pack(
    documents: DataFrame,
    length: Column,
    order: list[str],
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    name: str = "n_tokens",
) -> DataFrame:
    """Adds each document's place in a padded batch.

    New columns, which replace input columns of the same names: ``name``
    (``length``, in tokens or whatever unit ``batch_tokens`` has; null counts as 0), ``padded_length`` (its bucket's bound),
    ``batch`` (from 0 in its bucket) and ``place`` (from 0 in its batch). A
    batch holds as many documents as fit ``batch_tokens`` at their padded
    length, and one if a single document is longer. Empty texts go to the
    shortest bucket. ``order`` names columns that tell documents apart;
    repeated rows are placed one by one. No rows give no rows. ``documents``
    is read twice and must give the same rows each time, as a table does.
    """
    measured = documents.drop("padded_length", "batch", "place").withColumn(
        "_length", F.coalesce(length, F.lit(0)).cast("long")
    )
    histogram = (
        measured.select("_length", F.greatest(_counted_as(F.col("_length")), F.lit(1)).alias("step"))
        .groupBy("step")
        .agg(F.greatest(F.max("_length"), F.lit(1)).alias("bound"), F.count("*").alias("count"))
        .orderBy("bound")
        .toPandas()
    )
    bounds = best_bounds(histogram["bound"].to_numpy(), histogram["count"].to_numpy(), buckets) or [1]
    fitting = F.filter(F.lit(bounds), lambda bound: bound >= F.col("_length"))
    bucketed = measured.withColumn("padded_length", F.array_min(fitting).cast("long"))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    return (
        numbered(bucketed, "padded_length", order, "_slot")
        .withColumn(name, F.col("_length"))
        .withColumn("batch", F.floor(F.col("_slot") / per_batch))
        .withColumn("place", F.pmod("_slot", per_batch))
        .drop("_slot", "_length")
    )

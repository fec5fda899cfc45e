"""Sharding by rendezvous hashing.

Every shard bids for every key with a hash of (key, shard), scaled by the
shard's weight; the highest bid wins. A key's shard depends on nothing but the
key and the shards, so rows are placed without a shuffle, equal keys stay
together, and a new shard takes keys only into itself: about its share of
them, and none move between old shards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(*keys: Column | str) -> Column:
    """A double strictly between 0 and 1 that depends only on ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def rendezvous_shard(key: Column | str, weights: Mapping[int, float]) -> Column:
    """The shard, among the keys of ``weights``, that ``key`` belongs to.

    A shard receives keys in proportion to its weight, which must be
    positive. Rows whose key is null share one shard, as rows of any other
    key do.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a positive weight")
    bids = [
        F.struct((F.lit(float(weight)) / -F.log(uniform(key, F.lit(shard)))).alias("bid"), F.lit(shard).alias("shard"))
        for shard, weight in weights.items()
    ]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]

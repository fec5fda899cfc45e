"""Pruning a large table by a set of keys, whatever the size of either.

The keys are folded into a bitmap of fixed size, which is small enough to send to
every executor without asking how many keys there are. Rows whose key has no bit set
are dropped where they are read. Some other keys share a bit with a wanted one, so the
rest still has to be compared exactly; but all rows of a key pass, or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of a bitmap, kept in words of 64: half a million rows at most.
BITS = 1 << 25


def _bit(columns: list[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BITS))


def key_bitmap(keys: DataFrame, columns: list[str]) -> DataFrame:
    """(``word``, ``bits``): the bitmap of the keys' ``columns``."""
    bit = _bit(columns)
    flags = F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("bits")
    return keys.select(bit.alias("_bit")).groupBy(F.floor(F.col("_bit") / 64).alias("word")).agg(flags)


def matching_rows(rows: DataFrame, bitmap: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``columns`` may equal a key of ``bitmap``; nulls match nulls."""
    bit = _bit(columns)
    side = F.broadcast(bitmap.select(F.col("word").alias("_word"), F.col("bits").alias("_bits")))
    set_here = F.getbit("_bits", (bit % 64).cast("int")) == 1
    return rows.join(side, (F.floor(bit / 64) == F.col("_word")) & set_here).select(*rows.columns)

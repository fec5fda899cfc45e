"""Mixing sources to target weights by weighted random sampling.

Each source gets a share of the corpus's words by its weight, limited to a few
repeats of what it has. Whole passes over a source come first. The rest of its
target is drawn without replacement by the method of Efraimidis and Spirakis:
every document gets an exponential key divided by its quality weight, and the
smallest keys are taken until the words they hold reach the target.

A document's key depends only on its own values, so reruns take the same
documents, and what is taken from a source is one cut-off key. That is found by summing
words over bins of keys first; only the bin that crosses the target is put in
order, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.sharding import uniform
from flightmart.llm.staging import stored

# Most times a document may be taken, and bins of sampling keys per source.
REPEATS = 3
BINS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int = REPEATS) -> DataFrame:
    """Adds ``target`` to ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn. The
    targets share the total of all sizes by weight. None exceeds ``repeats``
    times its source's size; what it cannot take goes to the others by weight.

    Sources fill up in the order of limit per weight. The level at which the
    rest share what is left is therefore a running sum over that order, one
    row per source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    filling = Window.orderBy("_fills_at", F.asc_nulls_last("source"))
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("_fills_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(later))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_fills_at"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .drop("_weight", "_limit", "_fills_at", "_left", "_level")
    )


def mix(
    documents: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    quality: Column | None = None,
    weights: Sequence[float] = (1, 2, 3),
    repeats: int = REPEATS,
) -> DataFrame:
    """``documents`` with ``copies``, how often the mix takes each of them.

    Also adds ``source_size`` and ``target``, the words its source has and
    should give. ``size`` counts a document's words; ``quality`` (default 1,
    also where it is null or not positive) raises its chance in the drawn part.
    Documents are drawn as long as they fit the target; what is then missing is
    filled with the one document whose size comes closest, if any does. A
    source whose words are all zero has target 0 and gives nothing. Ids may be
    null or repeat; only rows that are equal in all columns are taken together. No
    rows give no rows. New columns replace input columns of the same names; all others
    stay, whatever they are called.
    """
    quality = F.lit(1.0) if quality is None else F.when(quality > 0, quality.cast("double")).otherwise(1.0)
    # Ids alone would draw all rows without one together. Maps have no hash.
    row = F.xxhash64(*[F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind and kind != "variant"])
    key = F.struct(
        (-F.log(uniform(id_column, row, F.lit("mix"))) / quality).alias("key"), F.col(id_column).alias("id"), row.alias("row")
    )
    keyed = stored(
        documents.select(F.col(source_column).alias("source"), key.alias("key"), size.alias("size")), "keys"
    )
    # Keys are exponential, which this turns into evenly filled bins.
    binned = keyed.withColumn("bin", F.floor(F.lit(BINS) * (1 - F.exp(-F.col("key.key")))))
    bins = stored(binned.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")), "bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, repeats)
    plan = stored(
        targets.withColumn(
            "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        ).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")),
        "targets",
    )
    up_to = Window.partitionBy("source").orderBy("bin")
    crossing = (
        bins.withColumn("bin_start", F.sum("bin_size").over(up_to) - F.col("bin_size"))
        .join(plan.select(F.col("source").alias("_source"), "rest"), F.col("source").eqNullSafe(F.col("_source")))
        .where("bin_start < rest and bin_start + bin_size >= rest")
        .select("_source", F.col("bin").alias("_bin"), "bin_start", "rest")
    )
    in_order = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut_offs = (
        binned.join(
            stored(crossing, "crossing"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin"))
        )
        .withColumn("reached", F.col("bin_start") + F.sum("size").over(in_order))
        .groupBy("source", "bin", "bin_start", "rest")
        .agg(
            F.max(F.when(F.col("reached") <= F.col("rest"), F.col("key"))).alias("last_key"),
            F.max(F.when(F.col("reached") <= F.col("rest"), F.col("reached"))).alias("reached"),
        )
        .select(
            F.col("source").alias("_source"),
            "bin",
            "last_key",
            (F.col("rest") - F.coalesce("reached", "bin_start")).alias("gap"),
        )
    )
    cut_offs = stored(cut_offs, "cut_offs")

    def drawn(key: Column) -> Column:
        """Before the crossing bin, or in it and up to its last key."""
        bin_of = F.floor(F.lit(BINS) * (1 - F.exp(-key["key"])))
        return F.coalesce((bin_of < F.col("bin")) | (key <= F.col("last_key")), F.lit(False))

    misfit = F.abs(F.col("size") - F.col("gap"))
    fills = (
        keyed.join(cut_offs, F.col("source").eqNullSafe(F.col("_source")))
        .where(~drawn(F.col("key")) & (misfit < F.col("gap")))
        .groupBy(F.col("_source").alias("_fill_source"))
        .agg(F.min(F.struct(misfit.alias("misfit"), "key")).alias("fill"))
    )
    chosen = stored(
        plan.join(cut_offs, F.col("source").eqNullSafe(F.col("_source")), "left")
        .join(fills, F.col("source").eqNullSafe(F.col("_fill_source")), "left")
        .select(
            F.col("source").alias("_source"), "source_size", "target", "passes", "bin", "last_key",
            F.col("fill.key").alias("fill_key"),
        ),
        "chosen",
    )
    extra = drawn(F.col("_key")) | F.coalesce(F.col("_key") == F.col("fill_key"), F.lit(False))
    # In a struct, the documents' columns cannot clash with those of the join.
    kept = [F.col(f"`{name}`") for name in documents.columns if name not in ("copies", "source_size", "target")]
    return (
        documents.select(F.struct(*kept).alias("_document"), key.alias("_key"), F.col(source_column).alias("_from"))
        .join(chosen, F.col("_from").eqNullSafe(F.col("_source")), "left")
        .select("_document.*", "source_size", "target", (F.col("passes") + extra.cast("int")).cast("int").alias("copies"))
    )

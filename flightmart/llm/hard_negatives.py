"""Hard negatives for contrastive training: for an anchor and one of its nearest
vectors of the same label, the nearest vectors of other labels that are about as
near, but not nearer.

Vectors are rounded to integers, so scores are exact inner products. Several
candidates are multiplied at once: in each component, their integers become the
digits of one wide integer, to a base above twice the largest possible score. A
bias, as one more component, keeps every digit's sum from turning negative. One
multiplication by the anchor's component then serves all of these candidates, and
the digits of the summed products are their scores. The wide integers stay below
2**53, where doubles hold every integer, so that fast matrix products are exact.

Anchors and rows meet in blocks of bounded size, whatever labels or copies they
hold. A pass finds each anchor's positives, and a second one the negatives between
the bounds that the positives' scores set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.staging import stored

# Components are rounded down to multiples of 1 / SCALE.
SCALE = 256
# Anchors and rows that meet in one task, and scores held at once.
ANCHOR_BLOCK, ROW_BLOCK, SCORES = 4096, 16_384, 1 << 21
# Integers up to this are exact in doubles; longer vectors than LONGEST have scores beyond 64 bits.
EXACT, LONGEST = 2**53, 2.0**31


def exact_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all integer ``anchors`` and ``candidates`` (rows of
    doubles that hold integers), exactly."""
    longest = [np.sqrt(np.square(side).sum(1).max(initial=0.0)) for side in (anchors, candidates)]
    bound = math.ceil(longest[0] * longest[1] * (1 + 1e-9)) + 1
    base = 2 * bound + 1
    fields = 0
    # A sum never exceeds the bound in any digit, nor does any part of it.
    while base ** (fields + 1) < EXACT:
        fields += 1
    if not fields:  # too long for doubles
        return anchors.astype(np.int64) @ candidates.astype(np.int64).T
    groups = -(-len(candidates) // fields)
    digits = np.zeros((fields * groups, candidates.shape[1] + 1))
    digits[: len(candidates), :-1] = candidates
    digits[:, -1] = bound
    weights = float(base) ** np.arange(fields)
    wide = np.tensordot(weights, digits.reshape(fields, groups, -1), 1)
    sums = (np.column_stack([anchors, np.ones(len(anchors))]) @ wide.T).astype(np.int64)
    scores = np.empty((len(anchors), fields, groups), np.int64)
    for field in range(fields):
        sums, scores[:, field] = np.divmod(sums, base)
    return scores.reshape(len(anchors), -1)[:, : len(candidates)] - bound


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row, the
    leftmost of equal ones."""
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < count], columns[place < count]


def _floors(allowed: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """``allowed`` without scores that ``count`` others of their row exceed."""
    if scores.shape[1] <= count:
        return allowed
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    return allowed & (masked >= np.partition(masked, -count, axis=1)[:, -count, None])


def _percent(score: np.ndarray, share: int, up: bool) -> np.ndarray:
    """``share`` percent of scores of 0 or more, rounded up or down, for which
    100 times the score may not fit 64 bits."""
    whole, rest = np.divmod(score, 100)
    return whole * share + (rest * share + (99 if up else 0)) // 100


def _meeting(anchors: DataFrame, rows: DataFrame, find, schema: str) -> DataFrame:
    """``find(anchors, rows)`` over blocks in which every anchor meets every
    row of as many components once."""
    sizes = [max(1, -(-side.count() // block)) for side, block in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK))]
    # Small tables are cut further, so that all cores have work.
    sizes[1] = max(sizes[1], rows.sparkSession.sparkContext.defaultParallelism)

    def placed(side: DataFrame, own: int) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0), F.lit(sizes[1 - own] - 1)))
        block = F.pmod(F.xxhash64("row"), F.lit(sizes[own])).cast("int")
        keys = (block, other) if own == 0 else (other, block)
        return side.select("*", F.size("vector").alias("length"), keys[0].alias("i"), keys[1].alias("j"))

    meet = ["length", "i", "j"]
    return placed(anchors, 0).groupBy(*meet).cogroup(placed(rows, 1).groupBy(*meet)).applyInPandas(find, schema)


def _pieces(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Anchors, a few at a time, with their scores against all rows."""
    if anchors.empty or rows.empty:
        return
    against = np.stack(rows["vector"])
    step = max(1, SCORES // len(rows))
    for at in range(0, len(anchors), step):
        piece = anchors.iloc[at : at + step]
        yield piece, exact_products(np.stack(piece["vector"]), against)


def _ranked(found: DataFrame, key: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each key by score, id and row, as ``rank``."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "id", "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


_FOUND = "anchor long, other long, id long, score long"


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the ``positives`` nearest
    rows with the label of each row for which ``anchor`` holds.

    A negative has another label and a score between ``percent`` of the positive's
    score, both bounds included. Higher scores come first, then smaller ids. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no
    rows.

    Rows with a null label or vector, with no components, or with null or non-finite
    ones take no part, nor do vectors longer than 2**31 / 256, whose scores do not
    fit 64 bits. Vectors of different length never meet. Rows that repeat an id
    count as rows of their own, so a copy can be its original's positive. Other
    columns are ignored. No rows, or no anchors, give no rows.
    """
    low, high = percent
    if not 0 <= low <= high:
        raise ValueError("percent must be two rising shares")
    values = F.transform(vector_column, lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("double"))
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(LONGEST / SCALE), F.lit(False)))
    usable = F.col(label_column).isNotNull() & (F.size(vector_column) > 0) & finite
    # Written once: the row numbers must be the same for every pass.
    rows = stored(
        vectors.where(usable)
        .select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).cast("long").alias("id"),
            F.col(label_column).alias("label"),
            values.alias("vector"),
            F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
        )
        .where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < LONGEST**2),
        "rounded_vectors",
    )
    anchors = rows.where("is_anchor").select("row", "id", "label", "vector")
    others = rows.select("row", "id", "label", "vector")

    def positive(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "row"])
        labels, numbers, ids = rows["label"].to_numpy(), rows["row"].to_numpy(), rows["id"].to_numpy()
        found = []
        for piece, scores in _pieces(anchors, rows):
            own = piece["row"].to_numpy()
            allowed = (piece["label"].to_numpy()[:, None] == labels) & (own[:, None] != numbers)
            at, to = _first(scores, _floors(allowed, scores, positives), positives)
            found.append(pd.DataFrame({"anchor": own[at], "other": numbers[to], "id": ids[to], "score": scores[at, to]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "other", "id", "score"])

    near = stored(_ranked(_meeting(anchors, others, positive, _FOUND), ["anchor"], positives), "positives")
    bounds = near.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list("score")).alias("bounds"))
    bounded = stored(anchors.join(bounds.withColumn("bounds", F.array_distinct("bounds")), "row"), "bounded_anchors")

    def negative(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "row"])
        labels, numbers, ids = rows["label"].to_numpy(), rows["row"].to_numpy(), rows["id"].to_numpy()
        found = []
        for piece, scores in _pieces(anchors, rows):
            own, different = piece["row"].to_numpy(), piece["label"].to_numpy()[:, None] != labels
            limits = piece["bounds"].tolist()
            for place in range(max(map(len, limits))):
                # Nothing lies between the larger and the smaller share of a negative score.
                limit = np.array([bound[place] if place < len(bound) else -1 for bound in limits])[:, None]
                within = (scores >= _percent(limit, low, True)) & (scores <= _percent(limit, high, False))
                allowed = different & within & (limit >= 0)
                at, to = _first(scores, _floors(allowed, scores, negatives), negatives)
                found.append(
                    pd.DataFrame(
                        {"anchor": own[at], "bound": limit[at, 0], "other": numbers[to], "id": ids[to], "score": scores[at, to]}
                    )
                )
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "bound", "other", "id", "score"])

    hard = _ranked(
        _meeting(bounded, others, negative, f"{_FOUND}, bound long"), ["anchor", "bound"], negatives
    ).select(
        "anchor", "bound", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    named = near.join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select(
        "anchor", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("bound")
    )
    return named.join(hard, ["anchor", "bound"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("bound").alias("positive_score"), "negative_score"
    )

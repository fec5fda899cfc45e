"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their coordinates after learned
rotations (iterative quantization: each rotation is fitted so that rotated
vectors lie close to the corners of a cube). A code is cut into bytes, and
every byte position has an index from value to rows. By the pigeonhole
principle, a code within Hamming radius r of the query's differs by at most
r / positions bits in some byte, so probing near byte values retrieves every
code within the radius. Inner products in double precision rank what is found.

The radius is learned, too: on a bounded sample it is the distance that
covers the wanted share of true neighbours. A query that lies apart from dense
groups may have too few vectors within it; such queries are compared with every
vector instead.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.embedding_dedup import matrix, usable
from flightmart.llm.staging import sampled, stored

# Vectors the codes and the radius are fitted on.
FIT_ROWS = 20_000
# Rotations per code; each gives one bit per coordinate.
ROTATIONS = 2
# Share of true neighbours in the sample that the radius must cover.
COVERED = 0.985
# Most indexed vectors, and queries, that meet in one task. Smaller tables use
# smaller index blocks, down to LEAST_BLOCK, to keep every core busy.
INDEX_BLOCK = 32_768
QUERY_BLOCK = 32_768
LEAST_BLOCK = 2048

_BYTES = np.arange(256, dtype=np.uint8)
_BITS = np.bitwise_count(_BYTES[:, None] ^ _BYTES[None, :]).astype(np.int64)


class Hasher(NamedTuple):
    """Learned codes: ``centre`` is subtracted, ``rotations`` give the bits,
    and codes within ``radius`` bits of a query's are retrieved."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        return np.packbits((vectors - self.centre) @ self.rotations > 0, axis=1)


def _rotation(vectors: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """Orthogonal matrix that minimises the rounding of rotated vectors to signs."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        corners = np.where(vectors @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(vectors.T @ corners)
        rotation = left @ right
    return rotation


def fit(vectors: np.ndarray, neighbours: int) -> Hasher:
    """Learns rotations and the radius from a sample of vectors."""
    centre = vectors.mean(0)
    centred = vectors - centre
    rotations = np.hstack([_rotation(centred, seed) for seed in range(ROTATIONS)])
    hasher = Hasher(centre, rotations, 0)
    asked = np.arange(min(len(vectors), 500))
    scores = vectors[asked] @ vectors.T
    scores[asked, asked] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(neighbours, len(vectors) - 1)]
    codes = hasher.codes(vectors)
    apart = np.bitwise_count(codes[asked][:, None] ^ codes[near]).sum(2, dtype=np.int64)
    return hasher._replace(radius=math.ceil(np.quantile(apart, COVERED)) if apart.size else 8 * codes.shape[1])


class MultiIndex:
    """Codes indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.sizes = [np.bincount(column, minlength=256) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of every code at most ``radius`` bits from ``code``.

        The bytes' limits add up to ``radius`` less one for each byte but
        one: a code that exceeds every limit is further away than that.
        """
        spare = radius - len(self.rows) + 1
        found = np.zeros(len(self.codes), bool)
        for i, (rows, sizes) in enumerate(zip(self.rows, self.sizes, strict=True)):
            probed = _BITS[code[i]] <= (spare + i) // len(self.rows)
            found[rows[np.repeat(probed, sizes)]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=np.int64) <= radius]


def _search(hashers: dict[int, Hasher], keep: int):
    def search(queries: pa.Table, indexed: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(indexed):
            asked, held = matrix(queries["vector"]), matrix(indexed["vector"])
            hasher = hashers.get(held.shape[1])
            ids, numbers = indexed["class"].to_numpy(), queries["class"].to_numpy()
            copies = indexed["copies"].to_numpy()
            index = MultiIndex(hasher.codes(held)) if hasher else None
            for number, vector, code in zip(numbers, asked, hasher.codes(asked) if hasher else asked, strict=True):
                rows = index.within(code, hasher.radius) if hasher else np.arange(len(held))
                scores = held[rows] @ vector
                if len(rows) > keep:
                    least = np.partition(scores, -keep)[-keep]
                    rows, scores = rows[scores >= least], scores[scores >= least]
                best = np.lexsort((ids[rows], -scores))[:keep]
                out.append((np.full(len(best), number), ids[rows[best]], copies[rows[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0)] * 4
        return pa.table(
            {
                "query": pa.array(columns[0].astype(np.int64)),
                "class": pa.array(columns[1].astype(np.int64)),
                "copies": pa.array(columns[2].astype(np.int64)),
                "score": pa.array(columns[3]),
            }
        )

    return search


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The rows of ``vectors`` with the largest inner product for each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner
    product of the original vectors in double precision), ties to the smaller
    id. Fewer rows come back only where there are fewer other ids. A query never
    finds its own id. Other input columns are ignored.

    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do rows with a null id; vectors of different lengths never meet.
    Identical vectors are searched and indexed once and then stand for all
    their ids, so a vector that most rows share costs no more than another.
    No queries or no vectors give no rows.
    """
    narrow = [F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")]
    takes_part = usable(F.col("vector")) & F.col("vec_id").isNotNull()
    asked = queries.select(*narrow).where(takes_part).distinct()
    held = vectors.select(*narrow).where(takes_part).distinct()
    # A query needs at most one copy more than it returns: its own id drops out.
    copies = Window.partitionBy("vector")
    members = stored(
        held.withColumn("copy", F.row_number().over(copies.orderBy("vec_id")))
        .where(F.col("copy") <= neighbours + 1)
        .withColumn("class", F.min("vec_id").over(copies))
        .withColumn("copies", F.count("*").over(copies)),
        "indexed",
    )
    indexed = members.where("copy = 1").select("class", "copies", "vector", F.size("vector").alias("width"))
    query_classes = stored(asked.groupBy("vector").agg(F.min("vec_id").alias("class")), "queries")
    hashers = _fitted(indexed, neighbours)

    near = _best_classes(query_classes, indexed, hashers, neighbours)
    # One id more than wanted, as a query's own may be among those found.
    enough = F.col("reached") > neighbours
    settled = near.where(enough).select(F.col("query").alias("class")).distinct()
    short = stored(query_classes.join(settled, "class", "left_anti"), "short_queries")
    listed = near.where(enough).unionByName(_best_classes(short, indexed, {}, neighbours))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(query_classes, "vector")
        .select(F.col("vec_id").alias("query_id"), F.col("class").alias("query"))
        .join(listed, "query")
        .join(members.select("class", "vec_id"), "class")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def _best_classes(queries: DataFrame, indexed: DataFrame, hashers: dict[int, Hasher], neighbours: int) -> DataFrame:
    """The best classes of ``indexed`` for each query, one more than
    ``neighbours``, and ``reached``, how many ids they stand for.

    Vectors of a length that has no hasher are all compared.
    """
    context = indexed.sparkSession.sparkContext
    total = indexed.count()
    index_blocks = max(1, math.ceil(total / INDEX_BLOCK), min(context.defaultParallelism, total // LEAST_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = lambda blocks: F.pmod(F.xxhash64("class"), F.lit(blocks)).cast("int")
    meet = ["width", "index_block", "query_block"]
    found = (
        queries.select("class", "vector", F.size("vector").alias("width"))
        .withColumn("query_block", own(query_blocks))
        .withColumn("index_block", every(index_blocks))
        .groupBy(*meet)
        .cogroup(
            indexed.withColumn("index_block", own(index_blocks))
            .withColumn("query_block", every(query_blocks))
            .groupBy(*meet)
        )
        .applyInArrow(_search(hashers, neighbours + 1), "query long, class long, copies long, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    return stored(
        found.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= neighbours + 1)
        .drop("place")
        .withColumn("reached", F.sum("copies").over(Window.partitionBy("query"))),
        "found",
    )


def _fitted(indexed: DataFrame, neighbours: int) -> dict[int, Hasher]:
    """A hasher for each vector length in a bounded sample of the index."""
    sample = sampled(indexed, "class", FIT_ROWS).select("vector", "width").toArrow()
    widths = sample["width"].to_numpy()
    return {
        int(width): fit(matrix(sample["vector"].take(pa.array(np.flatnonzero(widths == width)))), neighbours)
        for width in np.unique(widths)
    }

"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products.

Vectors are compared within their label. Identical vectors are one class, so
copies cost nothing however many there are. Spherical k-means, fitted on a
bounded sample, gives each class a home cell. A class also visits every
lower-numbered cell that a vector within the threshold's angle can belong to,
so a pair that a border separates still meets, exactly once. Every (label, cell)
is cut into blocks of bounded size, and each pair of blocks is one matrix product
in one task. Blocks of guests meet only blocks of residents, so that cells never
cost more than comparing all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.components import connected_components, local_roots
from flightmart.llm.staging import sampled, stored

# Rows the cell centres are fitted on, classes a cell should hold, and the
# most centres that are fitted.
FIT_ROWS = 20_000
CELL_ROWS = 16_384
MOST_CELLS = 1024
# Allowance for rounding when a vector's distance from a border is compared.
ROUNDING = 1e-6
# Vectors of a block; two blocks meet in a task.
BLOCK = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and without null
    or non-finite components."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long Arrow lists as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres that maximise the cosine of each unit vector with its own."""
    rng = np.random.default_rng(7)
    centres = vectors[rng.permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def visited(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and a matrix of the lower-numbered
    cells it visits: those a vector within the threshold's angle may belong to.

    Let d be the difference of another cell's centre and the home's, and m the
    margin by which the vector v prefers its home, so that v.d = -m. A vector at
    the threshold t is t v + sqrt(1 - t^2) u, with u orthogonal to v, and u.d is
    at most the length of d's part orthogonal to v, sqrt(d.d - m^2). It can
    prefer the other cell only if t m <= sqrt(1 - t^2) sqrt(d.d - m^2), which is
    the same as m <= sqrt(1 - t^2) |d|. Closer vectors have a smaller bound.
    """
    near = vectors @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = math.sqrt(1 - min(max(threshold, 0), 1) ** 2)
    margin = near[np.arange(len(near)), home][:, None] - near
    visits = margin <= reach * apart[home] + ROUNDING
    return home, visits & (np.arange(len(centres)) < home[:, None])


def _assign(centres: dict[int, np.ndarray], threshold: float):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for width in np.unique(sizes):
                rows = np.flatnonzero(sizes == width)
                part = batch.take(pa.array(rows))
                own = centres.get(int(width))
                if own is None:  # no vector of this length in the fitted sample
                    own = np.eye(1, int(width))
                home, visits = visited(unit(matrix(part["vector"])), own, threshold)
                guest, cell = np.nonzero(visits)
                taken = part.take(pa.array(np.concatenate([np.arange(len(part)), guest])))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(taken[c] for c in ("class", "copies", "label", "vector")),
                        pa.array(np.concatenate([home, cell]), pa.int32()),
                        pa.array(np.arange(len(taken)) < len(part)),
                    ],
                    names=["class", "copies", "label", "vector", "cell", "home"],
                )

    return assign


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        ids, copies, home, block, high = (
            table[c].to_numpy() for c in ("class", "copies", "home", "own", "high")
        )
        low = table["low"][0].as_py()
        vectors = unit(matrix(table["vector"]))
        linked = vectors @ vectors.T >= threshold
        # Two guests of a cell meet in a cell of their own.
        linked &= home[:, None] | home[None, :]
        np.fill_diagonal(linked, False)
        roots = ids[_smallest_first(linked, ids)]
        if low != high[0]:  # pairs within a block are counted where it meets itself
            linked &= block[:, None] != block[None, :]
        links = np.where(linked, copies, 0).sum(1)
        found = (links > 0) | (roots != ids)
        return pa.table({"class": ids[found], "links": links[found], "root": roots[found]})

    return compare


def _smallest_first(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Index of the smallest id connected to each row."""
    order = np.argsort(ids, kind="stable")
    roots = np.empty(len(ids), np.int64)
    roots[order] = order[local_roots(linked[np.ix_(order, order)])]
    return roots


def near_duplicate_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = 0.93,
) -> DataFrame:
    """Links vectors of equal label whose cosine is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (``vec_id`` is ``component_id``), one row per input row; other
    input columns are ignored. Rows link with nothing if their label is null,
    or their vector is null, zero, or holds null or non-finite components;
    vectors of different lengths never link. Identical rows count as copies
    of each other; an id that repeats with other vectors stands for all of
    them. Rows with a null id represent no group, have a null
    component and are kept. No rows give no rows.

    Cosines are exact, and every pair at the threshold or above it is compared.
    """
    rows = stored(
        embeddings.select(
            F.col(id_column).cast("long").alias("vec_id"),
            F.col(label_column).alias("label"),
            F.col(vector_column).alias("vector"),
        ).withColumn("usable", usable(F.col("vector")) & F.col("label").isNotNull()),
        "vectors",
    )
    known = rows.where("usable and vec_id is not null").drop("usable")
    classes = stored(
        known.groupBy("label", "vector").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")),
        "classes",
    )
    total = classes.count()
    fit = sampled(classes.select("class", "vector"), "class", FIT_ROWS).select("vector").toArrow()["vector"]
    cells = min(MOST_CELLS, math.ceil(total / CELL_ROWS))
    centres = {}
    widths = np.array(fit.combine_chunks().value_lengths()) if len(fit) else np.zeros(0)
    for width in np.unique(widths):
        vectors = unit(matrix(fit.take(pa.array(np.flatnonzero(widths == width)))))
        centres[int(width)] = spherical_kmeans(vectors, cells)
    kinds = dict(classes.dtypes)
    placed = stored(
        classes.mapInArrow(
            _assign(centres, threshold),
            f"class long, copies long, label {kinds['label']}, vector {kinds['vector']}, cell int, home boolean",
        ).withColumn("width", F.size("vector")),
        "cells",
    )
    place = ["label", "width", "cell"]
    filled = lambda rows: F.ceil(F.count_if(rows) / BLOCK).cast("int")
    blocks = placed.groupBy(*place).agg(filled(F.col("home")).alias("homes"), filled(~F.col("home")).alias("guests"))
    # Blocks of residents come first.
    guest_block = F.col("homes") + F.pmod(F.xxhash64("class"), F.greatest("guests", F.lit(1)))
    dealt = (
        placed.join(stored(blocks, "blocks"), place)
        .where("homes > 0")
        .withColumn("own", F.when(F.col("home"), F.pmod(F.xxhash64("class"), F.col("homes"))).otherwise(guest_block).cast("int"))
        .withColumn("met", F.col("homes") + F.when(F.col("home"), F.col("guests")).otherwise(0))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("met") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )
    found = stored(
        dealt.select(*place, "low", "high", "own", "home", "class", "copies", "vector")
        .groupBy(*place, "low", "high")
        .applyInArrow(_compare(threshold), "class long, links long, root long"),
        "links",
    )
    groups = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    summary = stored(
        classes.select("class", "copies", "label", "vector")
        .join(counts, "class", "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class").alias("component"),
        ),
        "summary",
    )
    return (
        rows.withColumn("label", F.when(F.col("usable"), F.col("label")))
        .join(summary, ["label", "vector"], "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )

"""Near-duplicate documents by banded MinHash and odd sketches.

1. Every whole text becomes a set of hashed word shingles. Texts with equal
   sets are one class, represented by its smallest id.
2. MinHash samples of each class are cut into bands. Classes that agree on a
   band are candidates; the smallest of them stands for the band, so a band
   shared by any number of classes gives one link each, never all pairs.
   Connected candidates form clusters.
3. MinHash samples are also folded into a parity bitmap of 128 bytes, the odd
   sketch. The population count of two bitmaps' XOR estimates how many samples
   differ, most precisely where similarity is high. Sketches are compared
   within each cluster; what they link forms smaller clusters.
4. Only texts that a sketch links with another are fetched. Their full shingle
   sets confirm each link with exact integer counts.
5. Confirmed links are joined into groups.

Clusters too large for one task are compared block by block, so a task's
memory is bounded by two blocks whatever the data. Members of a block that are
one group already then stand behind one of them, so that a text with a million
near copies is fetched a few times, not once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.components import connected_components, local_roots
from flightmart.llm.staging import measured, stored
from flightmart.operators.bitmaps import key_bitmap, matching_rows

# MinHash samples in a band, and the chance that a pair exactly at the
# threshold agrees on no band.
BAND_ROWS = 6
MISS = 1e-5
# Bins that an empty one tries before all full ones are ranked for it.
TRIES = 12
# Odd sketch: samples folded, bits they are folded into, and how many standard
# errors an estimate may fall short of the threshold before a pair is dropped.
SKETCH_SAMPLES = 512
SKETCH_BITS = 1024
SKETCH_ERRORS = 6
# Sketches in a block, and how many of them are compared with all others at a time.
SKETCH_BLOCK = 4096
STRIP = 256
# Texts in a block, where each LONG shingles of a text count as one text more,
# and columns of the set matrix multiplied at a time.
BLOCK = 512
LONG = 10_000
COLUMNS = 8192

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``words``-word shingles.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A
    text with fewer words is one shingle; without words it has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(parts))
    if not width:
        return hashes
    rolled = np.full(len(parts) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = rolled * _ODD + hashes[i : len(parts) - width + 1 + i]
    return np.unique(_mixed(rolled))


@lru_cache(maxsize=4)
def _donors(samples: int) -> tuple[np.ndarray, np.ndarray]:
    """For each sample, the place at which it tries each other's minimum, and
    the first ``TRIES`` it tries."""
    rng = np.random.default_rng(samples)
    places = np.argsort(rng.random((samples, samples)), axis=1).astype(np.int16)
    return places, np.argsort(places, axis=1)[:, :TRIES].copy()


def minima(shingles: np.ndarray, samples: int) -> np.ndarray:
    """MinHash samples of a non-empty sorted set, by one permutation.

    The hash range is cut into ``samples`` bins, each of which yields its
    smallest member. An empty bin borrows from the first bin in its own fixed
    random order that has one, which keeps the match rate of two sets equal
    to their similarity.
    """
    edges = (np.arange(samples, dtype=np.float64) * (2.0**64 / samples)).astype(np.uint64)
    first = np.searchsorted(shingles, edges)
    ends = np.append(first[1:], len(shingles))
    full = first < ends
    values = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        places, tries = _donors(samples)
        tried = tries[empty]
        donor = tried[np.arange(len(empty)), full[tried].argmax(1)]
        failed = np.flatnonzero(~full[donor])
        if len(failed):
            have = np.flatnonzero(full)
            donor[failed] = have[places[np.ix_(empty[failed], have)].argmin(1)]
        values[empty] = values[donor]
    return values


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of ``BAND_ROWS`` samples."""
    rows = minima(shingles, bands * BAND_ROWS).reshape(bands, BAND_ROWS)
    keys = np.arange(bands, dtype=np.uint64)
    for column in rows.T:
        keys = _mixed(keys * _ODD + column)
    return keys


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bitmap of the set's samples, as 64-bit words."""
    samples = minima(shingles, SKETCH_SAMPLES)
    places = _mixed(samples + np.arange(SKETCH_SAMPLES, dtype=np.uint64) * _ODD) % np.uint64(SKETCH_BITS)
    parity = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of every pair of sketches, from the population count of
    their XOR; minus infinity where the bitmaps say no more than "far apart"."""
    differ = np.zeros((len(left), len(right)), np.int32)
    for a, b in zip(left.T, right.T, strict=True):
        differ += np.bitwise_count(a[:, None] ^ b[None, :])
    with np.errstate(divide="ignore", invalid="ignore"):
        moved = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differ / SKETCH_BITS, 0))
    return 1 - moved / (2 * SKETCH_SAMPLES)


def _least_estimate(threshold: float) -> float:
    """The lowest estimate a pair at the threshold may plausibly get."""
    differing = 2 * SKETCH_SAMPLES * (1 - threshold)
    folding = SKETCH_BITS / 4 * (math.exp(4 * differing / SKETCH_BITS) - 1) / (2 * SKETCH_SAMPLES) ** 2
    return threshold - SKETCH_ERRORS * math.sqrt(threshold * (1 - threshold) / SKETCH_SAMPLES + folding)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of every pair of sets.

    Shingles that only one set holds are left out; the rest become columns
    of a 0/1 matrix that is multiplied with itself a few columns at a time.
    """
    sizes = [len(s) for s in sets]
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = holders[column] > 1
    renumbered = np.cumsum(holders > 1) - 1
    row, column = row[shared], renumbered[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    counts = np.zeros((len(sets), len(sets)), np.int64)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, width - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        counts += np.rint(held @ held.T).astype(np.int64)
    return counts


def confirmed_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix of the pairs whose intersection is at least
    ``percent`` % of their union: sketches pick the pairs, full sets decide."""
    sketches = np.stack([odd_sketch(s) for s in sets])
    links = estimated_similarity(sketches, sketches) >= _least_estimate(percent / 100)
    np.fill_diagonal(links, False)
    rows = np.flatnonzero(links.any(1))
    if len(rows):
        sizes = np.array([len(sets[i]) for i in rows])
        shared = shared_counts([sets[i] for i in rows])
        union = sizes[:, None] + sizes[None, :] - shared
        links[np.ix_(rows, rows)] &= 100 * shared >= percent * union
    return links


def signatures(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets, null for
    none), ``bands`` and ``sketch`` of every row of ``documents`` (``doc_id``,
    ``text``)."""
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signed, sketches = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signed.append(band_keys(shingles, bands).view(np.int64) if len(shingles) else None)
                sketches.append(odd_sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(signed, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands", "sketch"],
            )

    return documents.mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"
    )


class Placed(NamedTuple):
    """Members of clusters with their blocks, the weight of all members, and
    whether some cluster has several blocks."""

    members: DataFrame
    weight: float
    split: bool


def _clusters(table: pa.Table) -> list[np.ndarray]:
    """Row numbers of each cluster in a task, by ascending node."""
    clusters = table["component"].to_numpy()
    order = np.lexsort((table["node"].to_numpy(), clusters))
    return np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1)


def _stars(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """One link from each node to the smallest that its link matrix reaches.
    Rows with equal ids, which come one after the other, are one node."""
    nodes, roots = [], []
    for ids, links in found:
        again = np.flatnonzero(ids[1:] == ids[:-1])
        links[again, again + 1] = links[again + 1, again] = True
        once = np.delete(np.arange(len(ids)), again + 1)
        nodes.append(ids[once])
        roots.append(ids[local_roots(links)[once]])
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (nodes, roots))
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _linked_by_sketch(percent: int):
    least = _least_estimate(percent / 100)

    def compare(table: pa.Table) -> pa.Table:
        ids, known, met = (table[c].to_numpy() for c in ("node", "known", "met"))
        first = table["first"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(table), -1)
        found = []
        for part in _clusters(table):
            links = np.zeros((len(part), len(part)), bool)
            for start in range(0, len(part), STRIP):
                rows = part[start : start + STRIP]
                near = estimated_similarity(sketches[rows], sketches[part]) >= least
                near &= known[rows][:, None] != known[part]
                near &= met[rows][:, None] != met[part]
                near &= ~(first[rows][:, None] & first[part])
                links[start : start + STRIP] = near
            found.append((ids[part], links))
        return _stars(found)

    return compare


def _linked_by_text(words: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids, texts = table["node"].to_numpy(), table["text"]
        found = []
        for part in _clusters(table):
            sets = [shingle_set(texts[int(i)].as_py(), words) for i in part]
            part = part[[len(s) > 0 for s in sets]]
            sets = [s for s in sets if len(s)]
            if len(part) > 1:
                found.append((ids[part], confirmed_links(sets, percent)))
        return _stars(found)

    return compare


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Groups documents whose shingle sets overlap by ``percent`` % or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (``doc_id`` is
    ``component_id``), one row per input row. Other input columns are
    ignored, whatever their names. Texts that are null, empty or only white
    space link with nothing. Where an id repeats, each row goes by its own
    text. Rows with a null id represent no group, have a null component and
    are kept. No rows give no rows.
    """
    documents = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    )
    signed = stored(signatures(documents, words, percent), "signatures")
    known = signed.where("doc_id is not null and set_key is not null")
    classes = stored(
        known.groupBy("set_key").agg(F.min("doc_id").alias("class")),
        "classes",
    )
    # Bands of class representatives only: copies add nothing to the search.
    keyed = known.join(classes.select(F.col("class").alias("doc_id"), "set_key"), ["doc_id", "set_key"])
    banded = keyed.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(
        banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"),
        "bands",
    )
    candidates = banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    sketches = keyed.select(F.col("doc_id").alias("node"), "n_shingles", "sketch")
    clusters = stored(connected_components(candidates).join(sketches, "node"), "clusters")
    groups = stored(_confirmed(documents, clusters, words, percent), "groups")
    return (
        signed.drop("bands", "sketch")
        .join(classes.select("set_key", "class"), "set_key", "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component_id", F.coalesce("component", "class", "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def _confirmed(documents: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """(``node``, ``component``) of the members of ``clusters`` (``node``,
    ``component``, ``n_shingles``, ``sketch``) that are connected by pairs
    confirmed on their full sets."""
    apart = {"known": F.col("node"), "block": F.col("node"), "first": F.lit(False)}
    near = _in_blocks(_near_by_sketch(clusters.withColumns(apart), percent), BLOCK)
    links = _compared_texts(documents, near, words, percent, across=False)
    if not near.split:
        return _stars_as_groups(links)

    # The first member of each group stands for it in other blocks.
    large = near.members.where("blocks > 1")
    grouped = _with_groups(large, links).withColumn("first", F.col("node") == F.col("known"))
    firsts = _in_blocks(grouped.where("first").select(clusters.columns), BLOCK)
    links = stored(links.union(_compared_texts(documents, firsts, words, percent)), "group_links")
    # Groups may still be linked by other members: those whose sketches say so.
    rest = _near_by_sketch(_with_groups(grouped.drop("known"), links), percent)
    return connected_components(links.union(_compared_texts(documents, _in_blocks(rest, BLOCK), words, percent)))


def _stars_as_groups(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) from written links of clusters that met in one
    task each: their nodes are linked to the smallest of their group already."""
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _with_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with ``known``, the smallest node that ``links`` reach."""
    groups = connected_components(links).withColumnRenamed("component", "known")
    joined = members.join(groups, "node", "left").withColumn("known", F.coalesce("known", "node"))
    return stored(joined, "grouped")


def _near_by_sketch(members: DataFrame, percent: int) -> DataFrame:
    """The ``members`` that a sketch links with another one of their cluster,
    in the clusters that these links form. Pairs of one ``known`` group, of one
    ``block`` or of two ``first`` members count as compared already."""
    placed = _in_blocks(members.withColumnRenamed("block", "met"), SKETCH_BLOCK, F.lit(1))
    found = (
        _dealt(placed, SKETCH_BLOCK)
        .select("task", "component", "node", "sketch", "known", "met", "first")
        .groupBy("task")
        .applyInArrow(_linked_by_sketch(percent), "a long, b long")
    )
    kept = members.select("node", "n_shingles", "sketch")
    links = stored(found, "sketch_links")
    groups = connected_components(links) if placed.split else _stars_as_groups(links)
    return stored(groups.join(kept, "node"), "near_by_sketch")


def _in_blocks(members: DataFrame, size: int, weight: Column | None = None) -> Placed:
    """``members`` with their ``weight``, their cluster's number of ``blocks``
    of about ``size`` in weight, and their own ``block``."""
    members = members.drop("weight", "blocks", "block")
    weighed = members.withColumn("weight", 1 + F.col("n_shingles") / LONG if weight is None else weight)
    blocks = weighed.groupBy("component").agg(F.ceil(F.sum("weight") / size).cast("long").alias("blocks"))
    # Both sides are written first, so that the rows of a large cluster can be split.
    placed = weighed.join(stored(blocks, "blocks"), "component")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    written, facts = measured(placed, "placed", weight=F.sum("weight"), blocks=F.max("blocks"))
    return Placed(written, facts["weight"] or 0, (facts["blocks"] or 0) > 1)


def _dealt(placed: Placed, size: int, across: bool = True) -> DataFrame:
    """The members of ``placed`` with a ``task``. All pairs of a cluster meet in some
    task; if not ``across``, only pairs of one block do. Small clusters share
    tasks of about ``size`` in weight."""
    shared = F.pmod(F.xxhash64("component"), F.lit(math.ceil(placed.weight / size) or 1))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)) if across else F.col("block")
    pair = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    return placed.members.withColumn("other", other).withColumn("task", F.when(F.col("blocks") == 1, shared).otherwise(pair))


def _compared_texts(
    documents: DataFrame, placed: Placed, words: int, percent: int, across: bool = True
) -> DataFrame:
    """Links between members of ``placed`` that meet, confirmed on full sets."""
    wanted = key_bitmap(placed.members.select(F.col("node").alias("doc_id")), ["doc_id"])
    members = _dealt(placed, BLOCK, across).select("task", "component", "node")
    # Near copies may be a large part of all documents, so they are never broadcast.
    texts = matching_rows(documents, wanted, ["doc_id"]).withColumnRenamed("doc_id", "node")
    found = (
        texts.join(members.hint("merge"), "node")
        .select("task", "component", "node", "text")
        .groupBy("task")
        .applyInArrow(_linked_by_text(words, percent), "a long, b long")
    )
    return stored(found, "confirmed_links")

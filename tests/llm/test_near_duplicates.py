"""Near duplicates of texts and vectors against comparing every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.llm import components, embedding_dedup, minhash_dedup, staging
from flightmart.llm.components import connected_components


def _groups(nodes, linked):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (3, 2)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == _groups({n for e in edges for n in e}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_component_rounds_plan_few_joins_at_a_time(spark, monkeypatch):
    joins = []
    write = staging.stored

    def counted(df, label):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return write(df, label)

    monkeypatch.setattr(staging, "stored", counted)
    monkeypatch.setattr(components, "stored", counted)
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}
    assert max(joins) == 1


def test_facts_are_taken_while_a_table_is_written(spark):
    for rows in (0, 1, 1000):
        table, facts = staging.measured(
            spark.range(rows).repartition(3), "numbers", rows=F.count(F.lit(1)), most=F.max("id")
        )
        assert facts == {"rows": rows, "most": rows - 1 if rows else None}
        assert table.count() == rows


def _texts():
    """Made-up texts: near copies, exact copies, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 30, 200]))
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \n", "one", "ONE", "two words", "Two  Words", " ", "long " * 50_000]
    return rows


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_documents_match_every_pair(spark, monkeypatch, words, percent):
    rows = list(enumerate(_texts()))
    sets = {}
    for i, text in rows:
        parts = (text or "").encode().lower().split()
        width = min(words, len(parts))
        sets[i] = {tuple(parts[k : k + width]) for k in range(len(parts) - width + 1)} if width else set()
    linked = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    roots = _groups(sets, linked)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, class string, band int")
    for block in (minhash_dedup.BLOCK, 3):  # the second cuts each group over several tasks
        monkeypatch.setattr(minhash_dedup, "BLOCK", block)
        monkeypatch.setattr(minhash_dedup, "SKETCH_BLOCK", 8 * block)
        found = minhash_dedup.near_duplicates(docs, words=words, percent=percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
            i: (len(sets[i]), roots[i]) for i in sets
        }
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_documents_with_null_and_repeated_ids(spark):
    text = "the same seven words in every row"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    found = minhash_dedup.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in found if r["doc_id"]) == [
        (4, 4, True), (4, 4, True), (9, 4, False)
    ]
    assert [(r["component_id"], r["kept"]) for r in found if r["doc_id"] is None] == [(None, True)]
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_estimate_high_similarity():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 2**63, 900).astype(np.uint64)
    own = rng.integers(0, 2**63, (2, 50)).astype(np.uint64)
    a, b = (minhash_dedup.odd_sketch(np.unique(np.append(shared, o)))[None] for o in own)
    assert abs(minhash_dedup.estimated_similarity(a, b)[0, 0] - 0.9) < 0.08


@pytest.mark.parametrize("cell_rows", [16_384, 60])
def test_vectors_match_every_pair(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    vectors = [(b + 0.1 * rng.standard_normal(16)).tolist() for b in base for _ in range(4)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, [math.nan] * 16, [math.inf] * 16, None, [1.0, None], [3.0, 4.0], []]
    rows = [(i, v, None if i % 37 == 5 else i % 2) for i, v in enumerate(vectors)]
    linked = []
    good = [(i, np.array(v), l) for i, v, l in rows if v and None not in v and np.isfinite(v).all() and any(v) and l is not None]
    for i, v, label in good:
        for j, w, other in good:
            if i < j and label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                linked.append((i, j))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, vector string")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    roots = _groups(found, linked)
    assert len(found) == len(rows) and linked
    for i, row in found.items():
        assert (row["n_links"], row["component_id"]) == (sum(i in pair for pair in linked), roots[i]), i
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_no_pair_is_lost_between_cells_where_few_directions_vary(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 50)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    rng = np.random.default_rng(12)
    spread = 1 / np.arange(1, 257)
    vectors = embedding_dedup.unit(rng.standard_normal((800, 256)) * spread)
    aside = rng.standard_normal(vectors.shape) * spread
    aside = embedding_dedup.unit(aside - (aside * vectors).sum(1, keepdims=True) * vectors)
    vectors = np.vstack([vectors, 0.94 * vectors + np.sqrt(1 - 0.94**2) * aside])
    linked = (vectors @ vectors.T >= 0.93).sum(1) - 1
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    assert [found[i] for i in range(len(vectors))] == linked.tolist()

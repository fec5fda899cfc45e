"""Sharding, mixing, packing, line removal, token files and the pipeline."""

from __future__ import annotations

import itertools
import math
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm import jobs, line_dedup, mixing, packing, sharding, token_files
from flightmart.llm.staging import numbered


def test_new_shard_takes_rows_only_into_itself(spark):
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    rows = spark.range(20_000).select(
        sharding.rendezvous_shard("id", weights).alias("old"), sharding.rendezvous_shard("id", weights | {3: 1.0}).alias("new")
    ).collect()
    assert all(r["new"] in (r["old"], 3) for r in rows)
    assert abs(sum(r["old"] == 2 for r in rows) / 20_000 - 0.5) < 0.02
    assert abs(sum(r["new"] == 3 for r in rows) / 20_000 - 0.2) < 0.02
    null = spark.sql("SELECT CAST(NULL AS long) AS id").select(sharding.rendezvous_shard("id", {5: 1.0})).first()
    assert null[0] == 5


def test_numbers_have_no_gaps_even_for_equal_rows(spark):
    rows = spark.createDataFrame([(None if i % 3 else 1, i % 2) for i in range(500)], "g int, k int")
    found = numbered(rows, "g", ["k"], "n").toPandas()
    for _, part in found.groupby("g", dropna=False):
        assert sorted(part.n) == list(range(len(part)))


def _targets(sizes, weights, repeats):
    """Shares by weight; what a full source cannot take is shared again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = sum(sizes.values()), set(order), {}
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > repeats * sizes[s]}
        for s in full or free:
            target[s] = repeats * sizes[s] if full else left * weight[s] / total
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(8)
    sizes = {"a": 4000, "b": 40, "Z": 900, "é": 300, None: 1500, "empty": 0}
    rows = []
    for source, size in sizes.items():
        parts = rng.multinomial(size, np.ones(30) / 30)
        rows += [(len(rows) + i, source, int(n), 9) for i, n in enumerate(parts)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, words long, target int")
    found = mixing.mix(frame, F.col("words"), quality=F.lit(2.0)).toPandas()
    expected = _targets(sizes, (1, 2, 3), 3)
    assert len(found) == len(rows) and found.copies.between(0, 3).all()
    for source, target in expected.items():
        part = found[found.source.isna() if source is None else found.source == source]
        assert np.allclose(part.target, target) and (part.source_size == sizes[source]).all()
        assert abs((part.copies * part.words).sum() - target) <= part.words.max()
    again = mixing.mix(frame.repartition(5), F.col("words"), quality=F.lit(2.0)).toPandas()
    assert dict(zip(found.doc_id, found.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))
    assert mixing.mix(frame.limit(0), F.col("words")).count() == 0


def test_mix_of_rows_without_ids_and_with_clashing_names(spark):
    names = ["passes", "bin", "last_key", "fill_key", "_key", "key", "source_size", "rest"]
    rows = [(None if i % 2 else 7, "a" if i < 500 else "b", 10, *([i] * len(names))) for i in range(1500)]
    schema = ", ".join(["doc_id long, source string, words long", *(f"{name} int" for name in names)])
    found = mixing.mix(spark.createDataFrame(rows, schema), F.col("words"), weights=(1, 5))
    assert found.columns == ["doc_id", "source", "words", *[n for n in names if n != "source_size"], "source_size", "target", "copies"]
    for row in found.groupBy("source").agg(F.sum(F.col("copies") * F.col("words")).alias("taken"), F.max("target").alias("target")).collect():
        assert abs(row["taken"] - row["target"]) <= 10


def test_quality_raises_the_chance_to_be_drawn(spark):
    frame = spark.range(4000).select("id", F.lit("s").alias("source"), F.lit(1).alias("n"), (F.col("id") % 2 * 9 + 1).alias("q"))
    other = spark.range(4000, 12000).select("id", F.lit("t").alias("source"), F.lit(1).alias("n"), F.lit(1).alias("q"))
    taken = mixing.mix(frame.union(other), F.col("n"), "id", quality=F.col("q"), weights=(1, 5)).where("source = 's'")
    share = {r["q"]: r["share"] for r in taken.groupBy("q").agg(F.avg("copies").alias("share")).collect()}
    assert share[10] > 2 * share[1]


def test_bounds_pad_least():
    rng = np.random.default_rng(9)
    lengths, counts = np.array([1, 3, 4, 9, 10, 30, 31]), rng.integers(1, 20, 7)

    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))

    for buckets in (1, 2, 3, 7, 9):
        best = min(padded((*cut, 31)) for k in range(min(buckets, 7)) for cut in itertools.combinations(lengths[:-1], k))
        assert padded(packing.best_bounds(lengths, counts, buckets)) == best


def test_batches_keep_the_token_budget(spark):
    rows = [(i, int(n), "x") for i, n in enumerate([*range(400), 0, 0, 5000, 70_000])] + [(None, None, "x")] * 3
    frame = spark.createDataFrame(rows, "doc_id long, n long, batch string")
    found = packing.pack(frame, F.col("n"), ["doc_id", "n"], buckets=4, batch_tokens=2000).toPandas()
    assert len(found) == len(rows) and found.padded_length.nunique() == 4
    assert (found.padded_length >= found.n_tokens).all()
    batches = found.groupby(["padded_length", "batch"]).agg(size=("place", "size"), last=("place", "max")).reset_index()
    assert (batches["size"] == batches["last"] + 1).all()
    assert ((batches["size"] * batches.padded_length <= 2000) | (batches["size"] == 1)).all()
    assert packing.pack(frame.limit(0), F.col("n"), ["doc_id"]).count() == 0


def test_buckets_are_as_wide_as_their_longest_document(spark):
    frame = spark.createDataFrame([(i, n) for i, n in enumerate([0, 7, 300, 1001, 5003, 5005, 70_001])], "doc_id long, n long")
    for buckets in (1, 3, 9):
        longest = packing.pack(frame, F.col("n"), ["doc_id"], buckets).groupBy("padded_length").agg(F.max("n_tokens")).collect()
        assert all(bound == length for bound, length in longest if bound > 1)


def test_site_boilerplate_goes(spark):
    pages = [("a", f"Menu \nstory {i}\n\nshared {i % 10}", i) for i in range(60)]
    pages += [("b", "Menu\nonly here", 1), ("b", "Menu\nand here", 2), (None, "Menu\nx", 3), ("a", None, 4), ("a", "", 5)]
    pages += [("c", "copied page", 6)] * 20 + [("a", "Menu", 7)]
    frame = spark.createDataFrame(pages, "host string, text string, lines int")
    found = line_dedup.drop_boilerplate(frame, F.col("host"), ratio=0.2).toPandas()
    assert len(found) == len(pages)
    by = {(h, n): t for h, t, n in zip(found.host, found.text, found.lines, strict=True)}
    assert by["a", 3] == "story 3\n\nshared 3" and by["a", 7] == "" and by["a", 5] == ""
    assert by["b", 1] == "Menu\nonly here" and by["c", 6] == "copied page"
    assert by["a", 4] is None or by["a", 4] != by["a", 4]
    assert line_dedup.drop_boilerplate(frame.limit(0), F.col("host")).count() == 0


def test_one_law_for_sites_of_every_size(spark):
    rng = np.random.default_rng(12)
    sites = {}
    for size in [*range(1, 16), 40, 100, 300]:
        chances = {f"line {i}": rng.uniform(0, 1) ** 2 for i in range(12)} | {"Menu": 1.0}
        sites[f"site{size}"] = [[x for x, p in chances.items() if rng.random() < p] + [f"page {n}"] for n in range(size)]
    rows = [(host, n, "\n".join(page)) for host, pages in sites.items() for n, page in enumerate(pages)]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "host string, n int, text string"), F.col("host"))
    kept = {(r["host"], r["n"]): r["text"].split("\n") for r in found.collect()}
    z = line_dedup.CERTAINTY
    for host, pages in sites.items():
        n = len(pages)

        def boilerplate(line, pages=pages, n=n):
            on = sum(line in page for page in pages)
            p = on / n
            bound = (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
            return on > 1 and bound > line_dedup.RATIO

        for number, page in enumerate(pages):
            assert kept[host, number] == [line for line in page if not boilerplate(line)], (host, number)
        assert ("Menu" in kept[host, 0]) == (n == 1)


def test_broken_pages_take_linear_time(spark):
    size = 1_000_000
    broken = ["<" * size, " " * size, "<!-- " * (size // 5), "<script>" * (size // 8), "</script " * (size // 9), "\n \t" * (size // 3), "<p" * (size // 2)]
    pages = spark.createDataFrame([("a\n" + page,) for page in broken], "h string").repartition(1).cache()
    pages.count()
    start = time.monotonic()
    lines = [r[0] for r in pages.select(line_dedup.html_lines(F.col("h"))).collect()]
    assert time.monotonic() - start < len(broken) * 2
    assert [line.split("\n")[0] for line in lines] == ["a"] * len(broken) and lines[1] == lines[2] == lines[3] == "a"
    pages.unpersist()


def test_visible_lines_of_html(spark):
    html = "<html><style>p{}</style><p>One <b>two</b></p><!-- x --><script>var a='<p>';</script><li>three</li>"
    found = spark.createDataFrame([(html,), (None,)], "h string").select(line_dedup.html_lines(F.col("h"))).collect()
    assert found[0][0].split("\n") == ["One", "two", "three"]
    assert found[1][0] is None


@pytest.fixture()
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_round_trip(spark, scratch_dir, tokenizer_file):
    # Made-up texts with everything that could shift a token boundary.
    texts = ["a b  c", " x ", "it's\n\n  ok ", None, "", "<|endoftext|> end", "é  ü 日本", "word " * 60_000, "tab\t x", "same", "same"]
    # White space that is not a plain space may join with spaces into one token.
    texts += ["a \u00a0 \u00a0 b", "\n \n x\n", "end\n ", "\u3000 a\u00a0 b \u00a0"]
    rows = [(90 - i, t, 1) for i, t in enumerate(texts)] + [(5, "repeated id", 1), (5, "again", 1), (None, "no id", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, part int")
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(frame, path, tokenizer_file)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text, _ in rows:
        if doc_id not in (5, None):
            (ids,) = token_files.read_document(spark, path, doc_id)
            assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert len(token_files.read_document(spark, path, 5)) == 2
    found = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    assert found.doc_id.tolist()[1:] == sorted(r[0] for r in rows if r[0] is not None)
    assert (found.start == found.n_tokens.cumsum() - found.n_tokens).all()
    empty = os.path.join(scratch_dir, "none")
    token_files.write_token_files(frame.limit(0), empty, tokenizer_file)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_texts_encoded_together_equal_the_tokenizer(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    tokenizer, calls = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    assert list(encoder.encode([])) == [] and list(encoder.encode(["", ""])) == [b"", b""]
    # Made-up texts of pieces that could join into other tokens.
    rng = random.Random(9)
    pieces = ["word", "it's", "'re", "Élan", "é", "\u0301", "×", "÷", "ж", "12", "²", "漢字", "a.b", ",", ".", "?!", "-", "\n", ".\n", " a", " The", " of", " é"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(5000)]
    apart = [text for text in texts if encoder._separable(text)]
    assert len(apart) > 2000
    calls.clear()
    found = list(encoder.encode(apart))
    assert len(calls) <= 2
    mixed = list(encoder.encode(texts + ["a  b", "<|endoftext|>", "\n\n \n"]))
    for text, ids in zip(apart + texts + ["a  b", "<|endoftext|>", "\n\n \n"], found + mixed, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_block_refuses_another_dictionary():
    block = token_files.pack_block([(1, 1, b"frame")], b"one")
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.Block(block, b"two")


def test_pipeline_cleans_documents_without_a_source(spark):
    import corpus_pipeline

    rows = [(i, f"Subscribe now\nstory {i}", "en", source, 0) for i, source in enumerate([None] * 8 + [""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_boilerplate(spark, docs, "").collect()}
    assert found == {i: f"story {i}" for i in range(8)} | {8: "Subscribe now\nstory 8"}


def test_pipeline_removes_copies_by_row(spark):
    import corpus_pipeline

    one, two, three = (" ".join(f"{word}{i}" for i in range(20)) for word in ("one", "two", "three"))
    # Ids repeat with other texts, with the same text, and are null.
    rows = [(5, one), (3, one), (5, two), (7, three), (7, three), (None, three), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.without_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(3, one), (5, two), (7, three), (None, None), (8, "")], key=str)


def test_pipeline_stages(spark, sf001):
    import corpus_pipeline

    docs = jobs.read(spark, sf001, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "s", 0), (-2, "12 34", None, None, 5)], docs.schema)
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs.union(odd), docs.limit(0)):
            found = stage(spark, given, sf001)
            assert found.columns[: len(docs.columns)] == docs.columns or name == "packing"
            assert found.count() > 0 or given.isEmpty(), name
    batches = corpus_pipeline.run(spark, sf001)
    assert {"text", "padded_length", "batch", "place"} <= set(batches.columns) and batches.count() > 100

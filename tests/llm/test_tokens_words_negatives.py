"""Token counts, spelling variants and hard negatives against plain versions."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from flightmart.llm import jobs, spelling
from flightmart.llm.hard_negatives import exact_products, hard_negatives
from flightmart.llm.token_counts import TokenCounter, count_tokens

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _definition(name: str) -> str:
    with open(os.path.join(TOKENIZERS, name), encoding="utf-8") as file:
        return file.read()


def _awkward_text(rng: random.Random, size: int) -> str:
    """Made-up text of pieces that a cut could part wrongly."""
    pieces = ["word", " ", "  ", "\n", "it's", "'re", "Ünï", "é", "́", "<|endoftext|>", "<|endof", "123", "!?",
              "漢字", "한국", "하", "a" * 40, " ", "\t", "😀", "ÀB", "x" * 300, " " * 50]
    text = []
    while sum(map(len, text)) < size:
        text.append(rng.choice(pieces))
    return "".join(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spliced_chunks_count_what_the_whole_text_has(name):
    definition = _definition(name)
    counter = TokenCounter(definition, chunk=200, overlap=60)
    whole = Tokenizer.from_str(definition)
    rng = random.Random(3)
    for size in [0, 1, 199, 201, *[rng.randrange(300, 4000) for _ in range(150)]]:
        text = _awkward_text(rng, size)
        assert counter.count(text) == len(whole.encode(text, add_special_tokens=False).ids), repr(text)


def test_words_longer_than_every_chunk_widen_the_overlap():
    definition = _definition("word_bpe_49k.json")
    counter = TokenCounter(definition, chunk=1000, overlap=50)
    whole = Tokenizer.from_str(definition)
    for text in ["ab" * 20_000, "one two " + "ab" * 9000 + " three four" * 300, "!" * 5000 + "x" * 5000]:
        assert counter.count_huge(text) == len(whole.encode(text, add_special_tokens=False).ids)


def test_token_counts_of_odd_rows(spark):
    # Made-up rows: null and empty texts, null and repeated ids, clashing column names.
    rows = [(1, None, "a", 5), (2, "", "b", 5), (None, "Hello, world", "c", 5), (2, "", "b", 5), (3, "long text " * 20_000, None, 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string, n_tokens int")
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    counted = count_tokens(frame, path)
    assert counted.columns == ["doc_id", "row", "n_tokens"]
    assert sorted(map(tuple, counted.collect()), key=repr) == sorted(
        [(1, "a", 0), (2, "b", 0), (None, "c", 3), (2, "b", 0), (3, None, 40_000)], key=repr
    )
    assert count_tokens(frame.limit(0), path).count() == 0
    assert count_tokens(frame.select("text"), path).count() == 5


def test_token_count_job_counts_like_the_library(spark, odd):
    whole = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.read(spark, odd, "documents").collect()}
    rows = jobs.token_counts(spark, odd, TOKENIZERS).collect()
    assert len(rows) == jobs.read(spark, odd, "documents").count()
    for row in rows[::7]:
        text = texts[row["doc_id"]]
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 2048)


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain_groups(counts: dict[str, int], times: int = 10) -> set[tuple]:
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda v: (-words[v], v), default=None)
        form[word] = best if best is not None and words[best] >= times * n else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words[form[word]] if form[word] else None))
    return rows


def test_words_one_edit_apart_share_a_signature():
    rng = random.Random(5)
    letters = "abcdeéÿ"
    for _ in range(5000):
        word = "".join(rng.choices(letters, k=rng.randrange(7, 12)))
        place = rng.randrange(len(word))
        edits = [word[:place] + rng.choice(letters) + word[place + 1 :], word[:place] + rng.choice(letters) + word[place:]]
        edits += [word[:place] + word[place + 1 :]] if len(word) > 7 else []
        for other in edits:
            assert set(spelling.signatures(word)) & set(spelling.signatures(other)), (word, other)


def test_spelling_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(6)
    bases = ["".join(rng.choices("abcdefé", k=rng.randrange(7, 11))) for _ in range(60)]
    counts: Counter = Counter()
    for word in bases:
        counts[word] += rng.choice([3, 40, 500, 6000])
        for _ in range(12):
            place = rng.randrange(len(word))
            counts[word[:place] + rng.choice(["", "a", "é", "aa"]) + word[place + 1 :]] += rng.choice([1, 2, 5, 50])
    # A chain of forms, and two equally frequent ones.
    counts |= {"chainword": 2, "chainwords": 20, "chainswords": 300, "chainsswords": 4000, "tiedwords": 2, "tiedworda": 50, "tiedwordb": 50}
    counts = Counter({word: n for word, n in counts.items() if len(word) >= 7})
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert set(map(tuple, spelling.group_spellings(frame).collect())) == _plain_groups(counts)


def test_word_counts_and_odd_texts(spark):
    texts = ["Élégante ÉLÉGANTE élégante, Straßenbahn_Straßenbahn", None, "", "short wordsΩwords abcdefg ABCDEFG", "abcdefg " * 50_000]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = {r["word"]: r["n"] for r in spelling.word_counts(frame).collect()}
    assert counts == {"Élégante": 1, "ÉlÉgante": 1, "élégante": 1, "straßenbahn": 2, "abcdefg": 50_002}
    assert spelling.group_spellings(spelling.word_counts(frame.limit(0))).count() == 0
    odd = spark.createDataFrame([(None, 5), ("repeated", 1), ("repeated", 1), ("short", 9)], "word string, n long")
    assert [tuple(r) for r in spelling.group_spellings(odd).collect()] == [("repeated", None, "repeated", 2, 0, None)]


@pytest.mark.parametrize("largest", [1, 120, 3000, 2**24, 2**29])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(7)
    for rows in (1, 2, 7, 50):
        a, b = (rng.integers(-largest, largest + 1, (n, 5)) for n in (4, rows))
        a[0], b[-1] = largest, -largest
        assert (exact_products(a.astype(float), b.astype(float)) == a @ b.T).all()


def _plain_negatives(rows: list[tuple], anchors) -> set[tuple]:
    held = []
    for number, (i, vector, label) in enumerate(rows):
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            held.append((i, [math.floor(256 * x) for x in vector], label, number))
    found = set()
    for i, vector, label, number in held:
        if not anchors(i):
            continue
        scored = [(-sum(map(int.__mul__, vector, v)), j, m, k) for j, v, k, m in held if m != number and len(v) == len(vector)]
        scored.sort()
        for positive, j, _, _ in [s for s in scored if s[3] == label][:5]:
            negatives = [s for s in scored if s[3] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            found |= {(i, j, rank, s[1], -positive, -s[0]) for rank, s in enumerate(negatives, 1)}
    return found


def test_hard_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr("flightmart.llm.hard_negatives.ANCHOR_BLOCK", 7)
    monkeypatch.setattr("flightmart.llm.hard_negatives.ROW_BLOCK", 40)
    monkeypatch.setattr("flightmart.llm.hard_negatives.SCORES", 100)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 8))
    vectors = (centres[rng.integers(0, 6, 400)] + 0.3 * rng.standard_normal((400, 8))) / 3
    rows = [(i, v, int(rng.integers(0, 3))) for i, v in enumerate(vectors.tolist())]
    # Copies of one vector under two labels, then odd vectors.
    rows += [(400 + i, rows[0][1], i % 2) for i in range(60)]
    rows += [(500, None, 1), (510, [], 1), (520, [math.nan] * 8, 1), (530, [None] * 8, 1), (540, [1.0, 2.0], 1), (550, [0.1] * 8, None)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, rank int")
    found = hard_negatives(frame, frame["vec_id"] % 10 == 0)
    result = [tuple(r) for r in found.collect()]
    expected = _plain_negatives(rows, lambda i: i % 10 == 0)
    assert set(result) == expected and len(result) == len(expected) > 300
    assert hard_negatives(frame.limit(0), frame["vec_id"] % 10 == 0).count() == 0
    assert hard_negatives(frame, frame["vec_id"] < 0).count() == 0


def test_batches_keep_their_budget_in_tokens(spark, sf001):
    from flightmart.llm import packing

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    packed = jobs.packed_batches(spark, sf001, path).toPandas()
    whole = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.read(spark, sf001, "documents").collect()}
    lengths = {i: len(whole.encode(text, add_special_tokens=False).ids) for i, text in texts.items()}
    assert dict(zip(packed.doc_id, packed.n_tokens, strict=True)) == lengths
    for _, batch in packed.groupby(["padded_length", "batch"]):
        assert len(batch) == 1 or len(batch) * batch.n_tokens.max() <= packing.BATCH_TOKENS
    assert "n_words" in jobs.packed_batches(spark, sf001).columns

"""Groups spellings of a word: each rare spelling points to the common one it
most likely stands for.

Two words one edit apart have nearly the same letters. Seen as a binary vector
with one component for the first, second, ... occurrence of each letter, their
letter multisets differ in at most two components. The components are dealt to
``PARTS`` parts; two words can then differ in at most two of them, so they agree
on some choice of all parts but two. Every such choice is a signature, and an
equality join on signatures meets every pair. One edit also leaves the first
three or the last four letters of longer words alone, so signatures carry either
as well, which keeps anagrams apart. Pairs that meet are then compared in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import stored

PARTS = 4
# Letters at either end of which one edit spares one end, in words of at least SHORTEST letters.
FIRST, LAST, SHORTEST = 3, 4, 7
# Distinct words a task counts before it hands them on.
COUNTED = 500_000

# Letters of words, as the inside of a character class.
LETTERS = "A-Za-zÀ-ÿ"
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and all else unchanged."""
    return text.encode().translate(_LOWER).decode()


def word_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """(``word``, ``n``): the words of at least ``SHORTEST`` letters in all
    whole texts, with their occurrences. A word is a longest run of Latin letters,
    A-Z in lower case. Null texts have none.

    Every task adds up its own words first, so a frequent word reaches the shuffle
    as a few rows.
    """
    runs = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(runs.findall(lower_ascii(text.as_py())))
                if len(total) > COUNTED:
                    yield batch_of(total)
                    total = Counter()
        yield batch_of(total)

    texts = documents.select(F.col(text_column).alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> list[int]:
    """Hashes of which two words share one if they are one edit apart."""
    parts: list[list[str]] = [[] for _ in range(PARTS)]
    seen: Counter = Counter()
    for letter in word:
        parts[(ord(letter) + seen[letter]) % PARTS].append(f"{letter}{seen[letter]}")
        seen[letter] += 1
    texts = ["".join(sorted(part)) for part in parts]
    out = []
    for kept in combinations(range(PARTS), PARTS - 2):
        letters = "|".join([str(kept), *(texts[part] for part in kept)])
        out += [xxhash.xxh64_intdigest(f"{letters}<{word[:FIRST]}"), xxhash.xxh64_intdigest(f"{letters}>{word[-LAST:]}")]
    return [value - (1 << 63) for value in out]


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``n``, ``near``, ``near_n``) for every two of the distinct
    ``words`` that one inserted, deleted or replaced letter makes equal, in both
    directions."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = pa.array([signatures(word) for word in batch["word"].to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], signed], names=["word", "n", "signatures"])

    signed = words.mapInArrow(sign, "word string, n long, signatures array<long>").select(
        F.explode("signatures").alias("signature"), "word", "n"
    )
    others = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = (
        signed.alias("a")
        .join(others.alias("b"), (F.col("a.signature") == F.col("b.signature")) & one_edit)
        .select("word", "n", "near", "near_n")
        .distinct()
    )
    return pairs.unionByName(
        pairs.select(
            F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")
        )
    )


def _roots(formed: DataFrame, most: int, times: int) -> DataFrame:
    """(``word``, ``root``) of words with a form: the end of their chain.

    Each form is ``times`` as frequent as its word, so chains are short, and
    following all pointers twice as far each round ends them in a few joins."""
    pointers = formed.select("word", F.col("form").alias("root"))
    longest = math.ceil(math.log(max(most, 2), times)) + 1
    for _ in range(math.ceil(math.log2(longest))):
        further = pointers.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        pointers = pointers.join(further, F.col("root") == F.col("_at"), "left").select(
            "word", F.coalesce("_next", "root").alias("root")
        )
    return pointers


def group_spellings(counts: DataFrame, fewest: int = 2, times: int = 10) -> DataFrame:
    """Each word's common form, from ``counts`` (``word``, ``n``; see
    :func:`word_counts`), over words with at least ``fewest`` occurrences.

    A word's form is the most frequent of its near words, the first in
    code-point order of several, if it is at least ``times`` as frequent as the
    word; else null. ``root`` is the last word reached from form to form, the word
    itself if it has no form. ``n_near`` counts near words and ``form_n`` is the
    form's frequency. Rows that repeat a word are added up first; null words and
    words shorter than ``SHORTEST`` letters take no part. No words give no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    summed = counts.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(summed.where(F.col("n") >= fewest), "word_counts")
    most = words.agg(F.max("n")).first()[0] or 0
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    linked = stored(
        words.join(nearest, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "spellings",
    )
    roots = _roots(linked.where("form is not null"), most, times)
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

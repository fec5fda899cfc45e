"""Finds licences in documents with ordered signature rules.

A text's words are normalised once. Rules whose keywords the text lacks are
never tried, which leaves most texts without a single regular expression.
Matches are resolved in rule order: one that lies within a match already kept
is suppressed, so "under the apache license version 2" is one licence, not a
version-less mention as well. Phrases the caller names are always reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.license_rules import Rule, signature_rules

# A-Z become a-z; digits, a-z and everything beyond ASCII stay; the rest are gaps.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

# Words of a detection are counted from 0; ``last`` is its last word.
DETECTION = "struct<label: string, first: long, last: long, confidence: double, phrase: boolean, kept: boolean>"
_DETECTION = pa.struct(
    [
        ("label", pa.string()),
        ("first", pa.int64()),
        ("last", pa.int64()),
        ("confidence", pa.float64()),
        ("phrase", pa.bool_()),
        ("kept", pa.bool_()),
    ]
)


def _matcher(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rb"(?<= )(?:%s)(?= )" % pattern.encode())


def scanner(rules: Sequence[Rule], phrases: Mapping[str, str]) -> Callable[[str | None], tuple[int, list[tuple]]]:
    """A function from a text to its number of words and its detections."""
    listed = [(_matcher(re.escape(phrase)), label, f" {phrase} ".encode()) for phrase, label in phrases.items()]
    by_keyword = defaultdict(list)
    for place, rule in enumerate(rules):
        first, *others = sorted(rule.needs, key=len, reverse=True)
        needs = frozenset(word.encode() for word in others)
        by_keyword[first.encode()].append((place, needs, _matcher(rule.pattern), rule))
    keywords = frozenset(by_keyword)
    # "gpl*" stands for every word that begins with gpl.
    beginnings = [(w.encode(), f" {w[:-1]}".encode()) for w in {w for r in rules for w in r.needs} if w.endswith("*")]

    def scan(text: str | None) -> tuple[int, list[tuple]]:
        words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
        line = b" %s " % b" ".join(words)
        spans = [
            (-1, m.start(), m.end(), label, 1.0, True)
            for pattern, label, literal in listed
            if literal in line
            for m in pattern.finditer(line)
        ]
        present = set(words)
        present.update(keyword for keyword, literal in beginnings if literal in line)
        for keyword in keywords & present:
            for place, needs, pattern, rule in by_keyword[keyword]:
                if needs <= present:
                    spans += [(place, m.start(), m.end(), rule.label, rule.confidence, False) for m in pattern.finditer(line)]
        if not spans:
            return len(words), []
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        found = []
        covered: list[tuple[int, int]] = []
        for _, start, end, label, confidence, phrase in sorted(spans, key=lambda s: (s[0], s[1] - s[2], s[1])):
            kept = phrase or not _within(covered, start, end)
            if kept:
                _cover(covered, start, end)
            first, after = np.searchsorted(gaps, [start, end])
            found.append((label, int(first) - 1, int(after) - 1, confidence, phrase, kept))
        return len(words), sorted(found, key=lambda d: (d[1], d[2], d[0]))

    return scan


# Intervals no other one contains, by start; their ends ascend as well.
def _within(covered: list[tuple[int, int]], start: int, end: int) -> bool:
    place = bisect_right(covered, (start, float("inf")))
    return place > 0 and covered[place - 1][1] >= end


def _cover(covered: list[tuple[int, int]], start: int, end: int) -> None:
    if not _within(covered, start, end):
        first = after = bisect_left(covered, (start, 0))
        while after < len(covered) and covered[after][1] <= end:
            after += 1
        covered[first:after] = [(start, end)]


def find_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``detections`` of every document.

    A detection has a ``label``, its ``first`` and ``last`` word, the
    ``confidence`` of its rule, whether it is one of ``phrases`` and whether it
    was ``kept`` or lies within a surer one. ``phrases`` maps words separated
    by single spaces to a label; each place where they stand in a row is
    reported and kept. Null and empty texts have no words and no detections;
    ids may be null or repeat, and other columns are ignored.
    """
    narrow = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    scan = scanner(signature_rules(), phrases or {})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:
                words, detections = scan(text.as_py())
                counts.append(words)
                found.append([dict(zip(_DETECTION.names, d, strict=True)) for d in detections])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(found, pa.list_(_DETECTION))],
                names=["doc_id", "n_words", "detections"],
            )

    kind = dict(narrow.dtypes)["doc_id"]
    return narrow.mapInArrow(find, f"doc_id {kind}, n_words long, detections array<{DETECTION}>")

"""Token counts of whole texts, as a tokenizer definition gives them.

Huge texts are encoded in overlapping chunks, so that no call of the tokenizer
holds more than a few chunks. Two neighbouring chunks are spliced at a place in
their overlap that both begin a word at. Tokenizers split a text into words from
left to right, looking ahead a few characters at most, and never merge tokens
across words. So where the left chunk has been right so far, and a common word
start lies far enough from the ends of both chunks, all tokens before it are
those of the left chunk, and all after it those of the right one. An overlap
without such a place, as inside a word longer than the overlap, is widened until
it has one or reaches back to the last splice.

Shorter texts are sums over their words, each encoded once per worker, where the
tokenizer drops white space and so can't let a token cross it.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

# Characters of a chunk; longer texts are cut. Characters neighbours share at first.
CHUNK, OVERLAP = 1 << 15, 512
# Characters that the split into words may look ahead.
LOOKAHEAD = 8
# Words whose token counts a worker remembers.
REMEMBERED = 1_000_000

# Texts whose words must not hold white space if pieces between spaces can be counted alone.
_PROBES = ["a b", "a  b", " a", "a ", "! !", "1 1", "a 's", "é -b", "一 一"]

_counters: dict[str, TokenCounter] = {}


def _word_starts(encoding: Encoding, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the text where a word begins, for a chunk that begins at
    place ``at``, and the number of the chunk's tokens before each."""
    words = np.array([-1 if word is None else word for word in encoding.word_ids], np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-2) != 0)
    places = np.array([start for start, _ in encoding.offsets], np.int64)
    return places[first] + at, first


class TokenCounter:
    """Counts the tokens of texts with one tokenizer."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        # A task has one core: threads for every few words only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.margin = max([len(token.content) for token in special], default=0) + LOOKAHEAD
        # Special tokens that take white space along could reach beyond any margin.
        self.cuttable = not any(token.lstrip or token.rstrip for token in special)
        splitter = self.tokenizer.pre_tokenizer
        self.by_word = (
            self.cuttable
            and splitter is not None
            and not any(" " in token.content for token in special)
            and not any(
                " " in text[start:end]
                for text in _PROBES
                for _, (start, end) in splitter.pre_tokenize_str(text)
            )
        )
        self.known: dict[str, int] = {}

    def _encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _splice(self, text: str, left: tuple, right: tuple, lowest: int, highest: int) -> tuple[int, int, int] | None:
        """A common word start from ``lowest`` to ``highest`` with both chunks'
        token counts before it, nearest the middle, or None."""
        common, i, j = np.intersect1d(left[0], right[0], return_indices=True)
        for k in np.argsort(np.abs(common - (lowest + highest) // 2), kind="stable"):
            place = int(common[k])
            if not lowest <= place <= highest:
                continue
            # Normalisation must not join what the cut would part.
            before, after = text[place - 1], text[place]
            joined = unicodedata.normalize("NFC", before + after)
            apart = unicodedata.normalize("NFC", before) + unicodedata.normalize("NFC", after)
            if not unicodedata.combining(after) and joined == apart:
                return place, int(left[1][i[k]]), int(right[1][j[k]])
        return None

    def count_huge(self, text: str) -> int:
        """Tokens of a text of any length, encoded in overlapping chunks."""
        end = min(self.chunk, len(text))
        encoding = self._encode(text[:end])
        left, size = _word_starts(encoding, 0), len(encoding)
        # Tokens before the last splice; the left chunk's own tokens before it.
        total, splice, skipped = 0, 0, 0
        while end < len(text):
            overlap = max(self.overlap, 2 * self.margin + 1)
            while True:
                start = max(splice, end - overlap)
                # Steps grow with the overlap, so that a word of any length takes linear time.
                stop = min(len(text), end + max(self.chunk, end - start))
                encoding = self._encode(text[start:stop])
                right = _word_starts(encoding, start)
                if start == splice:  # begins where the tokens are known to begin
                    found = splice, skipped, 0
                else:
                    found = self._splice(text, left, right, start + self.margin, end - self.margin)
                if found:
                    break
                overlap *= 4
            splice, before, after = found
            total += before - skipped
            skipped, left, size, end = after, right, len(encoding), stop
        return total + size - skipped

    def _count_words(self, texts: list[str]) -> list[int]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list({word for words in split for word in words}.difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        counts = {word: len(encoding) for word, encoding in zip(new, encoded, strict=True)}
        if len(self.known) < REMEMBERED:
            self.known |= counts
            counts = self.known
        else:  # common words came early; rare ones are not worth the memory
            counts |= {word: self.known[word] for words in split for word in words if word in self.known}
        return [sum(map(counts.__getitem__, words)) for words in split]

    def count(self, text: str) -> int:
        """Tokens of one whole text."""
        if len(text) > self.chunk and self.cuttable:
            return self.count_huge(text)
        return self._count_words([text])[0] if self.by_word else len(self._encode(text))


def _counter(definition: str) -> TokenCounter:
    """This worker's counter, kept from task to task."""
    if definition not in _counters:
        _counters[definition] = TokenCounter(definition)
    return _counters[definition]


def count_tokens(documents: DataFrame, tokenizer_file: str, text_column: str = "text", name: str = "n_tokens") -> DataFrame:
    """``documents`` with ``name``, the token count of every whole text.

    A null text counts as an empty one, with no tokens. No begin or end tokens
    are added, and nothing is truncated; special tokens written in a text count
    as the tokenizer treats them by default. Rows are neither moved nor merged:
    repeated rows and null ids come back as they were, as do all columns but an
    earlier ``name``. The text column itself is left out, since counting needs no
    copy of it. The tokenizer's definition is read here and sent to the executors,
    which need no copy of the file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kept = [c for c in documents.columns if c not in (text_column, name)]
    rows = documents.select(F.struct(*kept).alias("row") if kept else F.lit(None).alias("row"), F.col(text_column).alias("text"))
    out = rows.select("row").schema.add("tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(counts, pa.int64())], names=["row", "tokens"])

    counted = rows.mapInArrow(count, out)
    return counted.select(*[F.col("row")[c].alias(c) for c in kept], F.col("tokens").alias(name))

"""Language identification by averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its letter bigrams and trigrams, which
are hashed into a table; a linear layer turns the mean into one score per
language. Embeddings and layer are trained together by stochastic gradient
descent on a bounded sample of labelled texts. On held-back texts of that
sample, a temperature makes the scores honest probabilities, and a cut-off is
set below which a text counts as no known language.

A classifier that knows four languages is also sure of texts in a fifth one. So a
text must besides be familiar: most of its letter trigrams must occur in the texts
learned from. How many are enough is found by leaving out one language at a time and
measuring how familiar its texts look to the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts to learn from, over all languages together.
FIT_ROWS = 2500
# Slots of the subword table, and numbers per embedding.
SLOTS = 4096
WIDTH = 16
EPOCHS = 20
BATCH = 32
RATE = 0.5
# Share of correctly recognised held-back texts that the cut-off may reject.
REJECTED = 0.001
# Slots of the table of trigrams, the share of a language's texts that must have one for
# it to count as seen (texts quote other languages now and then), and unseen trigrams that any text may have:
# a name or two must not make a short text unfamiliar.
SEEN_BITS = 18
COMMON = 0.02
SPARE = 20
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    # Score of each subword slot for each language, temperature included.
    scores: np.ndarray
    cut_off: float
    # Whether a language commonly has a trigram of each slot, and the familiarity needed.
    seen: np.ndarray = np.ones(1 << SEEN_BITS, bool)
    least_familiar: float = 0.0


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter bigrams and trigrams of a whole text, in any case.

    Everything but letters separates words, and a word's ends count as part
    of its subwords. A text without letters has none.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    points = np.where(letter, points, 0)
    # One separator between words: a run of them says nothing about a language.
    points = np.concatenate([[0], points[letter | np.append(letter[1:], False)], [0]]).astype(np.uint32)
    mixed = points * np.uint32(0x9E3779B1)
    pairs = (mixed[:-1] ^ (points[1:] * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D)
    triples = (pairs[:-1] ^ (points[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
    return pairs, triples


def _counts(pairs: np.ndarray, triples: np.ndarray) -> np.ndarray:
    """How often each slot's subwords occur."""
    return np.bincount(np.concatenate([pairs, triples]) >> np.uint32(32 - 12), minlength=SLOTS)


def _seen_slots(triples: np.ndarray) -> np.ndarray:
    return triples >> np.uint32(32 - SEEN_BITS)


def _packed_slots(triples: np.ndarray) -> bytes:
    """A text's distinct slots, each with how often it occurs, in 32 bits. The
    rare count that does not fit its bits is stored as the largest that does."""
    slots, times = np.unique(_seen_slots(triples), return_counts=True)
    room = 32 - SEEN_BITS
    return (slots << np.uint32(room) | np.minimum(times, (1 << room) - 1).astype(np.uint32)).tobytes()


def _unpacked_slots(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    packed, room = np.frombuffer(data, np.uint32), 32 - SEEN_BITS
    return packed >> np.uint32(room), packed & np.uint32((1 << room) - 1)


def familiarity(slots: np.ndarray, seen: np.ndarray, times: np.ndarray | None = None) -> float:
    """The share of a text's trigrams that were seen, ``SPARE`` more taken as
    seen. ``times`` says how often each slot occurs, if not once."""
    hits = seen[slots]
    found, total = (hits.sum(), len(slots)) if times is None else (times[hits].sum(), times.sum())
    return float((found + SPARE) / (total + SPARE))


def _common_slots(slots: list[bytes], labels: np.ndarray, languages: int) -> np.ndarray:
    """For each language, the slots that at least ``COMMON`` of its texts have."""
    found = np.zeros((languages, 1 << SEEN_BITS), np.int32)
    for row, label in zip(slots, labels, strict=True):
        found[label, _unpacked_slots(row)[0]] += 1
    return found >= np.maximum(1, COMMON * np.bincount(labels, minlength=languages))[:, None]


def _least_familiar(slots: list[bytes], labels: np.ndarray, languages: int) -> float:
    """The familiarity halfway between held-back texts of known languages and
    texts of languages that were left out; where they overlap, what all but
    ``REJECTED`` of the known ones have."""
    held_back = range(0, len(slots), 5)
    learned = [row for row in range(len(slots)) if row % 5]
    if not learned:
        return 0.0
    common = _common_slots([slots[row] for row in learned], labels[learned], languages)
    others = [common[np.arange(languages) != label].any(0) for label in range(languages)]
    known, foreign = [], []
    for row in held_back:
        places, times = _unpacked_slots(slots[row])
        known.append(familiarity(places, common.any(0), times))
        if times.sum() > 10 * SPARE:
            foreign.append(familiarity(places, others[labels[row]], times))
    enough = float(np.quantile(known, REJECTED))
    if languages < 2 or not foreign:
        return enough / 2
    return min(enough, (enough + float(np.quantile(foreign, 0.95))) / 2)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train(counts: np.ndarray, labels: np.ndarray, languages: list[str]) -> Model:
    """Fits a model to subword counts and indexes of their languages."""
    rng = np.random.default_rng(11)
    means = (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)
    order = rng.permutation(len(means))
    held_back, rows = order[: len(order) // 5], order[len(order) // 5 :]
    table = rng.uniform(-1 / WIDTH, 1 / WIDTH, (SLOTS, WIDTH)).astype(np.float32)
    layer = np.zeros((WIDTH, len(languages)), np.float32)
    # Means over many slots are short vectors; this brings them to length 1.
    scale = np.float32(1 / max(np.linalg.norm(means, axis=1).mean(), 1e-6))
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for start in range(0, len(rows), BATCH):
            batch = rows[start : start + BATCH]
            inputs = means[batch] * scale
            hidden = inputs @ table
            error = _softmax(hidden @ layer)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            down = error @ layer.T
            layer -= rate * (hidden.T @ error)
            table -= rate * (inputs.T @ down)
        rng.shuffle(rows)
    scores = scale * (table @ layer).astype(np.float64)
    tested = held_back if len(held_back) else rows
    raw = means[tested] @ scores
    # The temperature under which the held-back labels are most probable.
    heats = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(raw / h)[np.arange(len(raw)), labels[tested]] + 1e-12).mean() for h in heats]
    scores /= heats[int(np.argmin(losses))]
    sure = _softmax(means[tested] @ scores)
    right = sure.max(1)[sure.argmax(1) == labels[tested]]
    cut_off = min(0.5, float(np.quantile(right, REJECTED))) if len(right) else 0.0
    return Model(languages, scores, cut_off)


def learn(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> Model:
    """Trains a model on about ``FIT_ROWS`` labelled documents.

    Languages share the sample equally, so that rare ones are learned too;
    which texts are taken depends on their hash. A text counts once for each
    language, however many copies there are. Rows without text or language
    are left out. Without any labelled row, the model knows no language.
    """
    labelled = documents.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        "text is not null and lang is not null"
    )
    labelled = labelled.withColumn("key", F.xxhash64("text"))
    distinct = labelled.select("key", "lang").distinct()
    sizes = {row["lang"]: row["count"] for row in distinct.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((SLOTS, 0)), 0.0)
    languages = sorted(sizes)
    wanted = FIT_ROWS / len(sizes)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, wanted / sizes[lang]))])
    chance = F.pmod(F.xxhash64("text", F.lit("learn")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(chance < shares[F.col("lang")]).groupBy("key", "lang").agg(F.first("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [_hashes(text.as_py()) for text in batch["text"]]
            counts = [_counts(*pair).astype(np.int32).tobytes() for pair in hashes]
            slots = [_packed_slots(triples) for _, triples in hashes]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array(counts, pa.binary()), pa.array(slots, pa.binary())],
                names=["lang", "counts", "slots"],
            )

    # Small, as the driver holds this for all texts: 16 kB of counts and 4 bytes a slot.
    table = sample.mapInArrow(count, "lang string, counts binary, slots binary").toArrow()
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).reshape(-1, SLOTS)
    labels = np.searchsorted(languages, table["lang"].to_pylist())
    # Tasks end in any order; training must not depend on it.
    order = np.lexsort((*counts[:, :3].T, counts.argmax(1), counts.sum(1), labels))
    slots = [table["slots"][int(i)].as_py() for i in order]
    del table
    labels = labels[order]
    seen = _common_slots(slots, labels, len(languages)).any(0)
    least_familiar = _least_familiar(slots, labels, len(languages))
    del slots
    return train(counts[order], labels, languages)._replace(seen=seen, least_familiar=least_familiar)


def identify(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every document.

    Only the text is read, from start to end. ``lang_pred`` is the most
    probable language and ``score`` its calibrated probability. A text that is
    null or has no letter is ``und`` with score 0 and rejected; so is every
    text if the model knows no language. Texts whose score is below the model's
    cut-off, or that are not familiar enough, keep their likeliest language but are
    rejected.
    """
    narrow = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = dict(narrow.dtypes)["doc_id"]
    return narrow.mapInArrow(_predict(model), f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def _best(model: Model, text: str | None) -> tuple[str, float, bool]:
    """The likeliest language, its probability, and whether it is accepted."""
    pairs, triples = _hashes(text)
    if not len(pairs) or not model.languages:
        return UNKNOWN, 0.0, False
    counts = _counts(pairs, triples)
    chances = _softmax(counts @ model.scores / counts.sum())
    score = float(chances.max())
    familiar = familiarity(_seen_slots(triples), model.seen) >= model.least_familiar
    return model.languages[int(chances.argmax())], score, score >= model.cut_off and familiar


def _predict(model: Model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_best(model, text.as_py()) for text in batch["text"]]
            names, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
            rejected = [not a for a in accepted]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return predict


def keep_known_languages(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``documents``, all columns, without those ``identify`` rejects."""

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_best(model, text.as_py())[2] for text in batch[text_column]], pa.bool_()))

    return documents.mapInArrow(known, documents.schema)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of ``key`` as text puts a row into ``fold``; not
    for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))

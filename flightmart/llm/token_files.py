"""Token ids in compressed, randomly readable files.

Documents are tokenized in id order. Each document's ids are compressed on
their own with a Zstandard dictionary that all share, so a short document
compresses well and can be read without its neighbours. Documents are kept in
blocks, and every block starts with an index:

    bytes 0-7    ``TOKENBLK``
    bytes 8-23   first half of the dictionary's SHA-256
    bytes 24-31  number of documents, n
    then         n ids of documents, n token counts and n + 1 offsets of the
                 compressed documents from the end of the index
    then         the compressed documents

Integers are little-endian 64-bit, token ids little-endian unsigned 32-bit.
Blocks are rows of a Parquet table, written by Spark's own committer, with the
range of documents each holds, so looking up a document reads one block. The
dictionary is a table beside it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm.staging import sampled

MAGIC = b"TOKENBLK"
# Documents the dictionary is trained on, and its bytes.
FIT_ROWS = 1000
DICTIONARY_BYTES = 65_536
LEVEL = 3
# A block is closed at this many compressed bytes.
BLOCK_BYTES = 1 << 22
# Pieces of text whose ids a worker remembers.
REMEMBERED = 1_000_000
# Characters of the texts that are encoded together.
TOGETHER = 1 << 22
# Bytes of text a range partition should hold.
PARTITION_BYTES = 32 << 20

# A block's row: its partition, the ids it spans, tokens before it in its
# partition, tokens in it, and the block.
_BLOCKS_SQL = "part int, first_id long, last_id long, tokens_before long, n_tokens long, data binary"
_BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        *((name, pa.int64()) for name in ("first_id", "last_id", "tokens_before", "n_tokens")),
        ("data", pa.binary()),
    ]
)
# Stands for a null id in a block.
NO_ID = -(1 << 63)

# A space after white space and before more of it or the end: tokens may cross it.
_SPACE_IN_RUN = re.compile(r" (?<=\s )(?=\s|\Z)")

_encoders: dict[str, Encoder] = {}


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each byte of UTF-8 text: at spaces, and between
    Latin letters and the marks or the single line break beside them."""
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    # The letters from \u00c0 to \u00ff, which hold two signs for arithmetic.
    lead = np.flatnonzero(data == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    mark = np.isin(data, np.frombuffer(b".,;:!?", np.uint8))
    line = data == ord("\n")
    starts = data == ord(" ")
    starts[1:] |= letter[:-1] & (mark | line)[1:] | mark[:-1] & letter[1:]
    starts[2:] |= (letter | mark)[:-2] & line[1:-1] & letter[2:]
    return starts


class Encoder:
    """Tokenizes whole texts to bytes of ids, remembering words.

    A byte-level tokenizer of the usual split pattern never lets a token cross
    the places that :func:`_piece_starts` finds, so each piece is encoded once.
    Texts with longer runs of white space around a space, or with special tokens,
    and other tokenizers, are encoded as a whole. Both ways give the same ids.
    """

    def __init__(self, definition: str):
        # A task has one core: threads for every few words only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parsed = json.loads(definition)
        split = parsed["pre_tokenizer"] or {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.separable = (
            parsed["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
        )
        self.special = [token["content"] for token in parsed["added_tokens"]]
        # Whether a token starts with a space, which byte-level vocabularies write as this letter.
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.spaced[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True
        # Ids of pieces.
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _piece_ids(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece. Those that start with a space and have no other
        white space at their ends are encoded as one text, in which the tokens
        that start with a space begin the pieces."""
        texts = [piece.decode() for piece in pieces]
        joined = [text[0] == " " and len(text.strip()) == len(text) - 1 > 0 for text in texts]
        ids = self._ids("".join(compress(texts, joined)))
        starts = 4 * np.flatnonzero(self.spaced[ids])
        data, ends = ids.tobytes(), [*starts.tolist(), 4 * len(ids)]
        encoded = {}
        if len(starts) == sum(joined):
            encoded = {piece: data[a:b] for piece, a, b in zip(compress(pieces, joined), ends, ends[1:], strict=False)}
        others = [piece for piece in pieces if piece not in encoded]
        encodings = self.tokenizer.encode_batch_fast([piece.decode() for piece in others], add_special_tokens=False)
        return encoded | {p: np.array(e.ids, "<u4").tobytes() for p, e in zip(others, encodings, strict=True)}

    def _separable(self, text: str) -> bool:
        return (
            self.separable
            and "  " not in text
            and not _SPACE_IN_RUN.search(text)
            and not any(token in text for token in self.special)
        )

    def _by_piece(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of separable texts."""
        encoded = [text.encode() for text in texts]
        places = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        cut = _piece_starts(data)
        cut[places[places < len(data)]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data)).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        distinct, kind = pieces.dictionary.to_pylist(), pieces.indices.to_numpy()
        new = self._piece_ids([piece for piece in distinct if piece not in self.known])
        ids = [new[piece] if piece in new else self.known[piece] for piece in distinct]
        if len(self.known) < REMEMBERED:  # common pieces come early; rare ones are not worth the memory
            self.known |= new
        # Each piece's ids are copied from those of the distinct pieces.
        sizes = np.array([len(part) // 4 for part in ids], np.int64)
        ends = np.cumsum(np.append(0, sizes[kind]))
        shift = (np.cumsum(sizes) - sizes)[kind] - ends[:-1]
        out = np.frombuffer(b"".join(ids), "<u4")[np.repeat(shift, sizes[kind]) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(starts, places)]
        for a, b in pairwise(bounds.tolist()):
            yield out[a:b].tobytes()

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        separable = [self._separable(text) for text in texts]
        parted = self._by_piece(list(compress(texts, separable))) if any(separable) else iter(())
        for text, by_piece in zip(texts, separable, strict=True):
            yield next(parted) if by_piece else self._ids(text).tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, little-endian unsigned 32-bit.

        Calls of the tokenizer cost much besides their words, so the new pieces
        of many texts share one."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)


def _encoder(definition: str) -> Encoder:
    """This worker's encoder, kept from task to task."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for serialized id arrays. Too few samples to train on
    serve as a dictionary themselves; none give an empty one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def pack_block(documents: list[tuple[int, int, bytes]], dictionary: bytes) -> bytes:
    """A block of (document id, token count, compressed ids)."""
    ids, counts, frames = zip(*documents, strict=True)
    offsets = np.cumsum([0, *map(len, frames)])
    index = np.concatenate([[len(ids)], ids, counts, offsets]).astype("<i8")
    return b"".join([MAGIC, hashlib.sha256(dictionary).digest()[:16], index.tobytes(), *frames])


class Block:
    """Reads a block; documents are decompressed one at a time."""

    def __init__(self, data: bytes, dictionary: bytes):
        if data[:8] != MAGIC or data[8:24] != hashlib.sha256(dictionary).digest()[:16]:
            raise ValueError("not a token block, or written with another dictionary")
        size = int(np.frombuffer(data, "<i8", 1, 24)[0])
        index = np.frombuffer(data, "<i8", 3 * size + 1, 32)
        self.ids, self.counts, self.offsets = index[:size], index[size : 2 * size], index[2 * size :]
        self._frames = memoryview(data)[32 + 8 * len(index) :]
        self._reader = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def tokens(self, place: int) -> np.ndarray:
        """Token ids of the document at a place of the block."""
        frame = self._frames[self.offsets[place] : self.offsets[place + 1]]
        return np.frombuffer(self._reader.decompress(frame), "<u4")


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Writes the ids of every whole text, ``end_id`` after each, to ``path``.

    Documents are in ascending id order, null ids first; a null text counts as
    an empty one. Rows that repeat an id are kept, one after the other. No rows
    give files without documents. The tokenizer's definition is read here and
    sent to the executors, which need no copy of the file.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    end = np.array([end_id], "<u4").tobytes()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fit = [row["text"] for row in sampled(rows, "doc_id", FIT_ROWS).collect()]
    dictionary = train_dictionary([ids + end for ids in sorted(Encoder(definition).encode(fit))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
        part, before, waiting, held = None, 0, [], 0

        def block() -> pa.RecordBatch:
            row = {
                "part": part,
                "first_id": waiting[0][0],
                "last_id": waiting[-1][0],
                "tokens_before": before,
                "n_tokens": sum(count for _, count, _ in waiting),
                "data": pack_block(waiting, dictionary),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCKS)

        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            encoded = encoder.encode(text.as_py() for text in batch["text"])
            for number, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                ids += end
                waiting.append((number, len(ids) // 4, packer.compress(ids)))
                held += len(waiting[-1][2])
                if held >= BLOCK_BYTES:
                    yield block()
                    before += sum(count for _, count, _ in waiting)
                    waiting, held = [], 0
        if waiting:
            yield block()

    parts = max(spark.sparkContext.defaultParallelism, int(size // PARTITION_BYTES) + 1)
    (
        rows.repartitionByRange(parts, "doc_id", F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write, _BLOCKS_SQL)
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(f"{path}/dictionary")


def _stored_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """Token ids of every document stored under ``doc_id``, usually one.
    Only blocks whose range holds the id are read."""
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    dictionary = _stored_dictionary(spark, path)
    found = []
    for row in blocks.orderBy("part", "tokens_before").select("data").toLocalIterator():
        block = Block(bytes(row["data"]), dictionary)
        found += [block.tokens(int(place)) for place in np.flatnonzero(block.ids == doc_id)]
    return found


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids."""
    dictionary = _stored_dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per partition that was written, however many documents it holds.
    starts = (
        blocks.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select(
            "part",
            F.coalesce(
                F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("part_start"),
        )
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch["start"].to_pylist(), batch["data"], strict=True):
                block = Block(data.as_py(), dictionary)
                sums = [zlib.crc32(block.tokens(i)) for i in range(len(block.ids))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block.ids),
                        pa.array(start + np.cumsum(block.counts) - block.counts),
                        pa.array(block.counts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return (
        blocks.join(F.broadcast(starts), "part")
        .select((F.col("part_start") + F.col("tokens_before")).alias("start"), "data")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
        .withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
    )

"""One ``(spark, folder)`` entry point per corpus operation.

``folder`` holds the input tables as ``<folder>/<table>.parquet``. Every job
runs over its whole table; the operators' own modules say how they work.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import language_id, licenses, line_dedup, mixing, packing, sharding
from flightmart.llm.embedding_dedup import near_duplicate_vectors
from flightmart.llm.minhash_dedup import near_duplicates
from flightmart.llm.neighbours import nearest
from flightmart.llm.staging import numbered, stored
from flightmart.llm.token_counts import count_tokens
from flightmart.llm.token_files import read_token_files, write_token_files
from flightmart.workspace import new_run_dir

# Phrases whose every place the licence report counts.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SHARDS = 8
# Documents with more tokens than this are marked.
TOKEN_LIMIT = 2048
# Of this many folds of documents, language identification never learns from
# the one that it is measured on.
FOLDS, HELD_OUT = 4, 2
# Sampling weights of documents that were judged good or bad; others have 1.
GOOD, BAD = 2.0, 0.5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all
    others, by inner product."""
    embeddings = read(spark, folder, "embeddings")
    return nearest(embeddings.where("vec_id % 20 = 0"), embeddings, neighbours=20)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences each document declares, and where the listed phrases stand."""
    found = licenses.find_licenses(read(spark, folder, "documents"), LICENSE_PHRASES)
    phrases = F.filter("detections", lambda d: d["phrase"])
    kept = F.filter("detections", lambda d: d["kept"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda d: d["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda d: d["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda d: d["confidence"])), F.lit(0.0)).alias("score"),
        "detections",
    )


def packed_batches(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Each document's length bucket, padded batch and place in it.

    Lengths are words, or tokens if a tokenizer's definition is given; the batches'
    budget is in the same unit."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    if tokenizer_file:
        length = "n_tokens"
        lengths = stored(count_tokens(documents, tokenizer_file), "token_counts")
    else:
        length = "n_words"
        lengths = documents.select("doc_id", mixing.words(F.col("text")).alias(length))
    return packing.pack(lengths, F.col(length), ["doc_id", length], name=length)


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), threshold=0.93)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot in it, and its shard if there were one
    shard more. Only ``doc_id`` decides the shard."""
    text = F.coalesce("text", F.lit(""))
    placed = read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard("doc_id", dict.fromkeys(range(SHARDS), 1.0)).alias("shard"),
        sharding.rendezvous_shard("doc_id", dict.fromkeys(range(SHARDS + 1), 1.0)).alias("grown_shard"),
    )
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page without its site's boilerplate."""
    pages = read(spark, folder, "pages").select("page_id", "url", line_dedup.html_lines(F.col("html")).alias("text"))
    # Written once: the texts are read twice, and parsing HTML costs most.
    return line_dedup.drop_boilerplate(stored(pages, "visible_text"), F.lower(F.try_parse_url("url", F.lit("HOST"))))


def judged(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """``documents`` with ``sampling_weight``, from the quality labels."""
    labels = (
        read(spark, folder, "labels")
        .where("quality is not null")
        .groupBy(F.col("doc_id").alias("_judged"))
        .agg(F.avg("quality").alias("_quality"))
    )
    weight = F.when(F.col("_quality") > 0.5, GOOD).when(F.col("_quality") < 0.5, BAD).otherwise(1.0)
    return (
        documents.join(labels.hint("merge"), F.col("doc_id") == F.col("_judged"), "left")
        .withColumn("sampling_weight", weight)
        .drop("_judged", "_quality")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document."""
    documents = read(spark, folder, "documents").select("doc_id", "source", mixing.words(F.col("text")).alias("size"))
    mixed = mixing.mix(
        judged(spark, folder, stored(documents, "sizes")), F.col("size"), quality=F.col("sampling_weight")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), words=3, percent=85)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the
    documents marked ``held_out``."""
    documents = read(spark, folder, "documents")
    held_out = language_id.in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    model = language_id.learn(documents.where(~held_out))
    return language_id.identify(documents, model).withColumn("held_out", held_out)


def token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Writes every document's token ids and returns what the files hold.

    ``tokenizer_folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_run_dir(spark, "tokens")
    write_token_files(read(spark, folder, "documents"), path, tokenizer)
    return read_token_files(spark, path)


def token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds ``TOKEN_LIMIT``.

    ``tokenizer_folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text"
    )
    return count_tokens(documents, tokenizer).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

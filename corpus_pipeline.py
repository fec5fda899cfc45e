"""From raw documents to packed training batches, in five stages.

Every stage takes the session, the documents its predecessor kept and the
folder of the input tables, and returns a DataFrame. Each result is written as
Parquet and read again, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import language_id, line_dedup, mixing, packing
from flightmart.llm.jobs import judged
from flightmart.llm.minhash_dedup import near_duplicates
from flightmart.llm.staging import stored
from flightmart.workspace import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or in none of the labelled languages."""
    return language_id.keep_known_languages(docs, language_id.learn(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the lines that a large share of a source's documents repeat.
    Documents without a source are a group of their own. ``n_chars`` follows
    the text where lines were dropped."""
    site = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    cleaned = line_dedup.drop_boilerplate(docs, site)
    length = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the
    smallest id. Ids may be null or repeat, so rows go by a key of their own."""
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed_documents")
    groups = near_duplicates(keyed, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    first = (
        groups.join(keyed.select("_row", "doc_id"), "_row")
        .groupBy("component_id")
        .agg(smallest.alias("first"))
        .select("first._row")
    )
    return keyed.join(first.hint("merge"), "_row", "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents until every source has its weight in words. A document
    that is taken several times becomes as many rows."""
    # Counted before the join, so that choosing documents moves no texts.
    counted = docs.withColumn("_words", mixing.words(F.col("text")))
    mixed = mixing.mix(judged(spark, sf_dir, counted), F.col("_words"), quality=F.col("sampling_weight"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.withColumn("_copy", copies).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's length bucket, batch and place."""
    return packing.pack(docs, mixing.words(F.col("text")), ["doc_id"], name="n_words")


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

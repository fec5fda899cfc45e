"""Table writers and the layout check for the declared curated target.

Writers go through Spark's data source API, so any installed format works
(Parquet by default) and every task writes its own files in parallel.

A target is a folder that holds one sub-folder per write under ``data`` and a
small table of finished writes, ``writes``. Every write puts its rows into a new
folder and names that folder in ``writes`` last, with one small file. Readers take
the folders named since the last replacement. So a write that stops at any point
leaves the target as it was, and readers never see half of one. One job at a time
may write to a target.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart import schemas
from flightmart.sources.tables import read_table_or_empty

# Finished writes of a target, in order.
WRITES = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("replaces", T.BooleanType()),
    ]
)


def _writes(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, posixpath.join(path, "writes"), WRITES)


def _write(df: DataFrame, path: str, replaces: bool, fmt: str, partition_by: list[str] | None, options: dict | None) -> str:
    folder = f"write={uuid.uuid4().hex}"
    writer = df.write.format(fmt).options(**(options or {}))
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    writer.save(posixpath.join(path, "data", folder))
    _finish(df.sparkSession, path, folder, replaces)
    return folder


def _finish(spark: SparkSession, path: str, folder: str, replaces: bool) -> None:
    """Makes a written folder part of the target."""
    last = _writes(spark, path).agg(F.max("number")).first()[0] or 0
    finished = spark.createDataFrame([(last + 1, folder, replaces)], WRITES).coalesce(1)
    finished.write.mode("append").parquet(posixpath.join(path, "writes"))


def table_overwrite(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> str:
    """Replaces the target at ``path`` so that it holds exactly ``df``, which
    may be read from the target itself. Returns the name of the written folder."""
    return _write(df, path, True, fmt, partition_by, options)


def table_append(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> str:
    """Adds the rows of ``df`` to the target at ``path``; nothing is
    deduplicated. Returns the name of the written folder."""
    return _write(df, path, False, fmt, partition_by, options)


def read_target(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", folder: str | None = None
) -> DataFrame:
    """The rows that the target at ``path`` holds now, or those of one of its
    writes. A target that was never written to is empty."""
    # One small row per write.
    writes = _writes(spark, path).orderBy("number").collect()
    start = max([i for i, write in enumerate(writes) if write["replaces"]], default=0)
    folders = [folder] if folder else [write["folder"] for write in writes[start:]]
    if not folders:
        return spark.createDataFrame([], schema)
    data = posixpath.join(path, "data")
    rows = spark.read.format(fmt).schema(schema).option("basePath", data).load([posixpath.join(data, f) for f in folders])
    return rows.select(*schema.fieldNames())


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of finished writes that the target no longer holds. They may be
    deleted once no reader that started before the last replacement runs."""
    writes = _writes(spark, path).orderBy("number").collect()
    start = max([i for i, write in enumerate(writes) if write["replaces"]], default=0)
    return [posixpath.join(path, "data", write["folder"]) for write in writes[:start]]


def conform_to_table(df: DataFrame, target: T.StructType = schemas.DECLARED_TARGET) -> DataFrame:
    """Fits rows to a declared table layout by column name, case ignored.

    Columns come out in the declared order with their values and types
    unchanged; undeclared columns are dropped. A missing declared column
    raises before anything can be written, since a silent NULL column would
    load wrong data.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [f.name for f in target.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    return df.select(*[df[by_lower[f.name.lower()]].alias(f.name) for f in target.fields])

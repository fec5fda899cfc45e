"""Fixed-schema readers for the Parquet tables the job consumes.

Each reader applies the declared schema instead of inferring one, so column
pruning and filter pushdown reach the Parquet scan and a drifted file fails
loudly. A missing path raises ``PATH_NOT_FOUND`` when the scan is declared,
before any write can happen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from flightmart import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads Parquet at ``path`` with ``schema`` applied, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def is_missing_path_error(error: Exception) -> bool:
    """True for the error Spark raises when a source path does not exist."""
    text = str(error)
    return isinstance(error, AnalysisException) and (
        "PATH_NOT_FOUND" in text or "Path does not exist" in text
    )


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` with ``schema``, or a typed empty table when
    nothing has been written there yet (for tables a job creates itself)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if is_missing_path_error(error):
            return spark.createDataFrame([], schema)
        raise


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FLIGHTS)


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.AIRLINES)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.AIRPORTS)


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LANDED_LINES)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LEDGER)


def read_failure_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FAILURE_LOG)

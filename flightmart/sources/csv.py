"""Delimited-text scans with a fixed schema, header skipped, fields bound by position.

These read landed CSV files directly from storage. Spark splits each file
into input partitions and parses on the executors, so the scan scales with
the number of files and bytes, not with the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from flightmart import schemas
from flightmart.functions import event_date
from flightmart.sources.tables import is_missing_path_error


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    sep: str = ",",
    quoting: bool = False,
) -> DataFrame:
    """Reads delimited text with a header line and the given schema.

    With ``quoting`` off, quote characters are ordinary text; with it on,
    double quotes delimit fields and two quotes inside stand for one.
    Fields bind to schema columns by position, whatever the header says.
    A field that does not parse as its column's type becomes NULL.
    """
    reader = spark.read.schema(schema).options(
        header=True,
        sep=sep,
        mode="PERMISSIVE",
        enforceSchema=True,
        inferSchema=False,
        encoding="UTF-8",
    )
    if quoting:
        reader = reader.options(quote='"', escape='"')
    else:
        reader = reader.option("quote", "")
    return reader.csv(path)


def load_airlines_csv(spark: SparkSession, path: str, quoting: bool = False) -> DataFrame:
    """The two-column carrier reference list."""
    return csv_scan(spark, path, schemas.AIRLINES, quoting=quoting)


def load_airports_csv(spark: SparkSession, path: str, quoting: bool = False) -> DataFrame:
    """The seven-column airport reference list; blank coordinates read as NULL."""
    return csv_scan(spark, path, schemas.AIRPORTS, quoting=quoting)


def load_flights_csv(spark: SparkSession, path: str, quoting: bool = False) -> DataFrame:
    """The 31-column flight fact with its derived ``event_date``."""
    return csv_scan(spark, path, schemas.FLIGHTS, quoting=quoting).withColumn(
        "event_date", event_date()
    )


def csv_scan_or_empty(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    allow_missing: bool = False,
    **options,
) -> DataFrame:
    """Like :func:`csv_scan`, but a source that cannot be opened may yield a
    typed empty table instead of raising, when ``allow_missing`` is set.

    Load jobs never pass ``allow_missing``: an empty stand-in must not
    replace a target.
    """
    try:
        return csv_scan(spark, path, schema, **options)
    except AnalysisException as error:
        if allow_missing and is_missing_path_error(error):
            return spark.createDataFrame([], schema)
        raise


# Data lines of one written file.
CHUNK_LINES = 100_000


def write_landed_files(lines: DataFrame, folder: str) -> None:
    """Writes landed lines back out as text files under a new ``folder``, for
    readers that take files.

    Each landed file is cut into chunks of at most ``CHUNK_LINES`` data lines, and
    every chunk becomes one file that starts with a copy of the landed file's header
    line. A reader that skips the first line thus reads every data line once, and no
    task holds more than one chunk.
    """
    data = lines.where(F.col("line_no") > 1).withColumn("chunk", F.floor((F.col("line_no") - 2) / CHUNK_LINES))
    headers = lines.where(F.col("line_no") == 1).select("file_path", "line")
    heads = (
        data.select("file_path", "chunk")
        .distinct()
        .join(headers, "file_path", "left")
        .select(
            "file_path",
            "chunk",
            F.lit(0).cast("long").alias("line_no"),
            F.coalesce("line", F.lit(",".join(schemas.FLIGHT_COLUMNS))).alias("line"),
        )
    )
    (
        heads.unionByName(data.select("file_path", "chunk", "line_no", "line"))
        .repartition("file_path", "chunk")
        .sortWithinPartitions("file_path", "chunk", "line_no")
        .select("file_path", "chunk", "line")
        .write.partitionBy("file_path", "chunk")
        .text(folder)
    )

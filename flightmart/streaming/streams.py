"""Streaming ingest, curation and running counts.

* Landed lines and flights are read with ``readStream`` from Parquet files;
  each trigger takes the files that arrived since the last one.
* Stateless jobs (feed ingest, curation) append to a Parquet file sink,
  whose commit log makes every micro-batch land exactly once, also when a
  batch is replayed after a restart.
* Running counts keep their groups in the checkpointed state store. Each
  trigger emits only the groups it changed (update mode), and
  ``foreachBatch`` stores them as a version of their own. A group's newest
  version is its current count. Nothing that an earlier trigger wrote is
  touched, so a stop in the middle of a write loses nothing, and a replayed
  trigger writes its own version again.
* The watermarked daily count closes each day once the event-time
  watermark passes it, emits it once, and drops rows that arrive later.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightmart import schemas
from flightmart.functions import is_delayed
from flightmart.plans import reports
from flightmart.plans.curate import curate_flights
from flightmart.sources.feed import flight_feed_scan
from flightmart.sources.tables import read_table_or_empty


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files arriving in folder ``path``, or
    in whatever files and folders a glob ``path`` matches."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def append_to_table(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Appends every micro-batch of ``stream`` to the Parquet table at
    ``table`` exactly once, tracking progress in ``checkpoint``."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def store_changed_groups(changed: DataFrame, folder: str, version: int) -> None:
    """Stores the groups a trigger changed as version ``version`` of the
    report in ``folder``, replacing only what an earlier try of it left."""
    changed.write.mode("overwrite").parquet(posixpath.join(folder, f"version={version}"))


def newest_groups(spark: SparkSession, folder: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The report in ``folder``: each group's newest stored version."""
    stored = read_table_or_empty(
        spark, folder, T.StructType([*schema.fields, T.StructField("version", T.LongType())])
    )
    counts = [c for c in schema.fieldNames() if c not in keys]
    newest = F.max_by(F.struct(*counts), "version").alias("_newest")
    return stored.groupBy(*keys).agg(newest).select(*keys, "_newest.*").select(*schema.fieldNames())


def publish_changes(
    stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps a streaming aggregate's result in ``folder``; each trigger
    writes only the groups it changed (see :func:`newest_groups`)."""
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, version: store_changed_groups(batch, folder, version))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


# --- stream transformations ---------------------------------------------------


def ingest_feed(lines: DataFrame) -> DataFrame:
    """Typed flight rows from a stream of landed lines. Headers are known by
    ``line_no = 1``, so batch boundaries do not change the rows."""
    return flight_feed_scan(lines)


def curate_stream(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Curated rows of a flight stream, joined to the static reference lists."""
    return curate_flights(flights, airlines, airports)


def monthly_counts(curated: DataFrame) -> DataFrame:
    """Running monthly flight counts, kept as streaming state."""
    return reports.monthly_flights(curated)


def daily_delay_counts(curated: DataFrame) -> DataFrame:
    """Running flights and delayed flights per day and carrier; every row
    counts however late it arrives, undated rows are left out."""
    return (
        curated.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "airline_name")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_delayed()).alias("delayed"))
    )


def watermarked_daily_counts(curated: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Flights per day and carrier, each day closed and emitted once the
    event-time watermark (latest date seen less ``lateness``) passes its
    end; rows for a closed day are dropped. The state holds open days only.

    Spark drops a row as late against the watermark the previous
    micro-batch ended with, so a row counts as too late once the watermark
    passed its day at least one batch before the row arrived."""
    # Windows of a day start at midnight UTC, so days must too, whatever the session's zone.
    midnight = F.timestamp_seconds(F.unix_date("event_date").cast("long") * 86_400)
    timed = curated.where(F.col("event_date").isNotNull()).withColumn("event_time", midnight)
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"), "airline_name")
        .agg(F.count(F.lit(1)).alias("flights"))
        .select(
            F.date_from_unix_date((F.unix_seconds("window.start") / 86_400).cast("int")).alias("event_date"),
            "airline_name",
            "flights",
        )
    )


# --- runnable stream jobs ------------------------------------------------------


def _paths(root: str) -> tuple[str, str]:
    return posixpath.join(root, "table"), posixpath.join(root, "checkpoint")


def run_feed_ingest(spark: SparkSession, lines_path: str, root: str, **options) -> DataFrame:
    """Streams landed lines from ``lines_path`` into a typed flights table
    under ``root`` and returns the table."""
    table, checkpoint = _paths(root)
    stream = ingest_feed(read_stream(spark, lines_path, schemas.LANDED_LINES, **options))
    append_to_table(stream, table, checkpoint).awaitTermination()
    return spark.read.schema(schemas.FEED_ROWS).parquet(table)


def run_curate(
    spark: SparkSession,
    flights_path: str,
    airlines: DataFrame,
    airports: DataFrame,
    root: str,
    **options,
) -> DataFrame:
    """Streams flights from ``flights_path`` into a curated table under
    ``root`` and returns the table."""
    table, checkpoint = _paths(root)
    flights = read_stream(spark, flights_path, schemas.FLIGHTS, **options)
    append_to_table(curate_stream(flights, airlines, airports), table, checkpoint).awaitTermination()
    return spark.read.schema(schemas.CURATED).parquet(table)


MONTHLY_COUNTS = T.StructType(
    [
        T.StructField("flight_count", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("airline_name", T.StringType()),
        T.StructField("origin_airport_name", T.StringType()),
    ]
)
MONTHLY_KEYS = ["year", "month", "airline_name", "origin_airport_name"]
DAILY_DELAYS = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("airline_name", T.StringType()),
        T.StructField("flights", T.LongType()),
        T.StructField("delayed", T.LongType()),
    ]
)
WATERMARKED_DAILY = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("airline_name", T.StringType()),
        T.StructField("flights", T.LongType()),
    ]
)


def _run_report(spark, flights_path, airlines, airports, root, aggregate, schema, keys, **options):
    table, checkpoint = _paths(root)
    flights = read_stream(spark, flights_path, schemas.FLIGHTS, **options)
    stream = aggregate(curate_stream(flights, airlines, airports))
    publish_changes(stream, table, checkpoint).awaitTermination()
    return newest_groups(spark, table, keys, schema)


def run_monthly_counts(spark, flights_path, airlines, airports, root, **options) -> DataFrame:
    """Streams flights into the running monthly report and returns it."""
    return _run_report(
        spark, flights_path, airlines, airports, root, monthly_counts, MONTHLY_COUNTS, MONTHLY_KEYS, **options
    )


def run_daily_delays(spark, flights_path, airlines, airports, root, **options) -> DataFrame:
    """Streams flights into running daily delay counts and returns them."""
    return _run_report(
        spark, flights_path, airlines, airports, root, daily_delay_counts, DAILY_DELAYS,
        ["event_date", "airline_name"], **options,
    )


def run_watermarked_daily_counts(
    spark, flights_path, airlines, airports, root, lateness: str = "2 days", **options
) -> DataFrame:
    """Streams flights into closed daily counts (append mode) and returns the
    days closed so far."""
    table, checkpoint = _paths(root)
    flights = read_stream(spark, flights_path, schemas.FLIGHTS, **options)
    stream = watermarked_daily_counts(curate_stream(flights, airlines, airports), lateness)
    append_to_table(stream, table, checkpoint).awaitTermination()
    return spark.read.schema(WATERMARKED_DAILY).parquet(table)


# DuckDB statement giving the final daily delay counts over whole tables.
DAILY_DELAYS_SQL = reports.over_curated(
    "SELECT event_date, airline_name, CAST(count(*) AS BIGINT) AS flights, "
    "CAST(count(*) FILTER (WHERE total_delay > 0) AS BIGINT) AS delayed FROM curated "
    "WHERE event_date IS NOT NULL GROUP BY event_date, airline_name"
)

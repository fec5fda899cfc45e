"""Query scans: run query text over loaded tables, or let a database run it.

Report readers send SQL text. Spark parses and optimises it like any
DataFrame plan, so filters and column pruning still reach the scans of the
registered tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_query_scan(
    spark: SparkSession, query: str, tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The result of ``query`` over the session catalog, with ``tables``
    first registered as temporary views under their names."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The result of ``query`` as the database at ``url`` evaluates it.

    Spark wraps the query as a subquery, so further filters and column
    choices are pushed into the database too. Given a numeric partition
    column and its bounds, the read is split into ``num_partitions``
    parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) AS q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions or 1))
        .load()
    )

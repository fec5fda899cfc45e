"""Dense, deterministic id assignment without funnelling rows into one task.

A global ``row_number()`` window would move every row into a single
partition. Instead rows are range-partitioned by the ordering columns,
numbered within each partition, and shifted by the row counts of the
partitions before them; only one count per partition reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.workspace import shared_dir


def assign_ids(
    df: DataFrame,
    order_by: list[str | Column],
    start: int,
    id_column: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``id_column`` numbering rows ``start + 1, start + 2, ...`` in
    ``order_by`` order.

    ``start`` is typically the current maximum id of the table the rows
    join. The order columns should identify rows uniquely for the numbering
    to repeat exactly on a rerun.

    The partitioned rows are checkpointed before they are counted. Range
    bounds come from a sample, so partitioning twice, once for the counts and
    once for the rows, could give an id to two rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    base = F.lit(int(start)).cast("long")
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    )
    sizes = within.groupBy("_part").agg(F.max("_pos").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        within.join(F.broadcast(offsets), "_part")
        .withColumn(id_column, (base + F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_part", "_pos", "_offset")
    )

"""Helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.columns import landing_order
from ladderflow.session import cut

def latest_run_per_snapshot(payloads: DataFrame) -> DataFrame:
    """Per ``as_of``, the run of the row that landed last (ties: the larger ``run_id``)."""
    return (payloads.groupBy("as_of")
            .agg(F.max_by("run_id", landing_order("landed_at", "run_id")).alias("run_id")))


def row_positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` without moving them all into one task.

    Rows are range-partitioned on the order (which should end in a unique
    column, so equal leading values can still be split), numbered inside each
    partition, and shifted by the row counts of the partitions before them.
    The partitioned rows are cut into the shared checkpoint folder first, so
    both uses see the same partitions.
    """
    spark = df.sparkSession
    n = max(1, spark.sparkContext.defaultParallelism)
    parts = cut(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count.
    offsets = (parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (parts.join(F.broadcast(offsets), "_part")
            .withColumn(name, (local + F.col("_offset")).cast("int"))
            .drop("_part", "_offset"))

"""Prefix sums over a global ordering, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsdock.sources.scratch import materialize


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add a column per keyword argument with the exclusive prefix sum of its expression, ordered by `order_by`.

    Rows are range-partitioned, summed within each partition, and offset by the totals of the preceding partitions. The
    partitions are materialized first, because Spark samples the data to choose range boundaries and a recomputation
    could choose different ones. The offsets table has one row per shuffle partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )

    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in value_cols.items()))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(offset_window), F.lit(0))
                for name in value_cols
            }
        )
    )

    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.col(name) + F.coalesce(F.sum(value).over(local_window), F.lit(0))
        for name, value in value_cols.items()
    }
    return (
        partitioned.join(partition_offsets, "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )

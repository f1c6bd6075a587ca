"""Group aggregates and ordered scans that stay parallel under data skew.

A window function processes each group in a single task. That is optimal for almost all batches, sessions and products,
but does not scale to a bot session with a billion requests. `Groups` therefore detects hot groups first and uses plain
windows for the rest. Hot groups are range-partitioned into slices that are scanned in parallel, each starting from the
aggregate of the preceding slices. Both strategies produce the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from partsdock.sources.scratch import materialize

# A group is hot if it exceeds the average rows per task, clamped to these bounds. The setting overrides this threshold.
HOT_ROWS_SETTING = "spark.partsdock.hotGroupRows"
MIN_HOT_ROWS, MAX_HOT_ROWS = 50_000, 500_000

# Tables with one row per hot group are broadcast up to this many groups, and shuffled otherwise.
MAX_BROADCAST_GROUPS = 100_000

# Fan-in of the prefix scan: the number of values combined in one step.
SCAN_FAN = 1024


class Aggregator(NamedTuple):
    """An associative aggregation of `value` over consecutive rows.

    `running` computes it over a window. `of_slice` computes a partial aggregate for one slice, and may use `last_by` to
    get the slice's last non-null value. `merge` combines two partial aggregates, the one farther from the current row
    first.
    """

    value: Column
    running: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, Callable[[Column], Column]], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> Aggregator:
    """Return a sum aggregator that yields 0 when there are no rows."""
    return Aggregator(
        value,
        running=lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0)),
        of_slice=lambda value, last_by: F.sum(value),
        merge=lambda acc, x: acc + x,
    )


def max_aggregator(value: Column) -> Aggregator:
    return Aggregator(
        value,
        running=lambda value, window: F.max(value).over(window),
        of_slice=lambda value, last_by: F.max(value),
        merge=F.greatest,
    )


def nearest_non_null_aggregator(value: Column) -> Aggregator:
    """Return an aggregator that selects the non-null value closest to the current row."""
    return Aggregator(
        value,
        running=lambda value, window: F.last(value, ignorenulls=True).over(window),
        of_slice=lambda value, last_by: last_by(value),
        merge=lambda acc, x: F.coalesce(x, acc),
    )


@dataclass(frozen=True)
class Timeline:
    """Computes running aggregates within each group, in either direction. The sort key must be unique and non-null."""

    groups: "Groups"
    order: Sequence[str]
    sliced: bool = False

    def before(self, df: DataFrame, **aggregators: Aggregator) -> DataFrame:
        """Add one column per aggregator, computed over the group's preceding rows, excluding the current row."""
        return self._scan(df, aggregators, F.asc, F.max_by)

    def after(self, df: DataFrame, **aggregators: Aggregator) -> DataFrame:
        """Add one column per aggregator, computed over the group's following rows, excluding the current row."""
        return self._scan(df, aggregators, F.desc, F.min_by)

    def _scan(
        self,
        df: DataFrame,
        aggregators: dict[str, Aggregator],
        direction: Callable,
        select_last: Callable,
    ) -> DataFrame:
        def build_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
            return (
                Window.partitionBy(*keys)
                .orderBy(*map(direction, order))
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        local_window = build_window(
            ("_group", "_slice") if self.sliced else self.groups.keys, self.order
        )
        local_aggs = {
            name: agg.running(agg.value, local_window)
            for name, agg in aggregators.items()
        }
        if not self.sliced:
            return df.withColumns(local_aggs)

        def last_by(value: Column) -> Column:
            return select_last(value, F.when(value.isNotNull(), F.struct(*self.order)))

        # Slices are ranges, so the number of partial aggregates is at most hot groups plus shuffle partitions.
        cross_slice_window = build_window(["_group"], ["_slice"])
        slice_aggs_df = (
            df.groupBy("_group", "_slice")
            .agg(
                *(
                    agg.of_slice(agg.value, last_by).alias(name)
                    for name, agg in aggregators.items()
                )
            )
            .withColumns(
                {
                    name: agg.running(F.col(name), cross_slice_window)
                    for name, agg in aggregators.items()
                }
            )
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return materialize(
            df.join(slice_aggs_df.hint(self.groups.join_hint), ["_group", "_slice"])
            .repartitionById(num_partitions, "_slice")
            .select(
                *df.columns,
                *(
                    agg.merge(F.col(name), local_aggs[name]).alias(name)
                    for name, agg in aggregators.items()
                ),
            )
        )


@dataclass(frozen=True)
class Groups:
    """Grouping keys, plus an optional table with the `_hash` of each hot group (one too large for a single task)."""

    keys: tuple[str, ...]
    hot: DataFrame | None = None
    join_hint: str = "broadcast"

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Groups":
        """Detect hot groups by counting rows per key. Triggers a Spark job that reads only the key columns."""
        conf = df.sparkSession.conf
        configured_threshold = conf.get(HOT_ROWS_SETTING, None)
        threshold = int(configured_threshold or MIN_HOT_ROWS)
        counts_df = df.groupBy(F.xxhash64(*keys).alias("_hash")).count()
        max_count = max(
            (row["count"] for row in counts_df.orderBy(F.desc("count")).take(1)),
            default=0,
        )
        if max_count > threshold and not configured_threshold:
            rows_per_partition = df.count() // int(
                conf.get("spark.sql.shuffle.partitions")
            )
            threshold = max(threshold, min(rows_per_partition, MAX_HOT_ROWS))
        if max_count <= threshold:
            return cls(keys)
        hot_keys_df = materialize(
            counts_df.filter(F.col("count") > threshold).select("_hash")
        )
        return cls(
            keys,
            hot_keys_df,
            "broadcast" if hot_keys_df.count() <= MAX_BROADCAST_GROUPS else "rebalance",
        )

    def refined(self, df: DataFrame, *extra_keys: str) -> "Groups":
        """Group the same rows by additional keys. Skips counting if no group is hot, since no subgroup can be."""
        return (
            Groups((*self.keys, *extra_keys))
            if self.hot is None
            else Groups.of(df, *self.keys, *extra_keys)
        )

    def with_heat(self, df: DataFrame) -> DataFrame:
        """Add an `is_hot` column that flags rows in hot groups."""
        if self.hot is None:
            return df.withColumn("is_hot", F.lit(False))
        joined_df = df.join(
            self.hot.hint(self.join_hint),
            F.xxhash64(*self.keys) == F.col("_hash"),
            "left",
        )
        return joined_df.withColumn("is_hot", F.col("_hash").isNotNull()).drop("_hash")

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row. Each must be a single aggregate call, such as `F.min(x)`."""
        window_aggs = {
            name: aggregate.over(Window.partitionBy(*self.keys))
            for name, aggregate in aggregates.items()
        }
        if self.hot is None:
            return df.withColumns(window_aggs)
        regular_df, hot_df = self._split(df)
        totals_df = hot_df.groupBy("_group").agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        hot_df = hot_df.join(totals_df.hint(self.join_hint), "_group").drop("_group")
        return materialize(regular_df.withColumns(window_aggs).unionByName(hot_df))

    def in_order(
        self,
        df: DataFrame,
        order: Sequence[str],
        transform: Callable[[DataFrame, Timeline], DataFrame],
    ) -> DataFrame:
        """Apply `transform` with a `Timeline` that sorts each group by `order`. It may add columns and drop rows."""
        if self.hot is None:
            return transform(df, Timeline(self, order))
        regular_df, hot_df = self._split(df)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = hot_df.repartitionByRange(num_partitions, *self.keys, *order)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        hot_df = transform(sliced_df, Timeline(self, order, sliced=True)).drop(
            "_group", "_slice"
        )
        return materialize(
            transform(regular_df, Timeline(self, order)).unionByName(hot_df)
        )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        flagged_df = self.with_heat(df)
        hot_df = (
            flagged_df.filter(F.col("is_hot"))
            .drop("is_hot")
            .withColumn("_group", F.struct(*self.keys))
        )
        return flagged_df.filter(~F.col("is_hot")).drop("is_hot"), hot_df


def prefix_scan(
    df: DataFrame, keys: Sequence[str], combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute an exclusive prefix scan with an associative `combine`, for aggregations that have no window function.

    `df` must be materialized and contain `keys`, a zero-based `place` that is unique within its group, and a `value`.
    Adds `before`: the group's preceding values combined in order, or null if there are none. Blocks of rows are reduced
    in parallel, the block totals are scanned recursively, and each block is then scanned starting from its prefix.
    """

    def accumulate(acc: Column, value: Column) -> Column:
        return F.when(acc.isNull(), value).otherwise(combine(acc, value))

    typed_null = F.lit(None).cast(df.schema["value"].dataType.simpleString())
    sorted_items = F.sort_array(F.collect_list(F.struct("place", "value"))).alias(
        "items"
    )
    blocks_df = df.groupBy(
        *keys, F.floor(F.col("place") / SCAN_FAN).alias("place")
    ).agg(sorted_items)
    if df.filter(F.col("place") >= SCAN_FAN).isEmpty():
        blocks_df = blocks_df.withColumn("before", typed_null)
    else:
        totals_df = materialize(
            blocks_df.select(
                *keys,
                "place",
                F.aggregate("items.value", typed_null, accumulate).alias("value"),
            )
        )
        blocks_df = blocks_df.join(
            prefix_scan(totals_df, keys, combine), [*keys, "place"]
        )
    prefixes = F.aggregate(
        "items.value",
        F.array("before"),
        lambda acc, value: F.array_append(
            acc, accumulate(F.element_at(acc, -1), value)
        ),
    )
    items = F.zip_with(
        "items", prefixes, lambda item, prefix: item.withField("before", prefix)
    )
    return blocks_df.select(*keys, F.inline(F.array_compact(items)))

"""Tests that skew handling matches plain window results and distributes hot groups across tasks."""

import pytest
from pyspark.sql import functions as F

from partsdock import groups
from partsdock.groups import (
    HOT_ROWS_SETTING,
    Groups,
    max_aggregator,
    nearest_non_null_aggregator,
    total,
)
from tests.support import bag


@pytest.fixture(scope="module")
def rows(spark):
    row_id = F.col("id")
    return spark.range(3000).select(
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 3 == 2, (row_id % 100).cast("string"))
        .alias("key"),
        F.floor(row_id * 7919 % 3001 / 500).alias("day"),
        row_id,
        F.when(row_id % 401 == 0, F.hash(row_id)).alias("rare"),
    )


def both_ways(rows, timeline):
    sparse_col = F.col("rare")
    aggregators = {
        "sum": total(sparse_col),
        "count": total(F.lit(1)),
        "max": max_aggregator(sparse_col),
        "near": nearest_non_null_aggregator(sparse_col),
    }
    with_preceding_df = timeline.before(
        rows, **{f"{name}_before": agg for name, agg in aggregators.items()}
    )
    return timeline.after(
        with_preceding_df.filter(F.col("count_before") % 5 != 1),
        **{f"{name}_after": agg for name, agg in aggregators.items()},
    )


def test_sliced_groups_match_plain_windows(rows, configured):
    with configured({HOT_ROWS_SETTING: 100}):
        skew_aware = Groups.of(rows, "key")
        baseline = Groups(("key",))
    assert skew_aware.hot.count() == 2
    assert bag(skew_aware.in_order(rows, ["day", "id"], both_ways)) == bag(
        baseline.in_order(rows, ["day", "id"], both_ways)
    )
    aggregates = {"low": F.min(F.struct("rare", "id")), "size": F.count("*")}
    assert bag(skew_aware.with_totals(rows, **aggregates)) == bag(
        baseline.with_totals(rows, **aggregates)
    )


def test_group_is_hot_only_if_it_would_cause_a_straggler_task(spark):
    digit = F.col("id") % 10
    assert Groups.of(spark.range(30_000).withColumn("key", F.lit(0)), "key").hot is None
    assert Groups.of(spark.range(1_000_000).withColumn("key", digit), "key").hot is None
    assert (
        Groups.of(
            spark.range(1_000_000).withColumn("key", F.greatest(digit, F.lit(2))), "key"
        ).hot.count()
        == 1
    )


def test_splits_hot_groups_when_count_exceeds_broadcast_limit(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_GROUPS", 100)
    pairs_df = spark.range(24_000).withColumn("key", F.col("id") % 12_000)
    with configured({HOT_ROWS_SETTING: 1}):
        skew_aware = Groups.of(pairs_df, "key")
    counts_df = skew_aware.in_order(
        pairs_df,
        ["id"],
        lambda rows, timeline: timeline.before(rows, earlier=total(F.lit(1))),
    )
    assert (skew_aware.hot.count(), skew_aware.join_hint) == (12_000, "rebalance")
    assert bag(counts_df.select("id", "earlier")) == bag(
        (row_id, row_id // 12_000) for row_id in range(24_000)
    )


def test_splits_hot_groups_into_small_slices(rows, configured):
    slice_sizes = []

    def record_slice_sizes(df, timeline):
        if timeline.sliced:
            slice_sizes.extend(
                row["count"] for row in df.groupBy("_group", "_slice").count().collect()
            )
        return df

    with configured({HOT_ROWS_SETTING: 100}):
        Groups.of(rows, "key").in_order(rows, ["day", "id"], record_slice_sizes)
    assert sum(slice_sizes) == 2000
    assert max(slice_sizes) < 350


def test_rebalanced_aggregate_enables_aqe_skew_join(spark, configured):
    row_id = F.col("id")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.when(row_id % 3 == 0, row_id).otherwise(0).alias("key"),
        F.md5(row_id.cast("string")).alias("payload"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(skew_join_conf):
        joined_df = skewed_df.join(
            skewed_df.groupBy("key").count().hint("rebalance"), "key", "left"
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

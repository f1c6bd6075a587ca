"""Pricing review queries over the stored Pricing table. Null and '' are treated as equivalent throughout."""

import math
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import (
    MONEY_TYPE,
    PLAIN_NUMBER_PATTERN,
    matches,
    proper_date,
    to_double,
)
from partsdock.groups import (
    Groups,
    Timeline,
    max_aggregator,
    nearest_non_null_aggregator,
    total,
)
from partsdock.model import DATE_COLUMNS, PRICE_LINE_KEY, PRODUCT_KEY
from partsdock.sources.scratch import materialize, scratch_space

# Bin sizes in days for the range join on offer periods. The largest exceeds any possible period.
BLOCK_DAYS = (16, 256, 4096, 2**22)
# Sentinel upper bound for open-ended tiers, greater than any 12-digit quantity.
NO_UPPER_BOUND = 10**12


def with_amounts(prices: DataFrame) -> DataFrame:
    """Keep rows whose `pricing_amount` is a plain number, parse it as `amount` and fill null strings with ''."""
    numeric_prices = prices.filter(
        matches("pricing_amount", PLAIN_NUMBER_PATTERN)
    ).fillna("")
    return numeric_prices.withColumn(
        "amount", F.col("pricing_amount").try_cast(MONEY_TYPE)
    )


def effective_prices(
    spark: SparkSession, source: str, day: date = date(2025, 3, 1)
) -> DataFrame:
    """Return the regular price per product, level and tier as of `day`, with the lowest active promo price."""
    prices = with_amounts(
        spark.read.schema(schemas.STORED_PRICES).parquet(
            f"{source}/stored_prices.parquet"
        )
    )
    as_of_date = F.lit(day.isoformat()).cast("date")
    not_deleted = F.col("pricing_change_type") != "D"
    offer_key = [*PRODUCT_KEY, "pricing_type", "currency"]

    regular_prices = (
        prices.withColumn("effective_date", proper_date(F.col("effective_date")))
        .filter(F.col("effective_date") <= as_of_date)
        .groupBy(*offer_key, "tier_min_qty")
        .agg(
            F.max(
                F.struct(
                    "effective_date",
                    "submission_id",
                    "pos",
                    "amount",
                    not_deleted.alias("stands"),
                )
            ).alias("last")
        )
        .filter(F.col("last.stands"))
    )
    is_active = as_of_date.between(
        proper_date(F.col("start_date")), proper_date(F.col("end_date"))
    )
    promotions = (
        prices.filter(
            (F.col("pricing_method") == "Promo Pricing") & not_deleted & is_active
        )
        .groupBy(*offer_key)
        .agg(F.min("amount").alias("promo_price"))
    )
    return regular_prices.join(promotions.hint("rebalance"), offer_key, "left").select(
        *offer_key,
        "tier_min_qty",
        "last.submission_id",
        "last.effective_date",
        F.col("last.amount").alias("regular_price"),
        "promo_price",
    )


def price_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return prices that changed since the vendor's previous submission of the same price line."""
    prices = with_amounts(
        spark.read.schema(schemas.STORED_PRICES).parquet(
            f"{source}/stored_prices.parquet"
        )
    )
    non_deleted_prices = prices.filter(F.col("pricing_change_type") != "D")
    last_per_submission = non_deleted_prices.groupBy(
        *PRICE_LINE_KEY, "submission_id"
    ).agg(F.max("pos").alias("pos"), F.max_by("amount", "pos").alias("amount"))
    with_previous = Groups.of(non_deleted_prices, *PRICE_LINE_KEY).in_order(
        last_per_submission,
        ["submission_id"],
        lambda df, timeline: timeline.before(
            df, old=nearest_non_null_aggregator(F.struct("submission_id", "amount"))
        ),
    )
    old_amount = F.col("old.amount")
    new_amount = F.col("amount")
    return with_previous.filter(new_amount != old_amount).select(
        "submission_id",
        "pos",
        *PRODUCT_KEY,
        F.col("old.submission_id").alias("previous_submission_id"),
        old_amount.alias("old_amount"),
        new_amount.alias("new_amount"),
        F.try_divide(
            (new_amount - old_amount).cast("double"), old_amount.cast("double")
        ).alias("change_ratio"),
    )


def overlapping_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return pairs of promos, quotes or tenders with overlapping dates and the same product, method, type and currency.

    Two periods overlap if the later start date falls within the other period. This is a binned range join: each period
    is assigned to the one or two bins it spans at the smallest bin size that fits, and each start date to one bin of
    every size. Only offers close in time are compared, regardless of the length of the history or of a period.
    """
    prices = spark.read.schema(schemas.STORED_PRICES).parquet(
        f"{source}/stored_prices.parquet"
    )
    offer_key = [*PRODUCT_KEY, "pricing_method", "pricing_type", "currency"]
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    row_id = F.col("place")
    later = F.col("later")

    def get_date_bin(day: Column, bin_size: Column) -> Column:
        return F.struct(bin_size.alias("days"), F.floor(day / bin_size).alias("number"))

    period_bin_size = F.coalesce(
        *(F.when(last_day - first_day < days, days) for days in BLOCK_DAYS)
    )
    period_bins = F.array_distinct(
        F.array(
            get_date_bin(first_day, period_bin_size),
            get_date_bin(last_day, period_bin_size),
        )
    )
    # Salt hot keys to reduce skew: each start date gets one salt, and each period is replicated across all salts.
    num_salts = F.when(
        F.col("is_hot"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    ).otherwise(1)

    with scratch_space():
        offers = materialize(
            prices.filter(
                (F.col("start_date") != "")
                & ~F.col("pricing_change_type").eqNullSafe("D")
            )
            .fillna("")
            .select(
                *offer_key,
                F.unix_date(proper_date(F.col("start_date"))).alias("first_day"),
                F.unix_date(proper_date(F.col("end_date"))).alias("last_day"),
                F.struct("submission_id", "pos").alias("place"),
            )
            .filter(first_day <= last_day)
            .distinct()
        )
        offers = Groups.of(offers, *offer_key).with_heat(offers)
        periods = offers.withColumn("block", F.explode(period_bins))
        periods = periods.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        starts = offers.select(
            *offer_key,
            F.explode(
                F.array(*(get_date_bin(first_day, F.lit(days)) for days in BLOCK_DAYS))
            ).alias("block"),
            F.pmod(F.hash(row_id), num_salts).alias("lane"),
            F.struct(first_day, last_day, row_id).alias("later"),
        )
        min_row_id = F.least(row_id, later["place"])
        max_row_id = F.greatest(row_id, later["place"])
        pairs = (
            periods.join(starts, [*offer_key, "block", "lane"])
            .filter(later["first_day"].between(first_day, last_day))
            .filter((first_day < later["first_day"]) | (row_id < later["place"]))
            .select(
                min_row_id["submission_id"].alias("submission_id"),
                min_row_id["pos"].alias("pos"),
                max_row_id["submission_id"].alias("other_submission_id"),
                max_row_id["pos"].alias("other_pos"),
                *PRODUCT_KEY,
                F.date_from_unix_date(later["first_day"]).alias("overlap_start"),
                (F.least(last_day, later["last_day"]) - later["first_day"] + 1).alias(
                    "overlap_days"
                ),
            )
        )
        return materialize(pairs, keep=True)


def implausible_prices(spark: SparkSession, source: str) -> DataFrame:
    """Flag implausible prices that pass validation, which only requires numbers and compares dates as strings."""
    prices = spark.read.schema(schemas.STORED_PRICES).parquet(
        f"{source}/stored_prices.parquet"
    )
    amount_columns = ("pricing_amount", "list_price", "jobber_price", "core_cost")
    amounts = list(map(F.col, amount_columns))
    dates = list(map(F.col, DATE_COLUMNS))
    net, list_price, jobber, _ = amounts
    # Spark treats NaN as greater than any number, so exclude it from the list price comparisons.
    checks = {
        "not_finite": reduce(or_, (F.abs(amount) >= math.inf for amount in amounts)),
        "negative": reduce(or_, (amount < 0 for amount in amounts)),
        "zero_amount": net == 0,
        "net_above_list": ~F.isnan(net) & (net > list_price),
        "jobber_above_list": ~F.isnan(jobber) & (jobber > list_price),
        "improper_date": reduce(
            or_,
            ((date_col != "") & proper_date(date_col).isNull() for date_col in dates),
        ),
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, finding) for finding, condition in checks.items()))
    )
    parsed_prices = prices.withColumns(
        {name: to_double(name) for name in amount_columns}
    )
    return parsed_prices.select(
        "submission_id", "pos", *PRODUCT_KEY, F.explode(findings).alias("finding")
    ).distinct()


def tier_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Flag quantity tiers within a submission that are inverted, overlap earlier tiers or leave a gap after them."""
    prices = spark.read.schema(schemas.STORED_PRICES).parquet(
        f"{source}/stored_prices.parquet"
    )
    group_key = ["submission_id", "pricing_method", "pricing_type", "currency"]
    tiers = (
        prices.fillna("")
        .filter(
            matches("tier_min_qty", "[0-9]{1,12}")
            & matches("tier_max_qty", "[0-9]{0,12}")
        )
        .withColumn("tier_min", F.col("tier_min_qty").try_cast("long"))
        .withColumn("tier_max", F.nullif("tier_max_qty", F.lit("")).try_cast("long"))
        .select(*group_key, "pos", *PRODUCT_KEY, "tier_min", "tier_max")
    )

    lower = F.col("tier_min")
    upper = F.coalesce("tier_max", F.lit(NO_UPPER_BOUND))
    prior_max = F.col("reach")
    with_prior_max = Groups.of(tiers, *group_key).in_order(
        tiers.distinct(),
        ["tier_min", "pos"],
        lambda df, timeline: timeline.before(
            df, reach=max_aggregator(F.when(lower <= upper, upper))
        ),
    )
    finding = (
        F.when(upper < lower, "inverted")
        .when(lower <= prior_max, "overlap")
        .when(lower > prior_max + 1, "gap")
    )
    findings = with_prior_max.select(
        "submission_id",
        "pos",
        *PRODUCT_KEY,
        finding.alias("finding"),
        "tier_min",
        "tier_max",
    )
    return findings.filter(F.col("finding").isNotNull())


def price_outliers(
    spark: SparkSession, source: str, factor: int = 5, min_peers: int = 10
) -> DataFrame:
    """Flag prices more than `factor` times above or below the exact lower median of their commodity class.

    The median is computed from cumulative counts of distinct amounts to avoid collecting a class into one partition.
    """
    prices = with_amounts(
        spark.read.schema(schemas.STORED_PRICES).parquet(
            f"{source}/stored_prices.parquet"
        )
    )
    items = spark.read.schema(schemas.STORED_ITEMS).parquet(
        f"{source}/stored_items.parquet"
    )
    peer_key = ["unspsc", "currency", "pricing_type"]
    amount = F.col("amount")
    median = F.col("peer_median")
    count_below = F.col("cheaper")
    count_equal = F.col("count")
    count_above = F.col("dearer")

    def add_cumulative_counts(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.after(
            timeline.before(df, cheaper=total(count_equal)), dearer=total(count_equal)
        )

    with scratch_space():
        classified_prices = materialize(
            prices.filter(amount > 0)
            .select(
                "submission_id", "pos", *PRODUCT_KEY, "currency", "pricing_type", amount
            )
            .distinct()
            .join(
                items.filter(F.col("unspsc") != "").select("submission_id", "unspsc"),
                "submission_id",
            )
        )
        medians = (
            Groups.of(classified_prices, *peer_key)
            .in_order(
                classified_prices.groupBy(*peer_key, amount).count(),
                ["amount"],
                add_cumulative_counts,
            )
            .filter(
                (count_below < count_equal + count_above)
                & (count_above <= count_below + count_equal)
            )
            .select(
                *peer_key,
                amount.alias("peer_median"),
                (count_below + count_equal + count_above).alias("peer_count"),
            )
            .filter(F.col("peer_count") >= min_peers)
        )
        outliers = (
            classified_prices.join(medians.hint("rebalance"), peer_key)
            .withColumn(
                "finding",
                F.when(amount > median * factor, "high").when(
                    amount * factor < median, "low"
                ),
            )
            .filter(F.col("finding").isNotNull())
            .select(
                "submission_id",
                "pos",
                *PRODUCT_KEY,
                "unspsc",
                amount,
                median,
                "peer_count",
                "finding",
            )
        )
        return materialize(outliers, keep=True)

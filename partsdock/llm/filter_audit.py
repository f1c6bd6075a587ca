"""Audit how many rows each filter in a cleaning pipeline removes, for every possible filter order.

Each document is reduced to a bitmask of the filters it fails, and rows are counted per mask. A mask is removed at step
s by any order whose prefix is s - 1 filters it passes followed by one it fails. Orders that share a prefix form an
interval of lexicographic ranks starting at the prefix's Lehmer code. Each count is therefore added to a difference
array at the interval's start and subtracted at its end, and one prefix sum over ranks gives removals for all orders.

Document text is read once and never shuffled, and no filter order is actually run against the documents.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsdock.llm.words import WORD_PATTERN
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
)

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"


def lehmer_rank(prefix: Sequence[int], n_filters: int) -> int:
    """Return the lexicographic rank of the first permutation of `range(n_filters)` that starts with `prefix`."""
    digits = (
        filter_idx - sum(prev_idx < filter_idx for prev_idx in prefix[:pos])
        for pos, filter_idx in enumerate(prefix)
    )
    return sum(
        digit * math.factorial(n_filters - 1 - pos) for pos, digit in enumerate(digits)
    )


def removal_intervals(mask: int, n_filters: int) -> Iterator[tuple[int, int, int]]:
    """Yield (step, start, stop) such that filter orders ranked in [start, stop) remove `mask` at that one-based step."""
    failed = [i for i in range(n_filters) if mask >> i & 1]
    passed = [i for i in range(n_filters) if i not in failed]
    for step in range(1, len(passed) + 2):
        for passed_prefix in permutations(passed, step - 1):
            for first_failed in failed:
                start = lehmer_rank((*passed_prefix, first_failed), n_filters)
                yield step, start, start + math.factorial(n_filters - step)


def _build_interval_endpoints(spark: SparkSession, n_filters: int) -> DataFrame:
    """Build difference array entries per `mask` and `step`, with `sign` 1 at interval starts and -1 at their ends."""
    endpoints = [
        {"mask": mask, "step": step, "rank": rank, "sign": sign}
        for mask in range(1 << n_filters)
        for step, start, stop in removal_intervals(mask, n_filters)
        for rank, sign in ((start, 1), (stop, -1))
        if rank < math.factorial(n_filters)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(endpoints)).coalesce(1)


def _unrank_permutation(rank: Column, n_filters: int) -> Column:
    """Decode a lexicographic rank into a permutation of filter indices.

    Lehmer digits are prepended from right to left, each incrementing the suffix indices greater than or equal to it.
    """
    digits = (
        F.floor(rank / math.factorial(pos)) % (pos + 1) for pos in range(n_filters)
    )

    def prepend_digit(suffix: Column, digit: Column) -> Column:
        return F.array_prepend(
            F.transform(suffix, lambda idx: idx + (idx >= digit).cast("int")), digit
        )

    return F.aggregate(
        F.array(*digits).cast("array<int>"), F.array().cast("array<int>"), prepend_digit
    )


def with_duplicate_flag(docs: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, which is true if a row with a smaller `doc_id` has the same `digest`. Reads `docs` twice.

    Rows tied for the minimum id are all treated as originals. A row with a null id is never flagged and never causes
    another row to be flagged. Originals are joined back on both id and digest to avoid skew from heavily duplicated texts.
    """
    originals = (
        docs.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn(flag_col, F.lit(False))
    )
    joined = docs.drop(flag_col).join(originals, ["doc_id", "digest"], "left")
    return joined.withColumn(
        flag_col, F.coalesce(flag_col, F.col("doc_id").isNotNull())
    )


def audit_filter_orders(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Audit every permutation of `filters` on `docs`, grouped by `part`.

    Returns one row per `part`, `filter_order` and one-based `step`, including zero counts. `filters` maps each filter
    name to its failure condition. `filter_order` is the names joined by `separator`, and `order_rank` is its zero-based
    rank, with the input order ranked first. Each step's `filter` has these row counts:

    - `removed` and `kept`: rows removed at this step and rows remaining after it;
    - `redundant`: rows that fail this filter but were removed earlier;
    - `unique_fails`: rows that fail only this filter;
    - one column per entry in `losses`: rows removed at this step that meet that condition;
    - `shapley`: rows this filter removes, summed over all orders. Divide by the number of orders for its Shapley value.

    Null conditions are treated as false, and a null `part` forms its own group. Duplicate rows are each counted. Only
    the given expressions are read, so other columns may have any name. Empty input produces an empty result.
    With n filters, the output has n * n! rows per `part`.
    """
    if not filters:
        raise ValueError("Name at least one filter.")
    filter_names = list(filters)
    n_filters = len(filters)
    # Use numbered aliases for losses until the final select to avoid collisions with intermediate columns.
    loss_names = {f"loss_{i}": name for i, name in enumerate(losses or {})}
    losses = {alias: losses[name] for alias, name in loss_names.items()}
    mask = F.col("mask")
    n_rows = F.col("n_rows")
    removed = F.col("removed")
    mask_expr = sum(
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(filters.values())
    )
    count_cols = {"removed": n_rows} | {name: F.col(name) for name in losses}

    with scratch_space():
        mask_counts = materialize(
            docs.select(
                part.alias("part"),
                mask_expr.alias("mask"),
                *(condition.alias(name) for name, condition in losses.items()),
            )
            .groupBy("part", "mask")
            .agg(
                F.count("*").alias("n_rows"),
                *(F.count_if(name).alias(name) for name in losses),
            )
        )
        deltas = mask_counts.join(
            prepare_for_content_join(
                _build_interval_endpoints(docs.sparkSession, n_filters)
            ),
            "mask",
        ).select(
            "part",
            "step",
            "rank",
            *(
                (count * F.col("sign")).alias(name)
                for name, count in count_cols.items()
            ),
        )

        failure_aggs = (
            F.struct(
                F.sum(F.when(mask.bitwiseAND(1 << i) != 0, n_rows).otherwise(0)).alias(
                    "all"
                ),
                F.sum(F.when(mask == 1 << i, n_rows).otherwise(0)).alias("alone"),
            )
            for i in range(n_filters)
        )
        report_grid = (
            mask_counts.groupBy("part")
            .agg(
                F.struct(
                    F.sum(n_rows).alias("n_rows"), F.array(*failure_aggs).alias("fails")
                ).alias("totals")
            )
            .withColumn(
                "rank",
                F.explode(F.sequence(F.lit(0), F.lit(math.factorial(n_filters) - 1))),
            )
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n_filters))))
        )

        # The range frame includes all deltas at the current row's rank. All three windows share one shuffle on `part`.
        rank_window = Window.partitionBy("part", "step").orderBy("rank")
        step_window = Window.partitionBy("part", "rank").orderBy("step")
        filter_idx = F.get("order", F.col("step") - 1)
        failure_counts = F.get("totals.fails", filter_idx)
        report = (
            report_grid.unionByName(deltas, allowMissingColumns=True)
            .repartition("part")
            .withColumns(
                {
                    name: F.coalesce(F.sum(name).over(rank_window), F.lit(0))
                    for name in count_cols
                }
            )
            .filter(F.col("totals").isNotNull())
            .withColumns(
                {
                    "step": F.col("step").cast("int"),
                    "order": _unrank_permutation(F.col("rank"), n_filters),
                }
            )
            .select(
                "part",
                F.array_join(
                    F.transform("order", lambda idx: F.lit(filter_names)[idx]),
                    separator,
                ).alias("filter_order"),
                "step",
                (F.col("totals.n_rows") - F.sum(removed).over(step_window)).alias(
                    "kept"
                ),
                removed,
                (failure_counts["all"] - removed).alias("redundant"),
                failure_counts["alone"].alias("unique_fails"),
                *(F.col(alias).alias(name) for alias, name in loss_names.items()),
                F.sum(removed)
                .over(Window.partitionBy("part", filter_idx))
                .alias("shapley"),
                F.lit(filter_names)[filter_idx].alias("filter"),
                F.col("rank").alias("order_rank"),
            )
        )
        return materialize(report, keep=True)


def audit_quality_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run `audit_filter_orders` by source for five common filters, with `good_lost` and `toxic_lost` from `labels`.

    For `docs` (doc_id, source, text), filter A rejects documents under 50 words, B those with under 65% distinct words,
    C those with over 5% uppercase A-Z, D those containing any of `#$%&*|`, and E exact duplicates of a text with a
    smaller id in any source. A document is good or toxic if any of its rows in `labels` (doc_id, quality, toxic) has a
    1 in the corresponding column.

    Null texts and sources are treated as empty strings, and long texts are not truncated. Every row is counted; see
    `with_duplicate_flag` for how E handles duplicate and null ids. Other columns are ignored; both inputs may be empty.
    """
    text, words = F.col("text"), F.col("words")
    n_words = F.size(words).cast("long")
    n_distinct = F.size(F.array_distinct(words)).cast("long")
    n_chars = F.length(text).cast("long")
    n_capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    with scratch_space():
        filter_flags = materialize(
            docs.select("doc_id", F.col("source").cast("string"), text.cast("string"))
            .fillna("", ["source", "text"])
            .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
            .select(
                "doc_id",
                "source",
                F.unhex(F.sha2(text, 256)).alias("digest"),
                (n_words < MIN_WORDS).alias("A"),
                (100 * n_distinct < MIN_DISTINCT_PERCENT * n_words).alias("B"),
                (100 * n_capitals > MAX_CAPITALS_PERCENT * n_chars).alias("C"),
                text.rlike(SYMBOLS).alias("D"),
            )
        )
        doc_labels = labels.groupBy("doc_id").agg(
            F.bool_or(F.col("quality") == 1).alias("is_good"),
            F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
        )
        return audit_filter_orders(
            with_duplicate_flag(filter_flags, "E").join(doc_labels, "doc_id", "left"),
            filters={name: F.col(name) for name in "ABCDE"},
            part=F.col("source"),
            losses={"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
            separator="",
        )


def audit_document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents removed per source at each step of all 120 orders of the five quality filters."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return audit_quality_filters(
        documents, spark.read.parquet(f"{sf_dir}/labels.parquet")
    )


# Equivalent DuckDB query, which evaluates every order against each combination of source, failed filters and labels.
FILTER_ORDERS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
beginnings(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM beginnings, letters WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS "filter",
           dense_rank() OVER (ORDER BY filter_order) - 1 AS order_rank
    FROM beginnings, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
verdicts AS (
    SELECT part,
           if(len(words) < 50, 'A', '')
           || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text), 'C', '')
           || if(regexp_matches(text, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '') AS failed,
           coalesce(doc_id IN (SELECT doc_id FROM labels WHERE quality = 1), false) AS is_good,
           coalesce(doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1), false) AS is_toxic
    FROM texts
),
fates AS (
    SELECT *, length(regexp_extract(filter_order, '^[^_' || failed || ']*')) + 1 AS removed_at
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY ALL), steps
),
counts AS (
    SELECT part, filter_order, step,
           sum(if(removed_at > step, n, 0))::BIGINT AS kept,
           sum(if(removed_at = step, n, 0))::BIGINT AS removed,
           sum(if(removed_at < step AND contains(failed, "filter"), n, 0))::BIGINT AS redundant,
           sum(if(failed = "filter", n, 0))::BIGINT AS unique_fails,
           sum(if(removed_at = step AND is_good, n, 0))::BIGINT AS good_lost,
           sum(if(removed_at = step AND is_toxic, n, 0))::BIGINT AS toxic_lost,
           "filter", order_rank
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE ("filter", order_rank), (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley,
       "filter", order_rank
FROM counts
"""

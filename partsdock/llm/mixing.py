"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated up to `max_repeats` times. An entry's virtual
finish time is its source's cumulative word count up to and including it, divided by the source's weight. Sorting all
entries by finish time interleaves the sources in proportion to their weights throughout the mix, which is then
truncated at the budget. Once a source is exhausted, its share is redistributed to the others by weight.

Only ids and sizes are sorted, using range partitioning, so a source that dominates the corpus does not cause skew.
Truncation leaves a prefix of every queue, so one row per source determines each document's copy count in any partition.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock.llm.ordering import add_prefix_sums
from partsdock.llm.words import WORD_PATTERN
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
)

MAX_REPEATS = 3


class MixPlan(NamedTuple):
    """The documents selected for a mix and their order.

    `schedule` has one row per entry: zero-based `position`, `words_before`, `finish_time`, `epoch`, `key`, `doc_id`,
    `source` and `size`. `documents` has one row per document: `key`, `doc_id`, `size`, its input row count `n_rows`,
    its source's `source`, `weight`, `source_size` and `target`, the number of `copies` in the mix, and their total word
    count, `taken`. `seed` is the seed used to shuffle the documents.
    """

    schedule: DataFrame
    documents: DataFrame
    seed: int


def _document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Struct field equality is null-safe."""
    return F.struct(
        "doc_id",
        F.xxhash64("source", F.col("source").isNull(), "text").alias("content"),
    )


def _queue_sort_key(seed: int) -> Column:
    """Build the sort key for documents within a source: a seeded hash of `key`, with `key` itself as the tiebreaker."""
    return F.struct(F.xxhash64(F.lit(seed), "key").alias("draw"), "key")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, source (`queue`), word count (`size`) and input row count (`n_rows`)."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize(
        docs.select(
            _document_key().alias("key"),
            F.struct("source").alias("queue"),
            word_count.alias("size"),
        )
        .groupBy("key", "queue", "size")
        .agg(F.count("*").alias("n_rows"))
    )


def _queue_weights(weights: DataFrame) -> DataFrame:
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    return valid_weights.groupBy(F.struct("source").alias("queue")).agg(
        F.sum("weight").cast("double").alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: int, max_repeats: int) -> DataFrame:
    """Allocate `budget` by weight, capping each source at `max_repeats` times its size and redistributing the excess.

    Uses water-filling. Consider the sources in order of exhaustion. Assuming all sources before a given one are
    exhausted, the rest share the remaining budget at some number of words per unit of weight. That level rises while
    the assumption holds and falls afterwards, so the true level is the maximum.
    """
    capacity = F.col("source_size") * max_repeats
    active = sources.filter(F.col("weight") > 0).withColumn(
        "dry_at", capacity / F.col("weight")
    )
    total_capacity = active.agg(F.sum(capacity)).first()[0] or 0
    suffix_sums = add_prefix_sums(
        active,
        [F.desc("dry_at"), "queue"],
        later_capacity=capacity,
        later_weight=F.col("weight"),
    )
    remaining_budget = budget - (total_capacity - F.col("later_capacity") - capacity)
    level = (
        suffix_sums.agg(
            F.max(remaining_budget / (F.col("weight") + F.col("later_weight")))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), F.col("weight") * level)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (doc_id, source, text) by `weights` (source, weight), up to `budget` words, which defaults
    to the total word count of `docs`.

    Documents are never split: the entry that crosses the budget is included if at least half of it fits. The shuffled
    order comes from a hash of the document and `seed`, and finish time ties are broken by document key, so the result
    is deterministic regardless of input order or partitioning.

    Null is a valid source and id. A source without a positive, finite weight contributes nothing, and multiple weights
    for one source are summed. Null and empty texts have size 0 and are never selected; long texts are counted in full.
    Rows are deduplicated on id, source and text. Other columns are ignored; empty input gives an empty mix.
    """
    with scratch_space():
        shuffled = _compute_document_sizes(docs).withColumn(
            "draw", _queue_sort_key(seed)["draw"]
        )
        queued = materialize(
            add_prefix_sums(shuffled, ["queue", "draw", "key"], offset=F.col("size"))
        )
        sources = materialize(
            queued.groupBy("queue")
            .agg(
                F.sum("size").alias("source_size"),
                F.min("offset").alias("source_offset"),
            )
            .join(_queue_weights(weights), "queue", "left")
            .fillna({"weight": 0.0})
        )
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        queued = queued.join(
            prepare_for_content_join(_allocate_budget(sources, budget, max_repeats)),
            "queue",
        ).withColumns({"doc_id": F.col("key.doc_id"), "source": F.col("queue.source")})

        running_words = (
            F.col("epoch") * F.col("source_size")
            + F.col("offset")
            - F.col("source_offset")
            + F.col("size")
        )
        entries = (
            queued.filter((F.col("size") > 0) & (F.col("weight") > 0))
            .withColumn("epoch", F.explode(F.lit(list(range(max_repeats)))))
            .select(
                (running_words / F.col("weight")).alias("finish_time"),
                "epoch",
                "key",
                "doc_id",
                "source",
                "size",
            )
        )
        ordered = add_prefix_sums(
            entries,
            ["finish_time", "key", "epoch"],
            position=F.lit(1),
            words_before=F.col("size"),
        )
        schedule = materialize(
            ordered.filter(2 * F.col("words_before") + F.col("size") <= 2 * budget),
            keep=True,
        )

        documents = (
            queued.join(
                schedule.groupBy("key").agg(F.count("*").alias("copies")), "key", "left"
            )
            .fillna({"copies": 0})
            .select(
                "key",
                "doc_id",
                "size",
                "n_rows",
                "source",
                "weight",
                "source_size",
                "target",
                "copies",
            )
            .withColumn("taken", F.col("copies") * F.col("size"))
        )
        return MixPlan(schedule, materialize(documents, keep=True), seed)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the planned number of copies of each document, with all its columns, in no particular order.

    `plan` must have been built from `docs`. A source's documents up to its last scheduled entry get as many copies as
    that entry, and those after it get one fewer. Texts are therefore not shuffled, unless the per-source table is too
    large to broadcast or there are duplicate rows. Deduplication keeps an arbitrary row for each document.
    """
    queue = F.struct("source").alias("queue")
    sort_key = _queue_sort_key(plan.seed)
    last_entries = (
        plan.documents.filter(F.col("copies") > 0)
        .groupBy(queue)
        .agg(F.max(F.struct("copies", sort_key.alias("place"))).alias("last"))
    )

    keyed = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
        _document_key().alias("key"), queue, F.struct("*").alias("row")
    )
    if not plan.documents.filter(F.col("n_rows") > 1).isEmpty():
        keyed = keyed.dropDuplicates(["key", "queue"])

    copies = F.col("last.copies").cast("int") - (sort_key > F.col("last.place")).cast(
        "int"
    )
    return (
        keyed.join(prepare_for_content_join(last_entries), "queue")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), copies)))
        .select("row.*")
    )


def reconstruct_schedule(
    mixed: DataFrame, weights: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the `doc_id`, `epoch` and `position` of every row in the unordered output of `apply_mix`.

    A mix contains a prefix of each queue, so finish times can be recomputed from its rows alone. Given the original
    weights and seed, the result matches the planned schedule. Rows from a source without a weight sort last.
    """
    epochs = F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1))
    entries = (
        _compute_document_sizes(mixed)
        .withColumn("epoch", epochs)
        .withColumn("draw", _queue_sort_key(seed)["draw"])
    )
    queued = materialize(
        add_prefix_sums(
            entries, ["queue", "epoch", "draw", "key"], offset=F.col("size")
        )
    )
    sources = queued.groupBy("queue").agg(F.min("offset").alias("source_offset"))
    finish_time = (F.col("offset") - F.col("source_offset") + F.col("size")) / F.col(
        "weight"
    )
    timed_entries = queued.join(
        prepare_for_content_join(
            sources.join(_queue_weights(weights), "queue", "left")
        ),
        "queue",
    )
    timed_entries = timed_entries.select(
        F.coalesce(finish_time, F.lit(math.inf)).alias("finish_time"), "key", "epoch"
    )
    ordered = add_prefix_sums(
        timed_entries, ["finish_time", "key", "epoch"], position=F.lit(1)
    )
    return ordered.select("key.doc_id", "epoch", "position")


def assign_cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1, 2, ... `period`, 1, 2, ... to the sources of `docs` in code point order, nulls last."""
    ranked = add_prefix_sums(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    return ranked.select("source", (F.col("rank") % period + 1).alias("weight"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with cyclic source weights 1, 2, 3."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch_space():
        plan = plan_mix(documents, assign_cyclic_weights(documents))
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "weight", "copies"
    )

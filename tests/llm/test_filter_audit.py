"""Test the filter order audit against a reference that applies every filter permutation to every row."""

import math
from collections import Counter
from itertools import permutations
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from partsdock.llm import filter_audit
from tests.support import bag

DOCUMENTS = "doc_id long, source string, text string"
LABELS = "doc_id long, quality int, toxic int"


def reference_audit(rows: list[tuple[str, set[str], bool]], names: str) -> list[tuple]:
    """Compute the audit by brute force from rows of (part, failed filters, whether removal counts as a loss)."""
    report, shapley = [], Counter()
    for part in {part for part, _, _ in rows}:
        part_rows = [
            (failed, is_loss) for row_part, failed, is_loss in rows if row_part == part
        ]
        for rank, order in enumerate(permutations(names)):
            remaining, already_removed = part_rows, []
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if name in row[0]], [
                    row for row in remaining if name not in row[0]
                ]
                n_redundant = sum(name in failed for failed, _ in already_removed)
                n_exclusive = sum(failed == {name} for failed, _ in part_rows)
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_exclusive,
                    sum(bool(is_loss) for _, is_loss in removed),
                )
                report.append(((part, ",".join(order), step, *counts), name, rank))
                shapley[part, name] += len(removed)
                already_removed += removed
    return [(*row, shapley[row[0], name], name, rank) for row, name, rank in report]


@pytest.mark.parametrize("n_filters", range(1, 7))
def test_removal_intervals_cover_each_permutation_once_at_first_failing_step(n_filters):
    orders = list(permutations(range(n_filters)))
    assert [filter_audit.lehmer_rank(order, n_filters) for order in orders] == list(
        range(math.factorial(n_filters))
    )
    for mask in range(1, 1 << n_filters):
        intervals = filter_audit.removal_intervals(mask, n_filters)
        covered = sorted(
            (rank, step)
            for step, start, stop in intervals
            for rank in range(start, stop)
        )
        assert covered == [
            (rank, [mask >> bit & 1 for bit in order].index(1) + 1)
            for rank, order in enumerate(orders)
        ]
    assert not list(filter_audit.removal_intervals(0, n_filters))


@pytest.mark.parametrize("names", ["x", "zxy", "abcde"])
def test_audit_matches_brute_force(spark, names):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "other", None]),
            *rng.choices([True, False, False, None], k=len(names) + 1),
        )
        for _ in range(300)
    ] + [("clean", *[False] * (len(names) + 1))] * 2
    docs_df = spark.createDataFrame(
        rows,
        ", ".join(["rank string", "mask boolean", *(f"{x} boolean" for x in names)]),
    )
    report_df = filter_audit.audit_filter_orders(
        docs_df, {x: F.col(x) for x in names}, F.col("rank"), {"lost": F.col("mask")}
    )
    reference_rows = [
        (part, {x for x, failed in zip(names, flags) if failed}, is_loss)
        for part, is_loss, *flags in rows
    ]
    assert bag(report_df) == bag(reference_audit(reference_rows, names))


def test_each_quality_filter_at_its_threshold(spark):
    def make_text(n_words: int, n_distinct: int, prefix: str = "") -> str:
        return prefix + " ".join(
            f"w{min(i, n_distinct - 1):03}" for i in range(n_words)
        )

    cases = {
        "fifty words": (make_text(50, 50), ""),
        "one fewer": (make_text(49, 49), "A"),
        "65 distinct": (make_text(100, 65), ""),
        "64 distinct": (make_text(100, 64), "B"),
        "5% capitals": (make_text(57, 57, "É" + "X" * 15), ""),
        "more capitals": (make_text(57, 57, "X" * 16), "C"),
        "symbol": (make_text(60, 60, "|"), "D"),
        "copy": (make_text(50, 50), "E"),
        "very long": ("a A " * 500_000 + "#", "BCD"),
    }
    rows = [
        (doc_id, source, text)
        for doc_id, (source, (text, _)) in enumerate(cases.items())
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS)
    empty_labels_df = spark.createDataFrame([], LABELS)
    report_df = filter_audit.audit_quality_filters(docs_df, empty_labels_df)
    failed = {
        (row.part, row["filter"])
        for row in report_df.filter(F.col("removed") > 0).collect()
    }
    assert failed == {
        (source, name) for source, (_, names) in cases.items() for name in names
    }


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [
        (5, None, None),
        (6, "", ""),
        (1, "s", "x"),
        (1, "s", "x"),
        (2, "s", "x"),
        (None, "s", "x"),
    ]
    labels = [(6, 1, None), (6, 0, 1), (2, 1, 0), (2, 1, 0), (None, 1, 1), (99, 1, 1)]
    colliding_cols = dict.fromkeys(
        ["words", "digest", "E", "part", "is_good", "quality"], F.lit("other")
    )
    docs_df = spark.createDataFrame(rows, DOCUMENTS).withColumns(colliding_cols)
    report_df = filter_audit.audit_quality_filters(
        docs_df, spark.createDataFrame(labels, LABELS)
    )
    first_step_df = report_df.filter(
        (F.col("filter_order") == "EABCD") & (F.col("step") == 1)
    )
    assert bag(
        first_step_df.select(
            "part", "kept", "removed", "good_lost", "toxic_lost", "shapley"
        )
    ) == bag([("", 1, 1, 1, 1, 60), ("s", 3, 1, 1, 0, 60)])
    assert report_df.count() == 2 * 120 * 5
    assert filter_audit.audit_quality_filters(
        docs_df.limit(0), spark.createDataFrame(labels, LABELS)
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(filter_audit.FILTER_ORDERS_SQL)
        report_df = filter_audit.audit_document_filters(spark, str(data_dir))
        assert (report_df.columns, bag(report_df)) == (
            expected.columns,
            bag(expected.fetchall()),
        )


def test_loss_names_can_match_internal_column_names(spark):
    id_col = F.col("id")
    losses = {
        "mask": id_col == 0,
        "rank": id_col < 4,
        "n_rows": id_col > 7,
        "a.b": F.lit(None).cast("boolean"),
    }
    report_df = filter_audit.audit_filter_orders(
        spark.range(10), {"even": id_col % 2 == 0, "low": id_col < 3}, F.lit(""), losses
    )
    steps_df = report_df.filter(F.col("filter_order") == "low,even").select(
        "step", "removed", *(f"`{n}`" for n in losses)
    )
    assert sorted(steps_df.collect()) == [(1, 3, 1, 3, 0, 0), (2, 3, 0, 0, 1, 0)]

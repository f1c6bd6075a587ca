from collections.abc import Sequence
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partsdock.llm import decontamination
from tests.llm.corpus import DOCUMENTS_SCHEMA, apply_random_edits, generate_words
from tests.support import bag

BENCHMARK_SCHEMA = "item_id long, text string"


def edit_distances_by_end(pattern: Sequence, text: Sequence) -> list[int]:
    """For each end offset in `text`, return the minimum edit distance from `pattern` to a substring ending there."""
    column = list(range(len(pattern) + 1))
    distances = [column[-1]]
    for symbol in text:
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        distances.append(column[-1])
    return distances


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_myers_search_matches_dynamic_programming_reference(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert decontamination.myers_search(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_finds_all_leaks_within_edit_distance_threshold(spark):
    rng = Random(6)
    items = [generate_words(rng, size) for size in (1, 4, 5, 9, 10, 15, 24, 40, 70)] + [
        ["la"] * 12
    ]
    texts = [generate_words(rng, 30) for _ in range(5)]
    for item in items:
        for n_edits in (0, 1, len(item) // 5, len(item) // 5 + 1, len(item) // 2):
            texts.append(
                generate_words(rng, rng.randrange(8))
                + apply_random_edits(rng, item, n_edits)
                + generate_words(rng, n_edits % 3)
            )
    texts += [
        items[6][:12],
        items[6][12:],
        apply_random_edits(rng, items[7], 5) + items[5] + items[7],
    ]

    expected = [
        (doc_id, item_id, min(distances), distances.index(min(distances)) - 1)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if min(distances := edit_distances_by_end(item, text)) <= len(item) // 5
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(map(" ".join, texts))), DOCUMENTS_SCHEMA
    ).coalesce(2)
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    leaks_df = decontamination.find_leaks(docs_df, benchmark_df, block_bytes=600)
    assert bag(leaks_df.select("doc_id", "item_id", "distance", "last_word")) == bag(
        expected
    )


def test_handles_short_items_and_scripts_without_spaces(spark):
    items = [
        "one two three four five six seven eight nine",
        "yes",
        "哪条河流经这座古城",
    ]
    texts = [
        "one two three four FIFTH six seven eight nine",
        "Oh YES, eyes.",
        "请问哪条河流经这座古城呢",
        "哪条路",
        "eyes",
    ]
    docs_df = spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
    benchmark_df = spark.createDataFrame(enumerate(items), BENCHMARK_SCHEMA)
    leaks_df = decontamination.find_leaks(docs_df, benchmark_df).select(
        "doc_id", "item_id", "distance", "first_word"
    )
    assert bag(leaks_df) == bag([(0, 0, 1, 0), (1, 1, 0, 1), (2, 2, 0, 2)])


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    item = "Which of these rivers flows through the old town of Ürgüp today?"
    contaminated_rows = [
        (
            1,
            "Quiz: WHICH of these\nrivers flows — through the “old town” of ÜRGÜP today",
        ),
        (2, "filler " * 300_000 + item),
        (3, item),
        (3, item),
        (None, item),
    ]
    clean_rows = [
        (3, "same id, other text"),
        (None, "no id"),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("item_id", "text_hash", "distance")
    }
    docs_df = spark.createDataFrame(
        contaminated_rows + clean_rows, DOCUMENTS_SCHEMA
    ).withColumns(conflicting_columns)
    benchmark_df = spark.createDataFrame(
        [(None, item), (None, item), (1, None), (2, ""), (3, "...")], BENCHMARK_SCHEMA
    )

    leaks_df = decontamination.find_leaks(docs_df, benchmark_df)
    assert bag(leaks_df.select("doc_id", "distance", "first_word", "last_word")) == bag(
        [
            (1, 0, 1, 12),
            (2, 0, 300_000, 300_011),
            (3, 0, 0, 11),
            (3, 0, 0, 11),
            (None, 0, 0, 11),
        ]
    )
    assert bag(decontamination.drop_leaks(docs_df, leaks_df)) == bag(
        (*row, "mine", "mine", "mine") for row in clean_rows
    )
    assert decontamination.find_leaks(docs_df.limit(0), benchmark_df).collect() == []
    assert decontamination.find_leaks(docs_df, benchmark_df.limit(0)).collect() == []


def test_finds_all_exact_matches_in_sample_data(spark, sample_data):
    input_dir = str(sample_data / "sf0.01")
    texts = (
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .dropna()
        .collect()
    )
    items = (
        spark.read.parquet(f"{input_dir}/benchmark.parquet")
        .select("item_id", "text")
        .collect()
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    leaks = decontamination.find_benchmark_leaks(spark, input_dir).collect()
    assert (
        set()
        < exact_matches
        <= {(row.doc_id, row.item_id) for row in leaks if row.distance == 0}
    )

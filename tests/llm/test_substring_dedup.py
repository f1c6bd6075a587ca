from itertools import groupby
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from partsdock.llm import substring_dedup
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import bag


def brute_force(rows: list[tuple[int, str | None]], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [(span[0], span[-1]) for span in spans],
                deduped_text,
            )
        )
    return results


@pytest.mark.parametrize("window, hot_count", [(20, 256), (20, 2), (3, 4), (50, 4)])
def test_deduplication_matches_brute_force(spark, configured, window, hot_count):
    rng = Random(window + hot_count)
    passages = [
        generate_words(rng, size)
        for size in (window - 1, window, window + 1, 3 * window, 200)
    ]
    word_lists = [
        generate_words(rng, rng.randrange(30))
        + apply_random_edits(rng, passage, rng.randrange(2))
        + generate_words(rng, i % 5)
        for i, passage in enumerate(passages * 12)
    ]
    word_lists += [
        ["la"] * 150,
        ["la", "di"] * 70,
        passages[3] * 3,
        rng.choices("ab", k=400),
        generate_words(rng, 300, "ru"),
    ]
    texts = [
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists),
        None,
        "",
        " ".join(word_lists[4]).upper(),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = substring_dedup.deduplicate_substrings(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), window, hot_count
        ).collect()
    assert sorted(map(tuple, actual)) == brute_force(rows, window)


def test_handles_long_texts_null_or_duplicate_ids_and_column_name_conflicts(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    long_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"{long_text} {passage}"),
        (3, long_text),
        (3, long_text),
    ]
    conflicting_cols = {
        name: F.lit("mine") for name in ("marks", "start", "removed", "n_words")
    }
    result_df = substring_dedup.deduplicate_substrings(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(conflicting_cols)
    )
    assert bag(result_df.select("doc_id", "n_words", "n_removed")) == bag(
        [
            (None, 25, 0),
            (1, 25, 0),
            (1, 25, 0),
            (2, 300_025, 25),
            (3, 300_000, 300_000),
            (3, 300_000, 300_000),
        ]
    )


@pytest.mark.parametrize("hot_count", [2, 256])
def test_distinct_texts_with_same_id_are_treated_as_separate_documents(
    spark, hot_count
):
    rng = Random(9)
    passage_a = generate_words(rng, 40)
    passage_b = generate_words(rng, 40)
    doc_words = [
        (1, passage_a),
        (2, passage_a),
        (2, generate_words(rng, 60)),
        (2, generate_words(rng, 5) + passage_b),
        (2, passage_b + passage_a),
        (3, passage_b),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, " ".join(words)) for doc_id, words in doc_words], DOCUMENTS_SCHEMA
    )

    sorted_rows = docs_df.orderBy("doc_id", F.xxhash64("text")).collect()
    expected = brute_force([(i, row.text) for i, row in enumerate(sorted_rows)], 20)
    actual = substring_dedup.deduplicate_substrings(
        docs_df, hot_count=hot_count
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (sorted_rows[i].doc_id, *rest) for i, *rest in expected
    )


def test_empty_input_produces_empty_result(spark):
    assert (
        substring_dedup.deduplicate_substrings(
            spark.createDataFrame([], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )


def test_sample_documents_match_reference_sql(spark, sample_data):
    source_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(source_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(substring_dedup.REPEATED_PASSAGES_SQL).fetchall()
    assert bag(substring_dedup.remove_repeated_passages(spark, str(source_dir))) == bag(
        expected
    )

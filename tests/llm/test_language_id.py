import re
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from partsdock.llm import language_id
from tests.llm.corpus import SYLLABLES, generate_words
from tests.support import bag

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def build_ngram_profile(text: str, size: int) -> list[str]:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def nearest_language(
    text: str, profiles: dict[str, list[str]], size: int
) -> tuple[str, float]:
    text_profile = build_ngram_profile(text, size)
    distance, language = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else size
                for rank, ngram in enumerate(text_profile)
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, 1 - distance / (len(text_profile) * size)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(10)
    return [
        (
            doc_id,
            ", ".join(generate_words(rng, rng.randint(1, 40), language)).title(),
            language,
        )
        for doc_id, language in enumerate(list(SYLLABLES) * 15)
    ]


@pytest.fixture(scope="module")
def profiles(spark, rows):
    invalid_rows = [
        (None, None, "en"),
        (None, "zzz qqq", None),
        (None, "123 !?", "digits"),
    ]
    return language_id.learn_profiles(
        spark.createDataFrame(rows + invalid_rows, LABELLED_SCHEMA), size=60
    )


def test_profiles_contain_most_frequent_ngrams_per_language(rows, profiles):
    assert profiles == {
        language: build_ngram_profile(
            " ".join(text for _, text, label in rows if label == language), 60
        )
        for language in SYLLABLES
    }


def test_selects_language_with_smallest_out_of_place_distance(spark, rows, profiles):
    predictions_df = spark.createDataFrame(rows, LABELLED_SCHEMA).select(
        "doc_id", language_id.detect_language(F.col("text"), profiles)
    )
    assert bag(
        (doc_id, *prediction) for doc_id, prediction in predictions_df.collect()
    ) == bag(
        (doc_id, *nearest_language(text, profiles, 60)) for doc_id, text, _ in rows
    )


def test_long_text_is_profiled_without_truncation(spark, profiles):
    rng = Random(11)
    text = " ".join(
        generate_words(rng, 20_000, "en") + generate_words(rng, 100_000, "ru")
    )
    predictions_df = spark.createDataFrame([(text,)], "text string").select(
        language_id.detect_language(F.col("text"), profiles)
    )
    assert bag(predictions_df.first()) == bag([nearest_language(text, profiles, 60)])


def test_handles_ties_and_texts_without_letters(spark):
    texts_df = spark.createDataFrame(
        [("a",), (None,), ("",), ("12 ?! ́",)], "text string"
    )
    predictions = texts_df.select(
        language_id.detect_language(F.col("text"), {"y": ["a"], "x": ["a"]})
    ).collect()
    assert [tuple(prediction) for (prediction,) in predictions] == [
        ("x", 1),
        ("und", 0),
        ("und", 0),
        ("und", 0),
    ]


def test_filter_scores_rows_by_text_and_preserves_columns(spark, rows, profiles):
    valid_rows = [*rows, rows[0], (None, rows[1][1], None)]
    rejected_rows = [
        (100, None, "en"),
        (101, "", "en"),
        (102, "1 2 3", "en"),
        (103, "日本語 の 文章", "en"),
    ]
    docs_df = spark.createDataFrame(
        valid_rows + rejected_rows, LABELLED_SCHEMA
    ).withColumn("score", F.lit(-1))
    assert bag(language_id.filter_by_language_score(docs_df, profiles)) == bag(
        (*row, -1) for row in valid_rows
    )


def test_empty_input_yields_no_profiles_and_too_many_labels_raise(spark, rows):
    docs_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    assert language_id.learn_profiles(docs_df.limit(0)) == {}
    assert language_id.filter_by_language_score(docs_df, {}).count() == len(rows)
    with pytest.raises(ValueError, match="more than 2 labels"):
        language_id.learn_profiles(docs_df, max_languages=2)


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labels = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = language_id.identify_document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)

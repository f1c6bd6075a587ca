"""Test bottom-k fingerprints against exact shingle sets."""

import re
from functools import reduce
from random import Random
from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from partsdock.llm import fingerprints
from partsdock.llm.fingerprints import BottomK
from tests.llm.corpus import DOCUMENTS_SCHEMA, ascii_lower, generate_words, split_words

SPARK_SEED = 42
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "One",
    "one  two\nthree FOUR",
    "a b c d e",
    "a b c d e f",
    "É é 𝒳 " * 9,
    "x " * 300,
]


def shingles(text: str | None, width: int = 5) -> set[int]:
    """Return the text's shingle hashes, seeding each item's hash with the previous one as Spark does for arrays."""
    word_hashes = [
        xxhash.xxh64_digest(word.encode(), SPARK_SEED)[::-1]
        for word in split_words(ascii_lower(text))
    ]
    windows = [
        word_hashes[i : i + width]
        for i in range(max(len(word_hashes) - width + 1, 1))
        if word_hashes
    ]
    hashes = (
        reduce(
            lambda seed, word_hash: xxhash.xxh64_intdigest(word_hash, seed),
            window,
            SPARK_SEED,
        )
        for window in windows
    )
    return {value - (value >> 63 << 64) for value in hashes}


@pytest.mark.parametrize(
    "sketcher",
    [BottomK(), BottomK(16, 5, 1), BottomK(16, 1, 40), BottomK(4, 3, 23)],
    ids=str,
)
def test_fingerprint_is_bottom_k_hashes_regardless_of_chunking(spark, sketcher):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_words(Random(n), n, "de"))
            for n in (4, 5, 9, 30, 131, 132, 133, 900)
        ),
    ]
    texts.append("a\vb\fc\rd\x1ce\x85f\xa0g\u2028h\u3000i j k")
    fingerprints_df = fingerprints.fingerprint_texts(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA), sketcher
    )
    for row in fingerprints_df.collect():
        expected = sorted(shingles(row.text, sketcher.shingle_words))
        assert row.fingerprint == expected[: sketcher.size]
        assert len(expected) >= sketcher.size or row.distinct_shingles == len(expected)


@pytest.mark.parametrize("size", [2, 16, 128])
def test_duplicate_shingles_do_not_displace_distinct_hashes(spark, size):
    texts = [
        " ".join(generate_words(Random(n), n) * repeats)
        for n in (3, 20, 140, 190, 400)
        for repeats in (1, 2, 3, 9)
    ]
    fingerprints_df = fingerprints.fingerprint_texts(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA), BottomK(size)
    )
    assert all(
        row.fingerprint == sorted(shingles(row.text))[:size]
        for row in fingerprints_df.collect()
    )


def test_long_text_is_fingerprinted_without_truncation(spark):
    texts = ["same words again " * 300_000 + "and a last one", "𝒳x" * 1_000_000]
    fingerprints_df = fingerprints.fingerprint_texts(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
    ).orderBy("doc_id")
    expected = [
        shingles("same words again " * 3 + "and a last one"),
        shingles(texts[1]),
    ]
    assert [
        set(row.fingerprint) for row in fingerprints_df.select("fingerprint").collect()
    ] == expected


def test_estimates_are_exact_for_short_texts_and_unbiased_for_long_ones(spark):
    rng, rows = Random(2), []
    for n_words in [40] * 10 + [3000] * 60:
        words = generate_words(rng, n_words)
        rows.append(
            (
                " ".join(words),
                " ".join(
                    words[: rng.randrange(n_words)] + generate_words(rng, n_words)
                ),
            )
        )
    similarity_df = fingerprints.compare_texts(
        spark.createDataFrame(rows, "text string, later_text string"), ["later"]
    )

    errors = []
    for row in similarity_df.collect():
        left = shingles(row.text)
        right = shingles(row.later_text)
        expected = (
            len(left & right) / len(left | right),
            len(left & right) / len(left),
            1,
        )
        estimates = row.near_later, row.within_later, row.distinct_shingles / len(left)
        if len(left) < fingerprints.SKETCH_SIZE:
            assert estimates == pytest.approx(expected)
        else:
            errors.append(
                [estimate - exact for estimate, exact in zip(estimates, expected)]
            )
    for metric_errors, standard_error in zip(zip(*errors), (0.045, 0.06, 0.09)):
        assert abs(mean(metric_errors)) < standard_error / 2
        assert max(map(abs, metric_errors)) < 4 * standard_error


def test_similarity_for_empty_texts_identical_texts_and_extreme_length_differences(
    spark,
):
    long_text = " ".join(map(str, range(50_000)))
    cases = {
        (None, ""): (1, 1),
        ("", "a"): (0, 1),
        ("a", None): (0, 0),
        (long_text, long_text): (1, 1),
        ("a", long_text): (0, None),
    }
    similarity_df = fingerprints.compare_texts(
        spark.createDataFrame(list(cases), "text string, b_text string"), ["b"]
    )
    assert {
        (row.text, row.b_text): (row.near_b, row.within_b)
        for row in similarity_df.collect()
    } == cases


def test_stored_fingerprints_are_compared_without_their_texts(spark):
    rows = [([1, 2], [2, 3, 4]), ([1], None), (None, []), ([], None)]
    stored_df = spark.createDataFrame(
        rows, "fingerprint array<long>, old_fingerprint array<long>"
    )
    similarity_df = fingerprints.compare_fingerprints(
        stored_df.withColumn("near_old", F.lit("stale")), ["old"]
    )
    assert (
        similarity_df.select("near_old", "within_old").collect()
        == [(0.25, 0.5)] + [(None, None)] * 3
    )
    assert fingerprints.compare_fingerprints(stored_df.limit(0), ["old"]).isEmpty()


def test_merged_parts_match_full_document_fingerprint(spark):
    rng, rows, expected = Random(3), [], {}
    for doc_id, n_parts in ((1, 1), (2, 3), (3, 200), (None, 2)):
        parts = [
            " ".join(generate_words(rng, rng.choice([0, 1, 1, 2, 7])))
            for _ in range(n_parts)
        ]
        rows += [
            (doc_id, 3 * i - 6 or None, part or None) for i, part in enumerate(parts)
        ]
        expected[doc_id] = sorted(shingles(" ".join(parts)))[: fingerprints.SKETCH_SIZE]
    parts = spark.createDataFrame(
        rng.sample(rows * 2, 2 * len(rows)), "doc_id long, part_no int, text string"
    )
    assert (
        dict(
            fingerprints.fingerprint_parts(
                parts.withColumn("place", F.lit(0)), fan=9
            ).collect()
        )
        == expected
    )
    assert fingerprints.fingerprint_parts(parts.limit(0)).isEmpty()


def test_supports_full_int64_part_numbers_and_rejects_fan_in_of_one(spark):
    rows = [(1, 2**63 - 1, "f g"), (1, -(2**63), "a b c"), (1, -1, "d e")]
    parts_df = spark.createDataFrame(rows, "doc_id long, part_no long, text string")
    assert fingerprints.fingerprint_parts(parts_df, fan=1 << 22).collect() == [
        (1, sorted(shingles("a b c d e f g")))
    ]
    with pytest.raises(ValueError):
        fingerprints.fingerprint_parts(parts_df, fan=1)


def test_merged_group_fingerprint_is_bottom_k_of_shingle_union(spark):
    rng, sketcher = Random(4), BottomK(32)
    rows = [
        (rng.choice(["hot", "hot", None]), " ".join(generate_words(rng, 50)))
        for _ in range(60)
    ] * 2
    rows += [("blank", None), ("tiny", "a b"), ("tiny", "")]
    fingerprints_df = fingerprints.fingerprint_texts(
        spark.createDataFrame(rows, "hash string, text string"), sketcher
    )
    merged = dict(
        fingerprints.merge_fingerprints(fingerprints_df, ["hash"], sketcher)
        .select("hash", "fingerprint")
        .collect()
    )
    assert merged == {
        key: sorted(
            set().union(*(shingles(text) for row_key, text in rows if row_key == key))
        )[:32]
        for key in dict(rows)
    }
    union_fingerprint = (
        spark.range(1)
        .select(sketcher.union(F.lit(merged["hot"]), F.lit(merged[None])))
        .first()[0]
    )
    assert union_fingerprint == sorted({*merged["hot"], *merged[None]})[:32]
    assert fingerprints.merge_fingerprints(
        fingerprints_df.limit(0), ["hash"], sketcher
    ).isEmpty()


def test_preserves_rows_and_extra_columns_and_round_trips_hex(spark):
    rows = [(None, " ".join(map(str, range(40))))] * 2 + [(1, None)]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {"fingerprint": F.lit("old"), "hashes": F.lit(7)}
    )
    fingerprints_df = fingerprints.fingerprint_texts(docs_df)
    restored = fingerprints_df.withColumn(
        "restored", fingerprints.from_hex(fingerprints.to_hex(F.col("fingerprint")))
    ).collect()
    assert [(row.hashes, row.restored) for row in restored] == [
        (7, sorted(shingles(text))) for _, text in rows
    ]
    assert fingerprints.fingerprint_texts(docs_df.limit(0)).isEmpty()


def test_each_text_is_sketched_once_in_the_jvm_without_a_shuffle(
    spark, sample_data, configured
):
    docs_df = spark.read.parquet(
        str(sample_data / "sf0.001/documents.parquet")
    ).withColumn("b_text", F.reverse("text"))
    with configured({"spark.sql.debug.maxToStringFields": 1000}):
        plan = (
            fingerprints.compare_texts(docs_df, ["b"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("translate(") == 2

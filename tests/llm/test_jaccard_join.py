from collections import Counter
from itertools import combinations
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from partsdock.llm import jaccard_join
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    apply_random_edits,
    generate_words,
    smallest_reachable,
    split_words,
)
from tests.support import bag


def brute_force(
    rows: list[tuple[int, str | None]], width: int, percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        } - {()}
    links = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if shingles[left]
        and 100 * len(shingles[left] & shingles[right])
        >= percent * len(shingles[left] | shingles[right])
    ]
    components = smallest_reachable(shingles, links)
    degrees = Counter(doc_id for link in links for doc_id in link)
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def generate_text_clusters(rng: Random) -> list[list[str]]:
    """Generate copies above and below the threshold, a dense cluster, an edit chain, prefixes and shared boilerplate."""
    texts, boilerplate = [], generate_words(rng, 40)
    for size in (6, 12, 30, 60, 120, 250):
        original = generate_words(rng, size)
        texts += [
            apply_random_edits(rng, original, n_edits)
            for n_edits in (0, 0, 1, 1, 2, 3, 5)
        ]
        texts += [original + boilerplate, boilerplate + generate_words(rng, size // 6)]
    cluster_words, chain_words = generate_words(rng, 100), generate_words(rng, 80)
    texts += [
        apply_random_edits(rng, cluster_words, rng.randint(0, 3)) for _ in range(120)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(40)]
    return texts + [cluster_words[:end] for end in range(1, 60, 2)]


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(5, 80, 1 << 20), (5, 80, 8000), (2, 50, 8000)]
)
def test_links_and_groups_match_brute_force(spark, width, percent, block_shingles):
    rng = Random(block_shingles + width)
    texts = [
        *map(" ".join, generate_text_clusters(rng)),
        None,
        "",
        " \n",
        "É a",
        "é A",
        "é\ta",
        "é a",
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    groups_df = jaccard_join.group_similar_texts(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), width, percent, block_shingles
    )
    assert bag(groups_df) == bag(brute_force(rows, width, percent))


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_join_blocks", None)
    words = [f"w{i}" for i in range(200)]
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(3000)
    ]
    groups_df = jaccard_join.group_similar_texts(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), block_shingles=50_000
    )
    assert bag(groups_df) == bag((doc_id, 196, 0, 2999) for doc_id in range(3000))


def generate_templated_docs(
    n_texts: int, n_paragraphs: int, paragraphs_per_doc: int
) -> list[tuple[int, str]]:
    rng = Random(n_texts)
    paragraphs = [" ".join(generate_words(rng, 40)) for _ in range(n_paragraphs)]
    return [
        (doc_id, " ".join(rng.sample(paragraphs, paragraphs_per_doc)))
        for doc_id in range(n_texts)
    ]


@pytest.mark.parametrize("block_shingles", [1 << 20, 12_000])
def test_templated_docs_are_linked_once_across_clusters(spark, block_shingles):
    rows = generate_templated_docs(400, 12, 8)
    groups_df = jaccard_join.group_similar_texts(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), 5, 65, block_shingles
    )
    assert bag(groups_df) == bag(brute_force(rows, 5, 65))


def test_replication_factor_stays_below_four_for_templated_docs(spark, monkeypatch):
    row_counts = []
    original_visits = jaccard_join._visits

    def spy_visits(*args):
        row_counts.append((replicated_df := original_visits(*args)).count())
        return replicated_df

    monkeypatch.setattr(jaccard_join, "_visits", spy_visits)
    for n_texts in (2000, 8000):
        jaccard_join.group_similar_texts(
            spark.createDataFrame(
                generate_templated_docs(n_texts, 300, 5), DOCUMENTS_SCHEMA
            )
        )
        assert row_counts[-1] < 4 * n_texts


def test_handles_exact_threshold_long_texts_edge_case_ids_and_column_collisions(spark):
    long_text = [f"w{i}" for i in range(200_000)]
    rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h"),
        (3, "a b c d e f g"),
        (4, " ".join(long_text)),
        (5, " ".join(long_text[30_000:])),
        (6, " ".join(long_text[:120_000])),
        (7, "twin"),
        (7, "twin"),
        (None, "TWIN"),
        (8, None),
        (9, None),
    ]
    colliding_cols = {
        name: F.lit("mine") for name in ("row", "stays", "size", "component_id")
    }
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(colliding_cols)
    groups_df = jaccard_join.group_similar_texts(docs_df)
    assert bag(groups_df.select("doc_id", "component_id", "n_links")) == bag(
        [(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 1), (5, 4, 1), (6, 6, 0)]
        + [(7, 7, 2), (7, 7, 2), (None, 7, 2), (8, 8, 0), (9, 9, 0)]
    )
    deduplicated_df = jaccard_join.keep_first_per_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df.select("doc_id", "row")) == bag(
        (doc_id, "mine") for doc_id in (1, 3, 4, 6, 7, 8, 9)
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        jaccard_join.group_similar_texts(
            spark.createDataFrame([], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(jaccard_join.SIMILAR_DOCUMENTS_SQL).fetchall()
    assert bag(jaccard_join.group_similar_documents(spark, str(data_dir))) == bag(
        expected
    )

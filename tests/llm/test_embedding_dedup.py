import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from partsdock.llm import embedding_dedup
from tests.llm.corpus import smallest_reachable
from tests.support import bag

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows: list[tuple[int, list[float]]]) -> list[tuple]:
    ids = [vec_id for vec_id, _ in rows]
    matrix = np.array([vector for _, vector in rows], np.float64)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    components = smallest_reachable(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(adjacency))
    )
    return [
        (vec_id, int(degree), components[vec_id], vec_id == components[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def test_counts_each_link_once_across_blocks_and_dense_clusters(spark):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(40, 16))
    sparse_clusters = np.repeat(centroids, 4, axis=0) + rng.normal(
        scale=0.3, size=(160, 16)
    )
    dense_cluster = centroids[0] + rng.normal(size=(150, 16)) * rng.uniform(
        0.01, 0.45, size=(150, 1)
    )
    matrix = np.concatenate(
        [sparse_clusters, dense_cluster, [centroids[1]] * 30, 5 * centroids[:3]]
    )
    rows = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)

    groups_df = embedding_dedup.group_similar_vectors(
        vectors_df, probes=100, block_rows=64
    )
    assert bag(groups_df) == bag(brute_force(rows))
    assert (
        embedding_dedup.measure_recall(vectors_df, groups_df, every=10, block_rows=20)
        == 1
    )
    half_links_df = groups_df.withColumn("n_links", F.col("n_links") / 2)
    assert embedding_dedup.measure_recall(
        vectors_df, half_links_df, every=10
    ) == pytest.approx(0.5)


def test_high_recall_and_no_false_positives_near_threshold(
    spark, sample_data, tmp_path
):
    sample_df = spark.read.parquet(str(sample_data / "sf0.1/embeddings.parquet"))
    originals = np.array([row.embedding for row in sample_df.collect()])
    noise = np.random.default_rng(5).normal(
        scale=0.46, size=originals.shape
    ) * originals.std(axis=1, keepdims=True)
    rows = list(enumerate(np.concatenate([originals, originals + noise]).tolist()))
    spark.createDataFrame(rows, VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    expected = {
        vec_id: (n_links, component_id)
        for vec_id, n_links, component_id, _ in brute_force(rows)
    }
    actual = embedding_dedup.deduplicate_embeddings(spark, str(tmp_path)).collect()
    assert sorted(row.vec_id for row in actual) == sorted(expected)
    for row in actual:
        assert row.n_links <= expected[row.vec_id][0]
        assert expected[row.component_id][1] == expected[row.vec_id][1]
    assert (
        sum(row.n_links for row in actual)
        >= 0.95 * sum(n_links for n_links, _ in expected.values())
        > 0
    )


def test_replication_factor_stays_bounded_as_input_grows(spark, monkeypatch):
    replication_factors = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(assigned_df, block_rows):
        replication_factors.append(
            (tiles_df := original_tiles(assigned_df, block_rows)).count()
            / assigned_df.count()
        )
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    for n_pairs in (750, 12_000):
        originals, noise = np.random.default_rng(n_pairs).normal(size=(2, n_pairs, 48))
        matrix = np.concatenate([originals, originals + 0.44 * noise])
        vectors_df = spark.createDataFrame(
            pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)})
        )
        groups_df = embedding_dedup.group_similar_vectors(vectors_df, block_rows=128)
        assert embedding_dedup.measure_recall(vectors_df, groups_df, every=10) >= 0.9
    assert replication_factors[1] < 1.5 * replication_factors[0] < 15


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    colliding_cols = {
        name: F.lit("mine")
        for name in ("digest", "node", "kept", "component_id", "label")
    }
    groups_df = embedding_dedup.group_similar_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(colliding_cols)
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, 23)
    ]
    assert bag(groups_df) == bag(
        [
            *singletons,
            (20, 3, 20, True),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        embedding_dedup.group_similar_vectors(
            spark.createDataFrame([], VECTORS_SCHEMA)
        ).collect()
        == []
    )

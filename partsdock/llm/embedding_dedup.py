"""Near-duplicate embedding detection using spherical k-means cells and blockwise cosine similarity within each cell.

1. Deduplicate identical vectors, recording the number of copies of each.
2. Fit spherical k-means on a bounded sample, using about sqrt(n) cells for n vectors.
3. Assign each vector to its `probes` nearest cells, so pairs that cross a cell boundary are still compared.
4. Recursively split cells larger than one block, fitting their child centroids on executors. Each vector keeps only its
   few nearest candidate cells, so the replication factor is about the same for large and small tables.
5. Partition each cell into blocks and compare each block pair with one matrix product. Cell size is never capped.
6. Emit link counts and a spanning forest per product instead of all pairs, then merge the forests into components.

A centroid's core is the set of vectors within half the threshold angle of it. By the triangle inequality, all of them
are linked to each other. Links in a core larger than one block are therefore counted without pairwise comparison, so a
very large group of near duplicates takes linear time.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partsdock.llm.components import build_duplicate_groups
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
)

THRESHOLD = 0.9
PROBES = 5
BLOCK_ROWS = 2048
SAMPLE_BYTES = 128 << 20
SAMPLE_ROWS_PER_CELL = 32
ITERATIONS = 8
SCORES_AT_ONCE = 1 << 21
NO_CORE = -1

# Extra probes per split level, since smaller cells separate more near-duplicate pairs.
PROBES_PER_LEVEL = 2
MAX_CHILDREN = 1024
PIECE_BLOCKS = 4

_DESCENDED = pa.schema(
    {
        "node": pa.int64(),
        "cell": pa.int64(),
        "children": pa.list_(pa.int64()),
        "cosines": pa.list_(pa.float64()),
    }
)


def _is_valid_embedding(embedding: Column) -> Column:
    all_finite = F.forall(
        embedding, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(embedding, lambda value: value != 0)


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension and yield each group's row indices and L2-normalized float64 vectors."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(embeddings.take(row_indices))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_cosine_similarities(
    unit_vectors: np.ndarray, others: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cosine similarity matrix of two sets of unit vectors in chunks of rows."""
    chunk_rows = max(SCORES_AT_ONCE // len(others), 1)
    return (
        unit_vectors[start : start + chunk_rows] @ others.T
        for start in range(0, len(unit_vectors), chunk_rows)
    )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each vector's nearest centroids, with the nearest in column 0."""
    k = min(probes, len(centroids))
    indices = []
    cosines = []
    for scores in _iter_cosine_similarities(unit_vectors, centroids):
        indices.append(np.argpartition(-scores, [0, k - 1], axis=1)[:, :k])
        cosines.append(np.take_along_axis(scores, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(cosines)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def spherical_kmeans(
    unit_vectors: np.ndarray, cells: int, threshold: float
) -> np.ndarray:
    """Fit at most `cells` unit centroids to `unit_vectors`, which must be in random order.

    Near duplicates of earlier centroids are dropped so that a large group of duplicates stays in one cell.
    """
    centroids = unit_vectors[:cells]
    for _ in range(ITERATIONS):
        first_similar_idx = np.concatenate(
            [
                (scores >= threshold).argmax(axis=1)
                for scores in _iter_cosine_similarities(centroids, centroids)
            ]
        )
        centroids = centroids[np.unique(first_similar_idx)]
        nearest_idx = np.concatenate(
            [
                scores.argmax(axis=1)
                for scores in _iter_cosine_similarities(unit_vectors, centroids)
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_idx, unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _fit_centroids(
    distinct_vectors: DataFrame, threshold: float, sample_bytes: int
) -> dict[int, np.ndarray]:
    """Fit centroids per embedding dimension, sampling the vectors with the smallest hashes up to `sample_bytes`."""
    n_vectors, max_dim = distinct_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not n_vectors:
        return {}
    sample_size = min(
        math.ceil(math.sqrt(n_vectors)) * SAMPLE_ROWS_PER_CELL,
        max(sample_bytes // (8 * max_dim), 1),
    )
    sample_key = F.pmod(F.xxhash64("digest"), F.lit(n_vectors))
    sample = (
        distinct_vectors.where(sample_key < 2 * sample_size)
        .orderBy(sample_key, "digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    return {
        unit_vectors.shape[1]: spherical_kmeans(
            unit_vectors,
            math.ceil(math.sqrt(n_vectors * len(unit_vectors) / len(sample))),
            threshold,
        )
        for _, unit_vectors in _unit_vectors_by_dimension(
            sample["embedding"].combine_chunks()
        )
    }


def _assign_cells(
    batches: Iterable[pa.RecordBatch],
    centroids: Broadcast,
    threshold: float,
    probes: int,
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest `cells`, their `cosines` and its `core`. An unsampled dimension gets a single cell."""
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    for batch in batches:
        for row_indices, unit_vectors in _unit_vectors_by_dimension(batch["embedding"]):
            dim = unit_vectors.shape[1]
            dim_centroids = centroids.value.get(dim, np.eye(1, dim))
            cells, cosines = _find_nearest_centroids(
                unit_vectors, dim_centroids, probes
            )
            cells += dim << 32
            yield (
                batch.take(row_indices)
                .append_column("cells", _to_list_array(cells))
                .append_column("cosines", _to_list_array(cosines))
                .append_column(
                    "core",
                    pa.array(
                        np.where(cosines[:, 0] >= core_threshold, cells[:, 0], NO_CORE)
                    ),
                )
            )


def _fit_child_centroids(sample: pa.Table, threshold: float) -> pa.Table:
    """Fit the child `centroids` of a cell on a sample of its vectors."""
    _, unit_vectors = next(
        _unit_vectors_by_dimension(sample.sort_by("draw")["embedding"].combine_chunks())
    )
    centroids = spherical_kmeans(unit_vectors, sample["children"][0].as_py(), threshold)
    return pa.table({"cell": sample["cell"][:1], "centroids": [centroids.tobytes()]})


def _assign_child_cells(
    members: pa.Table, child_centroids: pa.Table, probes: int
) -> pa.Table:
    """Return the nearest child cells (`children`) and their `cosines` for a subset of a cell's vectors."""
    if not len(members):
        return _DESCENDED.empty_table()
    _, unit_vectors = next(
        _unit_vectors_by_dimension(members["embedding"].combine_chunks())
    )
    centroids = np.frombuffer(child_centroids["centroids"][0].as_buffer()).reshape(
        -1, unit_vectors.shape[1]
    )
    children, cosines = _find_nearest_centroids(unit_vectors, centroids, probes)
    return pa.table(
        [
            members["node"],
            members["cell"],
            _to_list_array(children),
            _to_list_array(cosines),
        ],
        schema=_DESCENDED,
    )


def _split_large_cells(
    placed: DataFrame, threshold: float, probes: int, block_rows: int, sample_bytes: int
) -> DataFrame:
    """Replace `cells` larger than one block with child cells, one level at a time.

    Core members do not count toward cell size. A cell holding more than half of its parent (or of the table, at the top
    level) is left as is, because splitting would not shrink it.
    """
    cell = F.col("cell")
    size = F.col("size")
    sample_key = F.xxhash64("node", "cell")
    assignments = placed.select(
        "node",
        "core",
        F.inline(F.arrays_zip("cells", "cosines")).alias("cell", "cosine"),
    )
    assignments = assignments.withColumn("parent_size", F.lit(placed.count()))
    vectors = placed.select("node", "embedding")
    max_sample_rows = max(
        sample_bytes // (8 * (placed.agg(F.max(F.size("embedding"))).first()[0] or 1)),
        1,
    )
    for level in itertools.count(1):
        level_probes = probes + level * PROBES_PER_LEVEL
        n_children = F.least(
            F.greatest(F.ceil(2 * size / block_rows), F.lit(2 * level_probes)),
            F.lit(MAX_CHILDREN),
        )
        large_cells = prepare_for_content_join(
            assignments.where(F.col("core") == NO_CORE)
            .groupBy(cell)
            .agg(F.count("*").alias("size"), F.max("parent_size").alias("parent_size"))
            .where((size > block_rows) & (2 * size <= F.col("parent_size")))
            .select(
                cell,
                size,
                n_children.alias("children"),
                F.ceil(size / (PIECE_BLOCKS * block_rows)).alias("pieces"),
            )
        )
        if large_cells.isEmpty():
            break
        members = materialize(
            assignments.join(large_cells, "cell")
            .join(vectors, "node")
            .withColumn("draw", sample_key)
        )
        child_centroids = materialize(
            members.where(
                F.pmod("draw", size)
                < F.least(
                    F.col("children") * SAMPLE_ROWS_PER_CELL, F.lit(max_sample_rows)
                )
            )
            .groupBy(cell)
            .applyInArrow(
                lambda sample: _fit_child_centroids(sample, threshold),
                "cell long, centroids binary",
            )
        )
        split_cells = prepare_for_content_join(
            child_centroids.join(large_cells, "cell").select(
                cell, size.alias("parent_size"), "pieces"
            )
        )
        replicated_centroids = child_centroids.join(split_cells, "cell").withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        )
        child_assignments = (
            members.join(split_cells.select(cell), "cell")
            .groupBy(cell, F.pmod("draw", "pieces").alias("piece"))
            .cogroup(replicated_centroids.groupBy(cell, "piece"))
            .applyInArrow(
                lambda rows, centroids: _assign_child_cells(
                    rows, centroids, level_probes
                ),
                from_arrow_schema(_DESCENDED),
            )
            .join(split_cells, "cell")
            .select(
                "node",
                "parent_size",
                cell,
                F.inline(F.arrays_zip("children", "cosines")).alias("child", "cosine"),
            )
            .select(
                "node", "parent_size", F.xxhash64(cell, "child").alias("cell"), "cosine"
            )
            .join(placed.select("node", "core"), "node")
        )
        similarity_rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("cosine"), cell)
        )
        child_assignments = (
            child_assignments.withColumn("nearness", similarity_rank)
            .where(F.col("nearness") <= level_probes)
            .drop("nearness")
        )
        assignments = materialize(
            assignments.join(split_cells, "cell", "left_anti").unionByName(
                child_assignments
            )
        )
    if level == 1:
        return placed
    cells_by_node = assignments.groupBy("node").agg(F.collect_list(cell).alias("cells"))
    return materialize(placed.drop("cells").join(cells_by_node, "node"))


def _compare_blocks(
    cell: int, low: int, high: int, rows: pa.Table, threshold: float
) -> pa.Table:
    """Compare blocks `low` and `high` of a cell and return per-node link counts and a spanning forest."""
    nodes, copy_counts, cores, blocks = (
        rows[name].to_numpy() for name in ("node", "copies", "core", "block")
    )
    _, unit_vectors = next(
        _unit_vectors_by_dimension(rows["embedding"].combine_chunks())
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    adjacency = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if low == high:
        adjacency = np.triu(adjacency, 1)
    left_matched = adjacency.any(axis=1)
    right_matched = adjacency.any(axis=0)
    left = left[left_matched]
    right = right[right_matched]
    adjacency = adjacency[left_matched][:, right_matched]

    # Count each pair only once: in its shared core if it has one, otherwise in its lowest-numbered shared cell.
    max_cells = pc.max(pc.list_value_length(rows["cells"])).as_py()
    padded_cells = pc.list_slice(
        rows["cells"], 0, max_cells, return_fixed_size_list=True
    )
    cells = (
        pc.list_flatten(padded_cells)
        .fill_null(cell)
        .to_numpy()
        .reshape(len(rows), max_cells)
    )
    adjacency &= (cores[left, None] != cores[right]) | (cores[right] == NO_CORE)
    for left_cells in cells[left].T:
        for right_cells in cells[right].T:
            adjacency &= (left_cells[:, None] != right_cells) | (right_cells >= cell)

    link_counts = np.zeros(len(rows), np.int64)
    link_counts[left] += adjacency @ copy_counts[right]
    link_counts[right] += copy_counts[left] @ adjacency
    roots = np.arange(len(rows))
    for row_idx, neighbour_mask in zip(left, adjacency):
        merge_mask = np.zeros(len(rows), bool)
        merge_mask[roots[right[neighbour_mask]]] = True
        roots[merge_mask[roots]] = roots[row_idx]
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_links(
    distinct_vectors: DataFrame,
    threshold: float,
    probes: int,
    block_rows: int,
    sample_bytes: int,
) -> DataFrame:
    broadcast_centroids = distinct_vectors.sparkSession.sparkContext.broadcast(
        _fit_centroids(distinct_vectors, threshold, sample_bytes)
    )
    vectors = distinct_vectors.select("node", "copies", "embedding")
    assigned_vectors = materialize(
        vectors.mapInArrow(
            partial(
                _assign_cells,
                centroids=broadcast_centroids,
                threshold=threshold,
                probes=probes,
            ),
            f"{vectors.schema.toDDL()}, cells array<long>, cosines array<double>, core long",
        )
    )

    large_cores = prepare_for_content_join(
        assigned_vectors.where(F.col("core") != NO_CORE)
        .groupBy("core")
        .agg(
            F.count("*").alias("members"),
            F.sum("copies").alias("core_copies"),
            F.min("node").alias("other"),
        )
        .where(F.col("members") > block_rows)
    )
    core_links = assigned_vectors.join(large_cores, "core").select(
        "node", "other", (F.col("core_copies") - F.col("copies")).alias("links")
    )
    core = F.when(F.col("members").isNull(), NO_CORE).otherwise(F.col("core"))
    assigned_vectors = (
        assigned_vectors.join(large_cores, "core", "left")
        .withColumn("core", core)
        .select(*assigned_vectors.columns)
    )
    reassigned_vectors = _split_large_cells(
        assigned_vectors, threshold, probes, block_rows, sample_bytes
    )
    block_pairs = _tiles(reassigned_vectors, block_rows).groupBy("cell", "low", "high")
    pairwise_links = block_pairs.applyInArrow(
        lambda key, rows: _compare_blocks(
            *(scalar.as_py() for scalar in key), rows, threshold
        ),
        "node long, other long, links long",
    )
    return pairwise_links.unionByName(core_links)


def _tiles(placed: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every block pair (cell, low, high) in which it is compared."""
    assignments = placed.withColumn("cell", F.explode("cells"))

    # Within a cell, each large core gets dedicated blocks, which do not need to be compared with each other.
    cell_window = Window.partitionBy("cell")
    block_layout = prepare_for_content_join(
        assignments.groupBy("cell", "core")
        .agg(F.ceil(F.count("*") / block_rows).alias("own_blocks"))
        .withColumn(
            "first_block",
            F.sum("own_blocks").over(cell_window.orderBy("core")) - F.col("own_blocks"),
        )
        .withColumn("all_blocks", F.sum("own_blocks").over(cell_window))
    )
    start_block = F.col("first_block")
    end_block = F.col("first_block") + F.col("own_blocks")
    blocks_to_compare = F.filter(
        F.sequence(F.lit(0), F.col("all_blocks") - 1),
        lambda block: (F.col("core") == NO_CORE)
        | (block < start_block)
        | (block >= end_block),
    )
    return (
        assignments.join(block_layout, ["cell", "core"])
        .withColumn(
            "block", start_block + F.pmod(F.xxhash64("node"), F.col("own_blocks"))
        )
        .withColumn("partner", F.explode(blocks_to_compare))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            "cell",
            "low",
            "high",
            "block",
            "node",
            "copies",
            "core",
            "cells",
            "embedding",
        )
    )


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    probes: int = PROBES,
    block_rows: int = BLOCK_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Group near duplicates in `vectors` (vec_id, embedding), returning `n_links`, `component_id` and `kept` per row.

    Vectors that share a cell are linked if their double-precision cosine similarity is at least `threshold`. There are
    no false positives; increasing `probes` improves recall, which `measure_recall` estimates. `component_id` is the
    minimum id in the connected component, and that vector is kept. Each set of centroids is fitted on at most about
    `sample_bytes` of vectors, but all rows are indexed and compared.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked. Neither are
    pairs with different dimensions. Duplicate rows count as copies and each produce an output row. A row with a null id
    is linked normally but never kept. Other columns are ignored, and empty input produces an empty result.
    """
    embedding = F.col("embedding")
    digest = F.concat_ws(
        ":", F.xxhash64(embedding), F.xxhash64(F.size(embedding), embedding)
    )
    hashed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(_is_valid_embedding(embedding), digest).alias("digest"),
    )
    with scratch_space():
        distinct_vectors = materialize(
            hashed_vectors.where(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.first(embedding).alias("embedding"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        groups = build_duplicate_groups(
            distinct_vectors,
            _find_links(distinct_vectors, threshold, probes, block_rows, sample_bytes),
        )

        vector_digests = materialize(hashed_vectors.drop("embedding"))
        invalid_vectors = vector_digests.where(F.col("digest").isNull()).select(
            "vec_id",
            F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").alias("component_id"),
        )
        result = (
            vector_digests.join(groups, "digest")
            .drop("digest")
            .unionByName(invalid_vectors)
        )
        is_representative = F.coalesce(
            F.col("vec_id") == F.col("component_id"), F.lit(False)
        )
        return materialize(result.withColumn("kept", is_representative), keep=True)


def _count_neighbours(
    batches: Iterable[pa.RecordBatch], queries: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, unit_vectors in _unit_vectors_by_dimension(batch["embedding"]):
            if (query_vectors := queries.value.get(unit_vectors.shape[1])) is not None:
                yield pa.record_batch(
                    {
                        "pairs": [
                            int((scores >= threshold).sum())
                            for scores in _iter_cosine_similarities(
                                unit_vectors, query_vectors
                            )
                        ]
                    }
                )


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    threshold: float = THRESHOLD,
    every: int = 100,
    block_rows: int = 8192,
) -> float:
    """Return the fraction of true links found in `result`, using vectors whose id is divisible by `every` as queries.

    Queries are compared with all other vectors by brute force, about `block_rows` queries per pass. Ids must be unique.
    Recall is 1 if there are no true links.
    """
    vectors = vectors.where(_is_valid_embedding(F.col("embedding")))
    is_query = F.col("vec_id") % every == 0
    n_queries = vectors.where(is_query).count()
    n_passes = math.ceil(n_queries / block_rows)
    n_pairs = 0
    for pass_idx in range(n_passes):
        query_block = vectors.where(
            is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(n_passes)) == pass_idx)
        ).select("embedding")
        queries_by_dim = {
            unit_vectors.shape[1]: unit_vectors
            for _, unit_vectors in _unit_vectors_by_dimension(
                query_block.toArrow()["embedding"].combine_chunks()
            )
        }
        broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries_by_dim)
        count_pairs = partial(
            _count_neighbours, queries=broadcast_queries, threshold=threshold
        )
        n_pairs += (
            vectors.select("embedding")
            .mapInArrow(count_pairs, "pairs long")
            .agg(F.sum("pairs"))
            .first()[0]
            or 0
        )
        broadcast_queries.destroy()
    n_true_links = n_pairs - n_queries
    return (
        result.where(is_query).agg(F.sum("n_links")).first()[0] / n_true_links
        if n_true_links > 0
        else 1.0
    )


def deduplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings at cosine similarity >= 0.9, ignoring labels, and mark the minimum id in each group as kept."""
    return group_similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

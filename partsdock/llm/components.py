"""Build duplicate groups from similarity search edges using connected components."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsdock.sources.scratch import materialize

BLOCK_LINKS = 1_000_000


def _find_block_roots(block: pa.Table) -> pa.RecordBatch:
    """Map each node in a block of edges to its root (`leader`), the lowest-ranked node in its local component."""
    endpoints = np.concatenate([block["node"].to_numpy(), block["other"].to_numpy()])
    ranks = np.concatenate(
        [block["node_rank"].to_numpy(), block["other_rank"].to_numpy()]
    )
    nodes, first_idx, inverse_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_idx], kind="stable")
    left, right = np.split(np.argsort(rank_order)[inverse_idx], 2)

    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch(
        {"node": nodes[rank_order], "leader": nodes[rank_order][roots]}
    )


def _contract_blocks(
    batches: Iterable[pa.RecordBatch], block_links: int
) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= block_links:
            yield _find_block_roots(pa.Table.from_batches(block))
            block = []
    if block:
        yield _find_block_roots(pa.Table.from_batches(block))


def connected_components(
    edges: DataFrame, block_links: int = BLOCK_LINKS, level: int = 0
) -> DataFrame:
    """Label each `node` in the integer edge list (node, other) with its `component`, the id of one member node.

    Tasks contract blocks of edges into star graphs. If a node belongs to several stars, their roots are connected and
    the resulting graph is solved recursively. Roots are chosen by a new pseudo-random rank at each level, so the graph
    shrinks by a constant factor even for long chains. A hub node costs one row per block regardless of its degree.
    """
    ranked_edges = edges.select(
        "node",
        "other",
        F.xxhash64(F.lit(level), "node").alias("node_rank"),
        F.xxhash64(F.lit(level), "other").alias("other_rank"),
    )
    stars = materialize(
        ranked_edges.mapInArrow(
            partial(_contract_blocks, block_links=block_links), "node long, leader long"
        )
    )
    parents = materialize(
        stars.groupBy("node").agg(
            F.min_by("leader", F.xxhash64(F.lit(level), "leader")).alias("parent")
        )
    )
    remaining_edges = materialize(
        stars.join(parents, "node")
        .filter(F.col("leader") != F.col("parent"))
        .select(F.col("leader").alias("node"), F.col("parent").alias("other"))
        .distinct()
    )
    n_blocks = math.ceil(remaining_edges.count() / block_links)
    if not n_blocks:
        return parents.withColumnRenamed("parent", "component")

    parent_components = connected_components(
        remaining_edges.coalesce(n_blocks), block_links, level + 1
    )
    return parents.join(
        parent_components.withColumnRenamed("node", "parent"), "parent", "left"
    ).select("node", F.coalesce("component", "parent").alias("component"))


def build_duplicate_groups(distinct_values: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `n_links` and `component_id` shared by the rows of each distinct `digest`.

    `distinct_values` has one row per value: `node`, `digest`, its row count (`copies`) and its minimum row id
    (`first_id`). A row (node, other, links) in `edges` means that `node` is connected to `other` and is directly linked
    to `links` additional rows. The result is materialized so that adaptive query execution can split the downstream
    join when a value is heavily skewed.
    """
    edges = materialize(edges)
    components = connected_components(edges.select("node", "other"))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_values = materialize(
        distinct_values.join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            "first_id",
            F.coalesce("component", "node").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    component_ids = materialize(
        labelled_values.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
    )
    return materialize(
        labelled_values.join(component_ids, "component").select(
            "digest", "n_links", "component_id"
        )
    )

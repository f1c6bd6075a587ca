"""Graph jobs over part links: cross-references to other brands, and returnable cores.

Links are `(node, other)` edges of an undirected graph. Each iteration is materialized to the shared work folder, which
truncates lineage and tolerates executor loss.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.jobs.master import current_items
from partsdock.jobs.products import parse_stored_section
from partsdock.model import PART_INTERCHANGE, PRODUCT_KEY
from partsdock.sources.scratch import materialize, scratch_space

BLOCK_LINKS_SETTING = "spark.partsdock.graphBlockLinks"
DEFAULT_BLOCK_LINKS = 1_000_000

# Contracting a node of at most this degree adds no more shortcut edges than the edges it removes.
LOW_DEGREE_THRESHOLD = 3

# Node IDs encode (brand, part number) and preserve its sort order: NUL is escaped and two NULs separate the fields.
_NUL = "\0"
_ESCAPED_NUL = "\0\1"
_SEPARATOR = "\0\0"


def _encode_node(brand: str, part_number: str) -> Column:
    return F.concat(
        F.replace(brand, F.lit(_NUL), F.lit(_ESCAPED_NUL)),
        F.lit(_SEPARATOR),
        part_number,
    )


def _decode_brand(node: str) -> Column:
    return F.replace(
        F.substring_index(node, _SEPARATOR, 1), F.lit(_ESCAPED_NUL), F.lit(_NUL)
    )


def _decode_part_number(node: str) -> Column:
    return F.substr(node, F.instr(node, _SEPARATOR) + len(_SEPARATOR))


def build_interchange_links(details: DataFrame) -> DataFrame:
    """Return an edge from each product to each cross-referenced part number, excluding placeholders and deletions."""
    return (
        parse_stored_section(details, PART_INTERCHANGE)
        .filter(
            (F.col("change_type") != "D")
            & (F.col("brand_label") != "")
            & ~F.col("part_number").isin("", "N/A")
        )
        .select(
            _encode_node("vendor", "sku").alias("node"),
            _encode_node("brand_label", "part_number").alias("other"),
        )
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) >= block_size:
            table = pa.Table.from_batches(pending)
            yield table.slice(0, block_size)
            pending = table.slice(block_size).to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)


def _find_block_roots(block: pa.Table) -> pa.RecordBatch:
    """Map each node in a block of edges to its root (`leader`), the lowest-ranked node in its local component."""
    endpoints = pa.concat_arrays(
        block["node"].chunks + block["other"].chunks
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices.to_numpy()] = np.concatenate(
        [block["node_rank"].to_numpy(), block["other_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks, kind="stable")
    left, right = np.split(np.argsort(rank_order)[endpoints.indices.to_numpy()], 2)

    parent = np.arange(len(ranks))
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(parent),
            "leader_rank": ranks[rank_order][parent],
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes get pseudo-random ranks and merge into the
    lowest-ranked locally connected node, shrinking the graph by a constant factor per iteration. Even long chains
    therefore converge in a logarithmic number of iterations. Local connectivity is computed per block of edges, which
    acts as a map-side combiner: a high-degree node emits only one row per block.
    """
    block_size = int(
        edges.sparkSession.conf.get(BLOCK_LINKS_SETTING, str(DEFAULT_BLOCK_LINKS))
    )
    mappings = []
    for seed in count():
        ranked_edges = edges.withColumns(
            {f"{end}_rank": F.xxhash64(F.lit(seed), end) for end in ("node", "other")}
        )
        block_roots = materialize(
            ranked_edges.mapInArrow(
                lambda batches: map(
                    _find_block_roots, _iter_blocks(batches, block_size)
                ),
                "node string, leader string, leader_rank bigint",
            )
        )
        mapping = materialize(
            block_roots.groupBy("node").agg(
                F.min(F.struct("leader_rank", "leader"))["leader"].alias("component"),
                (F.min("leader") != F.max("leader")).alias("torn"),
            )
        )
        mappings.append(mapping.drop("torn"))
        if mapping.filter(F.col("torn")).isEmpty():
            break
        edges = (
            block_roots.join(mapping, "node")
            .select(F.col("leader").alias("node"), F.col("component").alias("other"))
            .distinct()
            .join(mapping, "node")
            .filter(F.col("component") != F.col("other"))
            .select(F.col("component").alias("node"), "other")
            .distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(components) if mappings else components


def interchange_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each part with the smallest member and the size of its group of interchangeable parts."""
    details = spark.read.schema(schemas.STORED_DETAILS).parquet(
        f"{source}/stored_details.parquet"
    )
    with scratch_space():
        components = connected_components(build_interchange_links(details))
        groups = components.groupBy("component").agg(
            F.min("node").alias("smallest"), F.count("*").alias("group_size")
        )
        members = components.join(groups.hint("rebalance"), "component").select(
            _decode_brand("node").alias("brand"),
            _decode_part_number("node").alias("part_number"),
            _decode_brand("smallest").alias("group_brand"),
            _decode_part_number("smallest").alias("group_part_number"),
            "group_size",
        )
        return materialize(members, keep=True)


def _bypass_low_degree_nodes(weighted_edges: DataFrame, seed: int) -> DataFrame:
    """Contract a subset of low-degree nodes, replacing their incoming edges with shortcuts to their neighbours.

    A node is contracted only if its pseudo-random rank is below all of its neighbours', so no two adjacent nodes are.
    A contracted query node keeps its outgoing edges to receive distance updates, but no path can pass through it.
    """
    traversable_edges = weighted_edges.filter(F.col("passable"))
    nodes_to_contract = (
        traversable_edges.groupBy("node")
        .agg(
            F.count("*").alias("neighbours"),
            F.min(F.xxhash64(F.lit(seed), "other")).alias("lowest_rank"),
        )
        .filter(
            (F.col("neighbours") <= LOW_DEGREE_THRESHOLD)
            & (F.xxhash64(F.lit(seed), "node") < F.col("lowest_rank"))
        )
    )
    outgoing_edges = materialize(
        traversable_edges.join(nodes_to_contract.hint("rebalance"), "node", "left_semi")
        .groupBy("node")
        .agg(F.collect_list(F.struct("other", "hops")).alias("exits"))
    )
    return (
        weighted_edges.join(outgoing_edges, "node", "left")
        .withColumn("passable", F.col("passable") & F.col("exits").isNull())
        .filter(F.col("passable") | F.col("is_seeker"))
        .drop("exits")
        .join(outgoing_edges.withColumnRenamed("node", "other"), "other", "left")
        .withColumn("exit", F.explode_outer("exits"))
        .groupBy(
            "node",
            F.coalesce("exit.other", "other").alias("other"),
            "passable",
            "is_seeker",
        )
        .agg(F.min(F.col("hops") + F.coalesce("exit.hops", F.lit(0))).alias("hops"))
        .filter(F.col("node") != F.col("other"))
    )


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, query_nodes: DataFrame
) -> DataFrame:
    """Return each query node's nearest `source` and its distance in `hops`, or nulls if no source is reachable.

    Ties go to the smallest source. Edges are relaxed until convergence, as in Bellman-Ford, which alone would need one
    iteration per hop. Between iterations, some low-degree nodes are therefore bypassed with weighted shortcut edges.
    This shrinks chains, trees and ladder graphs by a constant factor, making their iteration count logarithmic.
    """
    edge_pair = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    weighted_edges = materialize(
        edges.filter(F.col("node") != F.col("other"))
        .select(F.inline(edge_pair))
        .distinct()
        .join(query_nodes.withColumn("is_seeker", F.lit(True)), "node", "left")
        .withColumns({"hops": F.lit(1), "passable": F.lit(True)})
    )
    distances = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    for seed in count():
        candidates = weighted_edges.join(
            distances.toDF("other", "further", "source"), "other"
        ).select(
            "node",
            (F.col("hops") + F.col("further")).alias("hops"),
            "source",
            F.lit(True).alias("is_news"),
        )
        updated_distances = materialize(
            distances.withColumn("is_news", F.lit(False))
            .unionByName(candidates)
            .groupBy("node")
            .agg(F.min(F.struct("hops", "source", "is_news")).alias("best"))
            .select("node", "best.*")
        )
        distances = updated_distances.drop("is_news")
        if updated_distances.filter(F.col("is_news")).isEmpty():
            return query_nodes.join(distances, "node", "left")
        weighted_edges = materialize(_bypass_low_degree_nodes(weighted_edges, seed))


def active_substitutes(spark: SparkSession, source: str) -> DataFrame:
    """Return the nearest active product by cross-reference hops, if any, for each obsolete product."""
    items = spark.read.schema(schemas.STORED_ITEMS).parquet(
        f"{source}/stored_items.parquet"
    )
    details = spark.read.schema(schemas.STORED_DETAILS).parquet(
        f"{source}/stored_details.parquet"
    )
    status = F.col("product_status")
    with scratch_space():
        latest_items = current_items(items, ["product_status"])
        products = materialize(
            latest_items.select(_encode_node("vendor", "sku").alias("node"), status)
        )
        active, obsolete = (
            products.filter(status == value).select("node")
            for value in ("Active", "Obsolete")
        )
        substitutes = find_nearest_sources(
            build_interchange_links(details), active, obsolete
        ).select(
            _decode_brand("node").alias("vendor"),
            _decode_part_number("node").alias("sku"),
            _decode_brand("source").alias("substitute_vendor"),
            _decode_part_number("source").alias("substitute_sku"),
            "hops",
        )
        return materialize(substitutes, keep=True)


def core_part_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each product's final core by following core part numbers through the same vendor's products.

    Uses pointer jumping: each iteration extends a path by the path of its last part, doubling its length. While acyclic
    paths remain, every iteration resolves at least one, so if none is resolved the remaining paths lead into cycles.
    """
    prices = spark.read.schema(schemas.STORED_PRICES).parquet(
        f"{source}/stored_prices.parquet"
    )
    cores = (
        prices.filter(
            (F.col("pricing_method") == "Core Pricing")
            & (F.col("core_part_number") != "")
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max(
                F.struct(
                    "submission_id", "pos", "core_part_number", "pricing_change_type"
                )
            ).alias("last")
        )
        .filter(~F.col("last.pricing_change_type").eqNullSafe("D"))
        .select(*PRODUCT_KEY, "last.core_part_number")
    )
    initial_state = {
        "reached": F.col("core_part_number"),
        "hops": F.lit(1).cast("long"),
        "ended": F.lit(False),
    }
    is_resolved, resolved_dfs = F.col("ended"), []

    with scratch_space():
        unresolved_paths = materialize(cores.withColumns(initial_state))
        while not (resolved_dfs and resolved_dfs[-1].isEmpty()):
            path_lookup = reduce(
                DataFrame.unionByName, resolved_dfs, unresolved_paths
            ).select(
                "vendor",
                F.col("sku").alias("reached"),
                F.struct("reached", "hops", "ended").alias("onward"),
            )
            extended_paths = materialize(
                unresolved_paths.join(
                    path_lookup, ["vendor", "reached"], "left"
                ).select(
                    *cores.columns,
                    F.coalesce("onward.reached", "reached").alias("reached"),
                    (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
                    F.coalesce("onward.ended", F.lit(True)).alias("ended"),
                )
            )
            resolved_dfs.append(extended_paths.filter(is_resolved))
            unresolved_paths = extended_paths.filter(~is_resolved)
        chains = reduce(DataFrame.unionByName, resolved_dfs, unresolved_paths).select(
            *cores.columns,
            F.when(is_resolved, F.col("reached")).alias("final_core"),
            F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
            (~is_resolved).alias("circular"),
        )
        return materialize(chains, keep=True)

"""Reshard Parquet files using minimum-cost flow to minimise the bytes moved between shards.

A single scan computes row sizes, and the rows are grouped into blocks of roughly equal size. The old shard sizes and
new shard capacities define a flow network whose solution gives the bytes to transfer between shards; each old shard's
blocks are then assigned to its transfers.
Only files with a reassigned block are read again and rewritten; all others stay in place. Rows are not shuffled
unless the file list is too large to broadcast.

The output folder contains `files` (the rewritten ones), `transfers`, `columns` (an empty table with the row schema)
and a `manifest` of each shard's files, which is written last. Source files are never modified or deleted. The driver
holds only a few numbers per file and shard, as it does when planning any scan.
"""

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsdock.llm.ordering import add_prefix_sums
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
    new_work_folder,
)

BLOCKS_PER_SHARD = 1024
DOCUMENT_SHARDS = 8

# Old shards absent from the new layout retain no data, so they share this sentinel ID in the flow network.
RETIRED = -1

_BLOCKS = "file string, first_row long, last_row long, bytes long"

# Spark formats a URI without a host as either "file:///a" or "file:/a".
_NO_HOST = r"(?<=:)///"


class Transfer(NamedTuple):
    old_shard: int
    shard: int
    bytes: int


@dataclass
class _Arc:
    head: int
    room: int
    cost: int


def min_cost_flow(
    num_nodes: int, edges: Sequence[tuple[int, int, int, int]], source: int, sink: int
) -> list[int]:
    """Return the flow on each edge (tail, head, capacity, cost) in a minimum-cost maximum flow.

    Uses successive shortest paths: each phase computes distances from the source in the residual graph, by cost and
    then hop count, and saturates all shortest paths to the sink.
    """
    arcs, adjacency = [], [[] for _ in range(num_nodes)]
    for tail, head, capacity, cost in edges:
        adjacency[tail].append(len(arcs))
        adjacency[head].append(len(arcs) + 1)
        arcs += [_Arc(head, capacity, cost), _Arc(tail, 0, -cost)]

    def distance_via(node: int, arc: _Arc) -> tuple[float, int]:
        return distance[node][0] + arc.cost, distance[node][1] + 1

    def push_flow(node: int, amount: float) -> int:
        if node == sink:
            return amount
        while pending_arcs[node]:
            arc = arcs[pending_arcs[node][-1]]
            reverse_arc = arcs[pending_arcs[node][-1] ^ 1]
            is_admissible = arc.room and distance[arc.head] == distance_via(node, arc)
            if is_admissible and (pushed := push_flow(arc.head, min(amount, arc.room))):
                arc.room -= pushed
                reverse_arc.room += pushed
                return pushed
            pending_arcs[node].pop()
        return 0

    while True:
        distance = [(math.inf, 0)] * num_nodes
        distance[source], queue = (0, 0), deque([source])
        while queue:
            node = queue.popleft()
            for arc in (arcs[arc_id] for arc_id in adjacency[node]):
                if arc.room and distance_via(node, arc) < distance[arc.head]:
                    distance[arc.head] = distance_via(node, arc)
                    queue.append(arc.head)
        if distance[sink][0] == math.inf:
            return [reverse_arc.room for reverse_arc in arcs[1::2]]
        pending_arcs = [arc_ids[::-1] for arc_ids in adjacency]
        while push_flow(source, math.inf):
            pass


def plan_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[Transfer]:
    """Plan transfers that move the fewest bytes while keeping each new shard i within `capacities[i]`.

    Retained bytes are listed as a zero-cost transfer from a shard to itself. All other bytes pass through a single
    hub node at a cost of 1, which keeps the network size linear in the number of shards.
    """
    if sum(capacities) < sum(sizes.values()):
        raise ValueError(
            f"The new shards hold {sum(capacities)} bytes, but there are {sum(sizes.values())}."
        )
    source, sink, hub = range(3)
    old_nodes = {shard: 3 + i for i, shard in enumerate(sorted(sizes))}
    new_nodes = {shard: 3 + len(old_nodes) + shard for shard in range(len(capacities))}
    edges = [
        *((source, node, sizes[shard], 0) for shard, node in old_nodes.items()),
        *(
            (node, new_nodes[shard], sizes[shard], 0)
            for shard, node in old_nodes.items()
            if shard in new_nodes
        ),
        *((node, hub, sizes[shard], 1) for shard, node in old_nodes.items()),
        *((hub, node, capacities[shard], 0) for shard, node in new_nodes.items()),
        *((node, sink, capacities[shard], 0) for shard, node in new_nodes.items()),
    ]
    flows = min_cost_flow(3 + len(old_nodes) + len(new_nodes), edges, source, sink)
    flow = {(tail, head): amount for (tail, head, _, _), amount in zip(edges, flows)}

    transfers = [
        Transfer(shard, shard, flow[old_nodes[shard], new_nodes[shard]])
        for shard in old_nodes
        if shard in new_nodes
    ]
    target_shards = deque(new_nodes)
    for old_shard, node in old_nodes.items():
        while flow[node, hub]:
            amount = min(flow[node, hub], flow[hub, new_nodes[target_shards[0]]])
            transfers.append(Transfer(old_shard, target_shards[0], amount))
            flow[node, hub] -= amount
            flow[hub, new_nodes[target_shards[0]]] -= amount
            if not flow[hub, new_nodes[target_shards[0]]]:
                target_shards.popleft()
    return [transfer for transfer in transfers if transfer.bytes]


def _read_rows_with_location(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Read the given file URIs, returning each record as a `row` struct with its source `file` and `row_index`."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
    rows = spark.read.parquet(*paths)
    metadata = rows.metadataColumn("_metadata")
    return rows.select(
        F.struct("*").alias("row"),
        F.regexp_replace(metadata["file_path"], _NO_HOST, "/").alias("file"),
        metadata["row_index"].alias("row_index"),
    )


def _group_rows_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows (file, row_index, bytes) of each file into blocks of roughly `block_bytes`.

    A row of at least that size gets its own block.
    """
    for batch in filter(len, batches):
        files = batch["file"]
        row_indices = batch["row_index"].to_numpy()
        sizes = batch["bytes"].to_numpy()
        is_discontiguous = (np.diff(row_indices) != 1) | (
            np.diff(files.dictionary_encode().indices) != 0
        )
        is_full = (np.diff((np.cumsum(sizes) - sizes) // block_bytes) > 0) | (
            sizes[1:] >= block_bytes
        )
        starts = np.flatnonzero(np.append(True, is_discontiguous | is_full))
        ends = np.append(starts[1:], len(batch)) - 1
        columns = [
            files.take(starts),
            row_indices[starts],
            row_indices[ends],
            np.add.reduceat(sizes, starts),
        ]
        yield pa.record_batch(columns, ["file", "first_row", "last_row", "bytes"])


def _assign_blocks_to_shards(
    blocks: DataFrame, transfers: Sequence[Transfer]
) -> DataFrame:
    """Return the row ranges (file, old_shard, shard, first_row, last_row, bytes) that implement the transfers.

    Blocks and transfers are mapped to cumulative byte offsets in `origin` order, retained bytes first. Each block is
    assigned to the transfer containing its midpoint, so few files are split and every transfer ends within half a
    block of its planned offset. The range join is binned, with about as many bins (`cell`) as transfers, so a block is
    compared only with the transfers in its bin.
    """
    sorted_transfers = sorted(transfers, key=lambda transfer: transfer.old_shard)
    offsets = list(
        accumulate((transfer.bytes for transfer in sorted_transfers), initial=0)
    )
    bin_bytes = offsets[-1] // len(offsets) + 1
    binned_ranges = [
        (bin_id, transfer.shard, low, high)
        for transfer, (low, high) in zip(sorted_transfers, pairwise(offsets))
        for bin_id in range(low // bin_bytes, (high - 1) // bin_bytes + 1)
    ]
    transfer_ranges = blocks.sparkSession.createDataFrame(
        binned_ranges, "cell long, shard int, low long, high long"
    )

    midpoint = F.col("bytes_before") + F.shiftright("bytes", 1)
    return (
        add_prefix_sums(
            blocks, ["origin", "file", "first_row"], bytes_before=F.col("bytes")
        )
        .withColumn("cell", F.call_function("div", midpoint, F.lit(bin_bytes)))
        .join(transfer_ranges, "cell")
        .filter((F.col("low") <= midpoint) & (midpoint < F.col("high")))
        .groupBy("file", "old_shard", "shard")
        .agg(
            F.min("first_row").alias("first_row"),
            F.max("last_row").alias("last_row"),
            F.sum("bytes").alias("bytes"),
        )
    )


def _rewrite_files(
    spark: SparkSession, files: Sequence[str], runs: DataFrame, folder: str
) -> DataFrame:
    """Write the row ranges of `files` to `folder`, partitioned by shard. Return (file, n_rows, shard) per new file."""
    rows = _read_rows_with_location(spark, files)
    partition_column = "shard"
    while partition_column in map(str.lower, rows.select("row.*").columns):
        partition_column += "_"
    (
        rows.join(prepare_for_content_join(runs), "file")
        .filter(F.col("row_index").between(F.col("first_row"), F.col("last_row")))
        .select("row.*", F.col("shard").alias(partition_column))
        .write.partitionBy(partition_column)
        .parquet(folder)
    )
    return (
        _read_rows_with_location(spark, spark.read.parquet(folder).inputFiles())
        .groupBy("file")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("shard", F.regexp_extract("file", r"=(\d+)/[^/]*$", 1).cast("int"))
    )


def reshard(
    spark: SparkSession,
    layout: Mapping[str, int],
    output: str,
    capacities: Sequence[float],
    relative: bool = True,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
) -> None:
    """Redistribute Parquet rows across shards 0 to `len(capacities) - 1`, writing to the new folder `output`.

    `layout` maps each file URI to its current shard. `capacities` are proportional weights if `relative`, otherwise
    bytes. A row's size is the UTF-8 byte length of its `text` plus one, so null and empty texts have size 1. Blocks
    are never split, and each new shard has about `blocks_per_shard` of them: a shard can deviate from its capacity by
    half a block, or half a very long text, at each split point in its share of an old shard.

    Rows are identified by file and row index. Duplicate rows, duplicate texts, nulls and columns of any name are all
    preserved, and duplicates may end up in different shards. Input with no rows produces an empty manifest.
    """
    rows = _read_rows_with_location(spark, layout)
    uris = [re.sub(_NO_HOST, "/", file) for file in layout]
    old_files = spark.createDataFrame(
        pa.table({"file": uris, "old_shard": pa.array(layout.values(), pa.int32())})
    )
    old_shard = F.col("old_shard")
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long") + 1
    origin = F.when(~old_shard.between(0, len(capacities) - 1), RETIRED).otherwise(
        old_shard
    )

    with scratch_space():
        row_sizes = materialize(rows.select("file", "row_index", size.alias("bytes")))
        block_bytes = (row_sizes.agg(F.sum("bytes")).first()[0] or 0) // (
            len(capacities) * blocks_per_shard
        ) + 1
        blocks = materialize(
            row_sizes.mapInArrow(
                partial(_group_rows_into_blocks, block_bytes=block_bytes), _BLOCKS
            )
            .join(old_files, "file", "left")
            .withColumn("origin", origin)
        )
        sizes = dict(blocks.groupBy("origin").agg(F.sum("bytes")).collect())
        if None in sizes:
            raise ValueError(
                "The layout must name single files by their URIs, as `DataFrame.inputFiles` does."
            )
        if relative:
            cumulative_weights = list(accumulate(map(Fraction, capacities), initial=0))
            offsets = [
                sum(sizes.values()) * weight // cumulative_weights[-1]
                for weight in cumulative_weights
            ]
            capacities = [end - start for start, end in pairwise(offsets)]
        runs = materialize(
            _assign_blocks_to_shards(blocks, plan_transfers(sizes, capacities))
        )

        runs.groupBy("old_shard", "shard").agg(
            F.sum("bytes").alias("bytes")
        ).write.parquet(f"{output}/transfers")
        rows.select("row.*").limit(0).write.parquet(f"{output}/columns")

        affected_files = (
            runs.filter(F.col("shard") != F.col("old_shard")).select("file").distinct()
        )
        files = runs.join(affected_files, "file", "left_anti").select(
            "file", "shard", (F.col("last_row") + 1).alias("n_rows")
        )
        if affected_uris := sorted(row.file for row in affected_files.collect()):
            files = files.unionByName(
                _rewrite_files(spark, affected_uris, runs, f"{output}/files")
            )

        first_slot = F.sum("n_rows").over(
            Window.partitionBy("shard").orderBy("file")
        ) - F.col("n_rows")
        files.withColumn("first_slot", first_slot).write.parquet(f"{output}/manifest")


def read_layout(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the file-to-shard mapping of a resharded table, for use in the next `reshard` call."""
    return dict(
        spark.read.parquet(f"{folder}/manifest").select("file", "shard").collect()
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a resharded table, adding or overwriting `shard` and `slot`, a contiguous zero-based index per shard."""
    manifest = prepare_for_content_join(spark.read.parquet(f"{folder}/manifest"))
    files = (
        list(read_layout(spark, folder))
        or spark.read.parquet(f"{folder}/columns").inputFiles()
    )
    indexed_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("first_slot") + F.col("row_index"))
    )
    return (
        _read_rows_with_location(spark, files)
        .join(manifest, "file")
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def reshard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reshard the documents table (one old shard per file) into eight shards of equal byte size and read them back."""
    files = sorted(spark.read.parquet(f"{sf_dir}/documents.parquet").inputFiles())
    output = new_work_folder(spark, "shards")
    reshard(
        spark,
        {file: shard for shard, file in enumerate(files)},
        output,
        [1] * DOCUMENT_SHARDS,
    )

    text = F.coalesce("text", F.lit("")).cast("binary")
    return read_shards(spark, output).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

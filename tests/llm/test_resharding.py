import zlib
from collections import Counter, defaultdict
from itertools import accumulate, permutations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from partsdock.llm import resharding
from partsdock.sources import scratch
from tests.support import bag

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "file", "row", "_metadata")),
    ]
)


def size_of(text: str | None) -> int:
    return len((text or "").encode()) + 1


def assert_gapless_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.lists(
        st.lists(st.integers(0, 20), min_size=4, max_size=4), min_size=4, max_size=4
    )
)
def test_min_cost_flow_matches_brute_force_assignment(costs):
    assignment_edges = [(i, 4 + j, 1, costs[i][j]) for i in range(4) for j in range(4)]
    edges = [
        *assignment_edges,
        *((8, i, 1, 0) for i in range(4)),
        *((4 + j, 9, 1, 0) for j in range(4)),
    ]
    flows = resharding.min_cost_flow(10, edges, 8, 9)
    min_cost = min(
        sum(costs[i][j] for i, j in enumerate(order))
        for order in permutations(range(4))
    )
    assert flows[len(assignment_edges) :] == [1] * 8
    assert sum(flow * cost for flow, (*_, cost) in zip(flows, edges)) == min_cost


@given(
    st.dictionaries(st.integers(0, 9), st.integers(0, 100)),
    st.lists(st.integers(0, 200), min_size=1, max_size=8),
)
def test_plan_transfers_moves_only_bytes_over_capacity(sizes, capacities):
    if sum(capacities) < sum(sizes.values()):
        with pytest.raises(ValueError, match="new shards hold"):
            resharding.plan_transfers(sizes, capacities)
        return
    sent = Counter()
    received = Counter()
    moved_bytes = 0
    for old_shard, new_shard, num_bytes in resharding.plan_transfers(sizes, capacities):
        sent[old_shard] += num_bytes
        received[new_shard] += num_bytes
        moved_bytes += num_bytes * (old_shard != new_shard)
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    assert sent == Counter(sizes) and received <= capacity_by_shard
    assert moved_bytes == (Counter(sizes) - capacity_by_shard).total()


def test_reshard_preserves_rows_and_rewrites_only_files_with_moved_rows(
    spark, tmp_path
):
    rng, layout, rows = Random(5), {}, []
    edge_cases = [(None, None), (None, ""), (1, "twin"), (1, "twin"), (2, "é" * 1500)]
    for file_index, (shard, count) in enumerate(
        [(0, 700), (0, 700), (1, 40), (7, 200)]
    ):
        texts = [
            (1000 * file_index + i, "x" * rng.randrange(200)) for i in range(count)
        ]
        file_rows = [(*row, "a", "b", "c") for row in texts + edge_cases]
        file = tmp_path / f"old {file_index} [100%].parquet"
        pq.write_table(pa.table(list(zip(*file_rows)), schema=SCHEMA), file)
        layout[
            spark.read.parquet(str(tmp_path / f"old {file_index} *")).inputFiles()[0]
        ] = shard
        rows += file_rows

    for step, weights in enumerate([[1, 1, 2], [1, 1, 2, 1]]):
        output_dir = str(tmp_path / f"new{step}")
        resharding.reshard(spark, layout, output_dir, weights, blocks_per_shard=100)
        actual, layout = resharding.read_shards(
            spark, output_dir
        ).collect(), resharding.read_layout(spark, output_dir)
        assert bag(row[:5] for row in actual) == bag(rows)
        assert_gapless_slots(actual)
        total_bytes = sum(size_of(row.text) for row in actual)
        for shard, weight in enumerate(weights):
            shard_bytes = sum(size_of(row.text) for row in actual if row.shard == shard)
            assert shard_bytes == pytest.approx(
                total_bytes * weight / sum(weights), abs=4000
            )
        if step == 0:
            assert [shard for file, shard in layout.items() if "/old" in file] == [1]


def test_clustered_long_texts_approximate_row_by_row_assignment(spark, tmp_path):
    texts = ["x" * 500_000] * 48 + ["ten bytes!"] * 400_000
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}), tmp_path / "old.parquet"
    )
    resharding.reshard(
        spark, {(tmp_path / "old.parquet").as_uri(): 0}, str(tmp_path / "new"), [1] * 8
    )
    shards = (
        resharding.read_shards(spark, str(tmp_path / "new"))
        .orderBy("doc_id")
        .select("shard")
        .toArrow()["shard"]
    )

    sizes = list(map(size_of, texts))
    shard_bytes = Counter()
    misplaced_bytes = 0
    target_bytes = sum(sizes) / 8
    for shard, size, end in zip(
        shards.to_pylist(), sizes, accumulate(sizes), strict=True
    ):
        shard_bytes[shard] += size
        misplaced_bytes += size * (shard != (end - size / 2) // target_bytes)
    assert all(
        abs(shard_bytes[shard] - target_bytes) <= max(sizes) for shard in range(8)
    )
    assert misplaced_bytes <= 7 * target_bytes / resharding.BLOCKS_PER_SHARD
    assert bag(spark.read.parquet(str(tmp_path / "new/transfers"))) == bag(
        (0, *item) for item in shard_bytes.items()
    )


def test_retired_shards_share_one_flow_node_but_keep_their_ids(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_plan_transfers = resharding.plan_transfers
    monkeypatch.setattr(
        resharding,
        "plan_transfers",
        lambda *args: calls.append(args) or original_plan_transfers(*args),
    )
    for shard in range(30):
        pq.write_table(
            pa.table({"text": ["nine byte"] * 4}), tmp_path / f"{shard:02}.parquet"
        )
    layout = {(tmp_path / f"{shard:02}.parquet").as_uri(): shard for shard in range(30)}
    resharding.reshard(spark, layout, str(tmp_path / "new"), [1, 1])
    assert calls == [({0: 40, 1: 40, resharding.RETIRED: 28 * 40}, [600, 600])]
    assert bag(spark.read.parquet(str(tmp_path / "new/transfers"))) == bag(
        (shard, shard if shard < 2 else shard // 16, 40) for shard in range(30)
    )


def test_existing_shard_column_is_preserved_in_output_files(spark, tmp_path):
    pq.write_table(
        pa.table({"text": ["a", "b"], "shard": ["mine", "mine"]}),
        tmp_path / "old.parquet",
    )
    resharding.reshard(
        spark,
        {(tmp_path / "old.parquet").as_uri(): 0},
        str(tmp_path / "new"),
        [2, 2],
        relative=False,
    )
    layout = resharding.read_layout(spark, str(tmp_path / "new"))
    assert sorted(layout.values()) == [0, 1]
    assert bag(spark.read.parquet(*layout)) == bag([("a", "mine"), ("b", "mine")])


def test_file_lists_over_size_limit_are_not_broadcast(
    spark, tmp_path, configured, monkeypatch, written_plans
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    pq.write_table(
        pa.table({"doc_id": range(80), "text": ["words"] * 80}),
        tmp_path / "documents.parquet",
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        resharding.reshard_documents(spark, str(tmp_path)).write.parquet(
            str(tmp_path / "report")
        )
    assert not any("Broadcast" in plan for plan in written_plans)

    actual = spark.read.parquet(str(tmp_path / "report")).collect()
    assert sorted(row.doc_id for row in actual) == list(range(80))
    assert Counter(row.shard for row in actual) == dict.fromkeys(range(8), 10)
    assert_gapless_slots(actual)


def test_empty_input_produces_empty_shards(spark, tmp_path):
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert resharding.reshard_documents(spark, str(tmp_path)).collect() == []


def test_sample_documents_are_balanced_across_eight_shards(spark, sample_data):
    source_dir = str(sample_data / "sf0.01")
    rows = (
        spark.read.parquet(f"{source_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = resharding.reshard_documents(spark, source_dir).collect()
    assert bag(row[:3] for row in actual) == bag(
        (doc_id, size_of(text), zlib.crc32((text or "").encode()))
        for doc_id, text in rows
    )
    assert_gapless_slots(actual)
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(8)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 8) <= max(row.size for row in actual)
        for size in shard_sizes
    )

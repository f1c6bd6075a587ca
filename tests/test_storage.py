"""Tests for scratch storage, committed tables and the lake directory."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from partsdock.jobs import inventory
from partsdock.sources import scratch
from partsdock.sources import store as store_module
from partsdock.sources.buckets import BUCKET_ROWS_SETTING
from partsdock.sources.files import Folder, StorageError
from partsdock.sources.lake import Lake
from partsdock.sources.scratch import materialize, scratch_space, new_work_folder
from partsdock.sources.store import Store
from tests.support import bag, read_lake_files, run_sql, sha256


def files(spark, contents: dict[str, bytes]):
    return spark.createDataFrame(
        list(contents.items()), "object_path string, file_bytes binary"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_space_cleans_up_only_its_own_files(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    existing_dir = get_data_dir(materialize(spark.range(1)))
    with scratch_space():
        outer_dir = get_data_dir(materialize(spark.range(1)))
        with scratch_space():
            inner_dir = get_data_dir(materialize(spark.range(1)))
        assert (outer_dir.exists(), inner_dir.exists()) == (True, False)
    assert (existing_dir.exists(), outer_dir.exists()) == (True, False)


def test_scratch_space_cleans_up_on_failure(spark):
    with pytest.raises(InterruptedError), scratch_space():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        raise InterruptedError("stopped by the test")
    assert not Path(file.removeprefix("file://")).parent.exists()


def test_content_join_broadcasts_only_tables_within_size_limit(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(
        scratch, "MAX_BROADCAST_BYTES", 1000 + 10 * scratch.HASH_ENTRY_BYTES
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        for path_length, should_broadcast in ((10, True), (100, False)):
            paths_df = scratch.prepare_for_content_join(
                spark.range(10).withColumn("path", F.lit("x" * path_length))
            )
            plan = (
                spark.range(10)
                .join(paths_df, "id")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            assert ("Broadcast" in plan) == should_broadcast


def test_broadcast_size_includes_row_overhead_and_nested_values(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 2000)

    def is_broadcast(df) -> bool:
        joined_df = spark.range(10).join(scratch.prepare_for_content_join(df), "id")
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not is_broadcast(spark.range(100))
        for name, should_broadcast in ((None, True), ("x", True), ("x" * 2000, False)):
            nested = F.struct(
                F.array(F.create_map(F.lit("name"), F.lit(name).cast("string"))).alias(
                    "files"
                )
            )
            assert (
                is_broadcast(spark.range(1).withColumn("nested", nested))
                == should_broadcast
            )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(cluster_spark, "rows")


def test_appends_and_upserts_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    root = tmp_path / "a b 100%"
    for run in range(7):
        df = spark.range(run, run + 2).withColumn("run", F.lit(run))
        with Store(spark, root).commit(last_run=run) as commit:
            commit.replace("last", df)
            commit.append("all", df)
            commit.upsert("newest", df, ["id"])
    store = Store(spark, f"file:{root}")
    assert (store.notes, store["last"].count(), store["all"].count()) == (
        {"last_run": 6},
        2,
        14,
    )
    assert len(store.tables["newest"]["folders"]) == 3
    assert bag(store["newest"]) == bag((row_id, min(row_id, 6)) for row_id in range(8))
    assert bag(store.matching("newest", spark.range(4, 5))) == bag([(4, 4)])


def test_lookup_finds_outlier_and_recent_keys(spark):
    lookup_keys = [3, 70, *range(500, 1200)]
    keys_df = spark.createDataFrame(
        [(None,), *((key,) for key in lookup_keys)], "id long"
    )
    matched_df = store_module.read_matching_rows(
        materialize(spark.range(1000)), keys_df
    )
    assert bag(matched_df) == bag([key] for key in lookup_keys if key < 1000)


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.replace("a", spark.range(1))
        commit.replace("b", spark.range(1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), store.commit() as commit:
        commit.replace("a", spark.range(5))
        commit.replace("b", spark.range(5).withColumn("id", 1 / F.col("id")))
    assert [Store(spark, tmp_path)[name].count() for name in "ab"] == [1, 1]


def test_commit_detects_concurrent_writer(spark, tmp_path):
    first_store = Store(spark, tmp_path)
    second_store = Store(spark, tmp_path)
    with first_store.commit(writer=1):
        pass
    with pytest.raises(FileExistsError), second_store.commit(writer=2):
        pass
    assert Store(spark, tmp_path).notes == {"writer": 1}


@pytest.fixture(scope="module")
def messy_lake(spark, messy, tmp_path_factory) -> Path:
    lake_dir = tmp_path_factory.mktemp("lake")
    Lake(spark, lake_dir).put(spark.read.parquet(f"{messy}/lake_objects.parquet"))
    return lake_dir


def test_restored_lake_matches_source_bytes(messy_lake, messy_rows):
    assert read_lake_files(messy_lake) == {
        row["object_path"]: row["file_bytes"] for row in messy_rows["lake_objects"]
    }


@pytest.mark.parametrize(
    "limit",
    [
        {},
        {"vendor": "Acme"},
        {"kind": "notifymarker"},
        {"vendor": "Pièces 100% #2", "kind": "logs"},
    ],
    ids=str,
)
def test_directory_scan_matches_table_scan(spark, messy, messy_lake, limit):
    scanned_df = inventory.scan_objects(spark, messy, lake=messy_lake, **limit)
    assert (
        bag(scanned_df) == bag(inventory.scan_objects(spark, messy, **limit)) != bag([])
    )
    assert all(
        row[column] == value
        for row in scanned_df.collect()
        for column, value in limit.items()
    )


def test_single_vendor_listing_uses_multiple_partitions(spark, messy_lake):
    assert (
        Lake(spark, messy_lake)
        .list(vendor="Acme")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_directory_manifests_match_table_manifests(
    spark, messy, messy_lake, tmp_path, published
):
    manifests_df = inventory.read_manifests(spark, messy, tmp_path, messy_lake)
    assert bag(manifests_df) == bag(inventory.read_manifests(spark, messy))
    assert (
        published(tmp_path, "quarantine").count()
        == manifests_df.filter(~F.col("readable")).count()
        > 0
    )


@pytest.mark.parametrize(
    "audit",
    [
        inventory.lake_integrity_audit,
        inventory.duplicate_content,
        inventory.pricing_review_lag,
        inventory.latest_manifest,
        inventory.feed_snapshot_as_of,
    ],
)
def test_directory_audit_matches_sql(spark, messy, messy_lake, audit):
    assert bag(audit(spark, messy, lake=messy_lake)) == bag(
        run_sql(messy, audit.__name__)[1]
    )


def test_storage_growth_counts_every_file_in_directory(spark, messy, messy_lake):
    growth_rows = inventory.lake_storage_growth(spark, messy, messy_lake).collect()
    assert sum(row.file_count for row in growth_rows) == len(
        read_lake_files(messy_lake)
    )


def test_large_files_are_hashed_in_full(spark, tmp_path):
    content = bytes(range(251)) * 40_000
    lake = Lake(spark, tmp_path)
    lake.put(files(spark, {"bronze/big.gz": content}))
    assert lake.fingerprint(lake.list()).first()[-2:] == (len(content), sha256(content))


@pytest.mark.parametrize("path", ["../outside", "/absolute", "a/../../b", "a//b"])
def test_put_rejects_unsafe_paths(spark, tmp_path, path):
    with pytest.raises(Exception, match="inside the folder"):
        Lake(spark, tmp_path / "lake").put(files(spark, {path: b"x"}).coalesce(1))
    assert not any(tmp_path.iterdir())


def test_soft_deleted_object_is_hidden_until_rewritten(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    lake.put(files(spark, {"c/a": b"1", "c/b": b"2", "c/c": b"3"}))
    lake.delete(files(spark, {"c/a": b"", "c/b": b""}))
    assert bag(lake.list().select("object_path")) == bag([["c/c"]])
    lake.put(files(spark, {"c/a": b"again"}))
    assert bag(lake.list().select("object_path", "size_bytes")) == bag(
        [("c/a", 5), ("c/c", 1)]
    )
    assert bag(lake.deleted()) == bag(lake.list(deleted=True))
    assert bag(lake.deleted().select("object_path", "size_bytes")) == bag([("c/b", 1)])
    assert read_lake_files(tmp_path)["c/b"] == b"2"


def test_bloom_filter_keeps_all_keys_with_few_false_positives_even_when_undersized(
    spark, monkeypatch
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    assert bag(scratch.apply_bloom_filter(df, keys_df)) == bag(keys_df)
    monkeypatch.setattr(scratch, "SIEVE_CELL_BITS", 7)
    candidates = bag(scratch.apply_bloom_filter(df, keys_df))
    assert bag(keys_df) <= candidates and 1000 < candidates.total() < 6000


def test_filter_by_keys_is_exact_across_files_row_groups_and_duplicate_or_null_keys(
    spark, tmp_path, configured
):
    df = spark.range(0, 30_000, 1, 3).select(
        F.nullif(F.col("id") % 20_000, F.lit(7)).alias("key"), "id"
    )
    df.write.option("parquet.block.size", 16_384).parquet(str(tmp_path / "rows"))
    keys_df = df.filter(F.col("key").isNull() | (F.xxhash64("key") % 3 == 0)).select(
        "key"
    )
    with configured({"spark.sql.files.maxPartitionBytes": "32k"}), scratch_space():
        parquet_df = spark.read.parquet(str(tmp_path / "rows"))
        assert bag(scratch.filter_by_keys(parquet_df, keys_df)) == bag(
            df.join(keys_df, "key", "left_semi")
        )
        assert scratch.filter_by_keys(parquet_df, keys_df.limit(0)).isEmpty()


def test_flat_directory_metadata_lookup_is_spread_across_all_tasks(spark, tmp_path):
    markers = {f"bronze/raw/notifymarker/{i}.json": b"x" * (i % 7) for i in range(800)}
    lake = Lake(spark, tmp_path)
    lake.put(files(spark, markers))
    assert {
        entry[2:] for entry in Folder(lake.root).children("bronze/raw/notifymarker")
    } == {(None, None)}

    listing_df = lake.list(kind="notifymarker")
    task_counts = listing_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(task_counts) == lake.tasks
        and max(row["count"] for row in task_counts) < 2 * len(markers) / lake.tasks
    )
    assert bag(
        listing_df.select("object_path", "size_bytes", F.unix_micros("modified_at"))
    ) == bag(
        (path, len(content), (tmp_path / path).stat().st_mtime_ns // 1000)
        for path, content in markers.items()
    )


def test_listing_includes_only_requested_vendors(spark, messy_lake):
    lake = Lake(spark, messy_lake)
    vendors_df = spark.createDataFrame([("Acme",), ("Acme",), (None,)], "vendor string")
    assert (
        bag(lake.list(vendors=vendors_df)) == bag(lake.list(vendor="Acme")) != bag([])
    )


def test_incremental_scan_hashes_only_new_and_changed_files(
    spark, tmp_path, hashed_paths
):
    lake = Lake(spark, tmp_path / "lake")
    output = tmp_path / "out"
    lake.put(
        files(
            spark,
            {"c/same": b"1", "c/rewritten": b"2", "c/grown": b"3", "c/lost": b"4"},
        )
    )
    inventory.scan_objects(spark, "unused", output, lake.root)
    assert len(hashed_paths) == 4

    original_mtime_ns = (tmp_path / "lake/c/grown").stat().st_mtime_ns
    lake.put(files(spark, {"c/rewritten": b"5", "c/grown": b"33", "c/new": b"6"}))
    os.utime(tmp_path / "lake/c/grown", ns=(original_mtime_ns, original_mtime_ns))
    (tmp_path / "lake/c/lost").unlink()
    for expected_paths in (["c/grown", "c/new", "c/rewritten"], []):
        hashed_paths.clear()
        scanned_df = inventory.scan_objects(spark, "unused", output, lake.root).select(
            "object_path", "sha256"
        )
        assert sorted(hashed_paths) == expected_paths
        assert bag(scanned_df) == bag(
            (path, sha256(content))
            for path, content in read_lake_files(tmp_path / "lake").items()
        )


def test_lake_changes_are_detected_between_scans(spark, tmp_path):
    def detect_changes() -> dict[str, str]:
        changes_df = inventory.lake_changes(spark, lake.root, tmp_path / "out")
        return dict(changes_df.select("object_path", "change_kind").collect())

    lake = Lake(spark, tmp_path / "lake")
    initial_files = dict.fromkeys(
        ["c/same", "c/rewritten", "c/changed", "c/removed"], b"1"
    )
    lake.put(files(spark, initial_files))
    assert detect_changes() == dict.fromkeys(initial_files, "added")
    lake.put(files(spark, {"c/rewritten": b"1", "c/changed": b"2", "c/added": b""}))
    lake.delete(files(spark, {"c/removed": b""}))
    assert detect_changes() == {
        f"c/{kind}": kind for kind in ("rewritten", "changed", "added", "removed")
    }


def test_remote_storage_lists_metadata_and_rejects_existing_path(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        "partsdock.sources.files.open_location", lambda location: (remote_fs, "bucket")
    )
    (tmp_path / "bucket/c").mkdir(parents=True)
    folder = Folder("any://bucket")
    assert [folder.write_new("c/a", content) for content in (b"first", b"second")] == [
        True,
        False,
    ]
    (listed,), (described, missing) = folder.children("c"), folder.details(
        ["c/a", "c/b"]
    )
    assert (
        listed == described
        and listed[:3] == ("c/a", True, 5)
        and missing == ("c/b", False, None, None)
    )


def test_digest_is_not_cached_when_mtime_is_too_recent(spark, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    future_mtime = int(time.time()) + 600
    for content in (b"1", b"2"):
        lake.put(files(spark, {"c/busy": content}))
        os.utime(tmp_path / "lake/c/busy", (future_mtime, future_mtime))
        assert inventory.scan_objects(
            spark, "unused", tmp_path / "out", lake.root
        ).first().sha256 == sha256(content)


def test_shared_index_isolates_digests_per_lake(spark, tmp_path):
    for name in ("a", "b"):
        Lake(spark, tmp_path / name).put(files(spark, {"c/file": name.encode()}))
        os.utime(tmp_path / name / "c/file", (1, 1))
        scanned_df = inventory.scan_objects(
            spark, "unused", lake=tmp_path / name, index=tmp_path / "index"
        )
        assert scanned_df.first().sha256 == sha256(name.encode())


def test_bucketed_lookup_prunes_files_and_returns_latest_rows(
    spark, tmp_path, configured, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 3)
    store = Store(spark, tmp_path)
    row_counts = (2000, 30, 700, 300, 0)
    with configured({BUCKET_ROWS_SETTING: 50}):
        for run, row_count in enumerate(row_counts):
            with store.commit() as commit:
                commit.upsert(
                    "state",
                    spark.range(row_count).withColumn("run", F.lit(run)),
                    ["id"],
                    bucket_by=["id"],
                )
            assert store.matching("state", spark.range(0)).isEmpty()
    matched_df = store.matching(
        "state",
        spark.createDataFrame([(5,), (500,), (1500,), (9999,), (None,)], "id int"),
    )
    assert bag(matched_df) == bag([(5, 3), (500, 2), (1500, 0)])
    assert bag(store["state"].groupBy("run").count()) == bag(
        [(3, 300), (2, 400), (0, 1300)]
    )
    assert 3 * sum("/state/" in file for file in matched_df.inputFiles()) < len(
        store["state"].inputFiles()
    )


def test_write_new_succeeds_for_only_one_concurrent_writer(tmp_path):
    folder = Folder(tmp_path.as_uri())
    with ThreadPoolExecutor(16) as pool:
        results = list(
            pool.map(
                lambda writer_id: folder.write_new("log/1", b"%d" % writer_id),
                range(64),
            )
        )
    assert (results.count(True), folder.read("log/1")) == (
        1,
        b"%d" % results.index(True),
    )
    assert not any((tmp_path / "_staging").iterdir())


def test_read_failure_is_not_treated_as_file_corruption(tmp_path, monkeypatch):
    def raise_connection_reset(num_bytes: int, offset: int):
        raise ConnectionResetError("made up for the test")

    failing_file = nullcontext(
        SimpleNamespace(size=lambda: 9, read_at=raise_connection_reset)
    )
    monkeypatch.setattr(Folder, "open", lambda folder, path: failing_file)
    with pytest.raises(StorageError), Folder(tmp_path.as_uri()).open_for_parsing(
        "any"
    ) as stream:
        stream.read()

"""Tests for deferred deletions when the lake changes between planning and execution."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from partsdock.jobs import assets, purge
from partsdock.sources.lake import Lake
from partsdock.sources.store import new_run
from tests.support import (
    NOON,
    append_rows,
    bag,
    chosen,
    read_lake_files,
    lake_objects,
    selection,
    write_tables,
)


def archive(name: str, vendor: str = "Acme") -> str:
    return f"bronze/raw/vendor={vendor}/assets/{name}"


def make_purge_request(request_id: int, vendor: str, *keep_paths: str) -> dict:
    blob_paths = [path.removeprefix("bronze/") for path in keep_paths]
    return {
        "request_id": request_id,
        "received_at": NOON,
        "vendor": vendor,
        "keep_blob_paths": blob_paths,
    }


def apply_purge_list(purge_list_df, lake: Path) -> None:
    """Simulate the storage tooling in the test directory: delete listed files whose size and mtime still match."""
    for row in purge_list_df.withColumn(
        "modified_at", F.unix_micros("modified_at")
    ).collect():
        file_stat = (lake / row.stored_path).stat()
        if (file_stat.st_size, file_stat.st_mtime_ns // 1000) == (
            row.size_bytes,
            row.modified_at,
        ):
            (lake / row.stored_path).unlink()


OLD, LONG, AGAIN, REUSED, NEWEST = map(
    archive, ["1_old.zip", "2" * 300, "3_again.zip", "4_reused.zip", "z.zip"]
)
WIPED = archive("1.zip", "Wiped")
LAST = archive("2.zip", "Wiped")
FEED_PATH = "bronze/raw/vendor=Acme/product/feed.xml"
STORED_FILES = {
    OLD: b"1",
    LONG: b"22",
    AGAIN: b"333",
    REUSED: b"4444",
    NEWEST: b"5",
    WIPED: b"",
    LAST: b"77",
    FEED_PATH: b"8",
}


@pytest.fixture
def source(tmp_path) -> str:
    return write_tables(
        tmp_path,
        lake_objects=lake_objects(STORED_FILES),
        cleanup_requests=[
            make_purge_request(1, "Acme", LONG, NEWEST),
            make_purge_request(2, "Wiped"),
        ],
        asset_selections=[selection(1, chosen("reused.zip", STORED_FILES[REUSED]))],
    )


@pytest.fixture
def lake(spark, source, tmp_path) -> Path:
    return assets.copy_to_lake(spark, source, tmp_path / "lake", "assets", "product")


@pytest.fixture
def listed(spark, lake):
    return lambda: {row.object_path for row in Lake(spark, lake).list().collect()}


@pytest.fixture
def purging(spark, source, lake, tmp_path):
    """Return a purge runner for cleanup and retention plans, with one archive rewritten and one reused after planning."""
    assets.cleanup_stale_assets(spark, source, tmp_path / "cleanup", lake)
    assets.expire_old_assets(spark, source, tmp_path / "retention", lake)
    assets.sync_assets(spark, source, tmp_path / "sync", lake)
    (lake / AGAIN).write_bytes(STORED_FILES[AGAIN])
    plan_dirs = [tmp_path / "cleanup", tmp_path / "retention"]
    sync_dirs = [tmp_path / "sync"]
    return lambda **options: bag(
        purge.purge_planned(
            spark, lake, plan_dirs, tmp_path / "purge", sync_dirs, **options
        )
    )


EXPECTED_OUTCOMES = bag(
    [
        (OLD, "Acme", "removed", 1),
        (LONG, "Acme", "removed", 2),
        (AGAIN, "Acme", "stored_again", 0),
        (REUSED, "Acme", "in_use", 0),
        (WIPED, "Wiped", "removed", 0),
        (LAST, "Wiped", "held", 0),
    ]
)
RETAINED_PATHS = {AGAIN, REUSED, NEWEST, LAST, FEED_PATH}


def test_purge_skips_rewritten_and_reused_archives(
    purging, listed, lake, tmp_path, published
):
    files_before = read_lake_files(lake)
    assert (purging(), listed()) == (EXPECTED_OUTCOMES, STORED_FILES.keys())
    assert (purging(apply=True), listed()) == (EXPECTED_OUTCOMES, RETAINED_PATHS)
    assert read_lake_files(lake) == files_before

    apply_purge_list(published(tmp_path / "purge", "purge_list"), lake)
    assert read_lake_files(lake) == {
        path: STORED_FILES[path] for path in RETAINED_PATHS
    }
    paths_before_rerun = sorted(lake.rglob("*"))
    assert (purging(apply=True), sorted(lake.rglob("*"))) == (
        EXPECTED_OUTCOMES,
        paths_before_rerun,
    )
    assert published(tmp_path / "purge", "purge_list").isEmpty()


def test_interrupted_purge_recovers_and_empty_keep_list_requires_opt_in(
    purging, listed, stop_after_publishing
):
    with pytest.raises(InterruptedError), stop_after_publishing():
        purging(apply=True)
    assert (purging(apply=True), listed()) == (EXPECTED_OUTCOMES, RETAINED_PATHS)
    assert purging(apply=True, allow_empty_keep_list=True) - EXPECTED_OUTCOMES == bag(
        [(LAST, "Wiped", "removed", 2)]
    )
    assert listed() == RETAINED_PATHS - {LAST}


def test_file_rewritten_externally_after_soft_delete_is_not_purged(
    spark, source, lake, listed, tmp_path
):
    assert purge.write_purge_list(spark, lake, tmp_path / "purge").isEmpty()
    assets.expire_old_assets(spark, source, tmp_path / "retention", lake, apply=True)
    stale_purge_list_df = purge.write_purge_list(spark, lake, tmp_path / "purge")
    assert {row.object_path for row in stale_purge_list_df.collect()} == {
        OLD,
        LONG,
        AGAIN,
        REUSED,
        WIPED,
    }

    (lake / AGAIN).write_bytes(STORED_FILES[AGAIN])
    assert listed() == {AGAIN, NEWEST, LAST, FEED_PATH}
    assert purge.write_purge_list(spark, lake, tmp_path / "purge").count() == 4
    apply_purge_list(stale_purge_list_df, lake)
    assert read_lake_files(lake).keys() == listed()


def test_soft_deleted_archive_is_restored_only_if_reused_after_planning(
    spark, source, lake, listed, tmp_path
):
    def run_sync(*selections: dict) -> None:
        append_rows(source, "asset_selections", list(selections))
        assets.sync_assets(spark, source, tmp_path / "sync", lake, apply=True)

    run_sync()
    deletions_df = assets.expire_old_assets(spark, source, tmp_path / "retention", lake)
    run_sync(selection(2, chosen("old.zip", STORED_FILES[OLD])))
    run_sync()
    Lake(spark, lake).delete(deletions_df)
    outcomes_df = purge.purge_planned(
        spark, lake, [tmp_path / "retention"], syncs=[tmp_path / "sync"], apply=True
    )
    assert bag(outcomes_df.filter(F.col("outcome") != "removed")) == bag(
        [(OLD, "Acme", "in_use", 0)]
    )
    assert listed() == {OLD, NEWEST, LAST, FEED_PATH}


def test_purge_rejects_non_archive_paths(spark, lake, listed, tmp_path):
    # Simulate a tampered deletion plan.
    paths = [
        FEED_PATH,
        archive("../product/feed.xml"),
        archive("x", "a/../b"),
        archive(""),
        "/etc/hostname",
    ]
    metadata_df = Lake(spark, lake).list(kind="product").drop("object_path")
    with new_run(spark, tmp_path / "plan") as run_dir:
        metadata_df.withColumn("object_path", F.explode(F.lit(paths))).write.parquet(
            f"{run_dir}/deletions"
        )
    outcomes_df = purge.purge_planned(spark, lake, [tmp_path / "plan"], apply=True)
    assert bag(outcomes_df.select("object_path", "outcome", "freed_bytes")) == bag(
        (path, "refused", 0) for path in paths
    )
    assert listed() == STORED_FILES.keys()
    with pytest.raises(FileNotFoundError, match="no sync plan"):
        purge.purge_planned(
            spark, lake, [tmp_path / "plan"], syncs=[tmp_path / "mistyped"]
        )

"""Tests for the marker log, which ingestion writes and the marker feed and object listings read."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from partsdock.jobs import inventory, streams, uploads
from partsdock.sources.lake import Lake
from partsdock.sources.marker_log import TRUST_SETTING, MarkerLog
from partsdock.sources.store import Store
from tests.support import bag, read_lake_files, later, upload, write_tables
from tests.test_storage import files
from tests.test_streaming import corrupt_data_pages

EXTERNAL_MARKER_PATH = "bronze/raw/notifymarker/from another program.json"


@pytest.fixture
def land(spark, tmp_path):
    def ingest(*upload_ids: int) -> None:
        upload_rows = [
            upload(upload_id, received_at=later(upload_id)) for upload_id in upload_ids
        ]
        source = write_tables(tmp_path / str(sum(upload_ids)), feed_uploads=upload_rows)
        uploads.ingest_uploads(spark, source, lake=tmp_path / "lake")

    return ingest


@pytest.fixture
def watch(spark, tmp_path, monkeypatch):
    """Run one marker feed micro-batch per call, returning the total marker count and whether a directory scan ran."""
    scan_calls, original_paths = [], Lake.paths
    monkeypatch.setattr(
        Lake,
        "paths",
        lambda lake, **options: scan_calls.append(lake)
        or original_paths(lake, **options),
    )

    def run_micro_batch(**options) -> tuple[int, bool]:
        scan_calls.clear()
        queue_df = streams.stream_marker_feed(
            spark, "unused", tmp_path / "out", tmp_path / "lake", **options
        )
        return queue_df.first().markers, bool(scan_calls)

    return run_micro_batch


@pytest.fixture
def add_foreign_marker(tmp_path):
    def write_external_marker() -> None:
        marker = next(
            content
            for path, content in read_lake_files(tmp_path / "lake").items()
            if "notifymarker" in path
        )
        (tmp_path / "lake" / EXTERNAL_MARKER_PATH).write_bytes(marker)

    return write_external_marker


def test_micro_batch_reads_only_new_log_entries(
    spark, land, watch, tmp_path, stop_before_publishing
):
    land(1, 2)
    assert watch() == (2, True)
    for processed_dir in (tmp_path / "lake/_marker_log", tmp_path / "out/seen"):
        corrupt_data_pages(processed_dir)

    land(10, 11)
    land(11, 12)
    with pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ), stop_before_publishing("queue"):
        watch()
    assert watch() == (5, False)
    land(12)
    assert [watch(), watch()] == [(5, False)] * 2
    assert Store(spark, tmp_path / "out").notes["marker_log"]["offset"] == 4


def test_detects_unlogged_marker_from_directory_mtime(land, watch, add_foreign_marker):
    land(1)
    watch()
    add_foreign_marker()
    land(2)
    assert [watch(), watch()] == [(3, True), (3, False)]


def test_periodic_scan_detects_unlogged_marker_without_directory_mtime(
    land, watch, add_foreign_marker, monkeypatch
):
    monkeypatch.setattr(MarkerLog, "folder_stamp", lambda log: None)
    land(1)
    watch()
    add_foreign_marker()
    assert [watch(sweep_every=2), watch(sweep_every=2)] == [(1, False), (2, True)]


def test_running_feed_waits_one_poll_for_in_progress_ingestion(spark, tmp_path):
    lake, positions = Lake(spark, tmp_path), [None]

    def poll_log() -> int | None:
        position, entries = lake.marker_log.advance(positions[-1], 1000, may_wait=True)
        positions.append(position)
        return None if entries is None else len(entries)

    def write_marker(name: str):
        markers_df = files(spark, {f"bronze/raw/notifymarker/{name}": b""})
        dir_mtime = lake.marker_log.folder_stamp()
        lake.put(markers_df)
        return markers_df, dir_mtime

    assert poll_log() is None
    pending_entry = write_marker("first")
    assert poll_log() == 0
    lake.marker_log.append(*pending_entry)
    write_marker("never logged")
    assert [poll_log(), poll_log(), poll_log()] == [1, None, 0]


def test_trusted_log_replaces_marker_directory_listing(
    spark, land, add_foreign_marker, configured, tmp_path
):
    def scan_lake(trust_log: bool):
        with configured({TRUST_SETTING: trust_log}):
            return bag(inventory.scan_objects(spark, "unused", lake=tmp_path / "lake"))

    land(1, 2)
    land(2, 3)
    assert scan_lake(True) == scan_lake(False)
    add_foreign_marker()
    assert [row[0] for row in scan_lake(False) - scan_lake(True)] == [
        EXTERNAL_MARKER_PATH
    ]

    superseded_paths = list((tmp_path / "lake/_marker_log/markers").iterdir())
    with configured({TRUST_SETTING: True}):
        assert bag(uploads.log_all_markers(spark, tmp_path / "lake")) == bag(
            [[EXTERNAL_MARKER_PATH]]
        )
    for table_path in superseded_paths:
        corrupt_data_pages(table_path)
    land(4)
    assert scan_lake(True) == scan_lake(False)


def test_concurrent_appends_get_unique_offsets(spark, tmp_path):
    log = Lake(spark, tmp_path).marker_log
    marker_dfs = [
        spark.createDataFrame([(f"marker {i}",)], "object_path string")
        for i in range(8)
    ]
    with ThreadPoolExecutor(8) as pool:
        offsets = list(pool.map(lambda df: log.append(df, None), marker_dfs))
    assert sorted(offsets) == list(range(1, 9)) and log.end() == 8
    assert bag(log.markers(log.entries_after(6))) == bag(
        [f"marker {offsets.index(offset)}"] for offset in (7, 8)
    )

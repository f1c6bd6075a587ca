"""Tests for inventory reports used in place of listings, deletion ledger reconciliation and digest index scrubbing."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from partsdock import cli
from partsdock.jobs import assets, inventory, purge, upkeep, uploads
from partsdock.sources.buckets import BUCKET_ROWS_SETTING
from partsdock.sources.digests import get_index_table_name
from partsdock.sources.files import Folder
from partsdock.sources.lake import Lake
from partsdock.sources.reports import list_reported, get_storage_prefix, read_report
from partsdock.sources.store import Store
from tests.support import NOON, bag, chosen, selection, sha256, write_tables

FIRST, SECOND, THIRD, LONG = (
    f"bronze/raw/vendor=Acme/assets/{name}.zip" for name in ("1", "2", "3", "4" * 300)
)
OTHER_VENDOR_PATH = "bronze/raw/vendor=Bolt %20 & Cö/assets/1.zip"
MARKER, LATER_MARKER, LOST_MARKER = (
    f"bronze/raw/notifymarker/{name}.json" for name in ("a", "later", "lost")
)
STORED_OBJECTS = {
    FIRST: b"same",
    SECOND: b"same",
    THIRD: b"333",
    LONG: b"",
    OTHER_VENDOR_PATH: b"333",
    MARKER: b"{}",
}


@pytest.fixture
def folder(tmp_path) -> Path:
    for path, content in STORED_OBJECTS.items():
        Folder(f"file://{tmp_path}/lake").write(path, content)
    return tmp_path / "lake"


@pytest.fixture
def lake(spark, folder) -> Lake:
    return Lake(spark, folder)


@pytest.fixture
def no_listing(monkeypatch):
    monkeypatch.setattr(
        Lake, "_entries", lambda *_: pytest.fail("A folder was listed.")
    )


def paths(spark, *object_paths: str):
    return spark.createDataFrame(
        [(path,) for path in object_paths], "object_path string"
    )


def write_inventory_report(folder: Path, rows: list[dict]) -> str:
    columns = {name: [row.get(name) for row in rows] for name in set().union(*rows)}
    pq.write_table(pa.table(columns), folder.with_name("report.parquet"))
    return str(folder.with_name("report.parquet"))


def build_s3_inventory_rows(folder: Path) -> list[dict]:
    """Build S3 Inventory rows, treating the file system as a bucket. S3 timestamps have one-second precision."""
    return [
        {
            "key": str(file).lstrip("/"),
            "size": file.stat().st_size,
            "last_modified_date": NOON
            + timedelta(seconds=file.stat().st_mtime_ns // 10**9 - NOON.timestamp()),
        }
        for file in folder.rglob("*")
        if file.is_file()
    ]


def test_storage_prefix_is_derived_from_uri():
    expected_prefixes = {
        "s3a://bucket/data/lake": "data/lake",
        "gs://bucket": "",
        "abfss://files@account.dfs.core.windows.net/lake": "files/lake",
        "file:///mnt/a@b": "mnt/a@b",
        "file:/mnt/lake": "mnt/lake",
    }
    assert {
        uri: get_storage_prefix(uri) for uri in expected_prefixes
    } == expected_prefixes


@pytest.mark.parametrize(
    "columns, time, current, superseded, no_files",
    [
        (
            ("key", "size", "last_modified_date"),
            NOON.replace(tzinfo=None),
            [{"is_latest": True}],
            [{"is_latest": False}],
            [
                {"is_delete_marker": True},
                {"key": "lake/bronze/"},
                {"key": "lakeside/bronze/a"},
                {"key": None},
            ],
        ),
        (
            ("Name", "Content-Length", "Last-Modified"),
            int(NOON.timestamp() * 1000),
            [
                {"VersionId": "2", "IsCurrentVersion": True},
                {"Snapshot": "", "Deleted": False},
            ],
            [{"VersionId": "1"}, {"Snapshot": "2025"}, {"Deleted": True}],
            [{"hdi_isfolder": True}],
        ),
        (
            ("name", "size", "updated"),
            "2025-06-01T12:00:00.000Z",
            [{}],
            [{"timeDeleted": "2025-07-01T00:00:00Z"}],
            [],
        ),
    ],
    ids=["S3", "Azure", "Google"],
)
def test_read_report_normalizes_each_provider_schema(
    lake, folder, columns, time, current, superseded, no_files
):
    rows = [
        dict(zip(columns, ("lake/bronze/a", 5, time))) | overrides
        for overrides in current + superseded + no_files
    ]
    versions_df = read_report(
        lake, write_inventory_report(folder, rows), prefix="/lake/"
    )
    expected = [("bronze/a", NOON, 5, True)] * len(current) + [
        ("bronze/a", NOON, 5, False)
    ] * len(superseded)
    assert bag(
        versions_df.select("object_path", "modified_at", "size_bytes", "is_current")
    ) == bag(expected)


def test_report_with_wrong_prefix_unknown_schema_or_no_lake_is_rejected(
    spark, lake, folder
):
    with pytest.raises(ValueError, match="starts with 'elsewhere/'"):
        read_report(
            lake,
            write_inventory_report(folder, build_s3_inventory_rows(folder)),
            prefix="elsewhere",
        )
    with pytest.raises(ValueError, match="needs the columns"):
        read_report(lake, write_inventory_report(folder, [{"path": "a"}]))
    with pytest.raises(ValueError, match="lake folder"):
        inventory.scan_objects(spark, "", report="report")


def test_report_scan_matches_listing_scan(spark, folder, request):
    listed_rows = bag(inventory.scan_objects(spark, "", lake=folder))
    request.getfixturevalue("no_listing")
    report_path = write_inventory_report(folder, build_s3_inventory_rows(folder) * 2)
    assert (
        bag(inventory.scan_objects(spark, "", lake=folder, report=report_path))
        == listed_rows
    )
    assert {row[0] for row in listed_rows} == STORED_OBJECTS.keys()


def test_list_reported_reflects_current_file_state(spark, lake, folder, no_listing):
    report_path = write_inventory_report(folder, build_s3_inventory_rows(folder))
    (folder / FIRST).unlink()
    (folder / SECOND).write_bytes(b"stored again")
    lake.delete(paths(spark, THIRD))
    assert dict(
        list_reported(lake, report_path, vendor="Acme").drop("modified_at").collect()
    ) == {SECOND: 12, LONG: 0}


def test_marker_log_backfill_from_report_preserves_newer_entries(
    spark, lake, folder, no_listing
):
    (folder / LOST_MARKER).write_bytes(b"{}")
    report_path = write_inventory_report(folder, build_s3_inventory_rows(folder))
    (folder / LOST_MARKER).unlink()
    (folder / LATER_MARKER).write_bytes(b"{}")
    lake.marker_log.append(paths(spark, LATER_MARKER), None)

    assert bag(uploads.log_all_markers(spark, folder, report_path)) == bag([[MARKER]])
    assert bag(lake.marker_log.all_markers()) == bag([[MARKER], [LATER_MARKER]])


def test_billed_storage_assigns_each_byte_to_one_state(
    spark, lake, folder, tmp_path, no_listing
):
    lake.delete(paths(spark, FIRST, SECOND, LONG))
    (folder / SECOND).write_bytes(b"stored again")
    (folder / "_staging/stopped").write_bytes(b"half")
    rows = build_s3_inventory_rows(folder) + [
        {"key": f"{folder}/{FIRST}"[1:], "size": 70, "is_latest": False}
    ]

    billed_df = upkeep.billed_storage(
        spark, folder, write_inventory_report(folder, rows), tmp_path / "out"
    )
    assert bag(billed_df.filter(F.col("state") != "housekeeping")) == bag(
        [
            ("bronze", "Acme", "assets", "live", 2, 15),
            ("bronze", "Acme", "assets", "deleted", 2, 4),
            ("bronze", "Acme", "assets", "superseded", 1, 70),
            ("bronze", "Bolt %20 & Cö", "assets", "live", 1, 3),
            ("bronze", "", "notifymarker", "live", 1, 2),
            ("_staging", "", "", "staging", 1, 4),
        ]
    )
    assert billed_df.agg(F.sum("total_bytes")).first()[0] == sum(
        row["size"] for row in rows
    )


def test_settle_keeps_only_pending_deletions_in_ledger(
    spark, lake, folder, tmp_path, published
):
    assert purge.settle_deletions(spark, folder, tmp_path / "out", apply=True).isEmpty()
    assert lake.deleted() is None
    lake.delete(paths(spark, FIRST, SECOND, THIRD))
    (folder / FIRST).unlink()
    (folder / SECOND).write_bytes(STORED_OBJECTS[SECOND])

    expected = bag(
        [
            (FIRST, "Acme", "erased", 4),
            (SECOND, "Acme", "stored_again", 4),
            (THIRD, "Acme", "pending", 3),
        ]
    )
    assert bag(purge.settle_deletions(spark, folder, tmp_path / "out")) == expected
    cli.main(["settle-deletions", str(folder), f"{tmp_path}/out", "--apply"])
    assert bag(published(tmp_path / "out", "settlements")) == expected
    assert [
        row.stored_path for row in published(tmp_path / "out", "purge_list").collect()
    ] == [THIRD]
    assert [row.object_path for row in lake.deleted().collect()] == [THIRD]
    assert {
        row.object_path for row in lake.list().collect()
    } == STORED_OBJECTS.keys() - {FIRST, THIRD}

    lake.restore(paths(spark, THIRD))
    assert lake.deleted().isEmpty()


def test_settle_preserves_concurrent_deletions(spark, lake, folder, monkeypatch):
    lake.delete(paths(spark, FIRST))
    (folder / FIRST).unlink()

    def describe_with_concurrent_delete(objects_df):
        concurrent_lake = Lake(spark, folder)
        concurrent_lake.delete(paths(spark, SECOND))
        return concurrent_lake.describe(objects_df)

    monkeypatch.setattr(lake, "describe", describe_with_concurrent_delete)
    with pytest.raises(FileExistsError):
        lake.settle(apply=True)
    assert {row.object_path for row in lake.deleted().collect()} == {FIRST, SECOND}


def test_scrub_reports_corrupted_files_until_repaired(spark, lake, folder, tmp_path):
    index = f"{tmp_path}/index"
    output = tmp_path / "out"
    source = write_tables(
        tmp_path,
        asset_selections=[selection(1, chosen("3.zip", STORED_OBJECTS[THIRD]))],
    )
    with pytest.raises(FileNotFoundError):
        upkeep.scrub_lake(spark, folder, index, output)
    inventory.scan_objects(spark, "", lake=folder, index=index)

    # Simulate silent corruption: change the content but preserve the size and mtime.
    for path, corrupted_content in {FIRST: b"s?me", THIRD: b"3?3"}.items():
        original_stat = (folder / path).stat()
        (folder / path).write_bytes(corrupted_content)
        os.utime(
            folder / path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )
    (folder / MARKER).write_bytes(b"[]")
    match_before_scrub = assets.match_existing_assets(
        spark, source, lake=folder, index=index
    ).first()

    expected_first = (
        FIRST,
        "Acme",
        "assets",
        4,
        sha256(b"s?me"),
        sha256(b"same"),
        SECOND,
    )
    expected_third = THIRD, "Acme", "assets", 3, sha256(b"3?3"), sha256(b"333"), None
    assert bag(upkeep.scrub_lake(spark, folder, index, output)) == bag(
        [expected_first, expected_third]
    )
    match_after_scrub = assets.match_existing_assets(
        spark, source, lake=folder, index=index
    ).first()
    assert match_before_scrub.skip_upload and not match_after_scrub.skip_upload

    (folder / FIRST).write_bytes(STORED_OBJECTS[FIRST])
    assert bag(upkeep.scrub_lake(spark, folder, index, output)) == bag([expected_third])
    assert {
        row.object_path
        for row in Store(spark, index)[get_index_table_name(lake)].collect()
    } == STORED_OBJECTS.keys() - {FIRST, MARKER}


def test_scan_after_scrub_does_not_rehash_unchanged_files(
    spark, folder, tmp_path, configured, hashed_paths
):
    index = f"{tmp_path}/index"
    with configured({BUCKET_ROWS_SETTING: 2}):
        inventory.scan_objects(spark, "", lake=folder, index=index)
        assert upkeep.scrub_lake(spark, folder, index, tmp_path / "out").isEmpty()
        (folder / FIRST).write_bytes(b"new")
        hashed_paths.clear()
        for _ in range(2):
            digests_df = inventory.scan_objects(
                spark, "", lake=folder, index=index
            ).select("object_path", "sha256")
            assert bag(digests_df) == bag(
                (path, sha256(content))
                for path, content in (STORED_OBJECTS | {FIRST: b"new"}).items()
            )
    assert hashed_paths == [FIRST]

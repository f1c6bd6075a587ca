"""Tests that streaming jobs match single-pass results after failing during a micro-batch and restarting."""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsdock.jobs import asset_stream, streams, uploads
from partsdock.jobs.sessions import OUTCOME_COLUMNS
from partsdock.jobs.streams import Pace
from partsdock.sources.buckets import BUCKET_ROWS_SETTING
from partsdock.sources.lake import Lake
from partsdock.sources.store import Store
from tests import one_by_one
from tests.support import (
    NOON,
    STAMP,
    append_rows,
    bag,
    chosen,
    read_lake_files,
    form,
    lake_objects,
    later,
    read_rows,
    run_sql,
    selection,
    sha256,
    upload,
    write_tables,
)
from tests.test_sessions import compute_expected_replay

NUM_MICRO_BATCHES = 4


def cut(rows: list[dict], repeats: int = 0) -> list[list[dict]]:
    """Split rows into micro-batches, optionally adding duplicates from the same or an earlier batch."""
    bounds = [
        len(rows) * batch_id // NUM_MICRO_BATCHES
        for batch_id in range(NUM_MICRO_BATCHES + 1)
    ]
    return [
        rows[start:end] + (rows[: end : end // repeats] if repeats else [])
        for start, end in zip(bounds, bounds[1:])
    ]


@pytest.fixture
def feed(spark, messy_rows, tmp_path, stop_before_publishing):
    """Run a job on the first micro-batch, fail it on the second, then restart it to process the rest file by file."""

    def run_with_restart(
        job: Callable[..., DataFrame], table: str, **table_batches: list[list[dict]]
    ) -> Store:
        source = write_tables(
            tmp_path / "in",
            **(
                messy_rows
                | {name: batches[0] for name, batches in table_batches.items()}
            ),
        )
        run_job = partial(
            job,
            spark,
            source,
            tmp_path / "out",
            pace=Pace(checkpoint=str(tmp_path / "progress"), max_files=1),
        )
        run_job()
        for batch_id in range(1, NUM_MICRO_BATCHES):
            for name, batches in table_batches.items():
                append_rows(source, name, batches[batch_id])
            if batch_id == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ), stop_before_publishing(table):
                    run_job()
        run_job()
        store = Store(spark, tmp_path / "out")
        assert store.notes["micro_batch"] == NUM_MICRO_BATCHES - 1
        return store

    return run_with_restart


def assert_matches_sql(df, source: str, query_name: str) -> None:
    columns, expected_rows = run_sql(source, query_name)
    assert bag(df.select(*columns)) == bag(expected_rows)


def test_sessions(feed, messy, messy_rows):
    events = one_by_one.deduplicate_and_sort(messy_rows["session_events"], "event_id")
    store = feed(
        streams.stream_batches, "outcomes", session_events=cut(events, repeats=20)
    )
    assert bag(store["outcomes"].select(*OUTCOME_COLUMNS)) == bag(
        compute_expected_replay(messy)[0]
    )


def test_catalog_intake(feed, messy, messy_rows):
    submissions = one_by_one.deduplicate_and_sort(
        messy_rows["product_forms"], "submission_id"
    )
    store = feed(
        streams.stream_catalog_intake, "products", product_forms=cut(submissions)
    )
    assert_matches_sql(store["products"], messy, "stream_catalog_intake")
    columns, outcomes = run_sql(messy, "build_catalog")
    assert bag(store["quarantine"].select(*columns[:6])) == bag(
        row[:6] for row in outcomes if row[4] != "accepted"
    )


def test_rule_failures(feed, messy, messy_rows):
    store = feed(
        streams.stream_rule_failures,
        "daily_failures",
        product_forms=cut(messy_rows["product_forms"]),
    )
    assert_matches_sql(store["daily_failures"], messy, "stream_rule_failures")


def test_out_of_order_uploads_produce_same_lake_as_batch_job(
    spark, feed, messy, messy_rows, tmp_path
):
    job = partial(streams.stream_uploads, lake=tmp_path / "lake")
    store = feed(
        job, "outcomes", feed_uploads=cut(messy_rows["feed_uploads"], repeats=9)
    )
    assert_matches_sql(store["outcomes"], messy, "ingest_uploads")
    uploads.ingest_uploads(spark, messy, tmp_path / "batch", tmp_path / "batch lake")
    assert read_lake_files(tmp_path / "lake") == read_lake_files(
        tmp_path / "batch lake"
    )


def test_marker_feed(feed, messy, messy_rows):
    store = feed(
        streams.stream_marker_feed,
        "queue",
        lake_objects=[
            messy_rows["lake_objects"][n::NUM_MICRO_BATCHES]
            for n in range(NUM_MICRO_BATCHES)
        ],
    )
    assert_matches_sql(store["queue"], messy, "stream_marker_feed")
    marker_count = sum(
        "/notifymarker/" in row["object_path"] for row in messy_rows["lake_objects"]
    )
    assert (
        store["quarantine"].count()
        == marker_count - sum(row.markers for row in store["queue"].collect())
        > 0
    )


def test_marker_feed_streams_from_lake_directory(spark, tmp_path):
    for upload_id, route in enumerate(["opticat", "non-opticat"]):
        source = write_tables(
            tmp_path / route,
            feed_uploads=[
                upload(
                    upload_id, route, vendor="é 100% #2", received_at=later(-upload_id)
                )
            ],
        )
        uploads.ingest_uploads(spark, source, tmp_path / "landed", tmp_path / "lake")
        queue_df = streams.stream_marker_feed(
            spark, source, tmp_path / "out", tmp_path / "lake"
        )
    latest_marker = f"bronze/raw/notifymarker/é 100% #2_{STAMP}.json"
    assert bag(queue_df.select("markers", "announced_files", "latest_marker")) == bag(
        [(2, 3, latest_marker)]
    )


def test_hidden_and_empty_markers_match_between_directory_and_table(spark, tmp_path):
    upload_rows = [
        upload(upload_id, vendor=vendor)
        for upload_id, vendor in enumerate(["A", "_B", ".C"])
    ]
    uploads.ingest_uploads(
        spark,
        write_tables(tmp_path / "sent", feed_uploads=upload_rows),
        lake=tmp_path / "lake",
    )
    empty_marker = f"bronze/raw/notifymarker/D_{STAMP}.json"
    (tmp_path / "lake" / empty_marker).touch()
    source = write_tables(
        tmp_path / "in", lake_objects=lake_objects(read_lake_files(tmp_path / "lake"))
    )

    directory_queue_df = streams.stream_marker_feed(
        spark, source, tmp_path / "folder", tmp_path / "lake"
    )
    assert bag(directory_queue_df) == bag(
        streams.stream_marker_feed(spark, source, tmp_path / "table")
    )
    assert {row.vendor for row in directory_queue_df.collect()} == {"A", "_B", ".C"}
    for output in ("folder", "table"):
        assert bag(Store(spark, tmp_path / output)["quarantine"]) == bag(
            [(empty_marker, "unreadable")]
        )


def test_uploads_join_early_and_late_arriving_selections(feed, messy, messy_rows):
    table_batches = {
        name: cut(messy_rows[name], repeats=5)
        for name in ("feed_uploads", "asset_selections")
    }
    assert_matches_sql(
        feed(streams.stream_upload_asset_pairs, "pairs", **table_batches)["pairs"],
        messy,
        "stream_upload_asset_pairs",
    )


def test_asset_sync(spark, feed, messy, messy_rows, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    lake.put(spark.read.parquet(f"{messy}/lake_objects.parquet"))
    selections = one_by_one.deduplicate_and_sort(
        messy_rows["asset_selections"], "selection_id"
    )
    store = feed(
        partial(asset_stream.stream_asset_sync, lake=lake.root),
        "outcomes",
        asset_selections=cut(selections, repeats=5),
    )

    files = {
        row["object_path"]: row["file_bytes"] for row in messy_rows["lake_objects"]
    }
    assert bag(store["outcomes"]) == bag(one_by_one.sync_assets(selections, files))
    hashes = {path: sha256(content) for path, content in files.items()}
    assert (
        dict(lake.fingerprint(lake.list()).select("object_path", "sha256").collect())
        == hashes
    )
    archive_hashes = {
        path: digest
        for path, digest in hashes.items()
        if path.startswith("bronze/") and "/assets/" in path
    }
    assert (
        dict(store["archives"].dropna().select("object_path", "sha256").collect())
        == archive_hashes
    )


def assert_sync_matches_reference(
    spark, tmp_path: Path, batches: list[list[dict]], files: dict[str, bytes]
) -> None:
    source = write_tables(
        tmp_path, asset_selections=batches[0], lake_objects=lake_objects(files)
    )
    for batch in batches[1:]:
        append_rows(source, "asset_selections", batch)
    outcomes_df = asset_stream.stream_asset_sync(
        spark, source, tmp_path / "out", pace=Pace(max_files=1)
    )
    assert bag(outcomes_df) == bag(
        one_by_one.sync_assets([row for batch in batches for row in batch], files)
    )

    lake = Lake(spark, tmp_path / "out/lake")
    inventory_df = Store(spark, tmp_path / "out")["archives"].dropna()
    hashes = {path: sha256(content) for path, content in files.items()}
    for archives_df in (lake.fingerprint(lake.list()), inventory_df):
        assert dict(archives_df.select("object_path", "sha256").collect()) == hashes


@pytest.mark.parametrize("cut_at", [1, 2])
def test_asset_sync_handles_long_archive_name_regardless_of_batch_boundary(
    spark, tmp_path, cut_at
):
    selections = [
        selection(i, chosen("x" * 250 + ".zip", b"new"), received_at=later(i))
        for i in range(2)
    ]
    batches = list(filter(None, [selections[:cut_at], selections[cut_at:]]))
    assert_sync_matches_reference(
        spark, tmp_path, batches, {"bronze/raw/vendor=Acme/assets/old.zip": b"old"}
    )


def test_asset_sync_handles_skewed_vendor_with_changing_content(
    spark, tmp_path, configured, as_if_huge
):
    rng = Random(3)

    def make_recent_file(selection_id: int) -> dict:
        content = str(selection_id - rng.randrange(4)).encode()
        return chosen(
            rng.choice(["a.zip", "data.zip"]),
            content,
            file_bytes=rng.choice([content] * 9 + [None]),
        )

    selections = [
        selection(
            i,
            *(make_recent_file(i) for _ in range(rng.randint(1, 3))),
            received_at=later(i // 2),
        )
        for i in range(300)
    ]
    files = {
        f"bronze/raw/vendor=Acme/assets/{i}_data.zip": str(i).encode()
        for i in (-2, 0, 1, 999)
    }
    with configured(as_if_huge):
        assert_sync_matches_reference(spark, tmp_path, [selections], files)


def make_micro_batch(batch_id: int) -> dict[str, list[dict]]:
    """Build requests that leave no pending state, with IDs and timestamps that increase across batches."""
    row_ids = range(200 * batch_id, 200 * batch_id + 200)
    base_event = {"session_id": "scripted", "event_at": NOON}
    return {
        "product_forms": [form(row_id, batch_id=row_id // 2) for row_id in row_ids],
        "session_events": [
            base_event
            | {
                "event_id": row_id,
                "action_name": ["add", "generate"][row_id % 2],
                "submission_id": row_id,
            }
            for row_id in row_ids
        ],
        "feed_uploads": [
            upload(row_id, received_at=later(row_id), selection_id=row_id)
            for row_id in row_ids
        ],
        "asset_selections": [
            selection(row_id, received_at=later(row_id)) for row_id in row_ids
        ],
    }


def corrupt_data_pages(table_dir: Path) -> None:
    """Damage made up for the test: all rows are overwritten but the footers stay, so a reader can only skip them."""
    for file in table_dir.rglob("*.parquet"):
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()


@pytest.mark.parametrize(
    "job, history",
    [
        (streams.stream_batches, ["outcomes", "open_products"]),
        (streams.stream_catalog_intake, ["entries", "openers", "quarantine"]),
        (streams.stream_uploads, ["outcomes", "claims"]),
        (streams.stream_upload_asset_pairs, ["pairs", "selections", "waiting"]),
    ],
)
def test_micro_batch_does_not_read_finalized_rows(spark, tmp_path, job, history):
    source = write_tables(tmp_path, **make_micro_batch(0))
    output = tmp_path / "out"
    job(spark, source, output)
    for table in history:
        corrupt_data_pages(output / table)
    for name, rows in make_micro_batch(1).items():
        append_rows(source, name, rows)
    job(spark, source, output)

    old_dir, new_dir = (
        str(output / folder)
        for folder in Store(spark, output).tables[history[0]]["folders"]
    )
    assert len(spark.read.parquet(new_dir).collect()) == 200
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.parquet(old_dir).collect()


def test_micro_batch_with_many_existing_sessions_reads_only_their_buckets(
    spark, tmp_path, configured
):
    def make_add_events(session_numbers: range, first_id: int) -> list[dict]:
        base_event = {"event_at": NOON, "action_name": "add", "submission_id": 1}
        return [
            base_event | {"event_id": first_id + number, "session_id": f"s{number}"}
            for number in session_numbers
        ]

    new_events = make_add_events(range(0, 3000, 20), 10_000)
    output = tmp_path / "out"
    source = write_tables(
        tmp_path,
        product_forms=[form(1)],
        session_events=make_add_events(range(3000), 0),
    )
    with configured({BUCKET_ROWS_SETTING: 8}):
        streams.stream_batches(spark, source, output)

    sessions_df = spark.createDataFrame(
        [(event["session_id"],) for event in new_events], "session_id string"
    )
    touched_buckets = {
        f"_bucket={row[0]}"
        for row in sessions_df.select(
            F.shiftrightunsigned(F.xxhash64("*"), 64 - 9)
        ).collect()
    }
    untouched_buckets = [
        bucket
        for bucket in output.glob("sessions/*-9bits/_bucket=*")
        if bucket.name not in touched_buckets
    ]
    assert len(new_events) > 128 and len(untouched_buckets) > 2 * len(touched_buckets)
    for bucket in untouched_buckets:
        corrupt_data_pages(bucket)

    append_rows(source, "session_events", new_events)
    outcomes_df = streams.stream_batches(spark, source, output).filter(
        "event_id >= 10000"
    )
    assert bag(outcomes_df.select("outcome", "batch_no", "batch_size")) == {
        ("duplicate_sku", 1, 1): len(new_events)
    }


@pytest.mark.parametrize(
    "job, table",
    [
        (streams.stream_marker_feed, "queue"),
        (streams.stream_rule_failures, "daily_failures"),
    ],
)
def test_committed_micro_batch_is_not_reapplied(
    spark, messy, tmp_path, stop_after_publishing, job, table
):
    with pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ), stop_after_publishing():
        job(spark, messy, tmp_path)
    job(spark, messy, tmp_path)
    store = Store(spark, tmp_path)
    assert store.version == 1
    assert_matches_sql(store[table], messy, job.__name__)


def test_existing_output_rejects_different_checkpoint(spark, messy, tmp_path):
    streams.stream_marker_feed(spark, messy, tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.stream_marker_feed(
            spark, messy, tmp_path / "out", pace=Pace(checkpoint=str(tmp_path / "new"))
        )


def test_sample_data_in_single_micro_batch(spark, sample_data):
    source = str(sample_data / "sf0.01")
    assert bag(streams.stream_batches(spark, source)) == bag(
        compute_expected_replay(source)[0]
    )
    assert_matches_sql(streams.stream_uploads(spark, source), source, "ingest_uploads")
    files = {
        row["object_path"]: row["file_bytes"]
        for row in read_rows(source, "lake_objects")
    }
    assert bag(asset_stream.stream_asset_sync(spark, source)) == bag(
        one_by_one.sync_assets(read_rows(source, "asset_selections"), files)
    )

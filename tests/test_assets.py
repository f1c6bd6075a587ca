"""Tests for the jobs that upload and delete archives, run against real lake directories."""

import pytest
from pyspark.sql import functions as F

from partsdock.jobs import assets
from partsdock.sources.lake import Lake
from tests.support import (
    NOON,
    bag,
    chosen,
    read_lake_files,
    lake_objects,
    selection,
    sha256,
    upload,
    write_tables,
)

ASSETS_PREFIX = "bronze/raw/vendor=Acme/assets/"
DATA = f"{ASSETS_PREFIX}20250101_000000_data.zip"
IMAGES = f"{ASSETS_PREFIX}20250201_000000_img.zip"
OTHER_VENDOR_PATH = "bronze/raw/vendor=Other/assets/.keep"
NEW_ASSET_PATH = f"{ASSETS_PREFIX}20250601_120000_new.zip"
LONG_NAME = "x" * 250 + ".zip"
LONG_NAME_PATH = f"{ASSETS_PREFIX}20250601_120000_{LONG_NAME}"


@pytest.fixture
def prepare(spark, tmp_path):
    """Provide a factory that writes input tables, seeds three archives and returns a job's first four arguments."""

    def make_job_args(**tables):
        source = write_tables(
            tmp_path,
            lake_objects=lake_objects(
                {DATA: b"one", IMAGES: b"two", OTHER_VENDOR_PATH: b""}
            ),
            **tables,
        )
        Lake(spark, tmp_path / "lake").put(
            spark.read.parquet(f"{source}/lake_objects.parquet")
        )
        return spark, source, tmp_path / "out", tmp_path / "lake"

    return make_job_args


@pytest.fixture
def listed(spark, tmp_path):
    return lambda: {
        row.object_path
        for row in Lake(spark, tmp_path / "lake").list(kind="assets").collect()
    }


def test_sync_is_dry_run_unless_apply_is_set(prepare, listed):
    job_args = prepare(
        asset_selections=[
            selection(1, chosen("x.zip", b"x")),
            selection(2, chosen("a.zip", b"one"), chosen("new.zip", b"3")),
        ]
    )
    actions = bag(
        assets.sync_assets(*job_args).select(
            "selection_id", "plan_action", F.concat(F.lit("bronze/"), "blob_path")
        )
    )
    assert actions == bag(
        [
            (1, "superseded", None),
            (2, "reuse", DATA),
            (2, "upload", NEW_ASSET_PATH),
            (2, "delete", IMAGES),
        ]
    )
    assert listed() == {DATA, IMAGES, OTHER_VENDOR_PATH}

    assets.sync_assets(*job_args, apply=True)
    assert listed() == {DATA, NEW_ASSET_PATH, OTHER_VENDOR_PATH}
    assert assets.sync_assets(*job_args, apply=True).isEmpty()
    assert listed() == {DATA, NEW_ASSET_PATH, OTHER_VENDOR_PATH}


def test_sync_interrupted_after_upload_cleans_up_on_retry(
    prepare, listed, stop_before_publishing
):
    job_args = prepare(asset_selections=[selection(1, chosen("new.zip", b"3"))])
    with pytest.raises(InterruptedError), stop_before_publishing("marks"):
        assets.sync_assets(*job_args, apply=True)
    assert listed() == {DATA, IMAGES, NEW_ASSET_PATH, OTHER_VENDOR_PATH}
    assets.sync_assets(*job_args, apply=True)
    assert listed() == {NEW_ASSET_PATH, OTHER_VENDOR_PATH}


def test_sync_deletes_nothing_when_upload_fails(prepare, listed, tmp_path):
    job_args = prepare(asset_selections=[selection(1, chosen("new.zip", b"3"))])
    (tmp_path / "lake" / NEW_ASSET_PATH / "in the way").mkdir(parents=True)
    with pytest.raises(Exception, match="Is a directory"):
        assets.sync_assets(*job_args, apply=True)
    assert listed() == {DATA, IMAGES, OTHER_VENDOR_PATH}


def test_push_replaces_vendor_archives_with_single_archive(prepare, listed, tmp_path):
    assets.push_asset_archives(
        *prepare(asset_selections=[selection(1, chosen("any", b"pushed"))])
    )
    assert listed() == {f"{ASSETS_PREFIX}assets.zip", OTHER_VENDOR_PATH}
    assert read_lake_files(tmp_path / "lake")[f"{ASSETS_PREFIX}assets.zip"] == b"pushed"


def test_held_submission_writes_nothing_to_lake(prepare, tmp_path):
    job_args = prepare(
        asset_selections=[
            selection(1, chosen("data.zip", b"one"), chosen("new.zip", b"3")),
            selection(
                2, chosen("first.zip", b"4"), chosen("lost.zip", None), vendor="Held"
            ),
            selection(3, chosen("../up.zip", b"5"), vendor="Held"),
        ],
        feed_uploads=[
            upload(1, selection_id=1),
            *(upload(n, selection_id=n, vendor="Held") for n in (2, 3, 4)),
        ],
    )
    outcomes_df = assets.submit_with_assets(*job_args).select(
        "upload_id", "gate", "outcome"
    )
    assert bag(outcomes_df) == bag(
        [
            (1, "passed", "landed"),
            (2, "assets_failed", "held"),
            (3, "assets_failed", "held"),
            (4, "no_assets", "held"),
        ]
    )
    lake_files = read_lake_files(tmp_path / "lake")
    assert (lake_files[NEW_ASSET_PATH], len(lake_files)) == (b"3", 8)
    assert not any("Held" in path for path in lake_files)


def test_submit_accepts_long_filename(prepare, listed):
    job_args = prepare(
        asset_selections=[selection(1, chosen(LONG_NAME, b"3"))],
        feed_uploads=[upload(1, selection_id=1)],
    )
    assert bag(assets.submit_with_assets(*job_args)) == bag(
        [(1, "passed", "landed", LONG_NAME_PATH.removeprefix("bronze/"))]
    )
    assert listed() == {DATA, IMAGES, LONG_NAME_PATH, OTHER_VENDOR_PATH}


def test_empty_keep_list_deletes_only_if_allowed(prepare, listed):
    requests = [
        {"request_id": 0, "received_at": NOON, "vendor": "Acme", "keep_blob_paths": []},
        {
            "request_id": 1,
            "received_at": NOON,
            "vendor": "Acme",
            "keep_blob_paths": [DATA.removeprefix("bronze/")],
        },
        {
            "request_id": 2,
            "received_at": NOON,
            "vendor": "Other",
            "keep_blob_paths": [None],
        },
    ]
    job_args = prepare(cleanup_requests=requests)
    assert assets.cleanup_stale_assets(*job_args).count() == 3
    assert listed() == {DATA, IMAGES, OTHER_VENDOR_PATH}
    assets.cleanup_stale_assets(*job_args, apply=True)
    assert listed() == {DATA, OTHER_VENDOR_PATH}
    assets.cleanup_stale_assets(*job_args, apply=True, allow_empty_keep_list=True)
    assert listed() == set()


def test_retention_is_idempotent(prepare, listed):
    job_args = prepare()
    assert bag(assets.expire_old_assets(*job_args)) == bag([(DATA, "Acme", IMAGES, 3)])
    assert listed() == {DATA, IMAGES, OTHER_VENDOR_PATH}
    assets.expire_old_assets(*job_args, apply=True)
    assert listed() == {IMAGES, OTHER_VENDOR_PATH}
    assert assets.expire_old_assets(*job_args).isEmpty()


def test_apply_requires_lake_directory(prepare):
    with pytest.raises(ValueError, match="lake folder"):
        assets.expire_old_assets(*prepare()[:3], apply=True)


UNRELATED_FILES = {
    f"{ASSETS_PREFIX}20250301_000000_other.zip": b"one",
    f"{ASSETS_PREFIX}data.zip/inner.txt": b"one",
    "bronze/raw/vendor=Other/assets/20250101_000000_data.zip": b"one",
}


@pytest.fixture
def with_decoys(spark, tmp_path):
    """Return source and lake directories where only DATA matches a selected file's vendor and filename suffix."""
    source = write_tables(
        tmp_path,
        lake_objects=lake_objects({DATA: b"one"} | UNRELATED_FILES),
        asset_selections=[
            selection(
                1,
                chosen("a.zip", b"one", file_bytes=b"not what it claims"),
                chosen("", b"one"),
            )
        ],
        feed_uploads=[upload(1, selection_id=1)],
    )
    return source, assets.copy_to_lake(spark, source, tmp_path / "lake", "assets")


@pytest.mark.parametrize(
    "job",
    [
        assets.match_existing_assets,
        assets.asset_keep_sets,
        assets.false_hash_claims,
        assets.sync_assets,
        assets.submit_with_assets,
    ],
)
def test_unmatched_archives_are_not_hashed(spark, with_decoys, hashed_paths, job):
    source, lake = with_decoys
    lake_result = bag(job(spark, source, lake=lake))
    assert hashed_paths == [DATA]
    assert lake_result == bag(job(spark, source))


def test_archive_table_is_filtered_before_hashing_without_shuffle(
    spark, with_decoys, configured
):
    files_df = assets.explode_selected_files(
        spark.read.parquet(f"{with_decoys[0]}/asset_selections.parquet")
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        candidates_df = assets.load_stored_archives(
            spark, with_decoys[0], None
        ).candidates(files_df)
        plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert bag(candidates_df.select("object_path", "sha256")) == bag(
        [(DATA, sha256(b"one"))]
    )
    assert (
        plan.rindex("sha2(")
        < plan.index("BroadcastHashJoin")
        < plan.index("FileScan")
        < plan.index("Exchange")
    )


def test_hash_index_avoids_rehashing_across_jobs(
    spark, with_decoys, hashed_paths, tmp_path
):
    source, lake = with_decoys
    for job in (assets.match_existing_assets, assets.false_hash_claims):
        assert job(spark, source, lake, tmp_path / "index").orderBy("pos").first()[
            3
        ] == DATA.removeprefix("bronze/")
    assert hashed_paths == [DATA]

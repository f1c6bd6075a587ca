"""Compare chunked processing of long per-vendor selection sequences with the sequential reference implementation."""

from collections.abc import Callable
from random import Random

import pytest
from pyspark.sql import functions as F

from partsdock import groups
from partsdock.jobs import asset_stream, assets
from partsdock.sources.scratch import materialize, scratch_space
from tests import one_by_one
from tests.support import (
    bag,
    chosen,
    lake_objects,
    later,
    selection,
    sha256,
    write_tables,
)

TURNS, STRETCH_FILES = 1000, 16
A, B, C, LOGO = (
    chosen(f"{name}.zip", name.encode()) for name in ("a", "b", "c", "logo")
)
MISSING_FILE = chosen("lost.zip", None)


def new(step: int) -> dict:
    return chosen("new.zip", b"%d" % step)


def without_content(file: dict) -> dict:
    return file | {"file_bytes": None}


# Scenario name -> (function returning the files selected at each step, files already stored for the vendor).
UPLOAD_SCENARIOS: dict[str, tuple[Callable[[int], list[dict]], list[dict]]] = {
    "alternating": (lambda step: [[A, B][step % 2]], []),
    "alternating what is stored": (lambda step: [[A, B][step % 2]], [A, B]),
    "alternating after both": (lambda step: [[A, B][step % 2]] if step else [A, B], []),
    "alternating after a third": (
        lambda step: [[A, B][step % 2]] if step else [C],
        [A, B],
    ),
    "alternating until a failure keeps both": (
        lambda step: [[A, B][step % 2], *[MISSING_FILE] * (step == 300)],
        [],
    ),
    "alternating names of one content": (
        lambda step: [chosen("xy"[step % 2], b"a")],
        [A],
    ),
    "narrowing and widening": (
        lambda step: [A, B, C] if step % 400 == 0 else [[A, B], [A], [B]][step % 3],
        [],
    ),
    "going round": (lambda step: [[A, B], [B, C], [C, A]][step % 3], [B]),
    "keeping a logo": (
        lambda step: [*[LOGO] * (step != 500), new(min(step, 900))],
        [LOGO],
    ),
    "lying": (lambda step: [A | {"file_hash": sha256(b"a").upper()}], []),
    "claiming what it has": (
        lambda step: [without_content(A) if step else A, new(step)],
        [],
    ),
    "claiming what it has lost": (
        lambda step: [without_content(A), new(step)] if step else [B],
        [A],
    ),
    "piling up": (
        lambda step: (
            [new(step % 700), MISSING_FILE] if step < TURNS - 1 else [new(5), C]
        ),
        [A],
    ),
}


@pytest.fixture
def synced_in_passes(spark, tmp_path, configured, monkeypatch):
    """Provide a runner that checks outcomes and remaining archives against `one_by_one` and returns chunks per pass."""
    chunk_counts = []
    original_fold = asset_stream._fold

    def fold_spy(chunks_df, *args):
        chunk_counts.append(chunks_df.count())
        return original_fold(chunks_df, *args)

    def sync_and_verify(
        selections: list[dict], stored_files: dict[str, bytes], files_per_chunk: int
    ) -> list[int]:
        source = write_tables(
            tmp_path,
            asset_selections=selections,
            lake_objects=lake_objects(stored_files),
        )
        with configured(
            {asset_stream.STRETCH_FILES_SETTING: files_per_chunk}
        ), scratch_space():
            selections_df = asset_stream.get_selection_metadata(
                spark.read.parquet(f"{source}/asset_selections.parquet")
            )
            archives_df = materialize(
                assets.load_stored_archives(spark, source, None).hashed()
            )
            outcomes_df, uploads_df, stale_df = asset_stream.sync_in_order(
                materialize(selections_df.drop("acceptable")), archives_df
            )
            remaining_hashes = dict(
                archives_df.subtract(stale_df.select(*archives_df.columns))
                .select("object_path", "sha256")
                .collect()
            )
            remaining_hashes |= dict(
                uploads_df.select("object_path", "sha256").collect()
            )
            assert bag(outcomes_df) == bag(
                one_by_one.sync_assets(selections, stored_files)
            )
        assert remaining_hashes == {
            path: sha256(content) for path, content in stored_files.items()
        }
        return chunk_counts

    monkeypatch.setattr(asset_stream, "_fold", fold_spy)
    return sync_and_verify


def test_long_sequences_sync_in_many_chunks_and_few_passes(synced_in_passes):
    selections, stored_files = [], {}
    for vendor, (select_files, initial_files) in UPLOAD_SCENARIOS.items():
        stored_files |= {
            f"bronze/raw/vendor={vendor}/assets/old_{file['filename']}": file[
                "file_bytes"
            ]
            for file in initial_files
        }
        for step in range(TURNS):
            selections.append(
                selection(
                    len(selections),
                    *select_files(step),
                    vendor=vendor,
                    received_at=later(step),
                )
            )
    chunk_counts = synced_in_passes(selections, stored_files, STRETCH_FILES)
    assert chunk_counts[0] >= len(UPLOAD_SCENARIOS) * TURNS // STRETCH_FILES
    assert len(chunk_counts) <= 4


def test_random_selections_in_small_chunks_match_reference(synced_in_passes):
    """Cover shared filename suffixes, hash mismatches, missing content, and overwrites within and across chunks."""
    rng = Random(11)
    names = ["a.zip", "data.zip", "0_a.zip", "b.zip"]
    contents = [b"1", b"2", b"3"]

    def make_random_file() -> dict:
        content = rng.choice(contents)
        received_bytes = rng.choice([*[content] * 6, rng.choice(contents), None])
        return chosen(
            rng.choice([*names * 5, "", "s/a.zip"]), content, file_bytes=received_bytes
        )

    selections, stored_files = [], {}
    for vendor in map(str, range(300)):
        for name in rng.sample(
            [*names, *(f"20250601_120000_{name}" for name in names)], rng.randrange(5)
        ):
            stored_files[f"bronze/raw/vendor={vendor}/assets/{name}"] = rng.choice(
                contents
            )
        for _ in range(rng.randrange(12)):
            files = (make_random_file() for _ in range(rng.randint(1, 3)))
            selections.append(
                selection(
                    len(selections) - 99,
                    *files,
                    vendor=vendor,
                    received_at=later(rng.randrange(3)),
                )
            )
    assert len(synced_in_passes(selections, stored_files, 4)) > 2


def test_prefix_scan_preserves_order_across_levels(spark, monkeypatch):
    monkeypatch.setattr(groups, "SCAN_FAN", 3)
    positions_by_key = {"long": sorted(Random(2).sample(range(60), 26)), "short": [59]}
    rows = [
        (key, pos, chr(ord("a") + i))
        for key, positions in positions_by_key.items()
        for i, pos in enumerate(positions)
    ]
    df = spark.createDataFrame(rows, "key string, place long, value string")
    scanned_df = groups.prefix_scan(df, ["key"], F.concat)
    assert bag(scanned_df) == bag(
        (*row, "".join(map(chr, range(ord("a"), ord(row[2])))) or None) for row in rows
    )

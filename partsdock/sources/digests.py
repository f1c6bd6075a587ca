"""A persistent index of the SHA-256 digests of a lake's files, so that each file is hashed once and not on every run.

A digest stays valid while its file's path, size and modification time are unchanged. The index is only a cache: it is
stored outside the lake, and any job may read and extend it. Losing it costs only rehashing time and the baseline that
`verify_digests` compares against.
"""

import hashlib
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsdock.sources.lake import VERSION_KEY, Lake
from partsdock.sources.scratch import materialize
from partsdock.sources.store import Store

# Some storage systems report mtime in whole seconds. A file newer than this could still change and keep the same mtime.
MTIME_GRANULARITY = timedelta(seconds=2)


def get_index_table_name(lake: Lake, prefix: str = "digests") -> str:
    """Return the name of an index table for this lake. Each lake has its own tables."""
    return f"{prefix}-{hashlib.sha256(lake.root.encode()).hexdigest()[:16]}"


def with_digests(
    lake: Lake, objects_df: DataFrame, index_path: str | None
) -> DataFrame:
    """Add `sha256` to an object listing. With `index_path`, only unindexed file versions are hashed, then cached."""
    if index_path is None:
        return lake.fingerprint(objects_df)
    store = Store(lake.spark, index_path)
    objects_df = materialize(objects_df)
    mtime = F.col("modified_at")
    is_cacheable = (F.unix_micros(mtime) % 1_000_000 != 0) | (
        mtime < datetime.now(UTC) - MTIME_GRANULARITY
    )
    table = get_index_table_name(lake)

    if table in store:
        lookup_df = materialize(
            objects_df.join(
                store.matching(table, objects_df.select("object_path")),
                VERSION_KEY,
                "left",
            )
        )
    else:
        lookup_df = objects_df.withColumn("sha256", F.lit(None).cast("string"))
    is_cached = F.col("sha256").isNotNull()
    hashed_df = materialize(
        lake.fingerprint(lookup_df.filter(~is_cached).drop("sha256"))
    )

    new_digests_df = hashed_df.filter(is_cacheable).select(*VERSION_KEY, "sha256")
    if not new_digests_df.isEmpty():
        # A commit conflict with a concurrent job is safe to ignore: these files are just rehashed next time.
        with suppress(FileExistsError), store.commit() as commit:
            commit.upsert(
                table, new_digests_df, ["object_path"], bucket_by=["object_path"]
            )
    return hashed_df.unionByName(lookup_df.filter(is_cached))


def verify_digests(lake: Lake, index_path: str) -> DataFrame:
    """Rehash indexed file versions still in the lake. Return `VERSION_KEY`, the current `sha256` and `original_sha256`.

    The index is then pruned to these rows. The original digests of corrupted files are stored separately for later
    verification runs. A file overwritten while it is being read counts as a new version, not as corrupted. Entries that
    concurrent jobs add to the index are dropped, and those files are rehashed when next needed.
    """
    store = Store(lake.spark, index_path)
    digests_table = get_index_table_name(lake)
    originals_table = get_index_table_name(lake, "originals")
    if digests_table not in store:
        raise FileNotFoundError(f"{store.root} holds no digests of {lake.root}.")
    baseline_df = store[digests_table].withColumnRenamed("sha256", "original_sha256")
    if originals_table in store:
        baseline_df = baseline_df.join(
            store[originals_table], VERSION_KEY, "left_anti"
        ).unionByName(store[originals_table])

    def filter_current_versions(versions_df: DataFrame) -> DataFrame:
        versions_df = materialize(versions_df)
        return versions_df.join(lake.among(versions_df), VERSION_KEY, "left_semi")

    rehashed_df = materialize(
        filter_current_versions(lake.fingerprint(filter_current_versions(baseline_df)))
    )
    corrupted_df = rehashed_df.filter(F.col("sha256") != F.col("original_sha256"))
    with Store(lake.spark, index_path).commit() as commit:
        commit.replace(
            digests_table,
            rehashed_df.select(*VERSION_KEY, "sha256"),
            bucket_by=["object_path"],
        )
        commit.replace(
            originals_table, corrupted_df.select(*VERSION_KEY, "original_sha256")
        )
    return rehashed_df

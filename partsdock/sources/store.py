"""Atomically publish a job's tables without deleting or overwriting earlier versions.

A full-refresh job writes its tables to a new run folder, `OUTPUT/run-<time>-<token>`, and then writes that folder's
name to the plain-text pointer file `OUTPUT/_CURRENT`. Any program can use this file to locate the current run.

An incremental job, such as a stream, uses a `Store`. Every write goes to a new folder,
`OUTPUT/<table>/<version>-<token>`, and each commit adds a small manifest to `OUTPUT/_commits` that lists the folders
of each table.

In both cases, a job that fails midway publishes nothing, and reruns never affect readers. If no output is given,
a new folder is created under `spark.checkpoint.dir`.
"""

import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partsdock.sources.buckets import find_buckets_for_keys, write_buckets
from partsdock.sources.files import Folder, qualify_location
from partsdock.sources.scratch import materialize, new_work_folder

CURRENT = "_CURRENT"
_COMMIT = "_commits/{:09d}.json"

# Tiered compaction: this many append or upsert folders are merged into one, and likewise at each higher tier.
# This keeps reads cheap while rewriting each row only a few times, even for a long-running stream.
MERGE_FACTOR = 16

# Number of smallest lookup keys pushed down to the scan as an IN list.
NAMED_KEYS = 128


@contextmanager
def new_run(spark: SparkSession, output: str | os.PathLike | None) -> Iterator[str]:
    """Yield a new run folder under `output` and mark it as current if the block succeeds."""
    root = qualify_location(spark, output or new_work_folder(spark, "output"))
    run_name = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    yield f"{root}/{run_name}"
    Folder(root).write(CURRENT, run_name.encode())


def get_current_run_path(spark: SparkSession, output: str | os.PathLike) -> str:
    """Return the folder containing the tables of the last completed run in `output`."""
    root = qualify_location(spark, output)
    return f"{root}/{Folder(root).read(CURRENT).decode()}"


def read_matching_rows(history_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large Parquet table on all columns of `keys_df`, using predicate pushdown to skip files.

    The first column of `keys_df` should increase with ingestion order, like an ID or timestamp. Most of its values are
    then recent, and a lower bound lets the scan skip older files by their statistics. The smallest values are pushed
    down as an IN list so that a few outliers don't weaken that bound.
    """
    keys_df = materialize(keys_df.dropna().distinct())
    leading_key = F.col(keys_df.columns[0])
    smallest_keys = [
        row[0]
        for row in keys_df.select(leading_key)
        .distinct()
        .orderBy(leading_key)
        .take(NAMED_KEYS)
    ]
    scan_filter = leading_key.isin(smallest_keys)
    if len(smallest_keys) == NAMED_KEYS:
        scan_filter |= leading_key > smallest_keys[-1]
    return (
        history_df.filter(scan_filter)
        .join(keys_df, keys_df.columns, "left_semi")
        .select(*history_df.columns)
    )


class Store:
    """Provides access to the latest committed tables under `root`. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike | None):
        self.spark = spark
        self.root = qualify_location(spark, root or new_work_folder(spark, "output"))
        self._folder = Folder(self.root)
        self.version = self._folder.count_numbered(_COMMIT)
        manifest = (
            json.loads(self._folder.read(_COMMIT.format(self.version)))
            if self.version
            else {}
        )
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.load(self.tables[name])

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df`, using `read_matching_rows`.

        The lookup columns must include the table's bucket columns and, if the table has a key, must be key columns.
        """
        return self.load(self.tables[name], keys_df)

    def load(self, table: dict, keys_df: DataFrame | None = None) -> DataFrame:
        folders = table["folders"]
        if keys_df is not None:
            folders = find_buckets_for_keys(
                self._folder, folders, keys_df, table.get("bucket_by", ())
            )
        reader = self.spark.read.schema(StructType.fromJson(table["schema"])).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*(f"{self.root}/{folder}" for folder in folders))
        needs_dedup = table["key"] and len(table["folders"]) > 1
        if needs_dedup:
            version = F.regexp_extract(
                "_metadata.file_path", "/([0-9]+)-[^/]*(/_bucket=[0-9]+)?/[^/]*$", 1
            )
            df = df.withColumn("_version", version.cast("int"))
        if keys_df is not None:
            df = read_matching_rows(df, keys_df)
        if needs_dedup:
            version_window = Window.partitionBy(*table["key"]).orderBy(
                F.desc("_version")
            )
            df = df.withColumn("_age", F.row_number().over(version_window)).filter(
                F.col("_age") == 1
            )
        return df.drop("_version", "_age")

    @contextmanager
    def commit(self, **notes) -> Iterator["Commit"]:
        """Stage writes and publish them atomically, along with `notes`, if the block succeeds."""
        pending = Commit(self, self.notes | notes)
        yield pending
        manifest = {
            "version": self.version + 1,
            "tables": self.tables | pending.tables,
            "notes": pending.notes,
        }
        if not self._folder.write_new(
            _COMMIT.format(manifest["version"]), json.dumps(manifest).encode()
        ):
            raise FileExistsError(
                f"Another job has committed to {self.root} since this one began."
            )
        self.version, self.tables, self.notes = (
            manifest["version"],
            manifest["tables"],
            manifest["notes"],
        )


class Commit:
    """Staged writes, one per table. Each runs eagerly and returns the written rows, read back from storage."""

    def __init__(self, store: Store, notes: dict):
        self.store, self.notes = store, notes
        self.tables: dict[str, dict] = {}

    def replace(
        self, name: str, df: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        self.tables[name] = self._write(name, df, (), bucket_by)
        return self.store.load(self.tables[name])

    def append(
        self, name: str, df: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        return self.upsert(name, df, (), bucket_by)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert rows, replacing existing rows with the same key. `df` must be unique by `key`.

        Compacted folders are sorted by the key, or by the first column if there is none, to enable data skipping.
        Always pass lookup columns as `bucket_by` if they don't increase with ingestion order.
        """
        added = self._write(name, df, key, bucket_by)
        sort_columns = key or df.columns[:1]
        existing = self.store.tables.get(name, {"folders": [], "writes": 0})
        folders = existing["folders"] + added["folders"]
        write_count = existing["writes"] + 1
        tier_writes = write_count
        while tier_writes % MERGE_FACTOR == 0:
            recent_df = self.store.load(added | {"folders": folders[-MERGE_FACTOR:]})
            compacted = self._write(
                name,
                recent_df if bucket_by else recent_df.orderBy(*sort_columns),
                key,
                bucket_by,
            )
            folders = folders[:-MERGE_FACTOR] + compacted["folders"]
            tier_writes = tier_writes // MERGE_FACTOR
        self.tables[name] = added | {"folders": folders, "writes": write_count}
        return self.store.load(added)

    def _write(
        self, name: str, df: DataFrame, key: Sequence[str], bucket_by: Sequence[str]
    ) -> dict:
        folder = f"{name}/{self.store.version + 1:09d}-{uuid.uuid4().hex[:12]}"
        if bucket_by:
            folder = write_buckets(df, self.store.root, folder, bucket_by)
        else:
            df.write.parquet(f"{self.store.root}/{folder}")
        layout = {
            "key": list(key),
            "bucket_by": list(bucket_by),
            "folders": [folder],
            "writes": 1,
        }
        return {"schema": df.schema.jsonValue()} | layout

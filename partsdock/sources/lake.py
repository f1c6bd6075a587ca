"""Folder-based access to the file lake. All listing, reading, hashing and writing runs on executors.

Spark's `binaryFile` source is unsuitable here: it lists every file in one process, skips empty and hidden files,
and must load a whole archive into memory to hash it.
"""

import hashlib
import io
import os
import posixpath
import time
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from partsdock.columns import MARKER_PREFIX, extract_kind, extract_vendor
from partsdock.sources.files import (
    LONG_NAMES_DIR,
    STAGING_DIR,
    Entry,
    Folder,
    qualify_location,
)
from partsdock.sources.marker_log import MARKER_LOG_DIR, MarkerLog
from partsdock.sources.scratch import materialize
from partsdock.sources.store import Store

# Objects are always overwritten in full, so these columns identify an object version.
VERSION_KEY = ["object_path", "modified_at", "size_bytes"]

WRITE_ATTEMPTS_SETTING = "spark.partsdock.writeAttempts"
WRITE_ATTEMPTS = 4
INITIAL_BACKOFF_SECONDS = 0.1

_DELETIONS_DIR = "_deletions"
INTERNAL_DIRS = (_DELETIONS_DIR, MARKER_LOG_DIR, LONG_NAMES_DIR, STAGING_DIR)

_LISTING_SCHEMA = pa.schema(
    [
        ("object_path", pa.string()),
        ("is_file", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", tz="UTC")),
    ]
)
_WRITE_RESULT_SCHEMA = pa.schema(
    [
        ("object_path", pa.string()),
        ("status", pa.string()),
        ("attempts", pa.int32()),
        ("error", pa.string()),
    ]
)
_VENDOR_DEPTH, _KIND_DEPTH = 3, 4
_ENTRIES_PER_BATCH = 10_000
_CHUNK_BYTES = 4 << 20


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(list, zip(*chunk))), schema)
        for chunk in batched(rows, _ENTRIES_PER_BATCH)
    )


def _store_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    for batch in batches:
        for path, content in zip(batch["object_path"].to_pylist(), batch["file_bytes"]):
            folder.write(path, content.as_buffer())
        yield batch.select(["object_path"])


def write_with_retries(
    folder: Folder, files: Iterable[tuple[object, str, bytes]], attempts: int
) -> Iterator[tuple]:
    """Write each (group key, path, content) with exponential backoff, yielding a `_WRITE_RESULT_SCHEMA` row per file.

    Once a file exhausts its attempts, its folder gets one attempt per file until a write there succeeds, so that a
    vendor with a locked folder doesn't delay the others.
    """
    failing_folders = set()
    failed_group_key = object()
    for group_key, path, content in files:
        if group_key == failed_group_key:
            yield path, "skipped", 0, None
            continue
        for attempt in count(1):
            try:
                folder.write(path, content)
            except OSError as error:
                if (
                    attempt < attempts
                    and posixpath.dirname(path) not in failing_folders
                ):
                    time.sleep(INITIAL_BACKOFF_SECONDS * 2 ** (attempt - 1))
                    continue
                folder.check_writable()
                failing_folders.add(posixpath.dirname(path))
                failed_group_key = group_key
                yield path, "refused", attempt, (
                    os.strerror(error.errno) if error.errno else str(error)
                )
            else:
                failing_folders.discard(posixpath.dirname(path))
                yield path, "stored", attempt, None
            break


def _try_write_files(
    root: str, attempts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    files = (
        (group_key.as_py(), path.as_py(), content.as_buffer())
        for group_key, path, content in rows
    )
    return _to_record_batches(
        write_with_retries(Folder(root), files, attempts), _WRITE_RESULT_SCHEMA
    )


def _may_contain(path: str, vendor: str | None, kind: str | None) -> bool:
    """Return whether the folder can contain objects of the requested vendor and kind."""
    _, _, vendor_segment, kind_segment = (path.split("/") + [None] * 3)[:4]
    if vendor_segment is None or not vendor_segment.startswith("vendor="):
        return vendor_segment is None or (
            vendor is None and kind in (None, vendor_segment)
        )
    return vendor in (None, vendor_segment.removeprefix("vendor=")) and (
        kind_segment is None or kind in (None, kind_segment)
    )


def _expand_folders(
    root: str,
    enters: Callable[[str], bool],
    depth: int | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Recursively expand folders into their files. Folders `depth` levels below the root are yielded unexpanded."""
    folder = Folder(root)

    def walk(path: str) -> Iterator[Entry]:
        for entry in folder.children(path):
            if entry.is_file:
                yield entry
            elif enters(entry.path):
                yield from (
                    [entry] if entry.path.count("/") + 1 == depth else walk(entry.path)
                )

    for batch in batches:
        yield batch.filter(batch["is_file"]).cast(_LISTING_SCHEMA)
        rows = zip(batch["object_path"].to_pylist(), batch["is_file"].to_pylist())
        yield from _to_record_batches(
            (entry for path, is_file in rows if not is_file for entry in walk(path)),
            _LISTING_SCHEMA,
        )


def _fetch_metadata(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch metadata for the entries that lack it, dropping those that are no longer files."""
    folder = Folder(root)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_LISTING_SCHEMA)
        entries = folder.details(
            batch["object_path"].filter(batch["size_bytes"].is_null()).to_pylist()
        )
        yield from _to_record_batches(
            (entry for entry in entries if entry.is_file), _LISTING_SCHEMA
        )


def _entry_without_metadata(path: Column, is_file: bool) -> list[Column]:
    return [
        path.alias("object_path"),
        F.lit(is_file).alias("is_file"),
        F.lit(None).cast("long").alias("size_bytes"),
        F.lit(None).cast("timestamp").alias("modified_at"),
    ]


def _read_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    for batch in batches:
        paths = iter(batch["object_path"].to_pylist())
        start = 0
        while start < batch.num_rows:
            contents, size = [], 0
            while size < _CHUNK_BYTES and (path := next(paths, None)):
                contents.append(folder.read(path))
                size += len(contents[-1])
            yield batch.slice(start, len(contents)).append_column(
                "file_bytes", pa.array(contents, pa.binary())
            )
            start += len(contents)


def _hash_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    for batch in batches:
        sizes, digests = [], []
        for path in batch["object_path"].to_pylist():
            digest = hashlib.sha256()
            with folder.open(path) as stream:
                size = stream.size()
                for offset in range(0, size, _CHUNK_BYTES):
                    digest.update(stream.read(min(_CHUNK_BYTES, size - offset)))
            sizes.append(size)
            digests.append(digest.hexdigest())
        batch_with_sizes = batch.append_column(
            "size_bytes", pa.array(sizes, pa.int64())
        )
        yield batch_with_sizes.append_column("sha256", pa.array(digests, pa.string()))


def filter_objects(
    objects_df: DataFrame, vendor: str | None = None, kind: str | None = None
) -> DataFrame:
    """Filter objects by vendor, kind or both."""
    if vendor is not None:
        objects_df = objects_df.where(extract_vendor(F.col("object_path")) == vendor)
    if kind is not None:
        objects_df = objects_df.where(extract_kind(F.col("object_path")) == kind)
    return objects_df


class Lake:
    """A file lake whose top-level folders are the containers.

    Deletes are soft, as in a versioned bucket: a tombstone in the deletion ledger hides one object version from
    listings. Its data remains until the storage owner purges it. Rewriting the path creates a new version, which
    earlier tombstones don't affect. Jobs that delete must run one at a time per lake; append-only jobs can run
    concurrently with them.
    """

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = qualify_location(spark, root)
        self.marker_log = MarkerLog(spark, self.root)
        # Path rows are tiny but expensive to process, so the partition count is fixed rather than left to AQE.
        self.tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def put(self, files_df: DataFrame) -> None:
        """Write each row's `file_bytes` to its `object_path`, overwriting any existing file. Idempotent.

        Rows with the same path must have the same content. Raises if a write fails or a path points outside the lake.
        """
        write_files = partial(_store_files, self.root)
        written_df = files_df.select("object_path", "file_bytes").mapInArrow(
            write_files, "object_path string"
        )
        if self.deleted() is None:
            written_df.write.format("noop").mode("append").save()
        else:
            self.restore(materialize(written_df))

    def try_put(self, files_df: DataFrame, group_column: str) -> DataFrame:
        """Like `put`, but return each file's `status`, `attempts` and `error` instead of raising on a failed write.

        The status is 'stored' on success, or 'refused' once the attempts are exhausted. Rows that directly follow a
        refused row and share its `group_column` value are 'skipped'. The job still fails if the storage isn't writable
        at all, because that error isn't specific to any file.
        """
        attempts = int(self.spark.conf.get(WRITE_ATTEMPTS_SETTING, str(WRITE_ATTEMPTS)))
        input_df = files_df.select(group_column, "object_path", "file_bytes")
        results_df = materialize(
            input_df.mapInArrow(
                partial(_try_write_files, self.root, attempts),
                from_arrow_schema(_WRITE_RESULT_SCHEMA),
            )
        )
        self.restore(results_df.where(F.col("status") == "stored"))
        return results_df

    def delete(self, objects_df: DataFrame) -> None:
        """Soft-delete the versions identified by `VERSION_KEY`, or the current versions if only paths are given."""
        versions_df = (
            objects_df.select(*VERSION_KEY)
            if "modified_at" in objects_df.columns
            else self.describe(objects_df)
        )
        self._mark(versions_df.dropDuplicates(["object_path"]), deleted=True)

    def restore(self, objects_df: DataFrame) -> None:
        """Undo any soft deletes of the given paths."""
        if (deleted_df := self.deleted()) is not None:
            restored_df = materialize(
                deleted_df.join(objects_df, "object_path", "left_semi")
            )
            if not restored_df.isEmpty():
                self._mark(restored_df, deleted=False)

    def deleted(self) -> DataFrame | None:
        """Return the `VERSION_KEY` of each version that may be purged, or None if nothing was ever deleted."""
        ledger = self._ledger()
        return self._marks(ledger) if "marks" in ledger else None

    def settle(self, apply: bool) -> DataFrame:
        """Reconcile tombstones with storage, returning the `VERSION_KEY` and `state` of each deleted version.

        The state is 'pending' while the data still exists, and otherwise 'stored_again' or 'erased'. Only pending
        tombstones still hide an object, so `apply` removes the others from the ledger. That commit fails without
        changing anything if another job has written to the ledger in the meantime.
        """
        ledger = self._ledger()
        version = F.struct("modified_at", "size_bytes")
        stored_version = F.col("stored")
        tombstones_df = materialize(self._marks(ledger))
        files_df = self.describe(tombstones_df).select(
            "object_path", version.alias("stored")
        )
        is_newer = F.col("modified_at").isNotNull() & (stored_version != version)
        state = (
            F.when(stored_version.isNull(), "erased")
            .when(is_newer, "stored_again")
            .otherwise("pending")
        )
        reconciled_df = materialize(
            tombstones_df.join(files_df, "object_path", "left").select(
                *VERSION_KEY, state.alias("state")
            )
        )

        is_pending = F.col("state") == "pending"
        if apply and not reconciled_df.where(~is_pending).isEmpty():
            with ledger.commit() as commit:
                commit.replace(
                    "marks",
                    reconciled_df.where(is_pending).select(
                        *VERSION_KEY, F.lit(True).alias("deleted")
                    ),
                )
        return reconciled_df

    def paths(self, kind: str | None = None, from_log: bool = True) -> DataFrame:
        """Return the `object_path` of every file, including soft-deleted ones.

        Marker paths are read from the marker log if `from_log` is set and the log is trusted.
        """
        return self._entries(
            None, kind, None, from_log and self.marker_log.is_trusted
        ).select("object_path")

    def list(
        self,
        vendor: str | None = None,
        kind: str | None = None,
        vendors: DataFrame | None = None,
        deleted: bool = False,
    ) -> DataFrame:
        """Return the `VERSION_KEY` of every live object or, with `deleted`, of every soft-deleted one not yet purged.

        No file is opened. The listing is repartitioned by vendor folder, then by subfolder and finally by file path,
        which spreads a large vendor and the metadata lookups of a large folder across all tasks. Folders that don't
        match `vendor`, `kind` or the `vendors` DataFrame are pruned. If the marker log is trusted, it is read instead
        of listing the marker folder.
        """
        entries_df = self._entries(vendor, kind, vendors, self.marker_log.is_trusted)
        return self._by_ledger(self._with_details(entries_df), deleted)

    def among(self, objects_df: DataFrame) -> DataFrame:
        """Like `list`, but only for the given paths, which are looked up individually."""
        return self._by_ledger(self.describe(objects_df), deleted=False)

    def describe(self, objects_df: DataFrame) -> DataFrame:
        """Return the current `VERSION_KEY` for each `object_path` that exists in storage, even if soft-deleted."""
        return self._with_details(
            objects_df.select(_entry_without_metadata(F.col("object_path"), True))
        )

    def read(self, objects_df: DataFrame) -> DataFrame:
        """Add a `file_bytes` column with the content at each row's `object_path`. Each file must fit in memory."""
        schema = StructType([*objects_df.schema]).add("file_bytes", "binary")
        return objects_df.repartition(self.tasks, "object_path").mapInArrow(
            partial(_read_files, self.root), schema
        )

    def fingerprint(self, objects_df: DataFrame) -> DataFrame:
        """Add the `size_bytes` and `sha256` of the file at each row's `object_path`. Files are read in chunks."""
        objects_df = objects_df.drop("size_bytes")
        schema = (
            StructType([*objects_df.schema])
            .add("size_bytes", "long")
            .add("sha256", "string")
        )
        return objects_df.repartition(self.tasks, "object_path").mapInArrow(
            partial(_hash_files, self.root), schema
        )

    def _entries(
        self,
        vendor: str | None,
        kind: str | None,
        vendors: DataFrame | None,
        from_log: bool,
    ) -> DataFrame:
        path = F.col("object_path")
        excluded_folders = {
            _DELETIONS_DIR,
            MARKER_LOG_DIR,
            *([MARKER_PREFIX.rstrip("/")] if from_log else []),
        }

        def should_traverse(folder: str) -> bool:
            return folder not in excluded_folders and _may_contain(folder, vendor, kind)

        def expand_to_depth(folders_df: DataFrame, depth: int | None) -> DataFrame:
            return folders_df.mapInArrow(
                partial(_expand_folders, self.root, should_traverse, depth),
                from_arrow_schema(_LISTING_SCHEMA),
            )

        entries_df = expand_to_depth(
            self.spark.range(1, numPartitions=1).select(
                _entry_without_metadata(F.lit(""), False)
            ),
            _VENDOR_DEPTH,
        )
        if vendors is not None:
            path_vendor = extract_vendor(F.concat(path, F.lit("/")))
            entries_df = entries_df.join(
                vendors.select("vendor").distinct(),
                path_vendor == F.col("vendor"),
                "left_semi",
            )
        for depth in (_KIND_DEPTH, None):
            entries_df = expand_to_depth(
                entries_df.repartition(self.tasks, path), depth
            )
        if (
            from_log
            and vendors is None
            and _may_contain(MARKER_PREFIX.rstrip("/"), vendor, kind)
        ):
            entries_df = entries_df.unionByName(
                self.marker_log.all_markers().select(
                    _entry_without_metadata(path, True)
                )
            )
        return filter_objects(entries_df, vendor, kind)

    def _with_details(self, entries_df: DataFrame) -> DataFrame:
        repartitioned_df = entries_df.repartition(self.tasks, "object_path")
        return repartitioned_df.mapInArrow(
            partial(_fetch_metadata, self.root), from_arrow_schema(_LISTING_SCHEMA)
        ).select(*VERSION_KEY)

    def _by_ledger(self, listing_df: DataFrame, deleted: bool) -> DataFrame:
        if (tombstones_df := self.deleted()) is None:
            return listing_df.limit(0) if deleted else listing_df
        # A tombstone with null version columns matches every version of its path.
        tombstones_df = tombstones_df.toDF("marked_path", "marked_time", "marked_size")
        is_same_version = (F.col("modified_at") == F.col("marked_time")) & (
            F.col("size_bytes") == F.col("marked_size")
        )
        is_deleted = (F.col("object_path") == F.col("marked_path")) & F.coalesce(
            is_same_version, F.lit(True)
        )
        return listing_df.join(
            tombstones_df, is_deleted, "left_semi" if deleted else "left_anti"
        )

    def _ledger(self) -> Store:
        return Store(self.spark, f"{self.root}/{_DELETIONS_DIR}")

    def _marks(self, ledger: Store) -> DataFrame:
        # Older ledgers lack the version columns.
        tombstones_df = self.spark.range(0).select(
            _entry_without_metadata(F.lit(""), True)
        )
        if "marks" in ledger:
            tombstones_df = (
                ledger["marks"]
                .where(F.col("deleted"))
                .unionByName(tombstones_df, allowMissingColumns=True)
            )
        return tombstones_df.select(*VERSION_KEY)

    def _mark(self, versions_df: DataFrame, deleted: bool) -> None:
        with self._ledger().commit() as commit:
            commit.upsert(
                "marks",
                versions_df.withColumn("deleted", F.lit(deleted)),
                ["object_path"],
            )


def _iter_file_streams(
    root: str | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[dict, BinaryIO]]:
    folder = root and Folder(root)
    for batch in batches:
        if folder:
            for row in batch.to_pylist():
                with folder.open_for_parsing(row["object_path"]) as stream:
                    yield row, stream
        else:
            rows = batch.drop_columns("file_bytes").to_pylist()
            yield from (
                (row, io.BytesIO(content.as_py()))
                for row, content in zip(rows, batch["file_bytes"])
            )


def map_files(
    files_df: DataFrame,
    lake: str | None,
    func: Callable[[Iterable[tuple[dict, BinaryIO]]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` receives each row along with a seekable stream of its file.

    The file is streamed from `object_path` in the `lake` folder, or from the row's `file_bytes` if `lake` is None.
    Each stream stays open until the next row is requested.
    """
    root = None
    if lake is not None:
        source_lake = Lake(files_df.sparkSession, lake)
        root, files_df = source_lake.root, files_df.repartition(
            source_lake.tasks, *files_df.columns
        )
    return files_df.mapInArrow(
        lambda batches: func(_iter_file_streams(root, batches)), schema
    )

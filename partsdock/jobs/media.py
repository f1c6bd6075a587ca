"""Extract images and documents from vendor ZIP archives into a media library, and match them to products.

An archive is valid if it has a complete central directory and every file is unencrypted, stored or deflated, and
passes its checksum. All files in a damaged archive are ignored. Files are streamed rather than loaded into memory, and
large archives in a lake folder are split across tasks. Entry names are treated as data and never used as paths.

Jobs read from the `lake` folder if one is given, and otherwise from the source table `media_archives`.
"""

import hashlib
import re
import shutil
import zipfile
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partsdock import schemas
from partsdock.columns import in_raw_folder, trimmed, extract_vendor
from partsdock.jobs.products import parse_stored_section
from partsdock.model import DIGITAL_ASSETS, PRODUCT_KEY
from partsdock.sources.files import Folder, qualify_location
from partsdock.sources.lake import Lake, map_files
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
    new_work_folder,
)
from partsdock.sources.store import new_run
from partsdock.sources.workbooks import CORRUPT_FILE_ERRORS

# Maps each format name to its magic byte pattern and the file extension used in the library.
FORMATS = {
    "JPEG": (rb"\xff\xd8\xff", "jpg"),
    "PNG": (rb"\x89PNG\r\n\x1a\n", "png"),
    "GIF": (rb"GIF8[79]a", "gif"),
    "PDF": (rb"%PDF-", "pdf"),
    "WEBP": (rb"RIFF....WEBP", "webp"),
    "other": (rb"", "bin"),
}

# Archive split size. Each task processes the files whose header offset falls within its split.
PIECE_BYTES = 128 << 20

_CHUNK_BYTES = 1 << 20
_ENCRYPTED = 0x1
_FINDINGS = pa.schema(
    [
        ("object_path", pa.string()),
        ("piece", pa.int64()),
        ("entry_no", pa.int32()),
        ("entry_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("file_format", pa.string()),
        ("damage", pa.string()),
    ]
)


def _inspect_file(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> dict:
    if entry.flag_bits & _ENCRYPTED:
        return {"damage": "encrypted"}
    if entry.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        return {"damage": "unknown_compression"}
    digest = hashlib.sha256()
    size = 0
    file_format = "other"
    try:
        with archive.open(entry) as file:
            while chunk := file.read(_CHUNK_BYTES):
                if not size:
                    file_format = next(
                        name
                        for name, (magic, _) in FORMATS.items()
                        if re.match(magic, chunk, re.S)
                    )
                digest.update(chunk)
                size += len(chunk)
    except CORRUPT_FILE_ERRORS:
        return {"damage": "corrupt_file"}
    return {
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "file_format": file_format,
    }


def _inspect_split(
    stream: BinaryIO, piece: int, last_piece: int, piece_bytes: int
) -> Iterator[dict]:
    """Yield a finding for the archive itself (entry 0), then one per file in the split, stopping after any failure."""
    try:
        archive = zipfile.ZipFile(stream)
    except CORRUPT_FILE_ERRORS:
        yield {"entry_no": 0, "damage": "no_zip_directory"}
        return
    yield {"entry_no": 0}
    for entry_no, entry in enumerate(archive.infolist(), 1):
        is_file = not entry.orig_filename.endswith(("/", "\\"))
        if (
            is_file
            and min(max(entry.header_offset // piece_bytes, 0), last_piece) == piece
        ):
            finding = _inspect_file(archive, entry)
            yield finding | {"entry_no": entry_no, "entry_name": entry.orig_filename}
            if "damage" in finding:
                return


def _inspect_splits(
    piece_bytes: int, pieces: Iterable[tuple[dict, BinaryIO]]
) -> Iterator[pa.RecordBatch]:
    findings = (
        row | finding
        for row, stream in pieces
        for finding in _inspect_split(
            stream, row["piece"], row["last_piece"], piece_bytes
        )
    )
    return (
        pa.RecordBatch.from_pylist(batch, _FINDINGS)
        for batch in batched(findings, 10_000)
    )


def _extract_files(
    root: str, pieces: Iterable[tuple[dict, BinaryIO]]
) -> Iterator[pa.RecordBatch]:
    """Extract the `wanted` files into the library. Paths are content-addressed, so existing files are skipped."""
    library = Folder(root)
    for row, stream in pieces:
        missing = [
            file for file in row["wanted"] if not library.exists(file["stored_path"])
        ]
        archive = zipfile.ZipFile(stream) if missing else None
        for file in missing:
            with archive.open(archive.infolist()[file["entry_no"] - 1]) as src:
                with library.create(file["stored_path"]) as dst:
                    shutil.copyfileobj(src, dst, _CHUNK_BYTES)
    yield from ()


def _load_archives(spark: SparkSession, source: str, lake: str | None) -> DataFrame:
    """Return each archive's `object_path` and last split index (`last_piece`), plus `file_bytes` for table input."""
    if lake is None:
        objects = spark.read.schema(schemas.MEDIA_ARCHIVES).parquet(
            f"{source}/media_archives.parquet"
        )
        objects = objects.select(
            "object_path", "file_bytes", F.lit(0).alias("last_piece")
        )
    else:
        last_piece = F.floor(F.col("size_bytes") / PIECE_BYTES).alias("last_piece")
        objects = (
            Lake(spark, lake).list(kind="assets").select("object_path", last_piece)
        )
    return objects.where(in_raw_folder(F.col("object_path"), "assets"))


def inspect_archives(
    archives: DataFrame, lake: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the files in valid archives, and the skipped archives with a `status` of 'damaged' or 'no_files'.

    Damaged archives include a `reason` and, for file-level errors, the `entry_name` of the first failing file.
    """
    splits = archives.withColumn("piece", F.explode(F.sequence(F.lit(0), "last_piece")))
    findings = materialize(
        map_files(
            splits,
            lake,
            partial(_inspect_splits, PIECE_BYTES),
            from_arrow_schema(_FINDINGS),
        ).withColumn("vendor", extract_vendor(F.col("object_path")))
    )
    first_error = F.min(
        F.when(
            F.col("damage").isNotNull(), F.struct("entry_no", "damage", "entry_name")
        )
    )
    status = F.when(F.col("first").isNotNull(), "damaged").when(
        F.col("last_entry") == 0, "no_files"
    )
    skipped = materialize(
        findings.groupBy("object_path", "vendor")
        .agg(first_error.alias("first"), F.max("entry_no").alias("last_entry"))
        .where(status.isNotNull())
        .select(
            "object_path",
            "vendor",
            status.alias("status"),
            "first.damage",
            "first.entry_name",
        )
        .withColumnRenamed("damage", "reason")
    )
    files = findings.where(F.col("entry_no") > 0).drop("damage")
    return (
        files.join(
            prepare_for_content_join(skipped.select("object_path")),
            "object_path",
            "left_anti",
        ),
        skipped,
    )


def _stored_path() -> Column:
    """Build a file's library path. The vendor name is URL-encoded, or hashed if the result is empty or too long."""
    escaped = F.replace(
        F.replace(F.url_encode("vendor"), F.lit("+"), F.lit("%20")),
        F.lit("*"),
        F.lit("%2A"),
    )
    vendor = F.when(F.length(escaped).between(1, 200), escaped).otherwise(
        F.sha2("vendor", 256)
    )
    extensions = F.map_from_arrays(
        F.lit(list(FORMATS)), F.lit([extension for _, extension in FORMATS.values()])
    )
    file_name = F.concat_ws(".", "sha256", extensions[F.col("file_format")])
    return F.concat(
        F.lit("library/vendor="),
        F.concat_ws("/", vendor, F.left("sha256", F.lit(2)), file_name),
    )


def unpack_media_archives(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Extract valid archives into `OUTPUT/library`, deduplicating files per vendor, then write and return the `index`.

    The index has one row per file, with its 1-based `entry_no`, its detected `file_format` and, in the written index
    only, its `stored_path` relative to the output. An archive that yields no files gets a single row with entry 0, and
    damaged archives also go to `quarantine` with the reason. Nested archives are not extracted recursively. Files are
    content-addressed and written atomically, so a rerun only adds missing files.
    """
    root = qualify_location(spark, output or new_work_folder(spark, "output"))
    archives = _load_archives(spark, source, lake)
    with scratch_space(), new_run(spark, root) as run_dir:
        files, skipped = inspect_archives(archives, lake)
        files = files.withColumns(
            {"status": F.lit("unpacked"), "stored_path": _stored_path()}
        )
        to_extract = (
            files.groupBy("stored_path")
            .agg(F.min(F.struct("object_path", "piece", "entry_no")).alias("first"))
            .groupBy("first.object_path", "first.piece")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("first.entry_no", "stored_path"))
                ).alias("wanted")
            )
        )
        if lake is None:
            to_extract = archives.join(
                prepare_for_content_join(to_extract), "object_path"
            )
        extraction = map_files(
            to_extract, lake, partial(_extract_files, root), "stored_path string"
        )
        extraction.write.format("noop").mode("append").save()

        entries = files.unionByName(
            skipped.drop("reason", "entry_name"), allowMissingColumns=True
        )
        metadata_cols = (
            "vendor",
            "status",
            "entry_name",
            "size_bytes",
            "sha256",
            "file_format",
            "stored_path",
        )
        path = F.col("object_path").alias("archive_path")
        entries.fillna({"entry_no": 0}).select(
            path, "entry_no", *metadata_cols
        ).write.parquet(f"{run_dir}/index")
        damaged = skipped.where(F.col("status") == "damaged")
        damaged.select(path, "vendor", "reason", "entry_name").write.parquet(
            f"{run_dir}/quarantine"
        )
    return spark.read.parquet(f"{run_dir}/index").drop("stored_path")


def reconcile_media_files(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Reconcile each vendor's archived files with its product media references, then write and return the `findings`.

    A product's references are the non-deleted rows of its latest Digital_Assets submission. The join key is vendor and
    file name, ignoring folder and case. Findings are 'missing_media' (a referenced file is in no valid archive),
    'unreferenced_file' (no product references the file) and 'damaged_archive' (the archive is invalid). Without a
    `lake`, archives in `lake_objects` are also included, unless `media_archives` has the same path.
    """
    details = spark.read.schema(schemas.STORED_DETAILS).parquet(
        f"{source}/stored_details.parquet"
    )
    path = F.col("object_path")
    archives = _load_archives(spark, source, lake)
    latest_first = Window.partitionBy(*PRODUCT_KEY).orderBy(F.desc("submission_id"))

    def normalize_name(name: Column | str) -> Column:
        return F.lower(trimmed(name)).alias("name")

    with scratch_space(), new_run(spark, output) as run_dir:
        if lake is None:
            objects = spark.read.schema(schemas.LAKE_OBJECTS).parquet(
                f"{source}/lake_objects.parquet"
            )
            objects = objects.where(in_raw_folder(path, "assets")).withColumn(
                "last_piece", F.lit(0)
            )
            duplicate_paths = prepare_for_content_join(
                objects.select(path).join(archives, "object_path", "left_semi")
            )
            archives = archives.unionByName(
                objects.join(duplicate_paths, "object_path", "left_anti").drop(
                    "modified_at"
                )
            )
        files, skipped = inspect_archives(archives, lake)
        base_name = F.substring_index(F.translate("entry_name", "\\", "/"), "/", -1)
        archived = files.select(
            "vendor",
            normalize_name(base_name),
            F.col("entry_name").alias("file_name"),
            path,
        )
        referenced = materialize(
            parse_stored_section(details, DIGITAL_ASSETS)
            .withColumn("age", F.rank().over(latest_first))
            .where(
                (F.col("age") == 1)
                & (F.col("change_type") != "D")
                & (trimmed("file_name") != "")
            )
            .select(*PRODUCT_KEY, normalize_name("file_name"), "file_name")
            .distinct()
        )
        key = ["vendor", "name"]
        findings = {
            "missing_media": referenced.join(
                archived.select(*key).distinct().hint("rebalance"), key, "left_anti"
            ),
            "unreferenced_file": archived.join(
                referenced.select(*key).distinct().hint("rebalance"), key, "left_anti"
            ),
            "damaged_archive": skipped.where(F.col("status") == "damaged"),
        }
        labelled = (
            df.withColumn("finding", F.lit(finding)) for finding, df in findings.items()
        )
        report = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled
        )
        report.select(
            "vendor", "finding", "sku", "file_name", path
        ).distinct().write.parquet(f"{run_dir}/findings")
    return spark.read.parquet(f"{run_dir}/findings")

"""Storage maintenance jobs for a lake directory: billed usage reporting and data integrity checks.

These jobs do not modify the lake.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock.columns import extract_kind, extract_vendor
from partsdock.sources.digests import verify_digests
from partsdock.sources.files import STAGING_DIR
from partsdock.sources.lake import INTERNAL_DIRS, Lake
from partsdock.sources.reports import read_report
from partsdock.sources.scratch import scratch_space
from partsdock.sources.store import new_run


def billed_storage(
    spark: SparkSession, lake: str, report: str, output: str, prefix: str | None = None
) -> DataFrame:
    """Write and return `billed` file counts and bytes per container, vendor, kind and state, from an inventory report.

    Each object version in the report (see `sources.reports`) is assigned the first matching state:

        superseded     a noncurrent version, snapshot or soft-deleted file, which storage lifecycle rules can remove
        staging        an in-progress or abandoned write
        housekeeping   the lake's internal files: ledger, marker log and long names
        deleted        deleted by a job and pending purge
        live           visible to jobs

    No directory listings or per-file lookups are needed. Timestamp precision varies within the storage service, so
    versions are compared at second precision. Vendor and kind default to '' when absent.
    """
    data_lake = Lake(spark, lake)
    path = F.col("object_path")
    versions = read_report(data_lake, report, prefix)
    container = F.substring_index(path, "/", 1)
    if (tombstones := data_lake.deleted()) is None:
        tombstones = versions.limit(0)
    version = F.struct(F.unix_seconds("modified_at").alias("second"), "size_bytes")
    tombstones = tombstones.select(path, version.alias("mark"))

    tombstone = F.col("mark")
    state = (
        F.when(~F.col("is_current"), "superseded")
        .when(
            path.rlike(f"^(?:(?:{'|'.join(INTERNAL_DIRS)})/)?{STAGING_DIR}/"), "staging"
        )
        .when(container.isin(*INTERNAL_DIRS), "housekeeping")
        .when(
            (tombstone == version)
            | (tombstone.isNotNull() & tombstone["second"].isNull()),
            "deleted",
        )
        .otherwise("live")
    )
    group_columns = {
        "container": container,
        "vendor": extract_vendor(path),
        "kind": extract_kind(path),
        "state": state,
    }
    with new_run(spark, output) as run_dir:
        (
            versions.join(tombstones, "object_path", "left")
            .withColumns(group_columns)
            .fillna({"vendor": "", "kind": "", "size_bytes": 0})
            .groupBy(*group_columns)
            .agg(
                F.count("*").alias("file_count"),
                F.sum("size_bytes").alias("total_bytes"),
            )
            .write.parquet(f"{run_dir}/billed")
        )
    return spark.read.parquet(f"{run_dir}/billed")


def scrub_lake(spark: SparkSession, lake: str, index: str, output: str) -> DataFrame:
    """Recompute the checksum of every file in the digest `index`, and write and return corrupted files as `damage`.

    Jobs trust the index as long as a file's path, size and modification time are unchanged, so they would keep reusing
    an archive affected by bit rot or an out-of-band change. Such a file has a `sha256` that differs from its
    `original_sha256`, and is reported by every scrub until it is repaired. `intact_copy` is the first file of the same
    vendor that still has the original content, if there is one.

    The index is updated with the actual digests, so that no sync reuses a corrupted archive, and entries for versions
    that no longer exist are removed.
    """
    vendor = F.col("vendor")
    original_sha256 = F.col("original_sha256")
    path = F.col("object_path")
    with scratch_space(), new_run(spark, output) as run_dir:
        digests = verify_digests(Lake(spark, lake), index).withColumn(
            "vendor", extract_vendor(path)
        )
        digests = digests.withColumn("content", F.struct(vendor, original_sha256))
        intact_copies = (
            digests.filter(F.col("sha256") == original_sha256)
            .groupBy("content")
            .agg(F.min(path).alias("intact_copy"))
        )
        (
            digests.filter(F.col("sha256") != original_sha256)
            .join(intact_copies.hint("rebalance"), "content", "left")
            .select(
                path,
                vendor,
                extract_kind(path).alias("kind"),
                "size_bytes",
                "sha256",
                original_sha256,
                "intact_copy",
            )
            .write.parquet(f"{run_dir}/damage")
        )
    return spark.read.parquet(f"{run_dir}/damage")

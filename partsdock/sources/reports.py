"""Readers for object store inventory reports: Parquet tables of all files, which a store can generate daily.

Listing a folder in an object store is paginated and sequential. An inventory report can be read by all tasks in
parallel, and includes billable objects that listings omit: noncurrent versions, snapshots and soft-deleted files. The
report format (Amazon S3, Azure Blob Storage or Google Cloud Storage) is detected from its columns.

Names in a report are relative to the bucket or account root, and `prefix` is the lake's path from that root. It is
derived from the lake's location, so it only needs to be set if the lake is accessed another way, such as via a mount.
"""

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, TimestampNTZType

from partsdock.sources.files import HASHED_NAME_PREFIX, Folder
from partsdock.sources.lake import INTERNAL_DIRS, Lake, filter_objects

# The name, size and modification time columns in S3, Azure and GCS reports, respectively.
REPORT_LAYOUTS = (
    ("key", "size", "last_modified_date"),
    ("Name", "Content-Length", "Last-Modified"),
    ("name", "size", "updated"),
)

_LOCATION_PATTERN = re.compile(
    r"[^:]+:(?://(?:(?P<container>[^/@]*)@)?[^/]*)?(?P<path>.*)", re.S
)


def get_storage_prefix(location: str) -> str:
    """Return a qualified location's path within its bucket, or within its account if it specifies a container."""
    match = _LOCATION_PATTERN.fullmatch(location)
    return f"{match['container'] or ''}{match['path']}".strip("/")


def _to_timestamp(column: Column, kind: DataType) -> Column:
    """Convert a report's UTC time to a timestamp. Accepts TIMESTAMP, TIMESTAMP_NTZ, epoch millis or ISO strings."""
    if isinstance(kind, LongType):
        return F.timestamp_millis(column)
    if isinstance(kind, TimestampNTZType):
        column = F.concat(column.cast("string"), F.lit("Z"))
    return column.cast("timestamp")


def _extract_versions(report_df: DataFrame) -> DataFrame:
    """Return each version's `name`, `modified_at`, `size_bytes` and `is_current`. Drop folders and delete markers."""
    layout = next(
        (
            columns
            for columns in REPORT_LAYOUTS
            if set(columns) <= set(report_df.columns)
        ),
        None,
    )
    if layout is None:
        raise ValueError(
            f"A report needs the columns {' or '.join(map(str, REPORT_LAYOUTS))}, but has {report_df.columns}."
        )
    name_column, size_column, time_column = layout

    def get_optional_column(column: str, kind: str) -> Column:
        value = F.col(column) if column in report_df.columns else F.lit(None)
        return F.nullif(value.cast("string"), F.lit("")).cast(kind)

    def matches_flag(column: str, expected: bool = True) -> Column:
        return get_optional_column(column, "boolean").eqNullSafe(expected)

    def has_value(column: str) -> Column:
        return get_optional_column(column, "string").isNotNull()

    is_superseded = (
        matches_flag("is_latest", False)
        | (has_value("VersionId") & ~matches_flag("IsCurrentVersion"))
        | has_value("Snapshot")
        | matches_flag("Deleted")
        | has_value("timeDeleted")
    )
    return report_df.where(
        ~F.col(name_column).endswith("/")
        & ~matches_flag("hdi_isfolder")
        & ~matches_flag("is_delete_marker")
    ).select(
        F.col(name_column).alias("name"),
        _to_timestamp(F.col(time_column), report_df.schema[time_column].dataType).alias(
            "modified_at"
        ),
        F.col(size_column).cast("long").alias("size_bytes"),
        (~is_superseded).alias("is_current"),
    )


def read_report(lake: Lake, report_path: str, prefix: str | None = None) -> DataFrame:
    """Return the `VERSION_KEY` and `is_current` of every reported version in the lake, including internal folders.

    Raises ValueError if the report has files but none under the lake's prefix, rather than treating the lake as empty.
    """
    prefix = f"{get_storage_prefix(lake.root) if prefix is None else prefix.strip('/')}/".lstrip(
        "/"
    )
    versions_df = _extract_versions(lake.spark.read.parquet(report_path))
    root = lake.root
    lake_versions_df = versions_df.where(F.col("name").startswith(prefix))
    if lake_versions_df.isEmpty() and not versions_df.isEmpty():
        raise ValueError(
            f"No name in {report_path} starts with {prefix!r}. Give the lake's prefix in that report."
        )

    @F.pandas_udf("string")
    def resolve_hashed_paths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        folder = Folder(root)
        return (paths.map(folder.spelled_out) for paths in batches)

    path = F.substr("name", F.lit(len(prefix) + 1))
    has_hashed_name = F.col("name").contains(HASHED_NAME_PREFIX)
    unhashed_df = lake_versions_df.where(~has_hashed_name).withColumn(
        "object_path", path
    )
    return unhashed_df.unionByName(
        lake_versions_df.where(has_hashed_name).withColumn(
            "object_path", resolve_hashed_paths(path)
        )
    ).drop("name")


def get_reported_paths(
    lake: Lake,
    report_path: str,
    prefix: str | None = None,
    vendor: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Return each distinct `object_path` in the lake as of the report, including objects the lake has soft-deleted."""
    is_object = F.col("is_current") & ~F.substring_index("object_path", "/", 1).isin(
        *INTERNAL_DIRS
    )
    return (
        filter_objects(
            read_report(lake, report_path, prefix).where(is_object), vendor, kind
        )
        .select("object_path")
        .distinct()
    )


def list_reported(
    lake: Lake,
    report_path: str,
    prefix: str | None = None,
    vendor: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Like `Lake.list`, but read the paths from an inventory report to avoid listing any folder.

    Current metadata is fetched in parallel. Files removed since the report are excluded and overwritten files have
    their new version, but paths created after the report are missing.
    """
    return lake.among(get_reported_paths(lake, report_path, prefix, vendor, kind))

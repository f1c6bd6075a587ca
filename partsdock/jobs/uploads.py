"""Route bulk uploads, check their required files, and land them in the data lake.

Landing writes an upload's files, then its manifest, then the marker that triggers downstream processing. The full
plan is built first, without file contents; each step then runs as one Spark job over all uploads. If a write keeps
failing, that upload stops and the others continue. Jobs called without a `lake` directory write to a new, empty one
under `spark.checkpoint.dir`.
"""

import string
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import (
    APPROVED_PREFIX,
    FEED_EXTENSIONS,
    RAW_PREFIX,
    RAW_KEY_PREFIX,
    feed_path,
    extract_kind,
    marker_path,
    path_time,
    trimmed,
    to_utc_ntz,
    vendor_name_error,
)
from partsdock.jobs.inventory import (
    FEED_FIELDS,
    MARKER_FIELDS,
    parse_manifests,
    parse_markers,
)
from partsdock.session import in_parallel
from partsdock.sources.lake import Lake
from partsdock.sources.reports import get_reported_paths
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
    new_work_folder,
)
from partsdock.sources.store import new_run

REVIEW_ROUTE = "pricing_review"
ALLOWED_EXTENSIONS = ("xml", "xlsx")


class RequiredFile(NamedTuple):
    role: str
    layer: str
    kind: str
    manifest_member: str | None = None


class LandingResult(NamedTuple):
    """The `plan` as executed, and the `status`, `attempts` and `error` of all `writes`."""

    plan: DataFrame
    writes: DataFrame


# Required files for each route, in write order.
FEED_ROUTES = {
    "opticat": (
        RequiredFile("product_file", RAW_PREFIX, "product", "azure_xml_blob"),
        RequiredFile("pricing_file", RAW_PREFIX, "pricing", "azure_pricing_blob"),
    ),
    "non-opticat": (
        RequiredFile("non_opticat_file", RAW_PREFIX, "unified", "azure_unified_blob"),
    ),
}
ROUTES = FEED_ROUTES | {
    REVIEW_ROUTE: (RequiredFile("approved_pricing_file", APPROVED_PREFIX, "pricing"),)
}


def with_routes(uploads: DataFrame) -> DataFrame:
    """Add `route`, `reject_reason` and parallel arrays of the required files' roles, names, lake paths and contents.

    Null content indicates a failed transfer, which stops the upload. `arriving` counts the files before the first
    failure.
    """
    route = F.col("route")
    vendor = F.col("vendor")
    timestamp = path_time("received_at")

    def map_required_files(func: Callable[[RequiredFile], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(route == name, F.array(*map(func, files)))
                for name, files in ROUTES.items()
            )
        )

    def get_first_per_role(array_col: str) -> Column:
        return map_required_files(
            lambda file: F.get(
                array_col, F.array_position("sent_roles", file.role).cast("int") - 1
            )
        )

    vendor_type = F.col("vendor_type")
    is_review = F.col("submission_type") == REVIEW_ROUTE
    has_missing_file = F.exists("filenames", lambda name: name.isNull() | (name == ""))
    reasons = (
        F.when(route.isNull(), "unknown_type"),
        vendor_name_error(vendor),
        F.when(has_missing_file, "missing_file"),
    )
    failure_flags = F.array_append(
        F.transform("contents", lambda content: content.isNull()), True
    )
    # Extract the struct fields up front so the scan can prune the file bytes when `contents` is unused.
    return (
        uploads.select(
            "upload_id",
            "received_at",
            vendor,
            F.when(is_review, REVIEW_ROUTE)
            .when(vendor_type.isin(*FEED_ROUTES), vendor_type)
            .alias("route"),
            F.col("files.file_role").alias("sent_roles"),
            F.col("files.filename").alias("sent_names"),
            F.col("files.file_bytes").alias("sent_bytes"),
        )
        .withColumns(
            {
                "file_roles": map_required_files(lambda file: F.lit(file.role)),
                "filenames": get_first_per_role("sent_names"),
                "file_paths": map_required_files(
                    lambda file: feed_path(file.layer, file.kind, vendor, timestamp)
                ),
                "contents": get_first_per_role("sent_bytes"),
            }
        )
        .withColumns(
            {
                "reject_reason": F.coalesce(*reasons),
                "arriving": F.array_position(failure_flags, True).cast("int") - 1,
            }
        )
        .drop("sent_roles", "sent_names", "sent_bytes")
    )


def plan_landing(routed_uploads: DataFrame) -> DataFrame:
    """Return one row per upload with its `stored_paths`, `sizes`, manifest path and marker path, but no file contents.

    If a failed transfer prevents an upload from writing all its `intended_paths`, `failure` holds the reason.
    """
    vendor = F.col("vendor")
    timestamp = path_time("received_at")
    stored_paths = F.when(
        F.col("reject_reason").isNull(), F.slice("file_paths", 1, F.col("arriving"))
    )
    is_complete = F.size("stored_paths") == F.array_size("filenames")
    vendor_slug = F.translate(trimmed(vendor), " ", "_")
    manifest_path = F.concat(
        F.lit(RAW_PREFIX),
        vendor,
        F.lit("/logs/manifest-"),
        vendor_slug,
        F.lit("-"),
        timestamp,
        F.lit(".json"),
    )
    has_manifest = F.col("route") != REVIEW_ROUTE
    metadata_paths = {
        "manifest_path": F.when(has_manifest, manifest_path),
        "marker_path": marker_path(vendor, timestamp),
    }
    failed_file = F.when(
        F.col("reject_reason").isNull(), F.get("filenames", F.size("stored_paths"))
    )
    return (
        routed_uploads.withColumn("stored_paths", stored_paths.otherwise(F.array()))
        .withColumn(
            "sizes",
            F.transform(
                "contents", lambda content: F.octet_length(content).cast("long")
            ),
        )
        .drop("file_roles", "contents", "arriving")
        .distinct()
        .withColumn(
            "intended_paths",
            F.array_compact(F.concat("file_paths", F.array(*metadata_paths.values()))),
        )
        .withColumns(
            {name: F.when(is_complete, path) for name, path in metadata_paths.items()}
        )
        .withColumn(
            "failure",
            F.concat(F.lit("The transfer of "), failed_file, F.lit(" failed.")),
        )
        .drop("file_paths")
    )


def _paths_in_order() -> Column:
    return F.array_compact(
        F.concat("stored_paths", F.array("manifest_path", "marker_path"))
    )


def get_target_paths(plan: DataFrame) -> DataFrame:
    """Return each upload's target paths. They are timestamped, so only uploads in the same `second` can conflict."""
    epoch_second = F.unix_seconds("received_at").alias("second")
    return plan.select(
        epoch_second, F.explode(_paths_in_order()).alias("object_path"), "upload_id"
    )


def _build_json_documents(
    plan: DataFrame, path: Column, fields: dict[str, Column]
) -> DataFrame:
    payload = F.struct(*(value.alias(name) for name, value in fields.items()))
    content = F.to_json(payload, {"ignoreNullFields": "true"}).cast("binary")
    return plan.where(path.isNotNull()).select(
        "upload_id", path.alias("object_path"), content.alias("file_bytes")
    )


def _build_manifests(plan: DataFrame) -> DataFrame:
    """Build an audit manifest for each complete feed with its vendor, timestamp and file paths."""
    fields = {"vendor": F.col("vendor"), "timestamp": path_time("received_at")}
    for route, required_files in FEED_ROUTES.items():
        for i, file in enumerate(required_files):
            fields[file.manifest_member] = F.when(
                F.col("route") == route, F.get("stored_paths", i)
            )
    return _build_json_documents(
        plan,
        F.col("manifest_path"),
        fields | {"assets_uploaded_via": F.lit("browser_sas")},
    )


def _build_markers(plan: DataFrame) -> DataFrame:
    """Build a marker for each complete upload to notify the ingestion or pricing team of the next step."""
    vendor = F.col("vendor")
    is_review = F.col("route") == REVIEW_ROUTE
    micros = F.format_string(
        ".%06dZ", F.pmod(F.unix_micros("received_at"), F.lit(1_000_000))
    )
    fields = {
        "submission_type": F.when(is_review, REVIEW_ROUTE).otherwise(
            "vendor_submission"
        ),
        "vendor": vendor,
        "uploaded_at": F.concat(
            F.translate(to_utc_ntz("received_at").cast("string"), " ", "T"), micros
        ),
        "vendor_type": F.when(~is_review, F.col("route")),
        "uploaded_files": F.when(~is_review, F.col("filenames")),
        "raw_vendor_path": F.when(~is_review, F.concat(F.lit(RAW_KEY_PREFIX), vendor)),
        "next_step": F.when(~is_review, "Data team to run vendor ingestion pipeline"),
        "uploaded_file": F.when(is_review, F.get("filenames", 0)),
        "reviewed_pricing_path": F.when(
            is_review, F.concat(F.lit(APPROVED_PREFIX), vendor, F.lit("/pricing"))
        ),
        "action_required": F.when(is_review, "Run pricing pipeline"),
    }
    return _build_json_documents(plan, F.col("marker_path"), fields)


def _resolve_path_conflicts(
    plan: DataFrame, prior_targets: DataFrame | None
) -> DataFrame:
    """Return the paths targeted by multiple uploads, with the highest `upload_id` as `winner`."""
    targets = (
        get_target_paths(plan)
        if prior_targets is None
        else get_target_paths(plan).unionByName(prior_targets)
    )
    return prepare_for_content_join(
        targets.groupBy("object_path")
        .agg(F.max("upload_id").alias("winner"), F.count("*").alias("writers"))
        .where(F.col("writers") > 1)
    )


def _truncate_at_first_failure(plan: DataFrame, writes: DataFrame) -> DataFrame:
    """Truncate each upload's plan at the first path for which every write failed."""
    failed_paths = (
        writes.groupBy("object_path")
        .agg(
            F.bool_or(F.col("status") == "stored").alias("is_stored"),
            F.max("error").alias("error"),
        )
        .where(~F.col("is_stored"))
    )
    reason = F.concat_ws(
        ": ", F.concat(F.lit("The storage refused "), "object_path"), "error"
    )
    first_failures = (
        plan.select(
            "upload_id", F.posexplode(_paths_in_order()).alias("step", "object_path")
        )
        .join(failed_paths.hint("rebalance"), "object_path")
        .groupBy("upload_id")
        .agg(F.min("step").alias("stop"), F.min_by(reason, "step").alias("refusal"))
    )
    failed_step = F.col("stop")
    n_files = F.size("stored_paths")
    truncated_cols = {
        "stored_paths": F.slice("stored_paths", 1, F.coalesce(failed_step, n_files)),
        "manifest_path": F.when(
            failed_step.isNull() | (failed_step > n_files), F.col("manifest_path")
        ),
        "marker_path": F.when(failed_step.isNull(), F.col("marker_path")),
        "failure": F.coalesce("refusal", "failure"),
    }
    return (
        plan.join(first_failures, "upload_id", "left")
        .withColumns(truncated_cols)
        .select(*plan.columns)
    )


def land_uploads(
    routed_uploads: DataFrame,
    plan: DataFrame,
    lake: Lake,
    prior_targets: DataFrame | None = None,
) -> LandingResult:
    """Write the files, then the manifests, then the markers of the uploads returned by `with_routes`.

    Paths and contents depend only on the uploads, so each step is idempotent. Path conflicts resolve to the highest
    `upload_id`, including conflicts with `prior_targets` from other runs. After a failed write, an upload skips its
    remaining steps and releases their paths. New markers are appended to the lake's marker log.
    """
    received_files = F.slice(
        F.arrays_zip("file_paths", "contents"), 1, F.col("arriving")
    )
    feed_files = routed_uploads.where(F.col("reject_reason").isNull()).select(
        "upload_id", F.inline(received_files).alias("object_path", "file_bytes")
    )
    should_write, is_stored = (
        F.col("winner").isNull() | (F.col("winner") == F.col("upload_id")),
        F.col("status") == "stored",
    )
    conflicts, writes = _resolve_path_conflicts(plan, prior_targets), []

    def write_files(files: DataFrame) -> DataFrame:
        nonlocal plan, conflicts
        writes.append(
            lake.try_put(
                files.join(conflicts, "object_path", "left").where(should_write),
                "upload_id",
            )
        )
        if not writes[-1].where(~is_stored).isEmpty():
            plan = materialize(_truncate_at_first_failure(plan, writes[-1]))
            conflicts = _resolve_path_conflicts(plan, prior_targets)
        return writes[-1].where(is_stored)

    write_files(feed_files)
    write_files(_build_manifests(plan))
    stamp_before = lake.marker_log.folder_stamp()
    lake.marker_log.append(write_files(_build_markers(plan)), stamp_before)
    return LandingResult(plan, reduce(DataFrame.unionByName, writes))


def _plan_and_land(routed_uploads: DataFrame, lake: Lake) -> DataFrame:
    """Plan and land the uploads, and return the plan as executed."""
    with scratch_space():
        return materialize(
            land_uploads(
                routed_uploads, materialize(plan_landing(routed_uploads)), lake
            ).plan,
            keep=True,
        )


def landing_outcomes(plan: DataFrame) -> DataFrame:
    """Return the outcome of each upload. `failed` means that a file transfer or a storage write failed."""
    outcome = F.when(F.col("reject_reason").isNotNull(), "rejected").when(
        F.col("marker_path").isNull(), "failed"
    )
    sizes = F.coalesce(F.slice("sizes", 1, F.size("stored_paths")), F.array())
    return plan.select(
        "upload_id",
        "route",
        outcome.otherwise("landed").alias("outcome"),
        "reject_reason",
        F.size("stored_paths").alias("files_landed"),
        F.aggregate(sizes, F.lit(0).cast("long"), lambda acc, size: acc + size).alias(
            "bytes_landed"
        ),
        "manifest_path",
        "marker_path",
        "failure",
    )


def _landed_objects(plan: DataFrame, *kinds: str) -> DataFrame:
    """Return each path of the given kinds with its upload count (`writers`) and highest `upload_id`."""
    targets = get_target_paths(plan).where(
        extract_kind(F.col("object_path")).isin(*kinds)
    )
    return targets.groupBy("object_path").agg(
        F.max("upload_id").alias("upload_id"), F.count("*").alias("writers")
    )


def ingest_uploads(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Land all uploads with their manifests and markers, then write and return the `outcomes` table.

    The persisted table also includes the `failure` reason, and the `writes` table records the status of every file.
    Rerunning the job retries uploads whose storage writes failed.
    """
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    routed_uploads = with_routes(uploads)
    with scratch_space(), new_run(spark, output) as run_dir:
        plan, writes = land_uploads(
            routed_uploads,
            materialize(plan_landing(routed_uploads)),
            Lake(spark, lake or new_work_folder(spark, "lake")),
        )
        tables = {"outcomes": landing_outcomes(plan), "writes": writes}
        in_parallel(
            spark,
            (
                partial(table.write.parquet, f"{run_dir}/{name}")
                for name, table in tables.items()
            ),
        )
    return (
        spark.read.schema(tables["outcomes"].schema)
        .parquet(f"{run_dir}/outcomes")
        .drop("failure")
    )


def upload_file_statuses(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Land all uploads and return the status of each file, manifest and marker, excluding rejected uploads.

    Each object is one step of its upload, numbered from 1. The status is 'stored', 'overwritten' (by an upload with a
    higher ID), 'failed' (with the reason in `failure`) or 'skipped' (after a failed step).
    """
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    plan = _plan_and_land(
        with_routes(uploads), Lake(spark, lake or new_work_folder(spark, "lake"))
    )
    last_writers = (
        get_target_paths(plan)
        .groupBy("object_path")
        .agg(F.max("upload_id").alias("winner"))
    )
    steps_after_failure = F.col("pos") - F.coalesce(
        F.array_size(_paths_in_order()), F.lit(0)
    )
    status = (
        F.when(steps_after_failure > 0, "skipped")
        .when(steps_after_failure == 0, "failed")
        .when(F.col("winner") > F.col("upload_id"), "overwritten")
        .otherwise("stored")
    )
    return (
        plan.where(F.col("reject_reason").isNull())
        .select("*", F.posexplode("intended_paths").alias("pos", "object_path"))
        .join(last_writers.hint("rebalance"), "object_path", "left")
        .withColumns(
            {
                "step": F.col("pos") + 1,
                "status": status,
                "failure": F.when(steps_after_failure == 0, F.col("failure")),
            }
        )
        .select("upload_id", "step", "object_path", "status", "failure")
    )


def land_feed_files(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Land the split and unified feeds in the bronze layer and return the fingerprint of each stored file."""
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    feeds = with_routes(uploads).where(F.col("route") != REVIEW_ROUTE)
    data_lake = Lake(spark, lake or new_work_folder(spark, "lake"))
    plan = _plan_and_land(feeds, data_lake)
    return data_lake.fingerprint(_landed_objects(plan, *FEED_EXTENSIONS))


def promote_reviewed_pricing(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Land reviewed pricing files in the silver layer, emit markers, and return the fingerprint of each stored file."""
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    reviews = with_routes(uploads.where(F.col("submission_type") == REVIEW_ROUTE))
    data_lake = Lake(spark, lake or new_work_folder(spark, "lake"))
    plan = _plan_and_land(reviews, data_lake)
    upload_metadata = plan.select(
        "upload_id", "vendor", F.get("filenames", 0).alias("filename"), "marker_path"
    )
    stored_files = data_lake.fingerprint(
        _landed_objects(plan, "pricing").join(upload_metadata, "upload_id")
    )
    return stored_files.select(
        "object_path",
        "upload_id",
        "vendor",
        "filename",
        "size_bytes",
        "sha256",
        "marker_path",
    )


def write_manifests(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Land all feeds, then read back and return the manifest of each complete feed."""
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    feeds = with_routes(uploads).where(F.col("route") != REVIEW_ROUTE)
    data_lake = Lake(spark, lake or new_work_folder(spark, "lake"))
    plan = _plan_and_land(feeds, data_lake)
    manifests = parse_manifests(data_lake.read(_landed_objects(plan, "logs")))
    return manifests.select(
        "object_path",
        "upload_id",
        "vendor",
        "manifest_time",
        *FEED_FIELDS,
        "assets_uploaded_via",
    )


def emit_markers(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Land all uploads, then read back and return the marker of each complete upload."""
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    routed_uploads = with_routes(uploads)
    data_lake = Lake(spark, lake or new_work_folder(spark, "lake"))
    plan = _plan_and_land(routed_uploads, data_lake)
    markers = parse_markers(data_lake.read(_landed_objects(plan, "notifymarker")))
    markers = markers.withColumn("uploaded_files", F.array_join("uploaded_files", "|"))
    return markers.select("object_path", "upload_id", *MARKER_FIELDS)


def log_all_markers(
    spark: SparkSession, lake: str, report: str | None = None, prefix: str | None = None
) -> DataFrame:
    """Snapshot the marker directory into the lake's marker log and return the previously unlogged markers.

    Run this after external processes write markers, and periodically to keep log reads fast. With a storage inventory
    `report` (see `sources.reports`), the directory listing is replaced by a distributed lookup of the markers in the
    report or the log. Markers written externally since the report are not picked up until the next report.
    """
    data_lake = Lake(spark, lake)
    log = data_lake.marker_log
    with scratch_space():
        log_end, stamp = log.end(), log.folder_stamp()
        if report is None:
            markers = materialize(data_lake.paths(kind="notifymarker", from_log=False))
        else:
            candidate_paths = (
                get_reported_paths(data_lake, report, prefix, kind="notifymarker")
                .union(log.all_markers())
                .distinct()
            )
            markers = materialize(
                data_lake.describe(candidate_paths).select("object_path")
            )
        unlogged_markers = materialize(
            markers.join(log.all_markers(), "object_path", "left_anti"), keep=True
        )
        log.append(markers, stamp, covers=log_end)
    return unlogged_markers


def route_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Return each upload's route and its rejection reason, if any."""
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    return with_routes(uploads).select("upload_id", "route", "reject_reason").distinct()


def screen_file_types(
    spark: SparkSession, source: str, allowed: Sequence[str] = ALLOWED_EXTENSIONS
) -> DataFrame:
    """Check the last extension of each uploaded filename against the allowlist. File contents are never inspected."""
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    extension = F.translate(
        F.substring_index("filename", ".", -1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return (
        uploads.select("upload_id", F.col("files.filename").alias("filenames"))
        .distinct()
        .select("upload_id", F.posexplode("filenames").alias("pos", "filename"))
        .withColumn(
            "file_extension", F.when(F.col("filename").contains("."), extension)
        )
        .withColumn("allowed", F.col("file_extension").isin(*allowed).eqNullSafe(True))
    )


def plan_staging_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return each required file's sanitized ASCII name and staging path, flagging any a later file would overwrite."""
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )

    @F.pandas_udf("string")
    def normalize_nfkd(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD")

    # Spark has no built-in Unicode normalization. Only names with non-ASCII characters are passed to the UDF.
    filename = F.col("filename")
    safe_name = F.coalesce(
        normalize_nfkd(F.when(filename.rlike(r"[^\x00-\x7f]"), filename)), filename
    )
    safe_name = F.regexp_replace(safe_name, r"[^\x00-\x7f]+", "")
    safe_name = F.regexp_replace(safe_name, r"[/\s\x1c-\x1f]+", "_")
    safe_name = F.btrim(
        F.regexp_replace(safe_name, r"[^A-Za-z0-9_.-]+", ""), F.lit("._")
    )
    path = F.concat_ws("/", "vendor", F.translate("route", "-", "_"), "safe_name")

    files = (
        with_routes(uploads)
        .where(F.col("reject_reason").isNull())
        .select("upload_id", "vendor", "route", "file_roles", "filenames")
        .distinct()
        .select("*", F.posexplode("filenames").alias("pos", "filename"))
        .withColumns(
            {
                "file_role": F.get("file_roles", "pos"),
                "safe_name": safe_name,
                "turn": F.struct("upload_id", "pos"),
            }
        )
        .withColumn("staging_path", F.when(F.col("safe_name") != "", path))
    )
    last_writes = files.groupBy("staging_path").agg(F.max("turn").alias("last_turn"))
    is_overwritten = (F.col("last_turn") > F.col("turn")).eqNullSafe(True)
    return files.join(last_writes.hint("rebalance"), "staging_path", "left").select(
        "upload_id",
        "file_role",
        "safe_name",
        "staging_path",
        is_overwritten.alias("overwritten"),
    )


def classify_vendors(spark: SparkSession, source: str) -> DataFrame:
    """Compare each upload's declared feed type with the one registered for its vendor."""
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    classification = (
        F.when(F.col("feed_type").isNull(), "unknown_vendor")
        .when(F.col("submission_type") == REVIEW_ROUTE, "review")
        .when(F.col("vendor_type") == F.col("feed_type"), "agrees")
        .otherwise("differs")
    )
    declared_types = uploads.select(
        "upload_id", "vendor", "submission_type", "vendor_type"
    ).distinct()
    return declared_types.join(vendors, "vendor", "left").select(
        "upload_id", "vendor", "feed_type", classification.alias("finding")
    )

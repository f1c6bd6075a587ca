"""Inventory and audit jobs for the data lake. None of these jobs modify the lake.

Jobs with a `lake` option read that folder if it is set, and the source's `lake_objects` table otherwise. Jobs that
hash a folder's files can cache the digests in an `index` (see `sources.digests`) so only changed files are rehashed.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import (
    APPROVED_PREFIX,
    FEED_EXTENSIONS,
    MARKER_PREFIX,
    PATH_TIME_PATTERN,
    RAW_PREFIX,
    in_raw_folder,
    extract_kind,
    marker_path,
    matches,
    parse_path_time,
    utc_month,
    extract_vendor,
)
from partsdock.groups import Groups, max_aggregator, nearest_non_null_aggregator
from partsdock.sources.digests import with_digests
from partsdock.sources.lake import Lake, filter_objects
from partsdock.sources.reports import list_reported
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
)
from partsdock.sources.store import get_current_run_path, new_run

# Maps manifest JSON fields to column names. Only the legacy manifest schema includes an archive and its hash.
MANIFEST_FIELDS = {
    "vendor": "vendor",
    "timestamp": "manifest_time",
    "azure_xml_blob": "azure_xml_blob",
    "azure_pricing_blob": "azure_pricing_blob",
    "azure_unified_blob": "azure_unified_blob",
    "azure_assets_blob": "azure_assets_blob",
    "assets_hash": "assets_hash",
    "assets_uploaded_via": "assets_uploaded_via",
}
FEED_FIELDS = ("azure_xml_blob", "azure_pricing_blob", "azure_unified_blob")

# Union of the JSON fields across all marker types.
MARKER_FIELDS = (
    "submission_type",
    "vendor",
    "uploaded_at",
    "vendor_type",
    "uploaded_files",
    "raw_vendor_path",
    "next_step",
    "uploaded_file",
    "reviewed_pricing_path",
    "action_required",
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_object(content: Column, field_names: Iterable[str]) -> Column:
    """Parse the given JSON fields into a struct of variants, or null unless `content` is one valid UTF-8 JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped in a
    JSON array whose second element is a sentinel holding the text's own digest, which the input cannot forge.
    """
    text = F.try_validate_utf8(content.cast("string"))
    sentinel = F.md5(content)
    wrapped_json = F.concat(
        F.lit('{"items": ['),
        text,
        F.lit(', {"end_of_text": "'),
        sentinel,
        F.lit('"}]}'),
    )
    fields_ddl = ", ".join(
        f"`{field}` variant" for field in (*field_names, "end_of_text")
    )

    def extract_object_if_valid(parsed: Column) -> Column:
        is_valid = parsed["damage"].isNull() & (
            json_text(F.get(parsed["items"], 1)["end_of_text"]) == sentinel
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    # Transform a single-element array so the text is parsed once, however often the check references it.
    parsed = F.from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(F.array(parsed), extract_object_if_valid)[0]


def json_text(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _with_parsed_json(files: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Replace `file_bytes` with the parsed `document` and a `readable` flag indicating whether parsing succeeded."""
    # The generator blocks predicate pushdown, so downstream filters don't parse the document again.
    parsed = files.withColumn(
        "document",
        F.explode(F.array(parse_json_object(F.col("file_bytes"), field_names))),
    )
    return parsed.withColumn("readable", F.col("document").isNotNull()).drop(
        "file_bytes"
    )


def parse_manifests(objects: DataFrame) -> DataFrame:
    """Parse each file in a vendor's `logs` folder into a row with `folder_vendor` and the fields of both schemas.

    Files that are not a single valid JSON object have `readable` set to false and null manifest fields.
    """
    path = F.col("object_path")
    files = objects.filter(in_raw_folder(path, "logs")).withColumn(
        "folder_vendor", extract_vendor(path)
    )
    field_cols = {
        column: json_text(F.col("document")[field])
        for field, column in MANIFEST_FIELDS.items()
    }
    return (
        _with_parsed_json(files, MANIFEST_FIELDS)
        .withColumns(field_cols)
        .drop("document", "modified_at", "size_bytes")
    )


def parse_markers(objects: DataFrame) -> DataFrame:
    """Parse each file in the marker folder into a row of all marker fields, with `problem` set if it is unusable."""
    document = F.col("document")
    field_cols = {field: json_text(document[field]) for field in MARKER_FIELDS}
    field_cols["uploaded_files"] = document["uploaded_files"].try_cast("array<string>")
    field_cols["uploaded_file"] = document["uploaded_file"].try_cast("string")
    is_complete = (
        (F.col("vendor") != "")
        & (F.col("uploaded_at") != "")
        & F.col("submission_type").isin("vendor_submission", "pricing_review")
    )
    return (
        _with_parsed_json(
            objects.filter(F.col("object_path").startswith(MARKER_PREFIX)),
            MARKER_FIELDS,
        )
        .withColumns(field_cols)
        .withColumn(
            "problem",
            F.when(~F.col("readable"), "unreadable")
            .when(is_complete, None)
            .otherwise("incomplete"),
        )
        .drop("document", "readable")
    )


def read_latest_manifests(
    spark: SparkSession, source: str, lake: str | None
) -> DataFrame:
    """Return each vendor's manifest with the lexicographically greatest path, even if it is unreadable.

    Paths are compared first, so only the selected manifests are read.
    """
    path = F.col("object_path")
    if lake is None:
        objects = spark.read.schema(schemas.LAKE_OBJECTS).parquet(
            f"{source}/lake_objects.parquet"
        )
    else:
        objects = Lake(spark, lake).list(kind="logs")
    logs = objects.filter(in_raw_folder(path, "logs"))
    latest_paths = (
        logs.groupBy(extract_vendor(path))
        .agg(F.max(path).alias("object_path"), F.count("*").alias("manifest_count"))
        .select("object_path", "manifest_count")
    )
    files = (
        logs.join(prepare_for_content_join(latest_paths), "object_path")
        if lake is None
        else Lake(spark, lake).read(latest_paths)
    )
    return parse_manifests(files).select(
        F.col("folder_vendor").alias("vendor"),
        path,
        "manifest_count",
        "readable",
        "manifest_time",
        "assets_hash",
    )


def fingerprint_objects(objects: DataFrame) -> DataFrame:
    """Replace `file_bytes` with `size_bytes` and `sha256` to keep file content out of downstream shuffles."""
    # A non-nullable digest stops joins from adding a null filter, which would hash every file twice.
    digest = F.coalesce(F.sha2("file_bytes", 256), F.lit(""))
    fingerprinted = objects.withColumns(
        {"size_bytes": F.octet_length("file_bytes").cast("long"), "sha256": digest}
    )
    return fingerprinted.drop("file_bytes")


def _build_inventory(
    spark: SparkSession,
    source: str,
    lake: str | None,
    index: str | None,
    vendor: str | None = None,
    kind: str | None = None,
    report: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    if lake is None:
        objects = spark.read.schema(schemas.LAKE_OBJECTS).parquet(
            f"{source}/lake_objects.parquet"
        )
        objects = fingerprint_objects(filter_objects(objects, vendor, kind))
    else:
        lake_folder = Lake(spark, lake)
        listing = (
            lake_folder.list(vendor, kind)
            if report is None
            else list_reported(lake_folder, report, prefix, vendor, kind)
        )
        objects = with_digests(lake_folder, listing, index)
    path = F.col("object_path")
    return objects.select(
        path,
        F.substring_index(path, "/", 1).alias("container"),
        extract_vendor(path).alias("vendor"),
        extract_kind(path).alias("kind"),
        F.substring_index(path, "/", -1).alias("file_name"),
        "modified_at",
        "size_bytes",
        "sha256",
    )


def _load_listing_and_manifests(
    spark: SparkSession, source: str, lake: str | None
) -> tuple[DataFrame, DataFrame]:
    if lake is None:
        objects = spark.read.schema(schemas.LAKE_OBJECTS).parquet(
            f"{source}/lake_objects.parquet"
        )
        return fingerprint_objects(objects).drop("sha256"), parse_manifests(objects)
    lake_folder = Lake(spark, lake)
    return lake_folder.list(), parse_manifests(
        lake_folder.read(lake_folder.list(kind="logs"))
    )


def scan_objects(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lake: str | None = None,
    vendor: str | None = None,
    kind: str | None = None,
    index: str | None = None,
    report: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Write and return the `inventory` of object locations, sizes and SHA-256s, optionally filtered by vendor or kind.

    Digests for a lake folder are cached in `index`, which defaults to `OUTPUT/_digests`. If a storage inventory
    `report` is given (see `sources.reports`), the job scans the files in that report instead of listing folders.
    """
    if report is not None and lake is None:
        raise ValueError("A report can only stand in for the listing of a lake folder.")
    index = index or output and f"{output}/_digests"
    with scratch_space(), new_run(spark, output) as run_path:
        inventory = _build_inventory(
            spark, source, lake, index, vendor, kind, report, prefix
        )
        inventory.write.parquet(f"{run_path}/inventory")
    return (
        spark.read.schema(inventory.schema)
        .parquet(f"{run_path}/inventory")
        .drop("modified_at")
    )


def lake_changes(
    spark: SparkSession, lake: str, output: str, index: str | None = None
) -> DataFrame:
    """Write a lake folder's `inventory`, then write and return the `changes` since the previous run in `output`.

    Each change is 'added', 'removed', 'changed' or 'rewritten' (same content, different modification time). On the
    first run, all objects are 'added'. Only new or overwritten files are hashed; `index` defaults to `OUTPUT/_digests`.
    """
    digest = F.col("sha256")
    previous_digest = F.col("previous_sha256")
    change_kind = (
        F.when(previous_digest.isNull(), "added")
        .when(digest.isNull(), "removed")
        .when(digest != previous_digest, "changed")
        .when(F.col("modified_at") != F.col("previous_time"), "rewritten")
    )
    with scratch_space(), new_run(spark, output) as run_path:
        _build_inventory(spark, "", lake, index or f"{output}/_digests").write.parquet(
            f"{run_path}/inventory"
        )
        current = spark.read.parquet(f"{run_path}/inventory")
        try:
            previous = spark.read.parquet(
                f"{get_current_run_path(spark, output)}/inventory"
            )
        except FileNotFoundError:
            previous = current.limit(0)
        path = F.col("object_path")
        previous = previous.select(
            path,
            digest.alias("previous_sha256"),
            F.col("modified_at").alias("previous_time"),
        )
        (
            current.join(previous, "object_path", "full")
            .withColumns(
                {
                    "vendor": extract_vendor(path),
                    "kind": extract_kind(path),
                    "change_kind": change_kind,
                }
            )
            .filter(change_kind.isNotNull())
            .select(
                path,
                "vendor",
                "kind",
                "change_kind",
                "size_bytes",
                digest,
                previous_digest,
            )
            .write.parquet(f"{run_path}/changes")
        )
    return spark.read.parquet(f"{run_path}/changes")


def read_manifests(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Write and return a single `manifests` table covering both schemas. Malformed files are listed in `quarantine`."""
    _, manifests = _load_listing_and_manifests(spark, source, lake)
    with new_run(spark, output) as run_path:
        manifests.write.parquet(f"{run_path}/manifests")
        manifests = spark.read.parquet(f"{run_path}/manifests")
        manifests.filter(~F.col("readable")).select(
            "object_path", "folder_vendor"
        ).write.parquet(f"{run_path}/quarantine")
    return manifests


def latest_manifest(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Return each vendor's latest manifest and the archive hash it records."""
    with scratch_space():
        return materialize(read_latest_manifests(spark, source, lake), keep=True)


def lake_integrity_audit(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Reconcile feed files, manifests and markers to find incomplete uploads and missing files."""
    listing, manifests = _load_listing_and_manifests(spark, source, lake)
    path = F.col("object_path")
    empty_related_path = F.lit("").alias("related_path")
    with scratch_space():
        paths, manifests = materialize(listing.select(path)), materialize(manifests)
        expected_feeds = manifests.select(
            F.lit("missing_file").alias("finding"),
            path,
            F.explode(F.array_distinct(F.array_compact(F.array(*FEED_FIELDS)))).alias(
                "related_path"
            ),
        )
        expected_markers = manifests.filter(F.col("manifest_time").isNotNull()).select(
            F.lit("no_marker").alias("finding"),
            path,
            marker_path(F.col("folder_vendor"), F.col("manifest_time")).alias(
                "related_path"
            ),
        )
        missing = expected_feeds.unionByName(expected_markers).join(
            paths.toDF("related_path"), "related_path", "left_anti"
        )

        unreadable = manifests.filter(~F.col("readable"))
        feeds = paths.filter(
            path.startswith("bronze/") & extract_kind(path).isin(*FEED_EXTENSIONS)
        )
        orphan_feeds = feeds.join(
            expected_feeds.select("related_path").distinct().toDF("object_path"),
            "object_path",
            "left_anti",
        )
        findings = [
            unreadable.select(
                F.lit("unreadable_manifest").alias("finding"), path, empty_related_path
            ),
            orphan_feeds.select(
                F.lit("no_manifest").alias("finding"), path, empty_related_path
            ),
            missing,
        ]
        return materialize(reduce(DataFrame.unionByName, findings), keep=True)


def duplicate_content(
    spark: SparkSession, source: str, lake: str | None = None, index: str | None = None
) -> DataFrame:
    """Find files with identical content within each container, vendor and kind, and report the reclaimable space."""
    with scratch_space():
        duplicates = (
            _build_inventory(spark, source, lake, index)
            .filter(
                (F.col("size_bytes") > 0)
                & F.col("vendor").isNotNull()
                & F.col("kind").isNotNull()
            )
            .groupBy("container", "vendor", "kind", "sha256")
            .agg(
                F.count("*").alias("copies"),
                F.max("size_bytes").alias("size_bytes"),
                F.min("object_path").alias("first_path"),
                F.max("object_path").alias("last_path"),
            )
            .filter(F.col("copies") > 1)
            .withColumn(
                "reclaimable_bytes", F.col("size_bytes") * (F.col("copies") - 1)
            )
        )
        return materialize(duplicates, keep=True)


def lake_storage_growth(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Aggregate file counts and bytes by folder and month.

    The running total is computed over monthly aggregates rather than individual files.
    """
    listing, _ = _load_listing_and_manifests(spark, source, lake)
    path = F.col("object_path")
    folder_cols = {
        "container": F.substring_index(path, "/", 1),
        "vendor": extract_vendor(path),
        "kind": extract_kind(path),
    }
    return (
        listing.withColumns(folder_cols)
        .fillna("")
        .groupBy(*folder_cols, utc_month("modified_at").alias("storage_month"))
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
        .withColumn(
            "running_bytes",
            F.sum("total_bytes").over(
                Window.partitionBy(*folder_cols).orderBy("storage_month")
            ),
        )
    )


def get_timestamped_feed_files(objects: DataFrame) -> DataFrame:
    """Return the feeds and reviewed pricing files whose names contain a valid timestamp.

    Adds `vendor`, `kind`, `is_review` and the parsed timestamp as `seconds`.
    """
    locations = [
        (RAW_PREFIX, "product"),
        (RAW_PREFIX, "pricing"),
        (RAW_PREFIX, "unified"),
        (APPROVED_PREFIX, "pricing"),
    ]
    path_pattern = "|".join(
        f"{layer}[^/]*/{kind}/{PATH_TIME_PATTERN}_{kind}[.]{FEED_EXTENSIONS[kind]}"
        for layer, kind in locations
    )
    path = F.col("object_path")
    seconds = parse_path_time(F.substring(F.substring_index(path, "/", -1), 1, 19))
    return (
        objects.filter(matches(path, path_pattern))
        .withColumns(
            {
                "vendor": extract_vendor(path),
                "kind": extract_kind(path),
                "is_review": path.startswith(APPROVED_PREFIX),
            }
        )
        .withColumn("seconds", F.explode(F.array_compact(F.array(seconds))))
    )


def pricing_review_lag(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Match each price feed to its vendor's next reviewed pricing file using an as-of join on file name timestamps."""
    listing, _ = _load_listing_and_manifests(spark, source, lake)
    files = get_timestamped_feed_files(listing.select("object_path")).filter(
        F.col("kind") != "product"
    )
    is_review = F.col("is_review")
    seconds = F.col("seconds")
    files_with_next_review = Groups.of(files, "vendor").in_order(
        files,
        ["seconds", "is_review", "object_path"],
        lambda df, timeline: timeline.after(
            df,
            review=nearest_non_null_aggregator(
                F.when(is_review, F.struct("object_path", "seconds"))
            ),
            last_feed=max_aggregator(F.when(~is_review, seconds)),
        ),
    )
    status = F.when(F.col("review").isNotNull(), "reviewed").when(
        F.col("last_feed") > seconds, "superseded"
    )
    return files_with_next_review.filter(~is_review).select(
        "object_path",
        "vendor",
        F.col("review.object_path").alias("review_path"),
        (F.col("review.seconds") - seconds).alias("lag_seconds"),
        status.otherwise("waiting").alias("status"),
    )


def feed_snapshot_as_of(
    spark: SparkSession,
    source: str,
    moment: str = "2024-09-01_00-00-00",
    lake: str | None = None,
) -> DataFrame:
    """Return each vendor's latest manifest as of `moment` whose feed files all still exist.

    `skipped_newer` counts the newer manifests up to `moment` that were skipped as incomplete.
    """
    listing, manifests = _load_listing_and_manifests(spark, source, lake)
    manifest_time = F.col("manifest_time")
    with scratch_space():
        candidates = materialize(
            manifests.filter(
                matches(manifest_time, PATH_TIME_PATTERN) & (manifest_time <= moment)
            ).select(
                F.col("folder_vendor").alias("vendor"),
                F.col("object_path").alias("manifest_path"),
                manifest_time,
                *FEED_FIELDS,
            )
        )
        # A manifest with no feed files explodes to one null path, which matches no object and marks it incomplete.
        incomplete = materialize(
            candidates.withColumn(
                "object_path", F.explode_outer(F.array_compact(F.array(*FEED_FIELDS)))
            )
            .join(listing, "object_path", "left_anti")
            .select("vendor", "manifest_path", manifest_time)
            .distinct()
        )
        latest_first_window = Window.partitionBy("vendor").orderBy(
            manifest_time.desc(), F.desc("manifest_path")
        )
        latest_complete = materialize(
            candidates.join(incomplete, "manifest_path", "left_anti")
            .withColumn("age", F.row_number().over(latest_first_window))
            .filter(F.col("age") == 1)
            .select(*candidates.columns)
        )
        skipped_counts = (
            incomplete.join(
                latest_complete.select("vendor", manifest_time.alias("chosen_time")),
                "vendor",
            )
            .filter(manifest_time > F.col("chosen_time"))
            .groupBy("vendor")
            .agg(F.count("*").alias("skipped_newer"))
        )
        return materialize(
            latest_complete.join(skipped_counts, "vendor", "left").fillna(0), keep=True
        )

"""Plan and apply the reuse, upload and deletion of vendor media archives.

`archives` always means the objects under the vendors' `assets` folders, with `vendor` and `object_path` columns, plus
`sha256` or `size_bytes` where needed. Plans use only names and hashes, so archive content is never shuffled, and only
archives whose name matches a selected file are hashed. Jobs delete only after their uploads have succeeded, and a
deletion applies only to the object version recorded in the plan. See `jobs.purge` for further deletion handling.

Without a `lake` folder, a job reads the archives from the source's `lake_objects` table. If it needs to modify them,
it first copies them to a new folder under `spark.checkpoint.dir`. With an `index` (see `sources.digests`), archives
in a folder are hashed only when they are new or have changed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import (
    BRONZE_PREFIX,
    RAW_PREFIX,
    in_raw_folder,
    path_time,
    extract_vendor,
    vendor_name_error,
)
from partsdock.groups import Groups, total
from partsdock.jobs.inventory import fingerprint_objects, read_latest_manifests
from partsdock.jobs.uploads import (
    land_uploads,
    landing_outcomes,
    plan_landing,
    with_routes,
)
from partsdock.sources.digests import with_digests
from partsdock.sources.lake import VERSION_KEY, Lake
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
    apply_bloom_filter,
    new_work_folder,
)
from partsdock.sources.store import Store, new_run

# 1.98 GiB, the largest archive that a browser uploads reliably.
MAX_ARCHIVE_BYTES = 2_126_008_811


def with_path_suffixes(
    archives: DataFrame, files: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Explode each archive path into `filename` suffixes, one per distinct filename length for its `join_keys`.

    The suffixes allow an equi-join, avoiding a Cartesian product of a large vendor's files and archives.
    """
    name_lengths = (
        files.filter(
            vendor_name_error(F.col("vendor")).isNull() & (F.col("filename") != "")
        )
        .groupBy(*join_keys)
        .agg(F.collect_set(F.length("filename")).alias("lengths"))
    )
    valid_lengths = F.filter(
        "lengths", lambda length: length <= F.length("object_path")
    )
    suffixes = F.transform(valid_lengths, lambda length: F.right("object_path", length))
    return archives.join(name_lengths.hint("rebalance"), list(join_keys)).withColumn(
        "filename", F.explode(suffixes)
    )


@dataclass(frozen=True)
class Archives:
    """Stored archives. `listed` holds their `vendor` and version, plus `file_bytes` when read from a table."""

    listed: DataFrame
    lake: Lake | None = None
    index: str | None = None

    def hashed(self) -> DataFrame:
        if self.lake is None:
            return fingerprint_objects(self.listed)
        return materialize(with_digests(self.lake, self.listed, self.index))

    def candidates(self, files: DataFrame) -> DataFrame:
        """Hash and return the archives whose path ends with the name of one of their vendor's `files`.

        In a lake folder, only matching archives are opened. A table is filtered with `apply_bloom_filter`, so a few
        false positives may be included when there are millions of candidates.
        """
        filenames = files.select("vendor", "filename").distinct()
        matching_paths = (
            with_path_suffixes(
                self.listed.select("vendor", "object_path"), filenames, ["vendor"]
            )
            .join(filenames.hint("rebalance"), ["vendor", "filename"], "left_semi")
            .select("object_path")
        )
        if self.lake is None:
            return Archives(apply_bloom_filter(self.listed, matching_paths)).hashed()
        return Archives(
            self.listed.join(matching_paths, "object_path", "left_semi"),
            self.lake,
            self.index,
        ).hashed()


def load_stored_archives(
    spark: SparkSession,
    source: str,
    lake: str | None,
    vendors: DataFrame | None = None,
    index: str | None = None,
) -> Archives:
    """Load archives from the `lake` folder if given, else from `lake_objects`. `vendors` filters only the folder."""
    path = F.col("object_path")

    def filter_vendor_assets(objects: DataFrame) -> DataFrame:
        return objects.filter(in_raw_folder(path, "assets")).withColumn(
            "vendor", F.coalesce(extract_vendor(path), F.lit(""))
        )

    if lake is not None:
        folder = Lake(spark, lake)
        return Archives(
            materialize(
                filter_vendor_assets(folder.list(kind="assets", vendors=vendors))
            ),
            folder,
            index,
        )
    objects = spark.read.schema(schemas.LAKE_OBJECTS).parquet(
        f"{source}/lake_objects.parquet"
    )
    return Archives(
        filter_vendor_assets(objects).withColumn(
            "size_bytes", F.octet_length("file_bytes").cast("long")
        )
    )


def copy_to_lake(spark: SparkSession, source: str, lake: str, *kinds: str) -> str:
    """Copy raw vendor objects of the given `kinds` from `lake_objects` to the `lake` folder and return its path."""
    objects = spark.read.schema(schemas.LAKE_OBJECTS).parquet(
        f"{source}/lake_objects.parquet"
    )
    Lake(spark, lake).put(objects.filter(in_raw_folder(F.col("object_path"), *kinds)))
    return lake


def _blob_path(object_path: Column) -> Column:
    return F.substr(object_path, F.lit(len(BRONZE_PREFIX) + 1))


def target_path(filename: Column) -> Column:
    """Return a new archive's destination path, or null if the vendor or filename would escape the vendor's folder."""
    vendor = F.col("vendor")
    timestamp = F.replace(path_time("received_at"), F.lit("-"))
    is_safe = (
        vendor_name_error(vendor).isNull()
        & (filename != "")
        & ~filename.rlike(r"[/\\]")
    )
    return F.when(
        is_safe,
        F.concat(
            F.lit(RAW_PREFIX),
            vendor,
            F.lit("/assets/"),
            timestamp,
            F.lit("_"),
            filename,
        ),
    )


def reject_reason(limit: int = MAX_ARCHIVE_BYTES) -> Column:
    """Return a selection's rejection reason, or null. Any declared file size over `limit` rejects the selection."""
    sizes = F.col("files.size_bytes")
    return (
        F.when(F.coalesce(F.array_size(sizes), F.lit(0)) == 0, "no_files")
        .when(F.array_max(sizes) > limit, "too_large")
        .otherwise(vendor_name_error(F.col("vendor")))
    )


def explode_selected_files(
    selections: DataFrame, **derived_columns: Column
) -> DataFrame:
    """Return one row per selected file, with its timestamped destination path in `target` (null if invalid).

    `derived_columns` are extra columns computed from `file_bytes`, which is read only when at least one is given.
    Duplicate selections produce duplicate rows.
    """
    selection_columns = ("selection_id", "vendor", "received_at")
    fields = (
        ["filename", "file_hash", "file_bytes"]
        if derived_columns
        else ["filename", "file_hash"]
    )
    return (
        selections.select(
            *selection_columns, *(F.col(f"files.{name}").alias(name) for name in fields)
        )
        .select(
            *selection_columns, F.posexplode(F.arrays_zip(*fields)).alias("pos", "file")
        )
        .select(*selection_columns, "pos", "file.*")
        .withColumns({"target": target_path(F.col("filename")), **derived_columns})
        .drop("received_at", "file_bytes")
    )


def match_existing(
    files: DataFrame, archives: DataFrame, scope_keys: Sequence[str] = ("vendor",)
) -> DataFrame:
    """Add `existing`: the first archive path matching the file's `scope_keys`, declared hash and name (as a suffix)."""
    join_keys = [*scope_keys, "file_hash"]
    first_matches = (
        with_path_suffixes(
            archives.select(
                *scope_keys, F.col("sha256").alias("file_hash"), "object_path"
            ),
            files,
            join_keys,
        )
        .groupBy(*join_keys, "filename")
        .agg(F.min("object_path").alias("existing"))
    )
    return files.join(first_matches.hint("rebalance"), [*join_keys, "filename"], "left")


def plan_file_actions(
    selections: DataFrame, archives: Archives, only: DataFrame | None = None
) -> DataFrame:
    """Return each file's `plan_action` ('reuse', 'upload' or 'failed') and `object_path`.

    Files after a selection's first failure are omitted. `only` restricts the plan to the given `selection_id` values.
    """
    files = explode_selected_files(selections, arrives=F.col("file_bytes").isNotNull())
    if only is not None:
        files = files.join(only, "selection_id", "left_semi")
    files = materialize(files.distinct())

    path, pos = F.col("object_path"), F.col("pos")
    action = (
        F.when(F.col("existing").isNotNull(), "reuse")
        .when(path.isNotNull(), "upload")
        .otherwise("failed")
    )
    # Each selection is a single input row, which bounds the size of its window partition.
    first_failure = F.min(F.when(path.isNull(), pos)).over(
        Window.partitionBy("selection_id")
    )
    return (
        match_existing(files, archives.candidates(files))
        .withColumn(
            "object_path",
            F.coalesce("existing", F.when(F.col("arrives"), F.col("target"))),
        )
        .withColumn("failed_at", first_failure)
        .filter(F.col("failed_at").isNull() | (pos <= F.col("failed_at")))
        .select("selection_id", "vendor", action.alias("plan_action"), pos, path)
    )


def build_keep_lists(actions: DataFrame) -> DataFrame:
    """Return each selection's blob paths in file order, whether it succeeded and whether it triggers a cleanup."""
    sorted_files = F.sort_array(
        F.collect_list(F.struct("pos", _blob_path(F.col("object_path")).alias("path")))
    )
    succeeded = F.bool_and(F.col("plan_action") != "failed")
    return actions.groupBy("selection_id", "vendor").agg(
        F.array_join(sorted_files["path"], "|").alias("keep_blob_paths"),
        succeeded.alias("succeeded"),
        (succeeded & F.bool_or(F.col("plan_action") == "upload")).alias("cleans_up"),
    )


def upload_archives(selections: DataFrame, uploads: DataFrame, lake: Lake) -> None:
    """Write the files in `uploads` (`selection_id`, `pos`, `object_path`) to the lake, keeping the latest per path."""
    latest_uploads = uploads.groupBy("object_path").agg(
        F.max(F.struct("selection_id", "pos")).alias("file")
    )
    contents = selections.select(
        "selection_id", F.posexplode("files.file_bytes").alias("pos", "file_bytes")
    )
    lake.put(
        contents.join(
            prepare_for_content_join(latest_uploads.select("object_path", "file.*")),
            ["selection_id", "pos"],
        )
    )


def screen_asset_selections(
    spark: SparkSession, source: str, limit: int = MAX_ARCHIVE_BYTES
) -> DataFrame:
    """Return one row per selection with its `reject_reason` and its first oversized file, if any."""
    selections = spark.read.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/asset_selections.parquet"
    )
    sizes = F.col("files.size_bytes")
    oversized_pos = F.array_min(
        F.transform(sizes, lambda size, pos: F.when(size > limit, pos))
    )
    return selections.select(
        "selection_id",
        F.coalesce(F.array_size(sizes), F.lit(0)).alias("file_count"),
        F.array_max(sizes).alias("largest_bytes"),
        oversized_pos.alias("oversized_pos"),
        F.get("files.filename", oversized_pos).alias("oversized_name"),
        reject_reason(limit).alias("reject_reason"),
    ).distinct()


def match_existing_assets(
    spark: SparkSession, source: str, lake: str | None = None, index: str | None = None
) -> DataFrame:
    """Return the path of an identical stored archive for each selected file, or a new path if there is none."""
    selections = spark.read.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/asset_selections.parquet"
    )
    files = explode_selected_files(selections).distinct()
    existing_path = F.col("existing")
    with scratch_space():
        report = match_existing(
            files,
            load_stored_archives(spark, source, lake, files, index).candidates(files),
        ).select(
            "selection_id",
            "pos",
            existing_path.isNotNull().alias("skip_upload"),
            _blob_path(existing_path).alias("existing_blob_path"),
            F.when(existing_path.isNull(), _blob_path(F.col("target"))).alias(
                "new_blob_path"
            ),
        )
        return report if lake is None else materialize(report, keep=True)


def asset_keep_sets(
    spark: SparkSession, source: str, lake: str | None = None, index: str | None = None
) -> DataFrame:
    """Return the archives that each valid selection would keep, and whether it would trigger a cleanup."""
    selections = spark.read.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/asset_selections.parquet"
    )
    valid_selections = selections.filter(reject_reason().isNull())
    with scratch_space():
        actions = plan_file_actions(
            valid_selections,
            load_stored_archives(spark, source, lake, valid_selections, index),
        )
        return materialize(build_keep_lists(actions), keep=True)


def false_hash_claims(
    spark: SparkSession, source: str, lake: str | None = None, index: str | None = None
) -> DataFrame:
    """Report files whose declared hash doesn't match their content.

    The sync trusts declared hashes, so the report includes any archive that it would wrongly reuse.
    """
    selections = spark.read.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/asset_selections.parquet"
    )
    declared_hash = F.coalesce("file_hash", F.lit(""))
    actual_hash = F.col("sha256")
    finding = (
        F.when(declared_hash == "", "missing")
        .when(F.lower(declared_hash) == actual_hash, "upper_case")
        .otherwise("other_content")
    )
    with scratch_space():
        files = materialize(
            explode_selected_files(
                selections, sha256=F.sha2("file_bytes", 256)
            ).distinct()
        )
        mismatches = files.filter(actual_hash != declared_hash)
        report = match_existing(
            mismatches,
            load_stored_archives(spark, source, lake, mismatches, index).candidates(
                mismatches
            ),
        ).select(
            "selection_id",
            "pos",
            finding.alias("finding"),
            _blob_path(F.col("existing")).alias("wrongly_reused"),
        )
        return materialize(report, keep=True)


def revised_archives(
    spark: SparkSession, source: str, lake: str | None = None, index: str | None = None
) -> DataFrame:
    """Report selected files with new content under a name the vendor has already stored, making the old media stale.

    `stored_versions` counts the archives whose path ends with the name. The greatest path is the previous version.
    """
    selections = spark.read.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/asset_selections.parquet"
    )
    previous_version = F.max(F.struct("object_path", "sha256"))
    with scratch_space():
        files = materialize(explode_selected_files(selections).distinct())
        candidates = materialize(
            load_stored_archives(spark, source, lake, files, index).candidates(files)
        )
        versions_by_name = (
            with_path_suffixes(candidates, files, ["vendor"])
            .groupBy("vendor", "filename")
            .agg(
                F.count("*").alias("stored_versions"),
                _blob_path(previous_version["object_path"]).alias("previous_blob_path"),
                previous_version["sha256"].alias("previous_hash"),
            )
        )
        unmatched = match_existing(files, candidates).filter(F.col("existing").isNull())
        report = unmatched.join(
            versions_by_name.hint("rebalance"), ["vendor", "filename"]
        )
        return materialize(
            report.select("selection_id", "pos", *versions_by_name.columns), keep=True
        )


def detect_asset_changes(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Compare each file's content hash with its vendor's latest manifest. A missing hash counts as a change."""
    selections = spark.read.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/asset_selections.parquet"
    )
    files = explode_selected_files(selections, new_hash=F.sha2("file_bytes", 256))
    with scratch_space():
        manifests = read_latest_manifests(spark, source, lake).select(
            "vendor", F.col("assets_hash").alias("last_hash")
        )
        report = (
            files.select("selection_id", "pos", "vendor", "new_hash")
            .distinct()
            .join(manifests, "vendor", "left")
            .withColumn(
                "unchanged", (F.col("new_hash") == F.col("last_hash")).eqNullSafe(True)
            )
            .drop("vendor")
        )
        return materialize(report, keep=True)


def _with_planned_at(plan: DataFrame) -> DataFrame:
    return plan.withColumn("planned_at", F.lit(datetime.now(UTC)))


def _apply_sync(selections: DataFrame, store: Store, lake: Lake) -> None:
    plan, action = store["plan"], F.col("plan_action")
    upload_archives(selections, plan.filter(action == "upload"), lake)
    lake.delete(plan.filter(action == "delete"))
    with store.commit(applying=False) as commit:
        commit.append("applied", plan)


def _plan_sync(
    selections: DataFrame,
    source: str,
    lake: str | None,
    index: str | None,
    store: Store,
) -> DataFrame:
    """Plan the actions that sync each vendor's archives with its latest valid selection.

    Stale archives are deleted only if at least one file was uploaded and none failed. Previously applied selections
    produce no actions, but still supersede older ones.
    """
    validated_selections = selections.select(
        "selection_id", "vendor", reject_reason().isNull().alias("acceptable")
    )
    active_selections = (
        validated_selections.filter(F.col("acceptable"))
        .groupBy("vendor")
        .agg(F.max("selection_id").alias("selection_id"))
    )
    if "applied" in store:
        applied_ids = store["applied"].select("selection_id").distinct()
        validated_selections = validated_selections.join(
            applied_ids, "selection_id", "left_anti"
        )
        active_selections = active_selections.join(
            applied_ids, "selection_id", "left_anti"
        )
    active_selections = prepare_for_content_join(active_selections)
    skipped_selections = (
        validated_selections.join(active_selections, "selection_id", "left_anti")
        .distinct()
        .withColumn(
            "plan_action", F.when(F.col("acceptable"), "superseded").otherwise("reject")
        )
        .drop("acceptable")
    )

    archives = load_stored_archives(
        selections.sparkSession, source, lake, active_selections, index
    )
    actions = materialize(
        plan_file_actions(selections, archives, only=active_selections)
    )
    cleanup_selections = (
        build_keep_lists(actions)
        .filter(F.col("cleans_up"))
        .select("vendor", "selection_id")
    )
    deletions = (
        archives.listed.join(cleanup_selections, "vendor")
        .join(actions, "object_path", "left_anti")
        .select(
            "selection_id", "vendor", F.lit("delete").alias("plan_action"), *VERSION_KEY
        )
    )
    return _with_planned_at(
        actions.unionByName(deletions, allowMissingColumns=True).unionByName(
            skipped_selections, allowMissingColumns=True
        )
    )


def sync_assets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lake: str | None = None,
    apply: bool = False,
    index: str | None = None,
) -> DataFrame:
    """Write and return the asset sync `plan` for all vendors. This is a dry run unless `apply` is set.

    An interrupted run resumes from its saved plan, because replanning would treat that run's uploads as reusable
    archives and skip the deletions. Selections in the `applied` history aren't planned again.
    """
    if apply and lake is None:
        raise ValueError("A plan can only be applied to a lake folder.")
    selections = spark.read.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/asset_selections.parquet"
    )
    store = Store(spark, output)
    with scratch_space():
        if apply and store.notes.get("applying"):
            _apply_sync(selections, store, Lake(spark, lake))
        if not store.notes.get("applying"):
            with store.commit(applying=apply) as commit:
                commit.replace(
                    "plan", _plan_sync(selections, source, lake, index, store)
                )
        if apply:
            _apply_sync(selections, store, Lake(spark, lake))
    return (
        store["plan"]
        .withColumn("blob_path", _blob_path(F.col("object_path")))
        .drop(*VERSION_KEY, "planned_at")
    )


def apply_asset_sync(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lake: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Apply the asset sync and return the archives remaining in the lake, each with its `origin`."""
    lake = lake or copy_to_lake(spark, source, new_work_folder(spark, "lake"), "assets")
    action = F.col("plan_action")
    origins = (
        sync_assets(spark, source, output, lake, apply=True, index=index)
        .filter(action.isin("upload", "reuse"))
        .groupBy(F.concat(F.lit(BRONZE_PREFIX), "blob_path").alias("object_path"))
        .agg(
            F.when(F.bool_or(action == "upload"), "uploaded")
            .otherwise("reused")
            .alias("origin")
        )
    )
    with scratch_space():
        remaining = (
            load_stored_archives(spark, source, lake, index=index)
            .hashed()
            .join(origins, "object_path", "left")
        )
        remaining = remaining.fillna({"origin": "untouched"})
        return materialize(
            remaining.select("object_path", "vendor", "origin", "size_bytes", "sha256"),
            keep=True,
        )


def _find_expired_archives(archives: DataFrame) -> DataFrame:
    """Return the archives expired by keep-latest retention: all but each vendor's greatest path, `kept_path`."""
    latest_paths = archives.groupBy("vendor").agg(
        F.max("object_path").alias("kept_path")
    )
    expired = archives.join(latest_paths.hint("rebalance"), "vendor").filter(
        F.col("object_path") != F.col("kept_path")
    )
    return expired.select(
        "object_path", "vendor", "kept_path", "size_bytes", "modified_at"
    )


def store_pushes(spark: SparkSession, source: str, lake: str) -> DataFrame:
    """Upload changed archives (the first phase of a push) and return each vendor's `selection_id` and `outcome`."""
    selections = spark.read.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/asset_selections.parquet"
    )
    candidate = F.struct(
        "selection_id", F.sha2(F.get("files.file_bytes", 0), 256).alias("new_hash")
    )
    new_hash = F.col("offer.new_hash")
    outcome = F.when(new_hash.isNull(), "failed").when(
        new_hash == F.col("assets_hash"), "unchanged"
    )
    pushes = materialize(
        selections.filter(
            vendor_name_error(F.col("vendor")).isNull() & (F.size("files") > 0)
        )
        .select("vendor", candidate.alias("offer"))
        .groupBy("vendor")
        .agg(F.max("offer").alias("offer"))
        .join(read_latest_manifests(spark, source, lake), "vendor", "left")
        .select(
            "vendor",
            "offer.selection_id",
            outcome.otherwise("uploaded").alias("outcome"),
        )
    )
    changed = pushes.filter(F.col("outcome") == "uploaded")
    path = F.concat(F.lit(RAW_PREFIX), "vendor", F.lit("/assets/assets.zip"))
    upload_archives(
        selections,
        changed.withColumns({"pos": F.lit(0), "object_path": path}),
        Lake(spark, lake),
    )
    return pushes


def push_asset_archives(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Upload one archive per vendor, apply keep-latest retention, and write and return the `pushes`.

    The archive is the first file of the vendor's latest selection. The vendor is skipped if its latest manifest
    already has that file's hash.
    """
    lake = lake or copy_to_lake(
        spark, source, new_work_folder(spark, "lake"), "assets", "logs"
    )
    with scratch_space(), new_run(spark, output) as run:
        pushes = store_pushes(spark, source, lake)
        archives = load_stored_archives(
            spark, source, lake, pushes.filter(F.col("outcome") == "uploaded")
        ).listed
        Lake(spark, lake).delete(_find_expired_archives(archives))
        retention_summary = archives.groupBy("vendor").agg(
            F.max("object_path").alias("kept_path"),
            (F.count("*") - 1).alias("deleted_files"),
        )
        pushes.join(retention_summary, "vendor", "left").fillna(
            {"deleted_files": 0}
        ).write.parquet(f"{run}/pushes")
    return spark.read.parquet(f"{run}/pushes")


def submit_with_assets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lake: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Land each vendor submission only after its archives are stored, then write and return all `outcomes`.

    An upload's `gate` column indicates whether its selection synced successfully. Pricing reviews are exempt.
    """
    uploads = spark.read.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/feed_uploads.parquet"
    )
    selections = spark.read.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/asset_selections.parquet"
    )
    lake = lake or copy_to_lake(spark, source, new_work_folder(spark, "lake"), "assets")
    asset_status = (
        F.when(~F.col("submission_type").eqNullSafe("vendor"), "exempt")
        .when(F.col("acceptable").isNull(), "no_assets")
        .when(F.col("acceptable") & F.col("succeeded"), "passed")
        .otherwise("assets_failed")
    )
    has_passed = F.col("gate") == "passed"
    is_held = F.col("gate").isin("no_assets", "assets_failed")

    with scratch_space(), new_run(spark, output) as run:
        selection_ids = (
            uploads.filter(F.col("submission_type") == "vendor")
            .select("selection_id")
            .distinct()
        )
        actions = materialize(
            plan_file_actions(
                selections,
                load_stored_archives(spark, source, lake, selections, index),
                selection_ids,
            )
        )
        validated_selections = selections.select(
            "selection_id", reject_reason().isNull().alias("acceptable")
        ).distinct()
        selection_results = validated_selections.join(
            build_keep_lists(actions), "selection_id", "left"
        )
        asset_checks = materialize(
            uploads.select("upload_id", "selection_id", "submission_type")
            .distinct()
            .join(selection_results.hint("rebalance"), "selection_id", "left")
            .select(
                "upload_id",
                "selection_id",
                asset_status.alias("gate"),
                "keep_blob_paths",
            )
        )

        passed_selection_ids = (
            asset_checks.filter(has_passed).select("selection_id").distinct()
        )
        new_archives = actions.filter(F.col("plan_action") == "upload").join(
            passed_selection_ids, "selection_id"
        )
        upload_archives(selections, new_archives, Lake(spark, lake))

        held_upload_ids = prepare_for_content_join(
            asset_checks.filter(is_held).select("upload_id")
        )
        routed_uploads = with_routes(
            uploads.join(held_upload_ids, "upload_id", "left_anti")
        )
        plan, _ = land_uploads(
            routed_uploads, materialize(plan_landing(routed_uploads)), Lake(spark, lake)
        )
        (
            asset_checks.join(landing_outcomes(plan), "upload_id", "left")
            .fillna({"outcome": "held"})
            .withColumn(
                "asset_blob_paths", F.when(has_passed, F.col("keep_blob_paths"))
            )
            .drop("keep_blob_paths")
            .write.parquet(f"{run}/outcomes")
        )
    return spark.read.parquet(f"{run}/outcomes").select(
        "upload_id", "gate", "outcome", "asset_blob_paths"
    )


def _is_keep_list_empty() -> Column:
    return F.coalesce(F.array_size(F.array_compact("keep_blob_paths")), F.lit(0)) == 0


def _plan_cleanup_deletions(requests: DataFrame, archives: DataFrame) -> DataFrame:
    """Return each archive to delete, with the first of its vendor's requests whose keep list omits it.

    That request is either the vendor's first or directly follows one that keeps the archive. Only those are checked,
    so the cost scales with the size of the keep lists rather than with archives times requests.
    """
    vendor_requests = requests.filter(F.col("vendor") != "")
    request_index = F.col("turn")
    request_metadata = vendor_requests.select(
        "request_id", "vendor", _is_keep_list_empty().alias("keeps_nothing")
    ).distinct()
    indexed_requests = materialize(
        Groups.of(vendor_requests, "vendor").in_order(
            request_metadata,
            ["request_id"],
            lambda df, timeline: timeline.before(df, turn=total(F.lit(1))),
        )
    )
    archive_keys = ["vendor", "object_path"]
    deletion_indices = (
        vendor_requests.select(
            "request_id", F.explode("keep_blob_paths").alias("blob_path")
        )
        .join(indexed_requests, "request_id")
        .withColumn("object_path", F.concat(F.lit(BRONZE_PREFIX), "blob_path"))
        .select(
            *archive_keys,
            F.posexplode(F.array(request_index, request_index + 1)).alias(
                "ahead", "turn"
            ),
        )
        .groupBy(*archive_keys, request_index)
        .agg(F.bool_or(F.col("ahead") == 0).alias("is_kept"))
        .groupBy(*archive_keys)
        .agg(
            F.when(
                F.min(request_index) == 0,
                F.min(F.when(~F.col("is_kept"), request_index)),
            ).alias("turn")
        )
    )
    return (
        archives.join(deletion_indices, archive_keys, "left")
        .fillna({"turn": 0})
        .join(indexed_requests, ["vendor", "turn"])
        .select(
            "object_path",
            "vendor",
            "size_bytes",
            "request_id",
            "keeps_nothing",
            "modified_at",
        )
    )


def cleanup_stale_assets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lake: str | None = None,
    apply: bool = False,
    allow_empty_keep_list: bool = False,
) -> DataFrame:
    """Write and return the `deletions` for the cleanup requests. This is a dry run unless `apply` is set.

    An empty keep list deletes all of a vendor's archives and is usually a mistake. Without `allow_empty_keep_list`,
    such requests appear in the plan but aren't applied; the vendor's other requests still are.
    """
    if apply and lake is None:
        raise ValueError("A plan can only be applied to a lake folder.")
    requests = spark.read.schema(schemas.CLEANUP_REQUESTS).parquet(
        f"{source}/cleanup_requests.parquet"
    )
    with scratch_space():
        with new_run(spark, output) as run:
            archives = load_stored_archives(spark, source, lake, requests).listed
            deletions = _with_planned_at(_plan_cleanup_deletions(requests, archives))
            deletions.write.parquet(f"{run}/deletions")
        deletions = spark.read.schema(deletions.schema).parquet(f"{run}/deletions")

        if apply and allow_empty_keep_list:
            Lake(spark, lake).delete(deletions)
        elif apply:
            planned_versions = deletions.select("vendor", *VERSION_KEY)
            Lake(spark, lake).delete(
                _plan_cleanup_deletions(
                    requests.filter(~_is_keep_list_empty()), planned_versions
                )
            )
    return deletions.drop("modified_at", "planned_at")


def expire_old_assets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lake: str | None = None,
    apply: bool = False,
) -> DataFrame:
    """Write and return the `deletions` that leave one archive per vendor. This is a dry run unless `apply` is set."""
    if apply and lake is None:
        raise ValueError("A plan can only be applied to a lake folder.")
    with scratch_space(), new_run(spark, output) as run:
        _with_planned_at(
            _find_expired_archives(load_stored_archives(spark, source, lake).listed)
        ).write.parquet(f"{run}/deletions")
    deletions = spark.read.parquet(f"{run}/deletions")
    if apply:
        Lake(spark, lake).delete(deletions)
    return deletions.drop("modified_at", "planned_at")

"""Final stage of archive deletion: revalidate earlier deletion plans against the current state of the lake.

The lake can change between planning and purging: a path may be overwritten, or a sync may start reusing an archive.
Each plan therefore records the version of every file, and executors compare it with the currently stored version.

No job physically deletes a file. A purged archive is soft-deleted, which hides it from all jobs, and added to a purge
list. Its data remains until external storage tooling processes that list. The list gives each file's `stored_path`,
relative to the lake root, along with the size and modification time that must still match for it to be hard-deleted.
"""

from collections.abc import Sequence
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock.columns import in_raw_folder, extract_vendor
from partsdock.sources.files import stored_path
from partsdock.sources.lake import VERSION_KEY, Lake
from partsdock.sources.scratch import materialize, scratch_space
from partsdock.sources.store import Store, get_current_run_path, new_run

_DELETIONS_SCHEMA = "object_path string, modified_at timestamp, size_bytes long, keeps_nothing boolean, planned_at timestamp"
_REUSES_SCHEMA = "object_path string, reused_at timestamp"
_UNSAFE_PATH_PATTERN = r"/\.{0,2}(/|\z)"


def load_recorded_reuses(spark: SparkSession, syncs: Sequence[str]) -> DataFrame:
    """Load the archive reuses recorded in `sync_assets` outputs. `reused_at` is null for reuses in a current plan."""
    reuses = [spark.createDataFrame([], _REUSES_SCHEMA)]
    is_reuse = F.col("plan_action") == "reuse"
    for store in map(partial(Store, spark), syncs):
        if "plan" not in store:
            raise FileNotFoundError(f"{store.root} holds no sync plan.")
        reuses.append(store["plan"].where(is_reuse).select("object_path"))
        if "applied" in store:
            applied = store["applied"].where(is_reuse)
            reuses.append(
                applied.select("object_path", F.col("planned_at").alias("reused_at"))
            )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reuses)


def validate_deletions(
    lake: Lake, deletions: DataFrame, reuses: DataFrame, allow_empty_keep_list: bool
) -> DataFrame:
    """Return one row per planned path with its `outcome`, `freed_bytes` and currently stored version, if any.

    Already deleted files are evaluated as if they still existed, so rerunning a purge reports the same outcomes.
    """
    path = F.col("object_path")
    stored_version = F.col("stored")
    is_archive = in_raw_folder(path, "assets") & ~path.rlike(_UNSAFE_PATH_PATTERN)
    version = F.struct("modified_at", "size_bytes")
    files = lake.describe(deletions.where(is_archive).select(path).distinct()).select(
        path, version.alias("stored")
    )
    reuses_by_path = reuses.groupBy(path).agg(
        F.bool_or(F.col("reused_at").isNull()).alias("is_relied_on"),
        F.max("reused_at").alias("reused_at"),
    )

    is_plan_valid = stored_version.isNull() | (stored_version == version)
    passes_keep_list_check = F.lit(allow_empty_keep_list) | ~F.col(
        "keeps_nothing"
    ).eqNullSafe(True)
    outcome = (
        F.when(~is_archive.eqNullSafe(True), "refused")
        .when(~F.col("still_holds"), "stored_again")
        .when(
            F.col("is_relied_on") | (F.col("reused_at") >= F.col("planned_at")),
            "in_use",
        )
        .when(~F.col("is_deliberate"), "held")
        .otherwise("removed")
    )
    return (
        deletions.join(files, "object_path", "left")
        .groupBy(path, stored_version)
        .agg(
            F.bool_or(is_plan_valid).alias("still_holds"),
            F.bool_or(is_plan_valid & passes_keep_list_check).alias("is_deliberate"),
            F.min(F.when(is_plan_valid, F.col("planned_at"))).alias("planned_at"),
            F.max(F.when(is_plan_valid, version))["size_bytes"].alias("planned_bytes"),
        )
        .join(reuses_by_path, "object_path", "left")
        .select(
            path,
            extract_vendor(path).alias("vendor"),
            outcome.alias("outcome"),
            F.when(outcome == "removed", F.col("planned_bytes"))
            .otherwise(0)
            .alias("freed_bytes"),
            "stored.*",
        )
    )


def _build_purge_list(versions: DataFrame) -> DataFrame:
    @F.pandas_udf("string")
    def to_stored_path(paths: pd.Series) -> pd.Series:
        return paths.map(stored_path)

    return versions.select(
        *VERSION_KEY, to_stored_path("object_path").alias("stored_path")
    )


def purge_planned(
    spark: SparkSession,
    lake: str,
    plans: Sequence[str],
    output: str | None = None,
    syncs: Sequence[str] = (),
    apply: bool = False,
    allow_empty_keep_list: bool = False,
) -> DataFrame:
    """Write and return the `outcomes` of recorded deletion plans. This is a dry run unless `apply` is set.

    `plans` are outputs of `cleanup_stale_assets` or `expire_old_assets`, and `syncs` are outputs of `sync_assets`. All
    must have been generated for this lake. Each planned path gets the first matching outcome:

        refused        it is outside a vendor's assets folder
        stored_again   it was overwritten after planning, by any program, even with identical content
        in_use         it is reused by a current sync plan, or by an applied one no older than the deletion plan
        held           it was planned only because of an empty keep list, and `allow_empty_keep_list` is not set
        removed        it is safe to delete, which frees `freed_bytes`

    Applying soft-deletes the `removed` archives, restores soft-deleted ones that are in use, and writes the
    `purge_list`. Space is reclaimed only after storage tooling hard-deletes the listed files. The job is idempotent:
    rerunning it after an interruption produces the same lake state.
    """
    data_lake = Lake(spark, lake)
    outcome = F.col("outcome")
    deletions = spark.read.schema(_DELETIONS_SCHEMA).parquet(
        *(f"{get_current_run_path(spark, plan)}/deletions" for plan in plans)
    )
    with scratch_space(), new_run(spark, output) as run_path:
        outcomes = materialize(
            validate_deletions(
                data_lake,
                deletions,
                load_recorded_reuses(spark, syncs),
                allow_empty_keep_list,
            )
        )
        outcomes.drop("modified_at", "size_bytes").write.parquet(f"{run_path}/outcomes")
        if apply:
            to_purge = outcomes.where(
                (outcome == "removed") & F.col("modified_at").isNotNull()
            )
            data_lake.restore(outcomes.where(outcome == "in_use"))
            deleted = data_lake.deleted()
            new_deletions = (
                to_purge
                if deleted is None
                else materialize(to_purge.join(deleted, VERSION_KEY, "left_anti"))
            )
            if not new_deletions.isEmpty():
                data_lake.delete(new_deletions)
            _build_purge_list(to_purge).write.parquet(f"{run_path}/purge_list")
    return spark.read.parquet(f"{run_path}/outcomes")


def write_purge_list(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Write and return the `purge_list` of all soft-deleted files that still physically exist in the lake."""
    with new_run(spark, output) as run_path:
        _build_purge_list(Lake(spark, lake).list(deleted=True)).write.parquet(
            f"{run_path}/purge_list"
        )
    return spark.read.parquet(f"{run_path}/purge_list")


def settle_deletions(
    spark: SparkSession, lake: str, output: str, apply: bool = False
) -> DataFrame:
    """Reconcile soft-deleted files with storage, then write and return their states as `settlements`.

    A file is 'erased' if storage tooling has hard-deleted it, 'stored_again' if another version has replaced it, and
    otherwise 'pending' and included in `purge_list`. Only paths in the deletion ledger are checked; no folder is listed.

    Every lake listing is joined with the ledger, so run with `apply` periodically to compact it. Compaction keeps only
    pending files, bounding the ledger by the size of the backlog. It doesn't change which files are visible to jobs.
    """
    with scratch_space(), new_run(spark, output) as run_path:
        reconciled = (
            Lake(spark, lake)
            .settle(apply)
            .withColumn("vendor", extract_vendor(F.col("object_path")))
        )
        reconciled.select("object_path", "vendor", "state", "size_bytes").write.parquet(
            f"{run_path}/settlements"
        )
        _build_purge_list(reconciled.where(F.col("state") == "pending")).write.parquet(
            f"{run_path}/purge_list"
        )
    return spark.read.parquet(f"{run_path}/settlements")

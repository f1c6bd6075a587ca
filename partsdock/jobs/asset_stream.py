"""Streaming asset sync, in which each selection sees the uploads and deletes of the vendor's earlier selections.

File reuse depends on the exact paths and hashes present at the time, so a vendor's selections are order-dependent. They
are processed as a parallel prefix scan using only built-in functions:

1. The sequence is split into segments (the `stretch` column) with a bounded number of files. Given the few archives its
   files could match or overwrite, a segment folds to its outcomes and one *change*: whether it runs a cleanup, and
   which archives it retains or adds.
2. Changes compose. A segment starts with the archives left by the last segment that ran a cleanup, plus any added since.
3. All segments are folded speculatively in parallel, using assumed changes for the preceding segments (initially none).
   Once every computed change equals the assumed one, the result is identical to sequential execution.
4. Otherwise, two scans over the changes refine the assumptions. One finds consecutive no-op segments whose files
   already exist, and the other traces each reused archive back to the copy that was actually uploaded.

A vendor with one segment converges in one iteration, and longer sequences usually take two to four. Each iteration
finalizes at least one more segment per vendor, and no task holds more than one segment at a time.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import bind_once, make_struct
from partsdock.groups import (
    Groups,
    Timeline,
    prefix_scan,
    max_aggregator,
    nearest_non_null_aggregator,
    total,
)
from partsdock.jobs import assets
from partsdock.jobs.streams import Pace, run_stream, filter_unprocessed
from partsdock.sources.lake import Lake
from partsdock.sources.scratch import materialize, scratch_space
from partsdock.sources.store import Commit, Store

STRETCH_FILES_SETTING = "spark.partsdock.stretchFiles"
STRETCH_FILES = 1024

_STRETCH = ["vendor", "stretch"]
# An epoch runs from one cleanup segment to the next and takes the id of the first. Initial archives are in epoch -1.
_EPOCH = ["vendor", "epoch"]
_CLAIM = ["filename", "file_hash"]
# Each archive records the selection and file position that uploaded it. Both are null for pre-existing archives.
_ARCHIVES = (
    "array<struct<object_path string, sha256 string, uploaded_by bigint, pos int>>"
)
_NEVER, _ALWAYS = -(1 << 63), (1 << 63) - 1


class SyncResult(NamedTuple):
    """Per-selection `outcomes` and the net changes: `uploads` to write and `stale` stored archives to delete."""

    outcomes: DataFrame
    uploads: DataFrame
    stale: DataFrame


def _archive_struct(
    object_path: Column, sha256: Column, uploaded_by: Column, pos: Column
) -> Column:
    return make_struct(
        object_path=object_path,
        sha256=sha256,
        uploaded_by=uploaded_by.cast("long"),
        pos=pos.cast("int"),
    )


def _no_change() -> Column:
    return make_struct(cleans=F.lit(False), archives=F.array().cast(_ARCHIVES))


def _apply_file(state: Column, file: Column) -> Column:
    """Update a selection's state by reusing or uploading one file, or mark it `failed` if neither is possible."""

    def matches_file(archive: Column) -> Column:
        name_matches = (file["filename"] != "") & archive["object_path"].endswith(
            file["filename"]
        )
        return (archive["sha256"] == file["file_hash"]) & name_matches

    def reuse_or_upload(match: Column) -> Column:
        archive = F.coalesce(match, file["upload"])
        other_archives = F.filter(
            state["archives"], lambda x: x["object_path"] != archive["object_path"]
        )
        next_state = make_struct(
            archives=F.when(
                match.isNull(), F.array_append(other_archives, archive)
            ).otherwise(state["archives"]),
            used=F.array_append(state["used"], archive["object_path"]),
            uploaded=state["uploaded"] + match.isNull().cast("long"),
            failed=F.lit(False),
        )
        return F.when(
            state["failed"] | archive.isNull(), state.withField("failed", F.lit(True))
        ).otherwise(next_state)

    return bind_once(
        F.array_min(F.filter(state["archives"], matches_file)), reuse_or_upload
    )


def _apply_selection(state: Column, selection: Column) -> Column:
    """Apply one selection to a segment's state. `others` counts existing archives that are not tracked in the state."""

    def finalize_selection(result: Column) -> Column:
        runs_cleanup = ~result["failed"] & (result["uploaded"] > 0)
        retained = F.filter(
            result["archives"],
            lambda x: F.array_contains(result["used"], x["object_path"]),
        )
        outcome = make_struct(
            selection_id=selection["selection_id"],
            outcome=F.when(runs_cleanup, "synced")
            .when(result["failed"], "failed")
            .otherwise("unchanged"),
            reused=F.size(result["used"]) - result["uploaded"],
            uploaded=result["uploaded"],
            deleted=F.when(
                runs_cleanup,
                state["others"] + F.size(result["archives"]) - F.size(retained),
            ).otherwise(0),
        )
        return make_struct(
            archives=F.when(runs_cleanup, retained).otherwise(result["archives"]),
            others=F.when(runs_cleanup, 0).otherwise(state["others"]),
            cleaned_at=F.when(runs_cleanup, selection["selection_id"]).otherwise(
                state["cleaned_at"]
            ),
            outcomes=F.array_append(state["outcomes"], outcome),
        )

    empty_paths = F.array().cast("array<string>")
    zero = F.lit(0).cast("long")
    initial_state = make_struct(
        archives=state["archives"], used=empty_paths, uploaded=zero, failed=F.lit(False)
    )
    return F.aggregate(
        selection["files"], initial_state, _apply_file, finalize_selection
    )


def _split_into_segments(selections_df: DataFrame) -> DataFrame:
    """Return one row per segment with its sorted `selections` and an `is_last` flag. Selections are never split."""
    segment_size = int(
        selections_df.sparkSession.conf.get(STRETCH_FILES_SETTING, str(STRETCH_FILES))
    )

    def add_running_counts(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.after(
            timeline.before(df, files_before=total(F.size("files"))),
            later=total(F.lit(1)),
        )

    sorted_selections = F.array_sort(
        F.collect_list(F.struct("selection_id", "files")),
        lambda left, right: F.when(
            left["selection_id"] < right["selection_id"], -1
        ).otherwise(1),
    )
    return (
        Groups.of(selections_df, "vendor")
        .in_order(selections_df, ["selection_id"], add_running_counts)
        .groupBy(
            "vendor", F.floor(F.col("files_before") / segment_size).alias("stretch")
        )
        .agg(
            sorted_selections.alias("selections"),
            (F.min("later") == 0).alias("is_last"),
        )
    )


def _compose_changes(
    stored: DataFrame, changes_df: DataFrame, vendors: Groups
) -> tuple[DataFrame, DataFrame]:
    """Return each segment's starting `epoch` and the archives of each epoch, assuming every `change` is applied.

    An archive is visible to segments after `since`, up to and including `until` if that segment overwrites it.
    """
    new_epoch = F.when(F.col("change.cleans"), F.col("stretch"))
    epochs_df = vendors.in_order(
        changes_df,
        ["stretch"],
        lambda df, timeline: timeline.before(df, epoch=max_aggregator(new_epoch)),
    )
    epochs_df = epochs_df.fillna({"epoch": -1})
    added_df = epochs_df.select(
        "vendor",
        F.coalesce(new_epoch, "epoch").alias("epoch"),
        F.col("stretch").alias("since"),
        F.explode("change.archives").alias("archive"),
    )
    archives = added_df.unionByName(
        stored.withColumns({"epoch": F.lit(-1), "since": F.lit(-1)})
    )
    archives = archives.withColumn("object_path", F.col("archive.object_path"))
    versions_df = vendors.refined(archives, "epoch", "object_path").in_order(
        archives,
        ["since"],
        lambda df, timeline: timeline.after(
            df, until=nearest_non_null_aggregator(F.col("since"))
        ),
    )
    return epochs_df.select(*_STRETCH, "epoch"), materialize(versions_df)


def _find_relevant_archives(files: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the archives that exist at the start of each segment and can affect its result, in the `start` column.

    An archive is relevant if a file may overwrite it, or if it is a file's first match among the remaining archives.
    Later matches are never used, because any cleanup that deletes the first match deletes them too. This bounds the
    state to two archives per file, regardless of how many copies are stored.
    """
    segment = F.col("stretch")
    version_key = [*_EPOCH, "object_path", "since"]
    is_visible = (F.col("since") < segment) & (F.coalesce("until", segment) >= segment)
    upload_paths_df = files.select(*_EPOCH, segment, "upload.object_path").distinct()
    conflicts_df = upload_paths_df.join(versions_df, [*_EPOCH, "object_path"]).filter(
        is_visible
    )
    conflict_segments_df = conflicts_df.groupBy(*version_key).agg(
        F.sort_array(F.collect_set(segment)).alias("targeted_in")
    )

    requested_df = files.select(*_EPOCH, segment, *_CLAIM).distinct()
    hashed_df = versions_df.join(conflict_segments_df, version_key, "left").withColumn(
        "file_hash", F.col("archive.sha256")
    )
    candidates_df = (
        assets.with_path_suffixes(hashed_df, requested_df, [*_EPOCH, "file_hash"])
        .groupBy(*_EPOCH, *_CLAIM, "since", "until", "targeted_in")
        .agg(F.min("archive").alias("archive"))
    )
    matched_df = (
        requested_df.join(candidates_df, [*_EPOCH, *_CLAIM])
        .filter(is_visible & ~F.array_contains("targeted_in", segment).eqNullSafe(True))
        .groupBy(*_STRETCH, *_CLAIM)
        .agg(F.min("archive").alias("archive"))
    )
    relevant_df = conflicts_df.select(*_STRETCH, "archive").unionByName(
        matched_df.drop(*_CLAIM)
    )
    return relevant_df.groupBy(*_STRETCH).agg(F.collect_set("archive").alias("start"))


def _fold(stretches: DataFrame, stored: DataFrame, vendors: Groups) -> DataFrame:
    """Add each segment's `outcomes`, `change` and last cleanup (`cleaned_at`), given the earlier `assumed` changes."""
    epochs_df, versions_df = _compose_changes(
        stored, stretches.select(*_STRETCH, F.col("assumed").alias("change")), vendors
    )
    files = stretches.join(epochs_df, _STRETCH).select(
        *_STRETCH, "epoch", F.inline(F.flatten("selections.files"))
    )
    # Only the last segment of an epoch deletes archives, and it sees every archive not overwritten in that epoch.
    archive_counts_df = (
        versions_df.filter(F.col("until").isNull())
        .groupBy(*_EPOCH)
        .agg(F.count("*").alias("present"))
    )

    initial_archives = F.coalesce("start", F.array().cast(_ARCHIVES))
    final_state = F.col("end")
    outcomes_type = "array<struct<selection_id bigint, outcome string, reused bigint, uploaded bigint, deleted bigint>>"
    state = make_struct(
        archives=initial_archives,
        others=F.coalesce("present", F.lit(0)) - F.size(initial_archives),
        cleaned_at=F.lit(None).cast("long"),
        outcomes=F.array().cast(outcomes_type),
    )
    runs_cleanup = final_state["cleaned_at"].isNotNull()
    first_id = F.col("selections")[0]["selection_id"]
    segment_uploads = F.filter(
        final_state["archives"], lambda x: x["uploaded_by"] >= first_id
    )
    change = make_struct(
        cleans=runs_cleanup,
        archives=F.sort_array(
            F.when(runs_cleanup, final_state["archives"]).otherwise(segment_uploads)
        ),
    )
    return materialize(
        stretches.repartition(
            int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *_STRETCH,
        )
        .join(
            epochs_df.join(archive_counts_df, _EPOCH, "left").join(
                _find_relevant_archives(files, versions_df), _STRETCH, "left"
            ),
            _STRETCH,
        )
        .withColumn(
            "end",
            F.explode(F.array(F.aggregate("selections", state, _apply_selection))),
        )
        .select(
            *stretches.columns, "end.outcomes", "end.cleaned_at", change.alias("change")
        )
    )


def _find_noop_segments(results_df: DataFrame, vendors: Groups) -> DataFrame:
    """Return unfinalized segments that ran a cleanup but could have reused all their files from earlier segments.

    An archive exists if it was reused, or uploaded with its declared hash, at or after the last cleanup. `oldest` is
    the earliest last-seen time among a segment's files. A segment therefore propagates the last cleanup time unchanged
    if it is no later than `oldest`, and otherwise replaces it with its own. Composing two such transitions yields
    another, so they can be combined in a prefix scan.
    """
    outcome = F.col("turn.outcomes")
    file = F.col("file")
    is_hash_valid = (outcome["uploaded"] == 0) | (
        F.coalesce("file.upload.sha256", "file.file_hash") == file["file_hash"]
    )
    is_seen = (F.col("pos") < outcome["reused"] + outcome["uploaded"]) & is_hash_valid
    requested_df = (
        results_df.select(
            *_STRETCH, F.explode(F.arrays_zip("selections", "outcomes")).alias("turn")
        )
        .select("*", F.posexplode("turn.selections.files").alias("pos", "file"))
        .groupBy(*_STRETCH, *(file[name].alias(name) for name in _CLAIM))
        .agg(
            F.max(F.when(is_seen, outcome["selection_id"])).alias("seen_at"),
            F.bool_or(outcome["outcome"] != "failed").alias("is_needed"),
        )
    )
    min_last_seen_df = (
        vendors.refined(requested_df, *_CLAIM)
        .in_order(
            requested_df,
            ["stretch"],
            lambda df, timeline: timeline.before(
                df, last_seen=nearest_non_null_aggregator(F.col("seen_at"))
            ),
        )
        .filter(F.col("is_needed"))
        .groupBy(*_STRETCH)
        .agg(F.min(F.coalesce("last_seen", F.lit(_NEVER))).alias("oldest"))
    )

    def compose_transitions(first: Column, second: Column) -> Column:
        propagated_cleanup = F.when(
            first["cleaned_at"] <= second["oldest"], first["cleaned_at"]
        )
        oldest = F.least(first["oldest"], second["oldest"])
        return make_struct(
            oldest=oldest,
            cleaned_at=F.coalesce(propagated_cleanup, second["cleaned_at"]),
        )

    oldest = (
        F.when(~F.col("change.cleans"), _ALWAYS)
        .when(F.col("is_settled"), _NEVER)
        .otherwise(F.col("oldest"))
    )
    transitions_df = results_df.join(min_last_seen_df, _STRETCH, "left").select(
        "vendor",
        F.col("stretch").alias("place"),
        make_struct(oldest=oldest, cleaned_at=F.col("cleaned_at")).alias("value"),
    )
    last_cleanup = F.when(
        F.col("before.oldest") == _NEVER, F.col("before.cleaned_at")
    ).otherwise(_NEVER + 1)
    is_noop = F.col("value.cleaned_at").isNotNull() & (
        last_cleanup <= F.col("value.oldest")
    )
    scanned_df = prefix_scan(
        materialize(transitions_df), ["vendor"], compose_transitions
    )
    return scanned_df.filter(is_noop).select("vendor", F.col("place").alias("stretch"))


def _trace_archives(results_df: DataFrame, vendors: Groups) -> DataFrame:
    """Return the archives each cleanup segment retains, in the `traced` column, after correcting inherited copies.

    If a segment retains exactly the copies of a content hash that were assumed for the previous segment, it inherited
    them and gets the same correction. This corrects a whole chain of segments that reuse one archive in a single pass.
    """

    def group_copies_by_hash(change_col: str) -> DataFrame:
        archives = results_df.filter(F.col(change_col)["cleans"]).select(
            *_STRETCH, F.explode(f"{change_col}.archives").alias("copy")
        )
        return archives.groupBy(*_STRETCH, "copy.sha256").agg(
            F.sort_array(F.collect_list("copy")).alias(change_col)
        )

    def forward_fill_copies(df: DataFrame, timeline: Timeline) -> DataFrame:
        computed_copies = F.coalesce("change", F.array().cast(_ARCHIVES))
        own_copies = F.when(
            F.col("is_settled") | ~computed_copies.eqNullSafe(F.col("assumed_before")),
            computed_copies,
        )
        with_previous_df = timeline.before(
            df, assumed_before=nearest_non_null_aggregator(F.col("assumed"))
        )
        return timeline.before(
            with_previous_df, taken_over=nearest_non_null_aggregator(own_copies)
        ).withColumn("traced", F.coalesce(own_copies, "taken_over"))

    copies_df = group_copies_by_hash("change").join(
        group_copies_by_hash("assumed"), [*_STRETCH, "sha256"], "full"
    )
    copies_df = copies_df.join(results_df.select(*_STRETCH, "is_settled"), _STRETCH)
    traced_df = vendors.refined(copies_df, "sha256").in_order(
        copies_df, ["stretch"], forward_fill_copies
    )
    return traced_df.groupBy(*_STRETCH).agg(
        F.sort_array(F.flatten(F.collect_list("traced"))).alias("traced")
    )


def _update_assumed_changes(results_df: DataFrame, vendors: Groups) -> DataFrame:
    """Refine each segment's `assumed` change. The estimate need not be exact, because the next fold validates it."""
    noop_df = _find_noop_segments(results_df, vendors).withColumn(
        "no_change", _no_change()
    )
    changes_df = materialize(
        results_df.join(noop_df, _STRETCH, "left").select(
            *_STRETCH,
            "is_settled",
            "assumed",
            F.coalesce("no_change", "change").alias("change"),
        )
    )
    change = F.col("change")
    corrected_change = F.when(
        change["cleans"], change.withField("archives", F.col("traced"))
    ).otherwise(change)
    return materialize(
        results_df.select(*_STRETCH, "selections", "is_last")
        .join(
            changes_df.join(_trace_archives(changes_df, vendors), _STRETCH, "left"),
            _STRETCH,
        )
        .withColumn(
            "assumed",
            F.when(F.col("is_last"), _no_change()).otherwise(corrected_change),
        )
        .select(*_STRETCH, "selections", "is_last", "assumed")
    )


def sync_in_order(selections_df: DataFrame, archives: DataFrame) -> SyncResult:
    """Apply valid selections in `selection_id` order to their vendors' archives (vendor, object_path, sha256).

    Each entry in a selection's `files` has `filename`, `file_hash` and `upload`: the archive that uploading the file
    would create, or null if it can't be uploaded.
    """
    archive = _archive_struct(
        F.col("object_path"), F.col("sha256"), F.lit(None), F.lit(None)
    )
    stored = archives.select("vendor", archive.alias("archive"))
    pending_df = materialize(
        _split_into_segments(selections_df).withColumn("assumed", _no_change())
    )
    vendors = Groups.of(pending_df, "vendor")
    converged_dfs = []
    pending_archives_df = stored
    while True:
        results_df = _fold(pending_df, pending_archives_df, vendors)
        mismatches_df = results_df.filter(
            ~F.col("is_last") & (F.col("change") != F.col("assumed"))
        )
        if mismatches_df.isEmpty():
            break
        # Every segment up to and including a vendor's first mismatch started from the correct state.
        unconverged_df = materialize(
            mismatches_df.groupBy("vendor").agg(
                F.min("stretch").alias("first_surprise")
            )
        )
        converged_dfs.append(results_df.join(unconverged_df, "vendor", "left_anti"))
        results_df = results_df.join(unconverged_df, "vendor").withColumn(
            "is_settled", F.col("stretch") <= F.col("first_surprise")
        )
        pending_df = _update_assumed_changes(results_df, vendors)
        pending_archives_df = stored.join(unconverged_df, "vendor", "left_semi")

    results_df = reduce(DataFrame.unionByName, converged_dfs, results_df)
    _, versions_df = _compose_changes(
        stored, results_df.select(*_STRETCH, "change"), vendors
    )
    last_epochs_df = (
        results_df.filter(F.col("change.cleans"))
        .groupBy("vendor")
        .agg(F.max("stretch").alias("last_epoch"))
    )
    retained_df = materialize(
        versions_df.join(last_epochs_df.hint("rebalance"), "vendor", "left")
        .filter(
            F.col("until").isNull()
            & (F.col("epoch") == F.coalesce("last_epoch", F.lit(-1)))
        )
        .select("vendor", "archive.*")
    )
    return SyncResult(
        results_df.select(F.inline("outcomes")),
        retained_df.filter(F.col("uploaded_by").isNotNull()).withColumnRenamed(
            "uploaded_by", "selection_id"
        ),
        archives.join(retained_df, "object_path", "left_anti"),
    )


def get_selection_metadata(selections_df: DataFrame) -> DataFrame:
    """Return deduplicated selections with the `files` metadata that `sync_in_order` needs and an `acceptable` flag."""

    def build_file_metadata(file: Column, pos: Column) -> Column:
        path = assets.target_path(file["filename"])
        content = file["file_bytes"]
        archive = _archive_struct(
            path, F.sha2(content, 256), F.col("selection_id"), pos
        )
        upload = F.when(path.isNotNull() & content.isNotNull(), archive)
        return make_struct(
            filename=file["filename"], file_hash=file["file_hash"], upload=upload
        )

    files = F.transform("files", build_file_metadata)
    is_valid = assets.reject_reason().isNull()
    return selections_df.select(
        "selection_id", "vendor", files.alias("files"), is_valid.alias("acceptable")
    ).distinct()


def stream_asset_sync(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lake: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sync selections as they arrive, appending to `outcomes` and upserting into the `archives` inventory.

    The inventory is initialized from the lake folder, and archives are never rehashed afterwards. Deleted archives
    remain as tombstones with a null `sha256`. The lake defaults to `OUTPUT/lake`, seeded with the archives in the
    source's `lake_objects` table.
    """
    reader = spark.readStream.schema(schemas.ASSET_SELECTIONS).options(
        **pace.source_options
    )
    selections_df = reader.parquet(f"{source}/{{asset_selections.parquet}}")
    store = Store(spark, output)
    key_cols = ["vendor", "object_path"]
    target_lake = Lake(spark, lake or f"{store.root}/lake")
    if "archives" not in store:
        with scratch_space(), store.commit() as commit:
            if lake is None:
                assets.copy_to_lake(spark, source, target_lake.root, "assets")
            stored = assets.load_stored_archives(
                spark, source, target_lake.root
            ).hashed()
            commit.upsert(
                "archives",
                stored.select(*key_cols, "sha256"),
                key_cols,
                bucket_by=["vendor"],
            )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        batch_df = filter_unprocessed(batch_df, store, "selection_id")
        is_valid = F.col("acceptable")
        metadata_df = materialize(get_selection_metadata(batch_df))
        valid_df = metadata_df.filter(is_valid).drop("acceptable")
        archives = materialize(
            store.matching("archives", valid_df.select("vendor")).filter(
                F.col("sha256").isNotNull()
            )
        )
        outcomes_df, uploads_df, stale_df = sync_in_order(valid_df, archives)

        # Apply only the net change to the lake: an archive uploaded and deleted in the same batch is never written.
        assets.upload_archives(batch_df, uploads_df, target_lake)
        changes_df = uploads_df.select(*key_cols, "sha256").unionByName(
            stale_df.select(*key_cols), allowMissingColumns=True
        )
        target_lake.delete(
            commit.upsert(
                "archives", changes_df, key_cols, bucket_by=["vendor"]
            ).filter(F.col("sha256").isNull())
        )

        rejected_df = metadata_df.filter(~is_valid).select(
            "selection_id", F.lit("rejected").alias("outcome")
        )
        commit.append(
            "outcomes",
            outcomes_df.unionByName(rejected_df, allowMissingColumns=True).fillna(0),
        )

    run_stream(selections_df, store, pace, process_batch)
    return store["outcomes"]

"""Streaming jobs that process forms, session requests, uploads and markers, and return their cumulative results.

Jobs resume after a restart without losing or duplicating rows. Batches and sessions never expire and are unbounded in
size, so their state is stored in tables rather than in one state row per key. Each micro-batch looks up only the keys
it touches, and then runs the same steps as the batch jobs. Lookups on keys that increase with arrival time skip older
files, and lookups on any other key read only its hash bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import trimmed, to_utc_ntz
from partsdock.jobs import intake, inventory, sessions, uploads, validation
from partsdock.model import PRODUCT_KEY
from partsdock.session import in_parallel
from partsdock.sources.codes import CodeLists
from partsdock.sources.lake import Lake
from partsdock.sources.marker_log import LogPosition
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
)
from partsdock.sources.store import Commit, Store, read_matching_rows

# An archive selection made more than this many seconds before the submission is stale.
MAX_WAIT_SECONDS = 3600

FULL_SCAN_INTERVAL = 1000
MARKER_SUFFIX_LENGTH = len("2025-01-01_00-00-00.json")


@dataclass(frozen=True)
class Pace:
    """Trigger, rate limit and checkpoint settings for a stream.

    `every` is the trigger interval (such as "1 minute"); without it, a job processes the available data and returns.
    A micro-batch reads at most `max_files` files if that is set, otherwise at most `max_bytes`. `checkpoint` is the
    checkpoint location and defaults to `_checkpoint` under the output directory.

    Source paths use a glob, `{name.parquet}`, because a table may be either a single file or a directory.
    """

    checkpoint: str | None = None
    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 << 30

    @property
    def source_options(self) -> dict[str, object]:
        limit = (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )
        # By default Spark ignores files more than a week older than the newest one.
        return {"maxFileAge": "36500d", **limit}


def run_stream(
    stream: DataFrame,
    store: Store,
    pace: Pace,
    process_batch: Callable[[DataFrame, Commit], None],
) -> None:
    """Call `process_batch` exactly once for each micro-batch, and publish all its writes in one commit.

    The commit also records the micro-batch ID. Spark replays the last micro-batch after a crash, and the recorded ID
    shows whether it was already committed. An output is tied to one checkpoint; with a different one, the stream
    would start over and double-count its rows.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if store.notes.get("query_id", query_id) != query_id:
            raise ValueError(f"{store.root} was written with another checkpoint.")
        if store.notes.get("micro_batch", -1) < batch_id:
            with scratch_space(), store.commit(
                query_id=query_id, micro_batch=batch_id
            ) as commit:
                process_batch(batch_df, commit)

    checkpoint = pace.checkpoint or f"{store.root}/_checkpoint"
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    writer.start().awaitTermination()


def filter_unprocessed(batch_df: DataFrame, store: Store, id_column: str) -> DataFrame:
    """Return the micro-batch rows whose ID is not yet in `outcomes`, without shuffling their content."""
    if "outcomes" not in store:
        return batch_df
    processed_ids = store.matching("outcomes", batch_df.select(id_column)).select(
        id_column
    )
    return batch_df.join(
        prepare_for_content_join(processed_ids), id_column, "left_anti"
    )


def stream_batches(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Process session requests as they arrive, appending to `outcomes`.

    `sessions` stores each session's state, and `open_products` stores the products in its open batch at the end of a
    micro-batch. The forms that requests refer to are read and validated once, when the job starts.
    """
    reader = spark.readStream.schema(schemas.SESSION_EVENTS).options(
        **pace.source_options
    )
    events = reader.parquet(f"{source}/{{session_events.parquet}}")
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    store = Store(spark, output)

    def process_requests(batch_df: DataFrame, commit: Commit) -> None:
        product_lookup = products
        states = None
        existing_products = None
        if "sessions" in store:
            batch_df = materialize(filter_unprocessed(batch_df, store, "event_id"))
            product_lookup = read_matching_rows(
                products, batch_df.select("submission_id")
            )
            states = materialize(
                store.matching("sessions", batch_df.select("session_id"))
            )
            existing_products = materialize(
                store.matching("open_products", states.select("opened_by"))
            )
        requests = materialize(sessions.with_products(batch_df, product_lookup))
        outcomes = commit.append(
            "outcomes", sessions.replay_requests(requests, states, existing_products)
        )

        states = sessions.get_latest_session_states(outcomes)
        new_open_products = (
            outcomes.filter(F.col("outcome") == "accepted")
            .join(states, "opened_by", "left_semi")
            .select("opened_by", "session_id", "event_id", *PRODUCT_KEY)
        )
        writes = (
            partial(
                commit.upsert,
                "sessions",
                states,
                ["session_id"],
                bucket_by=["session_id"],
            ),
            partial(
                commit.append,
                "open_products",
                new_open_products,
                bucket_by=["opened_by"],
            ),
        )
        in_parallel(spark, writes)

    with scratch_space():
        products = sessions.get_valid_products(forms, vendors, code_lists)
        products = materialize(products.sortWithinPartitions("submission_id"))
        run_stream(events, store, pace, process_requests)
    return store["outcomes"].select(*sessions.OUTCOME_COLUMNS)


def stream_catalog_intake(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest forms as they arrive, upserting the latest versions into `products` and appending rejects to `quarantine`.

    For each product batch, a micro-batch reads only the `entries` that match an incoming SKU, and the row in `openers`
    that determined the batch's vendor.
    """
    reader = spark.readStream.schema(schemas.PRODUCT_FORMS).options(
        **pace.source_options
    )
    forms = reader.parquet(f"{source}/{{product_forms.parquet}}")
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    codes = CodeLists.load(code_lists, *validation.ENFORCED_LISTS)
    store = Store(spark, output)

    attributes = ("product_status", "barcode_number")
    version_columns = ("submission_id", "batch_id", *attributes, "submitted_at")
    validated = validation.validate_forms(
        forms,
        vendors,
        codes,
        "submitted_at",
        *(trimmed(field).alias(field) for field in attributes),
    )

    def ingest_forms(batch_df: DataFrame, commit: Commit) -> None:
        batch_df = materialize(batch_df)
        existing_entries = None
        if "entries" in store:
            sku_matches = store.matching("entries", batch_df.select("batch_id", "sku"))
            existing_entries = materialize(
                store.matching("openers", batch_df.select("batch_id")).unionByName(
                    sku_matches
                )
            )
        outcomes = materialize(intake.assign_outcomes(batch_df, existing_entries))
        accepted = outcomes.filter(F.col("outcome") == "accepted")
        rejected = outcomes.filter(F.col("outcome") != "accepted")

        first_entry = F.min(F.struct("submission_id", *PRODUCT_KEY)).alias("first")
        openers = (
            accepted.groupBy("batch_id").agg(first_entry).select("batch_id", "first.*")
        )
        versions = accepted.select(
            *PRODUCT_KEY, *version_columns, F.lit(1).alias("versions")
        )
        if existing_entries is not None:
            openers = openers.join(
                existing_entries.select("batch_id").distinct(), "batch_id", "left_anti"
            )
            versions = versions.unionByName(
                store.matching("products", accepted.select(*PRODUCT_KEY))
            )
        latest = F.max_by(
            F.struct(*version_columns), F.struct("submitted_at", "submission_id")
        ).alias("latest")
        current = versions.groupBy(*PRODUCT_KEY).agg(
            latest, F.sum("versions").alias("versions")
        )
        current = current.select(*PRODUCT_KEY, "latest.*", "versions")

        writes = (
            partial(
                commit.upsert, "products", current, PRODUCT_KEY, bucket_by=PRODUCT_KEY
            ),
            partial(
                commit.append,
                "entries",
                accepted.select("batch_id", "submission_id", *PRODUCT_KEY),
            ),
            partial(commit.append, "openers", openers),
            partial(
                commit.append, "quarantine", rejected.select(*intake.QUARANTINE_COLUMNS)
            ),
        )
        in_parallel(spark, writes)

    run_stream(validated, store, pace, ingest_forms)
    return store["products"].drop("submitted_at")


def stream_rule_failures(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the per-rule `daily_failures` as forms arrive. Late-arriving forms count toward their submission date.

    Forms are validated against an empty registry, which flags every named vendor as unlisted. Those counts are dropped
    for registered vendors only after aggregating by vendor, which avoids shuffling forms for the registry join and
    prevents partition skew from large vendors.
    """
    reader = spark.readStream.schema(schemas.PRODUCT_FORMS).options(
        **pace.source_options
    )
    forms = reader.parquet(f"{source}/{{product_forms.parquet}}")
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    codes = CodeLists.load(code_lists, *validation.ENFORCED_LISTS)
    store = Store(spark, output)

    violations = validation.count_violations_by_rule(
        validation.with_violations(forms, vendors.limit(0), codes),
        trimmed("vendor_name").alias("vendor"),
        to_utc_ntz("submitted_at").cast("date").alias("intake_day"),
        F.lit(1).alias("forms"),
        F.col("submission_id").alias("first_submission_id"),
    )
    key = ["intake_day", "field_name", "check_name"]
    aggregations = [F.sum(name).alias(name) for name in ("failures", "forms")]
    aggregations.append(F.min("first_submission_id").alias("first_submission_id"))
    is_registry_check = (F.col("field_name") == "vendor_name") & (
        F.col("check_name") == "not_listed"
    )

    def update_failure_counts(batch_df: DataFrame, commit: Commit) -> None:
        counts = materialize(
            batch_df.groupBy("vendor", *key)
            .agg(*aggregations)
            .join(vendors, "vendor", "left")
            .filter(F.col("feed_type").isNull() | ~is_registry_check)
            .drop(*vendors.columns)
        )
        if "daily_failures" in store:
            counts = counts.unionByName(
                store.matching("daily_failures", counts.select(*key))
            )
        commit.upsert("daily_failures", counts.groupBy(*key).agg(*aggregations), key)

    run_stream(violations, store, pace, update_failure_counts)
    return store["daily_failures"]


def stream_uploads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lake: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Land uploads as they arrive, in any order, appending to `outcomes`. The default lake is `OUTPUT/lake`.

    `claims` records which upload wrote each path, so that a late upload doesn't overwrite one with a higher ID.
    `writes` records the status of every file, and the stored outcomes also include the `failure` of failed uploads.
    """
    reader = spark.readStream.schema(schemas.FEED_UPLOADS).options(
        **pace.source_options
    )
    requests = reader.parquet(f"{source}/{{feed_uploads.parquet}}")
    store = Store(spark, output)
    data_lake = Lake(spark, lake or f"{store.root}/lake")

    def process_uploads(batch_df: DataFrame, commit: Commit) -> None:
        routed = uploads.with_routes(filter_unprocessed(batch_df, store, "upload_id"))
        plan = materialize(uploads.plan_landing(routed))
        existing_claims = (
            store.matching("claims", uploads.get_target_paths(plan).drop("upload_id"))
            if "claims" in store
            else None
        )
        plan, writes = uploads.land_uploads(routed, plan, data_lake, existing_claims)
        commit.append("claims", uploads.get_target_paths(plan))
        commit.append("writes", writes)
        commit.append("outcomes", uploads.landing_outcomes(plan))

    run_stream(requests, store, pace, process_uploads)
    return store["outcomes"].drop("failure")


def _discover_new_markers(
    lake: Lake, store: Store, commit: Commit, sweep_every: int, may_wait: bool
) -> DataFrame:
    """Append new markers to `seen` and return their paths, recording the marker log offset in the commit."""
    log = lake.marker_log
    last_position = store.notes.get("marker_log")
    position, entries = log.advance(
        last_position and LogPosition(**last_position), sweep_every, may_wait
    )
    commit.notes["marker_log"], is_full_scan = position._asdict(), entries is None

    # Marker names end with a timestamp, which lets the lookup skip the files of older markers.
    paths = lake.paths(kind="notifymarker") if is_full_scan else log.markers(entries)
    paths = paths.select(
        F.right("object_path", F.lit(MARKER_SUFFIX_LENGTH)).alias("ending"),
        "object_path",
    )
    if "seen" in store:
        seen = store["seen"] if is_full_scan else store.matching("seen", paths)
        paths = paths.join(seen, "object_path", "left_anti").select(*paths.columns)
    return commit.append("seen", paths).select("object_path")


def stream_marker_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lake: str | None = None,
    pace: Pace = Pace(),
    sweep_every: int = FULL_SCAN_INTERVAL,
) -> DataFrame:
    """Maintain a work `queue` per vendor and submission type as markers arrive; invalid markers go to `quarantine`.

    Markers are read from the `lake` directory if given, otherwise from the source's `lake_objects` table. Spark's file
    source skips empty files and names that start with `_` or `.`, which vendor names can. So for a directory the stream
    only acts as a trigger, and each micro-batch reads the lake's marker log from its last offset. Markers that bypass
    the log are picked up by a full scan within `sweep_every` micro-batches.
    """
    if lake is None:
        reader = spark.readStream.schema(schemas.LAKE_OBJECTS).options(
            **pace.source_options
        )
        stream = inventory.parse_markers(
            reader.parquet(f"{source}/{{lake_objects.parquet}}")
        )
    else:
        stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
    store = Store(spark, output)
    key = ["vendor", "submission_type"]
    n_files = F.coalesce(F.array_size("uploaded_files"), F.lit(0)) + F.col(
        "uploaded_file"
    ).isNotNull().cast("int")

    def enqueue_markers(markers: DataFrame, commit: Commit) -> None:
        if lake is not None:
            data_lake = Lake(spark, lake)
            paths = _discover_new_markers(
                data_lake, store, commit, sweep_every, may_wait=pace.every is not None
            )
            markers = inventory.parse_markers(data_lake.read(paths))
        markers = materialize(markers)
        commit.append(
            "quarantine",
            markers.filter(F.col("problem").isNotNull()).select(
                "object_path", "problem"
            ),
        )

        work_items = markers.filter(F.col("problem").isNull()).select(
            *key,
            F.lit(1).alias("markers"),
            n_files.alias("announced_files"),
            F.col("uploaded_at").alias("first_uploaded_at"),
            F.col("uploaded_at").alias("last_uploaded_at"),
            F.col("object_path").alias("latest_marker"),
        )
        if "queue" in store:
            work_items = work_items.unionByName(
                store.matching("queue", work_items.select(*key))
            )
        queue = work_items.groupBy(*key).agg(
            F.sum("markers").alias("markers"),
            F.sum("announced_files").alias("announced_files"),
            F.min("first_uploaded_at").alias("first_uploaded_at"),
            F.max("last_uploaded_at").alias("last_uploaded_at"),
            F.max(F.struct("last_uploaded_at", "latest_marker"))["latest_marker"].alias(
                "latest_marker"
            ),
        )
        commit.upsert("queue", queue, key, bucket_by=key)

    run_stream(stream, store, pace, enqueue_markers)
    return store["queue"]


def stream_upload_asset_pairs(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Join vendor submissions to their archive selections in `pairs`, regardless of arrival order.

    A stream-stream join could only report a missing selection after the watermark passed, and could not match it later.
    Instead, an unmatched upload is reported immediately as 'no_selection' and recorded in `waiting`; its row is
    upserted whenever the selection arrives.
    """
    store = Store(spark, output)
    epoch_seconds = F.unix_seconds("received_at").alias("seconds")
    reader = spark.readStream.options(**pace.source_options)
    submissions = reader.schema(schemas.FEED_UPLOADS).parquet(
        f"{source}/{{feed_uploads.parquet}}"
    )
    selections = reader.schema(schemas.ASSET_SELECTIONS).parquet(
        f"{source}/{{asset_selections.parquet}}"
    )
    stream = (
        submissions.filter(F.col("submission_type") == "vendor")
        .select("selection_id", "vendor", epoch_seconds, "upload_id")
        .unionByName(
            selections.select("selection_id", "vendor", epoch_seconds),
            allowMissingColumns=True,
        )
        .fillna("")
    )

    wait_seconds = F.col("seconds") - F.col("selection.seconds")
    status = (
        F.when(F.col("selection").isNull(), "no_selection")
        .when(F.col("selection.vendor") != F.col("vendor"), "other_vendor")
        .when(wait_seconds < 0, "too_early")
        .when(wait_seconds > MAX_WAIT_SECONDS, "stale")
        .otherwise("paired")
    )

    def update_pairs(batch_df: DataFrame, commit: Commit) -> None:
        batch_df = materialize(batch_df.distinct())
        uploads_df = batch_df.filter(F.col("upload_id").isNotNull())
        selections_df = commit.append(
            "selections", batch_df.filter(F.col("upload_id").isNull()).drop("upload_id")
        )
        if "pairs" in store:
            waiting = store.matching("waiting", selections_df.select("selection_id"))
            existing_selections = store.matching(
                "selections", uploads_df.select("selection_id")
            )
            uploads_df = uploads_df.unionByName(waiting).distinct()
            selections_df = selections_df.unionByName(existing_selections).distinct()

        selections_df = selections_df.select(
            "selection_id", F.struct("vendor", "seconds").alias("selection")
        )
        joined = materialize(uploads_df.join(selections_df, "selection_id", "left"))
        pairs = joined.select(
            "upload_id",
            "selection_id",
            wait_seconds.alias("wait_seconds"),
            status.alias("status"),
        )
        commit.upsert("pairs", pairs, ["upload_id"])
        unmatched = joined.filter(
            F.col("selection").isNull() & F.col("selection_id").isNotNull()
        )
        commit.append("waiting", unmatched.drop("selection"))

    run_stream(stream, store, pace, update_pairs)
    return store["pairs"]

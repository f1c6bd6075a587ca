"""Replay form-entry sessions: requests that add a product, generate a workbook, download it or reset the page.

    add        adds a product to the open batch if it is valid, matches the batch's vendor and has a new SKU
    generate   exports and clears the batch, unless it is empty
    download   consumes the pending export, if there is one, and discards products added since that export
    reset      discards the pending export and the batch

Each request depends on all earlier ones, but the replay uses running aggregates instead of a per-session loop, so
even a single very large session is distributed across the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.groups import Groups, Timeline, nearest_non_null_aggregator, total
from partsdock.jobs.validation import ENFORCED_LISTS, validate_forms
from partsdock.sources.codes import CodeLists
from partsdock.sources.scratch import materialize, scratch_space
from partsdock.sources.store import new_run

OUTCOME_COLUMNS = ("event_id", "session_id", "outcome", "batch_no", "batch_size")

# Sort order within a resumed session: its saved state row, one row per product in its open batch, then new requests.
_STATE, _HELD, _NEW = range(3)
_ORDER = ("stage", "event_id")


def get_valid_products(
    forms: DataFrame, vendors: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return the `submission_id`, `vendor` and `sku` of the forms that pass all validation rules."""
    validated = validate_forms(
        forms, vendors, CodeLists.load(code_lists, *ENFORCED_LISTS)
    )
    return validated.filter(F.col("ok")).select("submission_id", "vendor", "sku")


def with_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate requests and left-join adds to `products`. `vendor` and `sku` are null except on matched adds."""
    request_columns = (
        "event_id",
        "session_id",
        "event_at",
        F.coalesce("action_name", F.lit("")).alias("action"),
    )
    has_form = (
        F.col("action_name").eqNullSafe("add") & F.col("submission_id").isNotNull()
    )
    adds = events.filter(has_form).select(*request_columns, "submission_id").distinct()
    others = events.filter(~has_form).select(*request_columns).distinct()
    return others.unionByName(
        adds.join(products, "submission_id", "left"), allowMissingColumns=True
    )


def _track_batches(requests: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the session state before each request: `has_export`, `has_products`, `batch_no` and the batch's `opener`.

    Generate and reset requests split a session into segments that start with an empty batch. Before a segment's first
    download, the batch has products if any were added, so only `has_export` is unknown. After it there is no export,
    so only `has_products` is unknown. The unknown state is therefore always a single bit. Every request preserves,
    sets or toggles that bit, so it equals the last value set plus the number of toggles since, modulo two.
    """
    is_generate, is_download, is_reset = (
        F.col("action") == action for action in ("generate", "download", "reset")
    )
    is_valid_add = F.col("vendor").isNotNull()
    is_state = F.col("stage") == _STATE
    starts_segment = is_generate | is_reset | is_state
    with_flags = timeline.before(
        requests,
        last_download=nearest_non_null_aggregator(
            F.when(is_download, True).when(starts_segment, False)
        ),
        last_add=nearest_non_null_aggregator(
            F.when(is_valid_add, True).when(starts_segment, False)
        ),
    )

    after_download = F.col("last_download").eqNullSafe(True)
    after_add = F.col("last_add").eqNullSafe(True)
    with_flips = timeline.before(
        with_flags, flips=total((is_download & ~after_download & after_add).cast("int"))
    )
    assigned_bit = (
        F.when(is_state, F.col("export_pending").cast("int"))
        .when(is_reset | (is_download & ~after_download & ~after_add), 0)
        .when(
            (is_generate & ~after_download & after_add)
            | (is_valid_add & after_download),
            1,
        )
    )
    state_bit = F.pmod(F.col("flips") + F.coalesce("last_set", F.lit(0)), F.lit(2)) == 1
    with_state = timeline.before(
        with_flips, last_set=nearest_non_null_aggregator(assigned_bit - F.col("flips"))
    ).withColumns(
        {
            "has_export": ~after_download & state_bit,
            "has_products": F.when(after_download, state_bit).otherwise(after_add),
        }
    )

    clears_batch = is_generate | is_reset | (is_download & F.col("has_export"))
    return timeline.before(
        with_state.withColumn("closes_batch", F.col("has_products") & clears_batch),
        closed=total(
            F.when(is_state, F.col("open_batch_no") - 1).otherwise(
                F.col("closes_batch").cast("int")
            )
        ),
        opener=nearest_non_null_aggregator(
            F.when(
                is_valid_add & ~F.col("has_products"), F.struct("event_id", "vendor")
            )
        ),
    ).withColumn("batch_no", (F.col("closed") + 1).cast("int"))


def replay_requests(
    requests: DataFrame,
    states: DataFrame | None = None,
    open_products: DataFrame | None = None,
) -> DataFrame:
    """Add each request's `outcome`, `batch_no` and `closes_batch`, and the session state after the request.

    The state columns are `batch_size`, `export_pending` and `opened_by`, the request that added the first product to
    a batch that is still open. `requests` comes from `with_products` and should be materialized. To resume earlier
    sessions, pass their states from `get_latest_session_states` and the accepted requests of their open batches.
    """
    history = requests.withColumns(
        {
            "stage": F.lit(_NEW),
            "open_batch_no": F.lit(None).cast("int"),
            "export_pending": F.lit(False),
        }
    )
    if states is not None:
        states = states.select(
            "session_id", "open_batch_no", "export_pending"
        ).withColumns(
            {"stage": F.lit(_STATE), "event_id": F.lit(0), "action": F.lit("")}
        )
        open_products = open_products.select(
            "session_id", "event_id", "vendor", "sku"
        ).withColumns({"stage": F.lit(_HELD), "action": F.lit("add")})
        history = history.unionByName(states, allowMissingColumns=True).unionByName(
            open_products, allowMissingColumns=True
        )

    sessions = Groups.of(history, "session_id")
    is_vendor_mismatch = F.col("has_products") & (
        F.col("vendor") != F.col("opener.vendor")
    )
    tracked = sessions.in_order(history, _ORDER, _track_batches).withColumns(
        {
            "claimed_sku": F.when(is_vendor_mismatch, None).otherwise(F.col("sku")),
            "opened_by": F.when(
                F.col("has_products"), F.col("opener.event_id")
            ).otherwise(F.col("event_id")),
        }
    )
    sku_groups = sessions.refined(tracked, "batch_no", "claimed_sku")
    with_first_claim = sku_groups.with_totals(
        tracked, first_claim=F.min(F.struct(*_ORDER))
    )

    action = F.col("action")
    outcome = F.col("outcome")
    add_outcome = (
        F.when(F.col("vendor").isNull(), "invalid")
        .when(F.col("claimed_sku").isNull(), "vendor_mismatch")
        .when(F.col("first_claim") != F.struct(*_ORDER), "duplicate_sku")
        .otherwise("accepted")
    )
    outcomes = with_first_claim.withColumn(
        "outcome",
        F.when(action == "add", add_outcome)
        .when(
            action == "generate",
            F.when(F.col("has_products"), "exported").otherwise("empty_batch"),
        )
        .when(
            action == "download",
            F.when(F.col("has_export"), "downloaded").otherwise("no_export"),
        )
        .when(action == "reset", "reset")
        .otherwise("unknown_action"),
    ).select(
        *requests.columns,
        "stage",
        "batch_no",
        "closes_batch",
        "has_export",
        "opened_by",
        "outcome",
    )

    size_increment = (outcome == "accepted").cast("int")
    with_counts = sessions.refined(outcomes, "batch_no").in_order(
        outcomes,
        _ORDER,
        lambda df, timeline: timeline.before(df, products=total(size_increment)),
    )
    batch_size = F.when(F.col("closes_batch"), 0).otherwise(
        F.col("products") + size_increment
    )
    keeps_export = F.col("has_export") & ~outcome.isin("downloaded", "reset")
    return with_counts.filter(F.col("stage") == _NEW).select(
        *requests.columns,
        "outcome",
        "batch_no",
        "closes_batch",
        batch_size.alias("batch_size"),
        ((outcome == "exported") | keeps_export).alias("export_pending"),
        F.when(batch_size > 0, F.col("opened_by")).alias("opened_by"),
    )


def get_latest_session_states(replayed: DataFrame) -> DataFrame:
    """Return each session's state after its last request."""
    return replayed.groupBy("session_id").agg(
        F.max(F.col("batch_no") + F.col("closes_batch").cast("int")).alias(
            "open_batch_no"
        ),
        F.max_by("export_pending", "event_id").alias("export_pending"),
        F.max_by("opened_by", "event_id").alias("opened_by"),
    )


def replay_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the `outcomes` of all session requests, each with its batch number and resulting batch size."""
    events = spark.read.schema(schemas.SESSION_EVENTS).parquet(
        f"{source}/session_events.parquet"
    )
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )

    with scratch_space(), new_run(spark, output) as run_dir:
        requests = materialize(
            with_products(events, get_valid_products(forms, vendors, code_lists))
        )
        outcomes = replay_requests(requests).select(*OUTCOME_COLUMNS)
        outcomes.write.parquet(f"{run_dir}/outcomes")
    return spark.read.schema(outcomes.schema).parquet(f"{run_dir}/outcomes")


def session_batch_fates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return `batch_fates`: the status (exported, discarded or open) of each batch that ever had products."""
    events = spark.read.schema(schemas.SESSION_EVENTS).parquet(
        f"{source}/session_events.parquet"
    )
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )

    # A successful download consumes the previous batch's export, so it is attributed to that batch as well.
    outcome = F.col("outcome")
    batch_no = F.col("batch_no")
    batch_offsets = F.when(outcome == "downloaded", F.lit([0, 1])).otherwise(F.lit([0]))
    closes_batch = F.col("closes_batch") & (F.col("back") == 0)
    final_status = F.when(outcome == "downloaded", "lost_on_download").otherwise(
        outcome
    )

    with scratch_space(), new_run(spark, output) as run_dir:
        requests = materialize(
            with_products(events, get_valid_products(forms, vendors, code_lists))
        )
        (
            replay_requests(requests)
            .withColumn("back", F.explode(batch_offsets))
            .groupBy("session_id", (batch_no - F.col("back")).alias("batch_no"))
            .agg(
                F.max(F.when(outcome == "accepted", F.col("vendor"))).alias("vendor"),
                F.count_if(outcome == "accepted").alias("products"),
                F.count_if(
                    outcome.isin("invalid", "vendor_mismatch", "duplicate_sku")
                ).alias("rejected_adds"),
                F.coalesce(
                    F.max(F.when(closes_batch, final_status)), F.lit("open")
                ).alias("fate"),
                F.max(F.when(closes_batch, F.col("event_id"))).alias("closed_by"),
                F.bool_or(F.col("back") == 1).alias("downloaded"),
            )
            .filter(F.col("products") > 0)
            .write.parquet(f"{run_dir}/batch_fates")
        )
    return spark.read.parquet(f"{run_dir}/batch_fates")

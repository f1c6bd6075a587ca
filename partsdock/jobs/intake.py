"""Product intake: validate forms against their batches, write the eight catalog tables, and report vendor metrics.

A batch contains valid products from a single vendor, unique by SKU, in arrival order. Outcomes are computed on a
narrow projection, and the full forms with their array columns are joined to the result once.

A catalog is a dict mapping sheet name to DataFrame. In addition to its sheet's columns, every table has
`submission_id`, `batch_id`, `pos` and `vendor`, because files have no row order and contain multiple vendors.
"""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import utc_month
from partsdock.groups import Groups, Timeline, nearest_non_null_aggregator, total
from partsdock.jobs.pricing import (
    price_row_count,
    build_price_table,
    build_summary_table,
)
from partsdock.jobs.products import (
    detail_row_count,
    pivot_posted_fields,
    build_item_table,
    build_section_table,
    parse_stored_section,
)
from partsdock.jobs.validation import ENFORCED_LISTS, validate_forms
from partsdock.model import (
    ITEM_VALUE_COLUMNS,
    ITEM_MASTER,
    PRICE_VALUE_COLUMNS,
    PRICING,
    PRODUCT_KEY,
    SECTIONS,
    SHEETS,
)
from partsdock.session import compiled_scans, in_parallel
from partsdock.sources.codes import CodeLists
from partsdock.sources.scratch import (
    MARKS_PER_WORD,
    materialize,
    filter_by_keys,
    scratch_space,
)
from partsdock.sources.store import Store, get_current_run_path, new_run

Catalog = dict[str, DataFrame]

OUTCOMES = ("accepted", "invalid", "vendor_mismatch", "duplicate_sku")
OUTCOME_COLUMNS = (
    "submission_id",
    "batch_id",
    "vendor",
    "sku",
    "outcome",
    "blocked_by",
    "detail_rows",
    "price_rows",
)
QUARANTINE_COLUMNS = (
    "submission_id",
    "batch_id",
    "vendor",
    "sku",
    "outcome",
    "blocked_by",
    "errors",
)
ENTRY_COLUMNS = (
    "submission_id",
    "batch_id",
    "vendor",
    "sku",
    "detail_rows",
    "price_rows",
)

MAX_BROADCAST_IDS = 1_000_000


def lock_batch_vendor(candidates: DataFrame, batches: Groups) -> DataFrame:
    """Add `opener`: the `submission_id` and `vendor` of the batch's first valid product. Existing items sort first."""
    sort_key = F.struct("is_new", "submission_id", "vendor")
    return batches.with_totals(candidates, opener=F.min(F.when(F.col("ok"), sort_key)))


def with_first_sku_submission(candidates: DataFrame, batches: Groups) -> DataFrame:
    """Add `holder`: the first eligible submission for each batch and SKU. Rejected forms do not reserve a SKU."""
    is_eligible = ~F.col("is_new") | (
        F.col("ok") & (F.col("vendor") == F.col("opener.vendor"))
    )
    first_submission = F.min(F.when(is_eligible, F.struct("is_new", "submission_id")))
    return batches.refined(candidates, "sku").with_totals(
        candidates, holder=first_submission
    )


def assign_outcomes(validated: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Add `outcome` and `blocked_by` to validated forms. The first failed check determines the outcome.

    `held` contains the items (`submission_id`, `batch_id`, `vendor`, `sku`) that already exist in the batches.
    `validated` is read more than once and should be materialized.
    """
    candidates = validated.withColumn("is_new", F.lit(True))
    if held is not None:
        existing_items = held.select("submission_id", "batch_id", *PRODUCT_KEY)
        existing_items = existing_items.withColumns(
            {"ok": F.lit(True), "is_new": F.lit(False)}
        )
        candidates = candidates.unionByName(existing_items, allowMissingColumns=True)
    batches = Groups.of(candidates, "batch_id")
    new_forms = with_first_sku_submission(
        lock_batch_vendor(candidates, batches), batches
    ).filter(F.col("is_new"))

    is_invalid = ~F.col("ok")
    is_vendor_mismatch = F.col("vendor") != F.col("opener.vendor")
    is_duplicate = F.col("holder") != F.struct("is_new", "submission_id")
    outcome = (
        F.when(is_invalid, "invalid")
        .when(is_vendor_mismatch, "vendor_mismatch")
        .when(is_duplicate, "duplicate_sku")
    )
    blocked_by = (
        F.when(is_invalid, None)
        .when(is_vendor_mismatch, F.col("opener.submission_id"))
        .when(is_duplicate, F.col("holder.submission_id"))
    )
    return new_forms.select(
        *validated.columns,
        outcome.otherwise("accepted").alias("outcome"),
        blocked_by.alias("blocked_by"),
    )


def build_catalog_from_forms(forms: DataFrame, codes: CodeLists) -> Catalog:
    """Split forms into the eight catalog tables. Each is a projection that reads only the array columns it needs."""
    details = {
        section.sheet_name: build_section_table(forms, section) for section in SECTIONS
    }
    return {
        ITEM_MASTER.name: build_item_table(forms),
        **details,
        PRICING.name: build_price_table(forms, codes),
    }


def build_catalog_from_stored_batches(
    items: DataFrame, prices: DataFrame, details: DataFrame
) -> Catalog:
    """Convert stored batches to the eight catalog tables, deduplicating price and detail rows."""
    items = items.select(
        "submission_id", "batch_id", F.lit(0).alias("pos"), *ITEM_MASTER.columns
    )
    return {
        ITEM_MASTER.name: items.fillna(""),
        **{
            section.sheet_name: parse_stored_section(details, section)
            .drop("stored_at")
            .distinct()
            for section in SECTIONS
        },
        PRICING.name: prices.select(
            "submission_id", "batch_id", "pos", *PRICING.columns
        )
        .fillna("")
        .distinct(),
    }


def _row_counts() -> list[Column]:
    return [
        detail_row_count().alias("detail_rows"),
        price_row_count().alias("price_rows"),
    ]


def _compute_outcomes(validated: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Materialize `validated` so the validation rules run only once, then assign each form's outcome."""
    with compiled_scans(validated.sparkSession):
        validated = materialize(validated)
    is_accepted = F.col("outcome") == "accepted"
    written_counts = (
        F.when(is_accepted, F.col(name)).otherwise(0).alias(name)
        for name in ("detail_rows", "price_rows")
    )
    return assign_outcomes(validated, held).select(*QUARANTINE_COLUMNS, *written_counts)


def _build_accepted_tables(
    forms: DataFrame, outcomes: DataFrame, codes: CodeLists
) -> Catalog:
    """Build the catalog tables and the `summary` table from the accepted forms.

    A small set of IDs is broadcast to each table's scan. For larger sets, a bitmap with one bit per form is broadcast
    instead, which avoids copying the array columns. The join shuffles the forms only if the bitmap also exceeds the
    broadcast limit; in that case it runs once and all tables are projected from the materialized result.
    """
    accepted_ids = outcomes.filter(F.col("outcome") == "accepted").select(
        "submission_id"
    )
    if accepted_ids.count() <= MAX_BROADCAST_IDS:
        accepted = forms.join(F.broadcast(accepted_ids), "submission_id", "left_semi")
    elif forms.count() <= MAX_BROADCAST_IDS * MARKS_PER_WORD:
        accepted = filter_by_keys(forms, accepted_ids)
    else:
        with compiled_scans(forms.sparkSession):
            accepted = materialize(
                forms.join(accepted_ids, "submission_id", "left_semi")
            )
    return build_catalog_from_forms(accepted, codes) | {
        "summary": build_summary_table(accepted, codes)
    }


def _write_catalog(forms: DataFrame, source: str, run_path: str) -> DataFrame:
    spark = forms.sparkSession
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    codes = CodeLists.load(code_lists, *ENFORCED_LISTS)

    outcomes = _compute_outcomes(validate_forms(forms, vendors, codes, *_row_counts()))
    outcomes.write.parquet(f"{run_path}/outcomes")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{run_path}/outcomes")

    tables = _build_accepted_tables(forms, outcomes, codes)
    tables["quarantine"] = outcomes.filter(F.col("outcome") != "accepted").select(
        *QUARANTINE_COLUMNS
    )
    in_parallel(
        spark,
        (
            partial(table.write.parquet, f"{run_path}/{name}")
            for name, table in tables.items()
        ),
    )
    return outcomes.select(*OUTCOME_COLUMNS)


def build_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the eight catalog tables plus the `summary`, `outcomes` and `quarantine` tables from product forms.

    Returns each form's outcome and the number of detail and price rows it produced.
    """
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    with scratch_space(), new_run(spark, output) as run_path:
        return _write_catalog(forms, source, run_path)


def intake_posted_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Pivot raw posted name/value pairs into forms and write the same tables as `build_catalog`."""
    fields = spark.read.schema(schemas.FORM_FIELDS).parquet(
        f"{source}/form_fields.parquet"
    )
    with scratch_space(), new_run(spark, output) as run_path:
        return _write_catalog(
            materialize(pivot_posted_fields(fields)), source, run_path
        )


def store_catalog(
    spark: SparkSession, catalog: str, output: str, stored_at: datetime
) -> None:
    """Convert the output of `build_catalog` to stored batches, a source for exports, price reviews and merges.

    A timezone-naive `stored_at` is treated as UTC.
    """
    tables = {
        sheet.name: spark.read.parquet(
            f"{get_current_run_path(spark, catalog)}/{sheet.name}"
        )
        for sheet in SHEETS
    }
    stored_at_col = F.lit(stored_at.replace(tzinfo=stored_at.tzinfo or UTC)).alias(
        "stored_at"
    )
    common_cols = ("submission_id", "batch_id", stored_at_col, *PRODUCT_KEY)
    prices = tables[PRICING.name].select(
        *common_cols, "pos", *PRICE_VALUE_COLUMNS, F.lit("").alias("net_price")
    )
    details = (
        tables[section.sheet_name].select(
            *common_cols,
            F.lit(section.sheet_name).alias("sheet"),
            "pos",
            F.array(*section.columns).alias("cells"),
        )
        for section in SECTIONS
    )
    with new_run(spark, output) as run_path:
        tables[ITEM_MASTER.name].select(
            *common_cols, *ITEM_VALUE_COLUMNS
        ).write.parquet(f"{run_path}/stored_items.parquet")
        prices.write.parquet(f"{run_path}/stored_prices.parquet")
        reduce(DataFrame.unionByName, details).write.parquet(
            f"{run_path}/stored_details.parquet"
        )


def _stored_lines(prices: DataFrame, details: DataFrame) -> DataFrame:
    """Return the distinct keys of stored price and detail rows, with 0/1 `price_rows` and `detail_rows` indicators."""
    key_cols = ("batch_id", "submission_id", "pos")
    lines = (
        details.select(*key_cols, "sheet")
        .unionByName(prices.select(*key_cols), allowMissingColumns=True)
        .distinct()
    )
    is_price = F.col("sheet").isNull()
    return lines.withColumns(
        {"price_rows": is_price.cast("long"), "detail_rows": (~is_price).cast("long")}
    )


def _copy_stored_batches(spark: SparkSession, source: str, store: Store) -> None:
    items = spark.read.schema(schemas.STORED_ITEMS).parquet(
        f"{source}/stored_items.parquet"
    )
    prices = spark.read.schema(schemas.STORED_PRICES).parquet(
        f"{source}/stored_prices.parquet"
    )
    details = spark.read.schema(schemas.STORED_DETAILS).parquet(
        f"{source}/stored_details.parquet"
    )

    counts = (
        _stored_lines(prices, details)
        .groupBy("submission_id")
        .agg(
            F.sum("detail_rows").alias("detail_rows"),
            F.sum("price_rows").alias("price_rows"),
        )
    )
    # The original forms are unavailable for stored items, so derive the summary from the labels in their price rows.
    labels = F.array_join(
        F.sort_array(F.collect_set(F.coalesce("pricing_method", F.lit("")))), ", "
    )
    pricing_methods = prices.groupBy("submission_id").agg(
        labels.alias("pricing_methods")
    )
    products = items.select("submission_id", "batch_id", *PRODUCT_KEY, "product_status")

    tables = build_catalog_from_stored_batches(items, prices, details)
    tables["entries"] = (
        products.join(counts, "submission_id", "left").select(*ENTRY_COLUMNS).fillna(0)
    )
    tables["summary"] = products.join(pricing_methods, "submission_id", "left").fillna(
        ""
    )
    tables = {
        name: table.withColumn("arrival", F.lit(0)) for name, table in tables.items()
    }
    with store.commit() as commit:
        in_parallel(
            spark,
            (partial(commit.append, name, table) for name, table in tables.items()),
        )


def append_to_batch(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append forms to a copy of the stored batches, enforcing each batch's vendor and SKU uniqueness.

    `entries` and `summary` list all items. In every table, `arrival` is 0 for stored rows and increases with each run.
    Forms appended or quarantined by a previous run are skipped. Returns all items, numbered within each batch.
    """
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    codes = CodeLists.load(code_lists, *ENFORCED_LISTS)
    store = Store(spark, output)
    if "entries" not in store:
        _copy_stored_batches(spark, source, store)

    with scratch_space():
        validated = validate_forms(forms, vendors, codes, *_row_counts())
        if "quarantine" in store:
            validated = validated.join(
                store["entries"].filter(F.col("arrival") > 0),
                "submission_id",
                "left_anti",
            )
            validated = validated.join(
                store["quarantine"], "submission_id", "left_anti"
            )
        outcomes = materialize(_compute_outcomes(validated, held=store["entries"]))

        tables = _build_accepted_tables(forms, outcomes, codes)
        tables["entries"] = outcomes.filter(F.col("outcome") == "accepted").select(
            *ENTRY_COLUMNS
        )
        tables = {
            name: table.withColumn("arrival", F.lit(store.version))
            for name, table in tables.items()
        }
        tables["quarantine"] = outcomes.filter(F.col("outcome") != "accepted").select(
            *QUARANTINE_COLUMNS
        )
        with store.commit() as commit:
            in_parallel(
                spark,
                (partial(commit.append, name, table) for name, table in tables.items()),
            )

        entries = store["entries"]
        numbered_entries = Groups.of(entries, "batch_id").in_order(
            entries,
            ["arrival", "submission_id"],
            lambda df, timeline: timeline.before(df, earlier=total(F.lit(1))),
        )
        report = numbered_entries.select(
            F.when(F.col("arrival") == 0, "stored").otherwise("new").alias("origin"),
            "submission_id",
            "batch_id",
            (F.col("earlier") + 1).alias("entry_no"),
            *PRODUCT_KEY,
            "detail_rows",
            "price_rows",
        )
        return materialize(report, keep=True)


def exportable_batches(spark: SparkSession, source: str) -> DataFrame:
    """Report each stored batch's row counts and whether it has prices to export.

    Also counts the unpriced items and orphan rows left by partial writes.
    """
    items = spark.read.schema(schemas.STORED_ITEMS).parquet(
        f"{source}/stored_items.parquet"
    )
    prices = spark.read.schema(schemas.STORED_PRICES).parquet(
        f"{source}/stored_prices.parquet"
    )
    details = spark.read.schema(schemas.STORED_DETAILS).parquet(
        f"{source}/stored_details.parquet"
    )

    item_rows = F.col("item_rows")
    price_rows = F.col("price_rows")
    detail_rows = F.col("detail_rows")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("item_rows", "price_rows", "detail_rows")
    ]
    return (
        items.select("batch_id", "submission_id", F.lit(1).alias("item_rows"))
        .unionByName(_stored_lines(prices, details), allowMissingColumns=True)
        .fillna(0)
        .groupBy("batch_id", "submission_id")
        .agg(*sum_exprs)
        .groupBy("batch_id")
        .agg(
            *sum_exprs,
            (F.sum(price_rows) > 0).alias("exportable"),
            F.sum(F.when(price_rows == 0, item_rows).otherwise(0)).alias(
                "unpriced_items"
            ),
            F.sum(F.when(item_rows == 0, price_rows + detail_rows).otherwise(0)).alias(
                "orphan_rows"
            ),
        )
    )


def vendor_intake_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Count outcomes by vendor and month, by vendor, and overall. Unregistered vendors are grouped as '(unlisted)'."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    validated = validate_forms(
        forms, vendors, CodeLists.load(code_lists, *ENFORCED_LISTS), "submitted_at"
    ).drop("errors")

    metrics = {
        "forms": F.count("*"),
        **{outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES},
        "accepted_products": F.count_distinct(
            F.when(F.col("outcome") == "accepted", F.col("sku"))
        ),
    }
    with scratch_space():
        by_vendor = materialize(
            assign_outcomes(materialize(validated))
            .join(vendors, "vendor", "left")
            .withColumn(
                "vendor",
                F.when(F.col("feed_type").isNull(), "(unlisted)").otherwise(
                    F.col("vendor")
                ),
            )
            .withColumn("intake_month", utc_month("submitted_at"))
            .groupingSets(
                [["vendor", "intake_month"], ["vendor"]], "vendor", "intake_month"
            )
            .agg(*(metric.alias(name) for name, metric in metrics.items())),
            keep=True,
        )

    # An accepted product belongs to one registered vendor, so even the distinct counts are additive across vendors.
    is_subtotal = F.col("intake_month").isNull()
    overall = by_vendor.filter(is_subtotal).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics)
    )
    return by_vendor.unionByName(overall, allowMissingColumns=True).select(
        F.when(F.col("vendor").isNull(), "all")
        .when(is_subtotal, "vendor")
        .otherwise("month")
        .alias("grain"),
        "*",
        F.try_divide("accepted", "forms").alias("acceptance_rate"),
    )


def resubmission_recovery(spark: SparkSession, source: str) -> DataFrame:
    """For each invalid form, return the product's next valid form, the failure count in between and the wait time."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    seconds = F.unix_seconds("submitted_at").alias("seconds")
    validated = validate_forms(
        forms, vendors, CodeLists.load(code_lists, *ENFORCED_LISTS), seconds
    ).drop("errors")

    def with_next_valid_form(df: DataFrame, timeline: Timeline) -> DataFrame:
        with_counts = timeline.after(df, following=total(F.lit(1)))
        valid_form = F.when(
            F.col("ok"), F.struct("submission_id", "seconds", "following")
        )
        return timeline.after(with_counts, fix=nearest_non_null_aggregator(valid_form))

    with scratch_space():
        keyed_forms = materialize(
            validated.filter((F.col("vendor") != "") & (F.col("sku") != ""))
        )
        forms_with_fix = Groups.of(keyed_forms, *PRODUCT_KEY).in_order(
            keyed_forms, ["submission_id"], with_next_valid_form
        )
        report = forms_with_fix.filter(~F.col("ok")).select(
            "submission_id",
            *PRODUCT_KEY,
            F.col("fix.submission_id").alias("fixed_by"),
            (F.col("following") - F.col("fix.following") - 1).alias("failed_between"),
            (F.col("fix.seconds") - F.col("seconds")).alias("wait_seconds"),
        )
        return materialize(report, keep=True)

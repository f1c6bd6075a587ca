"""Build the current item, price and detail records across all batches, and run cross-batch data quality checks."""

import string
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import matches, trimmed
from partsdock.groups import Groups, Timeline, nearest_non_null_aggregator, total
from partsdock.jobs.intake import assign_outcomes
from partsdock.jobs.products import parse_stored_cells
from partsdock.jobs.validation import ENFORCED_LISTS, validate_forms
from partsdock.model import (
    ITEM_VALUE_COLUMNS,
    ITEM_FIELDS,
    PRICE_VALUE_COLUMNS,
    PRICE_LINE_KEY,
    PRODUCT_KEY,
    SECTIONS,
    Section,
)
from partsdock.session import in_parallel
from partsdock.sources.codes import CodeLists
from partsdock.sources.scratch import materialize, scratch_space
from partsdock.sources.store import Store, new_run

# Change types for add, modify and delete. An empty change type is treated as a modification.
CHANGE_TYPES = ("A", "M", "D", "")

# On ENTRY_SHEETS a row changes one named entry. On REPLACED_SHEETS a submission replaces all of a product's rows.
ENTRY_SHEETS = ("Descriptions", "Extended_Info", "Attributes")
REPLACED_SHEETS = ("Part_Interchange", "Packages", "Digital_Assets")


def current_items(
    items: DataFrame, value_cols: Sequence[str] = ITEM_VALUE_COLUMNS
) -> DataFrame:
    """Return `value_cols` from each product's latest version by `submission_id`, using map-side aggregation."""
    latest = F.max_by(F.struct("submission_id", *value_cols), "submission_id").alias(
        "newest"
    )
    return (
        items.fillna("")
        .groupBy(*PRODUCT_KEY)
        .agg(latest)
        .select(*PRODUCT_KEY, "newest.*")
    )


def merge_item_master(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert accepted forms into `items`, seeded from the stored items, and record the merge actions in `actions`.

    Returns the full item master with this run's `merge_action` for each product.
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
    store = Store(spark, output)
    key = list(PRODUCT_KEY)
    if "items" not in store:
        items = spark.read.schema(schemas.STORED_ITEMS).parquet(
            f"{source}/stored_items.parquet"
        )
        with store.commit() as commit:
            commit.upsert("items", current_items(items), key)

    value_cols = [
        trimmed(field).alias(column)
        for field, column, _ in ITEM_FIELDS
        if column in ITEM_VALUE_COLUMNS
    ]
    action = F.when(F.col("old").isNull(), "inserted").when(
        F.col("old") == F.struct(*ITEM_VALUE_COLUMNS), "unchanged"
    )
    with scratch_space(), store.commit() as commit:
        validated = materialize(
            validate_forms(
                forms, vendors, CodeLists.load(code_lists, *ENFORCED_LISTS), *value_cols
            )
        )
        actions = commit.replace(
            "actions",
            current_items(
                assign_outcomes(validated).filter(F.col("outcome") == "accepted")
            )
            .join(
                store["items"].select(*key, F.struct(*ITEM_VALUE_COLUMNS).alias("old")),
                key,
                "left",
            )
            .withColumn("merge_action", action.otherwise("updated"))
            .drop("old"),
        )
        commit.upsert("items", actions.drop("merge_action"), key)

    merged = (
        store["items"]
        .join(actions.select(*key, "merge_action"), key, "left")
        .fillna({"merge_action": "kept"})
    )
    return merged.select(*key, "merge_action", "submission_id", *ITEM_VALUE_COLUMNS)


def _merge_changes(
    changes: DataFrame,
    store: Store,
    key: Sequence[str],
    dedup_key: Sequence[str],
    required_col: str,
) -> DataFrame:
    """Merge add, modify and delete records into `lines` by `key`, and return the lines that are not deleted.

    The latest change by `submission_id` and `pos` determines each line, so changes may arrive out of order across runs.
    Deleted lines are kept as tombstones so a late-arriving older change can't restore them. `seen` tracks each row's
    `dedup_key` to avoid double counting. Rows with an unknown change type or empty `required_col` go to `quarantine`.
    """
    unseen = changes.distinct()
    if "seen" in store:
        unseen = unseen.join(store["seen"], list(dedup_key), "left_anti")
    is_unknown = ~F.col("change_type").isin(*CHANGE_TYPES)
    reason = F.when(is_unknown, "unknown_change_type").when(
        F.col(required_col) == "", f"no_{required_col}"
    )
    payload = F.struct(*(column for column in changes.columns if column not in key))

    with scratch_space(), store.commit() as commit:
        unseen = materialize(unseen.select(*changes.columns, reason.alias("reason")))
        history = unseen.filter(F.col("reason").isNull()).select(
            *changes.columns, F.lit(1).cast("long").alias("changes")
        )
        if "lines" in store:
            history = history.unionByName(store.matching("lines", history.select(*key)))
        lines = (
            history.groupBy(*key)
            .agg(
                F.max_by(payload, F.struct("submission_id", "pos")).alias("last"),
                F.sum("changes").alias("changes"),
            )
            .select(*key, "last.*", "changes")
        )
        writes = (
            partial(commit.upsert, "lines", lines, key),
            partial(commit.append, "seen", unseen.select(*dedup_key)),
            partial(
                commit.append, "quarantine", unseen.filter(F.col("reason").isNotNull())
            ),
        )
        in_parallel(store.spark, writes)
    return store["lines"].filter(F.col("change_type") != "D").drop("change_type")


def apply_price_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the add, modify and delete records in the stored prices, and return the current price list."""
    prices = spark.read.schema(schemas.STORED_PRICES).parquet(
        f"{source}/stored_prices.parquet"
    )
    dedup_key = ["submission_id", "pos"]
    value_cols = [
        "pricing_amount",
        "core_cost",
        "effective_date",
        "start_date",
        "end_date",
    ]
    changes = prices.select(
        *PRICE_LINE_KEY,
        *dedup_key,
        *value_cols,
        F.col("pricing_change_type").alias("change_type"),
    )
    return _merge_changes(
        changes.fillna(""),
        Store(spark, output),
        PRICE_LINE_KEY,
        dedup_key,
        "pricing_method",
    )


def apply_detail_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the stored changes to descriptions, extended info and attributes, and return their current entries."""
    details = spark.read.schema(schemas.STORED_DETAILS).parquet(
        f"{source}/stored_details.parquet"
    )
    cells = (
        F.get("cells", i).alias(name)
        for i, name in enumerate(("change_type", "entry_name", "entry_value"))
    )
    entries = details.filter(F.col("sheet").isin(*ENTRY_SHEETS))
    changes = entries.select(
        *PRODUCT_KEY, "sheet", *cells, "submission_id", "pos"
    ).fillna("")
    key = [*PRODUCT_KEY, "sheet", "entry_name"]
    dedup_key = ["submission_id", "sheet", "pos"]
    return _merge_changes(
        changes, Store(spark, output), key, dedup_key, "entry_name"
    ).drop("pos", "changes")


def publish_current_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the current catalog to `products` as JSON lines, one nested document per product.

    Each document holds the latest item, its details and prices with all changes applied, and the latest
    cross-references, packages and media. Rows with no matching item go to `quarantine/details` and `quarantine/prices`.
    Returns each document's title, main image and array sizes, read back from the output.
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

    # Spark applies the window group limit before the shuffle, so products with many versions don't cause skew.
    key = list(PRODUCT_KEY)
    sheet = F.col("sheet")
    latest_first = [F.desc("submission_id"), F.desc("pos")]
    change_type, entry_name = (
        F.coalesce(F.get("cells", i), F.lit("")) for i in range(2)
    )
    latest_entries = (
        details.filter(
            sheet.isin(*ENTRY_SHEETS)
            & change_type.isin(*CHANGE_TYPES)
            & (entry_name != "")
        )
        .withColumn(
            "age",
            F.row_number().over(
                Window.partitionBy(*key, sheet, entry_name).orderBy(*latest_first)
            ),
        )
        .filter(F.col("age") == 1)
    )
    latest_snapshots = (
        details.filter(sheet.isin(*REPLACED_SHEETS))
        .withColumn(
            "age",
            F.rank().over(
                Window.partitionBy(*key, sheet).orderBy(F.desc("submission_id"))
            ),
        )
        .filter(F.col("age") == 1)
    )
    current_details = (
        latest_entries.unionByName(latest_snapshots)
        .filter(change_type != "D")
        .groupBy(*key)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("sheet", "submission_id", "pos", "cells"))
            ).alias("details")
        )
    )
    current_prices = (
        prices.fillna("")
        .filter(
            F.col("pricing_change_type").isin(*CHANGE_TYPES)
            & (F.col("pricing_method") != "")
        )
        .withColumn(
            "age",
            F.row_number().over(
                Window.partitionBy(*PRICE_LINE_KEY).orderBy(*latest_first)
            ),
        )
        .filter((F.col("age") == 1) & (F.col("pricing_change_type") != "D"))
        .groupBy(*key)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("submission_id", "pos", *PRICE_VALUE_COLUMNS))
            ).alias("prices")
        )
    )

    def build_section_array(section: Section) -> Column:
        def parse_row(row: Column) -> Column:
            position_cols = (row[name].alias(name) for name in ("submission_id", "pos"))
            return F.struct(*position_cols, *parse_stored_cells(row["cells"], section))

        section_rows = F.filter(
            F.coalesce("details", F.array()),
            lambda row: row["sheet"] == section.sheet_name,
        )
        return F.transform(section_rows, parse_row)

    array_cols = {
        section.sheet_name.lower(): build_section_array(section) for section in SECTIONS
    }
    array_cols["prices"] = F.coalesce("prices", F.array())
    with scratch_space(), new_run(spark, output) as run_dir:
        products = materialize(current_items(items))
        documents = (
            products.join(current_details, key, "left")
            .join(current_prices, key, "left")
            .select(
                *products.columns,
                *(column.alias(name) for name, column in array_cols.items()),
            )
        )
        documents.write.json(f"{run_dir}/products")
        details.join(products, key, "left_anti").distinct().write.parquet(
            f"{run_dir}/quarantine/details"
        )
        prices.join(products, key, "left_anti").distinct().write.parquet(
            f"{run_dir}/quarantine/prices"
        )

    titles = F.filter("descriptions", lambda entry: entry["description_code"] == "DES")
    main_images = F.filter(
        "digital_assets", lambda entry: entry["media_type"] == "MainImage"
    )
    return spark.read.json(
        f"{run_dir}/products", documents.schema, mode="FAILFAST"
    ).select(
        *key,
        "submission_id",
        "product_status",
        F.get(titles, 0)["description_value"].alias("title"),
        F.get(main_images, 0)["file_name"].alias("main_image"),
        *(F.size(name).cast("long").alias(name) for name in array_cols),
    )


def item_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Collapse each product's consecutive equal statuses, ordered by `stored_at`, into SCD Type 2 validity periods."""
    items = spark.read.schema(schemas.STORED_ITEMS).parquet(
        f"{source}/stored_items.parquet"
    )
    status, one = F.col("product_status"), F.lit(1)

    def find_period_starts(versions: DataFrame, timeline: Timeline) -> DataFrame:
        counted = timeline.before(
            timeline.after(versions, following=total(one)),
            previous=nearest_non_null_aggregator(status),
        )
        period_starts = timeline.before(
            counted.filter(~status.eqNullSafe(F.col("previous"))),
            earlier_runs=total(one),
        )
        return timeline.after(
            period_starts,
            next_run=nearest_non_null_aggregator(F.struct("stored_at", "following")),
        )

    versions = items.filter(status != "").select(
        *PRODUCT_KEY, status, "stored_at", "submission_id"
    )
    periods = Groups.of(versions, *PRODUCT_KEY).in_order(
        versions, ["stored_at", "submission_id"], find_period_starts
    )
    return periods.select(
        *PRODUCT_KEY,
        (F.col("earlier_runs") + 1).cast("int").alias("version_no"),
        status,
        F.col("stored_at").alias("valid_from"),
        F.col("next_run.stored_at").alias("valid_to"),
        (F.col("following") - F.coalesce("next_run.following", F.lit(-1))).alias(
            "submissions"
        ),
    )


def _current_barcodes(items: DataFrame) -> DataFrame:
    barcodes = current_items(items, ["barcode_number"]).filter(
        matches("barcode_number", "[0-9]{12}|[0-9]{14}")
    )
    return barcodes.select(
        *PRODUCT_KEY, F.lpad("barcode_number", 14, "0").alias("gtin")
    )


def barcode_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return current products with duplicate barcodes, compared after padding to a 14-digit GTIN."""
    items = spark.read.schema(schemas.STORED_ITEMS).parquet(
        f"{source}/stored_items.parquet"
    )
    products = _current_barcodes(items)
    duplicates = (
        products.groupBy("gtin")
        .agg(
            F.count("*").alias("product_count"),
            F.count_distinct("vendor").alias("vendor_count"),
        )
        .filter(F.col("product_count") > 1)
    )
    return products.join(duplicates.hint("rebalance"), "gtin").select(
        *PRODUCT_KEY, "gtin", "product_count", "vendor_count"
    )


def wrong_check_digits(spark: SparkSession, source: str) -> DataFrame:
    """Return current products whose barcode has an invalid GS1 check digit. Validation only checks the length."""
    items = spark.read.schema(schemas.STORED_ITEMS).parquet(
        f"{source}/stored_items.parquet"
    )
    *data_digits, last_digit = (
        F.ascii(F.substring("gtin", position, 1)) - ord("0")
        for position in range(1, 15)
    )
    check_digit = F.pmod(
        -(3 * sum(data_digits[::2]) + sum(data_digits[1::2])), F.lit(10)
    )
    return (
        _current_barcodes(items)
        .withColumn("check_digit", check_digit)
        .filter(last_digit != F.col("check_digit"))
    )


def sku_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Return each vendor's SKUs that differ only in case, spaces or punctuation, with the most frequent spelling."""
    items = spark.read.schema(schemas.STORED_ITEMS).parquet(
        f"{source}/stored_items.parquet"
    )
    spellings = (
        items.groupBy(*PRODUCT_KEY)
        .agg(F.count("*").alias("submissions"))
        .withColumn(
            "sku_key",
            F.translate(
                "sku", f"{string.ascii_lowercase} -._/", string.ascii_uppercase
            ),
        )
        .filter(F.col("sku_key") != "")
    )
    most_frequent_sku = F.min_by("sku", F.struct(-F.col("submissions"), "sku"))
    variant_groups = (
        spellings.groupBy("vendor", "sku_key")
        .agg(F.count("*").alias("spellings"), most_frequent_sku.alias("preferred_sku"))
        .filter(F.col("spellings") > 1)
    )
    variants = spellings.join(variant_groups.hint("rebalance"), ["vendor", "sku_key"])
    return variants.select(
        *PRODUCT_KEY, "sku_key", "submissions", "spellings", "preferred_sku"
    )

"""Catalog export jobs: Parquet and CSV tables, a typed price table and Excel workbooks.

Workbooks created in the same second share a file name, so each gets its own directory under `OUTPUT/workbooks`.
Workbooks are written atomically, and a rerun overwrites them.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import path_time, proper_date, to_money, trimmed
from partsdock.jobs.intake import (
    build_catalog_from_forms,
    build_catalog_from_stored_batches,
)
from partsdock.jobs.sessions import replay_requests, get_valid_products, with_products
from partsdock.model import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    EHC_FEES,
    ITEM_MASTER,
    PRICING,
    SHEET_NUMBERS,
    SHEETS,
    Sheet,
)
from partsdock.session import in_parallel
from partsdock.sources.codes import CodeLists
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
    new_work_folder,
)
from partsdock.sources.store import new_run
from partsdock.sources.workbooks import MAX_DATA_ROWS, digest_workbooks, write_workbooks

# The CSV options let any text round-trip, including whitespace, quotes and all line endings.
# Multiline CSV files are not splittable on read, so the number of records per file is capped.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "1000000",
        "mode": "FAILFAST",
    },
}
FILE_FORMATS = tuple(FORMAT_OPTIONS)


def export_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    formats: Sequence[str] = FILE_FORMATS,
) -> DataFrame:
    """Export all stored batches as eight tables per format (e.g. `csv/Pricing`), with sheet headers as column names.

    Returns row, non-empty cell and character counts per format, sheet and batch, computed from the written files.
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
    catalog = build_catalog_from_stored_batches(items, prices, details)
    exported_dfs = []

    def export_sheet(sheet: Sheet, run_dir: str) -> None:
        headers = list(sheet.headers.values())
        key_columns = ["batch_id", "submission_id", "pos"]
        df = (
            catalog[sheet.name]
            .select(*sheet.columns, *key_columns)
            .toDF(*headers, *key_columns)
        )
        schema = df.schema
        non_empty_cells = F.array_remove(F.array_compact(F.array(*headers)), "").alias(
            "cells"
        )
        # Write Parquet first and derive the CSV from it, so deduplication runs only once.
        for file_format in sorted(formats, key=FILE_FORMATS.index):
            path = f"{run_dir}/{file_format}/{sheet.name}"
            df.write.options(**FORMAT_OPTIONS[file_format]).save(path, file_format)
            df = spark.read.options(**FORMAT_OPTIONS[file_format]).load(
                path, file_format, schema
            )
            labels = F.lit(file_format).alias("file_format"), F.lit(sheet.name).alias(
                "sheet"
            )
            exported_dfs.append(df.select(*labels, "batch_id", non_empty_cells))

    with new_run(spark, output) as run_dir:
        in_parallel(spark, (partial(export_sheet, sheet, run_dir) for sheet in SHEETS))
    return (
        reduce(DataFrame.unionByName, exported_dfs)
        .groupBy("file_format", "sheet", "batch_id")
        .agg(
            F.count("*").alias("data_rows"),
            F.sum(F.size("cells")).alias("filled_cells"),
            F.sum(F.length(F.array_join("cells", ""))).alias("total_length"),
        )
    )


def cast_prices(prices: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate Pricing rows and cast their decimal and date columns. `lost` lists the values that failed to cast."""
    converters = dict.fromkeys((*AMOUNT_COLUMNS, *EHC_FEES), to_money) | dict.fromkeys(
        DATE_COLUMNS, proper_date
    )
    raw = {name: F.col(f"{name}_text") for name in converters}
    cast_failures = (
        F.when(
            F.col(name).isNull() & (text != ""),
            F.struct(F.lit(name).alias("column_name"), text.alias("value")),
        )
        for name, text in raw.items()
    )
    return (
        prices.select(*key_columns, *PRICING.columns)
        .withColumns({f"{name}_text": trimmed(name) for name in converters})
        .drop(*converters)
        .distinct()
        .withColumns(
            {
                name: F.when(raw[name] != "", convert(raw[name]))
                for name, convert in converters.items()
            }
        )
        .select(
            *key_columns,
            *PRICING.columns,
            F.array_compact(F.array(*cast_failures)).alias("lost"),
        )
    )


def export_typed_prices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write stored prices with decimal and date types to `prices`, and cast failures to `lost_values`.

    Returns each row's amounts and dates, and how many of those failed to cast.
    """
    prices = spark.read.schema(schemas.STORED_PRICES).parquet(
        f"{source}/stored_prices.parquet"
    )
    with new_run(spark, output) as run_dir:
        cast_prices(prices, ["submission_id", "batch_id", "pos"]).write.parquet(
            f"{run_dir}/prices"
        )
        typed_prices = spark.read.parquet(f"{run_dir}/prices")
        typed_prices.select("submission_id", "pos", F.inline("lost")).write.parquet(
            f"{run_dir}/lost_values"
        )

    report_columns = [*AMOUNT_COLUMNS, *DATE_COLUMNS]
    cast_failure_count = F.size(
        F.array_intersect("lost.column_name", F.lit(report_columns))
    )
    return typed_prices.select(
        "submission_id", "pos", *report_columns, cast_failure_count.alias("lost_values")
    )


def _sheet_row_counts() -> Column:
    """Return an aggregate expression for the row count of each sheet, as an array in workbook order."""
    return F.array(
        *(
            F.count_if(F.col("sheet_no") == sheet_no)
            for sheet_no in SHEET_NUMBERS.values()
        )
    )


def _file_name(timestamp_column: str) -> Column:
    return F.concat(
        F.lit("single_products_batch_"), path_time(timestamp_column), F.lit(".xlsx")
    )


def _stored_sheet_rows(
    items: DataFrame, prices: DataFrame, details: DataFrame
) -> DataFrame:
    """Union the stored tables into workbook rows, keeping duplicates. Rows of unknown sheets have a null `sheet_no`."""
    metadata = ("batch_id", "submission_id", "stored_at")
    empty_string = F.lit("")

    def to_sheet_rows(df: DataFrame, sheet: Sheet, pos: Column) -> DataFrame:
        sheet_no = F.lit(SHEET_NUMBERS[sheet.name])
        cells = F.array(*sheet.columns)
        return df.fillna("").select(
            *metadata,
            sheet_no.alias("sheet_no"),
            pos.alias("pos"),
            cells.alias("cells"),
        )

    index = F.array_position(
        F.lit([sheet.name for sheet in SHEETS[1:-1]]), F.col("sheet")
    ).cast("int")
    num_columns = F.get(F.lit([len(sheet.columns) for sheet in SHEETS]), index)
    values = F.transform(
        F.sequence(F.lit(0), num_columns - 2),
        lambda i: F.coalesce(F.get("cells", i), empty_string),
    )
    detail_rows = details.select(
        *metadata,
        F.when(index > 0, index).alias("sheet_no"),
        "pos",
        F.concat(F.array("sku"), values).alias("cells"),
    )
    item_rows = to_sheet_rows(items, ITEM_MASTER, F.lit(0))
    price_rows = to_sheet_rows(prices, PRICING, F.col("pos"))
    return item_rows.unionByName(detail_rows).unionByName(price_rows)


def export_batch_workbooks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Write each stored batch that has prices to `workbooks/batch_id=<id>/`, and a per-sheet report to `sheets`.

    Returns the report: each sheet's status, row count and a digest computed by reading the workbook back.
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
    rows = _stored_sheet_rows(items, prices, details)
    output = output or new_work_folder(spark, "output")

    is_too_large = F.array_max("sheet_sizes") > min(max_rows, MAX_DATA_ROWS)
    has_no_prices = F.col("sheet_sizes")[SHEET_NUMBERS[PRICING.name]] == 0
    is_written = F.col("status") == "written"
    with scratch_space(), new_run(spark, output) as run_dir:
        workbooks = materialize(
            rows.drop("cells")
            .distinct()
            .groupBy("batch_id")
            .agg(
                _sheet_row_counts().alias("sheet_sizes"),
                F.max("stored_at").alias("stored_at"),
            )
            .withColumn(
                "status",
                F.when(has_no_prices, "no_prices").when(is_too_large, "too_large"),
            )
            .fillna({"status": "written"})
            .withColumn("file_name", F.when(is_written, _file_name("stored_at")))
            .withColumn(
                "workbook",
                F.concat(
                    F.format_string("workbooks/batch_id=%d/", "batch_id"), "file_name"
                ),
            )
        )

        # Filter out oversized batches before the shuffle, which would send each of them to a single task.
        oversized = prepare_for_content_join(
            workbooks.filter(is_too_large).select("batch_id")
        )
        rows = rows.filter(F.col("sheet_no").isNotNull()).join(
            oversized, "batch_id", "left_anti"
        )
        digests = digest_workbooks(
            write_workbooks(workbooks.filter(is_written), rows, output), output
        )

        row_counts = F.map_from_arrays(F.lit(list(SHEET_NUMBERS)), "sheet_sizes")
        sheet_report = (
            workbooks.select("*", F.explode(row_counts).alias("sheet", "data_rows"))
            .join(digests, ["workbook", "sheet"], "left")
            .select("batch_id", "sheet", "status", "file_name", "data_rows", "digest")
        )
        sheet_report.write.parquet(f"{run_dir}/sheets")
    return spark.read.schema(sheet_report.schema).parquet(f"{run_dir}/sheets")


def export_session_workbooks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Write each session-generated batch to `workbooks/event_id=<id>/`, and save and return the `exports` manifest."""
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
    output = output or new_work_folder(spark, "output")
    outcome = F.col("outcome")
    row_counts = F.col("sheet_sizes")

    with scratch_space(), new_run(spark, output) as run_dir:
        requests = materialize(
            with_products(events, get_valid_products(forms, vendors, code_lists))
        )
        successful = materialize(
            replay_requests(requests).filter(outcome.isin("accepted", "exported"))
        )
        batches = successful.filter(outcome == "exported").select(
            "session_id",
            "batch_no",
            F.col("event_id").alias("batch_id"),
            _file_name("event_at").alias("file_name"),
        )
        products = materialize(
            successful.filter(outcome == "accepted").join(
                batches, ["session_id", "batch_no"]
            )
        )

        # Key each batch by the event ID of the request that generated it, and each product by the one that added it.
        exported_forms = materialize(
            forms.drop("batch_id")
            .join(
                products.select("submission_id", "batch_id", "event_id"),
                "submission_id",
            )
            .withColumn("submission_id", F.col("event_id"))
        )
        catalog = build_catalog_from_forms(
            exported_forms, CodeLists.load(code_lists, "pricing_method")
        )
        sheet_dfs = (
            catalog[sheet.name]
            .withColumns(
                {"sheet_no": F.lit(sheet_no), "cells": F.array(*sheet.columns)}
            )
            .select("batch_id", "submission_id", "sheet_no", "pos", "cells")
            for sheet_no, sheet in enumerate(SHEETS)
        )
        rows = materialize(reduce(DataFrame.unionByName, sheet_dfs))

        item_count, *detail_counts, price_count = (
            row_counts[sheet_no] for sheet_no in SHEET_NUMBERS.values()
        )
        (
            products.groupBy("batch_id", "session_id", "file_name", "vendor")
            .agg(
                F.min_by("sku", "event_id").alias("first_sku"),
                F.max_by("sku", "event_id").alias("last_sku"),
            )
            .join(
                rows.groupBy("batch_id").agg(_sheet_row_counts().alias("sheet_sizes")),
                "batch_id",
            )
            .withColumns(
                {
                    "item_rows": item_count,
                    "detail_rows": sum(detail_counts),
                    "price_rows": price_count,
                }
            )
            .withColumn(
                "written", F.array_max(row_counts) <= min(max_rows, MAX_DATA_ROWS)
            )
            .withColumn(
                "workbook",
                F.concat(
                    F.format_string("workbooks/event_id=%d/", "batch_id"), "file_name"
                ),
            )
            .withColumnRenamed("batch_id", "event_id")
            .drop("sheet_sizes")
            .write.parquet(f"{run_dir}/exports")
        )
        exports = spark.read.parquet(f"{run_dir}/exports")

        workbooks = exports.withColumnRenamed("event_id", "batch_id")
        oversized = prepare_for_content_join(
            workbooks.filter(~F.col("written")).select("batch_id")
        )
        write_workbooks(
            workbooks.filter(F.col("written")),
            rows.join(oversized, "batch_id", "left_anti"),
            output,
        )
    return exports.drop("workbook")

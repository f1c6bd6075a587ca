"""Parse landed feeds and reviewed price lists, merge them into the catalog, and track their changes.

A unified workbook contains all eight catalog sheets; a pricing or reviewed workbook contains the Pricing sheet. Sheet
and column names match the catalog export and may appear in any order. A product feed is an XML file containing the
other seven sheets, where each cell is an element named after its column header with the spaces removed:

    <Catalog>
      <Product>
        <PartNumber>A-1</PartNumber>
        <Attributes><AttributeName>Color</AttributeName><AttributeValue>Red</AttributeValue></Attributes>
      </Product>
    </Catalog>

A feed is the set of files announced by a marker and is identified by the marker's path. Parsing tasks only stream
files into rows of strings, and large files are divided into splits (`piece`) across tasks. All further processing
runs on those rows, so one very large feed is distributed across the cluster just like many small ones.

Jobs read from the `lake` folder if provided, otherwise from the source's `landed_files` table.
"""

from collections import Counter
from collections.abc import Callable, Generator, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partsdock import schemas
from partsdock.columns import (
    MARKER_PREFIX,
    feed_path,
    marker_path,
    parse_path_time,
    to_money,
)
from partsdock.groups import Groups, Timeline, nearest_non_null_aggregator, total
from partsdock.jobs.exports import cast_prices
from partsdock.jobs.inventory import parse_markers, get_timestamped_feed_files
from partsdock.jobs.pricing import HEADER_CELLS, METHOD_CELLS
from partsdock.jobs.uploads import FEED_ROUTES, REVIEW_ROUTE
from partsdock.jobs.validation import (
    ENFORCED_LISTS,
    format_errors,
    explode_violations,
    with_violations,
)
from partsdock.model import (
    DATE_COLUMNS,
    DESCRIPTIONS,
    ITEM_FIELDS,
    ITEM_MASTER,
    PRICE_LEVEL_LISTS,
    PRICE_LINE_KEY,
    PRICING,
    PRODUCT_KEY,
    SECTIONS,
    SHEET_NUMBERS,
    SHEETS,
    Sheet,
)
from partsdock.session import in_parallel
from partsdock.sources.codes import CodeLists
from partsdock.sources.files import Folder
from partsdock.sources.lake import Lake, map_files
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    create_scratch_folder,
    scratch_space,
)
from partsdock.sources.store import Commit, Store, new_run
from partsdock.sources.workbooks import CORRUPT_FILE_ERRORS, read_sheets
from partsdock.sources.xml_records import get_local_name, read_records

_UNPACKED_SCHEMA = pa.schema(
    [
        ("object_path", pa.string()),
        ("piece", pa.int32()),
        ("n_pieces", pa.int32()),
        ("status", pa.string()),
        ("sheet", pa.string()),
        ("row_no", pa.int32()),
        ("sku", pa.string()),
        ("cells", pa.list_(pa.string())),
        ("last_rows", pa.map_(pa.string(), pa.int32())),
    ]
)

# Approximate number of XML bytes parsed per task. A workbook decompresses to roughly ten times its file size.
PIECE_BYTES_SETTING = "spark.partsdock.feedPieceBytes"
PIECE_BYTES = 32 << 20
WORKBOOK_EXPANSION = 10

# If a vendor's latest review is unreadable, the number of reviews tried grows by this factor on each pass.
FALLBACK_FACTOR = 8

# A reader yields (sheet, row number, cells) per row and returns whether its split had the expected layout.
RowReader = Generator[tuple[Sheet, int, list[str]], None, bool]
OpenedFiles = Iterable[tuple[dict, BinaryIO]]


def _read_workbook(
    stream: BinaryIO, is_unified: bool, piece: int, n_pieces: int
) -> RowReader:
    """Yield the rows of this split's sheets. Sheets are assigned to splits round-robin."""
    expected_sheets = {
        sheet.name: sheet for sheet in (SHEETS if is_unified else [PRICING])
    }
    missing_sheets = {ITEM_MASTER.name, PRICING.name} & expected_sheets.keys()
    for index, (name, rows) in enumerate(
        read_sheets(stream, [PRICING.headers[column] for column in DATE_COLUMNS])
    ):
        sheet, column_indices, is_assigned = (
            expected_sheets.pop(name, None),
            [],
            index % n_pieces == piece,
        )
        if sheet:
            missing_sheets = (
                missing_sheets | {name} if is_assigned else missing_sheets - {name}
            )
        for row_no, cells in rows if is_assigned else ():
            if row_no > 1 and column_indices:
                yield sheet, row_no, [
                    cells[i] if i is not None and i < len(cells) else ""
                    for i in column_indices
                ]
            elif row_no == 1 and sheet:
                header_indices = {
                    header.strip(): i for i, header in reversed(list(enumerate(cells)))
                }
                if sheet.headers["sku"] in header_indices:
                    column_indices = list(
                        map(header_indices.get, sheet.headers.values())
                    )
                    missing_sheets.remove(name)
    return not missing_sheets


def _read_product_xml(stream: BinaryIO, start: int, stop: int | None) -> RowReader:
    """Yield the rows of products that start within a byte range. Row numbers are relative to that range."""
    detail_sheets = {section.sheet_name: section.sheet for section in SECTIONS}
    row_counts = Counter()

    def extract_cells(row: ElementTree.Element, sheet: Sheet) -> dict[str, str]:
        text_by_tag = {
            get_local_name(cell): "".join(
                [cell.text or "", *(inner.tail or "" for inner in cell)]
            )
            for cell in row[::-1]
        }
        return {
            column: text_by_tag.get(header.replace(" ", ""), "")
            for column, header in sheet.headers.items()
        }

    for product in read_records(stream, "Catalog", "Product", start, stop):
        sku = extract_cells(product, ITEM_MASTER)["sku"]
        for sheet, row in [
            (ITEM_MASTER, product),
            *((detail_sheets.get(get_local_name(child)), child) for child in product),
        ]:
            if sheet:
                row_counts[sheet.name] += 1
                yield sheet, row_counts[sheet.name], list(
                    (extract_cells(row, sheet) | {"sku": sku}).values()
                )
    return bool(row_counts)


def _unpack_split(
    stream: BinaryIO, piece_bytes: int, object_path: str, piece: int, n_pieces: int
) -> Iterator[tuple]:
    """Yield a split's non-blank rows, followed by a status record with the row count.

    Corruption may only be detected after some rows have already been yielded.
    """
    split_info = (object_path, piece, n_pieces)
    row_count = 0
    last_rows = {}
    if object_path.endswith(".xml"):
        stop = (piece + 1) * piece_bytes if piece + 1 < n_pieces else None
        reader = _read_product_xml(stream, piece * piece_bytes, stop)
    else:
        reader = _read_workbook(
            stream, object_path.endswith("unified.xlsx"), piece, n_pieces
        )
    try:
        while True:
            sheet, row_no, cells = next(reader)
            last_rows[sheet.name] = row_no
            if any(cells := [cell.strip() for cell in cells]):
                row_count += 1
                yield *split_info, None, sheet.name, row_no, cells[
                    sheet.columns.index("sku")
                ], cells, None
    except StopIteration as exc:
        status = "read" if exc.value else "unknown_layout"
    except (*CORRUPT_FILE_ERRORS, OSError):
        status = "unreadable"
    yield *split_info, status, None, row_count, None, None, list(last_rows.items())


def _unpack_splits(piece_bytes: int, pieces: OpenedFiles) -> Iterator[tuple]:
    return chain.from_iterable(
        _unpack_split(stream, piece_bytes, **piece) for piece, stream in pieces
    )


def _unpack_small_files(
    piece_bytes: int, aside: str, files: OpenedFiles
) -> Iterator[tuple]:
    """Unpack single-split files. Copy larger files to the staging folder `aside`, which all tasks can access."""
    staging_folder = Folder(aside)
    for file, stream in files:
        if file["n_pieces"] == 1:
            yield from _unpack_split(stream, piece_bytes, piece=0, **file)
        else:
            staging_folder.write(file["object_path"], stream.read())
            yield file["object_path"], None, file[
                "n_pieces"
            ], "set_aside", None, None, None, None, None


def _unpack_files(
    files: DataFrame,
    lake: str | None,
    read_rows: Callable[[OpenedFiles], Iterator[tuple]],
) -> DataFrame:
    def read_batches(opened_files: OpenedFiles) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(map(list, zip(*batch))), _UNPACKED_SCHEMA)
            for batch in batched(read_rows(opened_files), 10_000)
        )

    return materialize(
        map_files(files, lake, read_batches, from_arrow_schema(_UNPACKED_SCHEMA))
    )


def _num_splits(size_bytes: Column, piece_bytes: int) -> Column:
    """Return each file's split count.

    Large XML files are split by byte range. Large workbooks are split by sheet, since a sheet's row count is bounded.
    """
    path = F.col("object_path")
    return (
        F.when(
            path.endswith(".xml") & (size_bytes > piece_bytes),
            F.ceil(size_bytes / piece_bytes).cast("int"),
        )
        .when(
            path.endswith("unified.xlsx")
            & (size_bytes > piece_bytes / WORKBOOK_EXPANSION),
            len(SHEETS),
        )
        .otherwise(1)
        .alias("n_pieces")
    )


def _unpack_from_folder(files: DataFrame, folder: str, piece_bytes: int) -> DataFrame:
    """Unpack all `n_pieces` splits of each file in parallel.

    An XML file is re-read from its first failed split to the end, because a bad split boundary may have caused the
    failure. Row numbers start at 1 in each split and are then offset by the row counts of the preceding splits.
    """
    path = F.col("object_path")
    piece = F.col("piece")
    read_rows = partial(_unpack_splits, piece_bytes)
    last_piece = F.col("n_pieces") - 1
    is_split_xml = path.endswith(".xml") & (last_piece > 0)
    unpacked = _unpack_files(
        files.withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece))),
        folder,
        read_rows,
    )
    if files.where(is_split_xml).isEmpty():
        return unpacked

    failed_splits = unpacked.where(
        is_split_xml & (F.col("status") == "unreadable") & (piece < last_piece)
    )
    retry_starts = prepare_for_content_join(
        failed_splits.groupBy(path).agg(F.min(piece).alias("from"))
    )
    retained = unpacked.join(retry_starts, "object_path", "left").where(
        F.col("from").isNull() | (piece < F.col("from"))
    )
    retry_splits = retry_starts.select(
        path, F.col("from").alias("piece"), (F.col("from") + 1).alias("n_pieces")
    )
    unpacked = retained.drop("from").unionByName(
        _unpack_files(retry_splits, folder, read_rows)
    )

    preceding_splits = (
        Window.partitionBy(path, "sheet")
        .orderBy(piece)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_statuses = unpacked.where(is_split_xml & F.col("status").isNotNull())
    offsets = prepare_for_content_join(
        split_statuses.select(
            path, piece, F.explode("last_rows").alias("sheet", "last_row")
        )
        .select(
            path,
            piece,
            "sheet",
            F.sum("last_row").over(preceding_splits).cast("int").alias("rows_before"),
        )
        .where(F.col("rows_before") > 0)
    )
    with_offsets = unpacked.join(offsets, ["object_path", "piece", "sheet"], "left")
    return with_offsets.withColumn(
        "row_no", F.col("row_no") + F.coalesce("rows_before", F.lit(0))
    ).drop("rows_before")


def _unpack_from_table(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Unpack small files during the scan and large files via a shared staging folder. The table is scanned once."""
    staging_dir = create_scratch_folder(files.sparkSession)
    is_large = F.col("status").eqNullSafe("set_aside")
    unpacked = _unpack_files(
        files, None, partial(_unpack_small_files, piece_bytes, staging_dir)
    )
    if (
        large_files := unpacked.where(is_large).select("object_path", "n_pieces")
    ).isEmpty():
        return unpacked
    return unpacked.where(~is_large).unionByName(
        _unpack_from_folder(large_files, staging_dir, piece_bytes)
    )


def unpack(objects: DataFrame, lake: str | None) -> tuple[DataFrame, DataFrame]:
    """Return each file's `status` and `data_rows`, and the rows (sheet, row_no, sku, cells) of the readable files.

    A file is 'unreadable' if it is not well-formed XML or a workbook with intact sheets. Its layout is unknown if it
    has no products, is missing Pricing or (if unified) Item_Master, or has a sheet without the SKU header.
    Large files are split across tasks, which does not affect the result.
    """
    path = F.col("object_path")
    status = F.col("status")
    piece_bytes = int(
        objects.sparkSession.conf.get(PIECE_BYTES_SETTING, str(PIECE_BYTES))
    )
    if lake is None:
        files = objects.select(
            path, "file_bytes", _num_splits(F.octet_length("file_bytes"), piece_bytes)
        )
        unpacked = _unpack_from_table(files, piece_bytes)
    else:
        files = objects.select(path, _num_splits(F.col("size_bytes"), piece_bytes))
        unpacked = _unpack_from_folder(files, lake, piece_bytes)

    # An XML file needs a product in at least one split, while a workbook needs a valid layout in every split.
    is_valid = F.when(path.endswith(".xml"), F.bool_or(status == "read")).otherwise(
        F.bool_and(status == "read")
    )
    file_status = (
        F.when(F.bool_or(status == "unreadable"), "unreadable")
        .when(is_valid, "read")
        .otherwise("unknown_layout")
    )
    statuses = materialize(
        unpacked.where(status.isNotNull())
        .groupBy(path)
        .agg(
            file_status.alias("status"), F.sum("row_no").cast("int").alias("data_rows")
        )
        .withColumn(
            "data_rows", F.when(status == "read", F.col("data_rows")).otherwise(0)
        )
    )
    rows = unpacked.where(status.isNull()).select(
        path, "sheet", "row_no", "sku", "cells"
    )
    return statuses, rows.join(
        prepare_for_content_join(statuses.where(status != "read")),
        "object_path",
        "left_anti",
    )


def _cell(sheet: Sheet, column: str) -> Column:
    return F.get("cells", sheet.columns.index(column))


def _sheet_table(rows: DataFrame, sheet: Sheet, *id_columns: str) -> DataFrame:
    """Return one sheet's rows with `id_columns` first, followed by one column per cell."""
    cell_columns = (
        _cell(sheet, column).alias(column)
        for column in sheet.columns
        if column not in id_columns
    )
    return rows.where(F.col("sheet") == sheet.name).select(*id_columns, *cell_columns)


def _load_landed_files(spark: SparkSession, source: str, lake: str | None) -> DataFrame:
    """Load the source's `landed_files` table, or list the lake folder without opening its files."""
    if lake is None:
        return spark.read.schema(schemas.LANDED_FILES).parquet(
            f"{source}/landed_files.parquet"
        )
    return materialize(Lake(spark, lake).list())


def read_feed_files(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Unpack all feeds and reviewed price lists, announced or not, into one table per sheet with path and row number.

    The `files` table lists every file and `quarantine` lists the unusable ones. Returns all rows with their cells
    joined by U+001F, plus a placeholder row with an empty sheet name for each file that produced no rows.
    """
    objects = _load_landed_files(spark, source, lake)
    with scratch_space(), new_run(spark, output) as run_dir:
        statuses, rows = unpack(get_timestamped_feed_files(objects), lake)
        tables = {
            sheet.name: _sheet_table(rows, sheet, "object_path", "row_no")
            for sheet in SHEETS
        }
        tables |= {
            "files": statuses,
            "quarantine": statuses.where(F.col("status") != "read").drop("data_rows"),
        }
        in_parallel(
            spark,
            (
                partial(table.write.parquet, f"{run_dir}/{name}")
                for name, table in tables.items()
            ),
        )

    sheet_dfs = (
        spark.read.parquet(f"{run_dir}/{sheet.name}").select(
            "object_path",
            F.lit("read").alias("status"),
            F.lit(sheet.name).alias("sheet"),
            "row_no",
            "sku",
            F.concat_ws("\x1f", *sheet.columns).alias("cells"),
        )
        for sheet in SHEETS
    )
    files_without_rows = (
        spark.read.parquet(f"{run_dir}/files")
        .where(F.col("data_rows") == 0)
        .select(
            "object_path", "status", F.lit("").alias("sheet"), F.lit(0).alias("row_no")
        )
    )
    return reduce(DataFrame.unionByName, sheet_dfs).unionByName(
        files_without_rows, allowMissingColumns=True
    )


def _find_announced_files(objects: DataFrame, lake: str | None) -> DataFrame:
    """Return one row (marker_path, vendor, seconds, object_path) per file announced by a vendor submission marker.

    A marker and its files share the timestamp in their names. A marker that is corrupt, incomplete or not named after
    its vendor and a valid timestamp produces a single row with a null `object_path`.
    """
    markers = objects.where(F.col("object_path").startswith(MARKER_PREFIX))
    markers = parse_markers(
        markers if lake is None else Lake(objects.sparkSession, lake).read(markers)
    )
    path = F.col("marker_path")
    vendor = F.col("vendor")
    timestamp = F.left(F.right(path, F.lit(24)), F.lit(19))
    files = F.coalesce(
        *(
            F.when(
                F.col("vendor_type") == route,
                F.array(
                    *(feed_path(f.layer, f.kind, vendor, timestamp) for f in required)
                ),
            )
            for route, required in FEED_ROUTES.items()
        )
    )
    is_usable = (
        F.col("problem").isNull()
        & F.col("seconds").isNotNull()
        & (path == marker_path(vendor, timestamp))
    )
    return (
        markers.where(
            F.col("problem").isNotNull() | (F.col("submission_type") != REVIEW_ROUTE)
        )
        .withColumnRenamed("object_path", "marker_path")
        .withColumn("seconds", parse_path_time(timestamp))
        .select(
            path,
            vendor,
            "seconds",
            F.explode_outer(F.when(is_usable, files)).alias("object_path"),
        )
        .withColumn("vendor", F.when(F.col("object_path").isNotNull(), vendor))
    )


def _feed_statuses(announced: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each feed's `status`: 'bad_marker', 'missing_file', 'unreadable', 'unknown_layout' or 'parsed'."""
    status = F.col("status")
    feed_status = (
        F.when(F.count("object_path") == 0, "bad_marker")
        .when(F.bool_or(status.isNull()), "missing_file")
        .when(F.bool_or(status == "unreadable"), "unreadable")
        .when(F.bool_or(status == "unknown_layout"), "unknown_layout")
        .otherwise("parsed")
    )
    files = announced.join(statuses, "object_path", "left")
    return files.groupBy("marker_path", "vendor", "seconds").agg(
        feed_status.alias("status")
    )


def _with_row_violations(
    rows: DataFrame, vendors: DataFrame, codes: CodeLists
) -> DataFrame:
    """Add a `violations` column from the form validation rules that apply to each row. The vendor is the feed's sender.

    Each row is validated as a standalone form, which avoids grouping rows by product. As a result, an item row always
    reports missing prices until it is joined with its product's price rows.
    """
    is_item = F.col("sheet") == ITEM_MASTER.name
    is_price = F.col("sheet") == PRICING.name
    is_description = F.col("sheet") == DESCRIPTIONS.sheet_name

    fields = {
        field: F.when(is_item, _cell(ITEM_MASTER, column))
        for field, column, _ in ITEM_FIELDS
    }
    fields |= {
        "vendor_name": F.col("vendor"),
        "sku": F.col("sku"),
        "submitted_at": F.timestamp_seconds("seconds"),
    }
    for field, column in zip(DESCRIPTIONS.lists, DESCRIPTIONS.columns):
        fields[field] = F.when(
            is_description, F.array(_cell(DESCRIPTIONS.sheet, column))
        )
    # Populating every pricing method's arrays is safe, because a level is only validated against its own method.
    fields |= dict.fromkeys(PRICE_LEVEL_LISTS, F.lit(None).cast("array<string>"))
    for field_map in (HEADER_CELLS, *METHOD_CELLS.values()):
        fields |= {
            field: F.when(is_price, F.array(_cell(PRICING, column)))
            for column, field in field_map.items()
        }
    fields["level_pricing_method"] = F.array(
        codes.code("pricing_method", _cell(PRICING, "pricing_method"))
    )
    # A form's level counts as used if a price holds even whitespace, so append a space to include every Pricing row.
    fields["level_td_price"] = F.array(
        F.concat(_cell(PRICING, "pricing_amount"), F.lit(" "))
    )

    def applies_to_row(violation: Column) -> Column:
        return (
            is_item
            | (violation["level_no"] > 0)
            | (violation["field_name"] == "desc_value")
        )

    def add_location(violation: Column) -> Column:
        return violation.withField("sheet", F.col("sheet")).withField(
            "sheet_row_no", F.col("row_no")
        )

    validated = with_violations(rows.withColumns(fields), vendors, codes)
    row_violations = F.transform(F.filter("violations", applies_to_row), add_location)
    return validated.select(*rows.columns, row_violations.alias("violations"))


def _validate_product_rows(
    rows: DataFrame, vendors: DataFrame, codes: CodeLists
) -> DataFrame:
    """Return `violations` and `outcome` for each Item_Master row, validated together with its SKU's other rows.

    The result also includes the `detail_rows` and `price_rows` counts and an order-independent `content` hash.
    """
    key_columns = ["marker_path", "sku"]
    row_no = F.col("row_no")
    violations = F.col("violations")
    is_item = F.col("sheet") == ITEM_MASTER.name
    is_price = F.col("sheet") == PRICING.name
    row_hash = F.xxhash64("sheet", F.array_join("cells", "\x1f")).cast("decimal(28,0)")
    validated = materialize(
        _with_row_violations(rows, vendors, codes)
        .withColumn("content", row_hash)
        .drop("cells")
    )
    product_groups = Groups.of(validated, *key_columns)

    def set_level_no(violation: Column) -> Column:
        return violation.withField(
            "level_no",
            F.when(is_price, F.col("prices_before") + 1).otherwise(0).cast("int"),
        )

    sort_struct = F.struct(
        is_price, row_no, F.transform(violations, set_level_no).alias("violations")
    )
    child_aggregates = (
        product_groups.in_order(
            validated.where(~is_item & (F.col("sku") != "")),
            ["sheet", "row_no"],
            lambda df, timeline: timeline.before(
                df, prices_before=total(is_price.cast("int"))
            ),
        )
        .groupBy(*key_columns)
        .agg(
            F.count_if(~is_price).alias("detail_rows"),
            F.count_if(is_price).alias("price_rows"),
            F.sum("content").alias("shared_content"),
            F.sort_array(F.collect_list(F.when(F.size(violations) > 0, sort_struct)))[
                "violations"
            ].alias("shared"),
        )
    )

    no_price_violations = F.filter(
        violations,
        lambda v: (v["check_name"] == "no_levels") & (F.col("price_rows") == 0),
    )
    item_violations = F.filter(violations, lambda v: v["check_name"] != "no_levels")
    items = materialize(
        validated.where(is_item)
        .join(child_aggregates.hint("rebalance"), key_columns, "left")
        .fillna(0, ["detail_rows", "price_rows", "shared_content"])
        .withColumn(
            "violations",
            F.concat(
                item_violations,
                F.coalesce(F.flatten("shared"), F.array()),
                no_price_violations,
            ),
        )
        .withColumn("content", F.col("content") + F.col("shared_content"))
        .select(
            "marker_path",
            row_no,
            *PRODUCT_KEY,
            "seconds",
            "content",
            "detail_rows",
            "price_rows",
            violations,
        )
    )
    is_valid = F.size(violations) == 0
    outcome = (
        F.when(~is_valid, "invalid")
        .when(row_no > F.col("first_valid"), "duplicate_sku")
        .otherwise("accepted")
    )
    with_first_valid = product_groups.with_totals(
        items, first_valid=F.min(F.when(is_valid, row_no))
    )
    return materialize(
        with_first_valid.withColumn("outcome", outcome).drop("first_valid")
    )


class _ValidatedFeeds(NamedTuple):
    """Validation results: all `feeds` with their status, the `rows` of parsed feeds, and the resulting `products`."""

    feeds: DataFrame
    rows: DataFrame
    products: DataFrame

    def verdicts(self) -> DataFrame:
        error_columns = F.size("violations").alias(
            "error_count"
        ), format_errors().alias("errors")
        return self.products.select(
            "marker_path", "row_no", *PRODUCT_KEY, "outcome", *error_columns
        )

    def violations(self) -> DataFrame:
        return explode_violations(self.products, "marker_path", "row_no", *PRODUCT_KEY)


def _validate_feeds(
    spark: SparkSession,
    source: str,
    lake: str | None,
    processed: DataFrame | None = None,
) -> _ValidatedFeeds:
    """Read and validate announced feeds, skipping those whose `marker_path` is in `processed`."""
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    objects = _load_landed_files(spark, source, lake)
    markers = objects.where(F.col("object_path").startswith(MARKER_PREFIX))
    if processed is not None:
        markers = markers.join(
            processed.select(F.col("marker_path").alias("object_path")),
            "object_path",
            "left_anti",
        )

    announced = materialize(_find_announced_files(markers, lake))
    files_to_read = objects.join(
        prepare_for_content_join(announced.select("object_path")),
        "object_path",
        "left_semi",
    )
    statuses, rows = unpack(get_timestamped_feed_files(files_to_read), lake)
    feeds = materialize(_feed_statuses(announced, statuses))
    parsed_files = prepare_for_content_join(
        announced.join(
            feeds.where(F.col("status") == "parsed"), "marker_path", "left_semi"
        )
    )
    rows = materialize(rows.join(parsed_files, "object_path").drop("object_path"))
    registry = prepare_for_content_join(vendors.select("vendor"))
    codes = CodeLists.load(code_lists, *ENFORCED_LISTS)
    return _ValidatedFeeds(feeds, rows, _validate_product_rows(rows, registry, codes))


def validate_feed_products(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Write and return `verdicts` for all products in parsed feeds, and write their `violations` with error messages.

    A product is an Item_Master row plus all rows in the same feed with its SKU. It is validated as a form submitted at
    the feed's timestamp, with its Pricing rows as price levels. Within a feed, the first valid product per SKU is
    'accepted' and later valid ones are 'duplicate_sku'. Each violation gives the `sheet` and `sheet_row_no` to correct.
    """
    with scratch_space(), new_run(spark, output) as run_dir:
        validated = _validate_feeds(spark, source, lake)
        tables = {
            "verdicts": validated.verdicts(),
            "violations": validated.violations(),
        }
        in_parallel(
            spark,
            (
                partial(table.write.parquet, f"{run_dir}/{name}")
                for name, table in tables.items()
            ),
        )
    return spark.read.parquet(f"{run_dir}/verdicts")


def _merge_products(
    accepted: DataFrame, rows: DataFrame, store: Store, commit: Commit
) -> None:
    """Upsert each product's latest version, appending its rows only if they differ from the stored version."""
    key_columns = list(PRODUCT_KEY)
    version = F.struct(
        "seconds", "marker_path", "row_no", "content", "detail_rows", "price_rows"
    )
    latest = (
        accepted.groupBy(*key_columns)
        .agg(F.max(version).alias("new"))
        .withColumn("rows_from", F.col("new.marker_path"))
    )
    if "products" in store:
        existing = store.matching("products", accepted.select(*key_columns))
        existing = existing.select(
            *key_columns, version.alias("old"), F.col("rows_from").alias("old_rows")
        )
        unchanged_rows_from = F.when(
            F.col("new.content") == F.col("old.content"), F.col("old_rows")
        )
        latest = (
            latest.join(existing, key_columns, "left")
            .where(F.col("old").isNull() | (F.col("old") < F.col("new")))
            .withColumn("rows_from", F.coalesce(unchanged_rows_from, "rows_from"))
        )
    latest = commit.upsert(
        "products",
        latest.select(*key_columns, "new.*", "rows_from"),
        key_columns,
        bucket_by=key_columns,
    )

    changed = latest.where(F.col("rows_from") == F.col("marker_path"))
    rows = rows.join(
        changed.select("marker_path", "sku", F.col("row_no").alias("item_row")),
        ["marker_path", "sku"],
    )
    rows = materialize(
        rows.where(
            (F.col("sheet") != ITEM_MASTER.name)
            | (F.col("row_no") == F.col("item_row"))
        )
    )
    tables = {
        sheet.name: _sheet_table(rows, sheet, "marker_path", "row_no", *key_columns)
        for sheet in SHEETS
    }
    in_parallel(
        store.spark,
        (partial(commit.append, name, table) for name, table in tables.items()),
    )


def parse_landed_feeds(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Read announced feeds, validate their products and merge them into the eight catalog tables.

    A product's latest accepted version replaces all its rows; read the result with `read_merged_catalog`. Rejected
    products go to `quarantine` with their `violations`, and rows without a product go to `orphans`. A feed with a bad
    marker or a missing, corrupt or unrecognized file goes to `unusable_feeds` and is retried on the next run; parsed
    feeds are not reprocessed. Returns each feed's status, product counts by outcome, and counts of still-current rows.
    """
    store = Store(spark, output)
    outcome = F.col("outcome")
    is_parsed = F.col("status") == "parsed"
    outcomes = ("accepted", "invalid", "duplicate_sku")

    with scratch_space(), store.commit() as commit:
        validated = _validate_feeds(
            spark,
            source,
            lake,
            store["feeds"].where(is_parsed) if "feeds" in store else None,
        )
        _merge_products(
            validated.products.where(outcome == "accepted"),
            validated.rows,
            store,
            commit,
        )

        product_keys = (
            validated.products.where(F.col("sku") != "")
            .select("marker_path", "sku")
            .distinct()
            .hint("rebalance")
        )
        child_rows = validated.rows.where(F.col("sheet") != ITEM_MASTER.name).drop(
            "seconds"
        )
        orphans = commit.append(
            "orphans", child_rows.join(product_keys, product_keys.columns, "left_anti")
        )
        counts = (
            validated.products.select("marker_path", outcome)
            .unionByName(
                orphans.select("marker_path", F.lit("orphan_rows").alias("outcome"))
            )
            .groupBy("marker_path")
            .agg(
                *(
                    F.count_if(outcome == name).alias(name)
                    for name in (*outcomes, "orphan_rows")
                )
            )
        )
        writes = (
            partial(
                commit.upsert,
                "feeds",
                validated.feeds.join(counts, "marker_path", "left"),
                ["marker_path"],
            ),
            partial(
                commit.replace,
                "unusable_feeds",
                validated.feeds.where(~is_parsed).drop("seconds"),
            ),
            partial(
                commit.append,
                "quarantine",
                validated.verdicts().where(outcome != "accepted"),
            ),
            partial(commit.append, "violations", validated.violations()),
        )
        in_parallel(spark, writes)

    current_counts = store["products"].groupBy("marker_path")
    current_counts = current_counts.agg(
        F.count("*").alias("current_items"),
        F.sum("detail_rows").alias("current_details"),
        F.sum("price_rows").alias("current_prices"),
    )
    return (
        store["feeds"]
        .drop("seconds")
        .join(current_counts, "marker_path", "left")
        .fillna(0)
    )


def read_merged_catalog(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Return the eight tables written by `parse_landed_feeds`, filtered to each product's current version.

    Each row records its source feed and row number. Later feeds may have resubmitted the product unchanged.
    """
    store = Store(spark, output)
    current_keys = store["products"].select(
        F.col("rows_from").alias("marker_path"), "sku"
    )
    return {
        sheet.name: store[sheet.name].join(
            current_keys, current_keys.columns, "left_semi"
        )
        for sheet in SHEETS
    }


def _load_latest_readable_reviews(
    objects: DataFrame, lake: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return each vendor's reviews back to the latest readable one, with `status` and `skipped_newer`, and their rows.

    A vendor's latest review is read first. Older ones are read in exponentially larger batches until one is readable.
    """
    reviews = materialize(
        get_timestamped_feed_files(objects.select("object_path")).where(
            F.col("is_review")
        )
    )
    pending = Groups.of(reviews, "vendor").in_order(
        reviews,
        ["seconds"],
        lambda df, timeline: timeline.after(df, skipped_newer=total(F.lit(1))),
    )
    pending = materialize(pending)
    rank = F.col("skipped_newer")
    is_read = F.col("status") == "read"
    attempts, row_dfs, rank_limit = [], [], 1
    while not attempts or not pending.isEmpty():
        batch = prepare_for_content_join(
            pending.where(rank < rank_limit).select("object_path", "vendor", rank)
        )
        statuses, rows = unpack(objects.join(batch, "object_path", "left_semi"), lake)
        attempts.append(statuses.join(batch, "object_path"))
        row_dfs.append(rows)
        resolved_vendors = (
            attempts[-1].where(is_read).select("vendor").distinct().hint("rebalance")
        )
        pending = materialize(
            pending.where(rank >= rank_limit).join(
                resolved_vendors, "vendor", "left_anti"
            )
        )
        rank_limit *= FALLBACK_FACTOR

    attempts = reduce(DataFrame.unionByName, attempts)
    latest_readable = (
        attempts.where(is_read)
        .groupBy("vendor")
        .agg(F.min(rank).alias("chosen"))
        .hint("rebalance")
    )
    used_or_skipped = attempts.join(latest_readable, "vendor", "left").where(
        F.col("chosen").isNull() | (rank <= F.col("chosen"))
    )
    return used_or_skipped.drop("chosen"), reduce(DataFrame.unionByName, row_dfs)


def load_reviewed_pricing(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Write and return `approved_prices`: each vendor's latest readable reviewed workbook, with typed columns.

    A review is a full snapshot of the price list, even if empty. A row is `in_force` if it is the last for its price
    line and is not a deletion. `reviews` holds the status of workbooks that were used or skipped as unusable,
    `quarantine` holds rows without a SKU, and `lost_values` holds cells that could not be cast to a number or date.
    """
    id_columns = ["vendor", "review_path", "skipped_newer", "row_no"]
    with scratch_space(), new_run(spark, output) as run_dir:
        reviews, rows = _load_latest_readable_reviews(
            _load_landed_files(spark, source, lake), lake
        )
        reviews.withColumnRenamed("object_path", "review_path").write.parquet(
            f"{run_dir}/reviews"
        )
        selected = prepare_for_content_join(
            spark.read.parquet(f"{run_dir}/reviews").where(F.col("status") == "read")
        )
        prices = materialize(
            _sheet_table(
                rows.join(selected, F.col("object_path") == selected.review_path),
                PRICING,
                *id_columns,
            )
        )
        prices.where(F.col("sku") == "").write.parquet(f"{run_dir}/quarantine")

        prices = prices.where(F.col("sku") != "")
        in_force = (F.col("row_no") == F.col("last_row")) & (
            F.col("pricing_change_type") != "D"
        )
        price_lines = Groups.of(prices, *PRICE_LINE_KEY).with_totals(
            prices, last_row=F.max("row_no")
        )
        typed = materialize(
            cast_prices(
                price_lines.withColumn("in_force", in_force),
                [*id_columns[1:], "in_force"],
            )
        )
        typed.select("vendor", "review_path", "row_no", F.inline("lost")).write.parquet(
            f"{run_dir}/lost_values"
        )
        approved = typed.select(
            *id_columns,
            *PRICING.columns[1:],
            F.size("lost").alias("lost_values"),
            "in_force",
        )
        approved.write.parquet(f"{run_dir}/approved_prices")
    return spark.read.parquet(f"{run_dir}/approved_prices")


def feed_change_log(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Write and return `change_log`: the products that each parsed feed added, changed or dropped.

    Each feed is compared with its vendor's previous parsed feed, or with an empty one if there is none. Every row is
    counted as `now` for its own feed and as `before` for the next, and a sheet has changed if these counts differ for
    any distinct row. Row order, Vendor cells and validity are ignored.
    """
    sheet = F.col("sheet")
    marker = F.col("marker_path")
    has_vendor_cell = sheet.isin(ITEM_MASTER.name, PRICING.name)
    content = F.when(
        has_vendor_cell, F.slice("cells", 2, len(PRICING.columns))
    ).otherwise(F.col("cells"))
    is_item = sheet == ITEM_MASTER.name
    is_listed = F.col("is_listed")
    was_listed = F.col("was_listed")
    change_kind = (
        F.when(is_listed & ~was_listed, "added")
        .when(was_listed & ~is_listed, "dropped")
        .when(is_listed & (F.size("sheets") > 0), "changed")
    )
    ordered_sheets = F.filter(
        F.lit(list(SHEET_NUMBERS)), lambda name: F.array_contains("sheets", name)
    )
    changed_sheets = F.when(
        change_kind == "changed", F.array_join(ordered_sheets, ",")
    ).otherwise("")

    def add_adjacent_markers(feeds: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.after(
            timeline.before(feeds, previous_marker=nearest_non_null_aggregator(marker)),
            next_marker=nearest_non_null_aggregator(marker),
        )

    with scratch_space(), new_run(spark, output) as run_dir:
        objects = _load_landed_files(spark, source, lake)
        announced = materialize(_find_announced_files(objects, lake))
        statuses, rows = unpack(
            get_timestamped_feed_files(objects).where(~F.col("is_review")), lake
        )
        feeds = _feed_statuses(announced, statuses).where(F.col("status") == "parsed")
        feeds = materialize(
            Groups.of(feeds, "vendor").in_order(
                feeds, ["seconds"], add_adjacent_markers
            )
        )

        files = prepare_for_content_join(
            announced.join(feeds, "marker_path").select(
                "object_path", marker, "next_marker"
            )
        )
        (
            rows.where(F.col("sku") != "")
            .join(files, "object_path")
            .select(
                "sku",
                sheet,
                content.alias("content"),
                F.posexplode(F.array(marker, "next_marker")),
            )
            .where(F.col("col").isNotNull())
            .groupBy(F.col("col").alias("marker_path"), "sku", sheet, "content")
            .agg(
                F.count_if(F.col("pos") == 0).alias("now"),
                F.count_if(F.col("pos") == 1).alias("before"),
            )
            .groupBy(marker, "sku")
            .agg(
                F.bool_or(is_item & (F.col("now") > 0)).alias("is_listed"),
                F.bool_or(is_item & (F.col("before") > 0)).alias("was_listed"),
                F.collect_set(F.when(F.col("now") != F.col("before"), sheet)).alias(
                    "sheets"
                ),
            )
            .where(change_kind.isNotNull())
            .join(feeds, "marker_path")
            .withColumns({"change_kind": change_kind, "changed_sheets": changed_sheets})
            .select(
                marker,
                "vendor",
                "previous_marker",
                "sku",
                "change_kind",
                "changed_sheets",
            )
            .write.parquet(f"{run_dir}/change_log")
        )
    return spark.read.parquet(f"{run_dir}/change_log")


def reconcile_reviewed_prices(
    spark: SparkSession, source: str, output: str | None = None, lake: str | None = None
) -> DataFrame:
    """Write and return `differences`: the price lines that each review added, dropped or repriced.

    Each review is compared with its vendor's latest parsed feed as of the review's timestamp, or with an empty one if
    there is none. Each file is deduplicated to its last row per price line, valid or not. Amounts are compared
    numerically.
    """
    line_key = [column for column in PRICE_LINE_KEY if column != "vendor"]
    amount = F.when(
        F.col("pricing_method") == "Core Pricing", F.col("core_cost")
    ).otherwise(F.col("pricing_amount"))
    is_review = F.col("is_review")
    approved = F.col("approved_amount")
    submitted = F.col("submitted_amount")
    finding = (
        F.when(~F.col("in_feed"), "added")
        .when(~F.col("in_review"), "dropped")
        .when(~approved.eqNullSafe(submitted), "repriced")
    )

    with scratch_space(), new_run(spark, output) as run_dir:
        objects = _load_landed_files(spark, source, lake)
        announced = materialize(_find_announced_files(objects, lake))
        statuses, rows = unpack(get_timestamped_feed_files(objects), lake)
        parsed_feeds = _feed_statuses(announced, statuses).where(
            F.col("status") == "parsed"
        )
        price_files = materialize(
            get_timestamped_feed_files(statuses.where(F.col("status") == "read"))
            .join(
                announced.join(parsed_feeds, "marker_path").select(
                    "object_path", "marker_path"
                ),
                "object_path",
                "left",
            )
            .where(
                is_review
                | (F.col("marker_path").isNotNull() & (F.col("kind") != "product"))
            )
        )
        latest_feed = nearest_non_null_aggregator(
            F.when(~is_review, F.struct("marker_path", "object_path"))
        )
        files_to_compare = (
            Groups.of(price_files, "vendor")
            .in_order(
                price_files,
                ["seconds", "is_review"],
                lambda df, timeline: timeline.before(df, feed=latest_feed),
            )
            .where(is_review)
            .select(
                F.col("object_path").alias("review_path"),
                "vendor",
                "feed.marker_path",
                F.explode(
                    F.array_compact(F.array("object_path", "feed.object_path"))
                ).alias("file"),
            )
        )

        is_from_review = F.col("file") == F.col("review_path")
        (
            _sheet_table(rows, PRICING, "object_path", "row_no")
            .where(F.col("sku") != "")
            .groupBy(F.col("object_path").alias("file"), *line_key)
            .agg(F.max_by(to_money(amount), "row_no").alias("amount"))
            .join(prepare_for_content_join(files_to_compare), "file")
            .groupBy("review_path", "vendor", "marker_path", *line_key)
            .agg(
                F.bool_or(is_from_review).alias("in_review"),
                F.bool_or(~is_from_review).alias("in_feed"),
                F.max(F.when(is_from_review, F.col("amount"))).alias("approved_amount"),
                F.max(F.when(~is_from_review, F.col("amount"))).alias(
                    "submitted_amount"
                ),
            )
            .where(finding.isNotNull())
            .select(
                "review_path",
                "vendor",
                "marker_path",
                *line_key,
                finding.alias("finding"),
                submitted,
                approved,
            )
            .write.parquet(f"{run_dir}/differences")
        )
    return spark.read.parquet(f"{run_dir}/differences")

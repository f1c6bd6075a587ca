"""Pivot posted name/value pairs into forms, and build the item and detail tables from them.

A form has ten scalar fields and 81 parallel lists. These tables include all submitted forms, whether or not they
pass validation. Each table is a projection that reads only the lists it needs.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial, reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import model, schemas
from partsdock.columns import trimmed
from partsdock.model import (
    FORM_LISTS,
    FORM_SCALARS,
    ITEM_FIELDS,
    PRICE_LEVEL_LISTS,
    SECTIONS,
    Section,
)
from partsdock.session import in_parallel
from partsdock.sources.codes import CodeLists
from partsdock.sources.store import new_run

# Field names as they appear in the posted form data.
POSTED_NAMES = [*FORM_SCALARS, *(f"{name}[]" for name in FORM_LISTS)]

# Form lists whose codes aren't enforced by validation, mapped to their code lists.
UNENFORCED_LISTS = {
    **{name: "change_type" for name in FORM_LISTS if name.endswith("change_type")},
    "pack_uom": "package_uom",
    "pack_weight_uom": "weight_uom",
    "pack_dim_uom": "dimension_uom",
    "asset_media_type": "media_type",
}


def pivot_posted_fields(fields: DataFrame) -> DataFrame:
    """Pivot posted fields into one row per submission with the `product_forms` schema, ignoring unknown fields.

    Scalars take their first value; lists, posted as `name[]`, take all values in order. Field names are encoded as
    integers before the single shuffle. Sorting by that index gives one array per form with a slice per field.
    """
    entry = F.struct("slot", "pos", F.coalesce("field_value", F.lit("")).alias("value"))
    grouped = (
        fields.withColumn(
            "slot",
            F.array_position(F.lit(POSTED_NAMES), F.col("field_name")).cast("int"),
        )
        .groupBy("submission_id")
        .agg(
            F.min(F.struct("pos", "batch_id", "submitted_at")).alias("opening"),
            F.sort_array(F.collect_set(F.when(F.col("slot") > 0, entry))).alias(
                "posts"
            ),
        )
    )

    def get_field_start(entry: Column, i: Column) -> Column:
        return F.when(~entry["slot"].eqNullSafe(F.get("posts", i - 1)["slot"]), i)

    def get_field_values(start: Column, i: Column) -> Column:
        return F.slice(
            "entries",
            start + 1,
            F.coalesce(F.get("starts", i + 1), F.size("entries")) - start,
        )

    with_field_map = grouped.withColumns(
        {
            "slots": F.col("posts.slot"),
            "entries": F.col("posts.value"),
            "starts": F.array_compact(F.transform("posts", get_field_start)),
        }
    ).withColumn(
        "posted",
        F.map_from_arrays(
            F.transform("starts", lambda i: F.get("slots", i)),
            F.transform("starts", get_field_values),
        ),
    )
    field_map = F.col("posted")
    empty_string = F.lit("")
    empty_array = F.array()
    first_list_index = len(FORM_SCALARS) + 1
    return with_field_map.select(
        "submission_id",
        "opening.batch_id",
        "opening.submitted_at",
        *(
            F.ifnull(field_map[i][0], empty_string).alias(name)
            for i, name in enumerate(FORM_SCALARS, 1)
        ),
        *(
            F.ifnull(field_map[i], empty_array).alias(name)
            for i, name in enumerate(FORM_LISTS, first_list_index)
        ),
    )


def assemble_forms(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Pivot posted name/value pairs into `product_forms`, and write unrecognized field counts to `unknown_fields`.

    Returns each form with its list entry count and its lists serialized as one string, `name=a|b;name=c`.
    """
    fields = spark.read.schema(schemas.FORM_FIELDS).parquet(
        f"{source}/form_fields.parquet"
    )
    unknown_counts = (
        fields.filter(
            F.col("field_name").isNull() | ~F.col("field_name").isin(POSTED_NAMES)
        )
        .groupBy("submission_id")
        .agg(F.count_distinct("pos").alias("unknown_fields"))
    )
    tables = {
        "product_forms": pivot_posted_fields(fields),
        "unknown_fields": unknown_counts,
    }
    with new_run(spark, output) as run_path:
        in_parallel(
            spark,
            (
                partial(table.write.parquet, f"{run_path}/{name}")
                for name, table in tables.items()
            ),
        )

    def serialize_list(name: Column, values: Column) -> Column:
        return F.when(
            F.size(values) > 0, F.concat(name, F.lit("="), F.array_join(values, "|"))
        )

    lists = F.array(*FORM_LISTS)
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{run_path}/product_forms"
    )
    unknown_counts = spark.read.schema(unknown_counts.schema).parquet(
        f"{run_path}/unknown_fields"
    )
    return forms.join(unknown_counts, "submission_id", "left").select(
        "submission_id",
        "batch_id",
        "submitted_at",
        *FORM_SCALARS,
        F.size(F.flatten(lists)).cast("long").alias("list_entries"),
        F.coalesce("unknown_fields", F.lit(0)).alias("unknown_fields"),
        F.array_join(
            F.zip_with(F.lit(list(FORM_LISTS)), lists, serialize_list), ";"
        ).alias("lists_text"),
    )


@cache
def owner_columns() -> tuple[Column, ...]:
    """Return the columns that identify a row's submission, batch, vendor and SKU."""
    vendor = trimmed("vendor_name").alias("vendor")
    sku = trimmed("sku").alias("sku")
    return F.col("submission_id"), F.col("batch_id"), vendor, sku


@cache
def list_length(form_list: str) -> Column:
    """Return the length of a form list, treating null as empty."""
    return F.coalesce(F.array_size(form_list), F.lit(0))


def build_item_table(forms: DataFrame) -> DataFrame:
    """Select each form's ten scalar fields as trimmed, non-null values."""
    columns = (trimmed(field).alias(column) for field, column, _ in ITEM_FIELDS)
    return forms.select("submission_id", "batch_id", F.lit(0).alias("pos"), *columns)


def _is_entered(section: Section, get_value: Callable[[str], Column]) -> Column:
    """Return whether all required fields are non-empty, or any field if none are required. Whitespace is non-empty."""
    return reduce(
        and_ if section.needs else or_,
        (get_value(name) != "" for name in section.needs or section.lists),
    )


def build_section_table(forms: DataFrame, section: Section) -> DataFrame:
    """Build a detail table, truncating lists to the shortest and skipping empty entries. `pos` is the source index."""
    min_length = F.least(*map(list_length, section.lists))
    entries = F.slice(
        F.arrays_zip(F.sequence(F.lit(0), min_length), *section.lists), 1, min_length
    )
    columns = (
        trimmed(name).alias(column)
        for name, column in zip(section.lists, section.columns)
    )
    return (
        forms.select(*owner_columns(), *section.lists)
        .select(
            "submission_id",
            "batch_id",
            "vendor",
            "sku",
            F.inline(entries).alias("pos", *section.lists),
        )
        .filter(_is_entered(section, F.col))
        .select("submission_id", "batch_id", "pos", "vendor", "sku", *columns)
    )


@cache
def detail_row_count() -> Column:
    """Count the rows that a form produces across all six detail tables."""

    def count_section_rows(section: Section) -> Column:
        truncated = F.slice(
            section.lists[0], 1, F.least(*map(list_length, section.lists))
        )
        populated = F.filter(
            truncated, lambda _, i: _is_entered(section, lambda name: F.get(name, i))
        )
        return F.coalesce(F.array_size(populated), F.lit(0))

    return reduce(add, map(count_section_rows, SECTIONS)).cast("long")


def parse_stored_cells(cells: Column, section: Section) -> list[Column]:
    """Unpack the `cells` of a `stored_details` row into the section's columns, padding with '' and dropping extras."""
    return [
        F.coalesce(F.get(cells, i), F.lit("")).alias(column)
        for i, column in enumerate(section.columns)
    ]


def parse_stored_section(details: DataFrame, section: Section) -> DataFrame:
    """Filter `stored_details` to the section's sheet and unpack its cells into columns."""
    section_rows = details.filter(F.col("sheet") == section.sheet_name)
    columns = parse_stored_cells(F.col("cells"), section)
    return section_rows.select(
        "submission_id", "batch_id", "stored_at", "pos", "vendor", "sku", *columns
    )


def item_master(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned scalar fields of every form."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return build_item_table(forms).drop("pos")


def descriptions(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per product description."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return build_section_table(forms, model.DESCRIPTIONS).drop("batch_id")


def extended_info(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per coded extended information entry."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return build_section_table(forms, model.EXTENDED_INFO).drop("batch_id")


def attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per attribute name/value pair."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return build_section_table(forms, model.ATTRIBUTES).drop("batch_id")


def part_interchange(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per cross-reference to another brand's part number."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return build_section_table(forms, model.PART_INTERCHANGE).drop("batch_id")


def packages(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per package, with its weight and dimensions as submitted."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return build_section_table(forms, model.PACKAGES).drop("batch_id")


def digital_assets(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per media file that has both a type and a name."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return build_section_table(forms, model.DIGITAL_ASSETS).drop("batch_id")


def ragged_list_losses(spark: SparkSession, source: str) -> DataFrame:
    """Count the non-blank values dropped per form and section because of mismatched list lengths."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )

    def count_dropped(prefix: str, list_fields: Sequence[str], limit: Column) -> Column:
        max_length = F.greatest(*map(list_length, list_fields))
        tails = F.transform(
            F.array_compact(F.array(*list_fields)),
            lambda values: F.slice(values, limit + 1, F.size(values)),
        )
        dropped_values = F.filter(F.flatten(tails), lambda value: trimmed(value) != "")
        stats = F.struct(
            F.lit(prefix).alias("section_name"),
            limit.alias("kept_entries"),
            max_length.alias("longest_list"),
            F.size(dropped_values).cast("long").alias("lost_values"),
        )
        return F.when(max_length > limit, stats)

    section_stats = F.array(
        *(
            count_dropped(
                section.prefix, section.lists, F.least(*map(list_length, section.lists))
            )
            for section in SECTIONS
        ),
        count_dropped("level", PRICE_LEVEL_LISTS, list_length("level_type")),
    )
    return forms.select(
        "submission_id",
        F.inline(F.filter(section_stats, lambda section: section["lost_values"] > 0)),
    )


def audit_unenforced_codes(spark: SparkSession, source: str) -> DataFrame:
    """Count unknown change types, package units and media types, which validation doesn't reject."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    codes = CodeLists.load(code_lists, *UNENFORCED_LISTS.values())

    def find_unknown_codes(field: str, list_name: str) -> Column:
        values = F.coalesce(field, F.array())
        unknown = F.filter(
            values,
            lambda value: (value != "") & ~codes.contains(list_name, trimmed(value)),
        )
        return F.transform(
            unknown,
            lambda value: F.struct(
                F.lit(field).alias("field_name"), trimmed(value).alias("bad_value")
            ),
        )

    unknown_codes = F.concat(
        *(
            find_unknown_codes(field, list_name)
            for field, list_name in UNENFORCED_LISTS.items()
        )
    )
    return (
        forms.select(
            "submission_id",
            trimmed("vendor_name").alias("vendor"),
            F.inline(unknown_codes),
        )
        .filter(F.col("bad_value") != "")
        .groupBy("field_name", "bad_value", "vendor")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("submission_id").alias("forms"),
        )
        .groupBy("field_name", "bad_value")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("forms").alias("forms"),
            F.count_if(F.col("vendor") != "").alias("vendor_count"),
        )
    )

"""Build the Pricing table: one row per price level of a form, populated according to the level's pricing method.

The length of `level_type` determines the number of levels. Shorter arrays are treated as padded, and extra values are
ignored. The eight methods are branches of a single projection, so each level reads only its own method's arrays. Large
expressions are cached because building each one takes hundreds of JVM calls.
"""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import make_struct, to_double, trimmed
from partsdock.jobs.products import owner_columns
from partsdock.model import EHC_FEES, PRICING, PRODUCT_KEY
from partsdock.sources.codes import CodeLists

# Pricing columns common to all levels, mapped to their source form lists.
HEADER_CELLS = {
    "currency": "level_currency",
    "moq_unit": "level_moq_uom",
    "moq": "level_moq_qty",
    "pricing_change_type": "level_price_change_type",
    "pricing_type": "level_type",
    "tier_min_qty": "level_tier_min_qty",
    "tier_max_qty": "level_tier_max_qty",
}

# Method-specific Pricing columns, mapped to their source form lists.
METHOD_CELLS = {
    "net_cost": {
        "list_price": "level_net_list_price",
        "pricing_amount": "level_net_net_cost",
        "effective_date": "level_net_effective_date",
    },
    "price_levels": {
        "list_price": "level_pl_list_price",
        "jobber_price": "level_pl_jobber_price",
        "pricing_amount": "level_pl_net_cost",
        "effective_date": "level_pl_effective_date",
    },
    "discount_based": {
        "list_price": "level_db_list_price_opt",
        "discount_pct": "level_db_discount_pct",
        "pricing_amount": "level_db_base_price",
        "effective_date": "level_db_effective_date",
    },
    "ehc_based": {
        "pricing_amount": "level_ehc_base_price",
        **{fee: f"level_{fee}" for fee in EHC_FEES},
    },
    "promo_pricing": {
        "pricing_amount": "level_pr_promo_price",
        "start_date": "level_pr_start_date",
        "end_date": "level_pr_end_date",
    },
    "quote_pricing": {
        "pricing_amount": "level_qt_price",
        "start_date": "level_qt_start_date",
        "end_date": "level_qt_end_date",
        "notes": "level_qt_number",
    },
    "tender_pricing": {
        "pricing_amount": "level_td_price",
        "start_date": "level_td_start_date",
        "end_date": "level_td_end_date",
        "notes": "level_td_number",
    },
    "core_pricing": {
        "core_part_number": "level_core_part_number",
        "core_cost": "level_core_list_price",
    },
}

# Notes column text per method. Quote and tender notes are left empty when the reference number is missing.
NOTES = {
    "ehc_based": "EHC fees provided by region.",
    "quote_pricing": "Quote #: ",
    "tender_pricing": "Tender #: ",
}

# A level is in use if any field in the first group is non-blank, or any in the second is non-empty (whitespace counts).
_USED_IF_FILLED = (
    "level_type",
    "level_pricing_method",
    "level_currency",
    "level_moq_uom",
    "level_moq_qty",
)
_USED_IF_TOUCHED = (
    *METHOD_CELLS["net_cost"].values(),
    *METHOD_CELLS["price_levels"].values(),
    "level_db_base_price",
    "level_db_discount_pct",
    "level_db_effective_date",
    "level_ehc_base_price",
    "level_pr_promo_price",
    "level_qt_price",
    "level_td_price",
)

_LIMB_DIGITS, _LIMBS = 18, 18


def map_price_levels(func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func` to each price level's trimmed method and index, and return the results as an array."""
    methods = F.transform(
        F.coalesce("level_type", F.array()),
        lambda _, i: trimmed(F.get("level_pricing_method", i)),
    )
    return F.transform(methods, func)


def level_is_used(i: Column) -> Column:
    """Return whether level `i` is subject to validation. A null result means false."""
    non_blank_checks = (trimmed(F.get(name, i)) != "" for name in _USED_IF_FILLED)
    return reduce(
        or_, [*non_blank_checks, *(F.get(name, i) != "" for name in _USED_IF_TOUCHED)]
    )


def _level_is_priced(i: Column) -> Column:
    """Return whether level `i` yields a Pricing row. Includes levels with only a core charge, which skip validation."""
    return reduce(
        or_,
        (F.get(name, i) != "" for name in METHOD_CELLS["core_pricing"].values()),
        level_is_used(i),
    )


@cache
def price_row_count() -> Column:
    """Count the Pricing rows that a form produces."""
    priced_levels = F.filter("level_type", lambda _, i: _level_is_priced(i))
    return F.coalesce(F.array_size(priced_levels), F.lit(0)).cast("long")


def _round_to_ten_thousandths(fraction: Column) -> Column:
    """Multiply `fraction` by 10,000 and round as if the product were exact.

    Floating-point error affects rounding only when the product is an exact .5 tie. Multiplying the high and low bits
    separately is lossless and shows which side of the tie the exact product is on.
    """
    product = fraction * 10_000
    low_bits = fraction % 2.0**-30
    error = (fraction - low_bits) * 10_000 - product + low_bits * 10_000
    return F.rint(
        product + F.when(product % 1 == 0.5, F.signum(error) / 4).otherwise(0.0)
    ).cast("int")


def _format_large_double(magnitude: Column) -> Column:
    """Format a double beyond bigint range exactly: double its top 60 bits in decimal limbs once per remaining bit."""
    base = F.lit(10**_LIMB_DIGITS)
    zero = F.lit(0).cast("long")
    shift = F.log2(magnitude).cast("int") - 60
    high_bits = (magnitude / F.pow(2.0, shift)).cast("long")

    def double_limbs(limbs: Column, _: Column) -> Column:
        def get_carry(i: Column) -> Column:
            return F.when(F.get(limbs, i + 1) * 2 >= base, 1).otherwise(0)

        return F.transform(limbs, lambda limb, i: limb * 2 % base + get_carry(i))

    initial = F.concat(
        F.array_repeat(zero, _LIMBS - 2),
        F.array(F.call_function("div", high_bits, base), high_bits % base),
    )
    limbs = F.aggregate(F.sequence(F.lit(1), shift), initial, double_limbs)
    digits = F.array_join(
        F.transform(limbs, lambda limb: F.lpad(limb.cast("string"), _LIMB_DIGITS, "0")),
        "",
    )
    return F.regexp_replace(digits, "^0+", "")


def four_places(number: Column) -> Column:
    """Format a double's exact binary value to four decimal places, rounding half to even like C's `%.4f`.

    Spark's formatters round from the shortest decimal representation, which shifts some prices by 0.0001.
    """
    magnitude = F.abs(number)
    is_negative = (number < 0) | ((number == 0) & number.cast("string").startswith("-"))
    digits = (
        F.when(
            magnitude < 9e18,
            (
                magnitude.cast("long")
                + _round_to_ten_thousandths(magnitude % 1) * Decimal("0.0001")
            ).cast("string"),
        )
        .when(
            magnitude < math.inf,
            F.concat(_format_large_double(magnitude), F.lit(".0000")),
        )
        .when(magnitude == math.inf, "inf")
    )
    return F.when(F.isnan(number), "nan").otherwise(
        F.concat(F.when(is_negative, "-").otherwise(""), digits)
    )


def _discounted_price(base_price: Column, discount: Column) -> Column:
    """Return the net price to four decimals, or `base_price` if either input is non-numeric. An empty discount is 0."""
    net_price = to_double(base_price) * (
        1 - F.when(discount == "", 0.0).otherwise(to_double(discount))
    )
    # Wrap the net price in a single-element array so it is evaluated once, however often the formatter references it.
    return F.coalesce(F.transform(F.array(net_price), four_places)[0], base_price)


def _method_cells(method: Column, i: Column, methods: Sequence[str]) -> Column:
    """Build a struct of the columns used by `methods`. Columns that the level's own method doesn't populate are ''."""
    exprs_by_method = {}
    for name in methods:
        exprs = exprs_by_method[name] = {
            column: trimmed(F.get(field, i))
            for column, field in METHOD_CELLS[name].items()
        }
        if name == "discount_based":
            exprs["pricing_amount"] = _discounted_price(
                exprs["pricing_amount"], exprs["discount_pct"]
            )
        if "notes" in exprs:
            exprs["notes"] = F.when(
                exprs["notes"] != "", F.concat(F.lit(NOTES[name]), exprs["notes"])
            ).otherwise("")
        elif name in NOTES:
            exprs["notes"] = F.lit(NOTES[name])

    columns = [
        column
        for column in PRICING.columns
        if any(column in exprs for exprs in exprs_by_method.values())
    ]
    defaults = {column: F.lit("").alias(column) for column in columns}

    def build_row(exprs: dict[str, Column]) -> Column:
        return F.struct(
            *(
                exprs[column].alias(column) if column in exprs else defaults[column]
                for column in columns
            )
        )

    return F.coalesce(
        *(
            F.when(method == name, build_row(exprs))
            for name, exprs in exprs_by_method.items()
        ),
        build_row({}),
    )


@cache
def _level_cells() -> Column:
    """Build a struct of trimmed values for the level at `pos`. Columns that its `method` doesn't populate are ''."""
    method, i = F.col("method"), F.col("pos")
    exprs = {column: trimmed(F.get(field, i)) for column, field in HEADER_CELLS.items()}
    for column in PRICING.columns:
        fields = {
            name: mapping[column]
            for name, mapping in METHOD_CELLS.items()
            if column in mapping
        }
        if fields:
            exprs[column] = trimmed(
                F.coalesce(
                    *(F.when(method == name, F.get(fields[name], i)) for name in fields)
                )
            )
    return make_struct(**exprs)


@cache
def _derived_cells(codes: CodeLists) -> dict[str, Column]:
    """Return expressions for the derived Pricing columns, keyed by column name."""
    method, change_type, amount, number = map(
        F.col, ("method", "pricing_change_type", "pricing_amount", "notes")
    )
    notes = (
        F.when(
            (method == name) & ((number != "") | ("notes" not in METHOD_CELLS[name])),
            F.concat(F.lit(text), number),
        )
        for name, text in NOTES.items()
    )
    discounted = _discounted_price(amount, F.col("discount_pct"))
    return {
        "pricing_method": codes.label("pricing_method", method),
        "pricing_change_type": F.when(change_type == "", "A").otherwise(change_type),
        "pricing_amount": F.when(method == "discount_based", discounted).otherwise(
            amount
        ),
        "multiplier": F.lit(""),
        "notes": F.coalesce(*notes, F.lit("")),
    }


def build_price_table(forms: DataFrame, codes: CodeLists) -> DataFrame:
    """Build all 35 Pricing columns for each populated level. Columns that a method doesn't use are ''."""
    i = F.col("pos")
    list_fields = (
        field
        for mapping in (HEADER_CELLS, *METHOD_CELLS.values())
        for field in mapping.values()
    )
    # A projection containing a lambda copies every array it references. `inline` separates value extraction from
    # the discount lambdas, so individual elements are read directly from the scan.
    return (
        forms.select(*owner_columns(), "level_pricing_method", *list_fields)
        .select("*", F.posexplode("level_type").alias("pos", "level"))
        .filter(_level_is_priced(i))
        .withColumn("method", trimmed(F.get("level_pricing_method", i)))
        .select(
            "submission_id",
            "batch_id",
            "pos",
            *PRODUCT_KEY,
            "method",
            F.inline(F.array(_level_cells())),
        )
        .withColumns(_derived_cells(codes.only("pricing_method")))
        .select("submission_id", "batch_id", "pos", *PRICING.columns)
    )


@cache
def _method_labels(codes: CodeLists) -> Column:
    labels = map_price_levels(
        lambda method, i: F.when(
            _level_is_priced(i), codes.label("pricing_method", method)
        )
    )
    return F.array_join(F.sort_array(F.array_distinct(labels)), ", ")


def build_summary_table(forms: DataFrame, codes: CodeLists) -> DataFrame:
    """Build one row per form with its identifiers, product status and sorted pricing method labels."""
    status = trimmed("product_status").alias("product_status")
    return forms.select(
        *owner_columns(),
        status,
        _method_labels(codes.only("pricing_method")).alias("pricing_methods"),
    )


def _get_prices_for_methods(forms: DataFrame, *methods: str) -> DataFrame:
    """Return the levels that use `methods`, with only those methods' columns. Other methods' arrays aren't read."""

    def build_level(method: Column, i: Column) -> Column:
        values = _method_cells(method, i, methods).alias("own")
        return F.when(
            method.isin(*methods),
            F.struct(i.alias("pos"), method.alias("method_code"), values),
        )

    levels = forms.select(
        "submission_id", F.inline(F.array_compact(map_price_levels(build_level)))
    )
    return levels.select("submission_id", "pos", "method_code", "own.*")


def pricing_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the 35-column Pricing table covering all eight pricing methods."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    return build_price_table(forms, CodeLists.load(code_lists, "pricing_method")).drop(
        "batch_id"
    )


def product_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per submitted product with its status and pricing methods."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    return build_summary_table(
        forms, CodeLists.load(code_lists, "pricing_method")
    ).drop("batch_id")


def price_net_costs(spark: SparkSession, source: str) -> DataFrame:
    """Return levels with a vendor-supplied net cost, with or without a jobber price."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return _get_prices_for_methods(forms, "net_cost", "price_levels")


def price_discount(spark: SparkSession, source: str) -> DataFrame:
    """Return net prices computed from a base price and a discount, to four decimals."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return _get_prices_for_methods(forms, "discount_based").drop("method_code")


def price_ehc_fees(spark: SparkSession, source: str) -> DataFrame:
    """Return base prices with their environmental handling charges (EHC) per region."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return _get_prices_for_methods(forms, "ehc_based").drop("method_code")


def price_dated_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return promo, quote and tender prices with their date ranges and reference numbers."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return _get_prices_for_methods(
        forms, "promo_pricing", "quote_pricing", "tender_pricing"
    )


def price_core(spark: SparkSession, source: str) -> DataFrame:
    """Return core charges (deposits on returnable parts) with the core part number."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return _get_prices_for_methods(forms, "core_pricing").drop("method_code")

"""Validation rules for product forms, and jobs that apply all rules or a single rule group.

The rules compile to a single projection that produces an ordered array of violations per form. It needs no shuffle,
Python UDFs or state, so the same code validates both batch and streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import NUMERIC_PATTERN, matches, to_double, trimmed, to_utc_ntz
from partsdock.jobs.pricing import map_price_levels, level_is_used
from partsdock.jobs.products import list_length, owner_columns
from partsdock.model import EHC_FEES
from partsdock.sources.codes import CodeLists
from partsdock.sources.scratch import prepare_for_content_join, scratch_space
from partsdock.sources.store import new_run

# The code lists that the rules enforce.
ENFORCED_LISTS = (
    "hazmat_flag",
    "product_status",
    "barcode_type",
    "quantity_uom",
    "level_type",
    "pricing_method",
    "currency",
)

_VIOLATIONS_TYPE = (
    "array<struct<level_no int, field_name string, check_name string, value string>>"
)


class RuleGroup(Enum):
    """Groups of rules that can be applied independently."""

    ITEM_FIELDS = "item fields"
    BARCODE = "barcode"
    QUANTITIES = "quantities"
    DESCRIPTION_LENGTH = "description length"
    PRICING_PRESENT = "pricing present"
    LEVEL_HEADER = "level header"
    COST_METHODS = "cost methods"
    EHC = "environmental charges"
    DATED_OFFERS = "dated offers"


@dataclass(frozen=True)
class FieldContext:
    """Inputs to a check: the field value, a lookup for other fields of the same form or level, and the code lists."""

    value: Column
    beside: Callable[[str], Column]
    codes: CodeLists


@dataclass(frozen=True)
class Check:
    """A named failure predicate. A `strict` check fails every value with leading or trailing whitespace."""

    name: str
    fails: Callable[[FieldContext], Column]
    strict: bool = False


@dataclass(frozen=True)
class FieldRule:
    """Checks for one field. An empty value fails only if required; other values report their first failed check."""

    topic: RuleGroup
    field: str
    required: bool
    checks: tuple[Check, ...]


def required(group: RuleGroup, field: str, *checks: Check) -> FieldRule:
    return FieldRule(group, field, True, checks)


def optional(group: RuleGroup, field: str, *checks: Check) -> FieldRule:
    return FieldRule(group, field, False, checks)


def listed(list_name: str) -> Check:
    return Check(
        "not_listed", lambda ctx: ~ctx.codes.contains(list_name, ctx.value), strict=True
    )


def matches_pattern(name: str, pattern: str) -> Check:
    """Build a check that the whole value matches `pattern`, which must not allow leading or trailing whitespace."""
    return Check(name, lambda ctx: ~matches(ctx.value, pattern), strict=True)


def barcode_length(name: str, barcode_type: str, *lengths: int) -> Check:
    def has_invalid_length(ctx: FieldContext) -> Column:
        return ~F.length(ctx.value).isin(*lengths) & (
            trimmed(ctx.beside("barcode_type")) == barcode_type
        )

    return Check(name, has_invalid_length)


def not_before(start_field: str) -> Check:
    return Check(
        "before_start", lambda ctx: ctx.value < trimmed(ctx.beside(start_field))
    )


IS_NUMERIC = matches_pattern("not_numeric", NUMERIC_PATTERN)
# Spark orders NaN above every number, but a NaN discount should not be reported as out of range.
IS_FRACTION = Check(
    "out_of_range", lambda ctx: ~F.nanvl(to_double(ctx.value), F.lit(0.0)).between(0, 1)
)
# Dates are compared as strings and never parsed.
NOT_IN_PAST = Check(
    "in_past",
    lambda ctx: ctx.value < to_utc_ntz("submitted_at").cast("date").cast("string"),
)


def _cost_rules(
    prefix: str, *prices: str, fraction: str | None = None
) -> tuple[FieldRule, ...]:
    return (
        *(
            required(RuleGroup.COST_METHODS, f"{prefix}_{price}", IS_NUMERIC)
            for price in prices
        ),
        *(
            [
                required(
                    RuleGroup.COST_METHODS,
                    f"{prefix}_{fraction}",
                    IS_NUMERIC,
                    IS_FRACTION,
                )
            ]
            if fraction
            else []
        ),
        required(RuleGroup.COST_METHODS, f"{prefix}_effective_date", NOT_IN_PAST),
    )


def _offer_rules(prefix: str, price: str) -> tuple[FieldRule, ...]:
    return (
        required(RuleGroup.DATED_OFFERS, f"{prefix}_{price}", IS_NUMERIC),
        required(RuleGroup.DATED_OFFERS, f"{prefix}_start_date"),
        required(
            RuleGroup.DATED_OFFERS,
            f"{prefix}_end_date",
            not_before(f"{prefix}_start_date"),
        ),
    )


# Vendor registration is validated with a join rather than a `Check`; see `with_violations`.
ITEM_RULES = (
    required(RuleGroup.ITEM_FIELDS, "vendor_name"),
    required(RuleGroup.ITEM_FIELDS, "sku"),
    optional(
        RuleGroup.ITEM_FIELDS, "unspsc_code", matches_pattern("format", "[0-9]{8}")
    ),
    optional(RuleGroup.ITEM_FIELDS, "hazmat_flag", listed("hazmat_flag")),
    optional(RuleGroup.ITEM_FIELDS, "product_status", listed("product_status")),
    optional(
        RuleGroup.BARCODE,
        "barcode_number",
        matches_pattern("not_digits", "[0-9]+"),
        barcode_length("upc_length", "UPC", 12),
        barcode_length("ean_length", "EAN", 14),
        barcode_length("untyped_length", "", 12, 14),
    ),
    optional(RuleGroup.ITEM_FIELDS, "barcode_type", listed("barcode_type")),
    optional(RuleGroup.ITEM_FIELDS, "quantity_uom", listed("quantity_uom")),
    optional(RuleGroup.QUANTITIES, "quantity_size", IS_NUMERIC),
)

# Description codes with a length limit, and their maximum length.
SHORT_DESCRIPTION_CODES = ("DES", "SHO")
SHORT_DESCRIPTION_LENGTH = 40

LEVEL_RULES = (
    required(RuleGroup.LEVEL_HEADER, "level_type", listed("level_type")),
    required(RuleGroup.LEVEL_HEADER, "level_pricing_method", listed("pricing_method")),
    required(RuleGroup.LEVEL_HEADER, "level_currency", listed("currency")),
    optional(RuleGroup.QUANTITIES, "level_moq_qty", IS_NUMERIC),
    optional(RuleGroup.QUANTITIES, "level_moq_uom", listed("quantity_uom")),
    optional(RuleGroup.QUANTITIES, "level_tier_min_qty", IS_NUMERIC),
    optional(RuleGroup.QUANTITIES, "level_tier_max_qty", IS_NUMERIC),
)

METHOD_RULES = {
    "net_cost": _cost_rules("level_net", "list_price", "net_cost"),
    "price_levels": _cost_rules("level_pl", "list_price", "jobber_price", "net_cost"),
    "discount_based": _cost_rules("level_db", "base_price", fraction="discount_pct"),
    "ehc_based": (
        required(RuleGroup.EHC, "level_ehc_base_price", IS_NUMERIC),
        *(
            optional(RuleGroup.EHC, f"level_{field}", IS_NUMERIC)
            for field in ("ehc_canadian_blue", "ehc_qty_case", "ehc_moq", *EHC_FEES)
        ),
    ),
    "promo_pricing": _offer_rules("level_pr", "promo_price"),
    "quote_pricing": _offer_rules("level_qt", "price"),
    "tender_pricing": _offer_rules("level_td", "price"),
}

# Vendor-facing error message templates. The first argument is the field name and the second is its value.
MESSAGES = {
    "required": "please fill in %1$s.",
    "not_listed": '%1$s "%2$s" is not one of the allowed values.',
    "format": '%1$s "%2$s" should be eight digits.',
    "not_digits": '%1$s "%2$s" may hold digits only.',
    "upc_length": '%1$s "%2$s" needs 12 digits to be a UPC.',
    "ean_length": '%1$s "%2$s" needs 14 digits to be an EAN.',
    "untyped_length": '%1$s "%2$s" needs 12 or 14 digits.',
    "not_numeric": '%1$s "%2$s" is not a number.',
    "too_long": f'%1$s "%2$s" is longer than the {SHORT_DESCRIPTION_LENGTH} characters of a short description.',
    "no_levels": "the product has no price level.",
    "none_used": "all price levels are blank.",
    "out_of_range": '%1$s "%2$s" should be a fraction from 0 to 1.',
    "in_past": '%1$s "%2$s" lies before the day of submission.',
    "before_start": '%1$s "%2$s" lies before the start date.',
}


def _violation(
    level_no: Column, field: str, check_name: Column, value: Column
) -> Column:
    field_name = F.lit(field).alias("field_name")
    return F.struct(
        level_no.alias("level_no"),
        field_name,
        check_name.alias("check_name"),
        value.alias("value"),
    )


def _evaluate_rules(
    rules: Sequence[FieldRule],
    level_no: Column,
    get_field: Callable[[str], Column],
    codes: CodeLists,
) -> Column:
    """Return the violations of `rules` for one form or level. `get_field` looks up a raw field value by name."""

    def evaluate_rule(rule: FieldRule) -> Column:
        raw_ctx = FieldContext(get_field(rule.field), get_field, codes)
        trimmed_ctx = FieldContext(trimmed(raw_ctx.value), get_field, codes)
        check_name = F.when(
            trimmed_ctx.value == "",
            F.lit("required" if rule.required else None).cast("string"),
        )
        for check in rule.checks:
            check_name = check_name.when(check.fails(trimmed_ctx), check.name)
        violation = _violation(level_no, rule.field, check_name, raw_ctx.value)
        # Check the raw value first: trimming costs more than checking, and most values are empty or already valid.
        if rule.checks and rule.checks[0].strict:
            violation = F.when(
                ~reduce(or_, (check.fails(raw_ctx) for check in rule.checks)), None
            ).otherwise(violation)
        return violation if rule.required else F.when(raw_ctx.value != "", violation)

    return F.filter(
        F.array(*map(evaluate_rule, rules)).cast(_VIOLATIONS_TYPE),
        lambda violation: violation["check_name"].isNotNull(),
    )


def _description_length_violations() -> Column:
    """Return short descriptions over the length limit, including entries omitted from the Descriptions table."""

    def check_length(value: Column, i: Column) -> Column:
        code = trimmed(F.get("desc_code", i))
        is_too_long = (
            (F.octet_length(value) > SHORT_DESCRIPTION_LENGTH)
            & F.array_contains(F.lit(list(SHORT_DESCRIPTION_CODES)), code)
            & (F.length(trimmed(value)) > SHORT_DESCRIPTION_LENGTH)
        )
        return F.when(
            is_too_long,
            F.struct(i.alias("pos"), code.alias("code"), value.alias("value")),
        )

    return F.array_compact(
        F.transform(F.coalesce("desc_value", F.array()), check_length)
    )


def _missing_pricing() -> Column:
    used_levels = F.filter("level_type", lambda _, i: level_is_used(i))
    return F.when(list_length("level_type") == 0, "no_levels").when(
        F.size(used_levels) == 0, "none_used"
    )


@cache
def _build_violations_column(
    codes: CodeLists, topics: tuple[RuleGroup, ...], extra_rules: tuple[FieldRule, ...]
) -> Column:
    """Build the violations expression. Cached because building the full rule set takes thousands of JVM calls."""
    no_violations = F.array().cast(_VIOLATIONS_TYPE)
    item_level_no = F.lit(0)

    def select_rules(rules: Iterable[FieldRule]) -> list[FieldRule]:
        return [rule for rule in rules if rule.topic in topics]

    def build_length_violation(entry: Column) -> Column:
        return _violation(
            item_level_no, "desc_value", F.lit("too_long"), entry["value"]
        )

    def validate_level(method: Column, i: Column) -> Column:
        def apply_rules(rules: Iterable[FieldRule]) -> Column:
            return _evaluate_rules(
                select_rules(rules), i + 1, lambda field: F.get(field, i), codes
            )

        common_violations = (
            F.when(level_is_used(i), apply_rules(LEVEL_RULES)).otherwise(no_violations)
            if select_rules(LEVEL_RULES)
            else no_violations
        )
        # A level with a pricing method always counts as used, so no `level_is_used` guard is needed.
        method_violations = (
            F.when(method == name, apply_rules(rules))
            for name, rules in METHOD_RULES.items()
            if select_rules(rules)
        )
        return F.concat(
            common_violations, F.coalesce(*method_violations, no_violations)
        )

    violation_arrays = [
        _evaluate_rules(
            [*select_rules(ITEM_RULES), *extra_rules], item_level_no, F.col, codes
        )
    ]
    if RuleGroup.DESCRIPTION_LENGTH in topics:
        violation_arrays.append(
            F.transform(_description_length_violations(), build_length_violation)
        )
    if RuleGroup.PRICING_PRESENT in topics:
        reasons = F.array_compact(F.array(_missing_pricing()))
        violation_arrays.append(
            F.transform(
                reasons,
                lambda reason: _violation(
                    item_level_no, "level_type", reason, F.lit("")
                ),
            )
        )
    if any(map(select_rules, [LEVEL_RULES, *METHOD_RULES.values()])):
        violation_arrays.append(F.flatten(map_price_levels(validate_level)))
    return F.concat(*violation_arrays)


def with_violations(
    forms: DataFrame,
    vendors: DataFrame | None,
    codes: CodeLists,
    topics: Iterable[RuleGroup] = RuleGroup,
    extra_rules: Iterable[FieldRule] = (),
) -> DataFrame:
    """Add `violations`, the form's failed checks in reporting order. Only the fields needed by `topics` are read.

    `vendors` is the vendor registry; pass None to skip the registration check. It is joined after rule evaluation to
    avoid shuffling the array columns if the registry is too large to broadcast. `extra_rules` are custom item rules.
    """
    validated_forms = forms.withColumn(
        "violations", _build_violations_column(codes, tuple(topics), tuple(extra_rules))
    )
    if vendors is None:
        return validated_forms

    vendor = F.col("_vendor")
    violations = F.col("violations")
    vendor_violation = F.array(
        _violation(F.lit(0), "vendor_name", F.lit("not_listed"), vendor)
    )
    is_unregistered = F.col("_listed").isNull() & (vendor != "")
    return (
        validated_forms.withColumn("_vendor", trimmed("vendor_name"))
        .join(
            vendors.select(
                F.col("vendor").alias("_vendor"), F.lit(True).alias("_listed")
            ),
            "_vendor",
            "left",
        )
        .withColumn(
            "violations",
            F.when(is_unregistered, F.concat(vendor_violation, violations)).otherwise(
                violations
            ),
        )
        .drop("_vendor", "_listed")
    )


def _format_violation(violation: Column) -> Column:
    """Format a violation as a vendor-facing error message, or return null if the violation is null."""
    templates = F.map_from_arrays(F.lit(list(MESSAGES)), F.lit(list(MESSAGES.values())))
    template = F.coalesce(
        templates[violation["check_name"]], F.lit('%1$s "%2$s" is not accepted.')
    )
    level_no = violation["level_no"]
    location = F.when(level_no == 0, "Product").otherwise(
        F.concat(F.lit("Price level "), level_no)
    )
    return F.concat(
        location,
        F.lit(": "),
        F.printf(template, violation["field_name"], trimmed(violation["value"])),
    )


def format_errors() -> Column:
    """Format a row's `violations` as semicolon-separated `level:field:check` entries."""

    def format_entry(violation: Column) -> Column:
        return F.concat_ws(
            ":",
            violation["level_no"].cast("string"),
            violation["field_name"],
            violation["check_name"],
        )

    return F.array_join(F.transform("violations", format_entry), ";")


def explode_violations(validated_forms: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per violation, starting with `key_cols`. `error_no` is its 1-based position within the form."""
    # An outer explode stops the optimizer from inferring a non-empty filter, which would evaluate all rules twice.
    exploded = validated_forms.select(
        *key_cols, F.posexplode_outer("violations").alias("pos", "violation")
    )
    return (
        exploded.filter(F.col("pos").isNotNull())
        .withColumns(
            {
                "error_no": F.col("pos") + 1,
                "message": _format_violation(F.col("violation")),
            }
        )
        .select(*key_cols, "error_no", "violation.*", "message")
        .withColumn("value", trimmed("value"))
        .withColumnRenamed("value", "bad_value")
    )


def verdicts(validated_forms: DataFrame) -> DataFrame:
    """Summarize the output of `with_violations` in one row per form. Any violation rejects the whole form."""
    return validated_forms.select(
        "submission_id",
        (F.size("violations") == 0).alias("ok"),
        F.size("violations").alias("error_count"),
        format_errors().alias("errors"),
        _format_violation(F.get("violations", 0)).alias("first_message"),
    )


def validate_forms(
    forms: DataFrame, vendors: DataFrame, codes: CodeLists, *extra_cols: Column | str
) -> DataFrame:
    """Validate forms and keep only what downstream shuffles need: owner columns, `extra_cols`, `ok` and `errors`."""
    validated_forms = with_violations(
        forms.withColumn("carried", F.struct(*owner_columns(), *extra_cols)),
        vendors,
        codes,
    )
    return validated_forms.select(
        "carried.*",
        (F.size("violations") == 0).alias("ok"),
        format_errors().alias("errors"),
    )


def count_violations_by_rule(
    validated_forms: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Count failures per form and rule across all levels, flagging a form's only violated rule as `sole_cause`.

    Pre-aggregating within each form lets reports count distinct forms with a plain `count`, which supports partial
    aggregation.
    """

    def get_rule_key(violation: Column) -> Column:
        return F.struct(
            violation["field_name"].alias("field_name"),
            violation["check_name"].alias("check_name"),
        )

    def count_failures(rule_key: Column) -> Column:
        failure_count = F.size(
            F.filter(
                "violations", lambda violation: get_rule_key(violation) == rule_key
            )
        )
        return rule_key.withField("failures", failure_count).withField(
            "sole_cause", failure_count == F.size("violations")
        )

    return validated_forms.select(
        *extra_cols,
        F.inline(
            F.transform(
                F.array_distinct(F.transform("violations", get_rule_key)),
                count_failures,
            )
        ),
    )


def validate_products(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate forms and write the `forms` table, partitioned into `valid` and `quarantined`, and `violations`.

    Returns each form's validation result, with its ordered errors and first error message.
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

    with scratch_space(), new_run(spark, output) as run_dir:
        validated_forms = with_violations(
            forms, prepare_for_content_join(vendors.select("vendor")), codes
        )
        validated_forms = validated_forms.withColumn(
            "verdict",
            F.when(F.size("violations") == 0, "valid").otherwise("quarantined"),
        )
        validated_forms.write.partitionBy("verdict").parquet(f"{run_dir}/forms")

        validated_forms = spark.read.schema(validated_forms.schema).parquet(
            f"{run_dir}/forms"
        )
        quarantined_forms = validated_forms.filter(F.col("verdict") == "quarantined")
        explode_violations(quarantined_forms, "submission_id").write.parquet(
            f"{run_dir}/violations"
        )
    return verdicts(validated_forms)


def _check_rule_group(
    forms: DataFrame,
    group: RuleGroup,
    codes: CodeLists = CodeLists(),
    vendors: DataFrame | None = None,
) -> DataFrame:
    return explode_violations(
        with_violations(forms, vendors, codes, [group]), "submission_id"
    ).drop("error_no", "message")


def check_item_fields(spark: SparkSession, source: str) -> DataFrame:
    """Report missing or unregistered vendors, missing SKUs, malformed UNSPSC codes and unknown item codes."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    codes = CodeLists.load(
        code_lists, "hazmat_flag", "product_status", "barcode_type", "quantity_uom"
    )
    return _check_rule_group(forms, RuleGroup.ITEM_FIELDS, codes, vendors).drop(
        "level_no"
    )


def check_barcode(spark: SparkSession, source: str) -> DataFrame:
    """Report barcodes with non-digit characters or the wrong length for their type."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return _check_rule_group(forms, RuleGroup.BARCODE).drop("level_no")


def check_quantities(spark: SparkSession, source: str) -> DataFrame:
    """Report non-numeric pack sizes, minimum order quantities and tier bounds, and unknown order units."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    return _check_rule_group(
        forms, RuleGroup.QUANTITIES, CodeLists.load(code_lists, "quantity_uom")
    )


def check_description_length(spark: SparkSession, source: str) -> DataFrame:
    """Report short descriptions that exceed 40 characters."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return forms.select(
        "submission_id", F.inline(_description_length_violations())
    ).select(
        "submission_id",
        "pos",
        F.lit("desc_value").alias("field_name"),
        F.lit("too_long").alias("check_name"),
        F.col("code").alias("desc_code"),
        F.length(trimmed("value")).alias("value_length"),
    )


def check_pricing_present(spark: SparkSession, source: str) -> DataFrame:
    """Report forms with no price levels or only blank ones."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return forms.select(
        "submission_id",
        F.lit("level_type").alias("field_name"),
        _missing_pricing().alias("check_name"),
        list_length("level_type").alias("level_count"),
    ).filter(F.col("check_name").isNotNull())


def check_level_header(spark: SparkSession, source: str) -> DataFrame:
    """Report price levels with a missing or unknown type, pricing method or currency."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    return _check_rule_group(
        forms,
        RuleGroup.LEVEL_HEADER,
        CodeLists.load(code_lists, "level_type", "pricing_method", "currency"),
    )


def check_cost_methods(spark: SparkSession, source: str) -> DataFrame:
    """Report invalid prices, discounts and effective dates on net-cost, price-level and discount levels."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return _check_rule_group(forms, RuleGroup.COST_METHODS)


def check_ehc(spark: SparkSession, source: str) -> DataFrame:
    """Report invalid base prices, packaging values and regional fees on environmental-charge (EHC) levels."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return _check_rule_group(forms, RuleGroup.EHC)


def check_dated_offers(spark: SparkSession, source: str) -> DataFrame:
    """Report invalid prices and date ranges on promo, quote and tender levels."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    return _check_rule_group(forms, RuleGroup.DATED_OFFERS)


def rule_failure_ranking(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """Return each vendor's `top` rules by rejected form count. The window runs on one row per rule, not per form."""
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    vendors = spark.read.schema(schemas.VENDOR_REGISTRY).parquet(
        f"{source}/vendor_registry.parquet"
    )
    code_lists = spark.read.schema(schemas.CODE_LISTS).parquet(
        f"{source}/code_lists.parquet"
    )
    validated_forms = with_violations(
        forms, vendors, CodeLists.load(code_lists, *ENFORCED_LISTS)
    )

    rank_window = Window.partitionBy("vendor").orderBy(
        F.desc("forms"), "field_name", "check_name"
    )
    return (
        count_violations_by_rule(
            validated_forms, trimmed("vendor_name").alias("vendor")
        )
        .groupBy("vendor", "field_name", "check_name")
        .agg(
            F.sum("failures").alias("failures"),
            F.count("*").alias("forms"),
            F.count_if("sole_cause").alias("sole_cause_forms"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(
            "vendor",
            "place",
            "field_name",
            "check_name",
            "failures",
            "forms",
            "sole_cause_forms",
        )
    )

"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F

from partsdock.jobs import (
    assets,
    exports,
    intake,
    inventory,
    price_review,
    pricing,
    products,
    uploads,
    validation,
)
from partsdock.sources.codes import CodeLists
from tests.support import bag, run_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(spark, messy, configured):
    def explain(query) -> str:
        with configured(
            {
                "spark.sql.maxMetadataStringLength": 10**6,
                "spark.sql.debug.maxToStringFields": 1000,
            }
        ):
            return query(spark, messy)._jdf.queryExecution().executedPlan().toString()

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan))))


def count_shuffles_above_scan(column: str, plans: list[str]) -> int:
    """Count the shuffles downstream of any scan that reads the column, summed across all plans."""
    count = 0
    for plan in plans:
        ancestor_shuffles, matched_shuffles = {}, set()
        for line_no, line in enumerate(plan.splitlines()):
            depth = len(line) - len(line.lstrip(" :+-"))
            ancestor_shuffles = {
                indent: node_id
                for indent, node_id in ancestor_shuffles.items()
                if indent < depth
            }
            if "Exchange hashpartitioning" in line:
                ancestor_shuffles[depth] = line_no
            if column in get_scanned_columns(line):
                matched_shuffles |= set(ancestor_shuffles.values())
        count += len(matched_shuffles)
    return count


def all_verdicts(spark, source):
    forms_df, vendors_df = (
        spark.read.parquet(f"{source}/{name}.parquet")
        for name in ("product_forms", "vendor_registry")
    )
    level_count = F.size("level_type").alias("levels")
    return validation.validate_forms(
        forms_df, vendors_df, CodeLists.standard(), level_count
    ).filter(F.col("ok"))


def newest_manifests(spark, source):
    return inventory.read_latest_manifests(spark, source, None)


@pytest.mark.parametrize(
    "query",
    [all_verdicts, pricing.pricing_table, pricing.product_summary, products.packages],
)
def test_per_form_queries_scan_once_without_shuffles_or_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Exchange hashpartitioning|Python|Arrow", plan)
    assert plan.count("product_forms.parquet") == 1


def test_non_broadcast_registry_join_does_not_shuffle_array_columns(
    plan_of, configured
):
    with configured(NO_BROADCAST_CONF):
        post_shuffle_plan, shuffle, _ = plan_of(all_verdicts).partition(
            "Exchange hashpartitioning"
        )
    assert shuffle
    assert "level_type#" not in post_shuffle_plan


@pytest.mark.parametrize("query", [all_verdicts, validation.check_barcode])
def test_rules_are_evaluated_once(plan_of, query):
    assert plan_of(query).count("upc_length") == 1


@pytest.mark.parametrize(
    "query, costly",
    [(assets.match_existing_assets, "sha2("), (newest_manifests, "md5(")],
)
def test_filters_do_not_rehash_or_reparse_content(plan_of, query, costly):
    assert sum(costly in line for line in plan_of(query).splitlines()) == 1


def test_scans_prune_unused_columns(plan_of):
    assert get_scanned_columns(plan_of(validation.check_barcode)) == {
        "submission_id",
        "barcode_type",
        "barcode_number",
    }
    assert not any(
        column.startswith("level_ehc")
        for column in get_scanned_columns(plan_of(pricing.price_discount))
    )
    assert get_scanned_columns(plan_of(inventory.pricing_review_lag)) == {"object_path"}


@pytest.mark.parametrize(
    "query",
    [uploads.route_uploads, uploads.screen_file_types, assets.screen_asset_selections],
)
def test_screening_does_not_read_file_content(plan_of, query):
    assert "file_bytes" not in get_scanned_columns(plan_of(query))


def test_path_prefix_filters_are_pushed_down(plan_of):
    assert "StringStartsWith(object_path,bronze/raw/vendor=)" in plan_of(
        newest_manifests
    )


@pytest.mark.parametrize(
    "query",
    [
        price_review.overlapping_offers,
        assets.match_existing_assets,
        inventory.pricing_review_lag,
    ],
)
def test_range_and_suffix_matches_are_equi_joins(plan_of, written_plans, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", "".join([plan_of(query), *written_plans])
    )


@pytest.mark.parametrize("job", [intake.build_catalog, intake.append_to_batch])
def test_large_intake_shuffles_array_columns_once(
    spark, messy, configured, monkeypatch, written_plans, job
):
    monkeypatch.setattr(intake, "MAX_BROADCAST_IDS", 0)
    with configured(NO_BROADCAST_CONF):
        assert bag(job(spark, messy)) == bag(run_sql(messy, job.__name__)[1])
    assert count_shuffles_above_scan("level_qt_number", written_plans) == 1
    assert sum("product_forms.parquet" in plan for plan in written_plans) == 2


@pytest.mark.parametrize("job", [intake.build_catalog, intake.append_to_batch])
def test_forms_are_not_shuffled_or_copied_when_ids_exceed_broadcast_limit(
    spark, messy, messy_rows, configured, monkeypatch, written_plans, job
):
    monkeypatch.setattr(
        intake, "MAX_BROADCAST_IDS", len(messy_rows["product_forms"]) // 32
    )
    with configured(NO_BROADCAST_CONF):
        assert bag(job(spark, messy)) == bag(run_sql(messy, job.__name__)[1])
    assert any("row_index" in plan for plan in written_plans)
    assert count_shuffles_above_scan("level_qt_number", written_plans) == 0
    # No validation rule or output table uses this array column, so only a full-row copy would scan it.
    assert "level_ehc_upc_each" not in get_scanned_columns("\n".join(written_plans))


def test_pricing_table_avoids_higher_order_functions_on_level_arrays(plan_of):
    plan_lines = plan_of(pricing.pricing_table).splitlines()
    assert not any(
        "lambdafunction" in line and re.search(r"level_\w+#", line)
        for line in plan_lines
    )


def test_workbook_cells_are_shuffled_once(spark, messy, configured, written_plans):
    with configured(NO_BROADCAST_CONF):
        exports.export_batch_workbooks(spark, messy)
    assert (
        count_shuffles_above_scan("cells", written_plans)
        == count_shuffles_above_scan("pricing_amount", written_plans)
        == 1
    )

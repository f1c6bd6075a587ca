"""Tests for building the catalog and appending to it."""

import pytest

from partsdock.jobs import intake, pricing, products
from partsdock.model import SHEETS
from partsdock.session import METHOD_BYTES_SETTING
from partsdock.sources.store import Store, get_current_run_path
from tests.support import (
    NOON,
    append_rows,
    bag,
    form,
    run_sql,
    run_sql_as_dicts,
    stored,
    write_tables,
)

TABLE_SQL = {sheet.name: sheet.name.lower() for sheet in SHEETS} | {
    "Pricing": "pricing_table",
    "summary": "product_summary",
}


def test_first_failing_check_determines_outcome(spark, tmp_path, either_scale):
    other_vendor = {"vendor_name": "Bolt & Co"}
    forms = [
        form(1, sku="a", level_type=[]),
        form(2, sku="a", **other_vendor),
        form(3, sku="b"),
        form(4, sku=" a", **other_vendor),
        form(5, sku="A", **other_vendor),
        form(6, sku="b", **other_vendor),
        form(7, sku="a", batch_id=2),
    ]
    outcomes_df = intake.build_catalog(
        spark, write_tables(tmp_path, product_forms=forms), tmp_path / "out"
    )
    assert [
        row[1:]
        for row in sorted(
            outcomes_df.select("submission_id", "outcome", "blocked_by").collect()
        )
    ] == [
        ("invalid", None),
        ("accepted", None),
        ("vendor_mismatch", 2),
        ("duplicate_sku", 2),
        *[("accepted", None)] * 3,
    ]


@pytest.mark.parametrize("max_broadcast_ids", [0, 40, 1000])
def test_output_tables_contain_exactly_the_accepted_forms(
    spark, messy, tmp_path, published, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(intake, "MAX_BROADCAST_IDS", max_broadcast_ids)
    intake.build_catalog(spark, messy, tmp_path)
    outcomes = {
        row["submission_id"]: row["outcome"]
        for row in run_sql_as_dicts(messy, "form_outcomes")
    }
    for table, sql in TABLE_SQL.items():
        columns, rows = run_sql(messy, sql)
        accepted = bag(row for row in rows if outcomes[row[0]] == "accepted")
        assert bag(published(tmp_path, table).select(*columns)) == accepted, table
    errors = {
        row["submission_id"]: row["errors"]
        for row in run_sql_as_dicts(messy, "form_verdicts")
    }
    rejected = [
        (submission_id, outcome, errors[submission_id])
        for submission_id, outcome in outcomes.items()
        if outcome != "accepted"
    ]
    assert bag(
        published(tmp_path, "quarantine").select("submission_id", "outcome", "errors")
    ) == bag(rejected)


def test_catalog_round_trips_through_stored_batch_tables(
    spark, messy, tmp_path, published
):
    intake.build_catalog(spark, messy, tmp_path / "built")
    intake.store_catalog(
        spark, tmp_path / "built", tmp_path / "stored", NOON.replace(tzinfo=None)
    )
    source = get_current_run_path(spark, tmp_path / "stored")
    table_names = ("stored_items", "stored_prices", "stored_details")
    stored_dfs = [
        spark.read.parquet(f"{source}/{name}.parquet") for name in table_names
    ]
    for name, df in zip(table_names, stored_dfs):
        assert df.dtypes == spark.read.parquet(f"{messy}/{name}.parquet").dtypes
    assert bag(stored_dfs[0].select("stored_at").distinct()) == bag([[NOON]])
    for name, df in intake.build_catalog_from_stored_batches(*stored_dfs).items():
        assert bag(df) == bag(
            published(tmp_path / "built", name).select(*df.columns)
        ), name


def test_posted_fields_produce_same_catalog_as_assembled_forms(
    spark, messy, messy_rows, tmp_path, published
):
    products.assemble_forms(spark, messy, tmp_path / "forms")
    forms_df = published(tmp_path / "forms", "product_forms")
    assert (
        forms_df.dtypes == spark.read.parquet(f"{messy}/product_forms.parquet").dtypes
    )
    source = write_tables(
        tmp_path,
        product_forms=forms_df.toArrow().to_pylist(),
        vendor_registry=messy_rows["vendor_registry"],
    )
    assert bag(intake.intake_posted_fields(spark, messy)) == bag(
        run_sql(source, "build_catalog")[1]
    )


def test_scalar_fields_keep_first_value_and_list_fields_keep_all(spark, tmp_path):
    pairs = [
        ("sku", None),
        ("sku", "late"),
        ("ext_code[]", "b"),
        ("ext_code", "stray"),
        ("ext_code[]", "b"),
        ("desc_code[]", None),
        (None, "x"),
    ]
    metadata = {"submission_id": 1, "batch_id": 1, "submitted_at": NOON}
    fields = [
        metadata | {"pos": pos, "field_name": name, "field_value": value}
        for pos, (name, value) in enumerate(pairs)
    ]
    form_row = products.assemble_forms(
        spark, write_tables(tmp_path, form_fields=fields[::-1] + fields)
    ).first()
    assert (
        form_row.sku,
        form_row.list_entries,
        form_row.unknown_fields,
        form_row.lists_text,
    ) == (
        "",
        3,
        2,
        "desc_code=;ext_code=b|b",
    )


def test_core_charge_alone_creates_price_row_without_method(spark, tmp_path):
    source = write_tables(
        tmp_path,
        product_forms=[
            form(1, level_type=["Each", ""], level_core_list_price=["", "5"])
        ],
    )
    pricing_df = pricing.pricing_table(spark, source).select(
        "pos", "pricing_method", "pricing_change_type", "pricing_amount", "core_cost"
    )
    assert bag(pricing_df) == bag(
        [(0, "Net Cost Provided", "A", "10", ""), (1, "", "A", "", "")]
    )
    assert (
        pricing.product_summary(spark, source).first().pricing_methods
        == ", Net Cost Provided"
    )


def test_append_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, stop_before_publishing
):
    source = write_tables(
        tmp_path,
        stored_items=[
            stored(2, sku="old"),
            stored(9, sku="foreign", vendor="Bolt & Co"),
        ],
        stored_prices=[stored(2, sku="old")] * 2,
        product_forms=[
            form(1, vendor_name="Bolt & Co"),
            form(2, sku="old"),
            form(3, sku="new"),
            form(4, sku="foreign"),
        ],
    )
    output = tmp_path / "out"
    with pytest.raises(InterruptedError), stop_before_publishing("quarantine"):
        intake.append_to_batch(spark, source, output)
    assert Store(spark, output)["Item_Master"].count() == 2

    intake.append_to_batch(spark, source, output)
    append_rows(source, "product_forms", [form(0, sku="newer"), form(5, sku="new")])
    entries_df = intake.append_to_batch(spark, source, output)
    store = Store(spark, output)
    assert bag(entries_df.select("entry_no", "sku")) == bag(
        enumerate(["old", "foreign", "new", "newer"], 1)
    )
    assert bag(store["summary"].select("pricing_methods")) == {
        ("",): 2,
        ("Net Cost Provided",): 2,
    }
    assert bag(store["Pricing"].select("sku")) == bag([["old"], ["new"], ["newer"]])
    assert bag(
        store["quarantine"].select("submission_id", "outcome", "blocked_by")
    ) == bag(
        [
            (1, "vendor_mismatch", 2),
            (2, "duplicate_sku", 2),
            (4, "duplicate_sku", 9),
            (5, "duplicate_sku", 3),
        ]
    )


@pytest.mark.parametrize("own_limit, used_limit", [(None, "8000"), ("65535", "65535")])
def test_validation_defaults_codegen_method_limit_and_preserves_session_setting(
    spark, tmp_path, configured, monkeypatch, own_limit, used_limit
):
    observed_limits = []

    def record_limit_and_interrupt(_):
        observed_limits.append(spark.conf.get(METHOD_BYTES_SETTING))
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(intake, "materialize", record_limit_and_interrupt)
    with configured({METHOD_BYTES_SETTING: "65535"}):
        if own_limit is None:
            spark.conf.unset(METHOD_BYTES_SETTING)
        with pytest.raises(InterruptedError):
            intake.build_catalog(spark, write_tables(tmp_path, product_forms=[form(1)]))
        assert (observed_limits, spark.conf.get(METHOD_BYTES_SETTING, None)) == (
            [used_limit],
            own_limit,
        )


def test_interrupted_build_keeps_previous_catalog_published(
    spark, tmp_path, published, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError("stopped by the test")

    intake.build_catalog(
        spark, write_tables(tmp_path / "old", product_forms=[form(1)]), tmp_path / "out"
    )
    monkeypatch.setattr(intake, "in_parallel", interrupt)
    with pytest.raises(InterruptedError):
        intake.build_catalog(
            spark,
            write_tables(tmp_path / "new", product_forms=[form(2)]),
            tmp_path / "out",
        )
    for table in ("outcomes", "Item_Master"):
        assert bag(published(tmp_path / "out", table).select("sku")) == bag([["S1"]])

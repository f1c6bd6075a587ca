"""Tests that current items, prices and details do not depend on how changes are batched across runs."""

import json

import pytest

from partsdock.jobs import master
from partsdock.sources.store import Store
from tests.support import bag, form, run_sql, stored, write_tables


@pytest.mark.parametrize(
    "job, table",
    [
        (master.apply_price_changes, "stored_prices"),
        (master.apply_detail_changes, "stored_details"),
    ],
)
def test_overlapping_out_of_order_batches_match_single_run(
    spark, messy, messy_rows, tmp_path, job, table
):
    rows = messy_rows[table]
    for run_index, batch in enumerate([rows[::3], rows[::2], rows, rows]):
        result_df = job(
            spark,
            write_tables(tmp_path / str(run_index), **{table: batch}),
            tmp_path / "out",
        )
    assert bag(result_df) == bag(run_sql(messy, job.__name__)[1])
    job(spark, messy, tmp_path / "at once")
    incremental_df, single_run_df = (
        Store(spark, tmp_path / output)["quarantine"] for output in ("out", "at once")
    )
    assert bag(incremental_df) == bag(single_run_df) != bag([])


def test_item_master_merge_is_atomic_and_idempotent(
    spark, tmp_path, stop_before_publishing
):
    source = write_tables(
        tmp_path,
        stored_items=[
            stored(8, sku="a", hazmat_flag="N"),
            stored(9, sku="a", hazmat_flag="Y"),
            stored(7, sku="b"),
        ],
        product_forms=[
            form(1, sku="a"),
            form(2, sku="c"),
            form(3, sku="d", level_type=[]),
        ],
    )
    columns = ("sku", "submission_id", "hazmat_flag")
    with pytest.raises(InterruptedError), stop_before_publishing("actions"):
        master.merge_item_master(spark, source, tmp_path / "out")
    assert bag(Store(spark, tmp_path / "out")["items"].select(*columns)) == bag(
        [("a", 9, "Y"), ("b", 7, "")]
    )
    for expected_actions in (["updated", "inserted"], ["unchanged", "unchanged"]):
        master.merge_item_master(spark, source, tmp_path / "out")
        store = Store(spark, tmp_path / "out")
        assert bag(store["items"].select(*columns)) == bag(
            [("a", 1, ""), ("b", 7, ""), ("c", 2, "")]
        )
        assert bag(store["actions"].select("sku", "merge_action")) == bag(
            zip("ac", expected_actions)
        )


def test_republished_catalog_has_one_nested_document_per_product(
    spark, tmp_path, published
):
    def make_detail_row(
        submission_id: int, sheet: str, *cells: str, **overrides
    ) -> dict:
        return (
            stored(submission_id, sku="a", sheet=sheet, cells=list(cells)) | overrides
        )

    price = {"sku": "a", "pricing_method": "Net Cost Provided"}
    source = write_tables(
        tmp_path,
        stored_items=[
            stored(1, sku="a"),
            stored(2, sku="a", product_status="Obsolete"),
        ],
        stored_prices=[
            stored(1, **price, pricing_amount="9"),
            stored(2, **price, pricing_amount="08.0"),
            stored(3),
        ],
        stored_details=[
            make_detail_row(1, "Descriptions", "A", "DES", 'A "drum"\n', "1"),
            make_detail_row(1, "Attributes", "A", "Color", "Red"),
            make_detail_row(2, "Attributes", "D", "Color"),
            make_detail_row(1, "Digital_Assets", "A", "MainImage", "old.jpg"),
            make_detail_row(2, "Digital_Assets", "D", "MainImage", "gone.jpg"),
            *[make_detail_row(2, "Digital_Assets", "?", "MainImage", "new.jpg", pos=1)]
            * 2,
            make_detail_row(4, "Packages", "A", sku="orphan"),
        ],
    )
    for _ in range(2):
        report_df = master.publish_current_catalog(spark, source, tmp_path)
    assert bag(report_df) == bag(
        [("Acme", "a", 2, "Obsolete", 'A "drum"\n', "new.jpg", 1, 0, 0, 0, 0, 1, 1)]
    )

    files = (tmp_path / (tmp_path / "_CURRENT").read_text() / "products").glob("*.json")
    (document,) = (
        json.loads(line) for file in files for line in file.read_text().splitlines()
    )
    assert document["prices"][0]["pricing_amount"] == "08.0"
    assert document["descriptions"][0]["description_sequence"] == "1"
    assert bag(published(tmp_path, "quarantine/prices").select("sku")) == bag([["S3"]])
    assert bag(published(tmp_path, "quarantine/details").select("sku")) == bag(
        [["orphan"]]
    )

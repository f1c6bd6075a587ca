"""Tests that read exports back and compare them cell by cell."""

import csv
import io
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from partsdock.jobs import exports
from partsdock.model import AMOUNT_COLUMNS, DATE_COLUMNS, EHC_FEES, SHEETS
from partsdock.sources.workbooks import read_sheets
from tests.support import STAMP, bag, run_sql_as_dicts, stored, write_tables
from tests.test_functions import as_money
from tests.test_intake import TABLE_SQL
from tests.test_sessions import compute_expected_replay


def read_workbook(path: Path) -> dict[str, list[list[str]]]:
    with path.open("rb") as stream:
        return {
            name: [cells for _, cells in rows] for name, rows in read_sheets(stream)
        }


def read_export(output_dir: Path, file_format: str, sheet: str) -> list[list[str]]:
    """Read a sheet's header and rows from the current export without using Spark."""
    sheet_dir = output_dir / (output_dir / "_CURRENT").read_text() / file_format / sheet
    if file_format == "parquet":
        table = pq.read_table(sheet_dir)
        return [
            table.column_names,
            *(list(map(str, row.values())) for row in table.to_pylist()),
        ]
    parts = [
        list(csv.reader(io.StringIO(file.read_bytes().decode(), newline="")))
        for file in sheet_dir.rglob("*.csv")
    ]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def test_parquet_and_csv_exports_preserve_all_cells(spark, messy, tmp_path):
    exports.export_catalog(spark, messy, tmp_path)
    rows = run_sql_as_dicts(messy, "stored_sheet_rows")
    key_columns = ["batch_id", "submission_id", "pos"]
    for layout in run_sql_as_dicts(messy, "sheet_headings"):
        sheet_rows = [row for row in rows if row["sheet"] == layout["sheet"]]
        expected = bag(
            [*row["cells"], *(str(row[column]) for column in key_columns)]
            for row in sheet_rows
        )
        for file_format in ("parquet", "csv"):
            headers, *exported_rows = read_export(
                tmp_path, file_format, layout["sheet"]
            )
            assert headers == [*layout["headings"], *key_columns]
            assert bag(exported_rows) == expected, (file_format, layout["sheet"])


def test_rerun_replaces_export_and_empty_tables_keep_header(spark, tmp_path):
    exports.export_catalog(
        spark,
        write_tables(tmp_path / "old", stored_prices=[stored(1)]),
        tmp_path / "out",
        ["csv"],
    )
    exports.export_catalog(
        spark,
        write_tables(tmp_path / "new", stored_items=[stored(2)]),
        tmp_path / "out",
        ["csv"],
    )
    assert len(read_export(tmp_path / "out", "csv", "Item_Master")) == 2
    headers = [*SHEETS[-1].headers.values(), "batch_id", "submission_id", "pos"]
    assert read_export(tmp_path / "out", "csv", "Pricing") == [headers]


def test_typed_price_export_casts_amounts_and_dates(spark, messy, messy_rows):
    def parse_date(value: str) -> date | None:
        try:
            return date.fromisoformat(value)
        except ValueError:
            return None

    expected = set()
    for row in messy_rows["stored_prices"]:
        raw_values = {
            name: (row.get(name) or "").strip()
            for name in (*AMOUNT_COLUMNS, *DATE_COLUMNS)
        }
        typed_values = {
            name: (parse_date if name in DATE_COLUMNS else as_money)(value)
            for name, value in raw_values.items()
        }
        failed_cast_count = sum(
            bool(raw_values[name]) and value is None
            for name, value in typed_values.items()
        )
        expected.add(
            (
                row["submission_id"],
                row["pos"],
                *typed_values.values(),
                failed_cast_count,
            )
        )
    assert bag(exports.export_typed_prices(spark, messy)) == bag(expected)


def test_fees_are_cast_to_decimal_and_failed_casts_reported(spark, tmp_path, published):
    source = write_tables(
        tmp_path, stored_prices=[stored(1, ehc_bc_each=" n/a ", ehc_bc_case=".35")]
    )
    exports.export_typed_prices(spark, source, tmp_path)
    assert {
        dtype
        for name, dtype in published(tmp_path, "prices").dtypes
        if name in EHC_FEES
    } == {"decimal(18,4)"}
    assert bag(published(tmp_path, "lost_values")) == bag(
        [(1, 0, "ehc_bc_each", "n/a")]
    )


def test_writes_workbooks_for_eligible_batches(spark, tmp_path):
    special_chars = "_x0041_ _x005F_ _x0041\x01 \r\n￿ ]]> &lt;"
    prices = [
        stored(1, notes=special_chars),
        stored(2, batch_id=2),
        *(stored(3, batch_id=3, pos=pos) for pos in range(3)),
    ]
    source = write_tables(
        tmp_path, stored_prices=prices, stored_items=[stored(4, batch_id=4)]
    )
    sheets_df = exports.export_batch_workbooks(
        spark, source, tmp_path / "out", max_rows=2
    )
    assert bag(sheets_df.select("batch_id", "status").distinct()) == bag(
        enumerate(["written", "written", "too_large", "no_prices"], 1)
    )

    workbook_paths = sorted((tmp_path / "out").rglob("*.xlsx"))
    assert [path.parts[-2:] for path in workbook_paths] == [
        (f"batch_id={n}", f"single_products_batch_{STAMP}.xlsx") for n in (1, 2)
    ]
    workbook = read_workbook(workbook_paths[0])
    assert [(name, rows[0]) for name, rows in workbook.items()] == [
        (sheet.name, list(sheet.headers.values())) for sheet in SHEETS
    ]
    assert workbook["Pricing"][1:] == [["Acme", "S1", *[""] * 32, special_chars]]


@pytest.mark.parametrize("max_rows", [1_048_575, 4])
def test_session_workbooks_contain_batch_rows_in_insertion_order(
    spark, messy, tmp_path, published, max_rows
):
    report_df = exports.export_session_workbooks(spark, messy, tmp_path, max_rows)
    form_rows = defaultdict(list)
    for sheet in SHEETS:
        for row in sorted(
            run_sql_as_dicts(messy, TABLE_SQL[sheet.name]),
            key=lambda row: row.get("pos", 0),
        ):
            form_rows[sheet.name, row["submission_id"]].append(
                [row[column] for column in sheet.columns]
            )

    expected_report, expected_workbooks = [], {}
    for batch in compute_expected_replay(messy)[1]:
        if batch.fate == "exported":
            event = batch.closed_by
            first = batch.products[0]
            last = batch.products[-1]
            filename = (
                f"single_products_batch_{event['event_at']:%Y-%m-%d_%H-%M-%S}.xlsx"
            )
            rows_per_sheet = [
                [
                    row
                    for product in batch.products
                    for row in form_rows[sheet.name, product["submission_id"]]
                ]
                for sheet in SHEETS
            ]
            row_counts = list(map(len, rows_per_sheet))
            summary = (
                row_counts[0],
                sum(row_counts[1:-1]),
                row_counts[-1],
                max(row_counts) <= max_rows,
            )
            expected_report.append(
                (
                    event["event_id"],
                    batch.session_id,
                    filename,
                    first["vendor"],
                    first["sku"],
                    last["sku"],
                    *summary,
                )
            )
            if max(row_counts) <= max_rows:
                expected_workbooks[f"event_id={event['event_id']}", filename] = (
                    rows_per_sheet
                )
    assert bag(report_df) == bag(expected_report)
    assert all(
        (tmp_path / row.workbook).exists() == row.written
        for row in published(tmp_path, "exports").collect()
    )
    workbooks = {
        path.parts[-2:]: [rows[1:] for rows in read_workbook(path).values()]
        for path in tmp_path.rglob("*.xlsx")
    }
    assert workbooks == expected_workbooks != {}

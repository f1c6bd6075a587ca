"""From landed feed files back to catalog rows. All files here, the damaged ones too, are made up for the tests."""

import io
import json
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from xml.sax.saxutils import escape

import pytest

from partsdock.jobs import feeds, validation
from partsdock.jobs.pricing import HEADER_CELLS, METHOD_CELLS
from partsdock.model import (
    DESCRIPTIONS,
    FORM_LISTS,
    ITEM_FIELDS,
    PRICE_LEVEL_LISTS,
    PRICE_LINE_KEY,
    PRICING,
    SHEET_NUMBERS,
    SHEETS,
)
from partsdock.sources.codes import STANDARD_METHODS
from partsdock.sources.lake import Lake
from partsdock.sources.store import Store
from tests.support import append_rows, bag, lake_objects, read_rows, write_tables
from tests.test_functions import as_money

MAY, JUNE, JULY, AUGUST = (f"2025-{month:02}-01_00-00-00" for month in (5, 6, 7, 8))
PRICE_HEADINGS = [
    "Pricing Amount",
    "Part Number ",
    "Pricing Method",
    "Currency",
    "Pricing Type",
    "Discount %",
    "Effective Date",
    "Extra",
]
NEW_YEAR_2000, NEW_YEAR_2026 = 36526, 46023
MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def workbook(options: str = "", **sheets: list[list]) -> bytes:
    """Build an XLSX workbook as spreadsheet programs do: shared strings, numeric cells, and no empty cells or rows.

    Pass a cell as a (type, markup) tuple to write its raw XML.
    """
    buffer, shared_strings = io.BytesIO(), {}

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            value = (
                "s",
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        cell_type, markup = (
            value if isinstance(value, tuple) else ("n", f"<v>{value:.17g}</v>")
        )
        return f'<c r="{address}" t="{cell_type}">{markup}</c>'

    def render_row(row_no: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_no}", value)
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    with zipfile.ZipFile(buffer, "w") as archive:
        for name, rows in sheets.items():
            markup = "".join(
                render_row(row_no, values)
                for row_no, values in enumerate(rows, 1)
                if values
            )
            archive.writestr(
                f"xl/{name}.xml",
                f"<worksheet {MAIN_XMLNS}><sheetData>{markup}</sheetData></worksheet>",
            )
        sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
        relationships_xml = "".join(
            f'<Relationship Id="{name}" Target="/xl/{name}.xml"/>' for name in sheets
        )
        shared_strings_xml = "".join(
            f"<si><t>{escape(text)}</t></si>" for text in shared_strings
        )
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}>{options}<sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {MAIN_XMLNS}>{shared_strings_xml}</sst>"
        )
    return buffer.getvalue()


def price(sku: str, amount: float | str, date_serial: int = NEW_YEAR_2026) -> list:
    return [
        amount,
        sku,
        "Discount-Based Pricing",
        "CAD",
        "Each",
        0.1,
        date_serial,
        "ignored",
    ]


def unified(**amounts: float) -> bytes:
    return workbook(
        Pricing=[
            PRICE_HEADINGS,
            *(price(sku, amount) for sku, amount in amounts.items()),
        ],
        Item_Master=[
            ["Vendor", "Part Number"],
            *(["Impostor", sku] for sku in amounts),
        ],
    )


def build_feed_path(file_type: str, timestamp: str = JUNE, vendor: str = "Acme") -> str:
    if file_type == "review":
        return f"silver/approved/vendor={vendor}/pricing/{timestamp}_pricing.xlsx"
    return f"bronze/raw/vendor={vendor}/{file_type}/{timestamp}_{file_type}.{'xml' if file_type == 'product' else 'xlsx'}"


def feed(vendor: str, timestamp: str, **files: bytes) -> dict[str, bytes]:
    marker = {
        "submission_type": "vendor_submission",
        "vendor": vendor,
        "uploaded_at": timestamp,
        "vendor_type": "non-opticat" if "unified" in files else "opticat",
    }
    contents_by_path = {
        build_feed_path(file_type, timestamp, vendor): content
        for file_type, content in files.items()
    }
    return contents_by_path | {
        f"bronze/raw/notifymarker/{vendor}_{timestamp}.json": json.dumps(
            marker
        ).encode()
    }


def filled_cells(row) -> dict[str, str]:
    cells = zip(
        SHEETS[SHEET_NUMBERS[row.sheet]].columns, row.cells.split("\x1f"), strict=True
    )
    return {column: cell for column, cell in cells if cell}


def test_converts_all_cell_types_to_strings(spark, tmp_path):
    rich_text_cell = (
        "inlineStr",
        "<is><r><t>bold </t></r><r><t>plain</t></r><rPh><t>hint</t></rPh></is>",
    )
    pricing_xlsx = workbook(
        Notes=[["Part Number"], ["no data"]],
        Pricing=[
            ["Notes", "Part Number", "MOQ", "End Date", "MOQ", "Extra"],
            [rich_text_cell, 7, 12.3, 45717.75, "second MOQ"],
            [],
            [" ", None, None, None, None, "not a cell of the sheet"],
            [("b", "<v>1</v>"), ("e", "<v>#N/A</v>"), 1e20, "soon"],
            [
                ("str", "<f>A1</f><v> a </v>"),
                None,
                ("n", "<f>1/3</f><v>3.3333333333333331E-5</v>"),
            ],
        ],
    )
    review_xlsx = workbook(
        '<workbookPr date1904="1"/>',
        Pricing=[["Part Number", "Start Date"], ["a", 44255]],
    )
    product_xml = """<?xml version="1.0" encoding="UTF-16"?><c:Catalog xmlns:c="urn:any">
        <Header><Product><PartNumber>not a child of the root</PartNumber></Product></Header><Product/>
        <c:Product id="1"><PartNumber> é<!-- -->&#49; </PartNumber><PartNumber>second</PartNumber>
            <Attributes><SKU>ignored</SKU><AttributeValue><![CDATA[1 < 2]]></AttributeValue></Attributes><Attributes/>
        </c:Product></c:Catalog>"""
    files = {
        build_feed_path("pricing"): pricing_xlsx,
        build_feed_path("review"): review_xlsx,
        build_feed_path("product"): product_xml.encode("utf-16"),
    }

    rows = feeds.read_feed_files(
        spark, write_tables(tmp_path, landed_files=lake_objects(files))
    ).collect()
    assert [(row.sheet, row.row_no, filled_cells(row)) for row in sorted(rows)] == [
        (
            "Pricing",
            2,
            {
                "sku": "7",
                "moq": "12.3",
                "end_date": "2025-03-01",
                "notes": "bold plain",
            },
        ),
        (
            "Pricing",
            5,
            {"sku": "#N/A", "moq": "1" + "0" * 20, "end_date": "soon", "notes": "TRUE"},
        ),
        ("Pricing", 6, {"moq": "0.0000333333333333333", "notes": "a"}),
        ("Attributes", 1, {"sku": "é1", "attribute_value": "1 < 2"}),
        ("Attributes", 2, {"sku": "é1"}),
        ("Item_Master", 2, {"sku": "é1"}),
        ("Pricing", 2, {"sku": "a", "start_date": "2025-03-01"}),
    ]


def test_quarantines_invalid_files_from_table_and_directory_sources(
    spark, tmp_path, published
):
    rows = [["Part Number"], ["a"]]
    cases = [
        (
            "product",
            b"<Catalog><Product><PartNumber>a</PartNumber></Product><Prod",
            "unreadable",
        ),
        ("product", b"", "unreadable"),
        ("product", b"<Catalog><Item/></Catalog>", "unknown_layout"),
        (
            "product",
            b"<Items><Product><PartNumber>a</PartNumber></Product></Items>",
            "unknown_layout",
        ),
        ("pricing", workbook(Pricing=rows)[:-30], "unreadable"),
        ("pricing", workbook(Pricing=rows, Other=[[("n", "<v>")]]), "unreadable"),
        ("pricing", workbook(Sheet1=rows), "unknown_layout"),
        ("pricing", workbook(Pricing=[[], *rows]), "unknown_layout"),
        (
            "pricing",
            workbook(Pricing=rows[:1], Attributes=[["no data sheet here"]]),
            "read",
        ),
        ("unified", workbook(Pricing=rows), "unknown_layout"),
        (
            "unified",
            workbook(Item_Master=rows, Pricing=rows, Attributes=rows),
            "unknown_layout",
        ),
    ]
    paths = [
        build_feed_path(file_type, vendor=str(i))
        for i, (file_type, _, _) in enumerate(cases)
    ]
    misnamed_files = dict.fromkeys(
        [
            build_feed_path("pricing", "2025-02-30_00-00-00"),
            build_feed_path("pricing", f"~${JUNE}"),
        ],
        b"",
    )
    files = dict(zip(paths, (content for _, content, _ in cases))) | misnamed_files
    source = write_tables(tmp_path, landed_files=lake_objects(files))
    Lake(spark, tmp_path / "lake").put(
        spark.read.parquet(f"{source}/landed_files.parquet")
    )

    expected = bag(
        (path, status, "", 0, None, None) for path, (_, _, status) in zip(paths, cases)
    )
    for lake_dir in (None, tmp_path / "lake"):
        assert (
            bag(feeds.read_feed_files(spark, source, tmp_path / "out", lake_dir))
            == expected
        )
    assert published(tmp_path / "out", "quarantine").count() == len(cases) - 1


def test_splitting_files_across_tasks_preserves_rows_and_statuses(
    spark, tmp_path, configured
):
    def build_catalog_xml(*parts: str) -> str:
        return f"<Catalog><Header>{' ' * 500}</Header>{''.join(parts)}</Catalog>"

    attributes_xml = (
        "<Attributes><AttributeName>Color</AttributeName></Attributes><Attributes/>"
    )
    products = [
        f"<Product><PartNumber>P{n}</PartNumber>{attributes_xml * (n % 3)}</Product><Product/>"
        for n in range(30)
    ]
    items = [["Part Number"], ["a"], [], ["b"]]
    prices = [PRICE_HEADINGS, price("a", 1)]
    contents = {
        ("product", "plain"): build_catalog_xml(*products).encode(),
        ("product", "wide"): build_catalog_xml(*products).encode("utf-16"),
        ("product", "commented"): build_catalog_xml(
            *products[:10], "<!--", *products[10:20], "-->", *products[20:]
        ).encode(),
        ("product", "cut off"): build_catalog_xml(*products).encode()[:-5],
        ("product", "broken"): build_catalog_xml(
            *products[:10], "</Oops>", *products[10:]
        ).encode(),
        ("product", "foreign"): build_catalog_xml(*products)
        .replace("Catalog", "Other")
        .encode(),
        ("unified", "plain"): workbook(Notes=items, Pricing=prices, Item_Master=items),
        ("unified", "unpriced"): workbook(Notes=items, Item_Master=items),
        ("unified", "keyless"): workbook(
            Item_Master=items, Pricing=prices, Attributes=[["Name"], ["a"]]
        ),
        ("unified", "broken"): workbook(
            Item_Master=items, Pricing=prices, Notes=[[("n", "<v>")]]
        ),
    }
    files = {
        build_feed_path(file_type, vendor=vendor): content
        for (file_type, vendor), content in contents.items()
    }
    files_df = spark.read.parquet(
        f"{write_tables(tmp_path, landed_files=lake_objects(files))}/landed_files.parquet"
    )
    lake = Lake(spark, tmp_path / "lake")
    lake.put(files_df)

    unsplit_statuses, unsplit_rows = map(bag, feeds.unpack(files_df, None))
    with configured({feeds.PIECE_BYTES_SETTING: 300}):
        for objects_df, lake_dir in [
            (files_df, None),
            (lake.among(files_df), lake.root),
        ]:
            statuses, rows = map(bag, feeds.unpack(objects_df, lake_dir))
            assert (statuses, rows) == (unsplit_statuses, unsplit_rows)
    assert Counter(status for _, status, _ in statuses) == {
        "read": 4,
        "unreadable": 3,
        "unknown_layout": 3,
    }
    assert (
        build_feed_path("product", vendor="commented"),
        "Item_Master",
        21,
        "P20",
    ) in {row[:4] for row in rows}


def test_validates_feeds_and_keeps_latest_product_version(spark, tmp_path):
    product_xml = b"""<Catalog>
        <Product><PartNumber>moved</PartNumber><Attributes><AttributeName>Size</AttributeName></Attributes></Product>
        <Product><PartNumber>kept</PartNumber><Attributes><AttributeName>Color</AttributeName></Attributes></Product>
        <Product><PartNumber>bad</PartNumber><HazmatFlag>maybe</HazmatFlag></Product>
        <Product><PartNumber>twice</PartNumber></Product><Product><PartNumber>twice</PartNumber></Product>
        <Product><PartNumber>past</PartNumber></Product><Product><PartNumber>free</PartNumber></Product>
    </Catalog>"""
    price_rows = [
        price(sku, 9) for sku in ("moved", "kept", "bad", "twice", "stray", "")
    ]
    pricing_xlsx = workbook(
        Pricing=[PRICE_HEADINGS, *price_rows, price("past", 9, NEW_YEAR_2000)]
    )
    landed_files = (
        feed("Acme", JUNE, product=product_xml, pricing=pricing_xlsx)
        | feed(
            "Bolt & Co",
            MAY,
            product=product_xml,
            pricing=workbook(Sheet1=[PRICE_HEADINGS]),
        )
        | feed("Bolt & Co", JUNE, product=product_xml[:-20], pricing=pricing_xlsx)
        | feed("Bolt & Co", JULY, product=product_xml)
        | feed("Bolt & Co", AUGUST, unified=b"PK\x03\x04\xff")
        | {f"bronze/raw/notifymarker/Cut_{JUNE}.json": b'{"vendor": '}
        | {
            f"bronze/raw/notifymarker/Half_{JUNE}.json": b'{"vendor": "Half", "submission_type": "pricing_review"}'
        }
        | feed("Sub/folder", JUNE, unified=unified(a=1))
    )
    source = write_tables(tmp_path, landed_files=lake_objects(landed_files))
    report_df = feeds.parse_landed_feeds(spark, source, tmp_path / "out").orderBy(
        "marker_path"
    )
    zero_counts = (0,) * 7
    assert [row[1:] for row in report_df.collect()] == [
        ("Acme", "parsed", 3, 3, 1, 2, 3, 2, 3),
        *(
            ("Bolt & Co", status, *zero_counts)
            for status in ("unknown_layout", "unreadable", "missing_file", "unreadable")
        ),
        *[(None, "bad_marker", *zero_counts)] * 2,
        ("Sub/folder", "missing_file", *zero_counts),
    ]

    late_files = feed("Acme", JULY, unified=unified(moved=8)) | feed(
        "Acme", MAY, unified=unified(kept=7)
    )
    for new_files in (late_files, feed("Acme", AUGUST, unified=unified(moved=8))):
        append_rows(source, "landed_files", lake_objects(new_files))
        report_df = feeds.parse_landed_feeds(spark, source, tmp_path / "out")
    catalog = feeds.read_merged_catalog(spark, tmp_path / "out")
    store = Store(spark, tmp_path / "out")
    assert bag(
        catalog["Pricing"].select("vendor", "sku", "pricing_amount", "effective_date")
    ) == bag(
        ("Acme", sku, amount, "2026-01-01")
        for sku, amount in [("moved", "8"), ("kept", "9"), ("twice", "9")]
    )
    assert bag(catalog["Attributes"].select("sku", "attribute_name")) == bag(
        [("kept", "Color")]
    )
    assert bag(catalog["Item_Master"].select("sku", "row_no")) == bag(
        [("moved", 2), ("kept", 2), ("twice", 4)]
    )
    current_counts = {
        row.marker_path[-24:-5]: row[-3:]
        for row in report_df.collect()
        if row.current_items
    }
    assert current_counts == {JUNE: (2, 1, 2), AUGUST: (1, 0, 1)}
    assert (store["Pricing"].count(), store["unusable_feeds"].count()) == (4, 7)
    assert dict(store["quarantine"].select("sku", "outcome").collect()) == {
        "bad": "invalid",
        "past": "invalid",
        "twice": "duplicate_sku",
        "free": "invalid",
    }
    assert bag(store["orphans"].select("sku", "sheet", "row_no")) == bag(
        [("stray", "Pricing", 6), ("", "Pricing", 7)]
    )
    assert bag(
        store["violations"].select(
            "sku", "sheet", "sheet_row_no", "check_name", "bad_value"
        )
    ) == bag(
        [
            ("bad", "Item_Master", 3, "not_listed", "maybe"),
            ("past", "Pricing", 8, "in_past", "2000-01-01"),
            ("free", "Item_Master", 7, "no_levels", ""),
        ]
    )


def test_validates_products_across_sheets_and_reports_errors_in_form_order(
    spark, tmp_path, published, either_scale
):
    unified_xlsx = workbook(
        Pricing=[
            PRICE_HEADINGS,
            price("a", 1),
            price("b", 1),
            [None, "a"],
            price("a", "call"),
            price("", "call"),
        ],
        Descriptions=[
            ["SKU", "Description Code", "Description Value"],
            *[[sku, "DES", "x" * 41] for sku in "aac"],
        ],
        Item_Master=[
            ["Part Number", "HazmatFlag"],
            ["a", "?"],
            ["b", "?"],
            ["b"],
            ["b", "Y"],
            ["c"],
            [None, "N"],
        ],
    )
    landed_files = feed("Acme", JUNE, unified=unified_xlsx) | feed(
        "Nobody", JUNE, unified=unified(z=1)
    )
    source = write_tables(tmp_path, landed_files=lake_objects(landed_files))
    too_long_error = "0:desc_value:too_long"
    blank_level_errors = "2:level_type:required;2:level_pricing_method:required;2:level_currency:required"
    sku_a_errors = f"0:hazmat_flag:not_listed;{too_long_error};{too_long_error};{blank_level_errors};3:level_db_base_price:not_numeric"
    assert [
        row[1:]
        for row in sorted(
            feeds.validate_feed_products(spark, source, tmp_path / "out").collect()
        )
    ] == [
        (2, "Acme", "a", "invalid", 7, sku_a_errors),
        (3, "Acme", "b", "invalid", 1, "0:hazmat_flag:not_listed"),
        (4, "Acme", "b", "accepted", 0, ""),
        (5, "Acme", "b", "duplicate_sku", 0, ""),
        (6, "Acme", "c", "invalid", 2, f"{too_long_error};0:level_type:no_levels"),
        (7, "Acme", "", "invalid", 2, "0:sku:required;0:level_type:no_levels"),
        (2, "Nobody", "z", "invalid", 1, "0:vendor_name:not_listed"),
    ]
    last_violation = (
        published(tmp_path / "out", "violations").filter("error_no = 7").first()
    )
    assert (last_violation.sheet, last_violation.sheet_row_no) == ("Pricing", 5)
    assert (
        last_violation.message
        == 'Price level 3: level_db_base_price "call" is not a number.'
    )


@pytest.mark.parametrize("in_folder", [False, True])
def test_latest_readable_review_replaces_entire_price_list(
    spark, tmp_path, published, in_folder
):
    old_review = workbook(Pricing=[PRICE_HEADINGS, price("old", 1)])
    delete_row = [*price("c", 4)[:-1], "D"]
    rows = [
        price("a", 2),
        price("b", "call"),
        price("a", 2.5),
        price("", 3),
        price("c", 4)[:-1],
        delete_row,
    ]
    reviews = {
        build_feed_path("review", JUNE): old_review,
        build_feed_path("review", JULY): workbook(
            Pricing=[[*PRICE_HEADINGS[:-1], "Pricing Change Type"], *rows]
        ),
        build_feed_path("review", MAY, "Bolt & Co"): workbook(
            Pricing=[PRICE_HEADINGS, price("older", 1)]
        ),
        build_feed_path("review", JUNE, "Bolt & Co"): old_review,
        **{
            build_feed_path("review", f"2025-07-{day}_00-00-00", "Bolt & Co"): b""
            for day in range(10, 20)
        },
        build_feed_path("review", JULY, "Cog"): workbook(Sheet1=[PRICE_HEADINGS]),
        build_feed_path("review", JUNE, "Emptied"): old_review,
        build_feed_path("review", JULY, "Emptied"): workbook(Pricing=[PRICE_HEADINGS]),
    }
    source = write_tables(tmp_path, landed_files=lake_objects(reviews))
    output = tmp_path / "out"
    Lake(spark, tmp_path / "lake").put(
        spark.read.parquet(f"{source}/landed_files.parquet")
    )
    approved_df = feeds.load_reviewed_pricing(
        spark, source, output, tmp_path / "lake" if in_folder else None
    )
    assert bag(
        approved_df.select(
            "vendor",
            "skipped_newer",
            "sku",
            "pricing_amount",
            "lost_values",
            "in_force",
        )
    ) == bag(
        [
            ("Acme", 0, "a", Decimal(2), 0, False),
            ("Acme", 0, "b", None, 1, True),
            ("Acme", 0, "a", Decimal("2.5"), 0, True),
            *[("Acme", 0, "c", Decimal(4), 0, False)] * 2,
            ("Bolt & Co", 10, "old", Decimal(1), 0, True),
        ]
    )
    assert approved_df.first().effective_date == date(2026, 1, 1)
    skipped_df = (
        published(output, "reviews")
        .filter("status != 'read'")
        .select("vendor", "status")
    )
    assert bag(skipped_df) == {
        ("Bolt & Co", "unreadable"): 10,
        ("Cog", "unknown_layout"): 1,
    }
    assert bag(published(output, "quarantine").select("vendor", "row_no")) == bag(
        [("Acme", 5)]
    )
    assert bag(published(output, "lost_values").drop("review_path")) == bag(
        [("Acme", 3, "pricing_amount", "call")]
    )


@pytest.fixture(scope="module")
def sample_files(spark, sample_data) -> dict[str, list]:
    """Return the rows of each readable sample file, keyed by path."""
    rows_by_path = defaultdict(list)
    for row in (
        feeds.read_feed_files(spark, str(sample_data / "sf0.01"))
        .orderBy("row_no")
        .collect()
    ):
        if row.status == "read":
            rows_by_path[row.object_path] += [row] if row.sheet else []
    return dict(rows_by_path)


@pytest.fixture(scope="module")
def sample_feeds(spark, sample_data, sample_files) -> dict[str, list[tuple[str, list]]]:
    """Return each vendor's parsed sample feeds as (marker path, rows) tuples in chronological order."""
    feeds_by_vendor = defaultdict(list)
    for row in sorted(
        feeds.parse_landed_feeds(spark, str(sample_data / "sf0.01")).collect()
    ):
        if row.status == "parsed":
            paths = (
                build_feed_path(file_type, row.marker_path[-24:-5], row.vendor)
                for file_type in ("product", "pricing", "unified")
            )
            feeds_by_vendor[row.vendor].append(
                (
                    row.marker_path,
                    [
                        file_row
                        for path in paths
                        for file_row in sample_files.get(path, [])
                    ],
                )
            )
    return feeds_by_vendor


def build_equivalent_form(
    submission_id: int, vendor: str, marker: str, item, child_rows: list
) -> dict:
    """Build the form a vendor would have submitted for the given feed product."""
    cells = defaultdict(str, filled_cells(item)) | {"vendor": vendor}
    form = {field: cells[column] for field, column, _ in ITEM_FIELDS} | {
        name: [] for name in FORM_LISTS
    }
    method_codes = {label: code for code, label in STANDARD_METHODS.items()}
    for row in child_rows:
        cells, field_values = defaultdict(str, filled_cells(row)), {}
        if row.sheet == DESCRIPTIONS.sheet_name:
            field_values = {
                field: cells[column]
                for field, column in zip(DESCRIPTIONS.lists, DESCRIPTIONS.columns)
            }
        elif row.sheet == PRICING.name:
            method = method_codes.get(cells["pricing_method"], cells["pricing_method"])
            field_values = dict.fromkeys(PRICE_LEVEL_LISTS, " ") | {
                "level_pricing_method": method
            }
            field_values |= {
                field: cells[column]
                for column, field in (
                    HEADER_CELLS | METHOD_CELLS.get(method, {})
                ).items()
            }
        for field, value in field_values.items():
            form[field].append(value)
    submitted_at = datetime.strptime(marker[-24:-5] + "Z", "%Y-%m-%d_%H-%M-%S%z")
    return form | {
        "submission_id": submission_id,
        "batch_id": 0,
        "submitted_at": submitted_at,
    }


def test_feed_results_match_form_validation_and_sequential_upserts(
    spark, sample_data, sample_feeds, tmp_path
):
    source = str(sample_data / "sf0.01")
    products = [
        (
            vendor,
            marker,
            item,
            [
                row
                for row in rows
                if row.sku == item.sku != "" and row.sheet != "Item_Master"
            ],
        )
        for vendor, vendor_feeds in sample_feeds.items()
        for marker, rows in vendor_feeds
        for item in rows
        if item.sheet == "Item_Master"
    ]
    forms = [
        build_equivalent_form(submission_id, *product)
        for submission_id, product in enumerate(products)
    ]
    forms_source = write_tables(
        tmp_path,
        product_forms=forms,
        vendor_registry=read_rows(source, "vendor_registry"),
    )
    validation_results = sorted(
        validation.validate_products(spark, forms_source).collect()
    )

    expected = []
    counts = defaultdict(Counter)
    current_products = {}
    for (vendor, marker, item, rows), result in zip(
        products, validation_results, strict=True
    ):
        is_duplicate = current_products.get((vendor, item.sku), [None])[0] == marker
        outcome = (
            "invalid"
            if not result.ok
            else "duplicate_sku" if is_duplicate else "accepted"
        )
        expected.append(
            (
                marker,
                item.row_no,
                vendor,
                item.sku,
                outcome,
                result.error_count,
                result.errors,
            )
        )
        counts[marker][outcome] += 1
        if outcome == "accepted":
            current_products[vendor, item.sku] = marker, rows
    assert {row[4] for row in expected} == {"accepted", "invalid", "duplicate_sku"}
    assert bag(feeds.validate_feed_products(spark, source)) == bag(expected)

    for marker, rows in current_products.values():
        counts[marker].update(
            "current_prices" if row.sheet == "Pricing" else "current_details"
            for row in rows
        )
        counts[marker]["current_items"] += 1
    for marker, rows in (
        vendor_feed
        for vendor_feeds in sample_feeds.values()
        for vendor_feed in vendor_feeds
    ):
        item_skus = {row.sku for row in rows if row.sheet == "Item_Master" and row.sku}
        counts[marker]["orphan_rows"] = sum(
            row.sheet != "Item_Master" and row.sku not in item_skus for row in rows
        )
    report_df = feeds.parse_landed_feeds(spark, source)
    for row in report_df.collect():
        assert row[3:] == tuple(
            counts[row.marker_path][column] for column in report_df.columns[3:]
        )


def test_change_log_excludes_blank_skus(spark, tmp_path):
    unified_xlsx = workbook(
        Item_Master=[["Part Number", "HazmatFlag"], ["a"], [None, "N"]],
        Pricing=[PRICE_HEADINGS],
    )
    source = write_tables(
        tmp_path, landed_files=lake_objects(feed("Acme", JUNE, unified=unified_xlsx))
    )
    assert bag(
        feeds.feed_change_log(spark, source).select("sku", "change_kind")
    ) == bag([("a", "added")])


def test_change_log_matches_diff_of_consecutive_feeds(spark, sample_data, sample_feeds):
    def group_rows_by_sku(rows: list) -> dict[str, Counter]:
        rows_by_sku = {
            row.sku: Counter() for row in rows if row.sku and row.sheet == "Item_Master"
        }
        for row in rows:
            if row.sku in rows_by_sku:
                rows_by_sku[row.sku][
                    row.sheet, frozenset((filled_cells(row) | {"vendor": ""}).items())
                ] += 1
        return rows_by_sku

    expected = []
    for vendor, vendor_feeds in sample_feeds.items():
        for (previous_marker, old_rows), (marker, new_rows) in pairwise(
            [(None, []), *vendor_feeds]
        ):
            old, new = group_rows_by_sku(old_rows), group_rows_by_sku(new_rows)
            expected += [
                (marker, vendor, previous_marker, sku, "added", "")
                for sku in new.keys() - old.keys()
            ]
            expected += [
                (marker, vendor, previous_marker, sku, "dropped", "")
                for sku in old.keys() - new.keys()
            ]
            for sku in old.keys() & new.keys():
                if changed_sheets := {
                    sheet for sheet, _ in (old[sku] - new[sku]) + (new[sku] - old[sku])
                }:
                    sheet_names = ",".join(
                        sorted(changed_sheets, key=SHEET_NUMBERS.get)
                    )
                    expected.append(
                        (marker, vendor, previous_marker, sku, "changed", sheet_names)
                    )
    assert {row[4] for row in expected} == {"added", "dropped", "changed"}
    assert bag(feeds.feed_change_log(spark, str(sample_data / "sf0.01"))) == bag(
        expected
    )


def test_price_reconciliation_matches_diff_of_each_review_and_its_feed(
    spark, sample_data, sample_files, sample_feeds
):
    def get_amounts_by_line_key(rows: list) -> dict[tuple, Decimal | None]:
        amounts = {}
        for cells in (
            defaultdict(str, filled_cells(row))
            for row in rows
            if row.sku and row.sheet == PRICING.name
        ):
            amount = cells[
                (
                    "core_cost"
                    if cells["pricing_method"] == "Core Pricing"
                    else "pricing_amount"
                )
            ]
            amounts[tuple(cells[column] for column in PRICE_LINE_KEY[1:])] = as_money(
                amount
            )
        return amounts

    expected = []
    for path in (path for path in sample_files if path.startswith("silver/")):
        vendor, timestamp = (
            path.split("/")[2].removeprefix("vendor="),
            path.split("/")[-1][:19],
        )
        marker, rows = [
            (None, []),
            *(
                vendor_feed
                for vendor_feed in sample_feeds.get(vendor, [])
                if vendor_feed[0][-24:-5] <= timestamp
            ),
        ][-1]
        submitted, approved = get_amounts_by_line_key(rows), get_amounts_by_line_key(
            sample_files[path]
        )
        for line_key in {
            line_key for line_key, _ in submitted.items() ^ approved.items()
        }:
            finding = (
                "added"
                if line_key not in submitted
                else "dropped" if line_key not in approved else "repriced"
            )
            expected.append(
                (
                    path,
                    vendor,
                    marker,
                    *line_key,
                    finding,
                    submitted.get(line_key),
                    approved.get(line_key),
                )
            )
    assert {row[8] for row in expected} == {"added", "dropped", "repriced"}
    assert bag(
        feeds.reconcile_reviewed_prices(spark, str(sample_data / "sf0.01"))
    ) == bag(expected)

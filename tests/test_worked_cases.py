"""Small cases with hand-computed expected results, for jobs that are otherwise only compared with their SQL."""

import json

import pytest

from partsdock.jobs import (
    assets,
    estimates,
    intake,
    master,
    price_review,
    pricing,
    products,
    uploads,
    validation,
)
from tests.support import (
    STAMP,
    bag,
    chosen,
    form,
    lake_objects,
    later,
    selection,
    sha256,
    stored,
    upload,
    write_tables,
)

ASSETS_PREFIX = "raw/vendor=Acme/assets/"
OLD = f"{ASSETS_PREFIX}1_data.zip"
STALE = f"{ASSETS_PREFIX}2_stale.zip"
NEW = f"{ASSETS_PREFIX}20250601_120000_new.zip"
ARCHIVES = lake_objects({f"bronze/{OLD}": b"old", f"bronze/{STALE}": b"stale"})


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: bag(job(spark, write_tables(tmp_path, **tables)))


def levels(*methods: str, **list_fields: list) -> dict:
    return form(
        1,
        level_type=["Each"] * len(methods),
        level_pricing_method=list(methods),
        **list_fields,
    )


def test_item_master(run):
    submission = form(
        1,
        vendor_name="\u3000Acme\t",
        sku=" 007  a\u200b",
        unspsc_code="\x1f0123\xa0",
        quantity_size="1e3",
    )
    cleaned = "Acme", "007  a\u200b", "0123", "", "", "", "", "", "1e3", ""
    actual = run(
        products.item_master,
        product_forms=[submission, submission | {"submission_id": 2}],
    )
    assert actual == bag([(1, 1, *cleaned), (2, 1, *cleaned)])


@pytest.mark.parametrize(
    "job, lists",
    [
        (products.extended_info, ["ext_change_type", "ext_code", "ext_value"]),
        (products.attributes, ["attr_change_type", "attr_name", "attr_value"]),
        (
            products.part_interchange,
            ["int_change_type", "int_brand_label", "int_part_number"],
        ),
    ],
)
def test_sections_with_three_list_fields(run, job, lists):
    list_fields = dict(
        zip(
            lists,
            [
                ["D", "", " ", "D", "cut"],
                [" k ", None, "", " k ", "cut"],
                ["v", "", None, "v"],
            ],
        )
    )
    actual = run(
        job,
        product_forms=[
            form(1, **list_fields),
            form(2, **list_fields | {lists[1]: None}),
        ],
    )
    expected_by_pos = {0: ("D", "k", "v"), 2: ("", "", ""), 3: ("D", "k", "v")}
    assert actual == bag(
        (1, pos, "Acme", "S1", *values) for pos, values in expected_by_pos.items()
    )


def test_digital_assets(run):
    list_fields = {
        "asset_media_type": ["PDF", "", " ", "Logo"],
        "asset_filename": [" a.pdf", "b.pdf", "c.jpg", None],
    }
    submission = form(
        1,
        asset_change_type=["A"] * 4,
        asset_path=["docs", None, None, None],
        **list_fields,
    )
    assert run(products.digital_assets, product_forms=[submission]) == bag(
        [
            (1, 0, "Acme", "S1", "A", "PDF", "a.pdf", "docs"),
            (1, 2, "Acme", "S1", "A", "", "c.jpg", ""),
        ]
    )


def test_ragged_list_losses(run):
    attributes = {
        "attr_change_type": ["A"],
        "attr_name": ["a", "b", " ", "d"],
        "attr_value": ["1", None, "3"],
    }
    submission = form(
        1,
        ext_code=[" "],
        desc_value=["lost"],
        level_currency=["CAD", "USD"],
        **attributes,
    )
    assert run(products.ragged_list_losses, product_forms=[submission]) == bag(
        [(1, "attr", 1, 4, 3), (1, "desc", 0, 1, 1), (1, "level", 1, 2, 1)]
    )


def test_audit_unenforced_codes(run):
    forms = [
        form(1, pack_uom=["EA ", " ea", "ea", "", None], level_price_change_type=["X"]),
        form(2, pack_uom=["ea"], vendor_name=" Acme"),
        form(3, pack_uom=["ea"], vendor_name=" "),
    ]
    assert run(products.audit_unenforced_codes, product_forms=forms) == bag(
        [("pack_uom", "ea", 4, 3, 1), ("level_price_change_type", "X", 1, 1, 1)]
    )


def test_price_net_costs(run):
    list_fields = {
        "level_pl_jobber_price": ["ignored", "1e3"],
        "level_pl_net_cost": ["ignored", " 7 "],
    }
    submission = levels("net_cost", " price_levels", "NET_COST", **list_fields)
    assert run(pricing.price_net_costs, product_forms=[submission]) == bag(
        [
            (1, 0, "net_cost", "12.50", "", "10", "2025-06-01"),
            (1, 1, "price_levels", "", "1e3", "7", ""),
        ]
    )


def test_price_ehc_fees(run):
    list_fields = {
        "level_ehc_base_price": ["9", "10"],
        "level_ehc_bc_each": ["9", "0.5"],
        "level_ehc_yk_case": [None, " x"],
    }
    assert run(
        pricing.price_ehc_fees,
        product_forms=[levels("net_cost", "ehc_based", **list_fields)],
    ) == bag(
        [(1, 1, "10", "", "", "0.5", *[""] * 10, "x", "EHC fees provided by region.")]
    )


def test_price_dated_offers(run):
    submission = levels(
        *("promo_pricing", "quote_pricing", "tender_pricing", "tender_pricing"),
        level_pr_promo_price=["5", "ignored"],
        level_pr_end_date=["soon"],
        level_qt_number=["ignored", " Q7"],
        level_td_number=["", "", " ", "T9"],
        level_td_start_date=["", "", "2025-01-01"],
    )
    assert run(pricing.price_dated_offers, product_forms=[submission]) == bag(
        [
            (1, 0, "promo_pricing", "5", "", "soon", ""),
            (1, 1, "quote_pricing", "", "", "", "Quote #: Q7"),
            (1, 2, "tender_pricing", "", "2025-01-01", "", ""),
            (1, 3, "tender_pricing", "", "", "", "Tender #: T9"),
        ]
    )


def test_price_core(run):
    submission = levels(
        "net_cost",
        "core_pricing",
        level_core_list_price=["1", " 40 "],
        level_core_part_number=["a", "C-1"],
    )
    assert run(pricing.price_core, product_forms=[submission]) == bag(
        [(1, 1, "C-1", "40")]
    )


def test_rule_failure_ranking(run):
    forms = [
        form(1, sku=""),
        form(2, sku="", hazmat_flag="?", vendor_name=" Acme "),
        form(3, desc_code=["DES", "SHO"], desc_value=["x" * 41] * 2),
        form(4, unspsc_code="1"),
        form(5, vendor_name="Bolt & Co"),
        form(6, vendor_name=None),
    ]
    assert run(validation.rule_failure_ranking, product_forms=forms) == bag(
        [
            ("Acme", 1, "sku", "required", 2, 2, 1),
            ("Acme", 2, "desc_value", "too_long", 2, 1, 1),
            ("Acme", 3, "hazmat_flag", "not_listed", 1, 1, 0),
            ("", 1, "vendor_name", "required", 1, 1, 1),
        ]
    )


def test_exportable_batches(run):
    assert run(
        intake.exportable_batches,
        stored_items=[stored(1), stored(2), stored(3, batch_id=2)],
        stored_prices=[stored(1), stored(1), stored(1, pos=1), stored(2, batch_id=3)],
        stored_details=[
            stored(1, sheet="Attributes"),
            stored(1, sheet="Packages"),
            stored(9, sheet="Packages"),
        ],
    ) == bag(
        [(1, 2, 2, 3, True, 1, 1), (2, 1, 0, 0, False, 1, 0), (3, 0, 1, 0, True, 0, 1)]
    )


def test_barcode_conflicts(run):
    items = [
        stored(1, barcode_number="036000291452"),
        stored(2, barcode_number="00036000291452", vendor="Other"),
        stored(3, barcode_number="036000291452"),
        stored(4, sku="S3"),
        stored(5, barcode_number="0036000291452"),
    ]
    assert run(master.barcode_conflicts, stored_items=items) == bag(
        [
            ("Acme", "S1", "00036000291452", 2, 2),
            ("Other", "S2", "00036000291452", 2, 2),
        ]
    )


def test_wrong_check_digits(run):
    barcodes = [
        "036000291452",
        "036000291453",
        "10614141000415",
        "10614141000410",
        "12345",
    ]
    items = [
        stored(index, barcode_number=barcode) for index, barcode in enumerate(barcodes)
    ]
    assert run(master.wrong_check_digits, stored_items=items) == bag(
        [("Acme", "S1", "00036000291453", 2), ("Acme", "S3", "10614141000410", 5)]
    )


def test_sku_spelling_variants(run):
    skus = ["ab-1", "AB 1", "ab-1", "AB01", "é1", "É1", "--", "_", "x.2", "X/2"]
    items = [
        *(stored(index, sku=sku) for index, sku in enumerate(skus)),
        stored(99, sku="AB1", vendor="Other"),
    ]
    assert run(master.sku_spelling_variants, stored_items=items) == bag(
        [
            ("Acme", "ab-1", "AB1", 2, 2, "ab-1"),
            ("Acme", "AB 1", "AB1", 1, 2, "ab-1"),
            ("Acme", "x.2", "X2", 1, 2, "X/2"),
            ("Acme", "X/2", "X2", 1, 2, "X/2"),
        ]
    )


def test_implausible_prices(run):
    cases = [
        (
            {
                "pricing_amount": "10",
                "list_price": "10",
                "effective_date": "2024-02-29",
            },
            [],
        ),
        ({"pricing_amount": "nan", "list_price": "10"}, ["not_finite"]),
        (
            {"pricing_amount": "0.0", "list_price": "-1"},
            ["negative", "zero_amount", "net_above_list"],
        ),
        (
            {"jobber_price": "1_1", "list_price": "9", "end_date": "2025-02-29"},
            ["jobber_above_list", "improper_date"],
        ),
    ]
    prices = [stored(1, pos=pos, **fields) for pos, (fields, _) in enumerate(cases)]
    assert run(price_review.implausible_prices, stored_prices=prices * 2) == bag(
        (1, pos, "Acme", "S1", finding)
        for pos, (_, findings) in enumerate(cases)
        for finding in findings
    )


def test_frequent_attribute_values(run):
    values = (
        ["Steel"] * 190
        + ["steel"] * 3
        + [str(number) for number in range(107)]
        + ["", None]
    )
    rows = [
        stored(index, sheet="Attributes", cells=["D", "Material", value])
        for index, value in enumerate(values)
    ]
    actual = run(
        estimates.frequent_attribute_values,
        stored_details=[*rows, rows[0], rows[0] | {"sheet": "Packages"}],
    )
    assert actual == bag(
        [("Material", "Steel", 190, 300), ("Material", "steel", 3, 300)]
    )


def test_classify_vendors(run):
    feed_uploads = [
        upload(1),
        upload(2, None),
        upload(3, vendor="acme"),
        upload(4, submission_type="pricing_review"),
    ]
    assert run(uploads.classify_vendors, feed_uploads=feed_uploads * 2) == bag(
        [
            (1, "Acme", "opticat", "agrees"),
            (2, "Acme", "opticat", "differs"),
            (3, "acme", None, "unknown_vendor"),
            (4, "Acme", "opticat", "review"),
        ]
    )


def test_land_feed_files(run):
    partial_upload = upload(2, received_at=later(0.9))
    partial_upload["files"][1]["file_bytes"] = None
    feed_uploads = [
        upload(1),
        partial_upload,
        upload(3, submission_type="pricing_review"),
    ]
    assert run(uploads.land_feed_files, feed_uploads=feed_uploads) == bag(
        [
            (
                f"bronze/raw/vendor=Acme/product/{STAMP}_product.xml",
                2,
                2,
                14,
                sha256(b"product_file 2"),
            ),
            (
                f"bronze/raw/vendor=Acme/pricing/{STAMP}_pricing.xlsx",
                1,
                1,
                14,
                sha256(b"pricing_file 1"),
            ),
        ]
    )


def test_promote_reviewed_pricing(run):
    reviews = [
        upload(upload_id, "any", submission_type="pricing_review")
        for upload_id in (1, 2, 3)
    ]
    reviews[2]["files"][3]["filename"] = ""
    content = b"approved_pricing_file 2"
    path = f"silver/approved/vendor=Acme/pricing/{STAMP}_pricing.xlsx"
    file_metadata = "approved_pricing_file.bin", len(content), sha256(content)
    assert run(
        uploads.promote_reviewed_pricing, feed_uploads=[*reviews, upload(4)]
    ) == bag(
        [
            (
                path,
                2,
                "Acme",
                *file_metadata,
                f"bronze/raw/notifymarker/Acme_{STAMP}.json",
            )
        ]
    )


def test_asset_keep_sets(run):
    old = chosen("a.zip", b"old")
    new = chosen("new.zip", b"new")
    selections = [
        selection(1, new, old),
        selection(2, old),
        selection(3, new, chosen("lost.zip", None), old),
        selection(4),
    ]
    assert run(
        assets.asset_keep_sets, asset_selections=selections, lake_objects=ARCHIVES
    ) == bag(
        [
            (1, "Acme", f"{NEW}|{OLD}", True, True),
            (2, "Acme", OLD, True, False),
            (3, "Acme", NEW, False, False),
        ]
    )


def test_false_hash_claims(run):
    claimed_hashes = [sha256(b"new"), None, sha256(b"new").upper(), sha256(b"old")]
    asset_selection = selection(
        1,
        *(chosen("data.zip", b"new", file_hash=digest) for digest in claimed_hashes),
        chosen("lost.zip", None),
    )
    assert run(
        assets.false_hash_claims,
        asset_selections=[asset_selection],
        lake_objects=ARCHIVES,
    ) == bag(
        [
            (1, 1, "missing", None),
            (1, 2, "upper_case", None),
            (1, 3, "other_content", OLD),
        ]
    )


def test_revised_archives(run):
    files = (
        chosen("data.zip", b"new"),
        chosen("data.zip", b"old"),
        chosen(".zip", b"new"),
        chosen("other.zip", b"old"),
    )
    selections = [selection(1, *files), selection(2, *files, vendor="Other")]
    assert run(
        assets.revised_archives, asset_selections=selections, lake_objects=ARCHIVES
    ) == bag(
        [
            (1, 0, "Acme", "data.zip", 1, OLD, sha256(b"old")),
            (1, 2, "Acme", ".zip", 2, STALE, sha256(b"stale")),
        ]
    )


def test_detect_asset_changes(run):
    manifests = {
        f"bronze/raw/vendor=Acme/logs/{name}": json.dumps(
            {"assets_hash": sha256(content)}
        ).encode()
        for name, content in (
            ("manifest_2023.json", b"old"),
            ("manifest-Acme-2025.json", b"new"),
        )
    }
    files = (
        chosen("a", b"old", file_hash="ignored"),
        chosen("b", b"new"),
        chosen("c", None),
    )
    selections = [selection(1, *files), selection(2, files[0], vendor="Other")]
    old_hash = sha256(b"old")
    assert run(
        assets.detect_asset_changes,
        asset_selections=selections,
        lake_objects=lake_objects(manifests),
    ) == bag(
        [
            (1, 0, old_hash, old_hash, True),
            (1, 1, sha256(b"new"), old_hash, False),
            (1, 2, None, old_hash, False),
            (2, 0, old_hash, None, False),
        ]
    )


def test_apply_asset_sync(run):
    other_vendor_path = "bronze/raw/vendor=Other/assets/.keep"
    asset_selection = selection(
        1,
        chosen("new.zip", b"first"),
        chosen("data.zip", b"old"),
        chosen("new.zip", b"second"),
    )
    objects = ARCHIVES + lake_objects({other_vendor_path: b""})
    assert run(
        assets.apply_asset_sync,
        asset_selections=[asset_selection],
        lake_objects=objects,
    ) == bag(
        [
            (f"bronze/{OLD}", "Acme", "reused", 3, sha256(b"old")),
            (f"bronze/{NEW}", "Acme", "uploaded", 6, sha256(b"second")),
            (other_vendor_path, "Other", "untouched", 0, sha256(b"")),
        ]
    )

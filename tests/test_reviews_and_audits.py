"""Boundary tests for price reviews and lake audits, with hand-computed expected results."""

import json
from datetime import date
from decimal import Decimal

from partsdock.jobs import inventory, price_review
from tests.support import bag, lake_objects, stored, write_tables


def make_promo_submission(
    submission_id: int, start_date: str, end_date: str, **overrides
) -> dict:
    offer = {
        "sku": "a",
        "pricing_method": "Promo Pricing",
        "start_date": start_date,
        "end_date": end_date,
    }
    return stored(submission_id, **offer | overrides)


def test_returns_effective_price_and_best_promotion_as_of_date(spark, tmp_path):
    def make_regular_price(
        submission_id: int, sku: str, effective_date: str, amount: str, **overrides
    ) -> dict:
        return stored(
            submission_id,
            sku=sku,
            effective_date=effective_date,
            pricing_amount=amount,
            **overrides,
        )

    prices = [
        make_regular_price(1, "a", "2025-03-01", "10"),
        make_regular_price(2, "a", "2025-02-28", "11"),
        make_regular_price(3, "a", "2025-03-02", "12"),
        make_regular_price(4, "a", "2025-03-01", "1e1"),
        make_regular_price(5, "tie", "2025-01-01", "1"),
        make_regular_price(6, "tie", "2025-01-01", "2"),
        make_regular_price(7, "withdrawn", "2025-01-01", "1"),
        make_regular_price(8, "withdrawn", "2025-02-01", "1", pricing_change_type="D"),
        make_promo_submission(9, "2025-03-01", "2025-03-01", pricing_amount="9"),
        make_promo_submission(10, "2025-02-01", "2025-02-28", pricing_amount="1"),
        make_promo_submission(
            11, "2025-02-01", "2025-04-01", pricing_amount="2", pricing_change_type="D"
        ),
        make_promo_submission(12, "2025-02-01", "2025-04-01", pricing_amount="9.5"),
    ]
    result_df = price_review.effective_prices(
        spark, write_tables(tmp_path, stored_prices=prices), date(2025, 3, 1)
    )
    assert bag(
        result_df.select("sku", "submission_id", "regular_price", "promo_price")
    ) == bag([("a", 1, 10, 9), ("tie", 6, 2, None)])


def test_contiguous_tiers_pass_and_one_unit_gaps_or_overlaps_are_flagged(
    spark, tmp_path
):
    bounds = [
        ("1", "9"),
        ("10", "19"),
        ("19", "29"),
        ("31", "40"),
        ("50", "45"),
        ("41", ""),
        ("90", "99"),
        ("x", "1"),
    ]
    tiers = [
        stored(1, pos=pos, tier_min_qty=low, tier_max_qty=high)
        for pos, (low, high) in enumerate(bounds)
    ]
    usd_tier = stored(1, pos=99, tier_min_qty="5", tier_max_qty="5", currency="USD")
    result_df = price_review.tier_conflicts(
        spark, write_tables(tmp_path, stored_prices=[*tiers, tiers[0], usd_tier])
    )
    assert bag(result_df.select("pos", "finding")) == bag(
        [(2, "overlap"), (3, "gap"), (4, "inverted"), (6, "overlap")]
    )


def test_outliers_require_ten_peers_and_over_5x_deviation_from_lower_median(
    spark, tmp_path
):
    amounts = ["1.9999", "2", "9", "9", "10", "12", "12", "12", "50", "50.0001", "0"]
    category_prices = [("ten", amount) for amount in amounts] + [
        ("nine", amount) for amount in ["1"] * 8 + ["1000"]
    ]
    source = write_tables(
        tmp_path,
        stored_items=[
            stored(i, unspsc=unspsc) for i, (unspsc, _) in enumerate(category_prices)
        ],
        stored_prices=[
            stored(i, pricing_amount=amount)
            for i, (_, amount) in enumerate(category_prices)
        ]
        * 2,
    )
    result_df = price_review.price_outliers(spark, source).select(
        "amount", "peer_median", "peer_count", "finding"
    )
    assert bag(result_df) == bag(
        [(Decimal("1.9999"), 10, 10, "low"), (Decimal("50.0001"), 10, 10, "high")]
    )


def test_offers_overlap_if_they_share_a_single_day(spark, tmp_path):
    offers = [
        make_promo_submission(1, "2025-01-01", "2025-01-10"),
        make_promo_submission(2, "2025-01-10", "2025-01-20"),
        make_promo_submission(3, "2025-01-21", "2025-01-21"),
        make_promo_submission(4, "1990-01-01", "2025-01-02"),
        make_promo_submission(5, "2025-01-01", "2025-01-31", currency="USD"),
        make_promo_submission(6, "2025-01-31", "2025-01-01"),
        make_promo_submission(7, "2025-01-01", "2025-02-30"),
        make_promo_submission(8, "2025-01-21", "2025-01-21"),
    ]
    result_df = price_review.overlapping_offers(
        spark, write_tables(tmp_path, stored_prices=offers * 2)
    )
    assert bag(
        result_df.select(
            "submission_id", "other_submission_id", "overlap_start", "overlap_days"
        )
    ) == bag(
        [
            (1, 2, date(2025, 1, 10), 1),
            (1, 4, date(2025, 1, 1), 2),
            (3, 8, date(2025, 1, 21), 1),
        ]
    )


def test_review_lag_uses_first_review_at_or_after_feed(spark, tmp_path):
    feeds = [
        f"bronze/raw/vendor=A/pricing/2025-06-01_12-00-{second:02}_pricing.xlsx"
        for second in (0, 1, 31, 32, 60)
    ]
    reviews = [
        f"silver/approved/vendor=A/pricing/2025-06-01_12-00-{second:02}_pricing.xlsx"
        for second in (0, 30)
    ]
    vendor_b_review = (
        "silver/approved/vendor=B/pricing/2025-07-01_00-00-00_pricing.xlsx"
    )
    source = write_tables(
        tmp_path,
        lake_objects=lake_objects(
            dict.fromkeys([*feeds, *reviews, vendor_b_review], b"")
        ),
    )
    assert bag(inventory.pricing_review_lag(spark, source).drop("vendor")) == bag(
        [
            (feeds[0], reviews[0], 0, "reviewed"),
            (feeds[1], reviews[1], 29, "reviewed"),
            (feeds[2], None, None, "superseded"),
            (feeds[3], None, None, "waiting"),
        ]
    )


def test_snapshot_uses_latest_complete_feed_at_or_before_cutoff(spark, tmp_path):
    existing_path = "bronze/raw/vendor=A/unified/kept.xlsx"
    cutoff = "2024-09-01_00-00-00"
    manifests = [
        ("A", "2024-08-01_00-00-00", {"azure_unified_blob": existing_path}),
        (
            "A",
            "2024-08-02_00-00-00",
            {"azure_xml_blob": existing_path, "azure_pricing_blob": "bronze/lost"},
        ),
        ("A", "2024-08-03_00-00-00", {}),
        ("A", "2024-09-01_00-00-01", {"azure_unified_blob": existing_path}),
        ("B", "2024-01-01_00-00-00", {"azure_unified_blob": "bronze/lost"}),
        ("B", cutoff, {"azure_unified_blob": existing_path}),
        ("C", "2024-01-01_00-00-00", {"azure_unified_blob": "bronze/lost"}),
    ]
    files = {
        f"bronze/raw/vendor={vendor}/logs/{timestamp}.json": json.dumps(
            blob_paths | {"timestamp": timestamp}
        ).encode()
        for vendor, timestamp, blob_paths in manifests
    }
    source = write_tables(
        tmp_path, lake_objects=lake_objects(files | {existing_path: b""})
    )
    result_df = inventory.feed_snapshot_as_of(spark, source, cutoff).select(
        "vendor", "manifest_time", "skipped_newer"
    )
    assert bag(result_df) == bag([("A", "2024-08-01_00-00-00", 2), ("B", cutoff, 0)])

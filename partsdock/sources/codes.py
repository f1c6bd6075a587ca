"""Controlled vocabularies: statuses, units, currencies, pricing methods and so on.

Code lists are reference data, a few dozen rows regardless of catalog size, so they are inlined as literals in the
query plan. The vendor table grows, so it is joined instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pricing method codes and their display labels in the Pricing table.
STANDARD_METHODS = {
    "net_cost": "Net Cost Provided",
    "price_levels": "Price Levels Provided",
    "discount_based": "Discount-Based Pricing",
    "ehc_based": "EHC-Based Pricing",
    "promo_pricing": "Promo Pricing",
    "quote_pricing": "Quote Pricing",
    "tender_pricing": "Tender Pricing",
    "core_pricing": "Core Pricing",
}

# The remaining default codes for a new installation.
STANDARD_CODES = {
    "product_status": ("Active", "Inactive", "Obsolete"),
    "quantity_uom": ("EA", "PC", "BOX", "CS", "PK", "SET", "RL", "BG", "BT", "DZ"),
    "hazmat_flag": ("Y", "N"),
    "barcode_type": ("UPC", "EAN"),
    "currency": ("CAD", "USD"),
    "level_type": ("Each", "Case", "Pallet", "Bulk"),
    "change_type": ("A", "M", "D"),
    "package_uom": ("EA", "BX", "CS", "PL"),
    "weight_uom": ("LB", "KG", "G", "OZ"),
    "dimension_uom": ("IN", "CM", "MM"),
    "media_type": (
        "MainImage",
        "AngleImage",
        "PDF",
        "SpecSheet",
        "Logo",
        "Thumbnail",
        "InstallationGuide",
    ),
}


def _map_values(value: Column, mapping: dict[str, str]) -> Column:
    """Look up `value` in `mapping`, or return null. Lambdas get no codegen, so there a map is far faster than `isin`."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[value]


@dataclass(frozen=True)
class CodeLists:
    """The rows of a `code_lists` table as (list name, code, label or None) tuples."""

    entries: tuple[tuple[str, str, str | None], ...] = ()

    @classmethod
    def standard(cls) -> "CodeLists":
        methods = (
            ("pricing_method", code, label) for code, label in STANDARD_METHODS.items()
        )
        return cls(
            (
                *(
                    (name, code, None)
                    for name, codes in STANDARD_CODES.items()
                    for code in codes
                ),
                *methods,
            )
        )

    @classmethod
    def load(cls, codes_df: DataFrame, *list_names: str) -> "CodeLists":
        """Load only the named lists from a `code_lists` table."""
        rows = (
            codes_df.filter(F.col("list_name").isin(*list_names))
            .select("list_name", "code", "code_label")
            .collect()
        )
        return cls(tuple(sorted(map(tuple, rows), key=lambda entry: entry[:2])))

    def only(self, *list_names: str) -> "CodeLists":
        return CodeLists(
            tuple(entry for entry in self.entries if entry[0] in list_names)
        )

    def contains(self, list_name: str, value: Column) -> Column:
        """Check whether `value` is a code in the list. Ignores empty or padded codes, as values are trimmed."""
        codes = {
            code: code
            for name, code, _ in self.entries
            if name == list_name and code and code == code.strip()
        }
        return _map_values(value, codes).isNotNull()

    def label(self, list_name: str, value: Column) -> Column:
        """Map a code to its label, falling back to the code itself."""
        labels = {
            code: label
            for name, code, label in self.entries
            if name == list_name and label is not None
        }
        return F.coalesce(_map_values(value, labels), value)

    def code(self, list_name: str, value: Column) -> Column:
        """Map a label to its code, taking the smallest if several match. Empty or unknown values pass through."""
        label_code_pairs = (
            (label, code)
            for name, code, label in self.entries
            if name == list_name and label
        )
        codes = dict(sorted(label_code_pairs, reverse=True))
        return F.coalesce(_map_values(value, codes), value)

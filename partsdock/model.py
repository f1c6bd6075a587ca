"""Product form fields and the eight catalog tables they map to."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Sheet:
    """A catalog table. `headers` maps each column, in order, to its export header."""

    name: str
    headers: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.headers)


@dataclass(frozen=True)
class Section:
    """A repeating form section: parallel list fields that are zipped by position into the rows of one sheet.

    `fields` holds (list field, column, header) tuples. A row requires a value in every field listed in `needs`,
    or in at least one field if `needs` is empty.
    """

    prefix: str
    sheet_name: str
    fields: tuple[tuple[str, str, str], ...]
    needs: tuple[str, ...] = ()

    @property
    def lists(self) -> list[str]:
        return [list_field for list_field, _, _ in self.fields]

    @property
    def columns(self) -> list[str]:
        return [column for _, column, _ in self.fields]

    @property
    def sheet(self) -> Sheet:
        return Sheet(
            self.sheet_name,
            {"sku": "SKU"} | {column: header for _, column, header in self.fields},
        )


# Scalar form fields: (form field, column, header).
ITEM_FIELDS = (
    ("vendor_name", "vendor", "Vendor"),
    ("sku", "sku", "Part Number"),
    ("unspsc_code", "unspsc", "UNSPSC"),
    ("hazmat_flag", "hazmat_flag", "HazmatFlag"),
    ("product_status", "product_status", "Product Status"),
    ("barcode_type", "barcode_type", "Barcode Type"),
    ("barcode_number", "barcode_number", "Barcode Number"),
    ("quantity_uom", "quantity_uom", "Quantity UOM"),
    ("quantity_size", "quantity_size", "Quantity Size"),
    ("vmrs_code", "vmrs_code", "VMRS Code"),
)

DESCRIPTIONS = Section(
    "desc",
    "Descriptions",
    (
        ("desc_change_type", "change_type", "Description Change Type"),
        ("desc_code", "description_code", "Description Code"),
        ("desc_value", "description_value", "Description Value"),
        ("desc_sequence", "description_sequence", "Sequence"),
    ),
)
EXTENDED_INFO = Section(
    "ext",
    "Extended_Info",
    (
        ("ext_change_type", "change_type", "Extended Info Change Type"),
        ("ext_code", "info_code", "Extended Info Code"),
        ("ext_value", "info_value", "Extended Info Value"),
    ),
)
ATTRIBUTES = Section(
    "attr",
    "Attributes",
    (
        ("attr_change_type", "change_type", "Attribute Change Type"),
        ("attr_name", "attribute_name", "Attribute Name"),
        ("attr_value", "attribute_value", "Attribute Value"),
    ),
)
PART_INTERCHANGE = Section(
    "int",
    "Part_Interchange",
    (
        ("int_change_type", "change_type", "Part Interchange Change Type"),
        ("int_brand_label", "brand_label", "Brand Label"),
        ("int_part_number", "part_number", "Part Number"),
    ),
)
PACKAGES = Section(
    "pack",
    "Packages",
    (
        ("pack_change_type", "change_type", "Package Change Type"),
        ("pack_uom", "package_uom", "Package UOM"),
        ("pack_qty_each", "qty_each", "Package Quantity of Eaches"),
        ("pack_weight_uom", "weight_uom", "Weight UOM"),
        ("pack_weight", "weight", "Weight"),
        ("pack_dim_uom", "dimension_uom", "Dimension UOM"),
        ("pack_merch_length", "merch_length", "Merch Length"),
        ("pack_merch_width", "merch_width", "Merch Width"),
        ("pack_merch_height", "merch_height", "Merch Height"),
        ("pack_ship_length", "ship_length", "Ship Length"),
        ("pack_ship_width", "ship_width", "Ship Width"),
        ("pack_ship_height", "ship_height", "Ship Height"),
    ),
)
DIGITAL_ASSETS = Section(
    "asset",
    "Digital_Assets",
    (
        ("asset_change_type", "change_type", "Digital Change Type"),
        ("asset_media_type", "media_type", "Media Type"),
        ("asset_filename", "file_name", "File Name"),
        ("asset_path", "file_path", "File Path"),
    ),
    needs=("asset_media_type", "asset_filename"),
)
SECTIONS = (
    DESCRIPTIONS,
    EXTENDED_INFO,
    ATTRIBUTES,
    PART_INTERCHANGE,
    PACKAGES,
    DIGITAL_ASSETS,
)

# Regions that levy an environmental handling charge (EHC): name used in columns -> name used in headers.
EHC_REGIONS = {
    "abmbsk": "AB_MB_SK",
    "bc": "BC",
    "nl": "NL",
    "ns": "NS",
    "nbqc": "NB_QC",
    "pei": "PEI",
    "yk": "YK",
}
EHC_FEES = {
    f"ehc_{region}_{unit.lower()}": f"EHC {label} {unit}"
    for region, label in EHC_REGIONS.items()
    for unit in ("Each", "Case")
}

# List fields of the pricing section, in form order. `level_type` determines how many price levels a form has.
PRICE_LEVEL_LISTS = (
    "level_type",
    "level_price_change_type",
    "level_moq_uom",
    "level_moq_qty",
    "level_currency",
    "level_pricing_method",
    "level_tier_min_qty",
    "level_tier_max_qty",
    *(f"level_net_{field}" for field in ("list_price", "net_cost", "effective_date")),
    *(
        f"level_pl_{field}"
        for field in ("list_price", "jobber_price", "net_cost", "effective_date")
    ),
    *(
        f"level_db_{field}"
        for field in ("base_price", "discount_pct", "list_price_opt", "effective_date")
    ),
    *(
        f"level_ehc_{field}"
        for field in (
            "base_price",
            "canadian_blue",
            "qty_case",
            "upc_each",
            "upc_case",
            "moq",
        )
    ),
    *(f"level_{fee}" for fee in EHC_FEES),
    *(f"level_pr_{field}" for field in ("promo_price", "start_date", "end_date")),
    *(f"level_qt_{field}" for field in ("price", "number", "start_date", "end_date")),
    *(f"level_td_{field}" for field in ("price", "number", "start_date", "end_date")),
    *(f"level_core_{field}" for field in ("list_price", "part_number")),
)

FORM_SCALARS = tuple(field for field, _, _ in ITEM_FIELDS)
FORM_LISTS = (
    *(name for section in SECTIONS for name in section.lists),
    *PRICE_LEVEL_LISTS,
)

ITEM_MASTER = Sheet(
    "Item_Master", {column: header for _, column, header in ITEM_FIELDS}
)
PRICING = Sheet(
    "Pricing",
    {
        "vendor": "Vendor",
        "sku": "Part Number",
        "pricing_method": "Pricing Method",
        "currency": "Currency",
        "moq_unit": "MOQ Unit",
        "moq": "MOQ",
        "pricing_change_type": "Pricing Change Type",
        "pricing_type": "Pricing Type",
        "list_price": "List Price",
        "jobber_price": "Jobber Price",
        "discount_pct": "Discount %",
        "multiplier": "Multiplier",
        "pricing_amount": "Pricing Amount",
        **EHC_FEES,
        "tier_min_qty": "Tier Min Qty",
        "tier_max_qty": "Tier Max Qty",
        "effective_date": "Effective Date",
        "start_date": "Start Date",
        "end_date": "End Date",
        "core_part_number": "Core Part Number",
        "core_cost": "Core Cost",
        "notes": "Notes",
    },
)

# The catalog tables in workbook order.
SHEETS = (ITEM_MASTER, *(section.sheet for section in SECTIONS), PRICING)
SHEET_NUMBERS = {sheet.name: index for index, sheet in enumerate(SHEETS)}

PRODUCT_KEY = ("vendor", "sku")
# Business key of a price line: rows that share it are versions of the same price.
PRICE_LINE_KEY = (
    *PRODUCT_KEY,
    "pricing_method",
    "pricing_type",
    "currency",
    "tier_min_qty",
)

# Item and price columns, excluding the product key.
ITEM_VALUE_COLUMNS = tuple(
    column for column in ITEM_MASTER.columns if column not in PRODUCT_KEY
)
PRICE_VALUE_COLUMNS = tuple(
    column for column in PRICING.columns if column not in PRODUCT_KEY
)

# Numeric columns (excluding fees) and date columns of the Pricing table.
AMOUNT_COLUMNS = (
    "moq",
    "list_price",
    "jobber_price",
    "discount_pct",
    "pricing_amount",
    "tier_min_qty",
    "tier_max_qty",
    "core_cost",
)
DATE_COLUMNS = ("effective_date", "start_date", "end_date")

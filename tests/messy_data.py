"""Generate small, schema-valid tables of edge cases. All names, paths and malformed documents are synthetic.

Values are drawn from small pools to produce duplicate keys, conflicting uploads and edge cases for every rule.
"""

import json
from random import Random

from partsdock.model import EHC_FEES, PRICE_LEVEL_LISTS, SECTIONS
from partsdock.sources.codes import STANDARD_METHODS
from tests.support import later, sha256

VENDORS = ["Acme", "Bolt & Co", "Pièces 100% #2", "_Hidden", "\U0001d400x", "Ａx"]
EDGE_CASE_VENDORS = [
    None,
    "",
    " ",
    " Acme",
    "acme",
    "..",
    ".",
    "a/b",
    "a\\b",
    "Acme\n",
    'Q"uo:te*',
    "a%20b",
]
SKUS = [
    "A-1",
    "a 1",
    "A_1.",
    "B2",
    "B/2",
    "C3",
    "é1",
    "É1",
    "007",
    "7",
    "-",
    "\U0001d400",
    "Ａ",
]
BLANKS = [None, "", " ", "　\x1f", "​"]
NUMBERS = [
    "0",
    "1",
    "10.01",
    "0.125",
    ".5",
    "5.",
    "1e-1",
    "0_1",
    "-0",
    "nan",
    "-NaN",
    "0.0625",
    " 0.15\xa0",
    "0.00005",
]
EDGE_CASE_NUMBERS = [
    "-5",
    "1e3",
    "1_000",
    "+Infinity",
    "-inf",
    "1e23",
    "123456789012345.67",
    "1e999",
    "1e-999",
    "1.5e308",
]
NON_NUMBERS = [
    ".",
    "1,000",
    "$5",
    "1d",
    "1f",
    "1__0",
    "0x1p3",
    "1_",
    "_1",
    "1e",
    "١٢",
    "1 2",
    "infinit",
    "1._5",
]
DATES = [
    "2025-06-01",
    "2025-06-02",
    "2025-06-05",
    "2026-01-01",
    "tomorrow",
    " 2027-01-01 ",
]
EDGE_CASE_DATES = [
    "2025-05-31",
    "12/31/2099",
    "2025-6-1",
    "2026-02-30",
    "0000-01-01",
    "2025-03-01\n",
]
TEXTS = [
    "Steel",
    "steel",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf\r",
    "<b>&amp;</b>",
    " pad ",
    "_x0041_",
    "\x01\x00",
    "=1+1",
    "\\",
    "#no",
]
CONTENTS = [b"", b"one", b"two", b"\xff\x00three"]
ARCHIVE_NAMES = [
    "data.zip",
    "a.zip",
    "img.zip",
    "画像 50%.zip",
    "assets.zip",
    "z.zip",
    ".keep",
    "_part.gz",
]


class _RowFactory:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, common: list, edge_cases: list = (), edge_rate: float = 0.1):
        return self.random.choice(
            edge_cases if edge_cases and self.random.random() < edge_rate else common
        )

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def time(self, spread_seconds: int = 3):
        return later(
            self.random.randint(0, spread_seconds) + self.pick([0, 0.25, 0.999999])
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def level_value(self, name: str, edge_rate: float):
        common = NUMBERS
        edge_cases = EDGE_CASE_NUMBERS + NON_NUMBERS
        if name.endswith("price"):
            common = NUMBERS + EDGE_CASE_NUMBERS
        if name.endswith("date"):
            common = ["2025-01-01"] if "start" in name else DATES
            edge_cases = EDGE_CASE_DATES
        codes = {
            "level_type": ["Each", " Case"],
            "level_price_change_type": ["A", "D", "", "x"],
            "level_moq_uom": ["EA", ""],
            "level_currency": ["CAD", "USD\t"],
            "level_pricing_method": [*STANDARD_METHODS, " discount_based "],
        }
        return self.pick(codes.get(name, common), edge_cases + BLANKS * 4, edge_rate)

    def ragged(self, entries: list, edge_rate: float):
        return self.pick(
            [entries],
            [None, [], entries[:-1], [*entries, "extra"], [*entries, " ", None]],
            edge_rate,
        )

    def form(self, submission_id: int) -> dict:
        edge_rate = self.pick([0, 0, 0.02, 0.3])
        row = {
            "submission_id": submission_id,
            "batch_id": self.pick([1, 1, 1, *range(2, 12)]),
            "submitted_at": self.pick(
                [self.time()],
                [later(12 * 3600), later(12 * 3600 - 1), later(-13 * 3600)],
                0.3,
            ),
            "vendor_name": self.pick(
                ["Acme", "Acme", " Acme\xa0", *VENDORS], EDGE_CASE_VENDORS, edge_rate
            ),
            "sku": self.pick([*SKUS, " C3"], BLANKS, edge_rate),
            "unspsc_code": self.pick(
                ["01234567", " 25172504", "", None],
                ["1234567", "1234567a", "１２３４５６７８"],
                edge_rate,
            ),
            "hazmat_flag": self.pick(["Y", "N ", None], ["y", "no"], edge_rate),
            "product_status": self.pick(
                ["Active", "Obsolete", ""], ["active"], edge_rate
            ),
            "barcode_type": self.pick(["UPC", None], ["EAN", "ISBN"], edge_rate * 2),
            "barcode_number": self.pick(
                ["0" * 12, ""], ["1" * 13, "1" * 14, "12a", "١" * 12], edge_rate * 2
            ),
            "quantity_uom": self.pick(["EA", None], ["ea"], edge_rate),
            "quantity_size": self.pick(
                ["1", ""], EDGE_CASE_NUMBERS + NON_NUMBERS, edge_rate
            ),
            "vmrs_code": self.pick([None], TEXTS),
        }
        long_texts = [
            "x" * 40,
            "x" * 41,
            " " + "x" * 40 + " ",
            "\U0001f600" * 40,
            "é" * 41,
        ]
        for section in SECTIONS:
            entries = range(self.random.randint(0, 3))
            for name in section.lists:
                common = {"desc_code": ["DES", " SHO", "MKT"]}.get(
                    name, ["A", "EA", *TEXTS]
                ) + BLANKS * 3
                row[name] = self.ragged(
                    [
                        self.pick(
                            common, long_texts * (name == "desc_value"), edge_rate * 3
                        )
                        for _ in entries
                    ],
                    0.08,
                )
        blank_mask = [
            self.random.random() < 0.15
            for _ in range(self.pick([1, 2, 3, 4], [0], edge_rate / 3))
        ]
        for name in PRICE_LEVEL_LISTS:
            noise_rate = 0.3 if "core" in name else 0.01
            values = [
                (
                    self.pick(["", None], [" ", "7"], noise_rate)
                    if is_blank
                    else self.level_value(name, edge_rate)
                )
                for is_blank in blank_mask
            ]
            row[name] = self.ragged(values, edge_rate / 4)
        return row

    def posted_fields(self, submission_id: int) -> list[dict]:
        form = self.form(submission_id)
        header = {
            name: form.pop(name)
            for name in ("submission_id", "batch_id", "submitted_at")
        }
        pairs = self.some(
            lambda: (
                self.pick([None, "action", "sku[]", "desc_code", "vmrs_code"]),
                self.pick(BLANKS),
            ),
            3,
        )
        if self.random.random() < 0.9:
            for name, value in form.items():
                pairs += (
                    [(f"{name}[]", entry) for entry in value]
                    if isinstance(value, list)
                    else [(name, value)]
                )
        rows = [
            header | {"pos": 2 * i - 3, "field_name": name, "field_value": value}
            for i, (name, value) in enumerate(pairs)
        ]
        return [
            *rows,
            header
            | {
                "batch_id": 99,
                "submitted_at": later(-9e6),
                "pos": 9999,
                "field_name": self.pick(["sku", "x"]),
            },
        ]

    def stored_tables(self) -> dict[str, list[dict]]:
        items, prices, details = [], [], []
        vendors = ["Acme", "Acme", *VENDORS[:2], *VENDORS[-2:], ""]
        amounts = [
            "10",
            "10.00",
            "11",
            "12.5",
            "9.9999",
            "0",
            "2",
            "1.9999",
            "50.0001",
            "500",
            "999999999999.9999",
        ]
        dates = [
            "2025-03-01",
            "2025-02-28",
            "2025-03-02",
            "2025-03-17",
            "2024-01-01",
            "2026-01-01",
            "0001-01-01",
            "9999-12-31",
        ]
        for submission_id in range(-5, 220):
            header = {
                "submission_id": submission_id,
                "batch_id": self.pick(
                    [1, 1, 2, 3, 20, 21], [1000 + submission_id], 0.15
                ),
                "stored_at": later(-86400 * self.random.randint(0, 9)),
                "vendor": self.pick(vendors),
                "sku": self.pick(SKUS[:2], [*SKUS, ""], 0.7),
            }
            if self.random.random() < 0.9:
                items.append(
                    header
                    | {
                        "unspsc": self.pick(["01234567"], ["25172504", "", None], 0.3),
                        "product_status": self.pick(
                            ["Active", "Obsolete", "Obsolete", "Inactive"], BLANKS
                        ),
                        "barcode_number": self.pick(
                            [
                                "0" * 12,
                                "0" * 14,
                                "1" * 12,
                                "00" + "1" * 12,
                                "1" * 13,
                                "2" * 12 + "\n",
                                None,
                            ]
                        ),
                        "vmrs_code": self.pick([None], TEXTS),
                    }
                )
            for pos in range(self.pick([0, 1, 3, 8])):
                prices.append(
                    header
                    | {
                        "pos": pos,
                        "batch_id": self.pick([header["batch_id"]], [77], 0.02),
                        "pricing_method": self.pick(
                            ["Promo Pricing", "Promo Pricing", "Core Pricing"],
                            ["", None],
                        ),
                        "currency": self.pick(["CAD"], ["", None]),
                        "pricing_type": self.pick(["Each"], ["", None]),
                        "pricing_change_type": self.pick(
                            ["A", "M", "D", "", None], ["d", " A"]
                        ),
                        "pricing_amount": self.pick(
                            amounts, EDGE_CASE_NUMBERS + BLANKS + ["1.00001", "10\n"]
                        ),
                        "moq": self.pick(
                            NUMBERS + EDGE_CASE_NUMBERS + NON_NUMBERS + BLANKS
                        ),
                        self.pick(list(EHC_FEES)): self.pick(NUMBERS, NON_NUMBERS),
                        "tier_min_qty": self.pick(
                            ["1", "10", "11", "020", "", None], ["1.5", "1" * 13]
                        ),
                        "tier_max_qty": self.pick(
                            ["0", "9", "10", "19", "9" * 12], ["", None, "x"], 0.3
                        ),
                        **{
                            name: self.pick(dates, EDGE_CASE_DATES + BLANKS)
                            for name in ("effective_date", "start_date", "end_date")
                        },
                        "core_part_number": self.pick(SKUS, ["", None, "END"], 0.3),
                        "notes": self.pick(TEXTS),
                        "net_price": "1",
                    }
                )
            for sheet in [
                *(section.sheet_name for section in SECTIONS),
                "Other",
                "Pricing",
            ]:
                for pos in range(
                    self.pick([0, 0, 1, 2]) if self.random.random() < 0.8 else 0
                ):
                    cells = [
                        self.pick(["A", "M", "D", "", None, "?"]),
                        self.pick(TEXTS[:3], BLANKS),
                        self.pick(TEXTS, BLANKS),
                    ]
                    if sheet == "Part_Interchange":
                        cells[1:] = [
                            self.pick(vendors, ["OEM", "O\x00", None], 0.7),
                            self.pick(
                                [*SKUS, *map(str, range(60))], ["N/A", "", "\x00"]
                            ),
                        ]
                    details.append(
                        header
                        | {
                            "sheet": sheet,
                            "pos": pos,
                            "cells": self.ragged(cells, 0.15),
                        }
                    )
        return {
            "stored_items": items,
            "stored_prices": self.repeated(prices),
            "stored_details": self.repeated(details),
        }

    def upload(self, upload_id: int) -> dict:
        filenames = [
            "a.XML",
            ".xlsx",
            "xml",
            "a.xlsx.exe",
            "a.xml ",
            "b.",
            "../../up/one.xml",
            "tarif été ﬁn.xlsx",
            "表",
            "ａ／ｂ\x1c.İ",
            "a|b",
        ]
        roles = [
            "product_file",
            "pricing_file",
            "non_opticat_file",
            "approved_pricing_file",
        ]
        files = [
            self.pick(
                [
                    {
                        "file_role": role,
                        "filename": self.pick(filenames, ["", None], 0.05),
                        "file_bytes": self.pick(CONTENTS, [None]),
                    }
                ],
                [None],
                0.04,
            )
            for role in self.random.sample(roles, 4)
            + self.some(lambda: self.pick(roles, [None]), 2)
        ]
        return {
            "upload_id": upload_id,
            "received_at": self.pick([self.time()], [later(3601), later(3603.5)], 0.2),
            "vendor": self.pick(VENDORS, EDGE_CASE_VENDORS, 0.25),
            "submission_type": self.pick(
                ["vendor", "vendor", "pricing_review"], [None, "Vendor"]
            ),
            "vendor_type": self.pick(
                ["opticat", "non-opticat"], [None, "pricing_review", "OptiCat"]
            ),
            "selection_id": self.pick(list(range(90)), [None, 999]),
            "files": self.pick([files], [None, []], 0.04),
        }

    def selection(self, selection_id: int) -> dict:
        def make_file() -> dict | None:
            content = self.pick(CONTENTS)
            fields = {
                "filename": self.pick(
                    ARCHIVE_NAMES[:4],
                    [*ARCHIVE_NAMES, "", None, "old/data.zip", "a\\b.zip", ".."],
                    0.2,
                ),
                "size_bytes": self.pick(
                    [1, None, 2_126_008_811], [2_126_008_812], 0.04
                ),
                "file_hash": self.pick(
                    [sha256(content)],
                    [None, "", sha256(content).upper(), sha256(b"one")],
                    0.2,
                ),
                "file_bytes": self.pick([content], [None], 0.06),
            }
            return self.pick([fields], [None], 0.02)

        files = self.pick([[make_file(), *self.some(make_file, 3)]], [None, []], 0.06)
        return {
            "selection_id": selection_id,
            "received_at": self.time(),
            "vendor": self.pick(VENDORS, EDGE_CASE_VENDORS, 0.3),
            "files": files,
        }

    def document(self, fields: dict) -> bytes:
        fields = {
            name: value for name, value in fields.items() if self.random.random() < 0.95
        }
        text = json.dumps(
            fields | self.pick([{}], [{"retry": {"n": [1, 2.5]}}]),
            indent=self.pick([None, 2]),
            ensure_ascii=self.pick([True, False]),
        )
        malformed = [
            "",
            text[:-1],
            text[:20],
            f"[{text}]",
            f"{text} x",
            text + text,
            f"{text},{text}",
            f"{text}]}}",
            text.replace('"', "'"),
            "null",
            '"x"',
            "7",
        ]
        return self.pick(
            [text.encode(), f" \n{text}\r\n".encode()],
            [
                b"{}",
                b'{"vendor": "\xff"}',
                *(payload.encode() for payload in malformed),
            ],
            0.25,
        )

    def lake(self) -> dict[str, bytes]:
        files = {
            path: b"one"
            for path in (
                "top",
                "bronze/tmp/x",
                "bronze/raw/vendor=Acme/readme",
                "gold/raw/vendor=Acme/assets/data.zip",
            )
        }
        for vendor in [
            *VENDORS,
            "",
            " Acme",
            "a%20b",
            "Acme\n",
            'Q"uo:te*',
            "..",
            "a\\b",
        ]:
            raw_dir = f"bronze/raw/vendor={vendor}"
            for _ in range(self.random.randint(0, 9)):
                prefix = self.pick(
                    [
                        "20240101_000000_",
                        "20240202_000000_",
                        "20250601_120001_",
                        "",
                        "old/",
                    ]
                )
                files[
                    f"{raw_dir}/assets/{prefix}{self.pick(ARCHIVE_NAMES[:4], ARCHIVE_NAMES, 0.3)}"
                ] = self.pick(CONTENTS)
            timestamps = [
                "2024-01-05_10-00-00",
                "2024-03-10_02-30-00",
                "2024-09-01_00-00-00",
                "2024-09-01_00-00-01",
                "2024-02-30_00-00-00",
                "2024-05-05_24-00-00",
                "2023",
            ]
            for timestamp in self.random.sample(timestamps, 5):
                feed_paths = {
                    "xml": f"{raw_dir}/product/{timestamp}_product.xml",
                    **{
                        kind: f"{raw_dir}/{kind}/{timestamp}_{kind}.xlsx"
                        for kind in ("pricing", "unified")
                    },
                }
                blob_paths = {
                    f"azure_{kind}_blob": path
                    for kind, path in feed_paths.items()
                    if self.random.random() < 0.6
                }
                files |= {
                    path: self.pick(CONTENTS)
                    for path in blob_paths.values()
                    if self.random.random() < 0.85
                }
                manifest = {
                    "vendor": vendor,
                    "timestamp": timestamp,
                    **blob_paths,
                    "assets_hash": self.pick([None, *map(sha256, CONTENTS)]),
                }
                manifest_bytes = self.document(manifest)
                files[
                    f"{raw_dir}/logs/{self.pick(['manifest-', 'manifest_'], ['sub/'])}{timestamp}.json"
                ] = manifest_bytes
                if self.random.random() < 0.4:
                    files[
                        f"silver/approved/vendor={vendor}/pricing/{timestamp}_pricing.xlsx"
                    ] = self.pick(CONTENTS)
                marker = {
                    "vendor": self.pick([vendor], [5, None]),
                    "submission_type": self.pick(
                        ["vendor_submission", "pricing_review"], ["other"]
                    ),
                    "uploaded_at": self.pick(
                        ["2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z"], ["", 1]
                    ),
                    "uploaded_files": self.pick(
                        [["a", "b"], [], None], ["a", [None, 1, {"x": 1}, ["y"]]], 0.3
                    ),
                    "uploaded_file": self.pick([None, "c", ""]),
                }
                if self.random.random() < 0.85:
                    files[f"bronze/raw/notifymarker/{vendor}_{timestamp}.json"] = (
                        self.document(marker)
                    )
        return files

    def cleanup_request(self, request_id: int, lake: dict[str, bytes]) -> dict:
        vendor = self.pick(VENDORS, EDGE_CASE_VENDORS, 0.3)
        keep_paths = [
            path.removeprefix("bronze/")
            for path in lake
            if "/assets/" in path and self.random.random() < 0.8
        ]
        keep_paths = self.pick(
            [[*keep_paths, *keep_paths[:3], None, "unknown"]], [None, [], [None]], 0.1
        )
        return {
            "request_id": request_id,
            "received_at": self.time(),
            "vendor": vendor,
            "keep_blob_paths": keep_paths,
        }

    def event(self, event_id: int) -> dict:
        return {
            "event_id": event_id,
            "session_id": self.pick(["hot"], ["", "a", "A", "b", "c"], 0.6),
            "event_at": self.time(1),
            "action_name": self.pick(
                ["add"] * 8 + ["generate", "generate", "download", "download", "reset"],
                [None, "Add", ""],
                0.05,
            ),
            "submission_id": self.pick(list(range(30)), [None, 9999, *range(400)], 0.3),
        }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    lake = factory.lake()
    return {
        "vendor_registry": [
            {"vendor": vendor, "feed_type": factory.pick(["opticat", "non-opticat"])}
            for vendor in VENDORS
        ],
        "product_forms": [
            factory.form(submission_id)
            for submission_id in factory.random.sample(range(-3, 500), 503)
        ],
        "form_fields": factory.repeated(
            [
                row
                for submission_id in range(40)
                for row in factory.posted_fields(submission_id)
            ]
        ),
        "session_events": factory.repeated(
            [factory.event(event_id) for event_id in range(-10, 500)]
        ),
        **factory.stored_tables(),
        "feed_uploads": factory.repeated(
            [factory.upload(upload_id) for upload_id in range(150)]
        ),
        "asset_selections": factory.repeated(
            [factory.selection(selection_id) for selection_id in range(90)]
        ),
        "cleanup_requests": factory.repeated(
            [factory.cleanup_request(request_id, lake) for request_id in range(40)]
        ),
        "lake_objects": [
            {
                "object_path": path,
                "modified_at": later(-3600 * factory.pick([0, 11, 13, 2000])),
                "file_bytes": content,
            }
            for path, content in lake.items()
        ],
    }

"""All personal values and keys here are made up for the tests."""

import datetime
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from partsdock.llm import pseudonyms
from tests.llm import plain_pseudonyms
from tests.llm.corpus import DOCUMENTS_SCHEMA

KEY = "a key for tests"
PII_VALUES = {
    "4111111111111111": "card",
    "5500-0055-5555-5559": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (555) 555-0142": "phone",
    "415.555.0199": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "ssn",
    "192.0.2.17": "ipv4",
    "1984-02-29": "date",
    "12/31/2099": "date",
    "01.01.1900": "date",
    "Ada.Nobody+7@mail.example.com": "email",
}
NEAR_MISSES = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-12-3456",
    "300.1.2.3",
    "1.2.3.4.5",
    "2023-02-30",
    "version 2.0",
    "x4111111111111111",
]


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def format_mask(value: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


@pytest.fixture(scope="module")
def replace(spark):
    def pseudonymise_texts(
        texts: list[str | None], key: str = KEY, reverse: bool = False
    ) -> list:
        docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
        return sorted(pseudonyms.pseudonymise(docs_df, key, reverse).collect())

    return pseudonymise_texts


def test_pseudonyms_are_valid_and_format_preserving(replace):
    for (value, kind), row in zip(
        PII_VALUES.items(),
        replace([f"see {value}, please" for value in PII_VALUES]),
        strict=True,
    ):
        ((detected_kind, pseudonym),) = row.pseudonyms
        assert (detected_kind, row.text) == (kind, f"see {pseudonym}, please")
        assert pseudonym != value
        if kind == "ipv4":
            assert max(map(int, pseudonym.split("."))) <= 255
        else:
            assert format_mask(pseudonym) == format_mask(value)
        if kind == "card":
            assert passes_luhn(pseudonym) and pseudonym[0] == value[0]
        if kind == "iban":
            rearranged_iban = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert (
                int("".join(str(int(char, 36)) for char in rearranged_iban)) % 97 == 1
            )


def test_pseudonymisation_is_reversible_only_with_same_key(replace):
    texts = [" and ".join([*PII_VALUES, *NEAR_MISSES]), *PII_VALUES]
    pseudonymised = [row.text for row in replace(texts)]
    assert [row.text for row in replace(pseudonymised, reverse=True)] == texts
    assert not set(texts) & {
        row.text for row in replace(pseudonymised, "another key", reverse=True)
    }


def test_pseudonym_is_independent_of_surrounding_text(replace):
    cases = [
        ("IBAN ", "BE68 5390 0754 7034", " BIC GKCCBEBB"),
        ("", "ES91 2100 0418 4502 0005 1332", " EUR"),
        ("", "AT611904300234573201", " 100 EUR"),
        ("2024 ", "4111 1111 1111 1111", " 1225"),
        ("AB12 ", "4111 1111 1111 1111", ""),
        ("", "ada@a.b.c.d.e.f.g.h.i.com", "."),
        ("", "ada@" + "a." * 20_000 + "com", ""),
        ("an ", "jürgen.müller@example.de", ""),
        ("<", "иван@пример.рф", ">"),
        ("请" * 99, "ada@example.com", "或来电"),
    ]
    texts = list(map("".join, cases))
    standalone_rows = replace([value for _, value, _ in cases])
    pseudonymised = [row.text for row in replace(texts)]
    assert pseudonymised == [
        prefix + row.text + suffix
        for (prefix, _, suffix), row in zip(cases, standalone_rows)
    ]
    assert not any(
        value[2:7] == row.text[2:7]
        for (_, value, _), row in zip(cases, standalone_rows)
    )
    assert [row.text for row in replace(pseudonymised, reverse=True)] == texts


def test_output_matches_reference_implementation(replace):
    rng = Random(8)
    fragments = [
        *PII_VALUES,
        *NEAR_MISSES,
        "BE68 5390 0754 7034",
        "EUR",
        "2024",
        "7",
        "é",
        "zoë_1@bücher.example.org",
    ]
    separators = ["", *"    -.,\n"]
    mixed_texts = [
        "".join(
            fragment + rng.choice(separators)
            for fragment in rng.choices(fragments, k=9)
        )
        for _ in range(200)
    ]
    numeric_texts = [
        " ".join(f"{rng.randrange(10_000):04}" for _ in range(size))
        for size in (5, 9, 40, 255, 259, 700)
    ]
    pseudonymised = [row.text for row in replace(mixed_texts + numeric_texts)]
    assert pseudonymised == [
        plain_pseudonyms.pseudonymise(text, KEY) for text in mixed_texts + numeric_texts
    ]
    assert (
        [row.text for row in replace(pseudonymised[len(mixed_texts) :], reverse=True)]
        == numeric_texts
        != pseudonymised[len(mixed_texts) :]
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(replace):
    rows = replace(
        [
            "4111111111111111",
            "é 4111 1111 1111 1111",
            "2001-09-08T10:00",
            "09/08/2001",
            "08.09.2001",
        ]
    )
    plain_card, spaced_card, *dates = (row.pseudonyms[0].pseudonym for row in rows)
    assert plain_card == spaced_card.replace(" ", "")
    assert (
        len(
            set(
                map(
                    datetime.datetime.strptime,
                    dates,
                    ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"],
                )
            )
        )
        == 1
    )


def test_feistel_network_is_a_permutation(spark):
    id_col = F.col("id").cast("int")
    digits = F.array(
        id_col % 3,
        F.floor(id_col / 3).cast("int") % 10,
        F.floor(id_col / 30).cast("int"),
    )
    permuted_df = spark.range(210).select(
        digits,
        pseudonyms.feistel_permute(digits, F.lit([3, 10, 7]), F.lit("test"), KEY),
    )
    inputs, outputs = zip(*permuted_df.collect())
    assert sorted(inputs) == sorted(outputs) and inputs != outputs


def test_near_misses_and_edge_case_texts_are_unchanged(replace):
    texts = [*NEAR_MISSES, None, "", " \n", "@", "9" * 100_000, "a" * 100_000 + "@"]
    assert [(row.text, row.pseudonyms) for row in replace(texts)] == [
        (text, []) for text in texts
    ]


def test_long_text_is_scanned_without_truncation(replace):
    (row,) = replace(["word " * 400_000 + "192.0.2.17 " * 1000])
    assert len(row.pseudonyms) == 1000 and "192.0.2.17" not in row.text


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    schema = f"{DOCUMENTS_SCHEMA}, kind string, value int, pseudonyms string"
    docs_df = spark.createDataFrame(
        [(None, "219-09-9999", "mine", 7, "old")] * 2, schema
    )
    first, second = pseudonyms.pseudonymise(docs_df, KEY).collect()
    assert first == second
    assert (first.doc_id, first.kind, first.value, first.pseudonyms[0].kind) == (
        None,
        "mine",
        7,
        "ssn",
    )
    assert pseudonyms.pseudonymise(docs_df.limit(0), KEY).collect() == []


def test_replaces_pii_in_sample_documents_without_python_udfs_or_shuffle(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    pseudonymised_df = pseudonyms.pseudonymise_documents(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        pseudonymised_df._jdf.queryExecution().executedPlan().toString(),
    )

    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    rows = pseudonymised_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        matches = re.findall(pii_pattern, texts[row.doc_id] or "")
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values)
        assert (
            not any(value in row.text for value in pii_values)
            if pii_values
            else row.text == texts[row.doc_id]
        )

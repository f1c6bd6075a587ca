"""Format-preserving pseudonymisation of personal identifiers, dates and e-mail addresses, using only Spark built-ins.

A value that passes its format's validation is parsed into a mixed-radix digit array, such that every array represents
exactly one valid value. A keyed Feistel network permutes the arrays, and the result is formatted like the original
with recomputed check digits. The mapping is therefore deterministic across documents, collision-free, and reversible
by anyone who holds the key. It requires no lookup table and no shuffle.
"""

import datetime
import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock.columns import bind_once, make_struct

KEY_SETTING = "spark.partsdock.pseudonyms.secret"
DEMO_KEY = "set a key of your own"
FEISTEL_ROUNDS = 10

# The 73,049 days from 1900 to 2099 are encoded as two digits with these radices.
FIRST_DAY = datetime.date(1900, 1, 1)
LAST_DAY = datetime.date(2099, 12, 31)
DAY_RADICES = [17, 4297]

# Country codes from the IBAN registry, grouped by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

CANDIDATE_BATCH_SIZE = 256


class ParsedValue(NamedTuple):
    valid: Column
    digits: Column
    radices: Column


class PiiFormat(NamedTuple):
    pattern: str
    read: Callable[[Column], ParsedValue]
    write: Callable[[Column, Column], Column]


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _build_decimal_value(valid: Column, digits: Column) -> ParsedValue:
    return ParsedValue(valid, digits, F.array_repeat(F.lit(10), F.size(digits)))


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of `pattern` in `value` with `replacements`, in order."""
    segments = F.zip_with(
        F.split(value, pattern),
        replacements,
        lambda prefix, repl: F.concat_ws("", prefix, repl.cast("string")),
    )
    return F.array_join(segments, "")


def _luhn_remainder(reversed_digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    weighted = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit) % 10


def _parse_card(value: Column) -> ParsedValue:
    """Parse a card number, preserving its first digit (the card network) and each 4-digit group's Luhn contribution.

    When a card is adjacent to other numbers, the same groups therefore form a valid card before and after replacement.
    """
    digits = F.reverse(_extract_numbers(value))
    payload_digits = F.filter(
        F.slice(digits, 1, F.size(digits) - 1), lambda _, i: i % 4 != 0
    )
    return _build_decimal_value(_luhn_remainder(digits) == 0, payload_digits)


def _format_card(value: Column, digits: Column) -> Column:
    def rebuild_digits(old_digits: Column) -> Column:
        def substitute_digit(digit: Column, i: Column) -> Column:
            payload_digit = F.get(digits, i - F.shiftright(i, 2) - 1)
            return F.when(i % 4 == 0, 0).otherwise(F.coalesce(payload_digit, digit))

        def restore_checksums(new_digits: Column) -> Column:
            def compute_check_digit(i: Column) -> Column:
                before, after = (
                    _luhn_remainder(F.slice(card, i + 1, 4))
                    for card in (old_digits, new_digits)
                )
                return (before - after + 10) % 10

            return F.transform(
                new_digits,
                lambda digit, i: F.when(i % 4 == 0, compute_check_digit(i)).otherwise(
                    digit
                ),
            )

        return bind_once(F.transform(old_digits, substitute_digit), restore_checksums)

    return _replace_matches(
        value,
        "[0-9]",
        F.reverse(bind_once(F.reverse(_extract_numbers(value)), rebuild_digits)),
    )


def _iban_check_digits(value: Column) -> Column:
    """Compute the two mod-97 check digits of an IBAN from its country code and account number."""
    rearranged = F.concat(
        F.substring(value, 5, 50), F.substring(value, 1, 2), F.lit("00")
    )
    numbers = F.transform(
        F.regexp_extract_all(rearranged, F.lit("[0-9A-Z]"), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return 98 - F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, number: (acc * F.when(number < 10, 10).otherwise(100) + number)
        % 97,
    )


def _parse_iban(value: Column) -> ParsedValue:
    """Parse an IBAN, preserving the country code and any letters in the account number."""
    return _build_decimal_value(
        F.substring(value, 3, 2).cast("int") == _iban_check_digits(value),
        _extract_numbers(F.substring(value, 5, 50)),
    )


def _format_iban(value: Column, digits: Column) -> Column:
    country = F.substring(value, 1, 2)
    account = _replace_matches(F.substring(value, 5, 50), "[0-9]", digits)
    return F.format_string(
        "%s%02d%s",
        country,
        _iban_check_digits(F.concat(country, F.lit("00"), account)),
        account,
    )


def _parse_phone(value: Column) -> ParsedValue:
    """Parse a phone number, preserving its prefix.

    North American numbers keep the country code and first area code digit; others keep their first three digits.
    """
    prefix_length = (
        F.when(value.startswith("+1"), 2).when(value.startswith("+"), 3).otherwise(1)
    )
    valid = ~value.startswith("+1") | (F.size(_extract_numbers(value)) == 11)
    return _build_decimal_value(
        valid, F.slice(_extract_numbers(value), prefix_length + 1, 15)
    )


def _format_phone(value: Column, digits: Column) -> Column:
    prefix = F.slice(
        _extract_numbers(value), 1, F.size(_extract_numbers(value)) - F.size(digits)
    )
    return _replace_matches(value, "[0-9]", F.concat(prefix, digits))


def _parse_ssn(value: Column) -> ParsedValue:
    """Parse a social security number. No part may be zero, and areas 666 and 900 to 999 are never issued."""
    area, group, serial = (_extract_numbers(value, "[0-9]+")[i] for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return ParsedValue(
        valid,
        F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        F.lit([898, 99, 9999]),
    )


def _format_ssn(value: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _parse_ipv4(value: Column) -> ParsedValue:
    octets = _extract_numbers(value, "[0-9]+")
    return ParsedValue(
        (F.array_max(octets) <= 255) & ~value.rlike(r"\b0[0-9]"),
        octets,
        F.lit([256] * 4),
    )


def _format_ipv4(value: Column, digits: Column) -> Column:
    return _replace_matches(value, "[0-9]+", digits)


def _parse_date(value: Column) -> ParsedValue:
    year_first = F.regexp_replace(value, r"(..)/(..)/(....)", "$3-$1-$2")
    day = F.regexp_replace(year_first, r"(..)\.(..)\.(....)", "$3-$2-$1").try_cast(
        "date"
    )
    day_offset = F.datediff(day, F.lit(FIRST_DAY))
    digits = F.array(
        (day_offset / DAY_RADICES[1]).cast("int"), day_offset % DAY_RADICES[1]
    )
    return ParsedValue(day.between(FIRST_DAY, LAST_DAY), digits, F.lit(DAY_RADICES))


def _format_date(value: Column, digits: Column) -> Column:
    day = F.date_add(F.lit(FIRST_DAY), digits[0] * DAY_RADICES[1] + digits[1])
    year = F.year(day)
    month = F.month(day)
    day_of_month = F.dayofmonth(day)
    return (
        F.when(
            value.contains("/"),
            F.format_string("%02d/%02d/%d", month, day_of_month, year),
        )
        .when(
            value.contains("."),
            F.format_string("%02d.%02d.%d", day_of_month, month, year),
        )
        .otherwise(day.cast("string"))
    )


@cache
def alphabets() -> list[range]:
    """Return the contiguous code point ranges of letters or digits in the Basic Multilingual Plane.

    Pinned to Unicode 3.2 so the ranges never change. Latin-1 letters are split by case.
    """

    def get_category(code_point: int) -> str:
        category = unicodedata.ucd_3_2_0.category(chr(code_point))
        return "L" if category.startswith("L") and code_point > 0xFF else category

    runs = (
        list(run)
        for category, run in groupby(range(0x10000), get_category)
        if category in ("L", "Lu", "Ll", "Nd")
    )
    return [range(run[0], run[-1] + 1) for run in runs]


def _split_mailbox_chars(value: Column) -> Column:
    """Split the local part into structs of each character (`sign`) and its `alphabet` (`start`, `size`), if any."""
    ranges = F.expr(
        f"array({', '.join(f'struct({run.start} AS start, {len(run)} AS size)' for run in alphabets())})"
    )

    def attach_alphabet(char: Column) -> Column:
        def find_alphabet(code_point: Column) -> Column:
            return F.get(
                F.filter(
                    ranges,
                    lambda run: (run["start"] <= code_point)
                    & (code_point < run["start"] + run["size"]),
                ),
                0,
            )

        return F.struct(
            char.alias("sign"),
            bind_once(F.ascii(char), find_alphabet).alias("alphabet"),
        )

    return F.transform(
        F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("."), 0),
        attach_alphabet,
    )


def _parse_email(value: Column) -> ParsedValue:
    """Parse an e-mail address so that each letter or digit in the local part maps to one from the same alphabet.

    Other characters and the domain are preserved.
    """
    chars = _split_mailbox_chars(value)
    digits = F.transform(
        chars,
        lambda char: F.coalesce(
            F.ascii(char["sign"]) - char["alphabet"]["start"], F.lit(0)
        ),
    )
    radices = F.transform(
        chars, lambda char: F.coalesce(char["alphabet"]["size"], F.lit(1))
    )
    return ParsedValue(value.rlike(r"[\p{L}\p{Nd}].*@"), digits, radices)


def _format_email(value: Column, digits: Column) -> Column:
    def decode_char(char: Column, digit: Column) -> Column:
        hex_code = F.lpad(F.hex(char["alphabet"]["start"] + digit), 4, "0")
        return F.coalesce(F.decode(F.unhex(hex_code), "UTF-16BE"), char["sign"])

    local_part = F.array_join(
        F.zip_with(_split_mailbox_chars(value), digits, decode_char), ""
    )
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


# E-mail standards limit the local part to 64 characters. Thai, Lao and East Asian text has no spaces around an address,
# so letters from those scripts are matched separately from all others.
_UNSPACED_SCRIPT_LETTER = r"[\p{L}\p{M}&&[\x{E00}-\x{EFF}\x{3000}-\x{D7FF}]]"
_LETTER = r"[\p{L}\p{M}&&[^\x{E00}-\x{EFF}\x{3000}-\x{D7FF}]]"
_MAILBOX = rf"(?:[\w.%+\-\p{{N}}{_LETTER}]{{1,64}}+|{_UNSPACED_SCRIPT_LETTER}{{1,64}}+)"
_DOMAIN = "|".join(
    rf"[.\-\p{{N}}{letters}]+\.(?:{_LETTER}{{2,}}+|{_UNSPACED_SCRIPT_LETTER}{{2,}}+)"
    for letters in (_LETTER, _UNSPACED_SCRIPT_LETTER)
)

# An IBAN match ends at its country's length, regardless of what follows. Unknown countries are matched greedily.
_IBAN_PATTERNS = [
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
]
_IBAN_PATTERNS.append(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?")

PII_FORMATS = {
    "email": PiiFormat(f"{_MAILBOX}@(?:{_DOMAIN})", _parse_email, _format_email),
    "iban": PiiFormat(
        rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_PATTERNS)})", _parse_iban, _format_iban
    ),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _parse_card,
        _format_card,
    ),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .-]?\d){7,14}",
        _parse_phone,
        _format_phone,
    ),
    "ssn": PiiFormat(r"\d{3}-\d{2}-\d{4}", _parse_ssn, _format_ssn),
    "ipv4": PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _parse_ipv4, _format_ipv4),
    "date": PiiFormat(
        r"\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4}",
        _parse_date,
        _format_date,
    ),
}

# Match a number only if it is not part of a longer number or identifier. A date may be followed by a time.
_NUMBER_PATTERN = "|".join(
    fmt.pattern for kind, fmt in PII_FORMATS.items() if kind != "email"
)
CANDIDATE_PATTERN = rf"(?<!\w)(?:(?<![.%+-]){PII_FORMATS['email'].pattern}|(?=[\d(+A-Z])(?<!\d\.)(?:{_NUMBER_PATTERN})(?!(?!T\d)\w|\.\d))"


def _dispatch_by_kind(kind: Column, handler: Callable[[PiiFormat], Column]) -> Column:
    return F.coalesce(
        *(F.when(kind == name, handler(fmt)) for name, fmt in PII_FORMATS.items())
    )


def feistel_permute(
    digits: Column, radices: Column, tweak: Column, key: str, reverse: bool = False
) -> Column:
    """Apply a keyed permutation over digit arrays with the given radices. Each `tweak` selects a different one.

    The Feistel halves are the digits at even and odd indices. Each round adds an offset to every digit of one half,
    modulo its radix. The offset is derived from the SHA-256 of the key, tweak, round, index and entire other half.
    """
    rounds = list(range(FEISTEL_ROUNDS))

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, i: i % 2 != round_index % 2).cast(
            "array<string>"
        )

        def shift_digit(digit: Column, i: Column) -> Column:
            message = F.concat_ws(
                "|", F.lit(key), tweak, F.size(state), round_index, i, other_half
            )
            offset = F.conv(F.substring(F.sha2(message, 256), 1, 15), 16, 10).cast(
                "long"
            )
            shifted = F.pmod(
                digit - offset if reverse else digit + offset, radices[i]
            ).cast("int")
            return F.when(i % 2 == round_index % 2, shifted).otherwise(digit)

        return F.transform(state, shift_digit)

    return F.aggregate(F.lit(rounds[::-1] if reverse else rounds), digits, apply_round)


def _count_consumed_chars(candidates: Column) -> Column:
    """For each candidate, count the characters from the start of its `piece` consumed by an earlier replacement.

    A valid candidate that overlaps no earlier replacement consumes its full length. The result array is built in
    batches to reduce copying.
    """

    def append_count(counts: Column, candidate: Column) -> Column:
        consumed = F.element_at(counts, -1)
        match_end = F.when(
            (consumed == 0) & candidate["reading"].isNotNull(),
            F.length(candidate["value"]),
        ).otherwise(consumed)
        return F.array_append(
            counts, F.greatest(match_end - F.length(candidate["piece"]), F.lit(0))
        )

    def append_batch(counts: Column, start: Column) -> Column:
        batch_counts = F.aggregate(
            F.slice(candidates, start, CANDIDATE_BATCH_SIZE),
            F.slice(counts, -1, 1),
            append_count,
        )
        return F.concat(F.slice(counts, 1, start - 1), batch_counts)

    batch_starts = F.sequence(
        F.lit(1), F.size(candidates) + 1, F.lit(CANDIDATE_BATCH_SIZE)
    )
    return F.slice(
        F.aggregate(batch_starts, F.lit([0]), append_batch), 1, F.size(candidates)
    )


def pseudonymise(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Replace every valid `PII_FORMATS` value in `text` with its pseudonym, or restore the original if `reverse`.

    Adds `pseudonyms`, the (kind, pseudonym) of each replacement in text order; an existing column of that name is
    overwritten and all others pass through. Matches that fail validation, such as a card number with a wrong check
    digit or 30 February, are left unchanged. A date or number gets the same pseudonym however it is formatted. Rows
    are processed independently, so duplicates are preserved and empty input gives empty output. Null and empty texts
    are unchanged and have no pseudonyms; texts of any length are scanned in full.

    Every possible start position is tried from left to right, so an invalid match never hides an overlapping valid
    one. If two valid values overlap, the first is replaced. In the rare case that a pseudonym makes an overlapping
    invalid match of another format valid, `reverse` picks that match and fails to restore the text.

    The key appears as a literal in the query plan, so treat this job's plans and event logs as secret.
    """
    text = F.col("text")
    candidates = F.when(
        text.rlike("[0-9@]"),
        F.regexp_extract_all(text, F.lit(f"(?=({CANDIDATE_PATTERN}))"), 1),
    )
    # Split the text at the start of each candidate. The leading space guarantees a segment before the first one.
    segments = F.split(F.concat(F.lit(" "), text), f"(?={CANDIDATE_PATTERN})")

    def classify_match(value: Column, segment: Column) -> Column:
        kind = F.coalesce(
            *(
                F.when(value.rlike(f"^(?:{fmt.pattern})$"), name)
                for name, fmt in PII_FORMATS.items()
            )
        )
        return F.struct(
            value.alias("value"), segment.alias("piece"), kind.alias("kind")
        )

    def validate_match(match: Column) -> Column:
        def parse_value(fmt: PiiFormat) -> Column:
            valid, digits, radices = fmt.read(match["value"])
            return F.when(
                valid, F.struct(digits.alias("digits"), radices.alias("radices"))
            )

        return match.withField("reading", _dispatch_by_kind(match["kind"], parse_value))

    def permute_digits(match: Column, consumed: Column) -> Column:
        digits = feistel_permute(
            match["reading"]["digits"],
            match["reading"]["radices"],
            match["kind"],
            key,
            reverse,
        )
        is_replaced = (consumed == 0) & match["reading"].isNotNull()
        return match.withField("taken", consumed).withField(
            "digits", F.when(is_replaced, digits)
        )

    def add_pseudonym(match: Column) -> Column:
        pseudonym = _dispatch_by_kind(
            match["kind"], lambda fmt: fmt.write(match["value"], match["digits"])
        )
        return match.withField(
            "pseudonym", F.when(match["digits"].isNotNull(), pseudonym)
        )

    def rewrite_segment(match: Column) -> Column:
        consumed = F.when(match["pseudonym"].isNull(), match["taken"]).otherwise(
            F.length(match["value"])
        )
        return F.concat_ws(
            "", match["pseudonym"], F.substr(match["piece"], consumed + 1)
        )

    def process_candidates(values: Column) -> Column:
        match_segments = F.when(
            F.size(values) > 0, F.slice(segments, 2, F.size(values))
        ).otherwise(F.array())
        validated = F.transform(
            F.zip_with(values, match_segments, classify_match), validate_match
        )
        return F.transform(
            bind_once(
                validated,
                lambda items: F.zip_with(
                    items, _count_consumed_chars(items), permute_digits
                ),
            ),
            add_pseudonym,
        )

    matches = F.col("pseudonyms")
    prefix = F.left(text, F.length(text) - F.length(F.array_join(matches["piece"], "")))
    replaced = F.filter(matches, lambda match: match["pseudonym"].isNotNull())
    return docs.withColumn(
        "pseudonyms", bind_once(F.coalesce(candidates, F.array()), process_candidates)
    ).withColumns(
        {
            "text": F.when(
                F.size(matches) > 0,
                F.concat_ws("", prefix, F.transform(matches, rewrite_segment)),
            ).otherwise(text),
            "pseudonyms": F.transform(
                replaced,
                lambda match: make_struct(
                    kind=match["kind"], pseudonym=match["pseudonym"]
                ),
            ),
        }
    )


def pseudonymise_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with the number and kinds of replacements.

    The key is read from the `spark.partsdock.pseudonyms.secret` setting. If it is unset, a public demo key is used,
    which lets anyone restore the original values.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    pseudonymised = pseudonymise(documents, spark.conf.get(KEY_SETTING, DEMO_KEY))
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("pseudonyms.kind")), ",").alias(
            "kinds"
        ),
    )

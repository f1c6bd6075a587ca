"""Pure-Python reference for testing Spark pseudonymisation. Scans the text one position at a time."""

import hashlib
import re
import unicodedata
from contextlib import suppress
from datetime import date, datetime, timedelta
from itertools import count, takewhile


def permute_digits(
    digits: list[int], radices: list[int], pii_type: str, key: str
) -> list[int]:
    digits = list(digits)
    for round_no in range(10):
        fixed_half = digits[1 - round_no % 2 :: 2]
        for pos in range(round_no % 2, len(digits), 2):
            message = "|".join(
                map(str, [key, pii_type, len(digits), round_no, pos, *fixed_half])
            )
            shift = int(hashlib.sha256(message.encode()).hexdigest()[:15], 16)
            digits[pos] = (digits[pos] + shift) % radices[pos]
    return digits


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def replace_digits(value: str, digits: list[int]) -> str:
    return re.sub(r"\d", "{}", value).format(*digits)


def card(value: str, key: str) -> str | None:
    def luhn_checksum(reversed_digits: list[int]) -> int:
        return (
            sum(
                sum(divmod(digit << pos % 2, 10))
                for pos, digit in enumerate(reversed_digits)
            )
            % 10
        )

    old = extract_digits(value)[::-1]
    new = list(old)
    positions = [pos for pos in range(len(old) - 1) if pos % 4]
    for pos, digit in zip(
        positions,
        permute_digits(
            [old[pos] for pos in positions], [10] * len(positions), "card", key
        ),
    ):
        new[pos] = digit
    for pos in range(0, len(old), 4):
        while luhn_checksum(new[pos : pos + 4]) != luhn_checksum(old[pos : pos + 4]):
            new[pos] = (new[pos] + 1) % 10
    return None if luhn_checksum(old) else replace_digits(value, new[::-1])


def iban(value: str, key: str) -> str | None:
    def build_iban(bban: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in bban + value[:2] + "00" if char != " "
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{bban}"

    digits = permute_digits(extract_digits(value[4:]), [10] * 40, "iban", key)
    return (
        build_iban(replace_digits(value[4:], digits))
        if build_iban(value[4:]) == value
        else None
    )


def phone(value: str, key: str) -> str:
    digits = extract_digits(value)
    prefix_len = 2 if value.startswith("+1") else 3 if value.startswith("+") else 1
    return replace_digits(
        value,
        digits[:prefix_len]
        + permute_digits(digits[prefix_len:], [10] * 15, "phone", key),
    )


def ssn(value: str, key: str) -> str | None:
    valid_ranges = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    ]
    with suppress(ValueError):
        indices = [
            allowed.index(int(part))
            for allowed, part in zip(valid_ranges, value.split("-"))
        ]
        indices = permute_digits(indices, list(map(len, valid_ranges)), "ssn", key)
        return "{:03}-{:02}-{:04}".format(
            *(allowed[index] for allowed, index in zip(valid_ranges, indices))
        )


def ipv4(value: str, key: str) -> str | None:
    if all(octet == str(int(octet) % 256) for octet in value.split(".")):
        return ".".join(
            map(
                str,
                permute_digits(
                    list(map(int, value.split("."))), [256] * 4, "ipv4", key
                ),
            )
        )


def day(value: str, key: str) -> str | None:
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"):
        with suppress(ValueError):
            if (
                1900
                <= (parsed := datetime.strptime(value, date_format).date()).year
                <= 2099
            ):
                high, low = permute_digits(
                    divmod((parsed - date(1900, 1, 1)).days, 4297),
                    [17, 4297],
                    "date",
                    key,
                )
                return (date(1900, 1, 1) + timedelta(high * 4297 + low)).strftime(
                    date_format
                )


def email(value: str, key: str) -> str:
    """Pseudonymise the local part of an email address. Supports Latin-1 local parts only."""

    def get_alphabet(char: str) -> list[str]:
        def is_same_category(code: int) -> bool:
            return code < 256 and unicodedata.category(
                chr(code)
            ) == unicodedata.category(char)

        code_points = {
            code
            for step in (1, -1)
            for code in takewhile(is_same_category, count(ord(char), step))
        }
        return list(map(chr, sorted(code_points))) if char.isalnum() else [char]

    local_part, domain = value.split("@")
    alphabets = list(map(get_alphabet, local_part))
    indices = permute_digits(
        list(map(list.index, alphabets, local_part)),
        list(map(len, alphabets)),
        "email",
        key,
    )
    return (
        "".join(alphabet[index] for alphabet, index in zip(alphabets, indices))
        + "@"
        + domain
    )


# Numeric PII patterns for the countries and phone numbering plans used in the tests.
NUMBER_RULES = [
    (
        r"BE\d\d( ?[A-Z\d]){12}|(DE|GB)\d\d( ?[A-Z\d]){18}|[A-Z]{2}\d\d( ?[A-Z\d]{4}){2,7}( ?[A-Z\d]{1,3})?",
        iban,
    ),
    (r"\d{13,19}|\d{4}([ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", card),
    (r"(\+1 )?(\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+4([ .-]?\d){7,14}", phone),
    (r"\d{3}-\d\d-\d{4}", ssn),
    (r"\d{1,3}(\.\d{1,3}){3}", ipv4),
    (r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}", day),
]
RULES = [
    (
        re.compile(r"(?<![A-Za-z0-9_.%+-])[\w.%+-]{1,64}@([^\W_]|[.-])+\.[^\W\d_]{2,}"),
        email,
    ),
    *(
        (re.compile(rf"(?<!\w)(?<!\d\.)({pattern})(?=T\d|(?!\w|\.\d))", re.ASCII), rule)
        for pattern, rule in NUMBER_RULES
    ),
]


def pseudonymise(text: str, key: str) -> str:
    segments, pos = [], 0
    while pos < len(text):
        candidates = (
            (rule(match[0], key), match.end())
            for pattern, rule in RULES
            if (match := pattern.match(text, pos))
        )
        segment, pos = next(
            (match for match in candidates if match[0]), (text[pos], pos + 1)
        )
        segments.append(segment)
    return "".join(segments)

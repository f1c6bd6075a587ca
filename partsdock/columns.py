"""Shared column expressions for parsing text, numbers and dates, and for building and parsing lake paths.

All expressions use only built-in functions and are independent of the session time zone.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())
MONEY_TYPE = "decimal(18,4)"

# Possessive quantifiers keep very long digit strings from exhausting the regex engine's stack.
_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_FINITE = (
    f"[+-]?(?:{_DIGITS}(?:[.](?:{_DIGITS})?)?|[.]{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
)
_INFINITE = "[+-]?(?i:inf|infinity)"
_NAN = "[+-]?(?i:nan)"

# Numeric text is any float literal, such as `.5`, `1e3`, `1_000` or `nan`. A plain number is an unsigned decimal.
NUMERIC_PATTERN = f"{_FINITE}|{_INFINITE}|{_NAN}"
PLAIN_NUMBER_PATTERN = "[0-9]{1,12}(?:[.][0-9]{1,4})?"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
PATH_TIME_PATTERN = f"{_DATE_PATTERN}_[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}"

# Lake folder layout. An object path is `container/key`; a blob path is a key in the bronze container.
BRONZE_PREFIX = "bronze/"
RAW_KEY_PREFIX = "raw/vendor="
RAW_PREFIX = BRONZE_PREFIX + RAW_KEY_PREFIX
APPROVED_PREFIX = "silver/approved/vendor="
MARKER_PREFIX = BRONZE_PREFIX + "raw/notifymarker/"
_VENDOR_FOLDER_PATTERN = "^[^/]*/(?:raw|approved)/vendor=([^/]*)/"

# File extension used to store each kind of feed, regardless of the uploaded filename.
FEED_EXTENSIONS = {"product": "xml", "pricing": "xlsx", "unified": "xlsx"}


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, wrapping `value` in a single-element array so that it is evaluated only once."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE))


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether `text` fully matches `pattern`. Uses `\\z` because `$` would allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def to_double(text: Column | str) -> Column:
    """Parse numeric text as a double, or return null. A plain cast would accept `1d` and `0x1p3` and reject `1_000`."""
    value = F.replace(text, F.lit("_")).try_cast("double")
    return F.when(matches(text, f"{_FINITE}|{_INFINITE}"), value).when(
        matches(text, _NAN), float("nan")
    )


def to_money(text: Column | str) -> Column:
    """Parse finite numeric text as a decimal with four places, rounding half away from zero.

    Returns null for any other input or on overflow. The magnitude is checked as a double first, because the decimal
    cast can't handle extreme exponents.
    """
    digits = F.replace(text, F.lit("_"))
    magnitude = F.abs(digits.try_cast("double"))
    rounded = F.when(magnitude < 1e-6, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e15, digits.try_cast(MONEY_TYPE)
    )
    return F.when(matches(text, _FINITE), rounded)


def proper_date(text: Column) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format, or return null."""
    return F.when(matches(text, f"(?!0000){_DATE_PATTERN}"), text.try_cast("date"))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC `timestamp_ntz`, truncated to seconds."""
    return F.timestamp_add(
        "SECOND",
        F.unix_seconds(timestamp),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    )


def utc_month(timestamp: Column | str) -> Column:
    """Format a timestamp as its UTC year and month, e.g. `2025-03`."""
    return F.substring(to_utc_ntz(timestamp).cast("date").cast("string"), 1, 7)


def path_time(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC for use in a path, e.g. `2025-03-04_05-06-07`."""
    return F.translate(to_utc_ntz(timestamp).cast("string"), " :", "_-")


def parse_path_time(text: Column) -> Column:
    """Parse a timestamp in `path_time` format to Unix seconds, or return null if it is invalid."""
    days = F.unix_date(proper_date(F.substring(text, 1, 10))).cast("long")
    hours, minutes, seconds = (
        F.substring(text, pos, 2).try_cast("int") for pos in (12, 15, 18)
    )
    is_valid = matches(
        text, f"{_DATE_PATTERN}_(?:[01][0-9]|2[0-3])-[0-5][0-9]-[0-5][0-9]"
    )
    return F.when(is_valid, days * 86400 + hours * 3600 + minutes * 60 + seconds)


def vendor_name_error(vendor: Column) -> Column:
    """Return an error code if `vendor` is not a valid lake folder name, otherwise null."""
    is_unsafe = (vendor == "..") | vendor.rlike(r"[/\\]")
    return F.when(vendor.isNull() | (vendor == ""), "no_vendor").when(
        is_unsafe, "unsafe_vendor"
    )


def feed_path(layer_prefix: str, kind: str, vendor: Column, time: Column) -> Column:
    return F.concat(
        F.lit(layer_prefix),
        vendor,
        F.lit(f"/{kind}/"),
        time,
        F.lit(f"_{kind}.{FEED_EXTENSIONS[kind]}"),
    )


def marker_path(vendor: Column, time: Column) -> Column:
    return F.concat(F.lit(MARKER_PREFIX), vendor, F.lit("_"), time, F.lit(".json"))


def in_raw_folder(object_path: Column, *kinds: str) -> Column:
    """Return whether the object is under any vendor's raw folder for one of `kinds`.

    The prefix filter is pushed down to the scan.
    """
    return object_path.startswith(RAW_PREFIX) & object_path.rlike(
        f"^{RAW_PREFIX}[^/]*/(?:{'|'.join(kinds)})/"
    )


def extract_vendor(object_path: Column) -> Column:
    """Return the vendor folder name verbatim, or null for paths outside vendor folders."""
    return F.get(F.regexp_extract_all(object_path, F.lit(_VENDOR_FOLDER_PATTERN), 1), 0)


def extract_kind(object_path: Column) -> Column:
    """Return the subfolder directly under the vendor folder, or 'notifymarker' for marker paths."""
    subfolder = F.get(
        F.regexp_extract_all(
            object_path, F.lit(f"{_VENDOR_FOLDER_PATTERN}([^/]*)/"), 2
        ),
        0,
    )
    return F.when(object_path.startswith(MARKER_PREFIX), "notifymarker").otherwise(
        subfolder
    )

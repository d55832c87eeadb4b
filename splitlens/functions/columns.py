"""Scalar column helpers: nested key/value lookup, rounding, money sums,
white-space and missing-value normalisation, time conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of text: every Unicode white-space
# character, plus the ASCII separators that Python's str.strip also drops.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Whole-string spellings of a missing value, compared exactly; '<NA>' is
# also recognised in any letter case.
MISSING_TOKENS = ("None", "none", "Nan", "nan", "Null", "null", "NULL", "NA", "NaT", "")
MISSING_TOKEN_ANY_CASE = "<na>"

# Money is summed as exact decimals, then returned as double, so a total
# does not depend on the order in which partitions are combined.
MONEY_DECIMAL = "decimal(28,6)"


def kv_lookup(entries: Column | str, key: Column | str, slot: str) -> Column:
    """``slot`` of the value of the first entry whose key equals ``key``.

    ``entries`` is an array of ``struct<key, value struct<string_value,
    int_value>>``. Absent keys give NULL; a repeated key yields its first
    entry.
    """
    arr = F.col(entries) if isinstance(entries, str) else entries
    k = F.lit(key) if isinstance(key, str) else key
    return F.get(F.filter(arr, lambda e: e["key"] == k), 0)["value"][slot]


def kv_string(entries, key) -> Column:
    return kv_lookup(entries, key, "string_value")


def kv_int(entries, key) -> Column:
    return kv_lookup(entries, key, "int_value")


def has_key(entries: Column | str, key: Column | str) -> Column:
    arr = F.col(entries) if isinstance(entries, str) else entries
    k = F.lit(key) if isinstance(key, str) else key
    return F.coalesce(F.exists(arr, lambda e: e["key"] == k), F.lit(False))


def source_medium(source: Column, medium: Column) -> Column:
    """``source/medium`` with 'direct' and 'none' for missing halves."""
    return F.concat(
        F.coalesce(source, F.lit("direct")), F.lit("/"), F.coalesce(medium, F.lit("none"))
    )


def round_half_away(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero, on the double value."""
    scale = float(10**digits)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def money_sum(c: Column) -> Column:
    """Exact sum of a money column; NULLs skipped, NULL if all are NULL."""
    return F.sum(c.cast(MONEY_DECIMAL)).cast("double")


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(
        c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )


def null_if_missing(c: Column) -> Column:
    """NULL when the whole text spells a missing value."""
    return F.when(
        c.isin(*MISSING_TOKENS) | (F.lower(c) == F.lit(MISSING_TOKEN_ANY_CASE)), F.lit(None)
    ).otherwise(c)


def normalize_text(c: Column) -> Column:
    """Strip white space at both ends, then turn missing spellings into NULL."""
    return null_if_missing(strip_whitespace(c))


def event_time(micros: Column | str = "event_timestamp") -> Column:
    """Epoch microseconds to an instant."""
    c = F.col(micros) if isinstance(micros, str) else micros
    return F.timestamp_micros(c)


def local_date(micros: Column | str, tz: str) -> Column:
    """Calendar date of an epoch-microsecond instant in time zone ``tz``.

    Needs a UTC session clock (see ``splitlens.session.prepare``).
    """
    return F.to_date(F.from_utc_timestamp(event_time(micros), tz))


# ISO-8601 UTC text: date, 'T', time, optional fraction, literal 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]'Z'"


def parse_iso_utc(text: Column) -> Column:
    """Instant from ISO UTC text; NULL for any other form or an impossible date."""
    return F.when(
        text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT))
    )


def to_wall_clock(instant: Column, tz: str) -> Column:
    """Instant to the wall-clock time of ``tz`` (a TIMESTAMP_NTZ)."""
    return F.from_utc_timestamp(instant, tz).cast("timestamp_ntz")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))

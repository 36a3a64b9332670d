"""Text cleaning, calendar keys and bank description flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included.

    Spark's ``trim`` removes only spaces, so a regular expression is used.
    """
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_text(c: str | Column) -> Column:
    """Stripped text, with blank text read as null."""
    t = strip_ws(c)
    return F.when(t != "", t)


def year_month(c: str | Column) -> Column:
    """Calendar month ``yyyy-MM`` of a date or timestamp in the session zone (UTC)."""
    return F.date_format(_col(c), "yyyy-MM")


def postcode_district(c: str | Column, default: str = "unknown") -> Column:
    """Postcode text before its first space (all of it with none); null gives ``default``."""
    return F.coalesce(F.substring_index(_col(c), " ", 1), F.lit(default))


# Substring tests on the upper-cased bank description; each is independent,
# so one row may raise several flags or none.
BANK_FLAGS = {
    "is_payout": (("SHOPIFY",), ("PAYOUT",)),
    "is_refund": (("SHOPIFY",), ("REFUND",)),
    "is_google_ads": (("GOOGLE",), ("ADS",)),
    "is_meta_ads": (("FB", "META"), ("ADS",)),
    "is_email_tool": (("KLAVIYO",),),
    "is_supplier": (("SWIFT XFER",),),
}


def bank_flag(name: str, description: str | Column = "description") -> Column:
    """One bank category flag: every group must match one of its words."""
    upper = F.upper(_col(description))
    result = None
    for group in BANK_FLAGS[name]:
        any_word = None
        for word in group:
            hit = upper.contains(word)
            any_word = hit if any_word is None else (any_word | hit)
        result = any_word if result is None else (result & any_word)
    return F.coalesce(result, F.lit(False))


def bank_flags(description: str | Column = "description") -> list[Column]:
    """All six flags, aliased by name."""
    return [bank_flag(n, description).alias(n) for n in BANK_FLAGS]


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double (negative when end is earlier)."""
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / F.lit(1e6)


def whole_days_elapsed(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (30 hours gives 1)."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")

"""Money text: parse raw amounts exactly, and tell plain numbers from junk.

Refund amounts and bank amounts arrive as text.  A value is a plain number
when, after removing surrounding white space, it is an optional leading minus,
digits, an optional point with up to four decimals, and optionally an
exponent (``1e3`` reads as 1000).  Anything else -- blank, ``NaN``, ``null``,
``None``, ``N/A``, thousands separators such as ``1,000.50``, numbers too large for the money type -- reads as 0 so
that a rule sums what it can and the quarantine job lists what it could not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.text import strip_ws

MONEY_TYPE = T.DecimalType(18, 4)

# A plain decimal number, optionally in exponent form.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_money(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number that fits the money type (never null)."""
    t = strip_ws(_col(c))
    return F.coalesce(t.rlike(PLAIN_NUMBER) & t.try_cast(MONEY_TYPE).isNotNull(), F.lit(False))


def parse_money(c: str | Column, dtype: T.DecimalType = MONEY_TYPE) -> Column:
    """Exact decimal value of money text; junk, blanks and nulls give 0."""
    t = strip_ws(_col(c))
    value = F.when(t.rlike(PLAIN_NUMBER), t.try_cast(dtype))
    return F.coalesce(value, F.lit(0).cast(dtype))


def exceeds_tolerance(a: Column, b: Column, tolerance: float | str = "0.01") -> Column:
    """``abs(a - b) > tolerance`` in decimal arithmetic: exactly a penny passes."""
    return F.abs(a - b) > F.lit(tolerance).cast(T.DecimalType(18, 4))


def half_even_pence(c: Column) -> Column:
    """Round to pence with ties to even (``10.05 / 2`` gives 5.02)."""
    return F.bround(c, 2)

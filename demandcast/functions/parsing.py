"""Column expressions that turn exported text into typed values.

All of them stay inside Spark's expression engine (no Python UDFs), are null
safe and never raise on bad text, so they behave the same with ANSI mode on
or off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of an order day: four-digit year, then month and day with or
# without a leading zero, separated by slashes (2012/7/27, 2012/07/27).
DATE_TEXT_PATTERN = r"^\d{4}/\d{1,2}/\d{1,2}$"
DATE_TEXT_FORMAT = "yyyy/M/d"

# A plain decimal number: optional sign, digits with an optional fraction.
# Thousands separators, exponents, NaN and infinities do not match.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# The same number with surrounding white space, captured in one pass.
PADDED_DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text: Column | str) -> Column:
    """Date of a ``year/month/day`` text; null for any other text or an impossible day."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, DATE_TEXT_FORMAT))


def accounting_negative(text: Column | str) -> Column:
    """Rewrite accounting negatives: '(' becomes '-' and ')' is deleted."""
    return F.translate(_col(text), "()", "-")


def strip_space(text: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_decimal(text: Column | str) -> Column:
    """Finite double of a plain decimal text, surrounding white space ignored; null otherwise.

    One regular-expression pass strips the white space and checks the form
    (a failed match gives the empty text, whose cast is null).
    """
    value = F.regexp_extract(_col(text), PADDED_DECIMAL_PATTERN, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_quantity(text: Column | str) -> Column:
    """Order quantity of an exported text, with ``(100)`` read as -100."""
    return parse_decimal(accounting_negative(text))


def wall_clock(moment: dt.datetime) -> Column:
    """A time without a zone as a literal, whatever the session time zone is."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def round_half_even(value: Column | str, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, ties to even (2.5 -> 2, 3.5 -> 4).

    Scales by a power of ten and uses ``rint``; unlike ``bround`` it does not
    round the decimal text of the double, so it agrees with other engines'
    ``round_even(x * 10^d) / 10^d``.
    """
    v = _col(value)
    if digits == 0:
        return F.rint(v)
    scale = float(10 ** digits)
    return F.rint(v * F.lit(scale)) / F.lit(scale)

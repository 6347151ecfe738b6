"""Calendar and seasonal terms of a date or wall-clock timestamp column.

Every term is a built-in Spark expression, so feature plans stay inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 27 calendar fields, in output order; each is prefixed with the time
# column's name, e.g. date_year.
SIGNATURE_FIELDS = [
    "index_num", "year", "year_iso", "half", "quarter", "month", "month_xts",
    "month_lbl", "day", "hour", "minute", "second", "hour12", "am_pm", "wday",
    "wday_xts", "wday_lbl", "mday", "qday", "yday", "mweek", "week", "week_iso",
    "week2", "week3", "week4", "mday7",
]

# Fields that are text labels; all others are integers (index_num is a long).
LABEL_FIELDS = ("month_lbl", "wday_lbl")


def day_number(c: Column) -> Column:
    """Days since 1970-01-01 of a date or timestamp (wall clock read as UTC)."""
    return F.unix_date(F.to_date(c))


def seconds_of_day(c: Column, is_date: bool) -> Column:
    if is_date:
        return F.lit(0)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def signature_columns(time_col: str, is_date: bool = True) -> dict[str, Column]:
    """The 27 calendar features of ``time_col`` as ``{name: expression}``.

    Wall-clock time is read as UTC, so the features never depend on the
    session time zone. Weeks of ``week`` and ``mday7`` count from the first
    day of the year and month; ``mweek`` counts Sunday-started weeks of the
    month.
    """
    t = F.col(time_col)
    d = F.to_date(t)
    day = F.dayofmonth(d)
    month = F.month(d)
    wday = F.dayofweek(d)
    yday = F.dayofyear(d)
    week = F.floor((yday - 1) / 7).cast("int") + 1
    hour = F.lit(0) if is_date else F.hour(t)
    out = {
        "index_num": (day_number(d).cast("long") * 86400 + seconds_of_day(t, is_date)).cast("long"),
        "year": F.year(d),
        "year_iso": F.extract(F.lit("YEAROFWEEK"), d).cast("int"),
        "half": F.when(month <= 6, 1).otherwise(2),
        "quarter": F.quarter(d),
        "month": month,
        "month_xts": month - 1,
        "month_lbl": F.date_format(d, "MMMM"),
        "day": day,
        "hour": hour,
        "minute": F.lit(0) if is_date else F.minute(t),
        "second": F.lit(0) if is_date else F.second(t),
        "hour12": hour % 12,
        "am_pm": F.when(hour < 12, 1).otherwise(2),
        "wday": wday,
        "wday_xts": wday - 1,
        "wday_lbl": F.date_format(d, "EEEE"),
        "mday": day,
        "qday": F.datediff(d, F.trunc(d, "quarter")) + 1,
        "yday": yday,
        "mweek": F.floor((day + F.dayofweek(F.trunc(d, "month")) - 2) / 7).cast("int") + 1,
        "week": week,
        "week_iso": F.weekofyear(d),
        "week2": week % 2,
        "week3": week % 3,
        "week4": week % 4,
        "mday7": F.floor((day - 1) / 7).cast("int") + 1,
    }
    typed = {}
    for name in SIGNATURE_FIELDS:
        expr = out[name]
        if name == "index_num":
            typed[name] = expr.cast("long")
        elif name in LABEL_FIELDS:
            typed[name] = expr
        else:
            typed[name] = expr.cast("int")
    return {f"{time_col}_{k}": v for k, v in typed.items()}


def fourier_columns(time_col: str, period: float = 365.0, harmonics: int = 5) -> dict[str, Column]:
    """Sine and cosine terms ``sin(2 pi k t / period)``, ``cos(...)`` for k = 1..K.

    ``t`` counts days since 1970-01-01, so training, test and future rows
    share one phase and equal dates get equal terms in every series.
    """
    t = day_number(F.col(time_col)).cast("double")
    label = f"{period:g}"
    out = {}
    for k in range(1, harmonics + 1):
        angle = t * F.lit(2.0 * math.pi * k / period)
        out[f"{time_col}_sin{label}_k{k}"] = F.sin(angle)
        out[f"{time_col}_cos{label}_k{k}"] = F.cos(angle)
    return out

"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage code generation; none is a UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO ``yyyy-MM-dd`` string; ``None`` is the day of the run."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def completed_years(dob: Column, as_of) -> Column:
    """Completed years of age on ``as_of``: a birthday on that day counts (29 February counts on 1 March)."""
    on = as_of_date = as_date(as_of)
    not_yet = (F.month(on) < F.month(dob)) | ((F.month(on) == F.month(dob)) & (F.dayofmonth(on) < F.dayofmonth(dob)))
    return (F.year(as_of_date) - F.year(dob) - F.when(not_yet, 1).otherwise(0)).cast("int")


def ten_year_band(age: Column) -> Column:
    """'30-39' style label of the ten-year band holding ``age``."""
    low = (F.floor(age / 10) * 10).cast("int")
    return F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))


def season(d: Column) -> Column:
    """Season of a date by month: Spring 3-5, Summer 6-8, Fall 9-11, Winter 12-2."""
    m = F.month(d)
    return (
        F.when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Fall")
        .when(m.isNotNull(), "Winter")
    )


def year_month(d: Column) -> Column:
    """'YYYY-MM' label of a date."""
    return F.date_format(d, "yyyy-MM")


def quarter_label(d: Column, sep: str = "-") -> Column:
    """'2024-Q1' (or '2024 Q1' with ``sep=' '``) label of a date's calendar quarter."""
    return F.concat(F.year(d).cast("string"), F.lit(f"{sep}Q"), F.quarter(d).cast("string"))


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def shift_months(d: Column, months: int) -> Column:
    """``d`` moved by ``months`` calendar months; the last day of a month maps to the last day of the
    target month (30 November minus three months is 31 August), other days as ``add_months``."""
    moved = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(moved)).otherwise(moved)


def previous_quarter_bounds(as_of) -> tuple[Column, Column]:
    """Half-open date range [start, end) of the calendar quarter holding ``as_of`` minus three months.

    A range (rather than a test on a formatted label) reaches the Parquet scan as a pushed filter.
    """
    start = F.trunc(shift_months(as_date(as_of), -3), "quarter")
    return start, F.add_months(start, 3)


def leading_number(text: Column) -> Column:
    """First run of digits in ``text`` as a number, or null when there is none."""
    digits = F.regexp_extract(text, r"[0-9]+", 0)
    return F.when(digits != "", digits.cast("decimal(20,0)")).cast("double")


def fold_payment_method(method: Column) -> Column:
    """Trimmed, single-spaced, lower-cased payment method; null or empty becomes 'unknown'."""
    folded = F.lower(F.trim(F.regexp_replace(method, r"\s+", " ")))
    return F.when(folded.isNull() | (folded == ""), F.lit("unknown")).otherwise(folded)


def fold_gender(gender: Column) -> Column:
    """'F', 'M', 'unknown' (null or empty) or 'other'."""
    g = F.lower(F.trim(gender))
    return (
        F.when(g.isNull() | (g == ""), "unknown")
        .when(g.isin("f", "female"), "F")
        .when(g.isin("m", "male"), "M")
        .otherwise("other")
    )


def line_value(quantity: Column, price: Column) -> Column:
    """Exact decimal value of a line: quantity x price."""
    return quantity * price


def round_half_up(x: Column, scale: int = 2, precision: int = 10) -> Column:
    """Round half away from zero to ``scale`` places as a decimal."""
    return F.round(x.cast(f"decimal(38,{max(scale + 8, 10)})"), scale).cast(f"decimal({precision},{scale})")


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def ratio_half_up(num: Column, den: Column, scale: int = 2, precision: int = 10) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` places, for integral num and den > 0.

    Uses integer division on decimal(38,0) so that no intermediate rounding can move a value across a
    rounding boundary.  Null when ``den`` is 0 or null.
    """
    k = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * (2 * k) + d, d * 2) * F.when(n < 0, -1).otherwise(1)
    return F.when(d != 0, (q.cast("decimal(38,0)") / F.lit(k)).cast(f"decimal({precision},{scale})"))

"""Scalar column expressions, all built from JVM-side Spark functions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.sources.schemas import CALENDAR_END, HIGH_DATE, LOW_DATE, REVENUE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def normalize_phone(c: str | Column) -> Column:
    """Every dot and every space becomes a hyphen, one for one; NULL becomes 'NA'."""
    return F.coalesce(F.translate(col(c), ". ", "--"), F.lit("NA"))


def replace_invalid(c: str | Column, bad: Iterable[str], default: str) -> Column:
    """NULL or one of the ``bad`` values becomes ``default``."""
    c = col(c)
    return F.when(c.isNull() | c.isin(*bad), F.lit(default)).otherwise(c)


def line_revenue(price: str | Column, quantity: str | Column, discount: str | Column) -> Column:
    """price x quantity x (1 - discount), exact decimal, rounded half away from zero."""
    exact = col(price) * col(quantity).cast("decimal(10,0)") * (F.lit(1) - col(discount))
    return F.round(exact, 2).cast(REVENUE)


def delivery_status(order_date: str | Column, required: str | Column,
                    shipped: str | Column) -> Column:
    """First match wins: on time, not delivered (never shipped), invalid date, delayed."""
    shipped, required = col(shipped), col(required)
    return (F.when(shipped <= required, F.lit("On Time"))
            .when(shipped == date_lit(HIGH_DATE), F.lit("Not Delivered"))
            .when(col(order_date) == date_lit(HIGH_DATE), F.lit("Unvalid"))
            .otherwise(F.lit("Delayed")))


# --- calendar ---------------------------------------------------------------

def date_key(d: str | Column) -> Column:
    """Calendar key of a date: days since LOW_DATE plus one; NULL outside the calendar.

    Equal to an inner lookup in the date dimension, without the join.
    """
    d = col(d)
    inside = d.between(date_lit(LOW_DATE), date_lit(CALENDAR_END))
    return F.when(inside, (F.datediff(d, date_lit(LOW_DATE)) + 1).cast("long"))


def key_date(k: str | Column) -> Column:
    """The date a calendar key stands for."""
    return F.date_add(date_lit(LOW_DATE), (col(k) - 1).cast("int"))


def padded_weekday(d: str | Column) -> Column:
    """Full weekday name blank-padded to nine characters."""
    return F.rpad(F.date_format(col(d), "EEEE"), 9, " ")


def padded_month(d: str | Column) -> Column:
    """Full month name blank-padded to nine characters."""
    return F.rpad(F.date_format(col(d), "MMMM"), 9, " ")


def week_of_month(d: str | Column) -> Column:
    """Days 1-7 are week 1, 8-14 week 2, and so on."""
    return (F.floor((F.dayofmonth(col(d)) - 1) / 7) + 1).cast("int")


# --- comparisons and text ---------------------------------------------------

def differs(left: str, right: str, columns: Iterable[str]) -> Column:
    """True when any column differs null-safely between two aliased sides."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def int_div(a: Column, b: Column) -> Column:
    """Exact integral division (truncates toward zero) of whole-number decimals."""
    return F.call_function("div", a.cast("decimal(38,0)"), b.cast("decimal(38,0)"))


def rounded_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den rounded half away from zero to ``scale`` places, computed exactly.

    ``num`` and ``den`` are whole numbers (scale inputs first).  Decimal
    division would round at its own result scale before the final rounding;
    integral division does not.  NULL when ``den`` is 0 or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    unit = 10 ** scale
    mag = int_div(F.abs(n) * (2 * unit) + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    return F.when(d != 0, (signed.cast("decimal(38,0)") / unit).cast(f"decimal(38,{scale})"))


def ceil_ratio(num: Column, den: Column) -> Column:
    """Exact ceiling of num / den for whole numbers, den > 0; NULL when den is 0."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return F.when(d > 0, F.when(n >= 0, int_div(n + d - 1, d)).otherwise(int_div(n, d)))


def percent_text(value: Column) -> Column:
    """A 2-place percent value as text with exactly two decimals and '%'; NULL stays NULL."""
    v = value.cast("decimal(38,2)")
    return F.when(v.isNotNull(), F.concat(v.cast("string"), F.lit("%")))


def sort_key(columns: Iterable[tuple[str, bool]]) -> Column:
    """A struct whose natural order is the given ordering with NULLs last.

    Each column contributes (is NULL, value) so non-NULL values come first;
    descending date columns use the negated day number.
    """
    parts = []
    for i, (c, desc) in enumerate(columns):
        value = F.col(c)
        if desc:
            value = -F.unix_date(value)
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(value.alias(f"v{i}"))
    return F.struct(*parts)

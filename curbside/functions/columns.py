"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daypart schemes: (label, first hour, last hour) by hour of the order time.
# Scheme "a": 5-11 Morning, 12-16 Afternoon, 17-20 Evening, else Night.
# Scheme "b": 6-11 Morning, 12-17 Afternoon, 18-23 Evening, 0-5 Night.
DAYPART_SCHEMES = {
    "a": (("Morning", 5, 11), ("Afternoon", 12, 16), ("Evening", 17, 20)),
    "b": (("Morning", 6, 11), ("Afternoon", 12, 17), ("Evening", 18, 23)),
}

# Age groups by right-closed edges 0/46/66/83.
AGE_BINS = ((0, 46, "Adults"), (46, 66, "Middle-Aged Adults"), (66, 83, "Seniors"))

# Bands of days to the next order by right-closed edges 0/7/14/30/999.
GAP_BANDS = ((0, 7, "week"), (7, 14, "fortnight"), (14, 30, "month"), (30, 999, "longer"))

# Ordinal codes of item subcategories.
SUBCATEGORY_CODES = {"Cold Option": 0, "Warm Option": 1, "Hot Option": 2}


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start, end) -> Column:
    """Calendar days from ``start`` to ``end`` (date boundaries crossed)."""
    return F.datediff(F.to_date(col_(end)), F.to_date(col_(start)))


def months_between_calendar(start, end) -> Column:
    """Month boundaries crossed: 12 x year difference + month difference."""
    s, e = F.to_date(col_(start)), F.to_date(col_(end))
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def years_between_calendar(start, end) -> Column:
    """Year boundaries crossed."""
    return F.year(col_(end)) - F.year(col_(start))


def daypart(ts, scheme: str = "a") -> Column:
    """Morning, Afternoon, Evening or Night from the hour of ``ts``."""
    hour = F.hour(col_(ts))
    expr = None
    for label, lo, hi in DAYPART_SCHEMES[scheme]:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Night")


def right_closed_bin(value, bins) -> Column:
    """Label of the right-closed bin (lo, hi] holding ``value``; null outside."""
    v = col_(value)
    expr = None
    for lo, hi, label in bins:
        cond = (v > lo) & (v <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def safe_div(num, den) -> Column:
    """Division that gives null for a zero or null denominator."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct_change(value, previous) -> Column:
    """(value - previous) / previous x 100, null when previous is 0 or null."""
    v, p = col_(value).cast("double"), col_(previous).cast("double")
    return F.when(p != 0, (v - p) / p * 100.0)


def round_half_up(c, places: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(col_(c), places)


def flag_yn(c) -> Column:
    """1 for 'Y', 0 for 'N', null otherwise."""
    v = col_(c)
    return F.when(v == "Y", 1).when(v == "N", 0).cast("int")


def has_children(children_count) -> Column:
    """'No' for '0', 'Yes' for '1'-'4' or '5+', else 'Undisclosed'."""
    v = col_(children_count)
    return (
        F.when(v == "0", "No")
        .when(v.isin("1", "2", "3", "4", "5+"), "Yes")
        .otherwise("Undisclosed")
    )


def dummy_name(attribute: str, value: str) -> str:
    """``<attribute>_<value>`` with characters other than letters, digits and _ replaced."""
    return re.sub(r"[^0-9A-Za-z_]", "_", f"{attribute}_{value}")


def null_safe_add(a, b) -> Column:
    """a + b where a null side counts as 0, null only when both are null."""
    a, b = col_(a), col_(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )

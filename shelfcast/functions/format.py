"""Display formatting for report columns (money, percentages, dates).

Unreadable input shows as zero money / zero percent, and a date that cannot
be read is shown as its original text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.expr import col_, parse_date


def format_currency(c: str | Column) -> Column:
    """Thousands separators and two decimals, e.g. ``12,345.60``; bad input ``0.00``."""
    x = col_(c).try_cast("double")
    return F.coalesce(F.format_number(F.when(~F.isnan(x), x), 2), F.lit("0.00"))


def format_percentage(c: str | Column) -> Column:
    """Two decimals and a percent sign, e.g. ``12.50 %``; bad input ``0.00 %``."""
    x = col_(c).try_cast("double")
    ok = x.isNotNull() & ~F.isnan(x)
    return F.when(ok, F.format_string("%.2f %%", x)).otherwise(F.lit("0.00 %"))


def format_date(c: str | Column) -> Column:
    """Day first, ``dd-MM-yyyy``; text that is not a date is returned unchanged."""
    v = col_(c)
    return F.coalesce(F.date_format(parse_date(v), "dd-MM-yyyy"), v.cast("string"))

"""Column-expression helpers shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date patterns tried in order when reading text dates; the first pattern that
# yields a valid calendar date wins. Day-first forms come before month-first.
DATE_FORMATS = (
    "d-M-yyyy",
    "d/M/yyyy",
    "yyyy-M-d",
    "yyyy/M/d",
    "M-d-yyyy",
    "M/d/yyyy",
    "d-M-yy",
    "d/M/yy",
    "d-M-yyyy HH:mm:ss",
    "d/M/yyyy HH:mm:ss",
    "yyyy-M-d HH:mm:ss",
    "yyyy-M-d'T'HH:mm:ss",
    "yyyy-M-d'T'HH:mm:ss.SSSSSS",
)

# Characters trimmed from text ends: every Unicode white-space character
# (the set Python's ``str.strip()`` removes), tab and no-break space included.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Trim spaces, tabs and other white space at both ends (plain ``trim`` keeps tabs).

    ``btrim`` with a character set is a simple scan, cheap enough to repeat
    inside conditional branches where Spark cannot share subexpressions.
    """
    return F.btrim(col_(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def format_shape(fmt: str) -> str:
    """A regex every text parseable by ``fmt`` matches: digit runs and literal separators.

    Used to skip parse attempts that cannot succeed; a failed parse is far
    costlier than a regex test.
    """
    out, i = [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "'":
            j = fmt.index("'", i + 1)
            out.append(re.escape(fmt[i + 1:j]))
            i = j + 1
            continue
        if ch.isalpha():
            j = i
            while j < len(fmt) and fmt[j] == ch:
                j += 1
            n = j - i
            # Years, hours, minutes and seconds take exactly their width; day,
            # month and fraction digits may run longer (Spark's parser accepts it).
            out.append(rf"\d{{{n}}}" if ch in "yHhms" else r"\d+")
            i = j
            continue
        out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def parse_date(c: str | Column, formats=DATE_FORMATS) -> Column:
    """Text to DATE by the first matching pattern; null when none matches.

    Each pattern is tried only on text of its shape, so a row costs one or
    two parse attempts instead of one per pattern; the first pattern that
    yields a valid date still wins.
    """
    s = strip(col_(c).cast("string"))
    return F.coalesce(*[F.when(s.rlike(format_shape(f)), F.try_to_date(s, f)) for f in formats])


def normalize_sku(c: str | Column) -> Column:
    """SKU key as trimmed text without a trailing ``.0``; blank becomes null."""
    s = F.regexp_replace(strip(col_(c).cast("string")), r"\.0$", "")
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def nan_to_null(c: str | Column) -> Column:
    x = col_(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def measure(c: str | Column, default: float = 0.0) -> Column:
    """Null or NaN becomes ``default``; negatives become 0."""
    return F.greatest(F.coalesce(nan_to_null(c), F.lit(default)), F.lit(0.0))



def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi)))


def pct(c: Column) -> Column:
    """Ratio to a percentage clipped to 0..100."""
    return clip(c * 100.0, 0.0, 100.0)


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even, on the scaled double.

    ``rint(x * 10^p) / 10^p`` matches NumPy and DuckDB ``round_even``;
    Spark's ``bround`` works on the exact decimal expansion and differs on
    values such as 0.125000000001.
    """
    k = float(10**places)
    return F.rint(c * k) / k


def exact(c: str | Column, scale: int = 6) -> Column:
    """The value as an exact decimal, for sums and means that are rounded afterwards.

    Values given to a few decimals (money, forecasts) add up exactly this way,
    so a mean such as 180.68 / 8 = 22.585 is a true half and rounds to even.
    """
    return col_(c).cast(f"decimal(38,{scale})")


def round_exact(c: Column, places: int = 2) -> Column:
    """Half-to-even rounding of an exact decimal, returned as a double."""
    return F.bround(c, places).cast("double")


def band(c: Column, high: float = 70.0, medium: float = 40.0,
         labels=("HIGH", "MEDIUM", "LOW")) -> Column:
    return (F.when(c >= high, labels[0])
            .when(c >= medium, labels[1])
            .otherwise(labels[2]))


def first_match(rules, default) -> Column:
    """Ordered ``(condition, value)`` rules; the first true one wins."""
    out = None
    for cond, val in rules:
        v = val if isinstance(val, Column) else F.lit(val)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def rank_of(c: Column, order, missing: int = 99) -> Column:
    """Position of a label in ``order`` (from 1), ``missing`` when absent."""
    m = F.create_map(*[x for i, lab in enumerate(order) for x in (F.lit(lab), F.lit(i + 1))])
    return F.coalesce(F.try_element_at(m, c), F.lit(missing))



def wape(actual: Column, predicted: Column) -> Column:
    """Aggregate: 100 x sum|a - p| / sum|a|; null when empty or the divisor is 0."""
    num = F.sum(F.abs(actual - predicted))
    den = F.sum(F.abs(actual))
    return F.when(den != 0, num * 100.0 / den)


def week_start(c: str | Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(col_(c).cast("date"), "week")


def monday_weekday(c: str | Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(col_(c))


def count_if(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` is true; 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))



def last_non_null(value: Column, order: Column) -> Column:
    """Aggregate: the value of the row with the greatest ``order`` among non-null values."""
    return F.max_by(value, F.when(value.isNotNull(), order))

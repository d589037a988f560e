"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric survey value: optional sign, digits, optional decimal part.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Whitespace-only (or empty) text counts as missing.
BLANK_TEXT = r"^\s*$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL or whitespace-only strings."""
    c = col_(c)
    return c.isNull() | c.rlike(BLANK_TEXT)


def blank_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c.rlike(BLANK_TEXT), F.lit(None).cast("string")).otherwise(c)


def parse_numeric(c: str | Column) -> Column:
    """Parse text as a double when, trimmed, it is a plain decimal number.

    Anything else ('N/A', '1,204', '12d', blank) is NULL.  The regex guard
    matters: a bare cast would accept Java suffixes such as '12d'.
    """
    t = F.trim(col_(c))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def pad_key(c: str | Column, length: int) -> Column:
    """Prepend one '0' when the key has exactly ``length`` characters.

    Unlike ``lpad`` this never truncates a longer key.
    """
    c = col_(c)
    return F.when(F.length(c) == length, F.concat(F.lit("0"), c)).otherwise(c)


def int_text(c: str | Column) -> Column:
    """The integer value of a numeric key, as text without leading zeros."""
    return col_(c).try_cast("bigint").cast("string")


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0,
               zero_value: float | None = 0.0) -> Column:
    """``num / den * scale``; ``zero_value`` when ``den`` is 0; NULL when an input is NULL."""
    num, den = col_(num), col_(den)
    ratio = F.try_divide(num, den) * F.lit(scale)
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.lit(zero_value).cast("double"))
        .otherwise(ratio)
    )


def percent(num: str | Column, den: str | Column, digits: int | None = None) -> Column:
    """100 x num / den, NULL when den is 0 or NULL; optionally rounded half-even."""
    value = F.try_divide(col_(num) * F.lit(100.0), col_(den))
    value = F.when(col_(den) != 0, value)
    return F.bround(value, digits) if digits is not None else value


def null_if_negative(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c >= 0, c)


def cap_upper(c: str | Column, cap: float) -> Column:
    """Values above ``cap`` become ``cap``; NULL stays NULL (``least`` would not)."""
    c = col_(c)
    return F.when(c > cap, F.lit(cap)).otherwise(c)


def sum_present(cols: list[str | Column]) -> Column:
    """Row total that skips NULL values (0 when all are NULL)."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(col_(c).cast("double"), F.lit(0.0))
    return total


def flag_not_equal(c: str | Column, value: str) -> Column:
    """0 when the value equals ``value``, otherwise 1 (NULL gives 1)."""
    return (~col_(c).eqNullSafe(F.lit(value))).cast("int")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end, partial days rounded down."""
    return F.timestamp_diff("DAY", col_(start), col_(end))


def week_ending_monday(ts: str | Column) -> Column:
    """Label of the week that runs Tuesday 00:00 through Monday: the Monday on or
    after the calendar date."""
    return F.next_day(F.date_sub(F.to_date(col_(ts)), 1), "Mon")

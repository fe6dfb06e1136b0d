"""Column expressions for account codes, numbers and nulls.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  They encode three conventions used everywhere:

* codes with leading zeros (location 3 digits, program 4) are text, padded on
  the left but never truncated, because a longer code is a different code;
* integer codes parse only from plain ASCII digits, anything else is null;
* a weight or share that is null, NaN, infinite or the result of a division
  by zero counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCATION_WIDTH = 3
PROGRAM_WIDTH = 4


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: str | Column, width: int, empty_is_null: bool = False) -> Column:
    """Trim and left-pad with '0' to ``width``; longer values are kept whole."""
    t = F.trim(col(c))
    padded = F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, "0"))
    if empty_is_null:
        padded = F.when(F.length(t) == 0, F.lit(None)).otherwise(padded)
    return padded


def location_code(c: str | Column = "u_location") -> Column:
    return pad_code(c, LOCATION_WIDTH)


def program_code(c: str | Column = "u_program") -> Column:
    return pad_code(c, PROGRAM_WIDTH)


def course_code(c: str | Column = "core_code") -> Column:
    """A course's core code has 11 characters; one of 10 has lost its leading zero."""
    t = F.trim(col(c))
    return F.when(F.length(t) == 10, F.concat(F.lit("0"), t)).otherwise(t)


def digits_int(c: str | Column) -> Column:
    """Integer value of a text made only of ASCII digits, else null."""
    s = col(c)
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("int"))


def nz(c: str | Column) -> Column:
    """Null, NaN, +/-infinity -> 0.0."""
    x = col(c).cast("double")
    bad = x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(x)


def div(a: str | Column, b: str | Column) -> Column:
    """a / b as double; null when b is 0 or null (never raises)."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def code_prefix(c: str | Column, prefix: str) -> Column:
    """Whether an integer code's decimal text starts with ``prefix``."""
    return col(c).cast("string").startswith(prefix)


def round_even(c: str | Column, scale: int = 0) -> Column:
    """Round half to even, as published figures are rounded."""
    return F.bround(col(c), scale)


def sum_money(c: str | Column) -> Column:
    """Exact decimal sum, 0 over no rows, kept at two decimals."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("decimal(18,2)")

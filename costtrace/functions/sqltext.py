"""Builders for the SQL statements that state what the jobs return.

The statements are plain SQL over the input tables registered as views
under their names; these helpers spell the same conventions as
``costtrace.functions.codes`` in SQL so each query reads like its contract.
"""

from __future__ import annotations


def nz(x: str) -> str:
    """Null, NaN or infinite -> 0."""
    return f"(CASE WHEN ({x}) IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE ({x}) END)"


def div(a: str, b: str) -> str:
    """a / b as double, null when b is 0."""
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / ({b}) END)"


def pad(x: str, width: int) -> str:
    """Trim and left-pad with '0'; longer values kept whole."""
    t = f"trim({x})"
    return f"(CASE WHEN length({t}) >= {width} THEN {t} ELSE lpad({t}, {width}, '0') END)"


def digits_int(x: str) -> str:
    """Integer value of an all-ASCII-digit text, else null."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"

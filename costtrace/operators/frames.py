"""Generic table operations whose semantics differ from a plain Spark call.

Group statistics are computed as an aggregate joined back to the rows rather
than as a window: the partial (map-side) aggregation absorbs a hot key, and
the aggregated side is one row per group, which AQE broadcasts once its real
size is known.  A window would send a whole hot group to one task.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Append by column name; a column missing from one side becomes null.
    Equal rows stay separate (an append, never a merge)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), list(frames))


def by_year(df: DataFrame, year: str = "school_year") -> DataFrame:
    """Bring the rows of each district and year together.

    Two tables laid out like this can be joined on any keys that include both columns, and be written by
    district and year, without moving their rows again.  Worth it where wide rows meet several tables."""
    return df.repartition("district_id", year)


def by_year_or_none(df: DataFrame, year: str) -> DataFrame:
    """``by_year`` for joins in which null equals null.  Such joins compare values with 0 in place of null."""
    return df.repartition(F.coalesce("district_id", F.lit(0).cast("bigint")), F.coalesce(year, F.lit(0)))


def with_group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                     null_safe: Sequence[str] = ()) -> DataFrame:
    """Add per-group aggregates to every row (aggregate, then join back).

    ``null_safe`` names keys whose null values form one group of their own.
    """
    keys = list(keys)
    stats = df.groupBy(*keys).agg(*aggs)
    if not null_safe:
        return df.join(stats, on=keys, how="left")
    renamed = stats.select(*[F.col(k).alias(f"__g_{k}") for k in keys],
                           *[c for c in stats.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [
        (df[k].eqNullSafe(renamed[f"__g_{k}"]) if k in null_safe else df[k] == renamed[f"__g_{k}"])
        for k in keys])
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"__g_{k}" for k in keys])


def group_mode(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None,
               extra: Sequence[Column] = (), rows: Column | None = None) -> DataFrame:
    """Most frequent ``value`` per group, null being a candidate.

    Ties go to a non-null value, then to the smallest.  Counting happens per
    (group, value) first, so each group reaches the final step as one row per
    distinct value, never as its raw rows.  ``extra`` aggregates run over the
    per-value counts (column ``__n``) in the same pass.  ``rows`` counts a group's rows where
    ``df`` holds counts already.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg((F.count(F.lit(1)) if rows is None else rows).alias("__n"))
    order = F.struct((-F.col("__n")).alias("n"), F.col(value).isNull().alias("isnull"),
                     F.col(value).alias("v"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), order).alias(alias or value), *extra)


def fill_down_up(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Carry each column's last non-null value forward within the group, then
    fill what is still null at the start with the group's first non-null."""
    w = Window.partitionBy(*keys).orderBy(*order)
    down = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(down),
                      F.first(c, ignorenulls=True).over(whole))
        for c in cols})


def decompose(df: DataFrame, specs: dict[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Split a wide table into a ``fact`` and one table per named column list.

    Each dimension holds the distinct values of its columns under a generated key, ``{name}_key``, which
    the fact carries in their place.  Keys are made from the values alone: no join is needed
    to set them, and the same values have the same key in every run."""
    def key(cols: Sequence[str]) -> Column:
        return F.unhex(F.md5(F.to_json(F.struct(*cols))))

    moved = {c for cols in specs.values() for c in cols}
    parts = {name: df.select(*cols).distinct().select(key(cols).alias(f"{name}_key"), *cols)
             for name, cols in specs.items()}
    parts["fact"] = df.select(*[c for c in df.columns if c not in moved],
                              *[key(cols).alias(f"{name}_key") for name, cols in specs.items()])
    return parts


def recompose(parts: dict[str, DataFrame]) -> DataFrame:
    """The wide table that ``decompose`` split; its columns may be in another order."""
    whole = parts["fact"]
    for name, part in parts.items():
        if name != "fact":
            whole = whole.join(part, f"{name}_key", "left").drop(f"{name}_key")
    return whole


def conform(df: DataFrame, fields: Sequence[str], width: int | None = None) -> DataFrame:
    """Select and order columns by a field list.  Missing fields are an error;
    the expected width, when given, is checked."""
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"fields absent from the table: {missing}")
    if width is not None and len(fields) != width:
        raise ValueError(f"layout has {len(fields)} fields, expected {width}")
    return df.select(*fields)

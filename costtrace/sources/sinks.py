"""Writers for stage tables, shared tables and delimited exports.

Stage tables are Parquet, partitioned by district and year, and shared between runs (see
``costtrace.sources.shared``): rerunning a district, after a stop or with corrected input,
replaces that district's rows and leaves every other district untouched.
"""

from __future__ import annotations

import re
from contextlib import nullcontext
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.session import joins_in_place, new_subdir
from costtrace.sources.shared import SharedTable


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("district_id",),
                districts: DataFrame | None = None, clustered: bool = False,
                order: Sequence[str] = (), finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str:
    """Write a stage table, replacing all rows of ``districts`` (district_id), by
    default of the districts that ``df`` has.  ``clustered``, ``order`` and ``finish``: see
    ``SharedTable.replace``."""
    SharedTable(df.sparkSession, path, partition_by).replace(df, districts, clustered, order, finish)
    return path


def read_stage(spark: SparkSession, path: str, districts: DataFrame | None = None) -> DataFrame:
    """The current rows of a stage table, of all districts or of some."""
    return SharedTable(spark, path).read(districts)


def materialize(df: DataFrame, name: str, in_place: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared working folder and
    read it back, cutting the lineage of a result several steps reuse.
    Survives lost executors, unlike a cache.  ``in_place``: join tables where
    they lie (see ``joins_in_place``), as for those that ``frames.by_year`` laid out."""
    path = new_subdir(df.sparkSession, name)
    with joins_in_place(df.sparkSession) if in_place else nullcontext():
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Headered CSV in a new folder (matrix and audit outputs)."""
    df.write.option("header", True).csv(path)
    return path


def _breaking(sep: str) -> str:
    """Pattern of characters that would break an unquoted delimited line."""
    return "[" + re.escape(sep) + "\\r\\n]"


def delimiter_findings(df: DataFrame, sep: str = "|") -> DataFrame:
    """Per text column, the number of values holding the delimiter or a line
    break (such values would shift the unquoted export's columns)."""
    bad = _breaking(sep)
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not text:
        return df.sparkSession.createDataFrame([], "column string, values bigint")
    counts = df.agg(*[F.count_if(F.col(c).rlike(bad)).alias(c) for c in text])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("values")) for c in text]))
        .alias("__f")).select("__f.*").where(F.col("values") > 0)


def clean_delimited(df: DataFrame, sep: str = "|") -> DataFrame:
    """Replace the delimiter and line breaks in text values with a space."""
    bad = _breaking(sep)
    return df.select(*[F.regexp_replace(F.col(f.name), bad, " ").alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def export_delimited(df: DataFrame, path: str, sep: str = "|",
                     on_delimiter: str = "replace", by: str | None = None) -> str:
    """Delimited export to a new folder: header, unquoted, null as empty.

    With ``by`` there is one file for each value of that column, in a folder named after it; the
    column itself isn't in the files.  A file is written by one task.

    Values holding the delimiter or a line break are replaced by a space
    (``on_delimiter='replace'``) or make the export fail (``'reject'``).
    """
    if on_delimiter == "reject":
        found = delimiter_findings(df, sep).collect()
        if found:
            raise ValueError(f"values hold the delimiter or a line break: {found}")
    else:
        df = clean_delimited(df, sep)
    writer = df.repartition(by).write.partitionBy(by) if by else df.write
    (writer.option("header", True).option("sep", sep)
     .option("quote", "").option("escape", "").option("nullValue", "").option("emptyValue", "")
     .csv(path))
    return path

"""Reading corpus tables and carrying whole rows through Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.textarrays import slices


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def whole_row(df: DataFrame, text: str = "text") -> DataFrame:
    """(row: all columns as one struct, text).

    Operators add their columns beside `row`, so no column of the input can
    clash with theirs; `select("row.*")` gives the input's columns back.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     F.col(text).alias("text"))


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
              most_bytes: int = 1 << 19) -> DataFrame:
    """Apply `work` to slices of rows whose `text` is `most_bytes` long together.

    A longer text comes whole, in a slice of its own.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", most_bytes):
            out = work(part)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def batch(**columns) -> pa.RecordBatch:
    """A record batch from named arrays."""
    return pa.record_batch([v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()],
                           names=list(columns))


def row_key(identity: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key that tells rows apart by id and text; rows alike in both are copies."""
    return F.xxhash64(F.col(identity), F.col(text))

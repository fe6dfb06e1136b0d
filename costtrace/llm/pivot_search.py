"""Exact top-k inner-product search with a table of distances to pivots.

Inner products are turned into distances by one more coordinate that gives every
candidate the same length.  Distances from each candidate to a few pivots are
computed once; for a query, the triangle inequality then bounds every candidate's
score from above.  Candidates are evaluated from the best bound down, and the
search stops when no bound left can reach the k-th score found: the result is exact.

Candidates are dealt into blocks of bounded size and the queries stream past each
block, so neither side is ever gathered or broadcast whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table
from costtrace.sources.sinks import materialize

#: Products up to this size are exact in double precision.
EXACT = float(2**53)


def scaled_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """(id, v: floor(scale * x) per component).

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, take no part.  An id that occurs repeatedly counts once, with the
    smallest of its vectors.
    """
    v = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_column).cast("long").alias("id"), v.alias("v")).where("id is not null").where(finite)
            .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v"))
            .groupBy("id").agg(F.min("v").alias("v")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width))
    length = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(column)), length)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = \
        column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(candidates: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    """Integer inner products; beyond double precision with Python's integers, held to 64 bits."""
    if exact:
        return (candidates @ query).astype(np.int64)
    wide = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in candidates]
    return np.array([max(-2**63, min(2**63 - 1, x)) for x in wide], np.int64)


class PivotTable:
    """A block of candidates with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        self.ids, self.vectors, self.pivots, self.longest = ids, vectors, pivots, longest
        rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
        pivot_rest = np.sqrt(np.maximum(longest - (pivots**2).sum(axis=1), 0))
        inner = vectors @ pivots.T + np.outer(rest, pivot_rest)
        self.distances = np.sqrt(np.maximum(2 * longest - 2 * inner, 0)).T.copy()

    def search(self, own: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of this block's k best candidates that score at least `floor`."""
        both = query @ query + self.longest
        to_pivots = np.sqrt(np.maximum(both - 2 * self.pivots @ query, 0))
        nearest = np.zeros(len(self.ids))
        for known, distance in zip(self.distances, to_pivots):
            np.maximum(nearest, np.abs(known - distance), out=nearest)
        bound = (both - nearest**2) / 2 + 1 + 1e-9 * both  # with room for rounding
        order = np.argsort(-bound)
        bound = bound[order]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        begin, size = 0, 256
        while begin < len(order) and bound[begin] >= floor:
            at = order[begin: begin + size]
            at = at[self.ids[at] != own]
            ids = np.concatenate((ids, self.ids[at]))
            scores = np.concatenate((scores, _scores(self.vectors[at], query, both < EXACT)))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                floor = max(floor, scores[-1])
            begin, size = begin + size, 2 * size
        keep = scores >= floor
        return ids[keep], scores[keep]


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, n_pivots: int = 16,
          block_rows: int = 8192, sample_rows: int = 1024) -> DataFrame:
    """(query_id, rank, id, score): each query's k best candidates by inner product.

    Both tables have id and v (whole numbers).  A query is never its own result; ties go
    to the smaller id; a query with fewer candidates gets them all.  Pivots, and a first
    lower limit for each query, come from `sample_rows` candidates.  Vectors of unequal
    length are compared as if filled up with zeros.  Empty tables give no rows.
    """
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest, width, count = candidates.agg(F.max(norm), F.max(F.size("v")), F.count("*")).first()
    spark = candidates.sparkSession
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    width = max(width, queries.agg(F.max(F.size("v"))).first()[0] or 0)
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    known_ids = sample.column("id").to_numpy()
    known = _matrix(sample.column("v").combine_chunks(), width)
    pivots = farthest_first(known, n_pivots)

    blocks = -(-count // block_rows)
    dealt = (candidates.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                               F.lit(False).alias("asks"), "id", "v")
             .unionByName(queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                         F.lit(True).alias("asks"), "id", "v"))
             .repartition(blocks, "block").sortWithinPartitions("block", "asks"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors, table = None, [], [], None
        for part in batches:
            kind = part.column("block").to_numpy() * 2 + part.column("asks").to_numpy(zero_copy_only=False)
            for rows in np.split(np.arange(part.num_rows), np.flatnonzero(np.diff(kind)) + 1):
                if not len(rows):
                    continue
                piece = part.slice(rows[0], len(rows))
                own, matrix = piece.column("id").to_numpy(), _matrix(piece.column("v"), width)
                if kind[rows[0]] // 2 != block:
                    block, ids, vectors, table = kind[rows[0]] // 2, [], [], None
                if kind[rows[0]] % 2 == 0:
                    ids.append(own)
                    vectors.append(matrix)
                    continue
                if not ids:
                    continue
                table = table or PivotTable(np.concatenate(ids), np.concatenate(vectors), pivots, longest)
                found = []
                for i, query in zip(own.tolist(), matrix):
                    others = _scores(known[known_ids != i], query, query @ query + longest < EXACT)
                    floor = np.partition(others, -k)[-k] if len(others) >= k else -np.inf
                    found.append((i, *table.search(i, query, k, floor)))
                yield batch(query_id=np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                            id=np.concatenate([f[1] for f in found]), score=np.concatenate([f[2] for f in found]))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (dealt.mapInArrow(search, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def farthest_first(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` rows, each the farthest from those taken before."""
    chosen, nearest = [0], ((vectors - vectors[0])**2).sum(axis=1)
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]])**2).sum(axis=1))
    return vectors[chosen]


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the largest integer inner product for every fiftieth one."""
    vectors = materialize(scaled_vectors(corpus_table(spark, root, "embeddings"), "vec_id", "embedding"), "vectors")
    return (top_k(vectors, vectors.where("id % 50 = 0"))
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))

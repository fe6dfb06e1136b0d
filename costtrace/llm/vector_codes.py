"""Compression of vectors into short codes by one codebook per part.

Vectors of whole numbers are cut into equal parts.  Each part has a codebook, improved over a few
passes: every vector takes the nearest entry, and each entry moves to the mean of its vectors.

A vector keeps, for each group of entries, a lower bound of its distance to them and the pass in which
that bound was measured.  All codebooks so far are kept too, so a bound is lowered by how far the group's entries
lie from where they lay in that pass.  That net way is never longer, and mostly shorter, than the sum of the moves in
between.  Only groups whose bound doesn't rule them out are measured again, so every code is exact.

Vectors and their bounds pass from one pass to the next as written tables; the codebooks (a few thousand
numbers) are all that reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table
from costtrace.sources.sinks import materialize

#: Squared distances and lengths below this size are exact in double precision.
EXACT = float(2**50)


def whole_vectors(table: DataFrame, vector_column: str, scale: int = 1024) -> DataFrame:
    """`table` with its usable vectors as `v`: floor(scale * x) per component.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    v = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(v.isNotNull() & finite).withColumn("v", F.transform(v, lambda x: F.floor(x * scale).cast("long")))


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of `x` to those of `entries`, exact below `EXACT`."""
    return (x**2).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries**2).sum(axis=1)


class Codebook:
    """One part's entries, now and in all passes before, in groups that lie close together."""

    def __init__(self, entries: np.ndarray, n_groups: int = 16):
        self.history = [entries]
        near = squared_distances(entries.astype(float), entries[:n_groups].astype(float))
        group = np.argmin(near, axis=1)
        self.groups = [np.flatnonzero(group == g) for g in range(n_groups) if (group == g).any()]

    def ways(self) -> np.ndarray:
        """Per pass and group, the longest way of an entry from its place then to its place now."""
        now = self.history[-1].astype(float)
        way = [np.sqrt(((now - then.astype(float))**2).sum(axis=1)) for then in self.history]
        return np.array([[w[g].max() for g in self.groups] for w in way])

    def nearest(self, part: np.ndarray, code: np.ndarray, bound: np.ndarray,
                stamp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the nearest entry, squared distance) of every row; ties go to the lower index.

        `code` is a guess.  `bound` and `stamp`, one column a group, are brought up to date in place.
        """
        x, entries = part.astype(float), self.history[-1].astype(float)
        code, ways = code.copy(), self.ways()
        best = ((x - entries[code])**2).sum(axis=1)
        for g, members in enumerate(self.groups):
            left = bound[:, g] - ways[stamp[:, g], g]
            rows = np.flatnonzero(~(left * (1 - 1e-5) > np.sqrt(best) + 1e-3))
            if not len(rows):
                continue
            found = squared_distances(x[rows], entries[members])
            at = np.argmin(found, axis=1)
            least, index = found[np.arange(len(rows)), at], members[at]
            bound[rows, g], stamp[rows, g] = np.sqrt(np.maximum(least, 0)), len(self.history) - 1
            closer = (least < best[rows]) | ((least == best[rows]) & (index < code[rows]))
            code[rows[closer]], best[rows[closer]] = index[closer], least[closer]
        return self._exactly(part, x, code, best, bound)

    def _exactly(self, part, x, code, best, bound):
        """Measure again, in Python's integers, the rows whose numbers double precision can't hold."""
        distance = best.astype(object) if (best >= EXACT).any() else best.astype(np.int64)
        for row in np.flatnonzero(~((best < EXACT) & ((x**2).sum(axis=1) < EXACT))):
            all_of_them = ((part[row].astype(object) - self.history[-1].astype(object))**2).sum(axis=1)
            code[row] = min(range(len(all_of_them)), key=lambda i: (all_of_them[i], i))
            distance[row], bound[row] = min(all_of_them[code[row]], 2**63 - 1), -np.inf
        return code, distance


STATE = "codes array<int>, bounds array<float>, stamps binary, error long"


def list_rows(column: pa.Array, width: int, dtype) -> np.ndarray:
    """A list column as a matrix; shorter lists are filled up with zeros."""
    length = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype)
    row = np.repeat(np.arange(len(column)), length)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = column.flatten().to_numpy()
    return out


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def assign(vectors: DataFrame, books: list[Codebook], width: int) -> DataFrame:
    """(key, v, codes, bounds, stamps, error): every vector's nearest entries, from those of the pass before if any."""
    ends = np.cumsum([0] + [len(book.groups) for book in books])
    size = width // len(books)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            v, n = list_rows(rows.column("v"), width, np.int64), rows.num_rows
            if "codes" in rows.schema.names:
                codes, bounds = list_rows(rows.column("codes"), len(books), np.int32), list_rows(rows.column("bounds"), ends[-1], np.float32)
                stamps = np.frombuffer(b"".join(rows.column("stamps").to_pylist()), np.uint8).reshape(n, -1).copy()
            else:
                codes, bounds = np.zeros((n, len(books)), np.int32), np.full((n, ends[-1]), -np.inf, np.float32)
                stamps = np.zeros((n, ends[-1]), np.uint8)
            error = np.zeros(n, object)
            for p, book in enumerate(books):
                own = slice(ends[p], ends[p + 1])
                codes[:, p], distance = book.nearest(v[:, p * size:(p + 1) * size], codes[:, p], bounds[:, own], stamps[:, own])
                error += distance
            yield batch(key=rows.column("key"), v=rows.column("v"), codes=_lists(codes), bounds=_lists(bounds),
                        stamps=pa.array([s.tobytes() for s in stamps], pa.binary()),
                        error=pa.array([min(int(e), 2**63 - 1) for e in error], pa.int64()))

    kept = [c for c in ("key", "v", "codes", "bounds", "stamps") if c in vectors.columns]
    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.select(*kept).mapInArrow(run, f"key {kind}, v array<bigint>, {STATE}")


def means(assigned: DataFrame, books: list[Codebook], width: int) -> list[np.ndarray]:
    """Every part's entries, each moved to the mean of its vectors, rounded down; unused ones stay.

    Each task sums its own vectors, so a task sends one row an entry, however many vectors share it.
    """
    size = width // len(books)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = [np.zeros(len(b.history[-1]), np.int64) for b in books]
        # Upper and lower halves apart, so that no sum of 64-bit numbers overflows.
        sums = [np.zeros((2, len(b.history[-1]), size), np.int64) for b in books]
        for rows in batches:
            v, codes = list_rows(rows.column("v"), width, np.int64), list_rows(rows.column("codes"), len(books), np.int32)
            for p in range(len(books)):
                part = v[:, p * size:(p + 1) * size]
                count[p] += np.bincount(codes[:, p], minlength=len(count[p]))
                np.add.at(sums[p][0], codes[:, p], part >> 32)
                np.add.at(sums[p][1], codes[:, p], part & 0xFFFFFFFF)
        for p in range(len(books)):
            used = np.flatnonzero(count[p])
            if len(used):
                yield batch(part=np.full(len(used), p, np.int32), entry=used, n=count[p][used],
                            sums=_lists(np.concatenate((sums[p][0][used], sums[p][1][used]), axis=1)))

    partial = assigned.select("v", "codes").mapInArrow(run, "part int, entry long, n long, sums array<bigint>")
    total = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(2 * size)]
    moved = [book.history[-1].copy() for book in books]
    for row in partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), *total).toLocalIterator():
        s = [int(x) for x in row[3:]]
        moved[row.part][row.entry] = [((high << 32) + low) // row.n for high, low in zip(s[:size], s[size:])]
    return moved


def compress(table: DataFrame, key: str, n_parts: int = 4, n_entries: int = 256, passes: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """((key, codes, error) per row of `table`, final entries of each part).

    `table` has `key` and `v` (see `whole_vectors`).  Each codebook starts as the vectors of the smallest keys (null
    last, equal keys by vector); with fewer than `n_entries` vectors it has that many.  `codes` are positions in the
    codebooks, `error` the squared distances summed over the parts, held to 64 bits.  Repeated rows are coded alike,
    each for itself.  Vectors shorter than the longest, or not divisible by `n_parts`, count as filled up with
    zeros.  An empty table gives no rows and no entries.
    """
    vectors = materialize(table.select(F.col(key).alias("key"), "v"), "vectors")
    longest = vectors.agg(F.max(F.size("v"))).first()[0]
    if not longest:
        none = F.array_repeat(F.lit(0), n_parts).alias("codes")
        return vectors.select("key", none, F.lit(0).cast("long").alias("error")), []
    width = -(-longest // n_parts) * n_parts
    first = vectors.orderBy(F.asc_nulls_last("key"), "v").limit(n_entries).select("v").toArrow().column("v").combine_chunks()
    books = [Codebook(part.copy()) for part in np.split(list_rows(first, width, np.int64), n_parts, axis=1)]
    state = materialize(assign(vectors, books, width), "vector-codes")
    for _ in range(passes):
        for book, entries in zip(books, means(state, books, width)):
            book.history.append(entries)
        state = materialize(assign(state, books, width), "vector-codes")
    return state.select("key", "codes", "error"), [book.history[-1] for book in books]


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four bytes, with its error and the summed error of its label."""
    rows = whole_vectors(corpus_table(spark, root, "embeddings"), "embedding")
    coded, entries = compress(rows.withColumn("key", F.struct("vec_id", "label")), "key")
    digest = hashlib.sha256(",".join(str(x) for part in entries for x in part.ravel().tolist()).encode()).hexdigest()
    hex_digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    done = coded.select("key.*", F.array_join(hex_digits, "").alias("code"), "error")
    by_label = materialize(done.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return (done.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))

"""Hard negatives for contrastive training: rows of another label that score nearly like the positives.

Scores are inner products of whole numbers.  One more coordinate gives all candidates the same length, so
that high scores are short distances, and a cover tree can bound them: every node has a centre and a covering
radius, which with the query's distance to the centre give the highest and the lowest score below the node.  A search
descends from the best node on, skips nodes that lie outside its window of scores, and measures the leaves exactly.

The tree's upper level deals the candidates over the cluster.  Its nodes come from a bounded sample; each is split into
blocks that fit a task, so a vector held by a third of all rows is no obstacle.  A query is sent only to nodes that may
hold a result.  Each block grows the lower levels of its own tree.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch
from costtrace.llm.vector_codes import list_rows, whole_vectors
from costtrace.sources.sinks import materialize

#: Products up to this size are exact in double precision.
EXACT = float(2**53)
WINDOWS = "array<struct<positive_id: bigint, positive_score: bigint, low: bigint, high: bigint>>"
#: Query vectors that a task copies for its blocks before it passes them on.
MOST_COPIES = 4096


def augmented(v: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that makes the square of every length `longest`."""
    v = v.astype(float)
    return np.column_stack((v, np.sqrt(np.maximum(longest - (v**2).sum(axis=1), 0))))


def score_limits(query: np.ndarray, centres: np.ndarray, radii: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """(lowest, highest) inner product of `query` with anything within `radii` of augmented `centres`."""
    both = query @ query + longest
    away = np.sqrt(np.maximum(both - 2 * centres[:, :-1] @ query, 0))
    room = 1 + 1e-7 * both  # for rounding
    return (both - (away + radii)**2) / 2 - room, (both - np.maximum(away - radii, 0)**2) / 2 + room


class CoverTree:
    """A block of candidates below nodes whose covering radii shrink level by level."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, longest: float, leaf_rows: int, fan_out: int = 16):
        self.longest, points, order = longest, augmented(v, longest), []
        self.children, self.rows, centres, radii, open_nodes = [], [], [], [], [(np.arange(len(v)), None)]
        while open_nodes:
            at, parent = open_nodes.pop()
            if parent is not None:
                self.children[parent].append(len(radii))
            away = np.sqrt(((points[at] - points[at[0]])**2).sum(axis=1))
            centres.append(points[at[0]])
            radii.append(away.max())
            self.children.append([])
            self.rows.append(slice(len(order), len(order)))
            if len(at) <= leaf_rows or radii[-1] == 0:
                self.rows[-1] = slice(len(order), len(order) + len(at))
                order.extend(at.tolist())
                continue
            # The next level: points far from each other, until they cover all rows within half the radius.
            nearest, owner, n = away, np.zeros(len(at), int), 1
            while n < fan_out and nearest.max() > radii[-1] / 2:
                other = np.sqrt(((points[at] - points[at[np.argmax(nearest)]])**2).sum(axis=1))
                owner[other < nearest] = n
                nearest, n = np.minimum(nearest, other), n + 1
            open_nodes += [(at[owner == i], len(radii) - 1) for i in range(n) if (owner == i).any()]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.ids, self.whole, self.v = ids[order], v[order], v[order].astype(float)
        self.length = np.sqrt((self.v**2).sum(axis=1))
        self.label_number = {label: i for i, label in enumerate(dict.fromkeys(labels.tolist()))}
        self.labels = np.array([self.label_number[x] for x in labels[order].tolist()])

    def scores(self, rows: slice, query: np.ndarray) -> np.ndarray:
        """Exact scores of a leaf, held to 64 bits."""
        out = self.v[rows] @ query.astype(float)
        wide = np.flatnonzero(self.length[rows] * np.sqrt((query.astype(float)**2).sum()) >= EXACT)
        if not len(wide):
            return out.astype(np.int64)
        out = np.where(np.abs(out) < EXACT, out, 0).astype(np.int64)
        for i in wide:
            exact = sum(int(a) * int(b) for a, b in zip(self.whole[rows][i], query))
            out[i] = max(-2**63, min(2**63 - 1, exact))
        return out

    def search(self, own: int, label, same: bool, query: np.ndarray, windows: list[dict], k: int) -> Iterator[tuple]:
        """(window, ids, scores): each window's k best candidates that have the query's label, or another one."""
        lowest, highest = score_limits(query.astype(float), self.centres, self.radii, self.longest)
        number, measured = self.label_number.get(label, -1), {}
        for window in windows:
            floor, ids, scores = window["low"], np.zeros(0, np.int64), np.zeros(0, np.int64)
            ahead = [(-highest[0], 0)]
            while ahead and -ahead[0][0] >= floor:
                node = heapq.heappop(ahead)[1]
                for child in self.children[node]:
                    if highest[child] >= floor and lowest[child] <= window["high"]:
                        heapq.heappush(ahead, (-highest[child], child))
                if self.children[node]:
                    continue
                rows = self.rows[node]
                if node not in measured:
                    fit = ((self.labels[rows] == number) == same) & (self.ids[rows] != own)
                    measured[node] = self.ids[rows][fit], self.scores(rows, query)[fit]
                found = (measured[node][1] >= floor) & (measured[node][1] <= window["high"])
                ids, scores = (np.concatenate((old, new[found])) for old, new in zip((ids, scores), measured[node]))
                best = np.lexsort((ids, ~scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    floor = max(floor, int(scores[-1]))
            yield window, ids, scores


class Candidates:
    """Candidates dealt over the upper nodes of a cover tree, in blocks of bounded size."""

    def __init__(self, vectors: DataFrame, block_bytes: int, leaf_rows: int, sample_rows: int = 1024):
        self.leaf_rows = leaf_rows
        norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
        self.longest, width, count = vectors.agg(F.max(norm), F.max(F.size("v")), F.count("*")).first()
        self.width = width or 0
        sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
        self.sample = (sample.column("id").to_numpy(), np.array(sample.column("label").to_pylist(), object),
                       list_rows(sample.column("v").combine_chunks(), self.width, np.int64))
        # Blocks fit a task's memory, and there is at least one for each core.
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        block_rows = max(1, min(block_bytes // (32 * (self.width + 1)), -(-count // cores)))
        wanted = -(-count // block_rows)
        self.centres = np.unique(augmented(self.sample[2][:wanted], self.longest or 0), axis=0)
        if not count:
            return
        centres, longest, width = self.centres, self.longest, self.width

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                points = augmented(list_rows(rows.column("v"), width, np.int64), longest)
                nearest, node = np.full(len(points), np.inf), np.zeros(len(points), np.int32)
                for i, centre in enumerate(centres):
                    away = np.sqrt(((points - centre)**2).sum(axis=1))
                    node[away < nearest] = i
                    nearest = np.minimum(nearest, away)
                yield batch(id=rows.column("id"), label=rows.column("label"), v=rows.column("v"), node=node, away=nearest)

        placed = materialize(vectors.select("id", "label", "v").mapInArrow(
            place, "id long, label string, v array<bigint>, node int, away double"), "placed-vectors")
        size = {r.node: r for r in placed.groupBy("node").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
        blocks = [-(-size[i].n // block_rows) if i in size else 0 for i in range(len(centres))]
        self.radii = np.array([size[i].radius if i in size else 0.0 for i in range(len(centres))])
        self.first = np.concatenate(([0], np.cumsum(blocks)))
        first, pieces = (F.array(*[F.lit(int(x)) for x in numbers])[F.col("node")] for numbers in (self.first, blocks))
        self.dealt = placed.select((first + F.pmod(F.xxhash64("id"), pieces)).cast("int").alias("block"), "id", "label", "v")

    def _visits(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """Every query once for each block that may hold one of its results."""
        centres, radii, first, longest, width = self.centres, self.radii, self.first, self.longest, self.width
        known_ids, known_labels, known = self.sample

        def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                v = list_rows(rows.column("v"), width, np.int64).astype(float)
                blocks, copies = [], []
                for i, (own, label, windows) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("id", "label", "windows")))):
                    lowest, highest = score_limits(v[i], centres, radii, longest)
                    scores = known[((known_labels == label) == same) & (known_ids != own)] @ v[i]
                    open_nodes = np.zeros(len(centres), bool)
                    for w in windows:
                        floor, inside = w["low"], scores[(scores >= w["low"]) & (scores <= w["high"])]
                        if len(inside) >= k:  # the sample's k-th best score, lowered for rounding
                            floor = np.partition(inside, -k)[-k]
                            floor -= 1e-9 * abs(floor) + 1
                        open_nodes |= (highest >= floor) & (lowest <= w["high"])
                    for node in np.flatnonzero(open_nodes):
                        blocks.extend(range(first[node], first[node + 1]))
                    copies.extend([i] * (len(blocks) - len(copies)))
                    if len(copies) >= MOST_COPIES or i == rows.num_rows - 1:
                        for at in range(0, len(copies), MOST_COPIES):
                            took = pa.array(copies[at:at + MOST_COPIES], pa.int64())
                            yield batch(block=pa.array(blocks[at:at + MOST_COPIES], pa.int32()),
                                        **{name: rows.column(name).take(took) for name in rows.schema.names})
                        blocks, copies = [], []

        return queries.select("id", "label", "v", "windows").mapInArrow(
            visit, f"block int, id long, label string, v array<bigint>, windows {WINDOWS}")

    def best(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """(query_id, positive_id, positive_score, rank, id, score): each window's k best candidates.

        `queries` has id, label, v and windows (positive_id, positive_score, low, high).
        """
        longest, width, leaf_rows = self.longest, self.width, self.leaf_rows
        blocks = int(self.first[-1])
        dealt = (self.dealt.withColumn("windows", F.lit(None).cast(WINDOWS)).withColumn("asks", F.lit(False))
                 .unionByName(self._visits(queries, same, k).withColumn("asks", F.lit(True)))
                 .repartitionById(blocks, "block").sortWithinPartitions("block", "asks"))

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, held, tree = None, [], None
            for part in batches:
                kind = part.column("block").to_numpy() * 2 + part.column("asks").to_numpy(zero_copy_only=False)
                for rows in np.split(np.arange(part.num_rows), np.flatnonzero(np.diff(kind)) + 1):
                    if not len(rows):
                        continue
                    piece = part.slice(rows[0], len(rows))
                    ids, labels = piece.column("id").to_numpy(), np.array(piece.column("label").to_pylist(), object)
                    v = list_rows(piece.column("v"), width, np.int64)
                    if kind[rows[0]] // 2 != block:
                        block, held, tree = kind[rows[0]] // 2, [], None
                    if kind[rows[0]] % 2 == 0:
                        held.append((ids, labels, v))
                        continue
                    if tree is None:
                        tree = CoverTree(*(np.concatenate(x) for x in zip(*held)), longest, leaf_rows)
                        held = []
                    found = [(own, w["positive_id"], w["positive_score"], i, score)
                             for own, label, query, windows in zip(ids.tolist(), labels, v, piece.column("windows").to_pylist())
                             for w, best, scores in tree.search(own, label, same, query, windows, k)
                             for i, score in zip(best.tolist(), scores.tolist())]
                    if found:
                        yield batch(**{name: pa.array(column, pa.int64()) for name, column in zip(
                            ("query_id", "positive_id", "positive_score", "id", "score"), zip(*found))})

        order = Window.partitionBy("query_id", "positive_id").orderBy(F.desc("score"), "id")
        return (dealt.mapInArrow(search, "query_id long, positive_id long, positive_score long, id long, score long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def labelled_vectors(table: DataFrame, identity: str, label: str, vector: str, scale: int = 256) -> DataFrame:
    """(id, label, v: floor(scale * x) per component) of the rows that have all three.

    Vectors with a null or non-finite component are left out.  An id that occurs repeatedly counts once,
    with the smallest of its labels and vectors.
    """
    return (whole_vectors(table, vector, scale).where(F.col(identity).isNotNull() & F.col(label).isNotNull())
            .groupBy(F.col(identity).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label).cast("string").alias("label"), "v")).alias("x")).select("id", "x.*"))


def mine(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 10, low: int = 30, high: int = 90,
         block_bytes: int = 32 << 20, leaf_rows: int = 1024) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its `n_positives` best other rows of the same label.  For each, the negatives are the
    `n_negatives` best rows of another label that score at least `low` and at most `high` per cent of the positive.
    Ties go to the smaller id; where there are fewer, all are returned.  Both tables have the columns of
    `labelled_vectors`.  `leaf_rows` candidates are measured at once; fewer suit vectors that lie in tight clusters.  Shorter vectors count as filled up with zeros.  Empty tables give no rows.
    """
    vectors, anchors = materialize(vectors, "candidates"), materialize(anchors, "anchors")
    candidates = Candidates(vectors, block_bytes, leaf_rows)
    if not candidates.width or anchors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    anywhere = F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score"),
                        F.lit(-2**63).alias("low"), F.lit(2**63 - 1).alias("high"))
    positives = candidates.best(anchors.withColumn("windows", F.array(anywhere)), True, n_positives)
    score = F.col("score").cast("decimal(25,0)")
    window = F.struct(F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                      F.ceil(score * low / 100).cast("long").alias("low"), F.floor(score * high / 100).cast("long").alias("high"))
    windows = (positives.select(F.col("query_id").alias("id"), window.alias("w")).where("w.low <= w.high")
               .groupBy("id").agg(F.collect_list("w").alias("windows")))
    asked = materialize(anchors.join(windows, "id"), "windows")
    return candidates.best(asked, False, n_negatives).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

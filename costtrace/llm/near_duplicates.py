"""N-gram Jaccard join with Bayesian pruning: documents that share most of their word n-grams.

1. Documents with the same set of n-grams form one class; classes are compared, not copies.
2. MinHash bands deal the classes into buckets.  Within a bucket, signatures are compared
   a few values at a time, and a pair is dropped as soon as the posterior probability that
   its similarity reaches the limit falls below a tolerance.
3. What is left forms clusters of relatives.  A cluster's n-gram sets meet in cells of
   bounded size, where every pair is verified exactly and only counted, not written out.

Within a bucket a class is compared with leaders only: each class either lies close to an
earlier leader or becomes one.  By the triangle inequality of the Jaccard distance, two
similar classes always share a leader, so they end up in one cluster and meet in a cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.components import connected_components
from costtrace.llm.corpus import batch, corpus_table, map_texts, row_key
from costtrace.llm.textarrays import BASE, Words, mix
from costtrace.sources.sinks import materialize


@dataclass(frozen=True)
class Likeness:
    """What counts as similar, and how it is searched.

    width, similarity: words in an n-gram, and the least Jaccard similarity of a link.
    bands, rows: MinHash values are compared in `bands` buckets of `rows` values each; a
    pair at the limit of 0.8 misses every bucket with probability 3e-6.
    tolerance: posterior probability below which a pair is dropped.
    leader_distance: a class this close to a leader doesn't become one itself.
    bucket_rows, cell_rows: larger buckets and clusters are dealt out in parts of this size.
    """

    width: int = 5
    similarity: float = 0.8
    bands: int = 24
    rows: int = 4
    tolerance: float = 1e-4
    leader_distance: float = 0.2
    bucket_rows: int = 4096
    cell_rows: int = 256


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes sorted within each text, first of each text plus the end, words per text).

    A text of fewer words than `width` has one n-gram of all its words.
    """
    words = Words(column)
    first, h = words.shingles(width)
    text = words.doc[first]
    short = np.flatnonzero((words.count > 0) & (words.count < width))
    whole = np.zeros(len(short), np.uint64)
    for i in range(width - 1):
        has = words.count[short] > i
        whole[has] = whole[has] * BASE + words.hash[words.first[short[has]] + i]
    text, h = np.concatenate((text, short)), np.concatenate((h, mix(whole)))
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    text, h = text[new], h[new]
    return h, np.searchsorted(text, np.arange(len(words.count) + 1)), words.count


def signatures(h: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """`count` MinHash values of each non-empty set, 32 bits each."""
    factors = np.random.RandomState(7).randint(0, 2**63, count, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(first), count), np.uint32)
    if len(first):
        for i, factor in enumerate(factors):
            out[:, i] = np.minimum.reduceat(h * factor, first) >> np.uint64(32)
    return out


def least_matches(compared: int, similarity: float, tolerance: float) -> int:
    """Fewest equal values of `compared` with P(similarity reached | matches) >= tolerance.

    With a flat prior the posterior is a Beta distribution, whose tail is a binomial sum.
    """
    n, tail = compared + 1, 0.0
    for matches in range(compared + 1):
        tail += comb(n, matches) * similarity**matches * (1 - similarity)**(n - matches)
        if tail >= tolerance:
            return matches
    return compared


def relatives(own: np.ndarray, others: np.ndarray, limits: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """(rows of `others` that stay possible, their equal values), compared step by step."""
    left, equal, done = np.arange(len(others)), np.zeros(len(others), np.int64), 0
    for upto, least in limits:
        equal = equal + (others[left, done:upto] == own[done:upto]).sum(axis=1)
        left, equal, done = left[equal >= least], equal[equal >= least], upto
        if not len(left):
            break
    return left, equal


def _groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """(whether a new group begins, its next rows) of batches sorted by `keys`."""
    last = None
    for part in batches:
        key = np.stack([part.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts], [*cuts, part.num_rows]):
            if b > a:
                yield last != tuple(key[a]), part.slice(a, b - a)
                last = tuple(key[a])


def follow_leaders(like: Likeness) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare each class of a bucket part with the part's leaders.

    A class is tied to one leader it may resemble; if it may resemble more, these are tied
    together once.  So a part gives about as many ties as it has classes.  Rows come sorted by key, part and leads.  Where leaders are given (leads = 0) they
    stand first and nobody else becomes one; leads = 2 elects them on the way.
    """
    total = like.bands * like.rows
    reach = like.similarity - like.leader_distance - 0.05  # with room for the estimate of a leader
    limits = [(n, least_matches(n, reach, like.tolerance)) for n in (*range(16, total, 16), total)]
    close = (1 - like.leader_distance) * total

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders, values, tied = np.zeros(0, np.int64), np.zeros((0, total), np.uint32), np.zeros(0, np.int64)
        for new, rows in _groups(batches, ["key", "part"]):
            if new:
                leaders, values, tied = leaders[:0], values[:0], tied[:0]
            found: list[tuple[int, int]] = []
            own = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(-1, total)
            for node, mine, leads in zip(rows.column("node").to_pylist(), own, rows.column("leads").to_pylist()):
                kin, equal = relatives(mine, values, limits) if leads else (tied[:0], tied[:0])
                groups, first = np.unique(tied[kin], return_index=True)
                if len(groups):
                    found.append((node, int(leaders[kin[first[0]]])))
                    found += [(int(leaders[kin[first[0]]]), int(leaders[kin[i]])) for i in first[1:]]
                    tied[np.isin(tied, groups)] = groups[0]
                if leads == 0 or leads == 2 and not (equal >= close).any():
                    tied = np.append(tied, groups[0] if len(groups) else len(leaders))
                    leaders, values = np.append(leaders, node), np.vstack((values, mine))
                    found.append((node, node))
            yield batch(key=pa.array([rows.column("key")[0].as_py()] * len(found), pa.int64()),
                        a=pa.array([f[0] for f in found], pa.int64()), b=pa.array([f[1] for f in found], pa.int64()))

    return run


def candidate_clusters(nodes: DataFrame, like: Likeness) -> DataFrame:
    """(id, component) of classes that may be similar to another; `nodes` has node and signature."""
    def bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            values = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32)
            values = values.reshape(-1, like.bands, like.rows).astype(np.uint64)
            key = np.arange(like.bands, dtype=np.uint64)[None, :] + np.zeros((len(values), 1), np.uint64)
            for i in range(like.rows):
                key = mix(key * BASE + values[:, :, i])
            yield batch(node=np.repeat(part.column("node").to_numpy(), like.bands), key=key.ravel().view(np.int64))

    banded = nodes.mapInArrow(bands, "node long, key long")
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    busy = materialize(banded.join(shared, "key").withColumn("parts", F.ceil(F.col("n") / like.bucket_rows).cast("int"))
                       .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
                       .select("key", "node", "part", "parts"), "buckets")

    def compare(rows: DataFrame) -> DataFrame:
        return (rows.select("key", "part", "leads", "node").join(nodes, "node").repartition("key", "part")
                .sortWithinPartitions("key", "part", "leads", "node")
                .mapInArrow(follow_leaders(like), "key long, a long, b long"))

    first = materialize(compare(busy.withColumn("leads", F.lit(2))), "relatives")
    split = busy.where("parts > 1")
    leaders = (first.where("a = b").select("key", F.col("a").alias("node"))
               .join(split.select("key", "parts").distinct(), "key")
               .select("key", "node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("leads")))
    across = compare(leaders.unionByName(split.select("key", "node", "part", F.lit(1).alias("leads"))))
    return connected_components(first.select("a", "b").union(across.select("a", "b")))


def count_links(similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Verify all pairs of a cell; per class, give its links and a linked class of each group.

    A cell holds one part of a cluster, or two parts of which only mixed pairs count.
    """
    def verify(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        node, at = np.unique(table.column("node").to_numpy(), return_index=True)
        size, part = table.column("size").to_numpy()[at], table.column("part").to_numpy()[at]
        sets = table.column("shingles").take(pa.array(at)).to_pylist()
        mixed = table.column("low")[0] != table.column("high")[0]
        length = np.array([len(s) // 8 for s in sets])
        h, owner = np.frombuffer(b"".join(sets), np.uint64), np.repeat(np.arange(len(node)), length)
        _, column, times = np.unique(h, return_inverse=True, return_counts=True)
        shared = times[column] > 1
        column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common, width = np.zeros((len(node), len(node)), np.float64), 4096
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [begin, begin + width])
            holds = np.zeros((len(node), width), np.float32)
            holds[owner[a:b], column[a:b] - begin] = 1
            common += holds @ holds.T
        linked = common >= similarity * (length[:, None] + length[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        if mixed:
            linked &= part[:, None] != part[None, :]
        links = linked @ size
        some = np.flatnonzero(links)
        parent = np.arange(len(node))  # smallest class reached inside the cell
        while True:
            lower = np.minimum(parent, np.where(linked, parent[None, :], len(node)).min(axis=1))
            lower = lower[lower]
            if (lower == parent).all():
                break
            parent = lower
        return batch(a=node[some], b=node[parent[some]], links=links[some])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        for new, part in _groups(batches, ["component", "low", "high"]):
            if new and rows:
                yield verify(rows)
                rows = []
            rows.append(part)
        if rows:
            yield verify(rows)

    return run


def similarity_classes(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """(doc_id, key, component, class_id, n_links) of every row of `docs`, which has doc_id and text.

    class_id is the smallest doc_id among the documents that links tie together, n_links
    the number of other documents at least `like.similarity` alike, copies included.  A null
    text or one without words resembles nothing and is a class of its own.  Repeated rows are
    copies of each other.  `key` is `row_key()` of the row.  `component` tells classes apart
    even where unrelated texts share a doc_id.
    """
    docs = docs.select("doc_id", "text", row_key().alias("key"))
    total = like.bands * like.rows

    def describe(texts: pa.RecordBatch) -> pa.RecordBatch:
        h, first, count = shingle_sets(texts.column("text"), like.width)
        full = np.flatnonzero(count)
        prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(h * BASE), dtype=np.uint64)))
        node = mix(prefix[first[1:]] - prefix[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)
        values: list[bytes | None] = [None] * len(count)
        for i, row in zip(full.tolist(), signatures(h, first[full], total)):
            values[i] = row.tobytes()
        return batch(doc_id=texts.column("doc_id"), key=texts.column("key"),
                     node=pa.array(node, mask=count == 0), signature=pa.array(values, pa.binary()))

    rows = materialize(map_texts(docs, describe, "doc_id long, key long, node long, signature binary"), "signatures")
    nodes = materialize(rows.where("node is not null").groupBy("node")
                        .agg(F.first("signature").alias("signature"), F.count("*").alias("size"),
                             F.min("key").alias("key"), F.min("doc_id").alias("least")), "classes")
    clusters = candidate_clusters(nodes.select("node", "signature"), like)
    parts = F.ceil(F.col("n") / like.cell_rows).cast("int")
    members = (clusters.join(clusters.groupBy("component").agg(F.count("*").alias("n")), "component")
               .join(nodes.select(F.col("node").alias("id"), "size", "key"), "id")
               .select("component", F.col("id").alias("node"), "size", "key", parts.alias("parts"),
                       F.pmod(F.xxhash64("id"), parts).cast("int").alias("part")))

    def shingled(texts: pa.RecordBatch) -> pa.RecordBatch:
        h, first, _ = shingle_sets(texts.column("text"), like.width)
        sets = [h[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        return batch(**{c: texts.column(c) for c in ("component", "node", "size", "part", "parts")},
                     shingles=pa.array(sets, pa.binary()))

    sets = map_texts(docs.select("key", "text").join(members, "key").drop("key"), shingled,
                     "component long, node long, size long, part int, parts int, shingles binary")
    cells = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high"))
    links = materialize(cells.mapInArrow(count_links(like.similarity), "a long, b long, links long"), "links")
    groups = connected_components(links)
    named = (nodes.select("node", "size", "least")
             .join(groups.select(F.col("id").alias("node"), "component"), "node", "left")
             .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
             .select("node", F.coalesce("component", "node").alias("component"), "least",
                     (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    smallest = named.groupBy("component").agg(F.min("least").alias("class_id"))
    return (rows.select("doc_id", "key", "node")
            .join(named.join(smallest, "component").select("node", "component", "class_id", "n_links"), "node", "left")
            .select("doc_id", "key", F.coalesce("component", "key").alias("component"), F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def one_of_each_class(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """The rows of `docs` without near duplicates: of each class the smallest doc_id stays.

    Rows without doc_id stay only where their class has no other.  All columns are kept.
    """
    classes = similarity_classes(docs, like)
    kept = (classes.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("best"))
            .select(F.col("best.key").alias("key")))
    rows = docs.select(row_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(kept.distinct(), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return similarity_classes(corpus_table(spark, root, "documents")).select("doc_id", "class_id", "n_links")

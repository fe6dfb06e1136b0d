"""Best-fit packing: lay token pieces of documents into training sequences without gaps.

Only the length of a piece matters to the packing, and there are no more lengths
than a sequence has tokens.  The corpus is therefore reduced to a count per
length, the packing is planned on these counts (best-two-fit), and every piece
finds its place from its rank among the pieces of its length.  No step gathers
the pieces themselves, however many share one length.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table
from costtrace.llm.pretokens import Vocabulary, read_tokenizer
from costtrace.llm.textarrays import slices
from costtrace.sources.sinks import materialize

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "task string, nth long")


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids, closed by `end_id`, in pieces of at most `capacity`.

    Only longer documents are cut; their first piece is the shorter one.  `nth` numbers
    the pieces of one length within the task that wrote them.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = vocabulary.encoder(), uuid.uuid4().hex, np.zeros(capacity + 1, np.int64)
        for part in slices(batches, "text", 1 << 20):
            ids, bounds = encoder.texts(part.column("text"))
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, i, start, end - start, zlib.crc32(own[start:end].tobytes()), task,
                                 int(seen[end - start])))
                    seen[end - start] += 1
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def best_two_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Plan sequences for `counts` pieces of each length.

    A sequence is filled greedily with the longest pieces that fit.  While that leaves a
    gap, its smallest piece makes way for two unpacked pieces that fill the wider gap
    more tightly.  The same mix is repeated as often as the counts allow, so the plan's
    size depends on `capacity`, not on the number of pieces.

    Rows: length, first rank, how many a sequence takes, first sequence, first offset.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, sequence, plan = np.zeros(capacity + 1, np.int64), 0, []
    while left.any():
        mix, gap, free = Counter(), capacity, left.copy()
        while len(fits := np.flatnonzero(free[: gap + 1])):
            length = int(fits[-1])
            n = min(int(free[length]), gap // length)
            mix[length] += n
            free[length] -= n
            gap -= n * length
        while gap:
            smallest = min(mix)
            pair = _tightest_pair(free, gap + smallest)
            if sum(pair) <= smallest:
                break
            mix[smallest] -= 1
            free[smallest] += 1
            mix += Counter()  # drops a length that is used up
            for length in pair:
                mix[length] += 1
                free[length] -= 1
            gap += smallest - sum(pair)
        times, offset = min(int(left[length]) // n for length, n in mix.items()), 0
        for length, n in sorted(mix.items(), reverse=True):
            plan.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _tightest_pair(free: np.ndarray, space: int) -> tuple[int, int]:
    """The two free lengths with the largest sum up to `space`, or zeros."""
    lengths = np.flatnonzero(free)
    lengths = lengths[lengths < space]
    if not len(lengths):
        return 0, 0
    at = np.searchsorted(lengths, space - lengths, side="right") - 1
    other = np.where(at >= 0, lengths[at], 0)
    twice = (other == lengths) & (free[lengths] < 2)
    other = np.where(twice, np.where(at >= 1, lengths[np.maximum(at - 1, 0)], 0), other)
    total = np.where(other > 0, lengths + other, 0)
    best = int(np.argmax(total))
    return (int(lengths[best]), int(other[best])) if total[best] else (0, 0)


def pack(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document's tokens in sequences of at most `capacity` tokens.

    `docs` has doc_id and text.  One row per piece: doc_id, piece, start, length,
    ids_crc32 (checksum of its ids as little-endian 32-bit integers), sequence_id, offset.
    A null or empty text still has its closing token.  Repeated rows are packed each for
    itself.  An empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, vocabulary, capacity, end_id), "token-pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    plan = best_two_fit({r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()},
                        capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = (pieces.join(per_task.select("length", "task", before.alias("before")), ["length", "task"])
              .withColumn("rank", F.col("before") + F.col("nth")).drop("before", "task", "nth"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_of_length = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
        ranks = plan[:, 1] + plan[:, 0] * (1 << 44)  # lengths and ranks in one sorted key
        for part in batches:
            length, rank = (part.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = plan[np.maximum(np.searchsorted(ranks, rank + length * (1 << 44), side="right") - 1,
                                  first_of_length[length])]
            turn, slot = np.divmod(rank - row[:, 1], row[:, 2])
            yield batch(**{c: part.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")},
                        sequence_id=row[:, 3] + turn, offset=row[:, 4] + slot * length)

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the corpus's training sequences."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack(corpus_table(spark, root, "documents"), read_tokenizer(f"{folder}/byte_bpe_50k.json"))

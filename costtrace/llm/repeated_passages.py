"""Depth-limited radix sort of all suffixes: passages that occur more than once.

Every byte position starts a window of `least` bytes; a window is repeated if the same
bytes start anywhere else.  Windows are sorted into equal groups by passes of growing
depth.  A pass of depth d keys each window by one d-byte stretch of its own content (the
one with the smallest hash), so equal windows always share a group, and neighbouring
windows with the same key travel as one row.  A row that is alone in its group is done;
rows with wholly equal content are repeated; only what is still undecided goes deeper.
In the last pass the depth is the window itself, and equal groups are exactly the
repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table, map_texts, row_key
from costtrace.llm.textarrays import RollingHash, text_bytes
from costtrace.sources.sinks import materialize

RUNS = "gram long, length int, content long, key long, piece int, start int, again boolean"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbours."""
    if width == 1:
        return values
    count = len(values) - width + 1
    full = np.concatenate((values, np.full(-len(values) % width, 2**64 - 1, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(full, axis=1).ravel()
    behind = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1: width - 1 + count])


def window_runs(texts: pa.RecordBatch, depth: int, least: int) -> pa.RecordBatch | None:
    """Runs of neighbouring windows with the same key; `again` marks a key met twice inside a run."""
    raw, bounds = text_bytes(texts.column("text"))
    count = len(raw) - least + 1
    if count <= 0:
        return None
    hashes = RollingHash(raw)
    grams = hashes.windows(depth)
    key = sliding_minimum(grams, least - depth + 1)
    end = np.repeat(bounds[1:], np.diff(bounds))[:count]  # of the text each window starts in
    new = np.ones(count + 1, bool)
    new[1:-1] = (key[1:] != key[:-1]) | (end[1:] != end[:-1])
    edges = np.flatnonzero(new)
    start, stop = edges[:-1], edges[1:]
    stop = np.minimum(stop, end[start] - least + 1)  # windows end inside their text
    start, stop = start[stop > start], stop[stop > start]
    if not len(start):
        return None
    inside = np.lib.stride_tricks.sliding_window_view(grams, least - depth + 1)
    first = start + np.argmin(inside[start], axis=1)
    last = stop - 1 + least - depth - np.argmin(inside[stop - 1][:, ::-1], axis=1)
    text = np.searchsorted(bounds, start, side="right") - 1
    return batch(gram=key[start].view(np.int64), length=(stop - start).astype(np.int32),
                 content=hashes.of(start, stop - 1 + least).view(np.int64),
                 key=texts.column("key").to_numpy()[text], piece=texts.column("start").to_numpy()[text],
                 start=(start - bounds[text] + texts.column("start").to_numpy()[text]).astype(np.int32),
                 again=first != last)


def resolve(batches: Iterable[pa.RecordBatch], final: bool) -> Iterator[pa.RecordBatch]:
    """Decide runs sorted by gram, length and content: repeated, undecided or (left out) unique.

    Of equal runs one stands for all in the next pass.  Only one row is carried from batch
    to batch, so a key may have any number of runs.
    """
    held = None  # the last content's first run: its columns, and whether it was told repeated, undecided
    several = False  # whether the held run's group has other contents
    for part in batches:
        columns = {c: part.column(c).to_numpy(zero_copy_only=False) for c in part.schema.names}
        if not part.num_rows:
            continue
        told = np.zeros((2, part.num_rows), bool)
        if held:
            columns = {c: np.concatenate((held[0][c], v)) for c, v in columns.items()}
            told = np.concatenate((held[1], told), axis=1)
        gram = columns["gram"]
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new = new_gram.copy()
        for c in ("length", "content"):
            new[1:] |= columns[c][1:] != columns[c][:-1]
        kind, group = np.cumsum(new) - 1, np.cumsum(new_gram) - 1
        twice = np.bincount(kind)[kind] + told[0] > 1
        many = np.bincount(group[new])[group] > 1
        if several:
            many |= group == 0
        if final:
            repeated, undecided = twice | many | (columns["length"] > 1), np.zeros(len(gram), bool)
        else:
            repeated, undecided = twice, new & (many | columns["again"])
        for what, chosen, before in (("repeated", repeated, told[0]), ("undecided", undecided, told[1])):
            at = np.flatnonzero(chosen & ~before)
            if len(at):
                yield batch(**{c: columns[c][at] for c in ("key", "piece", "start", "length")}, what=[what] * len(at))
        last = np.flatnonzero(new)[-1]
        held = ({c: v[last: last + 1] for c, v in columns.items()}, np.array([[repeated[last]], [undecided[last]]]) | told[:, last: last + 1])
        several = bool(many[-1])


def cut_out(texts: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """(key, start, text) of the bytes that the wanted runs of windows cover.

    `piece` says which of a document's texts a run was found in, by the text's start.
    """
    lists = (wanted.groupBy("key", F.col("piece").alias("start"))
             .agg(F.collect_list(F.struct("start", "length")).alias("runs")))

    def cut(rows: pa.RecordBatch) -> pa.RecordBatch:
        raw, bounds = text_bytes(rows.column("text"))
        data, out = raw.tobytes(), []
        for key, begin, low, high, runs in zip(rows.column("key").to_pylist(), rows.column("start").to_pylist(),
                                               bounds[:-1].tolist(), bounds[1:].tolist(), rows.column("runs").to_pylist()):
            for run in runs:
                a = low + run["start"] - begin
                b = a + run["length"] - 1 + least
                if low <= a and b <= high:
                    out.append((key, run["start"], data[a:b]))
        keys, starts, pieces = zip(*out) if out else ((), (), ())
        return batch(key=pa.array(keys, pa.int64()), start=pa.array(starts, pa.int32()), text=pa.array(pieces, pa.binary()))

    return map_texts(texts.join(lists, ["key", "start"]), cut, "key long, start int, text binary")


def repeated_windows(texts: DataFrame, least: int = 200) -> DataFrame:
    """(key, start, length): runs of windows whose `least` bytes start elsewhere too.

    `texts` has key, start (0) and text as binary.
    """
    found = None
    for depth in (least // 4, least - least // 8, least):
        runs = map_texts(texts, lambda rows, d=depth: window_runs(rows, d, least), RUNS)
        decided = materialize(
            runs.repartition("gram").sortWithinPartitions("gram", "length", "content")
            .mapInArrow(lambda rows, final=depth == least: resolve(rows, final), "key long, piece int, start int, length int, what string"),
            "windows")
        repeated = decided.where("what = 'repeated'").drop("what", "piece")
        found = found.unionByName(repeated) if found else repeated
        if depth < least:
            texts = materialize(cut_out(texts, decided.where("what = 'undecided'"), least), "undecided")
    return found


def without_repeats(docs: DataFrame, least: int = 200) -> DataFrame:
    """(row, n_bytes, spans, kept, remainder): every document without its repeated passages.

    `docs` has doc_id and text; `row` holds all its columns.  spans are the maximal removed
    stretches [start, end) of the UTF-8 text, `kept` the remaining bytes, and `remainder` these as
    text, without characters of which only some bytes remain.  All occurrences go, the first included; repeated rows are occurrences of each other.  A null text counts
    as empty, and texts shorter than `least` bytes stay whole.
    """
    keyed = docs.select(row_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    texts = docs.select(row_key().alias("key"), F.lit(0).alias("start"), F.col("text").cast("binary").alias("text"))
    runs = (repeated_windows(texts.where(F.octet_length("text") >= least), least)
            .groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("runs")))

    def remove(rows: pa.RecordBatch) -> pa.RecordBatch:
        raw, bounds = text_bytes(rows.column("text"))
        covered = np.zeros(len(raw) + 1, np.int64)
        lists = rows.column("runs")
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        flat = lists.flatten()
        start = flat.field("start").to_numpy() + bounds[owner]
        np.add.at(covered, start, 1)
        np.add.at(covered, start + flat.field("length").to_numpy() - 1 + least, -1)
        gone = np.cumsum(covered)[:-1] > 0
        data, spans, kept = raw.tobytes(), [], []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            edges = np.flatnonzero(np.diff(gone[low:high], prepend=False, append=False)).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            stays = zip([0, *edges[1::2]], [*edges[::2], high - low])
            kept.append(b"".join(data[low + a: low + b] for a, b in stays))
        return batch(row=rows.column("row"), n_bytes=np.diff(bounds),
                     spans=pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     kept=pa.array(kept, pa.binary()),
                     remainder=pa.array([k.decode(errors="ignore") for k in kept], pa.string()))

    joined = keyed.join(runs, "key", "left").select("row", F.col("row.text").alias("text"), "runs")
    return map_texts(joined, remove, f"row {keyed.schema['row'].dataType.simpleString()}, n_bytes long, "
                                     "spans array<struct<start: long, end: long>>, kept binary, remainder string")


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere in the corpus, and a checksum of the rest."""
    done = without_repeats(corpus_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
    return done.select("row.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))

"""Byte-level BPE over a corpus: each distinct word is encoded once, wherever it occurs.

Texts are dealt into blocks.  Each block sends its distinct pre-tokens to the tasks that
own them by hash; these encode every distinct pre-token once for all blocks and send the
ids back, and the block puts them at the pre-tokens' positions.  Words travel packed, one
row per block and owner, so a frequent word costs a few bytes a block, and the shuffle
grows with the vocabulary in use rather than with the number of tokens.

Decoding joins the ids with the vocabulary's table of token bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table
from costtrace.llm.pretokens import Pieces, Vocabulary, assemble, read_ranks
from costtrace.llm.textarrays import slices, text_bytes

#: What a row of the block table holds: a block's words for one owner, or their ids, or its texts.
WORDS, IDS, TEXTS = 0, 1, 2
PACKED = "block long, kind int, owner int, content binary"


def _packed(columns: dict[str, pa.Array]) -> bytes:
    """Columns as a compressed Arrow stream."""
    rows, sink = pa.record_batch(list(columns.values()), names=list(columns)), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(content: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(content) as rows:
        return rows.read_next_batch()


def _rows(found: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    block, kind, owner, content = zip(*found)
    return batch(block=pa.array(block, pa.int64()), kind=pa.array(kind, pa.int32()), owner=pa.array(owner, pa.int32()),
                 content=pa.array(content, pa.binary()))


def _by_owner(hashes: np.ndarray, owners: int) -> np.ndarray:
    """Order of a block's distinct words: by owner, then hash."""
    return np.lexsort((hashes, hashes % np.uint64(owners)))


def deal_blocks(rows: DataFrame, owners: int, kind: int, block_bytes: int = 8 << 20) -> DataFrame:
    """Blocks of about `block_bytes` of text: their TEXTS, or their distinct WORDS by owner.

    A block is named by its content, so that both kinds find each other again.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[int, bytes] = {}
        texts, name, size = [], hashlib.blake2b(digest_size=8), 0

        def close() -> pa.RecordBatch:
            block = int.from_bytes(name.digest(), "little", signed=True)
            if kind == TEXTS:
                return _rows([(block, TEXTS, 0, t) for t in texts])
            hashes = np.fromiter(words, np.uint64, len(words))
            order = _by_owner(hashes, owners)
            owner, spelled = (hashes[order] % np.uint64(owners)).astype(np.int64), list(words.values())
            edges = np.searchsorted(owner, np.arange(owners + 1))
            return _rows([(block, WORDS, i, _packed({"word": pa.array([spelled[j] for j in order[a:b].tolist()], pa.binary())}))
                          for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a])

        for part in slices(batches, "text", 1 << 20):
            data = text_bytes(part.column("text"))[0].tobytes()
            name.update(data)
            if kind == TEXTS:
                texts.append(_packed({"row": part.column("row")}))
            else:
                pieces = Pieces(part.column("text"))
                value, sample, _ = pieces.distinct()
                new = np.array([i for i, h in enumerate(value.tolist()) if h not in words], np.int64)
                for h, a, b in zip(value[new].tolist(), pieces.start[sample[new]].tolist(), pieces.end[sample[new]].tolist()):
                    words[h] = data[a:b]
            size += len(data)
            if size >= block_bytes:
                if texts or words:
                    yield close()
                words, texts, name, size = {}, [], hashlib.blake2b(digest_size=8), 0
        if texts or words:
            yield close()

    return rows.mapInArrow(run, PACKED)


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The ids of each block's words; an owner encodes a word that many blocks have once."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = vocabulary.encoder(), {}
        for part in batches:
            for block, owner, content in zip(*(part.column(c).to_pylist() for c in ("block", "owner", "content"))):
                ids = []
                if len(known) > encoder.most:
                    known.clear()
                for word in _unpacked(content).column("word").to_pylist():
                    found = known.get(word)
                    if found is None:
                        found = known[word] = encoder.encode(word)
                    ids.append(found)
                yield _rows([(block, IDS, owner, _packed({"ids": pa.array(ids, pa.binary())}))])

    return words.mapInArrow(run, PACKED)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(row, ids): each document's token ids as little-endian 32-bit integers.

    `docs` has text; `row` holds all its columns.  Texts are split by the vocabulary's pattern
    and have no special tokens.  A null or empty text has no ids; repeated rows are encoded alike.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    ids = encode_words(deal_blocks(rows, owners, WORDS).repartition(owners, "owner"), vocabulary)
    together = (deal_blocks(rows, owners, TEXTS).unionByName(ids)
                .repartition("block").sortWithinPartitions("block", "kind", "owner"))

    def pieces_of(text: bytes) -> Pieces:
        return Pieces(_unpacked(text).column("row").field("text"))

    def reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, spelled, texts, heard = None, [], [], set()

        def finish() -> Iterator[pa.RecordBatch]:
            """Number the block's words as its owners got them, and lay their ids at their places.

            If a lost executor had the input read again in another order, a block can be without
            its words' ids; it then encodes its own distinct words.
            """
            split = [(p.hash, p.first) for p in map(pieces_of, texts)]
            hashes = np.unique(np.concatenate([h for h, _ in split]))
            order = _by_owner(hashes, owners)
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            if len(spelled) != len(hashes):
                words = {h: p.raw[a:b].tobytes() for p in map(pieces_of, texts) for h, a, b in zip(p.hash.tolist(), p.start, p.end)}
                spelled[:] = [vocabulary.encoder().encode(words[h]) for h in hashes[order].tolist()]
            for text, (found, first) in zip(texts, split):
                flat, bounds = assemble(spelled, number[np.searchsorted(hashes, found)], first)
                data, bounds = flat.astype("<u4").tobytes(), (4 * bounds).tolist()
                yield batch(row=_unpacked(text).column("row"),
                            ids=pa.array([data[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()))

        for part in batches:
            for own, kind, owner, content in zip(*(part.column(c).to_pylist() for c in ("block", "kind", "owner", "content"))):
                if own != block:
                    if texts:
                        yield from finish()
                    block, spelled, texts, heard = own, [], [], set()
                if kind == IDS:  # equal blocks share a name, so an owner may answer twice
                    if owner not in heard:
                        spelled += _unpacked(content).column("ids").to_pylist()
                        heard.add(owner)
                else:
                    texts.append(content)
        if texts:
            yield from finish()

    return together.mapInArrow(reassemble, f"row {rows.schema['row'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(row, ids, decoded): the bytes that each document's ids stand for; null ids give none."""
    size = max(vocabulary.ranks.values()) + 1
    tokens = [b""] * size
    for token, i in vocabulary.ranks.items():
        tokens[i] = token
    length = np.fromiter(map(len, tokens), np.int64, size)
    begin, table = np.cumsum(length) - length, np.frombuffer(b"".join(tokens), np.uint8)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids", 1 << 20):
            texts = []
            for ids in part.column("ids").to_pylist():
                own = np.frombuffer(ids or b"", "<u4")
                count = length[own]
                ends = np.cumsum(count)
                texts.append(table[np.repeat(begin[own] - ends + count, count) + np.arange(count.sum())].tobytes())
            yield batch(row=part.column("row"), ids=part.column("ids"), decoded=pa.array(texts, pa.binary()))

    return encoded.mapInArrow(run, f"row {encoded.schema['row'].dataType.simpleString()}, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of the text they decode to."""
    vocabulary = read_ranks(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    done = decode(encode(corpus_table(spark, root, "documents").select("doc_id", "text"), vocabulary), vocabulary)
    return done.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

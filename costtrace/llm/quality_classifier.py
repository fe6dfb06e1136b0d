"""Quality classifier: labelled neighbours in a latent-semantic space vote.

Byte trigrams are weighted by how few documents hold them, and a truncated singular value
decomposition of a bounded sample of labelled documents gives the latent space.  The
sample's vectors go to every task, where the cosine with each of them is computed exactly,
block by block, for every document; the most similar neighbours vote by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table, map_texts
from costtrace.llm.language_id import held_out
from costtrace.llm.textarrays import Words, mix

REPEATS = 8


@dataclass(frozen=True)
class Neighbours:
    """Labelled vectors and what is needed to bring a text into their space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    k: int
    prior: float


def term_counts(column: pa.Array, slots: int) -> np.ndarray:
    """How often each text has the terms of each slot: byte trigrams, case and marks included.

    The last slots are terms for repetition: words that stand 1 to 8 words before, too.
    """
    words, trigrams = Words(column), slots - REPEATS
    raw, n = words.raw, len(words.count)
    wide = np.concatenate((raw, np.full(2, 32, np.uint8))).astype(np.uint64)
    slot = mix((wide[:-2] * np.uint64(256) + wide[1:-1]) * np.uint64(256) + wide[2:]) % np.uint64(trigrams)
    text = np.repeat(np.arange(n), np.diff(words.bounds))
    counts = np.bincount(text * slots + slot.astype(np.int64), minlength=n * slots).reshape(n, slots)
    for back in range(1, REPEATS + 1):
        same = (words.hash[back:] == words.hash[:-back]) & (words.doc[back:] == words.doc[:-back])
        counts[:, trigrams + back - 1] = np.bincount(words.doc[back:][same], minlength=n)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows**2).sum(axis=1, keepdims=True)), 1e-12)


def project(counts: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return _unit(_unit(np.log1p(counts).astype(np.float32) * weights) @ axes)


def learn_neighbours(docs: DataFrame, labelled: DataFrame, sample_rows: int = 4000, slots: int = 2048,
                     dimensions: int = 48, k: int = 25) -> Neighbours | None:
    """Fit the space and its labelled vectors.

    Document frequencies come from all of `docs` (text); the space and the neighbours from at
    most `sample_rows` rows of `labelled` (doc_id, text, label 0 or 1), half of each label where
    there are enough.  None if no row has a label.
    """
    def holding(texts: pa.RecordBatch) -> pa.RecordBatch:
        held = (term_counts(texts.column("text"), slots) > 0).sum(axis=0)
        return batch(slot=np.arange(slots + 1, dtype=np.int32), n=np.append(held, texts.num_rows))

    frequency = np.zeros(slots + 1)
    for r in map_texts(docs.select("text"), holding, "slot int, n long", 1 << 20).groupBy("slot").agg(F.sum("n").alias("n")).collect():
        frequency[r.slot] = r.n
    weights = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.1).astype(np.float32)

    labelled = labelled.where("label is not null").select("doc_id", "label", F.xxhash64("doc_id").alias("turn"))
    total = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not total:
        return None
    prior = total.get(1, 0) / sum(total.values())
    chosen = [labelled.where(F.col("label") == label).orderBy("turn", "doc_id").limit(sample_rows // 2) for label in (0, 1)]
    picked = chosen[0].unionByName(chosen[1]).select("doc_id", "label")

    def counted(texts: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.minimum(term_counts(texts.column("text"), slots), 65535).astype("<u2")
        return batch(label=texts.column("label"), counts=pa.array([r.tobytes() for r in rows], pa.binary()))

    sample = (map_texts(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), counted, "label int, counts binary", 1 << 20)
              .orderBy("label", "counts").toArrow())
    counts = np.frombuffer(b"".join(sample.column("counts").to_pylist()), "<u2").reshape(-1, slots)
    terms = _unit(np.log1p(counts).astype(np.float32) * weights)
    _, basis = np.linalg.eigh(terms.T @ terms)
    axes = np.ascontiguousarray(basis[:, ::-1][:, :dimensions])
    return Neighbours(weights, axes, project(counts, weights, axes), sample.column("label").to_numpy().astype(float), k, prior)


def score_quality(docs: DataFrame, known: Neighbours | None) -> DataFrame:
    """(row, score): the chance from 0 to 1 that a document is good; `row` holds all columns of `docs`.

    The neighbours' votes are rescaled to the share of good documents among all labels.  A null
    or empty text resembles nothing and gets that share, or 0.5 if there are no labels at all.
    """
    def score(texts: pa.RecordBatch) -> pa.RecordBatch:
        if known is None:
            return batch(row=texts.column("row"), score=np.full(texts.num_rows, 0.5))
        counts = term_counts(texts.column("text"), known.weights.shape[0])
        vectors, votes = project(counts, known.weights, known.axes), []
        k, balance = min(known.k, len(known.labels)), np.clip(known.labels.mean(), 0.01, 0.99)
        for begin in range(0, len(vectors), 256):
            cosine = vectors[begin: begin + 256] @ known.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-9)**8
            votes.append(((weight * known.labels[near]).sum(axis=1) + 1e-6 * balance) / (weight.sum(axis=1) + 1e-6))
        vote, prior = np.concatenate(votes), np.clip(known.prior, 0.01, 0.99)
        good, bad = vote * prior / balance, (1 - vote) * (1 - prior) / (1 - balance)
        return batch(row=texts.column("row"), score=np.where(counts.any(axis=1), good / np.maximum(good + bad, 1e-12), known.prior))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    return map_texts(rows, score, f"row {rows.schema['row'].dataType.simpleString()}, score double", 1 << 20)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is, learnt from two thirds of the labels."""
    docs = corpus_table(spark, root, "documents")
    labels = corpus_table(spark, root, "labels").select("doc_id", F.col("quality").cast("int").alias("label")).where(~held_out())
    known = learn_neighbours(docs, labels)
    return (score_quality(docs.select("doc_id", "text"), known)
            .select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))

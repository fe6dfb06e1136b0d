"""Language identification of mixed-language text.

A word's letters lie in the ranges of one script, which leaves few languages to choose
from.  Among these, each word is scored by its letter trigrams, and the Viterbi algorithm
finds the likeliest sequence of languages, where every switch costs a penalty.  The
result is a labelling of spans; the language with the most letters names the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table, map_texts
from costtrace.llm.pretokens import LETTER, character_kinds
from costtrace.llm.textarrays import Words, mix, per_text, text_bytes

#: Upper ends of UTF-8 lead bytes and the script group that starts there: Latin, Greek, Cyrillic,
#: Hebrew to Thaana, Indic to Georgian, symbols, kana and ideographs, Hangul and beyond.
SCRIPT_STARTS = np.array([0x00, 0xCD, 0xD0, 0xD6, 0xE0, 0xE2, 0xE3, 0xEA], np.uint8)
N_SCRIPTS = len(SCRIPT_STARTS)
SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), side="right") - 1

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
IS_LETTER = np.zeros(256, bool)
IS_LETTER[97:123] = IS_LETTER[65:91] = IS_LETTER[0xC3:0xF5] = True
IS_LETTER[0xE2] = False  # punctuation and symbols


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of trigram slots per language, and the languages each script allows."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray
    switch: float


def letter_bytes(raw: np.ndarray) -> np.ndarray:
    """Which bytes of whole texts belong to letters; marks, symbols and emoji are none."""
    code = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    return (character_kinds()[code] == LETTER)[np.cumsum((raw & 0xC0) != 0x80) - 1]


def folded_trigrams(raw: np.ndarray, slots: int) -> np.ndarray:
    """Slot of the three bytes around every position, in lower case."""
    low = FOLD[raw].astype(np.uint64)
    around = np.concatenate((np.full(1, 32, np.uint64), low, np.full(1, 32, np.uint64)))
    return (mix((around[:-2] * np.uint64(256) + low) * np.uint64(256) + around[2:]) % np.uint64(slots)).astype(np.int64)


def learn_languages(docs: DataFrame, slots: int = 1 << 14, switch: float = 12.0, lean: float = 1000) -> LanguageModel:
    """Count trigrams and scripts per language over all rows of `docs` (text, lang).

    Rows without text or lang teach nothing; repeated rows count each time.  Every language with a letter is
    learnt.  One with few letters leans on all languages together, which count like `lean` letters of its
    own.  `switch` is the price of changing language between two words, in units of log probability.
    """
    def count(texts: pa.RecordBatch) -> pa.RecordBatch:
        coded = texts.column("lang").dictionary_encode()
        names, lang = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        raw, bounds = text_bytes(texts.column("text"))
        of = np.repeat(lang, np.diff(bounds))
        letters = np.flatnonzero(letter_bytes(raw))
        size = slots + N_SCRIPTS
        n = np.bincount(of[letters] * size + folded_trigrams(raw, slots)[letters], minlength=len(names) * size)
        n += np.bincount(of[letters] * size + slots + SCRIPT[raw[letters]], minlength=len(names) * size)
        at = np.flatnonzero(n)
        return batch(lang=pa.array(np.array(names, object)[at // size], pa.string()), slot=(at % size).astype(np.int32), n=n[at])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    sums = map_texts(known, count, "lang string, slot int, n long", 8 << 20).groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = (sums.groupBy("lang").agg(F.sum(F.when(F.col("slot") >= slots, F.col("n"))).alias("letters"),
                                      F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("n"))
             .where(F.col("letters") > 0).orderBy("lang").collect())
    counts = np.zeros((len(found), slots + N_SCRIPTS))
    for i, r in enumerate(found):
        counts[i, list(r.n)] = list(r.n.values())
    together = counts[:, :slots].sum(axis=0) + 0.5
    smooth = counts[:, :slots] + lean * together / together.sum()
    script = counts[:, slots:] / np.maximum(counts[:, slots:].sum(axis=1, keepdims=True), 1)
    return LanguageModel([r.lang for r in found], np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32).T.copy(),
                         script >= 0.01, switch)


def viterbi(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """The best language of every word; all texts of a batch advance together, word by word."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    alive = np.searchsorted(-count, -np.arange(1, (count[0] if len(count) else 0) + 1), side="right")
    stay = np.zeros(scores.shape, bool)
    leap = np.zeros(len(scores), np.int16)
    total = np.zeros((len(count), scores.shape[1]), scores.dtype)
    for step, n in enumerate(alive.tolist()):
        at, now = begin[:n] + step, total[:n]
        best = now.argmax(axis=1)
        top = now[np.arange(n), best][:, None] - switch
        kept = now >= top
        stay[at], leap[at] = kept, best
        total[:n] = np.where(kept, now, top) - top + scores[at]  # differences only, so nothing overflows
    path, current = np.zeros(len(scores), np.int16), total.argmax(axis=1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        last = count[:n] - 1 == step
        now = np.where(last, total[:n].argmax(axis=1), current[:n])
        at = begin[:n] + step
        path[at] = now
        current[:n] = np.where(stay[at, now], now, leap[at])
    return path


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(row, language, score, spans) of every document; `docs` has text, `row` holds all its columns.

    spans are stretches of words in one language: lang and the number of words.  score is the
    share of letters in the document's language.  A text that is null or has no letter is `und`
    with score 0 and no spans, as is every text if no language was learnt.
    """
    span_type = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
    languages = np.array([*model.languages, "und"], object)

    def label(texts: pa.RecordBatch) -> pa.RecordBatch:
        words, size = Words(texts.column("text")), len(model.languages)
        n = len(words.count)
        letter = letter_bytes(words.raw)
        before = np.concatenate(([0], np.cumsum(letter)))
        letters = before[words.end] - before[words.start]
        scores = np.zeros((len(words.hash), size), np.float32)
        if size and len(words.hash):
            slots = folded_trigrams(words.raw, len(model.trigrams))
            each = np.where(letter[:, None], model.trigrams[slots], 0)
            scores = np.add.reduceat(each, words.start, axis=0)  # nothing between words counts
            leads = np.maximum.reduceat(np.where(letter, words.raw, 0), words.start)
            allowed = model.scripts.T[SCRIPT[leads]]
            scores[~allowed & allowed.any(axis=1)[:, None]] -= 1000
        path = viterbi(scores, words.first, model.switch) if size else np.zeros(len(words.hash), np.int16)
        weight = np.bincount(words.doc * (size + 1) + path, letters, n * (size + 1)).reshape(n, size + 1)
        total = weight.sum(axis=1)
        spoken = per_text(letter, words.bounds) > 0
        named = np.where(spoken & (size > 0), weight[:, :max(size, 1)].argmax(axis=1), size)
        score = np.where(named < size, weight.max(axis=1) / np.maximum(total, 1), 0.0)
        change = np.ones(len(path), bool)
        change[1:] = (path[1:] != path[:-1]) | (words.doc[1:] != words.doc[:-1])
        start = np.flatnonzero(change)
        keep = named[words.doc[start]] < size
        runs = pa.StructArray.from_arrays([pa.array(languages[path[start[keep]]], pa.string()),
                                           pa.array(np.diff(np.append(start, len(path)))[keep])], ["lang", "words"])
        offsets = np.searchsorted(words.doc[start[keep]], np.arange(n + 1)).astype(np.int32)
        return batch(row=texts.column("row"), language=pa.array(languages[named], pa.string()), score=score,
                     spans=pa.ListArray.from_arrays(pa.array(offsets), runs).cast(span_type))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    return map_texts(rows, label, f"row {rows.schema['row'].dataType.simpleString()}, language string, score double, "
                                  "spans array<struct<lang: string, words: long>>", 4 << 20)


def held_out(identity: str = "doc_id") -> Column:
    """True for the third of the documents that models don't learn from."""
    return F.coalesce(F.crc32(F.col(identity).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the corpus's labels."""
    docs = corpus_table(spark, root, "documents")
    model = learn_languages(docs.where(~held_out()))
    return (label_languages(docs.select("doc_id", "text"), model)
            .select("row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("language").alias("lang_pred"), "score"))

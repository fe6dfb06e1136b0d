"""Quality rules: counts of words, symbols and repeats, and distance from real language.

Two histograms of every document are compared with references measured over
the whole corpus, one pair per language: the shares of character classes, and
the shares of the language's common words.  The Jensen-Shannon distance to the
nearest reference tells prose from shouting, symbol noise and word salad.
Documents in a language without a reference are judged by the counts alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table, map_texts, whole_row
from costtrace.llm.language_id import IS_LETTER, N_SCRIPTS, SCRIPT
from costtrace.llm.textarrays import IS_SPACE, Words, mix, per_text, stretches

SYMBOLS = b"#*$%&|<>"

#: Class of each byte: 0 lower case, 1 upper case, 2 digit, 3 white space, 4 usual
#: punctuation, 5 other ASCII characters, 6 first byte of a character beyond ASCII;
#: 7 the further bytes of such a character, which count nowhere.
CHARACTER_CLASS = np.full(256, 5, np.uint8)
CHARACTER_CLASS[97:123], CHARACTER_CLASS[65:91], CHARACTER_CLASS[48:58] = 0, 1, 2
CHARACTER_CLASS[IS_SPACE] = 3
CHARACTER_CLASS[list(b".,;:'\"-?()")] = 4
CHARACTER_CLASS[128:192], CHARACTER_CLASS[192:] = 7, 6
N_CLASSES = 7


@dataclass(frozen=True)
class Limits:
    """When a document fails.

    min_words: documents with fewer words fail outright.
    max_repeated_percent: largest share of words inside repeated 3-word windows.
    common_share: share of a language's words from which a word counts as common.
    min_reference_words: a language needs as many words to serve as reference.
    script_share: share of a language's letters from which a script counts as its own.
    max_class_distance, max_word_distance: largest Jensen-Shannon distances (0 to 1).
    min_characters, min_histogram_words: shorter documents have histograms too
    coarse to judge, so the distances don't reject them.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    common_share: float = 0.002
    min_reference_words: int = 2_000
    script_share: float = 0.1
    max_class_distance: float = 0.27
    max_word_distance: float = 0.45
    min_characters: int = 200
    min_histogram_words: int = 50


def class_counts(words: Words) -> np.ndarray:
    """Characters of each class per text."""
    n = len(words.count)
    text = np.repeat(np.arange(n), np.diff(words.bounds))
    return np.bincount(text * 8 + CHARACTER_CLASS[words.raw], minlength=8 * n).reshape(n, 8)[:, :N_CLASSES]


def script_counts(words: Words) -> np.ndarray:
    """Letters of each script per text."""
    n, letter = len(words.count), IS_LETTER[words.raw]
    text = np.repeat(np.arange(n), np.diff(words.bounds))[letter]
    return np.bincount(text * N_SCRIPTS + SCRIPT[words.raw[letter]], minlength=N_SCRIPTS * n).reshape(n, N_SCRIPTS)


def _by_language(texts: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    coded = texts.column("lang").dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)


def language_references(docs: DataFrame, limits: Limits = Limits()) -> dict[str, dict]:
    """{language: class shares, scripts, common words' hashes and their shares} over all documents.

    `docs` has text and lang.  A first pass finds the words that may be common: each
    slice reports the words with half the share asked for, so a common word is missed
    only where it is rare, and at most 2 / common_share words a language can reach
    half the share in the sum.  A second pass counts exactly those words.
    """
    docs = docs.where("lang is not null and text is not null").select("text", "lang")
    half = limits.common_share / 2

    def frequent(texts: pa.RecordBatch) -> pa.RecordBatch:
        words, (names, lang) = Words(texts.column("text")), _by_language(texts)
        found = []
        for i, name in enumerate(names):
            own = words.hash[lang[words.doc] == i]
            value, count = np.unique(own, return_counts=True)
            often = count >= half * len(own)
            found.append((name, value[often].view(np.int64), count[often], len(own)))
        return batch(lang=pa.array([f[0] for f in found for _ in range(len(f[1]) + 1)], pa.string()),
                     word=pa.array([w for f in found for w in (None, *f[1].tolist())], pa.int64()),
                     n=pa.array([c for f in found for c in (f[3], *f[2].tolist())], pa.int64()))

    sums = (map_texts(docs, frequent, "lang string, word long, n long", 1 << 20)
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = {r.lang: r.n for r in sums.where("word is null").collect()
              if r.n >= limits.min_reference_words}
    if not totals:
        return {}
    least = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, half * n)])
    candidates = {k: [] for k in totals}
    for r in sums.where(F.col("word").isNotNull() & F.col("lang").isin(list(totals))
                        & (F.col("n") >= least[F.col("lang")])).collect():
        candidates[r.lang].append(r.word)
    common = {k: np.sort(np.array(v, np.int64).view(np.uint64)) for k, v in candidates.items()}

    def exact(texts: pa.RecordBatch) -> pa.RecordBatch:
        words, (names, lang) = Words(texts.column("text")), _by_language(texts)
        classes = np.hstack((class_counts(words), script_counts(words)))
        out = []
        for i, name in enumerate(names):
            if name in common:
                own = words.hash[lang[words.doc] == i]
                counts = _positions(common[name], own)
                out += [(name, k, int(c)) for k, c in enumerate(
                    [*classes[lang == i].sum(axis=0), *np.bincount(counts, minlength=len(common[name]))[: len(common[name])]])]
        return batch(lang=pa.array([o[0] for o in out], pa.string()), slot=pa.array([o[1] for o in out], pa.int32()),
                     n=pa.array([o[2] for o in out], pa.int64()))

    counted = {k: np.zeros(N_CLASSES + N_SCRIPTS + len(v)) for k, v in common.items()}
    for r in (map_texts(docs, exact, "lang string, slot int, n long", 1 << 20)
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).collect()):
        counted[r.lang][r.slot] = r.n
    references = {}
    for k, v in sorted(counted.items()):
        classes, scripts, counts = np.split(v, (N_CLASSES, N_CLASSES + N_SCRIPTS))
        share = counts / totals[k]
        often = share >= limits.common_share
        references[k] = {"classes": classes / classes.sum(), "words": common[k][often],
                         "scripts": scripts >= limits.script_share * max(scripts.sum(), 1),
                         "shares": np.append(share[often], max(0.0, 1 - share[often].sum()))}
    return references


def _positions(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted array `known`; len(known) where it is absent."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    return np.where(known[at] == values, at, len(known))


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (root of the divergence in bits, 0 to 1) of each row of p from q."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    line, end = stretches(words.raw != 10, words.bounds)
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, line)
    line, end = line[has_word], end[has_word]
    text = np.searchsorted(words.bounds, line, side="right") - 1
    key = mix(words.rolling.of(line, end) + text.astype(np.uint64))
    _, first = np.unique(key, return_index=True)
    n = len(words.count)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Per text, the words in windows of `width` words that the text has twice or more."""
    first, h = words.shingles(width)
    order = np.argsort(mix(h + words.doc[first].astype(np.uint64)), kind="stable")
    h, where = h[order], first[order]
    same = (h[1:] == h[:-1]) & (words.doc[where[1:]] == words.doc[where[:-1]]) if len(h) else np.zeros(0, bool)
    again = np.zeros(len(h), bool)
    again[1:] |= same
    again[:-1] |= same
    covered = np.zeros(len(words.hash), bool)
    for i in range(width):
        covered[where[again] + i] = True
    return per_text(covered, words.first)


def judge(docs: DataFrame, references: dict[str, dict], limits: Limits = Limits()) -> DataFrame:
    """(row, the counts, distances and verdicts) of every document.

    `row` holds the input's columns.  A null text counts as empty, and a document
    without words fails.  Repeated rows are judged alike, each for itself.  `docs` may
    have lang.  The distances are null and only the counts decide in documents too short
    for a histogram, in those whose lang has no reference, and in those without lang whose
    letters are of a script that no reference has.
    """
    scripts = np.logical_or.reduce([r["scripts"] for r in references.values()] or [np.zeros(N_SCRIPTS, bool)])
    languages = pa.array(list(references), pa.string())

    def work(texts: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(texts.column("text"))
        n = words.count
        raw_class = np.isin(np.arange(256), list(SYMBOLS))
        characters = (words.raw & 0xC0) != 0x80
        repeated = repeated_words(words)
        failed = (n < limits.min_words) | (100 * repeated > limits.max_repeated_percent * n)
        classes = class_counts(words)
        length = classes.sum(axis=1)
        best = np.full((3, len(n)), np.inf)  # their sum, class and word distance
        for known in references.values():
            by_class = jensen_shannon(classes / np.maximum(length, 1)[:, None], known["classes"])
            bins = len(known["words"]) + 1
            counts = np.bincount(words.doc * bins + _positions(known["words"], words.hash),
                                 minlength=bins * len(n)).reshape(len(n), bins)
            by_word = jensen_shannon(counts / np.maximum(n, 1)[:, None], known["shares"])
            both = np.stack((by_class + by_word, by_class, by_word))
            best = np.where(both[0] < best[0], both, best)
        judged = np.isfinite(best[0]) & (length >= limits.min_characters) & (n >= limits.min_histogram_words)
        letters, lang = script_counts(words), texts.column("lang")
        known_script = scripts[letters.argmax(axis=1)] | (letters.sum(axis=1) == 0)
        judged &= np.where(lang.is_null(), known_script, pc.is_in(lang, value_set=languages))
        far = judged & ((best[1] > limits.max_class_distance) | (best[2] > limits.max_word_distance))
        return batch(row=texts.column("row"), n_words=n,
                     word_chars=per_text(characters & ~IS_SPACE[words.raw], words.bounds),
                     n_symbols=per_text(raw_class[words.raw], words.bounds),
                     n_dup_lines=repeated_lines(words), n_repeat_words=repeated,
                     base_failed=failed, kept=~failed & ~far,
                     class_distance=pa.array(best[1], mask=~judged), word_distance=pa.array(best[2], mask=~judged))

    rows = whole_row(docs)
    lang = F.col("row.lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return map_texts(rows.withColumn("lang", lang), work, f"row {rows.schema['row'].dataType.simpleString()}, n_words long, word_chars long, "
                                 "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
                                 "kept boolean, class_distance double, word_distance double")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of the corpus read like prose, with the counts behind each verdict."""
    docs = corpus_table(spark, root, "documents")
    judged = judge(docs.select("doc_id", "text", "lang"), language_references(docs))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])

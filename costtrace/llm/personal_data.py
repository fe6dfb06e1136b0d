"""Personal data: certain patterns, plus likely spans that weak labelers agree on.

Spans that match the strict patterns (email, ip, card, phone) always count.  Looser
candidates, such as phone numbers without a country code, written-out email addresses
and access tokens, are put to labelers: the format, a gazetteer of known names and
prefixes, the words before the span, and its shape.  Nobody has labelled the corpus, so
expectation-maximisation estimates from the labelers' agreement over all documents how far
each can be trusted, and its posteriors train a logistic classifier that decides the spans.

Every feature has a few values only.  The corpus is therefore summed up as a count per
combination of features, a table whose size doesn't grow with the corpus.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table, map_texts

KINDS = ["email", "ip", "card", "phone", "secret"]
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits does, so later starts needn't be tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms, only ever accepted by the classifier.
LOOSE = {
    "email": re.compile(r"\b[A-Za-z0-9][A-Za-z0-9._-]{0,63} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}"
                        r" ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z]{2,10}\b"),
    "phone": re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9.-])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}(?![A-Za-z0-9_/+-])"),
}
#: The usual form of generated keys: long hexadecimal numbers.
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}")
#: Endings of mail domains, and prefixes that issuers give their access tokens.
KNOWN = {
    "email": re.compile(r"(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$", re.I),
    "phone": re.compile(r"^\(?(?:[2-9][0-8][0-9]|0[1-9][0-9]{0,2})\)?[ .-]"),
    "secret": re.compile(r"^(?:sk|pk|rk|ghp|gho|glpat|xox[abp]|AKIA|AIza|eyJ)"),
}
#: Words that announce the kind within the characters before it, and words that speak of something else.
ANNOUNCES = {
    "email": re.compile(r"e-?mail|contact|write|@", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|from|by", re.I),
    "card": re.compile(r"card|visa|credit|payment|carte|karte|tarjeta", re.I),
    "phone": re.compile(r"tel|phone|call|fax|mobile|telefon|m[oó]vil", re.I),
    "secret": re.compile(r"token|secret|passw|api|key|bearer|auth", re.I),
}
DENIES = re.compile(r"isbn|version|order|invoice|page|serial|commit|sha|md5|checksum|figure", re.I)


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    features: int  # the combination of votes, or -1 for a certain span


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right: every @ with a domain behind it and a name before it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
            free = match.end()
        at = text.find("@", match.end() if match else at + 1)
    return found


def certain_spans(text: str) -> list[Span]:
    """Matches of the strict patterns; a match that fails its test is dropped, not retried."""
    found = [Span(a, 0, b, -1) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(m.start(), 1, m.end(), -1))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(m.start(), 2, m.end(), -1))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(Span(m.start(), 3, m.end(), -1))
    return found


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> int:
    """The labelers' votes (0 against, 1 none, 2 for) as one number in base 3, then the kind."""
    span, before = text[start:end], text[max(0, start - 30):start]
    size = sum(c.isdigit() for c in span) if kind in ("card", "phone", "ip") else len(span)
    usual = {"email": (6, 60), "ip": (4, 12), "card": (13, 19), "phone": (9, 12), "secret": (32, 128)}[kind]
    ballots = (
        2 if strict else 1,
        2 if kind in KNOWN and KNOWN[kind].search(span) else 1,
        2 if ANNOUNCES[kind].search(before) else 0 if DENIES.search(before) else 1,
        2 if usual[0] <= size <= usual[1] else 0,
    )
    code = KINDS.index(kind)
    for ballot in ballots:
        code = code * 3 + ballot
    return code


N_LABELERS = 4


def unpack(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(kind, votes per labeler) of the numbers that `votes` gives."""
    ballots = np.stack([codes // 3**(N_LABELERS - 1 - i) % 3 for i in range(N_LABELERS)], axis=1)
    return codes // 3**N_LABELERS, ballots


def likely_spans(text: str, certain: list[Span]) -> list[Span]:
    """Looser candidates that no certain span overlaps, with their votes."""
    found = []
    for kind, pattern in LOOSE.items():
        for m in pattern.finditer(text):
            if not any(s.start < m.end() and m.start() < s.end for s in certain):
                strict = kind == "secret" and HEXADECIMAL.fullmatch(m[0]) is not None
                found.append(Span(m.start(), KINDS.index(kind), m.end(), votes(text, kind, m.start(), m.end(), strict)))
    return found


def all_candidates(text: str | None) -> tuple[list[Span], list[Span]]:
    """(certain, likely) spans of a text; a null text has none."""
    if not text or not re.search(r"[0-9@]| dot |dot[\])]", text):
        return [], []
    certain = certain_spans(text)
    return certain, likely_spans(text, certain)


def trust_labelers(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """P(personal data) of each combination of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth; the start is their majority.
    """
    kind, ballots = unpack(codes)
    belief = np.clip(0.5 + 0.2 * (ballots - 1).sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        score = np.zeros((2, len(codes)))
        for truth, weight in enumerate((counts * (1 - belief), counts * belief)):
            prior = np.bincount(kind, weight, len(KINDS)) + 1
            score[truth] = np.log(prior / (np.bincount(kind, counts, len(KINDS)) + 2))[kind]
            for labeler in ballots.T:
                seen = np.bincount(labeler, weight, 3) + [0.5 + (not truth), 1, 0.5 + truth]
                score[truth] += np.log(seen / seen.sum())[labeler]
        belief = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return belief


def train_classifier(codes: np.ndarray, counts: np.ndarray, belief: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic weights on kind and votes, fitted to the beliefs."""
    x, share = features(codes), counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 2 * (x.T @ (share * (p - belief)) + 1e-4 * weights)
    return weights


def features(codes: np.ndarray) -> np.ndarray:
    kind, ballots = unpack(codes)
    return np.hstack((np.eye(len(KINDS))[kind], ballots - 1.0))


def learn_accepted(docs: DataFrame) -> frozenset[int]:
    """The combinations of votes that the classifier takes for personal data, learnt from all documents."""
    def tally(texts: pa.RecordBatch) -> pa.RecordBatch:
        codes = []
        for text in texts.column("text").to_pylist():
            certain, likely = all_candidates(text)
            codes += [s.features for s in likely]
            codes += [votes(text, KINDS[s.kind], s.start, s.end, True) for s in certain]
        code, n = np.unique(np.array(codes, np.int64), return_counts=True)
        return batch(code=code, n=n)

    rows = (map_texts(docs.select("text"), tally, "code long, n long", 4 << 20)
            .groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").collect())
    if not rows:
        return frozenset()
    codes, counts = (np.array([r[i] for r in rows], np.int64) for i in range(2))
    weights = train_classifier(codes, counts, trust_labelers(codes, counts))
    return frozenset(codes[features(codes) @ weights >= 0].tolist())


SPANS = "array<struct<kind: string, start: long, end: long, certain: boolean>>"


def find_personal_data(docs: DataFrame, accepted: frozenset[int] | None = None) -> DataFrame:
    """(row, spans, masked): personal data of every document.

    `docs` has text; `row` holds all its columns.  spans are ordered by start, then kind, in
    characters with the end exclusive.  `masked` is the text with each span (or spans that
    overlap) replaced by the first one's kind in angle brackets.  A null text has no spans
    and stays null; repeated rows are treated alike.
    """
    accepted = learn_accepted(docs) if accepted is None else accepted
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))

    def find(texts: pa.RecordBatch) -> pa.RecordBatch:
        spans, masked = [], []
        for text in texts.column("text").to_pylist():
            certain, likely = all_candidates(text)
            found = sorted(certain + [s for s in likely if s.features in accepted])
            spans.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "certain": s.features < 0} for s in found])
            parts, free = [], 0
            for s in found:
                if s.start >= free:
                    parts += [text[free:s.start], f"<{KINDS[s.kind]}>"]
                free = max(free, s.end)
            masked.append("".join([*parts, text[free:]]) if found else text)
        return batch(row=texts.column("row"), spans=pa.array(spans, span_type), masked=pa.array(masked, pa.string()))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    return map_texts(rows, find, f"row {rows.schema['row'].dataType.simpleString()}, spans {SPANS}, masked string", 4 << 20)


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(corpus_table(spark, root, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("row.doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

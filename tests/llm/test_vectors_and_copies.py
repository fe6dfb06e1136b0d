"""Vector codes, hard negatives and exact copies against brute force, odd rows included."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from costtrace.llm import exact_duplicates, hard_negatives, vector_codes
from costtrace.session import new_subdir
from costtrace.sources.sinks import materialize


def brute_codes(rows, n_parts, n_entries, passes):
    """(codes, error) per row and the final entries, by measuring every distance in Python's integers."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-max(len(v) for _, v in rows) // n_parts)
    parts = [[tuple((list(v) + [0] * n_parts * width)[p * width:(p + 1) * width]) for _, v in rows] for p in range(n_parts)]
    books = [part[:n_entries] for part in parts]

    def nearest(x, book):
        return min((sum((a - b)**2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(passes):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for x in parts[p]:
                groups[nearest(x, book)[1]].append(x)
            books[p] = [tuple(sum(c) // len(g) for c in zip(*g)) if g else e for g, e in zip(groups, book)]
    done = [[nearest(x, book) for x in part] for part, book in zip(parts, books)]
    return Counter((r[0], tuple(d[i][1] for d in done), min(sum(d[i][0] for d in done), 2**63 - 1)) for i, r in enumerate(rows)), books


@pytest.mark.parametrize("spread, odd", [(9, []), (5000, [(None, [7] * 8), (3, [1]), (3, [1]), (900, [])]),
                                         (50, [(901, [2**40] * 8), (902, [2**40 + 5] * 8), (1, [-2**50] + [0] * 7)])])
def test_codes_match_brute_force(spark, spread, odd):
    rng = np.random.default_rng(spread)
    rows = [(i, (rng.integers(-spread, spread, 8) + 3 * spread * (i % 5)).tolist()) for i in range(240)] + odd
    table = spark.createDataFrame(rows, "id long, v array<long>").repartition(3)
    coded, entries = vector_codes.compress(table, "id", n_parts=4, n_entries=40, passes=3)
    expected, books = brute_codes(rows, 4, 40, 3)
    assert [[tuple(e) for e in part.tolist()] for part in entries] == books
    assert Counter((r.key, tuple(r.codes), r.error) for r in coded.collect()) == expected


def test_codes_without_vectors(spark):
    broken = spark.createDataFrame([(1, None), (2, [None]), (3, [float("nan")]), (4, [float("inf")])], "id long, x array<double>")
    coded, entries = vector_codes.compress(vector_codes.whole_vectors(broken, "x"), "id")
    assert coded.count() == 0 and entries == []


@pytest.mark.parametrize("block_bytes, leaf_rows", [(1 << 25, 8), (8192, 1024)])
def test_hard_negatives_match_brute_force(spark, block_bytes, leaf_rows):
    rng = np.random.default_rng(12)
    centre = rng.integers(-40, 60, (4, 6))
    rows = [(i, str(i % 4), (centre[i % 4 if i % 3 else 0] + rng.integers(-25, 25, 6)).tolist()) for i in range(400)]
    rows += [(i, "0", rows[8][2]) for i in range(400, 520)] + [(600, "alone", [5] * 6), (601, "1", []), (602, "2", [9]), (603, "2", [2**40] * 6)]
    table = spark.createDataFrame(rows, "id long, label string, v array<long>")
    got = hard_negatives.mine(table, table.where("id % 20 = 0"), 3, 4, block_bytes=block_bytes, leaf_rows=leaf_rows)
    wide = {i: (label, [*v, *[0] * (6 - len(v))]) for i, label, v in rows}
    expected = set()
    for a in (i for i in wide if i % 20 == 0):
        best = sorted((-max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(wide[a][1], v)))), i) for i, (_, v) in wide.items() if i != a)
        for ps, p in [b for b in best if wide[b[1]][0] == wide[a][0]][:3]:
            fit = [(s, i) for s, i in best if wide[i][0] != wide[a][0] and 30 * -ps <= 100 * -s <= 90 * -ps][:4]
            expected |= {(a, p, rank + 1, i, -ps, -s) for rank, (s, i) in enumerate(fit)}
    rows = [(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_rows_that_take_no_part_in_mining(spark):
    rows = [(None, 1, [1.0]), (1, None, [1.0]), (2, 1, None), (3, 1, [None]), (4, 1, [float("nan")]), (5, 2, [0.5]), (5, 1, [0.5])]
    table = hard_negatives.labelled_vectors(spark.createDataFrame(rows, "i long, l int, x array<double>"), "i", "l", "x")
    assert [tuple(r) for r in table.collect()] == [(5, "1", [128])]
    assert hard_negatives.mine(table.limit(0), table).count() == hard_negatives.mine(table, table.limit(0)).count() == 0


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_over_two_deliveries(spark):
    # Invented texts; one of them in a third of all rows.
    rng = random.Random(2)
    first = [(i, rng.choice(["a  b", "a b", "a\n\tb", "é b", "", None, " ", "x" * 50_000, f"own {i}"]), "k") for i in range(200)]
    later = [(i, rng.choice(["a b", "new", "new ", f"own {i - 300}"]), "k") for i in range(300, 400)] + [(None, "new", "k"), (None, "lone", "k")]
    schema = "doc_id long, text string, digest string"
    folder = new_subdir(spark, "index")
    index = exact_duplicates.DigestIndex(spark, "digests_" + folder[-32:], folder, buckets=4)
    keeper = {}
    for rows in (first, later, later):  # the last one again, as after a stop
        digests = materialize(exact_duplicates.text_digests(spark.createDataFrame(rows, schema)), "digests")
        index.add(digests)
        fresh = {}
        for i, text, _ in rows:
            fresh.setdefault(plain(text), []).append(i)
        for text, ids in fresh.items():
            keeper.setdefault(text, min((i for i in ids if i is not None), default=None))
        expected = Counter((i, keeper[plain(t)], len(fresh[plain(t)]), i == keeper[plain(t)], hashlib.sha256(plain(t).encode()).hexdigest())
                           for i, t, _ in rows)
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in index.decide(digests).collect()) == expected
    assert spark.table(index.table).count() == len(keeper)
    again = exact_duplicates.DigestIndex(spark, index.table + "_reopened", folder, buckets=4)
    assert spark.table(again.table).count() == len(keeper)


def test_one_of_equal_rows_stays(spark):
    digests = materialize(exact_duplicates.text_digests(spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "doc_id long, text string")), "digests")
    folder = new_subdir(spark, "index")
    index = exact_duplicates.DigestIndex(spark, "digests_" + folder[-32:], folder, buckets=2)
    assert index.decide(digests.limit(0)).count() == 0
    index.add(digests)
    assert sorted((r.group_size, r.kept) for r in index.decide(digests).collect()) == [(1, True), (2, False), (2, True)]

"""Ranked spellings of a person's name, as payroll systems write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANT_COUNT = 13


def name_variant_texts(first: Column, middle: Column, last: Column, maiden: Column) -> list[Column]:
    """The 13 ranked spellings, in rank order, from upper-cased parts.

    With L last, F first, M middle, m its first character and N maiden name:
    1 'L, F'; 2 'L, F M'; 3 'L, F m'; 4 'N, F'; 5 'N, F M'; 6 'N, F m';
    7 'L-N, F'; 8 'N-L, F'; 9 'F L'; 10 'F M L'; 11 'F m L'; 12 'L, M';
    13 'L, ' + the first five characters of F.  ``concat`` is null when any
    part is null, so a missing part blanks every spelling that uses it.
    """
    f, m, la, n = (F.upper(c) for c in (first, middle, last, maiden))
    mi = F.substring(m, 1, 1)
    c = F.concat
    s = F.lit
    return [
        c(la, s(", "), f),
        c(la, s(", "), f, s(" "), m),
        c(la, s(", "), f, s(" "), mi),
        c(n, s(", "), f),
        c(n, s(", "), f, s(" "), m),
        c(n, s(", "), f, s(" "), mi),
        c(la, s("-"), n, s(", "), f),
        c(n, s("-"), la, s(", "), f),
        c(f, s(" "), la),
        c(f, s(" "), m, s(" "), la),
        c(f, s(" "), mi, s(" "), la),
        c(la, s(", "), m),
        c(la, s(", "), F.substring(f, 1, 5)),
    ]


def deletion_keys(text: Column) -> Column:
    """The text itself (position 0) and each single-character deletion
    (position i drops the i-th character), as array<struct<pos, key>>.

    Two texts within one insertion, deletion, substitution or adjacent swap
    always share a key, so candidate pairs come from an equi-join on keys
    instead of comparing every pair.
    """
    n = F.length(text)
    whole = F.array(F.struct(F.lit(0).alias("pos"), text.alias("key")))
    dels = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.struct(i.alias("pos"),
                           F.concat(F.substr(text, F.lit(1), i - 1),
                                    F.substr(text, i + 1, n)).alias("key")))
    return F.when(n > 0, F.concat(whole, dels)).otherwise(whole)


def edit_evidence(a: Column, b: Column, pos_a: Column, pos_b: Column) -> Column:
    """Distance shown by one shared deletion key of texts ``a`` and ``b``.

    0 when both positions are 0 (identical texts); 1 when one side is whole
    (one insertion), both dropped the same position (one substitution), or
    the positions are adjacent and dropped the same character (one swap of
    adjacent characters); otherwise null (this key proves nothing).  The
    smallest evidence over all shared keys is the restricted edit distance,
    when it is at most 1.
    """
    same_char = F.substr(a, pos_a, F.lit(1)) == F.substr(b, pos_b, F.lit(1))
    return (F.when((pos_a == 0) & (pos_b == 0), F.lit(0))
            .when((pos_a == 0) | (pos_b == 0), F.lit(1))
            .when(pos_a == pos_b, F.when(a == b, F.lit(0)).otherwise(F.lit(1)))
            .when((F.abs(pos_a - pos_b) == 1) & same_char,
                  F.when(a == b, F.lit(0)).otherwise(F.lit(1))))

"""Exact deduplication of texts against a persistent index of their digests.

The index is a Parquet table of (digest, keep_id), bucketed and sorted by digest, that outlives
a run.  A delivery of new documents is reduced to its distinct digests, which a sort-merge
anti-join holds against the index; those not known yet are appended.  The index is never
shuffled, and texts are read once: everything after the digests moves about 50 bytes a document.

A text with very many copies is summed up within each task before the shuffle.  On the way
back to its documents, the few digests that hold more than a thousandth of all rows each (so at
most a thousand) are joined by broadcast; no shuffled key is larger than that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.corpus import corpus_table
from costtrace.session import new_subdir
from costtrace.sources.sinks import materialize

#: A digest with more than this part of all rows is joined by broadcast.
HOT_SHARE = 1000


def text_digests(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, digest, line) of every row: the SHA-256 of its text in UTF-8, each run of white
    space taken as one space and null as empty, and a number that tells equal rows apart.

    `line` changes when the rows are computed again, so write them before use.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col(identity).alias("doc_id"), F.unhex(F.sha2(plain, 256)).alias("digest"),
                       F.monotonically_increasing_id().alias("line"))


@dataclass(frozen=True)
class DigestIndex:
    """The digests of all texts seen so far, each with the id of the document that stays.

    `table` is its name in the session's catalogue and `path` the folder that holds it.  Open an
    existing index with the number of buckets and the type of ids that it was made with.
    """
    spark: SparkSession
    table: str
    path: str
    buckets: int = 64
    id_type: str = "bigint"

    def __post_init__(self):
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {self.id_type}) USING parquet "
                       f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def add(self, digests: DataFrame) -> None:
        """Append the texts of a delivery that the index lacks, each with its smallest id.

        A text that came with an earlier delivery keeps the document chosen then.  Adding a delivery
        again changes nothing, so a stopped run can be repeated.  Rows are dealt by the number of their
        bucket, so each bucket gets one file, however many tasks there are.
        """
        known = self.spark.table(self.table).select("digest")
        (digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
         .join(known.hint("merge"), "digest", "left_anti")
         .repartition(self.buckets, F.pmod(F.hash("digest"), F.lit(self.buckets))).write.insertInto(self.table))

    def decide(self, digests: DataFrame) -> DataFrame:
        """(doc_id, keep_id, group_size, kept, digest) of every row of `digests`, which the index must hold.

        `group_size` counts the rows with the same text.  One row of each group is kept, unless the
        index names a document of another delivery.  Of rows that are alike in text and id, one is
        kept; rows without an id are kept only where no equal text has one.  No rows give no rows.
        """
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "line"))
        groups = materialize(
            digests.groupBy("digest").agg(F.count("*").alias("group_size"), first.alias("first"))
            .join(self.spark.table(self.table).hint("merge"), "digest")
            .select("digest", "keep_id", "group_size",
                    F.when(F.col("first.doc_id").eqNullSafe(F.col("keep_id")), F.col("first.line")).alias("kept_line")),
            "text-groups")
        common = F.col("group_size") * HOT_SHARE > digests.count()
        hot = F.broadcast(groups.where(common))
        rows = (digests.join(hot, "digest")
                .unionByName(digests.join(hot, "digest", "left_anti").join(groups.where(~common), "digest")))
        return rows.select("doc_id", "keep_id", "group_size", F.col("line").eqNullSafe(F.col("kept_line")).alias("kept"), "digest")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one with the same text that stays.

    The documents come as two deliveries in the order of their ids, so the smallest id of each text stays.
    """
    digests = materialize(text_digests(corpus_table(spark, root, "documents")), "digests")
    folder = new_subdir(spark, "digest-index")
    index = DigestIndex(spark, "digests_" + folder[-32:], folder)
    early = F.coalesce(F.col("doc_id") <= digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0], F.lit(False))
    for delivery in (early, ~early):
        index.add(digests.where(delivery))
    return index.decide(digests).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

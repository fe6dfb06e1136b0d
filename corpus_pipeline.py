"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept, as a table with the columns of
`documents`, and its result is written as Parquet and read again for the next.  The last
stage returns the packing: which tokens of which document lie where in which sequence.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm import near_duplicates, packing, personal_data, quality_rules, repeated_passages
from costtrace.llm.corpus import corpus_table
from costtrace.llm.pretokens import read_tokenizer
from costtrace.session import build_session
from costtrace.sources.sinks import materialize


def _with_text(done: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of `docs` from `row`, with another text and its length; a null text stays null."""
    text = F.when(F.col("row.text").isNotNull(), text)
    new = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return done.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality_rules.judge(docs, quality_rules.language_references(docs)).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur more than once."""
    return _with_text(repeated_passages.without_repeats(docs), docs, F.col("remainder"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _with_text(personal_data.find_personal_data(docs), docs, F.col("masked"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return packing.pack(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the corpus in folder `root`."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])

"""Subcode suggestions for ledger rows the rules leave uncategorised.

A multinomial naive Bayes model is learned from the rows the rules do
categorise: the fund, function, object and program codes are categorical
features, and the words of the description are counted features.  Training
is a handful of grouped counts; scoring joins each row's feature values to
the counts and sums log-likelihoods per candidate subcode, so both run as
ordinary aggregations and joins.  Candidates are the subcodes seen with at
least one of the row's feature values; a row sharing no value with the
training rows gets the most frequent subcode.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ["u_fund", "u_function", "u_object", "program"]
SMOOTHING = 1.0
TOKEN_PATTERN = "[^A-Z0-9]+"


def features(rows: DataFrame, key: str) -> DataFrame:
    """Long features: key, feature, value (codes as text, description words
    upper-cased, each distinct word once per row)."""
    cats = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"),
                                                           F.lit("")).alias("value"))
            for c in CATEGORICAL]
    words = F.array_distinct(F.filter(F.split(F.upper(F.coalesce("description", F.lit(""))),
                                              TOKEN_PATTERN), lambda w: F.length(w) > 0))
    tokens = F.transform(words, lambda w: F.struct(F.lit("word").alias("feature"),
                                                   w.alias("value")))
    return rows.select(key, F.explode(F.concat(F.array(*cats), tokens)).alias("__f")).select(
        key, "__f.feature", "__f.value")


def train(labelled: DataFrame, key: str, label: str = "subcode") -> dict[str, DataFrame]:
    """Model tables from labelled rows (``key`` identifies a row)."""
    f = features(labelled, key).join(labelled.select(key, label), key)
    counts = f.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("n"))
    vocab = f.groupBy("feature").agg(F.count_distinct("value").alias("v"))
    per_class = f.groupBy(label, "feature").agg(F.count(F.lit(1)).alias("t"))
    priors = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = labelled.agg(F.count(F.lit(1)).alias("all"))
    return {"counts": counts, "vocab": vocab, "per_class": per_class, "priors": priors,
            "total": total}


def predict(model: dict[str, DataFrame], rows: DataFrame, key: str,
            label: str = "subcode") -> DataFrame:
    """Best subcode per row with its score and its probability among the
    candidates."""
    a = SMOOTHING
    # Per class and feature: the log-likelihood of a value never seen with
    # the class; a seen value adds log((n + a) / a) on top.
    unseen = (model["per_class"].join(model["vocab"], "feature")
              .select(label, "feature",
                      F.log(F.lit(a) / (F.col("t") + F.lit(a) * F.col("v"))).alias("unseen")))
    total = model["total"].select("all").scalar()
    prior = model["priors"].select(label, (F.log("rows") - F.log(total)).alias("prior"))
    f = features(rows, key)
    per_row = f.groupBy(key, "feature").agg(F.count(F.lit(1)).alias("k"))
    seen = (f.join(model["counts"], ["feature", "value"])
            .select(key, label, "feature", F.log((F.col("n") + a) / F.lit(a)).alias("bonus")))
    cand = seen.select(key, label).distinct()
    base = (cand.join(per_row, key).join(unseen, [label, "feature"], "left")
            .withColumn("unseen", F.coalesce("unseen", F.lit(math.log(a / (a + 1.0)))))
            .groupBy(key, label).agg(F.sum(F.col("k") * F.col("unseen")).alias("base")))
    bonus = seen.groupBy(key, label).agg(F.sum("bonus").alias("bonus"))
    scored = (base.join(bonus, [key, label]).join(prior, label)
              .withColumn("score", F.col("prior") + F.col("base") + F.col("bonus")))
    w = Window.partitionBy(key)
    scored = scored.withColumns({"__max": F.max("score").over(w)})
    scored = scored.withColumn("__z", F.sum(F.exp(F.col("score") - F.col("__max"))).over(w))
    best = scored.groupBy(key).agg(
        F.max_by(F.struct(label, "score", (F.lit(1.0) / F.col("__z")).alias("probability")),
                 F.struct("score", F.col(label))).alias("__b"))
    out = best.select(key, F.col(f"__b.{label}").alias(f"suggested_{label}"),
                      F.col("__b.score").alias("score"), F.col("__b.probability").alias("probability"))
    top = model["priors"].agg(F.max_by(label, "rows")).scalar()
    missing = rows.select(key).join(out.select(key), key, "left_anti")
    return out.unionByName(missing.select(key, top.alias(f"suggested_{label}"),
                                          F.lit(None).cast("double").alias("score"),
                                          F.lit(None).cast("double").alias("probability")))

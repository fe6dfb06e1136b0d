from pyspark.sql import functions as F

from costtrace.operators import suggest
from costtrace.plans import expense as jobs
from costtrace.sources import Tables


def test_suggestions_beat_the_majority_on_held_out_rows(spark, sf01):
    tx = jobs._transactions(Tables(spark, sf01)).where(F.col("default_subcode").isNotNull()) \
        .withColumnRenamed("default_subcode", "subcode")
    held = F.abs(F.col("row_key")) % 5 == 0
    train, test = tx.where(~held), tx.where(held)
    model = suggest.train(train, "row_key")
    got = suggest.predict(model, test.drop("subcode"), "row_key").join(
        test.select("row_key", "subcode"), "row_key")
    n = got.count()
    assert n == test.count()
    accuracy = got.where(F.col("suggested_subcode") == F.col("subcode")).count() / n
    majority = (test.groupBy("subcode").count().agg(F.max("count")).first()[0]) / n
    assert accuracy > majority


def test_every_uncategorised_transaction_gets_one_suggestion(spark, sf001):
    out = jobs.ledger_subcode_suggestion(spark, sf001)
    tx = jobs._transactions(Tables(spark, sf001)).where(F.col("default_subcode").isNull())
    assert out.count() == tx.count()
    assert out.where(F.col("suggested_subcode").isNull()).count() == 0

import pytest
from pyspark.sql import functions as F

from costtrace.operators import students
from costtrace.plans import runs
from costtrace.sources import Tables


def test_capital_bases_account_for_all_money(spark, sf001):
    t = Tables(spark, sf001)
    money = students.capital_money(runs.standin_matrix(t), t.depreciation)
    check = students.capital_reconciliation(money, students.capital_cost_bases(money, t.enrolment))
    # Where every school of a district-year has weight, no money may be left over.
    year = ["district_id", F.col("school_year").alias("fiscal_year")]
    schools = students.weight_recipients(t.enrolment).groupBy(*year, "school_number").agg(F.sum("wgt").alias("w"))
    whole = schools.groupBy("district_id", "fiscal_year").agg(F.min("w").alias("w")).where("w > 0")
    rows = check.join(whole, ["district_id", "fiscal_year"]).collect()
    assert rows
    for r in rows:
        assert abs(r.stranded_nocd) <= 1e-6 * max(1.0, abs(r.money_nocd)), r
        assert abs(r.stranded_cd) <= 1e-6 * max(1.0, abs(r.money_cd)), r

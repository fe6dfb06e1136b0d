"""Stage jobs: conservation laws, idempotent reruns and export round trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from costtrace.operators import expense
from costtrace.plans import runs, stages
from costtrace.plans.payroll import flagged_of
from costtrace.session import joins_in_place
from costtrace.sources import Tables
from costtrace.sources.sinks import export_delimited, read_stage, write_table


def test_weights_are_long_and_non_null(spark, sf001):
    w = runs.eligibility_weights(spark, sf001)
    assert w.where(F.col("weight").isNull()).count() == 0
    assert w.groupBy("enrolment_id", "subcode").count().where("count > 1").count() == 0


def test_payroll_check_upsert_is_idempotent_and_local(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="check-"), "payroll_check")
    ids = [r.district_id for r in Tables(spark, sf001).districts.select("district_id").collect()]
    first, rest = ids[:3], ids[3:]
    runs.district_payroll_check_upsert(spark, sf001, districts=first, table=table)
    runs.district_payroll_check_upsert(spark, sf001, districts=rest, table=table)
    a = sorted(map(tuple, read_stage(spark, table).select(*runs.CHECK_TABLE_COLUMNS).collect()))
    b = sorted(map(tuple, runs.district_payroll_check_upsert(spark, sf001, table=table).collect()))
    c = sorted(map(tuple, runs.district_payroll_check_upsert(
        spark, sf001, table=os.path.join(tempfile.mkdtemp(prefix="check-"), "t")).collect()))
    assert a == b == c


def test_export_round_trip(spark, sf001, tmp_path):
    # Made-up values for the test, one holding the delimiter and a line break.
    df = spark.createDataFrame([(1, "plain", None), (2, "a|b\nc", "x")],
                               "id int, text string, other string")
    path = export_delimited(df, str(tmp_path / "out"))
    back = spark.read.option("header", True).option("sep", "|").csv(path)
    got = sorted((int(r.id), r.text, r.other) for r in back.collect())
    assert got == [(1, "plain", None), (2, "a b c", "x")]


def test_stage_run_reconciles_and_reruns_cleanly(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    t = Tables(spark, sf001)
    stages.run_all(t, out)
    first = sorted(map(tuple, stages.run_summary(spark, out).collect()))
    stages.run_all(t, out)
    second = sorted(map(tuple, stages.run_summary(spark, out).collect()))
    assert [r[:2] for r in first] == [r[:2] for r in second]
    for a, b in zip(first, second):  # sums of doubles depend on their order
        assert [float(x or 0) for x in a] == pytest.approx([float(x or 0) for x in b], rel=1e-9, abs=1e-4), (a, b)
    for r in stages.run_summary(spark, out).collect():
        assert abs(r.gap) < 1e-6 * max(1.0, abs(r.matrix_total))
    costed = read_stage(spark, f"{out}/costed_enrolments")
    pay = read_stage(spark, f"{out}/pay_conservation").where("weight > 0")
    bad = pay.where(F.abs("gap") > 1e-6 * F.greatest(F.lit(1.0), F.abs("comp")))
    assert costed.count() > 0 and bad.count() == 0


def test_local_chart_names_only_programs_without_a_standard_category(spark):
    # Made-up ledger rows and district chart for the test.
    rows = spark.createDataFrame(
        [(1, "0050", "program", "F01", "Regular"), (1, "9100", "object", "F99", None), (1, "9200", None, None, "Old"),
         (2, "9100", "object", "F99", None)],
        "district_id long, u_program string, default_source string, subcode string, p_desc string")
    chart = spark.createDataFrame(
        [(1, "50", "other", 1, "Z01"), (1, "9100", "after-school CLUB", 0, "E18"), (1, "9100", "a", 1, " "), (1, "9200", "new NAME", 1, "")],
        "district_id long, program string, description string, in_expense int, subcode string")
    got = {(r.district_id, r.u_program): (r.subcode, r.p_desc, r.change) for r in expense.apply_local_chart(rows, chart).collect()}
    assert got == {(1, "0050"): ("F01", "Regular", None), (1, "9100"): ("E18", "After-School Club", "subcode"),
                   (1, "9200"): (None, "New Name", "description"), (2, "9100"): ("F99", None, None)}


def test_rerun_leaves_no_old_rows_of_its_districts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stale-"), "t")
    rows = [(1, 2020, 5), (1, 2021, 6), (2, 2020, 7), (3, 2020, 8)]
    schema = "district_id long, fiscal_year int, x int"
    parts = ["district_id", "fiscal_year"]
    everyone, some = (spark.createDataFrame([(i,) for i in ids], "district_id long") for ids in ((1, 2, 3), (1, 2)))
    write_table(spark.createDataFrame(rows, schema), path, parts, everyone)
    for _ in range(2):  # district 1 lost a year, district 2 all its rows; district 3 isn't run
        write_table(spark.createDataFrame([(1, 2020, 50)], schema), path, parts, some)
        got = {(r.district_id, r.fiscal_year, r.x) for r in read_stage(spark, path).collect()}
        assert got == {(1, 2020, 50), (3, 2020, 8)}
    write_table(spark.createDataFrame(rows, schema), path, parts, everyone)
    assert {(r.district_id, r.fiscal_year, r.x) for r in read_stage(spark, path).collect()} == set(rows)


INPUTS = ("enrolment_id long, district_id long, school_year int, school_number string, student_id long, class_id long, "
          "wgt double, grade_level int")
CATALOGUE = ("subcode string, expense_category string, parent_code string, parent_name string, reporting_category string, "
             "course_subject string, allocated_to string, why string")
RULES = [("A01 Q77 D50", "student_id IS NOT NULL", "wgt"), ("G01", "grade_level = 1", "wgt"), ("G02", "grade_level = 2", "1")]


def test_wide_columns_are_added_while_a_table_is_written(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wide-"), "t")
    rows = spark.createDataFrame([(1, 3), (1, 2), (2, 5)], "district_id long, x int")
    write_table(rows, path, order=["x"], finish=lambda df: df.withColumn("twice", F.col("x") * 2))
    write_table(read_stage(spark, path).where("district_id = 1"), path, clustered=True)
    assert {tuple(r) for r in read_stage(spark, path).select("district_id", "x", "twice").collect()} == {(1, 3, 6), (1, 2, 4), (2, 5, 10)}


SERVICES = "district_id long, school_year int, school_number string, student_id long, bus_eligible int, meal_count double"


def test_shares_of_pay_are_worked_out_while_costed_enrolments_are_written(spark, sf001):
    t = Tables(spark, sf001)
    pay = spark.createDataFrame([], "district_id long, school_year int, teacher_id long, pay_s_b decimal(18,2), "
                                    "pay_b decimal(18,2), pay_s decimal(18,2)")
    rows = stages.costed_enrolments(t, pay)
    assert {"wgt_std_c", "wgt_attend", "a_wgtc", "a_wgta"}.isdisjoint(rows.columns)
    assert {"wgt_std_c", "wgt_attend", "a_wgtc", "a_wgta"} <= set(stages.cost_columns(rows).columns)


def moves(df):
    """How often Spark moves the rows of the first table that ``df`` reads, with no side small enough to be sent to all."""
    spark, setting = df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        with joins_in_place(spark):
            plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    return plan[:plan.index("Scan")].count("Exchange")


def test_enrolments_are_moved_once_to_be_costed(spark, sf001):
    t = Tables(spark, sf001)
    pay = t.registry.select("district_id", "school_year", F.col("person_id").alias("teacher_id"),
                            *[F.lit(1).cast("decimal(18,2)").alias(c) for c in ("pay_s", "pay_b", "pay_s_b")])
    assert moves(stages.costed_enrolments(t, pay)) == 1


def test_categorised_rows_of_a_district_and_year_lie_together(spark, sf001):
    t = Tables(spark, sf001)
    rows = stages.expense_stage(t, flagged_of(t)).categorised
    places = rows.select("district_id", "fiscal_year", F.spark_partition_id().alias("place")).distinct().collect()
    assert len(places) == len({(r.district_id, r.fiscal_year) for r in places})

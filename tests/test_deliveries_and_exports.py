"""Taking in files, shared tables, corrected matches, and what is handed on: worked by hand or checked by laws."""

import csv
import decimal

import pytest
from pyspark.sql import functions as F

from costtrace.operators import classes, expense, linkage, payroll
from costtrace.operators.frames import decompose, recompose
from costtrace.plans import expense as expense_jobs
from costtrace.plans import intake, runs, stages
from costtrace.plans.payroll import flagged_of
from costtrace.sources import SCHEMAS, Tables, read_optional
from costtrace.sources.shared import SharedTable
from tests.compare import assert_same, duck


def test_payroll_files_are_taken_in_or_quarantined(spark, tmp_path):
    # Made-up payroll lines; the third field is an employee number with leading zeros.
    header = intake.PAYROLL_COLUMNS
    rows = [["1", "2020", "007", " Núñez,  Ana", "10-5", 'He said "hi"', "two\nlines", "12.50", ""],
            ["1", "2020", "007", " Núñez,  Ana", "10-5", 'He said "hi"', "two\nlines", "12.50", ""],
            ["1", "FY", "008", "b", "a", "", "", "3", "5"], ["1", "2020", "009", "c, d", "a", "", "", "N/A", "5"],
            ["2", "2020", "010", "e", "a", "", "", "", "5"], ["2", "2021", "011", "f", "a\\", "", "", "-4", "x5"],
            ["2", "2021", "012", "g", "a\\", "", "", "-4.25", "6"]]
    folder = tmp_path / "delivered"
    folder.mkdir()
    for name, some in (("a.csv", rows[:4]), ("b.csv", rows[4:])):
        with open(folder / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([header, *some])
    out = str(tmp_path / "taken")
    counts = {r.district_id: tuple(r)[1:] for r in intake.take_in_payroll(spark, str(folder), out).collect()}
    assert counts == {1: (4, 2, 1, 1, 0, decimal.Decimal("25.00")), 2: (3, 1, 0, 1, 1, decimal.Decimal("-4.25"))}
    good = spark.read.schema(SCHEMAS["payroll"]).parquet(f"{out}/lines/status=accepted").orderBy("employee_id").collect()
    assert tuple(good[0]) == tuple(good[1]) == (1, 2020, "007", " Núñez,  Ana", "10-5", 'He said "hi"', "two\nlines", decimal.Decimal("12.50"), None)
    assert (good[2].account_no, good[2].state_id) == ("a\\", 6)
    bad = {(r.reason, r.bad_line) for r in spark.read.parquet(f"{out}/lines/status=quarantined").collect()}
    assert bad == {("year", "1,FY,008,b,a,,,3,5"), ("amount", '1,2020,009,"c, d",a,,,N/A,5'), ("line", "2,2021,011,f,a\\,,,-4,x5"),
                   ("amount", "2,2020,010,e,a,,,,5")}


def test_other_columns_are_an_error(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.csv").write_text("who,what\n1,2\n")
    with pytest.raises(Exception, match="(?i)header|column"):
        intake.take_in_payroll(spark, str(tmp_path / "d"), str(tmp_path / "out"))


def test_shared_tables(spark, tmp_path):
    table = SharedTable(spark, str(tmp_path / "t"), ["district_id", "year"])
    schema = "district_id long, year int, x int"

    def some(*rows):
        return spark.createDataFrame(list(rows), schema)

    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(some((1, 2020, 1), (1, 2021, 2), (2, 2020, 3), (None, 2020, 4)))
    # A run that wrote its rows but stopped before it was done.
    some((1, 2020, 100)).write.partitionBy("district_id", "year").parquet(str(tmp_path / "t" / "rows" / "run=stopped"))
    table.replace(some((1, 2021, 20)))
    assert {tuple(r) for r in table.read().collect()} == {(1, 2021, 20), (2, 2020, 3), (None, 2020, 4)}
    wider = table.read().where("district_id = 1").withColumn("y", F.lit("new"))
    table.replace(wider, spark.createDataFrame([(1,), (2,)], "district_id long"))
    assert {tuple(r) for r in table.read().collect()} == {(1, 2021, 20, "new"), (None, 2020, 4, None)}
    assert table.read(spark.createDataFrame([(2,)], "district_id long")).count() == 0


def test_a_district_without_payroll_keeps_its_check_rows(spark, sf001, tmp_path):
    before = {tuple(r) for r in runs.district_payroll_check_upsert(spark, sf001, table=str(tmp_path / "t")).collect()}
    t = Tables(spark, sf001)
    t.payroll.where("district_id <> 1").write.parquet(str(tmp_path / "in" / "payroll.parquet"))
    for name in ("districts", "account_chart", "locations", "registry", "enrolment", "ledger"):
        getattr(t, name).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    after = {tuple(r) for r in runs.district_payroll_check_upsert(spark, str(tmp_path / "in"), table=str(tmp_path / "t")).collect()}
    assert any(r[0] == 1 for r in before) and after == before
    assert read_optional(spark, str(tmp_path / "in"), "grades").count() == 0


def test_known_pairs_correct_the_name_matches(spark):
    # Made-up links: employee a is known to be teacher 2, employee d teacher 3, and e a teacher without classes.
    keys = "district_id long, school_year int, teacher_id long, employee_id string"
    matches = spark.createDataFrame([(1, 2020, t, e, 1, 1, 0, "N", "N") for t, e in ((1, "a"), (2, "a"), (1, "b"), (3, "c"))],
                                    keys + ", pass int, variant int, distance int, name_text string, employee_name string")
    manual = spark.createDataFrame([(1, 2020, 2, "a"), (1, 2020, 3, "d"), (1, 2020, 9, "e"), (1, 2021, 1, "b"), (1, 2020, None, "b")], keys)
    teachers = spark.createDataFrame([(1, 2020, t) for t in (1, 2, 3, 4)], "district_id long, school_year int, teacher_id long")
    names = spark.createDataFrame([(1, e, e.upper()) for e in "abc"], "district_id long, employee_id string, canonical_name string")
    got = linkage.match_origins(linkage.correct_matches(matches, manual, teachers), teachers, names)
    assert sorted((tuple(r)[2:] for r in got.collect()), key=str) == sorted(
        [(1, "b", "B", "name"), (2, "a", "A", "name"), (3, "c", "C", "name"), (3, "d", None, "manual"), (4, None, None, "unmatched")], key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enrolment_tables_join_to_the_original(spark, request, folder):
    enrolment = Tables(spark, request.getfixturevalue(folder)).enrolment
    parts = decompose(enrolment, classes.ENROLMENT_DIMENSIONS)
    whole = recompose(parts).select(*enrolment.columns)
    assert whole.exceptAll(enrolment).count() == enrolment.exceptAll(whole).count() == 0
    for name in classes.ENROLMENT_DIMENSIONS:
        assert parts[name].groupBy(f"{name}_key").count().where("count > 1").isEmpty()


def test_the_ledger_export_has_every_row_and_40_columns(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    merged = expense.merge_ledgers(t.ledger, flagged_of(t))
    debt = expense.debt_adjustments(t.audited_funds, merged.withColumn("subcode", F.lit("D99")))
    rows = stages.expense_stage(t, flagged_of(t), debt=debt).categorised
    layout = stages.export_ledger(t, rows, str(tmp_path))
    source = (merged.unionByName(expense.minor_fund_supplements(t.audited_funds, t.districts), allowMissingColumns=True)
              .unionByName(expense.debt_rows(debt, t.districts), allowMissingColumns=True))

    def totals(df, district):
        sums = df.groupBy(district, "fiscal_year").agg(F.count("*"), F.sum(F.col("total").cast("decimal(18,2)")))
        return {tuple(r) for r in sums.collect()}

    assert len(layout.columns) == 40 and totals(layout, "lea_id") == totals(source, "district_id")
    files = list((tmp_path / "expense_export").glob("district=*/*.csv"))
    assert len(files) == len(list((tmp_path / "expense_export").glob("district=*"))) == source.select("district_id").distinct().count()
    assert files[0].read_text().splitlines()[0] == "|".join(layout.columns)
    back = spark.read.options(header=True, sep="|", quote="").csv(str(tmp_path / "expense_export"))
    assert totals(back.select(F.expr("bigint(district)"), F.expr("int(fiscal_year)"), "total"), "district") == totals(source, "district_id")
    assert "last_step" in {r.column for r in spark.read.parquet(str(tmp_path / "left_out")).collect()}
    office = layout.where("source = 'audit' AND u_fund = 31").first()
    assert (office.default_sc, office.school_name is None, office.fund_desc is None) == (None, False, False)


def test_class_review_shows_the_pay_that_was_spread(spark, odd):
    rows = runs.class_review_extract(spark, odd)
    assert rows.count() == Tables(spark, odd).enrolment.where("grade_level IS DISTINCT FROM -1").count()
    off = (rows.where("inex_class = 1").groupBy("district_id", "school_year", "teacher_id")
           .agg(F.sum("a_wgtc").alias("spread"), F.max("inst_totalcomp").alias("comp")).where("spread > 0 AND abs(spread - comp) > 0.01"))
    assert off.isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_report_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(expense_jobs.category_spending_report(spark, root), duck(root), expense_jobs.CATEGORY_SPENDING_REPORT_SQL)


def test_the_student_export_has_its_categories(spark, sf001):
    export = runs.student_cost_build(spark, sf001)
    categories = [c for c in export.columns if c.startswith("category_")]
    gap = F.abs(sum((F.col(c) for c in categories), F.col("P99")) - F.col("total_expense_c"))
    assert "category_operations" in categories and export.where(gap > F.greatest(F.lit(0.01), 1e-9 * F.col("total_expense_c"))).isEmpty()
    assert {"sgp", "lprof_l", "school_number_mode"} <= set(export.columns)


def test_deliveries_keep_their_own_descriptions(spark):
    # Made-up payroll lines of two districts with different columns.
    usual = ["1", "2020", "e", "n", "a", "d", "j", None]
    one = spark.createDataFrame([("Old Mill", *usual, "1.00", "x")], "SITE_Desc string, " + ", ".join(
        f"{c.upper()} string" for c in payroll.LINE_KEYS) + ", AMOUNT string, OTHER string")
    two = spark.createDataFrame([("2.00", *usual)], "amount string, " + ", ".join(f"{c} string" for c in payroll.LINE_KEYS))
    both = payroll.combine_deliveries([one, two])
    assert both.columns == [*payroll.LINE_KEYS, "amount", "site_desc"]
    assert {(r.amount, r.site_desc) for r in both.collect()} == {("1.00", "Old Mill"), ("2.00", None)}
    assert {r.site_desc for r in payroll.collapse(both).collect()} == {"Old Mill", None}

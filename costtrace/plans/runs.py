"""Stage builds, stage-four jobs and multi-district runs, as (spark, tables
folder) -> DataFrame jobs.

The stage builds write their tables under a fresh folder of the session's
shared working folder (``spark.checkpoint.dir``) and return the stage's main
table read back from what was written.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.operators import classes, costs, expense, payroll, rules
from costtrace.plans import stages
from costtrace.plans.classes import state_id_pay
from costtrace.plans.expense import ledger_defaults
from costtrace.plans.payroll import flagged_of
from costtrace.session import new_subdir, work_dir
from costtrace.sources import Tables
from costtrace.sources.sinks import materialize, read_stage, write_csv, write_table

CHECK_TABLE_COLUMNS = ["district_id", "fiscal_year", "lines", "employees", "total_pay",
                       "salary_pay", "benefit_pay"]


def standin_matrix(t: Tables) -> DataFrame:
    """The spending matrix from default subcodes (transportation functions
    as T01, split by shares), for jobs that spread money without running
    the reclassification stage."""
    rows = ledger_defaults(t)
    transport = expense.is_transport(F.col("u_function"))
    rows = rows.withColumn("subcode", F.when(transport, F.lit("T01"))
                           .otherwise(F.coalesce("default_subcode", F.lit("Z99"))))
    return expense.spending_matrix(rows, t.transport_shares)


def _student_stage(t: Tables, teacher_pay: DataFrame | None = None) -> stages.StudentStage:
    return stages.student_stage(t, materialize(standin_matrix(t), "standin-matrix"), teacher_pay)


def eligibility_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every enrolment's weight for each subcode whose rule it meets (long)."""
    t = Tables(spark, root)
    rows = costs.rule_inputs(t.enrolment, t.student_services)
    return rules.eligibility_weights(rows, keep=costs.ROW_KEYS)


def local_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each school location's money per subcode spread over the school's
    eligible enrolments by rule weight."""
    st = _student_stage(Tables(spark, root))
    return st.spent.each.where(F.col("local_cost") != 0).select(
        "enrolment_id", "district_id", "school_year", "school_number", "subcode", "weight",
        "local_cost")


def district_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Money of locations without students pooled per year and subcode and
    spread over the district's eligible enrolments."""
    st = _student_stage(Tables(spark, root))
    return st.spent.each.where(F.col("district_cost") != 0).select(
        "enrolment_id", "district_id", "school_year", "subcode", "weight", "district_cost")


def cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per enrolment: cost per reporting category and course-subject cost."""
    return _student_stage(Tables(spark, root)).rollup


def cost_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row, student-year and class totals and the two capital bases, with
    teacher pay from state-ID payroll lines spread over classes."""
    t = Tables(spark, root)
    w = classes.enrolment_weights(t.enrolment)
    included = (F.col("inex_class") == 1) & F.col("teacher_id").isNotNull()
    pay = classes.allocate_teacher_pay(w, state_id_pay(t), included).select(
        "enrolment_id", F.col("a_wgtc").alias("teacher_pay"))
    return _student_stage(t, pay).totals


def category_completion(spark: SparkSession, root: str) -> DataFrame:
    """One cost column per subcode of the catalogue for every enrolment, 0
    where unused, so every district exports the same columns."""
    t = Tables(spark, root)
    st = _student_stage(t)
    return st.costs.select("enrolment_id", "district_id", "school_year", *costs.subcode_columns(st.spent.subcodes, t.subcodes))


def ledger_reclassification(spark: SparkSession, root: str) -> DataFrame:
    """Every merged ledger row with its default and final subcode and the
    last reclassification step that changed it."""
    t = Tables(spark, root)
    merged = stages.materialize(expense.merge_ledgers(t.ledger, flagged_of(t)), "merged-ledger")
    rows = expense.finish_subcodes(stages.categorise(t, merged))
    return rows.select("district_id", "fiscal_year", "source", "u_fund", "u_location",
                       "u_program", "u_function", "u_object", "name", "description", "total",
                       "incourse", "school_name", "level", "default_subcode", "default_source",
                       "subcode", "last_step")


def teacher_pay_build(spark: SparkSession, root: str, districts: Sequence[int] | None = None,
                      table: str | None = None, with_ids: bool = False) -> DataFrame:
    """Stage one: name-link payroll to teachers and total pay per
    teacher-year; writes flagged payroll, crosswalk and audits.

    The pay of the run's districts replaces theirs in the shared teacher-pay ``table``
    (default: one in the working folder); returns the run's rows of it."""
    t = stages.scoped(Tables(spark, root), districts)
    table = table or f"{work_dir(spark)}/teacher_pay"
    stages.run_payroll_stage(t, new_subdir(spark, "payroll-stage"), with_ids=with_ids, pay_table=table)
    return read_stage(spark, table, t.districts).select(*stages.TEACHER_PAY_COLUMNS)


def teacher_pay_build_with_ids(spark: SparkSession, root: str, districts: Sequence[int] | None = None,
                               table: str | None = None) -> DataFrame:
    """Stage one trusting supplied state teacher IDs, name-matching the rest;
    updates the same shared teacher-pay table."""
    return teacher_pay_build(spark, root, districts, table, with_ids=True)


def _class_stage(spark: SparkSession, root: str) -> dict[str, str]:
    out, t = new_subdir(spark, "class-stage"), Tables(spark, root)
    stages.run_payroll_stage(t, out)
    return stages.run_class_stage(t, out)


def class_review_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every costed enrolment with labels, teacher pay and its class's usual grade."""
    return read_stage(spark, _class_stage(spark, root)["class_review"])


def class_cost_build(spark: SparkSession, root: str) -> DataFrame:
    """Stage two: weight enrolments and spread teacher pay over included
    classes; writes costed enrolments, final payroll and the pay check."""
    paths = _class_stage(spark, root)
    return read_stage(spark, paths["costed_enrolments"]).select(
        "enrolment_id", "wgt_std_c", "wgt", "wgt_attend", "included", "a_wgtc", "b_wgtc",
        "w_wgtc", "a_wgta", "inex_viz_class")


def subject_teaching_costs(spark: SparkSession, root: str) -> DataFrame:
    """What teaching each subject costs, from the class stage's spread of teacher pay."""
    t = Tables(spark, root)
    costed = read_stage(spark, _class_stage(spark, root)["costed_enrolments"])
    return classes.subject_teaching_costs(costed, None, expense.crosswalk(t.locations))


def spending_matrix_build(spark: SparkSession, root: str) -> DataFrame:
    """Stage three: categorise the merged ledger, add audited adjustments,
    split transport and total the matrix."""
    out = new_subdir(spark, "expense-stage")
    t = Tables(spark, root)
    stages.run_payroll_stage(t, out)
    stages.run_class_stage(t, out)
    paths = stages.run_expense_stage(t, out)
    matrix = read_stage(spark, paths["spending_matrix"]).select(
        "district_id", "fiscal_year", "location", "subcode", "total")
    write_csv(matrix, f"{out}/spending_matrix_csv")
    return matrix


def categorised_ledger_export(spark: SparkSession, root: str) -> DataFrame:
    """The categorised ledger exported pipe-delimited in the 40-field
    layout, one file per district."""
    out = new_subdir(spark, "ledger-export")
    t = Tables(spark, root)
    stages.run_payroll_stage(t, out)
    stages.run_class_stage(t, out)
    paths = stages.run_expense_stage(t, out)
    return stages.export_ledger(t, read_stage(spark, paths["categorised_ledger"]), out)


def expense_export_layout(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction of ledger, payroll and audit adjustments in the
    40-field layout, exported as one file per district.  Debt is imputed against the
    default subcodes."""
    t = Tables(spark, root)
    out = new_subdir(spark, "ledger-layout")
    defaults = ledger_defaults(t).withColumn("subcode", F.col("default_subcode"))
    stage = stages.expense_stage(t, flagged_of(t), debt=expense.debt_adjustments(t.audited_funds, defaults))
    categorised = write_table(stage.categorised, f"{out}/categorised_ledger", districts=t.districts, clustered=True)
    return stages.export_ledger(t, read_stage(spark, categorised), out)


def student_cost_build(spark: SparkSession, root: str) -> DataFrame:
    """Stage four: spread every subcode over eligible students, roll up and
    export one wide row per enrolment."""
    out = new_subdir(spark, "student-stage")
    paths = stages.run_all(Tables(spark, root), out)
    return read_stage(spark, paths["student_export"])


def cost_run_all_districts(spark: SparkSession, root: str,
                           districts: Sequence[int] | None = None,
                           out: str | None = None) -> DataFrame:
    """All four stages for many districts in one job, then the run's
    reconciliation per district and year.  The tables under ``out`` (default: a folder
    of the working folder) are shared between runs: running a district again
    replaces its rows, so a stopped run is completed without duplicates."""
    out = out or f"{work_dir(spark)}/cost-run"
    t = stages.scoped(Tables(spark, root), districts)
    stages.run_all(t, out)
    return stages.run_summary(spark, out, t.districts)


def district_payroll_check_upsert(spark: SparkSession, root: str,
                                  districts: Sequence[int] | None = None,
                                  table: str | None = None) -> DataFrame:
    """Replace the run's districts' yearly payroll check rows in the shared
    all-district table; districts of other runs, and those without any payroll,
    keep their rows.  Returns the whole table after the run."""
    t = Tables(spark, root)
    t = stages.scoped(t, districts)
    lines = payroll.typed_lines(t.payroll, t.account_chart)
    totals = payroll.payroll_check_totals(lines)
    path = table or f"{work_dir(spark)}/district_payroll_check"
    write_table(totals, path)
    return read_stage(spark, path).select(*CHECK_TABLE_COLUMNS)


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Subcodes with money but no eligibility rule (per district) and rules
    whose subcode has money nowhere."""
    t = Tables(spark, root)
    return rules.rule_coverage(standin_matrix(t), rules.rule_table(spark))


def subcode_allocation_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Stage four's pools (school and district, per subcode) whose money was
    not fully given to eligible enrolments, rounded half-even to whole units."""
    pools = _student_stage(Tables(spark, root)).pools
    return pools.where(F.bround("residual", 0) != 0)


def category_allocation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Max, mean and median per-student cost by year, school and reporting
    category, students without a share counting as 0."""
    t = Tables(spark, root)
    st = _student_stage(t)
    return costs.allocation_profile_by_category(st.costs, st.spent.subcodes, t.subcodes)

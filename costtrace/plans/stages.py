"""The four stages as whole jobs, and a restartable run over many districts.

Each stage function returns its result tables as DataFrames (lazy); the
``run_*`` functions write them as Parquet stage tables partitioned by
district (and year), replacing only the partitions of the districts they
ran.  The stage tables are the hand-off between stages: a later stage reads
them back instead of recomputing the earlier stages, and a rerun after a
stop replaces a district's rows rather than appending to them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.functions.codes import div, nz, sum_money
from costtrace.operators import classes, costs, expense, labels, linkage, payroll
from costtrace.operators.frames import by_year, by_year_or_none, conform
from costtrace.sources import Tables
from costtrace.sources.sinks import export_delimited, materialize, read_stage, write_table

TEACHER_PAY_COLUMNS = ["district_id", "school_year", "teacher_id", "employee_id", "pay_s",
                       "pay_b", "pay_o", "pay_nb", "pay_s_b", "pay_total", "license_level",
                       "degree_summary", "nonintern_yrs"]
PAY_TYPES = {"pay_s": "S", "pay_b": "B", "pay_o": "O", "pay_nb": "NB"}


def put(t: Tables, df: DataFrame, path: str, partition_by: Sequence[str] = ("district_id",), **how) -> str:
    """Write a stage table of the districts in ``t``, leaving none of their old rows (``how``: see ``write_table``)."""
    return write_table(df, path, partition_by, t.districts, **how)


def scoped(t: Tables, districts: Sequence[int] | None) -> Tables:
    """The input tables restricted to some districts (a partition-prunable
    filter on every table carrying ``district_id``)."""
    if districts is None:
        return t
    ids = list(districts)
    scoped_tables = Tables(t.spark, t.root)
    for name in ["districts", "locations", "registry", "payroll", "enrolment", "ledger",
                 "exclusions", "transport_shares", "audited_funds", "student_services", "grades",
                 "local_chart", "depreciation"]:
        scoped_tables._cache[name] = getattr(t, name).where(F.col("district_id").isin(ids))
    return scoped_tables


# --------------------------------------------------------------------------
# Stage one: payroll
# --------------------------------------------------------------------------

def pay_sums(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of amount by pay type and in total (untyped lines included)."""
    t = F.col("pay_type")
    return lines.groupBy(*keys).agg(
        *[sum_money(F.when(t == v, F.col("amount"))).alias(k) for k, v in PAY_TYPES.items()],
        sum_money("amount").alias("pay_total"))


def registry_facts(registry: DataFrame) -> DataFrame:
    return (registry.groupBy(F.col("person_id").alias("teacher_id"), "district_id", "school_year")
            .agg(F.min("license_level").alias("license_level"),
                 F.min("degree_summary").alias("degree_summary"),
                 F.min("nonintern_yrs").alias("nonintern_yrs")))


def teacher_pay_table(linked_sums: DataFrame, teacher_years: DataFrame,
                      registry: DataFrame) -> DataFrame:
    """Teacher pay rows: one per teacher-year and linked employee; a
    teacher-year without a link keeps one row with null employee and sums.

    ``linked_sums``: district_id, school_year, teacher_id, employee_id and
    the pay sums."""
    keys = ["district_id", "school_year", "teacher_id"]
    unlinked = teacher_years.select(*keys).distinct().join(
        linked_sums.select(*keys).distinct(), keys, "left_anti")
    rows = linked_sums.unionByName(unlinked, allowMissingColumns=True)
    rows = rows.withColumn("pay_s_b", (F.col("pay_s") + F.col("pay_b")).cast("decimal(18,2)"))
    rows = rows.join(registry_facts(registry), keys, "left")
    return rows.select(*TEACHER_PAY_COLUMNS)


@dataclass
class PayrollStage:
    teacher_pay: DataFrame     # teacher-year x linked employee pay
    flagged: DataFrame         # collapsed payroll with segments, type, incourse
    links: DataFrame           # district_id, school_year, teacher_id, employee_id
    crosswalk: DataFrame       # teacher ID and name <-> employee ID and name
    outliers: DataFrame
    reconciliation: DataFrame


def name_matches(t: Tables, names: DataFrame) -> DataFrame:
    """Teacher-years linked to payroll employees by the ranked name passes."""
    return linkage.match_names(linkage.fuzzy_name_pairs(
        linkage.teacher_years(t.enrolment), linkage.name_variants(t.registry),
        linkage.employee_names(t.payroll, names)))


def payroll_stage(t: Tables, matches: DataFrame | None = None,
                  flagged: DataFrame | None = None) -> PayrollStage:
    """Stage one for districts without state teacher IDs in payroll: link
    employees to teachers by name, type every line, total teacher pay.
    ``matches`` and ``flagged`` may be passed in already materialised."""
    names = payroll.canonical_names(t.payroll)
    teachers = linkage.teacher_years(t.enrolment)
    matches = name_matches(t, names) if matches is None else matches
    links = matches.select("district_id", "school_year", "teacher_id", "employee_id")
    if flagged is None:
        flagged = payroll.flag_payroll(
            payroll.collapse(t.payroll, names), t.account_chart,
            links.select("district_id", F.col("school_year").alias("fiscal_year"),
                         "employee_id")).select(*payroll.FLAGGED_COLUMNS, *payroll.local_descriptions(t.payroll))
    per_employee = pay_sums(flagged.withColumnRenamed("fiscal_year", "school_year"),
                            ["district_id", "school_year", "employee_id"])
    linked_sums = links.join(per_employee, ["district_id", "school_year", "employee_id"], "left")
    linked_sums = linked_sums.fillna(0, list(PAY_TYPES) + ["pay_total"])
    pay = teacher_pay_table(linked_sums, teachers, t.registry)
    return PayrollStage(
        teacher_pay=pay, flagged=flagged, links=links,
        crosswalk=linkage.match_crosswalk(matches, t.registry),
        outliers=payroll.pay_outliers(payroll.typed_lines(t.payroll, t.account_chart), names),
        reconciliation=payroll.reconcile_payroll(payroll.with_segments(t.payroll), t.ledger))


def payroll_stage_with_ids(t: Tables) -> PayrollStage:
    """Stage one for districts whose payroll carries state teacher IDs.

    A line with an ID links to that teacher.  A line without one links to
    the teachers its employee matches by name that year, matching only
    employees with such lines against teacher-years whose ID appears on no
    payroll line of the district."""
    names = payroll.canonical_names(t.payroll)
    collapsed = payroll.collapse(t.payroll, names)
    typed = payroll.with_pay_type(payroll.with_segments(collapsed), t.account_chart)
    supplied = (t.payroll.where(F.col("state_id").isNotNull())
                .select("district_id", F.col("state_id").alias("teacher_id")).distinct())
    teachers = linkage.teacher_years(t.enrolment)
    open_teachers = teachers.join(supplied, ["district_id", "teacher_id"], "left_anti")
    no_id = t.payroll.where(F.col("state_id").isNull())
    matches = linkage.match_names(linkage.fuzzy_name_pairs(
        open_teachers, linkage.name_variants(t.registry), linkage.employee_names(no_id, names)))
    name_links = matches.select("district_id", "school_year", "teacher_id", "employee_id")

    keys = ["district_id", "school_year", "teacher_id", "employee_id"]
    lines = typed.withColumnRenamed("fiscal_year", "school_year")
    by_id = pay_sums(lines.where(F.col("state_id").isNotNull())
                     .withColumn("teacher_id", F.col("state_id")), keys)
    per_employee = pay_sums(lines.where(F.col("state_id").isNull()),
                            ["district_id", "school_year", "employee_id"])
    by_name = name_links.join(per_employee, ["district_id", "school_year", "employee_id"])
    sums = by_id.unionByName(by_name).groupBy(*keys).agg(
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in list(PAY_TYPES) + ["pay_total"]])
    supplied_years = (t.payroll.where(F.col("state_id").isNotNull())
                      .select("district_id", F.col("fiscal_year").alias("school_year"),
                              F.col("state_id").alias("teacher_id")).distinct())
    all_years = teachers.unionByName(supplied_years).distinct()
    pay = teacher_pay_table(sums, all_years, t.registry)

    id_links = (t.payroll.where(F.col("state_id").isNotNull())
                .select("district_id", F.col("fiscal_year").alias("school_year"),
                        F.col("state_id").alias("teacher_id"), "employee_id").distinct())
    links = id_links.unionByName(name_links).distinct()
    linked_rows = F.col("state_id").isNotNull() | F.col("__by_name").isNotNull()
    name_emp = name_links.select("district_id", F.col("school_year").alias("fiscal_year"),
                                 "employee_id", F.lit(True).alias("__by_name")).distinct()
    flagged = (typed.join(name_emp, ["district_id", "fiscal_year", "employee_id"], "left")
               .withColumn("linked", linked_rows).drop("__by_name")
               .withColumn("incourse", F.when(F.col("linked") & F.col("pay_type").isin("S", "B"),
                                              1).otherwise(0)))
    crosswalk = (links.groupBy("district_id", "teacher_id", "employee_id")
                 .agg(F.min("school_year").alias("first_year"),
                      F.max("school_year").alias("last_year")))
    return PayrollStage(
        teacher_pay=pay, links=links,
        flagged=flagged.select(*payroll.FLAGGED_COLUMNS, *payroll.local_descriptions(t.payroll)),
        crosswalk=crosswalk,
        outliers=payroll.pay_outliers(payroll.typed_lines(t.payroll, t.account_chart), names),
        reconciliation=payroll.reconcile_payroll(payroll.with_segments(t.payroll), t.ledger))


def run_payroll_stage(t: Tables, out: str, with_ids: bool = False,
                      pay_table: str | None = None, manual: DataFrame | None = None) -> dict[str, str]:
    """Write stage one: teacher pay (to ``pay_table`` if given), flagged
    payroll (by district and year), the crosswalk and the two audits.  The
    name matches and the flagged payroll are written first and read back, so
    the later tables reuse them instead of matching again.  ``manual``: known pairs
    that correct the name matches."""
    spark = t.spark
    if with_ids:
        st = payroll_stage_with_ids(t)
        flagged = put(t, st.flagged, f"{out}/flagged_payroll", ["district_id", "fiscal_year"])
        links = put(t, st.links, f"{out}/links")
        st = payroll_stage_with_ids(t)
        st.flagged, st.links = read_stage(spark, flagged), read_stage(spark, links)
    else:
        names = payroll.canonical_names(t.payroll)
        matches = name_matches(t, names)
        if manual is not None:
            matches = linkage.correct_matches(matches, manual, linkage.teacher_years(t.enrolment))
        matches = read_stage(spark, put(t, matches, f"{out}/matches"))
        first = payroll_stage(t, matches=matches)
        flagged = put(t, first.flagged, f"{out}/flagged_payroll",
                              ["district_id", "fiscal_year"])
        links = put(t, first.links, f"{out}/links")
        st = payroll_stage(t, matches=matches, flagged=read_stage(spark, flagged))
    return {
        "flagged_payroll": flagged,
        "links": links,
        "crosswalk": put(t, st.crosswalk, f"{out}/crosswalk"),
        "teacher_pay": put(t, st.teacher_pay, pay_table or f"{out}/teacher_pay"),
        "pay_outliers": put(t, st.outliers, f"{out}/pay_outliers"),
        "payroll_reconciliation": put(t, st.reconciliation,
                                                    f"{out}/payroll_reconciliation"),
    }


# --------------------------------------------------------------------------
# Stage two: classes
# --------------------------------------------------------------------------

def costed_enrolments(t: Tables, teacher_pay: DataFrame) -> DataFrame:
    """Weight every enrolment (preschool left out) and spread each
    teacher-year's instructional pay over their included classes: classes
    with ``inex_class`` = 1, a teacher, and not excluded for that year.

    The rows also carry what the class review shows, as they meet their class and their teacher's
    pay here.  ``inst_totalcomp`` is what the teacher earned in class that year, on all their rows: 0
    where the teacher is excluded, null where no employee is linked.

    An enrolment meets its student's year once, then its class and teacher at once.  ``cost_columns``
    adds the weights and shares, which follow from what a class's rows have in common.  Enrolments are
    moved once, to their district and year, where all of this is found (``by_year``)."""
    rows = classes.year_weights(by_year(classes.class_shares(t.enrolment)), by_year(classes.student_years(t.enrolment)))
    facts = by_year(classes.class_teachers(rows, teacher_comp(teacher_pay), classes.teacher_exclusions(t.enrolment, t.exclusions)))
    named = facts.withColumnsRenamed({k: f"__f_{k}" for k in classes.CLASS_TEACHER})
    same = [rows[k].eqNullSafe(named[f"__f_{k}"]) if k == "teacher_id" else rows[k] == named[f"__f_{k}"]
            for k in classes.CLASS_TEACHER]
    return rows.join(named, reduce(and_, same), "left").select(
        *[rows[c] for c in ENROLMENT_FACTS], *[named[c] for c in facts.columns if c not in classes.CLASS_TEACHER])


def cost_columns(rows: DataFrame) -> DataFrame:
    """The weights, shares of pay and labels of ``costed_enrolments``, each from its own row."""
    included = (F.col("inex_class") == 1) & F.col("teacher_id").isNotNull() & F.col("excluded").isNull()
    rows = rows.withColumns({"wgt_std_c": nz(div("wgt_wd", "__sum_wd")), "wgt_attend": classes.attended(),
                             "included": F.coalesce(included, F.lit(False))})
    return classes.share_pay(rows).withColumns({
        "inst_totalcomp": F.when(F.col("excluded"), 0).otherwise(F.col("earned")).cast("decimal(18,2)"),
        "inex_class": F.when(F.col("excluded"), 0).otherwise(F.col("inex_class"))}).select(
        *COSTED_COLUMNS, *REVIEW_DETAILS, *labels.demographic_columns(*REVIEW_LABELS))


def teacher_comp(teacher_pay: DataFrame) -> DataFrame:
    """Instructional pay, benefits and wages per teacher-year."""
    return teacher_pay.groupBy("district_id", "school_year", "teacher_id").agg(
        F.sum("pay_s_b").alias("comp"), F.sum("pay_b").alias("ben"), F.sum("pay_s").alias("wage"))


def final_payroll(costed: DataFrame, flagged: DataFrame, links: DataFrame) -> DataFrame:
    """The flagged payroll, with the pay of teachers without an included class no longer in course."""
    keys = ["district_id", "school_year", "teacher_id"]
    keep = (costed.where("included").select(*keys).distinct()
            .join(links, keys).select("district_id", F.col("school_year").alias("fiscal_year"),
                                      "employee_id").distinct()
            .withColumn("__keep", F.lit(True)))
    final = flagged.join(keep, ["district_id", "fiscal_year", "employee_id"], "left")
    return final.withColumn("incourse", F.when(F.col("__keep").isNull(), F.lit(0))
                            .otherwise(F.col("incourse"))).drop("__keep")


def pay_conservation(costed: DataFrame, teacher_pay: DataFrame) -> DataFrame:
    """Per teacher-year: the pay that came in and what was spread over classes."""
    keys = ["district_id", "school_year", "teacher_id"]
    given = (costed.where("included").groupBy(*keys)
             .agg(F.sum("a_wgtc").alias("allocated"), F.sum("wgt_std_c").alias("weight")))
    return (teacher_comp(teacher_pay).join(given, keys, "left")
            .withColumn("comp", F.col("comp").cast("double"))
            .withColumn("gap", F.col("comp") - F.coalesce("allocated", F.lit(0.0))))


def class_review(costed: DataFrame, locations: DataFrame) -> DataFrame:
    """The class review: each costed enrolment with its labels, its teacher's pay of the year and its
    class's usual grade, for finding classes to correct or exclude."""
    schools = expense.crosswalk(locations).select("district_id", F.col("location").alias("school_number"), "school_name")
    return costed.join(schools, ["district_id", "school_number"], "left").select(*CLASS_REVIEW_COLUMNS)


CLASS_REVIEW_COLUMNS = ["enrolment_id", "district_id", "school_year", "school_number", "school_name", "class_id",
                        "teacher_id", "student_id", "school_course_title", "institutional_setting", "grade_level",
                        "grade_level_of_class", "low_income_label", "special_ed_label", "ell_label", "wgt", "a_wgtc",
                        "inst_totalcomp", "inex_class", "inex_viz_class"]
COSTED_COLUMNS = ["enrolment_id", "district_id", "school_year", "school_number", "student_id",
                  "class_id", "teacher_id", "nstud_class", "wgt_wd", "wgt_std_c", "wgt",
                  "wgt_attend", "included", "a_wgtc", "b_wgtc", "w_wgtc", "a_wgta",
                  "inex_viz_class"]
REVIEW_DETAILS = ["subject", "school_course_title", "institutional_setting", "grade_level", "grade_level_of_class",
                  "inst_totalcomp", "inex_class"]
REVIEW_LABELS = ["low_income_label", "special_ed_label", "ell_label"]
# What the costed columns are worked out from, beside the facts of the class and its teacher.
ENROLMENT_FACTS = ["enrolment_id", "district_id", "school_year", "school_number", "student_id", "class_id", "teacher_id",
                   "wgt_wd", "wgt", "attendance", "total_membership", "inex_class", "subject", "school_course_title",
                   "institutional_setting", "grade_level", "low_income", "special_ed", "ell_status"]


def run_class_stage(t: Tables, out: str) -> dict[str, str]:
    """Write stage two: costed enrolments and final payroll (by district and
    year) and the teacher-pay conservation check.  The enrolments are costed once; the
    other tables are drawn from what was written."""
    spark = t.spark
    pay = read_stage(spark, f"{out}/teacher_pay")
    path = put(t, costed_enrolments(t, pay), f"{out}/costed_enrolments", ["district_id", "school_year"],
               clustered=True, order=["class_id"], finish=cost_columns)
    costed = read_stage(spark, path)
    final = final_payroll(costed, read_stage(spark, f"{out}/flagged_payroll"), read_stage(spark, f"{out}/links"))
    return {
        "costed_enrolments": path,
        "class_review": put(t, class_review(costed, t.locations), f"{out}/class_review", ["district_id", "school_year"],
                            clustered=True),
        "final_payroll": put(t, final, f"{out}/final_payroll", ["district_id", "fiscal_year"]),
        "pay_conservation": put(t, pay_conservation(costed, pay), f"{out}/pay_conservation"),
    }


# --------------------------------------------------------------------------
# Stage three: expense
# --------------------------------------------------------------------------

@dataclass
class ExpenseStage:
    categorised: DataFrame     # every merged row with its final subcode and labels
    matrix: DataFrame          # district, year, location, subcode, total


def describe(t: Tables, rows: DataFrame) -> DataFrame:
    """Default subcode, chart descriptions and location names of ledger rows."""
    rows = expense.with_default_subcode(rows, t.account_chart)
    loc = expense.crosswalk(t.locations).withColumnRenamed("location", "u_location")
    return rows.join(loc, ["district_id", "u_location"], "left")


def categorise(t: Tables, merged: DataFrame, steps=None) -> DataFrame:
    """Every merged row described and run through the ordered reclassification,
    by default the standard steps with the districts' own charts."""
    if steps is None:
        steps = expense.standard_steps(t.local_chart)
    return expense.reclassify(describe(t, expense.mark_pay_groups(by_year_or_none(merged, "fiscal_year"))), steps)


def expense_stage(t: Tables, final_payroll: DataFrame, steps=None, debt: DataFrame | None = None) -> ExpenseStage:
    """Merge payroll into the ledger, categorise every row, add audited
    adjustments, split transportation and total the matrix.  ``debt``: debt
    adjustments, by default against the categorised ledger.  The categorised rows of a
    district and year lie together."""
    merged = materialize(expense.merge_ledgers(t.ledger, final_payroll), "merged-ledger")
    rows = materialize(categorise(t, merged, steps), "reclassified-ledger", in_place=True)
    if debt is None:
        debt = expense.debt_adjustments(t.audited_funds, rows)
    audits = (expense.minor_fund_supplements(t.audited_funds, t.districts)
              .unionByName(expense.debt_rows(debt, t.districts)).withColumn("source", F.lit("audit")))
    defaults = ["default_subcode", "default_source", "program_subcode", "object_subcode", "function_subcode"]
    every = by_year(rows.unionByName(describe(t, audits).drop(*defaults), allowMissingColumns=True), "fiscal_year")
    categorised = expense.label_rows(expense.finish_subcodes(every), t.subcodes)
    matrix = expense.spending_matrix(categorised, t.transport_shares)
    return ExpenseStage(categorised=categorised, matrix=matrix)


def run_expense_stage(t: Tables, out: str) -> dict[str, str]:
    st = expense_stage(t, read_stage(t.spark, f"{out}/final_payroll"))
    cat = put(t, st.categorised, f"{out}/categorised_ledger", ["district_id", "fiscal_year"], clustered=True)
    matrix = expense.spending_matrix(read_stage(t.spark, cat), t.transport_shares)
    return {"categorised_ledger": cat,
            "spending_matrix": put(t, matrix, f"{out}/spending_matrix",
                                           ["district_id", "fiscal_year"])}


def export_ledger(t: Tables, categorised: DataFrame, out: str) -> DataFrame:
    """Export the categorised ledger in the 40-field layout and return it.

    Under ``out``: ``expense_export`` holds one pipe-delimited file per district (folder
    ``district=``), ``null_keys`` counts rows without location, year or subcode, and ``left_out``
    names the columns that the layout leaves out.  A field the rows don't have is an error."""
    rows = expense.export_columns(categorised, t.districts)
    layout = conform(rows, expense.EXPENSE_EXPORT_FIELDS, width=40)
    expense.null_keys(rows).write.parquet(f"{out}/null_keys")
    left_out = [(c,) for c in rows.columns if c not in layout.columns]
    t.spark.createDataFrame(left_out, "column string").coalesce(1).write.parquet(f"{out}/left_out")
    export_delimited(rows.select(*layout.columns, F.col("district_id").alias("district")), f"{out}/expense_export", by="district")
    return layout


# --------------------------------------------------------------------------
# Stage four: students
# --------------------------------------------------------------------------

@dataclass
class StudentStage:
    """The costs of all enrolments, and the reports drawn from them when they are asked for."""
    spent: costs.SubcodeCosts
    catalogue: DataFrame       # the subcode catalogue
    teacher_pay: DataFrame     # enrolment_id, teacher_pay

    @property
    def costs(self) -> DataFrame:
        """One row per enrolment with its share in every subcode, as arrays."""
        return self.spent.rows

    @cached_property
    def pools(self) -> DataFrame:
        """Per pool: money, allocated, residual."""
        return costs.subcode_pools(self.spent)

    @cached_property
    def rollup(self) -> DataFrame:
        """Cost per enrolment and category."""
        return costs.rollup_costs(self.spent.rows, self.spent.subcodes, self.catalogue)

    @cached_property
    def totals(self) -> DataFrame:
        """Per enrolment: totals and capital bases."""
        return costs.cost_totals(self.spent.rows, self.spent.subcodes, self.catalogue, self.teacher_pay)


def student_stage(t: Tables, matrix: DataFrame, teacher_pay: DataFrame | None,
                  rules=None, costs_table: str | None = None,
                  grades: DataFrame | None = None) -> StudentStage:
    """Spread every subcode of the matrix over eligible enrolments by rule
    and weight, roll up by category and total.  ``teacher_pay``:
    enrolment_id, teacher_pay (null when stage two is not available).
    ``grades``: course grade points, which one eligibility rule reads.

    The enrolments' rule weights are written once and read back, because later
    steps read them several times.  With ``costs_table`` the costs are written
    there (by district and year) as the stage's own table."""
    inputs = costs.rule_inputs(t.enrolment, t.student_services, grades)
    write = None
    if costs_table is not None:
        def write(rows, shares):
            return read_stage(t.spark, put(t, rows, costs_table, ["district_id", "school_year"],
                                             clustered=True, order=costs.ALIKE, finish=shares))
    spent = costs.spread(inputs, matrix, rules or costs.STANDARD_RULES, write)
    if teacher_pay is None:
        teacher_pay = t.enrolment.select("enrolment_id", F.lit(None).cast("double")
                                         .alias("teacher_pay"))
    return StudentStage(spent, t.subcodes, teacher_pay)


def put_student_export(t: Tables, st: StudentStage, path: str) -> str:
    """Write one wide row per enrolment: keys, labels, cleaned scores, totals, one cost column per
    subcode of the catalogue (teacher pay as P99) and one per reporting category.

    The cost columns are worked out from rule weights and rates as the rows are written."""
    scores = labels.clean_scores(t.enrolment).drop("district_id", "school_year", "student_id")
    keys = t.enrolment.select("enrolment_id", "district_id", "school_year", "school_number",
                              "student_id", "class_id", "teacher_id", "grade_level",
                              *labels.demographic_columns())
    totals = st.totals.drop("district_id", "school_year", "school_number", "student_id", "class_id")
    narrow = keys.join(scores, "enrolment_id", "left").join(totals, "enrolment_id", "left")
    columns = [*costs.subcode_columns(st.spent.subcodes, t.subcodes), *costs.category_columns(st.spent.subcodes, t.subcodes)]
    rows = (by_year(narrow.join(st.spent.weights.select("enrolment_id", "rule_weights"), "enrolment_id", "left"))
            .join(by_year(st.spent.rates), costs.RATE_KEYS, "left"))

    def widen(df: DataFrame) -> DataFrame:
        return (st.spent.shares(df).select(*narrow.columns, *columns)
                .withColumn("P99", F.coalesce("teacher_pay", F.lit(0.0))))
    return put(t, rows, path, ["district_id", "school_year"], clustered=True, order=costs.ALIKE, finish=widen)


def run_student_stage(t: Tables, out: str) -> dict[str, str]:
    spark = t.spark
    costed = read_stage(spark, f"{out}/costed_enrolments")
    pay = costed.select("enrolment_id", F.col("a_wgtc").alias("teacher_pay"))
    c = f"{out}/student_costs"
    st = student_stage(t, read_stage(spark, f"{out}/spending_matrix"), pay, costs_table=c,
                       grades=t.grades)
    paths = {
        "student_costs": c,
        "allocation_pools": put(t, st.pools, f"{out}/allocation_pools"),
        "student_export": put_student_export(t, st, f"{out}/student_export"),
    }
    return paths


def run_all(t: Tables, out: str, districts: Sequence[int] | None = None,
            with_ids: bool = False) -> dict[str, str]:
    """Run the four stages for the given districts (default: all) into
    ``out``.  Every write replaces only the partitions of these districts, so
    a run stopped part-way is completed by running it again: finished
    districts are rewritten identically, nothing is duplicated or lost."""
    t = scoped(t, districts)
    paths = {}
    paths.update(run_payroll_stage(t, out, with_ids=with_ids))
    paths.update(run_class_stage(t, out))
    paths.update(run_expense_stage(t, out))
    paths.update(run_student_stage(t, out))
    return paths


def run_summary(spark: SparkSession, out: str, districts: DataFrame | None = None) -> DataFrame:
    """Per district (of ``districts``, or all) and year of a finished run: matrix money, money
    given to students, money stranded in pools, teacher pay spread over classes."""
    matrix = read_stage(spark, f"{out}/spending_matrix", districts).groupBy("district_id", "fiscal_year") \
        .agg(F.sum("total").cast("double").alias("matrix_total"))
    given = read_stage(spark, f"{out}/student_costs", districts).groupBy(
        "district_id", F.col("school_year").alias("fiscal_year")).agg(
        F.sum(F.aggregate("costs", F.lit(0.0), lambda total, cost: total + F.coalesce(cost, F.lit(0.0)))).alias("given"))
    stranded = read_stage(spark, f"{out}/allocation_pools", districts).groupBy("district_id", "fiscal_year") \
        .agg(F.sum("residual").alias("stranded"))
    pay = read_stage(spark, f"{out}/costed_enrolments", districts).groupBy(
        "district_id", F.col("school_year").alias("fiscal_year")).agg(
        F.sum("a_wgtc").alias("teacher_pay"))
    keys = ["district_id", "fiscal_year"]
    s = (matrix.join(given, keys, "full").join(stranded, keys, "full").join(pay, keys, "full")
         .fillna(0.0, ["matrix_total", "given", "stranded", "teacher_pay"]))
    return s.withColumn("gap", F.col("matrix_total") - F.col("given") - F.col("stranded"))

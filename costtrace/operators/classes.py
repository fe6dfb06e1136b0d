"""Stage two: enrolment weights and teacher pay spread over classes.

Each teacher-year's pay is shared among the enrolments of their included
classes in proportion to enrolment weights.  Weights depend on the class
(``wgt_std_c``, sums to 1 per class) and on the student-year (``wgt``, the
student's share of a full year split across their enrolments).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costtrace.functions.codes import div, nz, sum_money
from costtrace.operators.frames import group_mode, with_group_stats
from costtrace.sources.sinks import materialize

FIRST_EXCLUSION_YEAR = 2014


def weighted_rows(enrolment: DataFrame) -> DataFrame:
    """Enrolment rows that take part in weighting: preschool (grade -1) is
    left out, a null grade stays."""
    g = F.col("grade_level")
    return enrolment.where(g.isNull() | (g != -1))


def enrolment_weights(enrolment: DataFrame) -> DataFrame:
    """Class size and the four enrolment weights, on every weighted row.

    ``e = t_scale * clength_student``;
    ``wgt_wd = e / clength_class``;
    ``wgt_std_c = wgt_wd / sum(wgt_wd)`` over the class;
    ``wgt = e / sum(e) * (max end_student - min start_student)`` over the
    district, student and year (rows without a student form one group);
    ``wgt_attend = wgt * attendance / total_membership``.
    A sum with a null term is null, and any null, NaN, infinite or undefined
    result is 0, so a student with one unknown length gets no weight at all.
    Adds ``nstud_class``, ``wgt_wd``, ``wgt_std_c``, ``wgt``, ``wgt_attend``
    to all input columns.
    """
    rows = with_group_stats(class_shares(enrolment), ["class_id"], [
        F.count(F.lit(1)).alias("nstud_class"),
        F.sum("wgt_wd").alias("__sum_wd"),
    ])
    rows = year_weights(rows, student_years(enrolment)).withColumn("wgt_std_c", nz(div("wgt_wd", "__sum_wd")))
    return rows.withColumn("wgt_attend", attended()).drop("__sum_wd")


def class_shares(enrolment: DataFrame) -> DataFrame:
    """The weighted rows with ``wgt_wd``, the part of the class's length that each takes."""
    return weighted_rows(enrolment).withColumn("wgt_wd", nz(div(taken(), "clength_class")))


def taken() -> Column:
    """How much class time an enrolment takes."""
    return F.col("t_scale") * F.col("clength_student")


def attended() -> Column:
    return nz(div(F.col("wgt") * F.col("attendance"), "total_membership"))


STUDENT_YEAR = ["district_id", "student_id", "school_year"]


def student_years(enrolment: DataFrame) -> DataFrame:
    """What a year's weight needs to know of the student: one row per district, student and year.

    Preschool rows don't count, but their students have a row too."""
    counts = F.coalesce(F.col("grade_level") != -1, F.lit(True))
    return enrolment.groupBy(*STUDENT_YEAR).agg(
        F.when(F.count_if(counts & taken().isNull()) == 0, F.sum(F.when(counts, taken()))).alias("__sum_e"),
        (F.max(F.when(counts, F.col("end_student"))) - F.min(F.when(counts, F.col("start_student")))).alias("__span"))


def year_weights(rows: DataFrame, students: DataFrame) -> DataFrame:
    """Add ``wgt`` to enrolment rows, and what else ``students`` (from ``student_years``) has."""
    named = students.withColumnsRenamed({k: f"__s_{k}" for k in STUDENT_YEAR})
    same = reduce(and_, [rows[k].eqNullSafe(named[f"__s_{k}"]) if k == "student_id" else rows[k] == named[f"__s_{k}"]
                         for k in STUDENT_YEAR])
    return (rows.join(named, same, "left").withColumn("wgt", nz(div(taken(), "__sum_e") * F.col("__span")))
            .drop("__sum_e", "__span", *[f"__s_{k}" for k in STUDENT_YEAR]))


def teacher_exclusions(enrolment: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Teacher-years (2014 on) whose classes get no pay.

    A teacher-year is excluded when an exclusion row of its district and
    teacher has ``upper(years)`` containing ``ALL`` or the year's four digits.
    Matching is by substring, so a range such as ``2015-2018`` names only its
    two ends.  One row per excluded teacher-year with its distinct classes.
    """
    ty = (enrolment.where(F.col("teacher_id").isNotNull()
                          & (F.col("school_year") >= FIRST_EXCLUSION_YEAR))
          .groupBy("district_id", "teacher_id", "school_year")
          .agg(F.count_distinct("class_id").alias("classes")))
    ex = (exclusions.where(F.col("years").isNotNull())
          .select("district_id", "teacher_id", F.upper("years").alias("__years")).distinct())
    hit = ty.join(ex, ["district_id", "teacher_id"]).where(
        F.col("__years").contains("ALL")
        | F.col("__years").contains(F.col("school_year").cast("string")))
    return hit.groupBy("district_id", "teacher_id", "school_year").agg(
        F.first("classes").alias("classes"))


def allocate_teacher_pay(weights: DataFrame, pay: DataFrame,
                         included: F.Column) -> DataFrame:
    """Spread each teacher-year's pay over its included enrolment rows.

    ``weights``: enrolment_weights rows.  ``pay``: one row per district_id,
    school_year, teacher_id with ``comp``, ``ben``, ``wage``.  ``included``:
    the row predicate.  Over a teacher-year's included rows:
    ``a_wgtc = comp * wgt_std_c / sum(wgt_std_c)`` (``b_wgtc``, ``w_wgtc``
    likewise with ``ben``, ``wage``) and ``a_wgta = comp * wgt / sum(wgt)``;
    undefined divisions give 0, other rows get null.  ``inex_viz_class`` is 0
    unless the row is included and its ``comp`` is non-zero.
    """
    keys = ["district_id", "school_year", "teacher_id"]
    rows = weights.withColumn("included", F.coalesce(included, F.lit(False)))
    inc = rows.where("included")
    sums = inc.groupBy(*keys).agg(F.sum("wgt_std_c").alias("__s_std"),
                                  F.sum("wgt").alias("__s_wgt"))
    rates = sums.join(pay, keys, "inner").select(
        *keys,
        F.col("comp").cast("double").alias("__comp"),
        F.col("ben").cast("double").alias("__ben"),
        F.col("wage").cast("double").alias("__wage"),
        "__s_std", "__s_wgt")
    return share_pay(rows.join(rates, keys, "left")).drop("__comp", "__ben", "__wage", "__s_std", "__s_wgt")


def share_pay(rows: DataFrame) -> DataFrame:
    """The shares of ``allocate_teacher_pay``, in rows that carry their teacher-year's pay and sums of weights."""
    has = F.col("included") & F.col("__comp").isNotNull()

    def share(amount: str, weight: str, total: str):
        return F.when(has, nz(F.col(amount) * div(weight, total)))

    return rows.withColumns({
        "a_wgtc": share("__comp", "wgt_std_c", "__s_std"),
        "b_wgtc": share("__ben", "wgt_std_c", "__s_std"),
        "w_wgtc": share("__wage", "wgt_std_c", "__s_std"),
        "a_wgta": share("__comp", "wgt", "__s_wgt"),
        "inex_viz_class": F.when(F.col("included") & F.coalesce(F.col("__comp") != 0, F.lit(False)),
                                 F.lit(1)).otherwise(F.lit(0)),
    })


CLASS_TEACHER = ["class_id", "district_id", "school_year", "teacher_id"]


def class_teachers(rows: DataFrame, pay: DataFrame, excluded: DataFrame) -> DataFrame:
    """One row per class and teacher-year (``CLASS_TEACHER``) with all that its enrolments need to be costed.

    ``rows``: enrolments with ``wgt_wd`` and ``wgt``; ``pay``: as for ``allocate_teacher_pay``; ``excluded``: the
    teacher-years without pay.  A class has few such rows, so its size, the teacher's pay and the weights that share it are
    brought together here, and enrolments meet them in one join."""
    keys = CLASS_TEACHER[1:]
    counts = F.col("inex_class") == 1
    cells = materialize(rows.groupBy(*CLASS_TEACHER, "grade_level").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("wgt_wd").alias("__wd"),
        F.sum(F.when(counts, F.col("wgt_wd"))).alias("__std"), F.sum(F.when(counts, F.col("wgt"))).alias("__wgt")), "class-teachers", in_place=True)
    whole = cells.groupBy("class_id").agg(F.sum("__rows").alias("nstud_class"), F.sum("__wd").alias("__sum_wd"))
    usual = group_mode(cells, ["class_id"], "grade_level", alias="grade_level_of_class", rows=F.sum("__rows"))
    parts = (cells.groupBy(*CLASS_TEACHER).agg(F.sum("__std").alias("__std"), F.sum("__wgt").alias("__wgt"))
             .join(whole, "class_id").join(usual, "class_id"))
    sums = parts.where("__wgt IS NOT NULL").groupBy(*keys).agg(
        F.sum(nz(div("__std", "__sum_wd"))).alias("__s_std"), F.sum("__wgt").alias("__s_wgt"))
    teachers = (pay.select(*keys, *[F.col(c).cast("double").alias(f"__{c}") for c in ("comp", "ben", "wage")],
                           F.col("comp").cast("decimal(18,2)").alias("earned"))
                .join(sums, keys, "left").join(excluded.select(*keys, F.lit(True).alias("excluded")), keys, "full"))
    return parts.join(teachers, keys, "left").drop("__std", "__wgt")


def class_modal_grade(enrolment: DataFrame) -> DataFrame:
    """Each class's most common grade level (ties: non-null, then smallest),
    with its row and student counts and its smallest district, year, school
    and teacher."""
    modes = group_mode(enrolment, ["class_id"], "grade_level", alias="modal_grade")
    facts = enrolment.groupBy("class_id").agg(
        F.min("district_id").alias("district_id"),
        F.min("school_year").alias("school_year"),
        F.min("school_number").alias("school_number"),
        F.min("teacher_id").alias("teacher_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("student_id").alias("students"))
    return facts.join(modes, "class_id").select(
        "class_id", "district_id", "school_year", "school_number", "teacher_id",
        "modal_grade", "rows", "students")


def repeated_enrolments(enrolment: DataFrame) -> DataFrame:
    """Students on two or more rows of one class and year."""
    return (enrolment.where(F.col("student_id").isNotNull())
            .groupBy("district_id", "school_year", "class_id", "student_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("enrolment_id").alias("first_id"))
            .where(F.col("rows") >= 2))


def class_size_profile(enrolment: DataFrame, locations: DataFrame) -> DataFrame:
    """Class sizes per district, year and school level ('Unmapped' when the
    school is not in the crosswalk); ``small`` counts classes under 10 rows.
    A class belongs to the district, year and school of its smallest row."""
    classes = enrolment.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.min(F.struct("district_id", "school_year", "school_number")).alias("of")).select("size", "of.*")
    levels = locations.select("district_id", F.col("location").alias("school_number"),
                              "level").distinct()
    levels = levels.groupBy("district_id", "school_number").agg(F.min("level").alias("level"))
    c = classes.join(levels, ["district_id", "school_number"], "left").withColumn(
        "level", F.coalesce("level", F.lit("Unmapped")))
    return c.groupBy("district_id", "school_year", "level").agg(
        F.count(F.lit(1)).alias("classes"),
        F.avg("size").alias("mean_size"),
        F.max("size").alias("max_size"),
        F.count_if(F.col("size") < 10).alias("small"))


def teacher_pay_per_student(enrolment: DataFrame, pay: DataFrame) -> DataFrame:
    """Instructional pay of each teacher-year over the students they teach.

    ``pay``: district_id, school_year, teacher_id, comp."""
    t = (enrolment.where(F.col("inex_class") == 1)
         .groupBy("district_id", "school_year", "teacher_id")
         .agg(F.count_distinct("class_id").alias("classes"),
              F.count_distinct("student_id").alias("students"),
              F.count(F.lit(1)).alias("rows")))
    out = t.join(pay, ["district_id", "school_year", "teacher_id"], "left")
    out = out.withColumn("comp", F.coalesce("comp", F.lit(0)).cast("decimal(18,2)"))
    return out.select("district_id", "school_year", "teacher_id", "classes", "students",
                      "rows", "comp", div("comp", "students").alias("per_student"))


# The dimensions of the wide enrolment table.  Everything else, such as weights and attendance, is
# the fact's.
ENROLMENT_DIMENSIONS = {
    "student": ["student_id", "ss_id"],
    "school": ["school_number", "title_i", "title_i_program"],
    "class": ["class_id", "teacher_id", "inex_class", "inex_viz_class"],
    "course": ["core_code", "subject", "subject2", "school_course_title", "institutional_setting", "ap", "ce", "ib", "dli"],
    "tests": ["lprof", "mprof", "sprof", "lsgp", "msgp", "ssgp"],
    "demographics": ["low_income", "migrant", "mobile", "homeless", "race_american_indian", "ell_status", "gifted"],
    "special_ed": ["special_ed", "disability_code_1", "disability_code_2", "disability_code_3",
                   "environment_1", "environment_2", "environment_3"],
    "membership": ["membership_days", "yic_membership_days", "chronically_absent"],
    "progress": ["grade_level", "gpa", "hs_completion_status"],
}


def sum_pay_types(lines: DataFrame, keys: list[str]) -> DataFrame:
    """comp (S + B), ben (B) and wage (S) per key from typed pay lines."""
    t = F.col("pay_type")
    return lines.groupBy(*keys).agg(
        sum_money(F.when(t.isin("S", "B"), F.col("amount"))).alias("comp"),
        sum_money(F.when(t == "B", F.col("amount"))).alias("ben"),
        sum_money(F.when(t == "S", F.col("amount"))).alias("wage"))


def subject_teaching_costs(costed: DataFrame, enrolment: DataFrame | None, schools: DataFrame) -> DataFrame:
    """Teacher pay per student-year of class time, by district, year, school level and subject.

    ``costed``: enrolments with their share of teacher pay; ``schools``: district_id, location, level.
    Only included classes count.  Class time of teachers whose pay is unknown or 0 is told apart
    (``unpaid_student_years``), so that it doesn't make a subject look cheap.  ``enrolment`` tells the subjects,
    unless the costed rows do."""
    keys = ["district_id", "school_year", "level", "subject"]
    subject = F.when(F.col("subject") == "Math", "Mathematics").otherwise(F.col("subject"))
    rows = costed.where("included")
    if enrolment is not None:
        rows = rows.join(enrolment.select("enrolment_id", "subject"), "enrolment_id")
    rows = (rows.withColumn("subject", subject)
            .join(schools.select("district_id", F.col("location").alias("school_number"), "level"), ["district_id", "school_number"], "left")
            .withColumn("level", F.coalesce("level", F.lit("Unmapped"))))
    paid = F.col("inex_viz_class") == 1

    def total(c: str, which):
        return F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0.0))

    return rows.groupBy(*keys).agg(
        F.count_distinct(F.when(paid, F.col("class_id"))).alias("classes"),
        F.count_distinct(F.when(paid, F.col("student_id"))).alias("students"),
        total("wgt", paid).alias("student_years"), total("a_wgtc", paid).alias("teacher_pay"),
        div(total("a_wgtc", paid), total("wgt", paid)).alias("per_student_year"),
        total("wgt", ~paid).alias("unpaid_student_years"))

"""Stage-two jobs: exclusions, teacher pay spread over classes, class and
student labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.functions.codes import sum_money
from costtrace.operators import classes, labels, payroll
from costtrace.plans.payroll import TYPED_LINES_SQL
from costtrace.plans.students import ENROLMENT_WEIGHTS_SQL
from costtrace.operators.frames import decompose
from costtrace.session import new_subdir
from costtrace.sources import Tables

TEACHER_EXCLUSIONS_SQL = """
WITH ty AS (
  SELECT district_id, teacher_id, school_year, count(DISTINCT class_id) AS classes
  FROM enrolment WHERE teacher_id IS NOT NULL AND school_year >= 2014 GROUP BY ALL
)
SELECT * FROM ty WHERE EXISTS (
  SELECT 1 FROM exclusions x WHERE x.district_id = ty.district_id
   AND x.teacher_id = ty.teacher_id AND x.years IS NOT NULL
   AND (contains(upper(x.years), 'ALL')
        OR contains(upper(x.years), CAST(ty.school_year AS VARCHAR))))
"""

_STATE_ID_PAY_SQL = f"""
pay AS (
  SELECT district_id, fiscal_year AS school_year, state_id AS teacher_id,
    CAST(coalesce(sum(amount) FILTER (WHERE pay_type IN ('S', 'B')), 0) AS DOUBLE) AS comp,
    CAST(coalesce(sum(amount) FILTER (WHERE pay_type = 'B'), 0) AS DOUBLE) AS ben,
    CAST(coalesce(sum(amount) FILTER (WHERE pay_type = 'S'), 0) AS DOUBLE) AS wage
  FROM ({TYPED_LINES_SQL}) WHERE state_id IS NOT NULL GROUP BY ALL
)"""


def _teacher_pay_allocation_sql(included: str) -> str:
    return f"""
WITH {_STATE_ID_PAY_SQL},
w AS (SELECT *, coalesce({included}, false) AS included FROM ({ENROLMENT_WEIGHTS_SQL})),
s AS (
  SELECT district_id, school_year, teacher_id, sum(wgt_std_c) AS s_std, sum(wgt) AS s_wgt
  FROM w WHERE included GROUP BY ALL
), r AS (SELECT * FROM s JOIN pay USING (district_id, school_year, teacher_id)),
j AS (
  SELECT w.*, r.comp, r.ben, r.wage, r.s_std, r.s_wgt,
         w.included AND r.comp IS NOT NULL AS has
  FROM w LEFT JOIN r USING (district_id, school_year, teacher_id)
)
SELECT enrolment_id, teacher_id, included,
  CASE WHEN has THEN CASE WHEN s_std = 0 THEN 0.0 ELSE comp * wgt_std_c / s_std END END AS a_wgtc,
  CASE WHEN has THEN CASE WHEN s_std = 0 THEN 0.0 ELSE ben * wgt_std_c / s_std END END AS b_wgtc,
  CASE WHEN has THEN CASE WHEN s_std = 0 THEN 0.0 ELSE wage * wgt_std_c / s_std END END AS w_wgtc,
  CASE WHEN has THEN CASE WHEN s_wgt = 0 THEN 0.0 ELSE comp * wgt / s_wgt END END AS a_wgta,
  CASE WHEN included AND coalesce(comp <> 0, false) THEN 1 ELSE 0 END AS inex_viz_class
FROM j
"""


TEACHER_PAY_ALLOCATION_SQL = f"""
SELECT * EXCLUDE (included)
FROM ({_teacher_pay_allocation_sql('inex_class = 1 AND teacher_id IS NOT NULL')})
"""

UNALLOCATED_PAY_DEMOTION_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_LINES_SQL}) WHERE state_id IS NOT NULL),
ex AS ({TEACHER_EXCLUSIONS_SQL}),
keep AS (
  SELECT DISTINCT e.district_id, e.school_year, e.teacher_id FROM enrolment e
  WHERE e.inex_class = 1 AND e.teacher_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ex WHERE ex.district_id = e.district_id AND ex.teacher_id = e.teacher_id
     AND ex.school_year = e.school_year)
), j AS (
  SELECT t.*, pay_type IN ('S', 'B') AS before, pay_type IN ('S', 'B')
         AND k.teacher_id IS NOT NULL AS after
  FROM t LEFT JOIN keep k ON k.district_id = t.district_id AND k.school_year = t.fiscal_year
   AND k.teacher_id = t.state_id
)
SELECT district_id, fiscal_year, state_id,
  CAST(coalesce(sum(amount) FILTER (WHERE before), 0) AS DECIMAL(18,2)) AS incourse_before,
  CAST(coalesce(sum(amount) FILTER (WHERE after), 0) AS DECIMAL(18,2)) AS incourse_after,
  CAST(coalesce(sum(amount) FILTER (WHERE before), 0)
       - coalesce(sum(amount) FILTER (WHERE after), 0) AS DECIMAL(18,2)) AS demoted
FROM j GROUP BY ALL
"""

CLASS_MODAL_GRADE_SQL = """
WITH c AS (SELECT class_id, grade_level, count(*) AS n FROM enrolment GROUP BY ALL),
m AS (
  SELECT class_id, grade_level AS modal_grade, row_number() OVER (PARTITION BY class_id
    ORDER BY n DESC, grade_level IS NULL, grade_level) AS rn FROM c
)
SELECT e.class_id, min(e.district_id) AS district_id, min(e.school_year) AS school_year,
       min(e.school_number) AS school_number, min(e.teacher_id) AS teacher_id,
       any_value(m.modal_grade) AS modal_grade, count(*) AS rows,
       count(DISTINCT e.student_id) AS students
FROM enrolment e JOIN m ON m.class_id = e.class_id AND m.rn = 1
GROUP BY e.class_id
"""

PROFICIENCY_LABELS_SQL = """
WITH r AS (
  SELECT enrolment_id, round_even(lprof, 0) AS lprof_r, round_even(mprof, 0) AS mprof_r,
         round_even(sprof, 0) AS sprof_r FROM enrolment
)
SELECT *,
""" + ",\n".join(
    f"""  CASE WHEN {c}_r IS NULL THEN 'No Score' WHEN {c}_r = 1 THEN 'Below Proficient'
       WHEN {c}_r = 2 THEN 'Approaching Proficient' WHEN {c}_r = 3 THEN 'Proficient'
       WHEN {c}_r = 4 THEN 'Highly Proficient' END AS {c}_l"""
    for c in ("lprof", "mprof", "sprof")) + "\nFROM r\n"

DEMOGRAPHIC_LABELS_SQL = """
SELECT enrolment_id,
  CASE WHEN ell_status = 'Y' THEN 'ELL' ELSE 'Not ELL' END AS ell_label,
  CASE WHEN special_ed = 'Y' THEN 'Special Ed' ELSE 'Not Special Ed' END AS special_ed_label,
  CASE WHEN low_income = 1 THEN 'Low Income' ELSE 'Not Low Income' END AS low_income_label,
  CASE WHEN title_i = 1 THEN 1 ELSE 0 END AS title_i_flag,
  CASE WHEN migrant IS NULL THEN NULL WHEN migrant = 1 THEN 'Migrant' ELSE 'Not Migrant' END
    AS migrant_label,
  CASE WHEN mobile IS NULL THEN NULL WHEN mobile = 1 THEN 'Mobile' ELSE 'Not Mobile' END
    AS mobile_label,
  CASE WHEN chronically_absent IS NULL OR chronically_absent = 0 THEN 'Not Chronically Absent'
       ELSE 'Chronically Absent' END AS chronic_label,
  CASE WHEN homeless IS NULL THEN 'Not Homeless' WHEN homeless = 0 THEN 'Not homeless'
       WHEN homeless = 1 THEN 'With another family member because of loss of housing or economic hardship'
       WHEN homeless = 2 THEN 'In a motel or hotel'
       WHEN homeless = 3 THEN 'In a shelter (emergency, transitional, or domestic violence)'
       WHEN homeless = 4 THEN 'In a car, park, campground, or public place'
       WHEN homeless = 5 THEN 'Somewhere without adequate facilities (running water, heat, electricity)'
  END AS homeless_label,
  CASE WHEN homeless IS NOT NULL AND homeless <> 0 THEN 'Homeless' ELSE 'Not Homeless' END
    AS homeless_yn
FROM enrolment
"""

SERVICES_ENRICHMENT_SQL = """
SELECT e.enrolment_id, s.bus_eligible, s.bus_source, s.meal_count, s.meal_source
FROM enrolment e LEFT JOIN student_services s ON s.district_id = e.district_id
 AND s.school_year = e.school_year AND s.school_number = e.school_number
 AND s.student_id = e.student_id
"""

REPEATED_ENROLMENTS_SQL = """
SELECT district_id, school_year, class_id, student_id, count(*) AS rows,
       min(enrolment_id) AS first_id
FROM enrolment WHERE student_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

CLASS_SIZE_PROFILE_SQL = """
WITH c AS (
  SELECT size, r.district_id, r.school_year, r.school_number
  FROM (SELECT count(*) AS size, min({'district_id': district_id, 'school_year': school_year,
                                      'school_number': school_number}) AS r
        FROM enrolment GROUP BY class_id)
), l AS (
  SELECT district_id, location AS school_number, min(level) AS level FROM locations GROUP BY ALL
)
SELECT c.district_id, c.school_year, coalesce(l.level, 'Unmapped') AS level,
       count(*) AS classes, avg(size) AS mean_size, max(size) AS max_size,
       count(*) FILTER (WHERE size < 10) AS small
FROM c LEFT JOIN l USING (district_id, school_number)
GROUP BY ALL
"""

TEACHER_PAY_PER_STUDENT_SQL = f"""
WITH {_STATE_ID_PAY_SQL},
t AS (
  SELECT district_id, school_year, teacher_id, count(DISTINCT class_id) AS classes,
         count(DISTINCT student_id) AS students, count(*) AS rows
  FROM enrolment WHERE inex_class = 1 GROUP BY ALL
)
SELECT t.*, CAST(coalesce(p.comp, 0) AS DECIMAL(18,2)) AS comp,
       CASE WHEN t.students = 0 THEN NULL ELSE coalesce(p.comp, 0) / t.students END
         AS per_student
FROM t LEFT JOIN pay p ON p.district_id = t.district_id AND p.school_year = t.school_year
 AND p.teacher_id = t.teacher_id
"""

TEACHER_TURNOVER_SQL = """
WITH p AS (SELECT DISTINCT district_id, school_year, person_id FROM registry),
y AS (
  SELECT DISTINCT district_id, school_year FROM p
  WHERE school_year > (SELECT min(school_year) FROM p q WHERE q.district_id = p.district_id)
), c AS (
  SELECT y.district_id, y.school_year,
    (SELECT count(*) FROM p WHERE p.district_id = y.district_id
       AND p.school_year = y.school_year) AS present,
    (SELECT count(*) FROM p a JOIN p b ON a.person_id = b.person_id
       AND a.district_id = b.district_id AND b.school_year = a.school_year - 1
     WHERE a.district_id = y.district_id AND a.school_year = y.school_year) AS stayed,
    (SELECT count(*) FROM p WHERE p.district_id = y.district_id
       AND p.school_year = y.school_year - 1) AS before
  FROM y
)
SELECT district_id, school_year, present, stayed, present - stayed AS joined,
       before - stayed AS "left"
FROM c
"""


def state_id_pay(t: Tables) -> DataFrame:
    """Teacher-year pay from payroll lines that carry the state teacher ID."""
    lines = payroll.typed_lines(t.payroll, t.account_chart).where(F.col("state_id").isNotNull())
    lines = lines.select("district_id", F.col("fiscal_year").alias("school_year"),
                         F.col("state_id").alias("teacher_id"), "amount", "pay_type")
    return classes.sum_pay_types(lines, ["district_id", "school_year", "teacher_id"])


def teacher_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Teacher-years whose classes the exclusion list removes from pay."""
    t = Tables(spark, root)
    return classes.teacher_exclusions(t.enrolment, t.exclusions)


def teacher_pay_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each teacher-year's pay (from state-ID payroll lines) spread over
    their included enrolments."""
    t = Tables(spark, root)
    w = classes.enrolment_weights(t.enrolment)
    included = (F.col("inex_class") == 1) & F.col("teacher_id").isNotNull()
    out = classes.allocate_teacher_pay(w, state_id_pay(t), included)
    return out.select("enrolment_id", "teacher_id", "a_wgtc", "b_wgtc", "w_wgtc", "a_wgta",
                      "inex_viz_class")


def demote_unallocated(lines: DataFrame, enrolment: DataFrame,
                       excluded: DataFrame) -> DataFrame:
    """In-course pay before and after clearing teachers with no included,
    non-excluded class that year; lines carry district_id, fiscal_year,
    state_id, amount, pay_type."""
    keep = (enrolment.where((F.col("inex_class") == 1) & F.col("teacher_id").isNotNull())
            .select("district_id", "school_year", "teacher_id").distinct()
            .join(excluded.select("district_id", "school_year", "teacher_id"),
                  ["district_id", "school_year", "teacher_id"], "left_anti")
            .select("district_id", F.col("school_year").alias("fiscal_year"),
                    F.col("teacher_id").alias("state_id"), F.lit(True).alias("__keep")))
    j = lines.join(keep, ["district_id", "fiscal_year", "state_id"], "left")
    before = F.col("pay_type").isin("S", "B")
    after = before & F.col("__keep").isNotNull()
    out = j.groupBy("district_id", "fiscal_year", "state_id").agg(
        sum_money(F.when(before, F.col("amount"))).alias("incourse_before"),
        sum_money(F.when(after, F.col("amount"))).alias("incourse_after"))
    return out.withColumn("demoted", (F.col("incourse_before") - F.col("incourse_after"))
                          .cast("decimal(18,2)"))


def unallocated_pay_demotion(spark: SparkSession, root: str) -> DataFrame:
    """In-course pay cleared for teachers without an included class that year."""
    t = Tables(spark, root)
    lines = payroll.typed_lines(t.payroll, t.account_chart).where(F.col("state_id").isNotNull())
    return demote_unallocated(lines, t.enrolment,
                              classes.teacher_exclusions(t.enrolment, t.exclusions))


def class_modal_grade(spark: SparkSession, root: str) -> DataFrame:
    """Each class's most common grade level, for the class review extract."""
    return classes.class_modal_grade(Tables(spark, root).enrolment)


def proficiency_labels(spark: SparkSession, root: str) -> DataFrame:
    """Rounded proficiency scores and level labels of every enrolment."""
    return labels.proficiency_labels(Tables(spark, root).enrolment)


def demographic_labels(spark: SparkSession, root: str) -> DataFrame:
    """Published demographic labels of every enrolment."""
    return labels.demographic_labels(Tables(spark, root).enrolment)


def services_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Bus eligibility and meal counts attached to every enrolment."""
    t = Tables(spark, root)
    return labels.services_enrichment(t.enrolment, t.student_services)


def score_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Subject growth percentile and scores filled within student-year."""
    return labels.clean_scores(Tables(spark, root).enrolment)


def enrolment_dimensions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the wide enrolment table into a fact and nine dimension tables, written
    to ``out`` under their names (default: a new folder).  Returns the fact."""
    out = out or new_subdir(spark, "enrolment-tables")
    for name, part in decompose(Tables(spark, root).enrolment, classes.ENROLMENT_DIMENSIONS).items():
        part.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/fact")


def repeated_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Students on more than one row of the same class and year."""
    return classes.repeated_enrolments(Tables(spark, root).enrolment)


def class_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Class sizes per district, year and school level."""
    t = Tables(spark, root)
    return classes.class_size_profile(t.enrolment, t.locations)


def teacher_pay_per_student(spark: SparkSession, root: str) -> DataFrame:
    """Each teacher-year's instructional pay over the students they teach."""
    t = Tables(spark, root)
    return classes.teacher_pay_per_student(
        t.enrolment, state_id_pay(t).select("district_id", "school_year", "teacher_id", "comp"))


def teacher_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Registered teachers staying, joining and leaving between years."""
    return labels.teacher_turnover(Tables(spark, root).registry)

"""Jobs that set costs against time, results and capital, and grade points per course."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costtrace.functions.sqltext import div, pad
from costtrace.operators import costs, students
from costtrace.plans.expense import SPENDING_MATRIX_SQL
from costtrace.plans.runs import standin_matrix
from costtrace.plans.students import ENROLMENT_WEIGHTS_SQL, STUDENT_COST_CORE_SQL, STUDENT_YEAR_COSTS_SQL, student_year_costs
from costtrace.session import new_subdir
from costtrace.sources import Tables
from costtrace.sources.sinks import materialize, write_table

STUDENT_COST_HISTORY_SQL = f"""
WITH y AS (
  SELECT student_id, school_year, count(DISTINCT district_id) AS districts, sum(total_cost) AS year_cost
  FROM ({STUDENT_YEAR_COSTS_SQL}) GROUP BY ALL
)
SELECT *, count(*) OVER w AS years_to_date, sum(year_cost) OVER w AS cost_to_date,
       lag(school_year) OVER w AS prior_year, school_year - lag(school_year) OVER w - 1 AS skipped
FROM y WINDOW w AS (PARTITION BY student_id ORDER BY school_year)
"""

SPENDING_AND_PERFORMANCE_SQL = f"""
WITH core AS ({STUDENT_COST_CORE_SQL}),
s AS (
  SELECT c.district_id, c.school_year, c.student_id, sum(c.total_cost) AS cost, avg(e.lprof) AS language,
         avg(e.mprof) AS math, avg(e.sprof) AS science
  FROM core c JOIN enrolment e USING (enrolment_id) GROUP BY ALL
), l AS (
  SELECT district_id, school_year, cost, 'language' AS subject, language AS score FROM s
  UNION ALL SELECT district_id, school_year, cost, 'math', math FROM s
  UNION ALL SELECT district_id, school_year, cost, 'science', science FROM s
), g AS (
  SELECT district_id, school_year, subject, count(*) AS students, avg(cost) AS mean_cost, avg(score) AS mean_score,
         max(cost) - min(cost) >= 1 AND max(score) - min(score) >= 0.001 AS vary,
         covar_pop(cost, score) AS cov, var_pop(cost) AS vc, var_pop(score) AS vs
  FROM l WHERE score IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (vary, cov, vc, vs), CASE WHEN vary THEN cov / sqrt(vc) / sqrt(vs) END AS correlation,
       CASE WHEN vary THEN 1000 * cov / vc END AS slope
FROM g
"""

CAPITAL_COST_BASES_SQL = f"""
WITH rec AS (
  SELECT enrolment_id, district_id, school_year, school_number, student_id, wgt
  FROM ({ENROLMENT_WEIGHTS_SQL}) WHERE student_id IS NOT NULL
), m AS (
  SELECT district_id, fiscal_year, location, subcode, total FROM ({SPENDING_MATRIX_SQL})
  UNION ALL SELECT district_id, fiscal_year, {pad('location', 3)}, subcode, total FROM depreciation
), k AS (
  SELECT *, CASE subcode WHEN 'D50' THEN 'actual' WHEN 'Y99' THEN 'depreciated' ELSE 'other' END AS kind
  FROM m WHERE subcode <> 'X99'
), schools AS (SELECT district_id, school_year, school_number, sum(wgt) AS ws FROM rec GROUP BY ALL),
p AS (
  SELECT k.district_id, k.fiscal_year, s.school_number, k.kind, CAST(sum(k.total) AS DOUBLE) AS money
  FROM k LEFT JOIN schools s ON s.district_id = k.district_id AND s.school_year = k.fiscal_year
   AND s.school_number = k.location GROUP BY ALL
), w AS (
  SELECT district_id, school_year, school_number, ws FROM schools
  UNION ALL SELECT district_id, school_year, NULL, sum(ws) FROM schools GROUP BY ALL
), rates AS (
  SELECT p.district_id, p.fiscal_year, p.school_number, p.kind, {div('p.money', 'w.ws')} AS rate
  FROM p JOIN w ON w.district_id = p.district_id AND w.school_year = p.fiscal_year
   AND w.school_number IS NOT DISTINCT FROM p.school_number
), c AS (
  SELECT r.* EXCLUDE (wgt), coalesce(sum(r.wgt * q.rate) FILTER (WHERE q.kind = 'other'), 0) AS other_cost,
         coalesce(sum(r.wgt * q.rate) FILTER (WHERE q.kind = 'actual'), 0) AS actual_cost,
         coalesce(sum(r.wgt * q.rate) FILTER (WHERE q.kind = 'depreciated'), 0) AS depreciated_expense
  FROM rec r LEFT JOIN rates q ON q.district_id = r.district_id AND q.fiscal_year = r.school_year
   AND (q.school_number IS NULL OR q.school_number = r.school_number)
  GROUP BY r.enrolment_id, r.district_id, r.school_year, r.school_number, r.student_id
)
SELECT *, other_cost + depreciated_expense AS all_nocd, other_cost + actual_cost AS all_cd FROM c
"""

COURSE_GRADE_POINTS_SQL = """
WITH g AS (
  SELECT district_id, school_year, ss_id, teacher_id, avg(gpa_points) AS points,
         CASE WHEN length(core_code) = 10 THEN '0' || core_code ELSE core_code END AS course
  FROM grades GROUP BY ALL
)
SELECT e.enrolment_id, coalesce(g.points, e.gpa) AS grade_points,
       CASE WHEN g.points IS NOT NULL THEN 'course' WHEN e.gpa IS NOT NULL THEN 'gpa' END AS source,
       coalesce(e.ell_status = 'Y', false) OR coalesce(e.chronically_absent = 1, false)
         OR coalesce(e.gpa < 2, false) OR coalesce(g.points < 1.999999, false) AS at_risk
FROM enrolment e LEFT JOIN g ON g.district_id = e.district_id AND g.school_year = e.school_year
 AND g.ss_id = e.ss_id AND g.teacher_id = e.teacher_id
 AND g.course = CASE WHEN length(e.core_code) = 10 THEN '0' || e.core_code ELSE e.core_code END
"""


RESTATED_SCHOOL_COSTS_SQL = f"""
WITH c AS ({STUDENT_COST_CORE_SQL.replace("FROM ledger", "FROM ledger WHERE posting_date IS NULL OR posting_date < make_timestamp(fiscal_year, 7, 1, 0, 0, 0)")}),
l AS ({STUDENT_COST_CORE_SQL.replace("FROM ledger", "FROM ledger WHERE posting_date >= make_timestamp(fiscal_year, 7, 1, 0, 0, 0)")}),
s AS (
  SELECT c.district_id, c.school_year, c.school_number, count(DISTINCT c.student_id) AS students,
         sum(c.total_cost) AS closing_cost, sum(l.total_cost) AS late_cost
  FROM c JOIN l USING (enrolment_id) GROUP BY ALL
)
SELECT *, closing_cost + late_cost AS final_cost, closing_cost / students AS closing_per_student,
       (closing_cost + late_cost) / students AS final_per_student
FROM s
"""

TEACHER_EXPERIENCE_BY_GROUP_SQL = f"""
WITH r AS (SELECT DISTINCT district_id, school_year, person_id AS teacher_id, nonintern_yrs AS years FROM registry),
w AS (
  SELECT w.*, r.years FROM ({ENROLMENT_WEIGHTS_SQL}) w LEFT JOIN r USING (district_id, school_year, teacher_id)
  WHERE inex_class = 1 AND teacher_id IS NOT NULL
), g AS (
  SELECT *, 'low_income' AS "group", coalesce(low_income = 1, false) AS member FROM w
  UNION ALL SELECT *, 'special_ed', coalesce(special_ed = 'Y', false) FROM w
  UNION ALL SELECT *, 'ell', coalesce(ell_status = 'Y', false) FROM w
)
SELECT district_id, school_year, "group",
       count(DISTINCT student_id) FILTER (WHERE member) AS member_students,
       count(DISTINCT student_id) FILTER (WHERE NOT member) AS other_students,
       {div("sum(wgt * years) FILTER (WHERE member)", "sum(wgt) FILTER (WHERE member AND years IS NOT NULL)")} AS member_experience,
       {div("sum(wgt * years) FILTER (WHERE NOT member)", "sum(wgt) FILTER (WHERE NOT member AND years IS NOT NULL)")} AS other_experience,
       {div("coalesce(sum(wgt) FILTER (WHERE years IS NULL), 0)", "sum(wgt)")} AS unknown_share
FROM g GROUP BY ALL
"""


def student_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """What each student's schooling cost every year and so far, across districts."""
    return students.cost_history(student_year_costs(spark, root))


def spending_and_performance(spark: SparkSession, root: str) -> DataFrame:
    """Whether students on whom more is spent score higher, by district, year and subject."""
    return students.spending_and_performance(student_year_costs(spark, root), Tables(spark, root).enrolment)


def capital_cost_bases(spark: SparkSession, root: str) -> DataFrame:
    """Every student's cost with capital as depreciation and as payments.  The comparison with the
    spending matrix per district and year is written beside it, as `reconciliation`."""
    t, out = Tables(spark, root), new_subdir(spark, "capital-bases")
    money = materialize(students.capital_money(standin_matrix(t), t.depreciation), "capital-money")
    costs_ = materialize(students.capital_cost_bases(money, t.enrolment), "capital-costs")
    write_table(students.capital_reconciliation(money, costs_), f"{out}/reconciliation")
    return costs_


def course_grade_points(spark: SparkSession, root: str) -> DataFrame:
    """Each enrolment's grade points in its course, and whether the student is at risk."""
    t = Tables(spark, root)
    return costs.course_grade_points(t.enrolment, t.grades)


def restated_school_costs(spark: SparkSession, root: str) -> DataFrame:
    """How postings after the fiscal year's end change each school's cost per student."""
    t = Tables(spark, root)
    return students.restated_school_costs(t.ledger, t.enrolment)


def teacher_experience_by_group(spark: SparkSession, root: str) -> DataFrame:
    """How experienced the teachers of each student group are, against those of other students."""
    t = Tables(spark, root)
    return students.teacher_experience_by_group(t.enrolment, t.registry)

"""Stage-one jobs: payroll cleaning, teacher name matching and pay typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.functions.sqltext import digits_int, pad
from costtrace.operators import identity, linkage, payroll
from costtrace.sources import Tables
from costtrace.sources.sinks import materialize

CANONICAL_NAMES_SQL = """
WITH c AS (
  SELECT district_id, employee_id, upper(name) AS cand, count(*) AS n
  FROM payroll GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY district_id, employee_id
                               ORDER BY n DESC, cand IS NULL, cand) AS rn,
         count(*) OVER (PARTITION BY district_id, employee_id) AS spellings,
         sum(n) OVER (PARTITION BY district_id, employee_id) AS lines
  FROM c
)
SELECT district_id, employee_id, cand AS canonical_name, spellings, CAST(lines AS BIGINT) AS lines
FROM r WHERE rn = 1
"""

PAYROLL_COLLAPSE_SQL = f"""
WITH names AS ({CANONICAL_NAMES_SQL})
SELECT p.district_id, p.fiscal_year, p.employee_id, n.canonical_name AS name, p.account_no,
       p.description, p.job_desc, p.state_id, CAST(sum(p.amount) AS DECIMAL(18,2)) AS amount,
       count(*) AS lines
FROM payroll p LEFT JOIN names n USING (district_id, employee_id)
GROUP BY ALL
"""

_PARTS = "list_transform(string_split(account_no, '-'), lambda x: trim(x))"


def _part(i5: int, i6: int) -> str:
    return f"(CASE len(parts) WHEN 6 THEN parts[{i6 + 1}] WHEN 5 THEN parts[{i5 + 1}] END)"


def _padded(i5: int, i6: int, width: int) -> str:
    return f"(CASE WHEN {_part(i5, i6)} = '' THEN NULL ELSE {pad(_part(i5, i6), width)} END)"


_SEGMENT_COLUMNS = f"""
  {digits_int(_part(0, 0))} AS u_fund,
  {_padded(1, 1, 3)} AS u_location,
  {_padded(2, 3, 4)} AS u_program,
  {digits_int(_part(3, 4))} AS u_function,
  {digits_int(_part(4, 5))} AS u_object"""

ACCOUNT_SEGMENTS_SQL = f"""
WITH a AS (
  SELECT account_no, {_PARTS} AS parts
  FROM (SELECT DISTINCT account_no FROM payroll WHERE account_no IS NOT NULL)
)
SELECT account_no, CASE WHEN len(parts) IN (5, 6) THEN len(parts) ELSE 0 END AS layout,
{_SEGMENT_COLUMNS}
FROM a
"""

OBJECT_PAY_TYPES_SQL = """
SELECT CAST(trim(code) AS INTEGER) AS u_object, min(pay_type) AS chart_pay_type
FROM account_chart
WHERE segment = 'object' AND pay_type IS NOT NULL AND regexp_full_match(trim(code), '[0-9]+')
GROUP BY 1
"""

TYPED_LINES_SQL = f"""
WITH s AS (SELECT *, {_PARTS} AS parts FROM payroll),
seg AS (SELECT * EXCLUDE (parts), {_SEGMENT_COLUMNS} FROM s),
ot AS ({OBJECT_PAY_TYPES_SQL})
SELECT seg.*, CASE WHEN seg.u_object BETWEEN 200 AND 299 THEN 'B' ELSE ot.chart_pay_type END
  AS pay_type
FROM seg LEFT JOIN ot USING (u_object)
"""

PAY_OUTLIERS_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
s AS (
  SELECT district_id, fiscal_year, employee_id,
         CAST(coalesce(sum(amount) FILTER (WHERE pay_type = 'S'), 0) AS DECIMAL(18,2)) AS salary
  FROM t GROUP BY ALL
), names AS ({CANONICAL_NAMES_SQL})
SELECT s.district_id, s.fiscal_year, s.employee_id, n.canonical_name, s.salary,
       CASE WHEN s.salary < 5000 THEN 'low' ELSE 'high' END AS kind
FROM s LEFT JOIN names n USING (district_id, employee_id)
WHERE s.salary <> 0 AND (s.salary < 5000 OR s.salary > 100000)
"""

UNTYPED_PAY_LINES_SQL = f"""
SELECT district_id, fiscal_year,
       CASE WHEN u_object IS NULL THEN 'bad account' ELSE 'unknown object' END AS reason,
       count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM ({TYPED_LINES_SQL}) WHERE pay_type IS NULL
GROUP BY ALL
"""

CONFLICTING_DESCRIPTIONS_SQL = f"""
SELECT district_id, u_object, count(DISTINCT description) AS descriptions,
       min(description) AS sample
FROM ({TYPED_LINES_SQL})
WHERE u_object IS NOT NULL AND description IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT description) > 1
"""

DISTRICT_PAYROLL_SUMMARY_SQL = f"""
SELECT district_id, fiscal_year, count(DISTINCT employee_id) AS employees,
       count(DISTINCT state_id) AS teachers,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_type = 'S'), 0) AS DECIMAL(18,2)) AS pay_s,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_type = 'B'), 0) AS DECIMAL(18,2)) AS pay_b,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_type = 'O'), 0) AS DECIMAL(18,2)) AS pay_o,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_type = 'NB'), 0) AS DECIMAL(18,2)) AS pay_nb,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_type IS NULL), 0) AS DECIMAL(18,2)) AS untyped,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM ({TYPED_LINES_SQL}) GROUP BY ALL
"""

NAME_VARIANTS_SQL = """
WITH p AS (
  SELECT DISTINCT person_id, district_id, school_year, upper(first_name) AS f,
         upper(middle_name) AS m, upper(last_name) AS l, upper(maiden_name) AS n
  FROM registry
), v AS (
  SELECT person_id, district_id, school_year, unnest([
    l || ', ' || f, l || ', ' || f || ' ' || m, l || ', ' || f || ' ' || substring(m, 1, 1),
    n || ', ' || f, n || ', ' || f || ' ' || m, n || ', ' || f || ' ' || substring(m, 1, 1),
    l || '-' || n || ', ' || f, n || '-' || l || ', ' || f,
    f || ' ' || l, f || ' ' || m || ' ' || l, f || ' ' || substring(m, 1, 1) || ' ' || l,
    l || ', ' || m, l || ', ' || substring(f, 1, 5)]) AS name_text,
    unnest(range(1, 14)) AS variant
  FROM p
)
SELECT person_id, district_id, school_year, CAST(variant AS INTEGER) AS variant, name_text
FROM v WHERE name_text IS NOT NULL AND trim(name_text) <> ''
"""

_PAIRS_SQL = f"""
teachers AS (
  SELECT DISTINCT district_id, school_year, teacher_id FROM enrolment
  WHERE inex_class = 1 AND teacher_id IS NOT NULL
), tv AS (
  SELECT t.district_id, t.school_year, t.teacher_id, v.variant, v.name_text
  FROM teachers t JOIN ({NAME_VARIANTS_SQL}) v ON v.person_id = t.teacher_id
   AND v.district_id = t.district_id AND v.school_year = t.school_year
), names AS ({CANONICAL_NAMES_SQL}),
emp AS (
  SELECT DISTINCT p.district_id, p.fiscal_year AS school_year, p.employee_id,
         n.canonical_name AS employee_name
  FROM payroll p JOIN names n USING (district_id, employee_id)
  WHERE n.canonical_name IS NOT NULL
), tk AS (
  SELECT *, CASE WHEN pos = 0 THEN name_text
                 ELSE substring(name_text, 1, pos - 1) || substring(name_text, pos + 1) END AS k
  FROM (SELECT *, unnest(range(0, length(name_text) + 1)) AS pos FROM tv)
), ek AS (
  SELECT *, CASE WHEN pos = 0 THEN employee_name
                 ELSE substring(employee_name, 1, pos - 1) || substring(employee_name, pos + 1)
            END AS k
  FROM (SELECT *, unnest(range(0, length(employee_name) + 1)) AS pos FROM emp)
), cand AS (
  SELECT tk.district_id, tk.school_year, tk.teacher_id, tk.variant, tk.name_text,
         ek.employee_id, ek.employee_name,
         CASE WHEN tk.pos = 0 AND ek.pos = 0 THEN 0
              WHEN tk.pos = 0 OR ek.pos = 0 THEN 1
              WHEN tk.pos = ek.pos THEN CASE WHEN tk.name_text = ek.employee_name THEN 0 ELSE 1 END
              WHEN abs(tk.pos - ek.pos) = 1
                   AND substring(tk.name_text, tk.pos, 1) = substring(ek.employee_name, ek.pos, 1)
                THEN CASE WHEN tk.name_text = ek.employee_name THEN 0 ELSE 1 END
         END AS d
  FROM tk JOIN ek ON tk.district_id = ek.district_id AND tk.school_year = ek.school_year
   AND tk.k = ek.k
), pairs AS (
  SELECT district_id, school_year, teacher_id, variant, name_text, employee_id, employee_name,
         CAST(min(d) AS INTEGER) AS distance
  FROM cand WHERE d IS NOT NULL GROUP BY ALL
)"""

FUZZY_NAME_PAIRS_SQL = f"WITH {_PAIRS_SQL}\nSELECT * FROM pairs"

_MATCHES_SQL = f"""{_PAIRS_SQL},
pp AS (SELECT *, variant + 13 * distance AS pass FROM pairs),
matches AS (
  SELECT district_id, school_year, teacher_id, employee_id, CAST(pass AS INTEGER) AS pass,
         variant, distance, name_text, employee_name
  FROM pp WHERE pass = (SELECT min(q.pass) FROM pp q WHERE q.district_id = pp.district_id
                        AND q.school_year = pp.school_year AND q.teacher_id = pp.teacher_id)
)"""

TEACHER_NAME_MATCHES_SQL = f"WITH {_MATCHES_SQL}\nSELECT * FROM matches"

UNMATCHED_TEACHERS_SQL = f"""
WITH {_MATCHES_SQL},
reg AS (
  SELECT person_id AS teacher_id, district_id, school_year, min(upper(first_name)) AS first_name,
         min(upper(last_name)) AS last_name
  FROM registry GROUP BY ALL
)
SELECT t.district_id, t.school_year, t.teacher_id, r.teacher_id IS NOT NULL AS has_registry,
       r.first_name, r.last_name,
       (SELECT count(DISTINCT class_id) FROM enrolment e WHERE e.inex_class = 1
         AND e.teacher_id = t.teacher_id AND e.district_id = t.district_id
         AND e.school_year = t.school_year) AS classes
FROM teachers t LEFT JOIN reg r USING (district_id, school_year, teacher_id)
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.district_id = t.district_id
                  AND m.school_year = t.school_year AND m.teacher_id = t.teacher_id)
"""

AMBIGUOUS_MATCHES_SQL = f"""
WITH {_MATCHES_SQL}
SELECT district_id, school_year, 'teacher' AS side, CAST(teacher_id AS VARCHAR) AS id,
       count(DISTINCT employee_id) AS partners
FROM matches GROUP BY district_id, school_year, teacher_id HAVING count(DISTINCT employee_id) > 1
UNION ALL
SELECT district_id, school_year, 'employee', employee_id, count(DISTINCT teacher_id)
FROM matches GROUP BY district_id, school_year, employee_id HAVING count(DISTINCT teacher_id) > 1
"""

MATCH_CROSSWALK_SQL = f"""
WITH {_MATCHES_SQL},
reg AS (
  SELECT DISTINCT person_id AS teacher_id, district_id, school_year,
         upper(first_name) || ' ' || upper(last_name) AS teacher_name
  FROM registry
)
SELECT m.district_id, m.teacher_id, r.teacher_name, m.employee_id, m.employee_name,
       min(m.school_year) AS first_year, max(m.school_year) AS last_year
FROM matches m LEFT JOIN reg r USING (district_id, school_year, teacher_id)
GROUP BY ALL
"""

FLAGGED_PAYROLL_SQL = f"""
WITH {_MATCHES_SQL},
c AS ({PAYROLL_COLLAPSE_SQL}),
s AS (SELECT *, {_PARTS} AS parts FROM c),
seg AS (SELECT * EXCLUDE (parts, lines), {_SEGMENT_COLUMNS} FROM s),
ot AS ({OBJECT_PAY_TYPES_SQL}),
typed AS (
  SELECT seg.*, CASE WHEN seg.u_object BETWEEN 200 AND 299 THEN 'B' ELSE ot.chart_pay_type END
    AS pay_type
  FROM seg LEFT JOIN ot USING (u_object)
), lk AS (SELECT DISTINCT district_id, school_year AS fiscal_year, employee_id FROM matches)
SELECT typed.*, lk.employee_id IS NOT NULL AS linked,
       CASE WHEN lk.employee_id IS NOT NULL AND pay_type IN ('S', 'B') THEN 1 ELSE 0 END AS incourse
FROM typed LEFT JOIN lk USING (district_id, fiscal_year, employee_id)
"""

BENEFIT_DEMOTION_SQL = f"""
WITH f AS ({FLAGGED_PAYROLL_SQL}),
d AS (
  SELECT district_id, fiscal_year, employee_id FROM f WHERE linked
  GROUP BY ALL
  HAVING coalesce(sum(amount) FILTER (WHERE pay_type = 'S'), 0) = 0
     AND coalesce(sum(amount) FILTER (WHERE pay_type = 'O'), 0) <> 0
), j AS (
  SELECT f.*, coalesce(d.employee_id IS NOT NULL AND f.pay_type = 'B', false) AS demoted
  FROM f LEFT JOIN d USING (district_id, fiscal_year, employee_id)
)
SELECT district_id, fiscal_year, employee_id, name, account_no, description, job_desc, state_id,
       amount, CASE WHEN demoted THEN 'NB' ELSE pay_type END AS pay_type,
       CASE WHEN demoted THEN 0 ELSE incourse END AS incourse, demoted
FROM j
"""

YEARLY_INSTRUCTIONAL_PAY_SQL = f"""
SELECT district_id, fiscal_year,
  CAST(coalesce(sum(amount) FILTER (WHERE incourse = 1), 0) AS DECIMAL(18,2)) AS incourse_pay,
  CAST(coalesce(sum(amount) FILTER (WHERE incourse = 1 AND pay_type = 'S'), 0)
       AS DECIMAL(18,2)) AS salary,
  CAST(coalesce(sum(amount) FILTER (WHERE incourse = 1 AND pay_type = 'B'), 0)
       AS DECIMAL(18,2)) AS benefits,
  CAST(sum(amount) AS DECIMAL(18,2)) AS all_pay
FROM ({FLAGGED_PAYROLL_SQL}) GROUP BY ALL
"""

PAYROLL_LEDGER_RECONCILIATION_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
years AS (
  SELECT DISTINCT district_id, fiscal_year FROM payroll
  UNION SELECT DISTINCT district_id, fiscal_year FROM ledger
), grid AS (SELECT * FROM years, (VALUES ('pay'), ('benefits')) k(kind)),
p AS (
  SELECT district_id, fiscal_year,
         CASE WHEN u_object BETWEEN 100 AND 199 THEN 'pay' ELSE 'benefits' END AS kind,
         sum(amount) AS payroll
  FROM t WHERE u_object BETWEEN 100 AND 299 GROUP BY ALL
), e AS (
  SELECT district_id, fiscal_year,
         CASE WHEN u_object BETWEEN 100 AND 199 THEN 'pay' ELSE 'benefits' END AS kind,
         sum(total) AS expense
  FROM ledger WHERE u_object BETWEEN 100 AND 299 GROUP BY ALL
), g AS (
  SELECT grid.*, CAST(coalesce(p.payroll, 0) AS DECIMAL(18,2)) AS payroll,
         CAST(coalesce(e.expense, 0) AS DECIMAL(18,2)) AS expense
  FROM grid LEFT JOIN p USING (district_id, fiscal_year, kind)
  LEFT JOIN e USING (district_id, fiscal_year, kind)
), h AS (
  SELECT *, CAST(expense - payroll AS DECIMAL(18,2)) AS diff,
         CASE WHEN expense <> 0 THEN 100.0 * CAST(payroll - expense AS DOUBLE) / CAST(expense AS DOUBLE)
         END AS percent_diff
  FROM g
)
SELECT district_id, fiscal_year, kind, 'payroll' AS source, payroll AS amount, diff, percent_diff FROM h
UNION ALL
SELECT district_id, fiscal_year, kind, 'expense', expense, diff, percent_diff FROM h
"""


def _names(t: Tables) -> DataFrame:
    return payroll.canonical_names(t.payroll)


def payroll_canonical_names(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent upper-cased spelling of each employee's name."""
    return _names(Tables(spark, root))


def payroll_collapse(spark: SparkSession, root: str) -> DataFrame:
    """Payroll collapsed to one row per combination of non-amount columns."""
    return payroll.collapse(Tables(spark, root).payroll)


def account_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct payroll account number split into its segments."""
    return payroll.account_segments(Tables(spark, root).payroll)


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every registered teacher's name in the 13 ranked spellings."""
    return linkage.name_variants(Tables(spark, root).registry)


def _pairs(t: Tables) -> DataFrame:
    employees = linkage.employee_names(t.payroll, _names(t))
    return linkage.fuzzy_name_pairs(linkage.teacher_years(t.enrolment),
                                    linkage.name_variants(t.registry), employees)


def matches_of(t: Tables) -> DataFrame:
    return linkage.match_names(_pairs(t))


def fuzzy_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Teacher spellings and employee names of a district-year within one edit."""
    return _pairs(Tables(spark, root))


def teacher_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each teacher-year's employees found at its first successful name pass."""
    return matches_of(Tables(spark, root))


def unmatched_teachers(spark: SparkSession, root: str) -> DataFrame:
    """Teacher-years with included classes that no name pass links."""
    t = Tables(spark, root)
    return linkage.unmatched_teachers(linkage.teacher_years(t.enrolment), matches_of(t),
                                      t.registry, t.enrolment)


def ambiguous_matches(spark: SparkSession, root: str) -> DataFrame:
    """Name matches that are not one-to-one within a year."""
    return linkage.ambiguous_matches(matches_of(Tables(spark, root)))


def match_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Teacher ID and name to employee ID and name pairs found by matching."""
    t = Tables(spark, root)
    return linkage.match_crosswalk(matches_of(t), t.registry)


def flagged_of(t: Tables) -> DataFrame:
    """Flagged payroll; description columns that only some districts deliver come last."""
    linked = matches_of(t).select("district_id", F.col("school_year").alias("fiscal_year"),
                                  "employee_id")
    flagged = payroll.flag_payroll(payroll.collapse(t.payroll), t.account_chart, linked)
    return flagged.select(*payroll.FLAGGED_COLUMNS, *payroll.local_descriptions(t.payroll))


def flagged_payroll(spark: SparkSession, root: str) -> DataFrame:
    """The collapsed payroll with segments, pay type and in-course flag."""
    return flagged_of(Tables(spark, root))


def benefit_demotion(spark: SparkSession, root: str) -> DataFrame:
    """Benefits of linked employee-years without instructional salary moved
    to non-instructional benefits."""
    d = payroll.demote_benefits(flagged_of(Tables(spark, root)))
    return d.select(*payroll.LINE_KEYS, "amount", "pay_type", "incourse", "demoted")


def yearly_instructional_pay(spark: SparkSession, root: str) -> DataFrame:
    """Instructional pay by district and year from the flagged payroll."""
    return payroll.yearly_instructional_pay(flagged_of(Tables(spark, root)))


def pay_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Employee-years with implausibly low or high instructional salary."""
    t = Tables(spark, root)
    return payroll.pay_outliers(payroll.typed_lines(t.payroll, t.account_chart), _names(t))


def untyped_pay_lines(spark: SparkSession, root: str) -> DataFrame:
    """Payroll money that no pay type covers, by reason."""
    t = Tables(spark, root)
    return payroll.untyped_pay_lines(payroll.typed_lines(t.payroll, t.account_chart))


def conflicting_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Payroll object codes with more than one description in a district."""
    return payroll.conflicting_descriptions(Tables(spark, root).payroll)


def district_payroll_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and pay by pay type per district and year."""
    t = Tables(spark, root)
    return payroll.district_payroll_summary(payroll.typed_lines(t.payroll, t.account_chart))


def payroll_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Pay and benefits in payroll against the ledger per district-year."""
    t = Tables(spark, root)
    return payroll.reconcile_payroll(payroll.with_segments(t.payroll), t.ledger)


def teacher_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Teacher IDs and payroll employees tied by name matches or supplied
    IDs, grouped into connected identities."""
    t = Tables(spark, root)
    edges = materialize(identity.identity_edges(matches_of(t), t.payroll), "identity-edges")
    return identity.identity_clusters(edges)

"""Stage-three jobs: ledger codes, default and final subcodes, adjustments,
transportation split and the spending matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costtrace.functions.codes import location_code, program_code, sum_money
from costtrace.functions.sqltext import pad
from costtrace.operators import expense, suggest
from costtrace.plans.payroll import FLAGGED_PAYROLL_SQL, flagged_of
from costtrace.sources import Tables

LEDGER_LOCATION_MAPPING_SQL = f"""
WITH l AS (
  SELECT district_id, {pad('location', 3)} AS location, min(trim(school_name)) AS school_name,
         min(level) AS level
  FROM locations GROUP BY ALL
), r AS (
  SELECT district_id, u_location, {pad('u_location', 3)} AS location, count(*) AS rows,
         CAST(sum(total) AS DECIMAL(18,2)) AS total
  FROM ledger GROUP BY ALL
)
SELECT r.district_id, r.u_location, r.location, l.school_name IS NOT NULL AS mapped,
       l.school_name, l.level, r.rows, r.total
FROM r LEFT JOIN l USING (district_id, location)
"""

PROGRAM_EFFECTIVE_CHART_SQL = f"""
WITH years AS (SELECT DISTINCT fiscal_year FROM ledger),
p AS (
  SELECT {pad('code', 4)} AS u_program, description, subcode, start_year
  FROM account_chart WHERE segment = 'program'
), codes AS (SELECT DISTINCT u_program FROM p),
cand AS (
  SELECT c.u_program, y.fiscal_year, p.description, p.subcode,
         p.start_year IS NOT NULL AS updated,
         row_number() OVER (PARTITION BY c.u_program, y.fiscal_year
                            ORDER BY p.start_year IS NULL, p.start_year DESC, p.description) AS rn
  FROM codes c CROSS JOIN years y
  JOIN p ON p.u_program = c.u_program AND (p.start_year IS NULL OR p.start_year <= y.fiscal_year)
)
SELECT c.u_program, y.fiscal_year, cand.description, cand.subcode,
       coalesce(cand.updated, false) AS updated
FROM codes c CROSS JOIN years y
LEFT JOIN cand ON cand.u_program = c.u_program AND cand.fiscal_year = y.fiscal_year
 AND cand.rn = 1
"""

_CHART_SQL = """
obj AS (SELECT code, min(subcode) AS object_subcode FROM account_chart
        WHERE segment = 'object' GROUP BY code),
fn AS (SELECT code, min(subcode) AS function_subcode FROM account_chart
       WHERE segment = 'function' GROUP BY code),
fund AS (SELECT code, min(description) AS fund_desc FROM account_chart
         WHERE segment = 'fund' GROUP BY code)"""


def _default_sql(rows: str) -> str:
    """Default subcode columns over a CTE ``rows`` with normalised codes."""
    return f"""
eff AS ({PROGRAM_EFFECTIVE_CHART_SQL}),
{_CHART_SQL},
d AS (
  SELECT r.*, f.fund_desc, e.subcode AS program_subcode, o.object_subcode, n.function_subcode
  FROM {rows} r
  LEFT JOIN eff e ON e.u_program = r.program AND e.fiscal_year = r.fiscal_year
  LEFT JOIN obj o ON o.code = CAST(r.u_object AS VARCHAR)
  LEFT JOIN fn n ON n.code = CAST(r.u_function AS VARCHAR)
  LEFT JOIN fund f ON f.code = CAST(r.u_fund AS VARCHAR)
), dd AS (
  SELECT *, coalesce(program_subcode, object_subcode, function_subcode) AS default_subcode,
         CASE WHEN program_subcode IS NOT NULL THEN 'program'
              WHEN object_subcode IS NOT NULL THEN 'object'
              WHEN function_subcode IS NOT NULL THEN 'function' END AS default_source
  FROM d
)"""


DEFAULT_SUBCODE_SQL = f"""
WITH c AS (
  SELECT district_id, fiscal_year, u_fund, {pad('u_location', 3)} AS location,
         {pad('u_program', 4)} AS program, u_function, u_object, count(*) AS rows,
         CAST(sum(total) AS DECIMAL(18,2)) AS total
  FROM ledger GROUP BY ALL
), {_default_sql('c')}
SELECT district_id, fiscal_year, u_fund, location, program, u_function, u_object, fund_desc,
       program_subcode, object_subcode, function_subcode, default_subcode, default_source,
       rows, total
FROM dd
"""

_LEDGER_DEFAULTS_SQL = f"""
lr AS (
  SELECT *, {pad('u_location', 3)} AS location, {pad('u_program', 4)} AS program FROM ledger
), {_default_sql('lr')}"""

LEDGER_PAYROLL_MERGE_SQL = f"""
WITH f AS ({FLAGGED_PAYROLL_SQL})
SELECT district_id, fiscal_year, 'ledger' AS source, u_fund, {pad('u_location', 3)} AS u_location,
       {pad('u_program', 4)} AS u_program, u_function, u_object, name, description, total,
       CAST(NULL AS INTEGER) AS incourse
FROM ledger WHERE u_object IS NOT NULL AND (u_object < 100 OR u_object >= 300)
UNION ALL
SELECT district_id, fiscal_year, 'payroll', u_fund, u_location, u_program, u_function,
       u_object, name, description, amount, incourse
FROM f
"""

MINOR_FUND_SUPPLEMENTS_SQL = f"""
SELECT a.district_id, a.fiscal_year, a.u_fund, {pad('d.district_location', 3)} AS u_location,
       '0000' AS u_program, 0 AS u_function, 0 AS u_object, 'State Audit Adjustment' AS name,
       'CAFR ADJUSTMENT' AS description, CAST(a.difference AS DECIMAL(18,2)) AS total,
       CASE a.u_fund WHEN 21 THEN 'E18' WHEN 23 THEN 'X99' WHEN 26 THEN 'X99'
                     WHEN 51 THEN 'N01' END AS subcode
FROM audited_funds a LEFT JOIN districts d USING (district_id)
WHERE a.u_fund IN (21, 23, 26, 51) AND abs(a.percent_diff) > 50
"""

DEBT_IMPUTATION_SQL = f"""
WITH {_LEDGER_DEFAULTS_SQL},
a AS (
  SELECT a.district_id, a.fiscal_year, a.subcode, CAST(a.audited_total AS DECIMAL(18,2))
           AS audited_total,
         CAST(coalesce((SELECT sum(total) FROM dd WHERE dd.district_id = a.district_id
                        AND dd.fiscal_year = a.fiscal_year AND dd.u_fund = 31
                        AND dd.default_subcode = a.subcode), 0) AS DECIMAL(18,2))
           AS ledger_amount
  FROM audited_funds a WHERE a.u_fund = 31 AND a.subcode IS NOT NULL
)
SELECT *, CAST(audited_total - ledger_amount AS DECIMAL(18,2)) AS adjustment FROM a
"""

_TRANSPORT_MONEY_SQL = f"""
t AS (
  SELECT district_id, fiscal_year, {pad('u_location', 3)} AS location, sum(total) AS total
  FROM ledger WHERE u_function BETWEEN 2700 AND 2799 GROUP BY ALL
)"""

# Splits the money of a CTE `t` by the yearly shares.
_SPLIT_SQL = """
s AS (
  SELECT DISTINCT district_id, fiscal_year, CAST(t01 AS DECIMAL(6,4)) AS t01,
         CAST(t08 AS DECIMAL(6,4)) AS t08, CAST(t09 AS DECIMAL(6,4)) AS t09,
         CAST(t10 AS DECIMAL(6,4)) AS t10, CAST(x99 AS DECIMAL(6,4)) AS x99
  FROM transport_shares
), parts AS (
  SELECT t.district_id, t.fiscal_year, t.location, t.total, u.subcode, u.share
  FROM t JOIN s USING (district_id, fiscal_year),
  LATERAL (VALUES ('T01', s.t01), ('T08', s.t08), ('T09', s.t09), ('T10', s.t10),
                  ('X99', s.x99)) u(subcode, share)
), split AS (
  SELECT district_id, fiscal_year, location, subcode,
         CAST(round_even(total * share, 2) AS DECIMAL(18,2)) AS total FROM parts
  UNION ALL
  SELECT district_id, fiscal_year, location, 'T01', CAST(total AS DECIMAL(18,2)) FROM t
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.district_id = t.district_id
                    AND s.fiscal_year = t.fiscal_year)
)"""

TRANSPORT_SPLIT_SQL = f"WITH {_TRANSPORT_MONEY_SQL}, {_SPLIT_SQL}\nSELECT * FROM split"

SPENDING_MATRIX_SQL = f"""
WITH {_LEDGER_DEFAULTS_SQL},
cat AS (
  SELECT district_id, fiscal_year, location,
         CASE WHEN u_function BETWEEN 2700 AND 2799 THEN 'T01'
              ELSE coalesce(default_subcode, 'Z99') END AS subcode, total
  FROM dd
), t AS (
  SELECT district_id, fiscal_year, location, sum(total) AS total FROM cat WHERE subcode = 'T01' GROUP BY ALL
), {_SPLIT_SQL}, rows AS (
  SELECT district_id, fiscal_year, location, subcode, total FROM cat WHERE subcode NOT IN ('T01', 'P99')
  UNION ALL SELECT * FROM split
)
SELECT district_id, fiscal_year, location, subcode, CAST(sum(total) AS DECIMAL(18,2)) AS total
FROM rows GROUP BY ALL
"""

CATEGORY_SPENDING_REPORT_SQL = f"""
WITH m AS (SELECT m.*, s.reporting_category, s.parent_code FROM ({SPENDING_MATRIX_SQL}) m LEFT JOIN subcodes s USING (subcode)),
areas AS (SELECT * FROM m UNION ALL SELECT * REPLACE (CAST(NULL AS BIGINT) AS district_id) FROM m),
r AS (
  SELECT district_id, fiscal_year, 'subcode' AS level, reporting_category, parent_code, subcode, sum(total) AS total
  FROM areas GROUP BY ALL
  UNION ALL SELECT district_id, fiscal_year, 'parent', reporting_category, parent_code, NULL, sum(total) FROM areas GROUP BY ALL
  UNION ALL SELECT district_id, fiscal_year, 'category', reporting_category, NULL, NULL, sum(total) FROM areas GROUP BY ALL
  UNION ALL SELECT district_id, fiscal_year, 'total', NULL, NULL, NULL, sum(total) FROM areas GROUP BY ALL
), n AS (
  SELECT r.*, (SELECT sum(total) FROM areas b WHERE b.fiscal_year = r.fiscal_year
               AND b.district_id IS NOT DISTINCT FROM r.district_id) AS whole,
         (SELECT count(DISTINCT student_id) FROM enrolment e WHERE e.school_year = r.fiscal_year
          AND (r.district_id IS NULL OR e.district_id = r.district_id)) AS students
  FROM r
)
SELECT district_id, fiscal_year, level, reporting_category, parent_code, subcode, CAST(total AS DECIMAL(18,2)) AS total,
       CAST(total AS DOUBLE) / nullif(CAST(whole AS DOUBLE), 0) AS share, students,
       CAST(total AS DOUBLE) / nullif(students, 0) AS per_student
FROM n
"""

CATEGORY_LABELS_SQL = """
WITH s AS (
  SELECT subcode, expense_category, parent_code, parent_name, reporting_category FROM subcodes
  UNION ALL
  SELECT 'P99', NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM subcodes WHERE subcode = 'P99')
)
SELECT subcode,
  CASE WHEN subcode = 'P99' THEN 'Teacher Pay' ELSE expense_category END AS expense_category,
  CASE WHEN subcode = 'P99' THEN 'F' ELSE parent_code END AS parent_code,
  CASE WHEN subcode = 'P99' THEN 'Instructional Related Expenses' ELSE parent_name END
    AS parent_name,
  reporting_category,
  CASE WHEN subcode IN ('D50', 'X99') THEN 1 ELSE 0 END AS flag_alloc_ex
FROM s
"""

UNEXPLAINED_SUBCODES_SQL = f"""
WITH {_LEDGER_DEFAULTS_SQL},
u AS (
  SELECT default_subcode AS subcode, CAST(sum(total) AS DECIMAL(18,2)) AS total FROM dd
  WHERE default_subcode IS NOT NULL AND default_subcode NOT IN ('P99', 'T08', 'T09', 'T10')
  GROUP BY ALL
)
SELECT u.subcode, CASE WHEN s.subcode IS NULL THEN 'no category' ELSE 'no explanation' END
       AS reason, u.total
FROM u LEFT JOIN subcodes s USING (subcode)
WHERE s.subcode IS NULL OR s.why IS NULL
"""

UNMAPPED_LOCATIONS_SQL = f"""
WITH l AS (SELECT DISTINCT district_id, {pad('location', 3)} AS location FROM locations)
SELECT district_id, 'ledger' AS source, {pad('u_location', 3)} AS code, count(*) AS rows,
       CAST(sum(total) AS DECIMAL(18,2)) AS total
FROM ledger x WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.district_id = x.district_id
                                AND l.location = {pad('x.u_location', 3)})
GROUP BY ALL
UNION ALL
SELECT district_id, 'enrolment', school_number, count(*), CAST(NULL AS DECIMAL(18,2))
FROM enrolment e WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.district_id = e.district_id
                                   AND l.location = e.school_number)
GROUP BY ALL
"""

NEW_IN_LATEST_YEAR_SQL = f"""
WITH latest AS (SELECT district_id, max(fiscal_year) AS y FROM ledger GROUP BY ALL),
codes AS (
  SELECT district_id, fiscal_year, 'location' AS segment, {pad('u_location', 3)} AS code, total
  FROM ledger
  UNION ALL SELECT district_id, fiscal_year, 'program', {pad('u_program', 4)}, total FROM ledger
  UNION ALL SELECT district_id, fiscal_year, 'function', CAST(u_function AS VARCHAR), total
  FROM ledger WHERE u_function IS NOT NULL
  UNION ALL SELECT district_id, fiscal_year, 'object', CAST(u_object AS VARCHAR), total
  FROM ledger WHERE u_object IS NOT NULL
), g AS (
  SELECT c.district_id, c.segment, c.code, min(c.fiscal_year) AS first_year,
         any_value(l.y) AS latest
  FROM codes c JOIN latest l USING (district_id) GROUP BY ALL
)
SELECT g.district_id, g.segment, g.code, g.latest AS fiscal_year,
       (SELECT count(*) FROM codes c WHERE c.district_id = g.district_id
         AND c.segment = g.segment AND c.code = g.code) AS rows,
       (SELECT CAST(sum(total) AS DECIMAL(18,2)) FROM codes c WHERE c.district_id = g.district_id
         AND c.segment = g.segment AND c.code = g.code) AS total
FROM g WHERE g.first_year = g.latest
"""

SPEND_REVIEW_SQL = f"""
WITH r AS (
  SELECT l.district_id, l.fiscal_year, 'vocational' AS review, l.total FROM ledger l
  WHERE {pad('l.u_program', 4)} BETWEEN '6000' AND '6899'
  UNION ALL
  SELECT l.district_id, l.fiscal_year, 'charter', l.total FROM ledger l
  JOIN districts d USING (district_id) WHERE d.lea_type = 'Charter'
  UNION ALL
  SELECT l.district_id, l.fiscal_year, 'district office', l.total FROM ledger l
  JOIN districts d USING (district_id) WHERE {pad('l.u_location', 3)} = d.district_location
)
SELECT district_id, fiscal_year, review, count(*) AS rows,
       CAST(sum(total) AS DECIMAL(18,2)) AS total
FROM r GROUP BY ALL
"""

LATE_POSTINGS_SQL = """
WITH l AS (
  SELECT *, make_timestamp(fiscal_year, 7, 1, 0, 0, 0) AS year_end FROM ledger
), late AS (
  SELECT district_id, fiscal_year, count(*) AS late_rows,
         CAST(sum(total) AS DECIMAL(18,2)) AS late_total,
         CAST(max(date_diff('day', CAST(year_end AS DATE), CAST(posting_date AS DATE)))
              AS INTEGER) AS max_days_late
  FROM l WHERE posting_date >= year_end GROUP BY ALL
)
SELECT late.*, (SELECT count(*) FROM ledger x WHERE x.district_id = late.district_id
                AND x.fiscal_year = late.fiscal_year AND x.posting_date IS NULL) AS undated
FROM late
"""

REPEATED_LEDGER_ROWS_SQL = """
SELECT txn_id, district_id, fiscal_year, total, count(*) AS copies
FROM ledger GROUP BY txn_id, district_id, fiscal_year, total, u_fund, u_location, u_program,
  u_function, u_object, name, description, posting_date, batch_id, entry_type
HAVING count(*) >= 2
"""

TOP_PAYEES_SQL = """
WITH s AS (
  SELECT district_id, fiscal_year, name, CAST(sum(total) AS DECIMAL(18,2)) AS spend
  FROM ledger WHERE name IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY district_id, fiscal_year ORDER BY spend DESC)
                 AS INTEGER) AS rank FROM s
)
SELECT * FROM r WHERE rank <= 10
"""


def ledger_location_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every raw ledger location code normalised and mapped to the crosswalk."""
    t = Tables(spark, root)
    return expense.location_mapping(t.ledger, t.locations)


def program_effective_chart(spark: SparkSession, root: str) -> DataFrame:
    """Program description and default subcode in force in each ledger year."""
    t = Tables(spark, root)
    return expense.program_effective_chart(t.account_chart,
                                           t.ledger.select("fiscal_year").distinct())


def default_subcode(spark: SparkSession, root: str) -> DataFrame:
    """Default spending category of each ledger account combination."""
    t = Tables(spark, root)
    return expense.default_subcodes(t.ledger, t.account_chart)


def ledger_payroll_merge(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with its compensation lines replaced by flagged payroll."""
    t = Tables(spark, root)
    merged = expense.merge_ledgers(t.ledger, flagged_of(t))
    return merged.select(*expense.MERGED_COLUMNS)


def minor_fund_supplements(spark: SparkSession, root: str) -> DataFrame:
    """Audited amounts of minor funds the ledger misses by over half."""
    t = Tables(spark, root)
    return expense.minor_fund_supplements(t.audited_funds, t.districts)


def ledger_defaults(t: Tables) -> DataFrame:
    """Ledger rows, codes normalised, with their default subcode."""
    return expense.with_default_subcode(expense.normalise_codes(t.ledger), t.account_chart)


def debt_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Debt service per year and subcode: audited less what the ledger shows
    (ledger rows categorised by their default subcode)."""
    t = Tables(spark, root)
    rows = ledger_defaults(t).withColumn("subcode", F.col("default_subcode"))
    return expense.debt_adjustments(t.audited_funds, rows)


def transport_money(ledger: DataFrame) -> DataFrame:
    """Transportation-function money per district, year and location."""
    return (ledger.where(expense.is_transport(F.col("u_function")))
            .groupBy("district_id", "fiscal_year", location_code("u_location").alias("location"))
            .agg(F.sum("total").alias("total")))


def transport_split(spark: SparkSession, root: str) -> DataFrame:
    """Transportation money split into route categories by yearly shares."""
    t = Tables(spark, root)
    return expense.transport_split(transport_money(t.ledger), t.transport_shares)


def spending_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Year x location x subcode totals with transport split, teacher pay
    left out; ledger rows categorised by default subcode (transportation
    functions as T01)."""
    t = Tables(spark, root)
    rows = ledger_defaults(t)
    transport = expense.is_transport(F.col("u_function"))
    rows = rows.withColumn("subcode", F.when(transport, F.lit("T01"))
                           .otherwise(F.coalesce("default_subcode", F.lit("Z99"))))
    return expense.spending_matrix(rows, t.transport_shares)


def category_labels(spark: SparkSession, root: str) -> DataFrame:
    """Category and parent labels of every subcode."""
    return expense.category_labels(Tables(spark, root).subcodes)


def unexplained_subcodes(spark: SparkSession, root: str) -> DataFrame:
    """Subcodes with money but no category row or no explanation."""
    t = Tables(spark, root)
    used = (ledger_defaults(t)
            .where(F.col("default_subcode").isNotNull()
                   & ~F.col("default_subcode").isin("P99", "T08", "T09", "T10"))
            .groupBy(F.col("default_subcode").alias("subcode"))
            .agg(sum_money("total").alias("total")))
    s = t.subcodes.select("subcode", F.col("why"), F.lit(True).alias("__has"))
    out = used.join(s, "subcode", "left").where(F.col("__has").isNull() | F.col("why").isNull())
    return out.select("subcode", F.when(F.col("__has").isNull(), "no category")
                      .otherwise("no explanation").alias("reason"), "total")


def unmapped_locations(spark: SparkSession, root: str) -> DataFrame:
    """Ledger and enrolment locations absent from the location crosswalk."""
    t = Tables(spark, root)
    loc = t.locations.select("district_id", location_code("location").alias("code")).distinct()
    ledger = (t.ledger.select("district_id", location_code("u_location").alias("code"), "total")
              .join(loc, ["district_id", "code"], "left_anti")
              .groupBy("district_id", "code")
              .agg(F.count(F.lit(1)).alias("rows"), sum_money("total").alias("total"))
              .withColumn("source", F.lit("ledger")))
    enrol = (t.enrolment.select("district_id", F.col("school_number").alias("code"))
             .join(loc, ["district_id", "code"], "left_anti")
             .groupBy("district_id", "code").agg(F.count(F.lit(1)).alias("rows"))
             .withColumns({"source": F.lit("enrolment"),
                           "total": F.lit(None).cast("decimal(18,2)")}))
    return ledger.unionByName(enrol).select("district_id", "source", "code", "rows", "total")


def new_in_latest_year(spark: SparkSession, root: str) -> DataFrame:
    """Ledger codes that first appear in the district's latest year."""
    t = Tables(spark, root)
    segs = F.array(
        F.struct(F.lit("location").alias("segment"), location_code("u_location").alias("code")),
        F.struct(F.lit("program").alias("segment"), program_code("u_program").alias("code")),
        F.struct(F.lit("function").alias("segment"),
                 F.col("u_function").cast("string").alias("code")),
        F.struct(F.lit("object").alias("segment"), F.col("u_object").cast("string").alias("code")))
    codes = t.ledger.select("district_id", "fiscal_year", "total",
                            F.explode(segs).alias("__s")).select(
        "district_id", "fiscal_year", "total", "__s.segment", "__s.code")
    codes = codes.where(F.col("code").isNotNull())
    g = codes.groupBy("district_id", "segment", "code").agg(
        F.min("fiscal_year").alias("__first"), F.count(F.lit(1)).alias("rows"),
        sum_money("total").alias("total"))
    latest = t.ledger.groupBy("district_id").agg(F.max("fiscal_year").alias("fiscal_year"))
    out = g.join(latest, "district_id").where(F.col("__first") == F.col("fiscal_year"))
    return out.select("district_id", "segment", "code", "fiscal_year", "rows", "total")


def spend_review(spark: SparkSession, root: str) -> DataFrame:
    """Spending reviewed by hand: vocational programs, charter districts and
    district-office operations."""
    t = Tables(spark, root)
    d = t.districts.select("district_id", "lea_type",
                           F.col("district_location").alias("__office"))
    rows = t.ledger.join(d, "district_id", "left")
    reviews = F.array(
        F.when(program_code("u_program").between("6000", "6899"), F.lit("vocational")),
        F.when(F.col("lea_type") == "Charter", F.lit("charter")),
        F.when(location_code("u_location") == F.col("__office"), F.lit("district office")))
    r = rows.select("district_id", "fiscal_year", "total",
                    F.explode(F.filter(reviews, lambda x: x.isNotNull())).alias("review"))
    return r.groupBy("district_id", "fiscal_year", "review").agg(
        F.count(F.lit(1)).alias("rows"), sum_money("total").alias("total"))


def late_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings dated after their fiscal year ended, per district and year."""
    ledger = Tables(spark, root).ledger
    start = expense.after_year_end()
    late = F.col("posting_date") >= start
    days = F.datediff(F.to_date("posting_date"), F.to_date(start))
    out = ledger.groupBy("district_id", "fiscal_year").agg(
        F.count_if(late).alias("late_rows"),
        sum_money(F.when(late, F.col("total"))).alias("late_total"),
        F.max(F.when(late, days)).cast("int").alias("max_days_late"),
        F.count_if(F.col("posting_date").isNull()).alias("undated"))
    return out.where(F.col("late_rows") > 0)


def repeated_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows occurring more than once with every column equal."""
    ledger = Tables(spark, root).ledger
    g = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("txn_id", "district_id", "fiscal_year", "total",
                                               "copies")


def top_payees(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest payees of each district-year (ties at the cut kept)."""
    ledger = Tables(spark, root).ledger
    s = (ledger.where(F.col("name").isNotNull())
         .groupBy("district_id", "fiscal_year", "name").agg(sum_money("total").alias("spend")))
    w = Window.partitionBy("district_id", "fiscal_year").orderBy(F.desc("spend"))
    return s.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= 10)


def category_spending_report(spark: SparkSession, root: str) -> DataFrame:
    """What was spent at every level of the category tree, per district and for all together."""
    return expense.category_report(spending_matrix(spark, root), Tables(spark, root).subcodes, Tables(spark, root).enrolment)


SUGGESTION_KEY = ["district_id", "fiscal_year", "txn_id", "u_fund", "u_location", "u_program",
                  "u_function", "u_object", "description"]


def _transactions(t: Tables) -> DataFrame:
    """Distinct transactions (repeated rows counted) with their default
    subcode and a row key."""
    rows = ledger_defaults(t)
    g = rows.groupBy(*SUGGESTION_KEY, "default_subcode").agg(F.count(F.lit(1)).alias("rows"))
    g = g.withColumn("program", F.col("u_program"))
    return g.withColumn("row_key", F.xxhash64(*[F.col(c) for c in SUGGESTION_KEY]))


def ledger_subcode_suggestion(spark: SparkSession, root: str) -> DataFrame:
    """A suggested subcode for every ledger transaction the rules leave
    without one, from a naive Bayes model of the categorised transactions."""
    t = Tables(spark, root)
    tx = _transactions(t)
    labelled = tx.where(F.col("default_subcode").isNotNull()).withColumnRenamed(
        "default_subcode", "subcode")
    todo = tx.where(F.col("default_subcode").isNull())
    model = suggest.train(labelled, "row_key")
    best = suggest.predict(model, todo, "row_key")
    return todo.join(best, "row_key").select(*SUGGESTION_KEY, "rows", "suggested_subcode",
                                             "score", "probability")

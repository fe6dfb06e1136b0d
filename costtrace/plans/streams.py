"""Streaming jobs over the ledger, payroll and enrolment tables.

``state`` names the folder that keeps a job's checkpoint and results.  With the same folder, the next
run (after a stop, or when files have arrived) goes on where the last one ended; without one, a job starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costtrace.functions.sqltext import pad
from costtrace.session import new_subdir
from costtrace.streaming import totals


def _run(spark: SparkSession, result: DataFrame, name: str, state: str | None) -> DataFrame:
    base = state or new_subdir(spark, name)
    totals.run_complete(result, f"{base}/result", f"{base}/checkpoint")
    return totals.latest_result(spark, f"{base}/result")


def ledger_stream_spending_totals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running spending totals per district, year, fund and location, the
    ledger read as a stream."""
    stream = totals.table_stream(spark, root, "ledger")
    return _run(spark, totals.ledger_spending_totals(stream), "ledger-stream", state)


def payroll_stream_employee_totals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running payroll totals per employee-year, payroll read as a stream."""
    stream = totals.table_stream(spark, root, "payroll")
    facts = _run(spark, totals.payroll_employee_facts(stream), "payroll-stream", state)
    return totals.payroll_employee_totals(facts)


def enrolment_stream_school_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Students, classes and rows per school-year, enrolment read as a stream."""
    stream = totals.table_stream(spark, root, "enrolment")
    facts = _run(spark, totals.enrolment_school_facts(stream), "enrolment-stream", state)
    return totals.enrolment_school_counts(facts)


LEDGER_STREAM_SPENDING_TOTALS_SQL = f"""
SELECT district_id, fiscal_year, u_fund, {pad('u_location', 3)} AS location, count(*) AS rows,
       CAST(sum(total) AS DECIMAL(18,2)) AS total, max(posting_date) AS last_posting
FROM ledger GROUP BY ALL
"""

PAYROLL_STREAM_EMPLOYEE_TOTALS_SQL = """
SELECT district_id, fiscal_year, employee_id, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT upper(name)) AS name_spellings
FROM payroll GROUP BY ALL
"""

ENROLMENT_STREAM_SCHOOL_COUNTS_SQL = """
SELECT district_id, school_year, school_number, count(*) AS rows,
       count(DISTINCT student_id) AS students, count(DISTINCT class_id) AS classes,
       count(*) FILTER (WHERE inex_class = 1) AS included_rows
FROM enrolment GROUP BY ALL
"""

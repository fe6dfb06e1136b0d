import os
import tempfile

import pytest
from pyspark.sql import functions as F

from costtrace.plans import streams as jobs
from costtrace.sources.tables import SCHEMAS, table_path
from costtrace.streaming import totals
from tests.compare import assert_same, duck

CASES = [
    (jobs.ledger_stream_spending_totals, jobs.LEDGER_STREAM_SPENDING_TOTALS_SQL,
     ["district_id", "fiscal_year", "u_fund", "location"]),
    (jobs.payroll_stream_employee_totals, jobs.PAYROLL_STREAM_EMPLOYEE_TOTALS_SQL,
     ["district_id", "fiscal_year", "employee_id"]),
    (jobs.enrolment_stream_school_counts, jobs.ENROLMENT_STREAM_SCHOOL_COUNTS_SQL,
     ["district_id", "school_year", "school_number"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_equals_batch(spark, request, folder, job, sql, keys):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, keys=keys)


def _split_into_files(spark, root, name, parts, folder):
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    pieces = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part-{i}")
        piece.write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_restart_counts_each_file_once_and_late_postings(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    staged = _split_into_files(spark, sf001, "ledger", 3, os.path.join(scratch, "staged"))
    incoming = os.path.join(scratch, "ledger.parquet")
    os.makedirs(incoming)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(incoming, f"{i}-{f}"))
        stream = totals.table_stream(spark, scratch, "ledger")
        totals.run_complete(totals.ledger_spending_totals(stream), out, ckpt)
        if i == 0:
            # a restart with no new files changes nothing
            totals.run_complete(totals.ledger_spending_totals(
                totals.table_stream(spark, scratch, "ledger")), out, ckpt)
    got = totals.latest_result(spark, out)
    assert_same(got, duck(sf001), jobs.LEDGER_STREAM_SPENDING_TOTALS_SQL,
                keys=["district_id", "fiscal_year", "u_fund", "location"])


def test_a_job_resumes_from_its_state(spark, sf001, tmp_path):
    lines = spark.read.schema(SCHEMAS["payroll"]).parquet(table_path(sf001, "payroll"))
    first, later = F.col("district_id") < 1005, F.col("district_id") >= 1005
    lines.where(first).coalesce(1).write.parquet(str(tmp_path / "payroll.parquet"))
    some = jobs.payroll_stream_employee_totals(spark, str(tmp_path), str(tmp_path / "state"))
    assert some.where(later).isEmpty() and not some.isEmpty()
    lines.where(later).coalesce(1).write.mode("append").parquet(str(tmp_path / "payroll.parquet"))
    for _ in range(2):  # the second time without new files
        got = jobs.payroll_stream_employee_totals(spark, str(tmp_path), str(tmp_path / "state"))
        assert_same(got, duck(sf001), jobs.PAYROLL_STREAM_EMPLOYEE_TOTALS_SQL, keys=["district_id", "fiscal_year", "employee_id"])


def test_replayed_enrolment_records_change_nothing(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(scratch, "enrolment.parquet")
    df = spark.read.schema(SCHEMAS["enrolment"]).parquet(table_path(sf001, "enrolment"))
    df.write.parquet(os.path.join(incoming, "first"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(SCHEMAS["enrolment"]).option("recursiveFileLookup", True) \
        .parquet(incoming)
    totals.run_complete(totals.enrolment_school_facts(stream), out, ckpt)
    df.where(F.col("district_id") == 1).write.parquet(os.path.join(incoming, "again"))
    stream = spark.readStream.schema(SCHEMAS["enrolment"]).option("recursiveFileLookup", True) \
        .parquet(incoming)
    totals.run_complete(totals.enrolment_school_facts(stream), out, ckpt)
    got = totals.enrolment_school_counts(totals.latest_result(spark, out))
    assert_same(got, duck(sf001), jobs.ENROLMENT_STREAM_SCHOOL_COUNTS_SQL,
                keys=["district_id", "school_year", "school_number"])

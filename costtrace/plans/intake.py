"""Taking in what districts deliver, before any costing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.functions.codes import sum_money
from costtrace.operators import linkage, payroll
from costtrace.session import new_subdir
from costtrace.sources import SCHEMAS, Tables, read_csv
from costtrace.sources.sinks import read_stage, write_table

PAYROLL_COLUMNS = [part.split()[0] for part in SCHEMAS["payroll"].split(", ")]


def take_in_payroll(spark: SparkSession, delivery: str, out: str | None = None) -> DataFrame:
    """Take in delivered payroll files, and count each district's lines.

    ``delivery`` is a folder of files as ``read_csv`` takes them.  Every readable line goes to the typed
    table ``{out}/lines/status=accepted``, every other one to ``{out}/lines/status=quarantined`` with
    ``reason`` ('year' or 'amount' where that isn't a number, else 'line') and ``bad_line``, its
    text as delivered.  ``out`` must be new (default: a folder of the working folder).

    Returns one row per district: lines delivered, accepted and quarantined for each reason, and the
    sum of the accepted amounts.  Lines without a readable district are counted under a null one.
    """
    lines = read_csv(spark, delivery, "payroll")
    reason = (F.when(F.col("fiscal_year").isNull(), "year").when(F.col("amount").isNull(), "amount")
              .when(F.col("bad_line").isNotNull() | F.col("district_id").isNull(), "line"))
    as_delivered = F.coalesce("bad_line", F.to_csv(F.struct(*PAYROLL_COLUMNS)))
    path = f"{out or new_subdir(spark, 'payroll-intake')}/lines"
    (lines.withColumn("reason", reason)
     .withColumns({"status": F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"),
                   "bad_line": F.when(F.col("reason").isNotNull(), as_delivered)})
     .write.partitionBy("status").parquet(path))
    found = F.col("reason")
    return spark.read.parquet(path).groupBy("district_id").agg(
        F.count("*").alias("delivered"), F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(found == "year").alias("bad_year"), F.count_if(found == "amount").alias("bad_amount"),
        F.count_if(found == "line").alias("bad_line"),
        sum_money(F.when(found.isNull(), F.col("amount"))).alias("accepted_total"))


def corrected_matches(t: Tables, manual: DataFrame, table: str | None = None) -> DataFrame:
    """The teacher-employee crosswalk after an analyst's corrections.

    ``manual``: known pairs (district_id, school_year, teacher_id, employee_id), see
    ``linkage.correct_matches``.  The rows replace those of the districts in ``t`` in the
    shared ``table`` (default: a new one) and are returned."""
    names, teachers = payroll.canonical_names(t.payroll), linkage.teacher_years(t.enrolment)
    matches = linkage.match_names(linkage.fuzzy_name_pairs(
        teachers, linkage.name_variants(t.registry), linkage.employee_names(t.payroll, names)))
    links = linkage.match_origins(linkage.correct_matches(matches, manual, teachers), teachers, names)
    path = write_table(links, table or new_subdir(t.spark, "teacher-crosswalk"), districts=t.districts)
    return read_stage(t.spark, path, t.districts)

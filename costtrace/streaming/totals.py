"""Running totals over tables that arrive as files, with Structured Streaming.

Each job reads its table's folder as a file stream, keeps the totals as
streaming state, and after every micro-batch writes the complete current
result to its own folder ``batch=<id>`` of the output table.  The stream's
checkpoint records which files and batches are done, so a restarted job
neither rereads finished files nor counts them twice; a batch replayed after
a crash rewrites the same folder.  Readers take the newest finished batch.

There is no event-time watermark: postings for closed fiscal years must
still count, so no group is ever final.  The state holds one row per group
(district, year and fund or school), plus, for distinct counts, one key per
distinct value seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.functions.codes import location_code
from costtrace.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, root: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of one table under ``root`` as a stream, with the
    table's schema.  The table may be a folder of files (``root/name.parquet/``)
    or a single file among other tables' files."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def ledger_spending_totals(ledger: DataFrame) -> DataFrame:
    """Rows, total and latest posting per district, year, fund and location;
    repeated rows count, late postings count."""
    return ledger.groupBy("district_id", "fiscal_year", "u_fund",
                          location_code("u_location").alias("location")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total").cast("decimal(18,2)").alias("total"),
        F.max("posting_date").alias("last_posting"))


PAYROLL_KEYS = ["district_id", "fiscal_year", "employee_id"]


def payroll_employee_facts(payroll: DataFrame) -> DataFrame:
    """Per employee-year: one 'line' fact per payroll line, and one
    'spelling' fact per distinct upper-cased name (deduplicated in state)."""
    lines = payroll.select(*PAYROLL_KEYS, F.lit("line").alias("measure"), "amount",
                           F.lit(None).cast("string").alias("spelling"))
    spellings = (payroll.where(F.col("name").isNotNull())
                 .select(*PAYROLL_KEYS, F.lit("spelling").alias("measure"),
                         F.lit(None).cast("decimal(18,2)").alias("amount"),
                         F.upper("name").alias("spelling"))
                 .dropDuplicates([*PAYROLL_KEYS, "spelling"]))
    facts = lines.unionByName(spellings)
    return facts.groupBy(*PAYROLL_KEYS, "measure").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))


def payroll_employee_totals(facts: DataFrame) -> DataFrame:
    """Lines, exact amount and distinct name spellings per employee-year."""
    return facts.groupBy(*PAYROLL_KEYS).agg(
        F.sum(F.when(F.col("measure") == "line", F.col("n"))).alias("lines"),
        F.sum(F.when(F.col("measure") == "line", F.col("amount"))).cast("decimal(18,2)")
        .alias("amount"),
        F.coalesce(F.sum(F.when(F.col("measure") == "spelling", F.col("n"))), F.lit(0))
        .cast("bigint").alias("name_spellings"))


SCHOOL_KEYS = ["district_id", "school_year", "school_number"]


def enrolment_school_facts(enrolment: DataFrame) -> DataFrame:
    """Distinct facts per school-year, deduplicated in state: each
    enrolment row, each included row, each student and each class.  A
    record delivered twice yields the same facts and changes nothing."""
    facts = F.array(
        F.struct(F.lit("rows").alias("measure"),
                 F.col("enrolment_id").cast("string").alias("key")),
        F.when(F.col("inex_class") == 1, F.struct(
            F.lit("included_rows").alias("measure"),
            F.col("enrolment_id").cast("string").alias("key"))),
        F.when(F.col("student_id").isNotNull(), F.struct(
            F.lit("students").alias("measure"), F.col("student_id").cast("string").alias("key"))),
        F.struct(F.lit("classes").alias("measure"), F.col("class_id").cast("string").alias("key")))
    f = enrolment.select(*SCHOOL_KEYS, F.explode(F.filter(facts, lambda x: x.isNotNull()))
                         .alias("__f")).select(*SCHOOL_KEYS, "__f.measure", "__f.key")
    f = f.dropDuplicates([*SCHOOL_KEYS, "measure", "key"])
    return f.groupBy(*SCHOOL_KEYS, "measure").agg(F.count(F.lit(1)).alias("n"))


def enrolment_school_counts(facts: DataFrame) -> DataFrame:
    """Rows, students, classes and included rows per school-year."""
    def measure(name: str):
        return F.coalesce(F.sum(F.when(F.col("measure") == name, F.col("n"))), F.lit(0)) \
            .cast("bigint").alias(name)
    return facts.groupBy(*SCHOOL_KEYS).agg(measure("rows"), measure("students"),
                                           measure("classes"), measure("included_rows"))


def run_complete(result: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Run a streaming aggregate, writing its complete result after each
    micro-batch to ``out/batch=<id>``.  With ``once`` the stream processes
    what has arrived and stops (a scheduled, restartable job)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    writer = (result.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def latest_result(spark: SparkSession, out: str) -> DataFrame | None:
    """The newest finished batch result of a ``run_complete`` output."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            done.append(name)
    if not done:
        return None
    return spark.read.parquet(f"{out}/{max(done)}")

"""Typed readers for the cost-allocation input tables.

Every table is read with a declared schema, so a file whose columns drift is
caught at the scan rather than deep inside a join, and Catalyst can push
filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Declared column types of each input table, in file order.
SCHEMAS: dict[str, str] = {
    "districts": (
        "district_id BIGINT, district_code STRING, entity_name STRING, lea_type STRING, "
        "district_location STRING, account_layout INT"
    ),
    "locations": "district_id BIGINT, location STRING, school_name STRING, level STRING",
    "registry": (
        "person_id BIGINT, district_id BIGINT, school_year INT, first_name STRING, "
        "middle_name STRING, last_name STRING, maiden_name STRING, license_level STRING, "
        "degree_summary STRING, nonintern_yrs DOUBLE, intern_years DOUBLE, intern_flag STRING"
    ),
    "payroll": (
        "district_id BIGINT, fiscal_year INT, employee_id STRING, name STRING, "
        "account_no STRING, description STRING, job_desc STRING, amount DECIMAL(18,2), "
        "state_id BIGINT"
    ),
    "enrolment": (
        "enrolment_id BIGINT, district_id BIGINT, school_year INT, school_number STRING, "
        "student_id BIGINT, ss_id STRING, class_id BIGINT, teacher_id BIGINT, core_code STRING, "
        "subject STRING, subject2 STRING, school_course_title STRING, "
        "institutional_setting STRING, ap INT, ce INT, ib INT, dli INT, t_scale DOUBLE, "
        "clength_student DOUBLE, clength_class DOUBLE, start_student DOUBLE, "
        "end_student DOUBLE, attendance DOUBLE, total_membership DOUBLE, inex_class INT, "
        "inex_viz_class INT, grade_level INT, low_income INT, migrant INT, mobile INT, "
        "homeless INT, chronically_absent INT, race_american_indian INT, membership_days INT, "
        "yic_membership_days INT, title_i INT, title_i_program STRING, gpa DOUBLE, "
        "special_ed STRING, ell_status STRING, gifted STRING, hs_completion_status STRING, "
        "disability_code_1 STRING, disability_code_2 STRING, disability_code_3 STRING, "
        "environment_1 STRING, environment_2 STRING, environment_3 STRING, lprof DOUBLE, "
        "mprof DOUBLE, sprof DOUBLE, lsgp DOUBLE, msgp DOUBLE, ssgp DOUBLE"
    ),
    "ledger": (
        "district_id BIGINT, fiscal_year INT, u_fund INT, u_location STRING, u_program STRING, "
        "u_function INT, u_object INT, name STRING, description STRING, total DECIMAL(18,2), "
        "posting_date TIMESTAMP_NTZ, batch_id STRING, txn_id STRING, entry_type STRING"
    ),
    "account_chart": (
        "segment STRING, code STRING, description STRING, subcode STRING, start_year INT, "
        "pay_type STRING"
    ),
    "subcodes": (
        "subcode STRING, expense_category STRING, parent_code STRING, parent_name STRING, "
        "reporting_category STRING, course_subject STRING, allocated_to STRING, why STRING"
    ),
    "exclusions": "district_id BIGINT, teacher_id BIGINT, years STRING, note STRING",
    "transport_shares": (
        "district_id BIGINT, fiscal_year INT, t01 DOUBLE, t08 DOUBLE, t09 DOUBLE, "
        "t10 DOUBLE, x99 DOUBLE"
    ),
    "audited_funds": (
        "district_id BIGINT, fiscal_year INT, u_fund INT, fund_name STRING, subcode STRING, "
        "audited_total DECIMAL(18,2), difference DECIMAL(18,2), percent_diff DOUBLE"
    ),
    "student_services": (
        "district_id BIGINT, school_year INT, school_number STRING, student_id BIGINT, "
        "bus_eligible INT, bus_source STRING, meal_count DOUBLE, meal_source STRING"
    ),
    "grades": (
        "district_id BIGINT, school_year INT, ss_id STRING, teacher_id BIGINT, core_code STRING, "
        "gpa_points DOUBLE"
    ),
    "local_chart": (
        "district_id BIGINT, program STRING, description STRING, in_expense INT, subcode STRING"
    ),
    "depreciation": (
        "district_id BIGINT, fiscal_year INT, location STRING, subcode STRING, total DECIMAL(18,2)"
    ),
}

# Tables a run can do without: each one only feeds an optional step.
OPTIONAL = {"exclusions", "transport_shares", "audited_funds", "student_services", "grades",
            "local_chart", "depreciation"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stage or input table (Parquet) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, name: str, bad_line: str = "bad_line",
             sep: str = ",") -> DataFrame:
    """Read delivered files of table ``name``: delimited UTF-8 text with a header.

    The types are those of ``SCHEMAS``, never guessed, and a header that names other columns
    is an error.  Values keep their white space; quoted ones may hold delimiters, doubled
    quotes and line breaks; empty fields are null.  A field that isn't of its column's type is
    null too, and ``bad_line`` then holds the line as it was delivered (null on all other lines).

    As a quoted value may span lines, a file is read by one task: deliver a very
    large table in several files.
    """
    return (spark.read.options(header=True, sep=sep, multiLine=True, enforceSchema=False, quote='"', escape='"',
                               encoding="UTF-8", mode="PERMISSIVE", columnNameOfCorruptRecord=bad_line)
            .schema(f"{SCHEMAS[name]}, {bad_line} STRING").csv(path))


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table whose absence only skips a step: a missing path gives an
    empty typed table; any other read error is raised."""
    try:
        df = read_table(spark, root, name)
        df.schema  # resolves the path now
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty(spark, name)
        raise


class Tables:
    """Lazy access to the input tables under one folder: ``Tables(spark, root).ledger``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables, with some taken from elsewhere."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, **tables}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            reader = read_optional if name in OPTIONAL else read_table
            self._cache[name] = reader(self.spark, self.root, name)
        return self._cache[name]

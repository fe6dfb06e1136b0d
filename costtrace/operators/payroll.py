"""Stage one: clean payroll, split account numbers and type every pay line.

Payroll arrives as raw lines.  An employee's name is made canonical (the most
frequent upper-cased spelling), lines are collapsed to one row per
combination of all other columns, the account number is split into segments
per value, and the object segment gives the pay type: ``S`` instructional
salary, ``B`` benefits, ``O`` other pay, ``NB`` other benefits.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costtrace.functions.codes import digits_int, pad_code, sum_money
from costtrace.operators.frames import group_mode, union_all

LINE_KEYS = ["district_id", "fiscal_year", "employee_id", "name", "account_no",
             "description", "job_desc", "state_id"]
SEGMENTS = ["u_fund", "u_location", "u_program", "u_function", "u_object"]
BENEFIT_OBJECTS = (200, 299)
PAY_OBJECTS = (100, 199)


def canonical_names(payroll: DataFrame) -> DataFrame:
    """One name per district and employee over all years.

    Candidates are ``upper(name)`` with white space kept; null is a candidate.
    The most frequent wins; ties go to a non-null spelling, then to the
    smallest in code-point order.  Also returns the number of distinct
    spellings (null counting as one) and of lines.
    """
    lines = payroll.select("district_id", "employee_id", F.upper("name").alias("__cand"))
    return group_mode(lines, ["district_id", "employee_id"], "__cand", alias="canonical_name",
                      extra=[F.count(F.lit(1)).alias("spellings"),
                             F.sum("__n").alias("lines")])


def local_descriptions(payroll: DataFrame) -> list[str]:
    """Description columns that a district delivers beyond the usual ones, in any case."""
    return [c for c in payroll.columns if "desc" in c.lower() and c.lower() not in LINE_KEYS]


def combine_deliveries(deliveries: Sequence[DataFrame]) -> DataFrame:
    """One payroll table from deliveries with different columns, in any order and case.

    The usual columns are required.  Every other column with DESC in its name is kept as it is, null
    where a delivery lacks it; the rest is left out.  Deliveries with the same columns are best read as one."""
    parts = []
    for df in deliveries:
        df = df.toDF(*[c.lower() for c in df.columns])
        parts.append(df.select(*LINE_KEYS, "amount", *local_descriptions(df)))
    return union_all(parts)


def collapse(payroll: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Canonical names in place, then one row per combination of all
    non-amount columns (null equal to null) with the exact amount sum and
    the number of lines."""
    names = canonical_names(payroll) if names is None else names
    lines = (payroll.drop("name")
             .join(names.select("district_id", "employee_id", F.col("canonical_name").alias("name")),
                   ["district_id", "employee_id"], "left"))
    return lines.groupBy(*LINE_KEYS, *local_descriptions(payroll)).agg(
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.count(F.lit(1)).alias("lines"))


def account_parts(account_no: str | Column = "account_no") -> dict[str, Column]:
    """Segments of an account number, decided per value.

    Parts are split on '-' and trimmed.  Six parts are fund, location, year,
    program, function, object (the year is dropped); five parts are fund,
    location, program, function, object; any other count gives layout 0 and
    null segments.  Numeric segments parse only from ASCII digits; location
    and program are zero-padded to 3 and 4 without truncation, and an empty
    part is null.
    """
    c = F.col(account_no) if isinstance(account_no, str) else account_no
    parts = F.transform(F.split(c, "-", -1), lambda p: F.trim(p))
    n = F.size(parts)
    layout = F.when(n == 6, 6).when(n == 5, 5).otherwise(0)

    def part(i5: int, i6: int) -> Column:
        return F.when(n == 6, F.get(parts, i6)).when(n == 5, F.get(parts, i5))

    return {
        "layout": F.when(c.isNotNull(), layout),
        "u_fund": digits_int(part(0, 0)),
        "u_location": pad_code(part(1, 1), 3, empty_is_null=True),
        "u_program": pad_code(part(2, 3), 4, empty_is_null=True),
        "u_function": digits_int(part(3, 4)),
        "u_object": digits_int(part(4, 5)),
    }


def with_segments(df: DataFrame, account_no: str = "account_no") -> DataFrame:
    """Add the five account segments to every row (a narrow projection)."""
    parts = account_parts(account_no)
    return df.withColumns({k: v for k, v in parts.items() if k != "layout"})


def account_segments(payroll: DataFrame) -> DataFrame:
    """One row per distinct non-null account number with its layout and
    segments."""
    accounts = payroll.where(F.col("account_no").isNotNull()).select("account_no").distinct()
    return accounts.select("account_no", *[v.alias(k) for k, v in account_parts().items()])


def object_pay_types(chart: DataFrame) -> DataFrame:
    """Object code -> pay type from the chart of accounts (one row per code)."""
    return (chart.where((F.col("segment") == "object") & F.col("pay_type").isNotNull())
            .select(digits_int(F.trim("code")).alias("u_object"), "pay_type")
            .where(F.col("u_object").isNotNull())
            .groupBy("u_object").agg(F.min("pay_type").alias("chart_pay_type")))


def with_pay_type(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """``pay_type`` of each line: objects 200-299 are benefits ('B'); other
    objects take the chart's type; unknown or missing objects are null."""
    typed = lines.join(object_pay_types(chart), "u_object", "left")
    obj = F.col("u_object")
    return typed.withColumn(
        "pay_type",
        F.when((obj >= BENEFIT_OBJECTS[0]) & (obj <= BENEFIT_OBJECTS[1]), F.lit("B"))
        .otherwise(F.col("chart_pay_type"))).drop("chart_pay_type")


def typed_lines(payroll: DataFrame, chart: DataFrame) -> DataFrame:
    """Raw payroll lines with segments and pay type (repeated lines kept)."""
    return with_pay_type(with_segments(payroll), chart)


def flag_payroll(collapsed: DataFrame, chart: DataFrame, linked: DataFrame) -> DataFrame:
    """The whole collapsed payroll with segments, pay type and ``incourse``.

    ``linked``: distinct district_id, fiscal_year, employee_id of employees
    linked to a teacher that year.  ``incourse`` = 1 for linked employees'
    'S' and 'B' lines, else 0.
    """
    rows = with_pay_type(with_segments(collapsed), chart)
    link = linked.select("district_id", "fiscal_year", "employee_id").distinct() \
        .withColumn("linked", F.lit(True))
    rows = rows.join(link, ["district_id", "fiscal_year", "employee_id"], "left")
    rows = rows.withColumn("linked", F.coalesce("linked", F.lit(False)))
    return rows.withColumn(
        "incourse",
        F.when(F.col("linked") & F.col("pay_type").isin("S", "B"), F.lit(1)).otherwise(F.lit(0)))


FLAGGED_COLUMNS = LINE_KEYS + ["amount"] + SEGMENTS + ["pay_type", "linked", "incourse"]


def demote_benefits(flagged: DataFrame) -> DataFrame:
    """Benefits of linked employee-years with no instructional salary but
    other pay become non-instructional ('NB', incourse 0)."""
    keys = ["district_id", "fiscal_year", "employee_id"]
    t = F.col("pay_type")
    sums = (flagged.where("linked").groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(t == "S", F.col("amount"))), F.lit(0)).alias("__s"),
        F.coalesce(F.sum(F.when(t == "O", F.col("amount"))), F.lit(0)).alias("__o"))
        .where((F.col("__s") == 0) & (F.col("__o") != 0))
        .select(*keys, F.lit(True).alias("__demote")))
    rows = flagged.join(sums, keys, "left")
    hit = F.coalesce(F.col("__demote") & (t == "B"), F.lit(False))
    return rows.withColumns({
        "pay_type": F.when(hit, F.lit("NB")).otherwise(t),
        "incourse": F.when(hit, F.lit(0)).otherwise(F.col("incourse")),
        "demoted": hit,
    }).drop("__demote")


def yearly_instructional_pay(flagged: DataFrame) -> DataFrame:
    inc = F.col("incourse") == 1
    t = F.col("pay_type")
    return flagged.groupBy("district_id", "fiscal_year").agg(
        sum_money(F.when(inc, F.col("amount"))).alias("incourse_pay"),
        sum_money(F.when(inc & (t == "S"), F.col("amount"))).alias("salary"),
        sum_money(F.when(inc & (t == "B"), F.col("amount"))).alias("benefits"),
        sum_money("amount").alias("all_pay"))


def pay_outliers(typed: DataFrame, names: DataFrame, low: int = 5000,
                 high: int = 100000) -> DataFrame:
    """Employee-years whose non-zero instructional salary is below ``low`` or
    above ``high``."""
    s = typed.groupBy("district_id", "fiscal_year", "employee_id").agg(
        sum_money(F.when(F.col("pay_type") == "S", F.col("amount"))).alias("salary"))
    s = s.where((F.col("salary") != 0) & ((F.col("salary") < low) | (F.col("salary") > high)))
    s = s.withColumn("kind", F.when(F.col("salary") < low, "low").otherwise("high"))
    return s.join(names.select("district_id", "employee_id", "canonical_name"),
                  ["district_id", "employee_id"], "left").select(
        "district_id", "fiscal_year", "employee_id", "canonical_name", "salary", "kind")


def untyped_pay_lines(typed: DataFrame) -> DataFrame:
    """Money no pay type covers: null object ('bad account') or an object
    outside 200-299 without a chart pay type ('unknown object')."""
    rows = typed.where(F.col("pay_type").isNull()).withColumn(
        "reason", F.when(F.col("u_object").isNull(), "bad account").otherwise("unknown object"))
    return rows.groupBy("district_id", "fiscal_year", "reason").agg(
        F.count(F.lit(1)).alias("lines"), sum_money("amount").alias("amount"))


def conflicting_descriptions(payroll: DataFrame) -> DataFrame:
    """Object codes carrying more than one account description in a district."""
    rows = with_segments(payroll).where(F.col("u_object").isNotNull()
                                        & F.col("description").isNotNull())
    d = rows.groupBy("district_id", "u_object").agg(
        F.count_distinct("description").alias("descriptions"),
        F.min("description").alias("sample"))
    return d.where(F.col("descriptions") > 1)


def district_payroll_summary(typed: DataFrame) -> DataFrame:
    """Headcount and pay by pay type per district and year."""
    t = F.col("pay_type")
    return typed.groupBy("district_id", "fiscal_year").agg(
        F.count_distinct("employee_id").alias("employees"),
        F.count_distinct("state_id").alias("teachers"),
        sum_money(F.when(t == "S", F.col("amount"))).alias("pay_s"),
        sum_money(F.when(t == "B", F.col("amount"))).alias("pay_b"),
        sum_money(F.when(t == "O", F.col("amount"))).alias("pay_o"),
        sum_money(F.when(t == "NB", F.col("amount"))).alias("pay_nb"),
        sum_money(F.when(t.isNull(), F.col("amount"))).alias("untyped"),
        sum_money("amount").alias("total"))


def payroll_check_totals(typed: DataFrame) -> DataFrame:
    """Yearly payroll check figures per district: lines, employees, total,
    salary ('S') and benefits ('B' or objects 200-299)."""
    obj = F.col("u_object")
    benefit = (F.col("pay_type") == "B") | ((obj >= 200) & (obj <= 299))
    return typed.groupBy("district_id", "fiscal_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("employee_id").alias("employees"),
        sum_money("amount").alias("total_pay"),
        sum_money(F.when(F.col("pay_type") == "S", F.col("amount"))).alias("salary_pay"),
        sum_money(F.when(benefit, F.col("amount"))).alias("benefit_pay"))


def reconcile_payroll(payroll_segments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pay (objects 100-199) and benefits (200-299) in payroll against the
    ledger per district-year.  ``diff`` = expense - payroll and
    ``percent_diff`` = 100 * (payroll - expense) / expense (note the opposite
    sign); long by source."""
    def kinds(df: DataFrame, amount: str, year: str) -> DataFrame:
        obj = F.col("u_object")
        kind = (F.when((obj >= PAY_OBJECTS[0]) & (obj <= PAY_OBJECTS[1]), "pay")
                .when((obj >= BENEFIT_OBJECTS[0]) & (obj <= BENEFIT_OBJECTS[1]), "benefits"))
        return (df.select("district_id", F.col(year).alias("fiscal_year"),
                          kind.alias("kind"), F.col(amount).alias("amount"))
                .where(F.col("kind").isNotNull())
                .groupBy("district_id", "fiscal_year", "kind")
                .agg(F.sum("amount").alias("amount")))

    years = (payroll_segments.select("district_id", "fiscal_year")
             .unionByName(ledger.select("district_id", "fiscal_year")).distinct())
    grid = years.withColumn("kind", F.explode(F.array(F.lit("pay"), F.lit("benefits"))))
    p = kinds(payroll_segments, "amount", "fiscal_year").withColumnRenamed("amount", "payroll")
    e = kinds(ledger, "total", "fiscal_year").withColumnRenamed("amount", "expense")
    g = (grid.join(p, ["district_id", "fiscal_year", "kind"], "left")
         .join(e, ["district_id", "fiscal_year", "kind"], "left")
         .withColumns({"payroll": F.coalesce("payroll", F.lit(0)).cast("decimal(18,2)"),
                       "expense": F.coalesce("expense", F.lit(0)).cast("decimal(18,2)")}))
    g = g.withColumns({
        "diff": (F.col("expense") - F.col("payroll")).cast("decimal(18,2)"),
        "percent_diff": F.when(F.col("expense") != 0,
                               F.lit(100.0) * (F.col("payroll") - F.col("expense")).cast("double")
                               / F.col("expense").cast("double")),
    })
    return g.select("district_id", "fiscal_year", "kind", "diff", "percent_diff",
                    F.explode(F.array(
                        F.struct(F.lit("payroll").alias("source"), F.col("payroll").alias("amount")),
                        F.struct(F.lit("expense").alias("source"), F.col("expense").alias("amount")),
                    )).alias("__s")).select(
        "district_id", "fiscal_year", "kind", "__s.source", "__s.amount", "diff", "percent_diff")

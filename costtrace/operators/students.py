"""Stage four: per-student costs and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costtrace.functions.codes import div, location_code
from costtrace.operators.allocation import (CoreAllocation, allocate_by_location,
                                            pool_residuals, share_amounts, spending_pools)
from costtrace.operators.classes import enrolment_weights, weighted_rows
from costtrace.operators.expense import after_year_end
from costtrace.operators.frames import with_group_stats


def weight_recipients(enrolment: DataFrame) -> DataFrame:
    """Enrolment rows that receive money: weighted rows with a student."""
    w = enrolment_weights(enrolment)
    return w.where(F.col("student_id").isNotNull())


def core_allocation(ledger: DataFrame, enrolment: DataFrame) -> CoreAllocation:
    """Every district-year's ledger money over its students by ``wgt``:
    school money to the school's enrolments, the rest across the district."""
    recipients = weight_recipients(enrolment).select(
        "enrolment_id", "district_id", "school_year", "school_number", "student_id", "wgt")
    return allocate_by_location(spending_pools(ledger), recipients)


CORE_COLUMNS = ["enrolment_id", "district_id", "school_year", "school_number", "student_id",
                "local_cost", "district_cost", "total_cost"]


def student_cost_core(ledger: DataFrame, enrolment: DataFrame) -> DataFrame:
    return core_allocation(ledger, enrolment).costs.select(*CORE_COLUMNS)


def allocation_residuals(ledger: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Pools whose residual, rounded half-even to whole units, is not 0."""
    r = pool_residuals(core_allocation(ledger, enrolment))
    return r.where(F.bround("residual", 0) != 0).select(
        "district_id", "fiscal_year", "location", "level", "money", "allocated", "residual")


def allocation_conservation(ledger: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Per district-year of the ledger: money in, money given, money stranded
    and the gap between them (0 up to floating error)."""
    alloc = core_allocation(ledger, enrolment)
    money = ledger.groupBy("district_id", "fiscal_year").agg(
        F.sum("total").cast("double").alias("money"))
    given = (alloc.costs.groupBy("district_id", F.col("school_year").alias("fiscal_year"))
             .agg(F.sum("total_cost").alias("given")))
    stranded = (pool_residuals(alloc).groupBy("district_id", "fiscal_year")
                .agg(F.sum("residual").alias("stranded")))
    out = (money.join(given, ["district_id", "fiscal_year"], "left")
           .join(stranded, ["district_id", "fiscal_year"], "left")
           .fillna(0.0, ["given", "stranded"]))
    return out.withColumn("gap", F.col("money") - F.col("given") - F.col("stranded"))


def student_year_costs(costs: DataFrame) -> DataFrame:
    """Each student's cost per district and year across all their enrolments."""
    return costs.groupBy("district_id", "school_year", "student_id").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count_distinct("school_number").alias("schools"),
        F.sum("local_cost").alias("local_cost"),
        F.sum("district_cost").alias("district_cost"),
        F.sum("total_cost").alias("total_cost"))


def allocation_profile(costs: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Highest, mean and exact median per-student cost by district, year and
    school.  Every student enrolled at the school counts, those who received
    nothing with cost 0."""
    keys = ["district_id", "school_year", "school_number", "student_id"]
    students = enrolment.where(F.col("student_id").isNotNull()).select(*keys).distinct()
    per = costs.groupBy(*keys).agg(F.sum("total_cost").alias("cost"))
    s = students.join(per, keys, "left").withColumn("cost", F.coalesce("cost", F.lit(0.0)))
    return s.groupBy("district_id", "school_year", "school_number").agg(
        F.count(F.lit(1)).alias("students"),
        F.max("cost").alias("max_cost"),
        F.avg("cost").alias("mean_cost"),
        F.median("cost").alias("median_cost"))


def school_cost_ranking(costs: DataFrame) -> DataFrame:
    """Schools of each district-year ranked by cost per student (ties share)."""
    s = costs.groupBy("district_id", "school_year", "school_number").agg(
        F.count_distinct("student_id").alias("students"),
        F.sum("total_cost").alias("cost"))
    s = s.withColumn("per_student", div("cost", "students"))
    w = Window.partitionBy("district_id", "school_year").orderBy(F.desc("per_student"))
    return s.withColumn("rank", F.rank().over(w).cast("int"))


# Student groups compared with the rest, as membership predicates.
GROUPS = {
    "low_income": "low_income = 1",
    "special_ed": "special_ed = 'Y'",
    "ell": "ell_status = 'Y'",
}


def student_group_costs(costs: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Cost per student of low-income, special-education and English-learner
    students against the rest (a null flag counts as not a member)."""
    flags = enrolment.select("enrolment_id", *[F.coalesce(F.expr(c), F.lit(False)).alias(f"__{g}")
                                               for g, c in GROUPS.items()])
    rows = costs.join(flags, "enrolment_id")
    long = rows.select("district_id", "school_year", "student_id", "total_cost",
                       F.explode(F.array(*[F.struct(F.lit(g).alias("group"),
                                                    F.col(f"__{g}").alias("member"))
                                           for g in GROUPS])).alias("__g"))
    out = long.groupBy("district_id", "school_year", F.col("__g.group").alias("group"),
                       F.col("__g.member").alias("member")).agg(
        F.count_distinct("student_id").alias("students"),
        F.sum("total_cost").alias("cost"))
    return out.withColumn("per_student", div("cost", "students"))


def restated_school_costs(ledger: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Each school's cost per student as known when the fiscal year ended, and with the postings since.

    Money goes to schools as in ``core_allocation``.  A school's cost is its own money and its
    weight's part of the district's, so only totals per school are joined.  A school without weight gets nothing."""
    keys = ["district_id", "school_year", "school_number"]
    late = F.coalesce(F.col("posting_date") >= after_year_end(), F.lit(False))
    pools = ledger.groupBy("district_id", F.col("fiscal_year").alias("school_year"), location_code("u_location").alias("school_number")).agg(
        *[F.coalesce(F.sum(F.when(rows, F.col("total"))).cast("double"), F.lit(0.0)).alias(name) for name, rows in (("closing", ~late), ("late", late))])
    schools = weight_recipients(enrolment).groupBy(*keys).agg(F.count_distinct("student_id").alias("students"), F.sum("wgt").alias("weight"))
    places = with_group_stats(schools.join(pools, keys, "full"), ["district_id", "school_year"], [
        F.sum("weight").alias("all_weight"),
        *[F.sum(F.when(F.col("students").isNull(), F.col(c))).alias(f"{c}_pool") for c in ("closing", "late")]])

    def cost(name: str):
        pooled = F.col("weight") * div(f"{name}_pool", "all_weight")
        return F.when(F.col("weight") != 0, F.coalesce(name, F.lit(0.0))).otherwise(0.0) + F.coalesce(pooled, F.lit(0.0))

    out = places.where("students IS NOT NULL").select(*keys, "students", cost("closing").alias("closing_cost"), cost("late").alias("late_cost"))
    out = out.withColumn("final_cost", F.col("closing_cost") + F.col("late_cost"))
    return out.withColumns({"closing_per_student": div("closing_cost", "students"), "final_per_student": div("final_cost", "students")})


def teacher_experience_by_group(enrolment: DataFrame, registry: DataFrame) -> DataFrame:
    """Years of experience of the teachers that each group of students has, against all other students'.

    Means over enrolments in included classes, by ``wgt``.  Experience that the registry doesn't know is left out;
    ``unknown_share`` tells how much that is."""
    year = ["district_id", "school_year"]
    known = registry.groupBy(*year, F.col("person_id").alias("teacher_id")).agg(F.max("nonintern_yrs").cast("double").alias("years"))
    rows = enrolment_weights(enrolment).where("inex_class = 1 AND teacher_id IS NOT NULL").join(known, [*year, "teacher_id"], "left")
    groups = F.array(*[F.struct(F.lit(g).alias("group"), F.coalesce(F.expr(c), F.lit(False)).alias("member")) for g, c in GROUPS.items()])
    weight = F.when(F.col("years").isNotNull(), F.col("wgt"))
    # One row per student and membership first: distinct students are then a plain count.
    each = rows.select(*year, "student_id", "wgt", "years", F.inline(groups)).groupBy(*year, "group", "member", "student_id").agg(
        F.sum("wgt").alias("wgt"), F.sum(weight).alias("known"), F.sum(weight * F.col("years")).alias("years"),
        F.sum(F.when(F.col("years").isNull(), F.col("wgt"))).alias("unknown"))
    member = F.col("member")
    sides = {"member": member, "other": ~member}
    return each.groupBy(*year, "group").agg(
        *[F.count(F.when(side, F.col("student_id"))).alias(f"{name}_students") for name, side in sides.items()],
        *[div(F.sum(F.when(side, F.col("years"))), F.sum(F.when(side, F.col("known")))).alias(f"{name}_experience") for name, side in sides.items()],
        div(F.coalesce(F.sum("unknown"), F.lit(0.0)), F.sum("wgt")).alias("unknown_share"))


def approx_cost_quantiles(year_costs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of per-student yearly cost per district
    and year, from a mergeable quantile sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("total_cost", [0.1, 0.5, 0.9], accuracy)
    out = year_costs.groupBy("district_id", "school_year").agg(
        F.count(F.lit(1)).alias("students"), q.alias("__q"))
    return out.select("district_id", "school_year", "students",
                      F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"),
                      F.col("__q")[2].alias("p90"))


def cost_per_student_trend(ledger: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Spending per student of each district-year and its change from the
    year before."""
    spend = ledger.groupBy("district_id", "fiscal_year").agg(
        F.sum("total").cast("decimal(18,2)").alias("spend"))
    students = (enrolment.groupBy("district_id", F.col("school_year").alias("fiscal_year"))
                .agg(F.count_distinct("student_id").alias("students")))
    t = spend.join(students, ["district_id", "fiscal_year"], "left").withColumn(
        "students", F.coalesce("students", F.lit(0)).cast("bigint"))
    t = t.withColumn("per_student", div("spend", "students"))
    prior = t.select("district_id", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                     F.col("per_student").alias("prior_per_student"))
    t = t.join(prior, ["district_id", "fiscal_year"], "left")
    return t.withColumn("change", F.col("per_student") - F.col("prior_per_student"))


def approx_distinct_students(enrolment: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct students per district, year and school from a HyperLogLog++
    sketch (relative standard deviation ``rsd``); ``rows`` is exact."""
    return enrolment.groupBy("district_id", "school_year", "school_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("student_id", rsd).cast("double").alias("students_est"))


def cost_history(year_costs: DataFrame) -> DataFrame:
    """Every student's cost per year over all districts, and what their schooling cost so far.

    ``skipped`` counts the years since the one before; years without cost count as years.
    """
    years = year_costs.groupBy("student_id", "school_year").agg(
        F.count_distinct("district_id").alias("districts"), F.sum("total_cost").alias("year_cost"))
    w = Window.partitionBy("student_id").orderBy("school_year")
    return years.select(
        "*", F.row_number().over(w).cast("bigint").alias("years_to_date"),
        F.sum("year_cost").over(w).alias("cost_to_date"),
        F.lag("school_year").over(w).alias("prior_year"),
        (F.col("school_year") - F.lag("school_year").over(w) - 1).alias("skipped"))


# Subjects and the proficiency scores that measure them.
SUBJECT_SCORES = {"language": "lprof", "math": "mprof", "science": "sprof"}


def spending_and_performance(year_costs: DataFrame, enrolment: DataFrame) -> DataFrame:
    """How students' scores go with what is spent on them, per district, year and subject.

    A student-year's score is the mean over its enrolments; each student-year weighs the
    same.  ``slope`` is the change in score per 1,000 more spent.  Correlation and slope are null
    where costs differ by less than 1 or scores by less than 0.001.
    """
    keys = ["district_id", "school_year", "student_id"]
    scores = (weighted_rows(enrolment).where(F.col("student_id").isNotNull()).groupBy(*keys)
              .agg(*[F.avg(c).alias(s) for s, c in SUBJECT_SCORES.items()]))
    long = (year_costs.join(scores, keys).select(
        *keys[:2], "total_cost", F.explode(F.array(*[
            F.struct(F.lit(s).alias("subject"), F.col(s).alias("score")) for s in SUBJECT_SCORES])).alias("__s"))
        .select(*keys[:2], "total_cost", "__s.*").where(F.col("score").isNotNull()))
    vary = ((F.max("total_cost") - F.min("total_cost") >= 1) & (F.max("score") - F.min("score") >= 0.001))
    both = F.covar_pop("total_cost", "score")
    corr = div(both, F.stddev_pop("total_cost") * F.stddev_pop("score"))
    return long.groupBy(*keys[:2], "subject").agg(
        F.count(F.lit(1)).alias("students"), F.avg("total_cost").alias("mean_cost"),
        F.avg("score").alias("mean_score"), F.when(vary, F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("correlation"),
        F.when(vary, div(both, F.var_pop("total_cost")) * 1000).alias("slope"))


CAPITAL_AMOUNTS = ["actual_cost", "depreciated_expense", "other_cost"]


def capital_money(matrix: DataFrame, depreciation: DataFrame) -> DataFrame:
    """Money per district, year and location: actual capital payments (D50), yearly
    depreciation (Y99) and everything else that goes to students."""
    extra = depreciation.withColumn("location", location_code("location"))
    columns = ["district_id", "fiscal_year", "location", "subcode", "total"]
    code, total = F.col("subcode"), F.col("total").cast("double")
    kinds = [code == "D50", code == "Y99", ~code.isin("D50", "Y99", "X99")]
    return (matrix.select(*columns).unionByName(extra.select(*columns)).groupBy(*columns[:3])
            .agg(*[F.coalesce(F.sum(F.when(k, total)), F.lit(0.0)).alias(a) for k, a in zip(kinds, CAPITAL_AMOUNTS)]))


def capital_cost_bases(money: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Every recipient's cost with capital as yearly depreciation (``all_nocd``) and as
    actual payments (``all_cd``).  ``money``: ``capital_money``."""
    recipients = weight_recipients(enrolment).select(
        "enrolment_id", "district_id", "school_year", "school_number", "student_id", "wgt")
    shares = share_amounts(money, recipients, CAPITAL_AMOUNTS)
    return shares.select(*CORE_COLUMNS[:5], "other_cost", "actual_cost", "depreciated_expense",
                         (F.col("other_cost") + F.col("depreciated_expense")).alias("all_nocd"),
                         (F.col("other_cost") + F.col("actual_cost")).alias("all_cd"))


def capital_reconciliation(money: DataFrame, costs: DataFrame) -> DataFrame:
    """Per district and year: the money of both capital bases and what of it no student got."""
    other = F.col("other_cost")
    had = money.groupBy("district_id", "fiscal_year").agg(
        F.sum(other + F.col("depreciated_expense")).alias("money_nocd"),
        F.sum(other + F.col("actual_cost")).alias("money_cd"))
    given = costs.groupBy("district_id", F.col("school_year").alias("fiscal_year")).agg(
        F.sum("all_nocd").alias("given_nocd"), F.sum("all_cd").alias("given_cd"))
    both = had.join(given, ["district_id", "fiscal_year"], "left").fillna(0.0, ["given_nocd", "given_cd"])
    return both.withColumns({f"stranded_{b}": F.col(f"money_{b}") - F.col(f"given_{b}") for b in ("nocd", "cd")})

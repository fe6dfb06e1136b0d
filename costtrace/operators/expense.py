"""Stage three: give every ledger transaction a spending subcode and total
the year x location x subcode matrix.

The ledger's compensation lines are replaced by the flagged payroll, every
row gets a default subcode from the chart of accounts (program, else object,
else function), and an ordered list of reclassification steps refines it.
Audited adjustments are appended, transportation money is split by the
district's yearly shares, and the matrix is the total per district, year,
location and subcode.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costtrace.functions.codes import digits_int, div, location_code, program_code, sum_money
from costtrace.operators.frames import union_all

# Object codes of instructional supplies.
SUPPLIES = [600, 610, 640, 641, 642, 644, 650, 670, 734, 736]
# Minor funds checked against audited statements, and the subcode each gets.
MINOR_FUND_SUBCODES = {21: "E18", 23: "X99", 26: "X99", 51: "N01"}
DEBT_FUND = 31
TRANSPORT_SUBCODES = ["t01", "t08", "t09", "t10", "x99"]
AUDIT_ADJUSTMENT_NAME = "State Audit Adjustment"
AUDIT_ADJUSTMENT_DESCRIPTION = "CAFR ADJUSTMENT"

MERGED_COLUMNS = ["district_id", "fiscal_year", "source", "u_fund", "u_location", "u_program",
                  "u_function", "u_object", "name", "description", "total", "incourse"]


def is_transport(function: Column) -> Column:
    return (function >= 2700) & (function <= 2799)


# --------------------------------------------------------------------------
# Codes, locations and the chart of accounts
# --------------------------------------------------------------------------

def normalise_codes(ledger: DataFrame) -> DataFrame:
    """Location and program codes trimmed and zero-padded (never cut)."""
    return ledger.withColumns({"u_location": location_code("u_location"),
                               "u_program": program_code("u_program")})


def location_mapping(ledger: DataFrame, locations: DataFrame) -> DataFrame:
    """Each raw ledger location code of a district, normalised and mapped to
    the crosswalk; with its row count and total."""
    raw = ledger.groupBy("district_id", "u_location").agg(
        F.count(F.lit(1)).alias("rows"), sum_money("total").alias("total"))
    raw = raw.withColumn("location", location_code("u_location"))
    loc = crosswalk(locations)
    out = raw.join(loc, ["district_id", "location"], "left")
    return out.select("district_id", "u_location", "location",
                      F.col("school_name").isNotNull().alias("mapped"),
                      "school_name", "level", "rows", "total")


def after_year_end() -> Column:
    """The first moment after a ledger row's fiscal year; what is posted from then on is late."""
    return F.make_timestamp_ntz(F.col("fiscal_year"), F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def crosswalk(locations: DataFrame) -> DataFrame:
    """One row per district and location with its trimmed name and level."""
    return (locations.select("district_id", location_code("location").alias("location"),
                             F.trim("school_name").alias("school_name"), "level")
            .groupBy("district_id", "location")
            .agg(F.min("school_name").alias("school_name"), F.min("level").alias("level")))


def chart_segment(chart: DataFrame, segment: str, prefix: str) -> DataFrame:
    """Rows of one chart segment keyed by integer code: ``{prefix}_desc``
    and ``{prefix}_subcode`` (the smallest, should a code repeat).  A code counts
    only in its decimal text: ``0000`` isn't fund 0."""
    rows = chart.where((F.col("segment") == segment)
                       & (F.trim("code") == digits_int(F.trim("code")).cast("string")))
    return (rows.select(digits_int(F.trim("code")).alias("code"), "description", "subcode")
            .where(F.col("code").isNotNull())
            .groupBy("code").agg(F.min("description").alias(f"{prefix}_desc"),
                                 F.min("subcode").alias(f"{prefix}_subcode")))


def program_effective_chart(chart: DataFrame, years: DataFrame) -> DataFrame:
    """Description and subcode of every program code in force in each year.

    ``years``: distinct ``fiscal_year`` values.  In force is the update row
    with the largest start year not after the year (ties to the smallest
    description), else the standard row; description and subcode are taken
    together.  A code with nothing in force gets nulls.
    """
    programs = chart.where(F.col("segment") == "program").select(
        program_code("code").alias("u_program"), "description", "subcode", "start_year")
    last = years.select(F.max("fiscal_year")).scalar()
    first = years.select(F.min("fiscal_year")).scalar()
    start = F.coalesce(F.col("start_year"), first)
    spans = programs.where(start <= last).select(
        "u_program", "description", "subcode", "start_year",
        F.explode(F.sequence(F.greatest(start, first), last)).alias("fiscal_year"))
    spans = spans.join(years, "fiscal_year", "left_semi")
    order = F.struct(F.col("start_year").isNull().alias("standard"),
                     (-F.coalesce(F.col("start_year"), F.lit(0))).alias("newest"),
                     F.col("description").alias("description"))
    chosen = spans.groupBy("u_program", "fiscal_year").agg(
        F.min_by(F.struct("description", "subcode", F.col("start_year").isNotNull()
                          .alias("updated")), order).alias("__r"))
    grid = programs.select("u_program").distinct().select(
        "u_program", F.explode(F.sequence(first, last)).alias("fiscal_year"))
    grid = grid.join(years, "fiscal_year", "left_semi")
    out = grid.join(chosen, ["u_program", "fiscal_year"], "left")
    return out.select("u_program", "fiscal_year", F.col("__r.description").alias("description"),
                      F.col("__r.subcode").alias("subcode"),
                      F.coalesce(F.col("__r.updated"), F.lit(False)).alias("updated"))


def with_default_subcode(rows: DataFrame, chart: DataFrame,
                         effective: DataFrame | None = None) -> DataFrame:
    """Chart descriptions and the default subcode of each row: the program's
    (as in force that year), else the object's, else the function's, with
    ``default_source`` naming which.  Rows need normalised codes."""
    if effective is None:
        effective = program_effective_chart(chart, rows.select("fiscal_year").distinct())
    prog = effective.select("u_program", "fiscal_year", F.col("description").alias("p_desc"),
                            F.col("subcode").alias("program_subcode"))
    obj = chart_segment(chart, "object", "o").withColumnRenamed("code", "u_object") \
        .withColumnRenamed("o_subcode", "object_subcode")
    fn = chart_segment(chart, "function", "f").withColumnRenamed("code", "u_function") \
        .withColumnRenamed("f_subcode", "function_subcode")
    fund = chart_segment(chart, "fund", "fund").withColumnRenamed("code", "u_fund") \
        .drop("fund_subcode")
    out = (rows.join(prog, ["u_program", "fiscal_year"], "left")
           .join(obj, "u_object", "left")
           .join(fn, "u_function", "left")
           .join(fund, "u_fund", "left"))
    p, o, f = F.col("program_subcode"), F.col("object_subcode"), F.col("function_subcode")
    return out.withColumns({
        "default_subcode": F.coalesce(p, o, f),
        "default_source": F.when(p.isNotNull(), "program").when(o.isNotNull(), "object")
        .when(f.isNotNull(), "function"),
    })


def account_combinations(ledger: DataFrame) -> DataFrame:
    """One row per district, year and account combination with its row count and total."""
    return (normalise_codes(ledger)
              .groupBy("district_id", "fiscal_year", "u_fund", "u_location", "u_program",
                       "u_function", "u_object")
              .agg(F.count(F.lit(1)).alias("rows"), sum_money("total").alias("total")))


def default_subcodes(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Every account combination with its default subcode and the subcode of each segment."""
    keys = ["district_id", "fiscal_year", "u_fund", "location", "program", "u_function",
            "u_object"]
    out = with_default_subcode(account_combinations(ledger), chart).withColumnsRenamed(
        {"u_location": "location", "u_program": "program"})
    return out.select(*keys, "fund_desc", "program_subcode", "object_subcode",
                      "function_subcode", "default_subcode", "default_source", "rows", "total")


# --------------------------------------------------------------------------
# Merge payroll into the ledger
# --------------------------------------------------------------------------

def merge_ledgers(ledger: DataFrame, flagged: DataFrame) -> DataFrame:
    """The ledger without its compensation lines (objects 100-299) and rows
    without an object, plus every flagged payroll row.  An append: equal rows
    stay separate."""
    obj = F.col("u_object")
    kept = normalise_codes(ledger).where(obj.isNotNull() & ((obj < 100) | (obj >= 300)))
    kept = kept.withColumns({"source": F.lit("ledger"),
                             "incourse": F.lit(None).cast("int")})
    pay = flagged.select(
        "district_id", "fiscal_year", F.lit("payroll").alias("source"), "u_fund", "u_location",
        "u_program", "u_function", "u_object", "name", "description",
        F.col("amount").alias("total"), "incourse", "employee_id", "account_no", "job_desc",
        "pay_type", "state_id", "linked")
    return union_all([kept, pay])


# --------------------------------------------------------------------------
# Reclassification
# --------------------------------------------------------------------------

SC = "subcode"


def _obj_in(codes: Sequence[int]) -> Column:
    return F.col("u_object").isin(*codes)


#: The rules of a step: where the SQL condition holds, the subcode becomes this one.
Rules = list[tuple[str, str]]


@dataclass(frozen=True)
class TableStep:
    """A step that needs more than the row: it changes ``subcode`` in a whole table."""
    apply: Callable[[DataFrame], DataFrame]


def _join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``groups`` to the rows of each group; nulls in the keys form groups too."""
    named = groups.withColumnsRenamed({k: f"__g_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(named[f"__g_{k}"]) for k in keys])
    return df.join(named, cond, "left").drop(*[f"__g_{k}" for k in keys])


def _group_rule(df: DataFrame, keys: Sequence[str], branches: Rules) -> DataFrame:
    """Group rule: when any row of the group meets a branch's condition, the
    whole group takes that branch's subcode (first branch wins).

    The flags are a grouped aggregate (partial aggregation absorbs a hot
    group such as rows without a payee name), filtered after aggregation
    to the groups that change, and joined back with null names forming one
    group.  Filtering the flags after aggregation, not the rows before it,
    keeps the optimizer from copying the whole chain of earlier steps into
    a pushed-down predicate.
    """
    flags = df.groupBy(*keys).agg(*[F.expr(f"bool_or({c}) AS __{i}") for i, (c, _) in enumerate(branches)])
    pick = F.coalesce(*[F.when(F.col(f"__{i}"), F.lit(code)) for i, (_, code) in enumerate(branches)])
    groups = flags.select(*keys, pick.alias("__pick")).where("__pick IS NOT NULL")
    return _join_groups(df, groups, keys).withColumn(SC, F.coalesce("__pick", SC)).drop("__pick")


LOCATION_GROUP = ["district_id", "name", "fiscal_year", "u_location"]
ACCOUNT_GROUP = ["district_id", "name", "fiscal_year", "u_location", "u_program", "u_function"]

# Objects that give away whose pay a group of lines is: column -> (group, objects).
PAY_GROUPS = {"board_pay": (LOCATION_GROUP, [111, 112, 114]), "principal_pay": (ACCOUNT_GROUP, [121, 122])}


def mark_pay_groups(rows: DataFrame) -> DataFrame:
    """Mark every row of a payee's group that holds board or principal pay (``PAY_GROUPS``).

    The marks depend on object codes alone, so they are found once, before any step, from
    the few rows with such an object."""
    out = rows
    for mark, (keys, objects) in PAY_GROUPS.items():
        groups = rows.where(_obj_in(objects)).select(*keys).distinct().withColumn(mark, F.lit(True))
        out = _join_groups(out, groups, keys)
    return out


def title_case(c: str) -> Column:
    """Each word's first letter in capitals, the rest small; words end at white space and hyphens."""
    words = F.split(F.col(c), r"(?<=[\s-])")
    return F.array_join(F.transform(words, lambda w: F.concat(
        F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))), "")


def apply_local_chart(df: DataFrame, local_chart: DataFrame) -> DataFrame:
    """Reclassify by each district's own program chart where the standard chart has no category.

    ``local_chart``: district_id, program, description, in_expense, subcode.  A program that
    gave any row of the district its default subcode is standard and stays as it is.  For
    the others ``p_desc`` becomes the chart's description in title case, and ``subcode`` the
    chart's unless that is blank; ``change`` says which ('subcode' or 'description', else
    null).  Of several chart rows for a program the one with the smallest subcode counts, then
    the smallest description.
    """
    keys = ["district_id", "u_program"]
    standard = df.where(F.col("default_source") == "program").select(*keys).distinct()
    filled = F.when(F.col("subcode").rlike(r"\S"), F.col("subcode"))
    first = F.min(F.struct(F.col("__sc").isNull().alias("bare"), "__sc",
                           F.col("__desc").isNull().alias("unnamed"), "__desc"))
    own = (local_chart.select("district_id", program_code("program").alias("u_program"),
                              filled.alias("__sc"), title_case("description").alias("__desc"))
           .groupBy(*keys).agg(first.alias("__own"))
           .join(standard, keys, "left_anti"))
    code = F.col("__own.__sc")
    return df.join(own, keys, "left").withColumns({
        SC: F.coalesce(code, F.col(SC)),
        "p_desc": F.when(F.col("__own").isNotNull(), F.col("__own.__desc")).otherwise(F.col("p_desc")),
        "change": F.when(code.isNotNull(), "subcode").when(F.col("__own").isNotNull(), "description"),
    }).drop("__own")


def local_chart_step(local_chart: DataFrame) -> TableStep:
    """2: the district's own program chart (``apply_local_chart``).  Its descriptions go
    to ``program_desc``; ``p_desc`` stays the standard chart's."""
    def step(df: DataFrame) -> DataFrame:
        done = apply_local_chart(df.withColumn("__standard", F.col("p_desc")), local_chart)
        return done.withColumnsRenamed({"p_desc": "program_desc", "__standard": "p_desc"}).drop("change")
    return TableStep(step)


def step_f99_salary_groups(df: DataFrame) -> DataFrame:
    """12a: an account group with an F99 salary line of a listed object
    takes that object's subcode as a whole."""
    return _group_rule(df, ACCOUNT_GROUP, [(f"subcode = 'F99' AND {_objects(objects)}", code) for objects, code in (
        ([100, 110, 113, 115, 150, 151, 152], "A08"), ([144], "B05"), ([141, 142, 143], "B99"), ([195], "E01"),
        ([191], "N01"), ([180, 181, 182], "O99"), ([120], "Q99"), ([170, 171, 172, 173, 174, 175], "T01"))])


def _objects(codes: Sequence[int]) -> str:
    return f"u_object IN ({', '.join(map(str, codes))})"


def _starts(column: str, *prefixes: str) -> str:
    return "(" + " OR ".join(f"startswith(string({column}), '{p}')" for p in prefixes) + ")"


# Career and technical programs by their first two digits: the subcode until 2019 and from 2020 on.
CAREER_PROGRAMS = {"60": ("C09", "C09"), "61": ("C10", "C10"), "62": ("C13", "C12"), "63": ("C11", "C11"),
                   "64": ("C12", "C15"), "65": ("C13", "C13"), "66": ("C14", "C16"), "67": ("C15", "C15"),
                   "68": ("C16", "C16")}
# Special-education subcodes whose transportation is special-education transport.
SPED = "sc IN ('U01', 'U03', 'U04', 'U22')"

# The steps that look at one row only, by name: SQL conditions, of which the first true one gives the
# subcode.  ``sc`` is the subcode that the step before left.
ROW_STEPS: dict[str, Rules] = {
    # Program ranges.
    "1a": [("try_cast(u_program AS INT) BETWEEN 2200 AND 3599", "F99"),
           ("try_cast(u_program AS INT) BETWEEN 3600 AND 3699", "E18")],
    # Career programs whose subcode isn't a career one yet.
    "1b": [(f"NOT contains(sc, 'C') AND {_starts('u_program', prefix)} AND fiscal_year {years} 2020", code)
           for prefix, codes in CAREER_PROGRAMS.items() for years, code in zip(("<", ">="), codes)],
    # A99 is board and superintendent pay only, for the payee's whole year at the location.
    "4": [("board_pay", "A99"), ("sc = 'A99'", "A08")],
    # Principals' account groups.
    "5": [("principal_pay", "Q99")],
    # What the location's name and level say.
    "6": [(f"contains(school_name, 'Transportation') AND {SPED}", "T11"),
          ("contains(school_name, 'Transportation') AND sc <> 'M99'", "T01"),
          ("contains(school_name, 'Special Ed') AND NOT startswith(sc, 'U')", "U01"),
          ("contains(school_name, 'Maintenance') AND sc <> 'M99'", "O99"),
          ("contains(level, 'Preschool')", "X99")],
    # Transportation functions.
    "7": [(f"{_starts('u_function', '27')} AND NOT sc RLIKE '^[UT]'", "T01"),
          (f"{_starts('u_function', '27')} AND {SPED}", "T11")],
    # Nutrition functions.
    "8": [(f"{_starts('u_function', '31')} AND sc <> 'N99'", "N01")],
    # The student activities fund.
    "9": [("u_fund = 21 AND NOT startswith(sc, 'E')", "E18")],
    # F99 by function.
    "11": [(f"sc = 'F99' AND {_starts('u_function', *prefixes)}", code) for prefixes, code in (
        (("23", "25"), "A08"), (("21",), "B99"), (("24",), "Q99"), (("26",), "O99"), (("4",), "M99"))],
    # What is left of F99, by object.
    "12b": [(f"sc = 'F99' AND ({condition})", code) for condition, code in (
        ("u_object = 345", "A07"),
        (_objects([310, 343, 344, 349, 520, 521, 522, 530, 540, 550]), "A09"),
        (_objects(SUPPLIES), "L99"),
        (_objects([450, 700, 710, 720, 730, 733, 740, 750, 790]), "M99"),
        (_objects([570, 630]), "N01"),
        (_objects([500, 620, 621, 622, 623, 624, 625, 626, 629, 680, 731, 739]) + f" OR {_starts('u_object', '4')}", "O99"),
        (_objects([*range(510, 519), *range(681, 685), 732, 735]), "T01"))],
    # Instructional supplies.
    "13": [(f"sc = '{old}' AND {_objects(SUPPLIES)}", new)
           for old, new in (("F02", "L01"), ("F03", "L02"), ("F04", "L03"), ("F05", "L04"))],
    # Student support under instruction functions.
    "14": [(f"sc = 'B99' AND {_starts('u_function', '1', '22')}", "F99")],
    # A08 is compensation, A09 everything else.
    "15": [("sc = 'A08' AND NOT u_object BETWEEN 100 AND 299", "A09"),
           ("sc = 'A09' AND u_object BETWEEN 100 AND 299", "A08")],
    # Administration by function.
    "16": [(f"sc IN ('A08', 'A09') AND {_starts('u_function', prefix)}", code)
           for prefix, code in (("24", "Q99"), ("26", "O99"), ("4", "M99"))],
    # Operations of the district office; an unmapped location keeps its O99.
    "17": [("sc = 'O99' AND level = 'District' AND contains(school_name, 'District')", "O05")],
    # Interest, then equipment and facilities.
    "18": [("u_object = 830", "D99"), ("u_object BETWEEN 700 AND 799 OR u_function BETWEEN 4000 AND 4999", "M99")],
    # Money that isn't for grades K to 12.
    "19": [(f"u_fund IN (23, 26) OR {_starts('u_function', '33')} OR sc IN ('G14', 'U02', 'U12', 'U15', 'U23')", "X99")],
    # Linked teachers' instructional pay is costed through their classes.
    "end": [("incourse = 1", "P99")],
}


def standard_steps(local_chart: DataFrame | None = None,
                   district_steps: Sequence[tuple[str, Rules | TableStep]] = ()) -> list[tuple[str, Rules | TableStep]]:
    """The ordered reclassification steps, by name.  ``local_chart``: the districts' own program
    charts.  ``district_steps`` are a district's own rules, run after the standard ones and
    before teacher pay is set apart."""
    steps: list[tuple[str, Rules | TableStep]] = list(ROW_STEPS.items())
    steps[-1:-1] = district_steps
    steps.insert(list(ROW_STEPS).index("12b"), ("12a", TableStep(step_f99_salary_groups)))
    if local_chart is not None:
        steps.insert(list(ROW_STEPS).index("4"), ("2", local_chart_step(local_chart)))
    return steps


def _run_rules(df: DataFrame, steps: Sequence[tuple[str, Rules]]) -> DataFrame:
    """Run steps that look at one row only, all in one projection: every step is a column that
    reads the one before it."""
    results, columns = [SC], []
    for name, rules in steps:
        branches = " ".join(f"WHEN {condition} THEN '{code}'" for condition, code in rules)
        text = re.sub(r"\bsc\b", results[-1], f"CASE {branches} ELSE sc END")
        results.append(f"__step_{name}")
        columns.append(F.expr(f"{text} AS {results[-1]}"))
    changes = " ".join(f"WHEN NOT {after} <=> {before} THEN '{name}'" for (name, _), before, after
                       in reversed(list(zip(steps, results, results[1:]))))
    return (df.select("*", *columns)
            .withColumns({"last_step": F.expr(f"CASE {changes} ELSE last_step END"), SC: F.col(results[-1])})
            .drop(*results[1:]))


def reclassify(rows: DataFrame, steps: Sequence[tuple[str, Rules | TableStep]] | None = None) -> DataFrame:
    """Run the steps in order on ``subcode`` (starting from the default).

    Each step sees the previous step's result; within a step the first true
    branch wins and a null condition does not fire.  A step is a list of
    rules as in ``ROW_STEPS``, or a ``TableStep``.  ``last_step`` names the last step
    that changed the row's subcode.  Rows need normalised codes, ``school_name`` and
    ``level`` from the location crosswalk, ``default_subcode`` and ``incourse``.
    """
    df = rows if set(PAY_GROUPS) <= set(rows.columns) else mark_pay_groups(rows)
    df = df.withColumns({SC: F.col("default_subcode"), "last_step": F.lit(None).cast("string")})
    for whole, some in groupby(standard_steps() if steps is None else steps, lambda s: isinstance(s[1], TableStep)):
        if not whole:
            df = _run_rules(df, list(some))
            continue
        for name, step in some:
            df = step.apply(df.withColumn("__before", F.col(SC)))
            changed = ~F.col("__before").eqNullSafe(F.col(SC))
            df = df.withColumn("last_step", F.when(changed, F.lit(name)).otherwise(F.col("last_step"))).drop("__before")
    return df.drop(*PAY_GROUPS)


def finish_subcodes(rows: DataFrame) -> DataFrame:
    """Anything still without a subcode is miscellaneous (Z99)."""
    return rows.withColumn(SC, F.coalesce(SC, F.lit("Z99")))


# --------------------------------------------------------------------------
# Audited adjustments
# --------------------------------------------------------------------------

def missed_minor_fund() -> Column:
    """Audited minor funds that the ledger misses by more than half."""
    return F.col("u_fund").isin(*MINOR_FUND_SUBCODES) & (F.abs("percent_diff") > 50)


def minor_fund_supplements(audited: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows that add the audited difference of minor funds the ledger misses
    by more than half, at the district office location."""
    rows = audited.where(missed_minor_fund()).join(districts.select("district_id", location_code("district_location")
                                      .alias("u_location")), "district_id", "left")
    sub = None
    for fund, code in MINOR_FUND_SUBCODES.items():
        c = F.col("u_fund") == fund
        sub = F.when(c, F.lit(code)) if sub is None else sub.when(c, F.lit(code))
    return rows.select(
        "district_id", "fiscal_year", "u_fund", "u_location",
        F.lit("0000").alias("u_program"), F.lit(0).alias("u_function"),
        F.lit(0).alias("u_object"), F.lit(AUDIT_ADJUSTMENT_NAME).alias("name"),
        F.lit(AUDIT_ADJUSTMENT_DESCRIPTION).alias("description"),
        F.col("difference").cast("decimal(18,2)").alias("total"), sub.alias("subcode"))


def debt_adjustments(audited: DataFrame, categorised: DataFrame) -> DataFrame:
    """Debt service (fund 31) per district, year and subcode ('D50'
    principal, 'D99' interest): audited amount less the ledger amount
    already carrying that subcode."""
    debt = audited.where((F.col("u_fund") == DEBT_FUND) & F.col("subcode").isNotNull())
    have = (categorised.where(F.col("u_fund") == DEBT_FUND)
            .groupBy("district_id", "fiscal_year", "subcode")
            .agg(F.sum("total").alias("ledger_amount")))
    out = debt.join(have, ["district_id", "fiscal_year", "subcode"], "left")
    out = out.withColumn("ledger_amount",
                         F.coalesce("ledger_amount", F.lit(0)).cast("decimal(18,2)"))
    return out.select("district_id", "fiscal_year", "subcode",
                      F.col("audited_total").cast("decimal(18,2)").alias("audited_total"),
                      "ledger_amount",
                      (F.col("audited_total") - F.col("ledger_amount")).cast("decimal(18,2)")
                      .alias("adjustment"))


def debt_rows(adjustments: DataFrame, districts: DataFrame) -> DataFrame:
    """Debt adjustments as ledger rows at the district office."""
    rows = adjustments.join(districts.select("district_id", location_code("district_location")
                                             .alias("u_location")), "district_id", "left")
    return rows.select(
        "district_id", "fiscal_year", F.lit(DEBT_FUND).alias("u_fund"), "u_location",
        F.lit("0000").alias("u_program"), F.lit(0).alias("u_function"),
        F.lit(0).alias("u_object"), F.lit(AUDIT_ADJUSTMENT_NAME).alias("name"),
        F.lit(AUDIT_ADJUSTMENT_DESCRIPTION).alias("description"),
        F.col("adjustment").alias("total"), "subcode")


# --------------------------------------------------------------------------
# Transportation split and the spending matrix
# --------------------------------------------------------------------------

def transport_split(transport: DataFrame, shares: DataFrame) -> DataFrame:
    """Split transportation money by the district's yearly shares.

    ``transport``: district_id, fiscal_year, location, total (decimal).
    Each share is read as its 4-decimal value and each part rounded to cents
    half to even; the rounding drift stays visible.  A year without shares
    keeps its money as T01.
    """
    s = shares.select("district_id", "fiscal_year",
                      *[F.col(c).cast("decimal(6,4)").alias(c) for c in TRANSPORT_SUBCODES])
    s = s.groupBy("district_id", "fiscal_year").agg(*[F.min(c).alias(c) for c in
                                                      TRANSPORT_SUBCODES])
    j = transport.join(s, ["district_id", "fiscal_year"], "left")
    parts = F.array(*[F.struct(F.lit(c.upper()).alias("subcode"), F.col(c).alias("share"))
                      for c in TRANSPORT_SUBCODES])
    has = F.col("t01").isNotNull()
    j = j.withColumn("__parts", F.when(has, parts).otherwise(F.array(F.struct(
        F.lit("T01").alias("subcode"), F.lit(None).cast("decimal(6,4)").alias("share")))))
    e = j.select("district_id", "fiscal_year", "location", "total",
                 F.explode("__parts").alias("__p"))
    amount = F.when(F.col("__p.share").isNull(), F.col("total")).otherwise(
        F.bround(F.col("total") * F.col("__p.share"), 2))
    return e.select("district_id", "fiscal_year", "location", F.col("__p.subcode").alias("subcode"),
                    amount.cast("decimal(18,2)").alias("total"))


def spending_matrix(categorised: DataFrame, shares: DataFrame) -> DataFrame:
    """Totals per district, year, location and subcode without teacher pay
    (P99), with all transportation money (T01) replaced by its split.

    ``categorised``: rows with district_id, fiscal_year, u_location,
    subcode, total.
    """
    rows = categorised.withColumn("location", F.col("u_location"))
    moving = (rows.where("subcode = 'T01'").groupBy("district_id", "fiscal_year", "location")
              .agg(F.sum("total").alias("total")))
    split = transport_split(moving, shares)
    rest = rows.where("subcode NOT IN ('T01', 'P99')").select(
        "district_id", "fiscal_year", "location", "subcode", "total")
    return (rest.unionByName(split)
            .groupBy("district_id", "fiscal_year", "location", "subcode")
            .agg(F.sum("total").cast("decimal(18,2)").alias("total")))


# --------------------------------------------------------------------------
# Category labels and the ledger export
# --------------------------------------------------------------------------

TEACHER_PAY = ("P99", "Teacher Pay", "F", "Instructional Related Expenses")
NOT_ALLOCATED = ["D50", "X99"]


def category_labels(subcodes: DataFrame) -> DataFrame:
    """Category, parent and reporting category of every subcode, with the
    teacher-pay row (P99) always present and ``flag_alloc_ex`` = 1 for money
    never allocated to students."""
    code, cat, parent, parent_name = TEACHER_PAY
    s = subcodes.select("subcode", "expense_category", "parent_code", "parent_name",
                        "reporting_category")
    spark = subcodes.sparkSession
    p99 = spark.createDataFrame([(code, None)], "subcode string, reporting_category string")
    s = s.unionByName(p99.join(s.select("subcode"), "subcode", "left_anti"),
                      allowMissingColumns=True)
    is_p99 = F.col("subcode") == code
    return s.select(
        "subcode",
        F.when(is_p99, F.lit(cat)).otherwise(F.col("expense_category")).alias("expense_category"),
        F.when(is_p99, F.lit(parent)).otherwise(F.col("parent_code")).alias("parent_code"),
        F.when(is_p99, F.lit(parent_name)).otherwise(F.col("parent_name")).alias("parent_name"),
        "reporting_category",
        F.when(F.col("subcode").isin(*NOT_ALLOCATED), 1).otherwise(0).alias("flag_alloc_ex"))


def label_rows(rows: DataFrame, subcodes: DataFrame) -> DataFrame:
    """Add what the catalogue says of each row's subcode; null where it lacks the subcode."""
    more = subcodes.select("subcode", "course_subject", "allocated_to", "why")
    return rows.join(category_labels(subcodes).join(more, "subcode", "left"), "subcode", "left")


# The ledger export: 40 fields in this order.
EXPENSE_EXPORT_FIELDS = [
    "fiscal_year", "total", "description", "u_fund", "u_location", "u_program", "u_function", "u_object",
    "name", "subcode", "default_aspect", "default_sc", "p_desc", "p_subcode", "f_desc", "f_subcode",
    "o_desc", "o_subcode", "fund_desc", "school_name", "level", "source", "incourse", "employee_id",
    "state_id", "job_desc", "pay_type", "linked", "expense_category", "parent_code", "parent_name",
    "reporting_category", "course_subject", "allocated_to", "why", "flag_alloc_ex",
    "lea_name", "lea_id", "lea_code", "lea_type",
]


def export_columns(categorised: DataFrame, districts: DataFrame) -> DataFrame:
    """Categorised ledger rows with their district's columns, named as the export names them."""
    lea = districts.select("district_id", F.col("entity_name").alias("lea_name"), F.col("district_id").alias("lea_id"),
                           F.col("district_code").alias("lea_code"), "lea_type")
    return categorised.join(lea, "district_id", "left").withColumnsRenamed({
        "default_subcode": "default_sc", "default_source": "default_aspect", "program_subcode": "p_subcode",
        "object_subcode": "o_subcode", "function_subcode": "f_subcode"})


def null_keys(rows: DataFrame, keys: Sequence[str] = ("u_location", "fiscal_year", "subcode")) -> DataFrame:
    """(district_id, column, rows, total): ledger rows that lack one of ``keys``."""
    lacking = F.filter(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in keys]), lambda k: k.isNotNull())
    return (rows.select("district_id", "total", F.explode(lacking).alias("column")).groupBy("district_id", "column")
            .agg(F.count("*").alias("rows"), sum_money("total").alias("total")))


def category_report(matrix: DataFrame, subcodes: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Spending at every level of the category tree, by year, per district and (null district) for all.

    ``level`` is 'subcode', 'parent', 'category' or 'total'.  ``share`` is the part of the district-year's
    total, ``per_student`` the money per enrolled student.  All levels come from one grouping, so
    they add up."""
    tree = subcodes.select("subcode", "reporting_category", "parent_code")
    levels = {"subcode": ["reporting_category", "parent_code", "subcode"], "parent": ["reporting_category", "parent_code"],
              "category": ["reporting_category"], "total": []}
    areas = (["district_id", "fiscal_year"], ["fiscal_year"])
    level = (F.when(F.grouping("subcode") == 0, "subcode").when(F.grouping("parent_code") == 0, "parent")
             .when(F.grouping("reporting_category") == 0, "category").otherwise("total"))
    sums = (matrix.join(tree, "subcode", "left")
            .groupingSets([[*area, *keys] for area in areas for keys in levels.values()],
                          "district_id", "fiscal_year", *levels["subcode"])
            .agg(level.alias("level"), F.sum("total").cast("decimal(18,2)").alias("total")))
    people = enrolment.select("district_id", F.col("school_year").alias("fiscal_year"), "student_id").distinct()
    students = (people.groupingSets(list(areas), "district_id", "fiscal_year")
                .agg(F.count_distinct("student_id").alias("students")))
    whole = sums.where("level = 'total'").select("district_id", "fiscal_year", F.col("total").alias("whole"))
    rows = _join_groups(_join_groups(sums, whole, ["district_id", "fiscal_year"]), students, ["district_id", "fiscal_year"])
    count = F.coalesce("students", F.lit(0)).cast("long")
    return rows.select("district_id", "fiscal_year", "level", *levels["subcode"], "total", div("total", "whole").alias("share"),
                       count.alias("students"), div("total", count).alias("per_student"))


def chart_conflicts(local_chart: DataFrame, chart: DataFrame) -> DataFrame:
    """Programs in a district's use whose own chart and the standard chart name different
    subcodes.  Program updates of later years don't count as standard."""
    standard = (chart.where((F.col("segment") == "program") & F.col("start_year").isNull())
                .select(F.col("code").alias("program"), F.col("subcode").alias("standard_subcode")))
    local = local_chart.where(F.col("in_expense") == 1).select(
        "district_id", program_code("program").alias("program"), F.col("subcode").alias("local_subcode"))
    ours, theirs = F.col("local_subcode"), F.col("standard_subcode")
    return (local.join(standard, "program").where(ours.rlike(r"\S") & theirs.rlike(r"\S") & (ours != theirs))
            .select("district_id", "program", "local_subcode", "standard_subcode").distinct())


def description_conflicts(ledger: DataFrame, chart: DataFrame, audited: DataFrame) -> DataFrame:
    """Fund, program, function and object codes with several descriptions in a district.

    A code of the district's ledger has the chart's descriptions; a fund also has the names
    that audit adjustments give it.  Programs with a later update are meant to change
    and left out.  One row per description of such a code.
    """
    segments = F.array(*[F.struct(F.lit(s).alias("segment"), c.alias("code")) for s, c in {
        "fund": F.col("u_fund").cast("string"), "program": program_code(),
        "function": F.col("u_function").cast("string"), "object": F.col("u_object").cast("string")}.items()])
    used = (ledger.select("district_id", "u_fund", "u_program", "u_function", "u_object").distinct()
            .select("district_id", F.explode(segments).alias("__s")).select("district_id", "__s.*").distinct())
    updated = chart.where((F.col("segment") == "program") & F.col("start_year").isNotNull())
    described = (chart.select("segment", "code", "description").distinct()
                 .join(updated.select("segment", "code").distinct(), ["segment", "code"], "left_anti"))
    names = audited.where(missed_minor_fund()).select(
        "district_id", F.lit("fund").alias("segment"), F.col("u_fund").cast("string").alias("code"),
        F.col("fund_name").alias("description"))
    found = (used.join(described, ["segment", "code"]).unionByName(names)
             .where(F.col("description").isNotNull()).distinct())
    keys = ["district_id", "segment", "code"]
    several = found.groupBy(*keys).agg(F.count(F.lit(1)).alias("descriptions")).where("descriptions > 1")
    return found.join(several, keys).select(*keys, "description", "descriptions")

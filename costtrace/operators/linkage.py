"""Link registered teachers to payroll employees by name.

Payroll rarely carries the state teacher ID, so teachers are found by name:
each registered teacher is spelled 13 ways, and an employee matches a
spelling when their canonical payroll name is equal to it or one edit away
(insertion, deletion, substitution or a swap of adjacent characters).

A distance predicate in a join condition would make Spark compare every
pair in a nested loop.  Instead both sides are exploded into deletion keys
(the text and each single-character deletion); every pair within one edit
shares a key, so candidates come from an equi-join on (district, year, key),
hash-partitioned like any other join, and each candidate is verified with
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costtrace.functions.names import VARIANT_COUNT, deletion_keys, edit_evidence, name_variant_texts


def name_variants(registry: DataFrame) -> DataFrame:
    """Every registered person-district-year spelled in the 13 ranked forms;
    null or blank spellings are left out."""
    people = registry.select("person_id", "district_id", "school_year", "first_name",
                             "middle_name", "last_name", "maiden_name").distinct()
    texts = name_variant_texts(F.col("first_name"), F.col("middle_name"),
                               F.col("last_name"), F.col("maiden_name"))
    long = people.select("person_id", "district_id", "school_year", F.posexplode(F.array(*texts))
                         .alias("__i", "name_text"))
    long = long.where(F.col("name_text").isNotNull() & (F.length(F.trim("name_text")) > 0))
    return long.select("person_id", "district_id", "school_year",
                       (F.col("__i") + 1).alias("variant"), "name_text")


def teacher_years(enrolment: DataFrame) -> DataFrame:
    """Distinct teacher-years with included classes."""
    return (enrolment.where((F.col("inex_class") == 1) & F.col("teacher_id").isNotNull())
            .select("district_id", "school_year", "teacher_id").distinct())


def employee_names(payroll: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct employee-years of payroll with their non-null canonical name."""
    emp = payroll.select("district_id", "fiscal_year", "employee_id").distinct()
    return (emp.join(names.select("district_id", "employee_id", "canonical_name"),
                     ["district_id", "employee_id"])
            .where(F.col("canonical_name").isNotNull())
            .select("district_id", F.col("fiscal_year").alias("school_year"), "employee_id",
                    F.col("canonical_name").alias("employee_name")))


def teacher_variants(teachers: DataFrame, variants: DataFrame) -> DataFrame:
    return teachers.join(
        variants.withColumnRenamed("person_id", "teacher_id"),
        ["district_id", "school_year", "teacher_id"])


def fuzzy_pairs(left: DataFrame, right: DataFrame, keys: list[str],
                left_text: str, right_text: str, left_id: list[str],
                right_id: list[str]) -> DataFrame:
    """All (left, right) pairs agreeing on ``keys`` whose texts are within
    one edit, with ``distance`` 0 or 1.  Comparison is exact, by code point."""
    lk = left.select(*keys, *left_id, left_text,
                     F.explode(deletion_keys(F.col(left_text))).alias("__k"))
    lk = lk.select(*keys, *left_id, left_text, F.col("__k.pos").alias("__pl"),
                   F.col("__k.key").alias("__key"))
    rk = right.select(*keys, *right_id, right_text,
                      F.explode(deletion_keys(F.col(right_text))).alias("__k"))
    rk = rk.select(*keys, *right_id, right_text, F.col("__k.pos").alias("__pr"),
                   F.col("__k.key").alias("__key"))
    cand = lk.join(rk, [*keys, "__key"])
    cand = cand.withColumn("__d", edit_evidence(F.col(left_text), F.col(right_text),
                                                F.col("__pl"), F.col("__pr")))
    cand = cand.where(F.col("__d").isNotNull())
    return cand.groupBy(*keys, *left_id, left_text, *right_id, right_text).agg(
        F.min("__d").alias("distance"))


def fuzzy_name_pairs(teachers: DataFrame, variants: DataFrame,
                     employees: DataFrame) -> DataFrame:
    """Every teacher spelling and employee name of one district-year within
    one edit."""
    tv = teacher_variants(teachers, variants)
    pairs = fuzzy_pairs(tv, employees, ["district_id", "school_year"], "name_text",
                        "employee_name", ["teacher_id", "variant"], ["employee_id"])
    return pairs.select("district_id", "school_year", "teacher_id", "variant", "name_text",
                        "employee_id", "employee_name", "distance")


def match_names(pairs: DataFrame) -> DataFrame:
    """Keep, per teacher-year, every employee found at its first pass.

    Passes 1-13 are the exact spellings in rank order, 14-26 the same
    spellings one edit away.  Later passes never add employees, and matches
    stay many-to-many.
    """
    p = pairs.withColumn("pass", F.col("variant") + F.col("distance") * VARIANT_COUNT)
    keys = ["district_id", "school_year", "teacher_id"]
    first = p.groupBy(*keys).agg(F.min("pass").alias("pass"))
    kept = p.join(first, [*keys, "pass"], "left_semi")
    best = kept.groupBy(*keys, "employee_id").agg(
        F.min_by(F.struct("pass", "variant", "distance", "name_text", "employee_name"),
                 F.col("pass")).alias("__m"))
    return best.select(*keys, "employee_id", "__m.pass", "__m.variant", "__m.distance",
                       "__m.name_text", "__m.employee_name")


def unmatched_teachers(teachers: DataFrame, matches: DataFrame, registry: DataFrame,
                       enrolment: DataFrame) -> DataFrame:
    """Teacher-years with included classes that no name pass links."""
    keys = ["district_id", "school_year", "teacher_id"]
    un = teachers.join(matches.select(*keys).distinct(), keys, "left_anti")
    reg = (registry.select(F.col("person_id").alias("teacher_id"), "district_id", "school_year",
                           F.upper("first_name").alias("first_name"),
                           F.upper("last_name").alias("last_name"))
           .groupBy(*keys).agg(F.min("first_name").alias("first_name"),
                               F.min("last_name").alias("last_name"))
           .withColumn("has_registry", F.lit(True)))
    classes = (enrolment.where((F.col("inex_class") == 1) & F.col("teacher_id").isNotNull())
               .groupBy(*keys).agg(F.count_distinct("class_id").alias("classes")))
    out = un.join(reg, keys, "left").join(classes, keys, "left")
    return out.select(*keys, F.coalesce("has_registry", F.lit(False)).alias("has_registry"),
                      "first_name", "last_name", "classes")


def ambiguous_matches(matches: DataFrame) -> DataFrame:
    """Teacher-years linked to several employees and employee-years linked
    to several teachers."""
    t = (matches.groupBy("district_id", "school_year", "teacher_id")
         .agg(F.count_distinct("employee_id").alias("partners"))
         .where(F.col("partners") > 1)
         .select("district_id", "school_year", F.lit("teacher").alias("side"),
                 F.col("teacher_id").cast("string").alias("id"), "partners"))
    e = (matches.groupBy("district_id", "school_year", "employee_id")
         .agg(F.count_distinct("teacher_id").alias("partners"))
         .where(F.col("partners") > 1)
         .select("district_id", "school_year", F.lit("employee").alias("side"),
                 F.col("employee_id").alias("id"), "partners"))
    return t.unionByName(e)


def match_crosswalk(matches: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct teacher ID and name to employee ID and name pairs, with the
    first and last year each pair was kept."""
    reg = registry.select(
        F.col("person_id").alias("teacher_id"), "district_id", "school_year",
        F.concat(F.upper("first_name"), F.lit(" "), F.upper("last_name")).alias("teacher_name")
    ).distinct()
    m = matches.join(reg, ["district_id", "school_year", "teacher_id"], "left")
    return m.groupBy("district_id", "teacher_id", "teacher_name", "employee_id",
                     "employee_name").agg(F.min("school_year").alias("first_year"),
                                          F.max("school_year").alias("last_year"))


def override_matches(matches: DataFrame, drop: DataFrame | None = None,
                     add: DataFrame | None = None) -> DataFrame:
    """Analyst corrections to the name matches: ``drop`` removes wrong
    pairs (district_id, school_year, teacher_id, employee_id), ``add`` adds
    manual ones (same keys, optionally employee_name); added pairs carry
    pass 0 and a null variant and distance."""
    keys = ["district_id", "school_year", "teacher_id", "employee_id"]
    out = matches
    if drop is not None:
        out = out.join(drop.select(*keys).distinct(), keys, "left_anti")
    if add is not None:
        manual = add.join(out.select(*keys), keys, "left_anti").select(
            *keys, F.lit(0).alias("pass"), F.lit(None).cast("int").alias("variant"),
            F.lit(None).cast("int").alias("distance"),
            F.lit(None).cast("string").alias("name_text"),
            (F.col("employee_name") if "employee_name" in add.columns
             else F.lit(None).cast("string")).alias("employee_name"))
        out = out.unionByName(manual)
    return out


def correct_matches(matches: DataFrame, manual: DataFrame, teachers: DataFrame) -> DataFrame:
    """The name matches after an analyst's corrections.

    ``manual``: known pairs (district_id, school_year, teacher_id, employee_id).  An employee with
    known teachers in a year is linked to no other teacher that year, and known pairs are added
    where the teacher is one of ``teachers``.  Added pairs are marked as in ``override_matches``."""
    keys = ["district_id", "school_year", "teacher_id", "employee_id"]
    known = manual.select(*keys).where("teacher_id IS NOT NULL AND employee_id IS NOT NULL").distinct()
    wrong = (matches.join(known, ["district_id", "school_year", "employee_id"], "left_semi")
             .join(known, keys, "left_anti"))
    return override_matches(matches, wrong, known.join(teachers, keys[:3], "left_semi"))


def match_origins(matches: DataFrame, teachers: DataFrame, names: DataFrame) -> DataFrame:
    """Every teacher-year with its employees and where each link comes from: 'name' or
    'manual'.  A teacher-year without a link keeps one row, 'unmatched'."""
    origin = F.when(F.col("employee_id").isNull(), "unmatched").when(F.col("pass") == 0, "manual").otherwise("name")
    return (teachers.join(matches.drop("employee_name"), ["district_id", "school_year", "teacher_id"], "left")
            .join(names.select("district_id", "employee_id", F.col("canonical_name").alias("employee_name")),
                  ["district_id", "employee_id"], "left")
            .select("district_id", "school_year", "teacher_id", "employee_id", "employee_name", origin.alias("origin")))

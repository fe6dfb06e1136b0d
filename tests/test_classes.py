import pytest

from costtrace.operators import classes
from costtrace.plans import classes as jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.teacher_exclusions, jobs.TEACHER_EXCLUSIONS_SQL,
     ["district_id", "teacher_id", "school_year"]),
    (jobs.teacher_pay_allocation, jobs.TEACHER_PAY_ALLOCATION_SQL, ["enrolment_id"]),
    (jobs.unallocated_pay_demotion, jobs.UNALLOCATED_PAY_DEMOTION_SQL,
     ["district_id", "fiscal_year", "state_id"]),
    (jobs.class_modal_grade, jobs.CLASS_MODAL_GRADE_SQL, ["class_id"]),
    (jobs.proficiency_labels, jobs.PROFICIENCY_LABELS_SQL, ["enrolment_id"]),
    (jobs.demographic_labels, jobs.DEMOGRAPHIC_LABELS_SQL, ["enrolment_id"]),
    (jobs.services_enrichment, jobs.SERVICES_ENRICHMENT_SQL, None),
    (jobs.repeated_enrolments, jobs.REPEATED_ENROLMENTS_SQL,
     ["district_id", "school_year", "class_id", "student_id"]),
    (jobs.class_size_profile, jobs.CLASS_SIZE_PROFILE_SQL, ["district_id", "school_year", "level"]),
    (jobs.teacher_pay_per_student, jobs.TEACHER_PAY_PER_STUDENT_SQL,
     ["district_id", "school_year", "teacher_id"]),
    (jobs.teacher_turnover, jobs.TEACHER_TURNOVER_SQL, ["district_id", "school_year"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, keys=keys, rel=1e-7, abs_tol=1e-4)


def test_teacher_pay_is_conserved(spark, sf001):
    out = jobs.teacher_pay_allocation(spark, sf001)
    from costtrace.sources import Tables
    from pyspark.sql import functions as F
    t = Tables(spark, sf001)
    pay = jobs.state_id_pay(t)
    w = jobs.classes.enrolment_weights(t.enrolment)
    alloc = (out.join(w.select("enrolment_id", "district_id", "school_year", "wgt_std_c",
                               "inex_class"), "enrolment_id")
             .where("inex_class = 1 AND teacher_id IS NOT NULL")
             .groupBy("district_id", "school_year", "teacher_id")
             .agg(F.sum("a_wgtc").alias("given"), F.sum("wgt_std_c").alias("s")))
    rows = alloc.join(pay, ["district_id", "school_year", "teacher_id"]).where("s > 0").collect()
    assert rows
    for r in rows:
        assert abs(r.given - float(r.comp)) < 1e-6 * max(1.0, abs(float(r.comp)))


def test_scores_fill_within_student_year(spark, sf001):
    df = jobs.score_cleaning(spark, sf001)
    assert df.count() == spark.read.parquet(f"{sf001}/enrolment.parquet").count()


def test_subjects_are_costed_over_paid_class_time(spark):
    # Made-up enrolments, pay and schools for the test; teacher pay of class 12 is unknown, class 13 is left out.
    costed = spark.createDataFrame(
        [(1, 7, 2020, "100", 11, 1, 0.5, True, 900.0, 1), (2, 7, 2020, "100", 11, None, 0.25, True, 300.0, 1),
         (3, 7, 2020, "100", 12, 1, 0.5, True, None, 0), (4, 7, 2020, "300", 12, 2, 1.0, True, None, 0), (5, 7, 2020, "100", 13, 3, 1.0, False, None, 0)],
        "enrolment_id long, district_id long, school_year int, school_number string, class_id long, student_id long, wgt double, "
        "included boolean, a_wgtc double, inex_viz_class int")
    enrolment = spark.createDataFrame([(1, "Math"), (2, "Mathematics"), (3, "Mathematics"), (4, None), (5, "Art")], "enrolment_id long, subject string")
    schools = spark.createDataFrame([(7, "100", "High")], "district_id long, location string, level string")
    got = {tuple(r) for r in classes.subject_teaching_costs(costed, enrolment, schools).collect()}
    assert got == {(7, 2020, "High", "Mathematics", 1, 1, 0.75, 1200.0, 1600.0, 0.5), (7, 2020, "Unmapped", None, 0, 0, 0.0, 0.0, None, 1.0)}

import pytest

from costtrace.plans import payroll as jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.payroll_canonical_names, jobs.CANONICAL_NAMES_SQL, ["district_id", "employee_id"]),
    (jobs.payroll_collapse, jobs.PAYROLL_COLLAPSE_SQL, None),
    (jobs.account_segments, jobs.ACCOUNT_SEGMENTS_SQL, ["account_no"]),
    (jobs.name_variants, jobs.NAME_VARIANTS_SQL,
     ["person_id", "district_id", "school_year", "variant"]),
    (jobs.fuzzy_name_pairs, jobs.FUZZY_NAME_PAIRS_SQL,
     ["district_id", "school_year", "teacher_id", "variant", "employee_id"]),
    (jobs.teacher_name_matches, jobs.TEACHER_NAME_MATCHES_SQL,
     ["district_id", "school_year", "teacher_id", "employee_id"]),
    (jobs.unmatched_teachers, jobs.UNMATCHED_TEACHERS_SQL,
     ["district_id", "school_year", "teacher_id"]),
    (jobs.ambiguous_matches, jobs.AMBIGUOUS_MATCHES_SQL,
     ["district_id", "school_year", "side", "id"]),
    (jobs.match_crosswalk, jobs.MATCH_CROSSWALK_SQL, None),
    (jobs.flagged_payroll, jobs.FLAGGED_PAYROLL_SQL, None),
    (jobs.benefit_demotion, jobs.BENEFIT_DEMOTION_SQL, None),
    (jobs.yearly_instructional_pay, jobs.YEARLY_INSTRUCTIONAL_PAY_SQL,
     ["district_id", "fiscal_year"]),
    (jobs.pay_outliers, jobs.PAY_OUTLIERS_SQL, ["district_id", "fiscal_year", "employee_id"]),
    (jobs.untyped_pay_lines, jobs.UNTYPED_PAY_LINES_SQL, ["district_id", "fiscal_year", "reason"]),
    (jobs.conflicting_descriptions, jobs.CONFLICTING_DESCRIPTIONS_SQL,
     ["district_id", "u_object"]),
    (jobs.district_payroll_summary, jobs.DISTRICT_PAYROLL_SUMMARY_SQL,
     ["district_id", "fiscal_year"]),
    (jobs.payroll_ledger_reconciliation, jobs.PAYROLL_LEDGER_RECONCILIATION_SQL,
     ["district_id", "fiscal_year", "kind", "source"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, keys=keys)

import pytest

from costtrace.plans import expense as jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.ledger_location_mapping, jobs.LEDGER_LOCATION_MAPPING_SQL, ["district_id", "u_location"]),
    (jobs.program_effective_chart, jobs.PROGRAM_EFFECTIVE_CHART_SQL, ["u_program", "fiscal_year"]),
    (jobs.default_subcode, jobs.DEFAULT_SUBCODE_SQL, None),
    (jobs.ledger_payroll_merge, jobs.LEDGER_PAYROLL_MERGE_SQL, None),
    (jobs.minor_fund_supplements, jobs.MINOR_FUND_SUPPLEMENTS_SQL, None),
    (jobs.debt_imputation, jobs.DEBT_IMPUTATION_SQL, ["district_id", "fiscal_year", "subcode"]),
    (jobs.transport_split, jobs.TRANSPORT_SPLIT_SQL,
     ["district_id", "fiscal_year", "location", "subcode"]),
    (jobs.spending_matrix, jobs.SPENDING_MATRIX_SQL,
     ["district_id", "fiscal_year", "location", "subcode"]),
    (jobs.category_labels, jobs.CATEGORY_LABELS_SQL, ["subcode"]),
    (jobs.unexplained_subcodes, jobs.UNEXPLAINED_SUBCODES_SQL, ["subcode"]),
    (jobs.unmapped_locations, jobs.UNMAPPED_LOCATIONS_SQL, ["district_id", "source", "code"]),
    (jobs.new_in_latest_year, jobs.NEW_IN_LATEST_YEAR_SQL, ["district_id", "segment", "code"]),
    (jobs.spend_review, jobs.SPEND_REVIEW_SQL, ["district_id", "fiscal_year", "review"]),
    (jobs.late_postings, jobs.LATE_POSTINGS_SQL, ["district_id", "fiscal_year"]),
    (jobs.repeated_ledger_rows, jobs.REPEATED_LEDGER_ROWS_SQL, None),
    (jobs.top_payees, jobs.TOP_PAYEES_SQL, ["district_id", "fiscal_year", "name"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, keys=keys)

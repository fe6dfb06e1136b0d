from collections import defaultdict

from pyspark.sql import functions as F

from costtrace.operators import linkage
from costtrace.plans import payroll as jobs
from costtrace.sources import Tables


def osa(a: str, b: str) -> int:
    """Restricted edit distance (adjacent swaps count 1), by code point."""
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


def test_fuzzy_pairs_equal_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    variants = linkage.teacher_variants(linkage.teacher_years(t.enrolment),
                                        linkage.name_variants(t.registry)).collect()
    employees = linkage.employee_names(t.payroll, jobs.payroll.canonical_names(t.payroll)).collect()
    by_year = defaultdict(list)
    for e in employees:
        by_year[(e.district_id, e.school_year)].append(e)
    want = set()
    for v in variants:
        for e in by_year[(v.district_id, v.school_year)]:
            if abs(len(v.name_text) - len(e.employee_name)) > 1:
                continue
            d = osa(v.name_text, e.employee_name)
            if d <= 1:
                want.add((v.district_id, v.school_year, v.teacher_id, v.variant, e.employee_id, d))
    got = {(r.district_id, r.school_year, r.teacher_id, r.variant, r.employee_id, r.distance)
           for r in jobs.fuzzy_name_pairs(spark, sf001).collect()}
    assert want
    assert got == want


def test_passes_follow_the_ranked_spellings(spark):
    # Invented teacher and payroll names for the test.
    registry = spark.createDataFrame(
        [(1, 7, 2020, "John", "Paul", "Smith", None)],
        "person_id long, district_id long, school_year int, first_name string, "
        "middle_name string, last_name string, maiden_name string")
    teachers = spark.createDataFrame([(7, 2020, 1)],
                                     "district_id long, school_year int, teacher_id long")
    names = ["SMITH, JOHN", "SMITH, JOHN P", "JOHN SMITH", "SMITH, JHON", "SMYTH, JON"]
    for name, want in zip(names, [1, 3, 9, 14, None]):
        emp = spark.createDataFrame([(7, 2020, "e1", name)],
                                    "district_id long, school_year int, employee_id string, "
                                    "employee_name string")
        pairs = linkage.fuzzy_name_pairs(teachers, linkage.name_variants(registry), emp)
        got = linkage.match_names(pairs).select("pass").collect()
        assert [r["pass"] for r in got] == ([] if want is None else [want])


def test_null_part_blanks_only_its_spellings(spark):
    registry = spark.createDataFrame(
        [(1, 7, 2020, "Ana", "", "Ruiz", None)],
        "person_id long, district_id long, school_year int, first_name string, "
        "middle_name string, last_name string, maiden_name string")
    got = {r.variant: r.name_text for r in linkage.name_variants(registry).collect()}
    assert set(got) == {1, 2, 3, 9, 10, 11, 12, 13}
    assert got[2] == "RUIZ, ANA "
    assert got[13] == "RUIZ, ANA"


def test_fuzzy_join_plans_no_nested_loop(spark, sf001):
    plan = jobs.fuzzy_name_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_case_of_names_never_changes_canonical(spark, sf001):
    t = Tables(spark, sf001)
    a = jobs.payroll.canonical_names(t.payroll)
    b = jobs.payroll.canonical_names(t.payroll.withColumn("name", F.lower("name")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_identity_clusters_equal_union_find(spark, sf001):
    from costtrace.operators import identity
    t = Tables(spark, sf001)
    edges = identity.identity_edges(jobs.matches_of(t), t.payroll).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(("teacher", None, str(e.teacher_id))), find(("employee", e.district_id,
                                                                  e.employee_id))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = set()
    for members in groups.values():
        cluster = min(int(n[2]) for n in members if n[0] == "teacher")
        for n in members:
            want.add((n[0], n[1], n[2], cluster, len(members)))
    got = {tuple(r) for r in jobs.teacher_identity_clusters(spark, sf001).collect()}
    assert got == want


def test_long_chain_is_followed_to_the_end(spark):
    from costtrace.operators import identity
    # A made-up chain t1 - e1 - t2 - e2 - ... - t40 of alternating links.
    rows = []
    for i in range(1, 41):
        rows.append((i, 1, f"e{i}"))
        rows.append((i + 1, 1, f"e{i}"))
    edges = spark.createDataFrame(rows, "teacher_id long, district_id long, employee_id string")
    out = identity.identity_clusters(edges).collect()
    assert {r.cluster for r in out} == {1}
    assert {r.size for r in out} == {81}


def test_override_matches_drops_and_adds_pairs(spark):
    cols = ("district_id long, school_year int, teacher_id long, employee_id string, pass int, "
            "variant int, distance int, name_text string, employee_name string")
    # Made-up matches and corrections for the test.
    matches = spark.createDataFrame([(1, 2020, 7, "e1", 1, 1, 0, "A, B", "A, B"),
                                     (1, 2020, 7, "e2", 1, 1, 0, "A, B", "A, B")], cols)
    drop = spark.createDataFrame([(1, 2020, 7, "e2")],
                                 "district_id long, school_year int, teacher_id long, "
                                 "employee_id string")
    add = spark.createDataFrame([(1, 2020, 8, "e3", "C, D")],
                                "district_id long, school_year int, teacher_id long, "
                                "employee_id string, employee_name string")
    got = {(r.teacher_id, r.employee_id, r["pass"])
           for r in linkage.override_matches(matches, drop, add).collect()}
    assert got == {(7, "e1", 1), (8, "e3", 0)}

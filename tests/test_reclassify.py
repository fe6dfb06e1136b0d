"""Reclassification steps, one case per branch family, on rows built here."""

import pytest

from costtrace.operators import expense

SCHEMA = ("district_id long, fiscal_year int, name string, u_location string, u_program string, "
          "u_function int, u_object int, u_fund int, school_name string, level string, "
          "default_subcode string, default_source string, p_desc string, incourse int")


def run(spark, rows):
    full = [(1, r.get("year", 2019), r.get("name", f"payee {i}"), r.get("location", "101"),
             r.get("program", "0050"), r["function"], r["object"], r.get("fund", 10),
             r.get("school", "Hill Elementary"), r.get("level", "Elementary"), r["default"],
             "program", None, r.get("incourse")) for i, r in enumerate(rows)]
    df = spark.createDataFrame(full, SCHEMA)
    out = expense.finish_subcodes(expense.reclassify(df))
    return [(r.subcode, r.last_step) for r in out.orderBy("name").collect()]


def test_worked_examples(spark):
    rows = [
        {"default": "F99", "function": 2300, "object": 610},
        {"default": "F02", "function": 1000, "object": 610},
        {"default": "F99", "function": 1000, "object": 734},
        {"default": "U01", "function": 2700, "object": 510},
        {"default": None, "function": 2700, "object": 510},
        {"default": "F99", "function": 1000, "object": 131, "incourse": 1},
    ]
    got = [s for s, _ in run(spark, rows)]
    assert got == ["A09", "L01", "M99", "T11", "Z99", "P99"]


@pytest.mark.parametrize("row,want", [
    ({"default": "F02", "function": 1000, "object": 999, "program": "2500"}, "F99"),
    ({"default": "F02", "function": 1000, "object": 999, "program": "3650"}, "E18"),
    ({"default": "F02", "function": 1000, "object": 999, "program": "6210", "year": 2019}, "C13"),
    ({"default": "F02", "function": 1000, "object": 999, "program": "6210", "year": 2021}, "C12"),
    ({"default": "C05", "function": 1000, "object": 999, "program": "6210"}, "C05"),
    ({"default": "F02", "function": 1000, "object": 999, "school": "Transportation Department",
      "level": "District"}, "T01"),
    ({"default": "U03", "function": 1000, "object": 999, "school": "Transportation Department",
      "level": "District"}, "T11"),
    ({"default": "F02", "function": 1000, "object": 999, "school": "Special Ed Services",
      "level": "District"}, "U01"),
    ({"default": "F02", "function": 1000, "object": 999, "school": "Maintenance Shop",
      "level": "District"}, "O99"),
    ({"default": "F02", "function": 1000, "object": 999, "school": "Preschool Center",
      "level": "Preschool"}, "X99"),
    ({"default": "F02", "function": 3100, "object": 999}, "N01"),
    ({"default": "N99", "function": 3100, "object": 999}, "N99"),
    ({"default": "F02", "function": 1000, "object": 999, "fund": 21}, "E18"),
    ({"default": "F99", "function": 2100, "object": 999}, "B99"),
    ({"default": "F99", "function": 2400, "object": 999}, "Q99"),
    ({"default": "F99", "function": 2600, "object": 999}, "O99"),
    ({"default": "F99", "function": 4100, "object": 999}, "M99"),
    ({"default": "F99", "function": 1000, "object": 345}, "A07"),
    ({"default": "F99", "function": 1000, "object": 630}, "N01"),
    ({"default": "F99", "function": 1000, "object": 410}, "O99"),
    ({"default": "F99", "function": 1000, "object": 512}, "T01"),
    ({"default": "F05", "function": 1000, "object": 650}, "L04"),
    ({"default": "B99", "function": 2210, "object": 999}, "F99"),
    ({"default": "A09", "function": 2300, "object": 150}, "A08"),
    ({"default": "O99", "function": 2600, "object": 999, "school": "District Office",
      "level": "District"}, "O05"),
    ({"default": "O99", "function": 2600, "object": 999, "school": None, "level": None}, "O99"),
    ({"default": "F02", "function": 1000, "object": 830}, "D99"),
    ({"default": "F02", "function": 1000, "object": 750}, "M99"),
    ({"default": "F02", "function": 3300, "object": 999}, "X99"),
    ({"default": "U02", "function": 1000, "object": 999}, "X99"),
    ({"default": "F02", "function": 1000, "object": 999, "fund": 26}, "X99"),
])
def test_branch(spark, row, want):
    assert run(spark, [row])[0][0] == want


def test_group_rules_move_whole_groups(spark):
    # Made-up payees: one superintendent line moves the payee's other lines at
    # that location; one principal line moves its account group.
    rows = [
        {"name": "a boss", "default": "F02", "function": 1000, "object": 510},
        {"name": "a boss", "default": "F02", "function": 2300, "object": 111},
        {"name": "b head", "default": "F02", "function": 2400, "object": 510},
        {"name": "b head", "default": "F02", "function": 2400, "object": 121},
        {"name": "c aide", "default": "F99", "function": 1000, "object": 610},
        {"name": "c aide", "default": "F99", "function": 1000, "object": 144},
        {"name": None, "default": "F02", "function": 1000, "object": 510},
        {"name": None, "default": "F02", "function": 1000, "object": 112},
    ]
    got = run(spark, rows)
    assert [s for s, _ in got] == ["A99", "A99", "A99", "A99", "Q99", "Q99", "B05", "B05"]

"""Data-quality checks on small hand-made tables."""

from __future__ import annotations

from hirestack.plans import quality


def test_hire_name_issues_flags_every_kind(spark):
    # Made-up names for the test.
    rows = [(1, "Ana Lee"), (2, None), (3, ""), (4, "   "), (5, " Bo "), (6, "CY DOE"),
            (7, "Doe, Jo"), (8, "x" * 1001), (9, "Zoë"), (10, "カナ"), (11, "AB, CD ")]
    hires = spark.createDataFrame(rows, "id long, name string")
    got = {r["id"]: r["issues"] for r in quality.hire_name_issues(hires).collect()}
    assert got == {2: ["missing"], 3: ["empty"], 4: ["empty"], 5: ["padded"],
                   6: ["upper_case"], 7: ["comma"], 8: ["long"], 9: ["non_ascii"],
                   10: ["non_ascii"], 11: ["padded", "upper_case", "comma"]}


def test_orphans_and_duplicates(spark):
    hires = spark.createDataFrame(
        [(1, "a", None, 1, 1), (1, "a", None, 1, 1), (2, "b", None, 9, 1),
         (2, "c", None, None, 9), (None, "d", None, 1, 1)],
        "id long, name string, datetime timestamp, department_id int, job_id int")
    departments = spark.createDataFrame([(1, "D"), (1, "D2")], "id int, department string")
    jobs = spark.createDataFrame([(1, "J")], "id int, job string")
    orphans = {(r["id"], r["name"], r["missing"])
               for r in quality.orphan_hires(hires, departments, jobs).collect()}
    assert orphans == {(2, "b", "department"), (2, "c", "both")}
    dups = {r["id"]: (r["rows"], r["distinct_rows"])
            for r in quality.duplicate_hire_ids(hires).collect()}
    assert dups == {1: (2, 1), 2: (2, 2)}
    dim = {(r["table_name"], r["id"]): (r["rows"], r["names"])
           for r in quality.duplicate_dimension_ids(departments, jobs).collect()}
    assert dim == {("departments", 1): (2, ["D", "D2"])}

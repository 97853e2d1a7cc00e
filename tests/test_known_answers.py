"""Every table-folder job on a few made-up rows, with answers worked out by hand."""

from __future__ import annotations

import json
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from hirestack.plans import quality, reports
from tests.helpers import REGISTRY, extract_lines, multiset


def day(month, number=1, year=2021):
    return datetime(year, month, number)


HIRES = [(1, "Ana", day(1, 15), 1, 1), (2, "Bo", day(2), 1, 1), (3, "Cy", day(5), 1, 2), (4, "Di", day(5, 2), 2, 1),
         (5, "Ed", datetime(2020, 12, 31, 23, 59, 59), 1, 1), (6, "Flo", day(7), 9, 1), (7, None, None, 1, 1),
         (8, "Gus", day(8), 3, 7)]
DEPARTMENTS = [(1, "Alpha"), (2, "Beta"), (2, "Second"), (3, "Alpha")]  # id 2 has two names, Alpha two ids
JOBS = [(1, "Analyst"), (2, "Boss")]
EXTRACTS = {
    "extracts/2021-01-01/hired_employees_1.csv": ['1,"Lee, Kim",2021-01-01T00:00:00Z,1,1,surplus', "", "2,,x"],
    "extracts/dimensions/departments.csv": ["1,Alpha", "x,Beta", "3,", "4, Delta "],
    "extracts/dimensions/jobs.csv": ["7,Clerk"]}
HIRE = {"id": 1, "name": "Ana", "datetime": "2021-01-01 00:00:00", "department_id": "005", "job_id": 1}
RECORDS = {  # batch: (table, records)
    1: ("hired_employees", [HIRE, {**HIRE, "id": 2, "datetime": "2021-01-01T00:00:00Z"}]),
    2: ("hired_employees", [HIRE, {**HIRE, "note": 1}]),
    3: ("salary_bands", [{"id": 1}, {"id": None, "amount": "7.505"}, {"amount": 1}]),
    4: ("nowhere", [HIRE]), 5: ("jobs", [])}


@pytest.fixture(scope="module")
def tables_dir(spark):
    folder = tempfile.mkdtemp(prefix="t-", dir=spark.conf.get("spark.checkpoint.dir"))
    schemas = [(name, schema.json()) for name, schema in REGISTRY.items()]
    tables = {
        "hired_employees": spark.createDataFrame(HIRES, "id bigint, name string, datetime timestamp, department_id int, job_id int"),
        "departments": spark.createDataFrame(DEPARTMENTS, "id int, department string"),
        "jobs": spark.createDataFrame(JOBS, "id int, job string"),
        "extract_lines": extract_lines(spark, EXTRACTS),
        "table_schemas": spark.createDataFrame(schemas, "table_name string, schema_json string"),
        "ingest_batches": spark.createDataFrame(
            [(b, day(3, 1 + b % 2), table, None) for b, (table, _) in RECORDS.items()],
            "batch_id bigint, submitted_at timestamp, table_name string, client string"),
        "ingest_records": spark.createDataFrame(
            [(b, n, json.dumps(r)) for b, (_, own) in RECORDS.items() for n, r in enumerate(own, 1)],
            "batch_id bigint, row_no int, record string")}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


ALPHA_HIRES = [(1, day(1, 15), 1, "Alpha"), (2, day(2), 1, "Alpha"), (3, day(5), 1, "Alpha"), (8, day(8), 3, "Alpha")]
FILE = "extracts/2021-01-01/hired_employees_1.csv"
MIDNIGHT = day(1)


def rows_of(rows):
    return multiset([tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows])


def test_trend_counts_twelve_months_against_the_twelve_before(spark):
    times = [day(3, year=2019), day(4, year=2019), day(4, 30, year=2019), day(3, year=2020), day(3, 31, year=2020), day(4, year=2021)]
    hires = spark.createDataFrame([(i, "x", t, 1, 1) for i, t in enumerate(times)] + [(9, "x", None, 1, 1), (10, "x", day(1), 2, 1)],
                                  "id int, name string, datetime timestamp, department_id int, job_id int")
    departments = spark.createDataFrame([(1, "Alpha"), (2, None)], "id int, department string")
    trend = {(r["id"], r["month"]): tuple(r)[3:] for r in reports.hiring_trend(hires, departments).collect()}
    assert len(trend) == 2 * 26
    assert trend[1, date(2019, 3, 1)] == (1, 1, 0, None)
    assert trend[1, date(2020, 3, 1)] == (2, 4, 1, 300.0)
    assert trend[1, date(2020, 4, 1)] == (0, 2, 3, pytest.approx(-100 / 3))
    assert trend[1, date(2021, 4, 1)] == (1, 1, 2, -50.0)
    assert trend[2, date(2021, 1, 1)] == (1, 1, 0, None) and trend[2, date(2020, 12, 1)] == (0, 0, 0, None)


def test_double_entries_ignore_how_a_name_is_written(spark):
    # Made-up people; each line is one name and the ids that share it on a day.
    names = {"zoë lee": ["Lee, Zoë", " zoë LEE ", "Zoë Lee"], "a,b,c": ["a,b,c", "A,B,C"], "ana  bo": ["Ana  Bo", "ana  bo"],
             "ana bo": ["Ana Bo"], "": [" ", ",", ""]}
    rows = [(10 * i + j, name, day(1)) for i, own in enumerate(names.values()) for j, name in enumerate(own)]
    rows += [(0, "Lee, Zoë", day(1)), (99, "Zoë Lee", day(2)), (None, "Ana Bo", day(1)), (98, None, day(1)), (97, "Ana Bo", None)]
    found = quality.double_entries(spark.createDataFrame(rows, "id bigint, name string, datetime timestamp")).collect()
    assert rows_of(found) == rows_of([("zoë lee", date(2021, 1, 1), [0, 1, 2]), ("a,b,c", date(2021, 1, 1), [10, 11]),
                                      ("ana  bo", date(2021, 1, 1), [20, 21])])

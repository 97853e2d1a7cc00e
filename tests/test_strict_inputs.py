"""Known answers for odd inputs: malformed JSON, CSV quoting, failed restores, awkward names."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from hirestack.plans import ingest, quality, reports
from hirestack.sources import records
from hirestack.sources.jdbc import JdbcStore
from hirestack.sources.tables import TableStore
from tests import helpers as h


@pytest.mark.parametrize("text, fields", [
    ('{"id":1,"job":"a"}', {"id": "1", "job": "a"}),
    (' {"id":null} ', {"id": None}),
    ('{"id":1,"job":"a"} {"x":2}', None),
    ('{"id":1},{"x":2}', None),
    ('{"id":1,"job":"a"}}', None),
    ("{'id':1,'job':'a'}", None),
    ('{"id":NaN}', None),
    ("[1]", None),
    ("", None),
    ('{"n":1.234567890123456789}', {"n": "1.234567890123456789"}),
])
def test_only_one_json_object_is_a_record(spark, text, fields):
    df = spark.createDataFrame([(1, 1, text)], "batch_id bigint, row_no int, record string")
    assert ingest.parsed_records(df).first()["fields"] == fields
    variants = df.select(records.fields_as_variants("record").alias("v")).select(F.col("v").isNull())
    assert variants.first()[0] == (fields is None)


def test_unknown_and_empty_batch_logs_both_reasons(spark):
    batch = spark.createDataFrame([(1, dt.datetime(2021, 1, 1), "nope")],
                                  "batch_id bigint, submitted_at timestamp, table_name string")
    rows = spark.createDataFrame([], "batch_id bigint, row_no int, record string")
    registry = {"jobs": h.JOBS_SCHEMA}
    found = ingest.rejects(ingest.checked_records(rows, batch, registry),
                           ingest.batch_sizes(rows, batch, registry))
    assert {r["reason"] for r in found.collect()} == {"unknown_table", "batch_size"}


def test_replace_takes_the_new_rows(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.append(spark.createDataFrame([(1,)], "id int"), "t")
    store.replace(store.read("t").select((F.col("id") + 1).alias("id")), "t")
    assert [r[0] for r in store.read("t").collect()] == [2]


def test_pivot_takes_any_department_name(spark):
    names = ["a.b", "c`d", "Sales", "sales"]
    departments = spark.createDataFrame(list(enumerate(names)), "id int, department string")
    jobs = spark.createDataFrame([(1, "j")], "id int, job string")
    hires = spark.createDataFrame([(i, "n", dt.datetime(2021, 1 + 3 * (i % 2), 5), i, 1) for i in range(4)],
                                  h.HIRES_SCHEMA)
    pivot = reports.hiring_pivot(hires, departments, jobs, 2021)
    assert pivot.columns == ["quarter", "Sales", "a.b", "c`d", "sales"]
    assert [tuple(r) for r in pivot.collect()] == [(1, 1, 1, 0, 0), (2, 0, 0, 1, 1)]


def test_duplicate_ids_tell_copies_from_conflicts(spark):
    when = dt.datetime(2021, 1, 1)
    hires = spark.createDataFrame([(1, "a", when, 1, 1), (1, "a", when, 1, 1), (2, "a", when, 1, 1),
                                   (2, "b", when, 1, 1), (3, "c", when, 1, 1)], h.HIRES_SCHEMA)
    assert sorted(map(tuple, quality.duplicate_hire_ids(hires).collect())) == [(1, 2, 1), (2, 2, 2)]


def test_bounds_query_quotes_as_the_database_does(spark):
    store = JdbcStore(spark, "jdbc:mysql://host/db", num_partitions=4)
    assert store.bounds_query("t", "id") == "(SELECT MIN(`id`) AS lo, MAX(`id`) AS hi FROM t) bounds"

"""Ingest validation cases, built from small made-up record batches."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirestack.plans import ingest
from hirestack.sources.tables import TableStore
from tests.helpers import REGISTRY

# Made-up records for the test; not real people.
VALID = {"id": 1, "name": "Ana", "datetime": "2021-01-01 00:00:00", "department_id": 1,
         "job_id": 1}


def _with(**changes):
    record = dict(VALID)
    for key, value in changes.items():
        if value is _DROP:
            record.pop(key)
        else:
            record[key] = value
    return json.dumps(record)


_DROP = object()

CASES = [
    # (batch_id, changed record, expected (field, reason) or None if admitted)
    (1, json.dumps(VALID), None),
    (2, _with(note="extra"), None),
    (3, _with(id="7"), None),
    (4, _with(job_id=_DROP), ("job_id", "missing_field")),
    (5, _with(datetime=None), ("datetime", "null_value")),
    (6, _with(name=None), ("name", "null_value")),
    (7, _with(datetime="2021-01-01T00:00:00Z"), ("datetime", "invalid_type")),
    (8, _with(id="abc"), ("id", "invalid_type")),
    (9, _with(id=3000000000), ("id", "invalid_type")),
    (10, _with(id=1.9), ("id", "invalid_type")),
    (11, _with(id=True), ("id", "invalid_type")),
    (12, _with(name=123), ("name", "invalid_type")),
    (13, _with(datetime="2021-02-30 00:00:00"), ("datetime", "invalid_type")),
    (14, _with(ID=5, id=_DROP), ("id", "missing_field")),
    (15, _with(department_id="005"), None),
]


@pytest.fixture()
def case_frames(spark):
    records, batches = [], []
    for batch_id, changed, _ in CASES:
        batches.append((batch_id, datetime(2021, 5, 1), "hired_employees", None))
        records += [(batch_id, 1, changed), (batch_id, 2, json.dumps(VALID))]
    batches += [(20, datetime(2021, 5, 2), "employees", "x"),       # unknown table
                (21, datetime(2021, 5, 2), "hired_employees", None),  # no records
                (22, datetime(2021, 5, 3), "hired_employees", None),  # 1000 records
                (23, datetime(2021, 5, 3), "hired_employees", None),  # 1001 records
                (24, datetime(2021, 5, 4), "hired_employees", None),  # one line not JSON
                (25, datetime(2021, 5, 4), "salary_bands", None)]
    records += [(20, 1, json.dumps(VALID))]
    records += [(22, i, json.dumps(VALID)) for i in range(1, 1001)]
    records += [(23, i, json.dumps(VALID)) for i in range(1, 1002)]
    records += [(24, 1, json.dumps(VALID)), (24, 2, '{"id": 1, "name": "An')]
    records += [(25, 1, '{"id": 3, "amount": 12.345}'), (25, 2, '{"id": "4", "seen": null}'),
                (25, 3, '{"id": 5, "amount": "7.5", "seen": "2022-03-04 05:06:07"}')]
    return (spark.createDataFrame(records, "batch_id bigint, row_no int, record string"),
            spark.createDataFrame(batches, "batch_id bigint, submitted_at timestamp, "
                                           "table_name string, client string"))


def test_each_case_gets_its_reason(case_frames):
    records, batches = case_frames
    checked = ingest.checked_records(records, batches, REGISTRY)
    rejects = ingest.rejects(checked, ingest.batch_verdicts(checked, batches, REGISTRY))
    got = {}
    for r in rejects.collect():
        got.setdefault(r["batch_id"], set()).add((r["row_no"], r["field"], r["reason"]))
    for batch_id, _, expected in CASES:
        if expected is None:
            assert batch_id not in got, batch_id
        else:
            assert got[batch_id] == {(1, *expected)}, batch_id
    assert got[20] == {(None, None, "unknown_table")}
    assert got[21] == {(None, None, "batch_size")}
    assert 22 not in got
    assert got[23] == {(None, None, "batch_size")}
    assert got[24] == {(2, None, "malformed_record")}


def test_verdicts_refuse_whole_batches(case_frames):
    records, batches = case_frames
    checked = ingest.checked_records(records, batches, REGISTRY)
    verdicts = {r["batch_id"]: r for r in ingest.batch_verdicts(checked, batches,
                                                                REGISTRY).collect()}
    for batch_id, _, expected in CASES:
        assert verdicts[batch_id]["admitted"] is (expected is None)
        assert verdicts[batch_id]["records"] == 2
    assert verdicts[20]["invalid_records"] is None and not verdicts[20]["admitted"]
    assert verdicts[21]["records"] == 0 and not verdicts[21]["admitted"]
    assert verdicts[22]["admitted"] and verdicts[22]["records"] == 1000
    assert not verdicts[23]["admitted"] and verdicts[23]["invalid_records"] == 0
    assert verdicts[24]["invalid_records"] == 1
    lifted = ingest.batch_verdicts(checked, batches, REGISTRY, max_rows=None)
    assert {r["batch_id"] for r in lifted.where("admitted").collect()} >= {23}


def test_ingest_appends_admitted_rows_typed_and_logs_rejects(spark, scratch, case_frames):
    records, batches = case_frames
    store = TableStore(spark, f"{scratch}/store")
    ingest.run_ingest(spark, records, batches, REGISTRY, store, f"{scratch}/stage")
    hires = store.read("hired_employees")
    assert hires.columns == ["id", "name", "datetime", "department_id", "job_id"]
    admitted = [b for b, _, e in CASES if e is None]
    assert hires.count() == 2 * len(admitted) + 1000
    assert hires.where("id = 7").count() == 1
    assert hires.where("department_id = 5").count() == 1
    outcomes = {r["batch_id"]: (r["status"], r["ingested"])
                for r in store.read("ingest_verdicts").collect()}
    assert outcomes[1] == ("appended", 2) and outcomes[4] == ("refused", 0)
    assert store.read("ingest_rejects").where("reason = 'batch_size'").count() == 2
    salary = store.read("salary_bands").orderBy("id").collect()
    assert [tuple(r) for r in salary] == [
        (3, Decimal("12.35"), None), (4, None, None),
        (5, Decimal("7.50"), datetime(2022, 3, 4, 5, 6, 7))]


def test_retry_is_appended_again(spark, scratch):
    records = spark.createDataFrame([(1, 1, json.dumps(VALID)), (2, 1, json.dumps(VALID))],
                                    "batch_id bigint, row_no int, record string")
    batches = spark.createDataFrame([(1, datetime(2021, 1, 1), "hired_employees", None),
                                     (2, datetime(2021, 1, 2), "hired_employees", None)],
                                    "batch_id bigint, submitted_at timestamp, table_name string, "
                                    "client string")
    store = TableStore(spark, f"{scratch}/store")
    ingest.run_ingest(spark, records, batches, REGISTRY, store, f"{scratch}/stage")
    assert store.read("hired_employees").count() == 2


def test_parsed_records_keep_absent_and_null_apart(spark):
    # Made-up records for the test.
    rows = [(1, 1, '{"a": null, "b": "x\\u00e9", "c": 1.5, "d": [1, 2], "e": true}'),
            (1, 2, "not json"), (1, 3, "[1, 2]"), (1, 4, '{"a": 1} trailing')]
    df = spark.createDataFrame(rows, "batch_id bigint, row_no int, record string")
    got = {r["row_no"]: r["fields"] for r in ingest.parsed_records(df).collect()}
    assert got[1] == {"a": None, "b": "xé", "c": "1.5", "d": "[1,2]", "e": "true"}
    assert got[2] is None and got[3] is None and got[4] is None


ONE_OBJECT = ['{"id": 1}', ' {"id": 1}\n', '{}', '{"a": [1, [2]]}', '{"a": "]"}', '{"a": {"b": "}]"}}', '{"a": 1, "a": 2}']
NOT_ONE_OBJECT = [
    '{"id": 1}] not JSON', '{"id": 1}], [{"id": 2}', '{"id": 1}]', '{"id": 1}, {"id": 2}', '{"id": 1} {"id": 2}',
    '{"id": 1}} x', '{"id": 1}, "s": {"id": 2}', '[{"id": 1}]', '{"id": 1}, "s": [1]', '{"id": 1}}], [{', '', ' ', 'null', '1',
    '"{}"', '{"id": 1', "{'id': 1}", '{"id": NaN}', '{"id": 1}]}', '{"id": 1}, {"a": "]"}', '{"a": [1, 2}', '{"a": 1,}']


def test_only_a_text_that_is_one_object_is_a_record(spark):
    # Made-up texts, most of them deliberately broken.
    texts = dict(enumerate(ONE_OBJECT + NOT_ONE_OBJECT))
    records = spark.createDataFrame([(i, 1, t) for i, t in texts.items()], "batch_id bigint, row_no int, record string")
    fields = {r["batch_id"]: r["fields"] for r in ingest.parsed_records(records).collect()}
    assert [t for i, t in texts.items() if fields[i] is not None] == ONE_OBJECT
    assert fields[ONE_OBJECT.index('{"a": 1, "a": 2}')] == {"a": "2"}
    batches = spark.createDataFrame([(i, "jobs") for i in texts], "batch_id bigint, table_name string").withColumn(
        "submitted_at", F.current_timestamp())
    checked = ingest.checked_records(records, batches, REGISTRY)
    refused = {r["batch_id"] for r in checked.where("malformed").collect()}
    assert [t for i, t in texts.items() if i in refused] == NOT_ONE_OBJECT


def test_the_last_value_of_a_repeated_key_is_stored(spark, scratch):
    records = spark.createDataFrame([(1, 1, '{"id": "x", "job": "a", "id": 7}')], "batch_id bigint, row_no int, record string")
    batches = spark.createDataFrame([(1, datetime(2021, 1, 1), "jobs")], "batch_id bigint, submitted_at timestamp, table_name string")
    store = TableStore(spark, f"{scratch}/store")
    ingest.run_ingest(spark, records, batches, {"jobs": REGISTRY["jobs"]}, store, f"{scratch}/stage")
    assert [tuple(r) for r in store.read("jobs").collect()] == [(7, "a")]


def test_retry_batches_match_a_brute_force_comparison(spark):
    # Made-up batches: 2 repeats 1, 4 repeats 1 with rows in another order, 3 differs in one
    # record, 5 has the same records as 1 but targets another table.
    a, b, c = '{"id": 1}', '{"id": 2}', '{"id": 3}'
    content = {1: [(1, a), (2, b)], 2: [(1, a), (2, b)], 3: [(1, a), (2, c)],
               4: [(2, b), (1, a)], 5: [(1, a), (2, b)], 6: [(1, b), (2, a)]}
    tables = {1: "jobs", 2: "jobs", 3: "jobs", 4: "jobs", 5: "departments", 6: "jobs"}
    records = spark.createDataFrame(
        [(bid, row_no, rec) for bid, rows in content.items() for row_no, rec in rows],
        "batch_id bigint, row_no int, record string")
    batches = spark.createDataFrame(
        [(bid, datetime(2021, 1, bid), t, None) for bid, t in tables.items()],
        "batch_id bigint, submitted_at timestamp, table_name string, client string")
    got = {(r["batch_id"], r["original_batch_id"])
           for r in ingest.retry_batches(records, batches).collect()}
    expected = set()
    for bid in content:
        earlier = [o for o in content if o < bid and tables[o] == tables[bid]
                   and sorted(content[o]) == sorted(content[bid])]
        if earlier:
            expected.add((bid, min(earlier)))
    assert got == expected == {(2, 1), (4, 1)}


def test_late_batches_match_a_brute_force_scan(spark):
    # Made-up submission times; small buckets so the scan crosses bucket borders.
    times = {1: 10, 2: 5, 3: 30, 4: 31, 5: 29, 6: 40, 7: 12, 9: 41, 10: 41, 12: 1}
    batches = spark.createDataFrame(
        [(b, datetime(2021, 1, 1, 0, 0, t), "jobs", None) for b, t in times.items()],
        "batch_id bigint, submitted_at timestamp, table_name string, client string")
    got = {r["batch_id"]: r["lag_seconds"]
           for r in ingest.late_batches(batches, bucket_ids=3).collect()}
    expected = {}
    for b, t in times.items():
        before = [times[o] for o in times if o < b]
        if before and max(before) > t:
            expected[b] = float(max(before) - t)
    assert got == expected == {2: 5.0, 5: 2.0, 7: 28.0, 12: 40.0}

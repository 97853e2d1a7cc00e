"""Repair jobs on small hand-made tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from hirestack.plans import ingest, repair
from hirestack.sources.snapshots import SnapshotError, SnapshotStore
from hirestack.sources.tables import TableStore
from tests.helpers import HIRES_SCHEMA, REGISTRY, extract_lines, multiset

DDL = "id bigint, name string, datetime timestamp, department_id int, job_id int"
DAY = datetime(2021, 5, 1)


def hire(hire_id, name="Ana", department=1):
    return (hire_id, name, DAY, department, 1)


@pytest.fixture()
def store(scratch, spark):
    return TableStore(spark, f"{scratch}/store")


def test_cleanup_keeps_one_row_per_id_and_sets_the_rest_aside(spark, store):
    rows = [hire(1), hire(1), hire(2), hire(2, "ana"), hire(2), hire(3, ""), hire(4, None),
            hire(None), hire(5), hire(5, None)]
    store.copy_from(spark.createDataFrame(rows, DDL), "hires")
    for _ in range(2):  # a second run changes nothing
        repair.clean_table(store, "hires", "aside")
        assert multiset(store.read("hires").collect()) == multiset([hire(1), hire(3, ""), hire(5)])
        assert multiset(store.read("aside").collect()) == multiset(
            [(*hire(2), "conflicting_id"), (*hire(2, "ana"), "conflicting_id"),
             (*hire(4, None), "null_value"), (*hire(None), "null_value"), (*hire(5, None), "null_value")])
    assert store.read("hires").schema["id"].dataType.simpleString() == "bigint"


def test_merge_takes_the_last_record_by_file_and_line(spark, store):
    store.copy_from(spark.createDataFrame(
        [hire(1), hire(1), hire(2), hire(2), hire(None), hire(None)], DDL), "hired_employees")
    lines = extract_lines(spark, {
        "extracts/2021-01-02/hired_employees_10.csv": ["1,Early,2021-05-01T00:00:00Z,1,1"],
        "extracts/2021-01-02/hired_employees_9.csv": [
            "1,Bo,2021-05-01T00:00:00Z,1,1", "1,Cy,2021-05-01T00:00:00Z,1,1", "1,,2021-05-01T00:00:00Z,1,1",
            "7,New,2021-05-01T00:00:00Z,1,1"],
        "extracts/2021-01-03/jobs.csv": ["2,Job"]})
    for _ in range(2):
        repair.merge_extracts(lines, HIRES_SCHEMA, "hired_employees", store)
        assert multiset(store.read("hired_employees").collect()) == multiset(
            [hire(1, "Cy"), hire(2), hire(2), hire(None), hire(None), hire(7, "New")])


def _batches(spark, days_and_tables):
    return spark.createDataFrame(
        [(i, datetime(2020, 1, day), table) for i, (day, table) in enumerate(days_and_tables, 1)],
        "batch_id bigint, submitted_at timestamp, table_name string")


def test_salvage_numbers_valid_records_of_refused_batches(spark):
    batches = _batches(spark, [(1, "jobs"), (1, "jobs"), (1, "nowhere"), (1, "jobs")])
    good, bad = '{"id": 1, "job": "a"}', '{"id": 1}'
    records = spark.createDataFrame(
        [(1, n, bad if n in (2, 9) else good) for n in range(1, 12)] + [(2, 1, good), (3, 1, good), (4, 1, bad)],
        "batch_id bigint, row_no int, record string")
    checked = ingest.checked_records(records, batches, REGISTRY)
    verdicts = ingest.batch_verdicts(checked, batches, REGISTRY)
    rows = ingest.salvaged_records(checked, verdicts, max_rows=4, bucket_rows=3).collect()
    assert {(r["batch_id"], r["row_no"]): r["part"] for r in rows} == {
        (1, 1): 1, (1, 3): 1, (1, 4): 1, (1, 5): 1, (1, 6): 2, (1, 7): 2, (1, 8): 2, (1, 10): 2, (1, 11): 3}


def test_recovery_replays_every_batch_from_the_first_after_the_snapshot(spark, store, scratch):
    snapshots = SnapshotStore(spark, f"{scratch}/backups")
    old = spark.createDataFrame([(1, "old"), (1, "old")], "id int, job string")
    taken = snapshots.write(old, "jobs", datetime(2020, 1, 10, tzinfo=timezone.utc))["snapshot_id"]
    # Batch 2 marks the instant, although it is for another table; batch 4 is stamped too early.
    batches = _batches(spark, [(9, "jobs"), (10, "departments"), (12, "jobs"), (3, "jobs"), (13, "jobs")])
    records = spark.createDataFrame(
        [(b, 1, f'{{"id": {b}, "job": "new"}}') for b in (1, 3, 4)] + [(5, 1, '{"id": 5}')],
        "batch_id bigint, row_no int, record string")
    for _ in range(2):
        repair.recover_table(spark, snapshots, store, "jobs", taken, records, batches, REGISTRY)
        assert multiset(store.read("jobs").collect()) == multiset(
            [(1, "old"), (1, "old"), (3, "new"), (4, "new")])
    assert store.read("ingest_verdicts").count() == 3
    with pytest.raises(SnapshotError):
        repair.recover_table(spark, snapshots, store, "nowhere", taken, records, batches, REGISTRY)


def test_dimensions_are_merged_along_chains_of_names(spark, store):
    departments = [(9, "a"), (8, "a"), (8, "b"), (7, "b"), (7, "c"), (3, "c"), (5, "d"), (5, "D"), (4, " "), (6, " "), (2, None), (1, None),
                   (None, "a"), (None, "a")]
    store.copy_from(spark.createDataFrame(departments, "id int, department string"), "departments")
    store.copy_from(spark.createDataFrame([(1, "j"), (2, "j")], "id int, job string"), "jobs")
    hires = [(i, d, j) for i, (d, j) in enumerate([(9, 2), (8, 1), (3, None), (5, 7), (6, 1), (None, 2), (77, 2), (9, 2)])]
    store.copy_from(spark.createDataFrame(hires, "id int, department_id int, job_id int"), "hires")
    for _ in range(2):
        repair.merge_dimensions(store, "hires", {"department_id": "departments", "job_id": "jobs"})
        assert multiset(store.read("hires").collect()) == multiset(
            enumerate_rows([(3, 1), (3, 1), (3, None), (5, 7), (6, 1), (None, 1), (77, 1), (3, 1)]))
        assert multiset(store.read("departments").collect()) == multiset(
            [(3, "c"), (5, "D"), (4, " "), (6, " "), (2, None), (1, None), (None, "a"), (None, "a")])
        assert multiset(store.read("jobs").collect()) == multiset([(1, "j")])


def enumerate_rows(rows):
    return [(i, *row) for i, row in enumerate(rows)]

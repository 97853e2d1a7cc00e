"""Streaming jobs: files arriving in waves, with the query stopped and resumed in between."""

from __future__ import annotations

import json
import os
from datetime import datetime

from hirestack.plans import reports
from hirestack.sources.tables import TableStore
from hirestack.streaming import jobs
from tests.helpers import HIRES_SCHEMA, REGISTRY, multiset


def _write_text(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_csv_stream_loads_each_file_once_across_restarts(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    watch, checkpoint = f"{scratch}/watch", f"{scratch}/checkpoint"
    _write_text(f"{watch}/a/hired_employees_1.csv",
                ["id,name,datetime,department_id,job_id", "1,Ana,2021-01-01T00:00:00Z,1,1",
                 "", "2,,2021-01-01T00:00:00Z,1,1"])
    jobs.csv_load_stream(spark, f"{watch}/*/", REGISTRY["hired_employees"], "hired_employees",
                         store, checkpoint).awaitTermination()
    assert [r["id"] for r in store.read("hired_employees").collect()] == [1]
    _write_text(f"{watch}/b/hired_employees_2.csv",
                ['3,"Lee, Kim",2021-05-01 10:00:00,2,1', "1,Ana,2021-01-01T00:00:00Z,1,1"])
    jobs.csv_load_stream(spark, f"{watch}/*/", REGISTRY["hired_employees"], "hired_employees",
                         store, checkpoint).awaitTermination()
    jobs.csv_load_stream(spark, f"{watch}/*/", REGISTRY["hired_employees"], "hired_employees",
                         store, checkpoint).awaitTermination()
    rows = store.read("hired_employees").collect()
    assert sorted(r["id"] for r in rows) == [1, 1, 3]
    assert {r["name"] for r in rows} == {"Ana", "Lee, Kim"}


def test_ingest_stream_matches_one_off_run(spark, scratch):
    # Made-up request rows for the test.
    valid = json.dumps({"id": 1, "name": "Ana", "datetime": "2021-01-01 00:00:00",
                        "department_id": 1, "job_id": 1})
    waves = [
        [(1, datetime(2021, 1, 1), "hired_employees", None, 1, valid),
         (2, datetime(2021, 1, 2), "jobs", None, 1, '{"id": 1}')],
        [(3, datetime(2020, 1, 1), "hired_employees", None, 1, valid),
         (4, datetime(2021, 1, 3), "nope", None, 1, valid),
         (5, datetime(2021, 1, 4), "hired_employees", None, None, None)],
    ]
    store = TableStore(spark, f"{scratch}/store")
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, jobs.REQUEST_SCHEMA).write.parquet(
            f"{scratch}/requests/wave{i}")
        jobs.ingest_stream(spark, f"{scratch}/requests/*/", REGISTRY, store, f"{scratch}/stage",
                           f"{scratch}/checkpoint").awaitTermination()
    outcomes = {r["batch_id"]: (r["status"], r["ingested"])
                for r in store.read("ingest_verdicts").collect()}
    assert outcomes == {1: ("appended", 1), 2: ("refused", 0), 3: ("appended", 1),
                        4: ("refused", 0), 5: ("refused", 0)}
    assert store.read("hired_employees").count() == 2


def test_quarterly_stream_keeps_late_rows(spark, scratch):
    departments = spark.createDataFrame([(1, "Alpha")], "id int, department string")
    job_rows = spark.createDataFrame([(1, "Analyst")], "id int, job string")
    first = [(1, "a", datetime(2021, 11, 1), 1, 1)]
    late = [(2, "b", datetime(2021, 1, 5), 1, 1), (3, "c", datetime(2019, 1, 1), 1, 1)]
    store = TableStore(spark, f"{scratch}/store")
    for i, rows in enumerate([first, late]):
        spark.createDataFrame(rows, HIRES_SCHEMA).write.parquet(f"{scratch}/hires/w{i}")
        jobs.quarterly_counts_stream(spark, f"{scratch}/hires/*/", HIRES_SCHEMA, departments,
                                     job_rows, store, "quarterly",
                                     f"{scratch}/checkpoint").awaitTermination()
    streamed = store.read("quarterly").collect()
    batch = reports.hiring_quarterly(
        spark.createDataFrame(first + late, HIRES_SCHEMA), departments, job_rows).collect()
    assert multiset(streamed) == multiset(batch)
    assert multiset(streamed) == multiset([("Alpha", "Analyst", 1, 1), ("Alpha", "Analyst", 4, 1)])


def _csv_and_ingest_streams(spark, scratch, store, checkpoints):
    """Both streams into one table at the same time; waits for their end."""
    load = jobs.csv_load_stream(spark, f"{scratch}/watch/*/", REGISTRY["hired_employees"], "hired_employees",
                                store, f"{scratch}/{checkpoints}/csv")
    requests = jobs.ingest_stream(spark, f"{scratch}/requests/*/", REGISTRY, store, f"{scratch}/stage",
                                  f"{scratch}/{checkpoints}/ingest")
    load.awaitTermination()
    requests.awaitTermination()


def _request(spark, scratch, batch_id):
    record = json.dumps({"id": batch_id, "name": "Bo", "datetime": "2021-01-01 00:00:00", "department_id": 1, "job_id": 1})
    spark.createDataFrame([(batch_id, datetime(2021, 1, 1), "hired_employees", None, 1, record)],
                          jobs.REQUEST_SCHEMA).write.parquet(f"{scratch}/requests/{batch_id}")


def test_streams_that_share_a_table_keep_each_others_rows(spark, scratch):
    # Made-up hires for the test.
    store = TableStore(spark, f"{scratch}/store")
    for wave in (1, 2):
        _write_text(f"{scratch}/watch/{wave}/hired_employees_1.csv", [f"{wave},Ana,2021-01-01T00:00:00Z,1,1"])
        _request(spark, scratch, 10 + wave)
        _csv_and_ingest_streams(spark, scratch, store, "checkpoints")
    assert sorted(r["id"] for r in store.read("hired_employees").collect()) == [1, 2, 11, 12]
    # A query whose last batch never reached its own checkpoint repeats that batch.
    for query in ("csv", "ingest"):
        for name in ("1", ".1.crc"):
            os.rename(f"{scratch}/checkpoints/{query}/commits/{name}", f"{scratch}/{query}-{name}")
    _csv_and_ingest_streams(spark, scratch, store, "checkpoints")
    assert sorted(r["id"] for r in store.read("hired_employees").collect()) == [1, 2, 11, 12]
    # New checkpoints know of nothing and load everything again, on top of what is there.
    _csv_and_ingest_streams(spark, scratch, store, "new")
    assert sorted(r["id"] for r in store.read("hired_employees").collect()) == [1, 1, 2, 2, 11, 11, 12, 12]

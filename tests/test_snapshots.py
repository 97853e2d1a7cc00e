"""Snapshot, catalogue and restore cases on small hand-made tables."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone

import pytest
from hirestack.sources.snapshots import SnapshotError, SnapshotStore
from hirestack.sources.tables import TableStore
from tests.helpers import multiset

T1 = datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
T2 = datetime(2024, 1, 2, 3, 4, 6, tzinfo=timezone.utc)

ROWS = [(1, "Ana", datetime(2021, 1, 1, 0, 0, 0, 123456), 1, 1),
        (1, "Ana", datetime(2021, 1, 1, 0, 0, 0, 123456), 1, 1),
        (2, None, None, None, 2),
        (3, "Zoë ナ" + "x" * 2000, datetime(2020, 5, 5), 3, 3)]
DDL = "id bigint, name string, datetime timestamp, department_id int, job_id int"


@pytest.fixture()
def stores(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.copy_from(spark.createDataFrame(ROWS, DDL), "hired_employees")
    return store, SnapshotStore(spark, f"{scratch}/backups")


def test_roundtrip_keeps_rows_and_types(spark, stores):
    store, snaps = stores
    done = snaps.write(store.read("hired_employees"), "hired_employees", T1)
    assert done["snapshot_id"] == "20240102T030405Z" and done["rows"] == 4
    back = snaps.read("hired_employees", done["snapshot_id"])
    assert back.schema.simpleString() == store.read("hired_employees").schema.simpleString()
    assert multiset(back.collect()) == multiset(store.read("hired_employees").collect())


def test_same_id_twice_fails_and_keeps_first(spark, stores):
    store, snaps = stores
    snaps.write(store.read("hired_employees"), "hired_employees", T1)
    with pytest.raises(SnapshotError):
        snaps.write(spark.createDataFrame([], DDL), "hired_employees", T1)
    assert snaps.read("hired_employees", "20240102T030405Z").count() == 4


def test_empty_table_roundtrip(spark, scratch):
    snaps = SnapshotStore(spark, f"{scratch}/backups")
    done = snaps.write(spark.createDataFrame([], DDL), "hired_employees", T1)
    back = snaps.read("hired_employees", done["snapshot_id"])
    assert back.count() == 0
    assert back.schema.simpleString() == spark.createDataFrame([], DDL).schema.simpleString()


def _damage(kind, folder):
    """Deliberately damage a snapshot made for the test."""
    first, *_ = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    crc = f"{folder}/.{first}.crc"
    if kind == "lost":
        os.rename(f"{folder}/{first}", f"{folder}/.lost")
    elif kind == "second copy":
        shutil.copy(f"{folder}/{first}", f"{folder}/part-copy.avro")
    elif kind == "other bytes":
        with open(f"{folder}/{first}", "r+b") as file:
            file.seek(-1, 2)
            last = file.read(1)[0]
            file.seek(-1, 2)
            file.write(bytes([last ^ 1]))
        os.rename(crc, f"{folder}/.old-checksum")

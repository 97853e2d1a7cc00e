"""Column functions, and checks on the physical plans the jobs produce."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hirestack.functions import (
                                 percent_label, snapshot_id_for, snapshot_instant)
from hirestack.functions.labels import is_snapshot_id
from hirestack.plans import reports
from hirestack.sources.tables import TableStore


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value, total, label", [
    (5, 9, "55.6%"), (4, 9, "44.4%"), (1, 16, "6.3%"), (1, 3, "33.3%"), (2, 3, "66.7%"),
    (1, 1, "100.0%"), (1, 2000, "0.1%"), (1, 2001, "0.0%")])
def test_percent_label_rounds_half_up(spark, value, total, label):
    df = spark.createDataFrame([(value, total)], "v long, t long")
    assert df.select(percent_label(F.col("v"), F.col("t"))).first()[0] == label


def test_snapshot_ids_round_trip(spark):
    sid = snapshot_id_for(datetime(2021, 2, 3, 4, 5, 6))
    assert sid == "20210203T040506Z" and is_snapshot_id(sid)
    for bad in ["20210203T0405Z", "2021-02-03T04:05:06Z", "20210203t040506z", "tmp-1",
                "20210230T000000Z", "..", ""]:
        assert not is_snapshot_id(bad)
    got = _one(spark, snapshot_instant, sid)
    assert got == datetime(2021, 2, 3, 4, 5, 6)
    assert _one(spark, snapshot_instant, "20210230T000000Z") is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.copy_from(spark.createDataFrame(
        [(1, "a", datetime(2021, 3, 1), 1, 1)],
        "id bigint, name string, datetime timestamp, department_id int, job_id int"),
        "hired_employees")
    store.copy_from(spark.createDataFrame([(1, "d")], "id int, department string"),
                    "departments")
    store.copy_from(spark.createDataFrame([(1, "j")], "id int, job string"), "jobs")
    result = reports.hiring_quarterly(store.read("hired_employees"), store.read("departments"),
                                      store.read("jobs"), 2021)
    plan = _plan(result)
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime," in plan
    assert "LessThan(datetime," in plan
    assert "ReadSchema: struct<datetime:timestamp,department_id:int,job_id:int>" in plan


def test_calendar_follows_utc_in_any_session_time_zone(spark):
    hires = spark.createDataFrame(
        [(1, datetime(2021, 1, 1, 0, 30)), (2, datetime(2020, 12, 31, 23, 59, 59))],
        "id long, datetime timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r["id"]: (r["year"], r["quarter"]) for r in reports.hire_calendar(
            hires.withColumn("name", F.lit("x"))).collect()}
        in_2021 = [r["id"] for r in reports.hires_in_year(hires, 2021).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {1: (2021, 1), 2: (2020, 4)}
    assert in_2021 == [1]

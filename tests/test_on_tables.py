"""Laws that must hold on the stored tables (the smallest set below TEST_DATA_DIR)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from hirestack.plans import ingest, quality, reports


@pytest.fixture(scope="module")
def tables_dir(tables_root):
    return f"{tables_root}/sf0.001"


def test_key_counts_sum_to_rows(spark, tables_dir):
    hires, _, _ = reports.star_tables(spark, tables_dir)
    total = reports.count_by_keys(hires).agg(F.sum("count")).first()[0]
    assert total == hires.count()


def test_report_totals_reconcile(spark, tables_dir):
    hires, departments, jobs = reports.star_tables(spark, tables_dir)
    rec = {r["year"]: r for r in reports.report_reconciliation(hires, departments,
                                                               jobs).collect()}
    for year in (2020, 2021):
        quarterly = reports.hiring_quarterly(hires, departments, jobs, year)
        assert (quarterly.agg(F.sum("count")).first()[0] or 0) == rec[year]["quarterly_total"]
        counts = reports.department_counts(hires, departments, year)
        assert (counts.agg(F.sum("count")).first()[0] or 0) == rec[year]["department_total"]
        pivot = reports.hiring_pivot(hires, departments, jobs, year)
        cells = sum(sum(v for k, v in r.asDict().items() if k != "quarter")
                    for r in pivot.collect())
        named = quarterly.where(F.col("department").isNotNull()).agg(F.sum("count")).first()[0]
        assert cells == named


def test_shares_sum_to_100(spark, tables_dir):
    hires, departments, _ = reports.star_tables(spark, tables_dir)
    for fn in (reports.department_shares, reports.department_share_of_total):
        pcts = [r["pct"] for r in fn(hires, departments, 2021).collect()]
        assert pcts and abs(sum(pcts) - 100.0) < 1e-6


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    hires, departments, jobs = reports.star_tables(spark, tables_dir)
    base = reports.hiring_quarterly(hires, departments, jobs).collect()
    spread = reports.hiring_quarterly(hires.repartition(7, "id"), departments.repartition(3),
                                      jobs.repartition(5)).collect()
    assert base == spread
    dups = sorted(quality.duplicate_hire_ids(hires).collect())
    assert dups == sorted(quality.duplicate_hire_ids(hires.repartition(5)).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_parsed_records_match_a_plain_json_parse(spark, tables_root, scale):
    records, _, _ = ingest._inputs(spark, f"{tables_root}/{scale}")
    got = {(r["batch_id"], r["row_no"]): r["fields"]
           for r in ingest.parsed_records(records).collect()}
    for r in records.collect():
        try:
            expected = json.loads(r["record"])
        except ValueError:
            expected = None
        fields = got[(r["batch_id"], r["row_no"])]
        if not isinstance(expected, dict):
            assert fields is None
            continue
        assert set(fields) == set(expected)
        for key, value in expected.items():
            if value is None or isinstance(value, str):
                assert fields[key] == value
            elif isinstance(value, bool):
                assert fields[key] == ("true" if value else "false")
            elif isinstance(value, (int, float)):
                assert fields[key] == json.dumps(value)
            else:
                assert json.loads(fields[key]) == value

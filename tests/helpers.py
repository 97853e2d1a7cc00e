"""Builders for the small hand-made inputs used by the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HIRES_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("datetime", T.TimestampType(), False),
    T.StructField("department_id", T.IntegerType(), False),
    T.StructField("job_id", T.IntegerType(), False),
])
DEPARTMENTS_SCHEMA = T.StructType([T.StructField("id", T.IntegerType(), False),
                                   T.StructField("department", T.StringType(), False)])
JOBS_SCHEMA = T.StructType([T.StructField("id", T.IntegerType(), False),
                            T.StructField("job", T.StringType(), False)])
SALARY_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("amount", T.DecimalType(10, 2), True),
    T.StructField("seen", T.TimestampType(), True),
])

REGISTRY = {"hired_employees": HIRES_SCHEMA, "departments": DEPARTMENTS_SCHEMA,
            "jobs": JOBS_SCHEMA, "salary_bands": SALARY_SCHEMA}


def extract_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """(file, line_no, line) rows for the given file contents."""
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)

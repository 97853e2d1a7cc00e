"""The schema registry: which tables exist and how their fields are declared.

Schemas are Spark JSON struct schemas (the format ``StructType.json()`` writes), one per table,
held in a two-column table ``(table_name, schema_json)`` or in ``schema_<table>.json`` files. The
registry is control data with one row per table, so it is brought to the driver to build column
expressions; the records it describes never are.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_FIELDS_DDL = ("struct<type: string, fields: array<struct<name: string, type: string, "
                     "nullable: boolean>>>")


def registry_from_table(table_schemas: DataFrame) -> dict[str, T.StructType]:
    """``{table_name: StructType}`` from a ``(table_name, schema_json)`` table."""
    rows = table_schemas.select("table_name", "schema_json").collect()
    return {r["table_name"]: T.StructType.fromJson(json.loads(r["schema_json"])) for r in rows}


def registry_from_files(folder: str) -> dict[str, T.StructType]:
    """``{table_name: StructType}`` from ``schema_<table>.json`` files in a local folder."""
    out = {}
    for path in sorted(Path(folder).glob("schema_*.json")):
        out[path.stem[len("schema_"):]] = T.StructType.fromJson(json.loads(path.read_text()))
    return out


def schema_fields(table_schemas: DataFrame) -> DataFrame:
    """One row per registered table and declared field.

    Columns: table_name, position (from 1, declared order), field, type (as written in the
    JSON, such as ``integer`` or ``decimal(10,2)``) and nullable.
    """
    parsed = table_schemas.select(
        "table_name", F.from_json("schema_json", SCHEMA_FIELDS_DDL).alias("s"))
    exploded = parsed.select("table_name", F.posexplode("s.fields").alias("pos", "f"))
    return exploded.select(
        "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("field"),
        F.col("f.type").alias("type"),
        F.col("f.nullable").alias("nullable"),
    )

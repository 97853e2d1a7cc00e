"""Avro snapshots of whole tables: ``<base>/<table>/<snapshot id>/part-*.avro`` plus ``_SUCCESS``.

A snapshot id is the UTC clock time written ``yyyyMMdd'T'HHmmss'Z'``, so text order is time order.
Writing refuses an id that already exists (the existing snapshot is left untouched), and the
success marker is written by the output committer only after every data file is in place.

A record of the data files follows in the hidden folder ``_files``: name, length and SHA-256 of each,
and the number of rows. Reading checks the table name, the id's exact form, the marker and, against
that record, every byte. Snapshots that were taken without a record are read unchecked.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.functions.labels import is_snapshot_id, snapshot_id_for
from hirestack.sources import hadoop

# Spark's Avro data source, by class name; it resolves wherever the spark-avro module is present.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

TABLE_NAME = re.compile(r"[A-Za-z0-9_]+")


class SnapshotError(RuntimeError):
    """A snapshot cannot be written, found, read or restored."""


def check_table_name(table: str) -> None:
    if not TABLE_NAME.fullmatch(table or ""):
        raise SnapshotError(f"not a table name: {table!r}")


def check_snapshot_id(snapshot_id: str) -> None:
    if not is_snapshot_id(snapshot_id):
        raise SnapshotError(f"not a snapshot id of the form yyyyMMdd'T'HHmmss'Z': {snapshot_id!r}")


def same_columns(a: T.StructType, b: T.StructType) -> bool:
    """Same column names, order and types (nullability aside: file formats do not keep it)."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _place(path: str, folder: str = "") -> list[Column]:
    """table_name, snapshot_id and file from ``.../<table>/<id><folder>/<file>``."""
    names = F.regexp_extract_all(F.col(path), F.lit(f"([^/]+)/([^/]+){folder}/([^/]+)$"), F.lit(0))[0]
    parts = F.split(names, "/")
    return [parts[0].alias("table_name"), parts[1].alias("snapshot_id"), F.element_at(parts, -1).alias("file")]


class SnapshotStore:
    """Snapshots below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, table: str, snapshot_id: str) -> str:
        check_table_name(table)
        check_snapshot_id(snapshot_id)
        return f"{self.base}/{table}/{snapshot_id}"

    def write(self, df: DataFrame, table: str, clock: datetime | None = None) -> dict:
        """Write all rows of ``df`` as a new snapshot of ``table`` taken at ``clock`` (UTC).

        Fails if that snapshot id already exists. Returns table_name, snapshot_id, path, rows.
        """
        snapshot_id = snapshot_id_for(clock or datetime.now(timezone.utc))
        path = self.path(table, snapshot_id)
        if hadoop.exists(self.spark, path):
            raise SnapshotError(f"snapshot {snapshot_id} of {table} already exists")
        observation = Observation(f"snapshot_{table}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")) \
            .write.format(AVRO).mode("errorifexists").save(path)
        rows = int(observation.get["rows"])
        self._data_files(path).select("file", "length", "sha256", F.lit(rows).cast("long").alias("rows")) \
            .write.json(f"{path}/_files")
        return {"table_name": table, "snapshot_id": snapshot_id, "path": path, "rows": rows}

    def _data_files(self, path: str) -> DataFrame:
        """table_name, snapshot_id, file, length and sha256 of every data file below ``path``.

        Each file is read by one task; Spark writes files of about the size of its partitions.
        """
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return files.select(*_place("path"), "length", F.sha2("content", 256).alias("sha256"))

    def check(self, table: str = "*", snapshot_id: str = "*") -> DataFrame:
        """table_name, snapshot_id, rows written and whether the snapshot still is what was written.

        ``intact`` is true if all data files recorded are there with the same bytes, and no others.
        Covers the snapshots with a record of their files, by default all in the store.
        """
        path = f"{self.base}/{table}/{snapshot_id}"
        if not hadoop.matches(self.spark, f"{path}/_files"):
            return self.spark.createDataFrame([], "table_name string, snapshot_id string, rows bigint, intact boolean")
        recorded = self.spark.read.schema("file string, length bigint, sha256 string, rows bigint").json(f"{path}/_files")
        recorded = recorded.select(*_place("_metadata.file_path", "/_files")[:2], "file", "length", "sha256", "rows")
        key = ["table_name", "snapshot_id", "file", "length", "sha256"]
        both = recorded.withColumn("recorded", F.lit(1)).unionByName(
            self._data_files(path).withColumns({"recorded": F.lit(-1), "rows": F.lit(None).cast("long")}))
        files = both.groupBy(*key).agg(F.max("rows").alias("rows"), F.sum("recorded").alias("surplus"))
        return files.groupBy("table_name", "snapshot_id").agg(
            F.max("rows").alias("rows"), (F.max(F.abs("surplus")) == 0).alias("intact")).where(F.col("rows").isNotNull())

    def read(self, table: str, snapshot_id: str) -> DataFrame:
        """The rows of one exact, complete and undamaged snapshot."""
        path = self.path(table, snapshot_id)
        if not hadoop.is_dir(self.spark, path):
            raise SnapshotError(f"no snapshot {snapshot_id} of {table}")
        if not hadoop.exists(self.spark, f"{path}/_SUCCESS"):
            raise SnapshotError(f"snapshot {snapshot_id} of {table} is incomplete")
        if not self.check(table, snapshot_id).where(~F.col("intact")).isEmpty():
            raise SnapshotError(f"snapshot {snapshot_id} of {table} is damaged")
        return self.spark.read.format(AVRO).load(path)

    def listing(self, prefix: str = "backups") -> DataFrame:
        """Every snapshot folder, data file and success marker as (path, is_dir, length, modified_at).

        Paths read ``<prefix>/<table>/<id>/<file>``, the layout the catalog jobs expect. Spark lists
        the data files; only the folders and markers, two names per snapshot, pass through the
        driver.
        """
        names = [(name, name.count("/") == 1) for pattern in ("*/*", "*/*/_SUCCESS")
                 for name in hadoop.matches(self.spark, f"{self.base}/{pattern}", self.base)]
        folders = self.spark.createDataFrame(names, "name string, is_dir boolean").select(
            F.concat(F.lit(f"{prefix}/"), "name").alias("path"), "is_dir", F.lit(0).cast("long").alias("length"),
            F.lit(None).cast("timestamp").alias("modified_at"))
        if not names:
            return folders
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.base)
        table, snapshot_id, file = _place("path")
        return folders.unionByName(files.select(
            F.concat_ws("/", F.lit(prefix), table, snapshot_id, file).alias("path"), F.lit(False).alias("is_dir"),
            "length", F.col("modificationTime").alias("modified_at")))

"""Repairing stored tables: clean up double loads, merge late extracts, recover a lost table.

Each job leaves a table that a second run does not change. New rows take a table's place only
when they are complete, so a job that fails leaves the table as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.functions.labels import snapshot_instant
from hirestack.plans.ingest import run_ingest
from hirestack.plans.load import extract_lines_of
from hirestack.session import new_work_path
from hirestack.sources import extracts
from hirestack.sources.snapshots import SnapshotError, SnapshotStore, same_columns
from hirestack.sources.tables import TableStore


def clean_table(store: TableStore, table: str, quarantine: str, key: str = "id") -> None:
    """Leave one complete row per ``key`` in ``table``; rows that can't be kept are set aside.

    Rows with a null in any column go to the table ``quarantine`` with the reason ``null_value``.
    Of rows equal in all columns one stays. A key that different rows still hold goes to
    quarantine with all of them, as ``conflicting_id``. Both tables change in one commit.
    """
    rows = store.read(table)
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rows.columns])
    complete = rows.where(~incomplete)
    # The rows of a key are all equal if the least and the greatest are; both combine map-side.
    row = F.struct(*rows.columns)
    versions = complete.groupBy(key).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    conflicting = versions.where(F.col("least") != F.col("greatest")).select(key)
    set_aside = rows.where(incomplete).withColumn("reason", F.lit("null_value")).unionByName(
        complete.join(conflicting, key, "left_semi").distinct()
        .withColumn("reason", F.lit("conflicting_id")))
    kept = versions.where(F.col("least") == F.col("greatest")).select("least.*")
    store.commit(append={quarantine: set_aside}, replace={table: kept})


def latest_records(lines: DataFrame, schema: T.StructType, table: str, key: str = "id") -> DataFrame:
    """The last complete record of each ``key`` in ``table``'s extracts, by file name, then line."""
    typed = extracts.typed(extracts.records(extract_lines_of(lines, table)), schema)
    return (typed.where(extracts.complete(typed)).groupBy(key)
            .agg(F.max_by(F.struct(*schema.fieldNames()), F.struct("file", "line_no")).alias("last"))
            .select("last.*"))


def merge_extracts(lines: DataFrame, schema: T.StructType, table: str, store: TableStore,
                   key: str = "id") -> None:
    """Let the latest record of each ``key`` replace all stored rows of that key, or be added.

    Other stored rows stay as they are, those with a null key and repeats included.
    """
    path = new_work_path(store.spark, "latest-records")  # so that no extract is parsed twice
    latest_records(lines, schema, table, key).write.parquet(path)
    latest = store.spark.read.parquet(path)
    if store.exists(table):
        untouched = store.read(table).join(latest.select(key), key, "left_anti")
        latest = untouched.unionByName(latest)
    store.replace(latest, table)


def lasting_ids(dimension: DataFrame, key: str = "id") -> DataFrame:
    """(old_id, new_id): for every id, the lowest one it shares a name with, directly or by others.

    Names compare by exact text; null, empty and blank ones link nothing. In every round each id
    takes the lowest id known under its names, and then the one that id has taken, so chains
    shorten by more than half.
    """
    spark, (name,) = dimension.sparkSession, [c for c in dimension.columns if c != key]
    links = dimension.where(F.col(key).isNotNull()).select(
        F.col(key).alias("old_id"), F.when(F.trim(name) != "", F.col(name)).alias("name")).distinct()

    def stored(df: DataFrame) -> DataFrame:
        path = new_work_path(spark, "lasting-ids")
        df.write.parquet(path)
        return spark.read.parquet(path)

    links, changed = stored(links), True
    ids = stored(links.select("old_id", F.col("old_id").alias("new_id")).distinct())
    while changed:
        known = links.join(ids, "old_id")
        lowest = known.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("new_id").alias("lowest"))
        linked = known.join(lowest, "name", "left").groupBy("old_id").agg(
            F.min(F.least("new_id", "lowest")).alias("next_id"))
        taken = ids.select(F.col("old_id").alias("next_id"), F.col("new_id").alias("beyond"))
        after = stored(linked.join(taken, "next_id").join(ids, "old_id").select(
            "old_id", F.least("next_id", "beyond").alias("new_id"), F.col("new_id").alias("before")))
        changed = not after.where(F.col("new_id") != F.col("before")).isEmpty()
        ids = after.drop("before")
    return ids


def merge_dimensions(store: TableStore, facts: str, dimensions: dict[str, str], key: str = "id") -> None:
    """Keep one row per entry in each dimension and point every fact to the id that stays.

    ``dimensions`` maps a column of ``facts`` to the dimension it refers to. Ids that share a name
    are one entry; its lowest id stays, with a name of that id if it has one. Rows without an id, and
    facts that refer to no dimension row, stay as they are. All tables change in one commit, and a
    second run changes nothing.
    """
    rows, replaced = store.read(facts), {}
    for column, table in dimensions.items():
        dimension = store.read(table)
        ids = lasting_ids(dimension, key)
        (name,) = [c for c in dimension.columns if c != key]
        rank = F.struct(F.coalesce(F.trim(name) == "", F.lit(True)), F.col(key), F.col(name))
        kept = dimension.join(ids, F.col(key) == F.col("old_id")).groupBy("new_id").agg(
            F.min_by(F.struct(name), rank)[name].alias(name)).withColumnRenamed("new_id", key)
        replaced[table] = kept.unionByName(dimension.where(F.col(key).isNull()))
        rows = rows.join(ids, F.col(column) == F.col("old_id"), "left").withColumn(
            column, F.coalesce("new_id", column)).drop("old_id", "new_id")
    store.commit(replace={facts: rows, **replaced})


def batches_since(batches: DataFrame, snapshot_id: str) -> DataFrame:
    """The batches that arrived after a snapshot was taken.

    Ids rise with arrival, while a batch may be stamped too early. So the first id stamped at or
    after the snapshot's instant counts, and every later one.
    """
    taken_at = snapshot_instant(F.lit(snapshot_id))
    first = batches.where(F.col("submitted_at") >= taken_at).agg(F.min("batch_id")).first()[0]
    return batches.where(F.col("batch_id") >= F.lit(first).cast("long"))


def recover_table(spark: SparkSession, snapshots: SnapshotStore, store: TableStore, table: str,
                  snapshot_id: str, records: DataFrame, batches: DataFrame,
                  registry: dict[str, T.StructType]) -> None:
    """Restore a lost or damaged table from a snapshot and ingest its batches since then.

    Batches are admitted or refused as by any ingest. A recovery that failed part-way can be run
    again: it starts from the snapshot anew, and its entries in the ingest logs are replaced.
    """
    if table not in registry:
        raise SnapshotError(f"unknown table {table!r}")
    saved = snapshots.read(table, snapshot_id)
    if store.exists(table) and not same_columns(saved.schema, store.schema(table)):
        raise SnapshotError(f"snapshot {snapshot_id} of {table} does not match the table's columns")
    store.replace(saved, table)
    replayed = batches_since(batches, snapshot_id).where(F.col("table_name") == F.lit(table))
    run_ingest(spark, records, replayed, {table: registry[table]}, store,
               new_work_path(spark, "recovery"), commit=f"recovery-{table}-{snapshot_id}")

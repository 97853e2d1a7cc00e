"""Exactly-once table sinks for Structured Streaming.

Each micro-batch is one named commit of a table store. The name holds the number of the batch and
the id that the query keeps in its checkpoint, so a batch that is repeated after a failure takes
the place of its own first try, and any number of streams can share a table. A query that starts
again with a new checkpoint has a new id and adds to what is there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirestack.sources.tables import TableStore


def commit_name(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    """The name of a micro-batch's commit; call it while the query runs."""
    query = spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
    return f"stream-{query}-{epoch_id:012d}"


def append_each_batch(store: TableStore, table: str, checkpoint: str,
                      transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each (transformed) micro-batch to ``table``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = transform(batch) if transform else batch
        store.append(rows, table, commit_name(store.spark, checkpoint, epoch_id))

    return write


def replace_each_batch(store: TableStore, table: str,
                       transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function replacing ``table`` with each (transformed) micro-batch.

    For complete-mode aggregations, whose every batch is the full, current result. Readers keep
    the last result until the next one is complete.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        store.replace(transform(batch) if transform else batch, table)

    return write

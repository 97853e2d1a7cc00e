"""The load, ingest and quarterly-report jobs driven by Structured Streaming.

Every job reads new input files as they arrive, keeps its progress in a checkpoint folder, and
can be stopped and restarted: the file source never hands a file over twice, and the sinks
rewrite (rather than repeat) a micro-batch that is run again after a failure. Triggers are the
caller's choice; ``available_now=True`` processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirestack.functions.calendar import in_year, utc_quarter
from hirestack.plans import ingest
from hirestack.plans.reports import DEFAULT_YEAR, sum_counts, with_dimension_names
from hirestack.sources import extracts
from hirestack.sources.tables import TableStore
from hirestack.streaming.sinks import append_each_batch, commit_name, replace_each_batch

REQUEST_SCHEMA = ("batch_id bigint, submitted_at timestamp, table_name string, client string, "
                  "row_no int, record string")


def _start(stream: DataFrame, write_fn, checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write_fn).option("checkpointLocation", checkpoint) \
        .queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def csv_load_stream(spark: SparkSession, watch_glob: str, schema: T.StructType, table: str,
                    store: TableStore, checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int = 64) -> StreamingQuery:
    """Load headerless CSV extract files arriving under ``watch_glob`` into ``table``.

    Every file is read once; its records are typed by ``schema``, records with a NULL in any
    declared column are dropped, and the rest are appended without deduplication.
    """
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", max_files_per_trigger)
             .load(watch_glob).select(F.col("value").alias("line")))

    def complete_rows(batch: DataFrame) -> DataFrame:
        typed = extracts.typed(extracts.records(batch), schema, keep=[])
        return typed.where(extracts.complete(typed)).select(*schema.fieldNames())

    return _start(lines, append_each_batch(store, table, checkpoint, complete_rows), checkpoint,
                  f"csv_load_{table}", available_now)


def ingest_stream(spark: SparkSession, requests_glob: str, registry: dict[str, T.StructType],
                  store: TableStore, work_path: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int = 16) -> StreamingQuery:
    """Run batch ingest over request files arriving under ``requests_glob``.

    A request file holds whole batches as rows ``(batch_id, submitted_at, table_name, client,
    row_no, record)``; a batch without records is one row with NULL row_no and record. Each
    micro-batch is validated and appended like a one-off run; outcomes go to the store's
    ``ingest_verdicts`` table and violations to ``ingest_rejects``.
    """
    requests = (spark.readStream.schema(REQUEST_SCHEMA)
                .option("maxFilesPerTrigger", max_files_per_trigger).parquet(requests_glob))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batches = batch.select("batch_id", "submitted_at", "table_name", "client").dropDuplicates(
            ["batch_id"])
        records = batch.where(F.col("row_no").isNotNull()).select("batch_id", "row_no", "record")
        commit = commit_name(spark, checkpoint, epoch_id)
        ingest.run_ingest(spark, records, batches, registry, store, f"{work_path}/{commit}", commit=commit)

    return _start(requests, write, checkpoint, "ingest_requests", available_now)


def quarterly_counts_stream(spark: SparkSession, hires_glob: str, hires_schema: T.StructType,
                            departments: DataFrame, jobs: DataFrame, store: TableStore,
                            table: str, checkpoint: str, year: int = DEFAULT_YEAR,
                            available_now: bool = True,
                            max_files_per_trigger: int = 16) -> StreamingQuery:
    """Maintain the quarterly hiring counts of ``year`` while hire rows arrive.

    The stream keeps running counts per (department_id, job_id, quarter) with no watermark, so
    no row is ever dropped as late, whatever its datetime; the state holds one row per key
    combination. After every micro-batch the current counts are joined to the dimensions and
    the named report replaces ``table``.
    """
    hires = (spark.readStream.schema(hires_schema)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(hires_glob))
    keyed = (hires.where(in_year(hires, year))
             .select("department_id", "job_id",
                     utc_quarter("datetime").cast(T.IntegerType()).alias("quarter"))
             .groupBy("department_id", "job_id", "quarter").agg(F.count(F.lit(1)).alias("count")))

    def named(batch: DataFrame) -> DataFrame:
        return sum_counts(with_dimension_names(batch, departments, jobs),
                           ["department", "job", "quarter"]).select(
            "department", "job", "quarter", "count")

    writer = (keyed.writeStream.outputMode("complete")
              .foreachBatch(replace_each_batch(store, table, named))
              .option("checkpointLocation", checkpoint).queryName(f"quarterly_{year}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

"""Batch ingest: validate JSON record batches against declared schemas, then append or refuse.

A batch names its target table; its records are JSON objects whose keys bind to the table's
fields by exact name (unknown keys are ignored). Every record of a registered table is checked
and every failing field is recorded with one of these reasons:

* ``malformed_record``  the text is not a JSON object (field NULL)
* ``missing_field``     a non-nullable field has no key
* ``null_value``        a non-nullable field holds JSON null (any type, not only timestamps)
* ``invalid_type``      a present value does not convert to the declared type

A batch is refused as a whole for an unregistered table (``unknown_table``), for 0 or more than
``max_rows`` records (``batch_size``) or for any record violation; otherwise all its records are
appended, typed and in schema column order. Retries are appended again.

Scale: records are parsed once; per-batch verdicts are a partial/final aggregate by batch_id, so a
huge batch costs one partial row per task; admitted rows are selected by a semi join on batch_id,
which adaptive execution broadcasts when the verdicts are small or splits when a batch is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.functions.calendar import utc_date
from hirestack.functions.parsing import parse_ingest_timestamp, parse_lenient_timestamp
from hirestack.operators.evaluation import evaluate_once
from hirestack.session import new_work_path
from hirestack.sources import records as rec
from hirestack.sources.schemas import registry_from_table, schema_fields
from hirestack.sources.tables import ParquetTables, TableStore

MAX_BATCH_ROWS = 1000

REJECT_COLUMNS = ["batch_id", "row_no", "table_name", "field", "reason", "record"]


def typed_column_name(index: int) -> str:
    return f"typed_{index}"


def _literal(name: str) -> str:
    """A table or field name as a SQL string literal."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _quoted(name: str) -> str:
    """A field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _violation_sql(condition: str, field: str | None, reason: str) -> str:
    field_sql = _literal(field) if field else "CAST(NULL AS STRING)"
    return (f"CASE WHEN {condition} THEN named_struct('field', {field_sql}, "
            f"'reason', '{reason}') END")


def checked_records(records: DataFrame, batches: DataFrame,
                    registry: dict[str, T.StructType]) -> DataFrame:
    """Every record with its batch's table, parse result, violations and typed values.

    Columns: batch_id, row_no, table_name, record, registered, malformed, violations
    (array of (field, reason)), and one struct ``typed_<i>`` per registered table (in registry
    order) holding the converted fields, NULL for records of other tables.

    The per-field rules are assembled as SQL expression text, one expression per output
    column, so that building the plan costs a handful of calls whatever the schemas' width.
    """
    tables = list(registry)
    with_table = records.join(batches.select("batch_id", "table_name"), "batch_id",
                                      "inner")
    registered = F.col("table_name").isin(tables) if tables else F.lit(False)
    parsed = with_table.select(
        "batch_id", "row_no", "table_name", "record",
        registered.alias("registered"),
        rec.fields_as_variants("record").alias("__values"))
    parsed = parsed.withColumn("malformed", F.col("__values").isNull())

    typed_cols, checks = [], []
    for index, table in enumerate(tables):
        schema = registry[table]
        is_table = f"table_name = {_literal(table)} AND NOT malformed"
        converted = []
        for field in schema.fields:
            value = f"try_element_at(__values, {_literal(field.name)})"
            converted.append(f"{_literal(field.name)}, {rec.convert_sql(value, field.dataType)}")
        typed_cols.append(f"CASE WHEN {is_table} THEN named_struct({', '.join(converted)}) END "
                          f"AS {typed_column_name(index)}")
        for field in schema.fields:
            key = _literal(field.name)
            present = f"map_contains_key(__values, {key})"
            is_null = f"({present} AND is_variant_null(try_element_at(__values, {key})))"
            typed_value = f"{typed_column_name(index)}.{_quoted(field.name)}"
            if not field.nullable:
                checks.append(_violation_sql(f"{is_table} AND NOT {present}", field.name,
                                             "missing_field"))
                checks.append(_violation_sql(f"{is_table} AND {is_null}", field.name,
                                             "null_value"))
            checks.append(_violation_sql(
                f"{is_table} AND {present} AND NOT {is_null} AND {typed_value} IS NULL",
                field.name, "invalid_type"))
    checks.append(_violation_sql("registered AND malformed", None, "malformed_record"))
    with_typed = parsed.selectExpr("*", *typed_cols)
    violations = (f"CAST(array_compact(array({', '.join(checks)})) AS "
                  f"array<struct<field: string, reason: string>>) AS violations")
    checked = with_typed.selectExpr(
        "batch_id", "row_no", "table_name", "record", "registered", "malformed", violations,
        *[typed_column_name(i) for i in range(len(tables))])
    return evaluate_once(checked)


def batch_verdicts(checked: DataFrame, batches: DataFrame, registry: dict[str, T.StructType],
                   max_rows: int | None = MAX_BATCH_ROWS) -> DataFrame:
    """One row per batch: table_name, records, invalid_records, admitted (and submitted_at).

    ``invalid_records`` is NULL for an unregistered table; ``max_rows=None`` lifts the size cap
    for bulk input.
    """
    stats = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("__records"),
        F.count_if(F.size("violations") > 0).alias("__invalid"))
    registered = F.col("table_name").isin(list(registry)) if registry else F.lit(False)
    joined = batches.select("batch_id", "submitted_at", "table_name").join(
        stats, "batch_id", "left")
    records = F.coalesce(F.col("__records"), F.lit(0)).cast(T.IntegerType())
    size_ok = records >= 1
    if max_rows is not None:
        size_ok = size_ok & (records <= max_rows)
    invalid = F.when(registered, F.coalesce(F.col("__invalid"), F.lit(0))).cast(T.IntegerType())
    return joined.select(
        "batch_id", "table_name", records.alias("records"), invalid.alias("invalid_records"),
        (registered & size_ok & (F.coalesce(invalid, F.lit(1)) == 0)).alias("admitted"),
        registered.alias("registered"), size_ok.alias("size_ok"), "submitted_at")


def batch_sizes(records: DataFrame, batches: DataFrame, registry: dict[str, T.StructType],
                max_rows: int | None = MAX_BATCH_ROWS) -> DataFrame:
    """Batch-level checks only (no record is parsed): table_name, records, registered, size_ok."""
    counts = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("__records"))
    registered = F.col("table_name").isin(list(registry)) if registry else F.lit(False)
    records_n = F.coalesce(F.col("__records"), F.lit(0)).cast(T.IntegerType())
    size_ok = records_n >= 1
    if max_rows is not None:
        size_ok = size_ok & (records_n <= max_rows)
    return batches.select("batch_id", "table_name").join(counts, "batch_id", "left").select(
        "batch_id", "table_name", records_n.alias("records"), registered.alias("registered"),
        size_ok.alias("size_ok"))


def batch_outcomes(verdicts: DataFrame) -> DataFrame:
    """batch_id, table_name, status ('appended' or 'refused') and ingested records."""
    return verdicts.select(
        "batch_id", "table_name",
        F.when(F.col("admitted"), "appended").otherwise("refused").alias("status"),
        F.when(F.col("admitted"), F.col("records")).otherwise(0).cast(T.IntegerType())
        .alias("ingested"))


def admitted_rows(checked: DataFrame, verdicts: DataFrame, registry: dict[str, T.StructType],
                  table: str) -> DataFrame:
    """The typed rows that ingest appends to ``table``: records of its admitted batches."""
    index = list(registry).index(table)
    admitted = verdicts.where(F.col("admitted")).select("batch_id")
    rows = checked.where(F.col("table_name") == F.lit(table)).join(admitted, "batch_id",
                                                                   "left_semi")
    return rows.select(f"{typed_column_name(index)}.*")


def _violation_rows(df: DataFrame) -> DataFrame:
    """One row per element of ``violations`` (as ``v``); records without any give no row.

    ``explode_outer`` followed by a filter on the generated column keeps the optimizer from
    inferring a ``size(violations) > 0`` filter and pushing it, with the whole validation
    expression, below the projection that computes it once.
    """
    cols = [c for c in df.columns if c != "violations"]
    exploded = df.select(*cols, F.explode_outer("violations").alias("v"))
    return exploded.where(F.col("v").isNotNull())


def rejects(checked: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every violation: batch-level refusals and each failing field of each record.

    ``verdicts`` needs table_name, registered and size_ok per batch (``batch_verdicts`` or the
    cheaper ``batch_sizes``).

    unknown_table and batch_size rows have row_no, field and record NULL; malformed_record rows
    have field NULL; record is the raw text.
    """
    per_record = _violation_rows(checked.select("batch_id", "row_no", "table_name", "violations",
                                                "record"))
    per_record = per_record.select("batch_id", "row_no", "table_name",
                                   F.col("v.field").alias("field"),
                                   F.col("v.reason").alias("reason"), "record")
    reasons = F.array_compact(F.array(F.when(~F.col("registered"), F.lit("unknown_table")),
                                      F.when(~F.col("size_ok"), F.lit("batch_size"))))
    per_batch = verdicts.select("batch_id", "table_name", F.explode(reasons).alias("reason")).select(
        "batch_id", F.lit(None).cast(T.IntegerType()).alias("row_no"), "table_name",
        F.lit(None).cast(T.StringType()).alias("field"), "reason",
        F.lit(None).cast(T.StringType()).alias("record"))
    return per_record.unionByName(per_batch)


def reject_reason_counts(rejects_df: DataFrame) -> DataFrame:
    """Violations and affected batches per table, field and reason."""
    return rejects_df.groupBy("table_name", "field", "reason").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("violations"),
        F.countDistinct("batch_id").cast(T.LongType()).alias("batches"))


def daily_summary(verdicts: DataFrame) -> DataFrame:
    """Per UTC day of submission and table name as sent: batches, outcomes, records appended."""
    day = utc_date("submitted_at").alias("day")
    return verdicts.groupBy(day, "table_name").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("batches"),
        F.count_if(F.col("admitted")).cast(T.LongType()).alias("appended"),
        F.count_if(~F.col("admitted")).cast(T.LongType()).alias("refused"),
        F.sum(F.when(F.col("admitted"), F.col("records")).otherwise(0)).cast(T.LongType())
        .alias("records_appended"))


def field_findings(checked: DataFrame, reason: str) -> DataFrame:
    """(batch_id, row_no, table_name, field) for every violation with ``reason``."""
    exploded = _violation_rows(checked.select("batch_id", "row_no", "table_name", "violations"))
    return exploded.where(F.col("v.reason") == F.lit(reason)).select(
        "batch_id", "row_no", "table_name", F.col("v.field").alias("field"))


def conformed(checked: DataFrame, registry: dict[str, T.StructType], table: str) -> DataFrame:
    """Records of ``table`` that are JSON objects, admitted or not, typed to its columns."""
    index = list(registry).index(table)
    return checked.where((F.col("table_name") == F.lit(table)) & ~F.col("malformed")).select(
        "batch_id", "row_no", f"{typed_column_name(index)}.*")


def parsed_records(records: DataFrame) -> DataFrame:
    """batch_id, row_no and each record's top-level fields as text (NULL if not an object)."""
    texts = evaluate_once(records.select(
        "batch_id", "row_no", "record", rec.fields_as_text("record").alias("__texts")))
    return texts.select("batch_id", "row_no",
                        rec.plain_numbers("__texts", "record").alias("fields"))


def timestamp_parses(records: DataFrame, batches: DataFrame, table: str = "hired_employees",
                     field: str = "datetime") -> DataFrame:
    """The strict ingest parse and the lenient CSV parse of one field, side by side."""
    table_batches = batches.where(F.col("table_name") == F.lit(table)).select("batch_id")
    rows = records.join(table_batches, "batch_id", "left_semi")
    values = rec.fields_as_variants("record")
    with_value = evaluate_once(rows.select("batch_id", "row_no",
                                           F.try_element_at(values, F.lit(field)).alias("__v")))
    present = with_value.where(F.col("__v").isNotNull() & ~F.is_variant_null("__v"))
    text = rec.value_text(F.col("__v"))
    return present.select("batch_id", "row_no", text.alias("datetime_text"),
                          parse_ingest_timestamp(text).alias("ingest_value"),
                          parse_lenient_timestamp(text).alias("lenient_value"))


def retry_batches(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches that repeat the table and records of an earlier batch (lower batch_id).

    Each batch gets a fingerprint that is a sum over its records (so a huge batch costs one
    partial sum per task, and no batch is ever gathered in one place); batches sharing a table,
    record count and fingerprint are candidates, and a candidate is confirmed by joining its
    records to the earlier batch's on (row_no, record) and counting exact matches. Only the
    records of candidate and original batches reach that join. Output:
    batch_id, table_name, records and original_batch_id (the earliest batch it repeats).
    """
    digest = F.xxhash64("row_no", "record").cast(T.DecimalType(38, 0))
    prints = (records.groupBy("batch_id")
              .agg(F.count(F.lit(1)).alias("records"), F.sum(digest).alias("__print"))
              .join(batches.select("batch_id", "table_name"), "batch_id"))
    first = prints.groupBy("table_name", "records", "__print").agg(
        F.min("batch_id").alias("original_batch_id"))
    candidates = prints.join(first, ["table_name", "records", "__print"]).where(
        F.col("batch_id") != F.col("original_batch_id"))
    mine = records.join(candidates.select("batch_id", "original_batch_id"), "batch_id")
    originals = candidates.select(F.col("original_batch_id").alias("batch_id")).distinct()
    theirs = records.join(originals, "batch_id", "left_semi").select(
        F.col("batch_id").alias("original_batch_id"), "row_no", "record")
    matched = (mine.join(theirs, ["original_batch_id", "row_no", "record"])
               .groupBy("batch_id").agg(F.count(F.lit(1)).alias("__matched")))
    return (candidates.join(matched, "batch_id")
            .where(F.col("__matched") == F.col("records"))
            .select("batch_id", "table_name", F.col("records").cast(T.IntegerType()),
                    "original_batch_id"))


# Batch ids per bucket of the running-maximum scan in ``late_batches``.
LATE_BUCKET_IDS = 100_000


def late_batches(batches: DataFrame, bucket_ids: int = LATE_BUCKET_IDS) -> DataFrame:
    """Batches submitted earlier than some batch with a lower id (late arrivals).

    Output: batch_id, table_name, submitted_at, latest_before (the latest submitted_at among
    lower batch ids) and lag_seconds. The running maximum is a two-level scan: a window within
    buckets of ``bucket_ids`` consecutive ids (ids are unique, so no bucket holds more), plus a
    window over the per-bucket maxima (one row per bucket), joined back by bucket.
    """
    bucket = F.floor(F.col("batch_id") / F.lit(bucket_ids)).alias("__bucket")
    rows = batches.select("batch_id", "table_name", "submitted_at", bucket)
    within = Window.partitionBy("__bucket").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("__before_in_bucket", F.max("submitted_at").over(within))
    maxima = rows.groupBy("__bucket").agg(F.max("submitted_at").alias("__bucket_max"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select("__bucket", F.max("__bucket_max").over(earlier).alias("__before"))
    joined = rows.join(prior, "__bucket")
    latest = F.greatest("__before_in_bucket", "__before")
    lag = (F.unix_micros(latest) - F.unix_micros("submitted_at")) / F.lit(1_000_000.0)
    return joined.where(F.col("submitted_at") < latest).select(
        "batch_id", "table_name", "submitted_at", latest.alias("latest_before"),
        lag.alias("lag_seconds"))


# Row numbers per bucket when the records of a batch are numbered in ``salvaged_records``.
SALVAGE_BUCKET_ROWS = 100_000


def salvaged_records(checked: DataFrame, verdicts: DataFrame, max_rows: int = MAX_BATCH_ROWS,
                     bucket_rows: int = SALVAGE_BUCKET_ROWS) -> DataFrame:
    """The valid records of refused batches, dealt into new batches that ingest will admit.

    ``part`` numbers the new batches made from one old batch: its valid records in order, at most
    ``max_rows`` in each. Output: batch_id, row_no, table_name, record, part. Records are numbered
    within buckets of row numbers, on top of the counts of the buckets before, so that a huge
    batch is not gathered in one task. Batches for unregistered tables have no valid records.
    """
    refused = verdicts.where(F.col("registered") & ~F.col("admitted")).select("batch_id")
    valid = (checked.where(F.col("registered") & (F.size("violations") == 0))
             .join(refused, "batch_id", "left_semi")
             .select("batch_id", "row_no", "table_name", "record",
                     F.floor(F.col("row_no") / F.lit(bucket_rows)).alias("__bucket")))
    earlier = Window.partitionBy("batch_id").orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = valid.groupBy("batch_id", "__bucket").agg(F.count(F.lit(1)).alias("__valid")).select(
        "batch_id", "__bucket", F.coalesce(F.sum("__valid").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("batch_id", "__bucket").orderBy("row_no"))
    return valid.withColumn("__place", within).join(before, ["batch_id", "__bucket"]).select(
        "batch_id", "row_no", "table_name", "record",
        F.ceil((F.col("__before") + F.col("__place")) / F.lit(max_rows)).cast("int").alias("part"))


def run_ingest(spark: SparkSession, records: DataFrame, batches: DataFrame,
               registry: dict[str, T.StructType], store: TableStore, work_path: str,
               max_rows: int | None = MAX_BATCH_ROWS, commit: str | None = None) -> DataFrame:
    """Validate all batches, then append admitted rows, the reject log and the verdicts.

    The checked records are staged once in ``work_path`` (cutting lineage, and so that the
    verdicts, appends and reject log all read one validated copy). Admitted rows go to their tables
    in ``store``, violations to its ``ingest_rejects`` table and outcomes to ``ingest_verdicts``,
    in one commit: a run that breaks off leaves no trace in any of them and can simply be run
    again. With ``commit`` set, a rerun replaces its own earlier output as well. Returns the
    per-batch outcomes.
    """
    checked_path, verdicts_path = f"{work_path}/checked", f"{work_path}/verdicts"
    checked_records(records, batches, registry).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    batch_verdicts(checked, batches, registry, max_rows).write.mode("overwrite") \
        .parquet(verdicts_path)
    verdicts = spark.read.parquet(verdicts_path)
    outcomes = batch_outcomes(verdicts)
    store.commit(append={
        **{table: admitted_rows(checked, verdicts, registry, table) for table in registry},
        "ingest_rejects": rejects(checked, verdicts).withColumn("logged_at", F.current_timestamp()),
        "ingest_verdicts": outcomes}, name=commit)
    return outcomes


def stored_outcomes(store: TableStore) -> DataFrame:
    """What ingest has left of every batch: batch_id, table_name, appended rows, logged violations.

    The verdicts are written in the commit that writes the rows, so they tell what the tables hold.
    """
    logged = store.read("ingest_rejects").groupBy("batch_id").agg(F.count(F.lit(1)).alias("violations"))
    return store.read("ingest_verdicts").join(logged, "batch_id", "left").select(
        "batch_id", "table_name", F.col("ingested").cast("long").alias("appended"),
        F.coalesce("violations", F.lit(0)).alias("violations"))


# ---------------------------------------------------------------------------------------------
# Entry points over a folder of tables


def _inputs(spark: SparkSession, tables_dir: str):
    tables = ParquetTables(spark, tables_dir)
    registry = registry_from_table(tables.read("table_schemas"))
    return tables.read("ingest_records"), tables.read("ingest_batches"), registry


def _checked(spark: SparkSession, tables_dir: str):
    records, batches, registry = _inputs(spark, tables_dir)
    checked = checked_records(records, batches, registry)
    return checked, batches, registry


def run_ingest_batches(spark: SparkSession, tables_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Run ingest into a table store (a fresh one by default) and return each batch's outcome."""
    records, batches, registry = _inputs(spark, tables_dir)
    work = new_work_path(spark, "ingest")
    store = TableStore(spark, store_root or f"{work}/store")
    run_ingest(spark, records, batches, registry, store, f"{work}/stage")
    return store.read("ingest_verdicts")


def _checked_of(spark: SparkSession, tables_dir: str, table: str):
    """Checked records, batches and schema of one table; other tables' records are not parsed."""
    records, batches, registry = _inputs(spark, tables_dir)
    own = batches.where(F.col("table_name") == F.lit(table))
    schema = {table: registry[table]}
    return checked_records(records, own, schema), own, schema


def run_ingest_appended_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed rows that ingest appends to hired_employees."""
    checked, batches, registry = _checked_of(spark, tables_dir, "hired_employees")
    path = new_work_path(spark, "checked")  # so that no record is parsed twice
    checked.write.parquet(path)
    checked = spark.read.schema(checked.schema).parquet(path)
    verdicts = batch_verdicts(checked, batches, registry)
    return admitted_rows(checked, verdicts, registry, "hired_employees")


def run_ingest_rejects(spark: SparkSession, tables_dir: str,
                       rejects_path: str | None = None) -> DataFrame:
    """Append every violation to a rejects log table and return what it holds."""
    records, batches, registry = _inputs(spark, tables_dir)
    checked = checked_records(records, batches, registry)
    sizes = batch_sizes(records, batches, registry)
    path = rejects_path or new_work_path(spark, "ingest-rejects")
    logged = rejects(checked, sizes).withColumn("logged_at", F.current_timestamp())
    logged.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*REJECT_COLUMNS)


def run_ingest_salvage(spark: SparkSession, tables_dir: str,
                       resubmit_path: str | None = None) -> DataFrame:
    """Write the valid records of refused batches as new batches, and return them."""
    checked, batches, registry = _checked(spark, tables_dir)
    staged = new_work_path(spark, "checked")  # so that no record is parsed twice
    checked.select("batch_id", "row_no", "table_name", "record", "registered", "violations") \
        .write.parquet(staged)
    checked = spark.read.parquet(staged)
    path = resubmit_path or new_work_path(spark, "resubmit")
    salvaged_records(checked, batch_verdicts(checked, batches, registry)).write.parquet(path)
    return spark.read.parquet(path)


def run_late_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that arrived late, with how late they were."""
    _, batches, _ = _inputs(spark, tables_dir)
    return late_batches(batches)


def run_retry_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches sent again, with the batch they repeat."""
    records, batches, _ = _inputs(spark, tables_dir)
    return retry_batches(records, batches)


def run_batch_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each batch is admitted, with its number of records and of invalid ones."""
    checked, batches, registry = _checked(spark, tables_dir)
    return batch_verdicts(checked, batches, registry).select(
        "batch_id", "table_name", "records", "invalid_records", "admitted")


def run_reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each violation occurs, per table and field."""
    records, batches, registry = _inputs(spark, tables_dir)
    checked = checked_records(records, batches, registry)
    return reject_reason_counts(rejects(checked, batch_sizes(records, batches, registry)))


def run_ingest_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches and appended records per day of submission and table."""
    checked, batches, registry = _checked(spark, tables_dir)
    return daily_summary(batch_verdicts(checked, batches, registry))


def run_missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that lack a required field."""
    checked, _, _ = _checked(spark, tables_dir)
    return field_findings(checked, "missing_field")


def run_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that hold null in a required field."""
    checked, _, _ = _checked(spark, tables_dir)
    return field_findings(checked, "null_value")


def run_conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hire records as typed rows, admitted or not."""
    checked, _, registry = _checked_of(spark, tables_dir, "hired_employees")
    return conformed(checked, registry, "hired_employees")


def run_conform_absent_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All salary band records as typed rows, with NULL for absent fields."""
    checked, _, registry = _checked_of(spark, tables_dir, "salary_bands")
    return conformed(checked, registry, "salary_bands")


def run_parse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-level fields of every record as text."""
    records, _, _ = _inputs(spark, tables_dir)
    return parsed_records(records)


def run_parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hire time as the ingest and the CSV rules read it."""
    records, batches, _ = _inputs(spark, tables_dir)
    return timestamp_parses(records, batches)


def run_schema_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_fields(ParquetTables(spark, tables_dir).read("table_schemas"))

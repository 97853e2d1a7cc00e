"""Data-quality checks on the stored star tables.

These explain report results that look wrong: hires whose keys match no dimension row (they
vanish from the reports), ids stored twice (they multiply joined rows), names shared by several
ids (the quarterly report merges them), and per-column null counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.functions.calendar import utc_date
from hirestack.operators.aggregates import null_counts, union_all
from hirestack.plans.reports import star_tables


def orphan_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Stored hires whose department or job key is NULL or matches no dimension row.

    Adds ``missing``: 'department', 'job' or 'both'. The dimensions are reduced to their
    distinct ids first, so a duplicated dimension id cannot repeat a hire.
    """
    dept_ids = (departments.where(F.col("id").isNotNull()).select(F.col("id").alias("__d"))
                .distinct().withColumn("__dept_found", F.lit(True)))
    job_ids = (jobs.where(F.col("id").isNotNull()).select(F.col("id").alias("__j"))
               .distinct().withColumn("__job_found", F.lit(True)))
    flagged = (hires
               .join(dept_ids, F.col("department_id") == F.col("__d"), "left")
               .join(job_ids, F.col("job_id") == F.col("__j"), "left"))
    no_dept = F.col("__dept_found").isNull()
    no_job = F.col("__job_found").isNull()
    missing = (F.when(no_dept & no_job, "both").when(no_dept, "department")
               .when(no_job, "job"))
    return (flagged.where(no_dept | no_job)
            .select(*[F.col(c) for c in hires.columns], missing.alias("missing")))


def duplicate_hire_ids(hires: DataFrame) -> DataFrame:
    """Hire ids held by two or more stored rows: rows, and distinct_rows (1 = exact copies).

    Ids are counted first, so whole rows are shuffled and compared only for ids held twice.
    """
    cols = hires.columns
    repeated = (hires.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.count(F.lit(1)).alias("__held")).where(F.col("__held") > 1))
    distinct_rows = (hires.join(repeated, "id", "left_semi")
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")))
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("__copies").cast(T.LongType()).alias("rows"),
        F.count(F.lit(1)).cast(T.LongType()).alias("distinct_rows"))
    return per_id.where(F.col("rows") > 1).select(
        F.col("id").cast(T.LongType()).alias("id"), "rows", "distinct_rows")


def compared_name(name: Column | str) -> Column:
    """A person's name in the form that tells whether two are the same however they are written.

    "Last, First" becomes "first last"; blanks around names and capitals don't count.
    """
    name = F.col(name) if isinstance(name, str) else name
    last, first = F.trim(F.substring_index(name, ",", 1)), F.trim(F.substring_index(name, ",", -1))
    turned = F.when(F.regexp_count(name, F.lit(",")) == 1, F.concat(first, F.lit(" "), last)).otherwise(name)
    return F.lower(F.trim(turned))


def double_entries(hires: DataFrame) -> DataFrame:
    """Names that several ids share on one UTC day, with those ids: people entered twice, perhaps."""
    named = hires.select("id", compared_name("name").alias("name"), utc_date("datetime").alias("day"))
    shared = named.where("id is not null and name <> '' and day is not null").groupBy("name", "day").agg(
        F.array_sort(F.collect_set("id")).alias("ids"))
    return shared.where(F.size("ids") > 1)


def _dimension_rows(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    return union_all([
        departments.select(F.lit("departments").alias("table_name"), "id",
                           F.col("department").alias("name")),
        jobs.select(F.lit("jobs").alias("table_name"), "id", F.col("job").alias("name")),
    ])


def duplicate_dimension_ids(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dimension ids stored in two or more rows, with the distinct names they carry (sorted)."""
    rows = _dimension_rows(departments, jobs).where(F.col("id").isNotNull())
    grouped = rows.groupBy("table_name", "id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
        F.array_sort(F.collect_set("name")).alias("names"))
    return grouped.where(F.col("rows") > 1).select(
        "table_name", F.col("id").cast(T.IntegerType()).alias("id"), "rows", "names")


def name_collisions(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Names (exact text) held by two or more distinct ids, with those ids sorted."""
    rows = _dimension_rows(departments, jobs).where(
        F.col("name").isNotNull() & F.col("id").isNotNull())
    grouped = rows.groupBy("table_name", "name").agg(
        F.array_sort(F.collect_set(F.col("id").cast(T.IntegerType()))).alias("ids"))
    return grouped.where(F.size("ids") > 1).select("table_name", "name", "ids")


# Longest name accepted without a 'long' flag.
NAME_MAX_CHARS = 1000


def hire_name_issues(hires: DataFrame, max_chars: int = NAME_MAX_CHARS) -> DataFrame:
    """Stored hires whose name needs attention, with every issue found, in one map-only pass.

    Issues: 'missing' (NULL), 'empty' (no characters, or blanks only), 'padded' (leading or
    trailing blanks), 'upper_case' (letters, all upper case), 'comma' (such as "Last, First"),
    'long' (over ``max_chars`` characters) and 'non_ascii'. Columns: id, name, issues.
    """
    name = F.col("name")
    issues = F.array_compact(F.array(
        F.when(name.isNull(), F.lit("missing")),
        F.when(F.trim(name) == "", F.lit("empty")),
        F.when((F.trim(name) != "") & (F.trim(name) != name), F.lit("padded")),
        F.when((F.upper(name) == name) & (F.lower(name) != name), F.lit("upper_case")),
        F.when(name.contains(","), F.lit("comma")),
        F.when(F.length(name) > max_chars, F.lit("long")),
        F.when(name.rlike("[^\\x00-\\x7F]"), F.lit("non_ascii"))))
    flagged = hires.select("id", "name", issues.alias("issues"))
    return flagged.where(F.size("issues") > 0)


def star_null_counts(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rows and NULLs per column of the three star tables (empty strings are not NULL)."""
    return union_all([null_counts(hires, "hired_employees"),
                      null_counts(departments, "departments"),
                      null_counts(jobs, "jobs")])


def run_orphan_hires(spark: SparkSession, tables_dir: str):
    """Stored hires whose department or job key is NULL or matches no dimension row, from the
    Parquet tables in ``tables_dir``.
    """
    return orphan_hires(*star_tables(spark, tables_dir))


def run_duplicate_hire_ids(spark: SparkSession, tables_dir: str):
    """Hire ids held by two or more stored rows: rows, and distinct_rows (1 = exact copies), from
    the Parquet tables in ``tables_dir``.
    """
    hires, _, _ = star_tables(spark, tables_dir)
    return duplicate_hire_ids(hires)


def run_duplicate_dimension_ids(spark: SparkSession, tables_dir: str):
    """Dimension ids stored in two or more rows, with the distinct names they carry (sorted), from
    the Parquet tables in ``tables_dir``.
    """
    _, departments, jobs = star_tables(spark, tables_dir)
    return duplicate_dimension_ids(departments, jobs)


def run_name_collisions(spark: SparkSession, tables_dir: str):
    """Names (exact text) held by two or more distinct ids, with those ids sorted, from the Parquet
    tables in ``tables_dir``.
    """
    _, departments, jobs = star_tables(spark, tables_dir)
    return name_collisions(departments, jobs)


def run_star_null_counts(spark: SparkSession, tables_dir: str):
    """Rows and NULLs per column of the three star tables (empty strings are not NULL), from the
    Parquet tables in ``tables_dir``.
    """
    return star_null_counts(*star_tables(spark, tables_dir))


def run_hire_name_issues(spark: SparkSession, tables_dir: str):
    """Stored hires whose name needs attention, with every issue found, in one map-only pass, from
    the Parquet tables in ``tables_dir``.
    """
    hires, _, _ = star_tables(spark, tables_dir)
    return hire_name_issues(hires)


def run_table_scan(spark: SparkSession, tables_dir: str):
    """The whole stored hires table, read in parallel file splits, every row once."""
    hires, _, _ = star_tables(spark, tables_dir)
    return hires


def run_double_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who may have been entered twice on one day."""
    return double_entries(star_tables(spark, tables_dir)[0])

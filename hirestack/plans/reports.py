"""Hiring reports over the HR star: hires (fact), departments and jobs (dimensions).

Semantics shared by every report:

* A hire is in year Y if its datetime lies in ``[Y-01-01, Y+1-01-01)`` UTC; a NULL datetime is in
  no year. Every stored row counts, repeated rows included.
* Dimension joins are inner equi-joins: a NULL or unmatched key drops the hire, and a dimension
  id stored twice yields the hire twice.
* The quarterly report groups by department *name* and job *title* (exact text), so two ids with
  one name merge; the department reports group by *(id, name)*, so they stay apart.

Plan shape: the year filter is a range on the raw column (pushed into the Parquet scan); the fact
table is first reduced to counts per integer key (department_id, job_id, quarter), with a partial
aggregate in every task, and only those counts meet the dimensions. No fact row is shuffled or
broadcast, and skewed departments cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.functions.calendar import in_year, utc_month, utc_quarter, utc_year
from hirestack.operators.aggregates import above_mean, count_by
from hirestack.operators.joins import join_dimension, key_multiplicity
from hirestack.operators.windows import dense_grid, share_of_total, stack_offsets
from hirestack.sources.tables import ParquetTables

DEFAULT_YEAR = 2021


# ---------------------------------------------------------------------------------------------
# Inputs


def star_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(hired_employees, departments, jobs) read from a folder of Parquet tables."""
    tables = ParquetTables(spark, tables_dir)
    return (tables.read("hired_employees"), tables.read("departments"), tables.read("jobs"))


def _departments(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("id").alias("__dept_id"), "department")


def _jobs(jobs: DataFrame) -> DataFrame:
    return jobs.select(F.col("id").alias("__job_id"), "job")


# ---------------------------------------------------------------------------------------------
# Row-level building blocks


def hires_in_year(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stored hires whose datetime falls in ``year`` (UTC), all columns, repeats kept."""
    return hires.where(in_year(hires, year))


def hire_calendar(hires: DataFrame) -> DataFrame:
    """id, datetime and the UTC calendar year and quarter of every stored hire."""
    return hires.select(
        "id", "datetime",
        utc_year("datetime").cast(T.IntegerType()).alias("year"),
        utc_quarter("datetime").cast(T.IntegerType()).alias("quarter"))


def hires_with_department(hires: DataFrame, departments: DataFrame,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires of ``year`` with their department name; unmatched department ids drop out."""
    in_y = hires_in_year(hires, year).select("id", "datetime", "department_id")
    joined = join_dimension(in_y, _departments(departments), "department_id", "__dept_id")
    return joined.select("id", "datetime", "department_id", "department")


def hires_star_join(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire joined to its department and job (all years): the reports' source rows."""
    base = hires.select("id", "datetime", "department_id", "job_id")
    with_dept = join_dimension(base, _departments(departments), "department_id", "__dept_id")
    with_job = join_dimension(with_dept, _jobs(jobs), "job_id", "__job_id")
    return with_job.select("id", "datetime", "department", "job")


def count_by_keys(hires: DataFrame) -> DataFrame:
    """Stored rows per (department_id, job_id) pair, all years; orphan ids included."""
    return count_by(hires, ["department_id", "job_id"]).select(
        "department_id", "job_id", F.col("count").cast(T.LongType()).alias("count"))


# ---------------------------------------------------------------------------------------------
# Key-level pre-aggregation


def _key_counts(hires: DataFrame, keys: list[str], year: int | None) -> DataFrame:
    """Hire counts per integer key; ``year=None`` keeps every year (and adds a year column)."""
    if year is not None:
        rows = hires_in_year(hires, year)
        derived = {"quarter": utc_quarter("datetime").cast(T.IntegerType())}
    else:
        rows = hires.where(F.col("datetime").isNotNull())
        derived = {"year": utc_year("datetime").cast(T.IntegerType()),
                   "quarter": utc_quarter("datetime").cast(T.IntegerType())}
    cols = [derived[k].alias(k) if k in derived else F.col(k) for k in keys]
    return rows.select(*cols).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def with_dimension_names(counts: DataFrame, departments: DataFrame | None,
                jobs: DataFrame | None) -> DataFrame:
    """Attach dimension names to key counts (inner joins; duplicates multiply).

    Both sides are small here (counts per key combination, and dimensions), so the planner's
    own size estimates choose the join strategy.
    """
    out = counts
    if departments is not None:
        out = out.join(_departments(departments), F.col("department_id") == F.col("__dept_id"),
                       "inner")
    if jobs is not None:
        out = out.join(_jobs(jobs), F.col("job_id") == F.col("__job_id"), "inner")
    return out


def sum_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("count").cast(T.LongType()).alias("count"))


# ---------------------------------------------------------------------------------------------
# Quarterly report


def hiring_quarterly_groups(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    """Unordered (department, job, quarter, count) groups of ``year``."""
    keyed = _key_counts(hires, ["department_id", "job_id", "quarter"], year)
    named = with_dimension_names(keyed, departments, jobs)
    return sum_counts(named, ["department", "job", "quarter"])


def hiring_quarterly(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     year: int = DEFAULT_YEAR) -> DataFrame:
    """A year's hires per department name, job title and quarter, ordered by those keys.

    Long and sparse: one row per group that occurs, no zero rows.
    """
    return (hiring_quarterly_groups(hires, departments, jobs, year)
            .select("department", "job", "quarter", "count")
            .orderBy("department", "job", "quarter"))


def hiring_quarterly_all_years(hires: DataFrame, departments: DataFrame,
                               jobs: DataFrame) -> DataFrame:
    """Quarterly groups for every calendar year with a joined hire; year is part of the key."""
    keyed = _key_counts(hires, ["year", "department_id", "job_id", "quarter"], None)
    named = with_dimension_names(keyed, departments, jobs)
    return (sum_counts(named, ["year", "department", "job", "quarter"])
            .select("year", "department", "job", "quarter", "count"))


def hiring_pivot(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                 year: int = DEFAULT_YEAR) -> DataFrame:
    """Quarter x department matrix of the quarterly counts; empty cells are 0.

    Only quarters and (non-null) department names that occur appear, each sorted. The width
    grows with the number of departments, and Spark allows 10,000 columns;
    :func:`hiring_stacked` gives the same numbers in long form without that limit.
    """
    groups = hiring_quarterly_groups(hires, departments, jobs, year).where(
        F.col("department").isNotNull())
    pivoted = groups.groupBy("quarter").pivot("department").agg(F.sum("count"))
    # Names may hold dots or backticks, or differ only in case: address the columns by place.
    places = [f"c{i}" for i in range(len(pivoted.columns))]
    filled = pivoted.toDF(*places).na.fill(0, subset=places[1:]).orderBy(places[0])
    return filled.toDF(*pivoted.columns)


def stack_offsets_by_job(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    """Per quarter and job title: hires and the hires of the titles sorting before it."""
    groups = hiring_quarterly_groups(hires, departments, jobs, year).where(
        F.col("job").isNotNull())
    per_job = groups.groupBy("quarter", "job").agg(F.sum("count").cast(T.LongType()).alias("hires"))
    return stack_offsets(per_job, "quarter", "job", "hires").select(
        "quarter", "job", "hires", "bottom")


def hiring_stacked(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                   year: int = DEFAULT_YEAR) -> DataFrame:
    """Stacked-bar data: hires per quarter and department on a dense grid, and each base.

    The grid is every quarter that occurs times every (non-null) department name that occurs;
    absent cells are 0. ``bottom`` sums the departments sorting before it in the quarter.
    """
    groups = hiring_quarterly_groups(hires, departments, jobs, year).where(
        F.col("department").isNotNull())
    per_cell = groups.groupBy("quarter", "department").agg(
        F.sum("count").cast(T.LongType()).alias("hires"))
    grid = dense_grid(per_cell, "quarter", "department", "hires")
    return (stack_offsets(grid, "quarter", "department", "hires")
            .select("quarter", "department", "hires", "bottom")
            .orderBy("quarter", "department"))


# ---------------------------------------------------------------------------------------------
# Department reports


def department_counts(hires: DataFrame, departments: DataFrame,
                      year: int = DEFAULT_YEAR) -> DataFrame:
    """(id, department, count) per department group with a hire in ``year``; jobs ignored."""
    keyed = _key_counts(hires, ["department_id"], year)
    named = with_dimension_names(keyed, departments, None)
    return (sum_counts(named.withColumnRenamed("__dept_id", "id"), ["id", "department"])
            .select(F.col("id").cast(T.IntegerType()).alias("id"), "department", "count"))


def mean_group_count(hires: DataFrame, departments: DataFrame,
                     year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: the year, the number of hiring department groups and their mean count."""
    counts = department_counts(hires, departments, year)
    return counts.agg(F.count(F.lit(1)).cast(T.LongType()).alias("departments"),
                      F.avg("count").alias("mean")).select(
        F.lit(year).cast(T.IntegerType()).alias("year"), "departments", "mean")


def departments_above_average(hires: DataFrame, departments: DataFrame,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments that hired strictly more than the year's mean per hiring department.

    The mean covers only departments with a hire that year; ties are ordered by id, then name.
    """
    counts = department_counts(hires, departments, year)
    return (above_mean(counts, "count")
            .orderBy(F.desc("count"), F.asc("id"), F.asc("department")))


def department_shares(hires: DataFrame, departments: DataFrame,
                      year: int = DEFAULT_YEAR) -> DataFrame:
    """Pie data: each above-average department's share of the above-average hires."""
    above = departments_above_average(hires, departments, year)
    return (share_of_total(above, "count")
            .select("id", "department", "count", "pct", "label")
            .orderBy(F.desc("count"), F.asc("id"), F.asc("department")))


def department_share_of_total(hires: DataFrame, departments: DataFrame,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """Each hiring department's share of all of a year's department-joined hires."""
    counts = department_counts(hires, departments, year)
    return (share_of_total(counts, "count")
            .select("id", "department", "count", "pct", "label")
            .orderBy(F.desc("count"), F.asc("id"), F.asc("department")))


def departments_above_average_all_years(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Above-mean departments for every year with a joined hire, each year with its own mean."""
    keyed = _key_counts(hires, ["year", "department_id"], None)
    named = with_dimension_names(keyed, departments, None).withColumnRenamed("__dept_id", "id")
    counts = sum_counts(named, ["year", "id", "department"])
    return above_mean(counts, "count", ["year"]).select(
        "year", F.col("id").cast(T.IntegerType()).alias("id"), "department", "count")


def hires_by_department_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per department id, name and calendar year (non-null datetimes only)."""
    keyed = _key_counts(hires, ["department_id", "year"], None)
    named = with_dimension_names(keyed, departments, None)
    return (sum_counts(named.withColumnRenamed("__dept_id", "dept"),
                        ["dept", "department", "year"])
            .select(F.col("dept").cast(T.IntegerType()).alias("department_id"),
                    "department", "year", "count"))


def jobs_above_average(hires: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Job (id, title) groups hired strictly more often than the year's mean per hired job."""
    keyed = _key_counts(hires, ["job_id"], year)
    named = with_dimension_names(keyed, None, jobs).withColumnRenamed("__job_id", "id")
    counts = sum_counts(named, ["id", "job"]).select(
        F.col("id").cast(T.IntegerType()).alias("id"), "job", "count")
    return above_mean(counts, "count").orderBy(F.desc("count"), F.asc("id"), F.asc("job"))


# ---------------------------------------------------------------------------------------------
# Reconciliation


def report_reconciliation(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per year: stored hires, the two reports' totals and hires with unknown keys.

    Each hire carries the number of department rows and job rows its keys match (0 if none),
    so one scan gives every total: the quarterly report counts ``dept_matches * job_matches``
    rows per hire, the department report ``dept_matches``.
    """
    dept_m = key_multiplicity(departments, "id", "__dm").withColumnRenamed("id", "__dk")
    job_m = key_multiplicity(jobs, "id", "__jm").withColumnRenamed("id", "__jk")
    base = hires.where(F.col("datetime").isNotNull()).select(
        utc_year("datetime").cast(T.IntegerType()).alias("year"), "department_id", "job_id")
    keyed = base.groupBy("year", "department_id", "job_id").agg(F.count(F.lit(1)).alias("n"))
    with_d = keyed.join(dept_m, F.col("department_id") == F.col("__dk"), "left")
    with_j = with_d.join(job_m, F.col("job_id") == F.col("__jk"), "left")
    dm = F.coalesce(F.col("__dm"), F.lit(0))
    jm = F.coalesce(F.col("__jm"), F.lit(0))
    n = F.col("n")
    return with_j.groupBy("year").agg(
        F.sum(n).cast(T.LongType()).alias("hires"),
        F.sum(n * dm * jm).cast(T.LongType()).alias("quarterly_total"),
        F.sum(n * dm).cast(T.LongType()).alias("department_total"),
        F.sum(F.when(dm == 0, n).otherwise(0)).cast(T.LongType()).alias("unknown_department"),
        F.sum(F.when(jm == 0, n).otherwise(0)).cast(T.LongType()).alias("unknown_job"),
    )


def hiring_trend(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Each department's hires month by month, and those of twelve months against the twelve before.

    One row per department id and name with hires and month, from the first to the last month in
    which any department hired. ``change_pct`` is NULL if there were no hires in the twelve months
    before. Facts are counted per id and month first; all later steps see those counts only.
    """
    keyed = (hires.where(F.col("datetime").isNotNull())
             .groupBy("department_id", utc_month("datetime").alias("month")).agg(F.count(F.lit(1)).alias("count")))
    counts = sum_counts(with_dimension_names(keyed, departments, None).withColumnRenamed("department_id", "id"),
                        ["id", "department", "month"])
    everywhere = Window.partitionBy()  # over counts, so that the facts are read only once
    months = F.sequence(F.min("month").over(everywhere), F.max("month").over(everywhere), F.expr("interval 1 month"))
    groups = counts.withColumn("months", months).groupBy("id", "department").agg(
        F.first("months").alias("months"), F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("hired"))
    monthly = groups.select("id", "department", "hired", F.explode("months").alias("month")).select(
        "id", "department", "month", F.coalesce(F.try_element_at("hired", "month"), F.lit(0)).alias("hires"))
    in_order = Window.partitionBy("id", "department").orderBy("month")
    trend = monthly.select(
        "month", "id", "department", "hires", F.sum("hires").over(in_order.rowsBetween(-11, 0)).alias("last_12"),
        F.coalesce(F.sum("hires").over(in_order.rowsBetween(-23, -12)), F.lit(0)).alias("previous_12"))
    change = F.lit(100.0) * (F.col("last_12") - F.col("previous_12")) / F.col("previous_12")
    return trend.withColumn("change_pct", F.when(F.col("previous_12") > 0, change))


# ---------------------------------------------------------------------------------------------
# Entry points over a folder of tables


def run_hires_in_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR):
    """Stored hires whose datetime falls in ``year`` (UTC), all columns, repeats kept, from the
    Parquet tables in ``tables_dir``.
    """
    hires, _, _ = star_tables(spark, tables_dir)
    return hires_in_year(hires, year)


def run_hire_calendar(spark: SparkSession, tables_dir: str):
    """id, datetime and the UTC calendar year and quarter of every stored hire, from the Parquet
    tables in ``tables_dir``.
    """
    hires, _, _ = star_tables(spark, tables_dir)
    return hire_calendar(hires)


def run_hires_with_department(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR):
    """Hires of ``year`` with their department name; unmatched department ids drop out, from the
    Parquet tables in ``tables_dir``.
    """
    hires, departments, _ = star_tables(spark, tables_dir)
    return hires_with_department(hires, departments, year)


def run_hires_star_join(spark: SparkSession, tables_dir: str):
    """Every hire joined to its department and job (all years): the reports' source rows, from the
    Parquet tables in ``tables_dir``.
    """
    return hires_star_join(*star_tables(spark, tables_dir))


def run_count_by_keys(spark: SparkSession, tables_dir: str):
    """Stored rows per (department_id, job_id) pair, all years; orphan ids included, from the
    Parquet tables in ``tables_dir``.
    """
    hires, _, _ = star_tables(spark, tables_dir)
    return count_by_keys(hires)


def run_mean_group_count(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR):
    """One row: the year, the number of hiring department groups and their mean count, from the
    Parquet tables in ``tables_dir``.
    """
    hires, departments, _ = star_tables(spark, tables_dir)
    return mean_group_count(hires, departments, year)


def run_jobs_above_average(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR):
    """Job (id, title) groups hired strictly more often than the year's mean per hired job, from
    the Parquet tables in ``tables_dir``.
    """
    hires, _, jobs = star_tables(spark, tables_dir)
    return jobs_above_average(hires, jobs, year)


def run_stack_offsets_by_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR):
    """Per quarter and job title: hires and the hires of the titles sorting before it, from the
    Parquet tables in ``tables_dir``.
    """
    return stack_offsets_by_job(*star_tables(spark, tables_dir), year)


def run_department_share_of_total(spark: SparkSession, tables_dir: str,
                                  year: int = DEFAULT_YEAR):
    """Each hiring department's share of all of a year's department-joined hires, from the Parquet
    tables in ``tables_dir``.
    """
    hires, departments, _ = star_tables(spark, tables_dir)
    return department_share_of_total(hires, departments, year)


def run_hiring_quarterly(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR):
    """A year's hires per department name, job title and quarter, ordered by those keys, from the
    Parquet tables in ``tables_dir``.
    """
    return hiring_quarterly(*star_tables(spark, tables_dir), year)


def run_departments_above_average(spark: SparkSession, tables_dir: str,
                                  year: int = DEFAULT_YEAR):
    """Departments that hired strictly more than the year's mean per hiring department, from the
    Parquet tables in ``tables_dir``.
    """
    hires, departments, _ = star_tables(spark, tables_dir)
    return departments_above_average(hires, departments, year)


def run_hiring_stacked(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR):
    """Stacked-bar data: hires per quarter and department on a dense grid, and each base, from the
    Parquet tables in ``tables_dir``.
    """
    return hiring_stacked(*star_tables(spark, tables_dir), year)


def run_hiring_pivot(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR):
    """Quarter x department matrix of the quarterly counts; empty cells are 0, from the Parquet
    tables in ``tables_dir``.
    """
    return hiring_pivot(*star_tables(spark, tables_dir), year)


def run_department_shares(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR):
    """Pie data: each above-average department's share of the above-average hires, from the Parquet
    tables in ``tables_dir``.
    """
    hires, departments, _ = star_tables(spark, tables_dir)
    return department_shares(hires, departments, year)


def run_hiring_quarterly_all_years(spark: SparkSession, tables_dir: str):
    """Quarterly groups for every calendar year with a joined hire; year is part of the key, from
    the Parquet tables in ``tables_dir``.
    """
    return hiring_quarterly_all_years(*star_tables(spark, tables_dir))


def run_departments_above_average_all_years(spark: SparkSession, tables_dir: str):
    """Above-mean departments for every year with a joined hire, each year with its own mean, from
    the Parquet tables in ``tables_dir``.
    """
    hires, departments, _ = star_tables(spark, tables_dir)
    return departments_above_average_all_years(hires, departments)


def run_hires_by_department_year(spark: SparkSession, tables_dir: str):
    """Hires per department id, name and calendar year (non-null datetimes only), from the Parquet
    tables in ``tables_dir``.
    """
    hires, departments, _ = star_tables(spark, tables_dir)
    return hires_by_department_year(hires, departments)


def run_report_reconciliation(spark: SparkSession, tables_dir: str):
    """Per year: stored hires, the two reports' totals and hires with unknown keys, from the
    Parquet tables in ``tables_dir``.
    """
    return report_reconciliation(*star_tables(spark, tables_dir))


def run_hiring_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department's hiring month by month, compared over twelve months."""
    hires, departments, _ = star_tables(spark, tables_dir)
    return hiring_trend(hires, departments)

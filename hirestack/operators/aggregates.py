"""Group counts, means and column profiles.

Every aggregate here is decomposable (count, sum, min/max, count_if), so Spark computes a partial
aggregate in each task before the shuffle: a hot key costs one partial row per task, not a hot
partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_by(df: DataFrame, keys: list[str], out: str = "count") -> DataFrame:
    """Rows per distinct key combination (null is a value of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def with_group_mean(df: DataFrame, measure: str, partition: list[str] | None = None,
                    out: str = "mean") -> DataFrame:
    """Adds the mean of ``measure`` over each partition (over all rows if none).

    Meant for already aggregated rows (one per group), whose number is bounded by the groups,
    not by the facts behind them.
    """
    window = Window.partitionBy(*(partition or []))
    return df.withColumn(out, F.avg(measure).over(window))


def above_mean(df: DataFrame, measure: str, partition: list[str] | None = None) -> DataFrame:
    """Rows whose ``measure`` is strictly above the mean of their partition.

    An empty input has no mean (NULL) and keeps nothing; a row exactly at the mean is left out.
    """
    with_mean = with_group_mean(df, measure, partition, "__mean")
    return with_mean.where(F.col(measure) > F.col("__mean")).drop("__mean")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: (table_name, column_name, rows, nulls), from a single scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    profile = df.agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast(T.LongType()).alias("nulls"))
        for i, c in enumerate(df.columns)
    ])
    return profile.select(F.col("__rows").cast(T.LongType()).alias("rows"),
                          F.explode(cells).alias("c")).select(
        F.lit(table_name).alias("table_name"), F.col("c.column_name").alias("column_name"),
        "rows", F.col("c.nulls").alias("nulls"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name."""
    return reduce(DataFrame.unionByName, frames)

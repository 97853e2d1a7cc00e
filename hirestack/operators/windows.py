"""Window-shaped report steps: stacked-bar offsets, dense grids and shares of a total.

They run on aggregated rows (one per quarter and name), so every window partition is bounded by
the number of dimension values, never by the number of facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.functions.labels import percent_label


def stack_offsets(df: DataFrame, partition: str, order: str, value: str,
                  out: str = "bottom") -> DataFrame:
    """Exclusive running sum of ``value`` within ``partition`` in ``order``: a bar's base.

    The first row of a partition gets 0.
    """
    window = (Window.partitionBy(partition).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(out, F.coalesce(F.sum(value).over(window), F.lit(0)).cast(T.LongType()))


def dense_grid(df: DataFrame, row_key: str, col_key: str, value: str) -> DataFrame:
    """Every ``row_key`` that occurs times every ``col_key`` that occurs, ``value`` 0 if absent.

    Built without a cross join: each column key gathers its (row, value) pairs into a map, the
    set of all row keys is attached by a window over the (bounded) aggregated rows, and the set
    is exploded back to one row per cell.
    """
    all_rows = F.collect_set(row_key).over(Window.partitionBy())
    per_col = (df.withColumn("__rows", all_rows)
               .groupBy(col_key)
               .agg(F.first("__rows").alias("__rows"),
                    F.map_from_entries(F.collect_list(F.struct(row_key, value))).alias("__cells")))
    exploded = per_col.select(col_key, "__cells", F.explode("__rows").alias(row_key))
    return exploded.select(
        row_key, col_key,
        F.coalesce(F.element_at("__cells", F.col(row_key)), F.lit(0)).cast(T.LongType())
        .alias(value))


def share_of_total(df: DataFrame, value: str, partition: list[str] | None = None) -> DataFrame:
    """Adds ``pct`` (100 * value / total) and a one-decimal ``label`` such as ``55.6%``."""
    total = F.sum(value).over(Window.partitionBy(*(partition or [])))
    with_total = df.withColumn("__total", total)
    return (with_total
            .withColumn("pct", F.lit(100.0) * F.col(value) / F.col("__total"))
            .withColumn("label", percent_label(F.col(value), F.col("__total")))
            .drop("__total"))

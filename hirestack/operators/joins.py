"""Fact-to-dimension joins.

Spark picks the join: it broadcasts a side that its own size statistics show to be small, and
otherwise shuffles both sides and splits skewed keys at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str = "id",
                   how: str = "inner") -> DataFrame:
    """Join ``fact.fact_key = dimension.dim_key``; the dimension's key column is dropped.

    An inner join drops facts whose key is null or unmatched; a dimension key present twice
    yields the fact twice, as SQL does.
    """
    right = dimension.withColumnRenamed(dim_key, "__dim_key")
    return fact.join(right, F.col(fact_key) == F.col("__dim_key"), how).drop("__dim_key")


def key_multiplicity(dimension: DataFrame, dim_key: str = "id",
                     out: str = "matches") -> DataFrame:
    """Rows per dimension key: how many times a fact with that key is repeated by a join."""
    return (dimension.where(F.col(dim_key).isNotNull())
            .groupBy(dim_key).agg(F.count(F.lit(1)).alias(out)))

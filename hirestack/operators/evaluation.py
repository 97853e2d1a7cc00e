"""Keeping expensive per-row expressions where they are computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns computed exactly once per row.

    Each row is passed through a one-element ``inline``. Filters placed on the result later
    (including ones the optimizer infers) then apply to the computed values: they are neither
    pushed below the projection with the parse expressions copied into them, nor below a
    preceding repartition into the tasks that only scan the input.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))

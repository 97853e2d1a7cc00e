"""Whitening embeddings from a covariance that is weighted by multiplicity.

Embeddings are put on a grid, and equal grid vectors are one vector with a count. The mean and the
covariance are fitted on the distinct vectors with those counts (or with one) as weights, each
distinct vector is whitened once, and the result is joined back to all rows that share it.

Tasks add up their own sums and matrices, row by row of the matrix; only the finished ones, whose
size is that of the vectors, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.common import read_table, staged

COMPONENTS = 32
STEPS = 64           # grid steps per unit
SHIFT = 1_000_000    # added to every grid coordinate
FARTHEST = 1 << 30   # steps from zero at which coordinates end
LEAST_SHARE = 1e-12  # of the largest variance that a component must have


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.from_numpy_dtype(rows.dtype)))


def on_grid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id, x and ``name``, a digest of x, for every vector that is complete and finite.

    x is floor(STEPS * entry) + SHIFT per entry. Vectors without entries are left out.
    """
    entries = F.col(f"`{vector_column}`").cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(
        entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, ends = batch["entries"].flatten().to_numpy(), batch["entries"].value_lengths().to_numpy().cumsum()
            x = (np.clip(np.floor(STEPS * flat), -FARTHEST, FARTHEST) + SHIFT).astype("<i4")
            own = np.split(x, ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([hashlib.blake2b(v, digest_size=16).digest() for v in own], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(x))],
                names=["id", "name", "x"])

    rows = vectors.where(usable).select(F.col(f"`{id_column}`").alias("id"), entries.alias("entries"))
    return rows.mapInArrow(place, f"id {vectors.schema[id_column].dataType.simpleString()}, name binary, x array<int>")


def _added_up(rows: DataFrame, column: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray],
              number: str) -> np.ndarray:
    """The sum over all batches of ``part(values, weights)``, a matrix of the same size for each."""
    schema = f"row int, cells array<{number}>"

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch[column]), batch["weight"].to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), _lists(total)], names=["row", "cells"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, cells in zip(batch["row"].to_pylist(), _matrix(batch["cells"]) if batch.num_rows else ()):
                totals[row] = totals[row] + cells if row in totals else cells
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), _lists(np.array(list(totals.values())))],
                                             names=["row", "cells"])

    sums = rows.select(column, "weight").mapInArrow(own, schema).repartition("row").mapInArrow(merged, schema).collect()
    return np.array([r["cells"] for r in sorted(sums, key=lambda r: r["row"])])


def covariance(rows: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance (about the mean) of a column of equally long lists."""
    number = rows.schema[column].dataType.elementType.simpleString().replace("int", "bigint")
    sums = _added_up(rows, column, lambda x, w: np.append(w @ x, w.sum()).astype("i8" if number == "bigint" else "f8")[None],
                     number)[0]
    n, sums = int(sums[-1]), sums[:-1]

    def centred_product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return (centred * w[:, None]).T @ centred

    return n, sums, _added_up(rows, column, centred_product, "double") / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over the entries of (n * x - sums) ** 2 for each row, exact; null from 2 ** 63 on."""
    base = sums // n  # keeps the numbers small
    rest = sums - n * base
    widest = n * int(np.abs(x - base).max(initial=0)) + int(np.abs(rest).max(initial=0))
    kind = np.int64 if widest ** 2 * x.shape[1] < 1 << 63 else object
    off = n * (x - base).astype(kind) - rest.astype(kind)
    return [d if d < 1 << 63 else None for d in (off * off).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """One row per usable vector: id, n, deviation, whitened, explained, identity_error.

    ``whitened`` holds the leading components, at most ``components``, each with variance one over
    the fit; ``explained`` their shares of the total variance. With ``count_copies`` every row
    counts in the fit, else every distinct vector once; ``n`` is that number. ``identity_error`` is
    the largest difference between the covariance of ``whitened`` and the identity.

    Vectors that are null or empty, or hold a null or a number that is not finite, are left out.
    So are those of another length than most. Components without variance are left out too, so
    equal vectors have none. Null ids and repeated rows are kept, further columns are ignored, and
    an empty input gives an empty result.
    """
    placed = on_grid(vectors, id_column, vector_column)
    weight = F.count(F.lit(1)) if count_copies else F.lit(1).cast("long")
    distinct = staged(placed.groupBy("name").agg(F.first("x").alias("x"), weight.alias("weight")), "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("weight").alias("rows")).orderBy(
        F.desc("rows"), F.desc("size")).first()
    schema = "name binary, deviation long, whitened array<double>, weight long"
    if usual is None:
        n, explained, error = 0, [], 0.0
        whitened = distinct.sparkSession.createDataFrame([], schema)
    else:
        distinct = distinct.where(F.size("x") == usual["size"])
        n, sums, found = covariance(distinct, "x")
        variance, axes = np.linalg.eigh(found)
        order = np.argsort(-variance)[:components]
        order = order[variance[order] > LEAST_SHARE * max(variance.max(), 1e-300)]
        explained = (variance[order] / found.trace()).tolist()
        scaled = axes[:, order] / np.sqrt(variance[order])

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch["x"]).astype(np.int64)
                    values = (x - sums / n) @ scaled
                    yield pa.RecordBatch.from_arrays(
                        [batch["name"], pa.array(deviations(x, n, sums), pa.int64()),
                         _lists(values) if len(order) else pa.array([[]] * len(x), pa.list_(pa.float64())),
                         batch["weight"]], names=["name", "deviation", "whitened", "weight"])

        whitened = staged(distinct.mapInArrow(project, schema), "whitened-vectors")
        error = float(np.abs(covariance(whitened, "whitened")[2] - np.eye(len(order))).max()) if len(order) else 0.0
    return placed.select("id", "name").join(whitened, "name").select(
        F.col("id").alias(id_column), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's leading whitened components, one row each, with the figures of the fit."""
    rows = whiten(read_table(spark, tables_dir, "embeddings"))
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"), "identity_error")

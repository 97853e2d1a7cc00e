"""A text quality classifier learned from positives and unlabelled text.

Only good texts are trusted as labelled. What tells bad ones apart is learned from unlabelled
text, a mixture of both whose share of good texts (the class prior) is estimated. Training lowers
the non-negative unbiased risk: the loss of unlabelled texts taken as bad, less the part of it
that the good ones among them cause, which is never let fall below zero.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.llm.common import read_table, text_or_empty

SAMPLE_ROWS = 2500   # of positives and of unlabelled documents each, to fit on
STEPS = 400
LEARNING_RATE = 0.05

# Bytes by class: each punctuation mark is its own, letters, digits and the rest are grouped.
_CLASSES = np.zeros(256, np.int64)
for _number, _chars in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits,
                                  " ", "\n", *string.punctuation), 1):
    _CLASSES[list(_chars.encode())] = _number
_CLASSES[128:] = _CLASSES.max() + 1
N_CLASSES = int(_CLASSES.max()) + 1
# Texts that compress to less than these shares repeat themselves, the more the smaller it is.
RATIOS = np.array([0.1, 0.2, 0.3, 0.35, 0.4])
N_FEATURES = N_CLASSES * N_CLASSES + len(RATIOS)


def features(texts: list[str]) -> np.ndarray:
    """Per text: roots of the shares of neighbouring byte classes, and how much it repeats itself."""
    found = np.zeros((len(texts), N_FEATURES), np.float32)
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        if len(data) > 1:
            own = _CLASSES[np.frombuffer(data, np.uint8)]
            pairs = np.bincount(own[:-1] * N_CLASSES + own[1:], minlength=N_CLASSES * N_CLASSES)
            found[row, :-len(RATIOS)] = np.sqrt(pairs / (len(data) - 1))
            found[row, -len(RATIOS):] = len(zlib.compress(data, 1)) < RATIOS * len(data)
    return found


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely each row is good, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -30, 30)))


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float, corrected: bool) -> Model:
    """Fit by Adam; without ``corrected``, unlabelled texts simply count as bad ones."""
    rows = np.vstack([positive, unlabelled])
    n, m = len(positive), len(unlabelled)
    model, first, second = np.zeros(rows.shape[1] + 1, np.float32), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(rows @ model[:-1] + model[-1], -30, 30)))
        as_good, as_bad = p - 1, p  # slopes of the logistic loss
        slope = np.zeros(n + m, np.float32)
        if not corrected:
            slope[:n], slope[n:] = as_good[:n] / n, as_bad[n:] / m
        else:
            loss = -np.log1p(-np.minimum(p, 1 - 1e-12))
            bad_risk = loss[n:].mean() - prior * loss[:n].mean()
            slope[:n], slope[n:] = -prior * as_bad[:n] / n, as_bad[n:] / m
            if bad_risk < 0:
                slope = -slope
            else:
                slope[:n] += prior * as_good[:n] / n
        gradient = np.append(rows.T @ slope, slope.sum()) + 1e-4 * np.append(model[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        pace = np.sqrt(second / (1 - 0.999 ** step)) + 1e-8
        model -= (LEARNING_RATE * first / (1 - 0.9 ** step) / pace).astype(np.float32)
    return Model(model[:-1], float(model[-1]), prior)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled.

    Above a score that bad texts rarely reach, unlabelled texts are good ones: there the ratio of
    their share to that of the positives is the prior. Half of the rows are scored by a model fit
    on the others, and the smallest ratio over the scores counts.
    """
    naive = _descend(positive[::2], unlabelled[::2], 0.5, corrected=False)
    good, mixed = np.sort(naive.score(positive[1::2])), np.sort(naive.score(unlabelled[1::2]))
    if not len(good) or not len(mixed):
        return 0.5
    at = good[:max(1, int(0.9 * len(good)))]
    share = lambda scores: 1 - np.searchsorted(scores, at) / len(scores)
    slack = np.sqrt(1 / len(good)) + np.sqrt(1 / len(mixed))
    ratios = (share(mixed) + slack * share(good) * (1 - share(good))) / share(good)
    return float(np.clip(ratios.min(), 0.01, 0.99))


def fit(docs: DataFrame, positives: DataFrame, unlabelled: DataFrame, id_column: str = "doc_id",
        text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from the documents whose ids ``positives`` and ``unlabelled`` list.

    Of each at most ``sample_rows`` are used, those that come first in a fixed hash order. If
    either is empty the model scores every text 0.5.
    """
    def sample(ids: DataFrame, good: bool) -> DataFrame:
        own = ids.select(F.col(id_column).alias("of")).where("of is not null").distinct()
        return own.orderBy(F.xxhash64("of"), "of").limit(sample_rows).withColumn("good", F.lit(good))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in features(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array(rows, pa.binary())], ["good", "features"])

    chosen = F.broadcast(sample(positives, True).unionByName(sample(unlabelled, False)))
    texts = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    rows = (texts.join(chosen, F.col("doc_id") == F.col("of")).select("good", "text")
            .mapInArrow(measure, "good boolean, features binary").collect())
    rows.sort(key=lambda r: (r["good"], zlib.crc32(r["features"]), bytes(r["features"])))
    sets = [np.array([np.frombuffer(r["features"], np.float32) for r in rows if r["good"] == good],
                     np.float32).reshape(-1, N_FEATURES) for good in (True, False)]
    if not len(sets[0]) or not len(sets[1]):
        return Model(np.zeros(N_FEATURES), 0.0, 0.5)
    return _descend(*sets, estimate_prior(*sets), corrected=True)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row, judged by its whole text alone.

    A null text is scored as an empty one; repeated rows and null ids are scored like any other.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(model.score(features(part["text"].to_pylist())).astype(float))],
                    ["doc_id", "score"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType),
                           T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
                       ).mapInArrow(apply, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that has not seen a third of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = fit(docs, labels.where(~held_out & (F.col("quality") == 1)), docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

The documents of a source are dealt into blocks by a hash. The mix draws whole blocks until the
source's target is met as nearly as they allow. The drawn blocks of all sources are then divided over the output shards:
a tree halves the set of shards again and again and draws, by the multivariate hypergeometric
distribution, how many blocks of each source go to either half. Quotas are thus exact, and each
shard is a random sample of the mix. A source's blocks go to the shards in a permuted order, and
rows are shuffled inside their shard.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.common import WORD, read_table, staged, text_or_empty

WEIGHTS = (5, 2, 1)    # of the sources in order, repeating
MIX_SHARE = 1.5        # size of the mix, as a share of all words
MAX_REPEATS = 2        # a source gives at most this many times its words
BLOCKS = 1024          # per source; a smaller source has about one document per block
ORDERS = 64            # orders tried until the drawn words are within the tolerance
TOLERANCE = 0.001      # of the source's words
SHARDS = 256
TASK_WORDS = 50_000_000  # of the mix that are written by one task, about
SEED = 7


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   mix_share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources are ordered by code point, null last. They share the mix by weight; what a source
    can't give is shared out again among the rest. So each gets its weight times one common
    level, or its limit if that is less.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_weight, targets = mix_share * sum(sizes.values()), sum(weight.values()), {}
    for s in sorted(order, key=lambda s: max_repeats * sizes[s] / weight[s]):
        targets[s] = min(float(max_repeats * sizes[s]), left * weight[s] / open_weight)
        left, open_weight = left - targets[s], open_weight - weight[s]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """How many of each source's blocks (rows) go to each shard (columns); rows sum to quotas."""
    result = np.zeros((len(quotas), shards), np.int64)
    open_nodes = [(0, shards, quotas)] if len(quotas) else []
    while open_nodes:
        first, end, own = open_nodes.pop()
        if end - first == 1:
            result[:, first] = own
            continue
        middle = (first + end) // 2
        share = int(own.sum()) * (middle - first) // (end - first)
        rng = np.random.default_rng([seed, first, end])
        low = rng.multivariate_hypergeometric(own, share, method="marginals")
        open_nodes += [(first, middle, low), (middle, end, own - low)]
    return result


def _draw_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """The blocks (at most ``BLOCKS``) of one source in the order drawn, some of them repeated."""
    rows = rows.sort_values("block", ignore_index=True)
    source, words = rows["source"].iloc[0], rows["words"].to_numpy()
    left, total = float(rows["target"].iloc[0]), int(words.sum())
    rng = np.random.default_rng([SEED, zlib.crc32(repr(source).encode("utf-8", "surrogatepass"))])
    drawn = []
    while total and left >= total:
        drawn += rng.permutation(len(rows)).tolist()
        left -= total
    best, off = [], left
    for _ in range(ORDERS if left > 0 else 0):  # a small source may miss its target by much in a single order
        extra, rest, short = [], [], left
        for block in rng.permutation(len(rows)).tolist():
            if words[block] <= short:
                extra.append(block)
                short -= words[block]
            else:
                rest.append(block)
        least = min(rest, key=words.__getitem__, default=None)
        if least is not None and words[least] - short < short:  # going past the target comes nearer
            extra.append(least)
            short = words[least] - short
        if short < off or not best:
            best, off = extra, short
        if off <= TOLERANCE * total:
            break
    drawn += best
    return pd.DataFrame({"source": source, "block": rows["block"].to_numpy()[drawn], "position": range(len(drawn))})


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """``doc`` (the whole row), source, size in words, and the block it is dealt to."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source_column).cast("string").alias("source"),
        F.regexp_count(text_or_empty(text_column), F.lit(WORD)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(SEED), F.col(id_column)), F.lit(BLOCKS)).cast("int").alias("block"))


def draw_plan(sized: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per source and block: source_size, target, and ``shards``, one entry for each time it is taken.

    ``sized`` has source, block and size. Only totals per source pass through the driver.
    """
    spark = sized.sparkSession
    blocks = staged(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    sizes = {r["source"]: r["size"] for r in blocks.groupBy("source").agg(F.sum("words").alias("size")).collect()}
    targets = source_targets(sizes)
    totals = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                   "of string, source_size long, target double")
    blocks = blocks.join(totals, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    drawn = staged(blocks.groupBy("source").applyInPandas(
        _draw_blocks, "source string, block int, position long"), "mix-draws")
    quotas = {r["source"]: r["count"] for r in drawn.groupBy("source").count().collect()}
    split = np.cumsum(split_quotas(np.array(list(quotas.values()), np.int64), shards), axis=1)
    ends = spark.createDataFrame([(s, row.tolist()) for s, row in zip(quotas, split)],
                                 "of string, ends array<long>")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("position")))
    taken = (drawn.join(ends, F.col("source").eqNullSafe(F.col("of")))
             .groupBy(F.col("source").alias("in"), F.col("block").alias("at"))
             .agg(F.sort_array(F.collect_list(shard)).alias("shards")))
    return blocks.join(taken, F.col("source").eqNullSafe(F.col("in")) & (F.col("block") == F.col("at")), "left").select(
        "source", "block", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def _planned(sized: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnsRenamed({"source": "in", "block": "at"})
    return sized.join(plan, F.col("source").eqNullSafe(F.col("in")) & (F.col("block") == F.col("at")))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source", shards: int = SHARDS) -> DataFrame:
    """The rows of the mix with the columns of ``docs``, shard by shard and shuffled in each.

    A document may be left out or occur up to ``MAX_REPEATS`` times. A null source is a source of
    its own. Null and empty texts have no words: they are drawn along with their block and change
    no total. Rows with the same id, a null one included, are drawn together. An empty input
    gives an empty mix.
    """
    sized = _sized(docs, id_column, text_column, source_column)
    plan = staged(draw_plan(sized, shards), "mix-plan")
    words = plan.select("source", "target").distinct().agg(F.sum("target")).first()[0] or 0
    # Part of a random sample is one as well, so a large shard is written by several tasks.
    part = F.pmod(F.xxhash64(F.lit(SEED + 1), f"doc.`{id_column}`", "copy"), F.lit(1 + int(words / shards / TASK_WORDS)))
    rows = _planned(sized, plan).select("doc", F.posexplode("shards").alias("copy", "shard"))
    return (rows.withColumn("part", part).repartition("shard", "part")
            .sortWithinPartitions("shard", "part", F.xxhash64(F.lit(SEED), f"doc.`{id_column}`", "copy"))
            .select("doc.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    sized = staged(_sized(docs, "doc_id", "text", "source").select("doc.doc_id", "source", "size", "block"), "mix-sizes")
    return _planned(sized, staged(draw_plan(sized), "mix-plan")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("shards")).alias("taken"), "shards")

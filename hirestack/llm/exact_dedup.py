"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes. Equal blocks get one integer name; then each
pair of neighbouring names gets a name of its own, and so on, until every document has a single
name. Two documents share a name exactly if their texts are equal. Only the first step touches
text; each later one handles half as many integers as the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.common import lower_ascii, read_table, staged, text_or_empty
from hirestack.operators.evaluation import evaluate_once

BLOCK_BYTES = 4096


def _with_names(rows: DataFrame, values: DataFrame, keys: list[str], label: str) -> DataFrame:
    """``rows`` with the integer ``name`` of their ``keys``; ``values`` holds each key once.

    The names are stored before they are used, so both sides of the join are shuffled from
    storage and a value that a large share of all rows has can be split over several tasks.
    """
    names = staged(values.select(*keys, F.monotonically_increasing_id().alias("name")), label)
    return rows.join(names, keys)


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; of equal texts the row with the largest
    id stays. A null text counts as empty. A null id never wins against another id; rows that
    repeat an id and its text count towards ``group_size`` and share one verdict. An empty input
    gives an empty result. Further columns are ignored.
    """
    body = lower_ascii(text_or_empty(text_column)).cast("binary")
    bodies = evaluate_once(docs.select(F.col(id_column).alias("doc_id"), body.alias("body")))
    n_blocks = F.greatest(F.ceil(F.octet_length("body") / block_bytes), F.lit(1)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda i: F.substring(
        F.col("body"), i * block_bytes + 1, F.lit(block_bytes)))

    # Where each block stands, by two hashes; the blocks themselves travel once, to be named.
    listing = staged(
        bodies.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                      F.sha2("body", 256).alias("text_sha256"), n_blocks.alias("n_blocks"),
                      F.transform(blocks, lambda b: F.struct(
                          F.xxhash64(b).alias("h1"), F.xxhash64(F.lit(1), b).alias("h2")))
                      .alias("blocks")), "copies-listing")
    block = F.col("block")
    values = (bodies.select(F.explode(blocks).alias("block"))
              .groupBy(F.xxhash64(block).alias("h1"), F.xxhash64(F.lit(1), block).alias("h2"))
              .agg(F.min(block).alias("least"), F.max(block).alias("most"))
              .where(F.when(F.col("least") == F.col("most"), True).otherwise(
                  F.raise_error(F.lit("two different blocks have the same pair of hashes")))))
    placed = listing.select("row", "n_blocks", F.posexplode("blocks").alias("pos", "b")).select(
        "row", "n_blocks", "pos", "b.h1", "b.h2")
    named = _with_names(placed, values, ["h1", "h2"], "copies-blocks")

    levels = (listing.agg(F.max("n_blocks")).first()[0] or 1) - 1
    identities = []
    for level in range(levels.bit_length() + 1):
        identities.append(named.where("n_blocks = 1").select(
            "row", F.lit(level).alias("level"), "name"))
        if level == levels.bit_length():
            break
        half = F.col("pos") % 2
        pairs = staged(
            named.where("n_blocks > 1").groupBy("row", F.expr("pos div 2").alias("pos")).agg(
                F.max(F.when(half == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("right"),
                F.expr("(max(n_blocks) + 1) div 2").alias("n_blocks")), "copies-pairs")
        named = _with_names(pairs, pairs.select("left", "right").distinct(), ["left", "right"],
                            "copies-names")
    identity = identities[0]
    for more in identities[1:]:
        identity = identity.unionByName(more)

    members = listing.select("row", "doc_id", "text_sha256").join(identity, "row")
    copies = staged(members.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"), "copies-groups")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return members.join(copies, ["level", "name"], "left").select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is a copy of that of a row with a larger id.

    Rows with a null id stay only if no other row has their text.
    """
    dropped = (copy_groups(docs, id_column, text_column).where(~F.col("kept"))
               .select(F.col("doc_id").alias("__dropped"), F.col("text_sha256").alias("__digest")))
    digest = F.sha2(lower_ascii(text_or_empty(text_column)).cast("binary"), 256)
    same = F.col(id_column).eqNullSafe(F.col("__dropped")) & (digest == F.col("__digest"))
    return docs.join(dropped, same, "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return copy_groups(read_table(spark, tables_dir, "documents"))

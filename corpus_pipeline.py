"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes all that the one before kept, stored as Parquet, and returns the columns of the
documents; the last returns token pieces with their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirestack.llm import exact_dedup, mixing, packing, quality_rules, simhash
from hirestack.llm.common import read_table, staged


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_passing(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn, some of them twice, so that the sources meet their weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every token piece and its place in a training sequence."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)

"""What the corpus operators share: reading tables, staging results, text expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.session import new_work_path

# A word is a run of anything but a blank, tab, line feed, vertical tab, form feed or return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: later jobs, and tasks repeated after an executor is lost, read the stored
    rows instead of computing them again.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text_column: str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))

"""Table stores: named tables kept as Parquet below one root folder.

``ParquetTables`` reads tables laid out as ``<root>/<name>.parquet`` or ``<root>/<name>`` (a
single file or a folder of part files). ``TableStore`` adds the write side used by the load,
ingest and restore jobs: append without deduplication, create on first append, and replace all
rows while keeping the table's column names and types.

Writes to a ``TableStore`` are commits. Each writes its rows to folders of its own and then one
small file that names them; readers follow those files. So a commit over several tables shows
whole or not at all, a failed one leaves every table as it was, and writers of the same table
don't meet each other's rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from hirestack.sources import hadoop


def _condition(exc: AnalysisException) -> str | None:
    getter = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    return getter() if getter else None


class ParquetTables:
    """Read-only access to Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        for candidate in (f"{self.root}/{name}.parquet", f"{self.root}/{name}"):
            if hadoop.exists(self.spark, candidate):
                return candidate
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return any(hadoop.exists(self.spark, p)
                   for p in (f"{self.root}/{name}.parquet", f"{self.root}/{name}"))

    def read(self, name: str) -> DataFrame:
        """The table's rows; the reader resolves the path, so no separate existence check."""
        for candidate in (f"{self.root}/{name}.parquet", f"{self.root}/{name}"):
            try:
                return self.spark.read.parquet(candidate)
            except AnalysisException as exc:
                if _condition(exc) != "PATH_NOT_FOUND":
                    raise
        raise FileNotFoundError(f"table {name!r} is not stored below {self.root}")

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types, matched by name; a missing one is NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


class TableStore(ParquetTables):
    """A writable Parquet table store; read its tables through :meth:`read`.

    A commit's rows lie in ``<root>/<table>/rows-<run>`` and its record in ``<root>/_commits``: one
    line per folder that it adds to a table or drops from it. A table is all folders added and
    never dropped, in whatever order the records were written. No file is ever deleted;
    :meth:`unused` lists the folders that a table does not need any more.
    """

    LOG = "table_name string, commit string, folder string, added boolean"

    def _holdings(self, tables: list[str], commit: str | None = None) -> list[Row]:
        """The folders that hold ``tables`` now, and all that ``commit`` added.

        ``added`` is false for a folder without a record, written to the table by other means.
        """
        path, records = f"{self.root}/_commits", []
        if hadoop.exists(self.spark, path):
            wanted = F.col("table_name").isin(tables) | F.col("commit").eqNullSafe(F.lit(commit or ""))
            records = self.spark.read.schema(self.LOG).json(path).where(wanted).collect()
        dropped = {r["folder"] for r in records if not r["added"]}
        return [r for r in records if r["folder"] not in dropped] + [
            Row(table_name=table, commit=None, folder=folder, added=False)
            for table in {*tables} - {r["table_name"] for r in records}
            for folder in self._stored(table) if not folder.startswith(f"{table}/rows-")]

    def _stored(self, name: str) -> list[str]:
        return [f"{name}/{child}" for child in hadoop.children(self.spark, self.path(name))]

    def _read(self, folders: set[str]) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", "true").parquet(
            *[f"{self.root}/{folder}" for folder in sorted(folders)])

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return bool(self._holdings([name]))

    def read(self, name: str) -> DataFrame:
        folders = {r["folder"] for r in self._holdings([name])}
        if not folders:
            raise FileNotFoundError(f"table {name!r} is not stored below {self.root}")
        return self._read(folders)

    def unused(self, name: str) -> list[str]:
        """Folders of replaced rows and failed commits, and of those still being written."""
        return sorted({*self._stored(name)} - {r["folder"] for r in self._holdings([name])})

    def commit(self, append: dict[str, DataFrame] | None = None,
               replace: dict[str, DataFrame] | None = None, name: str | None = None) -> None:
        """Append rows to some tables and replace the rows of others, all at once.

        Rows take the columns and types of an existing table; an absent one is created. A commit
        takes the place of an earlier one of the same ``name``, which makes a repeated streaming
        batch or a repeated run harmless. Replacing drops the rows that the table holds when the
        commit starts; those that other jobs add meanwhile stay.
        """
        append, replace, run, lines = append or {}, replace or {}, uuid.uuid4().hex, []
        holdings = self._holdings([*append, *replace], name)
        for r in holdings:
            repeated = name is not None and r["commit"] == name
            if repeated or r["table_name"] in replace or not r["added"]:
                lines.append((r["table_name"], r["folder"], not repeated and r["table_name"] in append))
        for table, rows in [*append.items(), *replace.items()]:
            current = [r["folder"] for r in holdings if r["table_name"] == table]
            if current:
                rows = conform_to(rows, self._read({min(current)}).schema)
            self._write(rows, f"{table}/rows-{run}")
            lines.append((table, f"{table}/rows-{run}", True))
        hadoop.write_text(self.spark, f"{self.root}/_commits/{run}.json", "".join(
            json.dumps({"table_name": table, "commit": name, "folder": folder, "added": added}) + "\n"
            for table, folder, added in lines))

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("errorifexists").parquet(f"{self.root}/{folder}")

    def append(self, df: DataFrame, name: str, commit: str | None = None) -> None:
        """Append all rows of ``df``; no deduplication. Creates the table if absent."""
        self.commit(append={name: df}, name=commit)

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace all rows, keeping the table's columns and types."""
        self.commit(replace={name: df})

    def copy_from(self, source: DataFrame, name: str) -> None:
        """Store ``source`` as a new table ``name``; fails if that table already exists."""
        if self.exists(name):
            raise FileExistsError(f"table {name!r} is already stored below {self.root}")
        self.append(source, name)

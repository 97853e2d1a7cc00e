"""Tables in a relational database, reached through Spark's JDBC source.

``JdbcStore`` offers the same read / append / replace surface as ``TableStore``:

* reads are split into ``num_partitions`` parallel ranges of a numeric column (one connection
  per range), because Spark's default is a single partition for the whole table;
* a query can be pushed to the database as a subquery (``read_query``);
* appends and replaces are batched (``batchsize``) and cap their connections with
  ``num_partitions``; replace truncates the table instead of dropping it, so the database keeps
  its keys and indexes.

A replace must be given data that is stored elsewhere (a snapshot, a staged copy): a lazy read
of the same table would be emptied by the truncate before it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class JdbcStore:
    def __init__(self, spark: SparkSession, url: str, num_partitions: int,
                 properties: dict[str, str] | None = None,
                 fetchsize: int = 10_000, batchsize: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.fetchsize = fetchsize
        self.batchsize = batchsize
        self.num_partitions = num_partitions

    def _reader(self):
        return (self.spark.read.format("jdbc").option("url", self.url)
                .option("fetchsize", self.fetchsize).options(**self.properties))

    def bounds_query(self, table: str, column: str) -> str:
        """The subquery for a column's bounds, quoted the way the address's database does."""
        dialect = self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        name = dialect.quoteIdentifier(column)
        return f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) bounds"

    def key_bounds(self, table: str, column: str) -> tuple[int, int] | None:
        """(min, max) of ``column``, computed by the database; None for an empty table."""
        row = self._reader().option("dbtable", self.bounds_query(table, column)).load().first()
        if row is None or row["lo"] is None:
            return None
        return int(row["lo"]), int(row["hi"])

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """The whole table; with ``partition_column``, read in parallel key ranges.

        The ranges only decide how rows are split between tasks: rows outside the bounds and
        rows with a NULL key are still read (by the first and last range), exactly once.
        """
        reader = self._reader().option("dbtable", table)
        if partition_column:
            bounds = self.key_bounds(table, partition_column)
            if bounds is not None and bounds[1] > bounds[0]:
                reader = (reader.option("partitionColumn", partition_column)
                          .option("lowerBound", bounds[0]).option("upperBound", bounds[1] + 1)
                          .option("numPartitions", self.num_partitions))
        return reader.load()

    def read_query(self, sql: str) -> DataFrame:
        """Rows of a query that the database evaluates (joins and filters pushed to it)."""
        return self._reader().option("query", sql).load()

    def exists(self, table: str) -> bool:
        try:
            self._reader().option("query", f"SELECT * FROM {table} WHERE 1 = 0").load()
            return True
        except Exception:
            return False

    def schema(self, table: str):
        return self._reader().option("query", f"SELECT * FROM {table} WHERE 1 = 0").load().schema

    def _writer(self, df: DataFrame, table: str):
        return (df.write.format("jdbc").option("url", self.url).option("dbtable", table)
                .option("batchsize", self.batchsize).option("numPartitions", self.num_partitions)
                .options(**self.properties))

    def append(self, df: DataFrame, table: str) -> None:
        """Append all rows; creates the table if absent. Each partition commits on its own."""
        if self.exists(table):
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema(table).fields])
        self._writer(df, table).mode("append").save()

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace all rows, keeping the table's definition (truncate, then insert)."""
        if self.exists(table):
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema(table).fields])
        self._writer(df, table).option("truncate", "true").mode("overwrite").save()

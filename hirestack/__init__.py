"""hirestack: load, validate, protect and report on a relational HR hiring store with Spark.

The package is a library of DataFrame -> DataFrame functions with I/O at the edges:

* ``sources``    reading and writing tables, CSV extracts, JSON record batches and Avro snapshots
* ``functions``  column expressions (calendar, strict parsers, labels, snapshot ids)
* ``operators``  reusable relational steps (dimension joins, group counts, windows, quality checks)
* ``plans``      end-to-end jobs: reports, CSV load, ingest, snapshots, data-quality checks
* ``streaming``  the same jobs driven by Structured Streaming

Importing the package has no side effects; the caller owns the SparkSession.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""WARC archives without repeated payloads.

Headers are shuffled by payload digest. The first page with a payload keeps it in a response
record; the others become revisit records, which refer to it and store only HTTP headers.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.common import read_table, staged
from hirestack.session import new_work_path

MIN_REVISIT_BYTES = 100   # smaller payloads are stored again rather than referred to
FILE_RECORDS = 10_000
END = "\r\n"
ID_PREFIX = "urn:page:"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to, refers_uri) for each page whose payload an earlier page has.

    ``pages`` has page_id, url and payload. The page with the smallest id holds the response.
    """
    headers = pages.select("page_id", "url", F.sha2(F.col("payload").cast("binary"), 256).alias("digest")
                           ).where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    first = staged(headers.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.min_by("url", "page_id").alias("refers_uri"),
        F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"), "warc-originals")
    return headers.join(first, "digest").where("page_id <> refers_to").select(
        "page_id", "refers_to", "refers_uri")


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(END))


def _record(date: str) -> Column:
    """The text of a record without the blank lines that end it."""
    uri = lambda c: F.regexp_replace(F.coalesce(F.col(c), F.lit("about:blank")), r"[\x00-\x20\x7F]", "")
    name = lambda c: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    _header("Content-Length", F.octet_length("payload").cast("string")), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    return F.concat(
        F.lit(f"WARC/1.1{END}"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name("page_id")), _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", uri("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2(F.col("payload").cast("binary"), 256))),
        F.when(revisit, F.concat(
            _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            _header("WARC-Refers-To", name("refers_to")),
            _header("WARC-Refers-To-Target-URI", uri("refers_uri")))).otherwise(""),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)


def _stream(record: bytes) -> bytes:
    """``record`` as a gzip stream without the zero at its end, which the file's writer puts back.

    A stream ends in the top byte of the record's size. Where that is not zero, for records of
    16 MB and more, an empty stream follows, which does end in zero.
    """
    stream = gzip.compress(record, 6, mtime=0)
    return (stream + gzip.compress(b"", mtime=0) if stream[-1] else stream)[:-1]


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for record in batch["record"]:
            stream = _stream(record.as_buffer().to_pybytes() + 2 * END.encode())
            yield pa.RecordBatch.from_arrays([pa.array([stream], pa.binary())], ["stream"])


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as WARC files into the new folder ``path``.

    Each record is a gzip stream of its own, so that readers can start at any of them.
    A null page text is an empty payload, a null address becomes about:blank. A null id is kept
    as an empty one and its page is always a response. Of rows that repeat the smallest id of a
    payload each is a response. Further columns are ignored; no pages make no records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    resolved = pages.join(resolve_revisits(pages).dropDuplicates(["page_id"]), "page_id", "left")
    streams = resolved.select(_record(date).alias("record")).mapInArrow(_compressed, "stream binary")
    (streams.select(F.col("stream").cast("string").alias("value")).write.option("lineSep", "\0")
     .option("compression", "none").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (in lower case) and block of each record of an archive, read in order."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        fields = {}
        while (line := archive.readline().strip()):
            key, _, value = line.partition(b":")
            fields[key.decode().lower()] = value.strip().decode()
        yield fields, archive.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files below ``path``, with size and digest of the payload.

    The payload of a revisit is described by its headers, that of a response is measured.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

    def page(name: str | None) -> int | None:
        number = (name or "").strip("<>").removeprefix(ID_PREFIX)
        return int(number) if number else None

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if fields["warc-type"] == "revisit":
                        size = int(http.lower().rpartition(b"content-length:")[2])
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    rows.append((page(fields["warc-record-id"]), size, digest, fields["warc-type"],
                                 page(fields.get("warc-refers-to")), fields["warc-target-uri"]))
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(describe, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages without repeated payloads, then list what the archives hold."""
    path = new_work_path(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path)

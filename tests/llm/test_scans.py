"""Personal data, secrets and web archives. All of the data found here is made up."""

import glob
import gzip
import re
import zlib

from pyspark.sql import Observation
from pyspark.sql import functions as F

from hirestack.llm import personal_data, secret_scan, warc
from tests.llm.conftest import documents

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def accepted(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return (True, kind == 1 and all(int(p) < 256 for p in text.split(".")),
            12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 9 <= len(digits) <= 15)[kind]


def test_strict_spans_match_the_plain_patterns():
    for text in ["a@b.co+x@d.ef, @@ x@y x@y.z.", "a@b@c.de", "1.2.3.4.5 256.1.1.1 01.002.3.4", "é 4111 1111 1111 1111-",
                 "4111-1111-1111-1112 1", "+1 (555) 010-9999) +12 +123456789 +1234567890123456", "1.2.3.4@x.yz", ""]:
        expected = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(PLAIN)
                          for m in re.finditer(pattern, text) if accepted(kind, m[0]))
        assert personal_data.strict_spans(text) == expected


def test_trees_add_what_looks_like_a_strict_span(spark, odd, nothing):
    rows = [(i, f"call phone +1 (555) 010-{1000 + i} now" if i % 2 else f"build {10000 + i} done", None) for i in range(400)]
    rows += [(1000, "call phone (1) (555) 010-1234 now", None)]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert all(set(r["strict"]) <= set(r["spans"]) for r in found.values())
    assert all(not found[i]["spans"] for i in range(0, 400, 2))
    assert personal_data.find_personal_data(odd).where(F.size("spans") > 0).count() == 0
    assert personal_data.find_personal_data(nothing).count() == 0


def test_trees_add_personal_data_outside_the_strict_patterns(spark):
    private = ["(555) 010-4477", "2001:db8:85a3::8a2e:370:7334", "00:1B:44:11:3A:B7", "peter.miller (AT) provider (DOT) com"]
    harmless = ["20231", "2021-03-04 12:30:45", "4465758382889438", "a::b::c"]
    rows = [(i, f"some words {value} and more", None) for i, value in enumerate(private + harmless)]
    found = personal_data.find_personal_data(documents(spark, rows)).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found} == {
        i: [(11, 4, 11 + len(value))] if value in private else [] for i, value in enumerate(private + harmless)}
    assert not any(r["strict"] for r in found)


def test_counts_tell_the_kinds_apart(spark, scratch):
    rows = [(1, "a@b.co, c@d.ef and g@h.ij, 10.0.0.1 or 10.0.0.2, +1 555 010 9999", None), (2, "4111 1111 1111 1111", None),
            (3, None, None)]  # made up for the test
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = personal_data.document_personal_data(spark, scratch)
    assert {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in found.collect()} == {
        1: (3, 2, 0, 1), 2: (0, 0, 1, 0), 3: (0, 0, 0, 0)}


def test_redaction():
    assert personal_data.redact("to a@b.co now", [(3, 0, 9)]) == "to [email] now"


def test_values_of_long_names_are_candidates(spark):
    name = "token_of_" + "a_very_long_" * 20 + "setting"
    docs = documents(spark, [(1, f"{name} = 'ab!c'", None), (2, f"my.{name}: \"x y\"", None), (3, "token" * 40_000, None)])
    found = {(r["doc_id"], r["value"]) for r in secret_scan.candidates(docs).collect() if len(r["value"]) < 16}
    assert found == {(1, "ab!c"), (2, "x y")}


def test_forest_drops_false_findings(spark, odd, nothing):
    hexes = [f"{i * 2654435761 % 2 ** 32:08x}" * 5 for i in range(1, 301)]
    rows = [(i, f'token = "{x}"' if i % 2 else f"commit {x}", None) for i, x in enumerate(hexes)]
    findings = secret_scan.candidates(documents(spark, rows)).withColumn("secret", F.col("doc_id") % 2)
    model = secret_scan.train(findings.where("doc_id < 200"))
    found = secret_scan.scan(documents(spark, rows[200:]), model, path_column="source").collect()
    assert len(found) == 100 and all(r["is_secret"] == bool(r["doc_id"] % 2) for r in found)
    assert secret_scan.scan(odd, model).count() == 0 and secret_scan.scan(nothing, model).count() == 0


def test_forest_works_in_a_session_that_has_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    rows = [(i, f"token = {'ab1!' * (1 + i % 2 * 9)}", None) for i in range(40)]  # made up for the test
    findings = secret_scan.candidates(documents(spark, rows)).withColumn("secret", F.col("doc_id") % 2)
    found = secret_scan.scan(documents(spark, rows), secret_scan.train(findings)).collect()
    assert seen.get == {"n": 3} and len(found) == 40


def test_given_values_are_proposed_whatever_their_length_and_characters(spark):
    texts = {"a password: hunter2, then": [(2, "hunter2")], "pwd=p!ss#w@rd&x&y": [(0, "p!ss#w@rd&x&y")],
             'token = "AbcDefGhiJklMnoPqrSt" b': [(2, "AbcDefGhiJklMnoPqrSt")], "AbcDefGhiJklMnoPqrSt": [(0, "AbcDefGhiJklMnoPqrSt")],
             "to db://me:s3c!et@host/x": [(1, "s3c!et")], "Server=a;Password=b!c;Secret=d;Port=1": [(0, "b!c"), (0, "d")],
             """{"secret": "two words", 'api_key':'k'} x""": [(1, "two words"), (3, "k")],
             "Authorization: Basic dTpw": [(2, "dTpw")], "plain words only": []}
    found = secret_scan.candidates(documents(spark, [(i, text, None) for i, text in enumerate(texts)])).collect()
    assert {text: sorted((r["word_no"], r["value"]) for r in found if r["doc_id"] == i)
            for i, text in enumerate(texts)} == texts


def test_archives_give_back_what_was_written(spark, scratch):
    tricky = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n" * 9
    rows = [(3, "http://a/", "x" * 200), (2, "http://b/ c", "x" * 200), (9, None, None), (5, "d", "y" * 99),
            (6, "e", "y" * 99), (8, "f", tricky), (7, "g", tricky), (None, "h", "x" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("x"))
    warc.write_archives(pages, f"{scratch}/warc")
    found = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        2: ("response", None), 3: ("revisit", 2), 7: ("response", None), 8: ("revisit", 7), 5: ("response", None),
        6: ("response", None), 9: ("response", None), None: ("response", None)}
    assert all(found[i]["payload_bytes"] == len((html or "").encode()) for i, _, html in rows)
    starts = []
    for file in glob.glob(f"{scratch}/warc/part-*"):
        with open(file, "rb") as archive:
            rest = archive.read()
        while rest:
            stream = zlib.decompressobj(wbits=31)
            starts.append(stream.decompress(rest)[:8])
            rest = stream.unused_data
    assert starts == [b"WARC/1.1"] * len(rows)
    warc.write_archives(pages.limit(0), f"{scratch}/empty")
    assert warc.read_archives(spark, f"{scratch}/empty").count() == 0


def test_very_large_records_end_in_the_separator():
    for size in (0, 10, (1 << 24) - 1, 1 << 24):
        record = bytes(size)
        assert gzip.decompress(warc._stream(record) + b"\0") == record

"""Labelled findings for training the secret scan, made up from the words of documents.

Words of some documents are put next to values derived from their ids: keys, tokens and passwords,
and look-alikes such as checksums, versions and numbers. None of them is a real credential. Train on
findings of your own where you have them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm import secret_scan
from hirestack.llm.common import read_table, staged

LABELLED_DOCS = 2000

SECRETS = ["token = \"{hex40}\"", "api_key={base64}", "password: {mixed}", "secret {hex64}",
           "Authorization: Bearer {base64}", "access_key = {mixed}", "TOKEN = \"{HEX40}\"",
           "password: {short}", "pwd={marked}", "passwd = '{marked}'", "secret: {short}", "token = \"{letters}\"",
           "auth_token: {letters}", "db://app:{marked}@host/main", "Server=db;Password={marked};Database=main",
           "password = \"{word} {short} {word}\"", "db://{word}:{short}@host"]
HARMLESS = ["commit {hex40}", "sha256 {hex64}", "{words}{number}", "{long_number}", "order {long_number}",
            "checksum: {hex40}", "/{words}/{number}/index.html", "uuid {uuid}", "{number}-{words}-{words}",
            "{words}{words}", "author: {word}", "password: {word}", "tokens: {number}", "token = {word}", "secret \"{word}\"",
            "private: {word}", "password = ${{word}}", "api_key: <{word}>", "password=null", "auth: true",
            "http://auth.host:{number}/{word}", "secret: {word}, {word}"]


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Candidates with ``secret`` 1 or 0."""
    # Only ids are sorted, so no text travels; they are few enough to broadcast.
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCS)
    rows = docs.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.slice(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w.rlike(r"^\p{L}{2,15}$")), 1, 8)
        .alias("w")).where("size(w) = 8")
    kinds = F.explode(F.array(*[F.struct(F.lit(t).alias("form"), F.lit(label).alias("secret"))
                                for forms, label in ((SECRETS, 1), (HARMLESS, 0)) for t in forms]))
    rows = rows.select("doc_id", "w", kinds.alias("k"))
    hex64 = F.sha2(F.concat_ws(":", "doc_id", "k.form").cast("binary"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(hex64)), "=+$", "")
    number = F.regexp_replace(hex64, "[a-f]", "")
    values = {
        "{hex40}": F.substring(hex64, 1, 40), "{HEX40}": F.upper(F.substring(hex64, 1, 40)), "{hex64}": hex64,
        "{base64}": base64, "{mixed}": F.substring(base64, 1, 24), "{long_number}": F.substring(number, 1, 16),
        "{number}": F.substring(number, 1, 4), "{words}": F.regexp_replace(F.array_join(F.slice("w", 1, 3), ""), r"\W", ""),
        "{word}": F.get("w", F.lit(0)), "{short}": F.substring(base64, 1, 9),
        "{letters}": F.substring(F.regexp_replace(base64, "[^A-Za-z]", ""), 1, 24),
        "{marked}": F.concat(F.substring(base64, 1, 4), F.lit("!"), F.substring(base64, 5, 5), F.lit("#"), F.substring(base64, 10, 3)),
        "{uuid}": F.concat_ws("-", F.substring(hex64, 1, 8), F.substring(hex64, 9, 4), F.substring(hex64, 13, 4),
                              F.substring(hex64, 17, 4), F.substring(hex64, 21, 12)),
    }
    made = F.col("k.form")
    for name, value in values.items():
        made = F.replace(made, F.lit(name), value)
    # Of ten secrets two lie in tests or examples, of ten look-alikes six.
    harmless_path = F.pmod(F.xxhash64("doc_id", "k.form"), F.lit(10)) < F.when(F.col("k.secret") == 1, 2).otherwise(6)
    texts = rows.select(F.concat_ws("|", "doc_id", "k.secret").alias("doc_id"),
                        F.when(harmless_path, "tests/fixtures/a.txt").otherwise("src/settings.py").alias("path"),
                        F.concat_ws(" ", F.array_join(F.slice("w", 4, 2), " "), made, F.get("w", F.lit(6))).alias("text"))
    return secret_scan.candidates(texts, path_column="path").withColumn("secret", F.substring_index("doc_id", "|", -1).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and score of every secret-like value of the documents.

    The values themselves are left out, and so is anything they could be guessed from.
    """
    docs = read_table(spark, tables_dir, "documents")
    findings = staged(labelled_findings(docs), "secret-findings")  # training reads them several times
    found = secret_scan.scan(docs, secret_scan.train(findings), path_column="source")
    return found.select("doc_id", "word_no", "score", "is_secret")

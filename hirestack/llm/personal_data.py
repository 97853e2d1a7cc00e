"""Finding personal data: strict patterns, and boosted trees over looser candidates.

Patterns with a check of their own (e-mail and IP addresses, card and phone numbers) always
count. Generators with high recall propose further spans outside these, which may overlap.
Gradient-boosted trees rate them by their format and the words before them, and those above a
calibrated threshold are added. The trees learn from made-up examples of personal data that the
strict patterns miss.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.llm.common import read_table, staged, text_or_empty
from hirestack.llm.personal_examples import personal_examples

KINDS = ("email", "ip", "card", "phone", "likely")  # the last: spans that the trees add
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = (
    re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){4,}+"),                       # long numbers
    re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}"),    # IPv6, MAC
    re.compile(r"(?<![\w.+-])[\w.+-]++\x20?[(\[]at[)\]]\x20?[\w-]++"             # name (at) host (dot) com
               r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\w-]++)*+", re.IGNORECASE),
)
DATE = re.compile(r"(?:19|20)[0-9]{2}([-/.])[01]?[0-9]\1[0-3]?[0-9](?![0-9])|"
                  r"[0-3]?[0-9]([-/.])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])")
SPELLED_AT = re.compile(r"[(\[]at[)\]]", re.IGNORECASE)
HINTS = re.compile(r"phone|tel|call|mobile|fax|card|visa|account|iban|mail|write to|"
                   r"contact|address|\bip\b|host|ssn|social sec", re.IGNORECASE)
CONTEXT_CHARS = 30
MIN_PRECISION = 0.95


def passes_luhn(digits: str) -> bool:
    """Whether the number's last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all that a strict pattern finds and its check accepts, in order."""
    spans = []
    at, free = text.find("@"), 0
    while at >= 0:  # from each @ outwards, so that long runs of letters are read once
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def describe(text: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate, as the trees see it."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start]
    numbers = re.findall("[0-9]+", span)
    groups = [len(g) for g in numbers] or [0]
    digits = sum(groups)
    hint = [m.end() for m in HINTS.finditer(before)]
    return [float(x) for x in (
        len(span), digits, len(groups), max(groups), min(groups), groups[0], groups[-1],
        span[0] == "+", span.count("("), span.count("."), span.count("-"), span.count(" "), span.count(":"),
        span.count("/"), "::" in span, "." in span.lower().partition("at")[2] or "dot" in span.lower(),
        sum(12 <= len(n) <= 19 and passes_luhn(n) for n in numbers) / len(groups), span[0] == "0",
        bool(DATE.match(span)), numbers != [] and 1900 <= int(numbers[-1][:5]) < 2100,
        sum(map(str.isalpha, span)), before[-1:].isalnum(), text[end:end + 1].isalnum(),
        len(before) - hint[-1] if hint else 2 * CONTEXT_CHARS)]


def candidates(text: str, strict: list[tuple[int, int, int]]) -> list[dict]:
    """What the loose generators propose outside the strict spans."""
    rest, at = [], 0
    for start, _, end in strict:  # blanked out, so that places stay the same
        if end > at:
            rest += [text[at:start], "\0" * (end - max(start, at))]
            at = end
    rest = "".join(rest) + text[at:]
    patterns = [LOOSE[0]] + [LOOSE[1]] * (rest.count(":") > 1) + [LOOSE[2]] * bool(SPELLED_AT.search(rest))
    return [{"start": match.start(), "end": match.end(), "features": describe(text, *match.span())}
            for pattern in patterns for match in pattern.finditer(rest)]


def _spans(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row: doc_id, its strict spans and the loose candidates."""
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.IntegerType()),
                                     T.StructField("end", T.LongType())]))
    loose = T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType()))]))
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType),
                           T.StructField("strict", span), T.StructField("loose", loose)])
    types = [pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])),
             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                 ("features", pa.list_(pa.float64()))]))]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, loose = [], []
            for value in batch["text"]:
                text = value.as_py()
                spans = strict_spans(text)
                strict.append([{"start": a, "kind": kind, "end": b} for a, kind, b in spans])
                loose.append(candidates(text, spans))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(strict, types[0]), pa.array(loose, types[1])], schema.names)

    return docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
                       ).mapInArrow(find, schema)


def _likely(proposed: DataFrame) -> DataFrame:
    """Candidates that the trees take for personal data.

    A quarter of the examples is kept apart to find the lowest score from which nearly all are
    personal data.
    """
    rows = [(c["features"], float(private), n % 4 == 0) for n, (text, private) in enumerate(personal_examples())
            for c in candidates(text, strict_spans(text))]
    vector = array_to_vector("features").alias("vector")
    examples = proposed.sparkSession.createDataFrame(
        rows, "features array<double>, private double, apart boolean").coalesce(1).select(vector, "private", "apart")
    model = GBTClassifier(featuresCol="vector", labelCol="private", maxIter=20, maxDepth=4, stepSize=0.3, seed=1).fit(
        examples.where("not apart"))
    rating = vector_to_array("probability")[1]
    tested = sorted(((r["rating"], r["private"]) for r in model.transform(examples.where("apart")).select(
        rating.alias("rating"), "private").collect()), reverse=True)
    threshold, right = 1.0, 0.0
    for n, (score, private) in enumerate(tested, 1):
        right += private
        if right >= MIN_PRECISION * n and (n == len(tested) or tested[n][0] < score):
            threshold = score
    return model.transform(proposed.select("*", vector)).where(rating >= threshold)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, strict, spans) per row: arrays of (start, kind, end) in code points, in order.

    ``kind`` numbers ``KINDS``; ``spans`` adds to the strict ones what the trees find. Null and
    empty texts have no spans; repeated rows and null ids are searched like any other, and an
    empty input gives an empty result. Further columns are ignored.
    """
    found = staged(_spans(docs, id_column, text_column).withColumn("row", F.monotonically_increasing_id()), "pii")
    likely = _likely(found.select("row", F.inline("loose")))
    added = likely.groupBy("row").agg(F.collect_set(F.struct(
        "start", F.lit(KINDS.index("likely")).alias("kind"), "end")).alias("added"))
    return found.join(added, "row", "left").select(
        "doc_id", "strict", F.when(F.col("added").isNull(), F.col("strict")).otherwise(
            F.sort_array(F.concat("strict", "added"))).alias("spans"))


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping ones by the first's."""
    parts, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where each piece stands."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:4])]
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed("strict").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))

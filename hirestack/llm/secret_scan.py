"""Scanning texts for secrets, with a random forest that removes false findings.

Candidates are all long words, the values given to names like "password" or "token", whatever
their length and characters, and passwords in URLs. The forest judges them by their length, the changes
between sorts of characters in it, how much of it a dictionary covers, the path it was found in
and the words next to it. It is trained on findings that are labelled as secret or not.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestack.llm.common import BLANKS, text_or_empty
from hirestack.operators.evaluation import evaluate_once

MIN_CHARS = 16
TREES = 40
DEPTH = 8
SECRET_NAMES = "token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer"
SECRET_WORDS = f"(?i){SECRET_NAMES}"
HARMLESS_WORDS = r"(?i)sha\d|md5|commit|checksum|digest|revision|uuid|guid|etag|integrity|build|order|invoice"
PLACEHOLDERS = r"(?i)^(null|none|true|false|required|string|changeme|[<$%{\[(].*|[x*.]+)$"
HARMLESS_PATHS = r"(?i)test|example|fixture|sample|docs?/|lock$"
# Parts of identifiers and file names that random strings hardly ever hold.
DICTIONARY = (r"(?i)version|release|config|index|image|static|assets|public|default|example|sample|test|page|"
              r"user|file|data|http|www|com|html|json|the|and|tion|ing|ment|ent|ver|sch|que|ado")
VALUE = r"[A-Za-z0-9+/=_\-]{16,}"
# A name and its value: in quotes, or up to a blank or the next setting, without closing marks.
GIVEN = (rf"(?i)((?<![\w.\-])(?>[\w.\-]*?(?:{SECRET_NAMES}))[\w.\-]*+[\"'\])]?+"
         r"(?:\s*+[=:]++>?\s*+(?:(?:bearer|basic|digest|token)\s++)?+[\"']?|\s++[\"'](?=\S)))"
         r"((?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|\S+?(?=[;&,]\w{1,64}+=|[,;.)\]}>\"']{0,3}(?:\s|$)))"
         r"|(://[^\s:/@]*+:)([^\s/]+)(?=@)")
OPEN, CLOSE = "\ufdd0", "\ufdd1"  # put around such values; no character has these codes


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               path_column: str | None = None) -> DataFrame:
    """(doc_id, word_no, path, value, before, after) for each long word part and each given value."""
    path = F.col(path_column).cast("string") if path_column else F.lit(None).cast("string")
    text = F.replace(F.replace(text_or_empty(text_column), F.lit(OPEN), F.lit("")), F.lit(CLOSE), F.lit(""))
    marked = evaluate_once(docs.select(F.col(id_column).alias("doc_id"), path.alias("path"), F.regexp_replace(
        text, GIVEN, f"$1$3{OPEN}$2$4{CLOSE}").alias("text")))
    words = evaluate_once(marked.select(
        "doc_id", "path", F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.regexp_extract_all("text", F.lit(f"{OPEN}([^{CLOSE}]*){CLOSE}"), F.lit(1)).alias("given")))
    word = lambda i: F.get("words", i)
    numbers = lambda chosen: F.filter(F.transform("words", lambda w, i: F.when(chosen(w), i)), lambda i: i.isNotNull())
    item = lambda i, value, head: F.struct(i.alias("word_no"), value.alias("value"), head.alias("head"))
    # A value may begin in the middle of a word, and a word may hold several.
    starts = F.flatten(F.transform(numbers(lambda w: F.contains(w, F.lit(OPEN))), lambda i: F.transform(
        F.sequence(F.lit(1), F.regexp_count(word(i), F.lit(OPEN))),
        lambda n: F.struct(i.alias("word_no"), F.substring_index(word(i), OPEN, 1).alias("head")))))
    given = F.when(F.size("given") > 0, F.zip_with(
        starts, "given", lambda s, value: item(s["word_no"], value, s["head"]))).otherwise(F.array())
    others = lambda w: F.regexp_replace(w, f"{OPEN}[^{CLOSE}]*{CLOSE}?|^[^{OPEN}]*{CLOSE}", " ")
    long_words = F.flatten(F.transform(numbers(lambda w: F.length(w) >= MIN_CHARS), lambda i: F.transform(
        F.regexp_extract_all(others(word(i)), F.lit(VALUE), F.lit(0)),
        lambda value: item(i, value, F.substring_index(word(i), "=", 1)))))
    found = words.select("doc_id", "path", "words", F.explode(F.concat(given, long_words)).alias("c"))
    number = F.col("c.word_no")
    return evaluate_once(found.select(
        "doc_id", number.alias("word_no"), "path", "c.value",
        F.translate(F.concat_ws(" ", word(number - 3), word(number - 2), word(number - 1), "c.head"),
                    OPEN + CLOSE, "").alias("before"),
        F.translate(word(number + 1), OPEN + CLOSE, "").alias("after")))


def _features() -> Column:
    value, before = F.col("value"), F.coalesce("before", F.lit(""))
    size = F.length(value)
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    return array_to_vector(F.array(*[f.cast("double") for f in (
        size, count("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") / size, count("[0-9]") / size, count("[A-Z]") / size,
        value.rlike("^[0-9a-fA-F]+$"), value.rlike("^[0-9]+$"), count("[-_/]") / size,
        F.size(F.array_distinct(F.split(value, ""))) / size,
        1 - F.length(F.regexp_replace(value, DICTIONARY, "")) / size,
        count("[^A-Za-z0-9]") / size, count("(?i)[aeiou]") / size, count(r"\s") / size, value.rlike(PLACEHOLDERS),
        before.rlike("[=:\"'\\s]$"), before.rlike("://[^/]*:$"), before.rlike(SECRET_WORDS), before.rlike(HARMLESS_WORDS), before.rlike("[=:]"),
        F.coalesce("after", F.lit("")).rlike("^[=:]"),
        F.coalesce(F.col("path").rlike(HARMLESS_PATHS), F.lit(False)))]))


def train(findings: DataFrame, seed: int = 1) -> RandomForestClassificationModel:
    """A forest from candidates with a column ``secret`` (0 or 1); both must occur."""
    rows = findings.select(_features().alias("features"), F.col("secret").cast("double").alias("secret"))
    return RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=TREES, maxDepth=DEPTH,
                                  seed=seed).fit(rows.where("secret is not null")).copy()  # without the summary, which tasks can't always take


def scan(docs: DataFrame, model: RandomForestClassificationModel, id_column: str = "doc_id",
         text_column: str = "text", path_column: str | None = None) -> DataFrame:
    """Every candidate with its verdict: doc_id, word_no, value, score, is_secret.

    ``word_no`` counts the words of the text from 0. Null and empty texts have no candidates;
    repeated rows and null ids are scanned like any other, and an empty input gives an empty
    result. A null path tells nothing. Further columns are ignored.
    """
    rated = model.transform(candidates(docs, id_column, text_column, path_column)
                            .withColumn("features", _features()))
    score = vector_to_array("probability")[1]
    return rated.select("doc_id", "word_no", "value", score.alias("score"), (score >= 0.5).alias("is_secret"))

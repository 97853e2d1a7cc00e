"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured and one bit per
failed rule, so a policy (a versioned set of rules) is a bit mask, a new policy needs no second
look at the texts, and the effect of leaving a rule out is a count over bit patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.common import BLANKS, WORD, read_table, text_or_empty
from hirestack.operators.evaluation import evaluate_once

WINDOW_WORDS = 8

# Rule name -> condition under which a document fails it, on the ledger's measurements.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "upper_case": "100 * n_upper > 40 * word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars - n_unspaced > 15 * n_words",
}
BASE_RULES = ("few_words", "repeated_windows")
POLICIES = {
    "base-1": BASE_RULES,
    "web-1": BASE_RULES + ("symbols", "repeated_lines", "upper_case", "word_length"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_unspaced")
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no blanks between words.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``: bit i stands for the i-th entry of ``RULES``."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """From each word's hash, that of the eight words from there on (fewer at the end).

    Hashes of one, two and four words are joined in pairs.
    """
    def joined(hashes: Column, apart: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))

    return _let(words, lambda one: _let(joined(one, 1), lambda two: _let(
        joined(two, 2), lambda four: joined(four, 4))))


def _covered_words(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more."""
    def spans(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, i: (F.get(ordered, i - 1)["h"] == w["h"])
                         | (F.get(ordered, i + 1)["h"] == w["h"]))
        return _let(F.sort_array(F.transform(again, lambda w: w["at"])), spans)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    # Most texts repeat no window; telling so from the distinct hashes is much cheaper.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        _let(ordered, repeated))


def rule_ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``doc`` (all columns of the input row), the measurements, and ``rule_bits``.

    A null or empty text has no words, so it fails ``few_words``. Rows are judged one by one:
    repeated rows get equal ledgers, and an empty input gives an empty ledger.
    """
    text = F.col("text")
    words = evaluate_once(evaluate_once(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                    text_or_empty(text_column).alias("text"))
        .select("doc", "text", F.array_remove(F.split(text, BLANKS), "").alias("words"),
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines")))
        .withColumn("word_hashes", F.transform("words", lambda word: F.xxhash64(word))))
    windows = F.slice(_window_hashes(F.col("word_hashes")), F.lit(1),
                      F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0)))
    measured = evaluate_once(words.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.when(F.length("text") == F.octet_length("text"), 0).otherwise(
            F.regexp_count("text", F.lit(UNSPACED))).cast("long").alias("n_unspaced"),
        windows.alias("windows")))
    counted = evaluate_once(measured.withColumn(
        "n_repeat_words", _covered_words(F.col("windows")).cast("long")).drop("windows"))
    bits = [F.when(F.expr(failed), F.lit(mask((rule,)))).otherwise(F.lit(0))
            for rule, failed in RULES.items()]
    rule_bits = bits[0]
    for bit in bits[1:]:
        rule_bits = rule_bits.bitwiseOR(bit)
    return counted.select("doc", *MEASURES, rule_bits.alias("rule_bits"))


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("rule_bits").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger is first reduced to a count per bit pattern (at most 2 to the number of rules).
    """
    own = F.col("rule_bits").bitwiseAND(F.lit(mask(POLICIES[policy])))
    patterns = ledger.groupBy(own.alias("bits")).agg(F.count(F.lit(1)).alias("docs"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit"))
                                for rule in POLICIES[policy]]))
    bit = F.col("r.bit")
    return patterns.select("bits", "docs", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("docs")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == bit, F.col("docs")).otherwise(0)).alias("failed_only_this"))


def keep_passing(docs: DataFrame, policy: str = "web-1", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their own columns.

    Null and empty texts never pass. Repeated rows pass or fail alike, and an empty input gives an
    empty result.
    """
    return rule_ledger(docs, text_column).where(~fails(policy)).select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the web policy."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc.doc_id", *MEASURES, "rule_bits", fails("base-1").alias("base_failed"),
                         (~fails("web-1")).alias("kept"))


def rule_ablations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rule of the web policy, how many documents fail it and how many only it rejects."""
    return ablations(rule_ledger(read_table(spark, tables_dir, "documents").select("text")), "web-1")

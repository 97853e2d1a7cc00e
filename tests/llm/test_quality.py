"""Quality rules against plain counts, and the classifier on texts it has not seen."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hirestack.llm import quality_classifier, quality_rules
from tests.llm.conftest import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_ledger_matches_plain_counts(spark, odd, nothing):
    texts = ["a b c d e f g h " * 3, "one two\none two\n\n x", "a b c d e f g h i a b c d e f g h", "#* <b> x\x1fy"]
    docs = odd.unionByName(documents(spark, [(100 + i, t, None) for i, t in enumerate(texts)]))
    for row in quality_rules.rule_ledger(docs).collect():
        assert tuple(row[m] for m in quality_rules.MEASURES[:5]) == counts(row["doc"]["text"])
    assert quality_rules.keep_passing(nothing).columns == odd.columns


def test_text_without_spaces_is_not_too_long_for_its_words(spark):
    chinese = "\n".join("今天的天气非常好我们一起去公园散步吧" + chr(0x4E00 + i) for i in range(25))
    docs = documents(spark, [(1, chinese, None), (2, "\n".join("abcdefghijklmnopqrst" + chr(97 + i) for i in range(25)), None)])
    assert [r["doc_id"] for r in quality_rules.keep_passing(docs).collect()] == [1]


def test_ablation_counts_what_one_rule_alone_rejects(spark):
    few, symbols = (quality_rules.mask((rule,)) for rule in ("few_words", "symbols"))
    ledger = spark.createDataFrame([(0,), (few,), (few | symbols,), (symbols,), (symbols,)], "rule_bits int")
    found = {r["rule"]: (r["failed"], r["failed_only_this"]) for r in quality_rules.ablations(ledger, "web-1").collect()}
    assert found["few_words"] == (2, 1) and found["symbols"] == (3, 2) and found["upper_case"] == (0, 0)


def test_classifier_tells_unseen_texts_apart(spark, odd, nothing):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(80)) + "."
    bad = lambda: " ".join(word() + "$$$" for _ in range(80)) if rng.random() < 0.5 else (word() + " ") * 80
    rows = [(i, good() if i % 4 else bad(), None) for i in range(600)]
    docs = documents(spark, rows)
    seen = docs.where("doc_id < 400")
    model = quality_classifier.fit(docs, seen.where("doc_id % 4 <> 0 and doc_id < 200"), seen)
    assert 0.6 < model.prior < 0.9
    scores = quality_classifier.score(docs.where("doc_id >= 400"), model).collect()
    assert sum((r["score"] >= 0.5) == bool(r["doc_id"] % 4) for r in scores) >= 190
    assert quality_classifier.score(odd, model).where(F.col("score").between(0, 1)).count() == odd.count()
    assert quality_classifier.fit(nothing, nothing, nothing).score(quality_classifier.features([""]))[0] == 0.5

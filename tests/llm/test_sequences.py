"""Packing as an exact round trip, mixing against its targets, and the whole pipeline."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hirestack.llm import mixing, packing
from tests.llm.conftest import documents


@pytest.mark.parametrize("task_rows", [1_000_000, 40])
def test_packed_pieces_hold_the_tokenizer_ids(spark, odd, task_rows):
    path, size = packing.default_tokenizer(), 64
    texts = ["it's 12 o'clock now\x1fthen", "Σίσυφος ΟΔΟΣ", "a<|endoftext|>b", "é e"] + [
        "word " * (i % 90) for i in range(200)]
    docs = odd.unionByName(documents(spark, [(100 + i, t, None) for i, t in enumerate(texts)]))
    rows = packing.pack(packing.token_pieces(docs, path, sequence_tokens=size), size, task_rows).collect()
    tokenizer, pieces = Tokenizer.from_file(path), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
    for doc_id, text in [(r["doc_id"], r["text"] or "") for r in docs.collect() if r["doc_id"] not in (None, 15)]:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r["piece"])
        assert [(r["start"], r["length"]) for r in own] == [
            (at, min(size, len(ids) - at)) for at in range(0, len(ids), size)]
        assert all(zlib.crc32(ids[r["start"]:r["start"] + size].tobytes()) == r["ids_crc32"] for r in own)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / size + 1


def test_many_tasks_pack_as_tightly_as_one(spark):
    pieces = spark.range(4000).select("id", (F.col("id") * 7919 % 600 + 1).alias("length")).repartition(8)
    ideal = -(-sum(i * 7919 % 600 + 1 for i in range(4000)) // 1000)
    for task_rows in (4000, 400):
        rows = packing.pack(pieces, 1000, task_rows).collect()
        sequences = defaultdict(list)
        for row in rows:
            sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        for places in sequences.values():
            ends = np.cumsum([length for _, length in sorted(places)])
            assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1000
        assert len(rows) == 4000 and len(sequences) <= 1.01 * ideal + 1


def test_best_fit_takes_the_tightest_gap():
    bins, offsets = packing.best_fit(np.array([7, 6, 3, 4]), 10)
    assert bins.tolist() == [0, 1, 0, 1] and offsets.tolist() == [0, 0, 7, 6]


def test_targets_share_the_excess_by_weight():
    targets = mixing.source_targets({"b": 100, "a": 10, None: 100, "c": 0})
    assert targets["a"] == 20 and targets["c"] == 0 and sum(targets.values()) == pytest.approx(315)
    assert targets["b"] == pytest.approx(200 * 1) or targets["b"] <= 200
    assert mixing.source_targets({"a": 100, "b": 100, "c": 100}) == pytest.approx({"a": 200, "b": 500 / 3, "c": 250 / 3})


def test_quotas_are_split_exactly():
    quotas = np.array([1000, 10, 0, 333])
    split = mixing.split_quotas(quotas, 7)
    assert (split.sum(1) == quotas).all() and np.ptp(split.sum(0)) <= 1


def test_mix_meets_its_targets_and_repeats(spark, odd, nothing):
    rows = [(i, "w " * (1 + i * 7 % 50), ["a", "b", None][i % 3]) for i in range(300)]
    docs = documents(spark, rows)
    words, taken, times = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        words[source] += len(text.split())
    first = mixing.mix(docs, shards=8)
    for row in first.collect():
        taken[row["source"]] += len(row["text"].split())
        times[row["doc_id"]] += 1
    targets = mixing.source_targets(words)
    assert all(abs(taken[s] - targets[s]) <= 0.02 * words[s] for s in words) and max(times.values()) <= 2
    assert sorted(r["doc_id"] for r in first.collect()) == sorted(r["doc_id"] for r in mixing.mix(docs, shards=8).collect())
    assert mixing.mix(odd).columns == odd.columns and mixing.mix(odd).count() > 0
    assert mixing.mix(nothing).count() == 0


def test_large_documents_are_drawn_if_that_comes_nearer_to_the_target(spark):
    docs = documents(spark, [(i, "w " * 1000, source) for i, source in enumerate("abc")])
    assert Counter(r["source"] for r in mixing.mix(docs).collect()) == {"a": 2, "b": 2, "c": 1}  # of 2, 1.67 and 0.83
    docs = documents(spark, [(0, "w " * 1000, "a"), (1, "w " * 100, "b"), (2, "w " * 10_000, "c")])
    sizes, taken = {"a": 1000, "b": 100, "c": 10_000}, Counter(r["source"] for r in mixing.mix(docs).collect())
    for source, target in mixing.source_targets(sizes).items():
        assert taken[source] == min(range(3), key=lambda n: abs(n * sizes[source] - target))


def test_pipeline_runs_on_odd_and_empty_documents(spark, odd, nothing):
    text = " ".join(f"word{i}" for i in range(60))
    unknown = documents(spark, [(None, text, "a"), (None, text.upper(), "a"), (None, text.replace("word", "ward"), "b")])
    for docs, kept in ((odd.unionByName(unknown), {None}), (nothing, set())):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, "")
            if name != "packing":
                assert result.columns == docs.columns
            docs = result
        assert {r["doc_id"] for r in docs.collect()} == kept

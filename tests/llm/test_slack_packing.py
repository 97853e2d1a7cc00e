"""Windows without gaps, and packed pieces as an exact round trip of the tokenizer's ids."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirestack.llm import slack_packing
from tests.llm.conftest import documents

RNG = random.Random(5)


def in_order(pieces):
    """(start, length) pairs that follow each other without a gap from 0; returns their end."""
    end = 0
    for start, length in sorted(pieces):
        assert start == end and length > 0
        end += length
    return end


def test_closest_fill_is_the_best_subset_sum():
    for _ in range(200):
        available = {n: RNG.randint(1, 3) for n in RNG.sample(range(3, 40), 4)}
        capacity = RNG.randint(1, 90)
        sums = {0}
        for length, copies in available.items():
            sums = {s + length * k for s in sums for k in range(copies + 1)}
        chosen = slack_packing.closest_fill(available, capacity)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= capacity)
        assert all(k <= available[n] for n, k in chosen.items())


@pytest.mark.parametrize("lengths", [
    [], [1], [64] * 3, [40] * 500, [500, 3], [33] * 101, [RNG.randint(1, 200) for _ in range(700)]])
def test_windows_are_full(lengths):
    documents_of, sequences = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in slack_packing.fill_windows(lengths, 64):
        documents_of[document].append((start, length))
        sequences[sequence].append((offset, length))
    assert {d: in_order(own) for d, own in documents_of.items()} == dict(enumerate(lengths))
    ends = [in_order(own) for own in sequences.values()]
    assert all(end & (end - 1) == 0 for end in ends) and sum(end < 64 for end in ends) <= 6


def test_documents_stay_whole_while_longer_ones_can_fill_the_gaps():
    lengths = [40] * 50 + [24] * 20 + [5000]
    cut = [d for d, start, *_ in slack_packing.fill_windows(lengths, 64) if start]
    assert set(cut) == {70}


@pytest.mark.parametrize("block_tokens", [1 << 24, 500])
def test_packed_pieces_hold_the_tokenizer_ids(spark, odd, nothing, block_tokens):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["it's 12 o'clock  now\x1fthen\n\n", "a<|endoftext|>b", " " * 200_000 + "x"] + ["word " * (i % 90) for i in range(50)]
    docs = odd.unionByName(documents(spark, [(100 + i, t, None) for i, t in enumerate(texts)]))
    rows = slack_packing.pack_documents(docs, folder, sequence_tokens=64, block_tokens=block_tokens, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        assert zlib.crc32(np.array(row["token_ids"], "<u4").tobytes()) == row["ids_crc32"]
    assert all(in_order(own) <= 64 for own in sequences.values())
    for doc_id, text in [(r["doc_id"], r["text"] or "") for r in docs.collect() if r["doc_id"] not in (None, 15)]:
        own = sorted(pieces[doc_id], key=lambda r: r["start"])
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert sum((r["token_ids"] for r in own), []) == ids
        assert in_order((r["start"], r["length"]) for r in own) == own[0]["doc_tokens"] == len(ids)
    assert sum(r["start"] == 0 for r in rows) == docs.count()
    assert slack_packing.pack_documents(nothing, folder).count() == 0

"""Exact, near-duplicate and passage deduplication against brute force."""

import hashlib
import random
import time
from collections import defaultdict

import numpy as np
import pytest

from hirestack.llm import exact_dedup, passage_dedup, simhash
from tests.llm.conftest import documents


def lowered(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("block_bytes", [7, 4096])
def test_copies_match_a_grouping_of_whole_texts(odd, block_bytes):
    groups = defaultdict(list)
    for row in odd.collect():
        groups[lowered(row["text"])].append(row["doc_id"])
    expected = sorted((str(i), str(keep := max((x for x in ids if x is not None), default=None)), len(ids),
                       i == keep, hashlib.sha256(text).hexdigest())
                      for text, ids in groups.items() for i in ids)
    found = exact_dedup.copy_groups(odd, block_bytes=block_bytes).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in found) == expected


def test_drop_copies_keeps_the_largest_id(odd, nothing):
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 8, 10, 11, 12, 13, 14, 15, 15]
    assert exact_dedup.drop_copies(nothing).count() == 0


def components(prints, max_bits):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("max_bits, node_rows", [(4, 100_000), (4, 1), (2, 3), (0, 100_000)])
def test_links_match_all_pairs(spark, max_bits, node_rows):
    rng = random.Random(max_bits)
    prints = {0}
    for _ in range(40):
        own = rng.getrandbits(64)
        for _ in range(6):
            prints.add(own)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                own ^= 1 << bit
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(p,) for p in signed], "print long")
    roots = dict(map(tuple, simhash.connected(simhash._links(df, max_bits, node_rows)).collect()))
    found = [roots.get(p, p) for p in signed]
    expected = components(prints, max_bits)
    pairs = set(zip(found, expected))
    assert len(pairs) == len(set(found)) == len(set(expected))


def test_a_large_dense_group_is_one_component():
    centre = 0x0123456789ABCDEF
    prints = np.array(sorted({centre} | {centre ^ (1 << i) ^ (1 << j) for i in range(40) for j in range(i)}), np.uint64)
    same = np.zeros(len(prints), np.int64)
    labels = simhash.linked_groups(same, prints, [0, 13, 26, 39, 64], 4)
    assert not labels.any()


def test_near_duplicates_of_odd_rows(odd, nothing):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    assert found[1]["component_id"] == found[5]["component_id"] == 1
    assert found[9]["component_id"] == found[10]["component_id"] == found[11]["component_id"] == 9
    assert found[7]["component_id"] == found[8]["component_id"] == found[14]["component_id"] == 7
    assert found[7]["fingerprint"] == "0" * 16
    assert simhash.keep_one_of_each(odd).columns == odd.columns
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_duplicates_without_an_id_are_told_apart_by_text(spark):
    texts = [" ".join(f"{kind}{i}" for i in range(300)) for kind in "abcd"]
    rows = [(1, texts[0], None), (None, texts[0] + " x", None), (None, texts[1], None), (None, texts[1] + " x", None),
            (None, texts[2], None), (None, texts[3], None), (None, texts[3], None)]
    kept = sorted(r["text"][0] for r in simhash.keep_one_of_each(documents(spark, rows)).collect())
    assert kept == ["a", "b", "c", "d", "d"]


def passages_by_hand(rows):
    """Bytes left of each text, and the number of stretches removed."""
    first = {}
    texts = sorted((i, (t or "").encode()) for i, t in rows)
    for i, text in texts:
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    result = {}
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result[i] = (len(text), sum(gone), len([x for x in gone.split(b"\0") if x]), kept)
    return result


def test_passages_match_a_search_of_all_windows(spark, monkeypatch):
    rng = random.Random(3)
    words = ["alpha", "béta", "of", "the", "gamma", "x"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))
    shared = [text(12) for _ in range(5)]
    rows = [(i, text(rng.randrange(40)) + rng.choice(shared) + text(rng.randrange(30))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "ab " * 400), (63, "ab " * 300), (64, "z" * 49), (65, "z" * 50), (66, "z" * 51)]
    rng.shuffle(rows)
    df = documents(spark, [(i, t, None) for i, t in rows])
    found = {r[0]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in passage_dedup.without_passages(df).collect()}
    assert found == passages_by_hand(rows)


def test_passages_of_rows_with_missing_repeated_and_text_ids(spark):
    shared, other = "a passage that several of the texts have in common, word by word. ", "x" + "0123456789" * 9
    unique = "".join(chr(97 + i * i % 25) for i in range(300))
    rows = [("b", unique[:100] + shared), ("a", shared), (None, other + "1"), (None, "2" + other), (None, unique),
            ("c", unique[150:]), ("c", unique[200:] + other), ("10", unique[150:200])]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    found = sorted((str(r[0]), r["n_bytes"], bytes(r["kept"]).decode()) for r in passage_dedup.without_passages(df).collect())
    number = {"10": 0, "a": 1, "b": 2, "c": 3, None: 4}  # in the order of the ids
    seen = lambda i: {t[at:at + 50] for j, t in rows if number[j] < number[i] for at in range(len(t) - 49)}
    left = lambda i, t: "".join(c for at, c in enumerate(t) if not any(
        t[k:k + 50] in seen(i) for k in range(max(0, at - 49), min(at, len(t) - 50) + 1)))
    assert found == sorted((str(i), len(t), left(i, t)) for i, t in rows)
    large = spark.createDataFrame([(2 ** 63 - 1, shared), (2 ** 63 - 2, shared)], "doc_id long, text string")
    assert {r[0]: r["n_removed"] for r in passage_dedup.without_passages(large).collect()} == {
        2 ** 63 - 1: len(shared), 2 ** 63 - 2: 0}


@pytest.mark.parametrize("slice_size", [3, 1 << 18])
def test_suffix_arrays_agree_however_they_are_merged(monkeypatch, slice_size):
    monkeypatch.setattr(passage_dedup, "SLICE", slice_size)
    rng = random.Random(slice_size)
    parts = ["".join(rng.choice("ab\xe9\0") for _ in range(60)).encode() for _ in range(12)]
    data = b"".join(rng.choice(parts) for _ in range(90))
    text, places = np.frombuffer(data, np.uint8), np.arange(len(data) - 49)
    docs = places // 400 * 7 % 11
    docs[docs == 10] += passage_dedup.NO_ID + places[docs == 10]
    family = passage_dedup.LevelFamily(text)
    for at in range(0, len(places), 500):
        family.add(places[at:at + 500], docs[at:at + 500])
    least = {}
    for place, doc in zip(places.tolist(), docs.tolist()):
        least[data[place:place + 50]] = min(doc, passage_dedup.NO_ID, least.get(data[place:place + 50], doc))
    assert family.finish().tolist() == [p for p, d in zip(places.tolist(), docs.tolist())
                                        if min(d, passage_dedup.NO_ID) > least[data[p:p + 50]]]
    in_order = [data[p:p + 50] for p in family.levels[0][0].tolist()]
    assert in_order == sorted(in_order)


def test_passages_are_put_in_order_faster_than_as_strings():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 256, 200_000, np.uint8)
    text[190_000:] = text[:10_000]
    places = rng.permutation(len(text) - 49)
    strings = np.lib.stride_tricks.sliding_window_view(text, 50)[places].view("S50").ravel()

    def seconds(work):
        times = []
        for _ in range(5):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    (found, _), lost = passage_dedup._merged_slice(text, places, places // 190_000, "quicksort")
    assert sorted(lost.tolist()) == list(range(190_000, len(text) - 49))
    assert found.tolist() == [p for p in places[np.argsort(strings, kind="stable")].tolist() if p < 190_000]
    assert seconds(lambda: passage_dedup._merged_slice(text, places, places, "quicksort")) < seconds(
        lambda: np.argsort(strings, kind="stable"))


def test_long_texts_are_cut_without_losing_windows(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(passage_dedup, "CHUNK_BYTES", 100)
    text = "".join(chr(97 + i * i % 23) for i in range(1000))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["doc_id", "text"])
    seen = []
    for data, starts, ends, _, places in passage_dedup._chunks(iter([batch])):
        seen += [p + i for s, e, p in zip(starts, ends, places) for i in range(e - s - 49)]
    assert seen == list(range(951))


def test_passages_of_odd_rows(odd, nothing):
    rows = {r["doc_id"]: r for r in passage_dedup.without_passages(odd).collect()}
    assert rows[9]["n_removed"] == 0 and rows[10]["n_removed"] == rows[10]["n_bytes"]
    assert rows[11]["kept"] == b"!" and rows[None]["n_removed"] == 0
    assert passage_dedup.without_passages(nothing).count() == 0

"""Roots, proofs and folded roots against a tree built in plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from hirestack.llm import merkle_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def grown(digests):
    """The root, and for each digest the ones before and after it on its way up."""
    ways, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for own in run:
                sides = "".join(digests[i] for i in run if i < own), "".join(digests[i] for i in run if i > own)
                for i in below[own]:
                    ways[i].append(sides)
        digests = [digest(*[digests[i] for i in run]) for run in runs]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
    return digests[0], ways


def expected(rows):
    """One tuple per (doc_id, source, lang, n_chars, text, received text)."""
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
    trees = [grown([leaf(*r[:5]) for r in by_lang[lang]]) for lang in langs]
    root, tops = grown([subroot for subroot, _ in trees])
    for lang, (subroot, ways), top in zip(langs, trees, tops):
        for row, way in zip(by_lang[lang], ways):
            folded = leaf(*row[:4], row[5])
            for before, after in way + top:
                folded = digest(before, folded, after)
            yield (row[0], leaf(*row[:5]), subroot, root, digest(*[b + a for b, a in way + top]), folded, folded == root)


def checked(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, arrived string")
    clashing = docs.withColumns({c: F.lit("x") for c in ("leaf", "low", "tree", "place", "root", "digest", "children")})
    return merkle_manifest.check_received(clashing, {"text": "arrived"})


def test_proofs_match_a_plain_tree(spark):
    rows = [(i, "web", ["en", "de", None][i % 3 if i % 7 else 0], i, f"Text {i}", f"Text {i}" if i % 4 else f"text {i}") for i in range(150)]
    rows += [(None, None, "ümlaut", None, None, None), (500, "", "en", 0, "", None), (500, "", "en", 0, "", ""),
             (501, "web", "en", 1, "É", "É"), (None, "a", "en", 1, "first", "first"), (None, "b", "en", 1, "second", "second")]
    result = checked(spark, rows)
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got, want = [tuple(r) for r in result.collect()], list(expected(rows))
    key = lambda row: tuple(map(str, row))
    # The two equal rows with id 500 may swap places, so which proof meets the changed copy is open.
    assert sorted((r for r in got if r[0] != 500), key=key) == sorted((r for r in want if r[0] != 500), key=key)
    assert sorted(r[4] for r in got) == sorted(r[4] for r in want)
    assert sorted(r[6] for r in got if r[0] == 500) == [False, True]


def test_single_documents_and_empty_tables(spark):
    for rows in ([(1, "s", "en", 1, "a", "a")], [(i, "s", str(i), 1, "a", "a") for i in range(9)]):
        assert sorted(tuple(r) for r in checked(spark, rows).collect()) == sorted(expected(rows))
    assert checked(spark, []).count() == 0


def test_rows_are_ranked_over_many_tasks(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("value")).repartition(5)
    found = merkle_manifest.ranked(rows, ["value"], "rank").collect()
    assert len(found) == 1000 and all(r["value"] == r["rank"] for r in found)

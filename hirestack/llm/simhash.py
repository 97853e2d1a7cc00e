"""Near-duplicates by SimHash: a binary trie of fingerprints joined with itself.

Two fingerprints are linked if at most ``max_bits`` of their 64 bits differ. The join walks pairs
of trie nodes together, adds up the bits in which they differ, and drops a pair once it exceeds
its error budget.

To spread the walk, the fingerprint is seen as a ring of ``max_bits + 1`` blocks and put into one
trie per starting block. For any linked pair there is a starting block from which the first t
blocks differ in at most t - 1 bits, for every t. So the first block must match exactly and
serves as the key by which the tries are dealt out, and the budget grows by one with each block
instead of being open from the root. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.llm.common import read_table, staged, text_or_empty

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
HASH_SEED = 42
NODE_ROWS = 100_000  # a subtrie with more fingerprints is split before one task walks it
LEAF_PAIRS = 256     # node pairs that hold no more combinations are compared directly


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space after lower-casing A-Z. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(words) - k + 1].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[k - 1:].tolist())], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        octets = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def _block_starts(max_bits: int) -> list[int]:
    """Where each of the ``max_bits + 1`` blocks of a fingerprint begins, and its end."""
    return [-(-BITS * i // (max_bits + 1)) for i in range(max_bits + 1)] + [BITS]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (the smallest known member of each row's group) after linking rows a and b."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def linked_groups(groups: np.ndarray, prints: np.ndarray, blocks: list[int],
                  max_bits: int) -> np.ndarray:
    """For each row, the smallest row linked to it, directly or through others of its group.

    ``prints`` is sorted within each group; the rows of a group are next to each other and agree
    in their first block (``blocks`` holds the ends of the blocks).
    """
    n = len(prints)
    labels = np.arange(n)
    edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.empty(0, np.int64)
    a0, a1 = edges, np.r_[edges[1:], n] if n else edges
    b0, b1, off = a0, a1, np.zeros(len(a0), np.int64)
    for depth in range(blocks[0], BITS + 1):
        pairs = (a1 - a0) * (b1 - b0)
        small = (pairs <= LEAF_PAIRS) | (depth == BITS)
        if small.any():
            s0, s1, t0, t1 = a0[small], a1[small], b0[small], b1[small]
            counts = (s1 - s0) * (t1 - t0)
            bounds = np.cumsum(counts)
            at = 0
            while at < len(counts):  # as many node pairs at a time as make about a million
                to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + 1_000_000)))
                each = counts[at:to]
                which = np.repeat(np.arange(at, to), each)
                k = np.arange(len(which)) - np.repeat(np.cumsum(each) - each, each)
                width = (t1 - t0)[which]
                i, j = s0[which] + k // width, t0[which] + k % width
                near = (i < j)
                i, j = i[near], j[near]
                near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
                labels = _merge(labels, i[near], j[near])
                at = to
        if depth == BITS or small.all():
            break
        a0, a1, b0, b1, off = (x[~small] for x in (a0, a1, b0, b1, off))
        ones = np.r_[0, np.cumsum((prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1),
                                  dtype=np.int64)]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        itself = a0 == b0
        children = [(a0, am, b0, bm, off), (am, a1, bm, b1, off), (a0, am, bm, b1, off + 1),
                    tuple(x[~itself] for x in (am, a1, b0, bm, off + 1))]
        a0, a1, b0, b1, off = (np.concatenate(x) for x in zip(*children))
        budget = sum(depth + 1 > end for end in blocks)
        keep = (off <= budget) & (a1 > a0) & (b1 > b0) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, off = (x[keep] for x in (a0, a1, b0, b1, off))
    return labels


def _links(prints: DataFrame, max_bits: int, node_rows: int) -> DataFrame:
    """Pairs (a, b) of linked fingerprints that connect all that are connected."""
    starts = _block_starts(max_bits)
    widths = [b - a for a, b in zip(starts, starts[1:])]
    turned = F.explode(F.array(*[F.struct(
        F.lit(i).alias("turn"), F.shiftleft("print", starts[i]).bitwiseOR(
            F.shiftrightunsigned("print", BITS - starts[i]) if i else F.lit(0).cast("long"))
        .alias("turned")) for i in range(max_bits + 1)])).alias("t")
    rows = prints.select(turned).select("t.*")
    first = F.element_at(F.array(*[F.shiftrightunsigned("turned", BITS - w) for w in widths]),
                         F.col("turn") + 1)
    rows = rows.withColumn("node", first)
    if max_bits:
        # At most 2 ** 13 nodes per trie for four bits, so this side stays small at any scale.
        large = rows.groupBy("turn", "node").count().where(F.col("count") > node_rows)
        second = [F.shiftrightunsigned("turned", BITS - w - widths[(i + 1) % len(widths)])
                  for i, w in enumerate(widths)]
        child = F.element_at(F.array(*second), F.col("turn") + 1)
        bits = F.sequence(F.lit(0), F.element_at(F.array(*[
            F.lit(widths[(i + 1) % len(widths)]) for i in range(len(widths))]), F.col("turn") + 1) - 1)
        # In the second block one bit may differ: a child meets itself and each neighbour.
        flipped = F.transform(bits, lambda i: child.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), i)))
        meets = F.concat(F.array(F.struct(child.alias("low"), child.alias("high"))),
                         F.transform(flipped, lambda other: F.struct(
                             F.least(child, other).alias("low"), F.greatest(child, other).alias("high"))))
        alone = F.array(F.struct(F.lit(-1).cast("long").alias("low"), F.lit(-1).cast("long").alias("high")))
        rows = (rows.join(large, ["turn", "node"], "left")
                .select("turn", "node", "turned", F.explode(
                    F.when(F.col("count").isNull(), alone).otherwise(meets)).alias("m"))
                .select("turn", "node", "turned", "m.low", "m.high"))
    else:
        rows = rows.select("turn", "node", "turned", F.lit(0).alias("low"), F.lit(0).alias("high"))
    keys = ["turn", "node", "low", "high"]
    rows = rows.select(*[F.col(c).cast("long").alias(c) for c in (*keys, "turned")])

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [batch for batch in batches if batch.num_rows]
        if not own:
            return
        table = pa.Table.from_batches(own)
        columns = [table[c].to_numpy() for c in keys]
        turned = table["turned"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.lexsort([turned, *columns[::-1]])
        turned, columns = turned[order], [c[order] for c in columns]
        changes = np.zeros(len(turned), bool)
        for c in columns:
            changes[1:] |= c[1:] != c[:-1]
        group = np.cumsum(changes)
        for turn in range(max_bits + 1):
            mine = columns[0] == turn
            ends = np.cumsum(widths[turn:] + widths[:turn]).tolist()
            prints = turned[mine]
            labels = linked_groups(group[mine], prints, ends, max_bits)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            if starts[turn]:
                s = np.uint64(starts[turn])
                prints = (prints >> s) | (prints << (np.uint64(BITS) - s))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[linked].view(np.int64)),
                 pa.array(prints[labels[linked]].view(np.int64))], ["a", "b"])

    return rows.repartition(*keys).mapInArrow(join_tries, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); connected nodes share one root.

    Each round points every node at one node among itself and its neighbours, the first in an
    order drawn anew per round, and carries the links over to those nodes. A share of the nodes
    drops out each time, so the rounds grow with the logarithm of the component size.
    """
    links = staged(links.where("a <> b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(moves)), c), F.col(c).alias("node"))
        least = both.groupBy("a").agg(F.min(rank("b")).alias("near"))
        moves.append(staged(least.select(
            F.col("a").alias("node"), F.least(F.col("near"), rank("a"))["node"].alias("root")), "moves"))
        to = moves[-1]
        links = staged(
            links.join(to.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(to.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .where("a <> b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[0]
    for to in moves[1:]:
        step = to.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(step, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
    return roots


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    node_rows: int = NODE_ROWS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any other; a null id is
    never the smallest unless its component has no other. Repeated rows are repeated in the
    result, and an empty input gives an empty one. Further columns are ignored.
    """
    id_type = docs.schema[id_column].dataType

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))],
                                             ["doc_id", "print"])

    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("print", T.LongType())])
    printed = staged(docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
                     .mapInArrow(prints_of, schema), "prints")
    prints = staged(printed.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-prints")
    roots = staged(connected(_links(prints, max_bits, node_rows)), "roots")
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    smallest = staged(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    component = staged(rooted.join(smallest, "root").select("print", "component_id"), "members")
    return printed.join(component, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     **options: int) -> DataFrame:
    """``docs`` without near-duplicates: of each component the row with the smallest id stays.

    Rows are told apart by id and text. A null id counts as the largest; of several, the one with the
    smallest hash of its text stays. Rows that are equal in both stay or go together. Null and empty
    texts are near-duplicates of each other, and an empty input gives an empty result.
    """
    own, text = F.col(f"`{id_column}`"), F.xxhash64(text_or_empty(f"`{text_column}`"))
    keys = F.struct(own.isNull().alias("unknown"), own.alias("id"), text.alias("text_hash"))
    found = near_duplicates(docs.select(keys.alias("key"), F.col(f"`{text_column}`").alias("text")), "key", "text", **options)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id.id").alias("__dropped"), F.col("doc_id.text_hash").alias("__text")).distinct()
    return docs.join(dropped, own.eqNullSafe(F.col("__dropped")) & (text == F.col("__text")), "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

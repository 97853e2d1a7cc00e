"""A Merkle tree over a data set whose nodes are labelled with nested intervals.

Leaves are ranked by language and id. Every node carries the interval of leaf ranks below it, so
one interval lies inside another exactly if its node lies below the other's. Joins on the place
within a level, checked for containment, attach each node's ancestors; the siblings on a leaf's
way to the root are the children of its ancestors whose intervals do not hold the leaf.

With those siblings a single document can be checked against the root without reading any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestack.llm.common import staged

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAMILIES = "array<array<struct<low:bigint,high:bigint,digest:string>>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their number from 0 in the given order, nulls first.

    Rows are sorted over many tasks, and each task's rows are counted; only one count per task is
    added up in one place.
    """
    placed = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("__at", F.monotonically_increasing_id()), name)
    tasks = placed.groupBy(F.shiftright("__at", 33).alias("__task")).agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__at").alias("__first"))
    before = F.sum("__rows").over(Window.orderBy("__task")) - F.col("__rows") - F.col("__first")
    tasks = staged(tasks.select("__task", before.alias("__shift")), f"{name}-counts")
    return placed.join(tasks, F.shiftright("__at", 33) == F.col("__task")).withColumn(
        name, F.col("__at") + F.col("__shift")).drop("__at", "__task", "__shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: every FAN_OUT neighbours of a tree under one node with its ``children``.

    ``nodes`` have tree, place (from 0 in their level), width (of the level), low and high (their
    interval, high exclusive) and digest. A tree that is down to one node hands it on unchanged,
    without children.
    """
    children = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
    grouped = nodes.groupBy("tree", "width", F.expr(f"place div {FAN_OUT}").alias("place")).agg(children.alias("children"))
    first, last, several = F.col("children")[0], F.element_at("children", -1), F.col("width") > 1
    return grouped.select(
        "tree", "place", F.expr(f"(width + {FAN_OUT - 1}) div {FAN_OUT}").alias("width"),
        first["low"].alias("low"), last["high"].alias("high"),
        F.when(several, digest(F.array_join("children.digest", ""))).otherwise(first["digest"]).alias("digest"),
        F.when(several, F.array("children")).otherwise(F.array().cast(FAMILIES)).alias("families"),
        (F.col("tree") + F.col("place")).alias("key"))


def _climbed(nodes: DataFrame, widest: int, finish: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """The levels above ``nodes``, at least one, until each tree has one node; ``finish`` relabels the last."""
    levels = []
    while widest > 1 or not levels:
        widest = -(-widest // FAN_OUT)
        nodes = _parents(nodes).withColumn("subroot", F.lit(None).cast("string"))
        nodes = staged(nodes if widest > 1 else finish(nodes), "merkle-level")
        levels.append(nodes)
    return levels


def _under(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` joined to the node ``above`` that holds them; its columns start with ``above_``."""
    above = above.select(*[F.col(c).alias(f"above_{c}") for c in ("key", "low", "high", "families", "subroot", "root")])
    return nodes.join(above, (F.col("tree") + F.expr(f"place div {FAN_OUT}") == F.col("above_key"))
                      & (F.col("above_low") <= F.col("low")) & (F.col("high") <= F.col("above_high")))


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, lang, leaf and further columns) with subroot, root and ``siblings``.

    Per language, leaves ascend by doc_id, and every FAN_OUT neighbours become the digest of their
    digests until one node, the subroot, is left. The subroots, ordered by language, give the root
    in the same way. ``siblings`` has, from the leaf up, the digests ``before`` and ``after`` the
    own node in each family, joined to one text each.
    """
    leaves = ranked(leaves, ["lang", "doc_id", "leaf"], "low")
    trees = leaves.groupBy("lang").agg(F.min("low").alias("tree"), F.count(F.lit(1)).alias("width"))
    languages = staged(ranked(trees, ["tree"], "number"), "languages")
    count, widest = languages.agg(F.count(F.lit(1)), F.coalesce(F.max("width"), F.lit(0))).first()

    def as_leaves_of_the_top(subroots: DataFrame) -> DataFrame:
        numbers = languages.select(F.col("tree").alias("of"), "number")
        return subroots.join(numbers, F.col("tree") == F.col("of")).withColumns({
            "tree": F.lit(0).cast("long"), "place": F.col("number"), "width": F.lit(count).cast("long"),
            "subroot": F.col("digest")}).drop("of", "number")

    own = languages.select(F.col("lang").alias("of"), "tree", "width")
    leaves = leaves.join(own, F.col("lang").eqNullSafe(F.col("of"))).drop("of").withColumns(
        {"place": F.col("low") - F.col("tree"), "high": F.col("low") + 1})
    levels = _climbed(leaves.withColumn("digest", F.col("leaf")), widest, as_leaves_of_the_top)
    levels += _climbed(levels[-1], count, lambda root: root)

    above = levels.pop().withColumn("root", F.col("digest"))
    while levels:
        above = staged(_under(levels.pop(), above).select(
            "key", "tree", "place", "low", "high", F.concat("families", "above_families").alias("families"),
            F.coalesce("subroot", "above_subroot").alias("subroot"), F.col("above_root").alias("root")), "merkle-paths")
    low = F.col("low")
    siblings = F.transform("above_families", lambda family: F.struct(
        F.array_join(F.filter(family, lambda node: node["high"] <= low)["digest"], "").alias("before"),
        F.array_join(F.filter(family, lambda node: node["low"] > low)["digest"], "").alias("after")))
    inner = ("tree", "width", "place", "low", "high")
    return _under(leaves, above).select(
        *[c for c in leaves.columns if c not in inner], F.col("above_subroot").alias("subroot"),
        F.col("above_root").alias("root"), siblings.alias("siblings"))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(siblings, leaf, lambda own, sides: digest(sides["before"], own, sides["after"]))


def check_received(docs: DataFrame, received: dict[str, str], fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Whether each document as received still belongs to the data set as registered.

    ``docs`` holds the registered ``fields`` (id first, one of them ``lang``) and, for those named
    in ``received``, the column with the value that arrived. Returns doc_id, leaf, subroot, root and
    proof_sha256 (the digest of all siblings on the way up), all of the registered rows, then
    folded_root, which the received row and those siblings give, and ``verified``, whether that is
    the root.

    Nulls are told from empty texts; null ids and languages come first. Rows that are equal in all
    fields are leaves of their own and may swap places. An empty input gives an empty result, and
    further columns are ignored.
    """
    leaves = staged(docs.select(
        F.col(f"`{fields[0]}`").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        leaf_digest([F.col(f"`{f}`") for f in fields]).alias("leaf"),
        leaf_digest([F.col(f"`{received.get(f, f)}`") for f in fields]).alias("received_leaf")), "leaves")
    return manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root",
        digest(F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")).alias("proof_sha256"),
        folded(F.col("received_leaf"), F.col("siblings")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))

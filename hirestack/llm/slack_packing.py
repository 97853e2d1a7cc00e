"""Packing documents into token sequences with minimum bin slack.

Every window takes the longest piece that fits it, and then those further pieces that bring it
closest to its capacity. A subset-sum table finds them: a bitset holds all the sums that can be
reached, and going back through its states gives the number of pieces of each length. The same
choice is repeated for as long as its lengths last. Only what no choice of whole pieces fills is
filled by cutting a piece, the longest there is, so documents that are too long for one window are
cut first.

Windows are full, so tasks have nothing to hand on to each other: every task packs its own
documents, a bounded number of tokens at a time.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hirestack.llm.common import read_table, text_or_empty

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
TOKENIZER_NAME = "byte_bpe_50k"
BLOCK_TOKENS = 1 << 24  # that a task packs at a time
# How this vocabulary splits a text before it joins bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

Placed = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


class TextIds:
    """Token ids of texts by a byte-level vocabulary, ``<name>.json`` with ranks in ``<name>.tiktoken``."""

    def __init__(self, tokenizer_json: str, ranks: bytes):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding(TOKENIZER_NAME, pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                                      special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a very long run of blanks
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def closest_fill(available: dict[int, int], capacity: int) -> dict[int, int]:
    """Pieces by length whose sum comes closest to ``capacity`` without exceeding it.

    ``available`` holds the number of pieces of each length. Of several best choices, one with
    lengths from the front of ``available`` is taken.
    """
    within, reached, states = (1 << capacity + 1) - 1, 1, []
    for length, left in available.items():
        left, copies = min(left, capacity // length), 1
        while left:  # 1, 2, 4, ... copies at a time give every number of copies
            copies = min(copies, left)
            states.append((length, copies, reached))
            reached |= reached << length * copies & within
            left, copies = left - copies, 2 * copies
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, copies, before in reversed(states):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def fill_windows(lengths: list[int], capacity: int) -> Iterator[Placed]:
    """Places for documents of the given lengths such that no window is left with a gap.

    What remains at the end is less than a window; it fills windows of ever smaller powers of two.
    """
    short: dict[int, list[tuple[int, int]]] = {n: [] for n in range(capacity, 0, -1)}
    long: list[tuple[int, int, int]] = []

    def put(document: int, start: int, length: int) -> None:
        if length > capacity:
            heapq.heappush(long, (-length, document, start))
        elif length:
            short[length].append((document, start))

    for document, length in enumerate(lengths):
        put(document, 0, length)
    left, sequence = sum(lengths), 0
    while left:
        window = min(capacity, 1 << left.bit_length() - 1)
        available = {n: len(own) for n, own in short.items() if own and n <= window}
        first = next(iter(available), 0)
        if first:
            available[first] -= 1
        chosen = closest_fill(available, window - first)
        if first:
            chosen[first] = chosen.get(first, 0) + 1
        while left >= window and all(len(short[n]) >= copies for n, copies in chosen.items()):
            offset = 0
            for length, copies in chosen.items():
                for _ in range(copies):
                    yield *short[length].pop(), length, sequence, offset
                    offset += length
            while offset < window:
                if long:
                    length, document, start = heapq.heappop(long)
                    length = -length
                else:
                    length = next(n for n, own in short.items() if own)
                    document, start = short[length].pop()
                part = min(length, window - offset)
                yield document, start, part, sequence, offset
                put(document, start + part, length - part)
                offset += part
            left, sequence = left - window, sequence + 1


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id", text_column: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, block_tokens: int = BLOCK_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document is its token ids and an end mark. Sequences are full; only the last few of a block
    of documents are shorter, and their lengths are powers of two. ``with_ids`` adds the ids of
    each piece as ``token_ids``. Null and empty texts are just the end mark. Null ids and repeated
    rows are packed like any other row, and an empty input gives an empty result. Further columns
    are ignored.
    """
    with open(os.path.join(tokenizer_dir, f"{TOKENIZER_NAME}.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(os.path.join(tokenizer_dir, f"{TOKENIZER_NAME}.tiktoken"), "rb") as file:
        ranks = file.read()
    id_type = docs.schema[id_column].dataType
    numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([T.StructField("doc_id", id_type)] + [T.StructField(c, T.LongType()) for c in numbers])
    if with_ids:
        schema = schema.add("token_ids", T.ArrayType(T.IntegerType()))

    def pack_block(names: pa.Array, ids: list[np.ndarray], first: int) -> pa.RecordBatch:
        placed = list(fill_windows([len(own) for own in ids], sequence_tokens))
        pieces = [ids[document][start:start + length] for document, start, length, _, _ in placed]
        document, start, length, sequence, offset = np.array(placed, np.int64).T
        columns = [start, length, np.array([zlib.crc32(own) for own in pieces], np.int64),
                   np.array([len(own) for own in ids], np.int64)[document], first + sequence, offset]
        arrays = [names.take(pa.array(document)), *map(pa.array, columns)]
        if with_ids:
            arrays.append(pa.array([own.astype(np.int32) for own in pieces], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(arrays, names=schema.names)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, names, ids, tokens, first = TextIds(tokenizer_json, ranks), [], [], 0, None
        for batch in batches:
            if first is None and batch.num_rows:
                first = batch["task"][0].as_py() << 33
            for row, text in enumerate(batch["text"]):
                names.append(batch["doc_id"].slice(row, 1))
                ids.append(np.append(ids_of(text.as_py()), END_OF_TEXT).astype("<u4"))
                tokens += len(ids[-1])
                if tokens >= block_tokens:
                    packed = pack_block(pa.concat_arrays(names), ids, first)
                    first, names, ids, tokens = packed["sequence_id"][-1].as_py() + 1, [], [], 0
                    yield packed
        if ids:
            yield pack_block(pa.concat_arrays(names), ids, first)

    return docs.select(F.col(f"`{id_column}`").alias("doc_id"), text_or_empty(f"`{text_column}`").alias("text"),
                       F.spark_partition_id().alias("task")).mapInArrow(pack_task, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences without padding, by the tokenizer in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])

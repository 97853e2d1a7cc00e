"""Packing documents into token sequences of a fixed length by hierarchical best fit.

Each task packs its own documents best-fit, longest first. Sequences that are nearly full are
done. The others travel on as single items to fewer tasks, which pack them again.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hirestack.llm.common import read_table, staged, text_or_empty

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
NEARLY_FULL = 0.995         # share of a sequence from which it is no longer packed further
TASK_ROWS = 200_000         # items that one task packs at a time
CACHED_WORDS = 1_000_000


class WordIds(dict):
    """Token ids of single words as bytes, four per id.

    The tokenizer drops white space and never joins characters across it, so a text's ids are
    those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if letters != word and letters.isalpha():  # letters and marks are separate tokens
            found = self[letters] + self[word[len(letters):]]
        elif word.isascii() and word.isalpha() and not word.islower():  # case is ignored
            found = self[word.lower()]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = np.array(ids, "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found


def token_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as token pieces that fit a sequence: doc_id, piece, start, length, ids_crc32."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType())]
                          + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(tokenizer_json)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        # These characters are white space to the tokenizer, and they are all that is split at.
        blanks = "\t\n\v\f\r"
        for batch in batches:
            rows, cuts = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                for blank in blanks:
                    text = text.replace(blank, " ")
                ids = b"".join(map(word_ids.__getitem__, text.split(" "))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    own = ids[at:at + 4 * sequence_tokens]
                    rows.append(row)
                    cuts.append((piece, at // 4, len(own) // 4, zlib.crc32(own)))
            piece, start, length, crc = np.array(cuts, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)], names=schema.names)

    return docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
                       ).mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, placed in the given order.

    Each item goes to the fullest bin that still holds it. Bit r of ``open_gaps`` tells whether
    some bin has r units left, so the tightest gap is the lowest set bit from the size on.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps, n_bins = 0, 0
    for i, size in enumerate(sizes.tolist()):
        fitting = open_gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            own = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, own, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = own, capacity - gap
        if left := gap - size:
            gaps[left].append(own)
            open_gaps |= 1 << left
    return bins, offsets


def _pack_task(sequence_tokens: int):
    """Best fit over the items (item, size) of one task: item, bin, offset and the bin's tokens.

    A bin is named after the item at its start.
    """
    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [f for f in frames if len(f)]
        if frames:
            own = pd.concat(frames, ignore_index=True).sort_values(["size", "item"], ascending=[False, True], ignore_index=True)
            bins, offset = best_fit(own["size"].to_numpy(), sequence_tokens)
            names = own["item"].to_numpy()[offset == 0]  # bins are numbered as they are opened
            filled = np.bincount(bins, own["size"]).astype(np.int64)
            yield pd.DataFrame({"item": own["item"], "bin": names[bins], "offset": offset, "filled": filled[bins]})
    return packed


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
         task_rows: int = TASK_ROWS) -> DataFrame:
    """``pieces`` (with their ``length``) plus sequence_id and offset in that sequence.

    Bins that are not nearly full are the next round's items. There are far fewer of them, so each
    round takes fewer tasks, until one task holds all that is left or a round hardly joins any.
    """
    nearly_full = int(NEARLY_FULL * sequence_tokens)
    rows = staged(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    items = rows.where(F.col("length") < nearly_full).select("item", F.col("length").alias("size"))
    rounds, n_items = [], items.count()
    while n_items:
        n_tasks = -(-n_items // task_rows)
        dealt = items.repartition(n_tasks, F.xxhash64("item", F.lit(len(rounds))))
        rounds.append(staged(dealt.mapInPandas(
            _pack_task(sequence_tokens), "item long, bin long, offset long, filled long"), "packed"))
        items = rounds[-1].where((F.col("item") == F.col("bin")) & (F.col("filled") < nearly_full)).select(
            "item", F.col("filled").alias("size"))
        before, n_items = n_items, items.count()
        if n_tasks == 1 or n_items > 0.99 * before:
            break
    if not rounds:
        return rows.drop("item").withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    places = rounds.pop().select("item", "bin", "offset")
    while rounds:  # an item of a later round stands for all that its bin held before
        outer = places.select(F.col("item").alias("inner"), F.col("bin").alias("outer"), F.col("offset").alias("shift"))
        places = rounds.pop().join(outer, F.col("bin") == F.col("inner"), "left").select(
            "item", F.coalesce("outer", "bin").alias("bin"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
    return rows.join(places, "item", "left").select(
        *pieces.columns, F.coalesce("bin", "item").alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                   text_column: str = "text", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and an end mark; only those longer than a sequence are cut. Null
    and empty texts are just the end mark. Repeated rows and null ids are packed like any other
    row, and an empty input gives an empty result. Further columns are ignored.
    """
    return pack(token_pieces(docs, tokenizer_path, id_column, text_column, sequence_tokens), sequence_tokens)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences as best fit finds."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())

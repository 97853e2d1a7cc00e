"""Removing passages that an earlier document has, with a family of suffix arrays.

A passage is any string of ``WINDOW`` bytes. Texts are cut into runs of neighbouring passages that
share an anchor: of the ``ANCHOR`` byte strings in a passage, the one with the smallest hash.
Equal passages have equal anchors wherever they stand, so runs are dealt out by anchor and only
runs of one bucket need to be compared.

In a bucket the runs arrive in batches. Each batch gets a suffix array: the places of its passages,
sorted by the bytes that start there. The arrays form levels, and whenever two are about equal in
size they are merged. Merging scans them side by side for common passages, and one that several
documents have stays only with the smallest id.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestack.llm.common import read_table, staged, text_or_empty

WINDOW = 50
ANCHOR = 8
CHUNK_BYTES = 1 << 21    # of text that is cut into runs at a time; under 2 ** 23
BUCKET_BYTES = 1 << 21   # of text per bucket, about
BATCH_WINDOWS = 1 << 20  # that make a level of their own
SLICE = 1 << 18          # passages of a level that are merged at a time
LENGTHS = 1 << 23        # stretches are shorter than this many bytes
NO_ID = 1 << 62          # rows without an id are numbered from here on
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

Level = tuple[np.ndarray, np.ndarray]  # place and document of each passage, sorted by its bytes


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _ODD[0]
    x ^= x >> np.uint64(29)
    x *= _ODD[1]
    return x ^ (x >> np.uint64(32))


def _from_each_place(data: np.ndarray, kind: str) -> np.ndarray:
    """``data`` read as a value of type ``kind`` from each place on. The values overlap, uncopied."""
    return np.ndarray(max(0, len(data) - np.dtype(kind).itemsize + 1), kind, data, strides=1)


def _window_hashes(eights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """64-bit hashes of the windows that start at ``at``."""
    total = np.zeros(len(at), np.uint64)
    for offset in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        total = _mixed(total ^ eights[at + offset]) + _ODD[2]
    return total


def _runs(eights: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, last window and anchor hash of every run of the texts [starts, ends)."""
    n = int(ends[-1])
    hashes = _mixed(eights[:n])
    least = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(n, dtype=np.uint64)
    width, anchors = 1, WINDOW - ANCHOR + 1
    while width < anchors:  # minima of ever wider stretches
        step = min(width, anchors - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    owner = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends - WINDOW + 1, -1)
    inside = np.cumsum(inside[:len(owner)]).astype(bool)
    changes = np.r_[True, (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])]
    first = np.flatnonzero(changes)
    last = np.r_[first[1:], len(owner)] - 1
    own = inside[first]
    return first[own], last[own], hashes[owner[first[own]]]


def _packed(numbers: np.ndarray, packer: zstandard.ZstdCompressor) -> bytes:
    """Numbers as compressed differences, byte by byte: those of neighbours are mostly small."""
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    return packer.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(packed: pa.Scalar, unpacker: zstandard.ZstdDecompressor) -> np.ndarray:
    octets = np.frombuffer(unpacker.decompress(packed.as_buffer()), np.uint8)
    return np.cumsum(np.ascontiguousarray(octets.reshape(8, -1).T).view(np.int64).ravel())


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` one after the other."""
    shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return data[shift + np.arange(len(shift))]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts of at least a window, joined to chunks: bytes, starts, ends, ids, places in the text.

    Longer texts are continued in the next chunk, in which the windows not yet seen are whole.
    """
    parts, rows, size = [], [], 0

    def chunk() -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(parts) + bytes(16), np.uint8)
        lengths, ids, places = np.array(rows, np.int64).T
        ends = np.cumsum(lengths)
        return data, ends - lengths, ends, ids, places

    for batch in batches:
        for doc, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = value.as_py().encode("utf-8", "surrogatepass")
            for at in range(0, len(text) - WINDOW + 1, CHUNK_BYTES):
                part = text[at:at + CHUNK_BYTES + WINDOW - 1]
                if size + len(part) > 2 * CHUNK_BYTES and parts:
                    yield chunk()
                    parts, rows, size = [], [], 0
                parts.append(part)
                rows.append((len(part), doc, at))
                size += len(part)
    if parts:
        yield chunk()


RUNS = ("bucket int, texts binary, lengths binary, docs binary, held binary, places binary, checks binary")


def _checks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A checksum of each stretch of ``data``."""
    view = memoryview(data)
    return np.array([zlib.crc32(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.int64)


def _cut_runs(buckets: int):
    """Runs of each chunk by bucket. A run's text is sent once per chunk, for its smallest id.

    What other documents of the chunk repeat of it is decided already. Those stretches are sent in
    a row with a negative bucket of its own, so that they don't gather where the runs are compared.
    """
    names = [field.split()[0] for field in RUNS.split(", ")]

    def row(bucket: int, columns: list[bytes | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([bucket], pa.int32())] + [pa.array([c], pa.binary()) for c in columns], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for data, starts, ends, ids, places in _chunks(batches):
            eights = _from_each_place(data, "u8").copy()
            first, last, anchor = _runs(eights, starts, ends)
            text = np.searchsorted(ends, first, side="right")
            doc, at, length = ids[text], first - starts[text] + places[text], last - first + WINDOW
            bucket = ((anchor * _ODD[2]) >> np.uint64(33)).astype(np.int64) % buckets
            # The first and the last window cover a run between them.
            content = _mixed(_window_hashes(eights, first) + _mixed(_window_hashes(eights, last)))
            # Rows without an id never count as earlier than each other: each keeps its own runs.
            content = np.where(doc < NO_ID, content, _mixed(content ^ doc.view(np.uint64)))
            order = np.lexsort([doc, content, bucket])
            bucket, content, doc, at, length, first = (x[order] for x in (bucket, content, doc, at, length, first))
            new = np.r_[True, (content[1:] != content[:-1]) | (bucket[1:] != bucket[:-1])]
            heads = np.flatnonzero(new)
            which = np.cumsum(new) - 1
            held = doc == doc[heads][which]
            go = np.flatnonzero(~held)
            if len(go):  # neighbouring runs overlap, and make one stretch
                go = go[np.argsort(first[go])]
                begins, stops = first[go], first[go] + length[go]
                breaks = np.flatnonzero(np.r_[True, begins[1:] >= stops[:-1]])
                begins, stops = begins[breaks], stops[np.r_[breaks[1:], len(go)] - 1]
                own, checks = go[breaks], _checks(data, begins, stops)
                yield row(-1 - int(checks.sum() % (1 << 31)), [None, *(
                    _packed(x, packer) for x in (stops - begins, doc[own])), None, *(
                    _packed(x, packer) for x in (at[own], checks))])
            # Number the texts by bucket and, in it, by place: neighbours are packed together.
            by_place = np.lexsort([first[heads], bucket[heads]])
            heads, number = heads[by_place], np.argsort(by_place)[which]
            stay = np.flatnonzero(held)
            stay = stay[np.argsort(number[stay], kind="stable")]
            found = np.unique(bucket)
            edges = [np.searchsorted(bucket[x], np.r_[found, buckets]).tolist() for x in (heads, stay)]
            for i, name in enumerate(found.tolist()):
                own, here = (x[e[i]:e[i + 1]] for x, e in zip((heads, stay), edges))
                yield row(name, [packer.compress(_gather(data, first[own], length[own]).tobytes()), *(
                    _packed(x, packer) for x in (length[own], doc[own], number[here] - edges[0][i], at[here])), None])
    return cut


def _in_order(text: np.ndarray, places: np.ndarray, sort: str) -> tuple[np.ndarray, np.ndarray]:
    """The order of the passages at ``places`` by their bytes, and which differ from the one before.

    Most are told apart by their first eight bytes, as one number. Only the others are spelled out.
    """
    begins = _from_each_place(text, ">u8")[places].astype(np.uint64)
    order = np.argsort(begins, kind=sort)
    begins = begins[order]
    new = np.r_[True, begins[1:] != begins[:-1]]
    alike = np.flatnonzero(~(new & np.r_[new[1:], True]))
    own = order[alike]
    passages = _from_each_place(text, f"S{WINDOW}")[places[own]]
    finer = np.argsort(passages, kind="stable")  # quick, as they are nearly in order
    order[alike], passages = own[finer], passages[finer]
    new[alike[1:]] |= passages[1:] != passages[:-1]
    return order, new


def _merged_slice(text: np.ndarray, places: np.ndarray, docs: np.ndarray, sort: str = "stable"
                  ) -> tuple[Level, np.ndarray]:
    """Passages in order, and the places of those that a smaller document has as well.

    A stable sort finds and merges stretches that are sorted already.
    """
    order, new = _in_order(text, places, sort)
    places, docs = places[order], docs[order]
    heads = np.flatnonzero(new)
    if len(heads) == len(places):
        return (places, docs), places[:0]
    known = np.minimum(docs, NO_ID)
    stays = known == np.repeat(np.minimum.reduceat(known, heads), np.diff(np.r_[heads, len(places)]))
    return (places[stays], docs[stays]), places[~stays]


def merge_levels(text: np.ndarray, a: Level, b: Level) -> tuple[Level, np.ndarray]:
    """Two suffix arrays over ``text`` as one, and the places of passages that a smaller document has.

    Both are cut before the same passages, so that only slices of them are spelled out at a time.
    """
    spelled = lambda place: text[place:place + WINDOW].tobytes()
    cuts = [spelled(place) for place in a[0][SLICE::SLICE]]
    edges = [[0, *(bisect_left(level[0], cut, key=spelled) for cut in cuts), len(level[0])] for level in (a, b)]
    slices = [_merged_slice(text, *(np.concatenate([x[i:j], y[k:m]]) for x, y in zip(a, b)))
              for i, j, k, m in zip(edges[0], edges[0][1:], edges[1], edges[1][1:]) if j > i or m > k]
    places, docs = (np.concatenate([level[i] for level, _ in slices]) for i in (0, 1))
    return (places, docs), np.concatenate([lost for _, lost in slices])


class LevelFamily:
    """Suffix arrays over parts of one text, each at least twice as long as the next."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.levels: list[Level] = []
        self.lost: list[np.ndarray] = []

    def add(self, places: np.ndarray, docs: np.ndarray) -> None:
        """Index the passages at ``places``, which belong to ``docs``."""
        level, lost = _merged_slice(self.text, places, docs, sort="quicksort")
        self.lost.append(lost)
        while self.levels and len(self.levels[-1][0]) < 2 * len(level[0]):
            self._merge(level)
            level = self.levels.pop()
        self.levels.append(level)

    def _merge(self, level: Level) -> None:
        self.levels[-1], lost = merge_levels(self.text, self.levels[-1], level)
        self.lost.append(lost)

    def finish(self) -> np.ndarray:
        """Places of all passages that a smaller document has."""
        while len(self.levels) > 1:
            self._merge(self.levels.pop())
        return np.sort(np.concatenate(self.lost))


def _compare_bucket(table: pa.Table) -> pa.Table:
    """Stretches of one bucket's runs that smaller documents have, as (rank, span, check)."""
    unpacker = zstandard.ZstdDecompressor()

    def column(name: str) -> list[np.ndarray]:
        return [_unpacked(x, unpacker) for x in table[name]]

    def spans(docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, checks: np.ndarray) -> pa.Table:
        return pa.table({"rank": docs, "span": starts * LENGTHS + lengths, "check": checks})

    docs, lengths, places = (column(name) for name in ("docs", "lengths", "places"))
    if table["bucket"][0].as_py() < 0:
        return spans(*map(np.concatenate, (docs, places, lengths, column("checks"))))
    text = np.frombuffer(b"".join(unpacker.decompress(x.as_buffer()) for x in table["texts"]), np.uint8)
    before = np.cumsum([0, *map(len, docs)])
    held = np.concatenate([which + n for which, n in zip(column("held"), before)])
    docs, lengths, places = map(np.concatenate, (docs, lengths, places))
    begins, windows = np.cumsum(lengths) - lengths, lengths - WINDOW + 1
    family, total = LevelFamily(text), np.cumsum(windows)
    batches = np.searchsorted(total, np.arange(0, total[-1], BATCH_WINDOWS), side="right")
    for i, j in zip(batches, np.r_[batches[1:], len(docs)]):
        if j > i:
            own = windows[i:j]
            shift = np.repeat(begins[i:j] - np.cumsum(own) + own, own)
            family.add(shift + np.arange(len(shift)), np.repeat(docs[i:j], own))
    lost = family.finish()
    # Neighbouring passages of a run make one stretch, once for each place where the run stands.
    breaks = np.flatnonzero(np.diff(lost, prepend=-2) != 1)
    from_, to = lost[breaks], lost[np.r_[breaks[1:], len(lost)] - 1] + WINDOW if len(lost) else lost
    run = np.searchsorted(begins, from_, side="right") - 1
    order = np.argsort(held, kind="stable")
    held, places = held[order], places[order]
    low, high = (np.searchsorted(held, run, side=s) for s in ("left", "right"))
    each = high - low
    place = places[np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())]
    return spans(np.repeat(docs[run], each), place + np.repeat(from_ - begins[run], each),
                 np.repeat(to - from_, each), np.repeat(_checks(text, from_, to), each))


def _ranked(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """(id, rank, text) with integer ranks in the order of the ids, and the size of all texts.

    Small integers are their own ranks. Other ids are sorted and numbered first.
    """
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    size, top = texts.agg(F.sum(F.octet_length("text")), F.max("id")).first()
    if isinstance(texts.schema["id"].dataType, T.IntegralType) and (top or 0) < NO_ID:
        rank = F.col("id").cast("long")
    else:
        ids = texts.select(F.col("id").alias("of")).where("of is not null").distinct()
        order = staged(ids.repartitionByRange("of").sortWithinPartitions("of").select(
            "of", F.monotonically_increasing_id().alias("rank")), "passage-ranks")
        texts, rank = texts.join(order, F.col("id") == F.col("of"), "left"), F.col("rank")
    no_id = F.lit(NO_ID) + F.xxhash64("text").bitwiseAND(F.lit(NO_ID - 1))
    return texts.select("id", F.coalesce(rank, no_id).alias("rank"), "text"), size or 0


def repeated_passages(texts: DataFrame, size: int) -> DataFrame:
    """(rank, span, check): stretches in bytes that texts with smaller ranks have as well.

    ``texts`` has rank and text, ``size`` bytes in all. ``span`` is the start times ``LENGTHS`` plus
    the length, ``check`` the CRC-32 of the stretch. Stretches may overlap.
    """
    return (texts.select(F.col("rank").alias("doc_id"), "text").mapInArrow(_cut_runs(1 + size // BUCKET_BYTES), RUNS)
            .groupBy("bucket").applyInArrow(_compare_bucket, "rank long, span long, check long"))


def _without(text: bytes, spans: np.ndarray, checks: np.ndarray) -> tuple[bytes, int]:
    """What is left of ``text``, and the number of stretches removed.

    Spans may come from another text with the same id: they count only where the bytes agree.
    """
    begins = spans // LENGTHS
    ends = begins + spans % LENGTHS
    own = (_checks(np.frombuffer(text, np.uint8), begins, ends) == checks) & (ends <= len(text))
    order = np.argsort(begins[own], kind="stable")
    begins, ends = begins[own][order], np.maximum.accumulate(ends[own][order])
    if not len(begins):
        return text, 0
    apart = np.flatnonzero(begins[1:] > ends[:-1])
    parts, at = [], 0
    for a, b in zip(begins[np.r_[0, apart + 1]].tolist(), ends[np.r_[apart, len(ends) - 1]].tolist()):
        parts.append(text[at:a])
        at = b
    return b"".join([*parts, text[at:]]), len(parts)


def without_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes) and kept_sha256.

    Every byte goes that lies in a string of ``WINDOW`` bytes which also starts in a document with
    a smaller id. Ids are of any type that sorts. A null id counts as larger than all others, and
    neither rows without an id nor rows that repeat one lose anything to each other. Null texts are
    empty. An empty input gives an empty result. Further columns are ignored.
    """
    texts, size = _ranked(docs, id_column, text_column)
    spans = repeated_passages(texts, size).groupBy("rank").agg(
        F.collect_list(F.struct("span", "check")).alias("spans"))
    id_type = texts.schema["id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for batch in batches:  # texts are shuffled once more, so they travel compressed
            packed = [packer.compress(text.as_py().encode("utf-8", "surrogatepass")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["rank"], pa.array(packed, pa.binary())],
                                             ["id", "rank", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed, spans in zip(batch["packed"], batch["spans"]):
                text = unpacker.decompress(packed.as_buffer())
                kept, n_spans = text, 0
                if spans.is_valid:
                    kept, n_spans = _without(text, *(spans.values.field(i).to_numpy() for i in (0, 1)))
                rows.append((len(text), len(text) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = lambda first, *rest: T.StructType([T.StructField(first, id_type), *(
        T.StructField(name, kind) for name, kind in rest)])
    long = T.LongType()
    return (texts.mapInArrow(pack, schema("id", ("rank", long), ("packed", T.BinaryType())))
            .join(spans, "rank", "left").select("id", "packed", "spans")
            .mapInArrow(cut, schema("doc_id", ("n_bytes", long), ("n_removed", long), ("n_spans", long),
                                    ("kept_sha256", T.StringType()), ("kept", T.BinaryType()))))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what is left."""
    return without_passages(read_table(spark, tables_dir, "documents")).drop("kept")

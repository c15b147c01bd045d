"""Remove passages that stand earlier in the corpus, found through difference-cover anchors.

A passage counts as repeated when ``window_words`` or more of its words, in a row, also
start earlier. Hashing the window at every word would send a row for each word of the
corpus. Anchors are shorter runs of words that start only at positions whose remainder by
``PERIOD`` lies in ``COVER``. Any two remainders can be brought into the cover by one common
shift below the period, so two copies of a window always share an anchor at the same place.

1. Anchors are hashed and brought together in buckets. Of equal anchors in one batch only the
   earliest needs an answer, so that a passage found in many documents does not make one long
   task. Rows travel packed and compressed, as there are nearly half as many anchors as words.
2. Each repeated anchor is linked to its earliest copy. Anchors in a row that lead to the same
   earlier text, at the same distance, prove the whole run repeated.
3. Around the other repeated anchors, whole windows are hashed and compared in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Differences of the cover's members give every remainder by the period.
PERIOD, COVER = 7, (0, 1, 3)
#: Stands for a missing id, and so comes before all others.
NO_ID = -(2**63)
#: Odd numbers: bases of the two running hashes, and a multiplier that spreads bits.
BASES, SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)
#: Bytes of text whose anchors meet in one bucket, about.
BUCKET_BYTES = 32_000_000
#: Packed rows: 48 bits of a hash (the bucket holds more), for windows a second hash, and where the words stand.
PLACE = {"low": "<u4", "high": "<u2", "doc_id": "<i8", "tag": "<u4", "at": "<u4"}
ANCHOR, SPAN = PLACE | {"source": "<i8", "again": "?"}, PLACE | {"more": "<u8", "n": "<u4", "known": "?"}
PACKED = "bucket int, n int, rows binary"


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    found = np.full(size, base, np.uint64)
    found[0] = 1
    return np.cumprod(found, dtype=np.uint64)


class RunHashes:
    """Hashes of any run of words of one text, from running sums."""

    def __init__(self, words: list[bytes], bases: tuple[int, ...] = BASES[:1]):
        self.size = 1 << max(10, len(words).bit_length())
        value, self.bases, self.sums = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), bases, []
        for base in bases:
            self.sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(value * _powers(base, self.size)[: len(words)], dtype=np.uint64))))
            value = (value ^ value >> np.uint64(31)) * SPREAD

    def of(self, start: np.ndarray, n: np.ndarray | int, which: int = 0) -> np.ndarray:
        """Hash of the ``n`` words from each ``start`` on."""
        sums, back = self.sums[which], _powers(pow(self.bases[which], -1, 2**64), self.size)
        return (sums[start + n] - sums[start]) * back[start]


def _spread(*values: np.ndarray) -> np.ndarray:
    """One number from several, with all bits mixed."""
    found = np.zeros(len(values[0]), np.uint64)
    for v in values:
        found = (found ^ v.astype(np.int64).view(np.uint64)) * SPREAD
        found ^= found >> np.uint64(32)
    return found


def _source(doc: np.ndarray, tag: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Number, never 0, of an earlier text and the distance to the place there."""
    return (_spread(doc, tag, shift) | np.uint64(1)).view(np.int64)


def _first_places(rows: dict[str, np.ndarray], asked: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row that asks, the earliest place with its keys, and whether there are several such rows."""
    first, copies, asking = np.arange(len(asked)), np.zeros(len(asked), bool), np.flatnonzero(asked)
    several = asking[_earliest(*(k[asking] for k in keys))[1]]
    several = several[np.lexsort((rows["tag"][several], rows["at"][several], rows["doc_id"][several]))]
    first[several], copies[several] = several[_earliest(*(k[several] for k in keys))[0]], True
    return first, copies


def _earliest(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first row with the same keys, and whether there are several."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(order)))
    first, many = np.empty(len(order), np.int64), np.empty(len(order), bool)
    first[order], many[order] = np.repeat(order[starts], sizes), np.repeat(sizes > 1, sizes)
    return first, many


def _in_order(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Iterator[int]]:
    """Ids and tags of a batch, and its row numbers by ascending id."""
    ids, tags = (b.column(c).to_numpy() for c in ("doc_id", "tag"))
    return ids, tags, map(int, np.argsort(ids, kind="stable"))


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, kind)


def dealt(rows: dict[str, np.ndarray], key: np.ndarray, buckets: int, kinds: dict[str, str]) -> pa.RecordBatch:
    """Rows packed into one for each bucket that the upper bits of ``key`` choose."""
    bucket = (key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    found, starts, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
    rows = rows | {"low": key & np.uint64(0xFFFFFFFF), "high": key >> np.uint64(32) & np.uint64(0xFFFF)}
    columns, pack = [rows[c].astype(kind)[order] for c, kind in kinds.items()], zstandard.ZstdCompressor(level=1)
    packed = [pack.compress(b"".join(c[at : at + n].tobytes() for c in columns)) for at, n in zip(starts, sizes)]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(packed, pa.binary())], ["bucket", "n", "rows"])


def gathered(bucket: pa.Table, kinds: dict[str, str]) -> dict[str, np.ndarray]:
    """All rows of one bucket; ``key`` is what is left of the hash."""
    parts, unpack = {c: [] for c in kinds}, zstandard.ZstdDecompressor()
    for n, packed in zip(bucket.column("n").to_pylist(), bucket.column("rows")):
        rows, at = unpack.decompress(packed.as_py()), 0
        for c, kind in kinds.items():
            parts[c].append(np.frombuffer(rows, kind, n, at))
            at += parts[c][-1].nbytes
    rows = {c: np.concatenate(p) for c, p in parts.items()}
    return rows | {"key": rows.pop("high").astype(np.uint64) << np.uint64(32) | rows.pop("low"), "tag": rows["tag"].astype(np.int64), "at": rows["at"].astype(np.int64)}


def anchor_rows(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Anchors of a batch of texts. Later copies within it already name their ``source``."""
    length = window - PERIOD + 1
    for b in batches:
        ids, tags, rows = _in_order(b)
        texts, hashes, places, counts, who = b.column("text"), [], [], [], []
        for row in rows:
            words = (texts[row].as_py() or b"").split()
            if len(words) >= window:
                at = np.arange(len(words) - length + 1)
                at = at[np.isin(at % PERIOD, COVER)]
                hashes.append(RunHashes(words).of(at, length))
                places.append(at)
                counts.append(len(at))
                who.append(row)
        who = np.repeat(np.array(who, np.int64), counts)
        key, at, doc, tag = _joined(hashes, np.uint64), _joined(places, np.int64), ids[who], tags[who]
        first, many = _earliest(key)
        later = (doc != doc[first]) | (at != at[first])
        sent = later | (first == np.arange(len(key))) | (tag != tag[first])
        source = np.where(later, _source(doc[first], tag[first], at[first] - at), 0)
        # A linked anchor needs no answer, so any bucket will do, and its hash can go.
        key = np.where(later, _spread(doc, tag, at) >> np.uint64(48) << np.uint64(48), key)
        columns = {"doc_id": doc, "tag": tag, "at": at, "source": source, "again": many}
        yield dealt({c: v[sent] for c, v in columns.items()}, key[sent], buckets, ANCHOR)


def linked_anchors(bucket: pa.Table) -> pa.Table:
    """Repeated anchors of one bucket: ``(doc_id, tag, at, source)``; the earliest copies have no source."""
    rows = gathered(bucket, ANCHOR)
    doc, tag, at, source = (rows[c] for c in ("doc_id", "tag", "at", "source"))
    first, copies = _first_places(rows, source == 0, rows["key"])
    later = copies & ((doc != doc[first]) | (at != at[first]))
    source = np.where(later, _source(doc[first], tag[first], at[first] - at), source)
    hit = copies | rows["again"] | (source != 0)
    return pa.table({"doc_id": doc[hit], "tag": tag[hit], "at": at[hit].astype(np.int32), "source": pa.array(source[hit], mask=source[hit] == 0)})


def packed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words joined by one space and compressed, as they are shuffled."""
    pack = zstandard.ZstdCompressor(level=1)
    for b in batches:
        words = [pack.compress(b" ".join((t.as_py() or b"").split())) for t in b.column("text")]
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("tag"), pa.array(words, pa.binary())], ["doc_id", "tag", "words"])


def proven_runs(at: np.ndarray, source: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs whose anchors, without a gap, lead to one earlier text."""
    order = np.lexsort((at, source))
    at, source = at[order], source[order]
    new = np.ones(len(at), bool)
    new[1:] = (source[1:] != source[:-1]) | (np.diff(at) > length)
    start = np.flatnonzero(new)
    first, end = at[start], at[np.append(start[1:], len(at)) - 1] + length if len(at) else at
    long = end - first >= window
    return first[long], end[long]


def _covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open ranges."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0


def span_rows(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs known to be repeated, and hashes of windows around the other repeated anchors."""
    length, unpack = window - PERIOD + 1, zstandard.ZstdDecompressor()
    for b in batches:
        ids, tags, rows = _in_order(b)
        texts, anchors, runs, open_windows = b.column("words"), b.column("anchors"), [], []
        for row in rows:
            if not anchors[row].is_valid:
                continue
            words = unpack.decompress(texts[row].as_py()).split()
            found = anchors[row].values
            at, source = found.field("at").to_numpy().astype(np.int64), found.field("source")
            linked = source.is_valid().to_numpy(zero_copy_only=False)
            start, end = proven_runs(at[linked], source.drop_null().to_numpy(), length, window)
            runs.append((np.full(len(start), row), start, end - start))
            last = len(words) - window + 1
            near = _covered(np.clip(at - PERIOD + 1, 0, last), np.minimum(at + 1, last), last)
            ask = np.flatnonzero(near & ~_covered(start, end - window + 1, last))
            if len(ask):
                hashes = RunHashes(words, BASES)
                open_windows.append((np.full(len(ask), row), ask, hashes.of(ask, window), hashes.of(ask, window, 1)))
        who, at, n = (_joined([r[i] for r in runs], np.int64) for i in range(3))
        row, ask, one, two = (_joined([w[i] for w in open_windows], k) for i, k in enumerate((np.int64, np.int64, np.uint64, np.uint64)))
        first, _ = _earliest(one, two)
        later = (ids[row] != ids[row][first]) | (ask != ask[first])
        sent = later | (first == np.arange(len(ask))) | (tags[row] != tags[row][first])
        who, at, n = np.r_[who, row[sent]], np.r_[at, ask[sent]], np.r_[n, np.full(sent.sum(), window)]
        known, none = np.r_[np.ones(len(at) - sent.sum(), bool), later[sent]], np.zeros(len(at) - sent.sum(), np.uint64)
        key = np.where(known, _spread(ids[who], tags[who], at) >> np.uint64(48) << np.uint64(48), np.r_[none, one[sent]])
        columns = {"doc_id": ids[who], "tag": tags[who], "at": at, "more": np.where(known, np.uint64(0), np.r_[none, two[sent]]), "n": n, "known": known}
        yield dealt(columns, key, buckets, SPAN)


def repeated_spans(bucket: pa.Table) -> pa.Table:
    """Runs of one bucket that also start earlier: ``(doc_id, tag, at, n)``."""
    rows = gathered(bucket, SPAN)
    doc, at = rows["doc_id"], rows["at"]
    first, _ = _first_places(rows, ~rows["known"], rows["key"], rows["more"])
    hit = rows["known"] | (doc != doc[first]) | (at != at[first])
    return pa.table({"doc_id": doc[hit], "tag": rows["tag"][hit], "at": at[hit].astype(np.int32), "n": rows["n"][hit].astype(np.int32)})


def kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their spans."""
    unpack = zstandard.ZstdDecompressor()
    for b in batches:
        kept, total, removed = [], [], []
        for packed, spans in zip(b.column("words"), b.column("spans")):
            words = unpack.decompress(packed.as_py()).split()
            total.append(len(words))
            if spans.is_valid:
                at, n = (spans.values.field(c).to_numpy().astype(np.int64) for c in ("at", "n"))
                words = [words[i] for i in np.flatnonzero(~_covered(at, at + n, len(words)))]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        columns = [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), *columns], ["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` of each row of ``docs(doc_id, text)``.

    Words are separated by ASCII white space. A word is removed if any ``window_words``
    words in a row that hold it also start earlier: in a smaller ``doc_id``, or further up in
    the same document. What is left is joined by one space. All windows are judged on the
    texts as given. Null and blank texts have no words. Missing ids come first. Rows that
    repeat an id and a start are not earlier than each other, so repeated rows keep the same
    words. Further columns are ignored. ``window_words`` must be at least twice the period
    less one, so that neighbouring anchors meet.
    """
    if window_words < 2 * PERIOD - 1:
        raise ValueError(f"window_words must be at least {2 * PERIOD - 1}")
    tag = F.xxhash64("text").bitwiseAND((1 << 32) - 1)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), tag.alias("tag"), F.col("text").cast("binary").alias("text"))

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(size // BUCKET_BYTES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    anchors = rows.mapInArrow(lambda b: anchor_rows(b, window_words, buckets), PACKED).groupBy("bucket")
    anchors = anchors.applyInArrow(linked_anchors, "doc_id long, tag long, at int, source long")
    anchors = anchors.groupBy("doc_id", "tag").agg(F.collect_set(F.struct("at", "source")).alias("anchors"))

    # Both joins are outer ones, so that they share one shuffle of the words.
    packed = rows.mapInArrow(packed_words, "doc_id long, tag long, words binary")
    spans = packed.join(anchors, ["doc_id", "tag"], "left").mapInArrow(lambda b: span_rows(b, window_words, buckets), PACKED)
    spans = spans.groupBy("bucket").applyInArrow(repeated_spans, "doc_id long, tag long, at int, n int")
    spans = spans.groupBy("doc_id", "tag").agg(F.collect_set(F.struct("at", "n")).alias("spans"))

    kept = packed.join(spans, ["doc_id", "tag"], "left").mapInArrow(kept_rows, "doc_id long, text string, n_words long, n_removed long")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))

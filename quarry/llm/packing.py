"""Pack documents into as few fixed-length token sequences as possible.

What matters for packing is only how many pieces have each length, a table of at
most ``capacity`` numbers however large the corpus is. The plan is made on it: first
the dominance rules of Martello and Toth fix sequences that no better packing can
avoid, then the rest is packed best fit, longest first. Spark then deals the pieces
of each length out to the places that the plan has for it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import tokenizer_path, worker_encoder
from quarry.session import stored

#: Pieces of one length that are numbered together in one task.
BUCKET_PIECES = 4000

Plan = list[tuple[tuple[int, ...], int]]


def dominant(length: int, left: Counter[int], lengths: list[int], capacity: int) -> tuple[int, ...] | None:
    """Pieces that go with ``length`` in a sequence no other choice can beat, or None.

    ``lengths`` are those left, ascending, and ``length`` is the longest. Alone if
    nothing fits beside it. With the longest that fits, if that fills the sequence or
    if no two fit. With that one also if it is as long as any two that fit together.
    """
    room = capacity - length
    have = lambda x, n=1: left[x] >= n + (x == length)
    at = bisect_left(lengths, room + 1) - 1
    while at >= 0 and not have(lengths[at]):
        at -= 1
    if at < 0:
        return ()
    best = lengths[at]
    small = [x for x in lengths[:2] if have(x)]
    least_two = 2 * small[0] if small and have(small[0], 2) else sum(small) if len(small) == 2 else capacity
    if best == room or least_two > room:
        return (best,)
    # Three or more smaller ones never fit if three of the least exceed the room.
    if 3 * lengths[0] > room:
        low, high, most = 0, at, 0
        while low <= high:
            pair = lengths[low] + lengths[high]
            if pair > room:
                high -= 1
            else:
                most = max(most, pair) if low != high or have(lengths[low], 2) else most
                low += 1
        if best >= most:
            return (best,)
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Sequences as (lengths in order, how many of them) for ``counts`` of pieces by length.

    The number of different sequences stays within a few for each length.
    """
    left = Counter({k: n for k, n in counts.items() if n > 0})
    plan: Plan = []
    lengths = sorted(left)
    while lengths:
        length = lengths[-1]
        others = dominant(length, left, lengths, capacity)
        if others is None:
            break
        need = Counter((length, *others))
        times = min(left[k] // n for k, n in need.items())
        plan.append(((length, *others), times))
        for k, n in need.items():
            left[k] -= n * times
            if not left[k]:
                del lengths[bisect_left(lengths, k)]
                del left[k]
    return plan + best_fit(left, capacity)


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best fit decreasing, for all pieces of a length and all sequences of a kind at once."""
    open_by_room: dict[int, Plan] = {}
    rooms: list[int] = []

    def put(room: int, lengths: tuple[int, ...], times: int) -> None:
        if times:
            if room not in open_by_room:
                open_by_room[room] = []
                rooms.insert(bisect_left(rooms, room), room)
            open_by_room[room].append((lengths, times))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        changed: list[tuple[int, tuple[int, ...], int]] = []
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                changed += [(capacity - fit * length, (length,) * fit, n // fit), (capacity - n % fit * length, (length,) * (n % fit), int(n % fit > 0))]
                break
            room = rooms[at]
            lengths, times = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room], rooms[at]
            fit = room // length
            full = min(times, n // fit)
            rest = min(n - full * fit, fit - 1) if full < times else 0
            changed += [(room - fit * length, lengths + (length,) * fit, full), (room - rest * length, lengths + (length,) * rest, int(rest > 0))]
            changed.append((room, lengths, times - full - int(rest > 0)))
            n -= full * fit + rest
        for item in changed:
            put(*item)
    return [p for plans in open_by_room.values() for p in plans]


def places(plan: Plan) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, pieces a sequence, first sequence, offset), ascending by rank."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter[int] = Counter()
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length, n in sorted(Counter(lengths).items(), reverse=True):
            rows.setdefault(length, []).append((used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return {k: np.array(v, np.int64) for k, v in rows.items()}


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of the token ids of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for b in batches:
            out: list[list] = [[], [], [], [], []]
            for doc_id, ids in zip(b.column("doc_id").to_pylist(), encoder.encode(b.column("text").to_pylist())):
                total = len(ids) // 4
                start = 0
                for piece in range(-(-total // capacity)):
                    end = start + ((total - 1) % capacity + 1 if piece == 0 else capacity)
                    for column, value in zip(out, (doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end]))):
                        column.append(value)
                    start = end
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """One row for each piece of ``docs(doc_id, text)`` with its sequence and offset there.

    A document is its token ids and the end mark. Only documents longer than
    ``capacity`` are cut, into full pieces after a first one that may be shorter.
    A null or empty text is the end mark alone. Rows repeated in the input are packed
    one by one; null ids are allowed, and other columns are ignored.
    """
    pieces = stored(cut_pieces(docs, tokenizer_path(tokenizer), capacity), "pieces")
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = docs.sparkSession.sparkContext.broadcast(places(plan_packing(lengths, capacity)))

    # Rank of each piece among those of its length: counts of the buckets before its own, then inside it.
    buckets = max(1, -(-max(lengths.values(), default=1) // BUCKET_PIECES))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(inside) - 1).join(sizes, ["length", "bucket"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank = (b.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                rows = table.value[int(length[at[0]])]
                first, each, start, begin = rows[np.searchsorted(rows[:, 0], rank[at], "right") - 1].T
                sequence[at] = start + (rank[at] - first) // each
                offset[at] = begin + (rank[at] - first) % each * length[at]
            columns = [b.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], names)

    return ranked.mapInArrow(assign, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")

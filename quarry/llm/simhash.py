"""Near-duplicate documents by SimHash, searched through a Gray-ordered hierarchy.

A fingerprint has 64 bits; texts that share most word shingles differ in few of
them. Sorting fingerprints by their rank in the Gray code keeps neighbours
together, so that runs of them share a masked pattern of leading bits. These
shared patterns form the nodes of a hierarchy. A search goes down from the upper
nodes, adds up the differing bits, and leaves a whole node as soon as the sum
exceeds the limit. It is exact: no pair within the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import GROUP, bits_for, paired_blocks
from quarry.llm.components import local_roots
from quarry.operators.links import connected_components
from quarry.session import stored

BITS = 64
SEED = 42
#: Distinct fingerprints for each upper node, and the most in one block of a node.
NODE_ROWS, BLOCK_ROWS = 2000, 20_000
#: Bits that each lower level of the hierarchy adds to the shared pattern.
LEVEL_BITS = 8
VISITORS_AT_ONCE = 4096
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, ASCII letters lower-cased.

    Words are separated by ASCII white space. A text with fewer words than a
    shingle counts as one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    ones, n = np.zeros((8, 8), np.int64), 0
    for batch in batched((xxhash.xxh64_intdigest(s, SEED) for s in shingles), 1 << 16):
        values = np.array(batch, ">u8").view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
        ones += np.bincount(values.ravel(), minlength=8 * 256).reshape(8, 256) @ BITS_OF_BYTE
        n += len(batch)
    return int.from_bytes(np.packbits(ones.ravel() * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint long)`` of each row of ``docs(doc_id, text)``; bits as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([text_fingerprint(t.as_py(), shingle_words) for t in b.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each unsigned fingerprint in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(residents: np.ndarray, visitors: np.ndarray, upper_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a resident and a visitor that differ in at most ``max_bits`` bits.

    All residents share their ``upper_bits`` leading bits. Residents are sorted
    by Gray rank; at each level, runs with the same masked pattern are one node.
    """
    order = np.argsort(gray_rank(residents), kind="stable")
    sorted_prints = residents[order]
    who, start, end = np.arange(len(visitors)), np.zeros(len(visitors), np.int64), np.full(len(visitors), len(residents))
    depth = upper_bits
    while len(who):
        depth = min(BITS, depth + LEVEL_BITS)
        pattern = sorted_prints >> np.uint64(BITS - depth)
        first = np.flatnonzero(np.r_[True, pattern[1:] != pattern[:-1]])
        node_of, last = np.searchsorted(first, start, "right") - 1, np.searchsorted(first, end, "left")
        kept = []
        for at in range(0, len(who), VISITORS_AT_ONCE):
            part = slice(at, at + VISITORS_AT_ONCE)
            w, lo, n = who[part], node_of[part], (last - node_of)[part]
            pair = np.repeat(np.arange(len(w)), n)
            node = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n) + lo[pair]
            apart = np.bitwise_count(pattern[first[node]] ^ (visitors[w[pair]] >> np.uint64(BITS - depth)))
            near = apart <= max_bits
            kept.append((w[pair[near]], node[near]))
        who, node = (np.concatenate([k[i] for k in kept]) for i in (0, 1))
        start, end = first[node], np.r_[first, len(residents)][node + 1]
        if depth == BITS:
            break
    return order[start], who


def near_links(prints: DataFrame, max_bits: int, rows: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Every fingerprint lives in the upper node of its leading bits and visits the
    nodes whose pattern is near enough. Of two nodes, only one is visited from
    the other, as a pair needs to meet once. Each group returns a spanning
    forest of what it found, not the pairs.
    """
    upper = bits_for(rows, NODE_ROWS, 2, 24)
    node = F.shiftrightunsigned("id", BITS - upper)
    flips = [sum(1 << i for i in c) for n in range(max_bits + 1) for c in combinations(range(upper), n)]
    homes = prints.select(F.col("fingerprint").alias("id")).withColumn("cell", node)
    visits = homes.withColumn("flip", F.explode(F.array(*map(F.lit, flips)))).withColumn("cell", F.col("cell").bitwiseXOR(F.col("flip")))
    visits = visits.where(F.col("cell") <= node).drop("flip")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ids, resident = group["id"].to_numpy(), group["resident"].to_numpy()
        r, v = ids[resident], ids[~resident]
        at, who = near_pairs(r.view(np.uint64), v.view(np.uint64), upper, max_bits)
        known, index = np.unique(np.concatenate([r[at], v[who]]), return_inverse=True)
        root = local_roots(len(known), *np.split(index, 2))
        return pd.DataFrame({"a": known, "b": known[root]})[known != known[root]]

    return paired_blocks(homes, visits, BLOCK_ROWS).groupBy(GROUP).applyInPandas(search, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint string, component_id)`` for each row of ``docs(doc_id, text)``.

    Fingerprints that differ in at most ``max_bits`` bits are linked; a component
    is everything reachable, named by its smallest ``doc_id``. Null and blank
    texts have fingerprint zero and are linked like any other. Rows repeated in
    the input stay repeated. Null ids take part; a group with no other id has a
    null name. Further columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = near_links(distinct, max_bits, distinct.count())
    roots = connected_components(links)
    named = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = stored(named.select("fingerprint", "root", "first_id"), "named-fingerprints")
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    group = named.join(names, "root").select("fingerprint", "component_id")
    return prints.join(group, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each SimHash group: that of the smallest ``doc_id``.

    Of rows that repeat this id, one is kept. Rows without an id are kept only
    if their whole group has none, and then one of them is. Columns are those of
    ``docs``.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    one_each = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return one_each.dropDuplicates(["doc_id"])

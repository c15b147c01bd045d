"""Prefix tree of conversations: which openings they share, and what sharing them saves.

Every sequence of first turns is a node; conversations that begin with it are its members.

1. Turns are numbered within their conversation and cut into segments of ``SEGMENT`` turns, so
   that no conversation has to fit into a task. A node's name joins the hashes (128 bits) of
   all turns up to it, each hashed with its place, so segments need only know the name before them.
2. Segments with the same start go to one shard. There a double-array trie holds them: a child
   lies at BASE of its parent plus the turn's number, and CHECK names the parent. Following the
   segments through it gives the nodes, with sums over the members. Starts shared by very many
   conversations are dealt to several shards.
3. Nodes found in several shards, such as the root, are merged by name.

Sums over a subtree need no walk up the tree. Each node belongs to its smallest member. A
conversation owns an unbroken last part of its path, and the turns before that part repeat what
smaller ones hold. What a subtree saves is therefore a sum over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored
from quarry.sources.tables import numbered

SEGMENT = 64
#: Turns that meet in one shard, about.
SHARD_TURNS = 50_000
#: Places tried for the children of a node before they go behind the last one.
TRIES = 8
#: Ids that share all but this many low bits are listed together before hashing.
LIST_BITS = 13
NODE = ["hi", "lo"]
SHARD_NODES = (
    "hi long, lo long, up_hi long, up_lo long, depth long, before long, chars long, conv_id long, "
    "n_convs long, deepest long, n_leaves long, saved_tokens long"
)


class DoubleArray:
    """A trie in two arrays: the child of ``s`` by ``code`` is ``base[s] + code``, if ``check`` there is ``s``."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0], self.free, self.end = 0, 1, 1

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add all children of new parents; pairs come sorted."""
        cuts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        for parent, its in zip(parents[cuts].tolist(), np.split(codes, cuts[1:])):
            base = self._room(its)
            self.base[parent] = base
            self.check[base + its] = parent
            self.end = max(self.end, base + int(its[-1]) + 1)

    def _room(self, codes: np.ndarray) -> int:
        low, span = int(codes[0]), int(codes[-1] - codes[0]) + 1
        if self.end + span > len(self.check):
            more = len(self.check) + span
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))
        while self.check[self.free] >= 0:
            self.free += 1
        for at in range(self.free, min(self.free + TRIES, self.end)):
            if (self.check[at - low + codes] < 0).all():
                return at - low
        return self.end - low

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Children of ``states`` by ``codes``; -1 where there is none."""
        at = self.base[states] + codes
        inside = (at > 0) & (at < len(self.check))
        return np.where(inside & (self.check[np.where(inside, at, 0)] == states), at, -1)


def _numbers(*columns: np.ndarray) -> tuple[np.ndarray, int]:
    """Rows numbered by their distinct values, and how many there are."""
    rows = np.ascontiguousarray(np.stack(columns, 1)).view([("", np.int64)] * len(columns)).ravel()
    found, number = np.unique(rows, return_inverse=True)
    return number, len(found)


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Nodes of the segments in one shard, with sums over their members there."""
    get = lambda name: shard.column(name).to_numpy().copy()
    conv, hi, lo, depth, before, turns, repeated, leaf = map(get, ("conv_id", "up_hi", "up_lo", "start", "before", "turns", "repeated", "leaf"))
    lists = {c: shard.column(c).combine_chunks() for c in ("his", "los", "chars")}
    size = lists["his"].value_lengths().to_numpy().astype(np.int64)
    tags_hi, tags_lo, lengths = (v.flatten().to_numpy() for v in lists.values())
    offset = np.cumsum(size) - size
    context, contexts = _numbers(hi, lo)
    turn, kinds = _numbers(tags_hi, tags_lo)
    # Turns get dense ids level by level, in the order of their parents, so that children lie close together.
    ids, known = np.full(contexts + kinds, -1, np.int64), 0
    trie, state, found = DoubleArray(), np.zeros(len(conv), np.int64), []
    for level in range(int(size.max(initial=0)) + 1):
        live = np.flatnonzero(size >= level)
        at = offset[live] + level - 1
        kind = context if level == 0 else contexts + turn[at]
        ordered = kind[np.argsort(state[live], kind="stable")]
        new, first = np.unique(ordered[ids[ordered] < 0], return_index=True)
        ids[new[np.argsort(first)]] = known + np.arange(len(new))
        known += len(new)
        pairs = np.unique(state[live] * len(ids) + ids[kind])
        trie.add(*np.divmod(pairs, len(ids)))
        state[live] = trie.step(state[live], ids[kind])
        up_hi, up_lo, chars = hi[live], lo[live], np.zeros(len(live), np.int64)
        if level:
            hi[live], lo[live], chars = up_hi ^ tags_hi[at], up_lo ^ tags_lo[at], lengths[at]
            depth[live] += 1
        else:
            live = live[depth == 0]  # the root; other starts are nodes of the segment before
            up_hi, up_lo, chars = (x[live] for x in (up_hi, up_lo, chars))
        _, first, node = np.unique(state[live], return_index=True, return_inverse=True)
        sums = {"conv_id": np.full(len(first), np.iinfo(np.int64).max), **{c: np.zeros(len(first), np.int64) for c in ("n_convs", "deepest", "n_leaves", "saved_tokens")}}
        np.minimum.at(sums["conv_id"], node, conv[live])
        np.maximum.at(sums["deepest"], node, turns[live])
        for name, value in (("n_convs", 1), ("n_leaves", leaf[live]), ("saved_tokens", np.maximum(repeated[live] - before[live], 0))):
            np.add.at(sums[name], node, value)
        one = live[first]
        found.append([hi[one], lo[one], up_hi[first], up_lo[first], depth[one], before[one], chars[first], *sums.values()])
        before[live] += chars
    names = [c.split()[0] for c in SHARD_NODES.split(", ")]
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)


def merged_nodes(segments: DataFrame) -> DataFrame:
    """Nodes of all shards; those of one name are one node."""
    start = F.xxhash64("up_hi", "up_lo", F.get("his", F.lit(0)))
    total = segments.agg(F.sum("size")).first()[0] or 0
    rows = segments.withColumn("shard", F.pmod(start, F.lit(total // SHARD_TURNS * 4 + 1)))
    large = rows.groupBy("shard").agg(F.ceil(F.sum(F.col("size") + 1) / SHARD_TURNS).alias("pieces")).where("pieces > 1")
    piece = F.pmod(F.xxhash64("conv_id"), F.coalesce("pieces", F.lit(1)))
    found = rows.join(large, "shard", "left").withColumn("piece", piece).groupBy("shard", "piece").applyInArrow(shard_nodes, SHARD_NODES)
    same = [F.first(c).alias(c) for c in ("up_hi", "up_lo", "depth", "before", "chars")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")]
    return stored(found.groupBy(NODE).agg(*same, F.min("conv_id").alias("conv_id"), F.max("deepest").alias("deepest"), *sums), "nodes")


def turn_segments(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Segments of each conversation, with the name and length of what comes before them."""
    text = {c: F.coalesce(c, F.lit("")) for c in ("role", "text")}
    digest = F.md5(F.concat(F.char_length(text["role"]).cast("string"), F.lit(":"), text["role"], text["text"]).cast("binary"))
    half = lambda at: F.conv(F.substring(digest, at, 16), 16, -10).cast("long")
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", half(1).alias("a"), half(17).alias("b"), F.char_length(text["text"]).cast("long").alias("n"))
    rows = numbered(rows.orderBy("conv_id", F.asc_nulls_first("turn"), "a", "b"), "place").drop("turn")
    first = rows.groupBy("conv_id").agg(F.min("place").alias("first"), F.count("*").alias("turns"))
    rows = rows.join(first, "conv_id").withColumn("at", F.col("place") - F.col("first"))
    rows = rows.select("conv_id", "turns", "at", F.xxhash64("a", "b", "at").alias("hi"), F.xxhash64("at", "b", "a").alias("lo"), "n")

    part = F.floor(F.col("at") / SEGMENT) * SEGMENT
    held = F.sort_array(F.collect_list(F.struct("at", "hi", "lo", "n")))
    parts = rows.groupBy("conv_id", "turns", part.alias("start")).agg(held.alias("held"))
    none = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(first, "conv_id", "left_anti")
    none = none.select("conv_id", F.lit(0).cast("long").alias("turns"), F.lit(0).cast("long").alias("start"), F.array().cast(parts.schema["held"].dataType).alias("held"))
    parts = parts.unionByName(none)

    joined = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))
    earlier = Window.partitionBy("conv_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    over: dict[str, Column] = {"up_hi": F.bit_xor("own_hi"), "up_lo": F.bit_xor("own_lo"), "before": F.sum("own_n")}
    parts = parts.select("conv_id", "turns", "start", F.col("held.hi").alias("his"), F.col("held.lo").alias("los"), F.col("held.n").alias("chars"))
    parts = stored(parts.withColumns({"own_hi": joined("his"), "own_lo": joined("los"), "own_n": F.aggregate("chars", F.lit(0).cast("long"), lambda x, y: x + y), "size": F.size("his")}), "segments")
    sums = parts.select("conv_id", "start", *(F.coalesce(value.over(earlier), F.lit(0)).alias(name) for name, value in over.items()))
    return stored(parts.join(sums, ["conv_id", "start"]), "segments")


def list_digests(ends: DataFrame) -> DataFrame:
    """``(hi, lo, ends_sha256)``: SHA-256 of the ascending, comma-joined ids that end at each node of ``ends(hi, lo, conv_id)``.

    Ids are joined in blocks of bounded size by many tasks; a digest then reads whole blocks in a row.
    """
    block = F.shiftright("conv_id", LIST_BITS).alias("block")
    ids = F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")))
    blocks = ends.groupBy(*NODE, block).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, found = None, None, []
        for b in batches:
            for hi, lo, ids in zip(*(b.column(c).to_pylist() for c in (*NODE, "ids"))):
                if last == (hi, lo):
                    digest.update(b",")
                else:
                    found += [(*last, digest.hexdigest())] if last else []
                    last, digest = (hi, lo), hashlib.sha256()
                digest.update(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*NODE, "ends_sha256"])
                found = []
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*last, digest.hexdigest())], [*NODE, "ends_sha256"])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(run, "hi long, lo long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns(conv_id, turn, role, text)``, from the empty one on.

    ``conv_id`` is the smallest member and ``depth`` the number of turns; together they name a
    node, and ``parent_conv_id`` with the depth before names its parent (null for the root).
    ``n_convs`` counts members, ``n_children`` the nodes one turn deeper, ``n_leaves`` the nodes
    without children in the subtree. ``saved_tokens`` adds up, over the subtree, the characters of
    each node's last text once for every member but one. ``ends_sha256`` is the digest of the
    ids of members that have no further turn, ascending and comma-joined.

    Turns are ordered by ``turn``, null first; turns with equal numbers in a fixed order. Null
    roles and texts are empty. Rows without ``conv_id`` are left out, and repeated rows are turns
    of their own. ``conversations(conv_id)`` may name conversations without turns, which are members
    of the root alone. Without any conversation there is no node. Other columns are ignored.
    """
    segments = turn_segments(turns, turns if conversations is None else conversations)
    unknown = {"repeated": F.lit(0).cast("long"), "leaf": F.lit(0).cast("long")}
    nodes = merged_nodes(segments.withColumns(unknown))
    childless = (F.col("deepest") == F.col("depth")).cast("long")
    owned = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "before"))["before"].alias("owned_from"), F.max(childless).alias("leaf"))
    whole = segments.groupBy("conv_id").agg(*(F.bit_xor(f"own_{c}").alias(c) for c in NODE), F.sum("own_n").alias("all_chars"))
    members = stored(whole.join(owned, "conv_id", "left"), "members")
    facts = members.select("conv_id", F.coalesce("owned_from", "all_chars").alias("repeated"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    nodes = merged_nodes(segments.join(facts, "conv_id"))

    above = nodes.where("depth > 0").groupBy(F.col("up_hi").alias("hi"), F.col("up_lo").alias("lo")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(above, NODE, "left").join(list_digests(members), NODE, "left").join(parents, ["up_hi", "up_lo"], "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )

"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash projects a vector on a few random Gaussian directions and cuts each of these
into cells of equal width; near vectors tend to share a bucket. A query also visits
the buckets next to its own, in the order in which they are likely to hold a
neighbour: by the distance from its projection to the bucket. What several tables
find is merged, and every candidate is ranked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.blocks import GROUP, paired_blocks
from quarry.llm.vectors import comparable, cosines, lengths, matrix, unit
from quarry.session import stored

#: Tables, directions of each, width of a cell for unit vectors, and buckets visited in each table.
TABLES, DIRECTIONS, WIDTH, PROBES = 4, 4, 1.5, 32
#: Furthest cell visited in each direction.
REACH = 2
BLOCK_ROWS = 10_000
SEED = 5


def _bucket(table: int, cells: np.ndarray) -> np.ndarray:
    """One number for each row of cell numbers; buckets that happen to share it are searched together."""
    key = np.full(cells.shape[:-1], table + 1, np.int64)
    for i in range(cells.shape[-1]):
        key = key * np.int64(1_000_003) + cells[..., i]
    return key


def _hashed(vectors: DataFrame, size: int, probes: int) -> DataFrame:
    """``(id, cell, vector)`` for the own bucket and the next likely ones, ``probes`` in all, in each table."""
    steps = np.array(list(product(range(-REACH, REACH + 1), repeat=DIRECTIONS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(SEED)
        # Directions at right angles tell more than independent ones; their length is that of a Gaussian vector.
        tables = [
            (np.linalg.qr(random.normal(size=(size, min(size, DIRECTIONS))))[0] * np.sqrt(size), random.uniform(0, WIDTH, min(size, DIRECTIONS)))
            for _ in range(TABLES)
        ]
        for b in batches:
            rows = unit(matrix(b.column("vector").to_pandas()))
            for table, (directions, shift) in enumerate(tables):
                at = (rows @ directions + shift) / WIDTH
                own = np.floor(at).astype(np.int64)
                moves = steps[:, : own.shape[1]]
                into = (at - own)[:, None, :]
                gap = np.where(moves > 0, moves - into, np.where(moves < 0, into - moves - 1, 0.0))
                order = np.argsort((gap**2).sum(2), axis=1, kind="stable")[:, :probes]
                cells = _bucket(table, own[:, None, :] + moves[order])
                who = pa.array(np.repeat(np.arange(len(rows)), cells.shape[1]))
                yield pa.RecordBatch.from_arrays([b.column("id").take(who), pa.array(cells.ravel()), b.column("vector").take(who)], ["id", "cell", "vector"])

    return vectors.mapInArrow(run, f"id long, cell long, vector {vectors.schema['vector'].dataType.simpleString()}")


def _search(residents: DataFrame, visitors: DataFrame, k: int) -> DataFrame:
    """``(query_id, vec_id, score)``: the ``k`` best residents of each cell for each visitor, with ties by id."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        r, v = group[group["resident"]], group[~group["resident"]]
        ids, vectors = r["id"].to_numpy(), matrix(r["vector"])
        found = []
        for at in range(0, len(v), 256):
            part = v.iloc[at : at + 256]
            who = part["id"].to_numpy()
            scores = cosines(matrix(part["vector"]), vectors)
            scores[who[:, None] == ids[None, :]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            top = np.take_along_axis(scores, best, 1)
            found.append(pd.DataFrame({"query_id": np.repeat(who, best.shape[1]), "vec_id": ids[best].ravel(), "score": top.ravel()}))
        out = pd.concat(found)
        return out[out["score"] > -np.inf]

    return paired_blocks(residents, visitors, BLOCK_ROWS).groupBy(GROUP).applyInPandas(run, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``k`` nearest of ``vectors`` for each of ``queries``.

    Both have the columns vec_id and embedding. Nearness is the cosine in double
    precision, ties go to the smaller id, and a vector is no neighbour of its own id.
    Vectors that cannot be compared take no part (see ``comparable``). A query that
    finds fewer than ``k`` in its buckets is compared with all vectors, in blocks.
    Vectors of each length are searched among themselves.
    """
    points, asked = stored(comparable(vectors), "vectors"), stored(comparable(queries), "queries")
    same = lambda rows, size: rows.where(F.size("vector") == size)
    return reduce(DataFrame.unionByName, [_nearest(same(points, n), same(asked, n), n, k) for n in lengths(asked) or [1]])


def _nearest(points: DataFrame, asked: DataFrame, size: int, k: int) -> DataFrame:
    found = _search(_hashed(points, size, 1), _hashed(asked, size, PROBES), k)
    found = stored(found.distinct(), "candidates")
    served = found.groupBy("query_id").count().where(F.col("count") >= k)
    rest = asked.join(served, asked["id"] == served["query_id"], "left_anti")
    if not rest.isEmpty():
        everywhere = F.lit(0).cast("long").alias("cell")
        found = found.union(_search(points.select("id", everywhere, "vector"), rest.select("id", everywhere, "vector"), k)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

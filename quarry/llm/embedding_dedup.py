"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has a codebook of its own; the pairs of codes form a grid of
cells much finer than either codebook. From its own cell, a vector visits others in
the order of how likely they hold a neighbour at the similarity asked for, until the
chance of having missed one is small enough. All vectors met there are compared
exactly. Equal vectors are searched once and counted as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import GROUP, paired_blocks
from quarry.llm.components import local_roots
from quarry.llm.vectors import comparable, lengths, matrix, unit
from quarry.operators.links import connected_components
from quarry.session import stored

#: Vectors that the codebooks are fitted on, at most, drawn by hash.
SAMPLE = 20_000
#: Mean vectors in a cell, and most codes in a codebook.
CELL_ROWS, MAX_CODES = 200, 256
#: Chance that a neighbour just similar enough lies in a visited cell.
TARGET_RECALL = 0.995
#: Cells weighed at a time, which bounds the memory of a task.
GRID_CELLS = 200_000
BLOCK_ROWS = 4000
#: 128 bits that name a vector, so that equal ones are found without moving them again.
KEY = ["key1", "key2"]


def fit_codebook(rows: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``rows`` by k-means, started from rows drawn at random."""
    random = np.random.default_rng(1)
    centres = rows[random.choice(len(rows), min(codes, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        code = np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)
        size = np.bincount(code, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, code, rows)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def code_chances(rows: np.ndarray, centres: np.ndarray, spread: float) -> np.ndarray:
    """For each row and code, the chance that a neighbour of the row has this code.

    A neighbour differs by about ``spread`` in any direction; it has another code if
    it lies beyond the plane halfway between the two centres.
    """
    squares = (centres**2).sum(1) - 2 * rows @ centres.T
    own = np.argmin(squares, axis=1)
    apart = np.sqrt(np.maximum(((centres[:, None] - centres[None]) ** 2).sum(2), 1e-12))
    margin = (squares - np.take_along_axis(squares, own[:, None], 1)) / (2 * apart[own])
    grid = np.linspace(0, 8, 801)
    tail = np.array([0.5 * math.erfc(x / math.sqrt(2)) for x in grid])
    chance = np.interp(margin / spread, grid, tail)
    np.put_along_axis(chance, own[:, None], 0.5, 1)
    return chance / chance.sum(1, keepdims=True)


def likely_cells(p: np.ndarray, q: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and the cells each visits, most likely first, until their chances add up to ``TARGET_RECALL``.

    ``p`` and ``q`` are the chances of the codes of both halves. Codes are left out only
    at the end of a row's order, where all of them together cannot keep it from the target.
    """
    width, spare = q.shape[1], (1 - TARGET_RECALL) / 20
    orders = [np.argsort(-x, axis=1, kind="stable") for x in (p, q)]
    sorted_chances = [np.take_along_axis(x, o, 1) for x, o in zip((p, q), orders)]
    needed = [np.minimum((np.cumsum(x, axis=1) < 1 - spare).sum(1) + 1, x.shape[1]) for x in sorted_chances]
    by_size = np.argsort(needed[0] * needed[1], kind="stable")
    start = 0
    while start < len(p):
        # Rows that need grids of similar size go together.
        sizes = np.maximum.accumulate(needed[0][by_size[start:]]) * np.maximum.accumulate(needed[1][by_size[start:]])
        take = max(1, int((sizes * np.arange(1, len(sizes) + 1) <= GRID_CELLS).sum()))
        rows = by_size[start : start + take]
        start += take
        m, n = (int(x[rows].max()) for x in needed)
        cell = (orders[0][rows, :m, None] * width + orders[1][rows, None, :n]).reshape(take, -1)
        chance = (sorted_chances[0][rows, :m, None] * sorted_chances[1][rows, None, :n]).reshape(take, -1)
        order = np.argsort(-chance, axis=1, kind="stable")
        chance = np.take_along_axis(chance, order, 1)
        who, at = np.nonzero(np.cumsum(chance, axis=1) - chance < TARGET_RECALL)
        yield rows[who], cell[who, order[who, at]]


def duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding)``.

    Two ids are linked if their cosine, in double precision, is at least
    ``min_cosine``; a component is all that is reachable by links, named by its
    smallest id, which is the one kept. Vectors that cannot be compared (see
    ``comparable``) link with nothing, and vectors of different lengths not with each other. Rows repeated in the input stay repeated, and an
    id counts as one vector. Other columns are ignored.
    """
    keys = (F.xxhash64("vector").alias("key1"), F.xxhash64(F.lit(1), "vector").alias("key2"))
    everyone = stored(comparable(vectors).select("id", "vector", *keys), "vectors")
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    known = [_links(everyone.where(F.size("vector") == n), min_cosine) for n in lengths(everyone)]
    if not known:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    out = ids.join(reduce(DataFrame.unionByName, known), F.col("vec_id") == F.col("id"), "left")
    out = out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(everyone: DataFrame, min_cosine: float) -> DataFrame:
    """``(id, links, root)`` of vectors of one length."""
    groups = everyone.groupBy(KEY).agg(F.min("id").alias("id"), F.any_value("vector").alias("vector"), F.count("*").alias("copies"))
    points = stored(groups, "distinct-vectors")
    drawn = F.xxhash64("id")
    last = points.select(drawn.alias("at")).orderBy("at").limit(SAMPLE).agg(F.max("at")).first()[0]
    sample = points.where(drawn <= last).orderBy(drawn).toPandas()
    rows = unit(matrix(sample["vector"]))
    half = (rows.shape[1] + 1) // 2
    codes = min(MAX_CODES, max(1, round(math.sqrt(points.count() / CELL_ROWS))))
    books = [fit_codebook(part, codes) for part in (rows[:, :half], rows[:, half:])]
    spread = math.sqrt(max(2 - 2 * min_cosine, 1e-9) / rows.shape[1])
    width = len(books[1])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = unit(matrix(b.column("vector").to_pandas()))
            p, q = (code_chances(part, centres, spread) for part, centres in zip((rows[:, :half], rows[:, half:]), books))
            homes = p.argmax(1) * width + q.argmax(1)
            for who, cell in likely_cells(p, q):
                # Of two cells only one is visited from the other, as a pair needs to meet once.
                lower = cell <= homes[who]
                who, cell = who[lower], cell[lower]
                own = [b.column(c).take(pa.array(who)) for c in ("id", "copies", "vector")]
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(cell == homes[who]), *own], ["cell", "home", "id", "copies", "vector"])

    kind = points.schema["vector"].dataType.simpleString()
    met = points.select("id", "copies", "vector").mapInArrow(visits, f"cell long, home boolean, id long, copies long, vector {kind}")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        resident = group["resident"].to_numpy()
        rows, ids, home = unit(matrix(group["vector"])), group["id"].to_numpy(), group["home"].to_numpy()
        r, v = np.flatnonzero(resident), np.flatnonzero(~resident)
        copies, links = group["copies"].to_numpy(float), np.zeros(len(ids))
        a, b = [], []
        for at in range(0, len(r), 512):
            part = r[at : at + 512]
            near = (rows[part] @ rows[v].T >= min_cosine) & (ids[part][:, None] != ids[v][None, :])
            links[part] += near @ copies[v]
            # Vectors at home here are residents as well and are counted as such.
            links[v] += np.where(home[v], 0, copies[part] @ near)
            x, y = np.nonzero(near)
            a.append(part[x])
            b.append(v[y])
        names, number = np.unique(ids, return_inverse=True)
        root = names[local_roots(len(names), number[np.concatenate(a)], number[np.concatenate(b)])][number]
        out = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": root})
        return out[(out["links"] > 0) | (out["id"] != out["root"])]

    cells = paired_blocks(met.where("home"), met, BLOCK_ROWS).groupBy(GROUP)
    found = stored(cells.applyInPandas(compare, "id long, links long, root long"), "vector-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    known = points.join(counts, F.col("id") == F.col("linked"), "left").join(roots, F.col("id") == F.col("node"), "left")
    known = known.select(
        *KEY, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root")
    )
    return everyone.select("id", *KEY).join(known, KEY).select("id", "links", "root")

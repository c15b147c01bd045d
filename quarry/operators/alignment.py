"""Line diff of two texts that may differ in length: the longest common run of agreeing lines.

Lines agree if they are equal without leading and trailing spaces, or share a volatile
token. This relation is not transitive, so lines can't be reduced to classes; instead each
baseline line carries the set of candidate lines it agrees with, as the bits of one integer.
A row of the classic table is then a few operations on such integers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame

from quarry.operators.regression import IGNORE_TOKENS


def _agreeing(a: Sequence[str], b: Sequence[str], tokens: Sequence[str]) -> list[int]:
    """For each line of ``a``, the lines of ``b`` it agrees with, as bits."""
    places: dict[str, list[int]] = defaultdict(list)
    for j, line in enumerate(b):
        places[line.strip(" ")].append(j)
        for token in tokens:
            if token in line:
                places[f"\n{token}"].append(j)  # no line holds a line end
    bits = {}
    for name, found in places.items():
        held = bytearray(len(b) // 8 + 1)
        for j in found:
            held[j >> 3] |= 1 << (j & 7)
        bits[name] = int.from_bytes(held, "little")
    rows = []
    for line in a:
        row = bits.get(line.strip(" "), 0)
        for token in tokens:
            if token in line:
                row |= bits.get(f"\n{token}", 0)
        rows.append(row)
    return rows


def common_lines(a: Sequence[str], b: Sequence[str], tokens: Sequence[str] = IGNORE_TOKENS) -> list[tuple[int, int]]:
    """As many pairs ``(i, j)`` of agreeing lines as possible, rising in both, none used twice.

    In a row of the table, the zero bits mark where the number of pairs grows. Only every
    so many rows are kept, and those between are computed again on the way back, so memory grows with the
    length of one text times the root of the other's.
    """
    rows, full = _agreeing(a, b, tokens), (1 << len(b)) - 1

    def after(row: int, i: int) -> int:
        hit = row & rows[i]
        return ((row + hit) | (row - hit)) & full

    step = isqrt(len(a)) + 1
    row, kept = full, []
    for i in range(len(a)):
        if i % step == 0:
            kept.append(row)
        row = after(row, i)
    pairs, j = [], len(b)
    for start in range(step * (len(kept) - 1), -1, -step):
        block = [kept[start // step]]
        for i in range(start, min(start + step, len(a))):
            block.append(after(block[-1], i))
        i = len(block) - 1
        while i and j:
            # Zeros up to column j; the last of them is where the current count is first reached.
            grown = ~block[i] & ((1 << j) - 1)
            j = grown.bit_length()
            if not j:
                break
            while i and not block[i - 1] >> (j - 1) & 1:
                i -= 1
            if i:
                i, j = i - 1, j - 1
                pairs.append((start + i, j))
        if not j:
            break
    return pairs[::-1]


def line_diff(baseline: str, candidate: str, tokens: Sequence[str] = IGNORE_TOKENS) -> tuple[int, int, int, str]:
    """Numbers of common, removed and added lines, and all lines in order, marked ' ', '-' or '+'."""
    a, b = baseline.split("\n"), candidate.split("\n")
    pairs = common_lines(a, b, tokens)
    lines, i, j = [], 0, 0
    for to_i, to_j in [*pairs, (len(a), len(b))]:
        lines += [f"-{line}" for line in a[i:to_i]]
        lines += [f"+{line}" for line in b[j:to_j]]
        lines += [f" {line}" for line in a[to_i : to_i + 1]]
        i, j = to_i + 1, to_j + 1
    return len(pairs), len(a) - len(pairs), len(b) - len(pairs), "\n".join(lines)


def aligned_diff(pairs: DataFrame) -> DataFrame:
    """``(key, common, removed, added, diff)`` of each row of ``pairs(key, baseline, candidate)``, none of them null."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, *line_diff(a, b)) for key, a, b in zip(batch["key"], batch["baseline"], batch["candidate"])]
            yield pd.DataFrame(found, columns=["key", "common", "removed", "added", "diff"])

    return pairs.select("key", "baseline", "candidate").mapInPandas(run, "key string, common int, removed int, added int, diff string")

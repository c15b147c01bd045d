"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

An edit touches one place. If one word is cut into two halves, a single edit therefore
leaves one half whole, and the other word holds it where it was, or one place further on.
So every word sends its two halves (its chunks), and the other word all pieces of such a
length that can meet a half within a shift of one (its positional grams). Words that meet
are compared by what is left of them, with one letter taken out, so that words sharing a
common half cost no more than others. Each match is then checked on the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import GROUP, bits_for, paired_blocks
from quarry.session import stored

#: Maximal runs of these are words: ASCII letters, and the letters of western Europe in Unicode's Latin-1 block.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Pieces that meet in one cell, and the most of one side in a task.
CELL_ROWS, BLOCK_ROWS = 10_000, 20_000
#: Longer pieces are hashed by running sums, so that their cost grows in proportion.
SHORT, BASE = 64, 0x9E3779B97F4A7C15


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, UPPER, LOWER)


def word_counts(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``(word, n)`` of all words of ``docs(text)`` that are long and common enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).where(F.char_length("run") >= min_letters)
    written = runs.groupBy("run").agg(F.count("*").alias("n"))
    return written.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def without_each(piece: str) -> Iterator[int]:
    """Hash of ``piece`` without its first letter, without its second, and so on."""
    if len(piece) <= SHORT:
        return (hash(piece[:i] + piece[i + 1 :]) for i in range(len(piece)))
    codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(codes * _powers(len(codes)), dtype=np.uint64)]
    return map(int, sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(BASE, -1, 2**64)))


def whole(piece: str, like: int) -> int:
    """The same hash of all of ``piece``, as a piece of ``like`` letters has it without one."""
    if like <= SHORT:
        return hash(piece)
    return int(np.sum(np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64) * _powers(len(piece)), dtype=np.uint64))


def _powers(n: int) -> np.ndarray:
    found = np.full(n, BASE, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def halves(word: str, half: int, length: int) -> tuple[str, str]:
    """The piece of ``word`` that a word of ``length`` letters can share as its half 0 or 1, and the rest."""
    if half == 0:
        return word[: length // 2], word[length // 2 :]
    cut = len(word) - (length - length // 2)
    return word[cut:], word[:cut]


def near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a cell how many others are near it, and the most frequent of them.

    Residents sent their halves, visitors their grams. Words of one length meet twice, once
    in each role, so only the visitor counts the resident; a longer visitor counts both ways.
    """
    same, shorter = defaultdict(list), defaultdict(list)
    parts = {r: rows[rows["resident"] == r][["id", "n", "half", "length"]].itertuples(index=False, name=None) for r in (True, False)}
    for word, n, half, length in parts[True]:
        shared, rest = halves(word, half, length)
        at = half, length, shared
        for i, key in enumerate(without_each(rest)):
            same[at, i, key].append((word, n))
        shorter[at, whole(rest, len(rest) + 1)].append((word, n))
    found: dict[str, list] = {}

    def count(word: str, other: str, n: int) -> None:
        entry = found.setdefault(word, [0, 0, ""])
        entry[0] += 1
        if (-n, other) < (-entry[1], entry[2]):
            entry[1:] = n, other

    for word, n, half, length in parts[False]:
        shared, rest = halves(word, half, length)
        at, seen = (half, length, shared), set()
        for i, key in enumerate(without_each(rest)):
            if len(word) == length:
                for other, other_n in same.get((at, i, key), ()):
                    other_rest = halves(other, half, length)[1]
                    if other != word and other_rest[:i] == rest[:i] and other_rest[i + 1 :] == rest[i + 1 :]:
                        count(word, other, other_n)
            else:
                for other, other_n in shorter.get((at, key), ()):
                    if other in seen or halves(other, half, length)[1] != rest[:i] + rest[i + 1 :]:
                        continue
                    seen.add(other)
                    if half == 0 or not word.startswith(other[: length // 2]):  # else half 0 finds this pair
                        count(word, other, other_n)
                        count(other, word, n)
    return pd.DataFrame([(w, *e) for w, e in found.items()], columns=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` of each of ``words(word, n)`` that has near words.

    ``near`` is the most frequent of them; of equals, the first in code-point order.
    """
    bits = bits_for(words.count() * 6, CELL_ROWS, 0, 24)
    length = F.char_length("id")
    rows = words.select(F.col("word").alias("id"), "n").withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))

    def placed(pieces: DataFrame) -> DataFrame:
        first, second = F.floor(F.col("length") / 2).cast("int"), F.ceil(F.col("length") / 2).cast("int")
        shared = F.when(F.col("half") == 0, F.substring("id", F.lit(1), first)).otherwise(F.substring("id", length - second + 1, second))
        return pieces.withColumn("cell", F.pmod(F.xxhash64("half", "length", shared), F.lit(1 << bits)))

    chunks = placed(rows.withColumn("length", length))
    grams = placed(rows.withColumn("length", F.explode(F.array(length, length - 1))))
    met = paired_blocks(chunks, grams, BLOCK_ROWS).groupBy(GROUP).applyInPandas(near_in_cell, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    found = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps of ``forms(word, form)`` end, which must not lead in a circle.

    Each round doubles the steps taken.
    """
    roots, open_ends = stored(forms.select("word", F.col("form").alias("root")), "forms"), 1
    while open_ends:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        open_ends = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
    return roots


def spelling_groups(docs: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of each common word of ``docs(text)``.

    Words are runs of letters, A-Z in lower case, with at least ``min_letters`` letters and
    ``min_count`` occurrences (``n``) in all texts. A word's form is the most frequent word one
    edit away, if it occurs at least ``times`` times as often; of equals, the first in code-point
    order. The root is where forms lead, or the word itself. ``n_near`` counts the words one edit
    away. Null and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, so that forms lead to ever more frequent words")
    words = stored(word_counts(docs, min_letters, min_count), "words")
    is_form = F.col("near_n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
    )
    found = stored(found, "spelling")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

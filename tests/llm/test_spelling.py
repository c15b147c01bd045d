"""Spelling variants against a brute-force version that compares every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quarry.llm import spelling

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list, min_letters: int = 5, min_count: int = 3) -> set[tuple]:
    n = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in LETTERS.findall(t or ""))
    n = {w: c for w, c in n.items() if c >= min_count and len(w) >= min_letters}
    near = {w: [x for x in n if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def made_up() -> list:
    """Words with one to three edits, some with repeated, accented or very many letters."""
    pick, words = random.Random(5), ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "éclairs", "éclair", "Àclair", "àclair", "x" * 70 + "y" * 70, "straße", "strasse"]
    for _ in range(150):
        w = "".join(pick.choice("abcé") for _ in range(pick.randint(4, 9)))
        for _ in range(4):
            words.append(w)
            i = pick.randint(0, len(w))
            w = w[:i] + pick.choice(("", "a", "b")) + w[i + pick.randint(0, 1) :]
    long = words[8]
    words += [long[:-1], long[1:], long[:30] + "z" + long[31:], long + "y", "z" + long]
    texts = [" 1".join([w.upper() if pick.random() < 0.2 and w.isascii() else w] * pick.choice((1, 3, 4, 6, 7, 12, 30))) for w in words]
    return texts + [None, "", "12 34", "word"]


@pytest.mark.parametrize("block", [spelling.BLOCK_ROWS, 40])
def test_made_up_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", block)
    texts = made_up()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = [tuple(r) for r in spelling.spelling_groups(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(texts)


def test_words_of_the_tables(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id < 60 or doc_id is null")
    found = {tuple(r) for r in spelling.spelling_groups(docs).collect()}
    assert found == expected([r["text"] for r in docs.collect()])


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []

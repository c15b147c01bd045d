"""Repeated passages against a brute-force version that compares every window."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm.passages import COVER, PERIOD, drop_repeated_passages
from quarry.llm.queries import repeated_passages

SPACE = " \t\n\x0b\f\r"


def split(text: str | None) -> list[str]:
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def expected(rows: list[tuple], window: int) -> list[tuple]:
    first: dict[tuple, tuple] = {}
    place = lambda i, at: (i is not None, i or 0, at)
    words = [(r[0], split(r[1])) for r in rows]
    for i, w in words:
        for at in range(len(w) - window + 1):
            key = tuple(w[at : at + window])
            first[key] = min(first.get(key, place(i, at)), place(i, at))
    found = []
    for i, w in words:
        gone = set()
        for at in range(len(w) - window + 1):
            if first[tuple(w[at : at + window])] < place(i, at):
                gone.update(range(at, at + window))
        found.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return found


def made_up(seed: int) -> list[tuple]:
    """Texts pasted together from shared passages cut at random places, with odd rows."""
    pick = random.Random(seed)
    shared = [[pick.choice("abcdefgh") * pick.randint(1, 9) for _ in range(pick.choice((15, 20, 21, 33, 90)))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(pick.randint(1, 6)):
            some = pick.choice(shared)
            at = pick.randint(0, 12)
            words += some[at : at + pick.randint(10, 80)] + [str(pick.random())] * pick.randint(0, 9)
        rows.append((i, pick.choice(SPACE).join(words)))
    again = "again and " * 60
    return rows + [(7, again), (7, again), (None, again), (None, rows[3][1]), (None, None), (500, None), (501, " \n"), (502, again + "é ü " * 30), (503, "la " * 5000)]


def order(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def test_every_two_remainders_meet_in_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("window, batch", [(20, 10_000), (20, 7), (13, 50)])
def test_made_up_texts_lose_what_stands_earlier(spark, window, batch):
    rows = made_up(window + batch)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, words string, tag int").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = [tuple(r) for r in drop_repeated_passages(docs, window).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert order(found) == order(expected(rows, window))


def test_documents_of_the_tables(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert order(map(tuple, drop_repeated_passages(docs).collect())) == order(expected(rows, 20))


def test_an_empty_table_and_a_window_too_short(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(docs).collect() == []
    with pytest.raises(ValueError):
        drop_repeated_passages(docs, 12)


def test_digests_of_the_kept_words(spark, tables_dir):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, gone in expected(rows, 20)]
    assert order(map(tuple, repeated_passages(spark, tables_dir).collect())) == order(want)

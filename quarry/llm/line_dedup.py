"""Lines that repeat across documents, kept once: in the largest ``doc_id``.

What is known about lines is held in sorted runs, as in a log-structured store.
Each batch of documents is counted, merge-anti-joined with the runs, which drops
keys they already settle, and the rest is added as a new run. Once a level holds
``FANOUT`` runs, they are merged into one run of the next level, so the number of
runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

SPACE = " \t\n\x0b\f\r"
KEY = ["key1", "key2"]
FANOUT = 3
BATCHES = 4


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _key(line: Column) -> list[Column]:
    """128 bits of a line, as two hashes with different seeds."""
    return [F.xxhash64(line).alias("key1"), F.xxhash64(F.lit(1), line).alias("key2")]


def _line_counts(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(key1, key2, docs, last_doc)``: how many rows of ``docs`` hold a line, and the largest id."""
    lines = F.transform(F.split(_lower_ascii(F.col("text")), "\n"), lambda x: F.btrim(x, F.lit(SPACE)))
    lines = docs.select("doc_id", F.explode(F.array_distinct(lines)).alias("line")).where(F.char_length("line") >= min_chars)
    return lines.select("doc_id", *_key(F.col("line"))).groupBy(KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))


class LineRuns:
    """Levelled runs of line counts, each a table sorted by key.

    ``add`` takes a batch of documents, ``repeated`` reads the merged state.
    """

    def __init__(self, min_docs: int = 3, min_chars: int = 20):
        self.min_docs, self.min_chars = min_docs, min_chars
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, batch: DataFrame) -> None:
        """Count the lines of ``batch(doc_id, text)`` and store what the runs do not settle yet."""
        new = _line_counts(batch, self.min_chars).alias("new")
        for run in sum(self.levels, []):
            settled = run.where(F.col("docs") >= self.min_docs).alias("run")
            same = reduce(Column.__and__, (F.col(f"new.{k}") == F.col(f"run.{k}") for k in KEY))
            later = F.col("new.last_doc").isNull() | (F.col("run.last_doc") >= F.col("new.last_doc"))
            new = new.join(settled, same & later, "left_anti")
        self.levels[0].append(self._run(new))
        for level, runs in enumerate(self.levels):
            if len(runs) >= FANOUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._run(self._merged(runs)))
                runs.clear()

    def repeated(self) -> DataFrame:
        """``(key1, key2, last_doc)`` of lines found in at least ``min_docs`` documents."""
        merged = self._merged(sum(self.levels, []))
        return stored(merged.where(F.col("docs") >= self.min_docs).drop("docs"), "repeated-lines")

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(KEY).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def _run(self, rows: DataFrame) -> DataFrame:
        return stored(rows.sortWithinPartitions(*KEY), "line-run")


def repeated_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """Feed ``docs(doc_id, text)`` to the runs in batches, largest ids first, so that early batches settle most keys."""
    cuts = docs.agg(F.percentile_approx("doc_id", [i / BATCHES for i in range(BATCHES - 1, 0, -1)])).first()[0]
    runs, doc_id, above = LineRuns(min_docs, min_chars), F.col("doc_id"), F.lit(True)
    for cut in dict.fromkeys(cuts or []):
        runs.add(docs.where(above & (doc_id >= cut)))
        above = doc_id < cut
    runs.add(docs.where(above | doc_id.isNull()))
    return runs.repeated()


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    A text is split at newlines; a null or empty one is one empty line. Lines
    compare by their key: stripped of ASCII white space at both ends, A-Z in
    lower case. A key of at least ``min_chars`` code points found in at least
    ``min_docs`` rows loses all its lines except in the largest ``doc_id``
    holding it. Every input row is returned; rows that share an id each count as
    a document, and all those with the largest id keep their lines. Rows without
    an id keep lines that no row with an id holds. A null text comes back empty.
    Other columns pass through, except that ``n_lines`` and ``n_dropped`` are set.
    """
    repeated = repeated_lines(docs.select("doc_id", "text"), min_docs, min_chars)
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(_lower_ascii(F.col("text")), "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(SPACE))).where(F.char_length("line") >= min_chars)
    gone = (
        lines.select("doc_id", "text_hash", "at", *_key(F.col("line")))
        .join(repeated, KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
        .agg(F.sort_array(F.collect_set("at")).alias("gone"))
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.split(text, "\n").alias("lines"))
    rows = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash")), "left")
    edges = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size("lines")))
    rows = rows.withColumn("edges", edges)
    between = lambda i: F.slice("lines", F.col("edges")[i - 1] + 2, F.col("edges")[i] - F.col("edges")[i - 1] - 1)
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size("gone") + 1), between))
    rows = rows.select(
        "doc",
        F.when(F.col("gone").isNull(), F.coalesce(F.col("doc.text"), F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return rows.select(*(F.col("doc")[c].alias(c) for c in others), "text", "n_lines", "n_dropped")

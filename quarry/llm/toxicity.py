"""Toxic passages by maximum-scoring segment search.

Each word has a log-odds score of toxic against clean labelled texts. Its counts
are smoothed by a Dirichlet prior centred on the words that share its beginning, so
that unseen inflections of a known word count too. One linear scan finds all
maximal segments of positive total score in a text. The best segment of a clean
text follows an extreme-value (Gumbel) distribution; how unlikely the segments of
a text are under it gives one number, and a logistic curve turns that number into
the probability of the toxic label.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

#: Labelled texts used for learning, at most; a sample drawn by hash.
MAX_TRAINING_DOCS = 12_000
WORD = re.compile(r"[^\W\d_]+")
#: Word beginnings that share evidence, longest first, and the weight of each prior in words.
STEMS, PRIOR_WORDS = (7, 5, 3), 4.0
#: Standard errors by which a score must differ from zero to be used.
SURE = 2.0
#: Cost of each word, which ends a segment once toxic words stop.
DRIFT = 0.7
#: A segment is significant if a clean text has one as good with at most this probability.
SIGNIFICANT = 0.05
EULER = 0.5772156649
#: Words whose scores a task remembers.
CACHED_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem scores, the Gumbel fit of clean texts, and the logistic curve."""

    scores: dict[str, float]
    location: float
    scale: float
    slope: float
    offset: float

    def word_score(self, word: str) -> float:
        """Score of a lower-case word, by the longest known beginning."""
        found = self.scores.get(word)
        if found is None:
            found = next((s for n in STEMS if (s := self.scores.get(word[:n] + "*")) is not None), 0.0)
        return found - DRIFT

    def segments(self, text: str | None, cache: dict[str, float]) -> list[tuple[int, int, float]]:
        """Maximal segments of a text; scores are less the logarithm of its length, which a best segment grows with."""
        words = WORD.findall((text or "").lower())
        distinct = set(words)
        for w in distinct.difference(cache):
            cache[w] = self.word_score(w)
        if all(cache[w] <= 0 for w in distinct):
            return []
        size = math.log(max(len(words), 2))
        return [(a, b, s - size) for a, b, s in distinct_segments(words, cache)]

    def evidence(self, segments: list[tuple[int, int, float]]) -> tuple[float, list[tuple[int, int, float]]]:
        """Sum of the surprise in nats of the significant segments, and these as (first word, end, surprise)."""
        rare = [(a, b, surprise((s - self.location) / self.scale)) for a, b, s in segments]
        found = [x for x in rare if x[2] >= -math.log(SIGNIFICANT)]
        return sum(s for *_, s in found), found

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(evidence) + self.offset))))


def surprise(z: float) -> float:
    """Minus the logarithm of the chance that a standard Gumbel variable exceeds ``z``."""
    return z if z > 30 else -math.log(max(-math.expm1(-math.exp(-max(z, -30.0))), 1e-300))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments of positive total score as (start, end, total), in one pass.

    A segment is maximal if none of its parts scores as much and no larger segment
    with that property holds it. Open candidates are kept with the running total to
    their left and right; a new one joins those it improves on. Each also knows the nearest
    one before it that starts lower, so that none is looked at again and again.
    """
    total, open_segments = 0.0, []
    for i, s in enumerate(scores):
        before, total = total, total + s
        if s <= 0:
            continue
        start, left, right = i, before, total
        end = i + 1
        while True:
            j = len(open_segments) - 1
            while j >= 0 and open_segments[j][2] >= left:
                j = open_segments[j][4]
            if j < 0 or open_segments[j][3] >= right:
                open_segments.append((start, end, left, right, j))
                break
            start, _, left, *_ = open_segments[j]
            del open_segments[j:]
    return [(a, b, right - left) for a, b, left, right, _ in open_segments]


def distinct_segments(words: list[str], scores: dict[str, float]) -> list[tuple[int, int, float]]:
    """Maximal segments in which each word counts once, as repeating it there says nothing new.

    A word counts again once the running total is used up. What lies between the
    segments found is searched by itself, so that words of one segment take nothing
    from the next.
    """
    found, parts = [], [(0, len(words))]
    while parts:
        first, last = parts.pop()
        total, counted, seen, repeated = 0.0, [], set(), False
        for w in words[first:last]:
            s = scores[w]
            if s > 0:
                if w in seen:
                    s, repeated = -DRIFT, True
                else:
                    seen.add(w)
            counted.append(s)
            total += s
            if total <= 0:
                total = 0.0
                seen.clear()
        segments = [(first + a, first + b, s) for a, b, s in maximal_segments(counted)]
        found += segments
        if repeated:
            gaps = zip([first, *(b for _, b, _ in segments)], [*(a for a, *_ in segments), last])
            parts += [(a, b) for a, b in gaps if any(scores[w] > 0 for w in words[a:b])]
    return sorted(found)


def word_scores(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of words and stems from ``labelled(text, toxic)``; only those that speak for toxicity."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    tokens = labelled.select("toxic", F.explode(words).alias("word"))
    counts = tokens.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    stems = [
        counts.where(F.char_length("word") >= n).groupBy(F.concat(F.substring("word", 1, n), F.lit("*")).alias("word")).agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        for n in STEMS
    ]
    base_toxic, base_n = counts.agg(F.sum("toxic"), F.sum("n")).first()
    if not base_toxic:
        return {}
    base = base_toxic / base_n
    for level in stems:
        counts = counts.union(level)
    # Below twice the base rate even after two sightings, a word cannot score above the drift.
    rows = counts.where((F.col("toxic") > 0) & (F.col("toxic") > base * F.col("n"))).toPandas()
    found = {w: (t, n) for w, t, n in zip(rows["word"], rows["toxic"], rows["n"])}
    share: dict[str, float] = {}

    def smoothed(name: str, parents: list[str]) -> float:
        if name not in share:
            prior = smoothed(parents[0], parents[1:]) if parents else base
            toxic, n = found.get(name, (0, 0))
            share[name] = (toxic + PRIOR_WORDS * prior) / (n + PRIOR_WORDS)
        return share[name]

    odds = lambda p: math.log(p / (1 - p))
    for name in found:
        word = name.rstrip("*")
        parents = [word[:n] + "*" for n in STEMS if len(word) >= n and word[:n] + "*" != name]
        smoothed(name, parents)
    error = lambda toxic, n: math.sqrt(1 / toxic + 1 / (n - toxic + PRIOR_WORDS))
    return {w: s for w, seen in found.items() if (s := odds(share[w]) - odds(base)) >= SURE * error(*seen)}


def labelled_texts(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``(text, toxic)`` of at most ``max_docs`` rows of ``labels(doc_id, toxic)``, drawn by hash.

    The sample is taken from the labels alone, so that few texts move.
    """
    drawn = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(max_docs)
    return docs.select("doc_id", "text").join(stored(drawn, "drawn-labels"), "doc_id").select("text", "toxic")


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from the rows of ``labelled(text, toxic)``, a sample of bounded size.

    Two thirds give the word scores; the rest, which these have not seen, gives the
    Gumbel fit of clean texts and the logistic curve. Null labels are left out.
    Without toxic examples every text scores close to zero.
    """
    key = F.xxhash64("text")
    rows = labelled.where(F.col("toxic").isNotNull()).select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = stored(rows.withColumn("part", F.pmod(key, F.lit(3))), "labelled-texts")
    scores = word_scores(sample.where("part > 0"))
    draft = ToxicityModel(scores, 0.0, 1.0, 1.0, 0.0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float] = {}
        for b in batches:
            found = [[s for *_, s in draft.segments(t.as_py(), cache)] for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("toxic"), pa.array(found, pa.list_(pa.float64()))], ["toxic", "segments"])

    held = sample.where("part = 0").select("toxic", "text").mapInArrow(scan, "toxic int, segments array<double>").toPandas()
    best = np.array([max(s, default=0.0) for s in held["segments"]])
    clean = best[(held["toxic"] == 0).to_numpy() & (held["segments"].map(len) > 0).to_numpy()]
    if len(clean) < 2:
        clean = np.zeros(2)
    scale = max(0.5, float(clean.std()) * math.sqrt(6) / math.pi)
    fitted = replace(draft, location=float(clean.mean()) - EULER * scale, scale=scale)
    total = [fitted.evidence([(0, 0, x) for x in s])[0] for s in held["segments"]]
    slope, offset = _logistic(np.log1p(total), held["toxic"].to_numpy(float))
    return replace(fitted, slope=slope, offset=offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak pull to slope 1."""
    w = np.array([1.0, -2.0])
    if not len(x):
        return 1.0, -4.0
    design = np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + 0.1 * (w - [1.0, -2.0])
        w = w - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, passages)`` for each row of ``docs(doc_id, text)``.

    ``score`` is the probability of the toxic label, from 0 to 1. ``passages`` are
    the significant segments with their first word, end and surprise. A null or
    empty text has no passage and the score of one. Whole texts are read, repeated
    rows are scored one by one, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, cache = shared.value, {}
        for b in batches:
            if len(cache) > CACHED_WORDS:
                cache.clear()
            found = [fitted.evidence(fitted.segments(t.as_py(), cache)) for t in b.column("text")]
            scores = [fitted.probability(e) for e, _ in found]
            passages = [[{"start": a, "end": z, "surprise": s} for a, z, s in p] for _, p in found]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())]))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores, pa.float64()), pa.array(passages, kind)], ["doc_id", "score", "passages"])

    schema = "doc_id long, score double, passages array<struct<start:int,end:int,surprise:double>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs`` whose score is below one half, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, cache = shared.value, {}
        for b in batches:
            if len(cache) > CACHED_WORDS:
                cache.clear()
            scores = [fitted.probability(fitted.evidence(fitted.segments(t.as_py(), cache))[0]) for t in b.column("text")]
            yield b.filter(pa.array([s < 0.5 for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

"""Mix sources to target weights by temperature, without losing a document.

The share ``p`` of a source in all tokens becomes a weight ``p ** e``, normalised.
Exponent 1 keeps the natural mix, 0 makes all sources equal. Bisection finds the
smallest exponent whose mix repeats no source too often and is no more even than
asked. The source that is repeated least appears exactly once, so the token budget
of the others is at least one full pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

#: Bisection steps answered by one pass over the source table, and the number of passes.
STEPS, PASSES = 5, 4
#: Documents that are ordered together in one task.
BUCKET_DOCS = 2000


@dataclass(frozen=True)
class Mix:
    """``sources``: one row each with its weight, repeats and cut; ``places``: one row per document."""

    exponent: float
    sources: DataFrame
    places: DataFrame


def _tokens(text: Column) -> Column:
    """Estimated tokens of a byte-level tokenizer, plus the mark that ends a document.

    A quarter for each character and three quarters for each UTF-8 byte beyond its first,
    which holds for scripts with and without spaces between words.
    """
    quarters = 3 * F.octet_length(text).cast("long") - 2 * F.char_length(text)
    return F.coalesce(F.ceil(quarters / 4), F.lit(0)).cast("long") + 1


def _draw(seed: int) -> Column:
    """A number in [0, 1) that depends on the row alone; orders the documents of a source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0**-53)


def _exponent(sources: DataFrame, max_repeats: float, max_entropy: float | None) -> float:
    """Smallest exponent in [0, 1] within both limits, by bisection."""
    low, high = 0.0, 1.0
    p = F.col("share")
    for _ in range(PASSES):
        tries = [low + (high - low) * i / 2**STEPS for i in range(2**STEPS)]
        sums = sources.agg(*(
            F.struct(F.sum(p**e), F.sum(p**e * F.log(p)), F.max(p ** (e - 1)) / F.min(p ** (e - 1))) for e in tries
        )).first()
        fits = []
        for e, (total, logs, repeats) in zip(tries, sums):
            entropy = math.log(total) - e * logs / total
            fits.append(repeats <= max_repeats * (1 + 1e-9) and (max_entropy is None or entropy <= max_entropy))
        first = next((i for i, ok in enumerate(fits) if ok), len(tries))
        if first == 0:
            return low
        low, high = tries[first - 1], tries[first] if first < len(tries) else high
    return high


def plan_mix(docs: DataFrame, max_repeats: float = 2.0, max_entropy: float | None = None, seed: int = 17) -> Mix:
    """Weights, repeats and order for ``docs(doc_id, source, text)``.

    A null source is a source of its own. Null and empty texts count one token.
    An empty table has no sources, and exponent 1.
    """
    sized = stored(docs.select("doc_id", "source", _tokens(F.col("text")).alias("tokens"), _draw(seed).alias("draw")), "mix-documents")
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("source_tokens"), F.count("*").alias("source_docs"))
    everything = totals.agg(F.sum("source_tokens")).first()[0]
    if not everything:
        exponent = 1.0
        totals = stored(totals.withColumn("share", F.lit(1.0)), "mix-sources")
    else:
        totals = stored(totals.withColumn("share", F.col("source_tokens") / F.lit(everything)), "mix-sources")
        exponent = _exponent(totals, max_repeats, max_entropy)
    scale = totals.agg(F.sum(F.col("share") ** exponent), F.min(F.col("share") ** (exponent - 1))).first()
    repeats = F.col("share") ** (exponent - 1) / F.lit(scale[1] or 1.0)
    sources = stored(
        totals.withColumn("weight", F.col("share") ** exponent / F.lit(scale[0] or 1.0))
        .withColumn("repeats", F.greatest(F.lit(1.0), F.round(repeats, 9)))
        .withColumn("whole", F.floor("repeats").cast("int"))
        .withColumn("part_tokens", (F.col("repeats") - F.col("whole")) * F.col("source_tokens"))
        .withColumnRenamed("source", "name"),
        "mix-sources",
    )
    # Running token count in drawn order: over buckets of a source first, then inside each bucket.
    of = F.col("source").eqNullSafe(F.col("name"))
    buckets = F.ceil(F.col("source_docs") / BUCKET_DOCS)
    placed = sized.join(sources, of).withColumn("bucket", F.floor(F.col("draw") * buckets))
    filled = placed.groupBy("name", "bucket").agg(F.sum("tokens").alias("bucket_tokens"))
    ahead = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select(
        F.col("name").alias("bucket_source"), F.col("bucket").alias("bucket_no"), F.coalesce(F.sum("bucket_tokens").over(ahead), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("name", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        placed.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .join(filled, F.col("name").eqNullSafe(F.col("bucket_source")) & (F.col("bucket") == F.col("bucket_no")))
        .withColumn("before", F.col("before") + F.col("start"))
        .withColumn("copies", F.col("whole") + (F.col("before") < F.col("part_tokens")).cast("int"))
        .select("doc_id", "source", "tokens", "draw", "before", "copies", "source_tokens", "weight", "repeats", "whole")
    )
    return Mix(exponent, sources, stored(places, "mix-places"))


def mixed_blocks(docs: DataFrame, max_repeats: float = 2.0, max_entropy: float | None = None, block_tokens: int = 1_000_000) -> DataFrame:
    """The mixed stream: one row for each copy of a document, with its block and place.

    The stream is cut into blocks of about ``block_tokens``. Each block takes from
    every source its weight's share, to within one document, and is permuted by
    ``order_key``. Every document appears at least once; rows repeated in ``docs``
    are placed one by one. Columns other than doc_id, source and text are ignored.
    """
    mix = plan_mix(docs, max_repeats, max_entropy)
    budget = mix.sources.agg(F.sum(F.col("repeats") * F.col("source_tokens"))).first()[0] or 0
    blocks = max(1, round(budget / block_tokens))
    copies = mix.places.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    passed = (F.col("copy") * F.col("source_tokens") + F.col("before")) / (F.col("repeats") * F.col("source_tokens"))
    return copies.select(
        "doc_id", "source", "copy", "tokens", "weight",
        F.least(F.floor(passed * blocks), F.lit(blocks - 1)).alias("block"),
        F.xxhash64("draw", "copy").alias("order_key"),
    )


def mix_documents(docs: DataFrame, max_repeats: float = 2.0, max_entropy: float | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated as often as its source's budget asks; columns unchanged.

    The partial pass over a source ends at one drawn number, so texts are never
    shuffled: each row is decided by the small source table.
    """
    mix = plan_mix(docs, max_repeats, max_entropy, seed)
    cuts = mix.places.where("copies > whole").groupBy("source").agg(F.max("draw").alias("cut"))
    sources = mix.sources.select("name", "whole").join(cuts, F.col("name").eqNullSafe(F.col("source")), "left").select("name", "whole", "cut")
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("of"), _draw(seed).alias("draw"))
    rows = rows.join(stored(sources, "mix-cuts"), F.col("of").eqNullSafe(F.col("name")))
    copies = F.col("whole") + F.coalesce(F.col("draw") <= F.col("cut"), F.lit(False)).cast("int")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select("doc.*")

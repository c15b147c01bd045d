"""Raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.mixing import mix_documents
from quarry.llm.packing import pack_documents
from quarry.llm.queries import toxicity_model
from quarry.llm.simhash import drop_near_copies
from quarry.llm.toxicity import keep_clean
from quarry.session import new_work_dir, steps_removed, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose probability of the toxic label is below one half."""
    return keep_clean(docs, toxicity_model(spark, tables_dir, docs))


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines found in three or more documents stay only in the last of them."""
    found = drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return found.select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Small sources repeated, up to twice, towards equal weights."""
    return mix_documents(docs, max_repeats=2.0)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("simhash_dedup", drop_copies),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``tables_dir``. Only the last result stays stored."""
    result = new_work_dir(spark, "corpus")
    with steps_removed(spark):
        docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
        STAGES[-1][1](spark, docs, tables_dir).write.parquet(result)
    return spark.read.parquet(result)

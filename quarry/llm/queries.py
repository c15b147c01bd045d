"""One job for each operator over its whole table: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.embedding_dedup import duplicate_vectors
from quarry.llm.html_text import extract_text, learn_weights
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.mixing import mixed_blocks
from quarry.llm.packing import pack_documents
from quarry.llm.passages import drop_repeated_passages
from quarry.llm.secret_scan import scan_secrets, span_list
from quarry.llm.simhash import simhash_groups
from quarry.llm.token_records import read_token_records, write_token_records
from quarry.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity
from quarry.llm.vector_search import nearest_neighbours
from quarry.session import new_work_dir

#: Parts that labelled documents are dealt into by id; part 0 is held out of learning.
FOLDS = 5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame):
    """Learn from the labelled rows of ``docs`` that are not held out."""
    return fit_toxicity(labelled_texts(docs, _table(spark, tables_dir, "labels").where(~held_out())))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, how many were dropped as repeated, and a digest of what stays."""
    found = drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, by cosine."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of the toxic label for each document, and whether it was held out of learning."""
    docs = _table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document's pieces in sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), capacity=2048)


def embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.9."""
    return duplicate_vectors(_table(spark, tables_dir, "embeddings"), min_cosine=0.9)


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of each document."""
    return simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to training blocks, with small sources repeated up to twice."""
    return mixed_blocks(_table(spark, tables_dir, "documents"), max_repeats=2.0)


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of each document, read back from the record files just written."""
    index = write_token_records(_table(spark, tables_dir, "documents"), new_work_dir(spark, "token-records"))
    return read_token_records(spark, index)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, tables_dir, "pages")
    return extract_text(pages, learn_weights(pages))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document by kind, and random strings beside them."""
    found = scan_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind_no"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many stood in passages found earlier, and a digest of what stays."""
    found = drop_repeated_passages(_table(spark, tables_dir, "documents"), window_words=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

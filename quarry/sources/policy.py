"""Policy sources and sinks: the transaction CSV, side lists, the earlier
report, the 30-column report, issue outputs and quote documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions import policy as P
from quarry.functions.text import whole_json
from quarry.session import allow_repeated_keys
from quarry.operators.policy import TEXT_COLUMNS

REPORT_COLUMNS = (
    "portalId", "riskId", "termNumber", "transactionType", "transactionNumber", "transactionStatus",
    "quoteNumber", "active", "inactiveReason", "LOB", "acctId", "acctName", "policyNum", "transType",
    "origStatus", "prevPortalId", "origEffDate", "expDate", "sortDate", "transEffDate",
    "createdEffDate", "origCrEffDate", "endorseEffDate", "cancelEffDate", "transStamp",
    "allowableActions", "convStatus", "failReason", "policyView", "excluded",
)
CHECK_COLUMNS = (
    "termNumber", "transactionType", "transactionNumber", "transactionStatus", "quoteNumber",
    "active", "inactiveReason", "allowableActions", "convStatus", "failReason",
)
MAX_DOCUMENT_BYTES = 5_000_000
CORRUPT = "_corrupt_record"


def _text_schema(columns, corrupt: bool = False) -> StructType:
    fields = [StructField(c, StringType(), True) for c in columns]
    if corrupt:
        fields.append(StructField(CORRUPT, StringType(), True))
    return StructType(fields)


def _csv_options(reader):
    return (
        reader.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _quoted(c: Column) -> Column:
    """A CSV field: always quoted, inner quotes doubled."""
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def write_transactions(txns: DataFrame, path: str, order: str = "lineNo") -> None:
    """Write transactions as the positional CSV extract the migration reads.

    One header line, then one line per row in ``order``; every field is
    quoted with inner quotes doubled. A row with null fields becomes a short
    line holding only its leading non-null fields, as a truncated extract
    would. Lines are range-partitioned by ``order``, so part files hold
    consecutive runs of lines and their names follow file order.
    """
    fields = []
    present = F.lit(True)
    for c in TEXT_COLUMNS:
        present = present & F.col(c).isNotNull()
        fields.append(F.when(present, _quoted(F.col(c))))
    header = txns.sparkSession.createDataFrame([(-1, ",".join(TEXT_COLUMNS))], "_k long, value string")
    lines = txns.select(
        F.col(order).cast("long").alias("_k"), *TEXT_COLUMNS, F.concat_ws(",", *fields).alias("value")
    )
    header = header.select("_k", *[F.lit(None).cast("string").alias(c) for c in TEXT_COLUMNS], "value")
    # Distinct rows sharing a position are written in the order of their fields.
    (
        header.unionByName(lines)
        .repartitionByRange("_k")
        .sortWithinPartitions("_k", *[F.col(c).asc_nulls_first() for c in TEXT_COLUMNS])
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(place, record, file)``: records of the CSV files under ``path`` as text, numbered from 0 in file order.

    Quoted fields may span lines, yet files are read in blocks by many tasks. A line starts a
    record if an even number of quotes stands before it in its file. That number is the sum of
    one count for each earlier block, and a running count within the block. Fields that hold
    a quote must be quoted. Blank lines between records are skipped. Unless its quotes are
    closed, a record takes in all that follows in its file.
    """
    meta = {"file": F.col("_metadata.file_path"), "block": F.col("_metadata.file_block_start"), "at": F.monotonically_increasing_id()}
    lines = spark.read.option("lineSep", "\n").text(path).withColumns(meta)
    block = ["file", "block"]
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    until = lambda window, last: window.rowsBetween(Window.unboundedPreceding, last)
    total = lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0))

    per_block = lines.groupBy(block).agg(F.sum(quotes).alias("quotes"))
    earlier = until(Window.partitionBy("file").orderBy("block"), -1)
    before = per_block.select(*block, total("quotes", earlier).alias("before"))
    in_block = Window.partitionBy(block).orderBy("at")
    lines = lines.join(before, block).withColumn("inside", (F.col("before") + total(quotes, until(in_block, -1))) % 2 == 1)
    lines = lines.where("inside or value not in ('', '\\r')").withColumn("start", (~F.col("inside")).cast("long"))

    # One row for each block, so a single window can number them all.
    earlier = until(Window.orderBy(block), -1)
    first = lines.groupBy(block).agg(F.sum("start").alias("records")).select(*block, total("records", earlier).alias("first"))
    lines = lines.join(first, block).withColumn("place", F.col("first") + total("start", until(in_block, 0)) - 1)
    held = F.sort_array(F.collect_list(F.struct("block", "at", "value")))
    records = lines.groupBy("place").agg(F.min("file").alias("file"), held.alias("held"))
    return records.select("place", F.regexp_replace(F.array_join("held.value", "\n"), "\r$", "").alias("record"), "file")


def read_transactions(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the positional transaction CSV as text with its file order.

    Returns ``(rows, short_lines)``. Fields are taken by position with an
    explicit all-text schema, so nothing is inferred or converted; empty
    fields are ''. ``rowSeq`` is the 0-based position among data lines over
    the part files in name order; the header is the first line of the first
    file. Lines with fewer than 16 fields are returned apart, with their
    ``rowSeq`` and raw text.
    """
    schema = _text_schema(TEXT_COLUMNS, corrupt=True)
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true", "nullValue": "\u0000", "columnNameOfCorruptRecord": CORRUPT,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fields = F.from_csv("record", F.lit(schema.toDDL()), options)
    data = csv_records(spark, path).where("place > 0").select((F.col("place") - 1).alias("rowSeq"), "record", "file", fields.alias("r"))
    # Quoted empty fields read as '' (no text reads as null), so a missing last field marks a short line.
    short = F.col("r")[CORRUPT].isNotNull() | F.col("r")[TEXT_COLUMNS[-1]].isNull()
    rows = data.where(~short).select(*[F.coalesce(F.col("r")[c], F.lit("")).alias(c) for c in TEXT_COLUMNS], "rowSeq")
    rejects = data.where(short).select("rowSeq", F.col("r")["portalId"].alias("portalId"), "file", F.col("record").alias("line"), F.lit("short line").alias("reason"))
    return rows, rejects


def read_history(id_lists: DataFrame) -> DataFrame:
    """Already processed ids: first comma field of each entry, empty ones ignored."""
    ids = id_lists.where(F.col("listName") == "history").select(P.first_field(F.col("portalId")).alias("portalId"))
    return ids.where(F.col("portalId") != "").distinct()


def read_previous(report: DataFrame) -> DataFrame:
    """Checks from an earlier report: for each non-empty id its latest line
    (greatest ``lineNo``) with the ten fields the reconciliation compares."""
    rows = report.where(F.col("portalId") != "")
    latest = rows.groupBy("portalId").agg(
        F.max_by(F.struct(*[F.col(c) for c in CHECK_COLUMNS]), F.col("lineNo")).alias("c")
    )
    return latest.select("portalId", *[F.col("c")[c].alias(c) for c in CHECK_COLUMNS])


def write_report(report: DataFrame, path: str) -> None:
    """30-column CSV with a header; fields holding a comma, quote or newline
    are quoted with doubled quotes; values are written untrimmed."""
    (
        report.select(*REPORT_COLUMNS)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report folder back as text; empty fields are ''."""
    raw = _csv_options(spark.read).schema(_text_schema(REPORT_COLUMNS)).csv(path)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in REPORT_COLUMNS])


def write_issues(issues: DataFrame, path: str) -> None:
    """One issues table partitioned by ``issueCode``: one output per code."""
    issues.write.mode("errorifexists").partitionBy("issueCode").parquet(path)


def classify_documents(docs: DataFrame, id_col: str = "portalId", doc_col: str = "doc") -> DataFrame:
    """Size in UTF-8 bytes, status ('too large', 'unparsable', 'ok') and the
    number of top-level keys of each quote document."""
    allow_repeated_keys(docs.sparkSession)
    size = F.octet_length(F.col(doc_col)).cast("bigint")
    parsed = whole_json(F.col(doc_col))
    is_obj = F.schema_of_variant(parsed).startswith("OBJECT<")
    status = (
        F.when(size >= MAX_DOCUMENT_BYTES, F.lit("too large"))
        .when(parsed.isNull() | ~is_obj, F.lit("unparsable"))
        .otherwise(F.lit("ok"))
    )
    keys = F.size(F.expr("json_object_keys(doc)"))
    return docs.select(
        F.col(id_col).alias("portalId"),
        F.col(doc_col).alias("doc"),
        size.alias("size"),
        status.alias("status"),
    ).withColumn("keys", F.when(F.col("status") == "ok", keys).cast("int"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write ``(portalId, doc)`` rows to a new location as Parquet."""
    docs.select("portalId", "doc").write.mode("errorifexists").parquet(path)


def write_document_store(docs: DataFrame, path: str) -> DataFrame:
    """Write ``(portalId, outcome, doc)`` as a new state of the document store and read it back.

    Documents lie in one folder for each outcome, so those set aside are on record with their reason.
    """
    docs.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return docs.sparkSession.read.schema(docs.schema).parquet(path).select(docs.columns)

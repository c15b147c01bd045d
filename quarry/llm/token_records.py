"""Token ids as length-delimited binary records, with an index for shuffled reads.

A record is: the payload's length (unsigned 64 bits), the masked checksum of these
eight bytes (32 bits), the payload, and its masked checksum (32 bits), all
little-endian. The payload is a document's id (signed 64 bits) followed by its token
ids, as unsigned 16-bit numbers if the vocabulary allows it, else 32-bit. The mask
rotates a CRC-32 and adds a constant, so that checksums of data that holds checksums
stay sound. The index is a Parquet table with the file, offset and size of each record.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import tokenizer_path, vocabulary_size, worker_encoder
from quarry.session import stored

MASK_ADD = 0xA282EAD8
NO_ID = -(2**63)
#: Formats of a record's head, of a checksum and of a document id, and the bytes of a record beside its ids.
HEAD, CHECK, DOC_ID = "<QI", "<I", "<q"
FRAME = sum(map(struct.calcsize, (HEAD, CHECK, DOC_ID)))


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_ADD) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack(CHECK, masked_crc(size)), payload, struct.pack(CHECK, masked_crc(payload))))


def read_records(stream: pa.NativeFile) -> Iterator[bytes]:
    """Payloads of a file from its current position on; a damaged or cut record raises ValueError."""
    while head := stream.read(struct.calcsize(HEAD)):
        if len(head) < struct.calcsize(HEAD) or masked_crc(head[:8]) != struct.unpack(HEAD, head)[1]:
            raise ValueError("damaged record length")
        size = struct.unpack(HEAD, head)[0]
        body = stream.read(size + 4)
        if len(body) < size + 4 or masked_crc(body[:size]) != struct.unpack(CHECK, body[size:])[0]:
            raise ValueError("damaged record")
        yield body[:size]


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system, so that all executors write to the one Spark would choose."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return found.replace("file:/", "file:///", 1) if found.startswith("file:/") and not found.startswith("file://") else found


def parse(payload: bytes, width: int) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a payload whose ids have ``width`` bytes."""
    doc_id = struct.unpack(DOC_ID, payload[:8])[0]
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload, f"<u{width}", offset=8).astype("<u4")


def write_token_records(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs(doc_id, text)`` under ``folder`` in ascending ``doc_id`` order; return the index.

    Each task writes a file of its own under a new name, and only files of tasks that
    succeeded enter the index, so a repeated task leaves no double. ``folder`` must be
    reachable by all executors, through any file system that pyarrow knows; without a scheme
    it lies on Spark's default one. The index has
    a row for each record: part (files in document order), path, offset, size, n_tokens,
    doc_id. Null ids come first; null and empty texts hold the end mark alone.
    """
    path, folder = tokenizer_path(tokenizer), qualified(docs.sparkSession, folder)
    kind = "<u4" if vocabulary_size(path) > 1 << 16 else "<u2"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, offset = worker_encoder(path), 0
        part, file = TaskContext.get().partitionId(), f"{folder}/{uuid4().hex}.records"
        system, name = pafs.FileSystem.from_uri(file)
        out = None
        for b in batches:
            if out is None:
                system.create_dir(name.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(name)
            offsets, sizes, counts = [], [], []
            ids = b.column("doc_id").to_pylist()
            for doc_id, tokens in zip(ids, encoder.encode(b.column("text").to_pylist())):
                tokens = np.frombuffer(tokens, "<u4")
                record = frame(struct.pack(DOC_ID, NO_ID if doc_id is None else doc_id) + tokens.astype(kind).tobytes())
                out.write(record)
                offsets.append(offset)
                sizes.append(len(record))
                counts.append(len(tokens))
                offset += len(record)
            n = len(ids)
            columns = [pa.array([part] * n, pa.int32()), pa.array([file] * n, pa.string()), *(pa.array(c, pa.int64()) for c in (offsets, sizes, counts, ids))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "path", "offset", "size", "n_tokens", "doc_id"])
        if out is not None:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    return stored(ordered.mapInArrow(run, "part int, path string, offset long, size long, n_tokens long, doc_id long"), "token-index")


def read_token_records(spark: SparkSession, index: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each record, read back from the files in the index.

    ``start`` counts the ids of all records before. Each file is one task; a record
    that fails a checksum, or a file shorter than its index, stops the job.
    """
    files = index.groupBy("part", "path").agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("records"), F.max(((F.col("size") - FRAME) / F.col("n_tokens")).cast("int")).alias("width"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                system, name = pafs.FileSystem.from_uri(row["path"])
                start, found = row["start"], []
                with system.open_input_stream(name, buffer_size=1 << 20) as stream:
                    for payload in read_records(stream):
                        doc_id, ids = parse(payload, row["width"])
                        found.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                if len(found) != row["records"]:
                    raise ValueError(f"{row['path']} has {len(found)} records, its index {row['records']}")
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = (index.agg(F.max("part")).first()[0] or 0) + 1
    return files.repartition(tasks).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_documents(wanted: DataFrame) -> DataFrame:
    """``(doc_id, ids array<long>)`` of the index rows in ``wanted``, in the order of its rows within each partition.

    Each record is read by its offset alone, so any shuffled or filtered index will do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            files: dict[str, pa.NativeFile] = {}
            found = []
            for row in b.to_pylist():
                if row["path"] not in files:
                    system, name = pafs.FileSystem.from_uri(row["path"])
                    files[row["path"]] = system.open_input_file(name)
                stream = files[row["path"]]
                stream.seek(row["offset"])
                found.append(parse(next(read_records(stream)), (row["size"] - FRAME) // row["n_tokens"]))
            for stream in files.values():
                stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), pa.array([ids.astype("i8") for _, ids in found], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return wanted.select("path", "offset", "size", "n_tokens").mapInArrow(run, "doc_id long, ids array<long>")

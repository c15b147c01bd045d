"""Streaming reads of input tables that keep receiving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<tables_dir>/<name>.parquet`` as files arrive.

    A folder of part files is streamed directly; a single file is streamed
    from its folder with a file-name filter. The schema is taken from the
    table as it is now, since file streams need a fixed schema.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))

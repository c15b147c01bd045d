"""Regression sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Rejected request objects with their reason, as Parquet."""
    rejects.write.mode("errorifexists").parquet(path)

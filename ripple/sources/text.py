"""Text-file sources: UTF-8 lines from local or distributed storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), split on ``\\n`` only.

    A carriage return, tabs and leading or trailing spaces stay part of the line; an
    empty line gives ``''``. Files are split across tasks like any other scan.
    """
    return spark.read.option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files arriving in a folder, as an unbounded stream."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)

"""Streaming sources over table folders: every new Parquet file is new input.

A streaming Parquet source reads a folder, not a file; ``pathGlobFilter`` picks one
table's files among others. ``maxFilesPerTrigger`` bounds each micro-batch, so a
backlog is worked off in steps whose size the state store can absorb.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripple.session import use_utc
from ripple.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = 1,
                 pattern: str | None = None) -> DataFrame:
    """Stream the files of table ``name`` arriving in ``folder``.

    By default the folder holds files named ``name*.parquet`` side by side. A folder
    given as a pattern with a ``{name}`` field (``/landing/{name}/day=*``) is read as
    that glob instead, each matching folder holding Parquet files of the table.
    """
    use_utc(spark)
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name])
    if "{name}" in folder:
        path = folder.format(name=name)
    else:
        path = folder
        reader = reader.option("pathGlobFilter", pattern or f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)

"""Reading the input tables, as batch frames or as file streams.

Tables are Parquet, one file or folder per table under a base folder.
Batch reads let Catalyst push filters and column pruning into the scan.
Stream reads always declare the schema (file streams never infer it) and
pick the table's files with a glob filter, so a base folder can hold many
tables side by side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch frame of table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def register_tables(spark: SparkSession, base_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Read tables and register each as a temporary view under its own name."""
    frames = {}
    for name in names:
        frames[name] = read_table(spark, base_dir, name)
        frames[name].createOrReplaceTempView(name)
    return frames


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming frame over the Parquet files of table ``name`` with a declared schema.

    New files that appear under the base folder with the table's name are
    picked up by later micro-batches.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_local_file(path):
        # A table stored as one file: watch its folder for files of that name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    # A table stored as a folder (the usual layout on shared storage).
    return reader.parquet(path)


def _is_single_local_file(path: str) -> bool:
    has_scheme = "://" in path and not path.startswith("file://")
    local = path[len("file://"):] if path.startswith("file://") else path
    return not has_scheme and os.path.isfile(local)

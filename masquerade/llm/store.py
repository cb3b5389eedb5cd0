"""Intermediate results that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from masquerade.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows of df, written once to the shared checkpoint folder and read from there.

    Spark removes the files with the frame if
    spark.cleaner.referenceTracking.cleanCheckpoints is set.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

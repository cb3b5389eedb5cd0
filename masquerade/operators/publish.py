"""Publishing results as views, optionally cached, and output statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class ViewExistsError(RuntimeError):
    """A view of that name exists and views are immutable."""


def view_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def check_new_views(spark: SparkSession, names: list[str]) -> None:
    """Raise :class:`ViewExistsError` if a view of one of the names exists or a name occurs twice."""
    for at, name in enumerate(names):
        if name in names[:at] or view_exists(spark, name):
            raise ViewExistsError(f"view {name!r} already exists and views are immutable")


def publish(
    df: DataFrame,
    name: str,
    *,
    immutable: bool = False,
    persist: bool = False,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    materialize: bool = False,
) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and return the view's frame.

    Replaces an earlier view of the name unless ``immutable``, in which case
    an existing name raises :class:`ViewExistsError` and nothing changes.
    With ``persist`` the view is cached at ``storage_level`` and filled at
    once by counting its rows; streaming frames are never cached.  With
    ``materialize`` the rows are first written once to the session's shared
    checkpoint folder (a reliable checkpoint that survives executor loss),
    so later queries on the view read them instead of re-running the rules;
    the output partitioning is kept.
    """
    spark = df.sparkSession
    if materialize and not df.isStreaming:
        from masquerade.session import shared_dir

        shared_dir(spark)
        df = df.checkpoint(eager=True)
    if immutable:
        check_new_views(spark, [name])
        df.createTempView(name)
    else:
        df.createOrReplaceTempView(name)
    if persist and not df.isStreaming:
        spark.catalog.cacheTable(name, storage_level)
        spark.table(name).count()
    return spark.table(name)


@dataclass(frozen=True)
class OutputStats:
    column_count: int
    partition_count: int
    record_count: int | None


STATS_SCHEMA = T.StructType(
    [
        T.StructField("column_count", T.IntegerType(), False),
        T.StructField("partition_count", T.IntegerType(), False),
        T.StructField("record_count", T.LongType(), True),
    ]
)


def output_stats(df: DataFrame, count_records: bool = False) -> OutputStats:
    """Column count, partition count and (on request) record count of a batch output.

    On a cached frame both counts read the cached layout.  On others,
    adaptive execution must run the shuffles of the query to know its
    partitions, and counting records is a job of its own, only run when asked.
    """
    if df.isStreaming:
        raise ValueError("output statistics are not available for streaming frames")
    partitions = df.rdd.getNumPartitions()
    records = df.count() if count_records else None
    return OutputStats(len(df.columns), partitions, records)


def stats_frame(spark: SparkSession, stats: OutputStats) -> DataFrame:
    return spark.createDataFrame([(stats.column_count, stats.partition_count, stats.record_count)], STATS_SCHEMA)

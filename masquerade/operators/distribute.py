"""Output layout: round-robin or hash repartitioning of a published table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.names import quote


def distribute(
    df: DataFrame,
    num_partitions: int | None = None,
    partition_by: Sequence["str | Column"] = (),
) -> DataFrame:
    """Repartition ``df``; with neither option set, return it unchanged (no shuffle).

    * ``num_partitions`` only: round-robin into exactly that many partitions.
    * ``partition_by``: hash partitioning, so equal keys share a partition,
      into ``num_partitions`` partitions or the session default.
    """
    keys = [F.col(quote(c)) if isinstance(c, str) else c for c in partition_by]
    if keys:
        return df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    if num_partitions:
        return df.repartition(num_partitions)
    return df


def with_partition_index(df: DataFrame, name: str = "partition_index") -> DataFrame:
    """Add the index of the partition that holds each row."""
    return df.withColumn(name, F.spark_partition_id())


def row_salt(df: DataFrame, salts: int) -> Column:
    """A number below ``salts`` from a hash of the row's values.

    Unlike a number from the row's position, it stays the same when a retried
    stage delivers the rows in another order.  Map columns cannot be hashed
    and are left out.
    """
    hashed = [F.col(quote(f.name)) for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.pmod(F.xxhash64(*hashed), F.lit(salts))


def distribute_spreading_hot_keys(
    df: DataFrame,
    num_partitions: int,
    key: str,
    hot: list,
    spread: int = 8,
) -> DataFrame:
    """Hash layout by ``key`` in which each hot key may span ``spread`` partitions.

    Rows of a key in ``hot`` get a sub-key from a hash of their values, so a
    retried task assigns the same one, and rows are hashed
    on (key, sub-key).  Every other key keeps sub-key 0 and so still lives
    in exactly one partition.  Use it when one key holds too many rows for a
    single partition; ``hot`` usually comes from
    :func:`masquerade.operators.joins.hot_keys`.
    """
    column = F.col(quote(key))
    sub_key = F.when(column.isin(hot), row_salt(df, spread)).otherwise(F.lit(0))
    return df.repartition(num_partitions, column, sub_key)

"""Coarsening the dates of groups that are too small to be released."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.names import quote
from masquerade.session import shared_dir


def coarsen_rare_groups(
    rows: DataFrame,
    keys: Sequence[str],
    date: str,
    steps: Sequence[Callable[[Column], Column]],
    person: Column,
    fewest_people: int,
    varied: str | None = None,
) -> DataFrame:
    """rows with the ``level`` and ``period`` at which their group is safe.

    Groups share the ``keys`` and the period that ``steps[level]`` makes of
    the date; nulls are equal.  A group is safe with ``fewest_people``
    distinct people and, if ``varied`` names a column, two different values
    of it.  Rows of other groups go on to the next level and are grouped
    there among themselves.  Rows that are safe nowhere get the level
    ``len(steps)`` and a null period.  Each step must be a function of the
    first step's period.

    Only distinct (group, person) pairs are counted, and past the first
    level only those of unsafe groups are left.
    """
    shared_dir(rows.sparkSession)
    # Structs compare with null fields being equal, so they serve as join keys.
    first = F.struct(*[F.col(quote(k)) for k in keys], steps[0](F.col(quote(date))).alias("_first"))
    rows = rows.withColumn("_class", first)
    value = F.col(quote(varied)) if varied else F.lit(0)
    left = rows.select("_class", person.alias("_person"), value.alias("_value")).distinct()
    safe = F.count_distinct("_person") >= fewest_people
    if varied:
        safe = safe & F.coalesce(F.min("_value") != F.max("_value"), F.lit(False))
    placed = []
    for level, step in enumerate(steps):
        period = step(F.col("_class")["_first"]).cast("date").alias("_period")
        left = left.withColumn("_group", F.struct(*[F.col("_class")[k] for k in keys], period))
        left = left.join(left.groupBy("_group").agg(safe.alias("_safe")), "_group").checkpoint()
        at = F.struct(F.lit(level).alias("level"), F.col("_group")["_period"].alias("period"))
        placed.append(left.where("_safe").select("_class", at.alias("_at")).distinct())
        left = left.where("not _safe").select("_class", "_person", "_value")
    return (
        rows.join(reduce(DataFrame.unionByName, placed), "_class", "left")
        .withColumns({"level": F.coalesce(F.col("_at.level"), F.lit(len(steps))), "period": F.col("_at.period")})
        .drop("_class", "_at")
    )

"""Ranges of quasi-identifiers shared by enough people, as narrow as the data allows.

All people start in one group, which is cut in two again and again for as
long as both parts keep enough people (the Mondrian algorithm). Groups that
are too large for one task are cut by counting their values on the cluster.
Smaller ones are each finished within a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.session import stored

#: People in a group that one task finishes.
IN_TASK = 100_000


def final_groups(codes: np.ndarray, fewest: int) -> list[np.ndarray]:
    """Row numbers of each final group, given the ranks of the rows' values (one column each)."""
    rest, final = [np.arange(len(codes))], []
    while rest:
        rows = rest.pop()
        most, cut = 0, None
        for column in range(codes.shape[1]):
            values, counts = np.unique(codes[rows, column], return_counts=True)
            below = counts.cumsum()
            allowed = (below >= fewest) & (len(rows) - below >= fewest)
            if len(values) > most and allowed.any():
                uneven = np.where(allowed, abs(2 * below - len(rows)), len(rows) + 1)
                most, cut = len(values), (column, values[uneven.argmin()])
        if cut:
            low = codes[rows, cut[0]] <= cut[1]
            rest += [rows[low], rows[~low]]
        else:
            final.append(rows)
    return final


def _ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Ranks of a column of doubles: null is lowest, NaN highest."""
    ranks = np.unique(column.to_numpy(), return_inverse=True)[1] + 1
    ranks[column.is_null().to_numpy()] = 0
    return ranks


def _number(df: DataFrame, column: str) -> Column:
    value = F.col(f"`{column}`")
    return (F.unix_date(value) if isinstance(df.schema[column].dataType, T.DateType) else value).cast("double")


def _cuts(rows: DataFrame, numbers: list[str], fewest: int) -> DataFrame:
    """(group, at, value): the column and value at which each group that can be cut is cut."""
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.col(n).alias("value")) for i, n in enumerate(numbers)]))
    counts = rows.select("group", each.alias("of")).groupBy("group", "of.at", "of.value").count()
    every = Window.partitionBy("group", "at")  # one row for each distinct value
    upto = every.orderBy("value")
    counts = counts.select(
        "group", "at", "value",
        F.sum("count").over(upto).alias("below"),
        F.sum("count").over(every).alias("people"),
        F.count("*").over(every).alias("values"),
        F.row_number().over(upto).alias("place"),
    )
    allowed = counts.where((F.col("below") >= fewest) & (F.col("people") - F.col("below") >= fewest))
    choice = F.struct((-F.col("values")).alias("values"), "at", F.abs(2 * F.col("below") - F.col("people")).alias("uneven"), "place", "value")
    return allowed.groupBy("group").agg(F.min(choice).alias("cut")).select("group", "cut.at", "cut.value")


def in_adaptive_groups(people: DataFrame, columns: list[str], fewest: int = 5, in_task: int = IN_TASK) -> DataFrame:
    """people (one row each) with the size of their group and its range in each column.

    Adds people, and <column>_from and <column>_to for each of columns, which
    are numbers or dates. A group is cut by the column with most distinct
    values, where its halves differ least. Equal values stay together, null
    is the lowest value and NaN the highest. Fewer people than `fewest` in
    all give no rows.
    """
    numbers = [f"_{i}" for i in range(len(columns))]
    rows = people.select(F.struct("*").alias("row"), *[_number(people, c).alias(n) for c, n in zip(columns, numbers)])
    rows = stored(rows.withColumn("group", F.lit("")))
    whole = rows.where(F.lit(False))
    while True:
        sizes = rows.groupBy("group").count().where(F.col("count") > in_task).select("group")
        large = rows.join(F.broadcast(sizes), "group", "left_semi")  # at most one group for each in_task people
        if large.isEmpty():
            break
        cuts = stored(_cuts(large, numbers, fewest))
        uncut = sizes.join(cuts, "group", "left_anti")
        whole = whole.unionByName(rows.join(F.broadcast(uncut), "group", "left_semi"))
        value = F.get(F.array(*numbers), F.col("at"))
        above = value.isNotNull() & (F.col("value").isNull() | (value > F.col("value")))
        path = F.when(F.col("at").isNull(), F.col("group")).otherwise(F.concat("group", F.when(above, "1").otherwise("0")))
        rows = rows.join(F.broadcast(uncut), "group", "left_anti").join(F.broadcast(cuts), "group", "left")
        rows = stored(rows.select("row", *numbers, path.alias("group")))

    ends = [T.StructField(f"{c}_{end}", people.schema[c].dataType) for c in columns for end in ("from", "to")]
    own = people.columns
    schema = T.StructType([*people.schema.fields, T.StructField("people", T.LongType()), *ends])

    def finish(table: pa.Table) -> pa.Table:
        codes = np.stack([_ranks(table.column(n)) for n in numbers], axis=1)
        groups = [g for g in final_groups(codes, fewest) if len(g) >= fewest]
        order = np.concatenate([*groups, np.zeros(0, int)])
        sizes = [len(g) for g in groups]
        inner = table.select(own)
        found = [*inner.take(order).columns, pa.array(np.repeat(sizes, sizes).astype(np.int64))]
        for at, column in enumerate(columns):
            for end in (np.argmin, np.argmax):
                rows = np.array([g[end(codes[g, at])] for g in groups], dtype=int)
                found.append(inner.column(column).take(np.repeat(rows, sizes)))
        return pa.table(found, names=schema.names)

    small = rows.select("row.*", *numbers, "group").groupBy("group").applyInArrow(finish, schema)

    def lowest(column: str) -> Column:
        return F.when(F.count(column) == F.count("*"), F.min(column))

    ranges = [f(F.col(f"row.`{c}`")).alias(f"{c}_{end}") for c in columns for f, end in ((lowest, "from"), (F.max, "to"))]
    ranges = whole.groupBy("group").agg(F.count("*").alias("people"), *ranges).where(F.col("people") >= fewest)
    return small.unionByName(whole.select("group", "row").join(F.broadcast(ranges), "group").select("row.*", "people", *[f.name for f in ends]))

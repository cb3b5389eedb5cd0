"""Invented rows that show the same patterns as real ones.

Each column is reduced to classes. The columns that tell most about each other
are linked into a tree, and each invented row draws its classes along that tree:
the first column as often as it occurs, each other one as often as it occurs
beside the class drawn for its parent. Only counts of single classes and of
linked pairs are used, so no real row is copied.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shared_information(classes: DataFrame, columns: list[str]) -> dict[tuple[str, str], float]:
    """Mutual information of each pair of columns, in nats. One number for each pair reaches the driver."""
    pairs = [
        F.struct(F.lit(i).alias("pair"), F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b"))
        for i, (a, b) in enumerate(combinations(columns, 2))
    ]
    counts = classes.select(F.inline(F.array(*pairs))).groupBy("pair", "a", "b").agg(F.count("*").alias("n"))

    def total(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy("pair", *keys))

    ratio = F.col("n") * F.col("all") / (F.col("of_a") * F.col("of_b"))
    counts = counts.select("pair", "n", total().alias("all"), total("a").alias("of_a"), total("b").alias("of_b"))
    found = {r.pair: r.shared for r in counts.groupBy("pair").agg(F.sum(F.col("n") / F.col("all") * F.log(ratio)).alias("shared")).collect()}
    return {pair: found.get(i, 0.0) for i, pair in enumerate(combinations(columns, 2))}


def dependency_tree(information: dict[tuple[str, str], float], columns: list[str]) -> list[tuple[str, str | None]]:
    """Each column with its parent, parents first, so that linked columns share the most information in total."""
    tree: list[tuple[str, str | None]] = [(columns[0], None)]
    while len(tree) < len(columns):
        inside = {column for column, _ in tree}
        bridges = [(a, b) if a in inside else (b, a) for a, b in information if (a in inside) != (b in inside)]
        parent, column = max(bridges, key=lambda p: information.get(p, information.get(p[::-1])))
        tree.append((column, parent))
    return tree


def draw(seed: int, *of: Column | str) -> Column:
    """A number from 0 up to 1 that depends only on the seed and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1 << 52)) / F.lit(float(1 << 52))


def invented_classes(ids: DataFrame, id_column: str, classes: DataFrame, seed: int) -> DataFrame:
    """For each id one class of each column of classes, null being a class of its own."""
    columns = classes.columns
    rows = ids.select(id_column)
    for column, parent in dependency_tree(shared_information(classes, columns), columns):
        beside = F.col(parent) if parent else F.lit(None).cast("string")
        counts = classes.groupBy(beside.alias("beside"), F.col(column).alias("value")).agg(F.count("*").alias("n"))
        upto = Window.partitionBy("beside").orderBy("value")
        share = F.sum("n").over(upto) / F.sum("n").over(Window.partitionBy("beside"))
        shares = counts.select("beside", F.struct(share.alias("upto"), "value").alias("share"))
        shares = shares.groupBy("beside").agg(F.sort_array(F.collect_list("share")).alias("shares"))
        drawn = F.filter("shares", lambda s: s["upto"] > draw(seed, F.lit(column), F.col(id_column)))[0]["value"]
        same = beside.eqNullSafe(F.col("beside"))
        rows = rows.join(shares, same).select(*rows.columns, drawn.alias(column))
    return rows.select(id_column, *columns)

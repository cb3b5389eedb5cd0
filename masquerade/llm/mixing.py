"""Mixing the sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words. Its documents are put in order of
size, their expected copies are summed up along that order after one random
offset, and a document is taken once for each whole number that the sum
passes. Sorting by size keeps the words taken within about one document's
size of the target. Of a few offsets, evenly spaced from the random one, each
source uses that which brings its words nearest to the target.

The order is not made in one task. A source's documents are cut into cells
by size and by a hash; counting the cells tells where each one starts, and
only the rows of one cell are sorted together.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masquerade.llm.store import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated at most so often.
MOST_COPIES = 3
#: So many offsets are compared for each source.
OFFSETS = 32
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """sizes (one row for each source: _key, source_size) with target.

    The sources share all words by weight. One that would be repeated more
    than `most` times stops there and the others share the rest. With the
    sources in order of most * size / weight, that level is the first one at
    which the next source does not overflow. The windows span one row for
    each source, never documents.
    """
    named = Window.orderBy("_key")
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "_key")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    share = F.array(*map(F.lit, weights))
    left = F.sum("source_size").over(filling.rowsBetween(*whole)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.get(share, (F.row_number().over(named) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size").cast("double") * most)
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("fits", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
        .withColumn("level", F.first("fits", ignorenulls=True).over(filling.rowsBetween(*whole)))
        .select("_key", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def with_copies(rows: DataFrame, size: Column, seed: int = 1, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """rows (doc_id, source and others) with source_size, target and copies, the times each row is taken.

    Null sources form one source, the last. A source of empty documents has
    target 0 and is not taken. The same rows and seed give the same copies.
    Columns of rows named like the new ones are replaced.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in rows.drop("source_size", "target", "copies").columns]).alias("row")
    key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("_key")
    rows = rows.select(others, "doc_id", key, size.alias("_size"))
    # Sizes can be costly to compute, so all passes but the last read them from here.
    measured = stored(rows.select("doc_id", "_key", "_size"))
    sizes = measured.groupBy("_key").agg(F.sum("_size").alias("source_size"), F.count("*").alias("docs"))
    sizes = stored(sizes)
    salts = 1 + isqrt(sizes.agg(F.sum("docs")).first()[0] or 0) // 16
    in_cells = {
        "_band": F.floor(8 * F.log1p("_size")).cast("int"),
        "_salt": F.pmod(F.xxhash64("doc_id", "_size"), F.lit(salts)).cast("int"),
    }
    rows, measured = rows.withColumns(in_cells), measured.withColumns(in_cells)
    cell = ["_key", "_band", "_salt"]
    along = Window.partitionBy("_key").orderBy("_band", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = measured.groupBy(*cell).count().select(*cell, F.coalesce(F.sum("count").over(along), F.lit(0)).alias("_before"))
    start = F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    rates = source_targets(sizes, weights).withColumns(
        {"_rate": F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), "_offset": start}
    )
    cells = stored(cells.join(rates, "_key"))
    inside = Window.partitionBy(*cell).orderBy("_size", "doc_id")

    def placed(rows: DataFrame, cells: DataFrame) -> DataFrame:
        ranked = rows.withColumn("_at", F.row_number().over(inside)).join(cells, cell)
        return ranked.withColumn("_at", F.col("_at") + F.col("_before"))

    def copies(shift: Column) -> Column:
        def passed(at: Column) -> Column:
            return F.floor(at * F.col("_rate") + F.col("_offset") + shift)

        return passed(F.col("_at")) - passed(F.col("_at") - 1)

    shifts = [F.lit(k / OFFSETS) for k in range(OFFSETS)]
    off = [F.abs(F.sum(F.col("_size") * copies(shift)) - F.first("target")) for shift in shifts]
    nearest = F.array_min(F.array(*[F.struct(o.alias("off"), shift.alias("shift")) for o, shift in zip(off, shifts)]))
    best = stored(placed(measured, cells).groupBy("_key").agg(nearest["shift"].alias("_shift")))
    return placed(rows, cells.join(best, "_key")).select(
        "row.*", "source_size", "target", copies(F.col("_shift")).alias("copies")
    )


def mixed(docs: DataFrame, seed: int = 1, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """docs (doc_id, text, source and others) as the mix has them: each row as often as it is taken."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = with_copies(rows, F.col("size"), seed, weights)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")

"""Records of one person in a register, found in spite of errors (Fellegi and Sunter's method).

Two records are compared column by column. How much an agreement counts
follows from how often it occurs among records of one person and among
records of different people. The latter is measured on random pairs; the
former is learned by expectation-maximization, without known duplicates.

Only records that agree in some key are compared. A key that very many
records share says little, so there the records must also agree in a second
column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masquerade.session import stored

#: A key shared by more records than this is narrowed by the second column.
COMMON = 100
LEAST_PROBABILITY = 0.5
_ROUNDS = 100


@dataclass(frozen=True)
class Comparison:
    """How a column is compared: the level of agreement of two values, 0 for none. Null values say nothing."""

    column: str
    levels: int
    level: Callable[[Column, Column], Column]


def equal(column: str) -> Comparison:
    return Comparison(column, 2, lambda a, b: (a == b).cast("int"))


def similar_text(column: str, edits: int = 2) -> Comparison:
    """Equal texts, texts that differ in a few characters, or others."""
    return Comparison(column, 3, lambda a, b: F.when(a == b, 2).when(F.levenshtein(a, b, edits) >= 0, 1).otherwise(0))


def near_date(column: str, days: int = 1) -> Comparison:
    """Equal dates, dates a few days apart, or others."""
    return Comparison(column, 3, lambda a, b: F.when(a == b, 2).when(F.abs(F.datediff(a, b)) <= days, 1).otherwise(0))


Pattern = tuple[int | None, ...]


def match_probabilities(
    candidates: dict[Pattern, int], random_pairs: dict[Pattern, int], levels: list[int], pairs: float
) -> dict[Pattern, float]:
    """Probability that two records are one person's, for each pattern of agreement among the candidates.

    pairs is the number of all pairs of records. Those that are no
    candidates are taken for different people.
    """

    def shares(counts: dict[Pattern, float], prior: float) -> list[list[float]]:
        found = []
        for at, size in enumerate(levels):
            totals = [prior] * size
            for pattern, count in counts.items():
                if pattern[at] is not None:
                    totals[pattern[at]] += count
            found.append([t / sum(totals) for t in totals])
        return found

    def likelihood(pattern: Pattern, share: list[list[float]]) -> float:
        return prod(s[level] for s, level in zip(share, pattern) if level is not None)

    different = shares(random_pairs, 0.5)
    same = [[0.1 / (size - 1)] * (size - 1) + [0.9] for size in levels]
    share = min(0.5, 1 / max(pairs, 1) ** 0.5)
    found: dict[Pattern, float] = {}
    for _ in range(_ROUNDS):
        for pattern in candidates:
            yes, no = share * likelihood(pattern, same), (1 - share) * likelihood(pattern, different)
            found[pattern] = yes / (yes + no)
        matches = {pattern: count * found[pattern] for pattern, count in candidates.items()}
        same, share = shares(matches, 0.01), min(0.5, max(sum(matches.values()), 0.5) / max(pairs, 1))
    return found


def duplicate_records(
    register: DataFrame, record: str, comparisons: list[Comparison], keys: list[list[str]], second: Column
) -> DataFrame:
    """(first, second, probability) for each two records that are probably one person's; first is the smaller id.

    register has one row for each record id. keys lists the sets of columns
    in which candidates agree; a key with a null counts for nothing. second
    narrows common keys. Letter case counts, so fold it before.
    """
    compared = F.struct(*[c.column for c in comparisons])
    key = [F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in k]), lambda x: x), F.to_json(F.struct(F.lit(i), *k))) for i, k in enumerate(keys)]
    rows = stored(register.select(F.col(record).alias("id"), compared.alias("of"), F.array_compact(F.array(*key)).alias("keys"), second.alias("second")))
    count = rows.count()

    def pattern(a: str, b: str) -> Column:
        return F.struct(*[c.level(F.col(f"{a}.{c.column}"), F.col(f"{b}.{c.column}")).alias(f"_{i}") for i, c in enumerate(comparisons)])

    def counts(pairs: DataFrame) -> dict[Pattern, int]:
        return {tuple(r.pattern): r["count"] for r in pairs.groupBy("pattern").count().collect()}  # a few levels for each column

    # Neighbours in an order by hash are random pairs.
    mixed = Window.partitionBy(F.pmod(F.xxhash64("id"), F.lit(1 + count // 10_000))).orderBy(F.xxhash64("id", F.lit(1)))
    others = rows.withColumn("other", F.lead("of").over(mixed)).where("other is not null")
    random_pairs = counts(others.select(pattern("of", "other").alias("pattern")))

    keyed = rows.select("id", "of", "second", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    narrowed = F.when(F.col("count") > COMMON, F.col("second")).otherwise("")
    keyed = stored(keyed.join(sizes, "key").select("id", "of", "key", narrowed.alias("narrowed")))
    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.narrowed") == F.col("b.narrowed")) & (F.col("a.id") < F.col("b.id")))
    pairs = pairs.select(F.col("a.id").alias("first"), F.col("b.id").alias("second"), pattern("a.of", "b.of").alias("pattern"))
    pairs = stored(pairs.dropDuplicates(["first", "second"]))
    chances = match_probabilities(counts(pairs), random_pairs, [c.levels for c in comparisons], count * (count - 1) / 2)
    likely = [(pattern, p) for pattern, p in chances.items() if p >= LEAST_PROBABILITY]
    known = rows.sparkSession.createDataFrame(likely, f"pattern {pairs.schema['pattern'].dataType.simpleString()}, probability double")
    return pairs.join(F.broadcast(known), pairs["pattern"].eqNullSafe(known["pattern"])).select("first", "second", "probability")

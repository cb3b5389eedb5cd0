"""How few known points single out a person.

An attacker learns a person's points one by one, in order. People whose first
points are the same have the same candidates: all who hold these points,
whatever else they have. So candidates are kept for each beginning of a
list of points, not for each person, and only as long as there are several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masquerade.session import stored


def points_needed(points: DataFrame, person: str, order: list[str]) -> DataFrame:
    """(person, points, points_needed, candidates_left) for each person in points.

    order names the columns of a point, by which they are learned; repeated
    points count once. points_needed is null if other people hold all of the
    person's points, and candidates_left counts them and the person.
    """
    own = Window.partitionBy("person")
    rows = points.select(F.col(person).alias("person"), F.struct(*order).alias("point")).distinct()
    rows = stored(rows.select("person", "point", F.row_number().over(own.orderBy("point")).alias("place"), F.count("*").over(own).alias("points")))
    numbers = stored(rows.select("point").distinct().select("point", F.monotonically_increasing_id().alias("number")))
    rows = stored(rows.join(numbers, "point").select("person", F.col("number").alias("point"), "place", "points"))
    held = rows.select("person", "point", F.col("place").alias("at"))
    # One row for each person still asked for, and one for each candidate of each beginning.
    asked = rows.where("place = 1").select("person", "points", F.col("point").alias("beginning"))
    candidates = rows.select(F.col("point").alias("beginning"), "person", "place", "points")
    known, found = 1, []
    while True:
        left = candidates.groupBy("beginning").agg(F.count("*").alias("left"))
        judged = stored(asked.join(left, "beginning"))
        ended = judged.where(f"left = 1 or points = {known}")
        found.append(ended.select("person", "points", F.when(F.col("left") == 1, F.lit(known)).alias("needed"), "left"))
        rest = judged.where(f"left > 1 and points > {known}").select("person", "points", "beginning")
        if rest.isEmpty():
            break
        known += 1
        steps = rest.join(held.where(F.col("at") == known), "person").select("person", "points", "beginning", "point")
        longer = stored(steps.select("beginning", "point").distinct().select("*", F.monotonically_increasing_id().alias("longer")))
        asked = steps.join(longer, ["beginning", "point"]).select("person", "points", F.col("longer").alias("beginning"))
        # Candidates are followed by their own later points or by those asked for next, whichever are fewer.
        several = candidates.join(longer.groupBy("beginning").agg(F.count("*").alias("ways")), "beginning")
        few_points, few_ways = several.where("points - place < ways"), several.where("points - place >= ways")
        by_points = few_points.join(held, "person").where("at > place").join(longer, ["beginning", "point"])
        by_ways = few_ways.join(longer, "beginning").join(held, ["person", "point"])
        kept = [F.col("longer").alias("beginning"), "person", F.col("at").alias("place"), "points"]
        candidates = stored(by_points.select(*kept).unionByName(by_ways.select(*kept)))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select(F.col("person").alias(person), "points", F.col("needed").cast("long").alias("points_needed"), F.col("left").alias("candidates_left"))

"""Who was somewhere together with whom, counted without forming pairs.

At a busy place nearly everybody meets somebody, and pairs of stays grow with the
square of the rows. Here the starts and ends of all stays are put in order
once, and running counts tell how many others were there. Places are cut into
days, and each day passes its totals on to the next ones, so that no task sorts
all rows of a busy place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masquerade.session import stored

_EVERYBODY = ""


def _with_running_counts(marks: DataFrame) -> DataFrame:
    """marks with opened and closed, the sources' starts up to and ends before each mark, and number, the start's own place in the order."""
    part = ["place", "scope", "day"]
    opens = (F.col("source") & ~F.col("closing")).cast("long")
    closes = (F.col("source") & F.col("closing")).cast("long")
    earlier = Window.partitionBy("place", "scope").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = marks.groupBy(*part).agg(F.sum(opens).alias("opens"), F.sum(closes).alias("closes"))
    days = days.select(*part, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("opens", "closes")])
    # Starts come before ends of the same moment, as both belong to a stay. Equal marks count together.
    upto = Window.partitionBy(*part).orderBy("at", "closing")
    one_by_one = Window.partitionBy(*part).orderBy("at", "closing", "id").rowsBetween(Window.unboundedPreceding, 0)
    # The finest order comes first: it also serves the other window and the join, so that a task sorts its marks once.
    # Their size is hard to tell when packed, so they keep all of the shuffle's tasks.
    tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = marks.repartition(tasks, *part).withColumn("number", F.sum(opens).over(one_by_one))
    counted = counted.withColumns({"opened": F.sum(opens).over(upto), "closed": F.sum(closes).over(upto)})
    return counted.join(days.hint("merge"), part).select(
        *marks.columns,
        (F.col("opens_before") + F.col("opened")).alias("opened"),
        (F.col("closes_before") + F.col("closed")).alias("closed"),
        (F.col("opens_before") + F.col("number")).alias("number"),
    )


def contacts(stays: DataFrame) -> DataFrame:
    """id, sources and contact_from of each stay that meets a source of another person.

    stays has id (unique), place, person (text, not empty), start and end (both
    included), and source, which marks those to be met; none is null. sources
    counts the sources' stays met, and contact_from is the first shared moment.
    """
    ends = F.array(
        F.struct(F.col("start").alias("at"), F.lit(False).alias("closing")), F.struct(F.col("end").alias("at"), F.lit(True).alias("closing"))
    )
    scopes = F.explode(F.array(F.lit(_EVERYBODY), F.col("person"))).alias("scope")
    marks = stays.where(F.col("start") <= F.col("end")).select("id", "place", "person", "source", F.explode(ends).alias("mark"), "start")
    marks = marks.select("id", "place", "person", "source", "start", "mark.*", scopes).withColumn("day", F.to_date("at"))

    # Others are everybody less the person's own stays.
    everybody = F.col("scope") == _EVERYBODY
    sign = F.when(everybody, 1).otherwise(-1)
    at_start = ~F.col("closing")
    counted = _with_running_counts(marks).groupBy("id", "place", "person", "source", "start").agg(
        F.sum(sign * F.when(at_start, -F.col("closed")).otherwise(F.col("opened"))).alias("sources"),
        F.sum(F.when(at_start, sign * (F.col("opened") - F.col("closed")))).alias("there_at_start"),
        F.sum(F.when(at_start, sign * F.col("opened"))).alias("others_before"),
        F.max(F.when(at_start & everybody, F.col("opened"))).alias("all_before"),
        F.max(F.when(at_start & everybody, F.col("number"))).alias("number"),
        F.max(F.when(at_start & ~everybody, F.col("number"))).alias("own_number"),
    )
    counted = stored(counted)

    # If no other source was there yet, the next one to come is the first contact. A person's own
    # stays in between have the same number of others before them, so the last of them is skipped to.
    sources = counted.where("source")
    between = sources.groupBy("place", "person", (F.col("number") - F.col("own_number")).alias("others_before")).agg(F.max("number").alias("last_own"))
    arrivals = sources.select("place", F.col("number").alias("next"), F.col("start").alias("next_start"))
    met = counted.where("sources > 0").join(between, ["place", "person", "others_before"], "left")
    met = met.withColumn("next", F.greatest("all_before", "last_own") + 1).join(arrivals, ["place", "next"], "left")
    first = F.when(F.col("there_at_start") > 0, F.col("start")).otherwise(F.col("next_start"))
    return met.select("id", "sources", first.alias("contact_from"))

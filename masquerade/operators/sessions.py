"""Sessions: events of one key without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masquerade.names import quote


def sessions(events: DataFrame, key: str, at: str, event: str, pause: str) -> DataFrame:
    """key, session_start, session_end and events (distinct values of event) of each session.

    A pause longer than `pause` (an interval such as "30 minutes") between two
    consecutive events ends a session. Rows with a null key or time belong to
    none. Keys are cut into days, and each day passes its last event and last
    start on to the next ones, so that no task sorts all events of a busy key.
    """
    columns = [F.col(quote(c)).alias(name) for c, name in ((key, "key"), (at, "at"), (event, "event"))]
    rows = events.select(*columns).where("key is not null and at is not null").withColumn("day", F.to_date("at"))
    in_day = Window.partitionBy("key", "day").orderBy("at")
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    last = rows.groupBy("key", "day").agg(F.max("at").alias("last"))
    last = last.select("key", "day", F.max("last").over(earlier).alias("last"))
    before = F.coalesce(F.lag("at").over(in_day), F.col("last"))
    rows = rows.join(last, ["key", "day"]).withColumn("before", before)
    starts = F.col("before").isNull() | (F.col("at") > F.col("before") + F.expr(f"interval {pause}"))
    rows = rows.select("key", "day", "at", "event", F.when(starts, F.col("at")).alias("start"))

    carried = rows.groupBy("key", "day").agg(F.max("start").alias("carried"))
    carried = carried.select("key", "day", F.max("carried").over(earlier).alias("carried"))
    start = F.coalesce(F.max("start").over(in_day), F.col("carried"))
    rows = rows.join(carried, ["key", "day"]).select("key", "at", "event", start.alias("session_start"))
    found = rows.groupBy("key", "session_start").agg(F.max("at").alias("session_end"), F.count_distinct("event").alias("events"))
    return found.withColumnRenamed("key", key)

"""Equi-joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task, so a key holding
a third of the input (a shared walk-in account, a default id) becomes one
straggler task.  ``skew_join`` first finds the hot keys of the large side:
keys holding more than ``hot_share`` of its rows, found with a
frequent-items pass and exact counts of its candidates (two scans, no
shuffle of all distinct keys).  There can be at most ``1 / hot_share`` of
them, so that list has a proven size bound and is shipped as a broadcast.  Rows of hot keys on the large side are spread over
``salts`` sub-keys by a hash of their values; the matching rows of the other side are
copied once per sub-key.  Other keys join as usual.  The result is exactly
the plain join's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masquerade.names import quote
from masquerade.operators.distribute import row_salt

_SALT = "_salt"
_HOT = "_hot"


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.001) -> list:
    """Non-null key values holding more than ``hot_share`` of the rows (at most 1/hot_share).

    A frequent-items pass (one scan, no shuffle, at most 1/hot_share
    counters) proposes candidates, a superset of the hot keys.  A second
    scan counts the candidates exactly, with every other key folded into
    one group, so the shuffle carries at most 1/hot_share + 1 partial
    counts per task whatever the number of distinct keys.
    """
    col = F.col(quote(key))
    found = df.select(col.alias("_k")).stat.freqItems(["_k"], hot_share).first()
    candidates = [v for v in (found[0] if found else []) if v is not None]
    if not candidates:
        return []
    counts = df.select(F.when(col.isin(candidates), col).alias("_k")).groupBy("_k").count().collect()
    total = sum(r["count"] for r in counts)
    return [r["_k"] for r in counts if r["_k"] is not None and r["count"] > hot_share * total]


def skew_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float = 0.001,
    salts: int = 32,
    hot: list | None = None,
) -> DataFrame:
    """Join ``large`` and ``small`` on equal, non-null ``key``, splitting hot keys.

    Both frames must name the key column ``key``; it appears once in the
    output.  ``how`` is ``inner`` or ``left`` (large side kept).  ``hot``
    may pass the hot keys when the caller can find them more cheaply (for
    example from raw ids before a one-to-one pseudonymization); otherwise
    they are measured on ``large``.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    if hot is None:
        hot = hot_keys(large, key, hot_share)
    if not hot:
        return large.join(small, on=key, how=how)
    spark = large.sparkSession
    hot_df = F.broadcast(
        spark.createDataFrame([(k,) for k in hot], large.select(key).schema).withColumn(_HOT, F.lit(True))
    )
    large_salted = (
        large.join(hot_df, on=key, how="left")
        .withColumn(
            _SALT,
            F.when(F.col(_HOT), row_salt(large, salts)).otherwise(F.lit(0)),
        )
        .drop(_HOT)
    )
    small_salted = (
        small.join(hot_df, on=key, how="left")
        .withColumn(
            _SALT,
            F.explode(F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop(_HOT)
    )
    return large_salted.join(small_salted, on=[key, _SALT], how=how).drop(_SALT)


def latest_before(
    asked: DataFrame, events: DataFrame, key: str, at: str, event_at: str, ties: list[str], period: str = "month"
) -> DataFrame:
    """asked with event, a struct of the latest row of events with the same key that is not after it, or null.

    at and event_at name the times; events at the same time go by ties, the
    highest last. One sort puts both tables in order. Keys are cut into
    periods, and each period passes its last event on to the next ones, so
    that no task sorts all rows of a frequent key. Rows with a null key or
    time have no event.
    """
    others = [c for c in events.columns if c not in (event_at, *ties)]
    event = F.struct(*[F.col(quote(c)) for c in (event_at, *ties, *others)])
    parts = [
        events.select(F.col(quote(key)).alias("key"), F.col(quote(event_at)).alias("at"), event.alias("event"), F.lit(None).alias("row")),
        asked.select(F.col(quote(key)).alias("key"), F.col(quote(at)).alias("at"), F.lit(None).alias("event"), F.struct("*").alias("row")),
    ]
    known = F.col("key").isNotNull() & F.col("at").isNotNull()
    rows = parts[0].where(known).unionByName(parts[1].where(known)).withColumn("period", F.date_trunc(period, "at"))
    last = rows.groupBy("key", "period").agg(F.max("event").alias("last"))
    earlier = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("key", "period", F.last("last", ignorenulls=True).over(earlier).alias("last"))
    # Of equal times, events come before what is asked.
    upto = Window.partitionBy("key", "period").orderBy("at", F.col("row").isNotNull(), "event").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("found", F.last("event", ignorenulls=True).over(upto)).where("row is not null").join(last, ["key", "period"])
    found = found.select("row.*", F.coalesce("found", "last").alias("event"))
    unknown = parts[1].where(~known).select("row.*", F.lit(None).alias("event"))
    return found.unionByName(unknown)

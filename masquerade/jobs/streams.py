"""Streaming jobs over the event tables, read as file streams with declared schemas.

Each job runs its stream until all available input is processed
(``availableNow``) and returns the batch view of what the stream wrote:
the sink folder of an append stream, or the sums of a running count.
Sinks and checkpoints live in a fresh folder under the session's shared
folder (``spark.checkpoint.dir``); running a job again with the same
folder resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.functions.rules import keyed_hash_of_number, truncate_seconds
from masquerade.jobs import hooks
from masquerade.jobs.common import RELEASE_KEY, release_template
from masquerade.jobs.releases import release_table
from masquerade.operators.batches import transform_batches
from masquerade.operators.compare import diff
from masquerade.operators.publish import publish
from masquerade.operators.sessions import sessions
from masquerade.session import run_dir
from masquerade.sources.schemas import ACTIVITY_SCHEMA, EVENTS_SCHEMA, VISITS_SCHEMA
from masquerade.sources.tables import read_table_stream
from masquerade.streaming.release import (
    MERGE_EVERY,
    append_to_parquet,
    log_batch_counts,
    release_stream,
    release_stream_with_quarantine,
    run_to_end,
    stream_paths,
    summed_counts,
)

STREAM_PARTITIONS = 32
HOOK_BATCH_ROWS = 500
WINDOW = "1 hour"
WATERMARK_DELAY = "2 hours"
SESSION_PAUSE = "30 minutes"


def activity_release_stream(
    spark: SparkSession, base_dir: str, key: str = RELEASE_KEY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The activity table as a stream, de-identified by template activity_release.

    The template is loaded and validated against the declared schema before
    the stream exists, so a bad template never starts a query.  With
    ``max_files_per_trigger`` each micro-batch takes at most that many new
    files of the table.
    """
    template = release_template(spark, base_dir, "activity")
    stream = read_table_stream(spark, base_dir, "activity", ACTIVITY_SCHEMA, max_files_per_trigger)
    return release_stream(stream, template, key, view="activity_release_stream")


def _append_and_read(
    spark: SparkSession, stream: DataFrame, label: str, root: str | None = None, **layout
) -> DataFrame:
    root = root or run_dir(spark, label)
    sink, checkpoint = stream_paths(root)
    run_to_end(append_to_parquet(stream, sink, checkpoint, **layout))
    return spark.read.parquet(sink)


def activity_stream_to_parquet(
    spark: SparkSession, base_dir: str, key: str = RELEASE_KEY, root: str | None = None
) -> DataFrame:
    """Stream the activity release into a Parquet folder with a checkpoint; return the folder's rows."""
    return _append_and_read(spark, activity_release_stream(spark, base_dir, key), "activity-release", root)


def activity_stream_partitioned(
    spark: SparkSession,
    base_dir: str,
    key: str = RELEASE_KEY,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """As the activity stream release, with each micro-batch hash-partitioned by account pseudonym.

    Within a micro-batch all rows of one pseudonym are written by one task,
    so they land in one file of the sink.
    """
    stream = activity_release_stream(spark, base_dir, key, max_files_per_trigger)
    return _append_and_read(
        spark,
        stream,
        "activity-release-by-account",
        root,
        num_partitions=STREAM_PARTITIONS,
        partition_by=["user_id"],
    )


def events_release_columns(events: DataFrame, key: str) -> DataFrame:
    """Event rows with second-floored times and a pseudonym in place of the numeric user id."""
    return events.select(
        "event_id",
        truncate_seconds("ts").alias("ts"),
        keyed_hash_of_number("user_id", key).alias("user_pseudonym"),
        "event_type",
        "value",
        "props",
    )


def events_stream_to_parquet(
    spark: SparkSession, base_dir: str, key: str = RELEASE_KEY, root: str | None = None
) -> DataFrame:
    """Stream the events table row by row through the release rules into a Parquet folder.

    The released stream is also published as the streaming view
    ``events_release_stream`` (never cached, no statistics).
    """
    stream = read_table_stream(spark, base_dir, "events", EVENTS_SCHEMA)
    released = publish(events_release_columns(stream, key), "events_release_stream")
    return _append_and_read(spark, released, "events-release", root)


def activity_hook_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """A user batch transform (event type cleanup) on the activity stream, at most 500 rows per call."""
    stream = read_table_stream(spark, base_dir, "activity", ACTIVITY_SCHEMA)
    cleaned = transform_batches(stream, hooks.event_type_cleanup, batch_size=HOOK_BATCH_ROWS)
    return _append_and_read(spark, cleaned, "activity-hook", root)


def account_event_counts_stream(
    spark: SparkSession,
    base_dir: str,
    key: str = RELEASE_KEY,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Running event counts per account pseudonym and event type over the activity release stream.

    The counts are keyed by pseudonyms only: the projection that hashes
    ``user_id`` runs before they are made.
    """
    released = activity_release_stream(spark, base_dir, key, max_files_per_trigger)
    log, checkpoint = stream_paths(root or run_dir(spark, "account-event-counts"))
    keys = {"user_pseudonym": F.col("user_id"), "event_type": F.col("event_type")}
    run_to_end(log_batch_counts(released, keys, log, checkpoint, merge_every=merge_every))
    return summed_counts(spark, log, list(keys), merge_every)


def hourly_active_accounts_stream(
    spark: SparkSession,
    base_dir: str,
    key: str = RELEASE_KEY,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Distinct account pseudonyms and events per event-time hour, late events included.

    Each micro-batch logs its events per (hour, pseudonym); the hours'
    figures are summed from the log, so the stream needs neither a state
    store nor a watermark.
    """
    released = activity_release_stream(spark, base_dir, key, max_files_per_trigger)
    log, checkpoint = stream_paths(root or run_dir(spark, "hourly-active"))
    keys = {"window_start": F.window("event_ts", WINDOW).start, "user_id": F.col("user_id")}
    run_to_end(log_batch_counts(released, keys, log, checkpoint, merge_every=merge_every))
    return summed_counts(spark, log, list(keys), merge_every).groupBy("window_start").agg(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.count("user_id").alias("active_pseudonyms"),
        F.sum("events").alias("events"),
    ).select("window_start", "window_end", "active_pseudonyms", "events")


def device_sessions_stream(
    spark: SparkSession,
    base_dir: str,
    key: str = RELEASE_KEY,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Sessions of each device pseudonym, which a pause of more than 30 minutes ends.

    Each micro-batch logs its distinct events under the device's pseudonym.
    Sessions are derived from the log when they are read, so a late event can
    extend a session or join two, and repeated deliveries count once.
    """
    released = activity_release_stream(spark, base_dir, key, max_files_per_trigger).where("device_id is not null")
    log, checkpoint = stream_paths(root or run_dir(spark, "device-sessions"))
    keys = {"device_pseudonym": F.col("device_id"), "event_ts": F.col("event_ts"), "event_id": F.col("event_id")}
    run_to_end(log_batch_counts(released, keys, log, checkpoint, merge_every=merge_every))
    return sessions(summed_counts(spark, log, list(keys), merge_every), "device_pseudonym", "event_ts", "event_id", SESSION_PAUSE)


def hourly_counts_watermarked_stream(
    spark: SparkSession,
    base_dir: str,
    key: str = RELEASE_KEY,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Events per event-time hour with a two-hour watermark, each window emitted once when final.

    A window is written once the watermark (latest event time seen in
    earlier micro-batches minus two hours) passes its end; events older
    than the watermark when they arrive are dropped.  Windows still open
    when the input ends are not written.
    """
    released = activity_release_stream(spark, base_dir, key, max_files_per_trigger)
    counts = (
        released.withWatermark("event_ts", WATERMARK_DELAY)
        .groupBy(F.window("event_ts", WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    )
    return _append_and_read(spark, counts, "hourly-watermarked", root)


def stream_equals_batch(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Rows on which the streaming activity release and the batch release differ (none expected)."""
    streamed = activity_stream_to_parquet(spark, base_dir, key)
    batch = release_table(spark, base_dir, "activity", key).published
    return diff(streamed, batch, sides=("stream", "batch"))


def visits_stream_with_quarantine(
    spark: SparkSession, base_dir: str, key: str = RELEASE_KEY, root: str | None = None
) -> DataFrame:
    """Encounter records released as a stream by template visits_release, with their quarantine.

    Each micro-batch is hash-partitioned by account token and site before
    writing, so that the account shared by all walk-ins is spread over tasks.
    Returns the published rows; the held-back (visit_id, column) pairs are
    in the ``quarantine`` folder next to them.
    """
    template = release_template(spark, base_dir, "visits")
    stream = read_table_stream(spark, base_dir, "visits", VISITS_SCHEMA)
    root = root or run_dir(spark, "visits-release-stream")
    sink, checkpoint = stream_paths(root)
    quarantine = os.path.join(root, "quarantine")
    query = release_stream_with_quarantine(
        stream,
        template,
        key,
        ["visit_id"],
        sink,
        quarantine,
        checkpoint,
        num_partitions=STREAM_PARTITIONS,
        partition_by=["user_id", "site_code"],
    )
    run_to_end(query)
    return spark.read.parquet(sink).drop("batch_id")

"""Streaming releases: the same rules on ``readStream`` input, written with checkpoints.

A streaming release validates its template against the stream's declared
schema before the query starts, applies the same single projection as the
batch stage (so stream and batch outputs are equal row for row), and
appends to a Parquet folder.  The file sink's commit log and the query
checkpoint make restarts exactly-once: a stopped job resumes where it left
off and neither loses nor repeats rows.

Running counts over a release keep no state in the query: each micro-batch
is counted on its own into its own folder, overwritten if the batch is
replayed, and the current result is the sum per group.  Every few batches
are merged into one part, every few of those into a larger one, and so on, so
a read takes a few parts of each size however old the stream is, and each
count is rewritten a few times only.

Tables with a tokenize rule can be released with their quarantine: each
micro-batch writes published rows and held-back (id, column) pairs to two
folders, again per batch and idempotently.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from masquerade.functions.keys import SecretKey
from masquerade.operators.distribute import distribute
from masquerade.operators.publish import publish
from masquerade.plans.stage import deidentify
from masquerade.plans.template import TOKENIZE_DIGITS, Template, check

BATCH_COLUMN = "batch_id"
COUNT_COLUMN = "events"
#: So many parts of running counts are merged into one of the next size.
MERGE_EVERY = 20


def release_stream(
    stream: DataFrame,
    template: Template,
    key: "SecretKey | bytes | str",
    view: str | None = None,
) -> DataFrame:
    """De-identify a streaming frame; optionally publish it as a streaming view.

    Templates with a tokenize rule can hold rows back, which one frame cannot
    report; :func:`release_stream_with_quarantine` takes them.  No caching or
    statistics happen for streams.
    """
    if not stream.isStreaming:
        raise ValueError("release_stream expects a streaming frame")
    check(template, stream.schema)
    if template.columns(TOKENIZE_DIGITS):
        raise ValueError(f"template {template.name} can hold rows back: use release_stream_with_quarantine")
    published = deidentify(stream, template, key).published
    if view is not None:
        publish(published, view)
    return published


def append_to_parquet(
    df: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    *,
    num_partitions: int | None = None,
    partition_by: Sequence[str] = (),
    query_name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending a streaming frame to a Parquet folder with a checkpoint.

    ``partition_by``/``num_partitions`` repartition each micro-batch before
    the sink, so rows of one key are written by one task.
    """
    out = distribute(df, num_partitions=num_partitions, partition_by=partition_by)
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process all input, surfacing its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def log_batch_counts(
    stream: DataFrame,
    keys: dict[str, Column],
    log_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Start counting a stream's rows by ``keys`` (name to expression), one partial count per micro-batch.

    Batch ``n`` replaces any earlier attempt of the same batch, so replays
    after a restart are idempotent.  No state is kept between batches, and no
    row is too late to count.  Read the result with :func:`summed_counts` and
    the same ``merge_every``.
    """
    groups = [column.alias(name) for name, column in keys.items()]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*groups).agg(F.count(F.lit(1)).alias(COUNT_COLUMN))
        add_counts(counts, log_path, list(keys), batch_id, merge_every)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _part(log_path: str, size: int, number: int) -> str:
    """Folder of the counts of merge_every ** size batches."""
    return os.path.join(log_path, f"size_{size}", str(number))


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to path has finished: Spark then leaves this marker."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS"))
    except AnalysisException:
        return False
    return True


def _summed(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))


def add_counts(counts: DataFrame, log_path: str, keys: Sequence[str], batch_id: int, merge_every: int = MERGE_EVERY) -> None:
    """Write one batch's counts and merge the parts that it completes. Repeating a batch changes nothing."""
    spark = counts.sparkSession
    counts.write.mode("overwrite").parquet(_part(log_path, 0, batch_id))
    size, done = 1, batch_id + 1
    while done % merge_every == 0:
        parts = [_part(log_path, size - 1, n) for n in range(done - merge_every, done)]
        done //= merge_every
        merged = _part(log_path, size, done - 1)
        if not _complete(spark, merged):
            _summed(spark.read.parquet(*parts), keys).write.mode("overwrite").parquet(merged)
        size += 1


def count_parts(spark: SparkSession, log_path: str, merge_every: int = MERGE_EVERY) -> list[str]:
    """The fewest complete parts that hold all batches: less than merge_every of each size. No folder is listed."""
    largest = 0
    while _complete(spark, _part(log_path, largest + 1, 0)):
        largest += 1
    found, number = [], 0
    for size in reversed(range(largest + 1)):
        number *= merge_every
        while _complete(spark, part := _part(log_path, size, number)):
            found.append(part)
            number += 1
    return found


def summed_counts(spark: SparkSession, log_path: str, keys: Sequence[str], merge_every: int = MERGE_EVERY) -> DataFrame:
    """Current result of :func:`log_batch_counts`: ``keys`` and ``events``, summed over all complete batches."""
    return _summed(spark.read.parquet(*count_parts(spark, log_path, merge_every)), keys)


def stream_paths(root: str) -> tuple[str, str]:
    """Sink and checkpoint folders of one streaming job under ``root``."""
    return os.path.join(root, "data"), os.path.join(root, "_checkpoint")


def release_stream_with_quarantine(
    stream: DataFrame,
    template: Template,
    key: "SecretKey | bytes | str",
    id_columns: Sequence[str],
    sink_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    num_partitions: int | None = None,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
) -> StreamingQuery:
    """Start a streaming release that also writes its held-back rows.

    Each micro-batch is de-identified as in batch; published rows go to
    ``sink_path/batch_id=n`` (optionally repartitioned by released
    columns) and quarantined (id, column) pairs to
    ``quarantine_path/batch_id=n``.  A replayed batch overwrites its own
    folders, so a restart neither loses nor repeats rows.  The template is
    checked before the query starts.
    """
    if not stream.isStreaming:
        raise ValueError("release_stream_with_quarantine expects a streaming frame")
    check(template, stream.schema)
    secret = SecretKey.coerce(key)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            release = deidentify(batch, template, secret, id_columns=id_columns)
            published = distribute(release.published, num_partitions=num_partitions, partition_by=partition_by)
            published.write.mode("overwrite").parquet(os.path.join(sink_path, f"{BATCH_COLUMN}={batch_id}"))
            release.quarantine.write.mode("overwrite").parquet(
                os.path.join(quarantine_path, f"{BATCH_COLUMN}={batch_id}")
            )
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()

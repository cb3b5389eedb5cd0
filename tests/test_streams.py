"""Streaming releases: equal to batch, exactly once across restarts, hooks per micro-batch."""

import os
import shutil
import tempfile
from collections import Counter
from contextlib import contextmanager

from pyspark.sql import Window
from pyspark.sql import functions as F

from masquerade.jobs import streams
from masquerade.jobs.releases import release_table
from masquerade.operators.compare import diff
from masquerade.sources.schemas import ACTIVITY_SCHEMA
from masquerade.streaming.release import add_counts, count_parts, summed_counts


def test_stream_equals_batch(spark, data_dir):
    assert streams.stream_equals_batch(spark, data_dir).count() == 0


def test_restart_neither_loses_nor_repeats(spark, data_dir):
    # A private input folder that grows between two runs of the same job.
    source = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    os.makedirs(os.path.join(source, "activity.parquet"))
    first = activity.filter(F.col("source_partition") % 2 == 0)
    second = activity.filter(F.col("source_partition") % 2 == 1)
    first.write.mode("append").parquet(os.path.join(source, "activity.parquet"))
    # Templates are read from the real folder; the stream from the private one.
    shutil.copy(os.path.join(data_dir, "templates.parquet"), os.path.join(source, "templates.parquet"))
    once = streams.activity_stream_to_parquet(spark, source, root=root).count()
    assert once == first.count()
    again = streams.activity_stream_to_parquet(spark, source, root=root).count()
    assert again == once
    second.write.mode("append").parquet(os.path.join(source, "activity.parquet"))
    out = streams.activity_stream_to_parquet(spark, source, root=root)
    batch = release_table(spark, data_dir, "activity").published
    assert diff(out, batch).count() == 0


def test_partitioned_stream_groups_accounts(spark, data_dir):
    out = streams.activity_stream_partitioned(spark, data_dir)
    files = out.select("user_id", F.input_file_name().alias("f")).groupBy("user_id").agg(F.count_distinct("f").alias("n"))
    # One micro-batch here, so each account's rows sit in one file.
    assert files.filter("n > 1").count() == 0


def test_hook_stream_batch_bound(spark, data_dir):
    out = streams.activity_hook_stream(spark, data_dir)
    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    assert out.count() == activity.count()
    assert out.filter(F.col("event_type") != F.lower(F.trim("event_type"))).count() == 0


def test_watermarked_counts_never_exceed_totals(spark, data_dir):
    out = streams.hourly_counts_watermarked_stream(spark, data_dir)
    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    assert out.agg(F.sum("events")).first()[0] <= activity.count()
    assert out.groupBy("window_start").count().filter("count > 1").count() == 0


def test_declared_schema_is_used(spark, data_dir):
    stream = streams.activity_release_stream(spark, data_dir)
    assert stream.isStreaming
    assert [f.name for f in stream.schema.fields] == [f.name for f in ACTIVITY_SCHEMA.fields]


def test_running_counts_resume_across_new_input(spark, data_dir):
    """Running counts resumed on new files equal the batch counts over all input."""
    from masquerade.functions.rules import keyed_hash

    source = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-agg-")
    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    target = os.path.join(source, "activity.parquet")
    shutil.copy(os.path.join(data_dir, "templates.parquet"), os.path.join(source, "templates.parquet"))
    activity.filter(F.col("source_partition") % 2 == 0).write.parquet(target)
    streams.account_event_counts_stream(spark, source, root=root).count()
    activity.filter(F.col("source_partition") % 2 == 1).write.mode("append").parquet(target)
    resumed = streams.account_event_counts_stream(spark, source, root=root)
    batch = activity.groupBy(keyed_hash("user_id", "deid-test-key").alias("user_pseudonym"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    assert diff(resumed, batch).count() == 0


def test_watermark_drops_late_events_like_a_plain_model(spark, data_dir):
    """Input split in ingest order over four micro-batches; compared with a plain-Python model."""
    import datetime as dt

    source = tempfile.mkdtemp(prefix="stream-wm-")
    target = os.path.join(source, "activity.parquet")
    shutil.copy(os.path.join(data_dir, "templates.parquet"), os.path.join(source, "templates.parquet"))
    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    quartile = F.ntile(4).over(Window.orderBy("ingest_ts", "source_partition", "source_offset"))
    parts = activity.withColumn("_q", quartile)
    for q in range(1, 5):
        parts.filter(F.col("_q") == q).drop("_q").coalesce(1).write.mode("append").parquet(target)
    # The file source takes files oldest first.
    files = sorted(
        (f for f in os.listdir(target) if f.endswith(".parquet")),
        key=lambda f: os.path.getmtime(os.path.join(target, f)),
    )
    assert len(files) == 4
    out = streams.hourly_counts_watermarked_stream(spark, source, max_files_per_trigger=1)
    got = {r.window_start: r.events for r in out.collect()}

    # Plain model: per file (one micro-batch each, oldest first), drop rows whose second-floored
    # event time is older than the watermark, then advance it to the batch maximum minus two hours.
    import pyarrow.parquet as pq

    delay = dt.timedelta(hours=2)
    watermark = None
    counts = {}
    latest = None
    for name in files:
        table = pq.read_table(os.path.join(target, name), columns=["event_ts"]).to_pylist()
        times = [r["event_ts"].replace(microsecond=0, tzinfo=None) for r in table]
        kept = [t for t in times if watermark is None or t >= watermark]
        for t in kept:
            start = t.replace(minute=0, second=0)
            counts[start] = counts.get(start, 0) + 1
        batch_max = max(times)
        latest = batch_max if latest is None else max(latest, batch_max)
        watermark = latest - delay
    want = {start: n for start, n in counts.items() if start + dt.timedelta(hours=1) <= watermark}
    assert got == want
    assert sum(want.values()) < activity.count()


def test_partitioned_stream_keeps_each_account_in_one_file_per_batch(spark, data_dir):
    import json

    source = tempfile.mkdtemp(prefix="stream-part-")
    root = tempfile.mkdtemp(prefix="stream-part-out-")
    target = os.path.join(source, "activity.parquet")
    shutil.copy(os.path.join(data_dir, "templates.parquet"), os.path.join(source, "templates.parquet"))
    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    for part in range(3):
        activity.filter(F.pmod(F.col("event_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(target)
    out = streams.activity_stream_partitioned(spark, source, root=root, max_files_per_trigger=1)
    # The file sink's commit log names the files each micro-batch wrote.
    log_dir = os.path.join(root, "data", "_spark_metadata")
    batch_of = {}
    for name in os.listdir(log_dir):
        if not name.isdigit():
            continue
        with open(os.path.join(log_dir, name)) as fh:
            for line in fh.read().splitlines()[1:]:
                batch_of[os.path.basename(json.loads(line)["path"])] = int(name)
    assert sorted(set(batch_of.values())) == [0, 1, 2]
    rows = out.select("user_id", F.input_file_name().alias("f")).collect()
    files_per_key = {}
    for r in rows:
        name = os.path.basename(r.f)
        files_per_key.setdefault((batch_of[name], r.user_id), set()).add(name)
    assert all(len(f) == 1 for f in files_per_key.values())
    assert len(rows) == activity.count()


def test_merged_counts_equal_batch_counts(spark, data_dir):
    from masquerade.functions.rules import keyed_hash

    source = tempfile.mkdtemp(prefix="stream-compact-")
    root = tempfile.mkdtemp(prefix="stream-compact-out-")
    target = os.path.join(source, "activity.parquet")
    shutil.copy(os.path.join(data_dir, "templates.parquet"), os.path.join(source, "templates.parquet"))
    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    for part in range(5):
        activity.filter(F.pmod(F.col("source_offset"), F.lit(5)) == part).coalesce(1).write.mode("append").parquet(target)
    out = streams.account_event_counts_stream(spark, source, root=root, max_files_per_trigger=1, merge_every=2)
    # The result reads the merged batches 0 to 3, and batch 4.
    parts = count_parts(spark, os.path.join(root, "data"), merge_every=2)
    assert [os.path.relpath(p, root) for p in parts] == ["data/size_2/0", "data/size_0/4"]
    batch = activity.groupBy(keyed_hash("user_id", "deid-test-key").alias("user_pseudonym"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    assert diff(out, batch).count() == 0
    hours = streams.hourly_active_accounts_stream(spark, source, max_files_per_trigger=1, merge_every=2)
    one_batch = streams.hourly_active_accounts_stream(spark, source)
    assert diff(hours, one_batch).count() == 0


def test_visits_stream_writes_its_quarantine_once(spark, data_dir):
    from masquerade.jobs.audits import visits_quarantine

    root = tempfile.mkdtemp(prefix="visits-stream-")
    first = streams.visits_stream_with_quarantine(spark, data_dir, root=root).count()
    again = streams.visits_stream_with_quarantine(spark, data_dir, root=root).count()
    held = spark.read.parquet(os.path.join(root, "quarantine")).drop("batch_id")
    assert first == again
    assert diff(held, visits_quarantine(spark, data_dir)).count() == 0


def test_stream_hook_never_sees_more_than_500_rows(spark, data_dir):
    from masquerade.operators.batches import transform_batches

    @contextmanager
    def strict_hook():
        """A pass-through transformer that fails on any batch above 500 rows."""

        def call(batch):
            if batch.num_rows > 500:
                raise RuntimeError(f"batch of {batch.num_rows} rows")
            return batch

        yield call

    from masquerade.sources.tables import read_table_stream
    from masquerade.streaming.release import append_to_parquet, run_to_end, stream_paths

    stream = read_table_stream(spark, data_dir, "activity", ACTIVITY_SCHEMA)
    sink, checkpoint = stream_paths(tempfile.mkdtemp(prefix="stream-strict-"))
    run_to_end(append_to_parquet(transform_batches(stream, strict_hook, batch_size=500), sink, checkpoint))
    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    assert diff(spark.read.parquet(sink), activity).count() == 0


def test_events_stream_restart_neither_loses_nor_repeats(spark, data_dir):
    from masquerade.functions.rules import keyed_hash_of_number, truncate_seconds

    source = tempfile.mkdtemp(prefix="events-src-")
    root = tempfile.mkdtemp(prefix="events-out-")
    target = os.path.join(source, "events.parquet")
    events = spark.read.parquet(os.path.join(data_dir, "events.parquet"))
    events.filter(F.pmod(F.col("event_id"), F.lit(2)) == 0).write.parquet(target)
    first = streams.events_stream_to_parquet(spark, source, root=root).count()
    events.filter(F.pmod(F.col("event_id"), F.lit(2)) == 1).write.mode("append").parquet(target)
    out = streams.events_stream_to_parquet(spark, source, root=root)
    batch = events.select(
        "event_id",
        truncate_seconds("ts").alias("ts"),
        keyed_hash_of_number("user_id", "deid-test-key").alias("user_pseudonym"),
        "event_type",
        "value",
        "props",
    )
    assert first < out.count() == events.count()
    assert diff(out, batch).count() == 0


def test_reads_of_running_counts_stay_short_and_skip_unfinished_parts(spark):
    root, keys, total = tempfile.mkdtemp(prefix="running-counts-"), ["k"], Counter()
    for batch in range(60):
        rows = [(batch % 4, batch), (9, 1)]
        for _ in range(2 if batch in (26, 40) else 1):  # a replayed batch changes nothing
            add_counts(spark.createDataFrame(rows, "k int, events long").coalesce(1), root, keys, batch, merge_every=3)
        total.update(dict(rows))
        if batch % 13 == 0 or batch == 59:
            parts = count_parts(spark, root, merge_every=3)
            assert len(parts) <= 2 * 4
            assert {r.k: r.events for r in summed_counts(spark, root, keys, merge_every=3).collect()} == total
    os.makedirs(os.path.join(root, "size_0", "60", "_temporary"))
    assert count_parts(spark, root, merge_every=3) == parts

"""Batched hooks, table comparison, skew-safe joins and approximate analyses."""

import datetime as dt
import os
import random
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from masquerade.jobs import analytics
from masquerade.operators.batches import BatchContractError, run_partition, transform_batches
from masquerade.operators.compare import diff, duplicate_groups, row_fingerprint, tables_equal
from masquerade.operators.joins import hot_keys, latest_before, skew_join


class Recorder:
    def __init__(self):
        self.opened = 0
        self.closed = 0
        self.sizes = []

    @contextmanager
    def open(self):
        self.opened += 1
        try:
            yield self.call
        finally:
            self.closed += 1

    def call(self, batch):
        self.sizes.append(batch.num_rows)
        return batch


def _batches(n, chunk):
    table = pa.table({"x": list(range(n))})
    return iter(table.to_batches(max_chunksize=chunk))


def test_partition_runner_slices_opens_once_and_closes():
    rec = Recorder()
    out = list(run_partition(_batches(2500, 1200), rec.open, 1000))
    assert sum(b.num_rows for b in out) == 2500
    assert max(rec.sizes) <= 1000 and rec.opened == 1 and rec.closed == 1


def test_partition_runner_skips_empty_partitions():
    rec = Recorder()
    assert list(run_partition(iter([]), rec.open, 10)) == []
    assert rec.opened == 0


def test_partition_runner_rejects_dropped_rows_and_closes():
    closed = []

    @contextmanager
    def dropping():
        try:
            yield lambda b: b.slice(0, b.num_rows - 1)
        finally:
            closed.append(True)

    with pytest.raises(BatchContractError):
        list(run_partition(_batches(10, 10), dropping, 5))
    assert closed == [True]


def test_partition_runner_closes_when_the_hook_raises():
    closed = []

    @contextmanager
    def failing():
        def call(_):
            raise RuntimeError("service down")

        try:
            yield call
        finally:
            closed.append(True)

    with pytest.raises(RuntimeError, match="service down"):
        list(run_partition(_batches(10, 10), failing, 5))
    assert closed == [True]


def test_partition_runner_rejects_schema_change():
    @contextmanager
    def retyping():
        yield lambda b: pa.RecordBatch.from_arrays([b.column(0).cast(pa.string())], names=["x"])

    with pytest.raises(BatchContractError):
        list(run_partition(_batches(4, 4), retyping, 5))


def test_transform_batches_on_spark(spark, data_dir):
    customer = spark.read.parquet(os.path.join(data_dir, "customer.parquet"))
    from masquerade.jobs.hooks import open_upper_customer_names

    out = transform_batches(customer.repartition(3), open_upper_customer_names, batch_size=100)
    assert out.schema == customer.schema
    assert out.count() == customer.count()
    assert out.filter(F.col("c_name") != F.upper("c_name")).count() == 0


def test_transform_batches_fails_job_on_bad_reply(spark):
    @contextmanager
    def drop_one():
        yield lambda b: b.slice(1)

    df = spark.range(10).toDF("x")
    with pytest.raises(Exception, match="transformer returned"):
        transform_batches(df, drop_one, batch_size=4).collect()


def test_diff_multiset_and_alignment(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    right = spark.createDataFrame([("a", 1), (None, 2), ("c", 4), ("c", 4)], "v string, k int")
    rows = sorted(tuple(r) for r in diff(left, right).collect())
    assert rows == [(1, "a", "expected"), (3, "c", "expected"), (4, "c", "actual"), (4, "c", "actual")]
    assert not tables_equal(left, right)
    assert tables_equal(left, left.select("v", "k").orderBy("v"))
    with pytest.raises(ValueError):
        diff(left, right.withColumnRenamed("v", "w"))


def test_diff_nan_and_empty(spark):
    a = spark.createDataFrame([(float("nan"), None)], "x double, y string")
    assert tables_equal(a, a)
    assert tables_equal(a.limit(0), a.limit(0))
    assert not tables_equal(a, a.union(a))


def test_fingerprint_json_text(spark):
    # Made-up rows with quotes, a line break and a control character in the text.
    df = spark.createDataFrame([(1, "X", 'Y"\n', 15), (2, None, "é\x01", None)], "c_custkey long, c_mktsegment string, c_name string, c_nationkey int")
    from masquerade.operators.compare import row_json

    texts = [r[0] for r in df.select(row_json(df)).collect()]
    assert texts == ['{"c_custkey":1,"c_mktsegment":"X","c_name":"Y\\"\\n","c_nationkey":15}', '{"c_custkey":2,"c_name":"é\\u0001"}']
    fp = df.select(row_fingerprint(df)).first()[0]
    import hashlib

    assert fp == hashlib.sha256(texts[0].encode()).hexdigest()


def test_duplicate_groups(spark):
    df = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (1, [2, 1]), (2, None), (2, None), (2, None)], "k int, xs array<int>")
    rows = sorted(tuple(r) for r in duplicate_groups(df, ["k"]).collect())
    assert rows == [(1, 2), (2, 3)]


def test_skew_join_equals_plain_join(spark):
    # One hot key holding most rows, plus nulls that must never match.
    left = spark.createDataFrame(
        [("hot", i) for i in range(3000)] + [("a", 1), ("b", 2), (None, 3)], "key string, x int"
    )
    right = spark.createDataFrame([("hot", 10), ("hot", 11), ("a", 12), (None, 13)], "key string, y int")
    assert hot_keys(left, "key", 0.01) == ["hot"]
    got = sorted(tuple(r) for r in skew_join(left, right, "key", hot_share=0.01, salts=8).collect())
    want = sorted(tuple(r) for r in left.join(right, "key").collect())
    assert got == want and len(got) == 6001


def test_approx_daily_active_within_bound(spark, data_dir):
    exact = {r.day: r.active_pseudonyms for r in analytics.daily_active_accounts(spark, data_dir).collect()}
    approx = {r.day: r.active_pseudonyms_est for r in analytics.daily_active_accounts_approx(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.1 * n


def test_bucket_edges_are_values_within_rank_bounds(spark, data_dir):
    edges = analytics.proposed_bucket_edges(spark, data_dir).collect()
    assert len(edges) == 9
    import math

    values = {}
    for table_name, column in (("persons", "age"), ("persons", "height"), ("visits", "charge")):
        df = spark.read.parquet(os.path.join(data_dir, f"{table_name}.parquet"))
        values[column] = sorted(
            float(r[0]) for r in df.select(column).collect() if r[0] is not None and math.isfinite(r[0])
        )
    for row in edges:
        kept = values[row.column_name]
        n = len(kept)
        below = sum(1 for v in kept if v < row.edge)
        at_or_below = sum(1 for v in kept if v <= row.edge)
        assert row.edge in kept
        assert below <= row.q * n + 0.01 * n and at_or_below >= row.q * n - 0.01 * n


def test_weekly_sketch_estimates_within_bound(spark, data_dir):
    from masquerade.functions.rules import keyed_hash

    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    exact = {
        r.week: r.n
        for r in activity.groupBy(F.date_trunc("week", F.to_date("event_ts")).cast("date").alias("week"))
        .agg(F.count_distinct(keyed_hash("user_id", "deid-test-key")).alias("n"))
        .collect()
    }
    approx = {r.week_start: r.active_pseudonyms_est for r in analytics.weekly_active_accounts_from_sketches(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for week, n in exact.items():
        assert abs(approx[week] - n) <= 0.1 * n


class FakeService:
    """An in-process stand-in for an external service, made up for the test: it upper-cases names."""

    closed = 0

    def deidentify(self, template, table):
        assert template == "names_upper"
        index = table.schema.get_field_index("c_name")
        upper = pa.array([None if v is None else v.upper() for v in table.column(index).to_pylist()])
        return table.set_column(index, "c_name", upper)

    def close(self):
        FakeService.closed += 1


def test_service_transformer_round_trip():
    from masquerade.operators.batches import service_transformer

    batch = pa.record_batch({"c_custkey": [1, 2, 3], "c_name": ["a", None, "ß"]})
    out = list(run_partition(iter([batch]), service_transformer(FakeService, "names_upper"), 2))
    assert [v for b in out for v in b.column(1).to_pylist()] == ["A", None, "SS"]
    assert FakeService.closed == 1


def test_diff_reports_chosen_columns_of_the_rows_that_differ(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    right = spark.createDataFrame([("a", 1), (None, 2), ("c", 4), ("c", 4)], "v string, k int")
    found = sorted(tuple(r) for r in diff(left, right, report=["k"]).collect())
    assert found == [(1, "expected"), (3, "expected"), (4, "actual"), (4, "actual")]


def test_zeros_of_either_sign_are_equal_at_any_depth(spark):
    schema = "k int, a array<double>, s struct<x: float, y: array<struct<z: double>>>"
    plus = spark.createDataFrame([(1, [0.0, None], (0.0, [(0.0,), None])), (2, None, None)], schema)
    minus = spark.createDataFrame([(1, [-0.0, None], (-0.0, [(-0.0,), None])), (2, None, None)], schema)
    other = spark.createDataFrame([(1, [-0.0, 1.0], (-0.0, [(-0.0,), None])), (2, None, None)], schema)
    assert tables_equal(plus, minus) and not tables_equal(plus, other)


class Swallowing:
    """A hook that hides the errors of its session, as one that only logs them would."""

    def __init__(self, call):
        self.call = call

    def __enter__(self):
        return self.call

    def __exit__(self, *exc):
        return True


def test_a_hook_that_swallows_errors_still_fails_the_partition():
    def fails(batch):
        raise ValueError("no answer")

    with pytest.raises(ValueError, match="no answer"):
        list(run_partition(_batches(10, 5), lambda: Swallowing(fails), 5))
    with pytest.raises(BatchContractError):
        list(run_partition(_batches(10, 5), lambda: Swallowing(lambda b: b.slice(0, 1)), 5))


def test_a_failed_connection_shows_its_own_error():
    from masquerade.operators.batches import service_transformer

    def connect():
        raise ConnectionError("service is down")

    with pytest.raises(ConnectionError, match="service is down"):
        list(run_partition(_batches(3, 3), service_transformer(connect, "any"), 3))


def test_salts_follow_from_the_row_not_its_place(spark):
    from masquerade.operators.distribute import row_salt

    rows = spark.range(200).select("id", F.create_map("id", "id").alias("m"), F.lit("hot").alias("k"))

    def salts(df):
        return {r.id: r.salt for r in df.withColumn("salt", row_salt(df, 8)).collect()}

    found = salts(rows)
    assert found == salts(rows.repartition(5).orderBy(F.desc("id")))
    assert set(found.values()) == set(range(8))


def test_transform_batches_keeps_dotted_names_and_metadata(spark):
    from pyspark.sql import types as T

    from masquerade.jobs.hooks import upper_case_column

    schema = T.StructType(
        [T.StructField("a.b", T.StringType(), metadata={"private": True}), T.StructField("n", T.LongType())]
    )
    df = spark.createDataFrame([("x", 1), (None, 2)], schema)
    out = transform_batches(df, lambda: upper_case_column("a.b"), batch_size=1)
    assert out.schema == df.schema and out.schema["a.b"].metadata == {"private": True}
    assert sorted((tuple(r) for r in out.collect()), key=lambda r: r[1]) == [("X", 1), (None, 2)]


def test_diff_and_layout_with_dotted_names(spark):
    from masquerade.operators.distribute import distribute

    left = spark.createDataFrame([(1, "a"), (2, "b")], "`k.1` int, `v.x` string")
    right = spark.createDataFrame([("a", 1), ("c", 2)], "`v.x` string, `k.1` int")
    rows = sorted(tuple(r) for r in diff(left, right).collect())
    assert rows == [(2, "b", "expected"), (2, "c", "actual")]
    spread = distribute(left, 4, ["v.x"])
    assert spread.rdd.getNumPartitions() == 4 and spread.count() == 2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_diff_matches_a_counter_model_on_random_tables(spark, seed):
    import random
    from collections import Counter

    rng = random.Random(seed)

    def table():
        return [(rng.choice([1, 2, None]), rng.choice(["a", "b", None])) for _ in range(rng.randint(0, 12))]

    left, right = table(), table()
    schema = "k int, v string"
    got = Counter(tuple(r) for r in diff(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect())
    a, b = Counter(left), Counter(right)
    want = Counter({(*row, "expected"): n for row, n in (a - b).items()})
    want.update({(*row, "actual"): n for row, n in (b - a).items()})
    assert got == want


def test_hot_keys_equal_an_exact_count(spark, data_dir):
    from collections import Counter

    visits = spark.read.parquet(os.path.join(data_dir, "visits.parquet")).select("user_id")
    values = [r.user_id for r in visits.collect()]
    counts = Counter(v for v in values if v is not None)
    for share in (0.001, 0.01, 0.05):
        want = sorted(k for k, n in counts.items() if n > share * len(values))
        assert sorted(hot_keys(visits, "user_id", share)) == want


def test_spreading_hot_keys_keeps_other_keys_together(spark):
    from masquerade.operators.distribute import distribute_spreading_hot_keys

    # One hot key holding most rows, as a shared account would.
    df = spark.createDataFrame([("hot", i) for i in range(4000)] + [(f"k{i % 50}", i) for i in range(500)], "key string, x int")
    hot = hot_keys(df, "key", 0.05)
    assert hot == ["hot"]
    spread = distribute_spreading_hot_keys(df.repartition(4), 16, "key", hot, spread=8)
    located = spread.withColumn("p", F.spark_partition_id())
    layout = located.groupBy("key").agg(F.count_distinct("p").alias("parts"), F.count(F.lit(1)).alias("n"))
    rows = {r.key: (r.parts, r.n) for r in layout.collect()}
    assert rows["hot"][0] > 1 and rows["hot"][1] == 4000
    assert all(parts == 1 for k, (parts, _) in rows.items() if k != "hot")
    assert spread.count() == df.count()


def test_service_transformer_rejects_other_columns_and_closes():
    from masquerade.operators.batches import service_transformer

    closed = []

    class Renaming:
        """A stand-in service, made up for the test, that renames a column."""

        def deidentify(self, template, table):
            return table.rename_columns(["id", "name"])

        def close(self):
            closed.append(True)

    batch = pa.record_batch({"c_custkey": [1], "c_name": ["a"]})
    with pytest.raises(BatchContractError):
        list(run_partition(iter([batch]), service_transformer(Renaming, "any"), 10))
    assert closed == [True]


def test_hook_release_never_passes_more_than_1000_rows(spark, data_dir):
    from masquerade.operators.batches import transform_batches

    sizes = spark.sparkContext.accumulator(0)

    @contextmanager
    def strict():
        def call(batch):
            if batch.num_rows > 1000:
                raise RuntimeError(f"batch of {batch.num_rows} rows")
            sizes.add(1)
            return batch

        yield call

    persons = spark.read.parquet(os.path.join(data_dir, "persons.parquet"))
    out = transform_batches(persons, strict, batch_size=1000)
    assert out.count() == persons.count() and sizes.value >= 2


def test_maps_compare_equal_at_any_depth_whatever_their_order_and_zeros(spark):
    schema = "i int, m map<double, double>, s struct<m: map<string, map<int, float>>, a: array<map<string, int>>>"
    one = [(1, {0.0: -0.0, 2.0: 1.0}, ({"a": {1: 0.0, 2: 2.0}, "b": None}, [{"x": 1, "y": 2}, None])), (2, None, None)]
    other = [(1, {2.0: 1.0, -0.0: 0.0}, ({"b": None, "a": {2: 2.0, 1: -0.0}}, [{"y": 2, "x": 1}, None])), (2, None, None)]
    changed = [(1, {2.0: 1.0, -0.0: 0.0}, ({"b": None, "a": {2: 2.0, 1: 1.0}}, [{"y": 2, "x": 1}, None])), (2, None, None)]
    left, right, third = (spark.createDataFrame(rows, schema) for rows in (one, other, changed))
    assert tables_equal(left, right) and diff(left, right).count() == 0
    assert not tables_equal(left, third) and [r.side for r in diff(left, third).collect()].count("actual") == 1


def test_latest_event_equals_a_plain_search_across_periods(spark):
    pick = random.Random(3)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=pick.randrange(400))
    events = [(pick.choice("aaaab"), day(), pick.randrange(3), i) for i in range(60)] + [(None, day(), 1, 99), ("a", None, 1, 98)]
    asked = [(i, pick.choice(["a", "b", "c", None]), day()) for i in range(80)] + [(100, "a", None)]
    frames = spark.createDataFrame(asked, "id int, k string, t timestamp"), spark.createDataFrame(events, "k string, s timestamp, tie int, n int")
    found = {r.id: r.event and (r.event.s, r.event.tie, r.event.n) for r in latest_before(*frames, "k", "t", "s", ["tie", "n"]).collect()}
    for i, k, t in asked:
        before = [(s, tie, n) for other, s, tie, n in events if t and s and k and other == k and s <= t]
        assert found.pop(i) == max(before, default=None)
    assert not found

"""Rule functions checked against independent plain-Python models and edge values."""

import base64
import datetime as dt
import hashlib
import hmac
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.functions.keys import SecretKey, hmac_hex, prf
from masquerade.functions.rules import (
    bucketize,
    day_offset,
    keyed_hash,
    shift_date,
    shift_timestamp,
    tokenize_digits,
    truncate_seconds,
)

KEY = "deid-test-key"


def py_mac(key: bytes, msg: bytes) -> bytes:
    return hmac.new(key, msg, hashlib.sha256).digest()


def py_prf(subkey: bytes, text: str) -> int:
    return int(py_mac(subkey, text.encode()).hex()[:15], 16)


def py_token(value: str, key: str = KEY) -> str:
    """Plain-Python model of the ten-round Feistel digit tokenizer."""
    sub = py_mac(key.encode(), b"digits")
    n = len(value)
    u, v = n // 2, n - n // 2
    a, b = int(value[:u]), int(value[u:])
    for i in range(10):
        m = u if i % 2 == 0 else v
        a, b = b, (a + py_prf(sub, f"{n}:{i}:{b}")) % 10**m
    return str(a).zfill(u) + str(b).zfill(v)


def test_hmac_matches_rfc4231_case_2(spark):
    # RFC 4231 test case 2: key "Jefe", data "what do ya want for nothing?"
    from masquerade.functions.keys import Pads

    df = spark.createDataFrame([("what do ya want for nothing?",)], "m string")
    got = df.select(hmac_hex(F.col("m"), Pads.of(b"Jefe"))).first()[0]
    assert got == "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"


def test_long_key_is_hashed_first(spark):
    from masquerade.functions.keys import Pads

    key = b"k" * 131  # longer than the block
    df = spark.createDataFrame([("abc",)], "m string")
    got = df.select(hmac_hex(F.col("m"), Pads.of(key))).first()[0]
    assert got == hmac.new(key, b"abc", hashlib.sha256).hexdigest()


def test_keyed_hash_matches_python_hmac_and_keeps_nulls(spark):
    # Made-up names for the test, including empty, padded and decomposed-accent text.
    values = ["John Doe", "", "  Ana  ", "José", "ÉLODIE", None]
    df = spark.createDataFrame([(v,) for v in values], "name string")
    got = [r[0] for r in df.select(keyed_hash("name", KEY)).collect()]
    sub = py_mac(KEY.encode(), b"hash")
    for v, h in zip(values, got):
        if v is None:
            assert h is None
        else:
            assert h == base64.b64encode(py_mac(sub, v.encode())).decode()
            assert len(h) == 44


def test_keyed_hash_depends_on_key(spark):
    df = spark.createDataFrame([("x",)], "v string")
    a, b = df.select(keyed_hash("v", KEY), keyed_hash("v", "another key")).first()
    assert a != b


def test_tokenize_matches_python_model(spark):
    values = ["11111", "22222", "0000000000", "0012345", "12", "99", "123456789012345678901234", "5550001234"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tokenize_digits("v", KEY)).collect()]
    assert got == [py_token(v) for v in values]
    assert all(len(t) == len(v) and t.isdigit() for t, v in zip(got, values))


# Malformed account numbers made up for the test.
@pytest.mark.parametrize(
    "bad", [None, "1", "1234567890123456789012345", "12 34", "AC123", "123-45", "١٢٣", " 123", "", "12345\n", "\n12345"]
)
def test_tokenize_rejects_non_digit_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    assert df.select(tokenize_digits("v", KEY)).first()[0] is None


def test_tokenize_is_a_bijection_on_three_digits(spark):
    df = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    tokens = df.select(tokenize_digits("v", KEY).alias("t"))
    assert tokens.distinct().count() == 1000
    assert tokens.filter(F.length("t") != 3).count() == 0


def test_day_offset_bounds_and_repeatability(spark):
    df = spark.range(2000).select(F.col("id").alias("ctx"))
    offsets = df.select(day_offset("ctx", KEY, -100, -1).alias("o"))
    lo, hi, distinct = offsets.agg(F.min("o"), F.max("o"), F.count_distinct("o")).first()
    assert -100 <= lo and hi <= -1 and distinct == 100
    sub = py_mac(KEY.encode(), b"date")
    first = offsets.first()[0]
    assert first == -100 + py_prf(sub, "0") % 100


def test_shift_keeps_time_of_day_and_null_context(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, dt.date(2020, 3, 8), dt.datetime(2020, 3, 8, 6, 30, 0, 123456)), (None, dt.date(2020, 1, 1), None)]
        df = spark.createDataFrame(rows, "ctx bigint, d date, ts timestamp")
        out = df.select(
            shift_date("d", "ctx", KEY, -100, -1).alias("d2"),
            shift_timestamp("ts", "ctx", KEY, -100, -1).alias("ts2"),
            F.unix_micros("ts").alias("us"),
            F.unix_micros(shift_timestamp("ts", "ctx", KEY, -100, -1)).alias("us2"),
            day_offset("ctx", KEY, -100, -1).alias("o"),
        ).collect()
        first, second = out
        assert (first.us2 - first.us) == first.o * 86_400_000_000
        assert first.d2 == dt.date(2020, 3, 8) + dt.timedelta(days=first.o)
        assert second.d2 is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bucketize_edges_nan_and_infinities(spark):
    values = [-math.inf, -1.0, -0.0, 0.0, 999.99, 1000.0, 4999.0, 5000.0, math.inf, math.nan, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(bucketize("x", [0, 1000, 5000], [0, 1, 2, 3], T.DoubleType())).collect()]
    assert got == [0.0, 0.0, 1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 3.0, None, None]


def test_bucketize_float_edge_and_integer_labels(spark):
    df = spark.createDataFrame([(180.0, 32), (174.7, 12), (183.5, -1), (179.99, 40)], "h float, age int")
    out = df.select(
        bucketize("h", [180], [1, 2], T.FloatType()).alias("hb"),
        bucketize("age", [18, 25, 30, 40], [1, 2, 3, 4, 5], T.IntegerType()).alias("ab"),
    )
    assert out.schema["hb"].dataType == T.FloatType() and out.schema["ab"].dataType == T.IntegerType()
    assert [tuple(r) for r in out.collect()] == [(2.0, 4), (1.0, 1), (2.0, 1), (1.0, 5)]


def test_bucketize_rejects_bad_parameters():
    with pytest.raises(ValueError):
        bucketize("x", [2, 1], [0, 1, 2], T.DoubleType())
    with pytest.raises(ValueError):
        bucketize("x", [1], [0], T.DoubleType())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_truncate_floors_before_epoch_in_any_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ltz = spark.sql("SELECT timestamp_micros(-500000) AS t, timestamp_micros(1604212200654321) AS u")
        out = ltz.select(
            F.unix_micros(truncate_seconds("t")).alias("t"), F.unix_micros(truncate_seconds("u")).alias("u")
        ).first()
        assert out.t == -1_000_000 and out.u == 1604212200_000000
        ntz = spark.sql("SELECT timestamp_ntz'1969-12-31 23:59:59.5' AS t, timestamp_ntz'2020-11-01 01:30:00.25' AS u")
        res = ntz.select(truncate_seconds("t").alias("t"), truncate_seconds("u").alias("u"))
        assert res.schema["t"].dataType == T.TimestampNTZType()
        r = res.first()
        assert r.t == dt.datetime(1969, 12, 31, 23, 59, 59) and r.u == dt.datetime(2020, 11, 1, 1, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_secret_key_never_prints_material():
    assert "deid" not in repr(SecretKey.coerce(KEY))
    with pytest.raises(ValueError):
        SecretKey(b"")


def test_prf_is_60_bits(spark):
    from masquerade.functions.keys import Pads

    v = spark.createDataFrame([("a",)], "m string").select(prf(F.col("m"), Pads.of(b"k"))).first()[0]
    assert 0 <= v < 2**60


def test_tokenize_random_lengths_match_python_model(spark):
    import random

    rng = random.Random(20240101)
    values = ["".join(rng.choice("0123456789") for _ in range(rng.randint(2, 24))) for _ in range(1500)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tokenize_digits("v", KEY)).collect()]
    assert got == [py_token(v) for v in values]


def test_rules_do_not_depend_on_partitioning(spark, data_dir):
    import os

    from masquerade.jobs.common import release_template
    from masquerade.operators.compare import diff
    from masquerade.plans.stage import deidentify

    persons = spark.read.parquet(os.path.join(data_dir, "persons.parquet"))
    template = release_template(spark, data_dir, "persons")
    one = deidentify(persons.coalesce(1), template, KEY).published
    many = deidentify(persons.repartition(7), template, KEY).published
    assert diff(one, many).count() == 0


def test_tokenize_never_evaluates_rounds_on_rejected_text(spark):
    # Made-up malformed account numbers that would fail the integer casts inside the rounds; the digit check must guard them,
    # also when the same token expression appears twice in one projection.
    df = spark.createDataFrame([("AC123",), ("12-34",), ("1234",), (" 99",)], "v string")
    out = df.select(tokenize_digits("v", KEY).alias("a"), tokenize_digits("v", KEY).alias("b")).collect()
    assert [(r.a is None, r.b is None) for r in out] == [(True, True), (True, True), (False, False), (True, True)]
    assert out[2].a == out[2].b == py_token("1234")


def test_bucketize_integer_edges_beyond_the_type(spark):
    df = spark.createDataFrame([(-5,), (7,), (2147483647,)], "x int")
    out = df.select(bucketize("x", [-1e12, 0.5, 3e9], [0, 1, 2, 3], T.IntegerType()).alias("b"))
    assert [r.b for r in out.collect()] == [1, 2, 2]


def py_detoken(token: str, key: str = KEY) -> str:
    """Plain-Python inverse of the Feistel rounds, run backwards."""
    sub = py_mac(key.encode(), b"digits")
    n = len(token)
    u, v = n // 2, n - n // 2
    a, b = int(token[:u]), int(token[u:])
    for i in reversed(range(10)):
        m = u if i % 2 == 0 else v
        a, b = (b - py_prf(sub, f"{n}:{i}:{a}")) % 10**m, a
    return str(a).zfill(u) + str(b).zfill(v)


def test_tokens_of_real_account_numbers_round_trip(spark, data_dir):
    import os

    persons = spark.read.parquet(os.path.join(data_dir, "persons.parquet"))
    pairs = (
        persons.select("user_id", tokenize_digits("user_id", KEY).alias("token"))
        .filter(F.col("token").isNotNull())
        .distinct()
        .collect()
    )
    assert len(pairs) > 100
    assert all(py_detoken(r.token) == r.user_id for r in pairs)


def test_shift_timestamp_moves_the_instant_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2021-03-20 12:00 UTC, then shifted back across the 2021-03-14 change in New York.
        df = spark.sql("SELECT timestamp_micros(1616241600000000) AS ts, 7 AS ctx, timestamp_ntz'2021-03-20 12:00:00' AS ntz")
        out = df.select(
            F.unix_micros(shift_timestamp("ts", "ctx", KEY, -100, -1)).alias("moved"),
            day_offset("ctx", KEY, -100, -1).alias("o"),
            shift_timestamp("ntz", "ctx", KEY, -100, -1, T.TimestampNTZType()).alias("ntz2"),
        ).first()
        assert out.moved == 1616241600000000 + out.o * 86_400_000_000
        assert out.ntz2 == dt.datetime(2021, 3, 20, 12) + dt.timedelta(days=out.o)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bucketize_matches_a_plain_model_on_random_values(spark):
    import bisect
    import random

    rng = random.Random(7)
    edges = [-30.0, 0.0, 30.0]
    labels = [-45.0, -15.0, 15.0, 45.0]
    specials = [math.nan, math.inf, -math.inf, -0.0, 0.0, -30.0, 30.0, None]
    values = specials + [rng.uniform(-100, 100) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = dict(df.select("i", bucketize("x", edges, labels, T.DoubleType())).collect())

    def model(x):
        if x is None or math.isnan(x):
            return None
        return labels[bisect.bisect_right(edges, x)]

    assert all(got[i] == model(v) for i, v in enumerate(values))


def test_truncate_laws_on_real_event_times(spark, data_dir):
    import os

    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    floored = activity.select("event_ts", truncate_seconds("event_ts").alias("s"))
    checked = floored.select(
        (F.col("s") <= F.col("event_ts")).alias("below"),
        (F.unix_micros("event_ts") - F.unix_micros("s") < 1_000_000).alias("within"),
        (truncate_seconds("s") == F.col("s")).alias("idempotent"),
        (F.unix_micros("s") % 1_000_000 == 0).alias("whole"),
    )
    bad = checked.filter(~(F.col("below") & F.col("within") & F.col("idempotent") & F.col("whole"))).count()
    assert bad == 0

"""Templates, the stage, layout, views and metadata."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.jobs import audits, releases
from masquerade.operators.distribute import distribute
from masquerade.operators.publish import ViewExistsError, output_stats, publish
from masquerade.plans.stage import deidentify, run_stage
from masquerade.plans.template import (
    BUCKETIZE,
    KEYED_HASH,
    SHIFT_DATE,
    TOKENIZE_DIGITS,
    TRUNCATE_SECONDS,
    Rule,
    Template,
    TemplateError,
)

KEY = "deid-test-key"

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType(), metadata={"private": True, "securityLevel": 9}),
        T.StructField("dob", T.DateType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("age", T.IntegerType(), False),
        T.StructField("height", T.FloatType(), False),
        T.StructField("a.b", T.StringType()),
    ]
)
USERS_TEMPLATE = Template.of(
    "users",
    [
        Rule("user_id", TOKENIZE_DIGITS),
        Rule("name", KEYED_HASH),
        Rule("dob", SHIFT_DATE, context="user_id", lo=-100, hi=-1),
        Rule("age", BUCKETIZE, edges=(18, 25, 30, 40), labels=(1, 2, 3, 4, 5)),
        Rule("height", BUCKETIZE, edges=(180,), labels=(1.0, 2.0)),
        Rule("a.b", KEYED_HASH),
    ],
)


@pytest.fixture
def users(spark):
    # Made-up people; the first two are a common sample of such a table.
    rows = [
        ("11111", "John Doe", dt.date(1994, 7, 12), dt.datetime(2021, 1, 15, 11, 32), True, 32, 183.5, "x"),
        ("22222", "Alice Smith", dt.date(1982, 3, 7), dt.datetime(2020, 3, 5, 22, 54, 12), False, 12, 174.7, None),
        ("AC-1", None, None, None, None, 40, float("nan"), "y"),
        (None, "", dt.date(2000, 2, 29), None, None, -1, 180.0, "z"),
    ]
    return spark.createDataFrame(rows, USERS_SCHEMA)


def test_golden_buckets_and_pass_through(users):
    release = deidentify(users, USERS_TEMPLATE, KEY, id_columns=["age"])
    out = release.published.collect()
    assert [(r.age, r.height) for r in out[:2]] == [(4, 2.0), (1, 1.0)]
    assert [(r.created, r.active) for r in out[:2]] == [
        (dt.datetime(2021, 1, 15, 11, 32), True),
        (dt.datetime(2020, 3, 5, 22, 54, 12), False),
    ]
    assert all(len(r.user_id) == 5 for r in out[:2]) and out[0].user_id != out[1].user_id
    raw = users.collect()
    assert all(-100 <= (o.dob - r.dob).days <= -1 for o, r in zip(out[:2], raw[:2]))
    assert [r.name for r in out[:2]] == [r.name for r in deidentify(users, USERS_TEMPLATE, KEY).published.collect()[:2]]
    assert out[2].user_id is None and out[2].dob is None
    assert [tuple(r) for r in release.quarantine.collect()] == [(40, "user_id")]


def test_schema_names_order_types_and_metadata_kept(users):
    out = deidentify(users, USERS_TEMPLATE, KEY).published
    assert [(f.name, f.dataType, f.metadata) for f in out.schema.fields] == [
        (f.name, f.dataType, f.metadata) for f in users.schema.fields
    ]


def test_plan_is_one_projection_without_python_or_exchange(users):
    plan = deidentify(users, USERS_TEMPLATE, KEY).published._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_filter_on_untouched_column_reaches_the_scan(spark, data_dir):
    persons = spark.read.parquet(os.path.join(data_dir, "persons.parquet"))
    template = Template.of("names", [Rule("full_name", KEYED_HASH)])
    out = deidentify(persons, template, KEY).published.filter(F.col("age") > 30).select("person_id", "full_name")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,30)]" in plan
    assert "ReadSchema: struct<person_id:bigint,full_name:string,age:int>" in plan


def test_template_errors_are_reported_together(users):
    bad = Template.of(
        "bad",
        [
            Rule("missing", KEYED_HASH),
            Rule("name", "mask"),
            Rule("active", KEYED_HASH),
            Rule("dob", SHIFT_DATE, context=None, lo=-1, hi=-100),
            Rule("age", BUCKETIZE, edges=(40, 30), labels=(1, 2)),
            Rule("age", BUCKETIZE, edges=(65,), labels=(0, 3e9)),
            Rule("created", TRUNCATE_SECONDS),
        ],
    )
    with pytest.raises(TemplateError) as info:
        deidentify(users, bad, KEY)
    found = {(e.column, e.error) for e in info.value.errors}
    assert found == {
        ("missing", "missing_column"),
        ("name", "unknown_rule"),
        ("active", "bad_type"),
        ("dob", "missing_context"),
        ("dob", "bad_range"),
        ("age", "duplicate_column"),
        ("age", "bad_edges"),
        ("age", "label_out_of_range"),
    }
    assert "John" not in str(info.value)


def test_legacy_template_errors(spark, data_dir):
    rows = {tuple(r) for r in audits.validate_all_templates(spark, data_dir).collect()}
    legacy = {(c, e) for t, c, e in rows if t == "persons_legacy"}
    assert ("Full_Name ", "missing_column") in legacy
    assert ("full_name", "unknown_rule") in legacy
    assert ("ssn", "missing_column") in legacy
    assert ("active", "bad_type") in legacy
    assert ("age", "label_out_of_range") in legacy
    assert ("age", "duplicate_column") in legacy
    assert {t for t, _, _ in rows} == {"persons_legacy"}


def test_round_robin_and_hash_layout(spark, data_dir):
    orders = spark.read.parquet(os.path.join(data_dir, "orders.parquet"))
    spread = distribute(orders, 16)
    sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert spread.rdd.getNumPartitions() == 16 and max(sizes) - min(sizes) <= orders.rdd.getNumPartitions()
    by_key = releases.orders_by_pseudonym(spark, data_dir)
    per_key = by_key.groupBy("cust_pseudonym").agg(F.count_distinct("partition_index").alias("p"))
    assert per_key.filter("p > 1").count() == 0
    assert by_key.agg(F.max("partition_index")).first()[0] <= 15


def test_views_replace_immutable_and_cache(spark, data_dir):
    out = releases.immutable_view(spark, data_dir)
    assert out.count() == 25
    nation = spark.table("ref_view")
    with pytest.raises(ViewExistsError, match="ref_view"):
        publish(nation.limit(1), "ref_view", immutable=True)
    from pyspark import StorageLevel

    cached = releases.cached_customer_view(spark, data_dir)
    assert spark.catalog.isCached("cust_cached")
    level = spark.table("cust_cached").storageLevel
    assert (level.useMemory, level.useDisk) == (StorageLevel.MEMORY_AND_DISK.useMemory, StorageLevel.MEMORY_AND_DISK.useDisk)
    assert cached.count() == 1500


def test_persisted_stats(spark, data_dir):
    row = releases.persons_cached_with_stats(spark, data_dir).first()
    assert (row.column_count, row.partition_count) == (13, 8)
    assert spark.catalog.isCached("persons_release_cached")


def test_run_stage_publishes_and_validates(spark, users):
    users.createOrReplaceTempView("users_in")
    out = run_stage(spark, "users_in", "users_out", USERS_TEMPLATE, KEY, quarantine_view="users_held")
    assert spark.table("users_out").count() == 3 == out.count()
    assert spark.table("users_held").count() == 1
    stats = output_stats(distribute(out, 4), count_records=True)
    assert (stats.column_count, stats.partition_count, stats.record_count) == (8, 4, 3)


def test_metadata_preserved_from_tags(spark, data_dir):
    rows = {r.column_name: r for r in releases.typed_rows_metadata(spark, data_dir).collect()}
    assert rows["integer_datum"].private is True and rows["integer_datum"].security_level == 10
    assert rows["string_datum"].private is False
    assert rows["row_id"].private is None
    assert rows["decimal_datum"].data_type == "decimal(38,18)"


def test_partition_colocation(spark, data_dir):
    out = releases.visits_token_colocation(spark, data_dir)
    assert out.filter("partition_count != 1").count() == 0
    total = out.agg(F.sum("row_count")).first()[0]
    top = out.orderBy(F.desc("row_count")).first()
    assert top.row_count > total * 0.05


def test_key_change_sensitivity(spark, data_dir):
    rows = {r.column_name: r.changed for r in audits.key_change_sensitivity(spark, data_dir).collect()}
    customer = spark.read.parquet(os.path.join(data_dir, "customer.parquet"))
    assert rows["c_nationkey"] == rows["c_acctbal"] == rows["c_mktsegment"] == 0
    assert rows["c_name"] == customer.filter("c_name IS NOT NULL").count()
    assert rows["c_custkey"] >= 0.99 * customer.count()


def test_private_column_coverage(spark, data_dir):
    rows = {(r.table_name, r.column_name, r.status) for r in audits.private_columns_unprotected(spark, data_dir).collect()}
    assert ("persons", "home_address", "no_column") in rows
    assert ("visits", "diagnosis_codes", "no_rule") in rows
    assert not any(c == "full_name" for _, c, _ in rows)


def test_rule_domain_violations_match_quarantine(spark, data_dir):
    rows = {(r.template_name, r.column_name): r.violations for r in audits.rule_domain_violations(spark, data_dir).collect()}
    held = audits.persons_quarantine(spark, data_dir).count()
    assert rows[("persons_release", "user_id")] == held
    assert rows[("persons_release", "full_name")] == 0


def test_rule_domain_violations_brute_force(spark, data_dir):
    """Every count equals a plain-Python count over the collected rows."""
    import math
    import re

    got = {(r.template_name, r.column_name, r.rule): r.violations for r in audits.rule_domain_violations(spark, data_dir).collect()}
    persons = spark.read.parquet(os.path.join(data_dir, "persons.parquet")).collect()
    visits = spark.read.parquet(os.path.join(data_dir, "visits.parquet")).collect()
    digits = re.compile(r"[0-9]{2,24}")

    def untokenizable(rows):
        return sum(1 for r in rows if r.user_id is not None and not digits.fullmatch(r.user_id))

    assert got[("persons_release", "user_id", "tokenize_digits")] == untokenizable(persons)
    assert got[("visits_release", "user_id", "tokenize_digits")] == untokenizable(visits)
    assert got[("persons_release", "height", "bucketize")] == sum(1 for r in persons if r.height is not None and math.isnan(r.height))
    assert got[("visits_release", "charge", "bucketize")] == sum(1 for r in visits if r.charge is not None and math.isnan(r.charge))
    assert got[("visits_release", "admitted_at", "shift_date")] == sum(
        1 for r in visits if r.admitted_at is not None and r.person_id is None
    )
    assert got[("persons_release", "dob", "shift_date")] == sum(1 for r in persons if r.dob is not None and r.person_id is None)
    assert got[("visits_release", "notes", "keyed_hash")] == 0


def test_odd_column_names_maps_and_empty_input(spark):
    from masquerade.operators.compare import tables_equal

    schema = "`we``ird` string, `m` map<string,int>, `b` binary, `n` int"
    rows = [("x", {"k": 1, "j": 2}, b"\x00\xff", 1), (None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    template = Template.of("odd", [Rule("we`ird", KEYED_HASH)])
    out = deidentify(df, template, KEY).published
    assert out.columns == df.columns
    got = out.collect()
    assert got[0]["m"] == {"k": 1, "j": 2} and got[0]["b"] == bytearray(b"\x00\xff")
    assert got[0]["we`ird"] != "x" and got[1]["we`ird"] is None
    assert tables_equal(df, df.select("n", "b", "m", "`we``ird`"))
    empty = deidentify(df.limit(0), template, KEY)
    assert empty.published.count() == 0 and empty.quarantine.count() == 0


def test_batches_with_more_partitions_than_rows(spark):
    from contextlib import contextmanager

    from masquerade.operators.batches import transform_batches

    opened = spark.sparkContext.accumulator(0)

    @contextmanager
    def counting():
        opened.add(1)
        yield lambda batch: batch

    df = spark.range(3).repartition(8)
    assert transform_batches(df, counting, batch_size=2).count() == 3
    assert opened.value <= 3


def test_shift_offsets_spread_over_the_window(spark, data_dir):
    rows = {r.offset_days: r.persons for r in audits.shift_offset_histogram(spark, data_dir).collect()}
    assert set(rows) <= set(range(-100, 0))
    total = sum(rows.values())
    assert len(rows) > 90 and max(rows.values()) < 4 * total / 100


def test_all_tables_write_their_quarantines(spark, data_dir):
    from masquerade.operators.compare import tables_equal

    counts = {r.table_name: r for r in releases.release_all_tables(spark, data_dir).collect()}
    for name in ("persons", "visits", "activity", "typed_rows"):
        held = spark.table(f"{name}_quarantine")
        assert held.count() == counts[name].rows_quarantined
        assert counts[name].rows_in == counts[name].rows_published + counts[name].rows_quarantined
    assert tables_equal(spark.table("persons_quarantine"), audits.persons_quarantine(spark, data_dir))
    assert tables_equal(spark.table("visits_quarantine"), audits.visits_quarantine(spark, data_dir))


def test_command_line_runner_writes_a_job_result(spark, data_dir):
    import tempfile

    from masquerade.__main__ import main, resolve

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "held")
    main(["audits.persons_quarantine", data_dir, "--output", out, "--trial-key"])
    assert spark.read.parquet(out).count() == audits.persons_quarantine(spark, data_dir).count()
    with pytest.raises(SystemExit):
        resolve("no_module_function")


def test_command_line_runner_takes_the_key_from_the_environment(spark, data_dir, monkeypatch):
    import tempfile

    from masquerade.__main__ import main
    from masquerade.jobs import rules

    # A made-up key for the test.
    monkeypatch.setenv("MASQUERADE_TEST_KEY", "another test key")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "names")
    main(["rules.keyed_hash_names", data_dir, "--output", out, "--key-env", "MASQUERADE_TEST_KEY"])
    from masquerade.operators.compare import tables_equal

    assert tables_equal(spark.read.parquet(out), rules.keyed_hash_names(spark, data_dir, key="another test key"))
    with pytest.raises(SystemExit):
        main(["audits.duplicate_visit_rows", data_dir, "--key-env", "MASQUERADE_TEST_KEY"])
    with pytest.raises(SystemExit, match="needs a key"):
        main(["rules.keyed_hash_names", data_dir])
    main(["rules.keyed_hash_names", data_dir, "--trial-key", "--show", "1"])


def test_releases_account_for_every_input_row(spark, odd_dir):
    from masquerade.jobs import releases

    for name, release in (
        ("persons", releases.persons_release),
        ("visits", releases.visits_release),
        ("persons", releases.persons_cached_with_stats),
    ):
        spark.catalog.dropTempView(f"{name}_quarantine")
        release(spark, odd_dir)
        view = "persons_release_cached" if release is releases.persons_cached_with_stats else f"{name}_release"
        held = spark.table(f"{name}_quarantine").count()
        read = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).count()
        assert held > 0 and spark.table(view).count() + held == read
    for row in releases.release_all_tables(spark, odd_dir).collect():
        assert row.rows_published == row.rows_in - row.rows_quarantined
        assert row.rows_published == spark.table(f"{row.table_name}_release").count()


@pytest.mark.parametrize(
    ("data_type", "edges"),
    [("int", [None, 1.0]), ("int", [float("nan")]), ("decimal(4,2)", [50.0, 1000.0]), ("double", [2.0, float("nan")])],
)
def test_bad_edges_are_reported_with_all_other_errors(data_type, edges):
    from pyspark.sql.types import StructType

    from masquerade.plans.template import BAD_EDGES, BUCKETIZE, Rule, Template, validate

    labels = [float(i) for i in range(len(edges) + 1)]
    template = Template.of("t", [Rule("x", BUCKETIZE, edges=edges, labels=labels), Rule("gone", BUCKETIZE)])
    errors = validate(template, StructType.fromDDL(f"x {data_type}"))
    assert len(errors) == 2 and any(BAD_EDGES in str(e) for e in errors)


def test_same_account_number_gets_the_same_token_in_every_table(spark, data_dir):
    from masquerade.functions.rules import keyed_hash, tokenize_digits

    def pairs(name):
        raw = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).select("user_id")
        return raw.select(
            "user_id",
            tokenize_digits("user_id", KEY).alias(f"{name}_token"),
            keyed_hash("user_id", KEY).alias(f"{name}_hash"),
        ).distinct()

    joined = pairs("persons").join(pairs("visits"), "user_id")
    assert joined.count() > 0
    assert joined.filter(~F.col("persons_token").eqNullSafe(F.col("visits_token"))).count() == 0
    assert joined.filter(F.col("persons_hash") != F.col("visits_hash")).count() == 0


@pytest.mark.parametrize("taken", ["whole_out", "whole_out_quarantine", "whole_stats"])
def test_a_refused_stage_publishes_nothing(spark, taken):
    names = {"whole_out", "whole_out_quarantine", "whole_stats"}
    spark.createDataFrame([("12345",)], "account string").createOrReplaceTempView("whole_in")
    spark.range(1).createOrReplaceTempView(taken)
    template = Template.of("whole", [Rule("account", "tokenize_digits")])
    with pytest.raises(ViewExistsError):
        run_stage(spark, "whole_in", "whole_out", template, b"k", immutable=True, stats_view="whole_stats")
    assert {name for name in names if spark.catalog.tableExists(name)} == {taken}
    spark.catalog.dropTempView(taken)

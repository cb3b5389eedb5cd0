"""Release jobs: de-identify whole tables by their stored templates and publish them.

A release validates the template against the table's schema before any row
is read, compiles it into one projection, holds back rows a rule cannot
take (reported by id and column, never by value) and publishes the result
as a view, optionally repartitioned and cached.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.jobs import hooks
from masquerade.jobs.common import (
    CUSTOMER_NAME_TEMPLATE,
    CUSTOMER_TEMPLATE,
    RELEASE_KEY,
    ROW_IDS,
    release_template,
    release_templates,
    table,
)
from masquerade.jobs.rules import VISIT_SHIFT_HI, VISIT_SHIFT_LO
from masquerade.operators.batches import transform_batches
from masquerade.operators.distribute import distribute, with_partition_index
from masquerade.functions.rules import keyed_hash_of_number
from masquerade.operators.joins import hot_keys, skew_join
from masquerade.operators.metadata import attach_column_tags, describe_columns
from masquerade.operators.publish import output_stats, publish, stats_frame
from masquerade.plans.stage import Release, deidentify, run_stage
from masquerade.plans.template import KEYED_HASH, SHIFT_DATE, Rule, Template, check
from masquerade.session import run_dir

VISITS_PARTITIONS = 64
DEVICE_PARTITIONS = 32


def release_table(
    spark: SparkSession, base_dir: str, name: str, key: str = RELEASE_KEY, where: Column | None = None
) -> Release:
    """De-identify table ``name`` by its stored release template (not yet published).

    ``where`` keeps only the raw rows a job needs; it is applied before the
    rules and reaches the Parquet scan.
    """
    template = release_template(spark, base_dir, name)
    source = table(spark, base_dir, name)
    if where is not None:
        source = source.filter(where)
    return deidentify(source, template, key, id_columns=[ROW_IDS[name]])


def with_quarantine_view(release: Release, name: str) -> DataFrame:
    """The published rows, with the held-back ones listed in view ``<name>_quarantine``."""
    publish(release.quarantine, f"{name}_quarantine")
    return release.published


def persons_release(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Persons de-identified by template persons_release, published as view ``persons_release``.

    Rows whose account number cannot be tokenized are listed by person_id
    and column in view ``persons_quarantine``.
    """
    return publish(with_quarantine_view(release_table(spark, base_dir, "persons", key), "persons"), "persons_release")


def visits_release(
    spark: SparkSession,
    base_dir: str,
    key: str = RELEASE_KEY,
    materialize: bool = False,
    num_partitions: int = VISITS_PARTITIONS,
) -> DataFrame:
    """Visits de-identified by template visits_release and hash-partitioned by account token.

    Published as view ``visits_release`` in ``num_partitions`` (64 by
    default) partitions keyed by the tokenized ``user_id``; the shuffle
    happens after the rules, so raw account numbers never leave their input
    task.  Every row of one token lands in one partition, so the shared
    walk-in token makes its partition larger than the rest; size
    ``num_partitions`` to the data (about 128-256 MB per partition).  Rows
    whose account number cannot be tokenized are listed by visit_id and
    column in view ``visits_quarantine``.
    """
    released = with_quarantine_view(release_table(spark, base_dir, "visits", key), "visits")
    spread = distribute(released, num_partitions, ["user_id"])
    return publish(spread, "visits_release", materialize=materialize)


def typed_rows_release(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """The all-types table de-identified by template typed_rows_release (view ``typed_rows_release``)."""
    return publish(release_table(spark, base_dir, "typed_rows", key).published, "typed_rows_release")


def activity_release(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Device events de-identified in batch by template activity_release (view ``activity_release``)."""
    return publish(release_table(spark, base_dir, "activity", key).published, "activity_release")


def release_all_tables(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Release every table with one key and report rows read, published and held back.

    All four templates are validated before any table is read.  Each
    table's release and quarantine are written once as Parquet under the
    session's shared folder.  The views ``<table>_release`` and
    ``<table>_quarantine`` read those files, and published rows are counted
    in them.
    """
    templates = release_templates(spark, base_dir)
    frames = {name: table(spark, base_dir, name) for name in templates}
    for name, template in templates.items():
        check(template, frames[name].schema)
    out_dir = run_dir(spark, "releases")
    counts = []
    for name, template in templates.items():
        release = deidentify(frames[name], template, key, id_columns=[ROW_IDS[name]])
        out = release.published
        if name == "visits":
            out = distribute(out, VISITS_PARTITIONS, ["user_id"])
        for rows, view in ((out, f"{name}_release"), (release.quarantine, f"{name}_quarantine")):
            path = os.path.join(out_dir, view)
            rows.write.mode("errorifexists").parquet(path)
            publish(spark.read.parquet(path), view)
        read = frames[name].agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_in"),
            F.coalesce(F.sum(release.held_back.cast("long")), F.lit(0)).alias("rows_quarantined"),
        )
        published = spark.table(f"{name}_release").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_published")
        )
        counts.append(read.join(published, "table_name"))
    return reduce(DataFrame.unionByName, counts)


def persons_cached_with_stats(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Persons release in 8 round-robin partitions, cached eagerly, with its output statistics."""
    released = with_quarantine_view(release_table(spark, base_dir, "persons", key), "persons")
    view = publish(distribute(released, 8), "persons_release_cached", persist=True)
    return stats_frame(spark, output_stats(view, count_records=True))


def persons_via_hook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons transformed by a user batch hook (contact cleanup) instead of built-in rules."""
    persons = table(spark, base_dir, "persons")
    return publish(transform_batches(persons, hooks.contact_cleanup, batch_size=1000), "persons_hooked")


def activity_networks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device events with network addresses only, laid out by device and cached as view ``activity_networks``.

    One stage call runs the hook, the layout in 32 partitions, the view and
    its cache, and reports the counts in view ``activity_networks_stats``.
    """
    publish(table(spark, base_dir, "activity"), "activity")
    return run_stage(
        spark,
        "activity",
        "activity_networks",
        open_transformer=hooks.ip_networks,
        num_partitions=DEVICE_PARTITIONS,
        partition_by=["device_id"],
        persist=True,
        stats_view="activity_networks_stats",
    )


def customers_via_hook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names upper-cased by a user transform run in batches of at most 1000 rows."""
    customer = table(spark, base_dir, "customer")
    return transform_batches(customer, hooks.open_upper_customer_names, batch_size=1000)


def orders_join_customers(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Orders and customers de-identified under one key and joined on pseudonymous customer keys.

    Both sides replace their raw customer id by the keyed hash of its
    decimal text before the join, so only pseudonyms are shuffled.  Order
    dates move by the customer's keyed day offset.  Hot pseudonyms are
    split by :func:`skew_join`.
    """
    orders = table(spark, base_dir, "orders").select(
        "o_orderkey",
        F.col("o_custkey").cast("string").alias("cust_pseudonym"),
        "o_custkey",
        "o_orderdate",
        "o_totalprice",
    )
    customer = table(spark, base_dir, "customer").select(
        F.col("c_custkey").cast("string").alias("cust_pseudonym"), "c_name", "c_mktsegment"
    )
    template = Template.of(
        "orders_and_customers",
        [
            Rule("cust_pseudonym", KEYED_HASH),
            Rule("o_orderdate", SHIFT_DATE, context="o_custkey", lo=VISIT_SHIFT_LO, hi=VISIT_SHIFT_HI),
            Rule("c_name", KEYED_HASH),
        ],
    )
    check(template, T.StructType([*orders.schema, *customer.drop("cust_pseudonym").schema]))

    def released(df: DataFrame) -> DataFrame:
        own = Template.of(template.name, [rule for rule in template.rules if rule.column in df.columns])
        return deidentify(df, own, key).published

    released_orders, released_customers = released(orders).drop("o_custkey"), released(customer)
    # Hot customers are found on the raw ids (no hashing needed to count),
    # then only those few ids are hashed to name the hot pseudonyms.
    hot_ids = hot_keys(table(spark, base_dir, "orders").select("o_custkey"), "o_custkey")
    hot = []
    if hot_ids:
        ids = spark.createDataFrame([(k,) for k in hot_ids], "o_custkey bigint")
        hot = [r[0] for r in ids.select(keyed_hash_of_number("o_custkey", key)).collect()]
    joined = skew_join(released_orders, released_customers, "cust_pseudonym", hot=hot)
    return joined.select("o_orderkey", "cust_pseudonym", "c_name", "c_mktsegment", "o_orderdate", "o_totalprice")


# ---------------------------------------------------------------------------
# views and layout
# ---------------------------------------------------------------------------


def scan_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """A registered view run through an empty template and published unchanged as ``nation_out``."""
    table(spark, base_dir, "nation").createOrReplaceTempView("nation_in")
    return run_stage(spark, "nation_in", "nation_out", Template.of("empty", []), RELEASE_KEY)


def replace_view(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Publish raw customers as ``cust_view``, then replace the view with hashed names."""
    customer = table(spark, base_dir, "customer")
    publish(customer, "cust_view")
    publish(deidentify(customer, CUSTOMER_NAME_TEMPLATE, key).published, "cust_view")
    return spark.table("cust_view")


def immutable_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """A second publish under an existing name with immutable views is refused; the first view stays."""
    from masquerade.operators.publish import ViewExistsError

    publish(table(spark, base_dir, "nation"), "ref_view")
    try:
        publish(table(spark, base_dir, "region"), "ref_view", immutable=True)
    except ViewExistsError:
        pass
    else:
        raise AssertionError("publishing over an existing view must fail when views are immutable")
    return spark.table("ref_view")


def cached_customer_view(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """De-identified customers published as view ``cust_cached``, cached at memory-and-disk level."""
    customer = table(spark, base_dir, "customer")
    released = deidentify(customer, CUSTOMER_TEMPLATE, key).published
    return publish(released, "cust_cached", persist=True, storage_level=StorageLevel.MEMORY_AND_DISK)


def customer_output_stats(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Column, partition and record counts of hashed customers in 4 persisted round-robin partitions."""
    customer = table(spark, base_dir, "customer")
    released = deidentify(customer, CUSTOMER_NAME_TEMPLATE, key).published
    view = publish(distribute(released, 4), "cust_stats", persist=True)
    return stats_frame(spark, output_stats(view, count_records=True))


def orders_round_robin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders through a stage with no rules, spread round-robin over exactly 16 partitions."""
    table(spark, base_dir, "orders").createOrReplaceTempView("orders_in")
    return run_stage(spark, "orders_in", "orders_spread", Template.of("empty", []), RELEASE_KEY, num_partitions=16)


def _orders_pseudonyms(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    orders = table(spark, base_dir, "orders").select(
        "o_orderkey", F.col("o_custkey").cast("string").alias("cust_pseudonym")
    )
    return deidentify(orders, Template.of("orders_keys", [Rule("cust_pseudonym", KEYED_HASH)]), key).published


def orders_by_pseudonym(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Orders hash-partitioned into 16 partitions by pseudonymous customer, with each row's partition."""
    spread = distribute(_orders_pseudonyms(spark, base_dir, key), 16, ["cust_pseudonym"])
    return with_partition_index(publish(spread, "orders_by_pseudonym"))


def orders_by_pseudonym_default_count(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Orders hash-partitioned by pseudonymous customer into the session's default partition count."""
    return publish(distribute(_orders_pseudonyms(spark, base_dir, key), None, ["cust_pseudonym"]), "orders_by_pseudonym_default")


def visits_token_colocation(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Per account token of the published visits: how many partitions hold it and how many rows."""
    located = with_partition_index(visits_release(spark, base_dir, key), "_partition")
    return located.groupBy(F.col("user_id").alias("user_token")).agg(
        F.count_distinct("_partition").cast("int").alias("partition_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def typed_rows_metadata(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Column tags attached as metadata, kept through de-identification, listed per output column."""
    typed = table(spark, base_dir, "typed_rows")
    tagged = attach_column_tags(typed, table(spark, base_dir, "column_tags"), "typed_rows")
    template = release_template(spark, base_dir, "typed_rows")
    released = publish(deidentify(tagged, template, key).published, "typed_rows_release")
    return describe_columns(spark, released.schema)

"""Audits run before or after a release: template checks, rule domains, collisions, coverage.

Template validation reads only the templates table and the input tables'
schemas (Parquet footers), never their rows.  The data audits are plain
aggregations over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.functions.rules import is_tokenizable, keyed_hash, tokenize_digits
from masquerade.jobs.common import (
    OTHER_KEY,
    RELEASE_KEY,
    RELEASE_TEMPLATES,
    release_templates,
    table,
)
from masquerade.jobs.rules import VISIT_SHIFT_HI, VISIT_SHIFT_LO
from masquerade.functions.rules import day_offset, shift_date
from masquerade.operators.private_content import private_content
from masquerade.plans.stage import deidentify, quote
from masquerade.plans.template import BUCKETIZE, SHIFT_DATE, TOKENIZE_DIGITS, load_templates, validate

# Templates checked by the validation audit, with the table each applies to.
TEMPLATE_TABLES = {
    "persons_legacy": "persons",
    "persons_release": "persons",
    "visits_release": "visits",
    "activity_release": "activity",
    "typed_rows_release": "typed_rows",
}
COLLISION_COLUMNS = ("user_id", "device_id", "ip_address")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("template_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("error", T.StringType(), False),
    ]
)


def validate_all_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every error of every enabled template rule against its table's schema, reported together."""
    templates = load_templates(table(spark, base_dir, "templates"), TEMPLATE_TABLES)
    schemas = {t: table(spark, base_dir, t).schema for t in set(TEMPLATE_TABLES.values())}
    errors = [
        (e.template, e.column, e.error)
        for name, template in templates.items()
        for e in validate(template, schemas[TEMPLATE_TABLES[name]])
    ]
    return spark.createDataFrame(errors, VALIDATION_SCHEMA)


def rule_domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per enabled release rule: non-null values the rule cannot turn into an output.

    One aggregation per table counts all of its rules in a single scan.
    """
    templates = release_templates(spark, base_dir)
    parts = []
    for table_name, template in templates.items():
        df = table(spark, base_dir, table_name)
        fields = {f.name: f.dataType for f in df.schema.fields}
        seen = []
        aggs = []
        for rule in template.rules:
            ident = (rule.column, rule.kind)
            if ident in seen or rule.column not in fields:
                continue
            seen.append(ident)
            c = F.col(quote(rule.column))
            if rule.kind == TOKENIZE_DIGITS:
                bad = c.isNotNull() & ~F.coalesce(is_tokenizable(c), F.lit(False))
            elif rule.kind == BUCKETIZE and isinstance(fields[rule.column], (T.FloatType, T.DoubleType)):
                bad = c.isNotNull() & F.isnan(c)
            elif rule.kind == SHIFT_DATE and rule.context in fields:
                bad = c.isNotNull() & F.col(quote(rule.context)).isNull()
            else:
                bad = F.lit(False)
            aggs.append(F.sum(bad.cast("long")).alias(f"v{len(aggs)}"))
        if not aggs:
            continue
        counted = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(template.name).alias("template_name"),
                    F.lit(col).alias("column_name"),
                    F.lit(kind).alias("rule"),
                    F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("long").alias("violations"),
                )
                for i, (col, kind) in enumerate(seen)
            ]
        )
        parts.append(counted.select(F.explode(rows).alias("r")).select("r.*"))
    return _union(parts)


TAG_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("tag_id", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("security_level", T.IntegerType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


def private_columns_unprotected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns tagged private that no longer exist or that the release template leaves without a rule."""
    templates = release_templates(spark, base_dir)
    columns = [
        (t, f.name) for t in RELEASE_TEMPLATES for f in table(spark, base_dir, t).schema.fields
    ]
    ruled = [(t, r.column) for t, template in templates.items() for r in template.rules]
    pair = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType())])
    existing = F.broadcast(spark.createDataFrame(columns, pair).withColumn("_exists", F.lit(True)))
    with_rule = F.broadcast(spark.createDataFrame(ruled, pair).distinct().withColumn("_ruled", F.lit(True)))
    tags = table(spark, base_dir, "column_tags").filter(
        F.col("private") & F.col("table_name").isin(list(RELEASE_TEMPLATES))
    )
    joined = tags.join(existing, ["table_name", "column_name"], "left").join(
        with_rule, ["table_name", "column_name"], "left"
    )
    status = F.when(F.col("_exists").isNull(), F.lit("no_column")).when(F.col("_ruled").isNull(), F.lit("no_rule"))
    return joined.select(
        "tag_id", "table_name", "column_name", "security_level", status.alias("status")
    ).filter(F.col("status").isNotNull())


def key_change_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer column: rows whose output differs between two keys (nulls equal).

    Names are hashed and customer keys tokenized (as 9-digit text); both
    outputs come from one projection, so the table is read once.
    """
    customer = table(spark, base_dir, "customer")
    text = F.col("c_custkey").cast("string")
    padded = F.when(F.length(text) >= 9, text).otherwise(F.lpad(text, 9, "0"))

    def released(key: str) -> dict:
        return {
            "c_custkey": tokenize_digits(padded, key),
            "c_name": keyed_hash("c_name", key),
        }

    first, second = released(RELEASE_KEY), released(OTHER_KEY)
    counts = []
    for name in customer.columns:
        a = first.get(name, F.col(quote(name)))
        b = second.get(name, F.col(quote(name)))
        counts.append(F.sum((~a.eqNullSafe(b)).cast("long")).alias(name))
    totals = customer.agg(*counts)
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("column_name"), F.coalesce(F.col(quote(n)), F.lit(0)).alias("changed"))
                    for n in customer.columns
                ]
            )
        ).alias("r")
    ).select("r.*")


def hash_collision_audit(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Distinct raw values and distinct keyed hashes of each hashed activity column.

    One scan unpivots the three columns into (column, value) pairs; values
    are de-duplicated before hashing, so each distinct value is hashed once.
    """
    activity = table(spark, base_dir, "activity")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in COLLISION_COLUMNS])
    values = (
        activity.select(F.explode(pairs).alias("p"))
        .select("p.column_name", "p.v")
        .filter(F.col("v").isNotNull())
        .distinct()
    )
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_distinct(keyed_hash("v", key)).alias("distinct_hashes"),
    )


def token_bijection_audit(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Per digit count: distinct account numbers and distinct tokens (equal when no collision)."""
    persons = table(spark, base_dir, "persons")
    values = persons.select(F.col("user_id").alias("v")).filter(is_tokenizable("v")).distinct()
    tokens = values.select(F.length("v").alias("digits"), tokenize_digits("v", key).alias("token"))
    return tokens.groupBy("digits").agg(
        F.count(F.lit(1)).alias("distinct_inputs"), F.count_distinct("token").alias("distinct_tokens")
    ).select(F.col("digits").cast("int"), "distinct_inputs", "distinct_tokens")


def shifted_interval_check(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Per person: the day offset of their shifted visit dates, how many distinct offsets, how many visits."""
    visits = table(spark, base_dir, "visits").filter(F.col("person_id").isNotNull())
    shifted = shift_date("visit_date", "person_id", key, VISIT_SHIFT_LO, VISIT_SHIFT_HI)
    offsets = visits.select("person_id", F.datediff(shifted, F.col("visit_date")).alias("offset"))
    return offsets.groupBy("person_id").agg(
        F.min("offset").cast("int").alias("offset_days"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.count(F.lit(1)).alias("visits"),
    )


def persons_quarantine(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Persons rows held back from the release, by person id and column; the value is never shown."""
    templates = release_templates(spark, base_dir)
    release = deidentify(table(spark, base_dir, "persons"), templates["persons"], key, id_columns=["person_id"])
    return release.quarantine


def duplicate_visit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical raw visit rows (all columns equal) delivered at least twice."""
    from masquerade.operators.compare import duplicate_groups

    return duplicate_groups(table(spark, base_dir, "visits"), ["visit_id", "updated_at"])


FINGERPRINT_COLUMNS = ("c_custkey", "c_mktsegment", "c_name", "c_nationkey")


def customer_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 fingerprint of each customer's integer and string columns as sorted-key JSON."""
    from masquerade.operators.compare import row_fingerprint

    customer = table(spark, base_dir, "customer")
    return customer.select("c_custkey", row_fingerprint(customer, FINGERPRINT_COLUMNS).alias("fingerprint"))


def visits_quarantine(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Visit rows held back from the release, by visit id and column; the value is never shown."""
    templates = release_templates(spark, base_dir)
    release = deidentify(table(spark, base_dir, "visits"), templates["visits"], key, id_columns=["visit_id"])
    return release.quarantine


def shift_offset_histogram(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Persons per keyed day offset of the persons release (-100 to -1 days).

    The offsets should spread evenly over the window (about 1% of persons
    each); a lopsided histogram would cluster shifted dates and weaken the
    shift.  Repeated rows of a person count once.
    """
    persons = table(spark, base_dir, "persons").select("person_id").filter(F.col("person_id").isNotNull()).distinct()
    offsets = persons.select(day_offset("person_id", key, VISIT_SHIFT_LO, VISIT_SHIFT_HI).alias("offset_days"))
    return offsets.groupBy("offset_days").agg(F.count(F.lit(1)).alias("persons"))


def private_content_in_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text columns that hold e-mail addresses, phone numbers, national numbers or network addresses.

    tagged and ruled tell whether a tag marks the column as private and whether
    the table's release template has a rule for it. No value is shown.
    """
    found = _union([private_content(table(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in RELEASE_TEMPLATES])
    pair = ["table_name", "column_name"]
    tags = table(spark, base_dir, "column_tags").where("private").select(*pair).distinct()
    rules = table(spark, base_dir, "templates").where("enabled")
    rules = rules.select(F.regexp_extract("template_name", "^(.*)_release$", 1).alias("table_name"), "column_name").distinct()
    joined = found.join(tags.withColumn("tagged", F.lit(True)), pair, "left").join(rules.withColumn("ruled", F.lit(True)), pair, "left")
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("tagged", "ruled")]
    return joined.select(*pair, "kind", "rows_found", *flags)

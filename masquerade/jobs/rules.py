"""Single-rule jobs: one de-identification rule applied to one column of a table.

Each job keeps one output row per input row (repeated rows kept) and copies
the row's ids next to the transformed value, so the rule can be checked in
isolation against the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masquerade.functions.rules import (
    bucketize,
    keyed_hash,
    keyed_hash_of_number,
    shift_date as shift_date_rule,
    shift_timestamp as shift_timestamp_rule,
    tokenize_digits as tokenize_rule,
    truncate_seconds as truncate_rule,
)
from masquerade.jobs.common import BALANCE_EDGES, BALANCE_LABELS, RELEASE_KEY, table
from masquerade.plans.stage import deidentify
from masquerade.plans.template import KEYED_HASH, Rule, Template

# Visit dates move by -100 to -1 days, the same offset for all of a person's rows.
VISIT_SHIFT_LO, VISIT_SHIFT_HI = -100, -1
# Age bands: below 18, [18, 25), [25, 30), [30, 40), 40 and up.
AGE_EDGES = (18.0, 25.0, 30.0, 40.0)
AGE_LABELS = (1.0, 2.0, 3.0, 4.0, 5.0)
# Height bands: below 180 cm and 180 cm and up.
HEIGHT_EDGES = (180.0,)
HEIGHT_LABELS = (1.0, 2.0)


def keyed_hash_names(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Persons' full names replaced by keyed 44-character base64 pseudonyms."""
    persons = table(spark, base_dir, "persons")
    return persons.select("person_id", keyed_hash("full_name", key).alias("full_name_hash"))


def keyed_hash_customer_ids(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Orders' customer ids pseudonymized over their decimal text, joinable with customer keys."""
    orders = table(spark, base_dir, "orders")
    return orders.select("o_orderkey", keyed_hash_of_number("o_custkey", key).alias("cust_pseudonym"))


def tokenize_account_numbers(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Persons' account numbers replaced by equal-length digit tokens (null when not 2-24 digits)."""
    persons = table(spark, base_dir, "persons")
    return persons.select("person_id", tokenize_rule("user_id", key).alias("user_token"))


def tokenize_desk_account_numbers(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Visits' account numbers as typed at the desk, tokenized exactly as stored."""
    visits = table(spark, base_dir, "visits")
    return visits.select("visit_id", "updated_at", tokenize_rule("user_id", key).alias("user_token"))


def shift_visit_dates(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Visit dates moved by a keyed per-person offset of -100 to -1 days."""
    visits = table(spark, base_dir, "visits")
    shifted = shift_date_rule("visit_date", "person_id", key, VISIT_SHIFT_LO, VISIT_SHIFT_HI)
    return visits.select("visit_id", "person_id", shifted.alias("visit_date_shifted"))


def shift_visit_times(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Admission and discharge times moved by the person's day offset, keeping time of day."""
    visits = table(spark, base_dir, "visits")
    return visits.select(
        "visit_id",
        shift_timestamp_rule("admitted_at", "person_id", key, VISIT_SHIFT_LO, VISIT_SHIFT_HI).alias("admitted_shifted"),
        shift_timestamp_rule("discharged_at", "person_id", key, VISIT_SHIFT_LO, VISIT_SHIFT_HI).alias(
            "discharged_shifted"
        ),
    )


def bucketize_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded ages replaced by integer band labels 1-5."""
    persons = table(spark, base_dir, "persons")
    dtype = persons.schema["age"].dataType
    return persons.select("person_id", bucketize("age", AGE_EDGES, AGE_LABELS, dtype).alias("age_band"))


def bucketize_heights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heights replaced by FLOAT band labels; exactly 180.0 falls in the upper band."""
    persons = table(spark, base_dir, "persons")
    dtype = persons.schema["height"].dataType
    return persons.select("person_id", bucketize("height", HEIGHT_EDGES, HEIGHT_LABELS, dtype).alias("height_band"))


def bucketize_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer balances replaced by DOUBLE band labels with open outer bands."""
    customer = table(spark, base_dir, "customer")
    dtype = customer.schema["c_acctbal"].dataType
    return customer.select(
        "c_custkey", bucketize("c_acctbal", BALANCE_EDGES, BALANCE_LABELS, dtype).alias("balance_band")
    )


def truncate_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device event times floored to the whole second (TIMESTAMP kept)."""
    activity = table(spark, base_dir, "activity")
    return activity.select(
        "event_id", "source_partition", "source_offset", truncate_rule("event_ts").alias("event_ts_second")
    )


def truncate_local_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local event times without a zone floored to the whole second (TIMESTAMP_NTZ kept)."""
    events = table(spark, base_dir, "events")
    return events.select("event_id", truncate_rule("ts").alias("ts_second"))


def hash_one_column_of_every_type(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """The all-types table with only ``string_datum`` hashed; every other column is untouched."""
    typed = table(spark, base_dir, "typed_rows")
    template = Template.of("string_only", [Rule("string_datum", KEYED_HASH)])
    return deidentify(typed, template, key).published

"""Analyses that read only released (de-identified) data.

These are the questions analysts ask of a release: counts per band, site,
month or day, heavy accounts, joins across released tables and the
re-identification risk of the release itself.  Every job starts from the
published de-identified rows, so no raw value reaches the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masquerade.jobs.common import CUSTOMER_TEMPLATE, RELEASE_KEY, table
from masquerade.jobs.releases import activity_release, persons_release, release_table
from masquerade.functions.rules import is_tokenizable, tokenize_digits
from masquerade.operators.joins import hot_keys, skew_join
from masquerade.operators.publish import publish
from masquerade.plans.stage import run_stage

# Groups of fewer persons than this are re-identification risks.
K_ANONYMITY = 5
TOP_TOKENS = 20
# Log2 of the HLL sketch size: 2**14 registers give about 0.8% standard error.
HLL_LG_K = 14
QUARTILES = (0.25, 0.5, 0.75)
# Rank accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def segment_band_accounts(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Accounts and distinct name pseudonyms per market segment and balance band.

    Customers are de-identified and published as view ``customer_release``;
    the grouping reads only that view.
    """
    table(spark, base_dir, "customer").createOrReplaceTempView("customer")
    run_stage(spark, "customer", "customer_release", CUSTOMER_TEMPLATE, key)
    released = spark.table("customer_release")
    return released.groupBy("c_mktsegment", F.col("c_acctbal").alias("balance_band")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("c_name").alias("distinct_pseudonyms"),
    )


def site_charge_bands(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Released visit rows and distinct visits per site and charge band.

    Reads the release's rows without its token layout: no token is needed
    here, so column pruning drops the tokenizer from the plan.
    """
    visits = release_table(spark, base_dir, "visits", key).published
    return visits.groupBy("site_code", F.col("charge").alias("charge_band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("visit_id").alias("visits"),
    )


def monthly_site_visits(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Distinct released visits per site and month of the shifted visit date."""
    visits = release_table(spark, base_dir, "visits", key).published
    month = F.trunc("visit_date", "month")
    return visits.groupBy("site_code", month.alias("month")).agg(F.count_distinct("visit_id").alias("visits"))


def top_tokens_by_visits(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """The 20 account tokens with the most distinct released visits (ties by token).

    Rows without an account number are dropped before the rules (in the
    scan), so every released row carries a token and no filter on the token
    is needed; the tokenizer runs once per row.  The distinct count is
    pre-aggregated map-side per (token, visit), so the walk-in token's many
    rows are collapsed before the shuffle.
    """
    visits = release_table(spark, base_dir, "visits", key, where=F.col("user_id").isNotNull()).published
    per_token = visits.groupBy(F.col("user_id").alias("user_token")).agg(
        F.count_distinct("visit_id").alias("visits")
    )
    top = per_token.orderBy(F.desc("visits"), F.asc("user_token")).limit(TOP_TOKENS)
    rank = F.row_number().over(Window.orderBy(F.desc("visits"), F.asc("user_token")))
    return top.select(rank.cast("int").alias("rank"), "user_token", "visits")


def _released_tokens(spark: SparkSession, base_dir: str, name: str, key: str) -> DataFrame:
    """Released rows of a table that has an account number, with the token as ``user_token``.

    Raw rows without an account number are dropped in the scan, so every
    token is present; the column is declared non-null, which lets the
    optimizer drop the join's implied not-null filter instead of running the
    tokenizer a second time inside it.
    """
    released = release_table(spark, base_dir, name, key, where=F.col("user_id").isNotNull()).published
    return released.withColumn("user_token", F.coalesce(F.col("user_id"), F.lit("")))


def _hot_tokens(spark: SparkSession, base_dir: str, key: str) -> list:
    """Tokens of the account numbers holding a large share of visits, found on raw values.

    Tokenizing is one-to-one, so hot account numbers are exactly the hot
    tokens; counting raw values avoids running the tokenizer for the scan.
    """
    raw = table(spark, base_dir, "visits").select("user_id").filter(is_tokenizable("user_id"))
    hot_ids = hot_keys(raw, "user_id")
    if not hot_ids:
        return []
    ids = spark.createDataFrame([(v,) for v in hot_ids], "user_id string")
    return [r[0] for r in ids.select(tokenize_digits("user_id", key)).collect()]


def visits_join_persons(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Released visits joined to released persons on equal account tokens.

    The shared walk-in token carries a large share of visits, so the join
    splits hot tokens over salted sub-keys (:func:`skew_join`).
    """
    visits = _released_tokens(spark, base_dir, "visits", key).select("visit_id", "updated_at", "user_token")
    persons = _released_tokens(spark, base_dir, "persons", key).select(
        "user_token", "person_id", F.col("age").alias("age_band"), F.col("height").alias("height_band")
    )
    joined = skew_join(visits, persons, "user_token", hot=_hot_tokens(spark, base_dir, key))
    return joined.select("visit_id", "updated_at", "user_token", "person_id", "age_band", "height_band")


def utc_date(ts: str) -> Column:
    """UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def _activity_days(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    released = activity_release(spark, base_dir, key)
    return released.select(utc_date("event_ts").alias("day"), "user_id")


def daily_active_accounts(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Exact distinct pseudonymous accounts and events per UTC day of the activity release."""
    days = _activity_days(spark, base_dir, key)
    return days.groupBy("day").agg(
        F.count_distinct("user_id").alias("active_pseudonyms"),
        F.count(F.lit(1)).alias("events"),
    )


def daily_active_accounts_approx(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Distinct pseudonymous accounts per day estimated from mergeable HLL sketches.

    Apache DataSketches HLL keeps exact coupon lists while a day has few
    accounts and switches to a 2**HLL_LG_K register array (about 0.8%
    standard error) when it has many, so each aggregation buffer stays
    bounded however large a day grows.  Per-day sketches can be stored and
    merged into weekly or monthly figures with ``hll_union_agg``.
    """
    days = _activity_days(spark, base_dir, key)
    sketches = days.groupBy("day").agg(
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"),
        F.count(F.lit(1)).alias("events"),
    )
    return sketches.select(
        "day", F.hll_sketch_estimate("sketch").cast("double").alias("active_pseudonyms_est"), "events"
    )


def persons_equivalence_classes(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Sizes of groups of released persons sharing age band, height band, segment and shifted birth year."""
    persons = persons_release(spark, base_dir, key)
    groups = persons.groupBy(
        F.col("age").alias("age_band"),
        F.col("height").alias("height_band"),
        "segment",
        F.year("dob").alias("dob_year"),
    ).agg(F.count_distinct("person_id").alias("persons"))
    return groups.withColumn("below_k", F.col("persons") < K_ANONYMITY)


def _kept(column: str) -> Column:
    c = F.col(column).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def proposed_bucket_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the bucketized columns, as candidate bucket edges.

    Each quartile is a value of the column whose rank is within
    n / 10000 of the exact quantile rank.  Nulls, NaN and infinities are
    left out; each table is scanned once for all of its columns.
    """
    sources = {"persons": ["age", "height"], "visits": ["charge"]}
    quartiles = F.array(*[F.lit(q) for q in QUARTILES])
    parts = []
    for table_name, columns in sources.items():
        edges = table(spark, base_dir, table_name).agg(
            *[F.percentile_approx(_kept(c), list(QUARTILES), PERCENTILE_ACCURACY).alias(c) for c in columns]
        )
        per_column = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.arrays_zip(quartiles.alias("q"), F.col(c).alias("edge")).alias("pairs"))
                for c in columns
            ]
        )
        parts.append(
            edges.select(F.lit(table_name).alias("table_name"), F.explode(per_column).alias("c")).select(
                "table_name", "c.column_name", F.explode("c.pairs").alias("p")
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(
        "table_name", "column_name", F.col("p.q").cast("double").alias("q"), F.col("p.edge").cast("double").alias("edge")
    )


def weekly_active_accounts_from_sketches(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Distinct pseudonymous accounts per ISO week, merged from stored per-day HLL sketches.

    The per-day sketches (a few kilobytes per day, whatever the event
    volume) are written once to the shared checkpoint folder, as a
    dashboard would store them; the weekly figures then merge sketches
    instead of rescanning events.
    """
    days = _activity_days(spark, base_dir, key)
    daily = publish(
        days.groupBy("day").agg(
            F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"),
            F.count(F.lit(1)).alias("events"),
        ),
        "activity_daily_sketches",
        materialize=True,
    )
    weekly = daily.groupBy(F.date_trunc("week", "day").cast("date").alias("week_start")).agg(
        F.hll_union_agg("sketch").alias("sketch"),
        F.sum("events").alias("events"),
    )
    return weekly.select(
        "week_start", F.hll_sketch_estimate("sketch").cast("double").alias("active_pseudonyms_est"), "events"
    )


def persons_balance_diversity(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Distinct balance bands per equivalence class of released persons (l-diversity).

    A class whose members all share one balance band discloses that band
    for anyone known to be in it, however large the class is.  Classes are
    the quasi-identifier groups of :func:`persons_equivalence_classes`;
    null bands are not counted as a band.
    """
    persons = persons_release(spark, base_dir, key)
    groups = persons.groupBy(
        F.col("age").alias("age_band"),
        F.col("height").alias("height_band"),
        "segment",
        F.year("dob").alias("dob_year"),
    ).agg(
        F.count_distinct("person_id").alias("persons"),
        F.count_distinct("balance").alias("balance_bands"),
    )
    return groups.withColumn("single_band", F.col("balance_bands") <= 1)


def visits_equivalence_classes(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Sizes of groups of released visits sharing site, shifted month, charge band and stay band.

    ``patients`` counts distinct people (by token) in a group; visits
    without an account number count as one group member each, because
    nothing links them.  Groups with fewer than five members are flagged.
    """
    visits = release_table(spark, base_dir, "visits", key).published
    member = F.coalesce(F.col("user_id"), F.concat(F.lit("visit:"), F.col("visit_id").cast("string")))
    groups = visits.groupBy(
        "site_code",
        F.trunc("visit_date", "month").alias("month"),
        F.col("charge").alias("charge_band"),
        F.col("duration_min").alias("stay_band"),
    ).agg(F.count_distinct(member).alias("patients"), F.count(F.lit(1)).alias("rows"))
    return groups.withColumn("below_k", F.col("patients") < K_ANONYMITY)

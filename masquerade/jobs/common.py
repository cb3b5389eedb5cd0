"""Shared pieces of the packaged jobs: the release key and the standard templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.plans.template import BUCKETIZE, KEYED_HASH, Rule, Template, load_template, load_templates
from masquerade.sources.tables import read_table

# Key the packaged release jobs use; production runs pass their own key.
RELEASE_KEY = "deid-test-key"
# A second key, used to show that every ruled value depends on the key.
OTHER_KEY = "deid-other-key"

# Release templates stored in the templates table, by the table they apply to.
RELEASE_TEMPLATES = {
    "persons": "persons_release",
    "visits": "visits_release",
    "activity": "activity_release",
    "typed_rows": "typed_rows_release",
}
# Column identifying a row of each table in quarantine reports.
ROW_IDS = {"persons": "person_id", "visits": "visit_id", "activity": "event_id", "typed_rows": "row_id"}

# Balance bands of customer accounts: below 0, [0, 1000), [1000, 5000), 5000 and up.
BALANCE_EDGES = (0.0, 1000.0, 5000.0)
BALANCE_LABELS = (0.0, 1.0, 2.0, 3.0)

CUSTOMER_TEMPLATE = Template.of(
    "customer_release",
    [
        Rule("c_name", KEYED_HASH),
        Rule("c_acctbal", BUCKETIZE, edges=BALANCE_EDGES, labels=BALANCE_LABELS),
    ],
)
CUSTOMER_NAME_TEMPLATE = Template.of("customer_names", [Rule("c_name", KEYED_HASH)])


def release_template(spark: SparkSession, base_dir: str, table: str) -> Template:
    return load_template(read_table(spark, base_dir, "templates"), RELEASE_TEMPLATES[table])


def release_templates(spark: SparkSession, base_dir: str) -> dict[str, Template]:
    loaded = load_templates(read_table(spark, base_dir, "templates"), RELEASE_TEMPLATES.values())
    return {table: loaded[name] for table, name in RELEASE_TEMPLATES.items()}


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)

# The account that unidentified walk-in patients share.
WALK_IN_ID, WALK_IN_ACCOUNT = 999000001, "0000000000"


def latest_visits(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Each visit once, by its row written last: visit_id and the given columns."""
    row = F.max_by(F.struct(*columns), "updated_at").alias("row")
    return table(spark, base_dir, "visits").groupBy("visit_id").agg(row).select("visit_id", "row.*")


def patient() -> Column:
    """The patient of a visit as text; visits without a known person are patients of their own."""
    known = F.when(F.col("person_id") != WALK_IN_ID, F.col("person_id").cast("string"))
    return F.coalesce(known, F.concat(F.lit("visit:"), F.col("visit_id").cast("string")))

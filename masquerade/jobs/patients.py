"""Questions of a site's own staff about patients, answered from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.jobs.common import WALK_IN_ACCOUNT, latest_visits, patient, table
from masquerade.operators.encounters import contacts
from masquerade.operators.joins import latest_before


def last_event_before_admission(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last thing each patient did online before each visit, however long ago.

    Of events at the same time the highest event_id counts, then the latest
    queue position. Visits of the shared walk-in account have no event.
    """
    visits = latest_visits(spark, base_dir, "user_id", "admitted_at")
    account = F.when(F.col("user_id") != WALK_IN_ACCOUNT, F.col("user_id")).alias("user_id")
    position = ["event_id", "source_partition", "source_offset"]
    events = table(spark, base_dir, "activity").where(F.col("user_id") != WALK_IN_ACCOUNT)
    events = events.select("user_id", "event_ts", *position, "event_type")
    found = latest_before(visits.select("visit_id", "admitted_at", account), events, "user_id", "admitted_at", "event_ts", position)
    return found.select("visit_id", "admitted_at", "event.event_id", "event.event_ts", "event.event_type")


def stays_shared_with_infectious_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays during which a patient was at a site together with an infectious one, with the first shared moment.

    Diagnoses beginning with J, diseases of the airways, count as infectious.
    A patient who has not left was there until the visit was last updated.
    """
    columns = ["person_id", "site_code", "admitted_at", "discharged_at", "diagnosis_codes"]
    row = F.max_by(F.struct(*columns, "updated_at"), "updated_at").alias("row")
    visits = table(spark, base_dir, "visits").groupBy("visit_id").agg(row).select("visit_id", "row.*")
    infectious = F.coalesce(F.exists("diagnosis_codes", lambda code: code.startswith("J")), F.lit(False))
    stays = visits.select(
        F.struct("visit_id", "person_id").alias("id"),
        F.col("site_code").alias("place"),
        patient().alias("person"),
        F.col("admitted_at").alias("start"),
        F.coalesce("discharged_at", "updated_at").alias("end"),
        infectious.alias("source"),
    )
    return contacts(stays).select("id.*", "sources", "contact_from")

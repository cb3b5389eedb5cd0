"""Releases over time: refreshing a stored release, and releasing under a rotated key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.functions.keys import SecretKey
from masquerade.functions.rules import keyed_hash
from masquerade.jobs.common import OTHER_KEY, RELEASE_KEY, release_template, table
from masquerade.operators.compare import changes_by_key
from masquerade.operators.publish import publish
from masquerade.plans.stage import deidentify
from masquerade.plans.template import Template
from masquerade.session import run_dir

KEY_CHANGE = "2022-01-01 00:00:00Z"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def refresh_release(
    stored: DataFrame,
    earlier: DataFrame,
    later: DataFrame,
    template: Template,
    key: SecretKey | bytes | str,
    view: str,
    id_column: str,
    folder: str,
) -> DataFrame:
    """Bring ``stored``, the release of ``earlier``, up to the later snapshot of the same source.

    ``template`` and ``key`` are those of the stored release. Only ids whose
    source rows differ between the snapshots go through the rules again; the
    released rows of all others are taken over. Rows without an id count as
    one id.

    The new version is written to ``folder`` beside the stored one, and
    ``view`` moves to it only when it is whole, so that readers never see a
    mixture and a failed refresh changes nothing. View ``<view>_changes``
    lists the ids whose released rows differ, with the rows withdrawn and
    added; ``<view>_quarantine`` lists the later snapshot's held-back rows.
    """
    if template.rule_for(id_column) is not None:
        raise ValueError(f"column {id_column!r} is de-identified, so released rows cannot be told by it")
    touched = _written(changes_by_key(earlier, later, id_column), os.path.join(folder, "touched"))
    touched = touched.select(F.col(id_column).alias("_touched"))
    same_id = F.col(id_column).eqNullSafe(F.col("_touched"))
    renewed = deidentify(later.join(touched, same_id, "left_semi"), template, key).published
    renewed = _written(renewed, os.path.join(folder, "renewed"))
    replaced = stored.join(touched, same_id, "left_semi")
    changes = _written(changes_by_key(replaced, renewed, id_column), os.path.join(folder, "changes"))
    fresh = stored.join(touched, same_id, "left_anti").unionByName(renewed)
    fresh = _written(fresh, os.path.join(folder, "data"))
    held_back = deidentify(later, template, key, id_columns=[id_column]).quarantine
    held_back = _written(held_back, os.path.join(folder, "quarantine"))
    publish(changes, f"{view}_changes")
    publish(held_back, f"{view}_quarantine")
    return publish(fresh, view)


def visits_release_refreshed(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """The stored visits release after a refresh from the later snapshot ``visits_later``."""
    template = release_template(spark, base_dir, "visits")
    earlier, later = (table(spark, base_dir, name) for name in ("visits", "visits_later"))
    released = deidentify(earlier, template, key).published
    stored = publish(_written(released, run_dir(spark, "visits-release")), "visits_release")
    folder = run_dir(spark, "visits-release")
    return refresh_release(stored, earlier, later, template, key, "visits_release", "visit_id", folder)


def activity_release_by_key_version(
    spark: SparkSession, base_dir: str, key: str = RELEASE_KEY, next_key: str = OTHER_KEY
) -> DataFrame:
    """Device events released under the key that was valid when they came in, with its version.

    Pseudonyms of the two versions are unrelated. Table ``activity_key_links``
    is written apart from the release and links them for accounts that
    occur under both.
    """
    template = release_template(spark, base_dir, "activity")
    activity = table(spark, base_dir, "activity")
    before = F.coalesce(F.col("ingest_ts") < F.lit(KEY_CHANGE).cast("timestamp"), F.lit(False))
    first, second = (
        deidentify(activity.where(rows), template, with_key).published.withColumn("key_version", F.lit(version))
        for version, with_key, rows in ((1, key, before), (2, next_key, ~before))
    )
    accounts = activity.where("user_id is not null").groupBy("user_id").agg(
        (F.bool_or(before) & F.bool_or(~before)).alias("in_both")
    )
    links = accounts.where("in_both").select(
        keyed_hash("user_id", key).alias("pseudonym_v1"), keyed_hash("user_id", next_key).alias("pseudonym_v2")
    )
    publish(_written(links, run_dir(spark, "activity-key-links")), "activity_key_links")
    return publish(first.unionByName(second), "activity_release_by_key_version")

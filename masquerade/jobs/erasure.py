"""Erasing people from stored releases, with a certificate of what was removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.functions.rules import keyed_hash, tokenize_digits
from masquerade.jobs.common import RELEASE_KEY, WALK_IN_ID, table
from masquerade.jobs.releases import release_table
from masquerade.operators.distribute import row_salt
from masquerade.operators.joins import skew_join
from masquerade.operators.publish import publish
from masquerade.session import run_dir, stored

RELEASES = ("persons", "visits", "activity")


def closed_people(persons: DataFrame) -> DataFrame:
    """person_id and user_id of people who closed their account; user_id is null if others have the same one."""
    owners = persons.where("user_id is not null").groupBy("user_id")
    owners = owners.agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("last")).where("person_id = last")
    closed = persons.where(~F.col("active") & (F.col("person_id") != WALK_IN_ID)).select("person_id").distinct()
    return closed.join(owners.select("person_id", "user_id"), "person_id", "left")


def _by_person(person_id: Column) -> Column:
    return F.concat(F.lit("person:"), person_id.cast("string"))


def _by_account(pseudonym: Column) -> Column:
    return F.concat(F.lit("account:"), pseudonym)


def split_by_owner(release: DataFrame, owner: Column, people: DataFrame, names: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """The rows of a release that stay, and the number of those removed for each person_id as column rows.

    A row belongs to a person if its owner equals one of the person's names.
    Rows of frequent owners are spread over tasks, and so are those without one.
    """
    known = people.select(F.col("person_id").alias("closed"), F.explode(F.array_distinct(F.array(*names))).alias("owner"))
    nobody = F.concat(F.lit("nobody:"), row_salt(release, 4096).cast("string"))
    rows = release.select(F.struct("*").alias("row"), F.coalesce(owner, nobody).alias("owner"))
    marked = skew_join(rows, known.where("owner is not null"), "owner", "left")
    removed = marked.where("closed is not null").groupBy(F.col("closed").alias("person_id")).agg(F.count("*").alias("rows"))
    return marked.where("closed is null").select("row.*"), removed


def erase_people(releases: dict[str, DataFrame], people: DataFrame, key: str, folders: dict[str, str]) -> DataFrame:
    """Remove people (person_id, user_id) from stored releases of persons, visits and activity; count the rows removed for each.

    The remaining rows go to the given folders, and view ``<name>_release``
    moves there once they are whole, so readers never see half an erasure.
    The earlier files are left for their owner to delete, as this library
    removes nothing that it was handed.
    """
    person, token, hashed = _by_person(F.col("person_id")), tokenize_digits("user_id", key), keyed_hash("user_id", key)
    people = stored(people.select("person_id", person.alias("person"), _by_account(token).alias("token"), _by_account(hashed).alias("hashed")))
    # Released account numbers are tokens in visits and hashes in activity. An account counts where no person is given.
    owners = {
        "persons": (person, [F.col("person")]),
        "visits": (F.coalesce(person, _by_account(F.col("user_id"))), [F.col("person"), F.col("token")]),
        "activity": (_by_account(F.col("user_id")), [F.col("hashed")]),
    }
    certificate = people.select("person_id")
    remaining = {}
    for name, (owner, names) in owners.items():
        remaining[name], removed = split_by_owner(releases[name], owner, people, names)
        certificate = certificate.join(removed.withColumnRenamed("rows", f"{name}_rows"), "person_id", "left")
    certificate = stored(certificate.fillna(0))
    for name, rows in remaining.items():
        rows.write.mode("errorifexists").parquet(folders[name])
    for name in remaining:
        publish(people.sparkSession.read.parquet(folders[name]), f"{name}_release")
    return certificate


def closed_accounts_erased(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Store the three releases, then remove everything about people who closed their account.

    One row for each such person, with the rows removed from each release.
    Views ``persons_release``, ``visits_release`` and ``activity_release`` hold the rest.
    """
    releases = {}
    for name in RELEASES:
        path = run_dir(spark, f"{name}-release")
        release_table(spark, base_dir, name, key).published.write.parquet(path)
        releases[name] = spark.read.parquet(path)
    folders = {name: run_dir(spark, f"{name}-release-erased") for name in RELEASES}
    return erase_people(releases, closed_people(table(spark, base_dir, "persons")), key, folders)

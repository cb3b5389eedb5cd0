"""What released tables disclose: attacks, safe versions, masked notes, and the way back for key holders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masquerade.functions.rules import detokenize_digits
from masquerade.functions.text import mask_names_and_phones, words
from masquerade.jobs.common import RELEASE_KEY, WALK_IN_ID, latest_visits, release_template, table
from masquerade.jobs.releases import release_table
from masquerade.operators.generalize import coarsen_rare_groups
from masquerade.operators.publish import publish
from masquerade.operators.unicity import points_needed
from masquerade.plans.stage import deidentify
from masquerade.plans.template import BUCKETIZE, Template

FEWEST_PEOPLE = 5
HIGHEST_CHARGE_BAND = 4.0
#: So many of the notes' most frequent words are told from names beforehand.
COMMON_WORDS = 1000


def persons_linkage_attack(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """How many registered people each released person could be, for someone who knows dates and body data.

    The attacker knows everybody's date of birth, age, height and segment
    and the release's rules, but not its key. A registered person fits a
    record of the same bands and segment whose shifted date of birth lies
    within the shift's range. Repeated rows of a person count once.

    No pairs are made: people are counted by bands, segment and day, and a
    window over the days of a class sums the counts within the range. Its
    size is bounded by the number of days, not of people.
    """
    template = release_template(spark, base_dir, "persons")
    persons = table(spark, base_dir, "persons")
    shift = template.rule_for("dob")
    known = Template.of("known_bands", [rule for rule in template.rules if rule.kind == BUCKETIZE])
    class_of = F.struct("age", "height", "segment", F.col("dob").isNull().alias("no_dob")).alias("class")

    def by_day(rows: DataFrame, day_without_dob: int) -> DataFrame:
        day = F.coalesce(F.unix_date("dob"), F.lit(day_without_dob)).alias("day")
        return rows.select("person_id", class_of, day).dropDuplicates(["person_id"])

    # People without a date of birth fit each other: they stand within the range on the time line.
    released = by_day(deidentify(persons, template, key).published, 0)
    register = by_day(deidentify(persons, known, key).published, -shift.hi)
    counts = register.groupBy("class", "day").agg(F.count("*").alias("people"), F.lit(False).alias("asked"))
    asked = released.select("class", "day", F.lit(0).cast("long").alias("people"), F.lit(True).alias("asked")).distinct()
    in_range = Window.partitionBy("class").orderBy("day").rangeBetween(-shift.hi, -shift.lo)
    fitting = counts.unionByName(asked).withColumn("candidates", F.coalesce(F.sum("people").over(in_range), F.lit(0)))
    found = released.join(fitting.where("asked"), ["class", "day"])
    return found.select("person_id", "candidates", (F.col("candidates") == 1).alias("reidentified"))


def _decade(day: Column) -> Column:
    return F.make_date(F.floor(F.year(day) / 10).cast("int") * 10, F.lit(1), F.lit(1))


def _no_period(day: Column) -> Column:
    return F.lit(None).cast("date")


def releases_without_rare_groups(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """The level and period at which each released person and visit is safe to hand out.

    Dates are coarsened step by step (persons: year, decade, none; visits:
    month, year, none) until a group has five people, and for persons two
    balance bands. Views ``persons_release_safe`` and ``visits_release_safe``
    hold the rows that are safe at some level, with ``period`` in place of
    the date and without the visits' times. Level 3 rows are withheld.
    """
    persons = publish(release_table(spark, base_dir, "persons", key).published, "persons_release", materialize=True)
    visits = publish(release_table(spark, base_dir, "visits", key).published, "visits_release", materialize=True)
    years, months = (lambda day: F.trunc(day, "year")), (lambda day: F.trunc(day, "month"))
    patient = F.coalesce("user_id", F.concat(F.lit("visit:"), F.col("visit_id").cast("string")))
    safe_persons = coarsen_rare_groups(
        persons, ["age", "height", "segment"], "dob", [years, _decade, _no_period],
        F.col("person_id"), FEWEST_PEOPLE, varied="balance",
    )
    safe_visits = coarsen_rare_groups(
        visits, ["site_code", "charge", "duration_min"], "visit_date", [months, years, _no_period], patient, FEWEST_PEOPLE
    )

    def publish_safe(rows: DataFrame, columns: list[str], date: str, view: str, emptied: tuple[str, ...] = ()) -> None:
        shown = [F.lit(None).cast("timestamp").alias(c) if c in emptied else F.col("period" if c == date else c) for c in columns]
        publish(rows.where(F.col("level") < 3).select(*shown), view)

    publish_safe(safe_persons, persons.columns, "dob", "persons_release_safe")
    times = ("admitted_at", "discharged_at", "updated_at")
    publish_safe(safe_visits, visits.columns, "visit_date", "visits_release_safe", times)
    return safe_persons.select(F.lit("persons").alias("table_name"), F.col("person_id").alias("record_id"), "level", "period").unionByName(
        safe_visits.select(F.lit("visits").alias("table_name"), F.col("visit_id").alias("record_id"), "level", "period")
    )


def visit_notes_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit notes as readable text, with words of registered names and phone numbers masked.

    The words of all names may be too many to send to every task, so the
    notes' words are joined to them. Each different note is looked up once.
    Most words of a text are a few common ones. Those that are no names are
    found first, so that they need not be shuffled with every note.
    """
    names = table(spark, base_dir, "persons").select(F.explode(words(F.col("full_name"))).alias("word")).distinct()
    visits = table(spark, base_dir, "visits").select("visit_id", "notes", F.unhex(F.sha2("notes", 256)).alias("note"))
    counts = visits.select(F.explode(words(F.col("notes"))).alias("word")).groupBy("word").count()
    frequent = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS)
    common = [row.word for row in frequent.join(names.hint("merge"), "word", "left_anti").collect()]
    telling = F.filter(words(F.col("notes")), lambda word: ~word.isin(common))
    used = visits.select("note", F.explode(telling).alias("word")).distinct()
    found = used.join(names.hint("merge"), "word", "left_semi").groupBy("note").agg(F.collect_set("word").alias("names"))
    return visits.join(found, "note", "left").select(
        "visit_id", mask_names_and_phones(F.col("notes"), F.col("names")).alias("notes")
    )


def patients_by_token(spark: SparkSession, base_dir: str, key: str = RELEASE_KEY) -> DataFrame:
    """Account numbers and registered people behind the tokens of the most expensive released visits.

    Numbers are recovered from the tokens and the key alone. A token whose
    number nobody has registered gives one row without a person.
    """
    visits = release_table(spark, base_dir, "visits", key, where=F.col("user_id").isNotNull()).published
    picked = visits.where(F.col("charge") == HIGHEST_CHARGE_BAND).select(F.col("user_id").alias("user_token")).distinct()
    numbers = picked.select("user_token", detokenize_digits("user_token", key).alias("user_id"))
    persons = table(spark, base_dir, "persons").select("user_id", "person_id").distinct()
    return numbers.join(persons, "user_id", "left").select("user_token", "user_id", "person_id")


def visits_that_single_out_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many known visits, by month and site, are enough to single out each patient.

    The shared walk-in account and visits of unknown people are left out.
    """
    visits = latest_visits(spark, base_dir, "person_id", "site_code", "visit_date").where(F.col("person_id") != WALK_IN_ID)
    return points_needed(visits.withColumn("month", F.trunc("visit_date", "month")), "person_id", ["month", "site_code"])

"""Tables that can be handed out: noisy counts, adaptive ranges and totals with hidden cells."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.jobs.common import latest_visits, patient, table
from masquerade.operators.adaptive_groups import in_adaptive_groups
from masquerade.operators.hidden_cells import cells_to_hide
from masquerade.operators.noise import bounded_contributions, whole_noise
from masquerade.operators.synthesis import draw, invented_classes
from masquerade.session import stored

FEWEST_PEOPLE = 5
MOST_VISITS = 8
EPSILON = 1.0
FIRST_MONTH, LAST_MONTH = "2018-01-01", "2025-12-01"

# Classes of persons: a value belongs to the last class whose lower edge it reaches. Invented
# values lie between the edges of their class; the outermost edges are those of plausible values.
AGE_EDGES = (0, 18, 25, 30, 40, 90)
HEIGHT_EDGES = (150.0, 180.0, 200.0)
BALANCE_EDGES = (-1000.0, 0.0, 1000.0, 10000.0, 20000.0)


def capped_visit_counts(spark: SparkSession, base_dir: str, most: int = MOST_VISITS) -> DataFrame:
    """Visits by site and month, of each patient at most the first `most`; months without visits included.

    Without any one patient, the counts differ by at most `most` in total.
    They are not safe to publish.
    """
    visits = latest_visits(spark, base_dir, "person_id", "site_code", "visit_date")
    month = F.trunc("visit_date", "month")
    visits = visits.where(month.between(F.lit(FIRST_MONTH), F.lit(LAST_MONTH)))
    counted = bounded_contributions(visits, patient(), F.col("visit_id"), most).groupBy("site_code", month.alias("month")).count()
    months = F.explode(F.sequence(F.lit(FIRST_MONTH).cast("date"), F.lit(LAST_MONTH).cast("date"), F.expr("interval 1 month")))
    cells = table(spark, base_dir, "visits").select("site_code").distinct().select("site_code", months.alias("month"))
    joined = cells.join(counted, ["site_code", "month"], "left")
    return joined.select("site_code", "month", F.coalesce("count", F.lit(0)).alias("visits"))


def noisy_visit_counts(spark: SparkSession, base_dir: str, epsilon: float = EPSILON, most: int = MOST_VISITS) -> DataFrame:
    """Visit counts by site and month that do not reveal whether any one patient was there.

    They are differentially private with the given epsilon. Each run draws
    its own noise, and negative results stay, so that sums are not biased.
    """
    noise = whole_noise(most / epsilon, secrets.token_bytes(32), F.col("site_code"), F.col("month"))
    counts = capped_visit_counts(spark, base_dir, most)
    return counts.select("site_code", "month", (F.col("visits") + noise).alias("noisy_visits"))


def persons_in_adaptive_groups(spark: SparkSession, base_dir: str, fewest: int = FEWEST_PEOPLE) -> DataFrame:
    """Age, height and date of birth of each person as ranges that at least `fewest` people share."""
    persons = table(spark, base_dir, "persons").select("person_id", "age", "height", "dob").dropDuplicates(["person_id"])
    found = in_adaptive_groups(persons, ["age", "height", "dob"], fewest)
    return found.drop("age", "height", "dob")


def charges_with_hidden_cells(spark: SparkSession, base_dir: str, fewest: int = FEWEST_PEOPLE) -> DataFrame:
    """Visits and charges by site and year with all totals, where null stands for all.

    Rows of fewer than `fewest` patients are hidden, and so are as many others
    as it takes that nobody can work them out from the rest. The choice is
    made on the finished table, which has one row for each site and year.
    """
    visits = latest_visits(spark, base_dir, "person_id", "site_code", "visit_date", "charge")
    charge = F.when(F.isnan("charge") | (F.abs("charge") == float("inf")), None).otherwise(F.col("charge"))
    by_patient = visits.groupBy("site_code", F.year("visit_date").alias("year"), patient().alias("patient")).agg(
        F.count("*").alias("visits"), F.coalesce(F.sum(charge), F.lit(0.0)).alias("charge")
    )
    cells = stored(
        by_patient.cube("site_code", "year").agg(
            (F.count_distinct("patient") < fewest).alias("few"), F.sum("visits").alias("visits"), F.sum("charge").alias("charge")
        )
    )
    found = cells.select("site_code", "year", "few", "visits").collect()
    hidden = cells_to_hide({(r.site_code, r.year) for r in found if r.few}, {(r.site_code, r.year): float(r.visits) for r in found})
    hiding = spark.createDataFrame([*hidden], "site_code string, year int").select(F.col("site_code").alias("s"), F.col("year").alias("y"), F.lit(True).alias("hidden"))
    same = F.col("site_code").eqNullSafe(F.col("s")) & F.col("year").eqNullSafe(F.col("y"))
    joined = cells.join(F.broadcast(hiding), same, "left").withColumn("hidden", F.coalesce("hidden", F.lit(False)))
    shown = [F.when(~F.col("hidden"), F.col(c)).alias(c) for c in ("visits", "charge")]
    return joined.select("site_code", "year", "few", "hidden", *shown)


def _class_of(column: str, edges: tuple) -> Column:
    """The number of the class between the edges that holds a value; the outermost classes are open."""
    reached = [(F.col(column) >= edge).cast("int") for edge in edges[1:-1]]
    return reduce(Column.__add__, reached)


def person_classes(persons: DataFrame) -> DataFrame:
    """Columns of persons as classes; null stays null, and a height that is not a number is class -1."""
    return persons.select(
        F.floor(F.year("dob") / 10).cast("int").alias("dob"),
        _class_of("age", AGE_EDGES).alias("age"),
        F.when(F.isnan("height"), -1).otherwise(_class_of("height", HEIGHT_EDGES)).alias("height"),
        "segment",
        "active",
        _class_of("balance", BALANCE_EDGES).alias("balance"),
    )


def _values_of_classes(classes: DataFrame, seed: int) -> DataFrame:
    """Invented persons with a value from each of their classes."""

    def between(column: str, edges: tuple, digits: int) -> Column:
        lower, upper = (F.get(F.array(*map(F.lit, side)), F.col(column)) for side in (edges[:-1], edges[1:]))
        steps = F.floor((upper - lower) * 10**digits * draw(seed, F.lit(column), F.col("person_id")))
        return F.round(lower + steps / 10**digits, digits)

    first_day = F.make_date(F.col("dob") * 10, F.lit(1), F.lit(1))
    days = F.date_diff(F.make_date(F.col("dob") * 10 + 10, F.lit(1), F.lit(1)), first_day)
    height = F.when(F.col("height") >= 0, between("height", HEIGHT_EDGES, 1))
    return classes.select(
        "person_id",
        F.date_add(first_day, F.floor(days * draw(seed, F.lit("dob"), F.col("person_id"))).cast("int")).alias("dob"),
        between("age", AGE_EDGES, 0).cast("int").alias("age"),
        F.when(F.col("height") == -1, float("nan")).otherwise(height).cast("float").alias("height"),
        "segment",
        "active",
        between("balance", BALANCE_EDGES, 2).alias("balance"),
    )


def synthetic_persons(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """As many invented people as there are real ones, with the same patterns between columns.

    Whoever agrees with a real person in date of birth, height and balance is
    invented anew until nobody does.
    """
    persons = table(spark, base_dir, "persons").dropDuplicates(["person_id"])
    people = stored(persons.select("dob", "age", "height", "segment", "active", "balance"))
    ids = spark.range(1, people.count() + 1).withColumnRenamed("id", "person_id")
    classes = stored(invented_classes(ids, "person_id", person_classes(people), seed))
    telling = ["dob", "height", "balance"]
    finished = []
    while not classes.isEmpty():
        invented = stored(_values_of_classes(classes, seed + len(finished)))
        copies = invented.join(people.select(*telling).distinct(), telling, "left_semi").select("person_id")
        finished.append(invented.join(copies, "person_id", "left_anti"))
        classes = stored(classes.join(copies, "person_id", "left_semi"))
    return reduce(DataFrame.unionByName, finished)

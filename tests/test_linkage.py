"""Finding people who stand in a register twice, or in two registers. All people here are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from masquerade.functions.keys import Pads, SecretKey, prf
from masquerade.jobs.linkage import duplicate_people, linked_people
from masquerade.operators.private_linkage import BITS, HASHES, encode, linked, name_and_date_tokens

SYLLABLES = "ka lo mi ru te sa vi no pe da zu ha jo le bi fa gu re ti wo".split()


def people(count, seed):
    pick = random.Random(seed)
    names = lambda: "".join(pick.choices(SYLLABLES, k=3)).title()
    number = lambda k: "".join(pick.choices("0123456789", k=k))
    day = lambda: dt.date(1940, 1, 1) + dt.timedelta(pick.randrange(25_000))
    return [[i, f"{names()} {names()}", number(8), number(9), day(), 150.0 + pick.randrange(400) / 10, pick.choice("abc")] for i in range(1, count + 1)]


SCHEMA = "person_id long, full_name string, phone string, national_id string, dob date, height float, segment string"


@pytest.mark.parametrize("shared", [False, True])
def test_second_entries_are_found_despite_errors(spark, shared):
    """With shared, a third of all people have one placeholder as phone number and date of birth."""
    rows, pick = people(1500, 1), random.Random(2)
    for row in rows[::3] if shared else []:
        row[2], row[4] = "000000", dt.date(1900, 1, 1)
    second = []
    for row in rows[::5]:
        i, name, phone, national, day, height, segment = row
        at = pick.randrange(1, len(name) - 2)
        second.append([
            [-i, name[:at] + name[at + 1 :], phone, national, day, height, segment],
            [-i, name, phone, None, day + dt.timedelta(1), height, segment],
            [-i, name.upper(), None, national, day, height, None],
            [-i, name[:at] + name[at + 1] + name[at] + name[at + 2 :], phone, national, day, height + 1, segment],
        ][i % 4])
    found = duplicate_people(spark.createDataFrame(rows + second, SCHEMA)).collect()
    right = {(r.first, r.second) for r in found if r.first == -r.second}
    assert len(right) >= 0.9 * len(second) and len(right) >= 0.9 * len(found)
    assert len(found) == len({(r.first, r.second) for r in found}) and all(0.5 <= r.probability <= 1 for r in found)


def test_registers_without_duplicates_or_people(spark):
    rows = spark.createDataFrame([*people(30, 3), [100, None, None, None, None, None, None], [101, "", "", "", None, float("nan"), ""]], SCHEMA)
    assert duplicate_people(rows).count() == 0
    assert duplicate_people(rows.where("person_id < 0")).count() == 0


def test_encodings_set_the_keyed_bits_of_all_tokens(spark):
    rows = spark.createDataFrame([("Ána O'Li", dt.date(1987, 6, 5)), ("A", dt.date(1987, 6, 5)), ("Ana", None)], "name string, day date")
    found = rows.select(name_and_date_tokens(F.col("name"), F.col("day")).alias("tokens"))
    tokens = found.first().tokens
    assert sorted(tokens) == sorted(["án", "na", "ao", "ol", "li", "11", "29", "38", "47", "50", "66", "70", "85"])
    pads = Pads.of(SecretKey.coerce("k").subkey("link"))
    drawn = spark.createDataFrame([(f"{i}:{t}",) for t in tokens for i in range(HASHES)], "t string").select(prf(F.col("t"), pads) % BITS)
    encodings = [r[0] for r in found.select(encode(F.col("tokens"), "k")).collect()]
    assert encodings[1:] == [None, None]
    assert sum((n % (1 << 64)).bit_count() for n in encodings[0]) == len({r[0] for r in drawn.collect()})


def test_links_hold_nearly_all_similar_pairs_and_no_others(spark):
    rows = people(600, 4)
    left = spark.createDataFrame([*rows, [900, *rows[7][1:]]], SCHEMA)
    right = spark.createDataFrame([[r[0], r[1][0] + r[1][2:], *r[2:]] for r in rows[::2]], SCHEMA)
    encoded = [r.select(F.col("person_id").alias("id"), encode(name_and_date_tokens(F.col("full_name"), F.col("dob")), "k").alias("e")) for r in (left, right)]
    sides = [[(r.id, int.from_bytes(b"".join((n % (1 << 64)).to_bytes(8) for n in r.e))) for r in side.collect()] for side in encoded]
    dice = {(a, b): 2 * (x & y).bit_count() / (x.bit_count() + y.bit_count()) for a, x in sides[0] for b, y in sides[1]}
    expected = {pair: d for pair, d in dice.items() if d >= 0.85}
    found = {(r.left_id, r.right_id): r.dice for r in linked_people(left, right, "k").collect()}
    assert len(found) >= 0.9 * len(expected) and found.items() <= expected.items()
    assert linked(*[e.withColumnRenamed("e", "encoding").where("id < 0") for e in encoded]).count() == 0


def test_registers_are_never_sent_to_every_task(spark):
    """Spark cannot tell how large encodings and their bands are, so joins must not depend on its guess."""
    side = spark.range(20).select("id", F.array_repeat(F.col("id") + 1, BITS // 64).alias("encoding"))
    plan = linked(side, side)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= 5 and "Broadcast" not in plan

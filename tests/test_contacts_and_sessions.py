"""Contacts between stays, sessions, private content, erasure and invented people, against plain versions."""

import datetime as dt
import os
import random
import re
import shutil
import tempfile
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from masquerade.jobs import erasure, safe_tables, streams
from masquerade.jobs.common import RELEASE_KEY
from masquerade.operators import encounters
from masquerade.operators.compare import tables_equal
from masquerade.operators.encounters import contacts
from masquerade.operators.private_content import private_content
from masquerade.operators.sessions import sessions
from masquerade.operators.synthesis import dependency_tree

START = dt.datetime(2024, 3, 30, 20)


def hours(n):
    return START + dt.timedelta(hours=n)


@pytest.mark.parametrize("people", [2, 3, 12])
def test_contacts_equal_all_pairs(spark, people):
    """Few people make many overlapping stays of the same person, which are no contacts."""
    rng = random.Random(people)
    stays = []
    for i in range(300):
        begin = rng.randrange(200)
        length = rng.choice([-1, 0, 1, 3, 8, 60])
        stays.append((i, rng.choice("AAB"), f"p{rng.randrange(people)}", hours(begin), hours(begin + length), rng.random() < 0.2))
    expected = {}
    for i, place, person, start, end, _ in stays:
        met = [
            max(start, s) for _, p, other, s, e, source in stays
            if source and p == place and other != person and start <= end and s <= e and s <= end and e >= start
        ]
        if met:
            expected[i] = (len(met), min(met))
    frame = spark.createDataFrame(stays, "id int, place string, person string, start timestamp, end timestamp, source boolean")
    assert {r.id: (r.sources, r.contact_from) for r in contacts(frame).collect()} == expected
    assert contacts(frame.where("id < 0")).isEmpty()


def test_stays_are_sorted_once_for_all_counts(spark, monkeypatch):
    """Each further sort would hold all rows of a task in memory again."""
    kept = []
    monkeypatch.setattr(encounters, "stored", lambda df: kept.append(df) or df)
    contacts(spark.createDataFrame([(1, "A", "p", START, START, True)], "id int, place string, person string, start timestamp, end timestamp, source boolean"))
    plan = kept[0]._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[place#[^\n]*closing#", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(place#[^\n]*REPARTITION_BY_NUM", plan)) == 1


def test_sessions_equal_a_plain_loop(spark):
    rng = random.Random(5)
    events = [(rng.choice(["a", "b", None]), START + dt.timedelta(minutes=15 * rng.randrange(900)), rng.randrange(250)) for _ in range(700)]
    expected = set()
    for key in "ab":
        session = []
        for _, at, event in sorted(e for e in events if e[0] == key) + [(key, dt.datetime.max, None)]:
            if session and at - session[-1][0] > dt.timedelta(minutes=30):
                expected.add((key, session[0][0], session[-1][0], len({e for _, e in session})))
                session = []
            session.append((at, event))
    frame = spark.createDataFrame(events + [("a", None, 1)], "device string, at timestamp, event int")
    assert {tuple(r) for r in sessions(frame, "device", "at", "event", "30 minutes").collect()} == expected


def test_device_sessions_do_not_depend_on_batches_or_restarts(spark, small_dir):
    source, root = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="sessions-")
    shutil.copy(os.path.join(small_dir, "templates.parquet"), source)
    activity = spark.read.parquet(os.path.join(small_dir, "activity.parquet"))
    target = os.path.join(source, "activity.parquet")
    # Late events come with the second delivery, which also repeats a part of the first.
    activity.where("event_id % 3 > 0").repartition(3).write.parquet(target)
    streams.device_sessions_stream(spark, source, root=root, max_files_per_trigger=1, merge_every=2)
    activity.where("event_id % 3 < 2").write.mode("append").parquet(target)
    resumed = streams.device_sessions_stream(spark, source, root=root, max_files_per_trigger=1, merge_every=2)
    assert tables_equal(resumed, streams.device_sessions_stream(spark, small_dir))
    stored = spark.read.option("recursiveFileLookup", True).parquet(os.path.join(root, "data"))
    assert stored.where(F.col("device_pseudonym").startswith("dev-")).isEmpty()


# Addresses and numbers made up for the test.
@pytest.mark.parametrize(
    "text, kinds",
    [
        (None, set()),
        ("", set()),
        ("write to a.b+c@example.org, or call 555-1234-5678", {"email", "phone"}),
        ("1555-1234-5678 (555) 1234 56789 +99 555123456789", set()),
        ("x123-45-6789y", {"national_id"}),
        ("0123-45-6789 123-45-67890", set()),
        ("v1.2.3.4.5", {"ipv4"}),
        ("256.1.1.1 01.1.1.1 1.1.1.300", set()),
        ("a@b.c @example.org", set()),
        ("a" * 200_000 + "@example.org", {"email"}),
        ("a" * 200_000, set()),
    ],
)
def test_private_content_of_single_texts(spark, text, kinds):
    frame = spark.createDataFrame([(text, 1), (text, 2)], "`a.note` string, n int")
    assert {tuple(r) for r in private_content(frame).collect()} == {("a.note", kind, 2) for kind in kinds}


def test_erasure_leaves_all_other_rows(spark, odd_dir):
    certificate = erasure.closed_accounts_erased(spark, odd_dir)
    people = erasure.closed_people(spark.read.parquet(os.path.join(odd_dir, "persons.parquet")))
    left = {name: spark.table(f"{name}_release") for name in erasure.RELEASES}
    for name, rows in left.items():
        before = erasure.release_table(spark, odd_dir, name).published
        assert rows.exceptAll(before).isEmpty()
        assert before.count() - rows.count() == certificate.agg(F.sum(f"{name}_rows")).first()[0]
    folders = {name: os.path.join(tempfile.mkdtemp(prefix="erased-"), name) for name in erasure.RELEASES}
    again = erasure.erase_people(left, people, RELEASE_KEY, folders)
    assert again.where("persons_rows + visits_rows + activity_rows > 0").isEmpty()
    assert again.count() == certificate.count()


def test_invented_people_show_the_patterns_of_real_ones(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        real = spark.read.parquet(os.path.join(folder, "persons.parquet")).dropDuplicates(["person_id"])
        invented = safe_tables.synthetic_persons(spark, folder)
        n = real.count()
        assert [r.person_id for r in invented.select("person_id").orderBy("person_id").collect()] == list(range(1, n + 1))
        telling = ["dob", "height", "balance"]
        assert invented.join(real, telling, "left_semi").isEmpty()
        found, wanted = (safe_tables.person_classes(rows).collect() for rows in (invented, real))
        for a, b in combinations(range(6), 2):
            have, want = (Counter((r[a], r[b]) for r in rows) for rows in (found, wanted))
            distance = sum(abs(have[k] - want[k]) for k in have | want) / (2 * n)
            assert distance <= 0.02 + (len(want) / n) ** 0.5, (a, b)


def test_dependency_tree_shares_the_most_information():
    columns = list("abcde")
    rng = random.Random(3)
    information = {pair: rng.random() for pair in combinations(columns, 2)}
    tree = dependency_tree(information, columns)
    placed = set()
    for column, parent in tree:
        assert parent is None or parent in placed
        placed.add(column)

    def total(parents):
        return sum(information[tuple(sorted(p))] for p in parents)

    def connected(edges):
        reached = {"a"}
        for _ in columns:
            reached |= {x for e in edges if reached & set(e) for x in e}
        return len(reached) == len(columns)

    best = max(total(edges) for edges in combinations(information, 4) if connected(edges))
    assert abs(total([(c, p) for c, p in tree if p]) - best) < 1e-9

"""Masked notes, network addresses, token recovery, safe releases and refreshes."""

import os
from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from masquerade.functions.rules import detokenize_digits, tokenize_digits
from masquerade.functions.text import mask_names_and_phones, words
from masquerade.jobs import disclosure, releases, updates
from masquerade.jobs.hooks import network_address
from masquerade.operators import unicity
from masquerade.operators.compare import changes_by_key, tables_equal
from masquerade.operators.distribute import with_partition_index
from masquerade.plans.stage import deidentify, run_stage
from masquerade.plans.template import TOKENIZE_DIGITS, Rule, Template

WORD = r"[\p{L}\p{M}]+(?:[-'][\p{L}\p{M}]+)*"
PHONE = r"(?<![0-9])(?:[0-9]{3}-[0-9]{4}-[0-9]{4}|\([0-9]{3}\) [0-9]{4} [0-9]{4}|\+[0-9]{2} [0-9]{11})(?![0-9])"


def masked_plainly(note, names):
    if note is None:
        return None
    note = regex.sub(PHONE, "[PHONE]", note)
    parts = regex.split(r"(\[PHONE\])", note)
    return "".join(
        p if p == "[PHONE]" else regex.sub(WORD, lambda m: "[NAME]" if m[0].casefold() in names else m[0], p) for p in parts
    )


def test_notes_are_masked_like_a_plain_version(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        persons = spark.read.parquet(os.path.join(folder, "persons.parquet")).select("full_name").collect()
        names = {w.casefold() for r in persons for w in regex.findall(WORD, r.full_name or "")}
        visits = spark.read.parquet(os.path.join(folder, "visits.parquet")).select("visit_id", "notes").collect()
        expected = sorted((v.visit_id, masked_plainly(v.notes, names) or "", v.notes is None) for v in visits)
        masked = disclosure.visit_notes_masked(spark, folder).collect()
        assert sorted((r.visit_id, r.notes or "", r.notes is None) for r in masked) == expected
        assert any("[NAME]" in text for _, text, _ in expected) and any("[PHONE]" in text for _, text, _ in expected)


# Names and phone numbers made up for the test.
@pytest.mark.parametrize(
    "note, expected",
    [
        (None, None),
        ("", ""),
        ("ann, ANN and Anna's\t\n", "[NAME], [NAME] and Anna's\t\n"),
        ("Walk-in Ann-Lee -Ann- 'ann'", "[NAME] Ann-Lee -[NAME]- '[NAME]'"),
        ("call 555-1234-5678.", "call [PHONE]."),
        ("(555) 1234 5678 +99 55512345678", "[PHONE] [PHONE]"),
        ("1555-1234-5678 555-1234-56789 (555)1234 5678", "1555-1234-5678 555-1234-56789 (555)1234 5678"),
        ("STRASSE Straße Ánn", "[NAME] [NAME] Ánn"),
        ("x" + "-x" * 20000, "x" + "-x" * 20000),
    ],
)
def test_masking_of_single_notes(spark, note, expected):
    names = words(F.lit("Ann Walk-in Straße"))
    row = spark.createDataFrame([(note,)], "note string").select(mask_names_and_phones(F.col("note"), names))
    assert row.first()[0] == expected


@pytest.mark.parametrize(
    "address, network",
    [
        ("10.1.2.3", "10.1.2.0"),
        ("2001:db8::1", "2001:db8::"),
        ("2001:DB8:0:1:2:3:4:5", "2001:db8::"),
        ("2001:db8:7:1::", "2001:db8:7::"),
        ("::ffff:1.2.3.4", "::"),
        (None, None),
        ("", None),
        (" 10.1.2.3", None),
        ("10.1.2.3\n", None),
        ("10.01.2.3", None),
        ("2001:db8::00001", None),
        ("fe80::1%eth0", None),
        ("10.1.2", None),
    ],
)
def test_network_addresses(address, network):
    assert network_address(address) == network


def test_one_stage_call_runs_hook_layout_cache_and_statistics(spark, data_dir):
    view = releases.activity_networks(spark, data_dir)
    activity = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    assert spark.catalog.isCached("activity_networks")
    assert tuple(spark.table("activity_networks_stats").first()) == (len(activity.columns), 32, activity.count())
    per_device = with_partition_index(view).groupBy("device_id").agg(F.count_distinct("partition_index").alias("n"))
    assert per_device.agg(F.max("n")).first()[0] == 1
    assert tables_equal(view.drop("ip_address"), activity.drop("ip_address"))
    spark.catalog.uncacheTable("activity_networks")


def test_stage_needs_a_template_or_a_hook(spark):
    with pytest.raises(ValueError, match="template or a batch hook"):
        run_stage(spark, "anything", "out")


def test_tokens_lead_back_to_numbers(spark):
    numbers = ["00", "07", "123", "0000000000", "9999999999", "123456789012345678901234", "1", "12a", "", None]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", tokenize_digits("n", "k").alias("t"))
    for n, back in rows.select("n", detokenize_digits("t", "k")).collect():
        assert back == (n if n and n.isdigit() and len(n) > 1 else None)


def test_safe_views_leave_withheld_rows_out(spark, odd_dir):
    levels = disclosure.releases_without_rare_groups(spark, odd_dir)
    for table, view, date in (("persons", "persons_release_safe", "dob"), ("visits", "visits_release_safe", "visit_date")):
        safe = spark.table(view)
        assert safe.count() == levels.where((F.col("table_name") == table) & (F.col("level") < 3)).count()
        assert "period" in safe.columns and date not in safe.columns
    visits = spark.table("visits_release_safe")
    assert visits.where("admitted_at is not null or discharged_at is not null or updated_at is not null").isEmpty()


def test_refresh_logs_changes_and_a_second_one_changes_nothing(spark, odd_dir):
    fresh = updates.visits_release_refreshed(spark, odd_dir)
    changes = spark.table("visits_release_changes").collect()
    before = releases.release_table(spark, odd_dir, "visits").published
    net = sum(r.rows_added - r.rows_withdrawn for r in changes)
    assert changes and net == fresh.count() - before.count()
    assert changes_by_key(fresh, fresh, "visit_id").isEmpty()


def test_refresh_renews_only_ids_whose_source_changed(spark, tmp_path):
    # Invented accounts. Repeated rows, rows without an id, an untokenizable account, and an id that leaves.
    earlier = [(1, "1111", 1.0), (1, "1111", 1.0), (2, "2222", 2.0), (None, "3333", 3.0), (4, "4444", 4.0), (5, "x", 5.0)]
    later = [(1, "1111", 1.0), (1, "1111", 1.0), (2, "2222", 2.5), (None, "3333", 3.0), (None, "9999", 3.0), (5, "5555", 5.0), (6, "y", 6.0)]
    before, after = (spark.createDataFrame(rows, "id long, account string, charge double") for rows in (earlier, later))
    template = Template.of("stays", [Rule("account", TOKENIZE_DIGITS)])
    stored = deidentify(before, template, "k").published

    def refreshed(stored, label):
        return updates.refresh_release(stored, before, after, template, "k", "stays", "id", str(tmp_path / label))

    assert tables_equal(refreshed(stored, "first"), deidentify(after, template, "k").published)
    changes = {tuple(r) for r in spark.table("stays_changes").collect()}
    assert changes == {(2, 1, 1), (None, 0, 1), (4, 1, 0), (5, 0, 1)}
    assert [tuple(r) for r in spark.table("stays_quarantine").collect()] == [(6, "account")]
    marked = refreshed(stored.withColumn("account", F.lit("stored")), "second")
    assert {r.id for r in marked.where("account = 'stored'").collect()} == {1}
    with pytest.raises(ValueError, match="de-identified"):
        updates.refresh_release(stored, before, after, template, "k", "stays", "account", str(tmp_path / "third"))


def test_links_join_the_pseudonyms_of_two_key_versions(spark, data_dir):
    released = updates.activity_release_by_key_version(spark, data_dir)
    links = spark.table("activity_key_links")
    raw = spark.read.parquet(os.path.join(data_dir, "activity.parquet"))
    accounts = released.join(links, released.user_id == links.pseudonym_v1, "left").select(
        F.coalesce("pseudonym_v2", "user_id").alias("account")
    )
    assert links.columns == ["pseudonym_v1", "pseudonym_v2"]
    assert accounts.distinct().where("account is not null").count() == raw.select("user_id").where("user_id is not null").distinct().count()


def test_common_words_of_notes_are_dropped_before_they_are_joined_to_names(spark, data_dir):
    plan = disclosure.visit_notes_masked(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "INSET" in plan


def test_candidates_are_kept_as_numbers(spark, monkeypatch):
    """The points' own texts would be shuffled with every candidate."""
    kept = []
    monkeypatch.setattr(unicity, "stored", lambda df: kept.append(df.dtypes) or df.localCheckpoint())
    points = spark.createDataFrame([(p, f"month {m}") for p in range(6) for m in range(p % 4 + 1)], "person int, month string")
    found = {r[0]: tuple(r)[1:] for r in unicity.points_needed(points, "person", ["month"]).collect()}
    assert found == {0: (1, None, 6), 4: (1, None, 6), 1: (2, None, 4), 5: (2, None, 4), 2: (3, None, 2), 3: (4, 4, 1)}
    assert {kind for frame in kept[2:] for _, kind in frame} <= {"int", "bigint"}


def test_points_that_single_out_equal_a_plain_search(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        latest = {}
        for r in spark.read.parquet(os.path.join(folder, "visits.parquet")).collect():
            if r.visit_id not in latest or r.updated_at > latest[r.visit_id].updated_at:
                latest[r.visit_id] = r
        points = defaultdict(set)
        for r in latest.values():
            if r.person_id not in (None, 999000001):
                points[r.person_id].add((r.visit_date.replace(day=1), r.site_code))
        holders = defaultdict(set)
        for person, own in points.items():
            for point in own:
                holders[point].add(person)
        expected = {}
        for person, own in points.items():
            left, needed = set(points), None
            for place, point in enumerate(sorted(own), 1):
                left = left & holders[point]
                if len(left) == 1 and not needed:
                    needed = place
            expected[person] = (len(own), needed, len(left))
        found = disclosure.visits_that_single_out_patients(spark, folder).collect()
        assert len(found) == len(expected) and {r[0]: tuple(r[1:]) for r in found} == expected

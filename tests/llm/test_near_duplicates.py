import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from masquerade.llm.components import connected_components
from masquerade.llm.near_duplicates import linked_fingerprints, near_duplicate_groups, simhash, without_near_duplicates


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_simhash_equals_a_plain_count_of_bits():
    words = random.Random(3).choices(["Été", "cat", "Dog", "a", "ß"], k=200)
    for n in (0, 1, 2, 3, 4, 50, 200):
        text = " \t\n".join(words[:n])
        assert simhash(text.encode()) == plain_simhash(text)
    assert simhash(None) == simhash(b" \n") == 0


def test_links_are_all_pairs_within_three_bits(spark):
    rng = random.Random(5)
    values = {0, -1, -(1 << 63), (1 << 63) - 1}
    for base in [0, -1, *(rng.getrandbits(64) - (1 << 63) for _ in range(20))]:
        for _ in range(12):
            bits = (base + (1 << 64)) % (1 << 64)
            for flip in rng.sample(range(64), rng.randint(0, 5)):
                bits ^= 1 << flip
            values.add(bits - (1 << 64) if bits >> 63 else bits)
    expected = {(a, b) for a, b in combinations(sorted(values), 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [tuple(r) for r in linked_fingerprints(distinct).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_components_of_a_path_a_ring_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(i, i % 9 + 1) for i in range(1, 10)] + [(500, i) for i in range(300, 380)]
    links += [(7, 7), (101, 100), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = {**{i: 100 for i in range(101, 161)}, **{i: 1 for i in range(2, 10)}, **{i: 300 for i in [*range(301, 380), 500]}}
    assert found == expected


def test_groups_keep_one_document_each_and_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(1, long, "x"), (2, long.upper(), "x"), (3, long + " end", None), (4, "alone here now", "x"), (5, None, "x"), (6, "", "x"), (7, " ", None), (None, "no id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert groups[2] == 1 and groups[4] == 4 and groups[5] == groups[6] == groups[7] == 5
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, c in groups.items() if d == c or d is None}
    assert near_duplicate_groups(docs.where(F.lit(False))).count() == 0


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    a, b, c = ("".join(f"{x}{i} " for i in range(50)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, a), (2, b), (None, c)]


def test_variants_are_never_sent_to_every_task(spark):
    plan = linked_fingerprints(spark.range(50).select(F.col("id").alias("fingerprint")))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_to_keep_are_never_sent_to_every_task(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    plan = without_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin [^\n]*LeftSemi", plan)


def test_groups_are_never_sent_to_every_task(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    plan = near_duplicate_groups(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= 3 and "Broadcast" not in plan

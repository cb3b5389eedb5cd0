import os
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from masquerade.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, best=10):
    """All scores of all documents, one by one."""
    words = [(doc_id, terms(text)) for doc_id, text in docs]
    words = [(doc_id, Counter(own), len(own)) for doc_id, own in words if own]
    total, found = sum(n for *_, n in words), Counter()
    holding = Counter(t for _, own, _ in words for t in own)
    for item_id, text in set(items):
        scores = []
        for doc_id, own, n in words:
            m = 25 + 75 * n * len(words) // total
            weigh = lambda t: floor(1000 * log((2 * len(words) + 2) / (2 * holding[t] + 1)))
            score = sum(weigh(t) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text) if own[t])
            scores += [(-score, doc_id is None, doc_id)] if score > 0 else []
        found.update((item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:best]))
    return found


def test_results_equal_scores_of_all_documents(spark, data_dir, odd_dir):
    made = [(i, t) for i, t in enumerate(["A b c", "a B", "É a, é", "x" * 90_000 + " a", None, "", "b b b c"] * 5)] + [(None, "a b"), (3, "b")]
    queries = [(1, "a b b"), (1, "a b b"), (2, None), (3, "!"), (4, "é É zzz"), (None, "c a_b"), (5, "unknown")]
    cases = [(made, queries), ([], queries), (made, [])]
    for folder in (data_dir, odd_dir):
        cases.append([[tuple(r) for r in spark.read.parquet(os.path.join(folder, t)).select(i, "text").collect()]
                      for t, i in (("documents.parquet", "doc_id"), ("benchmark.parquet", "item_id"))])
    for docs, items in cases:
        frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
        found = ranked_search.ranked(*frames)
        assert Counter(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == plain(docs, items)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 400), st.integers(1, 30)), min_size=1, max_size=2000), st.integers(0, 90))
def test_reading_ends_with_exact_scores_of_all_that_may_be_best(read, least):
    read = list({(t, d): (t, d, i) for t, d, i in read}.values())
    query = {0: 1, 2: 3, 3: 1, 4: 2}
    lists = ranked_search.Lists.of(*map(np.array, zip(*read)), 6)
    found, scores = ranked_search.candidates(lists, query, 401, 10, least)
    exact = defaultdict(int)
    for term, doc, impact in read:
        exact[doc] += query.get(term, 0) * impact
    assert all(exact[d] == s for d, s in zip(found.tolist(), scores.tolist()))
    needed = max(least, sorted(exact.values(), reverse=True)[9] if len(exact) > 9 else 0)
    assert {d for d, s in exact.items() if s >= max(needed, 1)} <= set(found.tolist())

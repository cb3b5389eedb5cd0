"""The highest-scoring documents for each of many queries, found without scoring all documents.

The search reads the occurrences of a query's terms from the highest impact
down (the NRA algorithm, "no random access"). A document's score lies between
the impacts read so far and what its unread terms can still add. Reading goes
on until no document outside the best can reach them and the scores of the
best, ties included, are exact.

Each task searches its own documents, batch after batch. The best scores of
earlier batches stand from the start, so most batches end after a short read.
The tasks' best documents are then ranked together.

Queries are read in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masquerade.llm.store import stored

#: Documents returned for a query.
BEST = 10
BLOCK_BYTES = 4_000_000
#: Occurrences first read of each term; each further read goes four times as deep.
FIRST_READ = 64
#: A document's score falls by this percentage of its length relative to the mean.
LENGTH_SHARE = 75

_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, in UTF-8. Only A to Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_BYTES).split()


def occurrences(text: Column, terms: dict[bytes, int]) -> Column:
    """Number of terms of a text and, of the wanted ones in it, their numbers and how often each occurs."""

    @F.pandas_udf("length bigint, term array<int>, times array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        words = texts.map(terms_of)
        found = [Counter(terms[w] for w in own if w in terms) for own in words]
        columns = {"length": words.map(len), "term": [[*c] for c in found], "times": [[*c.values()] for c in found]}
        return pd.DataFrame(columns)

    return counted(text)


@dataclass
class Lists:
    """Occurrences of each term in a batch of documents, the highest impact first."""

    docs: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, count: int) -> Lists:
        order = np.lexsort((-impacts, terms))
        return cls(docs[order], impacts[order], np.searchsorted(terms[order], np.arange(count + 1)))


def candidates(lists: Lists, query: dict[int, int], size: int, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a batch that may be among the best, and their exact scores.

    query tells how often each term counts, size is the number of documents,
    and least the score that a document needs at the moment.
    """
    term, times = (np.fromiter(part, np.int64, len(query)) for part in (query.keys(), query.values()))
    start, stop = lists.starts[term], lists.starts[term + 1]
    lower = np.zeros(size, np.int64)
    read, depth = start, FIRST_READ
    while True:
        upto = np.minimum(start + depth, stop)
        new = np.concatenate([np.arange(a, b) for a, b in zip(read, upto)])
        np.add.at(lower, lists.docs[new], lists.impacts[new] * np.repeat(times, upto - read))
        read = upto
        # What a list can still add to a document that was not met in it yet.
        open_ends = np.where(read < stop, lists.impacts[np.minimum(read, len(lists.impacts) - 1)] * times, 0)
        if open_ends.any():
            met = np.concatenate([np.arange(a, b) for a, b in zip(start, read)])
            missing = np.full(size, open_ends.sum())
            np.subtract.at(missing, lists.docs[met], np.repeat(open_ends, read - start))
        else:
            missing = np.zeros(size, np.int64)
        if size >= best:
            least = max(least, int(np.partition(lower, size - best)[size - best]))
        able = np.flatnonzero(lower + missing >= least)
        if not missing[able].any():
            return able, lower[able]
        depth *= 4


@dataclass
class Queries:
    """One block of queries: their ids, how often each term counts in them, and the weights of the terms."""

    ids: list
    counts: list[dict[int, int]]
    terms: dict[bytes, int]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def search(self, batches: Iterator[pd.DataFrame], docs: int, words: int, best: int) -> Iterator[pd.DataFrame]:
        """The best documents (doc_id, length, term, times) for each query among all batches of a task."""
        top: list[list[tuple]] = [[] for _ in self.ids]
        for batch in batches:
            ids = batch["doc_id"].tolist()
            lengths = batch["length"].to_numpy()
            per_doc = batch["term"].map(len).to_numpy()
            if not per_doc.sum():
                continue
            owner = np.repeat(np.arange(len(ids)), per_doc)
            term, times = (np.concatenate(batch[name].to_numpy()).astype(np.int64) for name in ("term", "times"))
            size = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * docs // words
            impact = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * size[owner]))
            lists = Lists.of(term, owner, impact, len(self.terms))
            for k, query in enumerate(self.counts):
                least = -top[k][-1][0] if len(top[k]) == best else 1
                found, scores = candidates(lists, query, len(ids), best, least)
                new = ((-score, pd.isna(ids[at]), ids[at]) for at, score in zip(found.tolist(), scores.tolist()) if score > 0)
                top[k] = heapq.nsmallest(best, [*top[k], *new])
        rows = [(k, doc_id, -score) for k, own in enumerate(top) for score, _, doc_id in own]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The distinct queries (item_id, text) in blocks of about BLOCK_BYTES, without those that have no term."""
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    blocks = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = [(r.item_id, words) for r in rows if (words := terms_of(r.text))]
        terms = {w: i for i, w in enumerate(sorted({w for _, words in rows for w in words}))}
        if rows:
            yield Queries([i for i, _ in rows], [Counter(terms[w] for w in words) for _, words in rows], terms)


def ranked(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score) of the best documents (doc_id, text) for each query (item_id, text).

    Only scores above 0 count. Equal scores go by doc_id, null last. Repeated
    queries are answered once, repeated documents are ranked as often as they
    occur, and null texts have no terms.
    """
    ids = (docs.schema["doc_id"].dataType.simpleString(), queries.schema["item_id"].dataType.simpleString())
    results = [docs.sparkSession.createDataFrame([], f"item_id {ids[1]}, rank int, doc_id {ids[0]}, score bigint")]
    for block in query_blocks(queries):
        results.append(_ranked(docs, block, best, *ids))
    return reduce(DataFrame.unionByName, results)


def _ranked(docs: DataFrame, queries: Queries, best: int, doc_type: str, item_type: str) -> DataFrame:
    rows = stored(docs.select("doc_id", occurrences(F.col("text"), queries.terms).alias("found")).select("doc_id", "found.*"))
    count, words = rows.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(queries.terms))
    for term, number in rows.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # wanted terms only
        holding[term] = number
    queries.weights = np.floor(1000 * np.log((2 * count + 2) / (2 * holding + 1))).astype(np.int64)
    found = rows.where(F.size("term") > 0).mapInPandas(
        lambda batches: queries.search(batches, count, words, best), f"query int, doc_id {doc_type}, score bigint"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = docs.sparkSession.createDataFrame([*enumerate(queries.ids)], f"query int, item_id {item_type}")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")  # at most one block of queries

"""Documents that hold benchmark items, also in edited or paraphrased form.

A passage is a copy of an item if the two align well by the Smith-Waterman
algorithm over words. Each edit breaks at most one run of matching words, so
a copy of score s keeps at least s - 1 of the item's word pairs. As many of
them must lie close together in a document before a passage is aligned, and
no copy is missed. The commonest pairs of an item can be left out of the
search, as long as the number asked for falls with them.

Very short items occur in many texts by chance. They are only found in texts
that hold the same words and no others.

Items are read in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A matching word scores 1; a replaced, added or missing one costs as much.
MATCH, MISMATCH, GAP = 1, -1, -1
#: Share of an item's best possible score from which a passage counts as a copy.
LEAST_SCORE = 0.5
#: No copy within a text scores less, in words.
LEAST_WORDS = 3
#: Items under LEAST_WORDS words or this many letters only count as copied by a text that holds nothing else.
LEAST_LETTERS = 8
BLOCK_BYTES = 4_000_000

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words, so each character counts as a word.
_UNSPACED = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
_WORD = re.compile(f"[{_UNSPACED}]|[^\\W_{_UNSPACED}]+")
_FOUND = "array<struct<item_id: bigint, score: double, first_word: int, last_word: int>>"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def align(item: np.ndarray, passage: np.ndarray, from_start: bool = False) -> np.ndarray:
    """Best alignment score of two word sequences for each place in passage where it can end (exclusive).

    The alignment starts anywhere in item, and anywhere in passage or only at its start.
    """
    steps = -GAP * np.arange(len(passage) + 1)
    fresh = -steps if from_start else np.zeros_like(steps)
    row = best = fresh
    for word in item:
        new = np.maximum(row + GAP, fresh)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item
        best = np.maximum(best, row)
    return best


def aligned(item: np.ndarray, passage: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Score, start and end of the separate stretches of passage that align with item at least so well."""
    rest = [(0, len(passage))]
    while rest:
        start, stop = rest.pop()
        if stop - start < least:
            continue
        scores = align(item, passage[start:stop])
        ends = np.flatnonzero(scores == scores.max())
        end = start + int(ends[(len(ends) - 1) // 2])  # of many equal copies the middle one, which halves the rest
        score = int(scores.max())
        if score >= least:
            before = passage[max(start, end - 2 * len(item)) : end]
            first = end - int(align(item[::-1], before[::-1], from_start=True).argmax())
            yield score, first, end
            rest += [(start, first), (end, stop)]


def stretches(places: list[int], count: int, reach: int) -> Iterator[tuple[int, int]]:
    """Where passages of up to reach words can lie that hold count of the word pairs at places; overlaps are joined."""
    start = stop = 0
    for a, b in zip(places, places[count - 1 :]):
        if b + 2 - a <= reach:
            if b + 2 - reach >= stop:
                if stop:
                    yield start, stop
                start = max(0, b + 2 - reach)
            stop = a + reach
    if stop:
        yield start, stop


@dataclass
class Items:
    """One block of items: the least score and number of pairs of a copy, and the items searched for by each pair.

    whole holds the short items by all of their words.
    """

    ids: list[int]
    words: list[list[str]]
    least_score: float
    least: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    pairs: dict[tuple[str, str], list[int]] = field(default_factory=dict)
    whole: dict[tuple[str, ...], list[int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for k, words in enumerate(self.words):
            if len(words) < LEAST_WORDS or sum(map(len, words)) < LEAST_LETTERS:
                self.whole.setdefault((*words,), []).append(k)
        common = Counter(pair for words in self.words for pair in {*zip(words, words[1:])})
        for k, words in enumerate(self.words):
            own = sorted(zip(words, words[1:]), key=lambda pair: (common[pair], pair))
            least = max(LEAST_WORDS, ceil(self.least_score * len(words)))
            left_out = (least - 1) // 2
            self.least.append(least)
            self.counts.append(least - 1 - left_out)
            if k in self.whole.get((*words,), ()):
                continue
            for pair in dict.fromkeys(own[: len(own) - left_out]):
                self.pairs.setdefault(pair, []).append(k)

    def search(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """Copies of items in a text: item, share of the best score, first word, last word (exclusive)."""
        words = words_of(text)
        places = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:])):
            if pair in self.pairs:
                for k in self.pairs[pair]:
                    places[k].append(at)
        found = [(self.ids[k], 1.0, 0, len(words)) for k in self.whole.get((*words,), ())]
        for k, own in places.items():
            item, least = self.words[k], self.least[k]
            # At most len(item) words match, so at most len(item) - least are added or replaced.
            for start, stop in stretches(own, self.counts[k], 2 * len(item) - least):
                codes = {w: i for i, w in enumerate(item)}
                coded, passage = (np.array([codes.get(w, -1) for w in ws]) for ws in (item, words[start:stop]))
                for score, first, end in aligned(coded, passage, least):
                    found.append((self.ids[k], score / (len(item) * MATCH), start + first, start + end))
        return found


def item_blocks(items: DataFrame, least_score: float) -> Iterator[Items]:
    """The items (item_id, text) in blocks of about BLOCK_BYTES. Items without a word hold nothing to find."""
    items = items.where("text is not null").select("item_id", "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = [(r.item_id, words) for r in rows if (words := words_of(r.text))]
        if rows:
            yield Items([i for i, _ in rows], [w for _, w in rows], least_score)


def copies(text: Column, items: Items) -> Column:
    """Array of the items of a block that a text holds; empty for null and short texts."""

    @F.pandas_udf(_FOUND)
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "score", "first_word", "last_word")
        for batch in batches:
            yield batch.map(lambda t: [dict(zip(names, hit)) for hit in items.search(t)])

    return searched(text)


def contaminated(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) for each copy of an item in docs (doc_id, text)."""
    blocks = item_blocks(items, least_score)
    found = [docs.select("doc_id", F.inline(copies(F.col("text"), block))) for block in blocks]
    none = docs.select("doc_id", F.inline(F.array().cast(_FOUND)))
    return reduce(DataFrame.unionByName, found, none)


def without_copies(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """docs without the rows that hold a copy of an item."""
    for block in item_blocks(items, least_score):
        docs = docs.where(F.size(copies(F.col("text"), block)) == 0)
    return docs

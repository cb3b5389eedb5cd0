"""Toxicity categories predicted by a chain of linear models.

The categories are predicted one after the other. Each model sees the words
and word beginnings of a document and the logits of all earlier
categories; in training these come from models that did not see the row, so
that later links learn from predictions as good as those they will get.

Word beginnings of four to six letters stand for stems, as inflected and
compound forms of one insult share them.

Labels only say whether a document is toxic. The categories follow from the
words that tell toxic documents from others in the labelled corpus, whatever
their language: insult is a toxic document with such a word, severe one with
several different ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.llm.linear import Linear, fit_linear, out_of_fold_logits

#: So many different telling words make a toxic document severe.
SEVERE_WORDS = 2
#: Labelled documents of either kind that the models are fitted on, and the features they may use.
SAMPLE_DOCS = 4000
FEATURES = 250
#: A feature's log-likelihood ratio with the last category must reach this.
LEAST_EVIDENCE = 15.0
STEMS = (4, 5, 6)
THRESHOLD = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """Lower-cased words of letters, and the beginnings of longer ones marked with ~."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:n] + "~" for w in words for n in STEMS if len(w) > n}


def telling_words(text: str | None, telling: set[str]) -> int:
    """Number of different words of text that are telling or begin like it."""
    return sum(not telling.isdisjoint(text_features(w)) for w in set(_WORD.findall((text or "").lower())))


def sample_labels(labels: DataFrame, column: str, sample: int) -> DataFrame:
    """At most `sample` labelled doc_ids of either value of column, picked by a hash of the id; 1 wins over 0."""
    rows = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(column).alias(column))
    parts = [rows.where(F.col(column) == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for v in (0, 1)]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class Chain:
    """Models by category, in order. words holds the columns of the features."""

    words: dict[str, int]
    models: dict[str, Linear]

    def matrix(self, texts: list[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words)))
        for i, text in enumerate(texts):
            x[i, [self.words[w] for w in self.words.keys() & text_features(text)]] = 1
        return x

    def probabilities(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        x, out = self.matrix(texts), {}
        for name, model in self.models.items():
            logit = model.logit(x)
            out[name] = 1 / (1 + np.exp(-logit))
            x = np.column_stack([x, logit])
        return out


def fit_chain(chain: Chain, x: np.ndarray, categories: dict[str, np.ndarray]) -> Chain:
    """Fit the models of chain in the order of categories (0/1 by row of x)."""
    for name, y in categories.items():
        chain.models[name] = fit_linear(x, y)
        x = np.column_stack([x, out_of_fold_logits(x, y)])
    return chain


def telling_features(rows: DataFrame, category: str, limit: int = FEATURES) -> list[str]:
    """Features of text that speak for category most, by log-likelihood ratio over the documents of rows."""

    @F.pandas_udf("array<string>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: sorted(text_features(t)))

    yes, no = (rows.where(F.col(category) == v).count() for v in (1, 0))
    if not yes or not no:
        return []
    hits = rows.select(F.explode(features("text")).alias("word"), F.col(category).alias("label")).groupBy("word").agg(
        F.sum("label").cast("double").alias("k"), F.count("*").cast("double").alias("n")
    )

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    k, n, share = F.col("k"), F.col("n"), yes / (yes + no)
    evidence = 2 * (part(k, n * share) + part(n - k, n * (1 - share)))
    best = hits.where((k > n * share) & (evidence >= LEAST_EVIDENCE)).orderBy(evidence.desc(), "word").limit(limit)
    return sorted(r.word for r in best.select("word").collect())


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> Chain:
    """Fit the chain insult, severe, toxic on labelled documents (labels: doc_id, toxic).

    At most `sample` toxic and as many other documents are used. Only their
    telling features reach the driver. Equal texts count once, and the order
    of the rows makes no difference.
    """
    known = F.broadcast(sample_labels(labels, "toxic", sample))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id")
    rows = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    words = telling_features(rows, "toxic")

    @F.pandas_udf("words string, used int")
    def told(batch: pd.Series) -> pd.DataFrame:
        telling = set(words)
        found = batch.map(lambda t: " ".join(sorted(telling & text_features(t))))
        return pd.DataFrame({"words": found, "used": batch.map(lambda t: telling_words(t, telling))})

    seen = rows.select(told("text").alias("told"), "toxic", F.xxhash64("text").alias("place")).select("told.*", "toxic", "place")
    seen = seen.orderBy("place").collect()
    chain = Chain({w: i for i, w in enumerate(words)}, {})
    x = np.zeros((len(seen), len(words)))
    for i, row in enumerate(seen):
        x[i, [chain.words[w] for w in row.words.split()]] = 1
    toxic, used = (np.array([r[name] for r in seen], dtype=float) for name in ("toxic", "used"))
    return fit_chain(chain, x, {"insult": toxic * (used >= 1), "severe": toxic * (used >= SEVERE_WORDS), "toxic": toxic})


def toxicity(text: Column, chain: Chain) -> Column:
    """struct of a probability for each category of chain; a text without words has those of no feature."""
    names = list(chain.models)

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(chain.probabilities(batch.tolist()), columns=names)

    return predicted(text)

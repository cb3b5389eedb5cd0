"""A quality classifier from two views of a document that teach each other.

One view sees the text's characters and words, the other what a crawler
records about the page: source, language, length and layout. Starting from
the labelled documents, each view's model labels the unlabelled documents it
is sure of for the other view, over some rounds. Both views are then
calibrated and weighed on labelled documents that their models did not see.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.llm.linear import Linear, fit_linear
from masquerade.llm.toxicity import sample_labels

#: Labelled documents of either label, and unlabelled ones, that the models are fitted on.
SAMPLE_DOCS = 4000
ROUNDS = 3
#: A view passes on the labels of unlabelled documents that it gives at least this probability.
SURE = 0.98
#: Documents below this probability of being good are rejected.
THRESHOLD = 0.5

COLUMNS = ("text", "lang", "source", "n_chars")
_MARKS = np.frombuffer(string.punctuation.encode(), dtype=np.uint8)
_BUCKETS = 16


def content_features(text: bytes | None) -> np.ndarray:
    """Shares of character kinds and of repeated words."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) / max(1, len(text))
    words = text.split()
    n = max(1, len(words))
    kinds = [counts[97:123].sum(), counts[65:91].sum(), counts[48:58].sum(), counts[128:].sum()]
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    distinct = len(set(words)) / n
    upper = sum(w.isupper() for w in words) / n
    return np.array([*np.sqrt(counts[_MARKS]), *kinds, again, distinct, upper, distinct * np.log1p(n), np.log1p(n)])


def page_features(text: bytes | None, lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Source, language and length as recorded, and the layout in lines."""
    x = np.zeros(2 * _BUCKETS + 6)
    for at, value in ((0, source), (_BUCKETS, lang)):
        if isinstance(value, str):
            x[at + zlib.crc32(value.encode()) % _BUCKETS] = 1
    lines = [len(line) for line in (text or b"").split(b"\n")]
    known = n_chars is not None and n_chars == n_chars
    x[-6:] = [
        known,
        np.log1p(max(0.0, n_chars)) if known else 0.0,
        np.log1p(len(lines)),
        np.log1p(sum(lines) / len(lines)),
        max(lines) / max(1, sum(lines)),
        lines.count(0) / len(lines),
    ]
    return x


@dataclass
class QualityModel:
    content: Linear
    page: Linear
    views: Linear

    def probability(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        return self.views.probability(np.column_stack([self.content.logit(content), self.page.logit(page)]))


def cotrain(views: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS, sure: float = SURE) -> list[Linear]:
    """A model for each of two views of the same rows; labels are 1, 0 or NaN where unknown."""
    known = ~np.isnan(labels)
    told = [labels.copy(), labels.copy()]
    models = [fit_linear(x[known], labels[known]) for x in views]
    for _ in range(rounds):
        for k, (x, model) in enumerate(zip(views, models)):
            p = model.probability(x)
            other = told[1 - k]
            new = np.isnan(other) & (np.abs(p - 0.5) >= sure - 0.5)
            other[new] = p[new] >= 0.5
        models = [fit_linear(x[~np.isnan(y)], y[~np.isnan(y)]) for x, y in zip(views, told)]
    return models


def train(content: np.ndarray, page: np.ndarray, labels: np.ndarray, folds: int = 4) -> QualityModel:
    """Co-train both views and calibrate them on folds of the labelled rows that were held back."""
    known = np.flatnonzero(~np.isnan(labels))
    logits = np.zeros((len(labels), 2))
    for k in range(folds):
        held = known[k::folds]
        hidden = labels.copy()
        hidden[held] = np.nan
        for j, model in enumerate(cotrain([content, page], hidden)):
            logits[held, j] = model.logit((content, page)[j][held])
    models = cotrain([content, page], labels)
    return QualityModel(*models, fit_linear(logits[known], labels[known]))


def _features(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    content = [content_features(t) for t in text]
    page = [page_features(*row) for row in zip(text, lang, source, n_chars)]
    return np.array(content).reshape(len(text), -1), np.array(page).reshape(len(text), -1)


def _inputs(docs: DataFrame) -> list[Column]:
    return [F.col("text").cast("binary"), F.col("lang"), F.col("source"), F.col("n_chars").cast("double")]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> QualityModel:
    """Fit on at most `sample` good, bad and unlabelled documents each (labels: doc_id, quality 0/1).

    Unlabelled are documents that a hash of the id picks, whether labelled or
    not. Each id counts once.
    """

    @F.pandas_udf("content array<double>, page array<double>")
    def features(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        content, page = _features(text, lang, source, n_chars)
        return pd.DataFrame({"content": list(content), "page": list(page)})

    picked = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    known = sample_labels(labels, "quality", sample).select("doc_id", F.col("quality").alias("label"))
    chosen = known.unionByName(picked.withColumn("label", F.lit(None).cast("int")))
    # Of the rows that share an id, a hash of the text picks one.
    row = F.min(F.struct(F.xxhash64("text"), *[c.alias(n) for n, c in zip(COLUMNS, _inputs(docs))])).alias("row")
    rows = docs.select("doc_id", *COLUMNS).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(row)
    rows = rows.select("doc_id", "label", features(*[F.col(f"row.{c}") for c in COLUMNS]).alias("x"))
    seen = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "label").collect()
    y = np.array([np.nan if r.label is None else r.label for r in seen], dtype=float)
    none = _features(*[pd.Series([None], dtype=object)] * 4)
    content, page = (np.array([getattr(r.x, n) for r in seen]).reshape(len(seen), z.shape[1]) for n, z in zip(("content", "page"), none))
    return train(content, page, y)


def quality(docs: DataFrame, model: QualityModel) -> Column:
    """Probability that a row of docs (text, lang, source, n_chars) is good; nulls count as empty or unknown."""

    @F.pandas_udf("double")
    def predicted(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.probability(*_features(*batch)) if len(batch[0]) else np.zeros(0))

    return predicted(*_inputs(docs))


def without_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """docs without the rows whose probability of being good is below threshold."""
    return docs.where(quality(docs, fit(docs, labels)) >= threshold)

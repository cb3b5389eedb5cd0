"""Language identification with a small bidirectional recurrent network over bytes.

A gated recurrent layer reads the bytes of a text forwards, another one
backwards. Each position gets a probability for every language from both
states, and a document's probabilities are the mean over its letters. The
network is trained here, in numpy, by backpropagation through time.

Texts are read in windows of WINDOW bytes in which the states start anew, so
that one matrix product serves thousands of windows and memory does not grow
with a text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 96
HIDDEN = 6
UNKNOWN = "und"
#: Training: documents for each language, steps and windows in a step.
SAMPLE_DOCS = 300
STEPS = 400
BATCH = 128
WINDOWS_AT_ONCE = 2048

_ASCII_LETTER = re.compile(rb"[A-Za-z]")
#: Bytes that count as letters: a to z (texts are lower-cased) and all beyond ASCII.
_LETTER = np.zeros(256, dtype=np.float32)
_LETTER[ord("a") : ord("z") + 1] = 1
_LETTER[128:] = 1


@dataclass
class Layer:
    """One direction: inputs by byte (3H x 256), recurrence (3H x H), output (L x H).

    Rows are the update gate, the reset gate and the candidate state.
    """

    byte: np.ndarray
    again: np.ndarray
    out: np.ndarray

    def run(self, codes: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """States (H x B) after each row of codes (T x B); keep gets what training needs.

        Gates are a line cut off at 0 and 1, the candidate is x / (1 + |x|):
        both cost a fraction of the exponential functions.
        """
        size = self.again.shape[1]
        state = np.zeros((size, codes.shape[1]), dtype=np.float32)
        for row in codes:
            given = self.byte.take(row, axis=1, mode="clip")
            past = self.again @ state
            gates = given[: 2 * size]
            gates += past[: 2 * size]
            gates *= np.float32(0.25)
            gates += np.float32(0.5)
            np.minimum(np.maximum(gates, 0, out=gates), 1, out=gates)
            update, reset, recalled = gates[:size], gates[size:], past[2 * size :]
            candidate = reset * recalled
            candidate += given[2 * size :]
            scale = np.abs(candidate)
            scale += 1
            candidate /= scale
            if keep is not None:
                keep.append((row, state, update, reset, candidate, recalled))
            state = state - candidate
            state *= update
            state += candidate
            yield state

    def gradients(self, keep: list, by_state: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of byte and again, given the loss's gradient for each state."""
        byte, again = np.zeros_like(self.byte), np.zeros_like(self.again)
        onward = np.zeros_like(by_state[0])
        for (row, state, update, reset, candidate, past), direct in zip(reversed(keep), reversed(by_state)):
            total = onward + direct
            raw = total * (1 - update) * (1 - np.abs(candidate)) ** 2
            gate = np.concatenate([total * (state - candidate), raw * past])
            gates = np.concatenate([update, reset])
            gate *= np.float32(0.25) * ((gates > 0) & (gates < 1))
            given = np.concatenate([gate, raw])
            again += np.concatenate([gate, raw * reset]) @ state.T
            np.add.at(byte.T, row, given.T)
            onward = total * update + self.again.T @ np.concatenate([gate, raw * reset])
        return byte, again


@dataclass
class Model:
    languages: list[str]
    forward: Layer
    backward: Layer

    def positions(self, windows: np.ndarray, keep: tuple[list, list] | None = None) -> tuple:
        """Probabilities (T x L x B) of windows (B x T), and the states of both directions for training."""
        codes = windows.T.astype(np.intp, order="C")
        scores = np.empty((len(codes), len(self.languages), codes.shape[1]), dtype=np.float32)
        ahead, back = [], []
        for t, state in enumerate(self.forward.run(codes, keep and keep[0])):
            scores[t] = self.forward.out @ state
            if keep:
                ahead.append(state)
        for t, state in enumerate(self.backward.run(codes[::-1], keep and keep[1])):
            scores[len(codes) - 1 - t] += self.backward.out @ state
            if keep:
                back.append(state)
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, ahead, back


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows (B x WINDOW) of all texts, the last of each padded with zeros, and each window's text."""
    counts = [-(-len(t) // WINDOW) for t in texts]
    joined = b"".join(t.lower().ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def train(texts: list[bytes], languages: list[str], steps: int = STEPS, hidden: int = HIDDEN, seed: int = 7) -> Model:
    """Fit the network on texts and their languages (Adam, cross-entropy at every letter)."""
    names = sorted(set(languages))
    windows, owner = _windows(texts)
    target = np.array([names.index(x) for x in languages], dtype=np.int64)[owner]
    by_language = [np.flatnonzero(target == k) for k in range(len(names))]
    by_language = [rows for rows in by_language if len(rows)]
    rng = np.random.default_rng(seed)

    def drawn(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    def layer() -> Layer:
        return Layer(drawn(3 * hidden, 256), drawn(3 * hidden, hidden), drawn(len(names), hidden))

    model = Model(names, layer(), layer())
    if not by_language:
        return model
    weights = [w for x in (model.forward, model.backward) for w in (x.byte, x.again, x.out)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(r, max(1, BATCH // len(by_language))) for r in by_language])
        batch, keep = windows[rows], ([], [])
        error, ahead, back = model.positions(batch, keep)
        error[:, target[rows], np.arange(len(rows))] -= 1
        letters = _LETTER[batch.T]
        error *= (letters / max(1.0, letters.sum()))[:, None, :]
        gradients = []
        for one, kept, states, errors in (
            (model.forward, keep[0], ahead, error),
            (model.backward, keep[1], back, error[::-1]),
        ):
            out = sum(e @ s.T for e, s in zip(errors, states))
            gradients += [*one.gradients(kept, [one.out.T @ e for e in errors]), out]
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, m, s in zip(weights, gradients, mean, square):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def predict(model: Model, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each text; `und` and 0 without letters."""
    texts = [t or b"" for t in texts]
    sums = np.zeros((len(texts), max(1, len(model.languages))))
    known = np.array([bool(model.languages) and has_letter(t) for t in texts], dtype=bool)
    if known.any():
        windows, owner = _windows([t if k else b"" for t, k in zip(texts, known)])
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            part = windows[at : at + WINDOWS_AT_ONCE]
            scores = model.positions(part)[0]
            scores *= _LETTER[part.T][:, None, :]
            np.add.at(sums, owner[at : at + WINDOWS_AT_ONCE], scores.sum(axis=0).T)
    total = sums.sum(axis=1)
    best = sums.argmax(axis=1)
    score = np.where(known, sums[np.arange(len(texts)), best] / np.maximum(total, 1e-30), 0.0)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.minimum(score, 1.0)


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Train on the whole texts of about sample_docs documents of each language of docs (doc_id, text, lang).

    Documents are picked by a hash of their id and text.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("of_lang"))
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) * F.col("of_lang") < F.lit(1_000_000 * sample_docs)
    labelled = labelled.join(F.broadcast(sizes), "lang")  # one row for each language the model can tell
    rows = labelled.where(share).select("doc_id", F.col("text").cast("binary").alias("text"), "lang").collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id or 0, bytes(r.text)))
    return train([bytes(r.text) for r in rows], [r.lang for r in rows])


def language(text: Column, model: Model) -> Column:
    """struct(lang, score) of a text column; null, empty and letterless texts are `und` with score 0."""

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = [], []
            for at in range(0, len(batch), 256):  # bounds what is padded at once
                name, score = predict(model, batch.iloc[at : at + 256].tolist())
                names += name
                scores.append(score)
            yield pd.DataFrame({"lang": names, "score": np.concatenate(scores) if scores else np.zeros(0)})

    return predicted(text.cast("binary"))

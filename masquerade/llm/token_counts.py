"""Token counts of a unigram tokenizer, without building the tokens.

The tokenizer picks the pieces whose scores sum highest. Counting needs no
pieces: an Aho-Corasick automaton lists all vocabulary pieces that end at a
character, and a table carries the best sum and its number of pieces from
character to character. A run of spaces starts a new word, marked as in the
vocabulary, so that words are counted on their own, each distinct one once
per batch. The run stays whole, as some pieces are several spaces.

Ties go as in the tokenizer: a later candidate wins only with a higher sum,
and of the pieces that end at one character the longest comes first.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands for a space and starts each word.
SPACE = "▁"
#: A character outside the vocabulary scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
WORDS_KEPT = 500_000
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their log-probabilities. A character that no piece holds becomes its UTF-8 bytes."""

    scores: dict[str, float]

    @property
    def unknown(self) -> float:
        return min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            found.add_word(piece, (len(piece), score))
        found.make_automaton()
        return found


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Vocabulary of a SentencePiece file, by default piece_bpe_32k.model in TOKENIZER_DIR.

    Merge-ranked files hold ranks in place of probabilities. Their pieces get
    the log-probability that Zipf's law gives to the rank.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    scores = [model.get_score(i) for i in ids]
    ranked = all(s == int(s) for s in scores)
    total = log(sum(1 / (1 - s) for s in scores)) if ranked else 0.0
    return Vocabulary({model.id_to_piece(i): -log(1 - s) - total if ranked else s for i, s in zip(ids, scores)})


class WordCounts(dict):
    """Token counts by word with the spaces before it, computed when first asked for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.automaton, self.unknown = vocabulary.automaton(), vocabulary.unknown

    def __missing__(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self.automaton):
            for last, piece in self.automaton.iter(word):
                ending[last].append(piece)
        best, counts = [0.0], [0]
        for at, char in enumerate(word):
            top = count = None
            single = False
            for length, score in ending[at]:
                start = at + 1 - length
                single |= length == 1
                if top is None or best[start] + score > top:
                    top, count = best[start] + score, counts[start] + 1
            if not single and (top is None or best[at] + self.unknown > top):
                top, count = best[at] + self.unknown, counts[at] + len(char.encode("utf-8", "replace"))
            best.append(top)
            counts.append(count)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = counts[-1]
        return counts[-1]

    def of(self, text: str | None) -> int:
        """Tokens of a whole text; 0 if it is null or empty."""
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        return sum(map(self.__getitem__, _WORD.findall(text if text.startswith(SPACE) else SPACE + text)))


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of a text column; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(vocabulary)
        for batch in batches:
            yield pd.Series([counts.of(t) for t in batch], dtype="int64")

    return counted(text)

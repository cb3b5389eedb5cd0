"""Packing tokenized documents into as few training sequences as possible.

Sequences hold a fixed number of tokens. They are filled by minimum bin
slack: of all pieces left, the combination that fills a sequence best is
taken out, and so on until none is left. A bitset marks the totals that the
lengths at hand can reach.

Only the number of pieces of each length matters for that, so the plan is
made from at most as many counts as a sequence has tokens, however many
documents there are. A combination is repeated for as long as its lengths
last, as it stays the fullest one. The pieces of each length are then
numbered on the cluster, and the plan tells each number its place.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masquerade.llm.store import stored

#: Tokens in a sequence.
LENGTH = 2048
#: Ends each document.
END = 0
#: How the tokenizer splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = "array<struct<piece: int, start: bigint, length: int, ids: binary>>"
_RANKS = 1 << 40


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def cut(ids: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and length of the pieces of a document: all are full but the first one."""
    start, stop = 0, (len(ids) - 1) % length + 1
    for piece in range(-(-len(ids) // length)):
        yield piece, start, stop - start
        start, stop = stop, stop + length


def token_pieces(docs: DataFrame, ranks_file: str | None = None, length: int = LENGTH) -> DataFrame:
    """The documents (text and others) as pieces of at most length tokens: piece, start, length and ids.

    ids holds the piece's token ids, four bytes each, the lowest first. Each
    document ends with the token END, so a null or empty text has that one
    only. Names of special tokens in a text are ordinary text. ranks_file is
    a tiktoken file, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR. The
    text is left out, and columns named like the new ones are replaced.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def pieces(text: str | None) -> list[dict]:
        ids = np.array([*_encoding(ranks).encode_ordinary(text or ""), END], dtype="<u4")
        return [
            {"piece": piece, "start": start, "length": size, "ids": ids[start : start + size].tobytes()}
            for piece, start, size in cut(ids, length)
        ]

    @F.pandas_udf(_PIECES)
    def tokenized(texts: pd.Series) -> pd.Series:
        return texts.map(pieces)

    others = docs.drop("text", "piece", "start", "length", "ids")
    kept = F.struct(*[F.col(f"`{c}`") for c in others.columns], F.lit(0).alias("_")).alias("row")
    return docs.select(kept, F.inline(tokenized("text"))).select("row.*", "piece", "start", "length", "ids").drop("_")


@dataclass(frozen=True)
class Plan:
    """Where pieces go by length and number.

    Entry i serves the pieces of one length from one number on (both in
    keys[i]): `times` of them go side by side into each sequence from
    `sequence` on, starting at `offset`.
    """

    keys: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length.astype(np.int64) * _RANKS + number
        at = np.searchsorted(self.keys, key, side="right") - 1
        sequence, slot = np.divmod(key - self.keys[at], self.times[at])
        return self.sequence[at] + sequence, self.offset[at] + slot * length


def plan(counts: dict[int, int], length: int = LENGTH) -> Plan:
    """Fill sequences by minimum bin slack, given the number of pieces of each length.

    Of equally full combinations, the one with the longest pieces is taken.
    """
    left = dict(sorted(counts.items()))
    lengths, used = list(left), dict.fromkeys(left, 0)
    totals, limits = [1] * (len(lengths) + 1), [0] * len(lengths)  # bit t: the shortest i lengths reach total t
    room, entries, sequences = (1 << length + 1) - 1, [], 0
    stale = 0  # totals and limits hold for the lengths before this one
    while lengths:
        for i in range(stale, len(lengths)):
            reached, step = totals[i], 1
            free = limits[i] = min(left[lengths[i]], length // lengths[i])
            while free:
                step = min(step, free)
                reached |= reached << step * lengths[i] & room
                free, step = free - step, 2 * step
            totals[i + 1] = reached
        total, chosen = totals[len(lengths)].bit_length() - 1, []
        for i in reversed(range(len(lengths))):
            times = min(limits[i], total // lengths[i])
            while not totals[i] >> total - times * lengths[i] & 1:
                times -= 1
            if times:
                chosen.append((i, times))
                total -= times * lengths[i]
            if not total:
                break
        repeats, offset = min(left[lengths[i]] // times for i, times in chosen), 0
        for i, times in chosen:
            size = lengths[i]
            entries.append((size * _RANKS + used[size], sequences, times, offset))
            used[size] += repeats * times
            left[size] -= repeats * times
            offset += size * times
        sequences += repeats
        stale = min(i for i, _ in chosen if left[lengths[i]] < limits[i])
        lengths = [size for size in lengths if left[size]]
    columns = np.array(sorted(entries), dtype=np.int64).reshape(-1, 4).T
    return Plan(*columns, sequences)


def packed(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """pieces (length and others) with sequence_id, counted from 0, and offset, their place in that sequence.

    Sequences are filled from offset 0 without gaps. Pieces have 1 to
    `length` tokens. Repeated rows are packed as often as they occur; columns
    named like the new ones are replaced.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in pieces.drop("sequence_id", "offset").columns])
    # The numbers of the rows are stored with them, so that they stay the same if an executor is lost.
    rows = stored(pieces.select(whole.alias("row"), F.monotonically_increasing_id().alias("id")))
    rows = rows.select("row", "id", F.col("row.length").alias("size"), F.shiftright("id", 33).alias("part"))
    cells = stored(rows.groupBy("size", "part").count())
    counts = cells.groupBy("size").agg(F.sum("count")).collect()  # one row for each length
    places = plan({size: count for size, count in counts}, length)

    @F.pandas_udf("sequence_id bigint, offset int")
    def placed(sizes: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = places.places(sizes.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("size", "part").orderBy("id")) - 1 + F.col("before")
    found = rows.join(cells, ["size", "part"]).select("row", placed("size", number).alias("place"))
    return found.select("row.*", "place.*")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed pieces (with ids) put together: sequence_id, length and ids of each sequence."""
    parts: Column = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").cast("int").alias("length"), joined.alias("ids"))

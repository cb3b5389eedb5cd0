"""Linking people of two registers that show each other only keyed encodings.

An encoding is a Bloom filter: each token of a person (pairs of letters,
digits of a date) sets a few bits that depend on a shared key. Similar
people have similar encodings, but nobody without the key can tell the
tokens. Encodings that share many bits are found by banded min-hashing: a
band is the smallest bits under a few random orders, which two similar
encodings are likely to have in common.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.functions.keys import SecretKey
from masquerade.session import stored

BITS, HASHES = 1024, 10
LEAST_DICE = 0.85
#: With these, pairs at the least similarity are found with probability 0.91, and closer ones nearly always.
BANDS, ORDERS = 90, 12
LINK_PURPOSE = "link"


def name_and_date_tokens(name: Column, date: Column) -> Column:
    """Each two adjacent letters of the lower-case name, and each digit of the date (yyyymmdd) behind its place."""
    letters = F.regexp_replace(F.lower(name), r"[^\p{L}]", "")
    pairs = F.transform(F.sequence(F.lit(1), F.length(letters) - 1), lambda i: F.substring(letters, i, F.lit(2)))
    digits = F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.concat(i.cast("string"), F.substring(F.date_format(date, "yyyyMMdd"), i, F.lit(1))))
    return F.when((F.length(letters) >= 2) & date.isNotNull(), F.array_distinct(F.concat(pairs, digits)))


@lru_cache(maxsize=100_000)
def _bits(subkey: bytes, token: str) -> list[int]:
    drawn = (hmac.new(subkey, f"{i}:{token}".encode(), hashlib.sha256).hexdigest()[:15] for i in range(HASHES))
    return [int(d, 16) % BITS for d in drawn]


def encode(tokens: Column, key: SecretKey | bytes | str) -> Column:
    """Keyed encoding of an array of tokens as 16 numbers of 64 bits; null for null."""
    subkey = SecretKey.coerce(key).subkey(LINK_PURPOSE)

    @F.pandas_udf("array<bigint>")
    def encoded(batch: pd.Series) -> pd.Series:
        def one(tokens: np.ndarray | None) -> np.ndarray | None:
            if tokens is None:
                return None
            filled = np.zeros(BITS, np.uint8)
            filled[[b for token in tokens for b in _bits(subkey, token)]] = 1
            return np.packbits(filled).view(np.int64)

        return batch.map(one)

    return encoded(tokens)


def _bands(encoding: Column) -> Column:
    """Hashes of the bands of an encoding."""

    @F.pandas_udf("array<bigint>")
    def hashed(batch: pd.Series) -> pd.Series:
        random = np.random.default_rng(BANDS)
        orders = np.argsort(random.random((BITS, BANDS * ORDERS)), axis=0).astype(np.uint16)
        factors = random.integers(1, 1 << 62, (BANDS, ORDERS)) | 1

        def one(encoding: np.ndarray) -> np.ndarray:
            first = orders[np.unpackbits(np.asarray(encoding, np.int64).view(np.uint8)) > 0].min(axis=0)
            return ((first.reshape(BANDS, ORDERS) + 1) * factors).sum(axis=1)

        return batch.map(one)

    return hashed(encoding)


def _ones(encoding: Column) -> Column:
    return F.aggregate(encoding, F.lit(0), lambda total, part: total + F.bit_count(part))


def linked(left: DataFrame, right: DataFrame, least_dice: float = LEAST_DICE) -> DataFrame:
    """(left_id, right_id, dice) of the encodings (id, encoding) that are similar enough.

    dice is twice the number of common bits over the bits of both. Equal
    encodings are compared once. Null and empty encodings have no links.
    """

    def distinct(side: DataFrame) -> DataFrame:
        found = side.where(_ones(F.col("encoding")) > 0).select("encoding").distinct()
        return stored(found.select(F.monotonically_increasing_id().alias("code"), "encoding"))

    def banded(side: DataFrame) -> DataFrame:
        return side.select("code", F.posexplode(_bands(F.col("encoding"))).alias("band", "hash"))

    # Spark takes encodings and their bands to be far smaller than they are, and would send a whole register to every task.
    a, b = distinct(left), distinct(right)
    pairs = banded(a).withColumnRenamed("code", "a").join(banded(b).withColumnRenamed("code", "b").hint("merge"), ["band", "hash"])
    pairs = pairs.select("a", "b").distinct()
    pairs = pairs.join(a.toDF("a", "left_encoding").hint("merge"), "a").join(b.toDF("b", "right_encoding").hint("merge"), "b")
    common = _ones(F.zip_with("left_encoding", "right_encoding", lambda x, y: x.bitwiseAND(y)))
    dice = 2 * common / (_ones(F.col("left_encoding")) + _ones(F.col("right_encoding")))
    pairs = pairs.withColumn("dice", dice).where(F.col("dice") >= least_dice)
    people = (side.toDF(f"{name}_id", f"{name}_encoding") for side, name in ((left.select("id", "encoding"), "left"), (right.select("id", "encoding"), "right")))
    for side, column in zip(people, ("left_encoding", "right_encoding")):
        pairs = pairs.join(side.hint("merge"), column)
    return pairs.select("left_id", "right_id", "dice")

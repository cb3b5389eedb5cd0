"""SimHash near-duplicates: fingerprints, links by ball hashing, and groups.

A document's fingerprint takes, bit by bit, the majority over the hashes of
its word shingles. Two fingerprints link when they differ in at most
`max_bits` bits, and linked documents form groups.

Links are found by meeting in the middle. Emitting every variant within
half of three bits needs two flips on one side, which is over two thousand
variants each. Blanking one of three blocks of the fingerprint first takes at
least one differing bit away, so that one flip on either side is enough:
131 variants of over 40 bits. Every pair is kept at one agreed variant only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.llm.components import connected_components
from masquerade.llm.store import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 3
HASH_SEED = 42


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # a very long text never unpacks at once
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column of a text column."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return fingerprints(text.cast("binary"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _lowest_bit(value: Column) -> Column:
    negated = F.coalesce(F.try_add(F.bitwise_not(value), F.lit(1)), F.lit(_signed(1 << 63)))
    return value.bitwiseAND(negated)


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct values of column fingerprint that differ in 1 to max_bits bits.

    max_bits is at most 3: one bit lies in the blanked block, one is flipped
    on either side.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    edges = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    keep = [_signed(~block & ((1 << 64) - 1)) for block in blocks]
    steps = [
        F.struct(F.lit(keep[k]).alias("keep"), F.lit(_signed(flip)).alias("flip"))
        for k, block in enumerate(blocks)
        for flip in [0, *(1 << i for i in range(64) if not block >> i & 1)]
    ]
    # Each small fingerprint becomes 131 rows, so tasks sized by their input would be few and long.
    # Spark would drop a shuffle by the fingerprint itself, as distinct rows are often dealt by it already.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = distinct.repartition(tasks, F.xxhash64("fingerprint")).select("fingerprint", F.explode(F.array(*steps)).alias("step")).select(
        "fingerprint",
        F.col("step.keep").alias("keep"),
        F.col("fingerprint").bitwiseAND(F.col("step.keep")).bitwiseXOR(F.col("step.flip")).alias("variant"),
    )
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    differing = a.bitwiseXOR(b)
    lowest = _lowest_bit(differing)
    blanked = reduce(
        lambda rest, k: F.when(lowest.bitwiseAND(F.lit(keep[k])) == 0, F.lit(keep[k])).otherwise(rest),
        range(BLOCKS - 1),
        F.lit(keep[-1]),
    )
    # Before the variants are made Spark takes them to be as few as the fingerprints, and would send them to every task.
    agreed = a.bitwiseAND(F.col("a.keep")).bitwiseXOR(_lowest_bit(differing.bitwiseAND(F.col("a.keep"))))
    return (
        variants.alias("a")
        .join(
            variants.alias("b").hint("merge"),
            (F.col("a.variant") == F.col("b.variant"))
            & (F.col("a.keep") == F.col("b.keep"))
            & (a < b)
            & (F.bit_count(differing) <= max_bits)
            & (F.col("a.keep") == blanked)
            & (F.col("a.variant") == agreed),
        )
        .select(a.alias("a"), b.alias("b"))
    )


def _rooted(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """(fingerprint, first, root) for each fingerprint: an aggregate of its rows, and the same root within a group."""
    classes = prints.groupBy("fingerprint").agg(first.alias("first"))
    roots = connected_components(linked_fingerprints(classes.select("fingerprint"), max_bits))
    return classes.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of docs (doc_id, text).

    component_id is the smallest doc_id that links reach, the row's own
    included. Texts are lower-cased in A-Z only and split at ASCII white
    space. A text with fewer words than a shingle is one shingle; null, empty
    and blank texts have fingerprint 0 and link like any other. Repeated
    rows stay. Other columns are not read.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    rooted = _rooted(prints, F.min("doc_id"), max_bits)
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = rooted.join(groups.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(ids.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """docs with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id come last. Among rows that share a doc_id, a hash of
    the row decides, so that each is judged by its own text.
    """
    hashed = [c for c, kind in docs.dtypes if "map<" not in kind]
    # The hash of a doc_id is never null and differs for different ones.
    keys = {"_id_hash": F.xxhash64("doc_id"), "_row_hash": F.xxhash64(F.isnull("text"), "text", *hashed)}
    rows = docs.withColumns(keys)
    prints = stored(rows.select("doc_id", *keys, fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *keys))
    kept = _rooted(prints, first, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    return rows.dropDuplicates([*keys]).join(kept.select(*keys).hint("merge"), [*keys], "left_semi").select(docs.columns)

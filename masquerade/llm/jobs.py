"""The operators applied to whole tables under a folder.

Each job takes the session and the folder of the Parquet tables and returns
a frame; documents has doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masquerade.llm import (
    credentials,
    decontamination,
    language,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    ranked_search,
    sharding,
    token_counts,
    toxicity,
    whitening,
)
from masquerade.llm.store import stored
from masquerade.sources.tables import read_table


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    held_out marks the quarter, by a checksum of doc_id, that training leaves
    out so that accuracy can be measured on it.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities of the toxicity categories for every document, and whether it counts as toxic."""
    docs = read_table(spark, base_dir, "documents")
    chain = toxicity.fit(docs, read_table(spark, base_dir, "labels"))
    found = docs.select("doc_id", toxicity.toxicity(F.col("text"), chain).alias("p"))
    flag = F.col("p.toxic") >= toxicity.THRESHOLD
    return found.select("doc_id", flag.alias("toxic"), F.col("p.toxic").alias("score"), "p.insult", "p.severe")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2 and 1 takes from each document."""
    docs = read_table(spark, base_dir, "documents")
    rows = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.with_copies(rows, F.col("size")).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the strong spans, and all spans."""
    found = credentials.credentials(read_table(spark, base_dir, "documents"))

    def of(kinds: tuple[str, ...]) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of((k,))).cast("long").alias(f"n_{k}") for k in credentials.BASE_KINDS]
    digest = F.sha2(credentials.span_text(of(credentials.BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, credentials.span_text(F.col("found")).alias("spans"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances from the language's references and verdict for every document."""
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    judged = quality_rules.judged(read_table(spark, base_dir, "documents"))
    return judged.select("doc_id", *columns, "class_distance", "word_distance")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their alignment score and place in words."""
    docs, items = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contaminated(docs, items)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; shards differ by one document at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.with_shards(rows, [F.col("doc_id"), F.col("text_crc32")])
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is good, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    model = quality_model.fit(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", quality_model.quality(docs, model).alias("score"))
    return scored.withColumn("kept", F.col("score") >= quality_model.THRESHOLD)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    vocabulary = token_counts.load_vocabulary()
    counted = token_counts.token_count(F.col("text"), vocabulary)
    return read_table(spark, base_dir, "documents").select("doc_id", counted.alias("n_tokens"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2,048 tokens, and a checksum of their tokens."""
    pieces = packing.token_pieces(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    pieces = pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    places = (F.col("sequence_id"), F.col("offset").cast("long").alias("offset"))
    return packing.packed(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", *places)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", whitening.whole(F.col("embedding")).alias("x"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    found = whitening.whitened(vectors).select("vec_id", "n", "deviation", "identity_error", parts)
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation AS BIGINT)").alias("deviation"),
        "part.whitened",
        "part.explained",
        "identity_error",
    )


def documents_for_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    docs, items = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    return ranked_search.ranked(docs, items)

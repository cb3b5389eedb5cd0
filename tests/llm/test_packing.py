import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from masquerade.llm import jobs, packing


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_each_sequence_is_as_full_as_the_pieces_left_allow(counts):
    plan = packing.plan(counts, 30)
    held = defaultdict(list)
    for size, count in counts.items():
        for sequence, offset in zip(*plan.places(np.full(count, size), np.arange(count))):
            held[int(sequence)].append((int(offset), size))
    assert set(held) == set(range(plan.sequences))
    left = Counter(counts)
    for sequence in range(plan.sequences):
        parts = sorted(held[sequence])
        assert [offset for offset, _ in parts] == [sum(s for _, s in parts[:i]) for i in range(len(parts))]
        reach = {0}
        for size in left.elements():
            reach |= {r + size for r in reach if r + size <= 30}
        assert sum(s for _, s in parts) == max(reach)
        left.subtract(s for _, s in parts)
    assert not any(left.values())


def test_documents_are_packed_whole_with_the_tokenizer_ids(spark, odd_dir):
    texts = [(-1, None, 1), (-2, "", 2), (-3, "wordless" * 9000 + " end", 3), (-3, "a <|endoftext|> b", 3), (None, "x", None), (None, "x", None)]
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text", F.lit(0).alias("row"))
    docs = docs.union(spark.createDataFrame(texts, "doc_id long, text string, row int"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found = packing.packed(packing.token_pieces(docs.withColumn("offset", F.lit("clash"))))
    assert found.columns == ["doc_id", "row", "piece", "start", "length", "ids", "sequence_id", "offset"]
    expected = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 2048 + 1
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        expected.update((r.doc_id, i, a, np.array(ids[a:b], "<u4").tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    rows = found.collect()
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in rows) == expected
    joined = {r.sequence_id: (r.length, bytes(r.ids)) for r in packing.sequences(spark.createDataFrame(rows, found.schema)).collect()}
    for r in rows:
        assert joined[r.sequence_id][1][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert sum(length for length, _ in joined.values()) == sum(r.length for r in rows)
    assert len(joined) <= 1.01 * sum(r.length for r in rows) / 2048 + 1


def test_packed_documents_carry_a_checksum_and_may_be_none(spark, data_dir):
    row = jobs.packed_documents(spark, data_dir).orderBy("doc_id", "piece").first()
    text = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).where(F.col("doc_id") == row.doc_id).first().text
    piece = packing.token_pieces(spark.createDataFrame([(text,)], "text string")).orderBy("piece").first()
    assert row.ids_crc32 == zlib.crc32(piece.ids)
    assert packing.packed(spark.createDataFrame([], "length int")).count() == 0

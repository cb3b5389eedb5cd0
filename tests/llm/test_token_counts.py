import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from masquerade.llm.token_counts import Vocabulary, WordCounts, load_vocabulary, token_count


def reference(vocabulary: Vocabulary) -> Tokenizer:
    pieces = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *vocabulary.scores.items()]
    # The library's unknown score follows the lowest score of all pieces.
    low = min(vocabulary.scores.values())
    pieces = [(p, low if i < 257 else s) for i, (p, s) in enumerate(pieces)]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


# Equal scores and nested pieces, so that ties are common.
TIES = Vocabulary({"▁": -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "aba": -3.0, "▁a": -3.0, "é": -1.5, "bab": -2.5})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é\n漢", max_size=30))
def test_counts_equal_the_tokenizer_with_ties_and_unknown_characters(text):
    assert WordCounts(TIES).of(text) == len(reference(TIES).encode(text, add_special_tokens=False).ids)


def test_runs_of_spaces_are_matched_whole():
    spaced = Vocabulary({**TIES.scores, "▁▁": -2.5, "▁▁▁▁": -3.0})
    tokenizer = reference(spaced)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    for text in ("a" + " " * 8 + "b", " " * 5 + "ab  a\n    b ", "a   "):
        assert WordCounts(spaced).of(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert WordCounts(spaced).of("a" + " " * 8 + "b") == 4


def test_counts_equal_the_tokenizer_on_documents(spark, data_dir):
    vocabulary = load_vocabulary()
    tokenizer = reference(vocabulary)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    rows = docs.select("text", token_count(F.col("text"), vocabulary).alias("n")).collect()
    encoded = tokenizer.encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    assert [r.n for r in rows] == [len(e.ids) for e in encoded]


def test_null_empty_and_long_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "ab" * 50_000)], "i int, text string")
    found = {r.i: r.n for r in rows.select("i", token_count(F.col("text"), TIES).alias("n")).collect()}
    assert found[1] == found[2] == 0
    assert found[3] == 1
    assert found[4] == len(reference(TIES).encode("ab" * 50_000, add_special_tokens=False).ids)
    assert WordCounts(Vocabulary({})).of("é b") == 3 + 2 + 3 + 1

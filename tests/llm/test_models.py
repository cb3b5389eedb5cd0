"""Language, toxicity and quality models: held-out accuracy, gradients and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from masquerade.llm import jobs, language, quality_model, toxicity

ODD = "doc_id long, text string, lang string, source string, n_chars long, score string"
ODD_ROWS = [(None, None, None, None, None, "x"), (1, "", None, None, None, None), (2, " \n", "en", "s", -5, None), (2, "é" * 40_000, "fr", "s", 40_000, "y"), (3, "7 % 7", "en", "s", 5, None)]


@pytest.fixture(scope="module")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_network_gradients_equal_differences():
    rng = np.random.default_rng(2)
    layer = language.Layer(*(rng.normal(0, 0.2, s) for s in ((9, 256), (9, 3), (2, 3))))
    codes = rng.integers(97, 101, (5, 4))
    toward = [rng.normal(size=(3, 4)) for _ in codes]

    def loss():
        return sum((g * s).sum() for g, s in zip(toward, layer.run(codes)))

    keep = []
    list(layer.run(codes, keep))
    for weights, gradient in zip((layer.byte, layer.again), layer.gradients(keep, toward)):
        for at in [(0, 1), (4, 2), (8, 0)] if weights is layer.again else [(1, 97), (4, 98), (7, 99)]:
            kept = weights[at]
            sides = []
            for step in (1e-3, -1e-3):
                weights[at] = kept + step
                sides.append(loss())
            weights[at] = kept
            assert gradient[at] == pytest.approx((sides[0] - sides[1]) / 2e-3, rel=0.05, abs=1e-3)


def test_languages_of_documents_that_training_left_out(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "lang")
    found = jobs.document_languages(spark, data_dir).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_languages_of_odd_texts_and_without_training_rows(spark):
    docs = spark.createDataFrame(ODD_ROWS, ODD)
    model = language.train([b"the cat and the dog", "été chez léa".encode()], ["en", "fr"], steps=30)
    found = docs.select("text", language.language(F.col("text"), model).alias("p")).collect()
    assert [r.p.lang == "und" for r in found] == [not any(c.isalpha() for c in r.text or "") for r in found]
    empty = docs.where(F.lit(False))
    assert docs.select(language.language(F.col("text"), language.fit(empty)).alias("p")).where("p.lang != 'und'").count() == 0


def test_toxicity_on_documents_that_training_left_out(spark, larger_dir):
    docs, labels = (spark.read.parquet(os.path.join(larger_dir, f"{n}.parquet")) for n in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    chain = toxicity.fit(docs.where(~held), labels.where(~held))
    assert list(chain.models) == ["insult", "severe", "toxic"]
    # Later links see the logits of earlier ones.
    assert len(chain.models["toxic"].weights) == len(chain.words) + 2
    seen = docs.where(held).join(labels, "doc_id").select("toxic", (toxicity.toxicity(F.col("text"), chain)["toxic"] >= 0.5).alias("hit"))
    counts = {(r.toxic, r.hit): r["count"] for r in seen.groupBy("toxic", "hit").count().collect()}
    assert counts[1, True] > 0.85 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.005 * counts[0, False]


def test_toxicity_categories_occur_in_all_languages_whatever_the_order_of_rows(spark, larger_dir):
    docs, labels = (spark.read.parquet(os.path.join(larger_dir, f"{n}.parquet")) for n in ("documents", "labels"))
    chain = toxicity.fit(docs, labels)
    mixed = toxicity.fit(docs.orderBy(F.rand(3)), labels.repartition(5).orderBy(F.rand(4)))
    assert mixed.words == chain.words and all(np.allclose(mixed.models[n].weights, m.weights) for n, m in chain.models.items())
    found = docs.join(labels.where("toxic = 1"), "doc_id").select("lang", toxicity.toxicity(F.col("text"), chain).alias("p"))
    by_lang = found.groupBy("lang").agg(*[F.sum((F.col(f"p.{n}") >= 0.5).cast("int")).alias(n) for n in ("insult", "severe")])
    found = {r.lang: (r.insult, r.severe) for r in by_lang.collect()}
    assert all(insult and severe for insult, severe in (found[lang] for lang in ("de", "en", "es", "fr")))


def test_quality_sample_takes_one_row_of_each_id(spark):
    rows = [(i % 3, f"text {i % 7}", "en", "s", 6, "clash") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    seen = []
    train = quality_model.train
    quality_model.train = lambda *parts: seen.append([len(p) for p in parts]) or train(*parts)
    try:
        assert quality_model.without_low_quality(docs, labels).columns == docs.columns
    finally:
        quality_model.train = train
    assert len(seen) == 1 and max(seen[0]) <= 5


def test_views_pass_on_labels_like_a_plain_version():
    rng = np.random.default_rng(5)
    truth = rng.integers(0, 2, 400)
    views = [truth[:, None] * 4 + rng.normal(size=(400, 2)) for _ in "ab"]
    labels = np.where(np.arange(400) < 40, truth, np.nan)
    told = [dict(enumerate(labels[:40])) for _ in "ab"]
    for step in range(quality_model.ROUNDS + 1):
        fitted = [quality_model.fit_linear(v[sorted(t)], np.array([t[i] for i in sorted(t)])) for v, t in zip(views, told)]
        for k in range(2) if step < quality_model.ROUNDS else ():
            for i, p in enumerate(fitted[k].probability(views[k])):
                if i not in told[1 - k] and max(p, 1 - p) >= quality_model.SURE:
                    told[1 - k][i] = float(p >= 0.5)
    for model, plain in zip(quality_model.cotrain(views, labels), fitted):
        assert np.allclose(model.weights, plain.weights)


def test_quality_on_documents_that_training_left_out(spark, larger_dir):
    docs, labels = (spark.read.parquet(os.path.join(larger_dir, f"{n}.parquet")) for n in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    model = quality_model.fit(docs, labels.where(~held))
    rows = docs.join(labels.where(held), "doc_id")
    seen = rows.select("quality", (quality_model.quality(rows, model) >= 0.5).alias("kept"))
    counts = {(r.quality, r.kept): r["count"] for r in seen.groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.005 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.05 * counts[0, False]


def test_classifiers_take_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD_ROWS, ODD)
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 0, 1), (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.where(F.lit(False))):
        chain = toxicity.fit(docs, some)
        assert docs.select(toxicity.toxicity(F.col("text"), chain).alias("p")).where("p.toxic between 0 and 1").count() == 5
        model = quality_model.fit(docs, some)
        assert docs.where(quality_model.quality(docs, model).between(0, 1)).count() == 5
        assert quality_model.without_low_quality(docs, some).columns == docs.columns
        assert quality_model.without_low_quality(docs.where(F.lit(False)), some).count() == 0

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import language, quality
from roadpulse.llm.sampling import held_out


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality.learn(docs, labels, 1500)
    rows = (docs.where(held_out(F.col("doc_id"))).join(labels, "doc_id")
            .select("quality", quality.score(F.col("text"), model).alias("score")).collect())
    right = {k: np.mean([(r.score >= quality.THRESHOLD) == k for r in rows if r.quality == k]) for k in (0, 1)}
    assert right[0] > 0.9 and right[1] > 0.97


def test_attention_finds_the_telling_passage():
    clean, junk = b"plain words stand here. " * 200, b"@@@@ #### " * 100
    texts = [clean, clean + junk, clean * 2, junk + clean] * 10
    model = quality.fit(texts, np.array([1, 0, 1, 0] * 10, np.float32))
    assert np.round(model.score([clean, clean + junk, junk + clean])).tolist() == [1, 0, 0]


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a b", "x"), (3, "a b", "x"), (None, "é" * 100000, "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, None), (9, 1)], "doc_id long, quality int")
    scores = docs.select(quality.score(F.col("text"), quality.learn(docs, labels)).alias("s")).collect()
    assert len(scores) == 5 and all(0 <= r.s <= 1 for r in scores) and scores[0] == scores[1]
    assert quality.keep_good(docs, labels.limit(0)).columns == docs.columns
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    found = docs.where(held_out(F.col("doc_id"))).select("lang", language.predict(F.col("text"), language.learn(docs, 200)).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in found]) > 0.98


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([("the cat", "en"), ("le chat", "fr"), (None, "fr"), ("", None), ("12 !?", "en"), ("é" * 100000, None)] * 3)], "doc_id long, text string, lang string")
    for model in (language.learn(docs), language.learn(docs.limit(0))):
        rows = docs.select("text", language.predict(F.col("text"), model).alias("p")).collect()
        assert all(0 <= r.p.score <= 1 for r in rows) and all(r.p.lang == "und" for r in rows if not r.text or "1" in r.text)


def test_long_texts_are_encoded_in_blocks_without_a_difference():
    text = bytes(np.random.default_rng(2).integers(32, 120, 3 * quality.BLOCK_BYTES + 5, np.uint8))
    blocks = list(quality.encode_passages(text))
    assert [len(b) for b in blocks] == [64, 64, 64, 1]
    assert np.array_equal(np.concatenate(blocks), quality.encode_block(text, b""))

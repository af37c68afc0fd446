"""Language prediction: held-out accuracy, and odd texts."""

import os

from pyspark.sql import functions as F

from gridcast.llm.language_id import UNKNOWN, predict_language


def test_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    learn = F.col("doc_id") % 3 != 0
    got = predict_language(documents, learn).join(documents.where(~learn), "doc_id").where(
        "lang IS NOT NULL AND n_chars > 40").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert got > 0.95


def test_odd_texts(spark):
    english, greek = "the cat sat on the mat with the other cats", "η γάτα κάθισε πάνω στο χαλί με τις άλλες γάτες"
    rows = [(1, english, "en"), (2, greek, "el"), (3, None, "en"), (4, "", "el"), (5, "12 + 34 = 46!", "en"),
            (6, (english + "\n") * 20_000, None), (7, "άλλες γάτες", None), (7, "άλλες γάτες", None),
            (None, "the other cat", None), (8, "THE OTHER CAT", None), (9, "퟿漢", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string") \
        .withColumn("score", F.lit("a column of the documents")).repartition(3)
    got = [tuple(r) for r in predict_language(documents, F.lit(True)).collect()]
    found = {(doc, lang) for doc, lang, _ in got}
    assert len(got) == len(rows) and all(0 <= score <= 1 for *_, score in got)
    assert {(1, "en"), (2, "el"), (6, "en"), (7, "el"), (None, "en"), (8, "en")} <= found
    assert {(3, UNKNOWN), (4, UNKNOWN), (5, UNKNOWN)} <= found


def test_nothing_learned(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert [tuple(r) for r in predict_language(documents, F.lit(True)).collect()] == [(1, UNKNOWN, 0.0)]
    assert predict_language(documents.limit(0), F.lit(True)).count() == 0

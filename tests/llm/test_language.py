"""Languages of held-out documents are recognised, and texts in none of them are rejected."""

import os

from pyspark.sql import functions as F

from larder.llm.language import document_languages, held_out_languages, identify_languages

SCHEMA = "doc_id long, text string, lang string, score double, row int"


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, tables).where("held_out")
    labels = spark.read.parquet(f"{tables}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right, kept = found.join(labels, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.avg((~F.col("rejected")).cast("double"))
    ).first()
    assert right > 0.97 and kept > 0.99


def test_odd_rows(spark):
    rows = [(i, "the house and the garden of the king", "en", 0.5, 1) for i in range(30)]
    rows += [(100 + i, "das haus und der garten des königs", "de", 0.5, 1) for i in range(30)]
    rows += [(200, None, "en", None, None), (201, "12 + 3 = 15!", "en", 0.5, 1), (202, "", None, 0.5, 1)]
    rows += [(203, "der Garten", None, 0.5, 1), (204, "the king " * 50_000, "de", 0.5, 1), (None, "garden", None, 0.5, 1)]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA)
    out = identify_languages(docs, F.col("doc_id") < 200)
    assert out.select("row.*").columns == docs.columns and out.count() == len(rows) + 1
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in out.select("row.doc_id", "lang_pred", "rejected").collect()}
    assert found[0] == ("en", False) and found[100] == ("de", False)
    assert [found[i] for i in (200, 201, 202)] == [("und", True)] * 3
    assert found[203] == ("de", False) and found[204] == ("en", False) and found[None] == ("en", False)


# Made up for the test: texts in languages that are not among the labels, and program code.
FOREIGN = [
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan, heille on annettu järki ja omatunto.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах, они наделены разумом и совестью.",
    "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar, akıl ve vicdana sahiptirler.",
    "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。",
    "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền lợi.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
    "for (int i = 0; i < n; ++i) { buf[i] = (char) (x >> 8 & 0xff); if (!buf[i]) return NULL; } free(ptr); #include <stdio.h>",
]


def test_texts_in_unknown_languages_are_rejected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    foreign = spark.createDataFrame([(10**9 + i, text) for i, text in enumerate(FOREIGN)], "doc_id long, text string")
    found = identify_languages(docs.unionByName(foreign, allowMissingColumns=True), ~held_out_languages())
    rejected = found.where(F.col("row.doc_id") >= 10**9).where("rejected").count()
    assert rejected >= len(FOREIGN) - 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, 0.0, 1)], SCHEMA)
    assert [r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()] == ["und"]
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0

"""Each stage removes what it is for and nothing else, whatever the rows and columns look like."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Columns beyond the usual ones carry names that the stages use themselves, or that need quoting.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, row string, id int, content long, "
    "`group` int, kept string, `two words` string, `a.b` string"
)
ITEM = "seven quiet gardeners counted every yellow tulip before the evening rain began"
WORDS = {
    "en": "the of and to in is that it was for on are with as his they at be this have from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
}
SHARED = "Subscribe to our weekly letter today"


def row(doc_id, text, lang=None):
    return doc_id, text, lang, "s", None if text is None else len(text), "r", 1, 2, None, "k", "x y", "z"


def prose(seed, lang):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=60))


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="larder-corpus-")
    items = [("i1", ITEM), ("i2", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [row(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [row(100 + i, f"{prose(100 + i, 'en')}\n{SHARED}", "en") for i in range(4)]
    rows += [row(200 + i, prose(200, "de"), "de") for i in (0, 0, 1, 2)]
    rows += [row(300, f"{prose(300, 'en')} {ITEM} {prose(301, 'en')}", "en"), row(400, "12 !! 34", "en"), row(401, None, "de")]
    rows += [row(None, prose(500, "en"), None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_remove_what_they_are_for(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(found):
        return sorted((r.doc_id for r in found.select("doc_id").collect()), key=str)

    known = stages["language"](spark, docs, tables)
    assert ids(known) == ids(docs.where("doc_id is null or doc_id < 400"))
    cleaned = stages["line_dedup"](spark, docs, tables)
    assert ids(cleaned) == ids(docs)
    assert ids(cleaned.where(F.col("text").contains(SHARED))) == [103]
    assert cleaned.where("n_chars != length(text)").isEmpty()
    single = stages["near_dedup"](spark, docs, tables)
    assert ids(single) == ids(docs.where("doc_id is null or doc_id not in (201, 202)").dropDuplicates(["doc_id"]))
    clean = stages["decontamination"](spark, docs, tables)
    assert ids(clean) == ids(docs.where("doc_id is null or doc_id != 300"))
    for found in (known, cleaned, single, clean):
        assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in docs.schema]


def test_whole_pipeline_packs_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    # Twenty documents of each language, four with a shared line, and the one without an id. Of the three
    # copies, the last keeps its only line, and one stands for those that lost it.
    assert pieces.select("doc_id").distinct().count() == 47
    assert pieces.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens")).where("not `(sum(length) = max(doc_tokens))`").isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_take_an_empty_table_and_a_very_long_text(spark, tables, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert stage(spark, docs.limit(0), tables).isEmpty()
    texts = docs.where("lang = 'en' and doc_id < 40").unionByName(spark.createDataFrame([row(900, "of the long " * 200_000, "en")], SCHEMA))
    assert not stage(spark, texts, tables).where("doc_id = 900").isEmpty()

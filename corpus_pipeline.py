"""Preparing a table of documents for language-model training, stage by stage.

Documents in no known language go, lines shared by many documents are cut, one document of each group
of near-duplicates stays, documents holding benchmark passages go, and the rest is packed into windows of
tokens. Every stage reads the table that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import find_passages
from larder.llm.language import held_out_languages, identify_languages
from larder.llm.lines import drop_shared_lines
from larder.llm.packing import default_tokenizer, pack_documents
from larder.llm.simhash import simhash_groups
from larder.sources.store import materialize
from larder.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    return identify_languages(docs, ~held_out_languages()).where(~F.col("rejected")).select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents share, and bring the text length up to date."""
    cleaned = drop_shared_lines(docs)
    changed = {"text": F.when(F.col("row.text").isNotNull(), F.col("kept"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))
    return cleaned.select(*(changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: a row with the group's smallest doc_id."""
    groups = simhash_groups(docs)
    own = groups.where(F.col("id").eqNullSafe(F.col("component_id")))
    chosen = own.groupBy("group").agg(F.min(F.struct("id", "content")).alias("first")).select("first.*")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_content"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("row_content") == F.col("content"))
    # Repeated rows share id and content, and one of them is enough.
    return rows.join(chosen, same).dropDuplicates(["id", "content"]).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which no benchmark passage stands."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = find_passages(rows, read_table(spark, sf_dir, "benchmark"), id_col="row")
    return found.where(F.size("span_starts") == 0).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("line_dedup", without_shared_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; return the packed windows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

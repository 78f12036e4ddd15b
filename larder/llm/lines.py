"""Removing lines that many documents share, such as menus, notices and disclaimers.

Lines are normalised and hashed, the distinct documents of each hash are counted, and lines held by
too many documents are dropped everywhere but in one. Only hashes are shuffled for the counting; the
texts move once, to meet the hashes they lose. A line shared by a third of all documents is harmless:
distinct (hash, document) pairs are spread by both, then counted with partial sums.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import utf8
from larder.sources.store import materialize
from larder.sources.tables import read_table

_EDGE = b" \t\n\x0b\x0c\r"


def _line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer white space and in lower case (A-Z); None if it is short."""
    key = line.strip(_EDGE)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key.lower())


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the largest ``id_col`` holding them.

    Lines end at a line feed. Two lines are the same if they are equal after stripping ASCII white
    space from both ends and lower-casing A-Z; those under ``min_chars`` code points always stay. The
    lines that stay are joined in their order.

    Returns every row of ``docs`` with all its columns in the struct ``row``, and beside it ``kept``
    (the remaining text), ``n_lines`` (before dropping) and ``n_dropped``. A null or empty text is one
    empty line. Rows that repeat an id are one document for the counting, and each gets its own
    result. Rows without an id aren't counted as documents, and lose shared lines like all others.
    """

    def hashes(batches):
        for batch in batches:
            found = [{_line_hash(x, min_chars) for x in text.split(b"\n")} - {None} for text in utf8(batch.column(1))]
            keys = pa.array([list(x) for x in found], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), keys], names=["id", "keys"])

    id_type = docs.schema[id_col].dataType.simpleString()
    held = (
        docs.select(id_col, text_col)
        .mapInArrow(hashes, f"id {id_type}, keys array<binary>")
        .select("id", F.explode("keys").alias("key"))
    )
    shared = (
        held.groupBy("key")
        .agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    # Read back as a table, its join with the lines can split a line that very many documents hold.
    shared = materialize(shared, "shared-lines")
    lost = (
        held.join(shared, "key")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("lost_id"))
        .agg(F.collect_set("key").alias("lost"))
    )

    @F.arrow_udf("struct<kept: string, n_lines: bigint, n_dropped: bigint>")
    def without(texts: pa.Array, lost: pa.Array) -> pa.Array:
        kept, before, dropped = [], [], []
        for text, keys in zip(utf8(texts), lost.to_pylist()):
            lines = text.split(b"\n")
            rest = lines
            if keys:
                keys = set(keys)
                rest = [x for x in lines if _line_hash(x, min_chars) not in keys]
            kept.append(b"\n".join(rest))
            before.append(len(lines))
            dropped.append(len(lines) - len(rest))
        arrays = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
        return pa.StructArray.from_arrays(arrays, names=["kept", "n_lines", "n_dropped"])

    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(lost, F.col(f"row.`{id_col}`").eqNullSafe(F.col("lost_id")), "left")
    return joined.select("row", without(F.col(f"row.`{text_col}`"), "lost").alias("result")).select("row", "result.*")


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, dropped lines and a checksum of the remaining text, for every document."""
    cleaned = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))

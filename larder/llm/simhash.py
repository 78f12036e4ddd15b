"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Copies have equal fingerprints, so the search runs on distinct fingerprints only. Each is cut into
so few segments that two fingerprints within the allowed distance differ by at most one bit in one of
them. For every segment, a fingerprint is filed under the segment itself and under its variants with
one bit deleted. Fingerprints that meet under a key are compared in full.

Within a key only links that join groups not yet joined are passed on, so a cluster of n fingerprints
gives fewer than n links per key, never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import utf8
from larder.operators.graph import connected_components
from larder.sources.store import materialize
from larder.sources.tables import read_table

_BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[shingle - 1 :] or [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends)])
    count = len(hashes) // 8
    # Sum the bits of up to 255 hashes at a time in bytes, which is far quicker than in wide integers.
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(count, _BITS)
    ones = np.add.reduceat(bits, np.arange(0, count, 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``content`` (a hash of the text) and ``fingerprint`` of every row."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def prints(batches):
        for batch in batches:
            found = [fingerprint(text, shingle) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64()), batch.column(2)], names=["id", "fingerprint", "content"]
            )

    keyed = docs.select(id_col, text_col, F.xxhash64(text_col).alias("content"))
    return keyed.mapInArrow(prints, f"id {id_type}, fingerprint long, content long")


def _variants(prints: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each segment, whole and with one bit deleted, and the fingerprint filed under each."""
    edges = [_BITS * i // segments for i in range(segments + 1)]
    keys = []
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        part = (prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        for deleted in range(high - low + 1):
            mask = 0 if deleted == high - low else 1 << deleted
            tag = np.uint64((number * (_BITS + 1) + deleted) * 0x9E3779B97F4A7C15 % 2**64)
            # An odd factor and an offset per kind of key keep different segments and deletions apart.
            mixed = (part & np.uint64(~mask & (2**_BITS - 1))) * np.uint64(0xD6E8FEB86659FD93) + tag
            keys.append(mixed ^ (mixed >> np.uint64(32)))
    return np.concatenate(keys), np.tile(prints, len(keys))


def _forest(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a key reachable within ``max_distance``: at most n - 1."""
    links, left = [], np.unique(prints)
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = np.bitwise_count(left ^ front[0]) <= max_distance
            links += [(int(front[0]), int(x)) for x in left[near]]
            front, left = np.concatenate((front[1:], left[near])), left[~near]
    return links


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct ``fingerprint`` values within ``max_distance`` bits."""
    segments = max_distance // 2 + 1

    def file(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for i in range(0, len(prints), 2000):
                keys, values = _variants(prints[i : i + 2000], segments)
                arrays = [pa.array(keys.view(np.int64)), pa.array(values.view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, names=["key", "fingerprint"])

    def link(batches):
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((held_keys, batch.column(0).to_numpy()))
            prints = np.concatenate((held, batch.column(1).to_numpy().view(np.uint64)))
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield _links_of_runs(keys[:last], prints[:last], max_distance)
            held_keys, held = keys[last:], prints[last:]  # the last key may go on in the next batch
        yield _links_of_runs(held_keys, held, max_distance)

    filed = distinct.select("fingerprint").mapInArrow(file, "key long, fingerprint long")
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def _links_of_runs(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.empty(0, np.int64)
    ends = np.append(starts[1:], len(keys))
    links = []
    pairs = ends - starts == 2
    a, b = prints[starts[pairs]], prints[starts[pairs] + 1]
    near = (np.bitwise_count(a ^ b) <= max_distance) & (a != b)
    links += zip(a[near].tolist(), b[near].tolist())
    for start, end in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
        links += _forest(prints[start:end], max_distance)
    both = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    both.sort(axis=1)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])


def simhash_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A fingerprint bit is set
    if it is set in over half of the XXH64 hashes (seed 42) of the text's ``shingle``-word sequences,
    repeats included; a shorter text is one sequence. Fingerprints link if they differ in at most
    ``max_distance`` bits.

    Returns one row per input row: ``id`` (the value of ``id_col``), ``content`` (a hash of the text),
    ``fingerprint`` (signed 64-bit), ``group`` (the smallest fingerprint of its group) and
    ``component_id`` (the smallest id in the group; null if none of its rows has an id). Texts that are
    null or hold no word have fingerprint 0 and link like any other.
    """
    prints = materialize(with_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = materialize(near_links(distinct, max_distance), "fingerprint-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("fingerprint"), F.col("a").alias("hub"))
    groups = connected_components(ends.select("fingerprint"), ends, "fingerprint", "hub")
    grouped = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    classes = grouped.select("fingerprint", "group").join(smallest, "group")
    return prints.join(classes, "fingerprint").select("id", "content", "fingerprint", "group", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, named by its smallest doc_id."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")

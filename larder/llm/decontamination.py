"""Finding benchmark passages in training documents.

Documents are read in shards. Each shard gets an FM-index over its words; all benchmark phrases are
searched backwards in it at once, their places are located, and overlapping places are merged into the
spans to remove. Words that no phrase holds can't be part of a match, so they only separate the runs
of words that are indexed, and runs shorter than the shortest phrase are left out.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.fm_index import FMIndex
from larder.llm.text import WORD, utf8
from larder.sources.tables import read_table


class Phrases:
    """The distinct windows of ``length`` consecutive words of the items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        owners = defaultdict(set)
        for item, text in items:
            words = WORD.findall((text or "").encode().lower())
            for i in range(max(1, len(words) - length + 1) if words else 0):
                owners[tuple(words[i : i + length])].add(item)
        self.owners = [sorted(x for x in ids if x is not None) for ids in owners.values()]
        # 1 separates runs of words.
        self.words = {word: i for i, word in enumerate(sorted({w for window in owners for w in window}), 2)}
        self.lengths = np.array([len(window) for window in owners], np.int64)
        self.rows = np.zeros((len(owners), length), np.int64)
        for row, window in zip(self.rows, owners):
            row[length - len(window) :] = [self.words[w] for w in window]

    def places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (start, phrase) at which a phrase occurs; ``numbers`` are words, 0 if in no phrase."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        inside = np.concatenate(([0], numbers > 0, [0])).astype(np.int8)
        edges = np.flatnonzero(np.diff(inside)).reshape(-1, 2)
        if not len(self.lengths) or not len(edges := edges[edges[:, 1] - edges[:, 0] >= self.lengths.min()]):
            return none
        sizes = edges[:, 1] - edges[:, 0] + 1  # with the separator after each run
        shift = np.repeat(edges[:, 0] - (np.cumsum(sizes) - sizes), sizes)
        positions = np.arange(len(shift)) + shift
        symbols = np.append(numbers, 0)[positions]
        index = FMIndex(np.where(symbols, symbols, 1))
        low, high = index.ranges(self.rows)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return positions[index.locate(rows)], phrase


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of half-open spans; spans that touch become one."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _search(phrases: Phrases, texts: list[bytes]) -> list[tuple[int, list, set]]:
    """For each text: its words, the merged spans of phrases in it, and their items."""
    number = phrases.words.get
    numbers = [np.array([number(w, 0) for w in WORD.findall(t.lower())], np.int64) for t in texts]
    # A 0 after each document keeps phrases from reaching into the next one.
    bounds = np.concatenate(([0], np.cumsum([len(x) + 1 for x in numbers])))
    starts, phrase = phrases.places(np.concatenate([np.append(x, 0) for x in numbers]))
    found = [(len(x), [], set()) for x in numbers]
    order = np.argsort(starts, kind="stable")
    starts, phrase = starts[order], phrase[order]
    docs = np.searchsorted(bounds, starts, side="right") - 1
    for doc in np.unique(docs).tolist():
        a, b = np.searchsorted(docs, [doc, doc + 1])
        begin = starts[a:b] - bounds[doc]
        items = {item for p in np.unique(phrase[a:b]) for item in phrases.owners[p]}
        found[doc] = (found[doc][0], merged_spans(begin, begin + phrases.lengths[phrase[a:b]]), items)
    return found


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_rows: int = 2000,
    block_bytes: int = 16_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find every place where ``window`` consecutive words of a benchmark item stand in a document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case; an item of
    fewer words than ``window`` is searched as a whole, one without words not at all.

    Returns one row per document row: ``id_col``, ``n_words``, ``span_starts`` and ``span_ends`` (the
    merged spans as word positions, ends excluded) and ``items`` (the ids, as sorted distinct strings, of
    the items found). Null and empty texts have no words. Repeated rows each get a row; items without an
    id are found but not named.

    The benchmark is sent to the executors in blocks of about ``block_bytes`` of text, and every block is
    searched in all documents, so its size isn't limited by an executor's memory.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    id_field = T.StructField("id", docs.schema[id_col].dataType)
    result = "n_words long, span_starts array<long>, span_ends array<long>, items array<string>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        phrases = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])
        search = _searcher(phrases, window, shard_rows, last=block == blocks - 1)
        text = "" if block == blocks - 1 else "text string, "
        rows = rows.mapInArrow(search, T.StructType([id_field, *T.StructType.fromDDL(text + result)]))
    return rows.withColumnRenamed("id", id_col)


def _searcher(block, window: int, shard_rows: int, last: bool):
    """An Arrow function that adds what a block of the benchmark finds to what earlier blocks found."""

    def search(batches):
        phrases = Phrases(block.value, window)
        for batch in (b.slice(i, shard_rows) for b in batches for i in range(0, b.num_rows, shard_rows)):
            found = _search(phrases, utf8(batch.column(1)))
            if batch.num_columns > 2:
                before = zip(*(batch.column(i).to_pylist() for i in (3, 4, 5)))
                found = [
                    (n, merged_spans(*(np.array(x + [s[i] for s in spans], np.int64) for i, x in enumerate(old[:2]))), {*old[2], *items})
                    for (n, spans, items), old in zip(found, before)
                ]
            arrays = {
                "id": batch.column(0),
                "text": batch.column(1),
                "n_words": pa.array([n for n, *_ in found], pa.int64()),
                "span_starts": pa.array([[s[0] for s in spans] for _, spans, _ in found], pa.list_(pa.int64())),
                "span_ends": pa.array([[s[1] for s in spans] for _, spans, _ in found], pa.list_(pa.int64())),
                "items": pa.array([sorted(items) for *_, items in found], pa.list_(pa.string())),
            }
            if last:
                del arrays["text"]
            yield pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))

    return search


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of the benchmark, and the items they come from."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    lengths = F.zip_with("span_ends", "span_starts", lambda end, start: end - start)
    hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("span_starts") > 0).alias("contaminated"),
    )

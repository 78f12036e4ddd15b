"""Spelling variants: words one edit away from a much more frequent word.

All words that one deletion or replacement makes of a word are generated, and each is looked up in a Bloom
filter of the vocabulary, which every task holds. Nearly all of them are no words and end there. The few that
pass are joined with the vocabulary, which removes those that passed by chance. Insertions are found from the
longer word, as its deletions.

There is a filter for each word length, in blocks of one machine word, so that a look-up reads one number.
Filters are sent to the tasks in slices of bounded size, however large the vocabulary grows.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.partitions import spread_if_narrow
from larder.sources.store import materialize

_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 2**64))
_BITS_PER_WORD = 24
_PROBES = 4


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F) ^ (x >> np.uint64(31))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE, np.uint64))


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each hash."""
    hashes = _mixed(hashes)
    bits = np.zeros_like(hashes)
    for i in range(_PROBES):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def _by_length(words: list[str]):
    """(rows, matrix of code points) for each length among ``words``."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        joined = "".join(words[i] for i in rows).encode("utf-32-le")
        yield rows, np.frombuffer(joined, np.uint32).reshape(len(rows), length).astype(np.uint64)


def _filter_bits(vocabulary: DataFrame, blocks: dict[int, int]) -> DataFrame:
    """``length, block, bits`` of the Bloom filters of all words."""

    def place(batches):
        for batch in batches:
            for _, codes in _by_length(batch.column(0).to_pylist()):
                length = codes.shape[1]
                block, bits = _place(_mixed(codes) @ _powers(length), blocks[length])
                arrays = [np.full(len(block), length), block.astype(np.int64), bits.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["length", "block", "bits"])

    placed = vocabulary.select("word").mapInArrow(place, "length long, block long, bits long")
    return placed.groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))


def _slices(blocks: dict[int, int], most: int):
    """Cut the filters of all lengths into lists of (length, first block, end) of at most ``most`` blocks."""
    held, room = [], most
    for length, count in sorted(blocks.items()):
        start = 0
        while start < count:
            end = min(count, start + room)
            held.append((length, start, end))
            room -= end - start
            start = end
            if not room:
                yield held
                held, room = [], most
    if held:
        yield held


def _likely_words(vocabulary: DataFrame, letters: np.ndarray, blocks: dict[int, int], filters) -> DataFrame:
    """``word, n, other``: edits of each word that the filters hold; ``other`` may be no word by chance.

    ``filters`` is a broadcast of {length: (first block, bits)}. A replacement is tried in one direction only,
    by a larger letter, and of equal letters in a row the first is deleted, so no pair comes twice.
    """
    values = _mixed(letters)

    def held(hashes, length):
        first, bits = filters.value[length]
        block, wanted = _place(hashes, blocks[length])
        block = block.astype(np.int64) - first
        inside = (block >= 0) & (block < len(bits))
        return inside & (bits[np.where(inside, block, 0)] & wanted == wanted)

    def look_up(batches):
        for batch in batches:
            words = batch.column(0).to_pylist()
            sources, others = [], []
            for rows, codes in _by_length(words):
                length = codes.shape[1]
                own, powers = _mixed(codes), _powers(length)
                terms = own * powers
                total = terms.sum(axis=1)
                if length in filters.value:
                    for i in range(length):
                        larger = letters[None, :] > codes[:, i, None]
                        hashes = total[:, None] + (values[None, :] - own[:, i, None]) * powers[i]
                        for row, letter in zip(*np.nonzero(larger & held(hashes, length))):
                            word = words[rows[row]]
                            sources.append(rows[row])
                            others.append(word[:i] + chr(letters[letter]) + word[i + 1 :])
                if length - 1 in filters.value:
                    before = np.zeros(len(rows), np.uint64)
                    for i in range(length):
                        hashes = before + (total - before - terms[:, i]) * _UNBASE
                        first = codes[:, i] != codes[:, i - 1] if i else np.ones(len(rows), bool)
                        for row in np.flatnonzero(first & held(hashes, length - 1)):
                            word = words[rows[row]]
                            sources.append(rows[row])
                            others.append(word[:i] + word[i + 1 :])
                        before += terms[:, i]
            taken = pa.array(np.array(sources, np.int64))
            arrays = [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(others, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=["word", "n", "other"])

    return vocabulary.select("word", "n").mapInArrow(look_up, "word string, n long, other string")


def near_words(vocabulary: DataFrame, filter_bytes: int = 32 * 2**20) -> DataFrame:
    """``word, n, other, other_n``: every pair of words that differ by one inserted, deleted or replaced letter.

    ``vocabulary`` has distinct words and their counts ``n``; each pair is returned once, in either order.
    A task holds at most ``filter_bytes`` of Bloom filters at a time.
    """
    spark = vocabulary.sparkSession
    sizes = vocabulary.where("word != ''").groupBy(F.length("word").alias("length")).count().collect()
    blocks = {r["length"]: r["count"] * _BITS_PER_WORD // 64 + 1 for r in sizes}
    # There are as many letters as the words' alphabet has.
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()
    letters = np.array(sorted(ord(r["letter"]) for r in letters), np.uint64)
    vocabulary = spread_if_narrow(vocabulary.where("word != ''"))
    bits = materialize(_filter_bits(vocabulary, blocks), "word-filters")
    likely = None
    for part in _slices(blocks, filter_bytes // 8):
        filters = {}
        for length, start, end in part:
            filters[length] = start, np.zeros(end - start, np.uint64)
        wanted = F.lit(False)
        for length, start, end in part:
            wanted |= (F.col("length") == length) & F.col("block").between(start, end - 1)
        for batch in bits.where(wanted).toArrow().to_batches():
            lengths, block, held = (c.to_numpy() for c in batch.columns)
            for length in np.unique(lengths).tolist():
                own = lengths == length
                start, known = filters[length]
                known[block[own] - start] = held[own].view(np.uint64)
        found = _likely_words(vocabulary, letters, blocks, spark.sparkContext.broadcast(filters))
        likely = found if likely is None else likely.unionByName(found)
    if likely is None:
        return vocabulary.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return likely.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word of Latin letters (U+00C0 to U+00FF included) stands in the texts.

    Only A-Z are lower-cased. Words shorter than ``min_length`` or rarer than ``min_count`` are left out.
    """
    pattern = re.compile("[A-Za-zÀ-ÿ]{%d,}" % min_length)

    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column(0).to_pylist():
                found.update(pattern.findall(text or ""))
            words = [w.lower() if w.isascii() else w.encode().lower().decode() for w in found]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, text_col: str = "text"
) -> DataFrame:
    """Assign each word of the texts to the frequent word that it is probably a spelling of.

    Two words are near if they differ by exactly one inserted, deleted or replaced letter. The ``form`` of a
    word is its most frequent near word (the first in code-point order if equal), if that is at least
    ``ratio`` times as frequent. Returns one row per word of :func:`count_words`: ``word``, ``form`` (or
    null), ``root`` (the end of the chain of forms, or the word itself), ``n``, ``n_near`` (near words) and
    ``form_n`` (the form's count, or null). Null and empty texts have no words; repeated rows count again.
    """
    vocabulary = materialize(count_words(docs, min_length, min_count, text_col), "vocabulary")
    ends = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    near = near_words(vocabulary).select(F.explode(ends).alias("pair")).select("pair.*")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other", "other_n")).alias("best")
    )
    wins = F.col("best.other_n") >= ratio * F.col("n")
    words = vocabulary.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(wins, F.col("best.other")).alias("form"),
        F.when(wins, F.col("best.other_n")).alias("form_n"),
    )
    words = materialize(words, "word-forms")
    roots = words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        # Each pass doubles the steps taken; counts grow along a chain, so it ends soon.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where(F.col("next").isNotNull()).isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

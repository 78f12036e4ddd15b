"""Removing passages that stand in more than one place.

A passage of ``min_words`` words is repeated if its exact words start anywhere else too. Each such passage has
one anchor: the short word sequence in it with the smallest hash. Equal passages have equal anchors, so only
text around anchors that occur more than once can be repeated, and anchors divide it into reference shards. For
each shard a suffix automaton is built, and the texts of the shard are streamed through it. At every word it
tells the longest sequence ending there that stands in two places or more. Those of ``min_words`` and more go.

Equal documents are merged first. An anchor that stands in very many documents, such as one in a notice on
millions of pages, would overfill its task. Its passages are counted by hash instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.runs import gathered, groups
from larder.llm.text import utf8
from larder.sources.store import materialize
from larder.sources.tables import read_table

_BASE = np.uint64(0x9E3779B97F4A7C15)
_KEY = "struct<a: bigint, b: bigint>"


def _content(text: str | Column) -> Column:
    """A 128-bit key of a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


class _Hashes(dict):
    """Hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _sequence_hashes(words: list[bytes], length: int, known: _Hashes) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    one = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    total = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length):
        total = total * _BASE + one[i : i + len(total)]
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def _running(best, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of each ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = best(values[:-step], values[step:])
        covered += step
    return values


def _anchors(words: list[bytes], min_words: int, anchor: int, known: _Hashes) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each passage of a text, and the distinct anchors, those at several places twice."""
    hashes = _sequence_hashes(words, anchor, known).view(np.int64)
    width = min_words - anchor + 1
    if len(hashes) < width:
        return hashes[:0], hashes[:0]
    chosen = _running(np.minimum, hashes, width)
    # A sequence is an anchor if it is the smallest of any passage that holds it.
    padded = np.pad(chosen, width - 1, constant_values=np.iinfo(np.int64).min)
    values, counts = np.unique(hashes[hashes == _running(np.maximum, padded, width)], return_counts=True)
    return chosen, np.concatenate([values, values[counts > 1]])


class _Automaton:
    """Suffix automaton of several texts; ``places`` counts where the longest sequence of a state ends."""

    def __init__(self):
        self.next, self.link, self.length, self.places = [{}], [-1], [0], [0]

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.places.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state for just the sequences that continue ``state`` by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list, copies: int) -> None:
        last = 0
        for word in words:
            state, target = last, self.next[last].get(word)
            if target is not None:
                last = self._split(state, word, target)
            else:
                last = self._state({}, 0, self.length[state] + 1)
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = last
                    state = self.link[state]
                if state >= 0:
                    self.link[last] = self._split(state, word, self.next[state][word])
            self.places[last] += copies

    def count(self) -> None:
        """Add up the places of shorter sequences, once all texts are in."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def repeated(self, words: list, min_words: int) -> list[tuple[int, int]]:
        """Maximal spans (start, end) of a text made of sequences of ``min_words`` that have several places."""
        spans, state = [], 0
        for end, word in enumerate(words, 1):
            state = self.next[state][word]  # the text is in the automaton
            shared = state
            while self.places[shared] < 2 and shared:
                shared = self.link[shared]
            if self.length[shared] >= min_words:
                start = end - min(self.length[shared], end)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans


_SPANS = "array<struct<start: int, end: int>>"


def _spans(found: list[list[tuple[int, int]]]) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"start": a, "end": b} for a, b in spans] for spans in found], kind)


def _by_automaton(stretches: DataFrame, min_words: int) -> DataFrame:
    """``text, spans``: the repeated passages of each stretch, from one automaton for all stretches of an anchor."""

    def match(batches):
        for shard in groups(batches, least=1):
            merged: dict[bytes, int] = {}
            stretches = utf8(shard.column(4).combine_chunks())
            for stretch, copies in zip(stretches, shard.column(2).to_pylist()):
                merged[stretch] = merged.get(stretch, 0) + copies
            if len(merged) == 1 and merged[stretches[0]] > 1:
                spans = {stretches[0]: [(0, len(stretches[0].split()))]}
            else:
                automaton = _Automaton()
                for stretch, copies in merged.items():
                    automaton.add(stretch.split(), copies)
                automaton.count()
                spans = {stretch: automaton.repeated(stretch.split(), min_words) for stretch in merged}
            starts = shard.column(3).to_pylist()
            found = [[(a + start, b + start) for a, b in spans[x]] for x, start in zip(stretches, starts)]
            yield pa.RecordBatch.from_arrays([shard.column(1).combine_chunks(), _spans(found)], names=["text", "spans"])

    rows = gathered(stretches.select("anchor", "text", "copies", "start", "stretch"), "anchor")
    return rows.mapInArrow(match, f"text {_KEY}, spans {_SPANS}").where(F.size("spans") > 0)


def _by_hash(stretches: DataFrame, min_words: int) -> DataFrame:
    """The same as :func:`_by_automaton`, from counting the hashes of all passages; no task holds an anchor.

    Equal stretches are merged first, and equal passages within a stretch are one row.
    """

    def cut(batches):
        for batch in batches:
            for i, stretch in enumerate(utf8(batch.column(2))):
                words, starts = stretch.split(), {}
                for j in range(len(words) - min_words + 1):
                    starts.setdefault(xxhash.xxh3_128_digest(b" ".join(words[j : j + min_words])), []).append(j)
                same = pa.array(np.full(len(starts), i))
                arrays = [batch.column(0).take(same), batch.column(1).take(same)]
                arrays += [pa.array(starts.values(), pa.list_(pa.int32())), pa.array(starts, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["content", "copies", "starts", "passage"])

    places = stretches.withColumn("content", _content("stretch"))
    merged = places.groupBy("content").agg(F.sum("copies").alias("copies"), F.first("stretch").alias("stretch"))
    passages = merged.mapInArrow(cut, f"content {_KEY}, copies long, starts array<int>, passage binary")
    several = passages.groupBy("passage").agg(F.sum(F.col("copies") * F.size("starts")).alias("places")).where(F.col("places") > 1)
    starts = passages.join(several, "passage").groupBy("content").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    first = F.col("start")
    spans = F.transform("starts", lambda x: F.struct((x + first).alias("start"), (x + first + min_words).alias("end")))
    return places.select("text", "start", "content").join(starts, "content").select("text", spans.alias("spans"))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 12, most_texts: int = 2000, text_col: str = "text"
) -> DataFrame:
    """Remove every word that lies in a passage of ``min_words`` words standing in several places.

    Words end at ASCII white space and are compared as they are. All places of a passage go, also those within
    one document, and passages are judged on the texts as given. ``anchor_words`` is the length of the
    anchors; the passages of anchors found in more than ``most_texts`` documents are counted by hash.

    Returns every row with all its columns in the struct ``row``, and beside it ``kept`` (the remaining
    words, joined by one space), ``n_words`` and ``n_removed``. A null or empty text has no words. Repeated
    rows are further places, so their passages go.
    """
    rows = docs.select(_content(text_col).alias("content"), F.col(text_col).alias("text"))

    def find_anchors(batches):
        known = _Hashes()
        for batch in batches:
            found = [_anchors(text.split(), min_words, anchor_words, known)[1] for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["content", "anchors"])

    held = materialize(rows.mapInArrow(find_anchors, f"content {_KEY}, anchors array<long>"), "anchors")
    shared = held.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count().where(F.col("count") > 1)
    shared = materialize(shared, "shared-anchors")
    distinct = held.dropDuplicates(["content"]).select("content", F.explode(F.array_distinct("anchors")).alias("anchor"))
    wanted = distinct.join(shared, "anchor").groupBy("content").agg(
        F.collect_list("anchor").alias("anchors"),
        F.collect_list(F.when(F.col("count") > most_texts, F.col("anchor"))).alias("crowded"),
    )
    texts = rows.groupBy("content").agg(F.count("*").alias("copies"), F.first("text").alias("text"))

    def cut_stretches(batches):
        known = _Hashes()
        for batch in batches:
            for i, (text, wanted, crowded) in enumerate(zip(utf8(batch.column(2)), batch.column(3), batch.column(4))):
                words = text.split()
                chosen, _ = _anchors(words, min_words, anchor_words, known)
                # Neighbouring passages with the same anchor form one stretch.
                starts = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1, [len(chosen)]])
                inside = np.isin(chosen[starts[:-1]], wanted.values.to_numpy())
                own = chosen[starts[:-1][inside]]
                bounds = [(int(a), int(b) + min_words - 1) for a, b in zip(starts[:-1][inside], starts[1:][inside])]
                same = pa.array(np.full(len(bounds), i))
                arrays = [batch.column(0).take(same), batch.column(1).take(same), pa.array(own), pa.array(np.isin(own, crowded.values.to_numpy()))]
                arrays += [pa.array([a for a, _ in bounds], pa.int32()), pa.array([b" ".join(words[a:b]) for a, b in bounds], pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["text", "copies", "anchor", "crowded", "start", "stretch"])

    cut = texts.join(wanted, "content").select("content", "copies", "text", "anchors", "crowded")
    columns = f"text {_KEY}, copies long, anchor long, crowded boolean, start int, stretch binary"
    stretches = materialize(cut.mapInArrow(cut_stretches, columns), "stretches")
    found = _by_automaton(stretches.where(~F.col("crowded")), min_words)
    found = found.unionByName(_by_hash(stretches.where("crowded"), min_words))
    lost = found.groupBy(F.col("text").alias("lost_text")).agg(F.flatten(F.collect_list("spans")).alias("spans"))

    @F.arrow_udf("struct<kept: string, n_words: bigint, n_removed: bigint>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, before, removed = [], [], []
        for text, lost in zip(utf8(texts), spans):
            words = text.split()
            before.append(len(words))
            if lost.is_valid:
                stays = np.ones(len(words), bool)
                for start, end in zip(*(x.to_numpy() for x in lost.values.flatten())):
                    stays[start:end] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            kept.append(b" ".join(words))
            removed.append(before[-1] - len(words))
        arrays = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())]
        return pa.StructArray.from_arrays(arrays, names=["kept", "n_words", "n_removed"])

    given = docs.select(F.struct("*").alias("row"), _content(text_col).alias("content"))
    joined = given.join(lost, F.col("content") == F.col("lost_text"), "left")
    return joined.select("row", without(F.col(f"row.`{text_col}`"), "spans").alias("result")).select("row", "result.*")


def document_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a checksum of the remaining words, for every document."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Benchmark passages are found wherever they stand, and the index behind it finds all places."""

import random

import numpy as np
import pytest

from larder.llm.decontamination import find_passages, merged_spans
from larder.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, items string, n_words int"


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c.isascii() and c.isalnum() or not c.isascii() else " " for c in text).split(" ")


def expected(rows, items, window):
    out = []
    for doc_id, text, *_ in rows:
        own = [w for w in words(text) if w]
        hit, found = set(), set()
        for item, item_text in items:
            parts = [w for w in words(item_text) if w]
            for i in range(max(1, len(parts) - window + 1) if parts else 0):
                phrase = parts[i : i + window]
                for j in range(len(own) - len(phrase) + 1):
                    if own[j : j + len(phrase)] == phrase:
                        hit |= set(range(j, j + len(phrase)))
                        found |= {str(item)} - {"None"}
        out.append((doc_id, len(own), sorted(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes", [16_000_000, 60])
def test_equals_a_direct_search(spark, block_bytes):
    rng = random.Random(7)
    vocabulary = ["a", "b", "c", "É", "d1", "the"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 6, 12])))) for i in range(12)]
    items += [(12, "rare"), (13, None), (14, "..."), (None, "b a b a b a b a"), items[0], (15, items[1][1].upper())]
    rows = []
    for i in range(80):
        own = rng.choices(vocabulary + ["other", "É,B", "x-y"], k=rng.randrange(40))
        if i % 3 == 0:
            own[len(own) // 2 : len(own) // 2] = rng.choice(items)[1:] if rng.random() < 0.5 else ["RARE"]
        rows.append((i, " ".join(x or "" for x in own), "x", 1))
    rows += [(None, items[0][1], None, None), (90, None, "x", 1), (91, "", "x", 1), rows[0]]
    rows += [(92, f"{items[2][1]}! " * 500 + "end", "x", 1)]
    found = find_passages(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(items, "item_id long, text string"),
        window=5,
        shard_rows=7,
        block_bytes=block_bytes,
    )
    got = [
        (r.doc_id, r.n_words, [i for a, b in zip(r.span_starts, r.span_ends) for i in range(a, b)], r.items)
        for r in found.collect()
    ]
    assert sorted(got, key=repr) == expected(rows, items, 5)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b", "", 1)], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).collect() == [(1, 2, [], [], [])]
    assert find_passages(docs.limit(0), none).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    for size in (1, 2, 50, 400):
        text = rng.integers(1, 4, size)
        index = FMIndex(text, sample=5)
        patterns = np.array([[0] * (4 - n) + rng.integers(1, 6, n).tolist() for n in rng.integers(1, 5, 60)])
        for pattern, low, high in zip(patterns, *index.ranges(patterns)):
            wanted = pattern[pattern > 0].tolist()
            places = [i for i in range(size) if text[i : i + len(wanted)].tolist() == wanted]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == places


def test_spans_merge():
    spans = merged_spans(np.array([5, 0, 2, 9]), np.array([7, 3, 5, 10]))
    assert spans == [(0, 7), (9, 10)]

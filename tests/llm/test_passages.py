"""Repeated passages go from all their places, and nothing else does."""

import hashlib
import random
import re
from collections import Counter

import pytest

from larder.llm.passages import document_passage_dedup, remove_repeated_passages

SCHEMA = "doc_id long, text string, content string, spans int"


def expected(texts, min_words):
    rows = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    places = Counter(tuple(w[i : i + min_words]) for w in rows for i in range(len(w) - min_words + 1))
    out = []
    for words in rows:
        lost = set()
        for i in range(len(words) - min_words + 1):
            if places[tuple(words[i : i + min_words])] > 1:
                lost |= set(range(i, i + min_words))
        out.append((" ".join(w for i, w in enumerate(words) if i not in lost), len(words), len(lost)))
    return out


def mixed_texts(seed, letters, shared_length):
    rng = random.Random(seed)
    text = lambda n: [rng.choice(letters) for _ in range(n)]
    pool = [text(shared_length + rng.randrange(8)) for _ in range(6)]
    rows = []
    for _ in range(80):
        parts = [text(rng.randrange(0, 12)) for _ in range(3)] + rng.choices(pool, k=rng.randrange(3))
        rng.shuffle(parts)
        rows.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    rows += [None, "", "  \r\n", "ab " * 30, "one word\x85 é " * 9, rows[0], rows[0], "x " * 3000 + "end", rows[3] + " end"]
    return rows


@pytest.mark.parametrize("most_texts", [2000, 3])
@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrst"])
def test_equals_a_direct_computation(spark, letters, most_texts):
    texts = mixed_texts(7, letters, 9)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = remove_repeated_passages(table, 10, 4, most_texts).select("row.doc_id", "kept", "n_words", "n_removed")
    assert [tuple(r)[1:] for r in sorted(found.collect())] == expected(texts, 10)


def test_query_takes_passages_of_35_words(spark, tmp_path):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:60]), " ".join(["a", *words[20:54], "b"]), " ".join(["c", *words[25:60], "d"])]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, document_passage_dedup(spark, str(tmp_path)).collect()))
    digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(words[:25]), texts[1], "c d")]
    assert found == [(0, 60, 35, digests[0]), (1, 36, 0, digests[1]), (2, 37, 35, digests[2])]


def test_takes_an_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0

"""Shared lines go, except from the last document that holds them."""

import random
from collections import defaultdict

from larder.llm.lines import drop_shared_lines

SCHEMA = "doc_id long, text string, key string, lost int"
SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, min_docs=3, min_chars=20):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(SPACE))].add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = lower(line.strip(SPACE))
            ids = holders[key] - {None}
            if len(key) < min_chars or len(ids) < min_docs or doc_id == max(ids):
                kept.append(line)
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_equals_a_direct_computation(spark):
    rng = random.Random(1)
    pool = ["All rights reserved by us.", "ALL rights reserved by us.", " all rights reserved by us.\r", "short line"]
    pool += ["É" + "x" * 19, "é" + "x" * 19, "é" * 19, "é" * 20, "", "\x85" + "y" * 19, "only once " + "z" * 30]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 6))), "k", i) for i in range(60)]
    rows += [(None, pool[0], None, None), (100, None, "k", 1), (101, "", "k", 1), rows[0], rows[0], (5, pool[0], "k", 2)]
    rows += [(102, "\n".join([pool[0]] * 2000), "k", 0)]
    found = drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).select("row.doc_id", "kept", "n_lines", "n_dropped")
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_keeps_all_columns_and_takes_empty_tables(spark):
    empty = drop_shared_lines(spark.createDataFrame([], SCHEMA))
    assert empty.select("row.*").columns == ["doc_id", "text", "key", "lost"] and empty.count() == 0

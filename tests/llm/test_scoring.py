"""Count-based scores are exact, and the neural model is normalised and better on held-out texts."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.neural_lm import LogBilinear, log_probability
from larder.llm.scoring import document_scores, score_texts

SCHEMA = "doc_id long, text string, n_tokens int, token string"


def tokens(text):
    return [*"".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split(), b""]


@pytest.mark.parametrize("frequent", [1e-6, 0.02])
def test_counts_and_base_score(spark, frequent):
    rows = [(i, " ".join(f"w{i % j}" for j in range(1, 9)) + " The\x85 É", 1, "x") for i in range(40)]
    rows += [(50, None, None, None), (51, "", 1, "x"), (52, "unseen " * 20_000, 1, "x"), (None, "the end", 1, "x"), rows[3]]
    learned = [r for r in rows if r[0] is not None and r[0] < 50]
    counts = Counter(t for r in learned for t in tokens(r[1]))
    total = sum(counts.values())
    expected = []
    for doc_id, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        expected.append((doc_id or -1, len(own), sum(t in counts for t in own), total, pytest.approx(base)))
    found = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 50, classes=6, frequent=frequent).collect()
    assert sorted((r.doc_id or (-1 if r.doc_id is None else 0), *tuple(r)[1:5]) for r in found) == sorted(
        ((r[0] if r[0] is not None else -1), *e[1:]) for r, e in zip(rows, expected)
    )
    assert all(r.score < 0 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", 1, "")], SCHEMA)
    row = score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_probabilities_add_up_and_training_learns_the_order():
    # Six words; the last two share a class as context.
    model = LogBilinear(np.full(6, 1 / 6), contexts=4, size=8)
    follows = np.array([[a, b, (b + 1) % 6] for a in range(4) for b in range(4)])
    for _ in range(600):
        model.train(follows, np.random.default_rng(1), batch=16)
    copy = LogBilinear(np.full(6, 1 / 6), contexts=4, size=8)
    copy.load(np.arange(len(model.parameters())), model.parameters())
    tables = copy.tables(block=4)
    shares = np.exp([[log_probability(tables, np.array([[a, b, w]])) for w in range(6)] for a in range(4) for b in range(4)])
    assert np.allclose(shares.sum(axis=1), 1, atol=1e-5)
    assert (shares.argmax(axis=1) == follows[:, 2]).all() and shares.max(axis=1).min() > 0.8


def test_all_tokens_of_a_frequent_share_depend_on_their_context(spark):
    # Made-up texts in two vocabularies of 300 words each: the word before tells which one goes on.
    rng = np.random.default_rng(5)
    texts = [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 300, 200)), 1, "") for i in range(800)]
    scored = score_texts(spark.createDataFrame(texts, SCHEMA).repartition(2), F.col("doc_id") >= 100, classes=400, passes=3)
    held_out = scored.where("doc_id < 100").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held_out[0] - held_out[1] > 0.1 * held_out[2]


def test_better_than_counts_on_held_out_documents(spark):
    scores = document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out")
    neural, base, tokens = scores.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert neural - base > 0.07 * tokens

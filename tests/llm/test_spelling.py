"""Near words and their roots equal those from comparing all pairs of words."""

import random
import re
from collections import Counter

from larder.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n int"


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    count = {w: n for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    forms, out = {}, {}
    for w in count:
        around = [x for x in count if near(w, x)]
        best = min(around, key=lambda x: (-count[x], x), default=None)
        forms[w] = best if best and count[best] >= 10 * count[w] else None
        out[w] = len(around)
    rows = []
    for w in count:
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, count[w], out[w], count.get(forms[w])))
    return sorted(rows)


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    letters = "abBséÉß÷"
    words = ["".join(rng.choices(letters, k=rng.randrange(6, 10))) for _ in range(150)]
    for word in list(words):
        for _ in range(3):
            i = rng.randrange(len(word))
            words.append(rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1 :]]))
    texts = [" ".join(rng.choices(words, k=12)) for _ in range(100)]
    # Chains of forms over several steps, and runs of equal letters.
    chain = [("cooking", 2000), ("coooking", 200), ("cooooking", 20), ("coooooking", 2), ("cookinga", 20), ("bookinga", 2)]
    texts += [" ".join([w] * n) for w, n in chain]
    texts += [None, "", "1234567 škodaškoda", "x" * 3000 + " " + "x" * 3000, "x" * 2999 + "\n" + "x" * 2999, texts[0], texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected(texts)
    assert {r.word: r.root for r in found}["coooooking"] == "cooking"


def test_filters_in_many_slices_find_the_same(spark):
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abcd", k=rng.randrange(5, 8))) for _ in range(900)})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    pairs = near_words(table, filter_bytes=8 * 70).select("word", "other").collect()
    wanted = {frozenset((a, b)) for i, a in enumerate(words) for b in words[:i] if near(a, b)}
    assert len(pairs) == len(wanted) and {frozenset(p) for p in pairs} == wanted


def test_takes_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0

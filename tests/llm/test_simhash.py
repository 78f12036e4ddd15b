"""Fingerprints and groups equal those of a direct computation over all pairs."""

import random

import numpy as np
import xxhash

from larder.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def direct_fingerprint(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints, max_distance=3):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ÀB", "\x85", "x\x1cy"]
    rows = [(None, "a b c d", None, None), (1, None, "f", 1), (2, "", "f", 1), (3, "One", "f", 1), (4, "one", "f", 1)]
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.choice([2, 3, 300, 700]))
        rows.append((10 * i + 10, " ".join(words), "f", 0))
        for j in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "changed"
            rows.append((10 * i + 11 + j, "\t".join(words).upper(), "f", 0))
    rows += [rows[7]] * 3
    prints = [direct_fingerprint(r[1]) for r in rows]
    groups = direct_groups(prints)
    smallest = {g: min((r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None), default=None) for g in groups}
    found = simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.id or 0, r.fingerprint % 2**64, r.component_id or 0) for r in found) == sorted(
        (r[0] or 0, p, smallest[g] or 0) for r, p, g in zip(rows, prints, groups)
    )


def test_every_pair_within_the_distance_is_connected(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 30)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(20):
            flips = sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False))
            prints.add(int(c) ^ flips)
    prints = sorted(prints)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    direct = direct_groups(prints)
    pairs = {(root(p), g) for p, g in zip(prints, direct)}
    assert len(pairs) == len(set(direct)) == len({root(p) for p in prints})


def test_takes_an_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0

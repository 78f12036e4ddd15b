"""Links, groups and counts equal those from comparing all pairs of a label."""

import numpy as np

from larder.llm.embeddings import all_pairs_links, audited_recall, distinct_vectors, embedding_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, node string, links int"


def expected(rows, threshold=0.93):
    usable = [
        r for r in rows if r[1] is not None and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])
    ]
    group = {id(r): r[0] for r in rows}
    links = {id(r): 0 for r in rows}
    for i, a in enumerate(usable):
        for b in usable[:i]:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], np.float32).astype(float), np.array(b[1], np.float32).astype(float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                    links[id(a)] += 1
                    links[id(b)] += 1
                    old, new = group[id(a)], group[id(b)]
                    group = {k: min(old, new) if g in (old, new) else g for k, g in group.items()}
    return sorted((r[0], links[id(r)], group[id(r)], group[id(r)] == r[0]) for r in rows)


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(1200):
        rows.append((len(rows), rng.standard_normal(16).tolist(), int(rng.integers(2)), "x", 1))
    for base, copies, noise in ((5, 90, 0.08), (6, 3, 0.05), (7, 1, 0.02), (8, 30, 0.0), (9, 2, 0.06)):
        for _ in range(copies):
            near = np.array(rows[base][1]) + noise * rng.standard_normal(16)
            rows.append((len(rows), (near * rng.uniform(0.5, 2) if noise else near).tolist(), rows[base][2], "x", 1))
    bad = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15, [], rows[5][1][:8]]
    rows += [(5000 + i, vector, 1, None, None) for i, vector in enumerate(bad)]
    rows += [(6000, rows[5][1], None, "x", 1), (6001, rows[5][1], 1 - rows[5][2], "x", 1)]
    found = embedding_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def tight_groups():
    """In each label, tight groups of one size in a row, each linked to the next but far from the others."""
    rng, rows = np.random.default_rng(4), []
    for label, (groups, size) in enumerate(((2, 10), (2, 40), (4, 12))):
        for angle in np.arange(groups) * np.arccos(0.95):
            for _ in range(size):
                vector = np.array([np.cos(angle), np.sin(angle), *[0.0] * 14]) + 0.005 * rng.standard_normal(16)
                rows.append((len(rows), vector.tolist(), label, "x", 1))
    return rows


def test_joins_tight_groups(spark):
    rows = tight_groups()
    found = embedding_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_all_pairs_links_join_everything(spark):
    rows = tight_groups()
    columns = "vec_id as id", "label", "embedding as vector", "struct(vec_id) as content"
    vectors = distinct_vectors(spark.createDataFrame(rows, SCHEMA).selectExpr(*columns))
    group = {r[0]: r[0] for r in rows}
    for a, b in all_pairs_links(vectors, 0.93).collect():
        old, new = group[a], group[b]
        group = {k: min(old, new) if g in (old, new) else g for k, g in group.items()}
    assert group == {r[0]: r[2] for r in expected(rows)}


def test_audit_sees_rare_and_small_groups(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(32).tolist(), 0) for i in range(6000)]
    pairs = [(6000 + i, (np.array(rows[i][1]) + 0.01).tolist(), 0) for i in range(12)]
    large = [(7000 + i, (np.array(rows[100][1]) + 0.01 * rng.standard_normal(32)).tolist(), 0) for i in range(200)]
    columns = "id", "label", "vector", "struct(id) as content"

    def recall(rows, components):
        vectors = distinct_vectors(spark.createDataFrame(rows, "id long, vector array<double>, label int").selectExpr(*columns))
        return audited_recall(vectors, spark.createDataFrame(components, "node long, component long"), 0.93)

    # No link was found, though there are a few.
    assert recall(rows + pairs, [(-1, -1)]) == 0
    # The large group was found whole, but none of the pairs.
    assert recall(rows + pairs + large, [(r[0], 100) for r in [rows[100], *large]]) < 0.95


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(None, [1.0, 2.0], 1, "x", 1), (1, [1.0, 2.0], 1, "x", 1), (None, None, 1, "x", 1)]
    found = embedding_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0, 1, True), (None, 0, None, True), (None, 0, None, True)]


def test_takes_an_empty_table(spark):
    assert embedding_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

"""Near-duplicate embeddings, found by refining a graph of nearest neighbours.

Equal vectors are merged first, so the search sees each direction once. A first neighbour graph comes
from comparing vectors that fall on the same sides of random planes. It is then refined by NN-descent:
the neighbours of a vector's neighbours are likely its neighbours too, so everything around each vector
is compared and better neighbours replace worse ones. Lists filled with links alone are saturated and
get more room. Vectors in tight groups may still list nothing but their own group, so the connected
components are searched for links to each other, with lists that leave out the own component, until no
more are joined. The links found for a set of test vectors are audited against all vectors, and the search
is repeated with new planes while too many are missing; if that doesn't help, all pairs are compared.
Finally the links inside each connected component are counted exactly, block by block, so lists never have
to hold a large cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.runs import gathered, groups
from larder.operators.graph import connected_components
from larder.sources.store import materialize
from larder.sources.tables import read_table

_BLOCK = 512  # vectors compared with each other at once
_EDGE = "node long, other long, cosine double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors, in double precision."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _usable(label: str, vector: str):
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """``content``, ``node`` (smallest id), ``copies``, ``space`` and unit vector of every distinct vector.

    ``rows`` has content, id, label and vector. A space holds the vectors that may be compared: those of
    one label and one dimension.
    """
    merged = rows.groupBy("content").agg(
        F.min("id").alias("node"),
        F.count("*").alias("copies"),
        F.first(F.xxhash64("label", F.size("vector"))).alias("space"),
        F.first("vector").alias("vector"),
    )

    @F.arrow_udf("binary")
    def unit(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors:
            x = np.asarray(vector.values.to_numpy(zero_copy_only=False), np.float64)
            x = x / np.abs(x).max()
            out.append((x / np.linalg.norm(x)).tobytes())
        return pa.array(out, pa.binary())

    return merged.select("content", "node", "copies", "space", unit("vector").alias("unit"))


def _compare(members: DataFrame, most: int, after: int) -> DataFrame:
    """Compare all members of each ``pivot``; return the pairs that can enter a member's list.

    ``members`` stand together by pivot, and have node, group, unit, floor (the cosine that a new neighbour has
    to exceed) and the round that brought them there; pivots without one from round ``after`` on are skipped.
    Members of one group are no neighbours. A member gets its ``most`` best pairs from each pivot.
    """

    def pairs(batches):
        for group in groups(batches):
            if group.column(5).to_numpy().max() < after:
                continue
            nodes, own, units = group.column(1).to_numpy(), group.column(2).to_numpy(), _matrix(group.column(3))
            cosines = units @ units.T
            cosines[own[:, None] == own] = -2
            wanted = cosines > group.column(4).to_numpy()[:, None]
            if len(nodes) > most + 1:
                wanted &= cosines >= np.partition(cosines, -most, axis=1)[:, -most, None]
            a, b = np.nonzero(wanted)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[a]), pa.array(nodes[b]), pa.array(cosines[a, b])], names=["node", "other", "cosine"]
            )

    return members.select("pivot", "node", "group", "unit", "floor", "round").mapInArrow(pairs, _EDGE)


def _leaves(vectors: DataFrame, trees: range) -> DataFrame:
    """``pivot, node, group, unit``: vectors on the same sides of random planes, in blocks of bounded size."""

    def sides(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            spaces, nodes, within, units, planes = batch.columns
            units = units.to_pylist()
            sizes = np.array([len(u) // 8 for u in units])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                rows = np.frombuffer(b"".join(units[i] for i in own), np.float64).reshape(len(own), size)
                used = planes.to_numpy()[own]
                for tree in trees:
                    normals = np.random.default_rng(tree).standard_normal((48, size)).T
                    bits = (rows @ normals > 0) & (np.arange(48) < used[:, None])
                    codes = bits @ (1 << np.arange(48))
                    arrays = [spaces.take(own), nodes.take(own), within.take(own), pa.array([units[i] for i in own], pa.binary())]
                    yield pa.RecordBatch.from_arrays(
                        [*arrays, pa.array(codes), pa.array(np.full(len(own), tree))],
                        names=["space", "node", "group", "unit", "code", "tree"],
                    )

    sizes = vectors.groupBy("space").agg(F.ceil(F.log2(F.count("*") / F.lit(_BLOCK / 2))).alias("planes"))
    split = vectors.join(sizes, "space").select("space", "node", "group", "unit", F.greatest("planes", F.lit(0)).alias("planes"))
    coded = split.mapInArrow(sides, "space long, node long, group long, unit binary, code long, tree long")
    leaf = ["tree", "space", "code"]
    blocks = coded.groupBy(*leaf).agg(F.ceil(F.count("*") / F.lit(_BLOCK)).alias("blocks"))
    block = F.pmod(F.xxhash64("node", "tree"), F.col("blocks"))
    return coded.join(blocks, leaf).select(F.xxhash64(*leaf, block).alias("pivot"), "node", "group", "unit")


_NEAR = "array<struct<cosine: double, other: long, round: int>>"


def _lists(vectors: DataFrame, pairs: DataFrame, room: int, most: int, threshold: float) -> DataFrame:
    """``node, group, unit, near``: the ``room`` best neighbours of each node, and up to ``most`` while they are links.

    Vectors and pairs are brought together by one shuffle.
    """
    nothing = {"group": F.lit(None).cast("long"), "unit": F.lit(None).cast("binary")}
    own = {"other": F.lit(None).cast("long"), "cosine": F.lit(9.0), "round": F.lit(0)}
    rows = pairs.withColumns(nothing).unionByName(vectors.select("node", "group", "unit").withColumns(own)).repartition("node")
    merged = rows.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("round").alias("round"), F.max("group").alias("group"), F.max("unit").alias("unit")
    )
    # The node itself comes first.
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    ranked = merged.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most + 1)
    # A list of links alone is saturated: it may grow beyond its room.
    ranked = ranked.where((F.col("place") <= room + 1) | (F.col("cosine") >= threshold))
    near = F.when(F.col("other").isNotNull(), F.struct("cosine", "other", "round"))
    return ranked.groupBy("node").agg(F.max("group").alias("group"), F.max("unit").alias("unit"), F.collect_list(near).cast(_NEAR).alias("near"))


def neighbour_graph(vectors: DataFrame, threshold: float, room: int, most: int, rounds: int, trees: range) -> DataFrame:
    """``node, other, cosine``: the nearest neighbours of every vector outside its ``group``, after NN-descent.

    In each round a vector goes to all its neighbours, where it meets the others that list the same one.
    """
    start = gathered(_leaves(vectors, trees).withColumn("floor", F.lit(-1.5)).withColumn("round", F.lit(0)), "pivot")
    found = _compare(start, room, 0).withColumn("round", F.lit(0))
    lists = materialize(_lists(vectors, found, room, most, threshold), "neighbours")
    for number in range(1, rounds + 1):
        least = F.array_min("near").getField("cosine")
        full = F.size("near") >= F.when(least >= threshold, most).otherwise(room)
        old = lists.select("node", F.explode("near").alias("pair")).select("node", "pair.other", "pair.cosine", "pair.round")
        itself = F.struct(F.lit(9.0).alias("cosine"), F.col("node").alias("other"), F.lit(-1).alias("round"))
        sent = lists.select("node", "group", "unit", F.when(full, least).otherwise(-1.5).alias("floor"), F.explode(F.array_append("near", itself)).alias("to"))
        sent = sent.select(F.col("to.other").alias("pivot"), "node", "group", "unit", "floor", "to.cosine", "to.round")
        # The best that list a pivot stand together there, however many do.
        close = Window.partitionBy("pivot").orderBy(F.desc("cosine"), "node")
        members = sent.withColumn("place", F.row_number().over(close)).where(F.col("place") <= most + 1)
        found = _compare(members, most, number - 1).withColumn("round", F.lit(number))
        lists = materialize(_lists(vectors, old.unionByName(found), room, most, threshold), "neighbours")
        if lists.where(F.exists("near", lambda x: x.round == number)).isEmpty():
            break
    return lists.select("node", F.explode("near").alias("pair")).select("node", "pair.other", "pair.cosine")


def audited_recall(
    vectors: DataFrame, components: DataFrame, threshold: float, linked: int = 100, tests: int = 1024, most_tests: int = 16_384
) -> float:
    """Mean share of a test vector's links that lie inside its component, from comparing it with all vectors.

    Every test vector with a link counts the same, however many it has. Where links are rare, more vectors
    than ``tests`` are tested, until ``linked`` of them have a link or ``most_tests`` are reached.
    """
    while True:
        found, recall = _tested(vectors, components, threshold, tests)
        if found >= linked or tests >= most_tests:
            return recall
        tests = min(4 * tests, most_tests)


def _tested(vectors: DataFrame, components: DataFrame, threshold: float, tests: int) -> tuple[int, float]:
    """How many of ``tests`` vectors have a link, and the mean share of their links inside a component."""
    chosen = vectors.orderBy(F.xxhash64("node")).limit(tests).select("node", "space", "unit").collect()
    queries = [(r["node"], r["space"], np.frombuffer(r["unit"])) for r in chosen]

    def compare(batches):
        for batch in batches:
            nodes, spaces = (batch.column(i).to_numpy() for i in range(2))
            units, found = batch.column(2), []
            for space in {space for _, space, _ in queries}:
                own = np.flatnonzero(spaces == space)
                tested = [(node, unit) for node, of, unit in queries if of == space]
                against = np.array([unit for _, unit in tested]).T
                for some in (own[i : i + _BLOCK] for i in range(0, len(own), _BLOCK)):
                    near = _matrix(units.take(pa.array(some))) @ against >= threshold
                    found += [(nodes[some[i]], tested[j][0]) for i, j in zip(*np.nonzero(near)) if nodes[some[i]] != tested[j][0]]
            arrays = [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(arrays, names=["node", "other"])

    links = vectors.select("node", "space", "unit").mapInArrow(compare, "node long, other long")
    other = components.select(F.col("node").alias("other"), F.col("component").alias("its"))
    inside = F.coalesce(F.col("component") == F.col("its"), F.lit(False)).cast("double")
    shares = links.join(components, "node", "left").join(other, "other", "left").groupBy("other").agg(F.avg(inside).alias("share"))
    found, recall = shares.agg(F.count("*"), F.avg("share")).first()
    return found, recall if found else 1.0


def _met(members: DataFrame, group: str) -> DataFrame:
    """``pair, node, unit, copies, side``: each group in blocks that meet themselves and each other once."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / F.lit(_BLOCK)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = members.join(sizes, group).withColumn("block", block)
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64(group, F.least("block", "with"), F.greatest("block", "with"))
    side = F.when(F.col("block") <= F.col("with"), 0).otherwise(1).cast("long")
    return gathered(met.select(pair.alias("pair"), "node", "unit", "copies", side.alias("side")), "pair")


def all_pairs_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """``node, other``: links that join the same vectors as all links do, from comparing every pair of a space."""

    def spanning(batches):
        for group in groups(batches):
            nodes, units = group.column(1).to_numpy(), _matrix(group.column(2))
            near, unseen, ends = units @ units.T >= threshold, np.ones(len(nodes), bool), []
            for start in range(len(nodes)):
                stack = [start] if unseen[start] else []
                unseen[start] = False
                while stack:
                    at = stack.pop()
                    reached = np.flatnonzero(near[at] & unseen)
                    unseen[reached] = False
                    ends += [(at, to) for to in reached.tolist()]
                    stack += reached.tolist()
            a, b = np.array(ends, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], names=["node", "other"])

    return _met(vectors, "space").mapInArrow(spanning, "node long, other long")


def _joined(links: DataFrame) -> DataFrame:
    """``node, component`` of all vectors that have a link."""
    ends = links.select(F.explode(F.array("node", "other")).alias("node"), F.concat_ws("-", "node", "other").alias("link"))
    return connected_components(ends.select("node"), ends, "node", "link")


def _links_inside(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: for each member of a component, all vectors of it within the threshold."""

    def count(batches):
        for group in groups(batches):
            nodes, copies, side = (group.column(i).to_numpy() for i in (1, 3, 4))
            units = _matrix(group.column(2))
            near = units @ units.T >= threshold
            near &= (nodes[:, None] != nodes) if (side == 0).all() else (side[:, None] != side)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(near @ copies)], names=["node", "links"])

    rows = _met(components.join(vectors, "node"), "component")
    return rows.mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def embedding_duplicates(
    table: DataFrame,
    threshold: float = 0.93,
    room: int = 8,
    most: int = 32,
    rounds: int = 5,
    recall: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    ``room`` neighbours are kept per vector, and up to ``most`` while they are all links. While the audit
    finds less than ``recall`` of the links, the search is repeated with other planes, three times at most;
    after that all pairs are compared.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable by links, its own included) and ``kept`` (whether that is its own). Vectors
    that are null, zero, without an id or a label, or hold null or non-finite numbers link with nothing. Vectors of
    different dimensions are not compared. Rows that repeat an id are separate copies of a vector.
    """
    rows = table.select(
        F.col(id_col).alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).alias("vector"),
        (_usable(label_col, vector_col) & F.col(id_col).isNotNull()).alias("usable"),
    )
    rows = rows.withColumn("content", F.struct(F.xxhash64("label", "vector"), F.xxhash64(F.lit(2), "label", "vector")))
    vectors = materialize(distinct_vectors(rows.where("usable")), "vectors")
    near = None
    for attempt in range(4):
        trees = range(4 * attempt, 4 * attempt + 4)
        searched = vectors.withColumn("group", F.col("node"))
        while True:
            graph = neighbour_graph(searched, threshold, room, most, rounds, trees)
            found = graph.where(F.col("cosine") >= threshold).select("node", "other")
            if near is not None and found.isEmpty():
                break
            near = found if near is None else near.unionByName(found)
            components = _joined(near)
            # Two vectors may both list their own groups alone, so groups are searched for links to others.
            searched = vectors.join(components.withColumnRenamed("component", "group"), "node")
        if audited_recall(vectors, components, threshold) >= recall:
            break
    else:
        components = _joined(all_pairs_links(vectors, threshold))
    counted = _links_inside(vectors, components, threshold)
    classes = (
        vectors.select("content", "node", "copies")
        .join(components, "node", "left")
        .join(counted, "node", "left")
        .select(
            "content",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = rows.where("usable").select("id", "content").join(classes, "content").select("id", "n_links", "component_id")
    alone = rows.where(~F.col("usable")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    result = linked.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    return result.withColumnRenamed("id", id_col)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, compared within its label."""
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"))

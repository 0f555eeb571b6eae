"""Nearest neighbours by inner product over a neighbour graph (NN-descent).

Every vector starts with the closest vectors it meets in random blocks: vectors are sorted
by the random directions they point to most, and cut into blocks of fixed size. NN-descent
then joins neighbours of neighbours: around each vector, all that are linked to it are
compared with each other, and each keeps the closest it has met. Rounds go on until few links
change. A query starts at its own place in the graph and moves greedily: it compares the
neighbours of the closest vectors found so far, and stops when none of those is new.

Blocks and joins have bounded size however vectors cluster, since sorted rows are cut
every ``BLOCK`` rows. Equal vectors are one node of the graph and come back as single
rows at the end.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import saved, whole_groups

BLOCK = 1024
#: Times that vectors are dealt into blocks, links per vector, and closest links that are joined.
DEALS, DEGREE, JOINED = 32, 24, 8
#: Deals made at once, each of which takes a copy of all vectors on disk.
DEALS_AT_ONCE = 8
#: Joining ends with the round that changes no more than this share of the links.
FEW = 0.001
#: Closest vectors that a query keeps and looks around while it searches.
WIDTH = 64


def _packed(vectors: np.ndarray) -> list[bytes]:
    """Each vector in half precision, over its own largest component, which comes first."""
    # Components outside this range, which only double precision can hold, count as its ends.
    largest = np.clip(np.abs(vectors).max(axis=1, keepdims=True), 1e-35, 1e35)
    scaled = np.clip(vectors / largest, -1, 1).astype(np.float16)
    return [a.tobytes() + b.tobytes() for a, b in zip(largest.astype(np.float32), scaled)]


def _vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(scaled vectors, their largest components), precise enough to find candidates.

    Links are only compared with others of the same node, so a score leaves out the
    largest component of the node's own vector.
    """
    data = np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1)
    return data[:, 2:].astype(np.float32), np.ascontiguousarray(data[:, :2]).view(np.float32).ravel()


def _closest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k greatest entries of each row, or all if fewer."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.repeat(np.arange(len(scores)), k), columns.ravel()


def _links(node: np.ndarray, other: np.ndarray, score: np.ndarray, fresh: np.ndarray | None = None) -> pa.RecordBatch:
    """Links, which are fresh until the vectors around them have been compared."""
    fresh = np.ones(len(node), bool) if fresh is None else fresh
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score.astype(np.float32)), pa.array(fresh)],
                                      ["node", "other", "score", "fresh"])


LINKS = "node long, other long, score float, fresh boolean"


def _in_blocks(rows: DataFrame, keep: int) -> DataFrame:
    """Links of each node to the closest others in its block; rows are (key, node, vector), sorted by key."""
    def compare(batches):
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                new = batch.column("node").to_numpy(), *_vectors(batch.column("vector"))
                held = new if held is None else tuple(map(np.concatenate, zip(held, new)))
            while held is not None and (len(held[0]) >= 2 * BLOCK or batch is None):
                size = BLOCK if len(held[0]) >= 2 * BLOCK else len(held[0])
                node, vector, largest = (x[:size] for x in held)
                held = tuple(x[size:] for x in held) if size < len(held[0]) else None
                scores = vector @ vector.T * largest
                scores[node[:, None] == node] = -np.inf
                a, b = _closest(scores, keep)
                fine = np.isfinite(scores[a, b])
                yield _links(node[a[fine]], node[b[fine]], scores[a, b][fine])

    return rows.select("node", "vector").mapInArrow(compare, LINKS)


def _best(links: DataFrame, k: int) -> DataFrame:
    """The k closest distinct others of each node, as arrays in order."""
    def choose(batches):
        for table in whole_groups(batches, "node"):
            links = [table.column(c).to_numpy() for c in ("node", "other", "score", "fresh")]
            # Equal links have equal scores up to rounding; one that is not fresh stays.
            order = np.lexsort((links[3], links[1], links[0]))
            node, other = links[0][order], links[1][order]
            order = order[np.r_[True, (node[1:] != node[:-1]) | (other[1:] != other[:-1])]]
            node, other, score, fresh = (x[order] for x in links)
            order = np.lexsort((other, -score, node))
            node, other, score, fresh = node[order], other[order], score[order], fresh[order]
            starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            place = np.arange(len(node)) - np.repeat(starts, np.diff(np.r_[starts, len(node)]))
            yield _links(node[place < k], other[place < k], score[place < k], fresh[place < k])

    return links.repartition("node").sortWithinPartitions("node").mapInArrow(choose, LINKS)


def _start(nodes: DataFrame, dimensions: int, count: int, turns: range) -> DataFrame:
    """Links found in random blocks of nearby vectors, dealt anew for each turn."""
    levels = max(1, int(np.ceil(np.log(max(2, count / BLOCK)) / np.log(32))))

    def deal(batches):
        for batch in batches:
            vector, _ = _vectors(batch.column("vector"))
            for turn in turns:
                directions = np.random.default_rng(turn).standard_normal((levels, 32, dimensions)).astype(np.float32)
                key = np.full(len(vector), turn, np.int64)
                for level in directions:
                    key = key * 32 + (vector @ level.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("node"), batch.column("vector")],
                                                 ["key", "node", "vector"])

    dealt = nodes.select("node", "vector").mapInArrow(deal, "key long, node long, vector binary")
    # Sorting by node too lets one crowded direction spread over several tasks.
    return _in_blocks(dealt.repartitionByRange("key", "node").sortWithinPartitions("key", "node"), DEGREE)


def _descend(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round of NN-descent: compare vectors linked to the same one, unless both links are old.

    Only links closer than the last one that a node has are returned.
    """
    nearest = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    close = graph.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= JOINED)
    members = (close.select(F.col("node").alias("key"), F.col("other").alias("node"), "fresh")
                    .unionByName(close.select(F.col("other").alias("key"), "node", "fresh"))
                    .groupBy("key", "node").agg(F.max("fresh").alias("fresh")))
    last = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= DEGREE, F.min("score")).alias("last"))
    known = nodes.select("node", "vector").join(last, "node", "left") \
                 .select("node", "vector", F.coalesce("last", F.lit(float("-inf")).cast("float")).alias("last"))

    def around(batches):
        for table in whole_groups(batches, "key"):
            key, node, fresh, last = (table.column(c).to_numpy() for c in ("key", "node", "fresh", "last"))
            vector, largest = _vectors(table.column("vector").combine_chunks())
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]).tolist()
            found = []
            for start, stop in zip(starts, [*starts[1:], len(key)]):
                for a in range(start, stop, BLOCK):
                    part = slice(a, min(stop, a + BLOCK))
                    if fresh[part].any():
                        scores = vector[part] @ vector[part].T * largest[part]
                        closer = (scores > last[part, None]) & (fresh[part, None] | fresh[part])
                        np.fill_diagonal(closer, False)
                        i, j = np.nonzero(closer)
                        found.append((node[a + i], node[a + j], scores[i, j]))
            if found:
                yield _links(*map(np.concatenate, zip(*found)))

    met = members.join(known, "node").select("key", "node", "fresh", "last", "vector")
    return met.repartition("key").sortWithinPartitions("key", "node").mapInArrow(around, LINKS)


def _converged(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """The graph after as many rounds of NN-descent as it takes until few links change."""
    old, links = F.lit(False).alias("fresh"), graph.count()
    while True:
        met = _descend(graph, nodes)
        graph = saved(_best(graph.select("node", "other", "score", old).unionByName(met), DEGREE), "neighbour-graph")
        if graph.where("fresh").count() <= FEW * links:
            return graph


def _search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Greedy search from each query's own links; (node, other, score) with the query as node."""
    found = saved(graph.join(queries, "node", "left_semi").withColumn("fresh", F.lit(True)), "search-start")
    while not (front := found.where("fresh")).isEmpty():
        reached = (front.select(F.col("node").alias("query"), F.col("other").alias("node"))
                        .join(graph.select("node", "other"), "node")
                        .select(F.col("query").alias("node"), "other").distinct().where("node <> other")
                        .join(found.select("node", "other"), ["node", "other"], "left_anti"))
        scored = (reached.join(nodes.select(F.col("node").alias("other"), F.col("vector").alias("there")), "other")
                         .join(nodes.select("node", "vector"), "node").select("node", "other", "vector", "there"))

        def score(batches):
            for batch in batches:
                if batch.num_rows:
                    (vector, _), (there, largest) = _vectors(batch.column("vector")), _vectors(batch.column("there"))
                    yield _links(batch.column("node").to_numpy(), batch.column("other").to_numpy(),
                                 np.einsum("ij,ij->i", vector, there) * largest)

        seen = found.withColumn("fresh", F.lit(False))
        found = saved(_best(seen.unionByName(scored.mapInArrow(score, LINKS)), k), "search-found")
    return found


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k nearest rows found for each row where ``is_query`` holds.

    Nearness is the inner product, computed in double precision on the original vectors;
    ties go to the smaller id. A query is no neighbour of itself, though equal vectors are.
    Null, zero and empty vectors and those with null or non-finite items take no part,
    neither do rows without an id or vectors of another length than most. Ids are unique.
    The graph is built for vectors of similar length (norm).
    """
    item = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    valid = F.forall(item, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(item, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & F.coalesce(valid, F.lit(False))) \
                  .select(F.col(id_col).alias("id"), F.col(vector_col).alias("exact"), F.expr(is_query).alias("query"))
    sizes = rows.groupBy(F.size("exact").alias("size")).agg(F.count(F.lit(1)).alias("n")) \
                .orderBy(F.desc("n"), "size").first()
    dimensions, count = sizes or (1, 0)
    rows = rows.where(F.size("exact") == dimensions)

    def packed(batches):
        for batch in batches:
            vector = batch.column("exact")
            flat = vector.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vector), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(_packed(flat), pa.binary())],
                                             ["node", "query", "vector"])

    # The least id of equal vectors stands for them all.
    alike = rows.groupBy("exact").agg(F.min("id").alias("node"), F.max("query").alias("query"))
    nodes = saved(alike.select("node", "query", "exact").mapInArrow(packed, "node long, query boolean, vector binary"), "vectors")
    graph = None
    for first in range(0, DEALS, DEALS_AT_ONCE):
        links = _start(nodes, dimensions, count, range(first, first + DEALS_AT_ONCE))
        graph = saved(_best(links if graph is None else graph.unionByName(links), DEGREE), "neighbour-graph")
    graph = _converged(graph, nodes)
    found = _search(graph, nodes, nodes.where("query").select("node"), max(WIDTH, k + 4))

    members = saved(rows.join(alike.select("exact", "node"), "exact").select("id", "node", "query", "exact"), "members")
    # Of equal vectors, only the k + 1 smallest ids can be among the nearest.
    first = members.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("id"))) \
                   .where(F.col("place") <= k + 1).select("node", "id", "exact")
    itself = nodes.where("query").select("node", F.col("node").alias("other"))
    near = found.select("node", "other").unionByName(itself) \
                .join(first.select(F.col("node").alias("other"), "id", F.col("exact").alias("there")), "other")
    exact = F.aggregate(F.zip_with("exact", "there", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0),
                        lambda a, b: a + b)
    pairs = members.where("query").select(F.col("id").alias("query_id"), "node", "exact").join(near, "node") \
                   .where(F.col("query_id") != F.col("id")).select("query_id", "id", exact.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k) \
                .select("query_id", "rank", F.col("id").alias(id_col), "score")

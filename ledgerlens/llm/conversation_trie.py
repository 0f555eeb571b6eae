"""Merge conversations that begin alike into a prefix tree, with totals for each subtree.

Each distinct sequence of first turns is a node. To add up a subtree, a node would have to
report to all its ancestors, which is quadratic in the length of a conversation. So depths
are cut into bands. Nodes report only to ancestors in their own band; the topmost nodes of
the bands then pass their totals on to each other, and from there to the band above. With
bands as high as the root of the greatest depth, a node sends about that many rows and the
number of steps is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import saved

ROOT = bytes(16)
_PREFIXES = ("conv_id bigint, depth int, node binary, parent binary, size bigint, band array<binary>, "
             "above array<binary>, tops array<binary>, ends boolean")
_ARROW = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
                    ("size", pa.int64()), ("band", pa.list_(pa.binary())), ("above", pa.list_(pa.binary())),
                    ("tops", pa.list_(pa.binary())), ("ends", pa.bool_())])


def _prefixes(height: int):
    """Name every prefix of conversations that arrive turn by turn, each opened by a row without a turn.

    ``band`` holds the prefix and its ancestors in the same band. The topmost prefix of a
    band also carries ``above``, its ancestors in the band above, and ``tops``, itself and
    the topmost prefixes of higher bands but the first. Only these lists are kept in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict | None = None
        tops: list[bytes] = []
        for batch in batches:
            rows = []
            for conv, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
                if held is not None:
                    rows.append(held | {"ends": turn is None})
                if turn is None:
                    tops = []
                    held = {"conv_id": conv, "depth": 0, "node": ROOT, "parent": None, "size": 0, "band": [ROOT],
                            "above": [], "tops": []}
                    continue
                depth, parent = held["depth"] + 1, held["node"]
                node = blake2b(parent + turn, digest_size=16).digest()
                first = depth % height == 0
                if first:
                    tops = [*tops, node]
                held = {"conv_id": conv, "depth": depth, "node": node, "parent": parent, "size": size,
                        "band": [node] if first else [*held["band"], node],
                        "above": held["band"] if first else [], "tops": tops if first else []}
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
        if held is not None:
            yield pa.RecordBatch.from_pylist([held | {"ends": True}], schema=_ARROW)

    return run


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      height: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of ``turns`` (conv_id, turn, role, text): its nodes, and where conversations end.

    Nodes have one row per distinct sequence of first turns, from the empty one (depth 0):
    ``node``, ``conv_id`` (least conversation beginning so, which with ``depth`` gives the
    texts), ``depth``, ``parent``, ``parent_conv_id``, ``n_convs`` (conversations beginning
    so), ``n_children``, and over the subtree with its top ``n_leaves`` (childless nodes)
    and ``saved_bytes`` (bytes of turn text that need not be repeated). The second table
    has one row per conversation: ``conv_id`` and the ``node`` it ends at.

    Turns are ordered by number, null first; turns of equal number, repeated rows included,
    all count, in an order fixed by their content. Null roles and texts equal empty ones.
    Turns without a conv_id take no part. ``conversations`` may name (conv_id) further
    conversations without turns, which end at the root. Without any conversation there are
    no nodes. Other columns are not read. ``height`` is the bands' height.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), F.col("turn"),
        F.unhex(F.substring(content, 1, 32)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    known = told.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")))
    openings = known.distinct().select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                       F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("size"))
    if height is None:
        deepest = told.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
        height = max(2, math.isqrt(deepest) + 1)
    rows = (openings.unionByName(told).repartition("conv_id")
                    .sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "digest"))
    prefixes = saved(rows.select("conv_id", "digest", "size").mapInArrow(_prefixes(height), _PREFIXES), "conversation-prefixes")

    # All keys follow from the node, so this is one partial sum per node and task.
    nodes = prefixes.groupBy("node", "depth", "parent", "size", "band", "above", "tops").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"))
    nodes = saved(nodes.withColumn("n_leaves", (F.col("n_ends") == F.col("n_convs")).cast("long"))
                       .withColumn("saved_bytes", (F.col("n_convs") - 1) * F.col("size")), "conversation-nodes")

    def summed(reports: DataFrame) -> DataFrame:
        return reports.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))

    def report(frame: DataFrame, to: str) -> DataFrame:
        return frame.select(F.explode(to).alias("node"), "n_leaves", "saved_bytes")

    in_band = summed(report(nodes, "band"))
    tops = nodes.where(F.size("tops") > 0).select("node", "above", "tops")
    whole = summed(report(tops.join(in_band, "node"), "tops"))
    subtree = summed(in_band.unionByName(report(tops.join(whole, "node"), "above")))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = (nodes.select("node", "conv_id", "depth", "parent", "n_convs").join(subtree, "node").join(children, "node", "left")
                 .join(parents, "parent", "left"))
    return (tree.select("node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs",
                        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_bytes"),
            prefixes.where("ends").select("conv_id", "node"))

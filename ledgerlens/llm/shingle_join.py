"""Link documents whose sets of word shingles overlap almost entirely.

The join is exact: every pair of texts at or above the threshold is found.

1. Each text becomes its set of hashed shingles. Equal sets form one class.
2. Sets are banded by size. Within a band the hash space is cut into more ranges
   than two linked sets can differ in, so linked sets agree on a whole range. The
   hash of each range is a key; sets sharing a key fall into one cluster.
3. A cluster is dealt into tiles of bounded size, per size band. Tiles of the same or
   neighbouring bands are compared in pairs, first by one bitmap per set: counting bits
   bounds the overlap from above, so sets that stay apart cannot be linked. That leaves
   small clusters of likely copies, and only their sets are sent out and intersected.
   A tile returns the links that join its sets into groups, never all pairs.

Clusters and groups come from connected components, so a group of any size costs one
row per member and key. Memory in a task depends on the tile size alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.byte_hashes import FOLDED_CODES, mixed, range_hashes, running_hash, text_chunks
from ledgerlens.llm.tables import bound_batches, saved, whole_groups
from ledgerlens.operators.graph import connected_components

#: Sizes of a band lie within this ratio of each other.
BAND_RATIO = 1.25
#: Shingles and sets that a tile aims to hold. A set of a large cluster is sent once for each
#: tile it is compared with, so tiles are as large as a task's memory easily allows: a pair of
#: them takes 32 MB, and some 100 MB with the copies made while comparing.
TILE_SHINGLES = 2_000_000
TILE_SETS = 10_000
#: Ids that may be broadcast; two million take about 100 MB.
BROADCAST_IDS = 2_000_000
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    Words are runs of bytes other than blanks, with A-Z taken as a-z. A text with
    fewer than ``width`` words is one shingle, one without words is empty.
    """
    for _, data, offsets in text_chunks(texts):
        inside = ~_SPACES[data]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens, closes = inside.copy(), np.zeros(len(data) + 1, bool)
        opens[1:] &= ~inside[:-1]
        opens[first] = inside[first]
        closes[1:] = inside
        closes[1:-1] &= ~inside[1:]
        closes[first[1:]] = inside[first[1:] - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes)
        words = range_hashes(running_hash(data, FOLDED_CODES), start, end)
        limits = np.searchsorted(start, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = mixed(runs + words[k:k + len(runs)])
        for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for word in words[a:b]:
                    whole = mixed(np.array([whole ^ word]))[0]
                yield np.array([whole])
            else:
                yield runs[:0]


def digest(shingles: np.ndarray) -> int:
    """One 64-bit value per set, equal for equal sets."""
    return int(mixed(np.array([shingles.sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _as_long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


class _Bands:
    """Size bands, and how many shingles linked sets of a band can differ in."""

    def __init__(self, threshold: Fraction, largest: int):
        self.threshold, edges = threshold, [1]
        while edges[-1] <= largest:
            edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
        self.edges = np.array(edges)

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def differing(self, band: int) -> int:
        """The most shingles held by only one of two linked sets, the smaller one in this band."""
        small = int(self.edges[band + 1]) - 1
        return int(small / self.threshold) - small

    def lower(self, size: int) -> range:
        """Bands of the sets, no larger than this one, that can be linked to it."""
        return range(self.of(-int(-(size * self.threshold) // 1)), self.of(size) + 1)


def _range_keys(shingles: np.ndarray, band: int, differ: int) -> np.ndarray:
    """Keys of which two linked sets share at least one, for the given band.

    With ``spare`` ranges more than linked sets can differ in, at least spare + 1
    ranges agree. Ranges with few shingles say little, so each set leaves out its
    ``spare`` lightest ones (and keeps those as heavy as the next). Of two linked sets,
    take the one that keeps fewer weights: it leaves out ``spare`` ranges at most, so it
    keeps one that agrees, and so does the other.
    """
    spare = 2 + differ // 6
    parts = differ + 1 + spare
    cuts = np.arange(parts + 1, dtype=np.float64) * (2.0 ** 32 / parts)
    at = np.searchsorted((shingles >> np.uint64(32)).astype(np.float64), cuts)
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mixed(shingles), out=sums[1:])
    where = np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)
    keys = mixed(sums[at[1:]] - sums[at[:-1]] + mixed(where))
    weights = np.diff(at)
    return keys[weights >= np.partition(weights, spare)[spare]]


def _shared_keys(sets: DataFrame, id_col: str, text_col: str, width: int, bands: _Bands) -> DataFrame:
    def keys(batches):
        for batch in batches:
            found, owners = [], []
            for shingles in shingle_sets(batch.column(0), width):
                if len(shingles):
                    own = [_range_keys(shingles, band, differ) for band in bands.lower(len(shingles))
                           if (differ := bands.differing(band))]
                    found += own
                    owners.append(np.full(sum(map(len, own)), digest(shingles), np.int64))
            if found:
                yield pa.RecordBatch.from_arrays([_as_long(np.concatenate(found)), pa.array(np.concatenate(owners))],
                                                 ["key", "digest"])

    return sets.select(text_col).mapInArrow(keys, "key long, digest long")


def _clusters(keys: DataFrame) -> DataFrame:
    """(node, component): sets linked by shared keys, through each key's least set."""
    def stars(batches):
        for table in whole_groups(batches, "key"):
            key, owner = (table.column(k).to_numpy() for k in (0, 1))
            first = np.r_[True, key[1:] != key[:-1]]
            hub = owner[np.flatnonzero(first)][np.cumsum(first) - 1]
            pairs = np.unique(np.stack([owner, hub])[:, owner != hub], axis=1)
            if pairs.size:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["src", "dst"])

    dealt = keys.repartition("key").sortWithinPartitions("key", "digest")
    return connected_components(saved(dealt.mapInArrow(stars, "src long, dst long"), "shingle-stars"))


def _bitmap(shingles: np.ndarray) -> bytes:
    """One bit per hash value modulo a power of two, four to eight times as many bits as shingles."""
    bits = 1 << max(6, (4 * len(shingles) - 1).bit_length())
    flags = np.zeros(bits, np.uint8)
    flags[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(flags).tobytes()


def _folded(bitmap: bytes, size: int) -> np.ndarray:
    """The bitmap that the same set has with ``size`` bytes, which divides its own size."""
    return np.bitwise_or.reduce(np.frombuffer(bitmap, np.uint8).reshape(-1, size))


def _tile_links(side: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], threshold: Fraction,
                sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links (i, j) that join the linked sets of two tiles.

    Members come in order of size. Without their sets, those count as linked whose bitmaps
    leave room for the threshold.
    """
    group, links = np.arange(len(sizes)), []
    up, down = threshold.numerator, threshold.denominator
    reach = np.searchsorted(sizes, sizes * down // up, "right").tolist()
    lengths = np.array(list(map(len, bitmaps)))
    for length in np.unique(lengths).tolist():
        # Larger partners are folded to the length of these bitmaps.
        first, last = np.searchsorted(lengths, [length, length + 1]).tolist()
        maps = np.stack([_folded(b, length) for b in bitmaps[first:reach[last - 1]]]).view(np.uint64)
        for i in range(first, last):
            others = np.arange(i + 1, reach[i])
            others = others[(group[others] != group[i]) & ((side[others] != side[i]) | (side[i] == 2))]
            if not len(others):
                continue
            # Each bit set in one map alone stands for a shingle that the other set lacks.
            most = sizes[i] - np.bitwise_count(maps[i - first] & ~maps[others - first]).sum(axis=1, dtype=np.int64)
            for j in others[(up + down) * most >= up * (sizes[i] + sizes[others])].tolist():
                if group[i] == group[j]:
                    continue
                if sets is not None:
                    a, b = sets[i], sets[j]
                    at = np.searchsorted(b, a)
                    both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                    if both * down < up * (len(a) + len(b) - both):
                        continue
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _tiles(classes: DataFrame, bands: _Bands) -> DataFrame:
    """(id, tiles): the tile pairs that each class takes part in, from its size and cluster alone."""
    edges = bands.edges.tolist()
    band = F.expr(f"array_position(transform(array({','.join(map(str, edges))}), e -> e <= n), false) - 2")
    band = F.when(F.col("n") >= edges[-1], len(edges) - 1).otherwise(band).cast("int")
    placed = classes.select("id", "digest", "n", "component", band.alias("band"))
    # A cluster that fits into one tile is compared as it is, so each of its sets is sent once.
    cluster = Window.partitionBy("component")
    whole = F.sum("members").over(cluster) * F.max("largest").over(cluster) <= TILE_SHINGLES
    whole &= F.sum("members").over(cluster) <= TILE_SETS
    counts = (placed.groupBy("component", "band")
                    .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("members"), F.max("n").alias("largest"))
                    .select("component", "band", whole.alias("whole"), F.ceil(F.greatest(F.col("total") / TILE_SHINGLES,
                                                                   F.col("members") / TILE_SETS)).cast("int").alias("tiles")))
    reach = int(np.ceil(np.log(float(1 / bands.threshold)) / np.log(BAND_RATIO))) + 1
    near = (counts.select("component", F.col("band").alias("other"), "tiles", "whole",
                          F.explode(F.sequence(F.col("band") - reach, F.col("band") + reach)).alias("band"))
                  .groupBy("component", "band")
                  .agg(F.collect_list(F.struct("other", "tiles")).alias("near"), F.first("whole").alias("whole")))
    own = F.pmod(F.xxhash64("digest"), F.lit(1 << 30))
    # One row per pair of tiles that a set takes part in: (band, tile) with (other band, other tile).
    pairs = F.expr("""if(whole, array(struct(0 as band1, 0 as tile1, 0 as band2, 0 as tile2, 2 as side)), flatten(transform(near, o -> transform(sequence(0, o.tiles - 1), t ->
        if(struct(o.other, t) < struct(band, tile),
           struct(o.other as band1, t as tile1, band as band2, tile as tile2, 1 as side),
           struct(band as band1, tile as tile1, o.other as band2, t as tile2,
                  if(o.other = band and t = tile, 2, 0) as side))))))""")
    named = "transform(pairs, p -> struct(xxhash64(component, p.band1, p.tile1, p.band2, p.tile2) as pair, p.side as side))"
    return (placed.join(near, ["component", "band"])
                  .withColumn("tile", (own % F.expr("filter(near, o -> o.other = band)[0].tiles")).cast("int"))
                  .withColumn("pairs", pairs).select("id", F.expr(named).alias("tiles")))


def _compared(docs: DataFrame, classes: DataFrame, bands: _Bands, width: int, exact: bool) -> DataFrame:
    """Links (src, dst) between sets of the same cluster; unless ``exact``, those that bitmaps cannot rule out.

    ``classes`` is a stored table (id, digest, n, component). The text with a class's id is read for it.
    """
    def gather(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([digest(s) for s in sets], pa.int64()), pa.array(map(len, sets), pa.int64()),
                 pa.array([(s.tobytes() if exact else _bitmap(s)) if len(s) else None for s in sets], pa.binary())],
                ["tiles", "digest", "n", "content"])

    def compare(batches):
        for table in whole_groups(batches, "pair"):
            pair, side, owner, size = (table.column(c).to_numpy() for c in ("pair", "side", "digest", "n"))
            content, links = table.column("content"), []
            at = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1).tolist(), len(pair)]
            for a, b in zip(at[:-1], at[1:]):
                if b - a > 1:
                    order = a + np.argsort(size[a:b], kind="stable")
                    found = content.take(pa.array(order)).to_pylist()
                    sets = [np.frombuffer(x, np.uint64) for x in found] if exact else None
                    bitmaps = list(map(_bitmap, sets)) if exact else found
                    links += [(owner[order[i]], owner[order[j]])
                              for i, j in _tile_links(side[order], size[order], bitmaps, bands.threshold, sets)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["src", "dst"])

    # Unless there are very many, the classes' ids are broadcast, so that texts of no cluster are never shuffled.
    ids = classes.select("id")
    if classes.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    sets = (docs.join(ids, "id", "left_semi").join(_tiles(classes, bands), "id").select("tiles", "text")
                .mapInArrow(gather, "tiles array<struct<pair:long,side:int>>, digest long, n long, content binary")
                .where("content IS NOT NULL"))
    dealt = sets.select(F.explode("tiles").alias("tile"), "digest", "n", "content").select("tile.*", "digest", "n", "content")
    return dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "src long, dst long")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                 threshold: float | str = "0.8") -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    ``component_id`` is the least id reachable through documents whose Jaccard
    similarity is at least ``threshold``, itself included. Null, empty and blank texts
    have no shingles and are linked with nothing. Rows with a null id or a repeated id
    are kept; a null id is never a component's id unless the component has no other.
    Other columns of ``docs`` are ignored. Texts are compared by 64-bit hashes.
    """
    bound_batches(docs.sparkSession)
    threshold = Fraction(str(threshold))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measure(batches):
        for batch in batches:
            sets = [(len(s), digest(s)) for s in shingle_sets(batch.column(1), width)]
            n, d = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(d, pa.int64())],
                                             ["id", "n", "digest"])

    id_type = docs.schema["id"].dataType.simpleString()
    measured = saved(docs.mapInArrow(measure, f"id {id_type}, n long, digest long"), "shingle-sizes")
    classes = measured.where("n > 0").groupBy("digest").agg(F.min("id").alias("least"), F.max("n").alias("n"))
    bands = _Bands(threshold, measured.agg(F.max("n")).first()[0] or 1)
    clusters = _clusters(_shared_keys(docs, "id", "text", width, bands))
    clustered = saved(classes.join(clusters, classes["digest"] == clusters["node"])
                             .select(F.col("least").alias("id"), "digest", "n", "component"), "shingle-clusters")

    # The least id of a class stands for it; a repeated id may bring other texts, which do no harm.
    likely = connected_components(saved(_compared(docs, clustered, bands, width, exact=False), "likely-links"))
    copies = saved(clustered.drop("component").join(likely, F.col("digest") == F.col("node")).drop("node"), "likely-copies")
    links = saved(_compared(docs, copies, bands, width, exact=True), "shingle-links")
    groups = connected_components(links)
    least = (groups.join(classes, groups["node"] == classes["digest"])
                   .select("node", "component", F.col("least").alias("id")))
    least = least.join(least.groupBy("component").agg(F.min("id").alias("component_id")), "component")
    named = classes.join(least.select(F.col("node").alias("digest"), "component_id"), "digest", "left") \
                   .select("digest", F.coalesce("component_id", "least").alias("component_id"))
    return (measured.join(named, "digest", "left")
                    .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                            F.when(F.col("n") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id"))
                             .alias("component_id")))

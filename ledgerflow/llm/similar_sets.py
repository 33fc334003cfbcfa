"""Joins documents whose sets of word n-grams are similar.

Two documents are linked when the Jaccard similarity of their n-gram sets is
at least ``percent`` hundredths.  Documents meet in tiles:

1. Equal sets are one member, whatever the number of copies.
2. Members that share a min-hash key may be similar.  There are enough keys
   that a pair right at the threshold shares none with a chance below
   ``MISSED``.
3. In a tile each member carries a bitmap of its hashed set.  The set bits in
   which two bitmaps differ bound the overlap from above; pairs that pass
   connect members to clusters.
4. The members of a cluster meet again, with their whole sets: what passes
   the size and bitmap bounds is intersected exactly.

A tile with too many members is cut into slices, each compared within itself.
Then only members outside the tile's largest component still meet the others,
in slices of similar set size, so many near copies of one text cost little
more than their number.  No pair is lost.  A tile yields fewer links than it
has members, not one per pair.

A null text, or one without words, has an empty set and is linked with
nothing.  A text with fewer words than an n-gram is one n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import pieces
from ledgerflow.llm.components import connected_components
from ledgerflow.session import stored

#: Greatest chance that a pair at the threshold shares no key.
MISSED = 1e-10

#: Most min-hashes in a key.  Lower thresholds take fewer, so that a pair at the threshold shares a key about every second time.
KEY_HASHES = 3

#: Members in a tile of bitmaps, and n-grams in a tile of whole sets.
TILE_MEMBERS, TILE_SHINGLES = 4096, 1 << 18

#: Text bytes hashed at once.
HASHED_BYTES = 1 << 19

_U = np.uint64
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=_U)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
_FACTORS = _RANDOM.integers(1, 1 << 63, 1024, dtype=_U) | _U(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=_U)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct ``width``-word n-grams."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    # A word's hash is the difference of running sums, shifted to the word's start.
    space = np.concatenate([[True], _SPACES[data], [True]])
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    starts = np.flatnonzero(~space[1:-1] & (space[:-2] | breaks[:-1]))
    ends = np.flatnonzero(~space[1:-1] & (space[2:] | breaks[1:])) + 1
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), dtype=_U)])
    words = _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    first = np.searchsorted(starts, offsets)
    last = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(words))
    grams = np.zeros(len(words), dtype=_U)
    for k in range(width):
        inside = np.minimum(at + k, len(words) - 1)
        grams += np.where(at + k < last, words[inside] * _FACTORS[k], _U(0))
    whole = (at + width <= last) | (at == np.repeat(first[:-1], np.diff(first)))
    grams, counts = _mixed(grams), np.concatenate([[0], np.cumsum(whole)])
    grams = grams[whole]
    return [np.unique(grams[a:b]) for a, b in zip(counts[first[:-1]].tolist(), counts[first[1:]].tolist())]


def bitmap(members: np.ndarray) -> np.ndarray:
    """Parity of the hashes that fall on each bit, as 64-bit words; about as many bits as members."""
    bits = max(64, 1 << (len(members) - 1).bit_length())
    odd = np.bincount((members & _U(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(_U)


def key_shape(percent: int) -> tuple[int, int]:
    """How many keys a set gets, and how many min-hashes each has."""
    similarity = min(percent / 100, 0.999)
    hashes = min(KEY_HASHES, max(1, int(math.log(0.5) / math.log(similarity))))
    return math.ceil(math.log(MISSED) / math.log(1 - similarity ** hashes)), hashes


def _keys(sets: list[np.ndarray], count: int, hashes: int) -> np.ndarray:
    """Min-hash keys of non-empty sets, a row for each."""
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), count), dtype=_U)
    for k in range(count * hashes):
        key, part = divmod(k, hashes)
        keys[:, key] += np.minimum.reduceat(joined * _FACTORS[k], starts) * _FACTORS[-1 - part]
    return _mixed(keys + _FACTORS[:count])


def _profiles(text: Column, width: int, percent: int) -> Column:
    @F.arrow_udf("struct<n_shingles:bigint,digest:bigint,bitmap:binary,keys:array<bigint>>")
    def profiles(texts: pa.Array) -> pa.Array:
        sizes, digests, bitmaps, keys = [], [], [], []
        for _, piece in pieces(texts, HASHED_BYTES):
            sets = shingle_sets(piece, width)
            filled = [own for own in sets if len(own)]
            rows = iter(_keys(filled, *key_shape(percent)).view(np.int64)) if filled else iter(())
            for own in sets:
                sizes.append(len(own))
                digests.append(int(_mixed(own + _FACTORS[0]).sum(dtype=_U).view(np.int64)))
                bitmaps.append(bitmap(own).tobytes() if len(own) else None)
                keys.append(next(rows) if len(own) else None)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(bitmaps, pa.binary()),
                                           pa.array(keys, pa.list_(pa.int64()))], ["n_shingles", "digest", "bitmap", "keys"])

    return profiles(text)


def connect(sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int, sets: list[np.ndarray] | None = None) -> np.ndarray:
    """Labels of the members, ordered by size, of one tile: equal where a chain
    of pairs connects them that pass the bounds and, with ``sets``, the exact test."""
    labels = np.arange(len(sizes))
    widths = np.array([len(own) for own in bitmaps])
    by_width = {width: (first := int(np.searchsorted(widths, width)), np.stack(bitmaps[first:int(np.searchsorted(widths, width, "right"))]))
                for width in np.unique(widths).tolist()}
    lowest = np.searchsorted(100 * sizes, percent * sizes)
    for i in range(1, len(sizes)):
        for width, (first, rows) in by_width.items() if lowest[i] < i else ():
            if not widths[lowest[i]] <= width <= widths[i]:
                continue
            low, high = max(first, int(lowest[i])), min(first + len(rows), i)
            differing = np.bitwise_count(rows[low - first:high - first] ^ np.bitwise_xor.reduce(bitmaps[i].reshape(-1, width))).sum(axis=1, dtype=np.int64)
            both = sizes[low:high] + sizes[i]
            near = low + np.flatnonzero(((100 + percent) * (both - differing) >= 2 * percent * both) & (labels[low:high] != labels[i]))
            while len(near):
                j = near[0]
                if sets is None or (100 + percent) * common(sets[i], sets[j]) >= percent * (sizes[i] + sizes[j]):
                    labels[labels == labels[j]] = labels[i]
                    near = near[labels[near] != labels[i]]
                else:
                    near = near[1:]
    return labels


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays of distinct values."""
    return int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one tile at a time from batches that are ordered by tile."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        tiles = table["tile"].to_numpy()
        cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist()]
        for start, stop in zip(cuts, cuts[1:]):
            yield table.slice(start, stop - start)
        rest = table.slice(cuts[-1])
    if rest is not None:
        yield rest


def _connected(tiled: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the members of each ``tile`` of
    ``tiled``; it has ``member``, and either ``bitmap`` or the whole ``shingles``."""
    whole = "shingles" in tiled.columns

    def connect_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            if len(rows) > 1:
                members, sets = rows["member"].to_numpy(), None
                packed = rows["shingles" if whole else "bitmap"].to_pylist()
                arrays = [np.frombuffer(own, dtype=_U) for own in packed]
                sizes = np.array([len(own) for own in arrays]) if whole else rows["n_shingles"].to_numpy()
                order = np.argsort(sizes, kind="stable")
                if whole:
                    sets = [arrays[k] for k in order]
                    arrays = [bitmap(own) for own in arrays]
                labels = connect(sizes[order], [arrays[k] for k in order], percent, sets)
                heads = members[order][labels]
                linked = heads != members[order]
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(members[order][linked]), pa.array(heads[linked])], ["a", "b"])

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(connect_tiles, "a bigint, b bigint")


def _places(own: Column, band: Column, member_slice: Column, others: str, tile) -> Column:
    """Tiles in which one slice of a band meets every slice counted in ``others`` of the bands near it."""
    def meet(near: Column) -> Column:
        last = near[others] - 1
        slices = F.when(last >= 0, F.sequence(F.lit(0).cast("bigint"), last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(slices, lambda other: tile(band, member_slice, near["band"], other))

    return F.flatten(F.transform(own, meet))


def _crowded_tiles(crowded: DataFrame, found: DataFrame, most: int, percent: int) -> DataFrame:
    """``member`` and ``tiles`` of the members that still have to meet in each
    ``cluster``: those outside its largest component, and all of similar size."""
    width = max(math.log(100 / percent), 1e-9) * (1 + 1e-9)  # similar sets are at most one band apart, also after rounding
    placed = stored(crowded.join(found.withColumnRenamed("node", "member"), "member", "left").select(
        "cluster", "member", "_own", F.floor(F.log("n_shingles") / width).alias("_band"), F.coalesce("least", "member").alias("_component")), "crowded_tiles")
    sizes = placed.groupBy("cluster", "_component").agg(F.sum("_own").alias("_size"))
    homes = sizes.groupBy("cluster").agg(F.max(F.struct("_size", "_component")).alias("_home"))
    placed = placed.join(homes, "cluster").withColumn("_stray", F.col("_component") != F.col("_home._component"))
    bands = placed.groupBy("cluster", "_band").agg(
        F.ceil(F.sum("_own") * 2 / most).alias("slices"), F.ceil(F.sum(F.when(F.col("_stray"), F.col("_own")).otherwise(0)) * 2 / most).alias("strays"))
    near = bands.select("cluster", F.explode(F.array(*(F.col("_band") + step for step in (-1, 0, 1)))).alias("_to"), F.struct(F.col("_band").alias("band"), "slices", "strays").alias("_near"))
    near = near.groupBy("cluster", F.col("_to").alias("_band")).agg(F.collect_list("_near").alias("_near"))
    band = F.col("_band")
    everyone, strays = (F.pmod(F.xxhash64("member", F.lit(salt)), F.greatest(F.col(count), F.lit(1))) for salt, count in enumerate(("slices", "strays")))
    met = _places(F.col("_near"), band, everyone, "strays", lambda own, mine, other, theirs: F.xxhash64("cluster", other, theirs, own, mine))
    sought = _places(F.col("_near"), band, strays, "slices", lambda own, mine, other, theirs: F.xxhash64("cluster", own, mine, other, theirs))
    entered = placed.join(bands.join(near, ["cluster", "_band"]), ["cluster", "_band"])
    return entered.select("member", F.when(F.col("_stray"), F.array_union(met, sought)).otherwise(met).alias("tiles")).where(F.size("tiles") > 0)


def linked_members(entered: DataFrame, weight: Column, most: int, percent: int, described: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the similar members of each ``cluster`` that ``entered``
    lists with ``member`` and ``n_shingles``: each ``node`` that is not the
    least of its component, with that ``least``.

    Tiles hold about ``most`` in ``weight``.  ``described`` turns rows of a
    ``member`` and its ``tiles`` into one row for each ``tile``, with the
    member's bitmap or whole set."""
    crowds = entered.groupBy("cluster").agg(F.count("*").alias("_members"), F.sum(weight).alias("_weight")).where("_members > 1")
    met = stored(entered.join(crowds, "cluster").withColumn("_own", weight), "tile_members")

    def dealt(salt: int) -> Column:
        return F.xxhash64("cluster", F.lit(salt), F.pmod(F.xxhash64("member", "cluster", F.lit(salt)), F.ceil(F.col("_weight") / most)))

    # Dealing twice lets the slices of a crowded tile share members, which connects near copies of one text.
    sliced = F.when(F.col("_weight") > most, F.array(dealt(0), dealt(1))).otherwise(F.array(F.xxhash64("cluster")))
    found = connected_components(_connected(described(met.select("member", sliced.alias("tiles"))), percent))
    crowded = met.where(F.col("_weight") > most)
    if crowded.isEmpty():
        return found
    links = _connected(described(_crowded_tiles(crowded, found, most, percent)), percent)
    return connected_components(links.union(found.select("node", "least")))


def link_similar(documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document: the least
    key that a chain of links leads to, its own included.  Keys are distinct integers."""
    profiles = stored(documents.select(key, _profiles(F.col(text), width, percent).alias("_profile")).select(key, "_profile.*"), "set_profiles")
    members = stored(profiles.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(
        F.min(key).alias("member"), F.any_value("bitmap").alias("bitmap"), F.any_value("keys").alias("keys")), "set_members")

    def with_bitmaps(tiled: DataFrame) -> DataFrame:
        return tiled.select("member", F.explode("tiles").alias("tile")).join(members.select("member", "n_shingles", "bitmap"), "member")

    by_key = members.select("member", "n_shingles", F.explode("keys").alias("cluster"))
    clusters = linked_members(by_key, F.lit(1), TILE_MEMBERS, percent, with_bitmaps)
    clustered = clusters.union(clusters.select("least", "least").distinct()).toDF("member", "cluster")

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([own.tobytes() for _, piece in pieces(texts, HASHED_BYTES) for own in shingle_sets(piece, width)], pa.binary())

    def with_sets(tiled: DataFrame) -> DataFrame:
        texts = documents.select(F.col(key).alias("member"), text).join(tiled, "member")
        return texts.select("member", "tiles", shingles(text).alias("shingles")).select("member", F.explode("tiles").alias("tile"), "shingles")

    sized = clustered.join(members.select("member", "n_shingles"), "member")
    links = linked_members(sized, F.col("n_shingles"), TILE_SHINGLES, percent, with_sets)
    heads = members.select("n_shingles", "digest", "member").join(links.withColumnRenamed("node", "member"), "member", "left").select(
        "n_shingles", "digest", F.coalesce("least", "member").alias("_head"))
    return profiles.select(key, "n_shingles", "digest").join(heads, ["n_shingles", "digest"], "left").select(
        key, "n_shingles", F.coalesce("_head", key).alias("component_id"))

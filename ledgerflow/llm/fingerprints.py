"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits.  A bit is set where more than half of a text's word
n-grams, repeats included, have it set in their XXH64 hash.  Fingerprints that
differ in few bits are linked.

1. Equal fingerprints are one member, whatever the number of documents.
2. The bits are cut into two more blocks than may differ, so two near
   fingerprints agree in at least two blocks.  For every two blocks, members
   that agree in both meet in a tile.
3. A tile's members are compared bit-sliced: a plane holds one bit of 64
   members in a word, the words in which a plane differs from a member's bit
   are added to vertical counters by carry-save adders, and a word is abandoned
   once all its members differ too much.

A crowded tile is cut into slices, each compared within itself.  Then only
members outside the tile's largest component still meet the other slices, so
many near copies of one text cost little more than their number.  No pair is
lost.

A null text, or one without words, has fingerprint zero and is linked like any
other.  A text with fewer words than an n-gram is one n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.session import stored

#: Seed of the n-gram hashes.
SEED = 42

#: Members compared with each other in one tile.
TILE_MEMBERS = 8192

#: N-grams whose hash bits are counted at once, and words of 64 members compared at once.
COUNTED_GRAMS, COMPARED_WORDS = 1 << 14, 1 << 15

_U = np.uint64
_ALL = _U(0xFFFFFFFFFFFFFFFF)
_LOW_BITS = np.array([(1 << k) - 1 for k in range(65)], dtype=_U)


def simhash(text: bytes, width: int) -> int:
    """The fingerprint of one UTF-8 text.  A-Z count as a-z, and words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    joined, spans = b" ".join(words), (starts.tolist(), ends[min(width, len(words)) - 1:].tolist())
    total, counts = len(spans[1]), np.zeros(64, dtype=np.int64)
    for at in range(0, total, COUNTED_GRAMS):
        grams = [joined[a:b] for a, b in zip(spans[0][at:at + COUNTED_GRAMS], spans[1][at:at + COUNTED_GRAMS])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), dtype="<u8", count=len(grams))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """``simhash`` of each text as a signed 64-bit integer."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (simhash(text.as_buffer().to_pybytes() if text.is_valid else b"", width) for text in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(values, dtype=_U, count=len(texts)).view(np.int64))

    return fingerprints.asNondeterministic()(text)  # Spark would repeat a deterministic one for each use


def near_pairs(values: np.ndarray, starts: np.ndarray, planes: np.ndarray, low: int, high: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions ``i``, ``j`` whose values differ in at most ``radius``
    bits: ``i`` from ``low`` to ``high``, and ``j`` from ``starts[i]`` up to ``i``."""
    rows = np.arange(low, high)
    first = starts[rows] >> 6
    count = (rows >> 6) - first + 1
    row = np.repeat(rows, count)
    word = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - first, count)
    before, inside = (_LOW_BITS[np.clip(end - 64 * word, 0, 64)] for end in (starts[row], row))
    over, own = ~(inside & ~before), values[row]
    # The counters start so high that one difference too many carries out of the last one.
    depth = radius.bit_length()
    start = (1 << depth) - 1 - radius
    counters = [np.full(len(row), _ALL if start >> k & 1 else 0, dtype=_U) for k in range(depth)]
    for at in range(0, 64, 1 << depth):
        added = [planes[bit][word] ^ (_U(0) - (own >> _U(bit) & _U(1))) for bit in range(at, at + (1 << depth))]
        for k in range(depth):
            carried, total = [], counters[k]
            for a, b in zip(added[::2], added[1::2]):
                mixed = total ^ a
                carried.append(total & a | mixed & b)
                total = mixed ^ b
            counters[k], added = total, carried
        over |= added[0]
        alive = over != _ALL
        if 2 * np.count_nonzero(alive) < len(alive):
            row, word, over, own = row[alive], word[alive], over[alive], own[alive]
            counters = [total[alive] for total in counters]
    hit = np.flatnonzero(over != _ALL)
    at, bit = np.nonzero(np.unpackbits((~over[hit]).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[hit[at]], 64 * word[hit[at]] + bit


def _merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after the labels of ``a`` and ``b`` became the same."""
    while (apart := labels[a] != labels[b]).any():
        a, b = a[apart], b[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]
    return labels


def connect(values: np.ndarray, tiles: np.ndarray, radius: int) -> np.ndarray:
    """Labels of the ``values``, ordered by tile: equal where near values of one tile connect them."""
    count = len(values)
    heads = np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1]]))
    starts = np.repeat(heads, np.diff(np.append(heads, count)))
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-count // 64) * 64), dtype=np.uint8)
    padded[:, :count] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8").astype(_U)
    labels, work, low = np.arange(count), np.cumsum((np.arange(count) >> 6) - (starts >> 6) + 1), 0
    while low < count:
        done = work[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(work, done + COMPARED_WORDS, side="right")))
        labels = _merged(labels, *near_pairs(values, starts, planes, low, high, radius))
        low = high
    return labels


def _links(tiled: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the near members of each ``tile``."""
    def linked(members: np.ndarray, tiles: np.ndarray) -> pa.RecordBatch:
        heads = members[connect(members.view(_U), tiles, radius)]
        apart = heads != members
        return pa.RecordBatch.from_arrays([pa.array(members[apart]), pa.array(heads[apart])], ["a", "b"])

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, tiles = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in batches:
            members = np.concatenate([members, batch["member"].to_numpy()])
            tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
            if len(tiles):  # the last tile may go on in the next batch
                whole = int(np.searchsorted(tiles, tiles[-1]))
                if whole:
                    yield linked(members[:whole], tiles[:whole])
                members, tiles = members[whole:], tiles[whole:]
        if len(tiles):
            yield linked(members, tiles)

    return tiled.select("member", "tile").repartition("tile").sortWithinPartitions("tile").mapInArrow(link_tiles, "a bigint, b bigint")


def _tile_keys(member: Column, radius: int) -> Column:
    """A key for every two blocks of bits, equal where both blocks are."""
    blocks = radius + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    signed = [both - (1 << 64) if both >> 63 else both for both in (a | b for a, b in combinations(masks, 2))]
    return F.array(*(F.xxhash64(F.lit(k), member.bitwiseAND(F.lit(mask).cast("bigint"))) for k, mask in enumerate(signed)))


def _slice(count: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64("member", "tile", F.lit(salt)), F.ceil(count / TILE_MEMBERS))


def near_components(members: DataFrame, radius: int) -> DataFrame:
    """``members`` has distinct integers ``member``.  Returns each ``node``
    that is not the least of its component, with that ``least`` member."""
    entered = members.select("member", F.explode(_tile_keys(F.col("member"), radius)).alias("tile"))
    crowds = entered.groupBy("tile").agg(F.count("*").alias("_members")).where("_members > 1")
    met = stored(entered.join(crowds, "tile"), "fingerprint_tiles")
    sliced = met.select("member", F.xxhash64("tile", _slice(F.col("_members"), 0)).alias("tile"))
    found = connected_components(_links(sliced, radius))
    crowded = met.where(F.col("_members") > TILE_MEMBERS)
    if crowded.isEmpty():
        return found
    placed = crowded.join(found.withColumnRenamed("node", "member"), "member", "left").select(
        "tile", "member", "_members", F.coalesce("least", "member").alias("_component"))
    placed = stored(placed, "crowded_tiles")
    sizes = placed.groupBy("tile", "_component").agg(F.count("*").alias("_size"))
    homes = sizes.groupBy("tile").agg(F.max(F.struct("_size", "_component")).alias("_home"))
    placed = placed.join(homes, "tile").withColumn("_strays", F.col("_members") - F.col("_home._size")).where("_strays > 0")
    stray = F.col("_component") != F.col("_home._component")

    def row_of_tiles(count: Column, tile) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("bigint"), F.ceil(count / TILE_MEMBERS) - 1), tile)

    own, ours = _slice(F.col("_members"), 1), _slice(F.col("_strays"), 2)
    everyone = row_of_tiles(F.col("_strays"), lambda other: F.xxhash64("tile", other, own))
    strays = row_of_tiles(F.col("_members"), lambda other: F.xxhash64("tile", ours, other))
    meeting = placed.select("member", F.explode(F.when(stray, F.concat(everyone, strays)).otherwise(everyone)).alias("tile"))
    return connected_components(_links(meeting, radius).union(found.select("node", "least")))


def link_fingerprints(documents: DataFrame, width: int = 5, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (a signed integer) and ``component_id`` of every
    document: the least key that a chain of links leads to, its own included."""
    prints = stored(documents.select(key, fingerprint(F.col(text), width).alias("fingerprint")), "fingerprints")
    members = stored(prints.groupBy(F.col("fingerprint").alias("member")).agg(F.min(key).alias("_least_key")), "fingerprint_members")
    linked = near_components(members.select("member"), radius).withColumnRenamed("node", "member")
    placed = members.join(linked, "member", "left").withColumn("_component", F.coalesce("least", "member"))
    heads = placed.groupBy("_component").agg(F.min("_least_key").alias("component_id"))
    named = placed.join(heads, "_component").select(F.col("member").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")

"""Fingerprints and their links on small tables made up for the test, against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerflow.llm import fingerprints


def _fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda run: run[0].lower(), text or ""))
    grams = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def _components(values, radius):
    """The least key that near values lead to, for each key."""
    heads, before = {key: key for key in values}, None
    near = [(a, b) for a in values for b in values if a < b and (values[a] ^ values[b]).bit_count() <= radius]
    while heads != before:
        before = dict(heads)
        for a, b in near:
            heads[a] = heads[b] = min(heads[a], heads[b])
    return heads


def test_linked_documents_equal_brute_force(spark):
    draw = random.Random(1)
    base = [f"w{draw.randrange(900)}" for _ in range(400)]
    texts = {}
    for key in range(80):
        words = list(base) if key % 4 else [f"v{draw.randrange(900)}" for _ in range(50)]
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = f"X{key}"
        texts[key] = " ".join(words)
    texts |= {100: None, 101: "", 102: " \t\n", 103: "one two", 104: "One\u000btwo ", 105: texts[1], 106: "Äpfel À la carte x ÄPFEL",
              107: "long words " * 40_000}
    rows = spark.createDataFrame([(key, text, "a") for key, text in texts.items()], "doc_id long, text string, fingerprint string")
    found = {row.doc_id: (row.fingerprint & (1 << 64) - 1, row.component_id) for row in fingerprints.link_fingerprints(rows, 4, 4).collect()}
    values = {key: _fingerprint(text, 4) for key, text in texts.items()}
    heads = _components(values, 4)
    assert found == {key: (values[key], heads[key]) for key in texts}
    assert len(set(heads.values())) < len(texts) - 10
    assert fingerprints.link_fingerprints(rows.limit(0)).isEmpty()


@pytest.mark.parametrize("most", [8192, 16])
def test_crowded_tiles_lose_no_link(spark, monkeypatch, most):
    """Many members that agree in most bits: small tiles are cut into slices and meet again."""
    monkeypatch.setattr(fingerprints, "TILE_MEMBERS", most)
    draw = random.Random(2)
    members = set()
    for centre in [draw.getrandbits(64) for _ in range(4)]:
        for _ in range(60):
            members.add(centre ^ sum(1 << bit for bit in draw.sample(range(20), draw.choice([1, 2, 6, 9]))))
    values = {value - (1 << 64) if value >> 63 else value: value for value in members}
    found = fingerprints.near_components(spark.createDataFrame([(key,) for key in values], "member long"), 4).collect()
    assert {key: key for key in values} | {row.node: row.least for row in found} == _components(values, 4)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 12])
def test_bit_sliced_comparison_equals_counting_bits(radius):
    draw = np.random.default_rng(radius)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (300, 6), dtype=np.uint64), axis=1)
    values = np.repeat(draw.integers(0, 1 << 63, 30, dtype=np.uint64), 10) ^ np.where(draw.random(300) < 0.8, flips, np.uint64(0))
    tiles = np.sort(draw.integers(0, 5, 300))
    labels = fingerprints.connect(values, tiles, radius)
    for tile in range(5):
        own = np.flatnonzero(tiles == tile)
        expected = _components({int(k): int(values[k]) for k in own}, radius)
        assert {k: int(labels[k]) for k in expected} == expected

"""Spelling variants on small tables, against brute force.  All words are made up for the test."""

import random
from collections import Counter

import pytest

from ledgerflow.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def _variants(counts, times):
    near = {word: [other for other in counts if _near(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {word: (forms[word], root(word), counts[word], len(near[word]), counts.get(forms[word])) for word in counts}


def test_near_pairs_equal_trying_all():
    draw = random.Random(3)
    for _ in range(60):
        words = sorted({"".join(draw.choices("abß", k=draw.randint(0, 6))) for _ in range(40)})
        found = list(spelling.near_pairs(words))
        assert sorted(tuple(sorted(pair)) for pair in found) == [(a, b) for a in words for b in words if a < b and _near(a, b)]


@pytest.mark.parametrize("letters", [1 << 16, 30])
def test_variants_equal_brute_force(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "MOST_LETTERS", letters)  # few letters: partitions are divided down to single letters
    draw = random.Random(4)
    occurrences = []
    for _ in range(25):
        word = "".join(draw.choices("abcé", k=draw.randint(6, 12)))
        occurrences += [word] * draw.choice([6, 60, 300])
        for _ in range(6):
            at = draw.randrange(len(word))
            variant = word[:at] + draw.choice(["", "a", "bc", word[at] * 2]) + word[at + 1:]
            occurrences += [variant] * draw.choice([1, 5, 11])
    long = "lang" * 50
    occurrences += [long] * 50 + [long[:70] + long[71:]] * 6 + [None, "", "short"] * 9
    counts = {word: n for word, n in Counter(occurrences).items() if word and len(word) >= 6 and n >= 5}
    rows = spark.createDataFrame([(word, 1, "x") for word in occurrences], "word string, n int, near string")
    found = {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in spelling.group_variants(rows).collect()}
    assert found == _variants(counts, 5)
    assert any(form for form, *_ in found.values())
    assert spelling.group_variants(rows.limit(0)).isEmpty()


def test_words_are_whole_runs_with_only_ascii_lower_cased(spark):
    rows = spark.createDataFrame([("Ärger ABCdef-ghijklm, ÉTÉété12Straße",), ("",), (None,)], "text string")
    assert [row[0] for row in rows.select(spelling.words(rows.text, 6)).collect()] == [["abcdef", "ghijklm", "ÉtÉété", "straße"], [], None]

"""Groups spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found by composing finite-state machines: the
minimised acceptor of the vocabulary, a transducer that makes exactly one edit,
and the acceptor again.  Every accepted path is a near pair.

No machine needs the whole vocabulary.  Words that agree in an outer part (the
first and last letters) start from one state, and each such partition has an
acceptor of the parts between.  A partition that is too large is divided: the
edit lies in one half of the open part, so near words also agree in the other
half.  That goes on until every partition fits, and loses no pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: Letters of a word; only A-Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Letters in the open parts of one partition, and in each of them.
MOST_LETTERS, MOST_OPEN = 1 << 16, 32

PARTITION = ["shorter", "before", "after", "prefix", "suffix"]


def words(text: Column, length: int = 1) -> Column:
    """The maximal runs of at least ``length`` letters in ``text``, lower-cased."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[{LETTERS}]{{{length},}}"), F.lit(0))


def acceptor(vocabulary: list[str]) -> tuple[list[tuple[bool, dict[str, int]]], int]:
    """The minimised acceptor of sorted distinct words: its states, each with
    whether a word may end there and the next state for each letter, and the
    initial state.  States with the same continuations are one."""
    states, known = [], {}

    def state(low: int, high: int, depth: int) -> int:
        ends = low < high and len(vocabulary[low]) == depth
        low, arcs = low + ends, {}
        while low < high:
            letter, stop = vocabulary[low][depth], low + 1
            while stop < high and vocabulary[stop][depth] == letter:
                stop += 1
            arcs[letter] = state(low, stop, depth + 1)
            low = stop
        signature = (ends, *arcs.items())
        if signature not in known:
            known[signature] = len(states)
            states.append((ends, arcs))
        return known[signature]

    return states, state(0, len(vocabulary), 0)


def near_pairs(vocabulary: list[str]) -> Iterator[tuple[str, str]]:
    """Every two words that differ by one edit, once: the acceptor composed
    with a one-edit transducer and the acceptor.  Until the edit both acceptors
    are in the same state; after it, only letters that both accept follow."""
    states, initial = acceptor(sorted(set(vocabulary)))

    @lru_cache(maxsize=None)
    def shared_ends(one: int, other: int) -> list[str]:
        (ends, arcs), (other_ends, other_arcs) = states[one], states[other]
        found = [""] if ends and other_ends else []
        for letter in arcs.keys() & other_arcs.keys():
            found += [letter + end for end in shared_ends(arcs[letter], other_arcs[letter])]
        return found

    def edited(at: int, read: str) -> Iterator[tuple[str, str]]:
        arcs = states[at][1]
        for letter, after in arcs.items():
            for end in shared_ends(after, at):
                if not end.startswith(letter):  # in a run of one letter, the last is the one left out
                    yield read + letter + end, read + end
            for other, beside in arcs.items():
                if letter < other:
                    yield from ((read + letter + end, read + other + end) for end in shared_ends(after, beside))
            yield from edited(after, read + letter)

    return edited(initial, "")


def _partitioned(rows: DataFrame, before: Column, after: Column) -> DataFrame:
    """``rows`` entered into the partition of those with the same first and last letters."""
    return rows.select("word", "shorter", before.alias("before"), after.alias("after"), F.substring("word", F.lit(1), before).alias("prefix"),
                       F.substring("word", F.length("word") - after + 1, after).alias("suffix"))


def _fitting_partitions(vocabulary: DataFrame) -> DataFrame:
    """Every word in all partitions where it may have near words.  ``shorter``
    is the length of the shorter word of a pair, so a word enters for its own
    length and for one less."""
    none, ready = F.lit(0), None
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    entered = _partitioned(vocabulary.select("word", lengths), none, none)
    open_letters = F.col("shorter") - F.col("before") - F.col("after")
    half = F.floor(open_letters / 2).cast("int")
    while True:
        sizes = entered.groupBy(*PARTITION).agg(F.count("*").alias("_words"), F.min(F.length("word")).alias("_least"),
                                                F.sum(open_letters + 1).alias("_letters")).where("_words > 1 and _least = shorter")
        large = (open_letters > 1) & ((open_letters > MOST_OPEN) | (F.col("_letters") > MOST_LETTERS))
        met = stored(entered.join(sizes.select(*PARTITION, large.alias("_large")), PARTITION), "word_partitions")
        fitting = met.where(~F.col("_large")).drop("_large")
        ready = fitting if ready is None else ready.union(fitting.select(ready.columns))
        rest = met.where("_large")
        if rest.isEmpty():
            return ready
        entered = _partitioned(rest, F.col("before") + half, F.col("after")).union(
            _partitioned(rest, F.col("before"), F.col("after") + open_letters - half))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word`` and ``near`` for every two near words of distinct ``word``s, in both directions."""
    def pairs(key: tuple, rows: pa.Table) -> pa.Table:
        shorter, before, after, prefix, suffix = (part.as_py() for part in key)
        parts = [word[before:len(word) - after] for word in rows["word"].to_pylist()]
        found = [(prefix + a + suffix, prefix + b + suffix) for a, b in near_pairs(parts)
                 if min(len(a), len(b)) == shorter - before - after]
        one, other = zip(*found) if found else ((), ())
        return pa.table({"word": pa.array(one + other, pa.string()), "near": pa.array(other + one, pa.string())})

    return _fitting_partitions(vocabulary).groupBy(*PARTITION).applyInArrow(pairs, "word string, near string").distinct()


def _roots(forms: DataFrame, most: int, times: int) -> DataFrame:
    """``word`` and ``root`` of words with a ``form``, which is ``times`` as
    frequent: the last of its chain of forms.  A step joins chains end to end,
    and no chain is longer than the greatest count ``most`` allows."""
    reached, links = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots"), 1
    while times ** links <= most:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "spelling_roots")
        links *= 2
    return reached


def group_variants(occurrences: DataFrame, length: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Variants among the words of ``length`` letters or more that occur
    ``least`` times or more.  ``occurrences`` has a row with a ``word`` for each
    occurrence; null words count for nothing.

    Returns ``word``, its count ``n``, the number ``n_near`` of near words, and
    ``form`` with ``form_n``: the most frequent near word (the first in
    code-point order on ties) if it occurs ``times`` as often, else null.
    ``root`` is the word at the end of the chain of forms."""
    counted = occurrences.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    vocabulary = stored(counted, "vocabulary")
    near = near_words(vocabulary.select("word")).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("_near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("_near_n")).alias("less"), "near")).alias("_best"))
    best = best.select("word", "n_near", F.col("_best.near").alias("_form"), (-F.col("_best.less")).alias("_form_n"))
    common = F.col("_form_n") >= times * F.col("n")
    judged = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(common, F.col("_form")).alias("form"), F.when(common, F.col("_form_n")).alias("form_n")), "word_forms")
    most = vocabulary.agg(F.max("n")).first()[0] or 0
    roots = _roots(judged.where("form is not null"), math.ceil(most / least), times)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

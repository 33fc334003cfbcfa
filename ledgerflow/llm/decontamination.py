"""Finds passages of benchmark questions and answers in documents.

Texts are compared as words: runs of ASCII letters, digits and non-ASCII
characters, with A-Z in lower case.  Every window of consecutive words of an
item is a pattern of one Aho-Corasick automaton, which reads each document
once; the matches are mapped back to positions in the original text.  An item
with fewer words than a window is one pattern, an item without words is none.

A null or empty text has no words and no passages.  Items that repeat, or that
share windows, are each reported.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import pieces
from ledgerflow.session import stored

#: Text bytes of benchmark items in one automaton.  A larger benchmark is dealt to several, each reading the documents.
AUTOMATON_BYTES = 4 << 20

#: Makes A-Z lower case and every byte that belongs to no word a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isdigit() and b < 128 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))

_PASSAGES = "array<struct<item:string,first_word:int,end_word:int,start:int,end:int>>"
_FOUND = f"struct<n_words:bigint,passages:{_PASSAGES}>"
_PASSAGE = pa.struct([("item", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()),
                      ("start", pa.int32()), ("end", pa.int32())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _joined(words: list[bytes]) -> str:
    """The words between single spaces; one character stands for one byte."""
    return f" {b' '.join(words).decode('latin-1')} "


@lru_cache(maxsize=1)
def window_automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton:
    """Automaton over all windows of ``(item, text)`` pairs; a match gives the window's words and its items."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at:at + window]
            owners.setdefault(_joined(part), (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, owner in owners.items():
        automaton.add_word(pattern, owner)
    automaton.make_automaton()
    return automaton


def passages_in(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    """The number of words of ``text`` and, per item, the runs of words that its windows cover."""
    words = words_of(text)
    found = list(automaton.iter(_joined(words))) if words and len(automaton) else []
    if not found:
        return {"n_words": len(words), "passages": []}
    ends = np.cumsum([len(word) + 1 for word in words])
    runs: dict[str, list[tuple[int, int]]] = {}
    for (_, (length, items)), last in zip(found, np.searchsorted(ends, [end for end, _ in found]).tolist()):
        for item in items:
            own, first = runs.setdefault(item, []), last + 1 - length
            while own and first <= own[-1][1]:  # an item with texts of other lengths may have several runs in this one
                first = min(first, own.pop()[0])
            own.append((first, last + 1))
    raw = text.encode()
    spans = [match.span() for match in re.finditer(rb"[^ ]+", raw.translate(_WORD_BYTES))]
    characters = np.cumsum([0, *((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return {"n_words": len(words), "passages": [
        {"item": item, "first_word": first, "end_word": end, "start": int(characters[spans[first][0]]),
         "end": int(characters[spans[end - 1][1]])} for item, own in sorted(runs.items()) for first, end in own]}


def _scan(text: Column, items: tuple[tuple[str, str], ...], window: int) -> Column:
    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        automaton = window_automaton(items, window)
        rows = [passages_in(text, automaton) for _, piece in pieces(texts) for text in piece.to_pylist()]
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("passages", pa.list_(_PASSAGE))]))

    return found(text)


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``documents`` with ``n_words`` and ``passages``: for each benchmark item
    that occurs, its id as a string, the range of words, and the range of
    characters in the original text (ends are exclusive).  Input columns of
    these names are replaced.

    A benchmark too large for one automaton is dealt to several.  Each reads
    the texts and passes on only what it found, with a digest of the text."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.coalesce(item_text, F.lit("")).alias("text"))
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AUTOMATON_BYTES

    def scanned(rows: DataFrame, part: int) -> DataFrame:
        # All texts of an item are in one part, where its passages are joined.
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).distinct().collect()
        return rows.withColumn("_found", _scan(F.col(text), tuple(sorted((row.item or "", row.text) for row in own)), window))

    kept = [name for name in documents.columns if name not in ("n_words", "passages")]
    found = scanned(documents, 0).select(*kept, "_found.*")
    if parts == 1:
        return found
    digest = F.sha2(F.col(text), 256).alias("_digest")
    others = [stored(scanned(documents.select(text, digest), part).where(F.size("_found.passages") > 0).select("_digest", "_found.passages"), "passages")
              for part in range(1, parts)]
    more = reduce(DataFrame.union, others).distinct().groupBy("_digest").agg(F.flatten(F.collect_list("passages")).alias("_more"))
    joined = found.withColumn("_digest", digest).join(more, "_digest", "left")
    return joined.select(*kept, "n_words", F.array_sort(F.concat("passages", F.coalesce("_more", F.array().cast(_PASSAGES)))).alias("passages"))


def covered_words(passages: Column) -> Column:
    """How many words lie in any of the passages."""
    ordered = F.array_sort(F.transform(passages, lambda p: F.struct(p.first_word, p.end_word)))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("until"))
    return F.aggregate(ordered, start, lambda seen, p: F.struct(
        (seen.words + F.greatest(F.lit(0), p.end_word - F.greatest(p.first_word, seen.until))).alias("words"),
        F.greatest(seen.until, p.end_word).alias("until")), lambda seen: seen.words.cast("long"))

"""Replaces personal data and secrets by surrogates of the same kind.

Found are e-mail addresses, phone numbers, IP addresses, payment cards, IBANs,
US social security numbers, access keys, values assigned to words like
``password``, and names after a form of address.  An entity gets one surrogate
wherever it occurs and however it is written: the surrogate is drawn from a
keyed hash of its kind and normal form, and written in the form of each
mention.  Card and IBAN check digits are right again; names keep their script,
and given names their gender.  A name is one entity whether it stands as given
or family name, in capitals or not; what the corpus tells about it anywhere
decides its gender.

Surrogates are checked over the whole corpus: one that two entities share, or
that is itself an entity of the corpus, is drawn again.  Where few surrogates
have the form of an entity, each new draw is longer, so that they never run out.

A null text stays null; a text without entities stays as it is.  Repeated
texts get the same surrogates.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import pieces
from ledgerflow.session import stored

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

#: In this order a mention wins over later kinds that overlap it.  The group ``it``, if any, is what is replaced.
PATTERNS = {
    "secret": r"""(?i:password|passwd|token|secret|api_?key)["']?\s{0,3}[=:]\s{0,3}["']?(?P<it>[^\s"'<>]{5,}[^\s"'<>.,;:)\]}])""",
    "access_key": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w|-\d)",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)",
    "ipv6": r"(?<![\w:.])(?=[0-9A-Fa-f]*:[0-9A-Fa-f]*:)[0-9A-Fa-f:]{4,39}(?![\w:])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|0\d{1,4}[ /-]\d{5,8})(?!\w)",
}

#: Forms of address before names, by gender; titles tell none.
ADDRESSES = {"m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"),
             "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"),
             "": ("Dr", "Prof", "Professor", "Doctor", "Доктор")}

#: Syllables of made-up names, and the ends of given names by gender and of family names, by script.
NAMES = {
    "Latin": (("ba", "den", "fa", "gel", "ka", "lor", "ma", "nel", "pa", "ro", "san", "ti", "ve", "wil", "zo"),
              {"m": ("rik", "bert", "to"), "f": ("ra", "lina", "ta"), "": ("mann", "son", "ret")}),
    "Cyrillic": (("ба", "ве", "га", "ди", "ка", "ло", "ми", "на", "па", "ро", "са", "та"),
                 {"m": ("слав", "мир", "рий"), "f": ("лина", "ра", "ия"), "": ("ренко", "вич", "льских")}),
    "Greek": (("βα", "γε", "δι", "κα", "λο", "μα", "νι", "πα", "ρο", "σα", "τε"),
              {"m": ("νος", "ρης", "λος"), "f": ("να", "ρα", "λια"), "": ("κης", "ίδου", "άκου")}),
}

_FINDERS = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
_GENDERS = {address: gender for gender, addresses in ADDRESSES.items() for address in addresses}
_ADDRESS = "|".join(sorted(_GENDERS, key=len, reverse=True))
_NAMED = re.compile(rf"(?<!\w)(?P<addresses>(?:(?:{_ADDRESS})\.? )+)(?P<name>[^\W\d_]\w+(?: [^\W\d_]\w+)?)")
_DIGIT_KINDS = ("iban", "card", "ip", "ssn", "phone")

#: A secret shorter than this has a digit; other short words after "password" are prose.
WORD_LENGTH = 8


def _check_sum(digits: str) -> int:
    """The Luhn sum, a multiple of ten for valid numbers."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))


def _iban_rest(iban: str) -> int:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def script_of(word: str) -> str:
    return "Cyrillic" if "Ѐ" <= word[0] <= "ԯ" else "Greek" if "Ͱ" <= word[0] <= "Ͽ" else "Latin"


def _normal(kind: str, mention: str) -> str | None:
    """The form that all mentions of an entity share; None for what only looks like one."""
    if kind == "email":
        return mention.lower()
    if kind in ("card", "phone", "ssn"):
        digits = "".join(filter(str.isdecimal, mention))
        return None if kind == "card" and _check_sum(digits) % 10 else digits
    if kind == "iban":
        iban = mention.replace(" ", "")
        return iban if _iban_rest(iban) == 1 else None
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(mention).exploded
        except ValueError:  # a time, for example
            return None
    if kind == "secret" and len(mention) < WORD_LENGTH and not re.search(r"\d", mention):
        return None
    return mention


class Entity(NamedTuple):
    """A mention in a text.  ``role`` tells what is known of a name here:
    ``m`` or ``f`` for a given name, ``g`` for one of unknown gender."""

    start: int
    end: int
    kind: str
    normal: str
    role: str = ""


def _names(text: str) -> Iterator[Entity]:
    found: dict[str, str] = {}
    for match in _NAMED.finditer(text):
        words = match["name"].split()
        words = words[:1 + (len(words) == 2 and words[1][0].isupper())] if words[0][0].isupper() and words[0] not in _GENDERS else []
        if words:
            found.setdefault(words[-1].lower(), "")
            if len(words) == 2:
                found[words[0].lower()] = max("g", *(_GENDERS[address.rstrip(".")] for address in match["addresses"].split()), key="gfm".find)
    if found:  # later mentions often lack the form of address
        for match in re.finditer(r"[^\W\d_]\w+", text):
            name = match.group().lower()
            if name in found and match.group()[0].isupper():
                yield Entity(*match.span(), "name", name, found[name])


def find_entities(text: str | None) -> list[Entity]:
    """The entities in ``text``, in order and without overlaps."""
    if not text:
        return []
    digits = re.search(r"\d", text)
    found = []
    for kind, finder in _FINDERS.items():
        if kind == "email" and "@" not in text or kind in _DIGIT_KINDS and not digits:
            continue
        for match in finder.finditer(text):
            start, end = match.span("it" if kind == "secret" else 0)
            normal = _normal(kind, text[start:end])
            if normal is not None:
                found.append(Entity(start, end, kind, normal))
    found += _names(text)
    taken, end = [], 0
    order = {kind: k for k, kind in enumerate(PATTERNS)}
    for entity in sorted(found, key=lambda e: (e.start, order.get(e.kind, len(order)), -e.end)):
        if entity.start >= end:
            taken.append(entity)
            end = entity.end
    return taken


def surrogate(kind: str, normal: str, attempt: int, key: bytes, role: str = "") -> str:
    """The normal form of the surrogate; each attempt gives another."""
    drawn = iter(hashlib.shake_256(b"\0".join([key, kind.encode(), normal.encode(), b"%d" % attempt])).digest(2 * len(normal) + 64 + attempt))

    def pick(choices: str | tuple[str, ...]) -> str:
        return choices[next(drawn) % len(choices)]

    small = "abcdef" if re.fullmatch("[0-9a-f]+", normal) else "abcdefghijklmnopqrstuvwxyz"

    def redrawn(part: str) -> str:
        return "".join(pick("0123456789") if c.isdecimal() else pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c.isupper()
                       else pick(small) if c.isalnum() or kind == "secret" else c for c in part)

    if kind == "name":
        syllables, ends = NAMES[script_of(normal)]
        return "".join(pick(syllables) for _ in range(3 + attempt)) + pick(ends["m"] + ends["f"] if role == "g" else ends[role])
    if kind == "email":
        head, _, top = normal.rpartition(".")
        return f"{redrawn('x' * attempt + head)}.{top}"
    if kind == "access_key":
        return normal[:4] + redrawn(normal[4:])
    if kind == "ip":
        return ".".join(str(1 + next(drawn) % 254) for _ in range(4))
    if kind == "ipv6":  # the network's first group stays
        return normal[:5] + "".join(pick("123456789abcdef") if c != ":" else c for c in normal[5:])
    if kind == "card":
        body = normal[0] + redrawn(normal[1:-1])
        return body + str(-_check_sum(body + "0") % 10)
    if kind == "iban":
        body = redrawn(normal[4:])
        return f"{normal[:2]}{98 - _iban_rest(f'{normal[:2]}00{body}'):02d}{body}"
    if kind == "phone":  # the country and the first digit of the area stay valid
        return normal[:-9] + redrawn(normal[-9:]) if len(normal) > 9 else normal[:1] + redrawn(normal[1:] + "0" * attempt)
    return redrawn(normal + "x" * attempt if kind == "secret" else normal)


def written_like(mention: str, kind: str, drawn: str) -> str:
    """``drawn`` with the separators, or the capitals, of ``mention``."""
    if kind in ("card", "phone", "ssn", "iban"):
        signs = iter(drawn)
        return "".join(next(signs) if c.isalnum() else c for c in mention) + "".join(signs)
    if kind == "name":
        return drawn.upper() if mention.isupper() else drawn.capitalize()
    return drawn.upper() if mention.isupper() and kind not in ("secret", "ipv6") else drawn


def replace_entities(text: str, drawn: dict[tuple[str, str], str]) -> str:
    parts, end = [], 0
    for entity in find_entities(text):
        parts += [text[end:entity.start], written_like(text[entity.start:entity.end], entity.kind, drawn[entity.kind, entity.normal])]
        end = entity.end
    return "".join(parts) + text[end:]


_ENTITY = {"kind": pa.string(), "normal": pa.string(), "role": pa.string()}


def distinct_entities(text: Column) -> Column:
    """The different entities in ``text`` as an array of ``kind``, ``normal`` and ``role``."""
    @F.arrow_udf("array<struct<kind:string,normal:string,role:string>>")
    def entities(texts: pa.Array) -> pa.Array:
        rows = [sorted({entity[2:] for entity in find_entities(text)}) for _, piece in pieces(texts) for text in piece.to_pylist()]
        return pa.array([[dict(zip(_ENTITY, entity)) for entity in row] for row in rows], pa.list_(pa.struct(list(_ENTITY.items()))))

    return entities.asNondeterministic()(text)  # Spark would repeat a deterministic one for each use


def draw_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``entities`` (distinct ``kind`` and ``normal``, with a ``role``) with a ``surrogate`` that no other entity has or is."""
    @F.arrow_udf("string")
    def draw(kinds: pa.Array, normals: pa.Array, roles: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (kinds, normals, attempts, roles)))
        return pa.array([surrogate(kind, normal, attempt, key, role) for kind, normal, attempt, role in rows], pa.string())

    attempt = 0
    drawn = stored(entities.withColumn("surrogate", draw("kind", "normal", "role", F.lit(attempt))), "surrogates")
    while True:
        first = drawn.groupBy("kind", "surrogate").agg(F.min("normal").alias("first"), F.count("*").alias("sharing"))
        real = entities.select("kind", F.col("normal").alias("surrogate"), F.lit(True).alias("real"))
        clashes = stored(first.join(real, ["kind", "surrogate"], "left").where("sharing > 1 OR real"), "surrogate_clashes")
        if clashes.isEmpty():
            return drawn
        attempt += 1
        again = F.coalesce(F.col("real") | (F.col("normal") != F.col("first")), F.col("normal") != F.col("first"), F.lit(False))
        redrawn = F.when(F.col("_again"), draw("kind", "normal", "role", F.lit(attempt))).otherwise(F.col("surrogate"))
        drawn = stored(drawn.join(clashes, ["kind", "surrogate"], "left").withColumn("_again", again).select(
            "kind", "normal", "role", redrawn.alias("surrogate")), "surrogates")


def replace_private_data(documents: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``n_private``, the number
    of different entities replaced; an input column of that name is replaced.

    The texts are read once for their entities.  Only rows that hold some go on
    to the joins, by a number of their own, so copies of a text don't meet."""
    others = [name for name in documents.columns if name != "n_private"]
    marked = stored(documents.select(F.struct(*others).alias("_row"), distinct_entities(F.col(text)).alias("_entities"),
                                     F.monotonically_increasing_id().alias("_at")), "marked_documents")
    held = marked.where(F.size("_entities") > 0)
    mentions = held.select("_at", F.inline("_entities"))
    known = mentions.groupBy("kind", "normal").agg(F.max_by("role", F.instr(F.lit("gfm"), F.col("role")) * F.length("role")).alias("role"))
    drawn = draw_surrogates(stored(known, "entities"), key)
    by_row = mentions.select("_at", "kind", "normal").distinct().join(drawn.drop("role"), ["kind", "normal"]).groupBy("_at").agg(
        F.collect_list(F.struct("kind", "normal", "surrogate")).alias("_drawn"))

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, surrogates: pa.Array) -> pa.Array:
        rows = []
        for start, piece in pieces(texts):
            for own, drawn in zip(piece.to_pylist(), surrogates.slice(start, len(piece)).to_pylist()):
                rows.append(replace_entities(own, {(d["kind"], d["normal"]): d["surrogate"] for d in drawn}))
        return pa.array(rows, pa.string())

    changed = held.join(by_row, "_at").select("_row", replaced(F.col("_row")[text], F.col("_drawn")).alias("_text"), F.size("_drawn").alias("n_private"))
    columns = [F.col("_row")[name].alias(name) for name in others]
    return changed.select(*(F.col("_text").alias(text) if name == text else column for name, column in zip(others, columns)), "n_private").union(
        marked.where(F.size("_entities") == 0).select(*columns, F.lit(0).alias("n_private")))

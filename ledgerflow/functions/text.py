"""Text expressions: Unicode trimming, description cleanup, storage keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = "".join(chr(c) for c in (
    0x0009, 0x000A, 0x000B, 0x000C, 0x000D, 0x0020, 0x0085, 0x00A0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000))

# Marker that statement pages put in front of an expandable description.
VIEW_MORE = "View more"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove white space (Unicode, newlines and no-break spaces included)
    from both ends.  Spark's one-argument ``trim`` only removes spaces."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes null, as an empty CSV field reads."""
    c = _col(c)
    return F.when(c != "", c)


def after_last_marker(c: Column | str, marker: str = VIEW_MORE) -> Column:
    """The text after the last occurrence of ``marker`` (case-sensitive),
    or all of it when the marker is absent."""
    return F.substring_index(_col(c), marker, -1)


def clean_description(c: Column | str, marker: str = VIEW_MORE) -> Column:
    """Keep the part after the last marker, trimmed of white space.  Inner
    white space, case and Unicode are kept; null stays null."""
    return unicode_trim(after_last_marker(c, marker))


def key_all(c: Column | str) -> Column:
    """Storage key: every code point outside ASCII letters and digits becomes
    one '_' (runs are not collapsed, case is kept)."""
    return F.regexp_replace(_col(c), "[^a-zA-Z0-9]", "_")


def key_spaces(c: Column | str) -> Column:
    """Storage key: only the space character U+0020 becomes '_'."""
    return F.replace(_col(c), F.lit(" "), F.lit("_"))

"""Expressions that read a whole CSV file held in one string.

Spark's CSV reader takes one column order for all files, but statement files
differ in theirs.  Here a file's text is cut at its double quotes: every second
piece lies inside quotes.  In the other pieces, commas and line breaks separate
fields and records, and are written as a quote and a letter.  No text can hold
such a mark, as all its quotes are gone, so records and fields are then found
by plain splitting, whatever the quoted fields hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD, _FIELD, _QUOTE = '"R', '"F', '"Q'

# The first line that isn't empty, after a byte-order mark; quoted names may hold line breaks.
_HEADER = r'^\uFEFF?(?:\r?\n)*+([^"\n]*+(?:"[^"]*+"[^"\n]*+)*+)'


def _marked(text: Column) -> Column:
    """``text`` with separators and quotes written as marks."""
    def piece(part: Column, at: Column) -> Column:
        lines = F.replace(F.replace(part, F.lit("\r\n"), F.lit("\n")), F.lit("\n"), F.lit(_RECORD))
        return F.when(at % 2 == 0, F.replace(lines, F.lit(","), F.lit(_FIELD))).otherwise(part)

    return F.array_join(F.transform(F.split(text, '"'), piece), _QUOTE)


def _value(field: Column) -> Column:
    """A field's text: quotes around it are left out, and doubled ones inside are one."""
    quoted = field.startswith(_QUOTE) & field.endswith(_QUOTE) & (F.length(field) >= 4)
    inside = F.replace(F.substring(field, F.lit(3), F.length(field) - 4), F.lit(_QUOTE * 2), F.lit('"'))
    return F.replace(F.when(quoted, inside).otherwise(field), F.lit(_QUOTE), F.lit('"'))


def header_names(text: Column) -> Column:
    """The column names in a file's header.  Only the header is read."""
    header = F.regexp_replace(F.regexp_extract(text, _HEADER, 1), r"\r$", "")
    return F.transform(F.split(_marked(header), _FIELD), _value)


def records(text: Column) -> Column:
    """A file's records, the header first, for ``field``.  Empty lines are left out."""
    return F.filter(F.split(_marked(F.ltrim(text, F.lit("\ufeff"))), _RECORD), lambda record: record != "")


def field(record: Column, names: Column, name: str) -> Column:
    """The field of a record under exactly ``name`` in the header, the first
    one if it is repeated; null if it is empty or missing."""
    at = (F.array_position(names, name) - 1).cast("int")
    return F.nullif(_value(F.get(F.split(record, _FIELD), at)), F.lit(""))

"""Text expressions: room-name normalisation and RFC 4180 CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (tab and no-break space included).
_WS_RUN = r"\p{IsWhite_Space}+"

# One CSV field after its comma: a double-quoted field with "" escapes, or an unquoted run without commas.
_CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'
_LINE_BREAK = r"\r?\n"
_BOM = "﻿"


def normalise_name(c: Column) -> Column:
    """Trim Unicode white space, collapse inner runs to one space, then lower-case.

    Case and white space stop mattering; accents and punctuation still do.
    """
    return F.lower(F.trim(F.regexp_replace(c, _WS_RUN, " ")))


def column_name(room: str) -> str:
    """Output column name for a room: lower case, spaces as underscores."""
    return room.lower().replace(" ", "_")


def strip_bom(c: Column) -> Column:
    """Drop one leading UTF-8 byte-order mark."""
    return F.regexp_replace(c, f"^{_BOM}", "")


def file_lines(content: Column) -> Column:
    """The non-empty lines of a UTF-8 file, LF or CR LF ended, byte-order mark removed."""
    body = strip_bom(content.cast("string"))
    return F.filter(F.split(body, _LINE_BREAK), lambda line: line != "")


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, undoing RFC 4180 double-quote quoting."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """The field under header column ``name`` (exact, case-sensitive), null if absent or short."""
    pos = F.array_position(header, name)
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))

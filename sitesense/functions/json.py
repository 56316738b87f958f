"""JSON payload checks and typed member access, as built-in column expressions.

A payload is *well-formed* when it is valid UTF-8 and the whole text, apart from
JSON white space around it, is exactly one JSON object with at least one member,
no member name twice in any object, and no NaN or Infinity token.

Spark's ``try_parse_json`` already rejects bad syntax, duplicate member names and
non-numeric numbers, but it stops reading after the first value. The structural
check below closes that gap without leaving the JVM: string literals are
collapsed, and the remaining brackets must open at the first character and
close the root object exactly once, at the last character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, written so the regex engine loops instead of recursing.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NOT_BRACKET = r"[^\[\]{}]"
_STARTS_WITH_BRACE = r"^[ \t\n\r]*\{"
_ENDS_WITH_BRACE = r"\}[ \t\n\r]*\z"
_EMPTY_OBJECT = r"^[ \t\n\r]*\{[ \t\n\r]*\}"
# One brace pair and no other bracket anywhere: the root object is the whole text.
_FLAT_OBJECT = r"^[ \t\n\r]*\{[^\[\]{}]*\}[ \t\n\r]*\z"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def text(value: Column) -> Column:
    """Payload bytes as text (bytes are kept as they are; validity is checked apart)."""
    return value.cast("string")


def parse(value_text: Column) -> Column:
    """Parse a payload into a VARIANT, null when it is not valid JSON."""
    return F.try_parse_json(value_text)


def single_root_object(value_text: Column) -> Column:
    """True when the text is one JSON object and nothing else but white space.

    Must be combined with a successful parse of the text. Texts
    with a single brace pair (most payloads) are decided by one regex; only
    nested ones walk their brackets.
    """
    return F.when(value_text.rlike(_FLAT_OBJECT), F.lit(True)).otherwise(_bracket_walk(value_text))


def _bracket_walk(value_text: Column) -> Column:
    brackets = F.regexp_replace(F.regexp_replace(value_text, _STRING_LITERAL, '""'), _NOT_BRACKET, "")
    # Walk the brackets keeping depth d and the number z of returns to depth 0.
    walk = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("z")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)).alias("d"),
            (acc["z"] + F.when(c.isin("}", "]") & (acc["d"] == 1), 1).otherwise(0)).alias("z"),
        ),
    )
    return (
        value_text.rlike(_STARTS_WITH_BRACE)
        & value_text.rlike(_ENDS_WITH_BRACE)
        & (walk["d"] == 0)
        & (walk["z"] == 1)
    )


def well_formed(value: Column, parsed: Column | None = None) -> Column:
    """True for a non-empty, well-formed JSON object payload; never null."""
    t = text(value)
    p = parsed if parsed is not None else parse(t)
    one_object = F.when(_plain_object(t), F.lit(True)).otherwise(~t.rlike(_EMPTY_OBJECT) & single_root_object(t))
    return F.coalesce(value.isNotNull() & F.is_valid_utf8(t) & p.isNotNull() & one_object, F.lit(False))


def _plain_object(value_text: Column) -> Column:
    """True for most payloads of one object with members, told without a regex.

    Must be combined with a successful parse. If the first closing brace is the last character,
    the object that opens the text ends there. Only an object without members has no quote.
    """
    to_brace = F.octet_length(F.substring_index(value_text, "}", 1))
    return value_text.startswith("{") & value_text.endswith("}") & (to_brace == F.octet_length(value_text) - 1) & value_text.contains('"')


def member(parsed: Column, name: str) -> Column:
    """The raw VARIANT of a top-level member (exact, case-sensitive name)."""
    return F.variant_get(parsed, f"$.{name}", "variant")


def members_by_name(parsed: Column, names: Sequence[str]) -> Column:
    """The raw VARIANTs of several top-level members as a struct (exact, case-sensitive names)."""
    return F.try_variant_get(parsed, "$", f"struct<{', '.join(f'{name}: variant' for name in names)}>")


def is_present(parsed: Column, name: str) -> Column:
    return member(parsed, name).isNotNull()


def is_json_null(parsed: Column, name: str) -> Column:
    return F.coalesce(F.is_variant_null(member(parsed, name)), F.lit(False))


def as_integer(member: Column, as_type: str) -> Column:
    """A member that is a JSON integer (no fraction or exponent) in the range of ``as_type``, else null.

    Integers beyond the signed 64-bit range parse as decimals and so give null.
    """
    return F.when(F.schema_of_variant(member).isin(*_INTEGER_TYPES), F.try_variant_get(member, "$", as_type))


def as_string(member: Column) -> Column:
    """A member that is a JSON string, escapes decoded, else null."""
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def member_count(parsed: Column) -> Column:
    """Number of top-level members of a parsed object payload (null for other values)."""
    return F.size(F.try_variant_get(parsed, "$", "map<string,variant>"))


def members(value_text: Column) -> Column:
    """``name`` and ``json_type`` of each top-level member of an object payload.

    The types are string, boolean, null, object, array, integer (a number written
    without fraction and exponent, of any size) and number.
    """
    texts = F.from_json(value_text, "map<string,string>")

    def describe(entry: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        json_type = (
            F.when(kind.isin(*_INTEGER_TYPES), "integer")
            .when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array")
            # Only the written number tells 1.0 from 1 once it doesn't fit 64 bits.
            .when(F.element_at(texts, entry["key"]).rlike("^-?[0-9]+$"), "integer")
            .otherwise("number")
        )
        return F.struct(entry["key"].alias("name"), json_type.alias("json_type"))

    return F.transform(F.map_entries(F.from_json(value_text, "map<string,variant>")), describe)

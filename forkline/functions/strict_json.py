"""Strict JSON object parsing on top of Spark's built-in parser, which is lenient by default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_rejected"
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"


def parse_leading_object(text: str, fields: Sequence[str]) -> Column:
    """Parse the JSON object at the start of the text, reading the given fields as strings.

    The result may be partial and ignores trailing content, so check it with `validate_single_object`.
    """
    return F.from_json(
        F.expr(text),
        ", ".join(f"`{name}` STRING" for name in (*fields, _CORRUPT_RECORD_COLUMN)),
        _STRICT_JSON_OPTIONS,
    )


def validate_single_object(text: str, parsed: str) -> Column:
    """Return the parsed object if the text is exactly one well-formed JSON object in valid UTF-8, otherwise null.

    If the only closing brace is the last character, there is no trailing content. The few other inputs are
    wrapped in an array: a single value gives length 1, and length 2 once another element is appended.
    """
    return F.expr(
        f"""CASE WHEN {parsed}.{_CORRUPT_RECORD_COLUMN} IS NULL AND is_valid_utf8({text}) AND (
                instr({text}, '}}') = length({text})
                OR json_array_length('[' || {text} || ']') = 1 AND json_array_length('[' || {text} || ',0]') = 2
            ) THEN {parsed} END"""
    )


def restore_overflow_number(field: Column, text: str) -> Column:
    """Replace the quoted "Infinity" that the parser emits on double overflow with an equivalent numeric literal."""
    overflowed = field.isin('"Infinity"', '"-Infinity"') & ~F.expr(text).contains(
        "Infinity"
    )
    return F.when(
        overflowed, F.when(field.contains("-"), "-1e999").otherwise("1e999")
    ).otherwise(field)


def parse_tagged_members(text: str) -> Column:
    """Parse a valid JSON object into a map, preserving member order and duplicate keys.

    "1" and 1 are indistinguishable once read as strings, so every JSON string is first prefixed with a tag.
    Use `untag_member_key` on the resulting keys and `extract_type_tags` to inspect the values.
    """
    tagged_json = (
        f"""regexp_replace({text}, r'{_JSON_STRING_PATTERN}', '"{_STRING_TAG}$1"')"""
    )
    return F.expr(f"from_json({tagged_json}, 'MAP<STRING, STRING>')")


def untag_member_key(tagged_key: str) -> Column:
    """Strip the tag prefix to recover the original member key."""
    return F.expr(f"substr({tagged_key}, {len(_STRING_TAG) + 1})")


def extract_type_tags(members: str) -> Column:
    """Return the first character of each tagged member's value, which identifies its JSON type."""
    return F.expr(
        f"transform(map_values({members}), value -> coalesce(substr(value, 1, 1), 'n'))"
    )


def json_type_from_tag(type_tag: str) -> Column:
    """Map a tag from `extract_type_tags` to its JSON type name."""
    return F.expr(f"""CASE {type_tag}
            WHEN '{_STRING_TAG}' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN '{{' THEN 'object' WHEN '[' THEN 'array' ELSE 'number'
        END""")

"""Strict JSON object parsing, with lenient coercion of members to integers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from logfold.functions.binding import bind_once
from logfold.functions.json_outline import (
    MAX_SAFE_CHARS,
    STRING_PATTERN,
    build_json_outline,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# A decimal number with optional surrounding spaces. Groups: sign, integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = r"\A *([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))? *\z"
_SMALL_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
# Matches the start of a non-string JSON value that was parsed as STRING.
_NON_STRING_PATTERN = r'\A(?:[-\d\[{"]|true\z|false\z)'
# In valid JSON, captures everything before the next unquoted number, then the number itself.
_UP_TO_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-])*+)([\d.eE+-]++)'
# In a valid, flat object, captures a member name, then its full string value or the first character of any other value.
_MEMBER_PATTERN = rf"({STRING_PATTERN})\s*+:\s*+({STRING_PATTERN}|\S)"
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "[": "array",
    "{": "object",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
}
_BIGINT_DIGITS = 19


def truncate_decimal(text: Column) -> Column:
    """Truncate a decimal string toward zero. Return null if it is not numeric or overflows a bigint.

    Shifts the decimal point with string operations, because casting to double or decimal would round first.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, n) for n in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    width = (
        F.length(digits)
        - F.length(fraction)
        + F.when(exponent == "", 0).otherwise(exponent.cast("double"))
    )
    return (
        F.when(~text.rlike(_DECIMAL_PATTERN), None)
        .when((digits == "") | (width <= 0), 0)
        .when(
            width <= _BIGINT_DIGITS,
            F.concat(sign, F.rpad(digits, width.cast("int"), "0")).try_cast("bigint"),
        )
    )


@dataclass(frozen=True)
class JsonObject:
    """A JSON object's source text and a struct of its members as strings. Duplicate keys keep the last value.

    The string value is enough for most members. Ambiguous or lossy values are re-parsed from the source.
    """

    source: Column
    members: Column

    def string(self, name: str) -> Column:
        """Return the member's value if it is a JSON string, otherwise null."""
        text = self.members[name]
        return F.when(~text.rlike(_NON_STRING_PATTERN) | self._is_string(name), text)

    def integer(self, name: str) -> Column:
        """Return a number or numeric string truncated toward zero, 1 for `true`, null if missing, otherwise 0."""
        text = self.members[name]
        exact_number = bind_once(self._as_written(name), truncate_decimal)
        return (
            F.when(
                text.isNull(),
                F.when(F.array_contains(F.json_object_keys(self.source), name), 0),
            )
            .when(text.rlike(_SMALL_INTEGER_PATTERN), text.cast("bigint"))
            .when((text == "true") & ~self._is_string(name), 1)
            .otherwise(F.coalesce(exact_number, F.lit(0)))
        )

    def _as_written(self, name: str) -> Column:
        """Re-parse a member with all numbers quoted, since Spark reads decimals as doubles and loses precision."""
        quoted = F.regexp_replace(self.source, _UP_TO_NUMBER_PATTERN, '$1"$2"')
        return F.from_json(quoted, f"`{name}` STRING")[name]

    def _is_string(self, name: str) -> Column:
        return (
            F.schema_of_variant(F.from_json(self.source, f"`{name}` VARIANT")[name])
            == "STRING"
        )


def _parse_object(
    text: Column, names: Sequence[str], convert: Callable[[JsonObject], Column]
) -> Column:
    """Implement `parse_json_object` for input within the parser's size limits.

    Spark's parser is lenient in two ways: it continues past a malformed member, reporting it only in the
    corrupt-record column, and it ignores trailing content. The input is therefore wrapped in an array, followed by
    a marker containing its hash. If the marker parses as the second element, there was no trailing content.
    """
    marker = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"elements":['), text, F.lit(',{"_marker":'), marker, F.lit("}]}")
    )
    fields = ", ".join(f"`{name}`: STRING" for name in (*names, "_marker"))
    schema = f"elements ARRAY<STRUCT<{fields}>>, damage STRING"

    def convert_if_valid(parsed: Column) -> Column:
        members = F.get(parsed["elements"], 0)
        next_element = F.get(parsed["elements"], 1)
        is_valid = (
            parsed["damage"].isNull()
            & members.isNotNull()
            & (next_element["_marker"] == marker)
        )
        return F.when(is_valid, convert(JsonObject(text, members)))

    return bind_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), convert_if_valid
    )


def _extract_top_level(text: Column) -> Column:
    """Empty nested containers and truncate oversized numbers. Return null if a nested value is malformed."""

    def shorten_number(number: Column) -> Column:
        return F.zeroifnull(truncate_decimal(number)).cast("string")

    def get_top_if_valid(outline: Column) -> Column:
        return _parse_object(outline["nested"], [], lambda _: outline["top"])

    return bind_once(build_json_outline(text, shorten_number), get_top_if_valid)


def parse_json_object(
    text: Column, names: Sequence[str], convert: Callable[[JsonObject], Column]
) -> Column:
    """Parse the named members and apply `convert`. Return null unless `text` is exactly one JSON object.

    Supports any size and nesting depth. For large objects, nested containers are emptied before calling `convert`.
    """
    safe_text = F.when(
        F.octet_length(text) > MAX_SAFE_CHARS, _extract_top_level(text)
    ).otherwise(text)
    return bind_once(safe_text, lambda source: _parse_object(source, names, convert))


def get_member_types(text: Column) -> Column:
    """Return (member_name, kind) for each top-level member, or null unless `text` is exactly one JSON object.

    `kind` is `null`, `boolean`, `number`, `string`, `array` or `object`. Duplicate keys keep the last value.
    """
    type_map = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPE_BY_FIRST_CHAR.items() for part in entry)
    )

    def classify_member(name: Column, value: Column) -> Column:
        return F.struct(
            name.alias("member_name"),
            F.coalesce(type_map[value.substr(1, 1)], F.lit("number")).alias("kind"),
        )

    def deduplicate_by_name(sorted_members: Column) -> Column:
        return F.filter(
            sorted_members,
            lambda x, i: ~F.get(sorted_members, i + 1)["name"].eqNullSafe(x["name"]),
        )["member"]

    def extract_member_types(obj: JsonObject) -> Column:
        names, values = (
            F.regexp_extract_all(obj.source, F.lit(_MEMBER_PATTERN), group)
            for group in (1, 2)
        )
        decoded_names = F.from_json(
            F.concat(F.lit("["), F.array_join(names, ","), F.lit("]")), "ARRAY<STRING>"
        )
        indexed_members = F.transform(
            F.zip_with(decoded_names, values, classify_member),
            lambda member, i: F.struct(
                member["member_name"].alias("name"),
                i.alias("at"),
                member.alias("member"),
            ),
        )
        return bind_once(F.sort_array(indexed_members), deduplicate_by_name)

    return bind_once(
        _extract_top_level(text),
        lambda top_level: _parse_object(top_level, [], extract_member_types),
    )

"""Reduce a JSON string to its top level so that Spark's parser size limits do not reject valid input.

The parser rejects numbers with over 1,000 digits, more than 1,000 levels of nesting and very long member names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logfold.functions.arrays import prefix_sums
from logfold.functions.binding import bind_once

# Input up to this length cannot exceed any parser limit.
MAX_SAFE_CHARS = 1000

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a string with an optional trailing colon, a number, a run of other characters, or a bracket.
_TOKEN_PATTERN = (
    rf'(?s){STRING_PATTERN}?(?:\s*+:)?|[-\d][\d.eE+-]*+|[^"\[\]{{}}\d-]++|.'
)
_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_NAME_PATTERN = (
    r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"[ \t\r\n]*+:\z'
)
_MAX_NAME_LENGTH = 25_000


def _truncate_token(
    token: Column, shorten_number: Callable[[Column], Column]
) -> Column:
    return (
        F.when(F.octet_length(token) <= MAX_SAFE_CHARS, token)
        .when(token.rlike(_NUMBER_PATTERN), shorten_number(token))
        .when(
            (F.length(token) > _MAX_NAME_LENGTH) & token.rlike(_NAME_PATTERN),
            F.format_string('"%s":', F.md5(token)),
        )
        .otherwise(token)
    )


def build_json_outline(
    text: Column, shorten_number: Callable[[Column], Column]
) -> Column:
    """Split `text` into a (top, nested) struct of strings, both valid JSON objects if and only if `text` is one.

    `top` is the object with its child arrays and objects emptied. `nested` lists the nested containers at every
    depth, each with its own children emptied. Both are built by sorting the tokens by depth. Oversized numbers
    are passed through `shorten_number`, and oversized member names are replaced with their MD5 hash.
    """

    def depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def token_to_fragments(entry: Column, position: Column) -> Column:
        token, depth = entry["token"], entry["depth"]

        def make_fragment(level: Column, content: Column) -> Column:
            return F.struct(
                F.greatest(level, F.lit(1)).alias("level"),
                position.alias("at"),
                content.alias("piece"),
            )

        empty_container = F.concat(token, F.translate(token, "[{", "]}"))
        opening = F.array(
            make_fragment(depth - 1, empty_container),
            make_fragment(depth, F.concat(F.lit(","), token)),
        )
        fragment = make_fragment(
            F.greatest(depth, depth - depth_delta(token)),
            _truncate_token(token, shorten_number),
        )
        return F.when((depth_delta(token) == 1) & (depth > 1), opening).otherwise(
            F.array(fragment)
        )

    def build_sorted_fragments(tokens: Column) -> Column:
        depths = prefix_sums(F.transform(tokens, depth_delta))
        entries = F.zip_with(
            tokens,
            depths,
            lambda token, depth: F.struct(token.alias("token"), depth.alias("depth")),
        )
        return F.sort_array(F.flatten(F.transform(entries, token_to_fragments)))

    def concat_fragments(fragments: Column) -> Column:
        top = F.array_join(
            F.filter(fragments, lambda fragment: fragment["level"] == 1)["piece"], ""
        )
        nested = F.array_join(
            F.filter(fragments, lambda fragment: fragment["level"] > 1)["piece"], ""
        )
        return F.struct(
            top.alias("top"),
            F.concat(F.lit('{"nested":[0'), nested, F.lit("]}")).alias("nested"),
        )

    tokens = F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(_TOKEN_PATTERN), 0)
    return bind_once(bind_once(tokens, build_sorted_fragments), concat_fragments)

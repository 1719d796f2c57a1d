"""Column expressions for text processing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split the text into words, in order. Returns an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text. Returns 0 for null."""
    return F.size(words(text)).cast("bigint")


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"ARRAY<{element_type}>")

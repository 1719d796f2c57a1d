"""Tokenization helpers for lines of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_tokens(line: Column) -> Column:
    """Return false for a non-empty line containing only spaces, null for a null line, otherwise true."""
    return (line == "") | (F.rtrim(line) != "")


def tokens(line: Column) -> Column:
    """Lowercase a line and split it on single spaces. Return null if it has no tokens.

    Trailing empty tokens are dropped; leading and interior ones are kept. An empty line yields one empty token.
    Tabs, line breaks and punctuation are not delimiters.
    """
    return F.when(has_tokens(line), F.split(F.rtrim(F.lower(line)), " "))


def words(line: Column) -> Column:
    """Return the non-empty tokens of a line, in order."""
    return F.array_remove(F.split(F.lower(line), " "), "")

"""Let-binding for reusing a value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` through a lambda variable, so Catalyst does not inline `value` at every reference."""
    return F.transform(F.array(value), func)[0]

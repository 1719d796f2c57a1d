"""Array functions that are not built into Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logfold.functions.binding import bind_once


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array. Recursive doubling avoids an array copy per element."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def inclusive_scan(terms: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(terms)).cast("int")), terms, scan_step
        )

    return bind_once(values, inclusive_scan)

"""Allow and block rules for hosts and path prefixes, resolved by longest match."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.binding import bind_once
from logfold.llm.spread import join_lookup_table
from logfold.llm.text import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) rules."""
    rule_type = pa.struct(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rules), rule_type))
    )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def _parent_domains(host: Column, max_labels: int) -> Column:
    """Return the host's domain suffixes, from its last label up to its last `max_labels` labels."""

    def build_suffixes(hostname: Column) -> Column:
        depths = F.sequence(
            F.lit(1), F.least(F.size(F.split(hostname, r"\.")), F.lit(max_labels))
        )
        return F.transform(
            depths,
            lambda depth: F.call_function(
                "substring_index", hostname, F.lit("."), -depth
            ),
        )

    return bind_once(host, build_suffixes)


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict` to distinct rows with `host` and `path`; null if none matches.

    A (verdict, host, path) rule matches its host and all subdomains if its path is a prefix of the row's path. The
    longest match takes precedence, and ties go to `allow`. Rules with a null host or an unknown verdict are
    ignored, and a null rule path is treated as empty.

    Each row's path is truncated to every prefix length used by its parent domains' rules, then equi-joined to the
    rules. This scales to any number of rules and avoids a cross product for hosts with many pages and many rules.
    """
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    max_labels = (
        valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = df.withColumn(
        "domain", F.explode(_parent_domains(F.col("host"), max_labels))
    )
    prefix_lengths = valid_rules.select(
        "domain", F.length("prefix").alias("reach")
    ).distinct()
    prefixes = join_lookup_table(
        domains, prefix_lengths, ["domain"], "left", df.columns
    ).withColumn("prefix", F.left("path", "reach"))
    rule = F.concat("domain", "prefix")
    ranked_rule = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        join_lookup_table(
            prefixes,
            valid_rules.distinct(),
            ["domain", "prefix"],
            "left",
            spread_by=df.columns,
        )
        .groupBy(*df.columns)
        .agg(F.max(F.when(F.col("verdict").isNotNull(), ranked_rule)).alias("winner"))
        .select(*df.columns, "winner.rule", "winner.verdict")
    )

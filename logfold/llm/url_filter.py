"""Filter pages by URL rules, propagating blocks to every alias of a blocked URL.

URLs are aliases if redirects or canonical links connect them, in either direction and over any number of
hops. Connected components of the link graph are computed on the cluster; no links are collected to the driver.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.spread import join_lookup_table
from logfold.llm.text import null_to_empty
from logfold.llm.url_rules import ALLOW, BLOCK, extract_host, match_rules, extract_path
from logfold.operators.combine import union_all
from logfold.operators.graph import connected_components
from logfold.session import materialize

# Comments and scripts are matched only to skip them; group 1 captures an actual link or meta tag.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link.*\srel\s*=\s*["']?\s*canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_URL_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]*)"""
)
_TRACKING_PARAMETER_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)|^$"


def normalize_url(url: Column | str) -> Column:
    """Strip the scheme, fragment and tracking parameters from a URL. Return null if it has no host."""
    parameters = F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER_PATTERN)
        ),
        "&",
    )
    return F.concat(
        F.nullif(extract_host(url), F.lit("")),
        F.concat_ws("?", extract_path(url), F.nullif(query, F.lit(""))),
    )


def normal_form(address: Column) -> Column:
    """Strip the default port from an address and replace an empty path with `/`."""
    return F.regexp_replace(address, r"^([^/?]*?)(?::80|:443)?(?:/|(?=\?)|\z)", "$1/")


def conventional_target(address: Column) -> Column:
    """Return the typical redirect target by stripping `www.` or `m.` and any trailing index page or slash."""
    without_prefix = F.regexp_replace(
        normal_form(address), r"^(www|m)\.(?=[^/]*\.)", ""
    )
    return F.regexp_replace(
        without_prefix, r"^([^/]*/[^?]*?)/?(?:(?<=/)index\.html?)?(?=\?|\z)", "$1"
    )


def extract_alias_targets(html: Column | str) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(_CANONICAL_LINK_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
        )
        raw_target = canonical.when(
            tag.rlike(_META_REFRESH_PATTERN),
            F.regexp_extract(tag, _REFRESH_URL_PATTERN, 1),
        )
        return F.nullif(F.replace(raw_target, F.lit("&amp;"), F.lit("&")), F.lit(""))

    return F.array_compact(
        F.transform(
            F.regexp_extract_all(null_to_empty(html), F.lit(_HEAD_TAG_PATTERN), 1),
            extract_target,
        )
    )


def _resolve_url(base: str | None, reference: str | None) -> str | None:
    try:
        return urljoin(base, reference) if base and reference else None
    except ValueError:
        return None


def _build_alias_links(
    pages: DataFrame, redirects: DataFrame | None, infer_redirects: bool
) -> DataFrame:
    """Build the (node, neighbour) edges of the URL alias graph."""

    @F.arrow_udf("STRING")
    def resolve(bases: pa.Array, references: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_resolve_url, bases.to_pylist(), references.to_pylist())),
            pa.string(),
        )

    explicit_links = pages.select("url", F.explode("targets").alias("location"))
    if redirects is not None:
        explicit_links = explicit_links.union(redirects.select("url", "location"))
    resolved = explicit_links.select(
        "url", resolve("url", "location").alias("location")
    )
    links = materialize(
        resolved.select(
            normalize_url("url").alias("node"),
            normalize_url("location").alias("neighbour"),
        )
    )
    addresses = pages.select("node").union(
        links.select(F.explode(F.array("node", "neighbour")))
    )
    canonicalize = conventional_target if infer_redirects else normal_form
    return links.dropna().union(
        addresses.dropna().select("node", canonicalize(F.col("node")))
    )


def _find_blocked_aliases(components: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each URL whose component contains a blocked URL, crawled or not, with the smallest as `blocked_alias`."""
    members = union_all(
        [components, components.select(F.col("root").alias("node"), "root").distinct()]
    )
    node_url = F.concat(F.lit("://"), "node")
    rule_matches = match_rules(
        members.withColumns(
            {"host": extract_host(node_url), "path": extract_path(node_url)}
        ),
        rules,
    )
    blocked_roots = (
        rule_matches.filter(F.col("verdict") == BLOCK)
        .groupBy("root")
        .agg(F.min("node").alias("blocked_alias"))
    )
    return join_lookup_table(
        members, materialize(blocked_roots), ["root"], "inner", spread_by=["node"]
    ).drop("root")


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    infer_redirects: bool = True,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and blocked_alias for each (page_id, url, html) row.

    A page that matches a rule gets that rule's verdict, so an explicit allow is never overridden. Any other page
    is blocked if a rule blocks one of its aliases, reported in `blocked_alias`, and allowed otherwise.

    Aliases come from each page's canonical links and meta refresh redirects, from the crawler's `redirects`
    (url, location) and, if `infer_redirects` is set, from `conventional_target`. Relative targets are resolved
    and malformed ones are ignored. A null URL, or one without `://`, has an empty host and path, has no alias,
    and is allowed. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    # Row ids distinguish duplicate rows, and materializing keeps the ids stable. The HTML is read only here.
    parsed = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("number"),
            "page_id",
            "url",
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
            normalize_url("url").alias("node"),
            extract_alias_targets("html").alias("targets"),
        )
    )
    components = connected_components(
        _build_alias_links(parsed, redirects, infer_redirects)
    )
    blocked = materialize(_find_blocked_aliases(components, rules))
    joined = join_lookup_table(
        match_rules(parsed.drop("url", "targets"), rules),
        blocked,
        ["node"],
        "left",
        spread_by=["number"],
    )
    blocked_alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    verdict = F.coalesce(
        "verdict", F.when(blocked_alias.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )

"""Filter URLs with allow and block rules, propagating blocks to a page's aliases.

URLs connected by redirects or canonical links are aliases. A URL that matches a rule gets that rule's verdict.
An unmatched URL is blocked if a rule blocks one of its aliases and no alias is explicitly allowed.
"""

import html
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    startswith,
    struct,
    transform,
    translate,
    trim,
    when,
)

from landfall.operators.components import connected_components
from landfall.operators.joins import enrich, skew_safe_join
from landfall.runtime.scratch import Materializer, materialize, workspace
from landfall.runtime.sizing import guard_exploded_broadcast

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments, scripts and styles so that tag-like text inside them is skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)"
    r"""|((?:link|meta)\s(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>)"""
)
_REFRESH_TARGET = r"""(?is)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if the URL has no `://`."""
    return _url_part(url, 2)


def _address(url: Column) -> Column:
    """Normalize a URL by dropping the scheme and fragment, which do not identify a page. Null if it has no host."""
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    return concat(lit("://"), nullif(url_host(url), lit("")), path, _url_part(url, 3))


def _attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return trim(regexp_replace(value, r"""^["']|["']\z""", ""))


def _resolve_urls(bases: pa.Array, links: pa.Array) -> pa.Array:
    def resolve(base: str, link: str) -> str | None:
        try:
            return urljoin(base, html.unescape(link) if ";" in link else link)
        except ValueError:
            return None

    return pa.array(map(resolve, bases.to_pylist(), links.to_pylist()), pa.string())


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` of each canonical link and meta refresh in the pages' `html`."""

    def extract_link(tag: Column) -> Column:
        is_canonical = _attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
        is_refresh = lower(_attribute(tag, "http-equiv")) == "refresh"
        refresh_target = trim(
            regexp_extract(_attribute(tag, "content"), _REFRESH_TARGET, 1)
        )
        return when(is_canonical, _attribute(tag, "href")).when(
            is_refresh, refresh_target
        )

    tags = array_remove(regexp_extract_all("html", lit(_TAGS), 2), "")
    links = pages.select(
        "url", explode(transform(tags, extract_link)).alias("link")
    ).filter("url <> '' AND link <> ''")
    return links.select(
        "url", arrow_udf(_resolve_urls, "string")("url", "link").alias("target")
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    verdict_error = raise_error(
        lit(f"the verdict of a rule must be {ALLOW} or {BLOCK}")
    )
    return rules.filter("host <> ''").select(
        _lower_ascii(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest `rule` matching each row's `host` and `path`, and its `verdict`. Both are null if unmatched."""
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    depths = sequence(lit(1), least(lit(max_depth), size(split("host", r"\."))))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    candidates = guard_exploded_broadcast(
        urls.select("host", "path", explode(domains).alias("domain")), max_depth
    )
    matches = skew_safe_join(candidates, rules, ["domain"]).filter(
        startswith("path", "prefix")
    )

    rule = concat("domain", "prefix")
    priority = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    return enrich(
        urls,
        best_matches.select("host", "path", "best.rule", "best.verdict"),
        ["host", "path"],
    )


def _find_blocked_addresses(
    links: DataFrame, rules: DataFrame, store: Materializer
) -> DataFrame:
    """Return each `address` with a blocked alias and no allowed one. `blocked_by` is the first rule in sort order."""
    endpoints = [col("url"), col("target")]
    links = store(
        links.filter(
            _address(endpoints[0]).isNotNull() & _address(endpoints[1]).isNotNull()
        )
    )
    urls = links.select(explode(array(*endpoints)).alias("url"))
    urls = urls.select(*_url_columns(col("url")))
    # Use materialized IDs rather than hashes, which could collide and connect unrelated pages.
    nodes = store(
        urls.select("address")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )

    edges = links.select(
        _address(endpoints[0]).alias("one"), _address(endpoints[1]).alias("other")
    )
    edges = skew_safe_join(edges, nodes.toDF("one", "source"), ["one"])
    edges = skew_safe_join(edges, nodes.toDF("other", "target"), ["other"])
    components = store(
        nodes.join(connected_components(edges.select("source", "target")), "node")
    )

    matched = skew_safe_join(
        _with_matching_rule(urls, rules).dropna(subset="rule"), components, ["address"]
    )
    any_allowed = bool_or(col("verdict") == ALLOW).alias("allowed")
    blocked = (
        matched.groupBy("component")
        .agg(any_allowed, F.min("rule").alias("blocked_by"))
        .filter("NOT allowed")
    )
    return skew_safe_join(components, blocked, ["component"]).select(
        "address", "blocked_by"
    )


def _url_columns(url: Column) -> list[Column]:
    return [
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        _address(url).alias("address"),
    ]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict` and `blocked_by` for each row of `pages` (`page_id`, `url`, `html`).

    A row of `rules` (`host`, `path`, `verdict`) matches URLs on its host or any subdomain by path prefix.
    The longest rule takes precedence, and ties resolve to allow. Rules without a host are ignored, and rules
    without a path match every path. `redirects` (`url`, `target`) adds a crawler's redirect log to the aliases
    declared in the HTML; aliases need not appear in `pages`. For a page with no matching rule, `blocked_by`
    holds the rule that blocked it through an alias.

    A null or malformed URL has an empty host and path, has no aliases and is allowed. A null `html` declares
    no aliases. Duplicate rows are preserved.
    """
    links = extract_url_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    rules = materialize(_validate_rules(rules))
    with workspace(pages.sparkSession) as store:
        blocked = materialize(_find_blocked_addresses(links, rules, store))

    enriched = enrich(
        _with_matching_rule(pages.select("page_id", *_url_columns(col("url"))), rules),
        blocked,
        ["address"],
    )
    alias_verdict = when(col("blocked_by").isNull(), ALLOW).otherwise(BLOCK)
    return enriched.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", alias_verdict).alias("verdict"),
        when(col("rule").isNull(), col("blocked_by")).alias("blocked_by"),
    )

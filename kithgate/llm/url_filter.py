"""Filter pages by URL rules and propagate each verdict to the page's aliases.

Redirects and canonical links identify two URLs as the same page. The connected components of those links form alias
groups. Blocking one URL propagates to the rest of its group, so a blocked site cannot bypass the filter through a
URL shortener or a mirror. An explicit allow takes precedence over an inherited block.
"""

from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgate.llm.frames import sanitize_text
from kithgate.plans.components import connected_components
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import stage_as_table

# Captures the scheme, host, path and query of a URL.
URL_PARTS_PATTERN = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)([^#]*)"

# Captures link and meta tags, which may reference another URL. Comments and scripts are matched only to skip them.
ALIAS_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*>))"
)

# URL parts that by convention do not affect which page the URL identifies.
MIRROR_SUBDOMAIN_PATTERN = r"\A(?:www|m)\.(?=[^.]+\.)"
DIRECTORY_INDEX_PATTERN = r"/(?:index\.html?)?\z"
TRACKING_PARAMETER_PATTERN = r"\A(?:utm_\w+|fbclid|gclid)="


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `url` that matches a rule, with the winning `rule` (host and path) and its `verdict`.

    `rules` has `host`, `path` and `verdict` ('allow' or 'block'). Rules with any other verdict or a null host are
    ignored, and a null path is treated as empty. A rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest rule wins, and ties go to 'allow'. Matching uses equi-joins on host suffixes
    and path prefixes, so it scales to any number of rules, even for a single host.
    """
    valid_rules = stage_as_table(
        rules.where("host IS NOT NULL AND verdict IN ('allow', 'block')")
        .groupBy(
            _lower_ascii(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .agg(F.min("verdict").alias("verdict"))
    ).frame
    prefix_lengths = valid_rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = (
        valid_rules.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    suffixes_expr = f"transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels))"
    return (
        urls.select(
            "url",
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
        )
        .selectExpr(
            "url", "path", f"explode(array_distinct({suffixes_expr})) AS domain"
        )
        .join(prefix_lengths, "domain")
        .selectExpr(
            "url",
            "domain",
            "explode(array_distinct(transform(lengths, n -> left(path, n)))) AS prefix",
        )
        .join(valid_rules, ["domain", "prefix"])
        .selectExpr("url", "concat(domain, prefix) AS rule", "verdict")
        .groupBy("url")
        .agg(F.expr("min(struct(-length(rule), verdict, rule)) AS best"))
        .select("url", "best.rule", "best.verdict")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Evaluate each page's `url` and its aliases from `links` against `rules` (see `match_rules`).

    `links` has `source_url` and `target_url`, which need not appear in `pages`. Returns `page_id`, `url`, `host`,
    `path`, the directly matching `rule` (or null), the `verdict` and the first `reason` that applies:

    - 'rule': a rule matches the URL itself, which always takes precedence;
    - 'alias': a rule matches an alias, and the URL is allowed if a rule allows any alias, otherwise blocked;
    - 'default': no rule matches, so the URL is allowed.

    A URL that is null or lacks '://' has an empty host and path. Null endpoints, self-loops, cycles and duplicates in
    `links` are tolerated. Every input page yields one row, even if it is a duplicate or has a null `page_id`. Other
    columns are ignored.
    """
    endpoints = (
        _normalize_url(F.col(f"{side}_url")).alias(f"{side}_url")
        for side in ("source", "target")
    )
    edges = stage_as_table(
        links.select(*endpoints).where("source_url != target_url")
    ).frame
    aliases = _find_alias_components(edges)
    page_urls = pages.select(
        "page_id",
        F.col("url").alias("given_url"),
        _normalize_url(F.col("url")).alias("url"),
    )
    rule_matches = stage_as_table(
        match_rules(page_urls.select("url").union(aliases.select("url")), rules)
    ).frame
    # 'allow' sorts before 'block', so min() gives it precedence.
    component_verdicts = (
        aliases.join(rule_matches, "url")
        .groupBy("component")
        .agg(F.min("verdict").alias("inherited"))
    )
    inherited_verdicts = skew_join(aliases, component_verdicts, ["component"]).select(
        "url", "inherited"
    )
    url_verdicts = rule_matches.join(inherited_verdicts, "url", "full")
    return skew_join(page_urls, url_verdicts, ["url"], "left").select(
        "page_id",
        F.col("given_url").alias("url"),
        extract_host(F.col("given_url")).alias("host"),
        extract_path(F.col("given_url")).alias("path"),
        "rule",
        F.expr("coalesce(verdict, inherited, 'allow') AS verdict"),
        F.expr("nvl2(rule, 'rule', nvl2(inherited, 'alias', 'default')) AS reason"),
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from `html` as `source_url` and an absolute `target_url`."""

    @F.arrow_udf("string")
    def resolve_urls(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_tag_url, urls.to_pylist(), tags.to_pylist()), pa.string()
        )

    tags = pages.select(
        "url",
        F.explode_outer(
            F.regexp_extract_all("html", F.lit(ALIAS_TAG_PATTERN), 1)
        ).alias("tag"),
    )
    return tags.where("url IS NOT NULL AND tag RLIKE '(?i)canonical|refresh'").select(
        F.col("url").alias("source_url"),
        resolve_urls(sanitize_text("url"), sanitize_text("tag")).alias("target_url"),
    )


def infer_redirects(pages: DataFrame) -> DataFrame:
    """Infer conventional redirects for crawls that did not record any.

    Each `url` maps to its HTTPS form without a 'www' or 'm' subdomain, directory index or tracking parameters.
    """
    url = F.col("url")
    parameters = F.split(
        F.substr(F.regexp_extract(url, URL_PARTS_PATTERN, 4), F.lit(2)), "&"
    )
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(TRACKING_PARAMETER_PATTERN)
        ),
        "&",
    )
    host = F.regexp_replace(extract_host(url), MIRROR_SUBDOMAIN_PATTERN, "")
    path = F.regexp_replace(extract_path(url), DIRECTORY_INDEX_PATTERN, "")
    canonical_url = F.concat_ws(
        "?", F.concat(F.lit("https://"), host, path), F.nullif(query, F.lit(""))
    )
    return pages.where(url.rlike(r"(?i)\Ahttps?://")).select(
        url.alias("source_url"), canonical_url.alias("target_url")
    )


def extract_host(url: Column) -> Column:
    """Extract the host (from the first '://' up to a '/', '?' or '#'), lowercasing ASCII letters only."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 2)
    )


def extract_path(url: Column) -> Column:
    """Extract the path (from the end of the host up to a '?' or '#')."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 3)


def _normalize_url(url: Column) -> Column:
    """Lowercase the scheme and host and drop the fragment, so URLs that make the same request compare equal."""
    scheme, query = (
        F.regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 4)
    )
    normalized = F.concat(
        _lower_ascii(scheme), F.lit("://"), extract_host(url), extract_path(url), query
    )
    return F.when(url.contains("://"), normalized).otherwise(url)


def _find_alias_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each linked `url`. Node IDs are generated rather than hashed to avoid collisions."""
    urls = edges.selectExpr("explode(array(source_url, target_url)) AS url").distinct()
    nodes = stage_as_table(
        urls.withColumn("node", F.monotonically_increasing_id())
    ).frame
    edges_with_source_id = edges.join(
        nodes.toDF("source_url", "source_id"), "source_url"
    )
    components = connected_components(
        edges_with_source_id.join(nodes.toDF("target_url", "target_id"), "target_url")
    )
    return stage_as_table(nodes.join(components, "node").drop("node")).frame


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _resolve_tag_url(url: str, tag: str) -> str | None:
    attributes: dict[str, str] = {}
    parser = HTMLParser()
    parser.handle_starttag = lambda _, attrs: attributes.update(
        (name, value or "") for name, value in reversed(attrs)
    )
    parser.feed(f"<{tag}")
    target_url = None
    if "canonical" in attributes.get("rel", "").lower().split():
        target_url = attributes.get("href")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        match = regex.match(
            r"""(?i)\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
            attributes.get("content", ""),
        )
        target_url = match and match[1]
    try:
        return urljoin(url, target_url.strip()) if target_url else None
    except ValueError:
        return None

"""URL filtering: allow or block pages by explicit rules first, then by host reputation.

Uses only built-in DataFrame functions, with no Python UDFs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from claimroles.operators.joins import salted_lookup
from claimroles.sources.scratch import keep

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host after the first ``://``, or an empty string if absent."""
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_path(url: Column | str) -> Column:
    """Return the URL path without its query or fragment, or an empty string if absent."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return a ``(source, target)`` edge from each ``url`` host to each host its ``html`` links to.

    Pages are scanned in full, and targets are deduplicated per page. Null HTML yields no links, a
    null URL has an empty host, and duplicate pages yield duplicate links. Other columns are ignored.
    """
    targets = transform(
        regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1), _ascii_lower
    )
    sources = pages.select(extract_host("url").alias("source"), "html")
    return sources.select("source", explode(array_distinct(targets)).alias("target"))


def find_seed_hosts(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """Return ``(host, trusted, weight)`` for each ``host`` equal to or under a curated ``domain``.

    The longest matching domain wins, and a domain listed as both ``trusted`` and untrusted is
    blocked. A domain's hosts share a total weight of one, so adding subdomains gains no trust. Rows
    with nulls are dropped, duplicates and other columns are ignored, and empty input gives no seeds.
    """
    curated = domains.dropna(subset=["domain", "trusted"]).groupBy(
        _ascii_lower("domain").alias("domain")
    )
    curated = keep(curated.agg(F.min("trusted").alias("trusted")))
    max_labels = curated.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = [
        substring_index("host", ".", -n_labels) for n_labels in range(1, max_labels + 1)
    ]
    host_suffixes = (
        hosts.select("host").distinct().withColumn("domain", explode(array(*suffixes)))
    )
    longest_match = max_by(struct("domain", "trusted"), length("domain")).alias(
        "listing"
    )
    seeds = (
        salted_lookup(host_suffixes, curated, "domain")
        .groupBy("host")
        .agg(longest_match)
    )
    seeds = keep(seeds.select("host", "listing.*"))
    weights = seeds.groupBy("domain").agg((1 / count("*")).alias("weight"))
    return salted_lookup(seeds, weights, "domain").drop("domain")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    reputation: DataFrame,
    min_distrust: float = 0.01,
    distrust_per_trust: float = 1.0,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and its evidence.

    The longest matching rule wins, with ties going to the earlier rule. If none matches, the scores
    from ``compute_host_reputation`` decide. Seed hosts keep their status. Any other host is blocked
    if its distrust is at least ``min_distrust`` and exceeds ``distrust_per_trust`` times its trust.
    ``decided_by`` records the source of the verdict: ``rule``, ``seed`` or ``links``.

    A ``url`` that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate
    rows and null IDs pass through, other columns are ignored, and empty input returns no rows.
    """
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    host_scores = reputation.select("host", "trust", "distrust", "seed")
    scored_urls = salted_lookup(urls, host_scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    trust = col("trust")
    distrust = col("distrust")
    is_suspect = (distrust >= min_distrust) & (distrust > distrust_per_trust * trust)
    reputation_verdict = when(coalesce(~col("seed"), is_suspect), BLOCK).otherwise(
        ALLOW
    )
    matched_rule = _longest_matching_rule(rules, col("host"), col("path"))
    decided_by = when(isnotnull("fitting"), "rule").when(isnotnull("seed"), "seed")
    return scored_urls.withColumn("fitting", matched_rule).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        "trust",
        "distrust",
        decided_by.otherwise("links").alias("decided_by"),
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    case_expr = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        rule_struct = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(rule.fits(host, path), rule_struct)
    return case_expr


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

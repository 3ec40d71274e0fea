"""Allow or block pages by URL, using a matching rule if there is one and host reputation otherwise.

Rules are matched once per distinct host, by a join on its domain suffixes, so the rule list can be large. They also
seed the link graph: a host's initial trust and distrust are the fractions of its pages that rules allow and block.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.measures import fraction_where
from touchline.llm.corpus import store
from touchline.llm.link_graph import (
    SCORE_COLUMNS,
    PageRankConfig,
    build_host_edges,
    extract_links,
    propagate_trust,
)
from touchline.llm.urls import domain_suffixes, url_host, url_path
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import release_materialized

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class HostThreshold:
    """A host is blocked if its distrust is at least `least_distrust` and exceeds `trust_multiple` times its trust.

    For reference, at the default damping factor a host with no links and only blocked pages has a distrust of 0.15.
    """

    least_distrust: float = 0.01
    trust_multiple: float = 1.0

    def verdict(self, trust: Column, distrust: Column) -> Column:
        is_blocked = (distrust >= self.least_distrust) & (
            distrust > self.trust_multiple * trust
        )
        return F.when(is_blocked, BLOCK).otherwise(ALLOW)


def create_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build the (`rule`, `verdict`) DataFrame for `filter_urls` from rules such as `example.org/shop/`."""
    rows = [
        {"rule": rule, "verdict": verdict}
        for verdict, rules in ((ALLOW, allow), (BLOCK, block))
        for rule in rules
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"rule": pa.string(), "verdict": pa.string()})
        )
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame | None = None,
    walk: PageRankConfig = PageRankConfig(),
    threshold: HostThreshold = HostThreshold(),
) -> DataFrame:
    """Classify every page, returning `page_id`, `host`, `path`, the matched `rule`, `verdict`, `trust` and `distrust`.

    `links` (`url`, `target`) defaults to `extract_links` on the pages' `html`. A page that matches no rule gets a null
    `rule` and its host's verdict; a host unreachable from any seed, or with as much trust as distrust, is allowed.

    A null URL or one without `://` has an empty host and path, is excluded from the graph and is allowed. Null or empty
    `html` has no links, and long URLs and pages are not truncated. Each input row produces one output row, so null and
    duplicate ids are passed through and duplicate pages are counted each time. Empty input gives an empty result. Other
    columns are ignored.
    """
    labelled_pages = store(apply_rules(pages, rules))
    return apply_host_reputation(
        labelled_pages,
        compute_host_reputation(
            labelled_pages, extract_links(pages) if links is None else links, walk
        ),
        threshold,
    )


def compute_host_reputation(
    labelled_pages: DataFrame,
    links: DataFrame,
    walk: PageRankConfig = PageRankConfig(),
    previous_reputation: DataFrame | None = None,
) -> DataFrame:
    """Return a materialized table of each `host` with nonzero `trust` or `distrust`, seeded from `apply_rules` output.

    Save it to classify later pages without rerunning PageRank, or pass it as `previous_reputation` to warm-start
    PageRank on the next crawl.
    """
    seed_scores = (
        fraction_where(F.col("verdict").eqNullSafe(verdict)).alias(name)
        for name, verdict in zip(SCORE_COLUMNS, (ALLOW, BLOCK))
    )
    seeds = store(labelled_pages.groupBy("host").agg(*seed_scores))
    reputation = store(
        propagate_trust(build_host_edges(links), seeds, walk, previous_reputation)
    )
    release_materialized(seeds)
    return reputation


def apply_host_reputation(
    labelled_pages: DataFrame,
    reputation: DataFrame,
    threshold: HostThreshold = HostThreshold(),
) -> DataFrame:
    """Join host reputation to the output of `apply_rules`, using the host's verdict for pages that match no rule."""
    scored_pages = lookup_join(
        labelled_pages, reputation.select("host", *SCORE_COLUMNS), ["host"]
    ).fillna(0.0, list(SCORE_COLUMNS))
    return scored_pages.withColumn(
        "verdict", F.coalesce("verdict", threshold.verdict(*map(F.col, SCORE_COLUMNS)))
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every page's `page_id`, `host` and `path`, with the longest matching `rule` and its `verdict`, or nulls.

    A rule matches its host and all subdomains when its path is a prefix of the page's. Block rules win ties on length.
    Rules without a host or with an unknown verdict are ignored.
    """
    parsed_urls = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    with_rules = lookup_join(
        parsed_urls,
        _match_rules_to_hosts(parsed_urls.select("host").distinct(), rules),
        ["host"],
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"]))
    )
    return with_rules.withColumn("best", best_match).select(
        "page_id", "host", "path", "best.rule", "best.verdict"
    )


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a materialized table of `rules` per matched `host`. Array size grows with the rules, not the pages."""
    rule_url = F.concat(F.lit("://"), "rule")
    rule_struct = F.struct(
        F.length("rule").alias("length"),
        "verdict",
        "rule",
        url_path(rule_url).alias("prefix"),
    )
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
    domain_rules = valid_rules.select(
        url_host(rule_url).alias("domain"), rule_struct.alias("entry")
    ).filter(F.col("domain") != "")
    max_labels = (
        domain_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0
    )
    matches = hosts.withColumn(
        "domain", F.explode(domain_suffixes(F.col("host"), max_labels))
    ).join(domain_rules, "domain")
    return store(matches.groupBy("host").agg(F.collect_set("entry").alias("rules")))

"""Tests for URL filtering and host reputation. All hosts and pages are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan
from touchline.llm import link_graph
from touchline.llm.link_graph import (
    EDGES_PER_CHUNK,
    PageRankConfig,
    build_host_edges,
    extract_links,
)
from touchline.llm.url_filter import (
    apply_rules,
    filter_urls,
    compute_host_reputation,
    apply_host_reputation,
    create_rule_table,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
CONFLICTING_COLUMNS = (
    "host",
    "path",
    "rule",
    "rules",
    "verdict",
    "trust",
    "target",
    "attributes",
    "best",
)


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
        )
    )
    return pages.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("junk"))
    ).repartition(3)


def make_html_links(*hosts):
    return "".join(f'<p><a href="https://{host}/">more</a>' for host in hosts)


def reference_scores(links, seeds, damping):
    """Compute exact personalized PageRank scores by solving the linear system directly."""
    hosts = sorted({*seeds, *(host for link in links for host in link)})
    weights = np.zeros((len(hosts), len(hosts)))
    for (source, target), count in Counter(links).items():
        weights[hosts.index(target), hosts.index(source)] = (source != target) * (
            1 + math.log(count)
        )
    transitions = weights / np.maximum(weights.sum(axis=0), 1)
    restart_vector = (1 - damping) * np.array([seeds.get(host, 0) for host in hosts])
    return dict(
        zip(
            hosts,
            np.linalg.solve(np.eye(len(hosts)) - damping * transitions, restart_vector),
        )
    )


@pytest.fixture
def steps(monkeypatch):
    """Return a list that records one entry per PageRank iteration."""
    original_step, calls = link_graph._step, []
    monkeypatch.setattr(
        link_graph, "_step", lambda *args: calls.append(None) or original_step(*args)
    )
    return calls


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark):
    rules = create_rule_table(
        spark,
        ["test/", "a.test/x/y", "b.test/t", "bare.invalid"],
        ["A.test/x", "b.test/t", "/", None],
    )
    long_host = "w." * 100_000 + "a.test"
    cases = {
        "https://A.Test/x/z?q=/x/y": ("a.test", "/x/z", "A.test/x", "block"),
        "https://www.a.test/x/yz#f": ("www.a.test", "/x/yz", "a.test/x/y", "allow"),
        "https://a.test/X": ("a.test", "/X", "test/", "allow"),
        "https://aa.test/x": ("aa.test", "/x", "test/", "allow"),
        "https://b.test/t": ("b.test", "/t", "b.test/t", "block"),
        "https://a.test?u=http://b.test/t": ("a.test", "", None, None),
        "https://a.test:80/x": ("a.test:80", "/x", None, None),
        "https://contest/\nÉ": ("contest", "/\nÉ", None, None),
        "x ://É.bare.invalid": ("É.bare.invalid", "", "bare.invalid", "allow"),
        f"ftp://{long_host}/x": (long_host, "/x", "A.test/x", "block"),
        "file:///x": ("", "/x", None, None),
        "a.test/x": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_rules(make_pages_df(spark, list(enumerate(cases))), rules)
    assert_same_rows(
        actual,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_edges_include_only_visible_followable_external_links(spark):
    html = """<A class=x HREF = 'HTTP://One.test/a'>1</A> <a\nhref=//two.test>2</a> <a href="//two.test/b" rel=me>
        <a href="/local"> <a href="https://own.test/"> <a href="mailto:x@mail.test"> <a data-href="//data.test">
        <a rel="noopener nofollow" href="//paid.test"> <!-- <a href="//comment.test"> --> <area href="//area.test">
        <script>write('<a href="//script.test">')</script>"""
    unclosed_html = "<a " * 200_000 + make_html_links("last.test") + "<!--" * 200_000
    pages = make_pages_df(
        spark,
        [
            (1, "https://own.test/", html),
            (2, "http://long.test", unclosed_html),
            (3, None, html),
        ],
    )
    expected = [
        ("own.test", "one.test", 1.0),
        ("own.test", "two.test", 1 + math.log(2)),
    ]
    assert_same_rows(
        build_host_edges(extract_links(pages)),
        [*expected, ("long.test", "last.test", 1.0)],
    )


def test_trust_and_distrust_converge_to_exact_solution(spark):
    rng = random.Random(1)
    hosts = [f"h{i}.test" for i in range(30)]
    links = [
        (rng.choice(hosts[:25]), rng.choice([hosts[0], *rng.sample(hosts, 2)]))
        for _ in range(200)
    ]
    rows = [
        (n, f"http://{source}/", make_html_links(target))
        for n, (source, target) in enumerate(links)
    ]
    rows += [(None, f"http://{host}/", None) for host in hosts]
    rules = create_rule_table(spark, hosts[1:4], hosts[24:27])
    actual = filter_urls(
        make_pages_df(spark, rows),
        rules,
        walk=PageRankConfig(damping=0.5, tolerance=1e-5),
    ).collect()
    expected_trust = reference_scores(links, dict.fromkeys(hosts[1:4], 1), 0.5)
    expected_distrust = reference_scores(
        [link[::-1] for link in links], dict.fromkeys(hosts[24:27], 1), 0.5
    )
    assert {row.host: row.trust for row in actual} == pytest.approx(
        expected_trust, abs=1e-4
    )
    assert {row.host: row.distrust for row in actual} == pytest.approx(
        expected_distrust, abs=1e-4
    )


def test_links_to_spam_block_a_host_but_links_from_spam_do_not(spark):
    cases = {
        "spam.test": (["victim.test"], "block"),
        "farm.test": (["spam.test"], "block"),
        "feeder.test": (["farm.test"], "block"),
        "library.test": (["reporter.test"], "allow"),
        "reporter.test": (["spam.test"], "allow"),
        "victim.test": ([], "allow"),
        "island.test": ([], "allow"),
    }
    rows = [
        (n, f"http://{host}/", make_html_links(*targets))
        for n, (host, (targets, _)) in enumerate(cases.items())
    ]
    rows += [rows[1], (None, None, make_html_links("spam.test")), (None, "", "")]
    actual = filter_urls(
        make_pages_df(spark, rows),
        create_rule_table(spark, ["library.test"], ["spam.test"]),
    )
    expected = [
        *((host, verdict) for host, (_, verdict) in cases.items()),
        ("farm.test", "block"),
        *[("", "allow")] * 2,
    ]
    assert_same_rows(actual.select("host", "verdict"), expected)


def test_many_converged_seeds_do_not_stop_propagation_early(spark):
    chain = ["spam.invalid", *(f"hop{i}.test" for i in range(4))]
    rows = [
        (None, f"http://{host}/", make_html_links(target))
        for target, host in zip([chain[0], *chain], chain)
    ]
    rows += [(None, f"http://parked{i}.invalid/", None) for i in range(5000)]
    actual = filter_urls(
        make_pages_df(spark, rows), create_rule_table(spark, block=["invalid"])
    ).filter("rule IS NULL")
    expected = [
        (host, "block", 0.15 * 0.85**hops) for hops, host in enumerate(chain[1:], 1)
    ]
    assert_same_rows(actual.select("host", "verdict", "distrust"), expected)


def test_iteration_avoids_edge_shuffle_and_spreads_hub_edges_across_buckets(
    spark, configure, output_dir
):
    configure({EDGES_PER_CHUNK.key: 20, "spark.sql.autoBroadcastJoinThreshold": -1})
    edges = spark.range(2000).selectExpr(
        "concat('fan', id) AS source", "'hub' AS target", "1D AS weight"
    )
    seeds = spark.sql("SELECT 'hub' AS host, 0D AS trust, 1D AS distrust")
    transitions, source_hosts = link_graph._build_transitions(edges, output_dir)
    next_scores = link_graph._step(
        link_graph.store(link_graph._initial_scores(seeds, seeds, source_hosts)),
        transitions,
        0.5,
    )
    expected = [("hub", 0.5), *((f"fan{i}", 0.5 / 2000) for i in range(2000))]
    assert_same_rows(next_scores.filter("score > 0").select("host", "score"), expected)
    plan = get_executed_plan(next_scores)
    assert (
        "Bucketed: true" in plan and plan.count("Exchange hashpartitioning(sheaf") == 1
    )
    bucket_counts = (
        transitions.filter("neighbour <> 'hub'")
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(row["count"] for row in bucket_counts.collect()) < 500


def test_warm_start_reduces_iterations_and_respects_rule_changes(spark, steps):
    links = [("a.test", "b.test"), ("b.test", "a.test"), ("c.test", "a.test")]
    pages = make_pages_df(
        spark,
        [(None, f"http://{host}/", make_html_links(target)) for host, target in links],
    )
    config = PageRankConfig(damping=0.3)

    def compute_reputation(previous, **rules):
        steps.clear()
        return compute_host_reputation(
            apply_rules(pages, create_rule_table(spark, **rules)),
            extract_links(pages),
            config,
            previous,
        )

    def collect_scores(reputation_df, column):
        return {host: 0.0 for host, _ in links} | {
            row.host: row[column] for row in reputation_df.collect()
        }

    initial = compute_reputation(None, allow=["a.test"])
    assert len(steps) > 5
    rerun = compute_reputation(initial, allow=["a.test"])
    assert len(steps) == 1 and collect_scores(rerun, "trust") == pytest.approx(
        reference_scores(links, {"a.test": 1}, 0.3), abs=1e-3
    )

    updated = compute_reputation(initial, block=["b.test"])
    expected_distrust = reference_scores(
        [link[::-1] for link in links], {"b.test": 1}, 0.3
    )
    assert not any(collect_scores(updated, "trust").values())
    assert collect_scores(updated, "distrust") == pytest.approx(
        expected_distrust, abs=1e-3
    )
    new_pages = apply_rules(
        make_pages_df(spark, [(1, "http://c.test/new"), (2, "http://d.test/")]),
        create_rule_table(spark),
    )
    assert_same_rows(
        apply_host_reputation(new_pages, updated).select("page_id", "verdict"),
        [(1, "block"), (2, "allow")],
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        filter_urls(
            make_pages_df(spark, []), create_rule_table(spark, ["test/"])
        ).collect()
        == []
    )
    actual = filter_urls(
        make_pages_df(spark, [(1, "http://a.test/", make_html_links("b.test"))]),
        create_rule_table(spark),
    )
    assert_same_rows(actual, [(1, "a.test", "/", None, "allow", 0.0, 0.0)])

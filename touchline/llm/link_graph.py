"""Build the host-level link graph and propagate trust and distrust scores over it.

Trust is personalised PageRank from trusted seeds: good hosts seldom link to bad ones (Gyöngyi, Garcia-Molina and
Pedersen, 2004). Distrust is the same random walk from blocked seeds over reversed edges, so it reaches hosts that link
to bad ones rather than hosts that bad ones link to (Krishnan and Raj, 2006). Both walks share one join per iteration.

Edges far outnumber hosts, so they are shuffled only once, into a bucketed table, and each iteration shuffles the scores
to match. To avoid skew, a hub's edges are salted into many chunks (the `sheaf` column), which land in different buckets
and each receive a copy of its score.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchline.llm.corpus import store
from touchline.llm.urls import url_host
from touchline.operators.joins import lookup_join
from touchline.settings import SHUFFLE_PARTITIONS, Setting
from touchline.sources.buckets import read_bucketed, write_bucketed
from touchline.sources.filesystem import delete_owned_folder
from touchline.sources.scratch import release_materialized, create_scratch_folder

_log = logging.getLogger(__name__)

SCORE_COLUMNS = ("trust", "distrust")

# A host's edges are split into chunks of about this size.
EDGES_PER_CHUNK = Setting("spark.touchline.sheafArcs", 65_536)

# Also match comments, scripts and styles, so that anchors inside them are skipped.
_ANCHOR_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|a(\s[^<>]*+)>)"
)
_ABSOLUTE_HREF_PATTERN = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?(//[^\s"']++)"""
_NOFOLLOW_PATTERN = (
    r"""(?i)\srel\s*+=\s*+(?:["'][^"']*?)?\b(?:nofollow|sponsored|ugc)\b"""
)


@dataclass(frozen=True)
class PageRankConfig:
    """PageRank parameters. `damping` is the fraction of its score that a host propagates to its neighbours.

    Iteration stops after `max_steps`, or once both of these are below `tolerance`: each walk's total change relative to
    its total seed weight, and each host's change relative to its score (floored at 1). Without the per-host check, many
    converged seeds would mask scores that are still propagating.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    max_steps: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.max_steps < 1:
            raise ValueError(
                "damping must be at least 0 and below 1, and a walk needs at least one step"
            )


def extract_links(pages: DataFrame) -> DataFrame:
    """Return the page `url` and link `target` for each anchor in `html` that specifies a host and is not `nofollow`."""
    anchors = pages.select(
        "url",
        F.explode(F.regexp_extract_all("html", F.lit(_ANCHOR_PATTERN), 2)).alias(
            "attributes"
        ),
    )
    target = F.regexp_extract("attributes", _ABSOLUTE_HREF_PATTERN, 1)
    followable = anchors.filter(
        (target != "") & ~F.col("attributes").rlike(_NOFOLLOW_PATTERN)
    )
    return followable.select("url", F.concat(F.lit("https:"), target).alias("target"))


def build_host_edges(links: DataFrame) -> DataFrame:
    """Aggregate page links into one edge per `source` and `target` host, excluding self-loops.

    The `weight` is 1 + ln(link count), so that a footer repeated on every page does not dominate a host's other links.
    """
    host_links = links.select(
        url_host(F.col("url")).alias("source"),
        url_host(F.col("target")).alias("target"),
    )
    external_links = host_links.filter(
        "source <> target AND source <> '' AND target <> ''"
    )
    return external_links.groupBy("source", "target").agg(
        (1 + F.log(F.count("*"))).alias("weight")
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    walk: PageRankConfig = PageRankConfig(),
    start: DataFrame | None = None,
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` reachable from `seeds`, which has the same three columns.

    A score is (1 - damping) times the host's seed weight plus damping times its neighbours' contributions. Normalised
    to sum to 1, the scores equal PageRank with restarts at the seeds. They are left unnormalised so that a threshold
    means the same regardless of the number of hosts.

    Scores are initialised from the seeds, or from `start` if given. A warm start from a similar graph's scores saves
    iterations and changes the result only as far as the tolerance allows.
    """
    scratch_folder = create_scratch_folder(edges.sparkSession, "arcs")
    transitions, host_stats = _build_transitions(edges, scratch_folder)
    scores = store(
        _initial_scores(seeds, seeds if start is None else start, host_stats)
    )
    release_materialized(host_stats)
    for _ in range(walk.max_steps):
        previous_scores, observation = scores, Observation()
        scores = store(
            _step(scores, transitions, walk.damping)
            .observe(observation, *map(_convergence_delta, SCORE_COLUMNS))
            .drop("before")
        )
        release_materialized(previous_scores)
        if all((delta or 0) < walk.tolerance for delta in observation.get.values()):
            break
    else:
        _log.warning(
            "the scores still moved by %s in the last of %d steps",
            observation.get,
            walk.max_steps,
        )
    delete_owned_folder(edges.sparkSession, scratch_folder)
    return (
        scores.filter("score > 0")
        .groupBy("host")
        .agg(*(_total(name, F.col("score")).alias(name) for name in SCORE_COLUMNS))
    )


def _build_transitions(edges: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Materialize the transition table, bucketed by chunk key (`sheaf`), and each host's chunk count (`sheaves`).

    A transition's `share` is the fraction of the host's score that goes to the `neighbour`.
    """
    spark = edges.sparkSession
    both_directions = F.stack(
        F.lit(2),
        F.lit("trust"),
        "source",
        "target",
        F.lit("distrust"),
        "target",
        "source",
    )
    walk_edges = store(
        edges.select(both_directions.alias("walk", "host", "neighbour"), "weight")
    )
    num_chunks = F.ceil(F.count("*") / EDGES_PER_CHUNK.get(spark)).alias("sheaves")
    host_stats = store(
        walk_edges.groupBy("walk", "host").agg(
            F.sum("weight").alias("total"), num_chunks
        )
    )
    chunk_key = _chunk_key(F.pmod(F.xxhash64("neighbour"), "sheaves"))
    probability = F.try_divide("weight", "total").alias("share")
    transitions = lookup_join(walk_edges, host_stats, ["walk", "host"]).select(
        chunk_key, "neighbour", probability
    )
    write_bucketed(transitions, folder, "sheaf", SHUFFLE_PARTITIONS.get(spark))
    release_materialized(walk_edges)
    return read_bucketed(spark, folder), host_stats


def _chunk_key(chunk_index: Column) -> Column:
    return F.concat_ws("/", "host", "walk", chunk_index).alias("sheaf")


def _initial_scores(
    seeds: DataFrame, start: DataFrame, host_stats: DataFrame
) -> DataFrame:
    """Build the initial scores. A walk without seeds converges to zero, so its scores in `start` are ignored."""

    def unpivot_scores(hosts: DataFrame, value_column: str) -> DataFrame:
        return hosts.unpivot("host", list(SCORE_COLUMNS), "walk", value_column).filter(
            F.col(value_column) > 0
        )

    seed_weights = unpivot_scores(seeds, "seed")
    start_scores = unpivot_scores(start, "score").filter(
        F.col("walk").isin(seed_weights.agg(F.collect_set("walk")).first()[0])
    )
    return _add_up(seed_weights, start_scores, host_stats.drop("total"))


def _step(scores: DataFrame, transitions: DataFrame, damping: float) -> DataFrame:
    chunk_indices = F.explode(F.sequence(F.lit(0), F.col("sheaves") - 1))
    replicated_scores = scores.filter("score > 0 AND sheaves > 0").withColumn(
        "number", chunk_indices
    )
    joined = transitions.join(
        replicated_scores.select(_chunk_key(F.col("number")), "walk", "score"), "sheaf"
    )
    contributions = joined.select(
        "walk",
        F.col("neighbour").alias("host"),
        F.expr("share * score").alias("received"),
    )
    totals = _add_up(scores.withColumnRenamed("score", "before"), contributions)
    return totals.withColumn(
        "score", (1 - damping) * F.col("seed") + damping * F.col("received")
    ).drop("received")


def _add_up(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union the tables and sum every value column by `walk` and `host`, treating missing values as 0."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in df.drop("walk", "host").columns
    )
    return df.groupBy("walk", "host").agg(*sums)


def _value_for_walk(walk: str, value: Column) -> Column:
    return F.when(F.col("walk") == walk, value).otherwise(0.0)


def _total(walk: str, value: Column) -> Column:
    return F.sum(_value_for_walk(walk, value))


def _convergence_delta(walk: str) -> Column:
    delta = F.abs(F.col("score") - F.col("before"))
    relative_total_delta = F.try_divide(
        _total(walk, delta), _total(walk, F.col("seed"))
    )
    return F.greatest(
        relative_total_delta,
        F.max(_value_for_walk(walk, delta / F.greatest("score", F.lit(1.0)))),
    ).alias(walk)

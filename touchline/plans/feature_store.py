"""Feature store with one table per feature group, for trying out recipes without a full rebuild.

Each group is cached by its input fingerprint and the settings it depends on, so changing the form window does not
rebuild ratings or scoring. All groups are bucketed identically by `seq`, so joining them needs no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from touchline.concurrency import map_concurrently
from touchline.operators.elo import rate_matches
from touchline.operators.features import filter_complete_rows, with_matchup_features
from touchline.operators.form import pre_match_form
from touchline.operators.history import valid_matches, with_match_id, with_result
from touchline.operators.recipe import DEFAULT_RECIPE, Recipe
from touchline.operators.scoring import pre_match_scoring
from touchline.schemas import FIXTURE_AND_SCORE_COLUMNS
from touchline.settings import SHUFFLE_PARTITIONS
from touchline.sources.buckets import read_bucketed, write_bucketed
from touchline.sources.tables import read_tables, table_fingerprint
from touchline.sources.versions import VersionedFolder

FEATURE_STORE = "feature_store"

_INPUT_TABLE_NAMES = ("match_results", "goalscorers")


@dataclass(frozen=True)
class _FeatureGroup:
    """A builder for a table with one row per `seq`, and the table's dependencies other than the matches."""

    build: Callable[[], DataFrame]
    depends_on: Sequence[object] = ()


def assemble_training_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
    buckets: int | None = None,
) -> DataFrame:
    """Return the training table for the recipe, first building and storing any missing feature groups.

    `buckets` defaults to the number of shuffle partitions.
    """
    buckets = buckets or SHUFFLE_PARTITIONS.get(spark)
    results, goals = read_tables(spark, input_dir, *_INPUT_TABLE_NAMES)
    results_fingerprint, goals_fingerprint = (
        table_fingerprint(spark, input_dir, table) for table in _INPUT_TABLE_NAMES
    )
    matches = valid_matches(results)

    def build_ratings() -> DataFrame:
        rated = rate_matches(
            matches.select(*FIXTURE_AND_SCORE_COLUMNS), recipe.training_rules
        )
        return rated.select("seq", "home_elo_pre", "away_elo_pre")

    form_window = recipe.form_window
    scoring_window = recipe.scoring_window
    feature_groups = {
        "matches": _FeatureGroup(lambda: _build_labelled_matches(matches, buckets)),
        "ratings": _FeatureGroup(build_ratings, [recipe.training_rules]),
        "form": _FeatureGroup(
            lambda: pre_match_form(matches, form_window), [form_window]
        ),
        "scoring": _FeatureGroup(
            lambda: pre_match_scoring(matches, goals, scoring_window),
            [scoring_window, goals_fingerprint],
        ),
    }

    def load_or_build(name: str) -> DataFrame:
        versions = VersionedFolder(spark, f"{output_dir}/{FEATURE_STORE}/{name}")
        cache_key = sha256(
            repr(
                [results_fingerprint, buckets, *feature_groups[name].depends_on]
            ).encode()
        ).hexdigest()[:16]
        if not versions.find(cache_key):
            with versions.new_version(cache_key) as version_dir:
                write_bucketed(
                    feature_groups[name].build(), version_dir, "seq", buckets
                )
        return read_bucketed(spark, versions.find(cache_key).path).hint("merge")

    joined = reduce(
        lambda acc, df: acc.join(df, "seq"),
        map_concurrently(spark, load_or_build, feature_groups).values(),
    )
    return filter_complete_rows(with_matchup_features(joined))


def _build_labelled_matches(matches: DataFrame, buckets: int) -> DataFrame:
    """Add `result` and `match_id`. IDs are computed without the string columns, so those are shuffled only once."""
    match_ids = (
        with_match_id(matches)
        .select("seq", "match_id")
        .repartition(buckets, "seq")
        .hint("merge")
    )
    # Label after the repartition, because a join directly on two shuffles would choose its own partition count.
    return with_result(matches.repartition(buckets, "seq")).join(match_ids, "seq")

"""Scoring profiles: each team's penalty share and scorer diversity.

Goal records have no match key, only a date and a team, so all features are derived from daily totals per team.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.measures import ratio_or_zero
from touchline.operators.form import get_recent_matches
from touchline.operators.history import TEAM_ORDER, pivot_sides, team_series
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import drop_overlap, last_n_per_key, with_overlap
from touchline.schemas import SCORING_COLUMNS

SCORING_WINDOW = 10
TEAM_DAY_KEYS = ("match_date", "team")
DAILY_TOTAL_COLUMNS = ("goals", "pen_goals", "distinct_scorers")

# Default profile for a team without history: no penalties and a single scorer.
COLD_START_DEFAULTS = {"pen_share": 0.0, "scorer_diversity": 1.0}


def placed_goals(goals: DataFrame) -> DataFrame:
    """Return the goals with a non-null date and team."""
    return goals.filter(F.col("match_date").isNotNull() & F.col("team").isNotNull())


def count_goals_by_scorer(goals: DataFrame) -> DataFrame:
    """Count goals and penalties per day, team and scorer. Goals by unnamed players are grouped under a null scorer."""
    per_scorer = placed_goals(goals).groupBy(*TEAM_DAY_KEYS, "scorer")
    return per_scorer.agg(
        F.count("*").alias("goals"), F.count_if("penalty").alias("pen_goals")
    )


def sum_scorer_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*TEAM_DAY_KEYS).agg(
        F.sum("goals").alias("goals"),
        F.sum("pen_goals").alias("pen_goals"),
        F.count("scorer").alias("distinct_scorers"),
    )


def aggregate_daily_totals(goals: DataFrame) -> DataFrame:
    """Count goals, penalties and distinct named scorers per day and team. Squad size bounds the `collect_set`."""
    per_day = placed_goals(goals).groupBy(*TEAM_DAY_KEYS)
    return per_day.agg(
        F.count("*").alias("goals"),
        F.count_if("penalty").alias("pen_goals"),
        F.size(F.collect_set("scorer")).cast("long").alias("distinct_scorers"),
    )


def with_daily_totals(team_matches: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Join daily totals to each team's matches, defaulting to zero. Same-day matches each get the full day's totals."""
    return lookup_join(team_matches, daily_totals, TEAM_DAY_KEYS).fillna(
        0, list(DAILY_TOTAL_COLUMNS)
    )


def rolling_scoring_columns(team_window: WindowSpec, window: int) -> dict[str, Column]:
    """Build the scoring profile columns over a team's previous `window` matches, including goalless ones."""
    lookback = team_window.rowsBetween(-window, -1)
    profile = {
        "pen_share": F.try_divide(
            F.sum("pen_goals").over(lookback), F.sum("goals").over(lookback)
        ),
        "scorer_diversity": F.avg("distinct_scorers").over(lookback),
    }
    return {
        name: F.coalesce(value, F.lit(COLD_START_DEFAULTS[name]))
        for name, value in profile.items()
    }


def pre_match_scoring(
    matches: DataFrame, goals: DataFrame, window: int = SCORING_WINDOW
) -> DataFrame:
    """Return both sides' pre-match scoring profiles, keyed by `seq`."""
    series, team_window = with_overlap(
        team_series(matches), ["team"], TEAM_ORDER, window
    )
    profiles = with_daily_totals(series, aggregate_daily_totals(goals)).withColumns(
        rolling_scoring_columns(team_window, window)
    )
    return pivot_sides(drop_overlap(profiles), SCORING_COLUMNS)


def last_scoring_days(
    daily_totals: DataFrame, window: int = SCORING_WINDOW
) -> DataFrame:
    return last_n_per_key(
        daily_totals, ["team"], ["match_date"], window, "recency"
    ).drop("recency")


def summarise_scoring(daily_totals: DataFrame) -> DataFrame:
    """Aggregate daily totals into one scoring profile per team."""
    return daily_totals.groupBy("team").agg(
        F.count("*").cast("int").alias("window_days"),
        F.max("match_date").alias("last_date"),
        F.sum("goals").alias("goals"),
        ratio_or_zero(F.sum("pen_goals"), F.sum("goals")).alias("pen_share"),
        F.avg("distinct_scorers").alias("scorer_diversity"),
    )


def current_scoring(
    goals: DataFrame,
    window: int = SCORING_WINDOW,
    daily_totals: DataFrame | None = None,
) -> DataFrame:
    """Return each team's scoring profile for serving, computed over its last `window` days with a recorded goal.

    Pass precomputed `daily_totals` to avoid aggregating the goals again.
    """
    return summarise_scoring(
        last_scoring_days(
            aggregate_daily_totals(goals) if daily_totals is None else daily_totals,
            window,
        )
    )


def next_match_scoring(
    matches: DataFrame, goals: DataFrame, window: int = SCORING_WINDOW
) -> DataFrame:
    """Return each team's scoring profile for its next match, computed as in training over its last `window` matches."""
    return summarise_scoring(
        with_daily_totals(
            get_recent_matches(team_series(matches), window),
            aggregate_daily_totals(goals),
        )
    )

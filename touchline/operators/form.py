"""Form: a team's mean points and goals over its most recent matches, regardless of their age."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.history import TEAM_ORDER, pivot_sides, team_series
from touchline.operators.ordered import drop_overlap, last_n_per_key, with_overlap
from touchline.schemas import FORM_COLUMNS

FORM_WINDOW = 5


def _form_means() -> dict[str, Column]:
    """Return the form aggregates. A match with no score counts as zero points but is excluded from the goal averages."""
    return {
        "form_points": F.avg("points"),
        "form_gf": F.avg("gf"),
        "form_ga": F.avg("ga"),
    }


def lagged_form_columns(window_spec: WindowSpec, window_size: int) -> dict[str, Column]:
    """Return form columns over the `window_size` matches preceding each row; null for a team's first match."""
    return {
        name: mean.over(window_spec.rowsBetween(-window_size, -1))
        for name, mean in _form_means().items()
    }


def pre_match_form(matches: DataFrame, window_size: int = FORM_WINDOW) -> DataFrame:
    """Compute both sides' pre-match form per `seq`."""
    series, window_spec = with_overlap(
        team_series(matches), ["team"], TEAM_ORDER, window_size
    )
    return pivot_sides(
        drop_overlap(series.withColumns(lagged_form_columns(window_spec, window_size))),
        FORM_COLUMNS,
    )


def get_recent_matches(series: DataFrame, window_size: int = FORM_WINDOW) -> DataFrame:
    """Return the last `window_size` rows of each team's series, with `recency` 1 for the most recent."""
    return last_n_per_key(series, ["team"], TEAM_ORDER, window_size, "recency")


def summarise_form(recent_matches: DataFrame) -> DataFrame:
    """Aggregate the output of `get_recent_matches` into each team's form, match count and latest match date."""
    return recent_matches.groupBy("team").agg(
        F.count("*").cast("int").alias("window_matches"),
        F.max("match_date").alias("last_date"),
        *(mean.alias(name) for name, mean in _form_means().items()),
    )


def current_form(matches: DataFrame, window_size: int = FORM_WINDOW) -> DataFrame:
    """Compute each team's form after its latest match."""
    return summarise_form(get_recent_matches(team_series(matches), window_size))

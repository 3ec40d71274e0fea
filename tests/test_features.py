"""Feature engineering tests on a seven-match history that is small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_input_df, make_match, write_data_dir
from touchline.operators.features import build_training_rows, with_features
from touchline.operators.history import with_match_id
from touchline.operators.recipe import Recipe
from touchline.operators.snapshot import (
    build_snapshot,
    round_for_serving,
    compute_team_features,
)
from touchline.operators.splits import (
    CALIB,
    CORE,
    TEST,
    Cutoffs,
    EmptySplitError,
    TimeSplit,
)
from touchline.plans.training import write_training_table
from touchline.schemas import FEATURES, SNAPSHOT_COLUMNS

MATCHES = [
    make_match(0, "1872-11-30", "A", "B", 0, 0),
    make_match(1, "2013-12-31", "B", "A", 1, 2),
    make_match(2, "2014-01-01", "A", "C", 3, 1, neutral=True),
    make_match(3, "2017-12-31", "C", "B", 0, 1),
    make_match(4, "2017-12-31", "B", "A", 2, 0),
    make_match(5, "2018-01-01", "A", "B", None, None),
    make_match(6, "2018-06-01", "D", "A", 0, 1, neutral=True),
]
SCORERS = {
    ("2013-12-31", "B"): [("b1", False)],
    ("2013-12-31", "A"): [("a1", True), ("a1", False)],
    ("2014-01-01", "A"): [("a1", False), ("a2", False), (None, False)],
    ("2017-12-31", "B"): [("b1", True), ("b2", False), ("b2", False)],
    ("2018-06-01", "A"): [("a2", True)],
}
GOALS = [
    (date.fromisoformat(day), team, *goal)
    for (day, team), goals in SCORERS.items()
    for goal in goals
]


@pytest.fixture
def matches(spark):
    return make_input_df(spark, "match_results", MATCHES)


@pytest.fixture
def goals(spark):
    return make_input_df(spark, "goalscorers", GOALS)


def get_side_features(row, side):
    return tuple(
        row[f"{side}_{'elo_pre' if name == 'elo' else name}"]
        for name in SNAPSHOT_COLUMNS
    )


def test_features_for_first_same_day_and_unplayed_matches(matches, goals):
    rows_by_seq = {row.seq: row for row in with_features(matches, goals).collect()}
    expected = {
        (0, "home"): (1500, None, None, None, 0, 1),
        (1, "home"): (1502.7740, 1, 0, 0, 0, 0),
        (2, "home"): (1515.2306, 2, 1, 0.5, 0.5, 0.5),
        # B plays twice on one day: Elo processes away match 3 first, but its rolling features order home match 4 first.
        (3, "away"): (1484.7694, 4 / 3, 1, 2 / 3, 0.25, 1),
        (4, "home"): (1502.5804, 0.5, 0.5, 1, 0, 0.5),
        (5, "away"): (1515.9460, 1.75, 1, 0.5, 2 / 7, 1.25),
        (6, "away"): (1513.4230, 1.4, 1.25, 1, 0.2, 0.6),
    }
    for (seq, side), values in expected.items():
        assert get_side_features(rows_by_seq[seq], side) == pytest.approx(
            values, abs=1e-4
        )


def test_features_do_not_leak_current_or_future_results(spark, matches, goals):
    modified_matches = [
        *MATCHES[:2],
        MATCHES[2]._replace(home_score=0, away_score=9),
        make_match(3, "2015-01-01", "C", "A", 5, 0),
    ]
    original_df = with_features(matches, goals)
    modified_df = with_features(
        make_input_df(spark, "match_results", modified_matches),
        goals.filter("match_date < '2014-01-01'"),
    )
    assert_same_rows(
        *(
            df.filter("seq <= 2").select("seq", *FEATURES)
            for df in (original_df, modified_df)
        )
    )


def test_form_window_does_not_affect_scoring_window(matches, goals):
    last_match = (
        with_features(matches, goals, Recipe(form_window=2)).filter("seq = 6").first()
    )
    assert get_side_features(last_match, "away")[1:] == pytest.approx(
        (0, 0, 2, 0.2, 0.6)
    )


def test_cutoff_dates_belong_to_the_later_split(matches, goals):
    training_df = build_training_rows(matches, goals).checkpoint()
    split = TimeSplit(training_df)
    seqs_by_period = {
        period: {row.seq for row in split.period(period).collect()}
        for period in (CORE, CALIB, TEST)
    }
    assert seqs_by_period == {CORE: {1}, CALIB: {3, 4}, TEST: {5}}
    with pytest.raises(EmptySplitError, match="the calib split is empty"):
        TimeSplit(training_df, Cutoffs(test=date(2014, 1, 1))).require(
            CORE, CALIB, TEST
        )


def test_drop_unplayed_filters_matches_before_computing_features(
    spark, tmp_path, output_dir
):
    history = [*MATCHES, make_match(7, "2019-01-01", "B", "A")]
    data_dir = write_data_dir(
        tmp_path, {"match_results": history, "goalscorers": GOALS}
    )
    rows_by_seq = {
        row.seq: row
        for row in write_training_table(
            spark, data_dir, output_dir, drop_unplayed=True
        ).collect()
    }
    assert set(rows_by_seq) == {1, 3, 4, 7}
    assert (rows_by_seq[7].match_id, rows_by_seq[7].home_form_points) == (6, 1.75)


def test_existing_match_ids_are_preserved(matches):
    with_ids_df = matches.withColumn("match_id", F.col("seq") + 100)
    assert_same_rows(with_match_id(with_ids_df), with_ids_df)


def test_snapshot_counts_unplayed_match_as_home_loss(matches, goals):
    expected = [
        ("A", 1513.5, 1.8, 1.5, 1.0, 0.333, 1.333),
        ("B", 1533.7, 1.4, 1.0, 0.5, 0.25, 1.5),
        ("C", 1467.8, 0.0, 0.5, 2.0, 0.0, 1.0),
        ("D", 1484.9, 0.0, 0.0, 1.0, 0.0, 1.0),
    ]
    assert_same_rows(build_snapshot(matches, goals), expected)


def test_snapshot_in_training_mode_equals_features_of_next_match(spark, matches, goals):
    features_by_team = {
        row.team: tuple(row)[1:]
        for row in compute_team_features(
            matches, goals, Recipe(as_in_training=True)
        ).collect()
    }
    extended_df = make_input_df(
        spark, "match_results", [*MATCHES, make_match(7, "2019-01-01", "A", "C")]
    )
    next_match = with_features(extended_df, goals).filter("seq = 7").first()
    assert_same_rows(
        [features_by_team["A"], features_by_team["C"]],
        [get_side_features(next_match, side) for side in ("home", "away")],
    )


def test_round_for_serving_rounds_half_to_even(spark):
    midpoints_df = spark.range(20_000).withColumns(
        dict.fromkeys(SNAPSHOT_COLUMNS, (2 * F.col("id") + 1) / 2000)
    )
    expected = [(n, (n + n % 2) / 1000) for n in range(20_000)]
    assert_same_rows(
        round_for_serving(midpoints_df).select("id", "pen_share"), expected
    )

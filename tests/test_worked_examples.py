"""Test reports on a small synthetic match history against hand-computed results, without reference SQL."""

from datetime import date, datetime
from math import log

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import NOON, RESULTS_HEADER
from tests.support import assert_same_rows, make_input_df, make_match, write_data_dir
from touchline.operators.evaluation import quality_by_experience
from touchline.operators.history import played_matches
from touchline.operators.studies import rank_teams_by_points_share
from touchline.queries import forecasts, ingestion, quality, requests, studies

MATCHES = [
    make_match(1, "1999-06-01", "A", "B", 3, 1, neutral=True),
    make_match(2, "2000-06-01", "B", "C", 1, 1),
    make_match(3, "2000-06-01", "C", "A", 0, 2, tournament="Cup"),
    make_match(4, "2001-06-01", "A", "C", 1, 0, tournament="Cup"),
    make_match(5, "2002-06-01", "X", "Y", None, None, neutral=True),
]
GOALS = [
    (date(1999, 6, 1), "A", "Ana", True),
    (date(1999, 6, 1), "A", "Bo", False),
    (date(1999, 6, 1), "B", "Cy", False),
    (date(2000, 6, 1), "C", "Di", False),
    (date(2000, 6, 1), "C", "Di", False),
    (date(2000, 6, 1), "A", "Ana", False),
    (date(2000, 6, 1), "A", "Ana", False),
    (date(2001, 6, 1), "A", "Bo", False),
    (date(2003, 6, 1), "X", "Ed", True),
]
# Model m predicts home, home, away, home and misses only the draw. Model n predicts two draws; the second is correct.
FORECASTS = [
    (1, NOON, "m", 1, 0.5, 0.25, 0.25),
    (2, NOON, "m", 2, 0.5, 0.3, 0.2),
    (3, NOON, "m", 3, 0.2, 0.2, 0.6),
    (4, NOON, "m", 4, 0.8, 0.1, 0.1),
    (5, NOON, "n", 1, 0.3, 0.4, 0.3),
    (6, NOON, "n", 2, 0.3, 0.4, 0.3),
]
REQUESTS = [
    (1, datetime(1999, 6, 1, 23), '{"home_team": "A", "away_team": "B"}'),
    (2, datetime(2000, 6, 1, 23), '{"home_team": "B", "away_team": "A"}'),
]
VALID_LINE = "2020-01-01,A,B,1,0,Cup,X,Y,TRUE"
RESULT_LINES = [
    RESULTS_HEADER,
    VALID_LINE,
    "2020-01-01,A,A,1,0,Cup,X,Y,TRUE",
    "cut",
    "",
    VALID_LINE,
    "cut,too",
]
GOAL_LINES = [
    "date,team,scorer,penalty",
    "2020-13-01,A,Ana,TRUE",
    "2020-01-01,A,Ana,TRUE",
]

EXPECTED = {
    studies.goals_by_decade: [(1990, 1, 4, 4.0, 0.0), (2000, 3, 5, 5 / 3, 1 / 3)],
    studies.home_advantage_by_venue: [
        (True, 1, 1.0, 0.0, 0.0, 2.0),
        (False, 3, 1 / 3, 1 / 3, 1 / 3, -1 / 3),
    ],
    studies.tournaments_versus_friendlies: [
        ("Friendly", 2, 3.0, 0.5, 0.5, 1.0, 1.0),
        ("Cup", 2, 1.5, 0.5, 0.0, 0.5, 0.0),
    ],
    quality.goal_reconciliation: [
        (date(1999, 6, 1), "A", 1, 3, 2, "too_few"),
        (date(2000, 6, 1), "B", 1, 1, 0, "unrecorded"),
        (date(2000, 6, 1), "C", 2, 1, 2, "too_many"),
        (date(2003, 6, 1), "X", 0, 0, 1, "no_match"),
    ],
    # In team C's match order, home match 3 sorts before away match 2.
    quality.same_day_leak_audit: [(2, "away", "C", date(2000, 6, 1), 1, 1, 2)],
    forecasts.per_class_report: [
        ("m", "home_win", 2 / 3, 1.0, 0.8, 2),
        ("m", "draw", 0.0, 0.0, 0.0, 1),
        ("m", "away_win", 1.0, 1.0, 1.0, 1),
        ("m", "macro_avg", 5 / 9, 2 / 3, 0.6, 4),
        ("m", "weighted_avg", 7 / 12, 0.75, 0.65, 4),
        ("n", "home_win", 0.0, 0.0, 0.0, 1),
        ("n", "draw", 0.5, 1.0, 2 / 3, 1),
        ("n", "away_win", 0.0, 0.0, 0.0, 0),
        ("n", "macro_avg", 1 / 6, 1 / 3, 2 / 9, 2),
        ("n", "weighted_avg", 0.25, 0.5, 1 / 3, 2),
    ],
    forecasts.model_head_to_head: [
        ("m", "n", 2, 0, 1, 1, -log(0.5 * 0.3) / 2, -log(0.3 * 0.4) / 2)
    ],
    ingestion.delivery_report: [
        ("results", 1, "accepted", 2, 2),
        ("results", 1, "same_team", 1, 3),
        ("results", 1, "wrong_field_count", 2, 4),
        ("goals", 1, "bad_match_date", 1, 2),
        ("goals", 1, "accepted", 1, 3),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    tables = {
        "match_results": MATCHES,
        "goalscorers": GOALS,
        "forecasts": FORECASTS,
        "request_log": REQUESTS,
    }
    for name, lines in {"result_lines": RESULT_LINES, "goal_lines": GOAL_LINES}.items():
        tables[name] = [
            (1, line_number, line) for line_number, line in enumerate(lines, 1)
        ]
    return write_data_dir(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, data, query):
    assert_same_rows(query(spark, data), EXPECTED[query])


def test_ranks_teams_by_points_share(spark):
    top_teams_df = rank_teams_by_points_share(
        played_matches(make_input_df(spark, "match_results", MATCHES)),
        count=2,
        min_matches=3,
    )
    assert_same_rows(top_teams_df, [(1, "A", 3, 9, 1.0), (2, "C", 3, 1, 1 / 9)])


def test_unplayed_match_and_unmatched_goal_cause_train_serve_skew(spark, data):
    skew_df = quality.train_serve_skew(spark, data).filter("team IN ('X', 'Y')")
    assert_same_rows(
        skew_df,
        [
            ("X", 1500.0, 1485.0, 0.0, 1.0, 0.0, 1.0),
            ("Y", 1500.0, 1515.0, 0.0, 0.0, 0.0, 1.0),
        ],
    )


def test_draw_tradeoff_curve_predicts_draws_at_or_above_threshold(spark, data):
    curve_df = (
        forecasts.draw_tradeoff_curve(spark, data)
        .filter("model_name = 'm'")
        .drop("model_name")
    )
    expected = [
        (10, 4, 0.25, 1.0),
        (11, 3, 0.5, 1.0),
        (25, 2, 0.75, 1.0),
        (30, 1, 1.0, 1.0),
        (31, 0, 0.75, 0.0),
    ]
    assert_same_rows(curve_df.filter("threshold_pct IN (10, 11, 25, 30, 31)"), expected)


def test_quality_by_year_and_venue_with_subtotals(spark, data):
    incorrect_metrics = (1, 0.0, 1.0, -log(0.3))
    correct_metrics = (1, 1.0, 0.0, -log(0.4))
    expected = [
        *(
            (*group, *incorrect_metrics)
            for group in [("1999", "neutral"), ("1999", "all"), ("all", "neutral")]
        ),
        *(
            (*group, *correct_metrics)
            for group in [("2000", "home"), ("2000", "all"), ("all", "home")]
        ),
        ("all", "all", 2, 0.5, 0.5, -log(0.3 * 0.4) / 2),
    ]
    actual_df = forecasts.quality_by_year_and_venue(spark, data).filter(
        "model_name = 'n'"
    )
    assert_same_rows(actual_df.drop("model_name"), expected)


def test_experience_counts_prior_day_matches_of_less_experienced_team(spark):
    rows = [make_match(seq, "2000-01-01", "A", "B") for seq in range(10)]
    rows += [
        make_match(10, "2000-01-02", "A", "B"),
        make_match(11, "2000-01-02", "A", "C"),
    ]
    matches_df = make_input_df(spark, "match_results", rows)
    forecast = {
        "model_name": "m",
        "p_home_win": 0.5,
        "p_draw": 0.3,
        "p_away_win": 0.2,
        "prediction": "home_win",
    }
    scored_df = played_matches(matches_df).withColumns(
        {name: F.lit(value) for name, value in forecast.items()}
    )
    actual_df = quality_by_experience(
        scored_df.withColumn("loss", F.col("seq")), matches_df
    )
    assert_same_rows(
        actual_df,
        [("m", "0-9", 11, 1.0, 56 / 11, 0.5), ("m", "10-49", 1, 1.0, 10.0, 0.5)],
    )


def test_as_of_join_uses_only_ratings_before_request_date(spark, data):
    actual_df = requests.request_ratings_as_of(spark, data).select(
        "request_id", "home_elo", "away_elo", "home_rated_on"
    )
    assert_same_rows(
        actual_df, [(1, None, None, None), (2, 1485.0, 1515.0, date(1999, 6, 1))]
    )

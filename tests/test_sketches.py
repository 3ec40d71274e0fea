"""Tests that compare approximate queries with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.support import make_input_df, run_sql
from touchline.operators.studies import estimate_distinct_scorers
from touchline.queries.features import FEATURE_VALUES_SQL, approx_feature_quantiles
from touchline.queries.forecasts import SCORED_FORECASTS_SQL, approx_reliability_curves
from touchline.queries.studies import approx_scorer_counts


@pytest.fixture(params=["odd_data", "medium_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_feature_percentiles_are_within_rank_tolerance(spark, data):
    values_by_feature = dict(
        run_sql(
            data,
            f"SELECT feature, list(value ORDER BY value) FROM ({FEATURE_VALUES_SQL}) GROUP BY 1",
        )[1]
    )
    rows = approx_feature_quantiles(spark, data).collect()
    assert (
        len({(row.feature, row.pct) for row in rows})
        == len(rows)
        == 7 * len(values_by_feature)
    )
    for feature, pct, n_rows, value in rows:
        sorted_values = values_by_feature[feature]
        min_rank = bisect_left(sorted_values, value - 1e-9) + 1
        max_rank = bisect_right(sorted_values, value + 1e-9)
        tolerance = 0.001 * n_rows + 1
        assert n_rows == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= pct * n_rows / 100 <= max_rank + tolerance


def test_reliability_bins_have_approximate_decile_edges_and_exact_aggregates(
    spark, data
):
    _, curves = run_sql(
        data,
        f"""
        SELECT model_name, outcome, list((p, result = outcome) ORDER BY p)
        FROM (SELECT *, unnest(['home_win', 'draw', 'away_win']) AS outcome,
                     unnest([p_home_win, p_draw, p_away_win]) AS p
              FROM ({SCORED_FORECASTS_SQL}))
        GROUP BY ALL
        """,
    )
    rows = approx_reliability_curves(spark, data).collect()
    assert sum(row.n_matches for row in rows) == sum(
        len(points) for *_, points in curves
    )
    for model_name, outcome, points in curves:
        sorted_probabilities = [p for p, _ in points]
        tolerance = 0.002 * len(points) + 1
        for row in (
            row
            for row in rows
            if (row.model_name, row.outcome) == (model_name, outcome)
        ):
            start, end = bisect_left(sorted_probabilities, row.p_low), bisect_right(
                sorted_probabilities, row.p_high
            )
            means = [sum(values) / (end - start) for values in zip(*points[start:end])]
            assert (
                row.n_matches,
                row.mean_predicted,
                row.observed_rate,
            ) == pytest.approx((end - start, *means))
            upper_decile_rank = (row.bin + 1) * (len(points) - 1) / 10
            assert (
                bisect_left(sorted_probabilities, row.p_high) - tolerance
                <= upper_decile_rank
                <= end - 1 + tolerance
            )


def test_scorer_counts_are_within_five_percent(spark, data):
    _, exact_rows = run_sql(
        data,
        """
        SELECT team, era, count(*), count(DISTINCT scorer)
        FROM (SELECT *, unnest([(year(match_date) // 10 * 10)::VARCHAR, 'all']) AS era FROM goalscorers)
        WHERE match_date IS NOT NULL AND team IS NOT NULL
        GROUP BY ALL
        """,
    )
    for actual, expected in zip(
        sorted(approx_scorer_counts(spark, data).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual.scorers == pytest.approx(
            expected[3], rel=0.05
        )


def test_distinct_scorer_estimate_handles_high_cardinality_and_nulls(spark):
    goals = [
        (date(1990 + 10 * (n % 2), 1, 1), "Many", f"Player {n // 2}", False)
        for n in range(40_000)
    ]
    goals.append((date(1990, 1, 1), "Unnamed", None, False))
    estimates_df = estimate_distinct_scorers(make_input_df(spark, "goalscorers", goals))
    scorer_counts = {(row.team, row.era): row.scorers for row in estimates_df.collect()}
    assert scorer_counts["Many", "all"] == pytest.approx(20_000, rel=0.05)
    assert scorer_counts["Unnamed", "all"] == 0

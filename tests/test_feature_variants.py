"""Tests for the feature store and point-in-time features."""

from collections import Counter
from datetime import date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_input_df,
    make_match,
    write_data_dir,
)
from touchline.operators.features import build_training_rows, with_features
from touchline.operators.history import valid_matches
from touchline.operators.point_in_time import build_point_in_time_features
from touchline.operators.recipe import Recipe
from touchline.plans.feature_store import (
    FEATURE_STORE,
    _build_labelled_matches,
    assemble_training_table,
)
from touchline.schemas import FEATURES
from touchline.sources.tables import read_tables

FEATURE_CONFIG = Recipe(k=20, initial_rating=1000, form_window=4, scoring_window=2)


def date_from_offset(days):
    return date(2020, 1, 1) + timedelta(days)


def test_only_changed_feature_groups_are_rebuilt_and_joins_avoid_shuffle(
    spark, odd_tables, tmp_path, output_dir
):
    def count_versions():
        return Counter(
            marker.parts[-3]
            for marker in Path(output_dir, FEATURE_STORE).glob("*/*/_COMMITTED")
        )

    data_dir = write_data_dir(tmp_path / "data", odd_tables)
    feature_config = Recipe(form_window=2)
    assemble_training_table(spark, data_dir, output_dir, buckets=3)
    training_df = assemble_training_table(
        spark.newSession(), data_dir, output_dir, feature_config, buckets=3
    )
    results_df, goals_df = read_tables(spark, data_dir, "match_results", "goalscorers")
    assert_same_rows(
        training_df,
        build_training_rows(valid_matches(results_df), goals_df, feature_config),
    )
    plan = get_executed_plan(training_df)
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
    assert count_versions() == {"matches": 1, "ratings": 1, "scoring": 1, "form": 2}

    Path(data_dir, "goalscorers.parquet").touch()
    assemble_training_table(spark, data_dir, output_dir, buckets=3)
    assert count_versions() == {"matches": 1, "ratings": 1, "scoring": 2, "form": 2}
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_point_in_time_features_match_batch_features_without_late_data(spark):
    match_rows = [
        make_match(
            n, date_from_offset(n), f"T{n % 3}", f"T{3 + n % 4}", n % 4 or None, n % 3
        )
        for n in range(60)
    ]
    goal_rows = [
        (date_from_offset(n % 60), f"T{n % 7}", [None, "Ana", "Bo"][n % 3], n % 4 == 0)
        for n in range(900)
    ]
    matches_df = make_input_df(spark, "match_results", match_rows)
    goals_df = make_input_df(spark, "goalscorers", goal_rows)
    feeds = (
        df.withColumn("arrived_at", F.col("match_date").cast("timestamp_ntz"))
        for df in (matches_df, goals_df)
    )
    point_in_time_df = build_point_in_time_features(*feeds, FEATURE_CONFIG)
    batch_df = with_features(matches_df, goals_df, FEATURE_CONFIG)
    assert_same_rows(
        point_in_time_df.select("seq", *FEATURES), batch_df.select("seq", *FEATURES)
    )


def test_late_arriving_rows_take_effect_the_day_after_arrival(spark):
    def arrival_time(days):
        return datetime.combine(date_from_offset(days), time.min)

    arrival_days = {0: 4, 1: 1, 2: 3, 3: 0, 4: 9, 5: 5}
    match_rows = [
        (
            n,
            arrival_time(day),
            *make_match(n, date_from_offset(n), "A", "B", 2**n, 0)[1:],
        )
        for n, day in arrival_days.items()
    ]
    goal_rows = [
        (1, arrival_time(3), date_from_offset(3), "A", "Ana", False),
        (2, arrival_time(4), date_from_offset(3), "A", "Ana", True),
    ]
    feeds = make_input_df(spark, "result_feed", match_rows), make_input_df(
        spark, "goal_feed", goal_rows
    )
    rows = sorted(build_point_in_time_features(*feeds, FEATURE_CONFIG).collect())
    assert [row.home_form_gf for row in rows] == [None, None, 2, 2, 14 / 3, 15 / 4]
    assert [(row.home_pen_share, row.home_scorer_diversity) for row in rows[3:]] == [
        (0, 0),
        (0, 0.5),
        (0.5, 0.5),
    ]
    assert [row.home_elo_pre for row in rows[:2]] == [1000, 1000]
    assert rows[2].home_elo_pre == rows[3].home_elo_pre > 1000


def test_larger_window_size_adds_no_window_operators(spark):
    match_rows = [
        (
            n,
            datetime.combine(date_from_offset(n), time.min),
            *make_match(n, date_from_offset(n), "A", "B", n, 0)[1:],
        )
        for n in range(12)
    ]
    feeds = make_input_df(spark, "result_feed", match_rows), make_input_df(
        spark, "goal_feed", []
    )
    short_window_df, long_window_df = (
        build_point_in_time_features(
            *feeds, Recipe(form_window=size, scoring_window=size)
        )
        for size in (2, 8)
    )
    assert get_executed_plan(short_window_df).count("Window [") == get_executed_plan(
        long_window_df
    ).count("Window [")
    assert [
        max(df.collect()).home_form_gf for df in (short_window_df, long_window_df)
    ] == [9.5, 6.5]


def test_match_id_assignment_prunes_text_columns(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        {
            "match_results": [
                make_match(seq, date_from_offset(9 - seq), "A", "B") for seq in range(3)
            ]
        },
    )
    labelled_df = _build_labelled_matches(
        *read_tables(spark, data_dir, "match_results"), buckets=3
    ).repartition(3, "seq")
    text_plan, match_id_plan = get_executed_plan(labelled_df).split("FileScan", 1)
    assert (
        text_plan.count("Exchange") == 1
        and "city" not in match_id_plan[match_id_plan.index("Window") :]
    )
    assert_same_rows(
        labelled_df.select("seq", "match_id", "city"),
        [(seq, 2 - seq, "City") for seq in range(3)],
    )

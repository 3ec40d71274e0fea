"""Tests for the side outputs that jobs write in addition to the table they return."""

from tests.support import assert_matches_sql, assert_same_rows
from touchline.plans import reports, training
from touchline.queries.features import FEATURE_LIST_SQL, TRAINING_TABLE_SQL
from touchline.queries.history import INVALID_RESULTS_SQL
from touchline.queries.quality import (
    COLUMN_PROFILE_SQL,
    EARLIEST_MATCHES_SQL,
    OUTCOME_DISTRIBUTION_SQL,
)
from touchline.sources.tables import read_table
from touchline.sources.versions import read_published


def test_invalid_matches_are_quarantined_with_reason(spark, odd_data, output_dir):
    reports.write_labelled_history(spark, odd_data, output_dir)
    training.write_training_table(spark, odd_data, output_dir)
    for output_name in ("labelled_history", training.TRAINING_OUTPUT):
        invalid_df = read_published(
            spark, f"{output_dir}/{output_name}", "invalid_matches"
        )
        assert_matches_sql(invalid_df, odd_data, INVALID_RESULTS_SQL)


def test_quality_report_writes_detail_tables_when_checks_fail(
    spark, odd_data, output_dir
):
    assert not reports.write_quality_report(spark, odd_data, output_dir).first().passed
    expected_sql_by_table = {
        "columns": f"SELECT * EXCLUDE (table_name) FROM ({COLUMN_PROFILE_SQL}) WHERE table_name = 'match_results'",
        "outcomes": OUTCOME_DISTRIBUTION_SQL,
        "earliest_matches": EARLIEST_MATCHES_SQL,
    }
    for table_name, expected_sql in expected_sql_by_table.items():
        assert_matches_sql(
            read_published(spark, f"{output_dir}/quality_report", table_name),
            odd_data,
            expected_sql,
        )


def test_invalid_requests_are_quarantined_with_payload(spark, odd_data, output_dir):
    invalid_df = reports.write_parsed_requests(spark, odd_data, output_dir).filter(
        "status = 'invalid'"
    )
    quarantine_df = read_published(spark, f"{output_dir}/parsed_requests", "quarantine")
    expected_df = (
        read_table(spark, odd_data, "request_log")
        .distinct()
        .join(invalid_df, "request_id", "left_semi")
    )
    assert_same_rows(quarantine_df.drop("fault"), expected_df)


def test_splits_contain_each_training_row_exactly_once(spark, odd_data, output_dir):
    training.write_splits(spark, odd_data, output_dir)
    actual_df = read_published(spark, f"{output_dir}/splits", "rows").drop("split")
    expected_sql = f"SELECT seq, match_date, result, {FEATURE_LIST_SQL} FROM ({TRAINING_TABLE_SQL})"
    assert_matches_sql(actual_df, odd_data, expected_sql)

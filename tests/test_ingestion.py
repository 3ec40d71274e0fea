"""Tests for CSV ingestion. The malformed lines are synthetic test data."""

from datetime import date

from pyspark.sql import functions as F

from tests.odd_tables import RESULTS_HEADER
from tests.support import assert_same_rows, make_input_df, stopping_at_commit
from touchline.operators.deliveries import check_goal_lines, check_result_lines
from touchline.plans.ingest import GOALS_INGESTION, RESULTS_INGESTION
from touchline.plans.training import write_training_table_from_folders
from touchline.queries.ingestion import delivery_report, training_table_from_csv
from touchline.sources.tables import read_table
from touchline.sources.text_files import FILE_NAMES_SCHEMA, read_lines

EXPECTED_REJECT_REASONS = {
    "1872-11-30,A,B,0,0,Friendly,X,Y,FALSE": None,
    '2020-02-29,A,B,NA,"",,"NA",,tRuE': None,
    "2020-01-01,A,A ,000000007,999999999,Cup,X,Y,true": None,
    '2020-01-01,A,B,1,0,Cup,"' + '""x' * 50_000 + '",Y,TRUE': None,
    '2020-01-01,A"s,B,1,0,Cup,X,Y,TRUE': "bad_quotes",
    '2020-01-01,"A"s,B,1,0,Cup,X,Y,TRUE': "bad_quotes",
    '2020-01-01, "A",B,1,0,Cup,X,Y,TRUE': "bad_quotes",
    '2020-01-01,A,B,1,0,Cup,X,Y,TRUE,"': "bad_quotes",
    "2020-01-01,A,B,1,0,Cup,X,Y,TRUE,": "wrong_field_count",
    " ": "wrong_field_count",
    RESULTS_HEADER: "bad_match_date",
    "1900-02-29,A,B,1,0,Cup,X,Y,TRUE": "bad_match_date",
    "2020-1-01,A,B,1,0,Cup,X,Y,TRUE": "bad_match_date",
    "2020-01-01\n,A,B,1,0,Cup,X,Y,TRUE": "bad_match_date",
    "0000-01-01,A,B,1,0,Cup,X,Y,TRUE": "bad_match_date",
    "2020-01-01,A,B,-1,0,Cup,X,Y,TRUE": "bad_home_score",
    "2020-01-01,A,B,\N{ARABIC-INDIC DIGIT THREE},0,Cup,X,Y,TRUE": "bad_home_score",
    "2020-01-01,A,B,1,1000000000,Cup,X,Y,TRUE": "bad_away_score",
    "2020-01-01,A,B,1, 0,Cup,X,Y,TRUE": "bad_away_score",
    "2020-01-01,A,B,1,0,Cup,X,Y,yes": "bad_neutral",
    "NA,A,B,1,0,Cup,X,Y,TRUE": "missing_date",
    '2020-01-01,"NA",B,1,0,Cup,X,Y,TRUE': "missing_team",
    '2020-01-01,A,"A",1,0,Cup,X,Y,TRUE': "same_team",
    "2020-01-01,A,B,1,0,Cup,X,Y,": "missing_neutral",
}


def make_result_lines_df(spark, lines):
    return make_input_df(
        spark,
        "result_lines",
        [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
    )


def test_each_result_line_gets_expected_reject_reason(spark):
    validated_df = check_result_lines(
        make_result_lines_df(spark, ["any header", "", *EXPECTED_REJECT_REASONS])
    )
    assert {
        row.raw_line: row.reason for row in validated_df.collect()
    } == EXPECTED_REJECT_REASONS


def test_fields_are_unquoted_and_whitespace_is_preserved(spark):
    parsed_df = check_result_lines(
        make_result_lines_df(
            spark,
            [RESULTS_HEADER, '"2020-01-02"," A, ""B"" ",na,"3",,"""",a\\,NA ,TRUE'],
        )
    )
    expected = (
        date(2020, 1, 2),
        ' A, "B" ',
        "na",
        3,
        None,
        '"',
        "a\\",
        "NA ",
        True,
        None,
    )
    assert_same_rows(parsed_df.drop("file_id", "line_no", "raw_line"), [expected])


def test_goal_file_with_bad_or_missing_header_is_rejected(spark, odd_data):
    validated_df = check_goal_lines(read_table(spark, odd_data, "goal_lines")).filter(
        "file_id > 2"
    )
    assert_same_rows(
        validated_df.select("file_id", "reason"),
        [(3, "bad_header"), (4, "bad_header"), (5, "missing_header")],
    )


def test_lines_are_loaded_or_quarantined_exactly_once_despite_failures_and_reruns(
    spark, odd_data, output_dir
):
    lines_df = read_table(spark, odd_data, "goal_lines")
    GOALS_INGESTION.load_lines(lines_df.filter("line_no < 100"), output_dir)
    with stopping_at_commit(GOALS_INGESTION.name):
        GOALS_INGESTION.load_lines(lines_df, output_dir)
    GOALS_INGESTION.load_lines(lines_df, output_dir)
    accepted_df = GOALS_INGESTION.load_lines(lines_df, output_dir)

    quarantine_df = GOALS_INGESTION.open_store(spark, output_dir).read("quarantine")
    loaded_df = lines_df.join(accepted_df, ["file_id", "line_no"]).select(
        lines_df.columns
    )
    assert_same_rows(
        loaded_df.union(quarantine_df.drop("reason")),
        lines_df.filter("line_no > 1 AND raw_line <> ''"),
    )

    report_df = (
        delivery_report(spark, odd_data)
        .filter("kind = 'goals' AND verdict <> 'accepted'")
        .drop("kind")
    )
    assert_same_rows(
        report_df,
        quarantine_df.groupBy("file_id", "reason").agg(F.count("*"), F.min("line_no")),
    )


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [
        "" if line_no % 10 == 0 else f"line {line_no}" for line_no in range(1, 401)
    ]
    (tmp_path / "b c.csv").write_text(
        "".join(f"{line}\r\n" for line in lines), encoding="utf-8-sig"
    )
    (tmp_path / "a.csv").write_text("only\n")
    expected = [
        (1, 1, "only"),
        *((2, line_no, line) for line_no, line in enumerate(lines, 1)),
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_unlisted_files_are_not_opened(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_text("made up, and not a valid archive")
    (tmp_path / "b.csv").write_text("wanted\n")
    files_df = spark.createDataFrame([(2, "b.csv")], FILE_NAMES_SCHEMA)
    assert_same_rows(read_lines(spark, str(tmp_path), files_df), [(2, 1, "wanted")])


def test_new_file_is_loaded_without_changing_existing_file_ids(
    spark, tmp_path, output_dir
):
    input_dir = tmp_path / "results"
    input_dir.mkdir()
    for name in ("m", "a"):
        (input_dir / f"{name}.csv").write_text(
            f"{RESULTS_HEADER}\n2020-01-01,{name},B,1,0,Cup,X,Y,TRUE\n"
        )
        RESULTS_INGESTION.load_folder(spark, str(input_dir), output_dir)
    accepted_df = RESULTS_INGESTION.load_folder(spark, str(input_dir), output_dir)
    assert_same_rows(
        accepted_df.select("file_id", "line_no", "home_team"),
        [(1, 2, "m"), (2, 2, "a")],
    )


def test_result_columns_are_resolved_by_header_name(spark, tmp_path, output_dir):
    input_dir = tmp_path / "results"
    input_dir.mkdir()
    reordered_header = "note,date,away_team,home_team,away_score,home_score,tournament,city,country,neutral"
    (input_dir / "a.csv").write_text(
        f"{reordered_header}\nx,2020-01-01,Guest,Host,0,2,Cup,X,Y,FALSE\n"
    )
    (input_dir / "b.csv").write_text("date,one,two\n2020-01-01,A,B,1,0,Cup,X,Y,TRUE\n")
    accepted_df = RESULTS_INGESTION.load_folder(spark, str(input_dir), output_dir)
    assert_same_rows(
        accepted_df.select("home_team", "home_score", "away_team"),
        [("Host", 2, "Guest")],
    )
    assert (
        RESULTS_INGESTION.open_store(spark, output_dir)
        .read("quarantine")
        .first()
        .reason
        == "bad_header"
    )


def test_csv_directories_and_line_tables_produce_same_training_table(
    spark, small_data, tmp_path, output_dir
):
    for table_name in ("result_lines", "goal_lines"):
        (tmp_path / table_name).mkdir()
        for file_id, _, line in sorted(
            read_table(spark, small_data, table_name).collect()
        ):
            with open(
                tmp_path / table_name / f"{file_id:020d}.csv", "a", encoding="utf-8"
            ) as file:
                print(line, file=file)
    training_df = write_training_table_from_folders(
        spark, str(tmp_path / "result_lines"), str(tmp_path / "goal_lines"), output_dir
    )
    assert_same_rows(
        training_df.drop("file_id"),
        training_table_from_csv(spark, small_data).drop("file_id"),
    )

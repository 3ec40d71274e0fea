"""Queries for CSV ingestion, from raw lines to the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.deliveries import (
    check_goal_lines,
    check_result_lines,
    summarise_validation,
)
from touchline.plans.ingest import (
    GOALS_INGESTION,
    RESULTS_INGESTION,
    ingest_lines,
    summarise_load_profiles,
)
from touchline.plans.training import write_training_table_from_lines
from touchline.queries.features import TRAINING_TABLE_SQL
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table, read_tables

# Parse each row of the `lines` relation into a list of field values `f`, skipping lines with malformed quoting.
CSV_RECORDS_SQL = """
SELECT file_id, line_no,
       list_transform(
           regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda field: nullif(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''), 'NA')) AS f
FROM lines
WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*')
"""

IS_CALENDAR_DATE_SQL = """
regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(day AS DATE) >= DATE '0001-01-01'
"""


def ingest_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load matches from raw results files, quarantining invalid lines with a reason."""
    return RESULTS_INGESTION.load_lines(
        read_table(spark, data_dir, "result_lines"), create_scratch_folder(spark)
    )


ACCEPTED_RESULT_LINES_SQL = f"""
WITH lines AS (FROM result_lines WHERE line_no <> 1)
SELECT file_id, line_no, try_cast(day AS DATE) AS match_date, f[2] AS home_team, f[3] AS away_team,
       try_cast(f[4] AS INT) AS home_score, try_cast(f[5] AS INT) AS away_score,
       f[6] AS tournament, f[7] AS city, f[8] AS country, lower(f[9]) = 'true' AS neutral
FROM (SELECT *, f[1] AS day FROM ({CSV_RECORDS_SQL}))
WHERE len(f) = 9 AND {IS_CALENDAR_DATE_SQL} AND f[2] <> f[3] AND lower(f[9]) IN ('true', 'false')
  AND regexp_full_match(coalesce(f[4], '0'), '[0-9]{{1,9}}') AND regexp_full_match(coalesce(f[5], '0'), '[0-9]{{1,9}}')
"""


def ingest_goalscorers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load goals from raw goal files, resolving columns by header name."""
    return GOALS_INGESTION.load_lines(
        read_table(spark, data_dir, "goal_lines"), create_scratch_folder(spark)
    )


ACCEPTED_GOAL_LINES_SQL = f"""
WITH lines AS (FROM goal_lines),
records AS ({CSV_RECORDS_SQL}),
headers AS (
    SELECT file_id, f AS names
    FROM records
    WHERE line_no = 1 AND list_has_all(f, ['date', 'team', 'scorer', 'penalty'])
      AND len(list_filter(f, lambda name: name IN ('date', 'team', 'scorer', 'penalty'))) = 4),
picked AS (
    SELECT file_id, line_no, f[list_position(names, 'date')] AS day, f[list_position(names, 'team')] AS team,
           f[list_position(names, 'scorer')] AS scorer, lower(f[list_position(names, 'penalty')]) AS flag
    FROM records JOIN headers USING (file_id)
    WHERE line_no <> 1 AND len(f) = len(names))
SELECT file_id, line_no, try_cast(day AS DATE) AS match_date, team, scorer, flag = 'true' AS penalty
FROM picked
WHERE {IS_CALENDAR_DATE_SQL} AND team IS NOT NULL AND (flag IS NULL OR flag IN ('true', 'false'))
"""


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and first line per file and validation status, so that suppliers know what to fix."""
    results = summarise_validation(
        check_result_lines(read_table(spark, data_dir, "result_lines"))
    )
    goals = summarise_validation(
        check_goal_lines(read_table(spark, data_dir, "goal_lines"))
    )
    return results.select(F.lit("results").alias("kind"), "*").union(
        goals.select(F.lit("goals"), "*")
    )


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest results and goals, and return the row counts, dates and per-column null counts observed on write."""
    output_dir = create_scratch_folder(spark)
    ingest_lines(
        *read_tables(spark, data_dir, "result_lines", "goal_lines"), output_dir
    )
    return summarise_load_profiles(spark, output_dir)


def training_table_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table directly from raw files, write it to CSV and read it back."""
    result_lines, goal_lines = read_tables(
        spark, data_dir, "result_lines", "goal_lines"
    )
    return write_training_table_from_lines(
        result_lines, goal_lines, create_scratch_folder(spark)
    )


TRAINING_TABLE_FROM_CSV_SQL = f"""
WITH match_results AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS seq FROM ({ACCEPTED_RESULT_LINES_SQL})),
goalscorers AS ({ACCEPTED_GOAL_LINES_SQL})
SELECT * EXCLUDE (seq) FROM ({TRAINING_TABLE_SQL})
"""

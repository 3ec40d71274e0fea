"""Data quality checks on the raw inputs and audits of the derived features."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.audits import (
    reconcile_goals,
    find_same_day_leaks,
    serving_skew,
)
from touchline.operators.profiling import (
    count_outcomes,
    get_earliest_matches,
    profile_columns,
    find_duplicate_results,
)
from touchline.plans.reports import write_quality_report
from touchline.queries.features import TEAM_DAY_GOALS_SQL
from touchline.queries.history import (
    RESULT_SQL,
    TEAM_MATCH_SERIES_SQL,
    read_valid_matches,
)
from touchline.queries.ratings import ELO_CURRENT_SQL
from touchline.queries.serving import SERVING_FEATURES_SQL
from touchline.schemas import MATCH_COLUMNS
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of every column in the match and goal tables."""
    profiles = (
        profile_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("match_results", "goalscorers")
    )
    return reduce(DataFrame.union, profiles)


COLUMN_PROFILE_SQL = """
WITH counts AS (
    SELECT 'match_results' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM match_results) ON COLUMNS(* EXCLUDE n))
    JOIN (DESCRIBE match_results) ON column_name = name
    UNION ALL
    SELECT 'goalscorers', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM goalscorers) ON COLUMNS(* EXCLUDE n))
    JOIN (DESCRIBE goalscorers) ON column_name = name)
SELECT table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       value AS non_null_rows, n - value AS null_rows
FROM counts
"""


def duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match rows that duplicate an earlier row on every column except `seq`."""
    return find_duplicate_results(read_table(spark, data_dir, "match_results"))


DUPLICATE_RESULTS_SQL = f"""
SELECT seq, min(seq) OVER copies AS first_seq, count(*) OVER copies AS group_rows
FROM match_results
WINDOW copies AS (PARTITION BY {", ".join(MATCH_COLUMNS)})
QUALIFY seq > first_seq
"""


def results_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw results for a minimum row count, duplicates and all-null columns, and write out the details."""
    return write_quality_report(spark, data_dir, create_scratch_folder(spark))


RESULTS_QUALITY_SQL = f"""
WITH profile AS (FROM ({COLUMN_PROFILE_SQL}) WHERE table_name = 'match_results' AND column_name <> 'seq')
SELECT *, n_rows >= 10000 AND duplicate_rows = 0 AND empty_columns = 0 AS passed
FROM (SELECT count(*) AS n_rows, min(match_date) AS first_date, max(match_date) AS last_date,
             (SELECT count(*) FROM ({DUPLICATE_RESULTS_SQL})) AS duplicate_rows,
             (SELECT sum(null_rows)::BIGINT FROM profile) AS null_cells,
             (SELECT count(*)::INT FROM profile WHERE non_null_rows = 0) AS empty_columns
      FROM match_results)
"""


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of home wins, draws and away wins over all raw match rows."""
    return count_outcomes(read_table(spark, data_dir, "match_results"))


OUTCOME_DISTRIBUTION_SQL = f"""
SELECT result, count(*) AS n_matches, 100 * count(*) / (SELECT count(*) FROM match_results) AS percentage,
       row_number() OVER (ORDER BY count(*) DESC, result)::INT AS place
FROM (SELECT {RESULT_SQL} AS result FROM match_results)
GROUP BY result
"""


def chronological_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest matches."""
    return get_earliest_matches(read_table(spark, data_dir, "match_results"))


EARLIEST_MATCHES_SQL = "SELECT * FROM match_results WHERE match_date IS NOT NULL ORDER BY match_date, seq LIMIT 5"


def goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between recorded goals and match scores per team and date, which distort the scoring features."""
    return reconcile_goals(
        read_valid_matches(spark, data_dir), read_table(spark, data_dir, "goalscorers")
    )


GOAL_RECONCILIATION_SQL = f"""
WITH played AS (SELECT match_date, team, count(*) AS n, sum(gf) AS gf FROM ({TEAM_MATCH_SERIES_SQL}) GROUP BY ALL)
SELECT match_date, team, coalesce(n, 0) AS n_matches, coalesce(gf, 0)::BIGINT AS scored, coalesce(goals, 0) AS recorded,
       CASE WHEN n_matches = 0 THEN 'no_match' WHEN recorded = 0 THEN 'unrecorded'
            WHEN recorded < scored THEN 'too_few' ELSE 'too_many' END AS issue
FROM played FULL JOIN ({TEAM_DAY_GOALS_SQL}) USING (match_date, team)
WHERE scored <> recorded
"""


def same_day_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature rows that may leak their own or a later result because a team played more than once that day."""
    return find_same_day_leaks(
        read_valid_matches(spark, data_dir), read_table(spark, data_dir, "goalscorers")
    )


SAME_DAY_LEAKS_SQL = f"""
WITH series AS ({TEAM_MATCH_SERIES_SQL}),
leaks AS (
    SELECT own.seq, own.side, team, match_date, count(*)::INT AS same_day_matches,
           (count(*) FILTER (seen.seq > own.seq))::INT AS later_matches
    FROM series own JOIN series seen USING (team, match_date)
    WHERE own.match_no - seen.match_no BETWEEN 1 AND 10
    GROUP BY ALL)
SELECT leaks.*, coalesce(goals, 0) AS day_goals FROM leaks LEFT JOIN ({TEAM_DAY_GOALS_SQL}) USING (team, match_date)
"""


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's serving feature values with those the training pipeline would compute."""
    return serving_skew(
        read_valid_matches(spark, data_dir), read_table(spark, data_dir, "goalscorers")
    )


TRAIN_SERVE_SKEW_SQL = f"""
WITH next_match AS (
    SELECT team, coalesce(sum(pen_goals) / sum(goals), 0) AS pen_share,
           avg(coalesce(distinct_scorers, 0)) AS scorer_diversity
    FROM (FROM ({TEAM_MATCH_SERIES_SQL}) QUALIFY match_no > max(match_no) OVER (PARTITION BY team) - 10)
    LEFT JOIN ({TEAM_DAY_GOALS_SQL}) USING (match_date, team)
    GROUP BY team)
SELECT team, rated.elo AS train_elo, served.elo AS serve_elo,
       next_match.pen_share AS train_pen_share, served.pen_share AS serve_pen_share,
       next_match.scorer_diversity AS train_scorer_diversity, served.scorer_diversity AS serve_scorer_diversity
FROM next_match JOIN ({ELO_CURRENT_SQL}) rated USING (team) JOIN ({SERVING_FEATURES_SQL}) served USING (team)
"""

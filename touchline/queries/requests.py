"""Queries over the prediction request log."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.elo import rate_matches
from touchline.operators.rating_views import with_ratings_as_of
from touchline.operators.requests import frequent_pairings, well_formed_requests
from touchline.plans.reports import write_parsed_requests
from touchline.queries.history import read_valid_matches
from touchline.queries.ratings import RATING_HISTORY_SQL
from touchline.sources.scratch import materialize, create_scratch_folder
from touchline.sources.tables import read_table


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate logged requests and parse them into typed fixtures. Invalid payloads are flagged and quarantined."""
    return write_parsed_requests(spark, data_dir, create_scratch_folder(spark))


PARSED_REQUESTS_SQL = """
WITH requests AS (SELECT DISTINCT * FROM request_log),
members AS (
    SELECT request_id, key, type, value
    FROM requests, json_each(if(json_valid(payload), payload, '{}'))
    QUALIFY id = max(id) OVER (PARTITION BY request_id, key)),
usable AS (
    SELECT request_id, 'ok' AS status,
           max(value ->> '$') FILTER (key = 'home_team' AND type = 'VARCHAR') AS home_team,
           max(value ->> '$') FILTER (key = 'away_team' AND type = 'VARCHAR') AS away_team,
           count(*) FILTER (key = 'neutral' AND value::VARCHAR = 'true') > 0 AS neutral
    FROM members
    GROUP BY request_id
    HAVING home_team IS NOT NULL AND away_team IS NOT NULL
       AND count(*) FILTER (key = 'neutral' AND type <> 'BOOLEAN') = 0)
SELECT request_id, requested_at::DATE AS request_date, coalesce(status, 'invalid') AS status,
       home_team, away_team, neutral
FROM requests LEFT JOIN usable USING (request_id)
"""


def request_ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each well-formed request to the ratings as of the previous day, for auditing without look-ahead bias."""
    requests = well_formed_requests(read_table(spark, data_dir, "request_log"))
    requests = materialize(
        requests.select("request_id", "request_date", "home_team", "away_team")
    )
    return with_ratings_as_of(
        requests, "request_date", rate_matches(read_valid_matches(spark, data_dir))
    )


REQUEST_RATINGS_SQL = f"""
WITH ratings AS MATERIALIZED ({RATING_HISTORY_SQL})
SELECT request_id, request_date, home_team, away_team,
       h.elo AS home_elo, h.valid_from AS home_rated_on, a.elo AS away_elo, a.valid_from AS away_rated_on
FROM (FROM ({PARSED_REQUESTS_SQL}) WHERE status = 'ok')
ASOF LEFT JOIN ratings h ON h.team = home_team AND request_date > h.valid_from
ASOF LEFT JOIN ratings a ON a.team = away_team AND request_date > a.valid_from
"""


def frequent_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matchups that account for at least 0.5% of well-formed requests, as candidates for precomputation."""
    return frequent_pairings(
        well_formed_requests(read_table(spark, data_dir, "request_log"))
    )


FREQUENT_MATCHUPS_SQL = f"""
SELECT home_team, away_team, count(*) AS requests
FROM ({PARSED_REQUESTS_SQL})
WHERE status = 'ok'
GROUP BY home_team, away_team
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
"""

"""Explicit schemas and column lists. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MATCH_FIELDS = {
    "match_date": DateType(),
    "home_team": StringType(),
    "away_team": StringType(),
    "home_score": IntegerType(),
    "away_score": IntegerType(),
    "tournament": StringType(),
    "city": StringType(),
    "country": StringType(),
    "neutral": BooleanType(),
}
MATCH_COLUMNS = tuple(_MATCH_FIELDS)

# Match columns required to compute ratings, form and labels. The remaining columns are descriptive.
FIXTURE_AND_SCORE_COLUMNS = (
    "seq",
    "match_date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "neutral",
)

SIDES = ("home", "away")

# Feature columns, in the order every model expects.
FEATURES = (
    "home_elo_pre",
    "away_elo_pre",
    "elo_diff",
    "home_form_points",
    "away_form_points",
    "form_points_diff",
    "home_form_gf",
    "away_form_gf",
    "home_form_ga",
    "away_form_ga",
    "home_pen_share",
    "away_pen_share",
    "home_scorer_diversity",
    "away_scorer_diversity",
    "is_neutral",
)

FORM_COLUMNS = ("form_points", "form_gf", "form_ga")
SCORING_COLUMNS = ("pen_share", "scorer_diversity")
SNAPSHOT_COLUMNS = ("elo", *FORM_COLUMNS, *SCORING_COLUMNS)

MATCH_RECORD_SCHEMA = _build_schema(**_MATCH_FIELDS)
MATCH_RESULTS_SCHEMA = _build_schema(seq=LongType(), **_MATCH_FIELDS)
GOALSCORERS_SCHEMA = _build_schema(
    match_date=DateType(), team=StringType(), scorer=StringType(), penalty=BooleanType()
)
RESULT_FEED_SCHEMA = _build_schema(
    seq=LongType(), arrived_at=TimestampNTZType(), **_MATCH_FIELDS
)
GOAL_FEED_SCHEMA = StructType(
    [
        *_build_schema(goal_id=LongType(), arrived_at=TimestampNTZType()),
        *GOALSCORERS_SCHEMA,
    ]
)
FILE_LINES_SCHEMA = _build_schema(
    file_id=LongType(), line_no=LongType(), raw_line=StringType()
)
RESULT_UPDATES_SCHEMA = _build_schema(
    update_id=LongType(),
    changed_at=TimestampNTZType(),
    seq=LongType(),
    withdrawn=BooleanType(),
    **_MATCH_FIELDS,
)
FIXTURES_SCHEMA = _build_schema(
    fixture_id=LongType(),
    home_team=StringType(),
    away_team=StringType(),
    neutral=BooleanType(),
)
REQUEST_LOG_SCHEMA = _build_schema(
    request_id=LongType(), requested_at=TimestampNTZType(), payload=StringType()
)
FORECASTS_SCHEMA = _build_schema(
    forecast_id=LongType(),
    issued_at=TimestampNTZType(),
    model_name=StringType(),
    seq=LongType(),
    p_home_win=DoubleType(),
    p_draw=DoubleType(),
    p_away_win=DoubleType(),
)
SNAPSHOT_SCHEMA = _build_schema(
    team=StringType(), **dict.fromkeys(SNAPSHOT_COLUMNS, DoubleType())
)
TEAM_RATINGS_SCHEMA = _build_schema(
    team=StringType(), elo=DoubleType(), n_matches=LongType(), last_date=DateType()
)
TRAINING_TABLE_SCHEMA = _build_schema(
    seq=LongType(),
    **_MATCH_FIELDS,
    result=StringType(),
    match_id=LongType(),
    **{
        name: IntegerType() if name == "is_neutral" else DoubleType()
        for name in FEATURES
    },
)

INPUT_SCHEMAS = {
    "match_results": MATCH_RESULTS_SCHEMA,
    "goalscorers": GOALSCORERS_SCHEMA,
    "result_feed": RESULT_FEED_SCHEMA,
    "goal_feed": GOAL_FEED_SCHEMA,
    "result_lines": FILE_LINES_SCHEMA,
    "goal_lines": FILE_LINES_SCHEMA,
    "result_updates": RESULT_UPDATES_SCHEMA,
    "fixtures": FIXTURES_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
}

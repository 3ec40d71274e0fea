"""Validation of incoming CSV lines. Each line is parsed independently, so a malformed one never affects the others.

All checks return one row per non-empty line after the header: the raw line, its typed values, and a rejection `reason`
that is null if the line is accepted. A record with quoted line breaks is validated as a single line.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from touchline.functions.csv_fields import (
    field_text,
    is_well_quoted,
    split_fields,
    parse_typed_value,
)
from touchline.operators.history import invalid_reason
from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.schemas import GOALSCORERS_SCHEMA, MATCH_RECORD_SCHEMA
from touchline.sources.scratch import materialize

# Schema columns whose name differs in the CSV header.
_HEADER_NAMES = {"match_date": "date"}


def header_line(schema: StructType) -> str:
    return ",".join(_HEADER_NAMES.get(name, name) for name in schema.names)


def check_result_lines(lines: DataFrame) -> DataFrame:
    """Validate lines of results files, whose nine fields have a fixed order. An accepted line is a valid match."""
    positions = {
        name: F.lit(position) for position, name in enumerate(MATCH_RECORD_SCHEMA.names)
    }
    records = _parse_records(
        _filter_data_lines(lines), MATCH_RECORD_SCHEMA, positions, F.lit(len(positions))
    )
    return records.select(
        *lines.columns,
        *MATCH_RECORD_SCHEMA.names,
        F.coalesce("fault", invalid_reason()).alias("reason"),
    )


def check_named_result_lines(lines: DataFrame) -> DataFrame:
    """Like `check_result_lines`, but resolve fields by header name to support files from any source."""
    return _validate_with_header(lines, MATCH_RECORD_SCHEMA, invalid_reason())


def check_goal_lines(lines: DataFrame) -> DataFrame:
    """Validate lines of goal files, resolving fields by header name. A missing or invalid header rejects the file."""
    missing_key_reason = F.when(F.col("match_date").isNull(), "missing_date").when(
        F.col("team").isNull(), "missing_team"
    )
    return _validate_with_header(lines, GOALSCORERS_SCHEMA, missing_key_reason)


def _validate_with_header(
    lines: DataFrame, schema: StructType, record_error: Column
) -> DataFrame:
    # Without a broadcast, Spark shuffles the lines by file and a single task has to validate each whole file.
    headers = broadcast_if_small(materialize(_parse_headers(lines, schema)))
    with_header = lookup_join(_filter_data_lines(lines), headers, ["file_id"])
    positions = {name: F.col(f"header.{name}") for name in schema.names}
    records = _parse_records(with_header, schema, positions, F.col("header.width"))
    header_error = F.when(F.col("header").isNull(), "missing_header").when(
        ~F.col("header.is_usable"), "bad_header"
    )
    reason = F.coalesce(header_error, "fault", record_error)
    return records.select(*lines.columns, *schema.names, reason.alias("reason"))


def summarise_validation(validated_df: DataFrame) -> DataFrame:
    """Return the line count and first line number per file and `verdict` ("accepted" or a rejection reason)."""
    per_verdict = validated_df.groupBy(
        "file_id", F.coalesce("reason", F.lit("accepted")).alias("verdict")
    )
    return per_verdict.agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") != 1) & (F.col("raw_line") != ""))


def _parse_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return a `header` struct per file with its field count, each required column's position and a validity flag."""
    headers = lines.filter(F.col("line_no") == 1).withColumn(
        "fields", split_fields(F.col("raw_line"))
    )
    headers = headers.withColumn("names", F.transform("fields", field_text))
    header_names = {
        column: _HEADER_NAMES.get(column, column) for column in schema.names
    }
    required_names = sorted(header_names.values())
    has_each_name_once = F.sort_array(
        F.filter("names", lambda name: name.isin(required_names))
    ) == F.lit(required_names)
    positions = {
        column: F.array_position("names", name) - 1
        for column, name in header_names.items()
    }
    header = F.struct(
        (is_well_quoted(F.col("raw_line"), F.col("fields")) & has_each_name_once).alias(
            "is_usable"
        ),
        F.size("names").alias("width"),
        *(position.cast("int").alias(column) for column, position in positions.items()),
    )
    return headers.select("file_id", header.alias("header"))


def _parse_records(
    lines: DataFrame,
    schema: StructType,
    positions: Mapping[str, Column],
    field_count: Column,
) -> DataFrame:
    """Parse the fields at `positions` into the schema's columns and record the first parse error, if any, in `fault`."""
    raw_values = F.struct(
        *(
            field_text(F.get("fields", positions[name])).alias(name)
            for name in schema.names
        )
    )
    records = (
        lines.withColumn("fields", split_fields(F.col("raw_line")))
        .withColumn("texts", raw_values)
        .withColumns(
            {
                field.name: parse_typed_value(
                    F.col(f"texts.{field.name}"), field.dataType
                )
                for field in schema
            }
        )
    )
    type_errors = (
        F.when(
            F.col(f"texts.{field.name}").isNotNull() & F.col(field.name).isNull(),
            f"bad_{field.name}",
        )
        for field in schema
        if field.dataType != StringType()
    )
    parse_error = F.coalesce(
        F.when(~is_well_quoted(F.col("raw_line"), F.col("fields")), "bad_quotes"),
        F.when(F.size("fields") != field_count, "wrong_field_count"),
        *type_errors,
    )
    return records.withColumn("fault", parse_error)

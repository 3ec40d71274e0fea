"""Strict parsing and matching serialization of single CSV lines.

`from_csv` repairs stray quotes, pads short records and parses dates and numbers leniently. Malformed input must be
quarantined rather than coerced, so fields are extracted and validated with regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, IntegerType, StructType

# Strings that represent null in the source files.
NULL_VALUES = ("", "NA")

# Matches a quoted or unquoted field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers avoid backtracking and stack overflows, regardless of field length.
_FIELD_PATTERN = r'\G(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

_TYPE_PATTERNS = {
    DateType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    IntegerType(): r"\A[0-9]{1,9}\z",
    BooleanType(): r"\A(?i:true|false)\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes and trailing commas. Stops at the first misplaced quote."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 0)


def is_well_quoted(line: Column, fields: Column) -> Column:
    """Return whether the fields from `split_fields` cover the entire line."""
    return F.octet_length(F.concat_ws("", fields)) == F.octet_length(line) + 1


def field_text(field: Column) -> Column:
    """Return the unquoted text of a field from `split_fields`, or null if it is one of `NULL_VALUES`."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 3), F.lit('""'), F.lit('"')
    )
    null_tokens = [
        token for text in NULL_VALUES for token in (f"{text},", f'"{text}",')
    ]
    return (
        F.when(field.isin(null_tokens), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(F.substring_index(field, ",", 1))
    )


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`, returning null if it does not match the type's required format."""
    if data_type not in _TYPE_PATTERNS:
        return text.cast(data_type)
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def format_csv_record(schema: StructType) -> Column:
    """Format the schema's columns as a CSV record. Nulls become empty fields; fields are quoted only when needed."""

    def format_field(name: str, data_type: DataType) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        if data_type in _TYPE_PATTERNS:
            return F.upper(text)
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(
        ",", *(format_field(column.name, column.dataType) for column in schema)
    )

"""Read and write a table as one JSON object with a member per row, as single-machine tools store keyed state.

Spark's JSON source would process such a file in a single task. This module reads and writes it in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.records import (
    JSON_MEMBER_FRAMING,
    JSON_OPEN_QUOTE_PATTERN,
    reassemble_records,
)
from touchline.sources.scratch import release_materialized, materialize
from touchline.sources.single_file import write_single_file

_MEMBER_PATTERN = rf'(?s)\A\s*+([{{,])\s*+({JSON_OPEN_QUOTE_PATTERN}")\s*+:\s*+(\{{.*+)'
_BYTE_ORDER_MARK_SIZE = 3


def write_keyed_object(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    path: str,
) -> None:
    """Write a JSON object that maps each row's `key` to an object of its `value_cols`, including nulls.

    The key must be non-null and unique. Members are sorted by `order_by`, which must also be unique.
    """
    row_json = F.to_json(
        F.create_map(key, F.struct(*value_cols)), {"ignoreNullFields": "false"}
    )
    members = materialize(
        df.select(F.struct(*order_by).alias("place"), row_json.alias("alone"))
    )
    separator = F.when(
        F.col("place") == members.agg(F.min("place")).scalar(), " "
    ).otherwise(",")
    line = F.concat(separator, F.substring("alone", 2, F.length("alone") - 2))
    write_single_file(members, line, ["place"], path, header="{\n", footer="}\n")
    release_materialized(members)


def read_keyed_object(
    spark: SparkSession, path: str, key: str, value_schema: StructType
) -> DataFrame:
    """Read a keyed JSON file, or every file in a folder, as one row per member.

    Each row has the `key`, a 1-based `member_no`, the `entry` and its parsed values. The entry is the raw JSON of the
    member's object, which must not contain nested objects. Whitespace between tokens is ignored, so the file may be a
    single line. Raises `ValueError` if a file is truncated or has a different structure.
    """
    records = reassemble_records(
        spark.read.text(path, lineSep=JSON_MEMBER_FRAMING.separator),
        JSON_MEMBER_FRAMING,
    )
    delimiter, member_name, entry = (
        F.regexp_extract("record", _MEMBER_PATTERN, group) for group in (1, 2, 3)
    )
    is_first = F.col("record_no") == 0
    blank_pattern = F.when(is_first, F.lit(r"\A\s*+\{\s*+\z")).otherwise(r"\A\s*+\z")
    parsed = materialize(
        records.select(
            "file_name",
            (F.col("record_no") + 1).alias("member_no"),
            (F.octet_length("record") + 1).alias("n_bytes"),
            (delimiter == F.when(is_first, "{").otherwise(",")).alias("is_member"),
            F.rlike("record", blank_pattern).alias("is_blank"),
            F.concat(F.lit("["), member_name, F.lit("]")).alias("name"),
            F.concat(entry, F.lit("}")).alias("entry"),
        )
    )
    _validate_complete_objects(parsed, path)
    json_options = {"mode": "FAILFAST"}
    return parsed.filter("is_member").select(
        F.from_json("name", "array<string>", json_options)[0].alias(key),
        "member_no",
        "entry",
        F.inline(F.array(F.from_json("entry", value_schema, json_options))),
    )


def _validate_complete_objects(parsed: DataFrame, path: str) -> None:
    """Check that each file's members are followed only by one closing brace and optional whitespace.

    The text reader strips separators, so byte counts are used to detect whether the file ends with a brace.
    """
    file_stats = parsed.groupBy("file_name").agg(
        F.min(F.when(~F.col("is_member"), F.col("member_no"))).alias("closing"),
        F.max("member_no").alias("last"),
        F.count_if("is_blank").alias("blanks"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    file_sizes = (
        parsed.sparkSession.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_name", "length")
    )
    n_trailing = F.when(
        (F.col("length") - F.col("n_bytes")).isin(0, _BYTE_ORDER_MARK_SIZE), 1
    ).otherwise(2)
    is_valid = (
        (F.col("blanks") == n_trailing)
        & (F.col("last") - F.col("closing") + 1 == n_trailing)
    ).eqNullSafe(True)
    joined = file_sizes.join(file_stats, "file_name", "left")
    n_files, invalid_file = joined.agg(
        F.count("*"), F.min(F.when(~is_valid, F.col("file_name")))
    ).first()
    if invalid_file or not n_files:
        raise ValueError(
            f"{invalid_file or path} is not one whole JSON object of flat objects"
        )

"""Read folders of raw text files as DataFrames of numbered lines or records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.operators.ordered import with_row_number
from touchline.schemas import FILE_LINES_SCHEMA
from touchline.sources.records import CSV_RECORD_FRAMING, reassemble_records
from touchline.sources.scratch import materialize

FILE_NAMES_SCHEMA = "file_id bigint, file_name string"


def assign_new_file_ids(
    spark: SparkSession, folder: str, known: DataFrame | None = None
) -> DataFrame:
    """Assign sequential IDs, in name order, to the files not in `known`, starting after the highest existing ID."""
    file_names_df = (
        spark.read.format("binaryFile").load(folder).select("_metadata.file_name")
    )
    first_id = 1
    if known is not None:
        file_names_df = file_names_df.join(known, "file_name", "left_anti")
        first_id += known.agg(F.max("file_id")).first()[0] or 0
    return with_row_number(
        materialize(file_names_df), [], ["file_name"], "file_id", first_id
    ).select("file_id", "file_name")


def read_lines(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Read the given files of a folder (all by default) as `file_id`, 1-based `line_no` and `raw_line`.

    A large file is read in splits by many tasks, so lines are numbered by their split's byte offset and then by
    their read order within the split.
    """
    files = assign_new_file_ids(spark, folder) if files is None else files
    lines_df = _scan_text_files(spark, folder, files).select(
        F.col("value").alias("raw_line"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    file_lines_df = materialize(
        lookup_join(lines_df, broadcast_if_small(files), ["file_name"], "inner").drop(
            "file_name"
        )
    )
    return with_row_number(
        file_lines_df, ["file_id"], ["file_block_start", "read_order"], "line_no"
    ).select(FILE_LINES_SCHEMA.names)


def read_csv_records(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Like `read_lines`, but for CSV files whose quoted fields may contain line breaks.

    `raw_line` is a whole record, `line_no` its first line number and `record_no` its index, with 0 for the header.
    Records end in LF or CRLF; characters inside quotes are preserved.
    """
    files = assign_new_file_ids(spark, folder) if files is None else files
    records_df = reassemble_records(
        _scan_text_files(spark, folder, files, CSV_RECORD_FRAMING.separator),
        CSV_RECORD_FRAMING,
    )
    return lookup_join(
        records_df, broadcast_if_small(files), ["file_name"], "inner"
    ).select(
        "file_id",
        "record_no",
        F.col("piece_no").alias("line_no"),
        F.regexp_replace("record", r"\r\z", "").alias("raw_line"),
    )


def _scan_text_files(
    spark: SparkSession, folder: str, files: DataFrame, separator: str | None = None
) -> DataFrame:
    # Spark pushes file name filters down to the file listing, so files outside the range are never opened.
    in_range = F.col("_metadata.file_name").between(
        *files.agg(F.min("file_name"), F.max("file_name")).first()
    )
    return spark.read.text(folder, lineSep=separator).filter(in_range)

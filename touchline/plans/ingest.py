"""Ingest incoming CSV files into typed tables, quarantining invalid lines."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from touchline.concurrency import run_concurrently
from touchline.functions.csv_fields import format_csv_record
from touchline.operators.deliveries import (
    check_goal_lines,
    check_named_result_lines,
    check_result_lines,
    header_line,
)
from touchline.operators.ordered import with_row_number
from touchline.operators.profiling import LoadProfile, combine_load_profiles
from touchline.schemas import (
    GOALSCORERS_SCHEMA,
    MATCH_RECORD_SCHEMA,
    MATCH_RESULTS_SCHEMA,
)
from touchline.sources.scratch import compact_for_write, materialize, scratch_scope
from touchline.sources.single_file import write_single_file
from touchline.sources.store import TableSpec, TableStore
from touchline.sources.tables import read_table, table_path
from touchline.sources.text_files import (
    FILE_NAMES_SCHEMA,
    assign_new_file_ids,
    read_csv_records,
    read_lines,
)
from touchline.sources.versions import VersionedFolder

LINE_KEY = ["file_id", "line_no"]


@dataclass(frozen=True)
class IngestionPipeline:
    """Ingests one file type into a store with the tables `accepted`, `quarantine`, `files` and `profiles`."""

    name: str
    record: StructType
    check_lines: Callable[[DataFrame], DataFrame]
    check_files: Callable[[DataFrame], DataFrame]
    read_files: Callable[[SparkSession, str, DataFrame], DataFrame] = read_lines
    place: Sequence[str] = tuple(LINE_KEY)

    def open_store(self, spark: SparkSession, output_dir: str) -> TableStore:
        table_specs = {
            "accepted": TableSpec(
                StructType(
                    [
                        *(StructField(name, LongType()) for name in self.place),
                        *self.record,
                    ]
                )
            ),
            "quarantine": TableSpec(
                "file_id bigint, line_no bigint, raw_line string, reason string"
            ),
            "files": TableSpec(FILE_NAMES_SCHEMA),
            "profiles": TableSpec(LoadProfile.SCHEMA),
        }
        return TableStore(spark, f"{output_dir}/{self.name}", table_specs)

    def load_lines(self, lines: DataFrame, output_dir: str) -> DataFrame:
        """Ingest the lines that no earlier run has accepted or quarantined, and return all accepted rows."""
        store = self.open_store(lines.sparkSession, output_dir)
        processed_keys = (
            store.read("accepted")
            .select(LINE_KEY)
            .union(store.read("quarantine").select(LINE_KEY))
        )
        self._commit(
            store, self.check_lines(lines.join(processed_keys, LINE_KEY, "left_anti"))
        )
        return store.read("accepted")

    def load_folder(
        self, spark: SparkSession, source_dir: str, output_dir: str
    ) -> DataFrame:
        """Ingest new files (tracked by file name), mapping columns by header, and return all accepted rows."""
        store = self.open_store(spark, output_dir)
        with scratch_scope(spark):
            new_files = materialize(
                assign_new_file_ids(spark, source_dir, known=store.read("files"))
            )
            self._commit(
                store,
                self.check_files(self.read_files(spark, source_dir, new_files)),
                files=new_files,
            )
        return store.read("accepted")

    def report(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return per-column nulls, the row count and the date range across all loads, without scanning loaded rows."""
        return combine_load_profiles(
            self.open_store(spark, output_dir).read("profiles"), self.record
        )

    def _commit(
        self, store: TableStore, validated: DataFrame, **extra_tables: DataFrame
    ) -> None:
        spark = validated.sparkSession
        is_rejected = F.col("reason").isNotNull()
        profile = LoadProfile(self.record)
        with scratch_scope(spark):
            validated = validated.withColumn(
                "raw_line", F.when(is_rejected, F.col("raw_line"))
            )
            validated = materialize(profile.observe(validated, ~is_rejected))
            if profile.saw_rows():
                accepted = validated.filter(~is_rejected)
                quarantine = compact_for_write(validated.filter(is_rejected))
                store.commit(
                    "load",
                    accepted=accepted,
                    quarantine=quarantine,
                    profiles=profile.as_row(spark),
                    **extra_tables,
                )


RESULTS_INGESTION = IngestionPipeline(
    "ingested_results",
    MATCH_RECORD_SCHEMA,
    check_result_lines,
    check_named_result_lines,
)
GOALS_INGESTION = IngestionPipeline(
    "ingested_goals", GOALSCORERS_SCHEMA, check_goal_lines, check_goal_lines
)

# These variants let quoted fields span lines. The trade-off is that an unterminated quote consumes subsequent lines.
_MULTILINE_OPTIONS = {
    "read_files": read_csv_records,
    "place": ("file_id", "record_no", "line_no"),
}
MULTILINE_RESULTS_INGESTION = replace(
    RESULTS_INGESTION, name="multiline_results", **_MULTILINE_OPTIONS
)
MULTILINE_GOALS_INGESTION = replace(
    GOALS_INGESTION, name="multiline_goals", **_MULTILINE_OPTIONS
)


def _get_ingestion_pipelines(
    multiline: bool,
) -> tuple[IngestionPipeline, IngestionPipeline]:
    return (
        (MULTILINE_RESULTS_INGESTION, MULTILINE_GOALS_INGESTION)
        if multiline
        else (RESULTS_INGESTION, GOALS_INGESTION)
    )


def ingest_folders(
    spark: SparkSession,
    results_dir: str,
    goals_dir: str,
    output_dir: str,
    multiline: bool = False,
) -> list[DataFrame]:
    """Ingest new result and goal files, and return all accepted matches and all accepted goals."""
    results_pipeline, goals_pipeline = _get_ingestion_pipelines(multiline)
    return run_concurrently(
        spark,
        lambda: results_pipeline.load_folder(spark, results_dir, output_dir),
        lambda: goals_pipeline.load_folder(spark, goals_dir, output_dir),
    )


def ingest_lines(
    result_lines: DataFrame, goal_lines: DataFrame, output_dir: str
) -> list[DataFrame]:
    """Like `ingest_folders`, but for files supplied as DataFrames of raw lines."""
    return run_concurrently(
        result_lines.sparkSession,
        lambda: RESULTS_INGESTION.load_lines(result_lines, output_dir),
        lambda: GOALS_INGESTION.load_lines(goal_lines, output_dir),
    )


def summarise_load_profiles(
    spark: SparkSession, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Return the data profiles of all ingested results and goals, labelled by `kind`."""
    results_profile, goals_profile = (
        pipeline.report(spark, output_dir)
        for pipeline in _get_ingestion_pipelines(multiline)
    )
    return results_profile.select(F.lit("results").alias("kind"), "*").union(
        goals_profile.select(F.lit("goals"), "*")
    )


def export_results(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Publish the full match history as a single CSV file ordered by `seq`, and return its path."""
    results = read_table(spark, input_dir, "match_results")
    header = f"{header_line(MATCH_RECORD_SCHEMA)}\n"
    with VersionedFolder(
        spark, f"{output_dir}/exported_results"
    ).new_version() as version_dir:
        path = f"{version_dir}/results.csv"
        write_single_file(
            results, format_csv_record(MATCH_RECORD_SCHEMA), ["seq"], path, header
        )
    return path


def with_ingestion_seq(matches: DataFrame) -> DataFrame:
    """Add a `seq` row number ordered by file and line, so that ingestion order breaks ties within a day."""
    return with_row_number(matches, [], LINE_KEY, "seq")


def write_input_tables(
    spark: SparkSession,
    results_dir: str,
    goals_dir: str,
    output_dir: str,
    multiline: bool = False,
) -> str:
    """Convert directories of CSV files into Parquet input tables for the other jobs, and return their directory."""
    matches, goals = ingest_folders(
        spark, results_dir, goals_dir, output_dir, multiline
    )
    with VersionedFolder(spark, f"{output_dir}/inputs").new_version() as version_dir:
        with_ingestion_seq(matches).select(MATCH_RESULTS_SCHEMA.names).write.parquet(
            table_path(version_dir, "match_results")
        )
        goals.select(GOALSCORERS_SCHEMA.names).write.parquet(
            table_path(version_dir, "goalscorers")
        )
    return version_dir

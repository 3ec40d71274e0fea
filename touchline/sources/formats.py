"""Text formats for downstream tools: CSV for the feature table, and JSON for the team snapshot and recipe."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.recipe import DEFAULT_RECIPE, Recipe
from touchline.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_COLUMNS
from touchline.sources.filesystem import read_text, write_text
from touchline.sources.keyed_json import read_keyed_object, write_keyed_object
from touchline.sources.versions import Version

_RECIPE_FILE = "recipe.json"
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header. Text is not trimmed; null is an empty field and the empty string is `""`."""
    df.write.options(
        **_CSV_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` losslessly."""
    # Spark converts fields that equal `nullValue` to null even when they are quoted. With a sentinel that never occurs
    # in the data, only unquoted empty fields become null and empty strings are preserved.
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, multiLine=True, nullValue=uuid4().hex)
        .csv(path)
    )


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write the snapshot as UTF-8 JSON Lines, one line per team."""
    snapshot.select(SNAPSHOT_SCHEMA.names).write.json(
        path, encoding="UTF-8", ignoreNullFields=False
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).json(path, mode="FAILFAST")


def write_keyed_snapshot(
    snapshot: DataFrame, order_by: Sequence[str], path: str
) -> None:
    """Write the snapshot to a single file as one JSON object keyed by team, for single-machine tools."""
    write_keyed_object(snapshot, "team", SNAPSHOT_COLUMNS, order_by, path)


def read_snapshot_members(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed snapshot, including each team's `member_no` and raw JSON `entry`. NaN is read as null."""
    members = read_keyed_object(
        spark,
        path,
        "team",
        StructType([SNAPSHOT_SCHEMA[name] for name in SNAPSHOT_COLUMNS]),
    )
    return members.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in SNAPSHOT_COLUMNS}
    )


def read_keyed_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_snapshot_members(spark, path).select(SNAPSHOT_SCHEMA.names)


def write_recipe(spark: SparkSession, recipe: Recipe, folder: str) -> None:
    write_text(spark, f"{folder}/{_RECIPE_FILE}", recipe.to_json())


def read_recipe(spark: SparkSession, version: Version) -> Recipe:
    """Read the recipe saved with an output version, falling back to the default if there is none."""
    if _RECIPE_FILE not in version.contents:
        return DEFAULT_RECIPE
    return Recipe.from_json(read_text(spark, f"{version.path}/{_RECIPE_FILE}"))

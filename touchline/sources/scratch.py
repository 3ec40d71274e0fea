"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.filesystem import locate, delete_owned_folder

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="touchline-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str = "job") -> str:
    """Create a temporary folder, deleted when the enclosing `scratch_scope` exits or, without one, at shutdown."""
    folder = f"{get_checkpoint_dir(spark)}/touchline-{label}-{uuid4().hex}"
    filesystem, hadoop_path = locate(spark, folder)
    filesystem.mkdirs(hadoop_path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        filesystem.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, so they do not accumulate in streaming jobs."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            delete_owned_folder(spark, folder)


def compact_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large table to avoid writing one tiny file per input split."""
    return rows.hint("rebalance")


def materialize(
    rows: DataFrame,
    options: Mapping[str, str] | None = None,
    folders_by: Sequence[str] = (),
) -> DataFrame:
    """Write the DataFrame to temporary Parquet files with the given writer options and read it back.

    This truncates the lineage like `checkpoint()`, but later scans can prune columns and the planner sees the
    table's actual size instead of an estimate that grows with every iteration of a loop. The output is partitioned
    by the `folders_by` columns, so filters on them benefit from partition pruning.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.options(**(options or {})).parquet(
        f"{folder}/rows", partitionBy=list(folders_by)
    )
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    if folders_by:
        materialized_df = materialized_df.select(rows.columns)
    _scratch_folder_by_df[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        delete_owned_folder(df.sparkSession, _scratch_folder_by_df.pop(df))

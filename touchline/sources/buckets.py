"""Parquet tables bucketed by a join key, so that joins on that key avoid a shuffle.

Spark stores bucketing metadata in its catalog. This module saves it alongside the data files and registers it again on
each read, so the tables can be used across sessions without a metastore.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.filesystem import locate, read_text, write_text


def write_bucketed(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write one file per bucket, sorted by the key."""
    spark = df.sparkSession
    with _temp_external_table(spark, folder) as (table_name, location):
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, format="parquet", path=location)
    columns_ddl = ", ".join(
        f"`{column}` {data_type}" for column, data_type in df.dtypes
    )
    write_text(
        spark,
        f"{folder}/layout.json",
        json.dumps({"columns": columns_ddl, "key": key, "buckets": num_buckets}),
    )


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    table_ddl = "({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS"
    table_ddl = table_ddl.format(
        **json.loads(read_text(spark, f"{folder}/layout.json"))
    )
    with _temp_external_table(spark, folder) as (table_name, location):
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION '{escaped_location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """Yield a unique name and the location for an external table, and drop the table on exit.

    Dropping an external table does not affect its data files or the DataFrames that read them.
    """
    table_name, (filesystem, hadoop_path) = f"touchline_{uuid4().hex}", locate(
        spark, f"{folder}/rows"
    )
    try:
        yield table_name, filesystem.makeQualified(hadoop_path).toString()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

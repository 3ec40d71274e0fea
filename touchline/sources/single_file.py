"""Write a DataFrame as a single text file, for tools that cannot read a folder of part files.

Tasks sort and format their rows into ordered fragments. The merge strategy depends on the file system: on a mounted
one, tasks copy the fragments to their offsets in parallel; one that supports concat, such as HDFS, links their blocks;
on any other they are copied sequentially. The file is renamed to its final path only once it is complete.
"""

import os
import shutil
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import accumulate
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

from touchline.sources.filesystem import (
    get_java_class,
    list_folder,
    locate,
    delete_owned_folder,
    write_text,
)


def write_single_file(
    df: DataFrame,
    line_expr: Column,
    order_by: Sequence[str],
    path: str,
    header: str = "",
    footer: str = "",
) -> None:
    """Write a UTF-8 file: the header, one LF-terminated `line_expr` per row sorted by `order_by`, then the footer."""
    spark = df.sparkSession
    staging_dir = f"{path}.fragments-{uuid4().hex}"
    filesystem, target_path = locate(spark, path)
    if filesystem.exists(target_path):
        raise FileExistsError(f"{path} already exists")
    try:
        lines_df = (
            df.select(*order_by, line_expr.alias("_line"))
            .orderBy(*order_by)
            .select("_line")
        )
        lines_df.write.option("maxRecordsPerFile", 0).text(
            staging_dir, compression="none", lineSep="\n"
        )
        part_names = (
            name for name in list_folder(spark, staging_dir) if name.startswith("part-")
        )
        fragment_names = [
            "header",
            *sorted(part_names, key=lambda name: int(name.split("-")[1])),
            "footer",
        ]
        write_text(spark, f"{staging_dir}/header", header)
        write_text(spark, f"{staging_dir}/footer", footer)
        merged_path, *fragments = (
            locate(spark, f"{staging_dir}/{name}")[1]
            for name in ("joined", *fragment_names)
        )
        if filesystem.getUri().getScheme() == "file":
            merge_files_in_parallel(spark, filesystem, fragments, merged_path)
        elif filesystem.hasPathCapability(merged_path, "fs.capability.paths.concat"):
            merge_files_with_concat(spark, filesystem, fragments, merged_path)
        else:
            merge_files_sequentially(spark, filesystem, fragments, merged_path)
        if not filesystem.rename(merged_path, target_path):
            raise OSError(f"could not create {path}")
    finally:
        delete_owned_folder(spark, staging_dir)


def merge_files_in_parallel(
    spark: SparkSession,
    filesystem: JavaObject,
    fragments: list[JavaObject],
    merged_path: JavaObject,
) -> None:
    target_path, *source_paths = (
        filesystem.makeQualified(path).toUri().getPath()
        for path in (merged_path, *fragments)
    )
    offsets = list(accumulate(map(os.path.getsize, source_paths), initial=0))
    with open(target_path, "xb") as file:
        file.truncate(offsets[-1])

    def copy_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copy each fragment to its offset. Idempotent: a retried task writes the same bytes at the same offset."""
        for batch in batches:
            for index in batch["id"].to_pylist():
                with open(source_paths[index], "rb") as fragment, open(
                    target_path, "r+b"
                ) as file:
                    file.seek(offsets[index])
                    shutil.copyfileobj(fragment, file)
            yield batch

    tasks_df = spark.range(len(source_paths), numPartitions=len(source_paths))
    tasks_df.mapInArrow(copy_fragments, "id long").write.format("noop").mode(
        "append"
    ).save()


def merge_files_with_concat(
    spark: SparkSession,
    filesystem: JavaObject,
    fragments: list[JavaObject],
    merged_path: JavaObject,
) -> None:
    non_empty_fragments = [
        fragment
        for fragment in fragments
        if filesystem.getFileStatus(fragment).getLen()
    ]
    source_paths = spark.sparkContext._gateway.new_array(
        get_java_class(spark, "org.apache.hadoop.fs.Path"), len(non_empty_fragments)
    )
    for index, fragment in enumerate(non_empty_fragments):
        source_paths[index] = fragment
    filesystem.create(merged_path, False).close()
    if non_empty_fragments:
        filesystem.concat(merged_path, source_paths)


def merge_files_sequentially(
    spark: SparkSession,
    filesystem: JavaObject,
    fragments: list[JavaObject],
    merged_path: JavaObject,
) -> None:
    with closing(filesystem.create(merged_path, False)) as output_stream:
        for fragment in fragments:
            with closing(filesystem.open(fragment)) as input_stream:
                get_java_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes(
                    input_stream, output_stream, 2**20
                )

"""File and folder operations on any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM so the listing is fetched in one Py4J call instead of three per entry.
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = (
        get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\n")
    )
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so readers cannot observe a partial write."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file from the driver, without running a Spark job."""
    filesystem, hadoop_path = locate(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders that this process named and created."""
    filesystem, hadoop_path = locate(spark, folder)
    filesystem.delete(hadoop_path, True)

"""Versioned outputs with atomic commits.

An output is a folder of numbered versions. A job writes all related data to a new version and then adds a commit
marker; readers use the latest committed version. A new run therefore replaces the previous output atomically,
partial writes are never visible, and no renames are needed, which also suits object stores.
Each output must have one writer at a time.

A process that commits repeatedly, such as a streaming job, deletes its own versions once they have been unused
for `RETAINED_VERSIONS` commits. It never deletes versions written by an earlier run.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.concurrency import map_concurrently
from touchline.settings import RETAINED_VERSIONS
from touchline.sources.filesystem import create_marker, list_folder, delete_owned_folder

_COMMITTED = "_COMMITTED"
_TAG_PATTERN = r"[A-Za-z0-9_.-]+"
_VERSION_NAME_PATTERN = re.compile(
    rf"(?P<number>[0-9]+)-(?P<tag>{_TAG_PATTERN})-[0-9a-f]{{8}}"
)

# Folders committed by this process, keyed by output path and then by version number.
_owned_versions: dict[str, dict[int, str]] = {}


@dataclass(frozen=True)
class Version:
    number: int
    tag: str
    path: str
    contents: frozenset[str]


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def versions(
        self, tag: str | None = None, as_of: float = math.inf
    ) -> Iterator[Version]:
        """Yield the committed versions up to and including `as_of`, newest first, optionally filtered by tag."""
        for parsed_name in self._attempts():
            if (
                tag in (None, parsed_name["tag"])
                and int(parsed_name["number"]) <= as_of
            ):
                folder = f"{self.path}/{parsed_name.string}"
                contents = frozenset(list_folder(self.spark, folder))
                if _COMMITTED in contents:
                    yield Version(
                        int(parsed_name["number"]), parsed_name["tag"], folder, contents
                    )

    def find(self, tag: str | None = None) -> Version | None:
        """Return the latest committed version with the tag, if any. Jobs use tags to detect completed work."""
        return next(self.versions(tag), None)

    def latest(self) -> Version:
        version = self.find()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return version

    @contextmanager
    def new_version(
        self,
        tag: str = "run",
        get_dependencies: Callable[[int], Iterable[int]] = lambda _: (),
    ) -> Iterator[str]:
        """Yield the folder for a new version, and commit it if the block exits without an error.

        For incremental versions, `get_dependencies(number)` returns the earlier versions needed to read that version.
        """
        if not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"a version tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        number = (
            max(
                (int(parsed_name["number"]) for parsed_name in self._attempts()),
                default=0,
            )
            + 1
        )
        folder = f"{self.path}/{number:06d}-{tag}-{uuid4().hex[:8]}"
        yield folder
        create_marker(self.spark, f"{folder}/{_COMMITTED}")

        owned_folders = _owned_versions.setdefault(self.path, {})
        owned_folders[number] = folder
        num_retained = RETAINED_VERSIONS.get(self.spark)
        if len(owned_folders) > num_retained:
            oldest_retained = sorted(owned_folders)[-num_retained]
            for expired in {n for n in owned_folders if n < oldest_retained} - set(
                get_dependencies(oldest_retained)
            ):
                delete_owned_folder(self.spark, owned_folders.pop(expired))

    def _attempts(self) -> list[re.Match]:
        parsed_names = filter(
            None,
            map(_VERSION_NAME_PATTERN.fullmatch, list_folder(self.spark, self.path)),
        )
        return sorted(parsed_names, key=lambda name: int(name["number"]), reverse=True)


def write_tables(
    spark: SparkSession, folder: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the tables concurrently as Parquet under `folder` and return DataFrames backed by the written files."""

    def write_table(name: str) -> DataFrame:
        df, path = tables[name], f"{folder}/{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return map_concurrently(spark, write_table, tables)


def publish(
    spark: SparkSession, path: str, tables: dict[str, DataFrame], tag: str = "run"
) -> dict[str, DataFrame]:
    """Atomically replace an output with these tables and return DataFrames backed by the written files."""
    with VersionedFolder(spark, path).new_version(tag) as folder:
        return write_tables(spark, folder, tables)


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the latest version of a table written by `publish`."""
    return spark.read.parquet(f"{VersionedFolder(spark, path).latest().path}/{name}")

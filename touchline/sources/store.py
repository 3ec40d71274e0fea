"""Merge-on-read Parquet tables that support inserts, upserts and deletes without a full rewrite on every commit."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from touchline.operators.changes import DELETED, apply_changes
from touchline.operators.ordered import latest_per_key
from touchline.sources.versions import Version, VersionedFolder, write_tables

# Version tags for a full snapshot of a table, and for the compacted changes since that snapshot.
_FULL_COPY = "_full"
_COMBINED_CHANGES = "_combined"

# Compaction rewrites a snapshot only once the changes reach this fraction of its row count.
_REWRITE_THRESHOLD = 0.25


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema (StructType or DDL), keys and sort order. A table without keys is append-only.

    Files are sorted by `order`, which defaults to the keys, so that selective reads can skip most Parquet pages.
    """

    schema: StructType | str
    keys: Sequence[str] = ()
    order: Sequence[str] = ()


class TableStore:
    """A group of tables updated together in atomic commits.

    A commit writes only the changed rows, as one version of the folder, so its cost scales with the size of the change
    rather than the table. Reads merge these delta layers into the latest snapshot. Once there are more than
    `max_layers`, the deltas are compacted into one layer or, if they have grown large, into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_specs: Mapping[str, TableSpec],
        max_layers: int = 16,
    ):
        self.path = path
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._keys = {name: list(spec.keys) for name, spec in table_specs.items()}
        self._schemas = {
            name: (
                StructType.fromDDL(spec.schema)
                if isinstance(spec.schema, str)
                else spec.schema
            )
            for name, spec in table_specs.items()
        }
        self._orders = {
            name: list(spec.order or spec.keys) for name, spec in table_specs.items()
        }
        self._max_layers = max_layers

    def has_commit(self, tag: str | None = None) -> bool:
        """Return whether a commit with this tag exists, or any commit if no tag is given."""
        return self._folder.find(tag) is not None

    def read(self, name: str) -> DataFrame:
        """Return the current state of the table. Later commits do not affect the returned DataFrame."""
        schema = self._schemas[name]
        keys = self._keys[name]
        layers = list(self._layers(name))
        if not layers:
            return self._spark.createDataFrame([], schema).limit(0)
        if not keys:
            return self._combined(name, layers).select(schema.names)
        *deltas, base_layer = layers
        base_df = (
            self._read_layer(name, base_layer)
            .filter(~F.col(DELETED))
            .select(schema.names)
        )
        return (
            apply_changes(
                base_df, self._combined(name, deltas), keys, self._stacked(name, deltas)
            )
            if deltas
            else base_df
        )

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite the given tables with full snapshots."""
        self._write(_FULL_COPY, tables)

    def commit(self, tag: str, **changes: DataFrame) -> None:
        """Atomically commit changed rows to one or more tables.

        Rows of a keyed table are upserted by key, or deleted where `DELETED` is true. Keys must be unique within
        a commit.
        """
        self._write(tag, changes)
        for name in changes:
            *deltas, base_layer = self._layers(name)
            if len(deltas) >= self._max_layers:
                self._compact(name, base_layer, self._combined(name, deltas))

    def _compact(self, name: str, base_layer: Version, changes_df: DataFrame) -> None:
        if (
            base_layer.tag == _FULL_COPY
            and changes_df.count()
            < _REWRITE_THRESHOLD * self._read_layer(name, base_layer).count()
        ):
            self._write(_COMBINED_CHANGES, {name: changes_df})
        else:
            self._write(_FULL_COPY, {name: self.read(name)})

    def _write(self, tag: str, tables: Mapping[str, DataFrame]) -> None:
        typed_tables = {}
        for name, df in tables.items():
            is_deleted = (
                F.col(DELETED) if DELETED in df.columns else F.lit(False).alias(DELETED)
            )
            columns = (
                F.col(field.name).cast(field.dataType) for field in self._schemas[name]
            )
            df = df.select(*columns, is_deleted)
            typed_tables[name] = (
                df.sortWithinPartitions(self._orders[name])
                if self._orders[name]
                else df
            )
        with self._folder.new_version(tag, self._in_use) as folder:
            write_tables(self._spark, folder, typed_tables)

    def _in_use(self, as_of: int) -> set[int]:
        return {
            version.number
            for name in self._schemas
            for version in self._layers(name, as_of)
        }

    def _layers(self, name: str, as_of: float = math.inf) -> Iterator[Version]:
        """Yield the versions needed to read the table at version `as_of` (the latest by default), newest first."""
        for version in self._versions_of(name, as_of):
            yield version
            if version.tag == _COMBINED_CHANGES:
                yield next(self._versions_of(name, as_of, _FULL_COPY))
            if version.tag in (_COMBINED_CHANGES, _FULL_COPY):
                return

    def _versions_of(
        self, name: str, as_of: float, tag: str | None = None
    ) -> Iterator[Version]:
        return (
            version
            for version in self._folder.versions(tag, as_of)
            if name in version.contents
        )

    def _read_layer(self, name: str, version: Version) -> DataFrame:
        schema = StructType([*self._schemas[name], StructField(DELETED, BooleanType())])
        df = self._spark.read.schema(schema).parquet(f"{version.path}/{name}")
        return df.withColumn("_version", F.lit(version.number))

    def _stacked(self, name: str, versions: Sequence[Version]) -> DataFrame:
        return reduce(
            DataFrame.union, (self._read_layer(name, version) for version in versions)
        )

    def _combined(self, name: str, versions: Sequence[Version]) -> DataFrame:
        df = self._stacked(name, versions)
        if self._keys[name] and len(versions) > 1:
            return latest_per_key(df, self._keys[name], ["_version"])
        return df

"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.settings import BROADCAST_BYTES

# Up to this many values are collected into an IN filter, which unlike a join is pushed down to the Parquet reader.
_MAX_FILTER_VALUES = 200


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table on join keys, given by name or as `{df column: lookup_df column}`.

    The join is null-safe, which also helps with skew: Spark reshuffles both sides of a null-safe join, and
    adaptive execution can only split a skewed partition of a join that sits directly on two shuffles. A plain
    join to an aggregate would reuse the aggregate's partitioning and leave a hot key in one task. A table that
    proves small at run time is still broadcast.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else dict(zip(on, on))
    key_aliases = {key: f"_lookup_{key}" for key in key_mapping.values()}
    condition = [
        F.col(left_key).eqNullSafe(F.col(key_aliases[right_key]))
        for left_key, right_key in key_mapping.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def shuffle_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Run an inner `lookup_join` as a sort-merge join, so that neither side is broadcast through the driver.

    Spark estimates a side's size from its compressed files and ignores `explode`, so it would broadcast
    exploded or packed rows that are hundreds of times larger than the estimate.
    """
    return lookup_join(df, lookup_df.hint("merge"), on, "inner")


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size as JSON is within `BROADCAST_BYTES`.

    A join on a few keys then needs no shuffle, even when automatic broadcasts are disabled. A larger table is returned
    unchanged, leaving `lookup_join` to handle any skew.
    """
    size_bytes = (
        materialized_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return (
        F.broadcast(materialized_df)
        if size_bytes <= BROADCAST_BYTES.get(materialized_df.sparkSession)
        else materialized_df
    )


class KeyFilter:
    """Filters large tables by the distinct non-null values in a column of a materialized table."""

    def __init__(self, materialized_df: DataFrame, column: str):
        self._column = column
        self._values = materialized_df.select(column).dropna().distinct()
        self._first = [row[0] for row in self._values.head(_MAX_FILTER_VALUES + 1)]

    def of(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Keep the rows whose `column` holds one of the values. `column` defaults to the source column's name."""
        if len(self._first) <= _MAX_FILTER_VALUES:
            return df.filter(F.col(column or self._column).isin(self._first))
        return lookup_join(
            df, self._values, {column or self._column: self._column}, "left_semi"
        )

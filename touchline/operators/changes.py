"""Compute and apply change sets. Each row upserts its key, or deletes it if flagged `DELETED`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup_join

DELETED = "_deleted"


def apply_changes(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    changed_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply a change set with one row per key to `df`. A small change set is applied without shuffling `df`.

    `changed_keys` is an optional, cheaper source of the same keys and may contain duplicates.
    """
    unchanged_df = lookup_join(
        df,
        (changes if changed_keys is None else changed_keys).select(*keys),
        keys,
        "left_anti",
    )
    return unchanged_df.unionByName(changes.filter(~F.col(DELETED)).select(df.columns))


def join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two tables into one row per non-null key, with the other columns in `old` and `new` structs."""
    values = F.struct(*(name for name in old.columns if name not in keys))
    return old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )


def compute_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimal change set that turns `old` into `new`."""
    changed_df = join_old_and_new(old, new, keys).filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed_df.select(*keys, "new.*", F.col("new").isNull().alias(DELETED))

"""Skew-resistant window computations that spread a large key across tasks.

A window sends all rows of a key to one task, and an ordered key cannot be randomly salted. Here a large key is
range-partitioned into blocks on its full sort order, so even rows that share a key and a date are spread out. Windows
then run per block and get what they need from earlier blocks: a running total, or a copy of the last few rows.
Block boundaries come from a sample, but they only affect where rows are processed, never the result.

Keys and order columns must not be null, and together they must uniquely identify a row. Inputs are read more than
once, so callers materialize those that are expensive to compute.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.joins import lookup_join
from touchline.settings import MIN_BLOCK_ROWS, SHUFFLE_PARTITIONS
from touchline.sources.scratch import (
    release_materialized,
    compact_for_write,
    materialize,
)

BLOCK = "_block"
LAST_BLOCK = "_last_block"
BLOCK_POSITION = "_place"
_IS_OVERLAP = "_is_overlap"

# Blocks grow once the data would need more than this many. The sample is capped at twice as many blocks' worth,
# which bounds both broadcast tables, the block boundaries and the block totals, regardless of the input size.
_MAX_BLOCKS = 250_000
_SAMPLED_ROWS_PER_BLOCK = 32
_BLOCKS_PER_PARTITION = 4


@dataclass(frozen=True)
class Blocks:
    """Rows with a `BLOCK` index, which increases in sort order from 0 to their key's `LAST_BLOCK`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_blocks: int

    @property
    def any_split(self) -> bool:
        return self.most_blocks > 1

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)


def single_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Blocks:
    """Assign each key a single block, for keys that are known to be small."""
    return Blocks(
        df.withColumns({BLOCK: F.lit(0), LAST_BLOCK: F.lit(0)}),
        keys,
        order_by,
        most_blocks=1,
    )


def split_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    block_rows: int | None = None,
    at_least: int = 1,
) -> Blocks:
    """Split large keys into blocks of about `block_rows` rows, by default a fraction of an average shuffle partition.

    Every block except the last of its key has at least `at_least` rows. One scan of the input yields both its
    approximate size and the sample from which the block boundaries are taken.
    """
    spark = df.sparkSession
    min_block_rows = max(block_rows or MIN_BLOCK_ROWS.get(spark), at_least)
    stride = max(min(_SAMPLED_ROWS_PER_BLOCK, min_block_rows), at_least)
    sort_keys = df.select(*keys, F.struct(*order_by).alias("_position"))
    sample = materialize(
        compact_for_write(sort_keys.sample(stride / min_block_rows, seed=1))
    )
    sample_size = sample.count()
    if sample_size <= stride:
        return single_blocks(df, keys, order_by)

    max_blocks = (
        _MAX_BLOCKS
        if block_rows
        else min(SHUFFLE_PARTITIONS.get(spark) * _BLOCKS_PER_PARTITION, _MAX_BLOCKS)
    )
    target_sample_size = max_blocks * stride
    downsampled = sample.sample(
        min(target_sample_size / sample_size, 1.0), seed=2**32
    ).limit(2 * target_sample_size)
    boundaries = materialize(_select_block_boundaries(downsampled, keys, stride))
    release_materialized(sample)
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
    if not max_boundaries:
        return single_blocks(df, keys, order_by)
    return Blocks(
        _assign_blocks_by_boundaries(df, keys, order_by, boundaries, max_boundaries),
        keys,
        order_by,
        max_boundaries + 1,
    )


def split_into_blocks_by_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_rows: int
) -> Blocks:
    """Split every key into blocks of exactly `block_rows`. This requires row numbering, but is deterministic.

    If any key is split, the rows also get `BLOCK_POSITION`, their zero-based position within the block.
    """
    last_blocks = materialize(
        df.groupBy(*keys).agg(
            F.expr(f"int((count(*) - 1) DIV {block_rows})").alias(LAST_BLOCK)
        )
    )
    max_block_index = last_blocks.agg(F.max(LAST_BLOCK)).first()[0]
    if not max_block_index:
        return single_blocks(df, keys, order_by)
    ranked = with_row_number(df, keys, order_by, BLOCK_POSITION, first=0)
    assigned = ranked.withColumns(
        {
            BLOCK: F.expr(f"int({BLOCK_POSITION} DIV {block_rows})"),
            BLOCK_POSITION: F.col(BLOCK_POSITION) % block_rows,
        }
    )
    return Blocks(
        lookup_join(assigned, last_blocks, keys), keys, order_by, max_block_index + 1
    )


def _select_block_boundaries(
    sample: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    """Return, per large key, the lower bound of each block after the first, taken from every `stride`-th sampled row."""
    ranked = sample.withColumn(
        "_before",
        F.row_number().over(Window.partitionBy(*keys).orderBy("_position")) - 1,
    )
    block_starts = ranked.filter(
        (F.col("_before") > 0) & (F.col("_before") % stride == 0)
    )
    return block_starts.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_position")).alias("_cuts")
    )


def _assign_blocks_by_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    assigned = (
        df.join(F.broadcast(boundaries), list(keys), "left")
        if keys
        else df.withColumn("_cuts", boundaries.scalar())
    )
    assigned = assigned.withColumn(
        LAST_BLOCK, F.coalesce(F.array_size("_cuts"), F.lit(0))
    )
    assigned = with_binary_search_index(
        assigned, BLOCK, F.col("_cuts"), F.struct(*order_by), max_boundaries
    )
    return assigned.select(*df.columns, BLOCK, LAST_BLOCK)


def with_binary_search_index(
    df: DataFrame, output_column: str, sorted_array: Column, value: Column, longest: int
) -> DataFrame:
    """Add the number of elements <= `value` in an ascending array of at most `longest` elements.

    The binary search is unrolled into one projection per step, which keeps it within whole-stage codegen.
    """
    df = df.withColumn(output_column, F.lit(0))
    for bit in reversed(range(longest.bit_length())):
        candidate = F.col(output_column) + 2**bit
        df = df.withColumn(
            output_column,
            F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
                F.col(output_column)
            ),
        )
    # The optimizer traces join keys and filters back through projections, which here triples in cost with each
    # step. The `explode` acts as an optimization barrier, since the optimizer does not trace through a generator.
    return df.withColumn(output_column, F.explode(F.array(output_column)))


def _with_block_offset(blocks: Blocks, value: Column) -> DataFrame:
    """Add `_earlier`, the sum of `value` over the preceding blocks of each row's key."""
    zero = F.lit(0).cast("long")
    if not blocks.any_split:
        return blocks.rows.withColumn("_earlier", zero)
    per_block = blocks.rows.filter(F.col(LAST_BLOCK) > 0).groupBy(*blocks.keys, BLOCK)
    prior_blocks_window = (
        Window.partitionBy(*blocks.keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_block.agg(
        F.sum(F.sum(value)).over(prior_blocks_window).alias("_earlier")
    )
    joined = blocks.rows.join(F.broadcast(offsets), [*blocks.keys, BLOCK], "left")
    return joined.withColumn("_earlier", F.coalesce("_earlier", zero))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers per key, starting at `first`. With no keys, number the whole table."""
    blocks = split_into_blocks(df, keys, order_by)
    row_number = F.col("_earlier") + F.row_number().over(blocks.window) + (first - 1)
    return _with_block_offset(blocks, F.lit(1)).select(
        *df.columns, row_number.alias(output_column)
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    value: Column,
) -> DataFrame:
    """Add the running sum of a non-null value per key, including the current row."""
    blocks = split_into_blocks(df, keys, order_by)
    running_sum = F.col("_earlier") + F.sum(value).over(
        blocks.window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return _with_block_offset(blocks, value).select(
        *df.columns, running_sum.alias(output_column)
    )


def with_overlap(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lookback: int
) -> tuple[DataFrame, WindowSpec]:
    """Prepare rows for window frames of at most `lookback` preceding rows, and return them with the window spec to use.

    Every block gets a copy of the `lookback` rows before it. Call `drop_overlap` once the frames are computed.
    """
    if lookback < 1:
        raise ValueError(f"a window must cover at least one row, not {lookback}")
    blocks = split_into_blocks(df, keys, order_by, at_least=lookback)
    padded = blocks.rows.withColumn(_IS_OVERLAP, F.lit(False))
    if blocks.any_split:
        block_tails = last_n_per_key(
            blocks.rows.filter(F.col(LAST_BLOCK) > 0),
            [*keys, BLOCK],
            order_by,
            lookback,
            "_from_end",
        )
        overlap_rows = block_tails.drop("_from_end").withColumns(
            {BLOCK: F.col(BLOCK) + 1, _IS_OVERLAP: F.lit(True)}
        )
        padded = padded.unionByName(overlap_rows)
    return padded.drop(LAST_BLOCK), blocks.window


def drop_overlap(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(_IS_OVERLAP)).drop(BLOCK, _IS_OVERLAP)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key in `order_by` order, ranked from 1.

    Spark applies a rank filter within each input partition before the shuffle, so a hot key needs no blocks.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)


def last_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the last `n` rows per key, with rank 1 for the last row."""
    return top_n_per_key(
        df, keys, [F.desc(column) for column in order_by], n, rank_column
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return last_n_per_key(df, keys, order_by, 1, "_from_end").drop("_from_end")

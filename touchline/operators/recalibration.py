"""Isotonic recalibration of logged forecasts (Zadrozny and Elkan, "Transforming classifier scores", 2002).

MLlib fits one isotonic regression per job. A forecast log needs one per model and outcome, so they are fitted as
groups in a single job. The pool adjacent violators algorithm (PAVA) gives the same fit in any merge order, so a long
curve is pooled within each block first. The few remaining steps are then pooled across blocks, a bounded number of
blocks at a time. The steps' hit rates are distinct fractions, so n rows produce at most about n^(2/3) steps.
"""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.measures import ratio_or_zero
from touchline.functions.outcomes import (
    OUTCOMES,
    PROBABILITY_COLUMNS,
    normalise_probabilities,
    one_vs_rest,
)
from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.operators.ordered import (
    BLOCK,
    split_into_blocks,
    with_binary_search_index,
)
from touchline.sources.scratch import materialize

_CURVE_KEYS = ("model_name", "outcome")
_STEPS_SCHEMA = f"model_name string, outcome string, {BLOCK} int, low double, high double, rows bigint, hits bigint"
_BLOCKS_PER_MERGE = 64


def fit_isotonic_steps(scored_forecasts: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model and outcome. Each step maps [`low`, `high`] to `hits` / `rows`."""
    points = (
        scored_forecasts.select("model_name", one_vs_rest())
        .groupBy(*_CURVE_KEYS, F.col("probability").alias("low"))
        .agg(F.count("*").alias("rows"), F.count_if("happened").alias("hits"))
    )
    blocks = split_into_blocks(
        materialize(points).withColumn("high", F.col("low")), _CURVE_KEYS, ["low"]
    )
    steps = blocks.rows
    remaining_blocks = blocks.most_blocks
    while True:
        steps = steps.groupBy(*_CURVE_KEYS, BLOCK).applyInArrow(
            _pool_adjacent_violators, _STEPS_SCHEMA
        )
        if remaining_blocks == 1:
            return steps.drop(BLOCK)
        steps = steps.withColumn(BLOCK, (F.col(BLOCK) / _BLOCKS_PER_MERGE).cast("int"))
        remaining_blocks = -(-remaining_blocks // _BLOCKS_PER_MERGE)


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until hit rates strictly increase. Integer cross-multiplication keeps ties exact."""
    columns = ("low", "high", "rows", "hits")
    sorted_steps = steps.sort_by("low")
    pooled: list[tuple[float, float, int, int]] = []
    for low, high, rows, hits in zip(
        *(memoryview(sorted_steps[name].to_numpy()) for name in columns)
    ):
        while pooled:
            prev_low, _, prev_rows, prev_hits = pooled[-1]
            if prev_hits * rows < hits * prev_rows:
                break
            low = prev_low
            rows = rows + prev_rows
            hits = hits + prev_hits
            pooled.pop()
        pooled.append((low, high, rows, hits))
    key_columns = {
        key: pa.repeat(steps[key][0], len(pooled)) for key in (*_CURVE_KEYS, BLOCK)
    }
    return pa.table(
        key_columns
        | {name: list(values) for name, values in zip(columns, zip(*pooled))}
    )


def apply_isotonic_steps(forecasts: DataFrame, steps: DataFrame) -> DataFrame:
    """Replace the probabilities with calibrated, renormalised values. Models without a fitted curve are dropped.

    Each curve is linearly interpolated between steps and clamped outside the fitted range.
    """
    knots = steps.select(
        *_CURVE_KEYS,
        F.explode(F.array("low", "high")).alias("x"),
        (F.col("hits") / F.col("rows")).alias("y"),
    )
    # Both coordinates are non-decreasing along a curve, so sorting them separately keeps them aligned.
    coordinates = (
        F.sort_array(
            F.collect_list(F.when(F.col("outcome") == outcome, F.col(axis)))
        ).alias(f"{axis}_{outcome}")
        for outcome in OUTCOMES
        for axis in "xy"
    )
    curves = materialize(knots.groupBy("model_name").agg(*coordinates))
    max_knots = (
        curves.agg(
            F.max(F.greatest(*(F.size(f"x_{outcome}") for outcome in OUTCOMES)))
        ).first()[0]
        or 0
    )

    mapped = lookup_join(forecasts, broadcast_if_small(curves), ["model_name"], "inner")
    for outcome in OUTCOMES:
        x, y, probability = (F.col(f"{prefix}_{outcome}") for prefix in "xyp")
        mapped = with_binary_search_index(mapped, "passed", x, probability, max_knots)
        left = F.greatest(F.col("passed") - 1, F.lit(0))
        right = F.least("passed", F.size(x) - 1)
        fraction = ratio_or_zero(probability - x[left], x[right] - x[left])
        mapped = mapped.withColumn(
            f"mapped_{outcome}", y[left] + (y[right] - y[left]) * fraction
        )
    calibrated = normalise_probabilities(
        {outcome: F.col(f"mapped_{outcome}") for outcome in OUTCOMES}
    )
    return mapped.withColumns(calibrated).select(forecasts.columns)


def recalibrate(scored_forecasts: DataFrame, cutoff: date) -> DataFrame:
    """Fit each model's calibration curves on matches before the cutoff and apply them to forecasts on or after it."""
    forecasts = materialize(
        scored_forecasts.select(
            "model_name", "seq", "match_date", "result", *PROBABILITY_COLUMNS
        )
    )
    steps = fit_isotonic_steps(forecasts.filter(F.col("match_date") < cutoff))
    return apply_isotonic_steps(forecasts.filter(F.col("match_date") >= cutoff), steps)

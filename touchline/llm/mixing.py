"""Sample a corpus so that its tokens match target shares by source, language and topic simultaneously.

Token counts are first aggregated per cell (a combination of levels), so even a large source reduces to a single row.
Iterative proportional fitting, or raking (Deming and Stephan, 1940), then scales the cell weights to each margin in
turn until they converge. A weight is the sampling probability of a cell's documents, so it is capped at 1: documents
are never repeated, and any shortfall in a cell is made up by the other cells of its level.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import (
    TRAINING_TOKENIZER,
    select_id_and_text,
    store,
    text_or_empty,
)
from touchline.llm.token_counts import make_token_counter
from touchline.llm.topics import fit_topics, topic_features
from touchline.operators.joins import lookup_join
from touchline.settings import Setting
from touchline.sources.scratch import release_materialized

# Up to this many cells (about 10 MB) are raked on the driver and broadcast. Larger tables use joins, with the same result.
MAX_LOCAL_CELLS = Setting("spark.touchline.localMixtureCells", 200_000)

# Weights are clamped to these bounds so that conflicting targets cannot drive them to 0 or infinity.
_LEAST_WEIGHT, _GREATEST_WEIGHT = 1e-100, 1e100


class UnmetTargetsWarning(UserWarning):
    """The corpus cannot supply the shares requested by a mixture. Escalate this warning to an error to fail the run."""


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling `token_share` of all tokens, split across the levels of each margin by `targets`.

    Targets are relative weights, such as `{"lang": {"en": 2, "de": 1}}`; omitted levels get no tokens. A margin
    without targets is smoothed: each level is weighted by its token count to the power of `smoothing`. A level with
    fewer tokens than its target is sampled in full, and the shortfall is redistributed proportionally to the others.
    Raking stops when every probability changes by less than `tolerance` in a sweep, or after `max_sweeps` if the
    targets cannot all be met. A target is unmet if the level's expected token count deviates from it by more than the
    fraction `slack`.

    Tokens are counted with `tokenizer`. Documents without a `topic` column are grouped into `topics` clusters.
    """

    margins: Sequence[str] = ("source", "lang", "topic")
    targets: Mapping[str, Mapping[object, float]] = field(default_factory=dict)
    token_share: float = 0.5
    smoothing: float = 0.5
    tolerance: float = 1e-6
    max_sweeps: int = 200
    seed: int = 0
    slack: float = 0.01
    tokenizer: str = TRAINING_TOKENIZER
    topics: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.token_share <= 1:
            raise ValueError(
                f"token_share must be above 0 and at most 1, not {self.token_share}"
            )
        if not self.margins or not set(self.targets) <= set(self.margins):
            raise ValueError("a mixture needs margins, and targets only for those")
        if any(
            weight < 0
            for weights in self.targets.values()
            for weight in weights.values()
        ):
            raise ValueError("a target weight cannot be negative")
        if self.topics < 1:
            raise ValueError(f"a corpus has at least one topic, not {self.topics}")


@dataclass(frozen=True)
class RakingResult:
    """The per-cell sampling `probabilities`, and whether all targets are `met`.

    `report` has one row per `margin` and `level`, with its `supply`, `target` and `expected` token counts and a `met`
    flag.
    """

    probabilities: DataFrame
    report: DataFrame
    met: bool


def sample_mixture(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return `doc_id`, the margins, `tokens`, `probability`, `sampled` and the overall `targets_met` for each input row.

    Margins must be columns of `docs`, except for `topic`, which if missing is assigned by a model fitted on all texts.
    Unmet targets also emit an `UnmetTargetsWarning`. To inspect every level, or to use your own token counts, call
    `fit_sampling_probabilities` and `draw_sample` directly.

    Null is treated as a regular level. A null or empty text has zero tokens and is sampled with its cell's probability;
    long texts are not truncated. Sampling is based on a hash of the id, so rows with the same id (including null) and
    cell are kept or dropped together. Empty input returns an empty result. Other columns, even `tokens`, are ignored.
    """
    profiles = _build_profiles(docs, mixture)
    return draw_sample(profiles, fit_sampling_probabilities(profiles, mixture), mixture)


def mix_documents(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the documents `sample_mixture` selects, with all columns. Each is profiled once and never shuffled."""
    profiles = _build_profiles(docs, mixture, F.struct("*").alias("_document"))
    return (
        draw_sample(profiles, fit_sampling_probabilities(profiles, mixture), mixture)
        .filter("sampled")
        .select("_document.*")
    )


def _build_profiles(
    docs: DataFrame, mixture: MixtureConfig, *extra_cols: Column
) -> DataFrame:
    """Return `doc_id`, the margins, `tokens` and `extra_cols` from a table materialized in one pass over the texts."""
    needs_topics = "topic" in mixture.margins and "topic" not in docs.columns
    input_margins = [
        margin for margin in mixture.margins if margin != "topic" or not needs_topics
    ]
    tokens = make_token_counter(
        select_id_and_text(docs), mixture.tokenizer, table_size=0
    )(text_or_empty()).alias("tokens")
    if not needs_topics:
        return store(docs.select("doc_id", *input_margins, tokens, *extra_cols))
    features = topic_features(
        text_or_empty(), F.col("lang") if "lang" in docs.columns else F.lit("")
    )
    features_df = store(
        docs.select("doc_id", *input_margins, tokens, *extra_cols, *features)
    )
    topic = fit_topics(features_df, mixture.topics, mixture.seed).topic().alias("topic")
    return features_df.select(
        "doc_id", *input_margins, topic, "tokens", *docs.select(*extra_cols).columns
    )


def fit_sampling_probabilities(
    df: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> RakingResult:
    """Fit per-cell sampling probabilities from the margin and `tokens` columns, and warn if any target is unmet."""
    spark = df.sparkSession
    level_cols = _hashed_level_columns(mixture)
    supply = F.sum(F.greatest("tokens", F.lit(0))).cast("double").alias("supply")
    cells = store(df.groupBy(*mixture.margins).agg(supply).withColumns(level_cols))
    num_cells, total_tokens = cells.agg(
        F.count("*"), F.coalesce(F.sum("supply"), F.lit(0.0))
    ).first()
    cell_targets = cells
    for margin, level_col in zip(mixture.margins, level_cols):
        cell_targets = lookup_join(
            cell_targets,
            _compute_level_targets(
                cells, margin, level_col, mixture, total_tokens * mixture.token_share
            ),
            [level_col],
        )
    cell_targets = store(cell_targets)
    release_materialized(cells)
    raking_input = cell_targets.drop(*mixture.margins)
    if num_cells > MAX_LOCAL_CELLS.get(spark):
        probabilities = _rake_distributed(raking_input, list(level_cols), mixture)
    else:
        probabilities = F.broadcast(
            spark.createDataFrame(
                _rake_locally(raking_input.toArrow(), list(level_cols), mixture)
            )
        )

    report = _report(cell_targets.join(probabilities, list(level_cols)), mixture)
    worst_unmet = (
        report.filter("NOT met")
        .orderBy(F.abs(F.col("expected") - F.col("target")).desc())
        .first()
    )
    if worst_unmet:
        detail = f"{worst_unmet.margin} {worst_unmet.level!r} gets {worst_unmet.expected:.0f} tokens instead of {worst_unmet.target:.0f}"
        warnings.warn(
            f"the targets cannot all be met: {detail}",
            UnmetTargetsWarning,
            stacklevel=2,
        )
    return RakingResult(probabilities, report, met=not worst_unmet)


def draw_sample(
    df: DataFrame, raking: RakingResult, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add `probability`, `sampled` and `targets_met` columns. The random draw depends only on the seed and `doc_id`."""
    level_cols = _hashed_level_columns(mixture)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id"), 11) / 2.0**53
    )
    joined = (
        df.withColumns(level_cols)
        .join(raking.probabilities, list(level_cols))
        .select(*df.columns, "probability")
    )
    return joined.withColumns(
        {
            "sampled": uniform_draw < F.col("probability"),
            "targets_met": F.lit(raking.met),
        }
    )


def _report(cells: DataFrame, mixture: MixtureConfig) -> DataFrame:
    margin_structs = (
        F.struct(
            F.lit(margin).alias("margin"),
            F.col(margin).cast("string").alias("level"),
            F.col(f"{level_col}_asked").alias("target"),
        )
        for margin, level_col in zip(mixture.margins, _hashed_level_columns(mixture))
    )
    per_level = cells.select(
        "supply", "probability", F.inline(F.array(*margin_structs))
    ).groupBy("margin", "level", "target")
    totals = per_level.agg(
        F.sum("supply").alias("supply"),
        F.expr("sum(supply * probability)").alias("expected"),
    )
    is_met = F.abs(F.col("expected") - F.col("target")) <= mixture.slack * F.col(
        "target"
    )
    return totals.select(
        "margin", "level", "supply", "target", "expected", is_met.alias("met")
    )


def _hashed_level_columns(mixture: MixtureConfig) -> dict[str, Column]:
    """Return a hash column for each margin, so that cell keys have a fixed size."""
    return {
        f"_level_{index}": F.xxhash64(margin)
        for index, margin in enumerate(mixture.margins)
    }


def _compute_level_targets(
    cells: DataFrame,
    margin: str,
    level_col: str,
    mixture: MixtureConfig,
    token_budget: float,
) -> DataFrame:
    """Compute each level's `_target`: its weight times a common scale factor, capped at its supply.

    `_asked` equals `_target` for a smoothed margin. Otherwise it is the level's requested share, regardless of supply.
    """
    weight = F.pow("supply", mixture.smoothing)
    requested = F.lit(None)
    if margin in mixture.targets:
        weight = F.when(F.lit(False), 0.0)
        for value, target_weight in mixture.targets[margin].items():
            weight = weight.when(F.col(margin).eqNullSafe(value), float(target_weight))
        weight = weight.otherwise(0.0)
        requested = F.try_divide(
            token_budget * F.col("weight"), F.lit(sum(mixture.targets[margin].values()))
        )
    levels = (
        cells.groupBy(margin, level_col)
        .agg(F.sum("supply").alias("supply"))
        .withColumn("weight", weight)
    )
    scale = 0.0
    while True:
        is_capped = F.col("supply") <= scale * F.col("weight")
        aggregations = F.sum(F.when(is_capped, F.col("supply"))), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_supply, uncapped_weight = levels.agg(*aggregations).first()
        next_scale = (
            (token_budget - (capped_supply or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            target = F.least("supply", scale * F.col("weight"))
            reported_target = F.coalesce(requested, target)
            return levels.select(
                level_col,
                target.alias(f"{level_col}_target"),
                reported_target.alias(f"{level_col}_asked"),
            )
        scale = next_scale


def _rake_locally(
    cells: pa.Table, level_cols: Sequence[str], mixture: MixtureConfig
) -> pa.Table:
    cells = cells.sort_by([(level_col, "ascending") for level_col in level_cols])
    supply = cells["supply"].to_numpy()
    weights = np.full(len(cells), float(mixture.token_share))
    groups = {
        level_col: np.unique(cells[level_col].to_numpy(), return_inverse=True)[1]
        for level_col in level_cols
    }
    for _ in range(mixture.max_sweeps):
        max_delta = 0.0
        for level_col, group_ids in groups.items():
            prev_probabilities = np.minimum(weights, 1)
            target = cells[f"{level_col}_target"].to_numpy()
            expected_tokens = np.bincount(group_ids, supply * prev_probabilities)[
                group_ids
            ]
            weights = weights * np.divide(
                target,
                expected_tokens,
                out=np.ones(len(cells)),
                where=expected_tokens > 0,
            )
            weights = np.where(
                weights > 0, np.clip(weights, _LEAST_WEIGHT, _GREATEST_WEIGHT), 0
            )
            max_delta = np.abs(np.minimum(weights, 1) - prev_probabilities).max(
                initial=max_delta
            )
        if max_delta < mixture.tolerance:
            break
    return cells.select(level_cols).append_column(
        "probability", pa.array(np.minimum(weights, 1))
    )


def _rake_distributed(
    cells: DataFrame, level_cols: Sequence[str], mixture: MixtureConfig
) -> DataFrame:
    probability = F.least("weight", F.lit(1.0))
    weights_df = store(cells.withColumn("weight", F.lit(float(mixture.token_share))))
    for _ in range(mixture.max_sweeps):
        max_delta = 0.0
        for level_col in level_cols:
            expected_tokens = weights_df.groupBy(level_col).agg(
                F.sum(F.col("supply") * probability).alias("drawn")
            )
            scaled = F.col("weight") * F.coalesce(
                F.try_divide(f"{level_col}_target", "drawn"), F.lit(1.0)
            )
            clamped = F.least(
                F.greatest(scaled, F.lit(_LEAST_WEIGHT)), F.lit(_GREATEST_WEIGHT)
            )
            updates = {
                "weight": F.when(scaled > 0, clamped).otherwise(0.0),
                "before": probability,
            }
            previous_df = weights_df
            weights_df = store(
                lookup_join(weights_df, expected_tokens, [level_col])
                .withColumns(updates)
                .drop("drawn")
            )
            release_materialized(previous_df)
            max_delta = max(
                max_delta,
                weights_df.agg(F.max(F.abs(probability - F.col("before")))).first()[0],
            )
        if max_delta < mixture.tolerance:
            break
    return weights_df.select(*level_cols, probability.alias("probability"))

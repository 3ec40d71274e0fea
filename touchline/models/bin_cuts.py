"""Feature bin thresholds, computed as in MLlib's decision trees so that the same settings produce the same trees."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.boosted_trees import to_feature_matrix
from touchline.models.stages import feature_array
from touchline.sources.filesystem import get_java_class

_MIN_SAMPLE_ROWS = 10_000


def compute_midpoint_cuts(
    examples: DataFrame, max_bins: int, seed: int
) -> list[list[float]]:
    """Return each feature's lower bin edges, excluding the first bin, from a sample of about `max_bins` squared rows."""
    num_rows, total_weight = examples.agg(F.count("*"), F.sum("weight")).first()
    num_bins = min(max_bins, num_rows)
    fraction = min(max(num_bins**2, _MIN_SAMPLE_ROWS) / num_rows, 1.0)
    features_df = examples.select(feature_array(examples).alias("x"), "weight")
    sample = (
        _sample_like_mllib(features_df, fraction, seed) if fraction < 1 else features_df
    ).toArrow()
    columns = to_feature_matrix(sample["x"].combine_chunks())
    weights = sample["weight"].to_numpy()
    return [
        np.nextafter(
            _find_quantile_midpoints(
                column, weights, fraction * total_weight, num_bins
            ),
            np.inf,
        ).tolist()
        for column in columns
    ]


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib does for this seed. `DataFrame.sample` would select different ones."""
    spark = df.sparkSession
    sample_seed = get_java_class(spark, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _find_quantile_midpoints(
    column: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Return the midpoints between distinct values that split them into bins of roughly equal weight.

    The weight of the value zero is the expected sample weight minus the total weight of the nonzero values.
    """
    is_nonzero = column != 0
    column = column[is_nonzero]
    weights = weights[is_nonzero]
    zero_weight = expected_weight - weights.sum()
    if zero_weight > 50 * np.finfo(float).eps * len(column):
        column = np.append(column, 0.0)
        weights = np.append(weights, zero_weight)
    values, value_indices = np.unique(column, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= num_bins:
        return midpoints
    cumulative_weights = np.bincount(value_indices, weights).cumsum().tolist()
    cut_indices = []
    target = stride = expected_weight / num_bins
    for i in range(len(midpoints)):
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            cut_indices.append(i)
            target += stride
    return midpoints[cut_indices]

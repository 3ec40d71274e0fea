"""Data profiling for the raw tables and the feature table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.history import MATCH_ORDER, with_result
from touchline.operators.joins import lookup_join
from touchline.schemas import FEATURES, MATCH_COLUMNS
from touchline.settings import SHUFFLE_PARTITIONS

# Minimum number of match history rows required for modelling.
MIN_HISTORY_ROWS = 10_000

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null and null counts in a single scan. Also works on empty tables."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("non_null_rows"),
            (F.count("*") - F.count(name)).alias("null_rows"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


class LoadProfile:
    """Profile of a load's accepted rows, collected as observed metrics by the first action to avoid an extra scan."""

    SCHEMA = "n_rows bigint, n_rejected bigint, first_date date, last_date date, null_rows array<bigint>"

    def __init__(self, record: StructType):
        self._record = record
        self._observation = Observation()

    def observe(self, validated_df: DataFrame, is_accepted: Column) -> DataFrame:
        accepted_date = F.when(is_accepted, F.col("match_date"))
        null_counts = (
            F.count_if(is_accepted & F.col(name).isNull())
            for name in self._record.names
        )
        metrics = F.struct(
            F.count_if(is_accepted).alias("n_rows"),
            F.count_if(~is_accepted).alias("n_rejected"),
            F.min(accepted_date).alias("first_date"),
            F.max(accepted_date).alias("last_date"),
            F.array(*null_counts).alias("null_rows"),
        )
        return validated_df.observe(
            self._observation,
            F.count("*").alias("checked"),
            F.to_json(metrics).alias("measures"),
        )

    def saw_rows(self) -> bool:
        return self._observation.get["checked"] > 0

    def as_row(self, spark: SparkSession) -> DataFrame:
        metrics = F.from_json(F.lit(self._observation.get["measures"]), self.SCHEMA)
        return spark.range(1, numPartitions=1).select(F.inline(F.array(metrics)))


def combine_load_profiles(profiles: DataFrame, record: StructType) -> DataFrame:
    """Aggregate per-load profiles into the `profile_columns` output for all accepted rows, plus overall totals."""

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    column_profiles = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            sum_or_zero(F.col("n_rows") - F.col("null_rows")[index]).alias(
                "non_null_rows"
            ),
            sum_or_zero(F.col("null_rows")[index]).alias("null_rows"),
        )
        for index, field in enumerate(record)
    )
    summary = {
        "n_rows": sum_or_zero(F.col("n_rows")),
        "n_rejected": sum_or_zero(F.col("n_rejected")),
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
    }
    combined = profiles.agg(
        F.array(*column_profiles).alias("profiles"),
        *(summary[name].alias(name) for name in summary),
    )
    return combined.select(F.inline("profiles"), *summary)


def check_entry_requirements(
    results: DataFrame, min_rows: int = MIN_HISTORY_ROWS
) -> DataFrame:
    """Return a one-row data quality summary of the raw history.

    `passed` is true if there are at least `min_rows` rows, no duplicates and no all-null columns.
    """

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    occurrences = F.col("count")
    nulls_in_row = sum(F.col(name).isNull().cast("int") for name in MATCH_COLUMNS)
    distinct_rows = results.groupBy(*MATCH_COLUMNS).count()
    summary = distinct_rows.agg(
        sum_or_zero(occurrences).alias("n_rows"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        sum_or_zero(occurrences - 1).alias("duplicate_rows"),
        sum_or_zero(occurrences * nulls_in_row).alias("null_cells"),
        sum((F.count(name) == 0).cast("int") for name in MATCH_COLUMNS).alias(
            "empty_columns"
        ),
    )
    passed = (
        (F.col("n_rows") >= min_rows)
        & (F.col("duplicate_rows") == 0)
        & (F.col("empty_columns") == 0)
    )
    return summary.withColumn("passed", passed)


def find_duplicate_results(results: DataFrame) -> DataFrame:
    """Return rows that duplicate one with a lower `seq` in all other columns, with `first_seq` and the group size."""
    # Salt each group to avoid skew, compute the group totals across salts, then join back on the salted key.
    salted_keys = [*MATCH_COLUMNS, "salt"]
    group_window = Window.partitionBy(*MATCH_COLUMNS)
    salted = results.withColumn(
        "salt",
        F.pmod(F.xxhash64("seq"), F.lit(SHUFFLE_PARTITIONS.get(results.sparkSession))),
    )
    totals = salted.groupBy(salted_keys).agg(
        F.min(F.min("seq")).over(group_window).alias("first_seq"),
        F.sum(F.count("*")).over(group_window).alias("group_rows"),
    )
    duplicates = lookup_join(
        salted, totals.filter(F.col("group_rows") > 1), salted_keys, "inner"
    )
    return duplicates.filter(F.col("seq") != F.col("first_seq")).select(
        "seq", "first_seq", "group_rows"
    )


def count_outcomes(results: DataFrame) -> DataFrame:
    """Count the rows per result label, including invalid rows, and rank the labels by descending frequency."""
    counts = with_result(results).groupBy("result").agg(F.count("*").alias("n_matches"))
    return counts.withColumns(
        {
            "percentage": 100
            * F.col("n_matches")
            / F.sum("n_matches").over(Window.partitionBy()),
            "place": F.row_number().over(Window.orderBy(F.desc("n_matches"), "result")),
        }
    )


def get_earliest_matches(results: DataFrame, count: int = 5) -> DataFrame:
    """Return the earliest `count` rows with a non-null match date."""
    return (
        results.filter(F.col("match_date").isNotNull())
        .orderBy(*MATCH_ORDER)
        .limit(count)
    )


def measure_drift(df: DataFrame, cutoff: date) -> DataFrame:
    """Compare each feature's mean and standard deviation before the cutoff (train) and on or after it (test).

    `shift` is the difference in means, measured in training standard deviations.
    """
    unpivoted = df.unpivot("match_date", list(FEATURES), "feature", "value")
    train = F.when(F.col("match_date") < cutoff, F.col("value"))
    test = F.when(F.col("match_date") >= cutoff, F.col("value"))
    # Merging partial aggregates can give a constant feature a tiny nonzero stddev, so detect constants by min and max.
    shift = F.when(
        F.min(train) < F.max(train),
        F.try_divide(F.avg(test) - F.avg(train), F.stddev_pop(train)),
    )
    drift = unpivoted.groupBy("feature").agg(
        F.avg(train).alias("train_mean"),
        F.avg(test).alias("test_mean"),
        F.stddev_pop(train).alias("train_std"),
        F.stddev_pop(test).alias("test_std"),
        shift.alias("shift"),
    )
    features = df.sparkSession.createDataFrame(
        [(name,) for name in FEATURES], "feature string"
    )
    return features.join(drift, "feature", "left")


def feature_percentiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Approximate each feature's percentiles with mergeable sketches. The relative rank error is at most 1/accuracy."""
    per_feature = df.unpivot([], list(FEATURES), "feature", "value").groupBy("feature")
    quantiles = per_feature.agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(
            "value", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("values"),
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("pct", "value")
    return quantiles.select("*", by_percentile).select(
        "feature", "pct", "n_rows", "value"
    )

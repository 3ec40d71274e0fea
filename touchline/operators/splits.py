"""Time-based splits, so that models are always tested on matches later than their training data."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.outcomes import AWAY_WIN, DRAW, HOME_WIN, is_result

CORE = "core"
CALIB = "calib"
TEST = "test"


class EmptySplitError(ValueError):
    """Raised when a split needed for fitting, calibration or testing has no rows."""


@dataclass(frozen=True)
class Cutoffs:
    """Start dates of the calibration and test splits. The core split is everything before both."""

    calibration: date = date(2014, 1, 1)
    test: date = date(2018, 1, 1)

    def covers(self, split: str) -> Column:
        match_date = F.col("match_date")
        predicates = {
            CORE: match_date < min(self.calibration, self.test),
            CALIB: (match_date >= self.calibration) & (match_date < self.test),
            TEST: match_date >= self.test,
        }
        return predicates[split]

    def split_name(self) -> Column:
        return (
            F.when(self.covers(TEST), TEST)
            .when(self.covers(CALIB), CALIB)
            .otherwise(CORE)
        )


DEFAULT_CUTOFFS = Cutoffs()


class TimeSplit:
    """Training rows split by date. Requesting an empty split raises `EmptySplitError`."""

    def __init__(self, rows: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS):
        self.rows = rows
        self.cutoffs = cutoffs

    @cached_property
    def _sizes(self) -> dict[str, int]:
        count_exprs = (
            F.count_if(self.cutoffs.covers(split)).alias(split)
            for split in (CORE, CALIB, TEST)
        )
        return self.rows.agg(*count_exprs).first().asDict()

    def size(self, *splits: str) -> int:
        return sum(self._sizes[split] for split in splits)

    def require(self, *splits: str) -> None:
        """Raise `EmptySplitError` if any of the given splits is empty, to fail fast before fitting."""
        for split in splits:
            self._check(split)

    def _check(self, *splits: str) -> None:
        if not self.size(*splits):
            raise EmptySplitError(
                f"the {' + '.join(splits)} split is empty, with calibration from {self.cutoffs.calibration} "
                f"and testing from {self.cutoffs.test}; rows per split: {self._sizes}"
            )

    def period(self, split: str) -> DataFrame:
        self._check(split)
        return self.rows.filter(self.cutoffs.covers(split))

    def training(self) -> DataFrame:
        """Return all rows before the test cutoff."""
        self._check(CORE, CALIB)
        return self.rows.filter(~self.cutoffs.covers(TEST))


def summarise_splits(rows: DataFrame) -> DataFrame:
    """Return the row count, date range and label counts for each `split`, including empty splits."""
    outcome_by_column = {"home_wins": HOME_WIN, "draws": DRAW, "away_wins": AWAY_WIN}
    split_stats = rows.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        *(
            F.count_if(is_result(outcome)).alias(name)
            for name, outcome in outcome_by_column.items()
        ),
    )
    all_splits = rows.sparkSession.createDataFrame(
        [(CORE,), (CALIB,), (TEST,)], "split string"
    )
    return all_splits.join(split_stats, "split", "left").fillna(
        0, ["n_rows", *outcome_by_column]
    )


def class_weights(rows: DataFrame) -> DataFrame:
    """Return `n_rows` and a balanced `weight` per observed `result`, so that all classes have equal total weight."""
    class_counts = rows.groupBy("result").agg(F.count("*").alias("n_rows"))
    return class_counts.withColumn(
        "weight", F.avg("n_rows").over(Window.partitionBy()) / F.col("n_rows")
    )

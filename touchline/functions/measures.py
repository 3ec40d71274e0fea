"""Small numeric expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.outcomes import OUTCOMES, is_result


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of a group's rows that satisfy the condition."""
    return F.avg(condition.cast("int"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def outcome_shares() -> list[Column]:
    """Return the `home_win_share`, `draw_share` and `away_win_share` aggregates for labelled matches."""
    return [
        fraction_where(is_result(outcome)).alias(f"{outcome}_share")
        for outcome in OUTCOMES
    ]


def decade(date_col: Column) -> Column:
    return (F.floor(F.year(date_col) / 10) * 10).cast("int")

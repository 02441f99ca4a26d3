"""Quantile scaling: map each value to its quantile level (0 to 1) in the training distribution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    isnan,
    lit,
    percentile_approx,
    sequence,
    when,
)

from tastemill.config import ENTITIES
from tastemill.functions.ratings import clean_rating
from tastemill.functions.vectors import array_literal, search_sorted
from tastemill.operators.ordering import BucketedOrder, magnitude_bucket
from tastemill.sources.tables import require_columns, create_small_df

N_QUANTILES = 1000
KNOTS_SCHEMA = "feature string, knot int, level double, value double"


class QuantileScaler(Estimator):
    """Fits up to ``n_quantiles`` evenly spaced quantiles per column, using all rows.

    Quantiles are exact and linearly interpolated by default. With ``relative_error`` they are
    approximated by a mergeable sketch, which saves a shuffle for high-cardinality columns.
    """

    def __init__(
        self,
        columns: Sequence[str],
        n_quantiles: int = N_QUANTILES,
        relative_error: float | None = None,
    ):
        super().__init__()
        self.columns = list(columns)
        self.n_quantiles = n_quantiles
        self.relative_error = relative_error

    def _fit(self, dataset: DataFrame) -> QuantileScalerModel:
        require_columns(dataset, self.columns, "the scaler's input")
        values_df = (
            dataset.select(*[col(column).cast("double") for column in self.columns])
            .unpivot([], self.columns, "feature", "value")
            .dropna()
        )
        if self.relative_error:
            return QuantileScalerModel(self._sketched_knots(values_df))
        knots = compute_exact_knots(
            values_df.withColumn("weight", lit(1)), self.n_quantiles
        )
        return QuantileScalerModel.from_table(knots, self.columns)

    def _sketched_knots(self, values_df: DataFrame) -> dict[str, np.ndarray]:
        levels = array_literal(np.linspace(0, 1, self.n_quantiles), "double")
        sketch = percentile_approx(
            "value", levels, int(np.ceil(1 / self.relative_error))
        )
        knots = {column: np.empty(0) for column in self.columns}
        for feature, n_rows, quantiles in (
            values_df.groupBy("feature").agg(count("*"), sketch).collect()
        ):
            positions = np.linspace(0, len(quantiles) - 1, min(n_rows, len(quantiles)))
            knots[feature] = np.array(quantiles)[np.rint(positions).astype(int)]
        return knots


class QuantileScalerModel(Model):
    """Adds ``<column>_scaled`` for each fitted column, without a join or a shuffle.

    Values at or below the first quantile map to 0 and values at or above the last map to 1. A value
    equal to several quantiles maps to the midpoint of their levels; others are interpolated. Missing
    values, and all values of a column fitted on no rows, map to null.
    """

    def __init__(self, knots: Mapping[str, Sequence[float]]):
        super().__init__()
        self.knots = {
            column: np.asarray(knots[column], float) for column in sorted(knots)
        }

    @property
    def columns(self) -> list[str]:
        """The fitted columns, in alphabetical order."""
        return list(self.knots)

    @classmethod
    def from_table(
        cls, knots_df: DataFrame, columns: Sequence[str] = ()
    ) -> QuantileScalerModel:
        """Load a model from a knots table; ``columns`` are included even if they have no knots."""
        knots: dict[str, list[float]] = {column: [] for column in columns}
        for feature, _, value in sorted(
            knots_df.select("feature", "knot", "value").collect()
        ):
            knots.setdefault(feature, []).extend([] if value is None else [value])
        return cls(knots)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the knots as ``feature, knot, level, value``; a column without any gets nulls."""
        rows = [
            (column, knot, knot / max(1, len(values) - 1), value)
            for column, values in self.knots.items()
            for knot, value in enumerate(values)
        ]
        rows += [
            (column, None, None, None)
            for column in self.knots
            if not len(self.knots[column])
        ]
        return create_small_df(spark, KNOTS_SCHEMA, rows)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns, "the scaler's input")
        return reduce(self._scale, self.columns, dataset)

    def _scale(self, df: DataFrame, column: str) -> DataFrame:
        knots = self.knots[column]
        output_col = f"{column}_scaled"
        if not len(knots):
            return df.withColumn(output_col, lit(None).cast("double"))
        edges, first_indices, counts = np.unique(
            knots, return_index=True, return_counts=True
        )
        n_intervals = max(1, len(knots) - 1)
        min_levels = first_indices / n_intervals
        max_levels = (first_indices + counts - 1) / n_intervals
        slopes = np.append((min_levels[1:] - max_levels[:-1]) / np.diff(edges), 0.0)
        value = col(column).cast("double")
        edge, mid_level, start_level, slope = (
            element_at(array_literal(lookup, "double"), col("_segment"))
            for lookup in (edges, (min_levels + max_levels) / 2, max_levels, slopes)
        )
        level = (
            when(value.isNull() | isnan(value), None)
            .when(value <= edges[0], 0.0)
            .when(value >= edges[-1], 1.0)
            .when(value == edge, mid_level)
            .otherwise(start_level + (value - edge) * slope)
        )
        segmented_df = df.withColumn("_segment", search_sorted(value, edges, "double"))
        return segmented_df.withColumn(output_col, level).drop("_segment")


def compute_exact_knots(
    values_df: DataFrame, n_quantiles: int = N_QUANTILES
) -> DataFrame:
    """Compute interpolated quantiles from ``feature, value, weight``, where weight is a row count.

    In sorted order, each distinct value covers a range of positions. It is exploded to every knot
    less than one position away, so each knot receives the one or two values it lies between.
    Positions use integer arithmetic, which keeps equal knots exactly equal.
    """
    histogram = values_df.groupBy("feature", "value").agg(
        F.sum("weight").alias("weight")
    )
    value_order = BucketedOrder(["feature"], "value", magnitude_bucket("value"))
    knot_ranges = value_order.running_totals(
        histogram.filter("weight > 0"), "weight"
    ).selectExpr(
        "feature",
        "value",
        "weight_total - 1 AS span",
        f"least(span, {n_quantiles - 1}) AS steps",
        "weight_so_far - weight AS start",
        "if(start = 0, 0, (start - 1) * steps div greatest(span, 1) + 1) AS first_knot",
        "if(weight_so_far > span, steps, (weight_so_far * steps - 1) div greatest(span, 1))"
        " AS last_knot",
    )
    return (
        knot_ranges.filter("first_knot <= last_knot")
        .withColumn("knot", explode(sequence("first_knot", "last_knot")))
        .groupBy("feature", "knot", "span", greatest("steps", lit(1)).alias("steps"))
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .selectExpr(
            "feature",
            "int(knot) AS knot",
            "knot / steps AS level",
            "low + (high - low) * (knot * span % steps) / steps AS value",
        )
    )


def compute_rating_count_knots(
    ratings: DataFrame,
    entities: Sequence[str] = ENTITIES,
    fit_condition: Column | None = None,
) -> DataFrame:
    """Compute exact knots of the rating counts over all rows, or those matching ``fit_condition``.

    Each user's or item's count is weighted by its number of rows, which avoids joining the counts
    back to the ratings.
    """
    weight = count("*") if fit_condition is None else count_if(fit_condition)
    count_dfs = [
        ratings.groupBy(f"{entity}_id")
        .agg(count(clean_rating()).alias(f"{entity}_count"), weight.alias("weight"))
        .unpivot("weight", f"{entity}_count", "feature", "value")
        for entity in entities
    ]
    return compute_exact_knots(reduce(DataFrame.union, count_dfs))

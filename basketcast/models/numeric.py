"""Imputation and scaling of numeric features, based on exact training statistics.

MLlib's built-in stages would give different results: their medians and quartiles are approximate, they use the
sample standard deviation, and they map a constant column to 0.5.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    try_divide,
    when,
)

from basketcast.functions.values import finite_or_null, total
from basketcast.operators.ordering import with_exclusive_cumsum
from basketcast.runtime import collection_literal, materialise

NUMERIC_IMPUTE_STRATEGIES = ("median", "mean")
SCALERS = ("standard", "minmax", "robust")

_MEDIAN = Fraction(1, 2)
_QUARTILES = (Fraction(1, 4), _MEDIAN, Fraction(3, 4))


@dataclass(frozen=True)
class Scaling:
    """A fitted transform for one feature: impute with ``fill``, subtract ``centre`` and divide by ``spread``."""

    fill: float
    centre: float = 0.0
    spread: float = 1.0

    def apply(self, column: Column | str) -> Column:
        return (
            coalesce(finite_or_null(column), lit(self.fill)) - self.centre
        ) / self.spread


@dataclass(frozen=True)
class NumericSummary:
    """Training statistics for one feature, sufficient to fit any imputer and scaler without another pass.

    ``squares`` is the sum of squared deviations from the mean. ``sorted_at`` maps the few ranks needed for
    quartiles to their values.
    """

    n_present: int = 0
    n_missing: int = 0
    minimum: float = 0.0
    maximum: float = 0.0
    mean: float = 0.0
    squares: float = 0.0
    sorted_at: dict[int, float] = field(default_factory=dict)

    def scaling(self, strategy: str = "median", scaler: str | None = None) -> Scaling:
        """Fit a scaler on the imputed values. A constant feature is only centred, so it scales to 0."""
        if strategy not in NUMERIC_IMPUTE_STRATEGIES or scaler not in (*SCALERS, None):
            raise ValueError(f"unknown fill {strategy!r} or scaler {scaler!r}")
        if self.minimum == self.maximum:
            return Scaling(self.minimum, self.minimum if scaler else 0.0)
        fill_value = self.mean if strategy == "mean" else self._quantile(_MEDIAN)
        if scaler is None:
            return Scaling(fill_value)
        if scaler == "minmax":
            return Scaling(fill_value, self.minimum, self.maximum - self.minimum)
        if scaler == "robust":
            q1, median, q3 = (
                self._quantile(q, fill_value, self.n_missing) for q in _QUARTILES
            )
            return Scaling(fill_value, median, (q3 - q1) or 1.0)
        n_rows = self.n_present + self.n_missing
        delta = fill_value - self.mean
        sum_squares = (
            self.squares + delta * delta * self.n_present * self.n_missing / n_rows
        )
        return Scaling(
            fill_value,
            self.mean + delta * self.n_missing / n_rows,
            math.sqrt(sum_squares / n_rows) or 1.0,
        )

    def _quantile(
        self, q: Fraction, fill_value: float = 0.0, n_imputed: int = 0
    ) -> float:
        """Return the interpolated quantile of the non-null values plus ``n_imputed`` copies of ``fill_value``."""

        def get_value_at(rank: int) -> float:
            # Values above fill_value shift up by n_imputed ranks; the imputed values occupy the gap.
            shifted = self.sorted_at.get(rank - n_imputed, -math.inf)
            return min(max(fill_value, shifted), self.sorted_at.get(rank, math.inf))

        rank = q * (self.n_present + n_imputed - 1)
        low = get_value_at(math.floor(rank))
        high = get_value_at(math.ceil(rank))
        return low + (high - low) * float(rank % 1)


def summarise_numbers(values_df: DataFrame) -> dict[str, NumericSummary]:
    """Compute per-feature statistics from ``feature``, ``value`` (null if missing) and an integer ``weight``.

    Spark's exact ``percentile`` would gather all distinct values of a feature in one task. Instead, values are
    ranked in parallel, and only those whose rank range includes a required rank are collected.
    """
    value = col("value")
    weight = col("weight")
    start_rank = col("before")
    counts_df = materialise(
        values_df.groupBy("feature", "value").agg(F.sum(weight).alias("weight"))
    )
    n_present = total(when(value.isNotNull(), weight))
    totals_df = counts_df.groupBy("feature").agg(
        count(value).alias("n_distinct"),
        n_present.alias("n_present"),
        (F.sum(weight) - n_present).alias("n_missing"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        try_divide(F.sum(value * weight), n_present).alias("mean"),
    )
    feature_stats = {
        row.feature: row for row in totals_df.where(col("n_present") > 0).collect()
    }
    required_ranks = {
        name: _quartile_positions(row.n_present, row.n_missing)
        for name, row in feature_stats.items()
    }

    n_rows = sum(row.n_distinct for row in feature_stats.values())
    non_null_df = counts_df.where(value.isNotNull())
    ranked_df = with_exclusive_cumsum(
        non_null_df,
        "before",
        weight,
        group_by=["feature"],
        order_by=["value"],
        n_rows=n_rows,
    )
    mean = collection_literal(
        {name: row["mean"] for name, row in feature_stats.items()},
        "map<string, double>",
    )[col("feature")]
    ranks = collection_literal(required_ranks, "map<string, array<bigint>>")[
        col("feature")
    ]
    matched_ranks = F.filter(
        ranks, lambda rank: (start_rank <= rank) & (rank < start_rank + weight)
    )
    details_df = ranked_df.groupBy("feature").agg(
        F.sum(weight * (value - mean) ** 2),
        collect_list(
            when(
                size(matched_ranks) > 0, struct(matched_ranks.alias("positions"), value)
            )
        ),
    )

    summaries = {}
    for name, sum_squares, matches in details_df.collect():
        row = feature_stats[name]
        value_by_rank = {
            rank: entry.value for entry in matches for rank in entry.positions
        }
        summaries[name] = NumericSummary(
            row.n_present,
            row.n_missing,
            row.minimum,
            row.maximum,
            row["mean"],
            sum_squares,
            value_by_rank,
        )
    return summaries


def _quartile_positions(n_present: int, n_missing: int) -> list[int]:
    """Return the ranks among non-null values needed for their median and for the quartiles after imputation."""
    imputed_ranks = [q * (n_present + n_missing - 1) for q in _QUARTILES]
    fractional_ranks = [
        _MEDIAN * (n_present - 1),
        *imputed_ranks,
        *(rank - n_missing for rank in imputed_ranks),
    ]
    integer_ranks = {
        round_fn(rank)
        for rank in fractional_ranks
        for round_fn in (math.floor, math.ceil)
    }
    return sorted(rank for rank in integer_ranks if 0 <= rank < n_present)


def approximate_quantiles(
    df: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75), copies: int = 1
) -> DataFrame:
    """Estimate quantiles of every column in a single pass without sorting. Each row represents ``copies`` rows."""
    estimates = []
    for name in df.columns:
        value = when(lit(copies > 0), finite_or_null(name))
        quantiles = percentile_approx(
            value, [percentile / 100 for percentile in percentiles]
        )
        estimates += [
            struct(
                lit(name).alias("feature"),
                lit(percentile).alias("percent"),
                (count(value) * copies).alias("n_values"),
                quantiles[index].alias("estimate"),
            )
            for index, percentile in enumerate(percentiles)
        ]
    return df.agg(array(*estimates).alias("estimates")).select(inline("estimates"))

"""Train, validation and test splits. Splitting by time prevents future data from leaking into training."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date, unix_date, when

from basketcast.functions.dates import week_to_epoch_day, epoch_day_to_week

SPLITS = ("train", "valid", "test")
DEFAULT_SPLIT_BOUNDARIES = (0.6, 0.8)


@dataclass(frozen=True)
class TimeSplit:
    """The overall start date and each split's inclusive end date, in days since 1970-01-01."""

    first: int
    train_end: int
    valid_end: int
    last: int

    @classmethod
    def of_span(
        cls,
        first_day: int,
        last_day: int,
        cuts: tuple[float, float] = DEFAULT_SPLIT_BOUNDARIES,
    ) -> TimeSplit:
        """Split a date range into whole days at ``cuts``, which are fractions of elapsed time, not of row count."""
        if not 0 <= cuts[0] <= cuts[1] <= 1:
            raise ValueError(f"cuts must ascend within 0 and 1, not {cuts}")
        train_end, valid_end = (
            first_day + math.floor((last_day - first_day) * Fraction(str(cut)))
            for cut in cuts
        )
        return cls(first_day, train_end, valid_end, last_day)

    @classmethod
    def of_weeks(
        cls,
        weeks: Collection[int],
        cuts: tuple[float, float] = DEFAULT_SPLIT_BOUNDARIES,
    ) -> TimeSplit:
        """Split the date range between the first and last Monday of the given week numbers."""
        return cls.of_span(
            week_to_epoch_day(min(weeks, default=0)),
            week_to_epoch_day(max(weeks, default=0)),
            cuts,
        )

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        date_column: str,
        cuts: tuple[float, float] = DEFAULT_SPLIT_BOUNDARIES,
    ) -> TimeSplit:
        """Split the date range covered by a DataFrame's ``date_column``."""
        day = unix_date(to_date(date_column))
        first_day, last_day = df.agg(F.min(day), F.max(day)).first()
        return cls.of_span(first_day or 0, last_day or 0, cuts)

    def label(self, date: Column | str) -> Column:
        """Return the name of the split that contains ``date``."""
        day = unix_date(to_date(date))
        return (
            when(day <= self.train_end, "train")
            .when(day <= self.valid_end, "valid")
            .when(day.isNotNull(), "test")
        )

    def weeks(self, split: str) -> range:
        """Return the week numbers whose Monday falls within ``split``."""
        boundaries = (self.first - 1, self.train_end, self.valid_end, self.last)
        split_index = SPLITS.index(split)
        return range(
            epoch_day_to_week(boundaries[split_index]) + 1,
            epoch_day_to_week(boundaries[split_index + 1]) + 1,
        )

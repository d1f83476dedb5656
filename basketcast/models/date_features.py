"""Calendar feature transformer for MLlib pipelines."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from basketcast.functions.dates import calendar_parts, week_start


class DateFeatures(
    Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Add the day of week, month, year, ISO week and week start (Monday) of a date column.

    ``year`` is the calendar year and ``iso_year`` is the ISO year of ``week``; they can differ around New Year.
    """

    def __init__(self, date_column: str = "purchase_date"):
        super().__init__()
        self._set(inputCol=date_column)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        date_column = self.getInputCol()
        date_parts = calendar_parts(date_column)
        return dataset.withColumns(
            {
                "dayofweek": date_parts["dayofweek"],
                "month": date_parts["month"],
                "year": year(date_column),
                "week": date_parts["week"],
                "iso_year": date_parts["year"],
                "week_start": week_start(date_column),
            }
        )

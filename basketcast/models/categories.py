"""Imputation and one-hot indexing of categorical features. Strings match exactly, and only null counts as missing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    map_from_entries,
    octet_length,
    struct,
    when,
)

from basketcast.operators.joins import lookup_join
from basketcast.operators.ordering import with_exclusive_cumsum
from basketcast.runtime import collection_literal, materialise
from basketcast.sources import files

CATEGORY_IMPUTE_STRATEGIES = ("most_frequent", "constant")
MISSING_CATEGORY = "missing_value"

# A vocabulary within both limits is inlined as a map literal; a larger one is joined as a lookup table.
INLINE_VALUES = 500
MAX_INLINE_BYTES = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """The fill value, one-hot width and category-to-index mapping of each feature.

    ``slots`` holds ``feature``, ``value`` and ``slot`` (the index), as a list of records if small, else a DataFrame.
    """

    fills: dict[str, str]
    widths: dict[str, int]
    slots: list[files.Record] | DataFrame

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``slot_<feature>`` columns with the one-hot index, or null for a category unseen in training."""
        imputed_cols = {
            name: coalesce(name, lit(fill_value))
            for name, fill_value in self.fills.items()
        }
        if isinstance(self.slots, DataFrame):
            for name, value in imputed_cols.items():
                lookup = self.slots.where(col("feature") == name).toDF(
                    "_feature", "_value", f"slot_{name}"
                )
                df = lookup_join(
                    df.withColumn("_value", value), lookup.drop("_feature"), ["_value"]
                ).drop("_value")
            return df
        encoded_cols = {}
        for name, value in imputed_cols.items():
            lookup = [record for record in self.slots if record["feature"] == name]
            slot_map = map_from_entries(
                collection_literal(lookup, "array<struct<value string, slot int>>")
            )
            encoded_cols[f"slot_{name}"] = slot_map[value]
        return df.withColumns(encoded_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        is_dataframe = isinstance(self.slots, DataFrame)
        if is_dataframe:
            self.slots.write.parquet(f"{path}/slots")
        record = {
            "fills": self.fills,
            "widths": self.widths,
            "slots": None if is_dataframe else self.slots,
        }
        files.write_record(spark, f"{path}/vocabulary.json", record)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        record = files.read_record(spark, f"{path}/vocabulary.json")
        slots = (
            spark.read.parquet(f"{path}/slots")
            if record["slots"] is None
            else record["slots"]
        )
        return cls(record["fills"], record["widths"], slots)


class CategoryCounts:
    """Category frequencies in the training data, used to derive fill values and vocabularies."""

    def __init__(self, values_df: DataFrame, features: Sequence[str]):
        """``values_df`` has the columns ``feature``, ``value`` and an integer ``weight``."""
        self.features = list(features)
        self._counts = materialise(_sum_weights(values_df))
        most_frequent = F.min(
            when(isnotnull("value"), struct(-col("weight"), "value"))
        )["value"]
        totals_df = self._counts.groupBy("feature").agg(
            most_frequent.alias("commonest"),
            F.sum("weight").alias("n_rows"),
            count("*").alias("n_values"),
            F.sum(coalesce(octet_length("value"), lit(0))).alias("n_bytes"),
        )
        self._totals = totals_df.collect()

    def fills(self, strategy: str = "most_frequent") -> dict[str, str]:
        """Return each feature's fill value: the mode (the smallest value on ties) or a constant."""
        if strategy not in CATEGORY_IMPUTE_STRATEGIES:
            raise ValueError(f"unknown fill {strategy!r}")
        modes = {
            row.feature: row.commonest
            for row in self._totals
            if row.commonest is not None
        }
        return dict.fromkeys(self.features, MISSING_CATEGORY) | (
            modes if strategy == "most_frequent" else {}
        )

    def vocabulary(
        self, strategy: str = "most_frequent", min_frequency: float = 0.0
    ) -> Vocabulary:
        """Index categories in code point order. Those below the ``min_frequency`` row fraction share the last index."""
        fill_values = self.fills(strategy)
        feature = col("feature")
        n_values = sum(row.n_values for row in self._totals)
        min_counts = {
            row.feature: math.ceil(row.n_rows * Fraction(str(min_frequency)))
            for row in self._totals
        }
        imputed_df = self._counts.withColumn(
            "value",
            coalesce(
                "value", collection_literal(fill_values, "map<string, string>")[feature]
            ),
        )
        is_rare = (
            col("weight")
            < collection_literal(min_counts, "map<string, bigint>")[feature]
        )
        # Rare categories sort last and add 0 to the cumulative sum, so they share the index after the frequent ones.
        slots_df = with_exclusive_cumsum(
            _sum_weights(imputed_df).withColumn("rare", is_rare),
            "slot",
            (~col("rare")).cast("int"),
            group_by=["feature"],
            order_by=["rare", "value"],
            n_rows=n_values,
        ).select("feature", "value", col("slot").cast("int"))

        widths = dict.fromkeys(self.features, 0)
        if (
            n_values <= INLINE_VALUES
            and sum(row.n_bytes for row in self._totals) <= MAX_INLINE_BYTES
        ):
            records = sorted(
                (row.asDict() for row in slots_df.collect()),
                key=lambda record: record["slot"],
            )
            return Vocabulary(
                fill_values,
                widths | {record["feature"]: record["slot"] + 1 for record in records},
                records,
            )
        slots_df = materialise(slots_df)
        return Vocabulary(
            fill_values,
            widths | dict(slots_df.groupBy("feature").agg(F.max("slot") + 1).collect()),
            slots_df,
        )


def _sum_weights(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy("feature", "value").agg(F.sum("weight").alias("weight"))

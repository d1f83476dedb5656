"""Customer and product dimension tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from basketcast.functions.text import product_name
from basketcast.operators.joins import KeySet, lookup_join
from basketcast.runtime import repartition_for_fan_out, compute_task_count


@dataclass(frozen=True)
class Dimensions:
    """The customer and product dimension tables, each with one row per id."""

    customers: DataFrame
    products: DataFrame

    def enrich(self, df: DataFrame) -> DataFrame:
        """Left join both dimensions. Rows with a null or unmatched id are kept, with null attributes."""
        enriched = lookup_join(
            lookup_join(df, self.customers, ["customer_id"]),
            self.products,
            ["product_id"],
        )
        return enriched.select(
            *df.columns, *(name for name in enriched.columns if name not in df.columns)
        )

    def all_pairs(self) -> DataFrame:
        """Return the cross join of customers and products, with the attributes of both."""
        product_keys = KeySet(self.products.select("product_id"))
        n_tasks = compute_task_count(
            self.customers.sparkSession, self.customers.count() * product_keys.size
        )
        customers = repartition_for_fan_out(self.customers, ["customer_id"], n_tasks)
        return product_keys.spread(customers, self.products, n_tasks)

    def describe(self, df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
        """Replace the grouping ``key`` of ``df`` with its attributes, unpivoted to ``attribute`` and a string ``value``.

        Null attributes and unmatched ids become empty strings; ``is_missing`` distinguishes them from real empty values.
        """
        dimension = self.customers if key == "customer_id" else self.products
        string_attributes = dimension.select(
            key, *(col(name).cast("string") for name in attributes)
        )
        unpivoted = df.join(string_attributes, key, "left").unpivot(
            df.columns, list(attributes), "attribute", "value"
        )
        return (
            unpivoted.drop(key)
            .withColumn("is_missing", isnull("value"))
            .fillna("", ["value"])
        )


def get_product_names(products: DataFrame) -> DataFrame:
    """Return ``product_id`` and ``product_name`` for every catalogue product."""
    return products.select("product_id", product_name().alias("product_name"))

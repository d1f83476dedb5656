"""Responses to logged service requests, and product recommendations, from any ``PurchaseModel``.

Each distinct customer or product is scored once, regardless of how many requests reference it.
"""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from basketcast.functions.dates import next_week_window
from basketcast.functions.text import parse_id
from basketcast.models.base import PurchaseModel
from basketcast.operators.dimensions import get_product_names
from basketcast.operators.joins import lookup_join
from basketcast.runtime import materialise
from basketcast.sources.schemas import PAIR_KEY

DEFAULT_TOP_K = 5
RESPONSE_COLUMNS = [*PAIR_KEY, "prediction", "week_start", "week_end"]


def parse_requests(request_log: DataFrame, route: str) -> DataFrame:
    """Filter the log to one route and parse each request's keys and prediction week.

    ``complete`` is true if both raw ids were provided; an id that cannot be parsed becomes null. Duplicate
    log entries are preserved.
    """
    window = next_week_window("received_at")
    return request_log.where(col("route") == route).select(
        "request_id",
        (isnotnull("customer_id") & isnotnull("product_id")).alias("complete"),
        *(parse_id(key).alias(key) for key in PAIR_KEY),
        coalesce("top_k", lit(DEFAULT_TOP_K)).alias("top_k"),
        *(bound.alias(name) for name, bound in window.items()),
    )


def parse_pair_requests(request_log: DataFrame) -> DataFrame:
    """Parse and deduplicate single-pair requests, and add the HTTP response ``status``."""
    status = when(col("complete"), HTTPStatus.OK.value).otherwise(
        HTTPStatus.UNPROCESSABLE_ENTITY.value
    )
    return (
        parse_requests(request_log, "predict_single")
        .drop("top_k")
        .distinct()
        .withColumn("status", status)
    )


def predict_pair_requests(model: PurchaseModel, request_log: DataFrame) -> DataFrame:
    """Return the prediction for each complete single-pair request."""
    return model.score(parse_pair_requests(request_log).where("complete")).select(
        "request_id", *RESPONSE_COLUMNS
    )


def build_pair_responses(model: PurchaseModel, request_log: DataFrame) -> DataFrame:
    """Return every single-pair request with its status. Response columns are null for rejected requests."""
    response_cols = [
        when(col("complete"), col(name)).alias(name) for name in RESPONSE_COLUMNS
    ]
    return model.score(parse_pair_requests(request_log)).select(
        "request_id", "status", *response_cols
    )


def predict_buyers(
    model: PurchaseModel, requests: DataFrame, customers: DataFrame
) -> DataFrame:
    """For each distinct row of ``requests``, return the ``customers`` predicted to buy its ``product_id``."""
    buyers = model.likely_partners(
        requests.dropna(subset="product_id").distinct(), customers.select("customer_id")
    )
    return buyers.select(*requests.columns, "customer_id")


def with_buyer_counts(responses: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add ``n_buyers`` and ``n_other_buyers``. Aggregating before the join avoids a request-by-buyer fan-out."""
    product_keys = [name for name in buyers.columns if name != "customer_id"]
    counts = buyers.groupBy(*product_keys).agg(count("*").alias("n_buyers"))
    flagged = lookup_join(
        materialise(responses), buyers.withColumn("is_buyer", lit(1)), buyers.columns
    )
    joined = lookup_join(flagged, counts, product_keys).fillna(
        0, ["n_buyers", "is_buyer"]
    )
    return joined.select(
        *responses.columns,
        "n_buyers",
        (col("n_buyers") - col("is_buyer")).alias("n_other_buyers"),
    )


def get_other_buyers(
    buyers: DataFrame, customer_id: int | None, product_id: int
) -> DataFrame:
    """Filter the output of ``predict_buyers`` to one product, excluding the requesting customer."""
    return buyers.where(
        (col("product_id") == product_id) & ~col("customer_id").eqNullSafe(customer_id)
    )


def recommend(
    model: PurchaseModel,
    request_log: DataFrame,
    products: DataFrame,
    order: str = "catalog",
) -> DataFrame:
    """For each recommendation request, return the first ``top_k`` catalogue products predicted for its customer."""
    requests = parse_requests(request_log, "recommend_products").select(
        "request_id", "customer_id", "top_k", "week_start"
    )
    requests = requests.where(isnotnull("customer_id") & (col("top_k") > 0)).distinct()
    join_keys = ["customer_id", *model.date_keys]
    candidates = model.likely_partners(
        requests.select(*join_keys).distinct(), products.select("product_id")
    )
    ranked = candidates.select(*join_keys, "product_id", _rank(join_keys, order))
    top_products = lookup_join(requests, ranked, join_keys, "inner").where(
        col("rank") <= col("top_k")
    )
    enriched = lookup_join(
        top_products, get_product_names(products), ["product_id"], "inner"
    )
    return enriched.select(
        "request_id", "rank", *PAIR_KEY, "product_name", "week_start"
    )


def top_recommendations(
    scored: DataFrame, products: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each customer's most probable catalogue products with names. Each task applies top-k before the shuffle."""
    candidates = lookup_join(
        scored.select(*PAIR_KEY, "probability"),
        products.select("product_id"),
        ["product_id"],
        "left_semi",
    )
    top_products = candidates.select("*", _rank(["customer_id"], "probability")).where(
        col("rank") <= top_k
    )
    enriched = lookup_join(
        top_products, get_product_names(products), ["product_id"], "inner"
    )
    return enriched.select(
        "customer_id", "rank", "product_id", "product_name", "probability"
    )


def _rank(partition_cols: list[str], order: str) -> Column:
    """Rank products within each window partition. A partition is at most catalogue-sized, so it fits in one task."""
    sort_keys = {
        "catalog": ["product_id"],
        "probability": [desc("probability"), "product_id"],
    }[order]
    return (
        row_number()
        .over(Window.partitionBy(*partition_cols).orderBy(*sort_keys))
        .alias("rank")
    )

"""Jobs that use the saved model to process the request log of the prediction and recommendation services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from basketcast.functions import weekbits
from basketcast.functions.dates import week_number
from basketcast.functions.values import safe_divide, total
from basketcast.models import serving
from basketcast.operators.calendars import build_purchase_bitmaps
from basketcast.plans.scoring import get_or_train_model
from basketcast.runtime import materialise, resolve_output_dir
from basketcast.sources.inputs import DataFolder
from basketcast.sources.schemas import PAIR_KEY, PANEL_KEY
from basketcast.sources.tables import write_table


def predict_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict next week's purchase for each requested customer-product pair. Requests missing an ID get status 422."""
    data = DataFolder(spark, data_dir)
    return serving.build_pair_responses(
        get_or_train_model(data, model_dir), data.requests
    )


def buyers_for_product(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the known customers predicted to buy each requested product in the week after the request."""
    data = DataFolder(spark, data_dir)
    requests_df = serving.parse_requests(data.requests, "buyers_for_product").select(
        "product_id", "week_start", "week_end"
    )
    return serving.predict_buyers(
        get_or_train_model(data, model_dir), requests_df, data.customers
    )


def other_buyers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each single-pair prediction with the number of other customers predicted to buy the product.

    The buyers are written to ``product_buyers`` once per product; see ``serving.get_other_buyers``.
    """
    data = DataFolder(spark, data_dir)
    model = get_or_train_model(data, model_dir)
    requests_df = serving.parse_requests(data.requests, "predict_single").where(
        "complete"
    )
    buyers_df = serving.predict_buyers(
        model, requests_df.select("product_id", *model.date_keys), data.customers
    )
    buyers_df = write_table(
        buyers_df, f"{resolve_output_dir(spark, out_dir)}/product_buyers"
    )
    return serving.with_buyer_counts(
        serving.predict_pair_requests(model, data.requests), buyers_df
    ).drop("week_start", "week_end")


def recommend_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    order: str = "catalog",
) -> DataFrame:
    """Return the top products for each request's customer, ranked by ``catalog`` order or ``probability``."""
    data = DataFolder(spark, data_dir)
    return serving.recommend(
        get_or_train_model(data, model_dir), data.requests, data.products, order
    )


def current_week_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast week's start (Monday) and end (Sunday) for each ``current_week`` request."""
    requests_df = serving.parse_requests(
        DataFolder(spark, data_dir).requests, "current_week"
    )
    return requests_df.select("request_id", "week_start", "week_end").distinct()


def request_conversion(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the share of pair requests with a purchase in their forecast week, by week and prediction."""
    data = DataFolder(spark, data_dir)
    predictions_df = serving.predict_pair_requests(
        get_or_train_model(data, model_dir), data.requests
    )
    request_counts_df = materialise(
        predictions_df.groupBy(*PANEL_KEY, "prediction").agg(count("*").alias("n"))
    )
    # Most of the history predates the first request, so filter it out before the shuffle.
    first_week = request_counts_df.agg(F.min("week_start").cast("string")).first()[0]
    recent_df = data.transactions.where(
        col("purchase_date") >= lit(first_week).cast("timestamp_ntz")
    )
    week = week_number("week_start")
    joined_df = request_counts_df.withColumn("block", weekbits.block_index(week)).join(
        build_purchase_bitmaps(recent_df), [*PAIR_KEY, "block"], "left"
    )
    conversions_df = joined_df.groupBy("week_start", "prediction").agg(
        F.sum("n").alias("n_requests"),
        total(col("n") * weekbits.get_week_bit("bought", week)).alias("n_bought"),
    )
    return conversions_df.withColumn(
        "bought_rate", safe_divide("n_bought", "n_requests")
    )

"""Jobs that train, promote and serve the production decision tree.

The tree is fitted on all training rows unless capped by ``max_train_rows``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from basketcast.functions.dates import week_start_date, week_start
from basketcast.models.classifier import LearnedModel
from basketcast.models.production import ProductionFit
from basketcast.models.serving import DEFAULT_TOP_K, top_recommendations
from basketcast.models.store import ModelStore, ModelVersion, RunLog
from basketcast.operators import metrics
from basketcast.operators.drift import positive_quantity
from basketcast.operators.sales import last_sale_day
from basketcast.plans.experiments import store_validation
from basketcast.plans.scoring import FORECASTS, publish_offers
from basketcast.runtime import run_concurrently, materialise, resolve_output_dir
from basketcast.sources.inputs import DataFolder
from basketcast.sources.pair_files import write_pair_file
from basketcast.sources.schemas import PAIR_KEY


def train_production_tree(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    calendar: bool = False,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Train on history and all batches, log and promote the model, and write next week's forecast to ``forecasts``.

    Returns the scored validation set. ``calendar`` enables calendar features.
    """
    data = DataFolder(spark, data_dir)
    data.core_tables()
    fit = ProductionFit.of(
        data.transactions, data.dimensions, calendar, max_train_rows=max_train_rows
    )
    scored_df = validate_and_promote(
        fit, data, ModelStore(spark, resolve_output_dir(spark, model_dir))
    )
    forecasts_dir = f"{resolve_output_dir(spark, out_dir)}/{FORECASTS}"
    write_pair_file(
        fit.model.forecast(fit.panel), forecasts_dir, data.latest_batch_no or 0
    )
    return scored_df


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Train, save and reload the tree, then score the latest batch with both the original and the reloaded model."""
    data = DataFolder(spark, data_dir)
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    fit = ProductionFit.of(
        data.transactions, data.dimensions, max_train_rows=max_train_rows
    )
    reloaded_model = store.load(_stage_and_promote(fit, data, store), data)

    keys = [*PAIR_KEY, "purchase_date"]
    # Materialise the input because joining a large customer dimension rescans it for each model.
    batch_df = materialise(data.latest_batch.select(*keys).dropna().distinct())
    batch_df = batch_df.withColumn("week_start", week_start("purchase_date"))
    for column_name, model in (
        ("probability_before", fit.model),
        ("probability_after", reloaded_model),
    ):
        batch_df = (
            model.score(batch_df)
            .withColumnRenamed("probability", column_name)
            .drop("prediction")
        )
    return batch_df.drop("week_start").withColumn(
        "identical", col("probability_before") == col("probability_after")
    )


def learned_priority_list(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    length: int = DEFAULT_TOP_K,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Rank the full catalogue for every customer with the saved tree, so cold-start customers also get offers.

    Trains the tree first if ``model_dir`` has no promoted version. Writes the result to ``learned_priority_lists``.
    """
    data = DataFolder(spark, data_dir)
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    model_version = store.latest(LearnedModel.kind)
    if model_version is None:
        fit = ProductionFit.of(
            data.transactions, data.dimensions, max_train_rows=max_train_rows
        )
        model_version = _stage_and_promote(fit, data, store)
    model = LearnedModel.load(store.path_of(model_version.folder), data.dimensions)
    candidates = data.dimensions.all_pairs().withColumn(
        "week_start", week_start_date(model.next_week)
    )
    scored_df = model.classifier.score(candidates, PAIR_KEY)
    table_path = f"{resolve_output_dir(spark, out_dir)}/learned_priority_lists"
    return publish_offers(
        top_recommendations(scored_df, data.products, length),
        model.next_week,
        table_path,
    )


def validate_and_promote(
    fit: ProductionFit, data: DataFolder, store: ModelStore, decision: str | None = None
) -> DataFrame:
    """Stage a model fitted on all transactions, then validate and log it before promoting it.

    Returns the scored validation set, which is also saved with its report in the model's directory.
    """
    model_version, last_day = _stage_model(fit, data, store)
    scored_df, counts = store_validation(
        fit.validation(), f"{store.path_of(model_version.folder)}/validation"
    )
    if last_day is not None:
        f1_score = counts.select(metrics.weighted_f1()).first()[0]
        RunLog(store).log(last_day, model_version, f1_score, fit.tree.parameters())
    store.promote(replace(model_version, decision=decision))
    return scored_df


def _stage_and_promote(
    fit: ProductionFit, data: DataFolder, store: ModelStore
) -> ModelVersion:
    return store.promote(_stage_model(fit, data, store)[0])


def _stage_model(
    fit: ProductionFit, data: DataFolder, store: ModelStore
) -> tuple[ModelVersion, int | None]:
    """Stage the model and return its version and the day of the last sale.

    Saving the model leaves most cores idle, so the transactions are aggregated concurrently.
    """
    stats_df = data.transactions.agg(avg(positive_quantity()), last_sale_day())
    tasks = lambda: store.stage(fit.model), stats_df.first, lambda: data.latest_batch_no
    model_version, (baseline, last_day), batch_no = run_concurrently(
        data.spark, lambda task: task(), tasks
    )
    return replace(model_version, baseline_mean=baseline, batch_no=batch_no), last_day

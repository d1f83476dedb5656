"""Feature engineering jobs. All statistics are computed on the experiment panel's training split.

Attributes do not vary by week, so single-step jobs return one row per customer-product pair in the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from basketcast.functions import weekbits
from basketcast.models.categories import CATEGORY_IMPUTE_STRATEGIES
from basketcast.models.numeric import NUMERIC_IMPUTE_STRATEGIES, approximate_quantiles
from basketcast.models.preparation import TrainingProfile
from basketcast.models.training import (
    ClassBalance,
    build_encoded_rows,
    build_labelled_grid,
)
from basketcast.operators.panels import Panel
from basketcast.runtime import resolve_output_dir, create_small_df, union_all
from basketcast.sources.inputs import DataFolder
from basketcast.sources.schemas import (
    NUMERIC_ATTRIBUTES,
    PAIR_KEY,
    PANEL_KEY,
    TEXT_ATTRIBUTES,
)
from basketcast.sources.tables import write_table


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric attributes, once with the training median and once with the training mean."""
    pairs, profile = _build_pairs_and_profile(DataFolder(spark, data_dir))
    variants = []
    for strategy in NUMERIC_IMPUTE_STRATEGIES:
        imputers = profile.scalings(strategy, scaler=None)
        imputed_cols = [
            imputers[name].apply(name).alias(name) for name in NUMERIC_ATTRIBUTES
        ]
        variants.append(
            struct(lit(strategy).alias("strategy"), *PAIR_KEY, *imputed_cols)
        )
    return pairs.select(inline(array(*variants)))


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical attributes, once with the training mode and once with a constant."""
    pairs, profile = _build_pairs_and_profile(DataFolder(spark, data_dir))
    variants = []
    for strategy in CATEGORY_IMPUTE_STRATEGIES:
        fill_values = profile.categories.fills(strategy)
        imputed_cols = [
            coalesce(name, lit(fill_values[name])).alias(name)
            for name in TEXT_ATTRIBUTES
        ]
        variants.append(
            struct(lit(strategy).alias("strategy"), *PAIR_KEY, *imputed_cols)
        )
    return pairs.select(inline(array(*variants)))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise numeric attributes using the training mean and standard deviation."""
    return _scale_numeric_attributes(DataFolder(spark, data_dir), "standard")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric attributes so the training range maps to [0, 1]. Later values may fall outside this range."""
    return _scale_numeric_attributes(DataFolder(spark, data_dir), "minmax")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric attributes using the training median and interquartile range to limit the effect of outliers."""
    return _scale_numeric_attributes(DataFolder(spark, data_dir), "robust")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each categorical attribute, or null for values not seen in training."""
    return one_hot_infrequent(spark, data_dir, min_frequency=0.0)


def one_hot_infrequent(
    spark: SparkSession, data_dir: str, min_frequency: float = 0.05
) -> DataFrame:
    """Return one-hot indices, grouping categories that are infrequent in training into the last index."""
    pairs, profile = _build_pairs_and_profile(DataFolder(spark, data_dir))
    vocabulary = profile.categories.vocabulary(min_frequency=min_frequency)
    index_structs = [
        struct(
            lit(name).alias("feature"),
            col(f"slot_{name}").alias("slot"),
            lit(width).alias("width"),
        )
        for name, width in vocabulary.widths.items()
    ]
    return vocabulary.encode(pairs).select(*PAIR_KEY, inline(array(*index_structs)))


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the experiment panel's feature vectors to the ``feature_matrix`` table, readable with ``read_vectors``.

    The fitted preprocessor is saved in the table's ``_preparation`` directory for use on new data. In the result,
    ``z_`` columns hold each vector's scaled numeric features and ``hot_`` columns hold its one-hot indices.
    """
    data = DataFolder(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    panel = Panel.active(data.purchases, data.products)
    preprocessor = (
        TrainingProfile.of_panel(panel.split("train"), data.dimensions).gathered().fit()
    )
    encoded_df = build_encoded_rows(
        preprocessor, build_labelled_grid(panel, data.dimensions)
    )
    encoded_df = encoded_df.withColumn("split", panel.time_split.label("week_start"))
    table_path = f"{out_dir}/feature_matrix"
    preprocessor.write_vectors(encoded_df, [*PANEL_KEY, "split", "target"], table_path)
    preprocessor.save(spark, f"{table_path}/_preparation")
    return preprocessor.read_codes(spark, table_path).withColumn(
        "width", lit(preprocessor.width)
    )


def class_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write training rows weighted for class imbalance to ``weighted_rows`` and return the per-class weights."""
    data = DataFolder(spark, data_dir)
    train = Panel.active(data.purchases, data.products).split("train")
    balance = ClassBalance.of(train)
    weights = {
        f"{scheme}_weight": balance.weight(scheme) for scheme in ("balanced", "boost")
    }
    write_table(
        train.rows().withColumns(weights),
        f"{resolve_output_dir(spark, out_dir)}/weighted_rows",
    )
    class_counts = [
        {"target": label, "n_rows": n}
        for label, n in enumerate((balance.n_negative, balance.n_positive))
        if n
    ]
    return create_small_df(
        spark, class_counts, "target int, n_rows bigint"
    ).withColumns(weights)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate training quartiles of the numeric attributes in a single pass without sorting."""
    data = DataFolder(spark, data_dir)
    train = Panel.active(data.purchases, data.products, lazy_labels=True).split("train")
    customer_weeks = weekbits.explode_weeks(
        train.spans.join(data.customers, "customer_id"), "weeks"
    )
    estimates = []
    for df, row_weight in (
        (customer_weeks, train.products.size),
        (data.products, train.n_customer_weeks),
    ):
        numeric_cols = [name for name in NUMERIC_ATTRIBUTES if name in df.columns]
        estimates.append(
            approximate_quantiles(df.select(*numeric_cols), copies=row_weight)
        )
    return union_all(estimates)


def _build_pairs_and_profile(data: DataFolder) -> tuple[DataFrame, TrainingProfile]:
    panel = Panel.active(data.purchases, data.products, lazy_labels=True)
    return panel.pairs(data.dimensions), TrainingProfile.of_panel(
        panel.split("train"), data.dimensions, exclude=PAIR_KEY
    )


def _scale_numeric_attributes(data: DataFolder, scaler: str) -> DataFrame:
    pairs, profile = _build_pairs_and_profile(data)
    fitted_scalers = profile.scalings("median", scaler)
    return pairs.select(
        *PAIR_KEY,
        *(fitted_scalers[name].apply(name).alias(name) for name in NUMERIC_ATTRIBUTES),
    )

"""Feature preprocessing for panel rows: calendar features, numeric imputation and scaling, and one-hot encoding."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from basketcast.functions.dates import calendar_parts
from basketcast.functions.values import bigint_literal, finite_or_null
from basketcast.models.categories import CategoryCounts, Vocabulary
from basketcast.models.numeric import NumericSummary, Scaling, summarise_numbers
from basketcast.operators.dimensions import Dimensions
from basketcast.operators.panels import Panel
from basketcast.operators.profiling import infer_column_roles
from basketcast.runtime import run_concurrently, union_all
from basketcast.sources import files
from basketcast.sources.schemas import PAIR_KEY

CALENDAR_FEATURES = ("year", "week", "month", "dayofweek")

# The label, the quantity that would leak it, and bookkeeping columns.
NON_FEATURE_COLUMNS = ("target", "items", "split", "weight")

_BLOCK_BOUNDS_KEY = "one_hot_blocks"


@dataclass(frozen=True)
class PreprocessingConfig:
    numeric_fill: str = "median"
    category_fill: str = "most_frequent"
    scaler: str = "standard"
    min_frequency: float = 0.0


class FeaturePreprocessor(Transformer):
    """A fitted preprocessor. ``transform`` adds the ``features`` vector and the encoded columns it is built from."""

    def __init__(
        self,
        scalings: dict[str, Scaling],
        vocabulary: Vocabulary,
        date_column: str = "week_start",
    ):
        super().__init__()
        self.scalings = scalings
        self.vocabulary = vocabulary
        self.date_column = date_column

    @property
    def blocks(self) -> dict[str, range]:
        """The index range of each feature in the feature vector."""
        widths = dict.fromkeys(self.scalings, 1) | self.vocabulary.widths
        return {
            name: range(end - widths[name], end)
            for name, end in zip(widths, accumulate(widths.values()))
        }

    @property
    def width(self) -> int:
        return len(self.scalings) + sum(self.vocabulary.widths.values())

    @property
    def code_columns(self) -> dict[str, str]:
        """The name of the column that ``encode`` adds for each feature."""
        return {
            name: f"z_{name}" if name in self.scalings else f"hot_{name}"
            for name in self.blocks
        }

    @property
    def uses_calendar(self) -> bool:
        return any(name in self.scalings for name in CALENDAR_FEATURES)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``z_<feature>`` (scaled numeric value) and ``hot_<feature>`` (one-hot index in the feature vector)."""
        return self.encode_calendar(self.encode_attributes(df))

    def encode_attributes(self, df: DataFrame) -> DataFrame:
        """Encode the non-calendar features. Does not require the date column."""
        blocks = self.blocks
        attribute_scalings = {
            name: scaling
            for name, scaling in self.scalings.items()
            if name not in CALENDAR_FEATURES
        }
        return self.vocabulary.encode(df).select(
            *df.columns,
            *(
                scaling.apply(name).alias(f"z_{name}")
                for name, scaling in attribute_scalings.items()
            ),
            *(
                (col(f"slot_{name}") + blocks[name].start).alias(f"hot_{name}")
                for name in self.vocabulary.widths
            ),
        )

    def encode_calendar(self, df: DataFrame) -> DataFrame:
        """Encode the calendar features. Requires only the date column."""
        date_parts = {
            name: part
            for name, part in calendar_parts(self.date_column).items()
            if name in self.scalings
        }
        return df.select(
            "*",
            *(
                self.scalings[name].apply(part).alias(f"z_{name}")
                for name, part in date_parts.items()
            ),
        )

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to encoded rows."""
        return _assemble_features(
            encoded_df, [f"z_{name}" for name in self.scalings], self._one_hot_blocks
        )

    def write_vectors(
        self, encoded_df: DataFrame, keep_cols: Sequence[str], path: str
    ) -> DataFrame:
        """Write ``keep_cols`` and the feature vectors to Parquet, and return the written table.

        Each vector is stored as a struct of numeric values and one-hot indices, with the one-hot block bounds in
        the schema metadata. Parquet writes and reads scalar fields several times faster than arrays.
        """
        bounds = {
            name: [block.start, block.stop]
            for name, block in self._one_hot_blocks.items()
        }
        features_struct = struct(*self.code_columns.values()).alias(
            "features", metadata={_BLOCK_BOUNDS_KEY: bounds}
        )
        encoded_df.select(*keep_cols, features_struct).write.mode("overwrite").parquet(
            path
        )
        return read_vectors(encoded_df.sparkSession, path)

    def read_codes(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a table written by ``write_vectors``, flattening ``features`` into the encoded columns."""
        return spark.read.parquet(path).select("*", "features.*").drop("features")

    @property
    def _one_hot_blocks(self) -> dict[str, range]:
        return {
            f"hot_{name}": block
            for name, block in self.blocks.items()
            if block and name not in self.scalings
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.assemble(self.encode(dataset))

    def save(self, spark: SparkSession, path: str) -> None:
        scalings = {name: asdict(scaling) for name, scaling in self.scalings.items()}
        self.vocabulary.save(spark, path)
        files.write_record(
            spark,
            f"{path}/features.json",
            {"date_column": self.date_column, "scalings": scalings},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeaturePreprocessor:
        record = files.read_record(spark, f"{path}/features.json")
        scalings = {
            name: Scaling(**scaling) for name, scaling in record["scalings"].items()
        }
        return cls(scalings, Vocabulary.load(spark, path), record["date_column"])


class TrainingProfile:
    """Training set statistics, computed once and reused to fit any number of preprocessors.

    Features are selected by column type, so a new dimension attribute becomes a feature unless excluded.
    """

    def __init__(
        self,
        feature_dfs: Sequence[DataFrame],
        exclude: Collection[str] = (),
        date_column: str = "week_start",
    ):
        """Each of ``feature_dfs`` has a feature subset and a ``weight``: the count of training rows with those values."""
        self._parts = feature_dfs
        self._date_column = date_column
        roles = {
            name: role
            for df in feature_dfs
            for name, role in infer_column_roles(df).items()
        }
        ordered_cols = dict.fromkeys([*PAIR_KEY, *CALENDAR_FEATURES, *roles])
        feature_cols = [
            name
            for name in ordered_cols
            if name in roles and name not in (*NON_FEATURE_COLUMNS, *exclude)
        ]
        self.numeric_features = [
            name for name in feature_cols if roles[name] == "numeric"
        ]
        self.categorical_features = [
            name for name in feature_cols if roles[name] == "categorical"
        ]

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        exclude: Collection[str] = (),
        date_column: str = "week_start",
    ) -> TrainingProfile:
        """Build a profile from any DataFrame of training rows."""
        date_parts = calendar_parts(date_column) if date_column in df.columns else {}
        return cls(
            [df.withColumns(date_parts | {"weight": bigint_literal(1)})],
            exclude,
            date_column,
        )

    @classmethod
    def of_panel(
        cls, panel: Panel, dimensions: Dimensions, exclude: Collection[str] = ()
    ) -> TrainingProfile:
        """Build the same profile as ``of_rows`` without materialising the panel's rows."""
        customers_df, products_df, weeks_df = panel.factors(dimensions)
        return cls(
            [
                customers_df,
                products_df,
                weeks_df.withColumns(calendar_parts("week_start")),
            ],
            exclude,
        )

    @cached_property
    def numbers(self) -> dict[str, NumericSummary]:
        summaries = summarise_numbers(
            self._values(self.numeric_features, finite_or_null, "double")
        )
        return {
            name: summaries.get(name, NumericSummary())
            for name in self.numeric_features
        }

    @cached_property
    def categories(self) -> CategoryCounts:
        return CategoryCounts(
            self._values(self.categorical_features, col, "string"),
            self.categorical_features,
        )

    def gathered(self) -> TrainingProfile:
        """Compute numeric and categorical statistics eagerly and concurrently, rather than on first access."""
        run_concurrently(
            self._parts[0].sparkSession,
            lambda name: getattr(self, name),
            ("numbers", "categories"),
        )
        return self

    def scalings(self, strategy: str, scaler: str | None) -> dict[str, Scaling]:
        return {
            name: summary.scaling(strategy, scaler)
            for name, summary in self.numbers.items()
        }

    def fit(
        self, config: PreprocessingConfig = PreprocessingConfig()
    ) -> FeaturePreprocessor:
        vocabulary = self.categories.vocabulary(
            config.category_fill, config.min_frequency
        )
        return FeaturePreprocessor(
            self.scalings(config.numeric_fill, config.scaler),
            vocabulary,
            self._date_column,
        )

    def _values(
        self,
        features: Sequence[str],
        to_column: Callable[[str], Column],
        value_type: str,
    ) -> DataFrame:
        """Unpivot the features to long format: ``feature``, ``value`` and ``weight``."""

        def build_entries(df: DataFrame) -> Column:
            entries = [
                struct(lit(name), to_column(name).alias("value"))
                for name in features
                if name in df.columns
            ]
            return array(*entries).cast(
                f"array<struct<feature string, value {value_type}>>"
            )

        return union_all(
            df.select(inline(build_entries(df)), "weight") for df in self._parts
        )


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read a table in ``FeaturePreprocessor.write_vectors`` or native MLlib format, with ``features`` as vectors."""
    stored_df = spark.read.parquet(path)
    other_fields = stored_df.drop("features").schema
    features_field = stored_df.schema["features"]
    if (bounds := features_field.metadata.get(_BLOCK_BOUNDS_KEY)) is None:
        return spark.read.schema(
            StructType([*other_fields, StructField("features", VectorUDT())])
        ).parquet(path)
    encoded_cols = features_field.dataType.names
    blocks = {name: range(*bounds[name]) for name in encoded_cols if name in bounds}
    numeric_cols = [name for name in encoded_cols if name.startswith("z_")]
    return _assemble_features(
        stored_df.select(*other_fields.names, "features.*"), numeric_cols, blocks
    ).drop(*encoded_cols)


def _assemble_features(
    encoded_df: DataFrame, numeric_cols: list[str], blocks: dict[str, range]
) -> DataFrame:
    """Assemble the numeric columns and one-hot blocks into the ``features`` vector.

    Unseen categories get an extra index, which the encoder drops. Declaring sizes in metadata avoids a scan on fit.
    """
    slot_cols = [f"_slot_{name}" for name in blocks]
    vector_cols = [f"_vector_{name}" for name in blocks]
    if blocks:
        indices = [
            coalesce(col(name) - block.start, lit(len(block))).alias(
                slot_col,
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(block) + 1}},
            )
            for slot_col, (name, block) in zip(slot_cols, blocks.items())
        ]
        encoded_df = encoded_df.select("*", *indices)
        encoded_df = (
            OneHotEncoder(inputCols=slot_cols, outputCols=vector_cols, dropLast=True)
            .fit(encoded_df)
            .transform(encoded_df)
        )
    assembler = VectorAssembler(
        inputCols=numeric_cols + vector_cols, outputCol="features"
    )
    return assembler.transform(encoded_df).drop(*slot_cols, *vector_cols)

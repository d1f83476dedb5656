"""Training sets of encoded panel rows, and class weights that correct for class imbalance."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, posexplode, when

from basketcast.functions.dates import week_number
from basketcast.models.blocks import BlockTable, pack_blocks, pack_grid_blocks
from basketcast.models.preparation import CALENDAR_FEATURES, FeaturePreprocessor
from basketcast.operators.dimensions import Dimensions
from basketcast.operators.panels import GRID_COLUMNS, Panel, explode_grid
from basketcast.operators.sampling import draw_exactly
from basketcast.runtime import DEFAULT_SEED, materialise, scratch_folder
from basketcast.sources.schemas import PANEL_KEY

ENCODED_ROWS_PER_TASK = 500_000

# Tells MLlib the number of classes, which it would otherwise infer with an extra pass over the data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ClassBalance:
    """Training row counts per class. Purchases are rare, so an unweighted model would never predict one."""

    n_negative: int
    n_positive: int

    @classmethod
    def of(cls, panel: Panel) -> ClassBalance:
        n_positive = panel.count_positives()
        return cls(panel.n_rows - n_positive, n_positive)

    @property
    def n_rows(self) -> int:
        return self.n_negative + self.n_positive

    @property
    def n_classes(self) -> int:
        return bool(self.n_negative) + bool(self.n_positive)

    def weight(self, scheme: str) -> Column:
        """Return a column with each row's class weight, based on its ``target``."""
        negative_weight, positive_weight = self.weights(scheme)
        return when(col("target") == 1, positive_weight).otherwise(negative_weight)

    def weights(self, scheme: str) -> tuple[float, float]:
        """Return the class weights for target 0 and target 1.

        ``balanced`` gives every class the same total weight and preserves the overall total; ``boost`` upweights
        only the positives to match the total of the negatives; ``none`` gives every row weight 1.
        """
        n_negative = max(self.n_negative, 1)
        n_positive = max(self.n_positive, 1)
        per_class = self.n_rows / max(self.n_classes, 1)
        return {
            "balanced": (per_class / n_negative, per_class / n_positive),
            "boost": (1.0, self.n_negative / n_positive),
            "none": (1.0, 1.0),
        }[scheme]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training rows with their ``target`` and ``n``, the number of panel rows that each represents.

    Attributes:
        balance: the panel row count per class.
        n_rows: the row count of ``rows``; for a pooled set, an upper bound of at most twice the actual count.
        source: the panel and dimensions that ``rows`` was built from, if it has one row per panel row.
        of_customer: the customer dimension columns.
        blocks: the packed rows, once persisted.
        grid: the labelled grid that ``rows`` is exploded from, if there is a ``source``.
    """

    preparation: FeaturePreprocessor
    rows: DataFrame
    balance: ClassBalance
    n_rows: int
    source: tuple[Panel, Dimensions] | None = None
    of_customer: tuple[str, ...] = ()
    blocks: BlockTable | None = None
    grid: DataFrame | None = None

    @classmethod
    def of_panel(
        cls,
        preprocessor: FeaturePreprocessor,
        panel: Panel,
        dimensions: Dimensions,
        balance: ClassBalance,
        grid: DataFrame | None = None,
    ) -> TrainingSet:
        """Build a training set from all panel rows. Pass ``grid`` to reuse the output of ``build_labelled_grid``."""
        grid = build_labelled_grid(panel, dimensions) if grid is None else grid
        rows = build_encoded_rows(preprocessor, grid).withColumn("n", lit(1))
        customer_cols = tuple(dimensions.customers.columns)
        return cls(
            preprocessor,
            rows,
            balance,
            balance.n_rows,
            (panel, dimensions),
            customer_cols,
            grid=grid,
        )

    def at_most(self, max_rows: int | None, seed: int = DEFAULT_SEED) -> TrainingSet:
        """Downsample reproducibly to exactly ``max_rows`` panel rows and recompute the balance. None keeps all rows."""
        if max_rows is None or max_rows >= self.n_rows:
            return self
        sample = materialise(draw_exactly(self.rows, PANEL_KEY, max_rows, seed))
        balance = ClassBalance(
            *sample.agg(*(count_if(col("target") == label) for label in (0, 1))).first()
        )
        return TrainingSet(
            self.preparation,
            sample,
            balance,
            balance.n_rows,
            of_customer=self.of_customer,
        )

    def pooled(self) -> TrainingSet:
        """Aggregate each pair's weeks into one row per class. Only the calendar features are lost."""
        if not self.source:
            return self
        (panel, dimensions), codes = self.source, self.preparation.code_columns
        pairs = self.preparation.encode_attributes(panel.pair_totals(dimensions))
        feature_cols = [
            lit(0.0).alias(code) if name in CALENDAR_FEATURES else code
            for name, code in codes.items()
        ]
        n_by_target = array(col("n_weeks") - col("n_positive"), "n_positive")
        rows = pairs.select(
            *feature_cols, posexplode(n_by_target).alias("target", "n")
        ).where("n > 0")
        n_rows = panel.n_pairs + min(panel.positives().count(), panel.n_pairs)
        return TrainingSet(
            self.preparation, rows, self.balance, n_rows, of_customer=self.of_customer
        )

    @contextmanager
    def stored(self) -> Iterator[TrainingSet]:
        """Yield the set with ``blocks`` persisted for the context, as they are reused within and across fits."""
        if self.blocks is not None:
            yield self
            return
        codes = self.preparation.code_columns
        feature_groups = {}
        for feature, name in enumerate(codes):
            feature_groups.setdefault(
                (name in CALENDAR_FEATURES, name in self.of_customer), []
            ).append(feature)
        pack_args = list(codes.values()), list(feature_groups.values()), self.n_rows
        if self.grid is None:
            blocks_context = pack_blocks(self.rows, *pack_args)
        else:
            blocks_context = pack_grid_blocks(
                encode_grid(self.preparation, self.grid), *pack_args, self._calendar()
            )
        with blocks_context as blocks:
            yield replace(self, blocks=blocks)

    @contextmanager
    def weighted(self, scheme: str) -> Iterator[DataFrame]:
        """Yield ``features``, ``label`` and ``weight`` for MLlib estimators, persisted until the context exits."""
        with scratch_folder(self.rows.sparkSession) as folder:
            yield self.preparation.write_vectors(
                self.rows, ["target", "n"], folder
            ).select(
                "features",
                col("target")
                .cast("double")
                .alias("label", metadata=_BINARY_LABEL_METADATA),
                (col("n") * self.balance.weight(scheme)).alias("weight"),
            )

    def _calendar(self) -> dict[int, list[float]]:
        """The codes of the calendar features for each week number of the source."""
        codes = [
            code
            for name, code in self.preparation.code_columns.items()
            if name in CALENDAR_FEATURES
        ]
        weeks = self.preparation.encode_calendar(self.source[0].weeks())
        return {
            week: values
            for week, *values in weeks.select(
                week_number("week_start"), *codes
            ).collect()
        }


def build_labelled_grid(panel: Panel, dimensions: Dimensions) -> DataFrame:
    """Build a panel's grid with dimension attributes, in partitions sized for the exploded, encoded rows."""
    return panel.grid(dimensions, ENCODED_ROWS_PER_TASK)


def encode_grid(preprocessor: FeaturePreprocessor, grid: DataFrame) -> DataFrame:
    """Replace a labelled grid's attributes with encoded features, so encoding runs per pair rather than per week."""
    return preprocessor.encode_attributes(grid).drop(
        *(name for name in grid.columns if name not in GRID_COLUMNS)
    )


def build_encoded_rows(preprocessor: FeaturePreprocessor, grid: DataFrame) -> DataFrame:
    """Explode a labelled grid into rows of keys, target and encoded features."""
    return preprocessor.encode_calendar(explode_grid(encode_grid(preprocessor, grid)))

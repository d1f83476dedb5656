"""The production decision tree, fitted on the training weeks of the dense panel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketcast.models.classifier import Classifier, LearnedModel
from basketcast.models.learners import FullTree
from basketcast.models.preparation import CALENDAR_FEATURES, TrainingProfile
from basketcast.models.training import (
    ClassBalance,
    TrainingSet,
    encode_grid,
    build_encoded_rows,
    build_labelled_grid,
)
from basketcast.operators.calendars import PurchaseCalendar
from basketcast.operators.dimensions import Dimensions
from basketcast.operators.panels import GRID_COLUMNS, Panel, explode_grid
from basketcast.sources.schemas import LABELLED_COLUMNS


@dataclass(frozen=True)
class ProductionFit:
    """A fitted decision tree with its hyperparameters and source panel."""

    model: LearnedModel
    tree: FullTree
    panel: Panel

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        dimensions: Dimensions,
        use_calendar: bool = False,
        tree: FullTree = FullTree(),
        max_train_rows: int | None = None,
    ) -> ProductionFit:
        """Fit on IDs and dimension attributes, plus calendar features if ``use_calendar`` is set.

        Calendar features are off by default: a tree cannot extrapolate beyond the nearest training week,
        and without them each pair's weekly rows can be aggregated. The tree is trained on at most
        ``max_train_rows`` rows (all rows by default).
        """
        purchase_calendar = PurchaseCalendar.of(lines)
        panel = Panel.dense(purchase_calendar)
        train_panel = panel.split("train")
        n_positive = purchase_calendar.extent.n_positive(
            panel.time_split.weeks("train")
        )
        balance = ClassBalance(train_panel.n_rows - n_positive, n_positive)
        profile = TrainingProfile.of_panel(
            train_panel, dimensions, exclude=() if use_calendar else CALENDAR_FEATURES
        )
        training_set = TrainingSet.of_panel(
            profile.gathered().fit(), train_panel, dimensions, balance
        ).at_most(max_train_rows)
        classifier = Classifier.fit(
            tree, training_set if use_calendar else training_set.pooled()
        )
        return cls(
            LearnedModel(classifier, dimensions, purchase_calendar.extent.next_week),
            tree,
            panel,
        )

    def validation(self) -> DataFrame:
        """Score the validation split. Without calendar features, pairs are scored before being exploded by week."""
        classifier = self.model.classifier
        validation_panel = self.panel.split("valid")
        dimensions = self.model.dimensions
        if self.model.date_keys:
            encoded_df = build_encoded_rows(
                classifier.preparation,
                build_labelled_grid(validation_panel, dimensions),
            )
            return classifier.score_encoded(encoded_df, LABELLED_COLUMNS)
        grid_df = validation_panel.grid(dimensions)
        return explode_grid(
            classifier.score_encoded(
                encode_grid(classifier.preparation, grid_df), GRID_COLUMNS
            )
        )

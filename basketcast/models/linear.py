"""Logistic regression using Newton's method, which needs about ten passes over the data where L-BFGS needs hundreds."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, exp, get, lit

from basketcast.models.blocks import Block, FeatureGroup, sum_over_blocks
from basketcast.models.preparation import FeaturePreprocessor
from basketcast.models.training import TrainingSet
from basketcast.runtime import collection_literal
from basketcast.sources import files

MODEL_FILE = "linear.json"

# Maximum feature vector size for Newton's method, since the Hessian grows quadratically with it.
MAX_NEWTON_FEATURES = 256


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one coefficient per feature vector index."""

    coefficients: list[float]
    intercept: float

    def probability(self, preprocessor: FeaturePreprocessor) -> Column:
        """Return the purchase probability for rows encoded by ``preprocessor``."""
        logit = lit(self.intercept)
        coef_array = collection_literal(self.coefficients, "array<double>")
        for index, (name, encoded_col) in enumerate(preprocessor.code_columns.items()):
            if name in preprocessor.scalings:
                logit += col(encoded_col) * self.coefficients[index]
            else:
                logit += coalesce(get(coef_array, col(encoded_col)), lit(0.0))
        return 1 / (1 + exp(-logit))

    def save(self, path: str) -> None:
        files.write_record(SparkSession.active(), f"{path}/{MODEL_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**files.read_record(spark, f"{path}/{MODEL_FILE}"))


def minimise_loss(
    training_set: TrainingSet, l2_penalty: float, max_iterations: int, tolerance: float
) -> LinearModel:
    """Fit on a stored training set using Newton's method, halving any step that increases the loss.

    Converges when the loss stops changing or its predicted relative decrease is at most ``tolerance``.
    """
    preprocessor = training_set.preparation
    derivative_args = (
        list(preprocessor.blocks.values()),
        len(preprocessor.scalings),
        training_set.balance.weights("balanced"),
    )
    ridge = np.append(np.full(preprocessor.width, l2_penalty), 0.0)
    params = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_loss = np.inf
    for _ in range(max_iterations):
        candidate = params + step
        sums = sum_over_blocks(
            training_set.blocks, partial(_derivatives, *derivative_args, candidate)
        )
        loss = sums[-1, -1] + ridge @ candidate**2 / 2
        if loss > best_loss:
            step /= 2
            continue
        gradient = sums[-1, :-1] + ridge * candidate
        has_stalled = loss == best_loss
        params, best_loss = candidate, loss
        step = -np.linalg.lstsq(sums[:-1, :-1] + np.diag(ridge), gradient)[0]
        if has_stalled or -gradient @ step <= tolerance * loss:
            params = params + step
            break
    return LinearModel(params[:-1].tolist(), float(params[-1]))


def _derivatives(
    positions: list[range],
    n_numbers: int,
    by_class: tuple[float, float],
    point: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Return a block's Hessian at ``point``, padded with a last row that holds the gradient followed by the loss."""
    groups = [
        (*_design_matrix(group, positions, n_numbers), group.of_row.astype(np.intp))
        for group in block.sides
    ]
    groups.append(
        (
            np.array([len(point) - 1]),
            np.ones((1, 1)),
            np.zeros(len(block.target), np.intp),
        )
    )
    logits = sum(
        (design @ point[indices]).take(codes) for indices, design, codes in groups
    )
    weights = block.weights(by_class)
    probs = (1 + np.tanh(logits / 2)) / 2
    grad = weights * (probs - block.target)
    hess = weights * probs * (1 - probs)

    sums = np.zeros((len(point) + 1, len(point) + 1))
    sums[-1, -1] = weights @ (np.logaddexp(0, logits) - block.target * logits)
    for indices, design, codes in groups:
        sums[-1, indices] = np.bincount(codes, grad) @ design
        sums[np.ix_(indices, indices)] = design.T * np.bincount(codes, hess) @ design
    for (indices, design, codes), (
        other_indices,
        other_design,
        other_codes,
    ) in combinations(groups, 2):
        if (n_cells := len(design) * len(other_design)) <= 8 * len(hess):
            cross_terms = (
                design.T
                @ np.bincount(
                    codes * len(other_design) + other_codes, hess, n_cells
                ).reshape(len(design), -1)
                @ other_design
            )
        else:
            cross_terms = np.array(
                [
                    np.bincount(other_codes, hess * column.take(codes)) @ other_design
                    for column in design.T
                ]
            )
        sums[np.ix_(indices, other_indices)], sums[np.ix_(other_indices, indices)] = (
            cross_terms,
            cross_terms.T,
        )
    return sums


def _design_matrix(
    group: FeatureGroup, positions: list[range], n_numbers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature group's vector indices and its design matrix, with one row per row of ``group.values``."""
    columns = [
        (
            values[:, None]
            if feature < n_numbers
            else values[:, None] == np.array(positions[feature])
        )
        for feature, values in zip(group.features, group.values.T)
    ]
    indices = [
        position for feature in group.features for position in positions[feature]
    ]
    return np.array(indices, np.intp), np.hstack(columns, dtype=float)

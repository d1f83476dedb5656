"""Compare tree growth on consecutive runs of similar rows with growth on the same rows shuffled."""

import numpy as np

from basketcast.models import splitting
from basketcast.models.splitting import Bins, ClassificationCriterion, Frontier


def test_aggregating_weeks_per_pair_builds_same_tree_with_less_work(monkeypatch):
    rng = np.random.default_rng(0)
    bins = Bins([np.arange(19.0)] * 7, [range(7, 26)])
    rows = np.zeros(
        4000, [("node", "i4"), ("n", "i4"), ("target", "u1"), ("codes", "u1", (8,))]
    )
    rows["codes"] = rng.integers(20, size=(200, 8)).repeat(20, axis=0)
    rows["codes"][:, 2] = np.tile(np.arange(20), 200)
    rows["n"], rows["target"] = (
        rng.integers(1, 4, 4000),
        rng.random(4000) < rng.random(200).repeat(20) ** 3,
    )
    input_sizes = []
    original = splitting._class_counts
    monkeypatch.setattr(
        splitting,
        "_class_counts",
        lambda *args: input_sizes.append(len(args[0])) or original(*args),
    )

    def grow_tree(rows):
        input_sizes.clear()
        root = Frontier(
            np.array([1]),
            np.bincount(rows["target"], rows["n"])[:, None],
            bins,
            ClassificationCriterion((1.0, 3.0)),
        )
        return splitting.grow_branches(root, rows).tolist(), sum(input_sizes)

    (grouped_tree, grouped_cost), (shuffled_tree, shuffled_cost) = grow_tree(
        rows
    ), grow_tree(rng.permutation(rows))
    assert len(grouped_tree) > 500 and grouped_tree == shuffled_tree
    assert grouped_cost < shuffled_cost / 2

"""Tests for local SGD: parity with minibatch SGD where expected, averaging across workers, and fast convergence."""

from __future__ import annotations
from dataclasses import replace

import numpy as np
import pytest
from slideloom.operators.splits import get_task_splits
from slideloom.operators.training_logs import EarlyStoppingRule
from slideloom.queries import models
from slideloom.sources.tables import read_tables
from slideloom.tasks import TUMOR
from tests.brute_force import networks
from tests.helpers import group_by

RNG = np.random.default_rng(0)
BAGS = {
    str(n): (
        RNG.normal(size=(60 if n < 2 else 1 + n % 9, 4)).astype("f4"),
        int(n % 4 == 0),
    )
    for n in range(24)
}


def _momentum_step(weights, velocity, slides):
    gradients = [networks.gated_gradient(weights, *BAGS[slide]) for slide in slides]
    velocity = {
        name: 0.9 * velocity[name] + np.mean([grad[name] for grad in gradients], axis=0)
        for name in weights
    }
    return {name: weights[name] - 0.1 * velocity[name] for name in weights}, velocity


def _load_training_inputs(spark, data_dir, task=TUMOR):
    features, slides, split_files = read_tables(
        spark, data_dir, "patch_features", "slides", "split_files"
    )
    return features, slides, get_task_splits(split_files, task)


def test_class_balanced_sampling_on_generated_bags(spark, large_generated_dir):
    predictions = models.train_on_balanced_draws(spark, large_generated_dir)
    folds = group_by(predictions.collect(), lambda row: row.fold)
    aucs = []
    assert sorted(folds) == list(range(10))
    for rows in folds.values():
        splits = group_by(rows, lambda row: row.split)
        n_draws = 20 * len(splits["train"])
        draws_by_class = np.bincount(
            [row.y for row in splits["train"]], [row.n_draws for row in splits["train"]]
        )
        assert sum(row.n_draws for row in rows) == draws_by_class.sum() == n_draws
        assert draws_by_class == pytest.approx([n_draws / 3] * 3, abs=3 * n_draws**0.5)
        assert all(
            sum(row[5:8]) == pytest.approx(1) and row.y_hat == np.argmax(row[5:8])
            for row in rows
        )
        aucs.append(
            networks.macro_auc(
                [row[5:8] for row in splits["test"]], [row.y for row in splits["test"]]
            )
        )
    assert np.mean(aucs) >= 0.8

"""Tests that published bags are stored in size-bounded parts and that prediction and training do not shuffle feature vectors."""

from __future__ import annotations

import numpy as np
import pytest
from slideloom.operators.drift import compute_feature_drift
from slideloom.queries import models
from slideloom.runtime import create_local_df
from slideloom.sources.tables import read_table
from tests.brute_force import networks
from tests.helpers import assert_rows_equal, count_shuffles, table_rows

# Partially aggregated parts are shuffled in an aggregation buffer (buf).
VECTOR_COLUMNS_PATTERN = r"features|patches|vectors|part#\d+, buf"


def test_predict_published_slides(spark, data_dir):
    published_ids = {
        slide.slide_id
        for slide in table_rows(data_dir, "slides")
        if slide.source is not None
    }
    expected = []
    for slide in published_ids & networks.bags(data_dir).keys():
        bag = networks.bags(data_dir)[slide].features
        logits = [
            networks.attention_forward(
                networks.weights(data_dir, "tumor_gated", fold), bag
            ).logits
            for fold in range(10)
        ]
        fold_probs = networks.softmax(np.array(logits))[:, 1]
        expected.append((slide, len(bag), fold_probs.mean(), np.ptp(fold_probs)))
    assert_rows_equal(models.predict_published_slides(spark, data_dir), expected)


def _make_feature_batch(store, patch_ids):
    """Merge a synthetic feature batch into the store. Patch 7 has too many features."""
    rows = [(n, f"s{n % 20}", 0, 0, [float(n)] * (1 + (n == 7))) for n in patch_ids]
    sources = [(f"s{n}", ("north", "a/b")[n % 2]) for n in range(20)]
    batch_df = create_local_df(
        store.spark,
        rows,
        "patch_id bigint, slide_id string, x int, y int, features array<float>",
    )
    store.merge(
        batch_df,
        create_local_df(store.spark, sources, "slide_id string, source string"),
        1,
        part_size=8,
    )


def test_feature_drift_weights_slides_equally_regardless_of_bag_size(spark):
    rows = [("north", "giant", [0.0, 0.1])] * 500 + [("north", "a", [2.0, 0.1])]
    rows += [
        ("ridge", "b", [3.0, 0.1]),
        ("ridge", "b", [5.0, 0.1]),
        ("ridge", "c", [6.0, 0.1]),
    ]
    drift_df = compute_feature_drift(
        create_local_df(
            spark, rows, "source string, slide_id string, features array<float>"
        )
    )
    expected = [("north", 0, 2, 1, 1, -2 / 5**0.5), ("ridge", 0, 2, 5, 1, 2 / 5**0.5)]
    assert count_shuffles(drift_df, "features") == 0
    assert_rows_equal(
        drift_df,
        expected + [(source, 1, 2, 0.1, 0, None) for source in ("north", "ridge")],
        tolerance=1e-7,
    )

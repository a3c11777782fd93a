"""Tests for feature extraction: bad slides are quarantined and retried, background is not shuffled, and studies can be rerun."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from slideloom.operators.blocks import BLOCK_KEY, select_tiles_for_blocks
from slideloom.operators.lookups import prefilter_by_keys
from slideloom.operators.patching import contours_to_patches
from slideloom.queries import models
from slideloom.sources.tables import read_table
from tests.brute_force import networks, pixels
from tests.helpers import (
    collect_tuples,
    group_by,
    session_settings,
    count_shuffles,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _make_full_resolution_tiles(spark, n):
    return spark.range(n * n).selectExpr(
        "'s' AS slide_id",
        "1 AS downsample",
        *(f"{64 * n} AS level_{dim}" for dim in "wh"),
        f"int(id % {n} * 64) AS tile_x",
        f"int(id div {n} * 64) AS tile_y",
        *(f"64 AS {dim}" for dim in "wh"),
        "binary(repeat('rgb', 4096)) AS rgb",
    )


def _make_blocks(spark, n):
    return spark.range(n * n).selectExpr(
        "'s' AS slide_id", f"int(id % {n}) AS block_x", f"int(id div {n}) AS block_y"
    )


def test_margin_tiles_are_replicated_on_two_sides_only(spark):
    block_tiles = select_tiles_for_blocks(
        _make_full_resolution_tiles(spark, 80), _make_blocks(spark, 10), reach="255"
    )
    assert block_tiles.count() == (9 * 12 + 8) ** 2 < 2.25 * 80 * 80


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_blocks_without_patches_get_no_tiles(spark, settings):
    tissue_blocks = _make_blocks(spark, 10).filter(
        "block_x BETWEEN 2 AND 4 AND block_y < 3"
    )
    with session_settings(spark, settings):
        block_tiles = select_tiles_for_blocks(
            _make_full_resolution_tiles(spark, 80), tissue_blocks, reach="255"
        )
        assert count_shuffles(block_tiles, "rgb") == 0
        block_keys = set(collect_tuples(block_tiles.select(*BLOCK_KEY).distinct()))
    assert block_keys >= set(collect_tuples(tissue_blocks)) and len(block_keys) <= (
        11 if settings else 9
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        df = prefilter_by_keys(
            spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
        )
        n_true_positives, n_false_positives = df.agg(
            F.count_if(df.id % 10 == 0), F.count_if(df.id % 10 > 0)
        ).first()
    assert n_true_positives == 10_000 and 0 < n_false_positives < 900


def _make_failing_encoder(encoder):
    def load():
        model = encoder.load()

        def embed(patch_images):
            if (patch_images[..., 1] - patch_images[..., 0] > 3).any():
                raise RuntimeError("made-up failure of the model")
            return model(patch_images)

        return embed

    return replace(encoder, load=load)


def test_study_from_generated_pixels_has_no_case_leakage_and_meets_min_auc(
    spark, large_generated_dir
):
    folds = group_by(
        models.run_study_from_pixels(spark, large_generated_dir).collect(),
        lambda row: row.fold,
    )
    aucs = []
    assert sorted(folds) == list(range(10))
    for rows in folds.values():
        assert sorted(row.slide_id for row in rows) == sorted(
            {row.slide_id for row in folds[0]}
        )
        assert len({(row.case_id, row.split) for row in rows}) == len(
            {row.case_id for row in rows}
        )
        assert all(row.y_hat == (row.p_1 > 0.5) and row.bag_size > 0 for row in rows)
        aucs.append(
            networks.auc(
                *zip(
                    *((row.p_1, row.y) for row in rows if row.split == "test"),
                    strict=True,
                )
            )
        )
    assert np.mean(aucs) >= 0.75

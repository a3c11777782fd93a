"""Compare distributed inference and evaluation with a reference forward pass over each full bag."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from slideloom.queries import metrics, models, streams
from tests.brute_force import networks, work_list
from tests.brute_force.networks import (
    CLASSES,
    attention_forward,
    bags,
    softmax,
    weights,
)
from tests.helpers import assert_rows_equal, group_by_slide, group_by, table_rows


def _forward_all_bags(data_dir, model, fold=0):
    return {
        slide: attention_forward(weights(data_dir, model, fold), bag.features)
        for slide, bag in bags(data_dir).items()
    }


def test_publish_feature_bags(spark, data_dir):
    sources = {slide.slide_id: slide.source for slide in table_rows(data_dir, "slides")}
    expected = []
    for slide, patches in group_by_slide(
        table_rows(data_dir, "patch_features")
    ).items():
        n_stored = (
            sum(map(networks.is_usable, patches))
            if sources.get(slide) is not None
            else 0
        )
        expected.append((slide, sources.get(slide), n_stored, len(patches) - n_stored))
    assert_rows_equal(models.publish_feature_bags(spark, data_dir), expected)


def test_score_patch_attention(spark, data_dir):
    expected = []
    for slide, output in _forward_all_bags(data_dir, "tumor_gated").items():
        scores = output.attention[:, 0]
        rows = zip(bags(data_dir)[slide].patches, scores, softmax(scores), strict=True)
        expected += [
            (patch.patch_id, slide, patch.x, patch.y, score, weight)
            for patch, score, weight in rows
        ]
    assert_rows_equal(models.score_patch_attention(spark, data_dir), expected)


def test_embed_slides(spark, data_dir):
    outputs = _forward_all_bags(data_dir, "tumor_plain").items()
    expected = [
        (slide, dim, len(output.h), mean)
        for slide, output in outputs
        for dim, mean in enumerate(output.pooled[0])
    ]
    assert_rows_equal(models.embed_slides(spark, data_dir), expected)


def test_predict_slides(spark, data_dir):
    expected = [
        (
            model,
            fold,
            slide,
            class_no,
            logit,
            softmax(output.logits)[class_no],
            class_no == output.logits.argmax(),
        )
        for model in ("tumor_gated", "subtype_multi")
        for fold in range(10)
        for slide, output in _forward_all_bags(data_dir, model, fold).items()
        for class_no, logit in enumerate(output.logits)
    ]
    assert_rows_equal(models.predict_slides(spark, data_dir), expected)


def test_predict_max_instance(spark, data_dir):
    expected = [
        (
            model,
            slide,
            bags(data_dir)[slide].patches[output.best].patch_id,
            output.logits.argmax(),
        )
        + (*softmax(output.logits), None)[:3]
        for model in ("tumor_max", "subtype_max")
        for slide, output in _forward_all_bags(data_dir, model).items()
    ]
    assert_rows_equal(models.predict_max_instance(spark, data_dir), expected)


def test_stream_slide_predictions(spark, data_dir):
    p_1 = {
        slide: softmax(output.logits)[1]
        for slide, output in _forward_all_bags(data_dir, "tumor_gated").items()
    }
    expected = [
        (slide, len(bag.patches), p_1[slide], int(p_1[slide] > 0.5))
        for slide, bag in bags(data_dir).items()
    ]
    assert_rows_equal(streams.stream_slide_predictions(spark, data_dir), expected)


def _get_subtype_outputs(data_dir):
    classes = networks.classes(data_dir, "subtype")
    outputs = _forward_all_bags(data_dir, "subtype_multi")
    return [
        (slide, outputs[slide], y) for slide, y in classes.items() if slide in outputs
    ]


def test_select_instances(spark, data_dir):
    expected = [
        (
            slide,
            branch,
            target,
            rank,
            bags(data_dir)[slide].patches[idx].patch_id,
            output.attention[idx, branch],
        )
        for slide, output, y in _get_subtype_outputs(data_dir)
        for branch, target, rank, idx in networks.select_pseudo_labels(
            output.attention, y, range(3)
        )
    ]
    assert_rows_equal(models.select_instances(spark, data_dir), expected)


def test_instance_clustering_loss(spark, data_dir):
    w = weights(data_dir, "subtype_multi")
    expected = []
    for slide, output, y in _get_subtype_outputs(data_dir):
        instances = networks.select_pseudo_labels(output.attention, y, range(3))
        counts = Counter(
            (target, networks.layer(w, f"inst{c}", output.h[idx]).argmax())
            for c, target, _, idx in instances
        )
        losses = (
            networks.instance_loss(w, output, y, range(3), margin) for margin in (0, 1)
        )
        expected.append(
            (
                slide,
                *losses,
                counts[1, 0] + counts[1, 1],
                counts[1, 1],
                counts[0, 0] + counts[0, 1],
                counts[0, 0],
            )
        )
    assert_rows_equal(models.instance_clustering_loss(spark, data_dir), expected)


def test_instance_class_accuracy(spark, data_dir):
    w = weights(data_dir, "subtype_multi")
    results = [
        (
            branch,
            target,
            networks.layer(w, f"inst{branch}", output.h[idx]).argmax() == target,
        )
        for _, output, y in _get_subtype_outputs(data_dir)
        for branch, target, _, idx in networks.select_pseudo_labels(
            output.attention, y, range(3)
        )
    ]
    correct_flags = {
        key: [result[2] for result in group]
        for key, group in group_by(results, lambda r: r[:2]).items()
    }
    expected = [
        (*key, len(flags), sum(flags), np.mean(flags))
        for key, flags in correct_flags.items()
    ]
    assert_rows_equal(models.instance_class_accuracy(spark, data_dir), expected)


def test_infer_listed_slides(spark, data_dir):
    class_names = CLASSES["subtype"]
    entries = work_list.get_latest_entries(data_dir)
    expected = []
    label_to_name = {
        None: "Unspecified",
        "0": class_names[0],
        "1": class_names[1],
        "2": class_names[2],
    }
    for slide, output in _forward_all_bags(data_dir, "subtype_multi").items():
        if slide in entries and entries[slide].process in (1, None):
            probs, label = softmax(output.logits), entries[slide].label
            ranked = [
                value
                for c in np.argsort(-probs, kind="stable")
                for value in (class_names[c], probs[c])
            ]
            expected.append(
                (slide, label_to_name.get(label, label), len(output.h), *ranked)
            )
    assert_rows_equal(models.infer_listed_slides(spark, data_dir), expected)


def test_evaluate_checkpoints(spark, data_dir):
    expected = []
    for fold in range(10):
        members, outputs = networks.get_fold_members(
            data_dir, "tumor", fold
        ), _forward_all_bags(data_dir, "tumor_gated", fold)
        if test_labels := {
            slide: y for slide, (split, y) in members.items() if split == "test"
        }:
            p_1, y = np.array(
                [softmax(outputs[slide].logits)[1] for slide in test_labels]
            ), np.array(list(test_labels.values()))
            expected.append(
                (
                    fold,
                    len(y),
                    networks.auc(p_1, y) if len(set(y)) > 1 else -1,
                    np.mean((p_1 > 0.5) == y),
                )
            )
    assert_rows_equal(models.evaluate_checkpoints(spark, data_dir), expected)


def test_evaluate_cohorts(spark, data_dir):
    classes = networks.classes(data_dir, "subtype")
    expected = []
    valid_slides = [
        s
        for s in table_rows(data_dir, "slides")
        if s.slide_id in classes.keys() & bags(data_dir).keys()
    ]
    for fold in range(10):
        outputs = _forward_all_bags(data_dir, "subtype_multi", fold)
        for source, cohort in group_by(
            (s for s in valid_slides if s.source is not None), lambda s: s.source
        ).items():
            probs = np.array([softmax(outputs[s.slide_id].logits) for s in cohort])
            y = np.array([classes[s.slide_id] for s in cohort])
            micro_auc = (
                networks.auc(probs.ravel(), np.eye(3)[y].ravel())
                if len(set(y)) > 1
                else -1
            )
            accuracy = np.mean(probs.argmax(axis=1) == y)
            expected.append(
                (
                    fold,
                    source,
                    len(y),
                    accuracy,
                    networks.macro_auc(probs, y),
                    micro_auc,
                )
            )
    assert_rows_equal(models.evaluate_cohorts(spark, data_dir), expected)


def test_approximate_auc(spark, data_dir):
    def is_valid_final_output(row):
        is_complete = row.y is not None and row.logits and row.probs
        return (
            row.epoch is None
            and is_complete
            and np.isfinite(row.logits + row.probs).all()
        )

    expected = {}
    for key, rows in group_by(
        filter(is_valid_final_output, table_rows(data_dir, "bag_outputs")),
        lambda r: (r.run, r.split),
    ).items():
        for class_no, scores in enumerate(np.transpose([row.probs for row in rows])):
            is_positive = np.array([row.y == class_no for row in rows])
            auc = networks.auc(scores, is_positive)
            expected[*key, class_no] = (
                is_positive.sum(),
                (~is_positive).sum(),
                pytest.approx(auc, abs=0.005),
            )
    assert {
        row[:3]: row[3:] for row in metrics.approximate_auc(spark, data_dir).collect()
    } == expected

"""Reference network implementations that apply the formulas directly to one whole bag.

Complex weights are supported so that exact gradients can be computed by complex-step differentiation.
"""

from __future__ import annotations

from functools import cache
from types import SimpleNamespace

import numpy as np

from tests.helpers import group_by_slide, table_rows

CLASSES = {
    "tumor": ["normal_tissue", "tumor_tissue"],
    "subtype": ["subtype_1", "subtype_2", "subtype_3"],
}


def classes(data_dir: str, task: str) -> dict[str, int]:
    labels = {
        s.slide_id: s.label if task == "tumor" else s.subtype
        for s in table_rows(data_dir, "slides")
    }
    return {
        slide: CLASSES[task].index(label)
        for slide, label in labels.items()
        if label in CLASSES[task]
    }


def is_usable(patch) -> bool:
    return len(patch.features or ()) == 32 and bool(np.isfinite(patch.features).all())


@cache
def bags(data_dir: str) -> dict[str, SimpleNamespace]:
    valid_patches = sorted(
        filter(is_usable, table_rows(data_dir, "patch_features")),
        key=lambda patch: patch.patch_id,
    )
    return {
        slide: SimpleNamespace(
            patches=patches, features=np.array([patch.features for patch in patches])
        )
        for slide, patches in group_by_slide(valid_patches).items()
    }


def get_fold_members(data_dir: str, task: str, fold: int) -> dict[str, tuple[str, int]]:
    """Return the split and class of each slide in the fold that has both a class and a bag."""
    slide_classes = classes(data_dir, task)
    rows = [
        row
        for row in table_rows(data_dir, "split_files")
        if (row.task, row.fold) == (task, fold)
    ]
    splits = {
        getattr(row, split): split for split in ("train", "val", "test") for row in rows
    }
    return {
        slide: (splits[slide], y)
        for slide, y in slide_classes.items()
        if slide in splits and slide in bags(data_dir)
    }


@cache
def weights(data_dir: str, model: str, fold: int = 0) -> dict[str, np.ndarray]:
    rows = [
        row
        for row in table_rows(data_dir, "checkpoints")
        if (row.model, row.fold) == (model, fold)
    ]
    return {
        row.tensor.replace(".module", ""): np.reshape(row.weights, row.shape)
        for row in rows
    }


def layer(params: dict, name: str, inputs: np.ndarray) -> np.ndarray:
    return (
        np.einsum("...i,oi->...o", inputs, params[f"{name}.weight"])
        + params[f"{name}.bias"]
    )


def softmax(values: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_values = np.exp(values - values.real.max(axis=axis, keepdims=True))
    return exp_values / exp_values.sum(axis=axis, keepdims=True)


def attention_forward(
    params: dict, features: np.ndarray, dropout=(1, 1)
) -> SimpleNamespace:
    pre_activation = layer(params, "fc", features)
    h = np.where(pre_activation.real > 0, pre_activation, 0) * dropout[0]
    if "att_a.weight" not in params:
        probs = softmax(layer(params, "cls", h)).real
        top_index = np.argmax(probs[:, 1] if probs.shape[1] == 2 else probs.max(axis=1))
        return SimpleNamespace(
            best=top_index, logits=layer(params, "cls", h[top_index])
        )
    gate = (
        1 / (1 + np.exp(-layer(params, "att_b", h))) if "att_b.weight" in params else 1
    )
    attention = layer(
        params, "att_c", np.tanh(layer(params, "att_a", h)) * gate * dropout[1]
    )
    pooled = softmax(attention, axis=0).T @ h
    logits = layer(params, "cls", pooled)
    bag_logits = logits.diagonal() if len(pooled) > 1 else logits[0]
    return SimpleNamespace(h=h, attention=attention, pooled=pooled, logits=bag_logits)


def loss(logits: np.ndarray, y: int, margin: float = 0) -> float:
    margin_logits = logits + margin * (np.arange(len(logits)) != y)
    return (
        np.log(np.exp(margin_logits - margin_logits.real.max()).sum())
        + margin_logits.real.max()
        - logits[y]
    )


def select_pseudo_labels(
    attention: np.ndarray, y: int, branches, k: int = 8
) -> list[tuple[int, int, int, int]]:
    """Return (branch, target, pick_no, row) for every pseudo-labelled patch."""
    pseudo_labels = []
    for branch in branches:
        scores = attention[:, min(branch, attention.shape[1] - 1)].real
        orderings = [(1, -scores), (0, scores)] if branch == y else [(0, -scores)]
        for target, sort_keys in orderings:
            pseudo_labels += [
                (branch, target, rank, row)
                for rank, row in enumerate(np.argsort(sort_keys, kind="stable")[:k])
            ]
    return pseudo_labels


def instance_loss(
    params: dict, activations, y: int, branches, margin: float, k: int = 8
) -> float:
    def branch_loss(branch):
        pseudo_labels = select_pseudo_labels(activations.attention, y, [branch], k)
        return np.mean(
            [
                loss(layer(params, f"inst{branch}", activations.h[row]), target, margin)
                for _, target, _, row in pseudo_labels
            ]
        )

    return np.mean([branch_loss(branch) for branch in branches])


def numerical_gradient(loss_fn, params: dict) -> dict[str, np.ndarray]:
    grads = {name: np.zeros(tensor.shape) for name, tensor in params.items()}
    for name, tensor in params.items():
        for index in np.ndindex(tensor.shape):
            perturbed = tensor.astype(complex)
            perturbed[index] += 1e-30j
            grads[name][index] = np.imag(loss_fn(params | {name: perturbed})) / 1e-30
    return grads


def encode(data_dir: str, patches: list[np.ndarray]) -> np.ndarray:
    block_size = len(patches[0]) // 4
    downsampled = np.reshape(patches, (-1, 4, block_size, 4, block_size, 3)).mean(
        axis=(2, 4)
    )
    normalised = (downsampled / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]
    return np.maximum(
        layer(weights(data_dir, "encoder"), "embed", normalised.reshape(-1, 48)), 0
    )


def auc(scores, is_positive) -> float | None:
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, bool)
    pairwise_signs = np.sign(scores[is_positive][:, None] - scores[~is_positive])
    return (pairwise_signs.mean() + 1) / 2 if pairwise_signs.size else None


def macro_auc(probs, y) -> float:
    present_classes = sorted(set(y))
    return (
        np.mean([auc(np.array(probs)[:, c], np.equal(y, c)) for c in present_classes])
        if len(present_classes) > 1
        else -1
    )


def percentile(
    score: float, reference_scores: np.ndarray, tolerance: float = 0
) -> float:
    n_below = (reference_scores < score - tolerance).sum()
    n_equal = (abs(reference_scores - score) <= tolerance).sum()
    return (
        100 * (n_below + ((n_equal + 1) / 2 if n_equal else 0)) / len(reference_scores)
    )


@cache
def ranked_scores(data_dir: str, grid: str) -> dict[str, list[SimpleNamespace]]:
    """Return each slide's finite stored scores for `grid`, with their percentile ranks."""
    rows = table_rows(data_dir, "patch_scores")
    rows_by_slide = group_by_slide(
        row
        for row in rows
        if row.grid == grid and row.score is not None and np.isfinite(row.score)
    )
    scores = {
        slide: np.array([row.score for row in slide_rows])
        for slide, slide_rows in rows_by_slide.items()
    }
    return {
        slide: [
            SimpleNamespace(
                **vars(row), percentile=percentile(row.score, scores[slide])
            )
            for row in slide_rows
        ]
        for slide, slide_rows in rows_by_slide.items()
    }


def gated_gradient(params: dict, features: np.ndarray, y: int) -> dict[str, np.ndarray]:
    """Compute the gradient of one bag's cross-entropy loss by backpropagation through single-branch gated attention."""
    activations = attention_forward(params, features)
    grads = {}

    def linear_backward(name, inputs, d_out):
        grads[f"{name}.weight"], grads[f"{name}.bias"] = d_out.T @ inputs, d_out.sum(
            axis=0
        )
        return d_out @ params[f"{name}.weight"]

    a = np.tanh(layer(params, "att_a", activations.h))
    b = 1 / (1 + np.exp(-layer(params, "att_b", activations.h)))
    attention_weights = softmax(activations.attention, axis=0)
    d_pooled = linear_backward(
        "cls", activations.pooled, (softmax(activations.logits) - np.eye(2)[y])[None]
    )
    d_gate = linear_backward(
        "att_c",
        a * b,
        attention_weights * ((activations.h - activations.pooled) @ d_pooled.T),
    )
    d_h = attention_weights * d_pooled + linear_backward(
        "att_a", activations.h, d_gate * b * (1 - a**2)
    )
    linear_backward(
        "fc",
        features,
        (d_h + linear_backward("att_b", activations.h, d_gate * a * b * (1 - b)))
        * (activations.h > 0),
    )
    return grads

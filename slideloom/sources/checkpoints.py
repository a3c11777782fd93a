"""Load and serialise model checkpoints, stored as one row per model, fold and tensor."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slideloom.kernels.network import Architecture, Network, Tensors
from slideloom.runtime import create_local_df
from slideloom.sources.tables import SCHEMAS
from slideloom.tasks import Task

# Weights are sent to every executor, so inference and training process networks in batches of about this many weights.
MAX_WEIGHTS = 32_000_000

MODEL_ARCHITECTURES = {
    "tumor_gated": Architecture("gated", 2),
    "tumor_plain": Architecture("plain", 2),
    "tumor_max": Architecture("max", 2),
    "subtype_multi": Architecture("gated", 3, multi_branch=True),
    "subtype_max": Architecture("max", 3),
}


def _filter_checkpoints(
    checkpoints: DataFrame, model: str, folds: Sequence[int] | None
) -> DataFrame:
    rows = checkpoints.filter(F.col("model") == model).filter(
        "NOT contains(tensor, 'instance_loss_fn')"
    )
    return rows if folds is None else rows.filter(F.col("fold").isin(list(folds)))


def load_tensors(
    checkpoints: DataFrame, model: str, folds: Sequence[int]
) -> dict[int, Tensors]:
    """Load a model's tensors by fold, skipping `instance_loss_fn` entries and stripping ".module" from names."""
    table = (
        _filter_checkpoints(checkpoints, model, folds)
        .select("fold", "tensor", "shape", "weights")
        .toArrow()
    )
    tensors_by_fold: dict[int, Tensors] = {}
    for fold, name, shape, weights in zip(*table.columns, strict=True):
        values = weights.values.to_numpy().astype(np.float64)
        if values.size != np.prod(shape.as_py()):
            raise ValueError(
                f"{name} of {model}, fold {fold}, has {values.size} values for the shape {shape}"
            )
        tensors_by_fold.setdefault(fold.as_py(), {})[
            name.as_py().replace(".module", "")
        ] = values.reshape(shape.as_py())
    if not tensors_by_fold or set(folds) - set(tensors_by_fold):
        raise ValueError(
            f"{model} is saved for the folds {sorted(tensors_by_fold)} only"
        )
    return dict(sorted(tensors_by_fold.items()))


def _get_tensor_dim(tensors: Tensors, name: str, axis: int = 0) -> int:
    return tensors[name].shape[axis] if name in tensors else 0


def _infer_architecture(tensors: Tensors) -> Architecture:
    layers = {name.split(".")[0] for name in tensors}
    pooling = (
        "gated" if "att_b" in layers else "plain" if layers - {"fc", "cls"} else "max"
    )
    return Architecture(
        pooling,
        _get_tensor_dim(tensors, "cls.weight"),
        multi_branch=_get_tensor_dim(tensors, "att_c.weight") > 1,
    )


def load_networks(
    checkpoints: DataFrame, model: str, folds: Sequence[int], task: Task | None = None
) -> dict[int, Network]:
    """Load a model's networks by fold, inferring the architecture from its layers if not in `MODEL_ARCHITECTURES`.

    Raise ValueError if a tensor is missing or has the wrong shape, or if the class count does not match `task`.
    """
    networks = {}
    for fold, tensors in load_tensors(checkpoints, model, folds).items():
        architecture = MODEL_ARCHITECTURES.get(model) or _infer_architecture(tensors)
        if task and architecture.n_classes != len(task.classes):
            raise ValueError(
                f"{model} does not have the {len(task.classes)} classes of task {task.name}"
            )
        layer_dims = (
            _get_tensor_dim(tensors, "fc.weight", -1),
            _get_tensor_dim(tensors, "fc.weight"),
            _get_tensor_dim(tensors, "att_a.weight"),
        )
        expected_shapes = architecture.shapes(*layer_dims)
        if missing := sorted(set(expected_shapes) - set(tensors)):
            raise ValueError(f"{model}, fold {fold}, lacks {', '.join(missing)}")
        for name, shape in expected_shapes.items():
            if tensors[name].shape != shape:
                raise ValueError(
                    f"{name} of {model}, fold {fold}, has the shape {tensors[name].shape}, not {shape}"
                )
        networks[fold] = Network(
            architecture, {name: tensors[name] for name in expected_shapes}
        )
    return networks


def iter_network_batches(
    checkpoints: DataFrame,
    model: str,
    folds: Sequence[int] | None = None,
    task: Task | None = None,
) -> Iterator[dict[int, Network]]:
    """Yield networks keyed by fold in batches sized by `MAX_WEIGHTS`. `folds` defaults to all saved folds."""
    weight_counts = dict(
        _filter_checkpoints(checkpoints, model, folds)
        .groupBy("fold")
        .agg(F.sum(F.size("weights")))
        .collect()
    )
    selected_folds = sorted(set(folds or weight_counts))
    batch_size = max(MAX_WEIGHTS // max(weight_counts.values(), default=1), 1)
    for start in range(0, max(len(selected_folds), 1), batch_size):
        yield load_networks(
            checkpoints, model, selected_folds[start : start + batch_size], task
        )


def load_network(
    checkpoints: DataFrame, model: str, fold: int = 0, task: Task | None = None
) -> Network:
    """Load a model's network for a single fold."""
    return load_networks(checkpoints, model, [fold], task)[fold]


def networks_to_df(
    spark: SparkSession, networks: Mapping[tuple[str, int], Network]
) -> DataFrame:
    """Convert networks keyed by (model, fold) to a DataFrame with the `checkpoints` schema."""
    rows = [
        (model, fold, name, list(tensor.shape), tensor.astype(np.float32).ravel())
        for (model, fold), network in networks.items()
        for name, tensor in network.tensors.items()
    ]
    return create_local_df(spark, rows, SCHEMAS["checkpoints"])

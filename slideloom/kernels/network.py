"""Forward pass of multiple-instance learning (MIL) networks over a batch of patches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MATMUL_BATCH_ROWS = 256

Tensors = dict[str, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Configuration for how a network aggregates patches into a slide-level prediction.

    `pooling` is "gated" or "plain" attention, or "max", which classifies the slide by its top-scoring patch.
    With `multi_branch`, each class has its own attention branch.
    """

    pooling: str
    n_classes: int
    multi_branch: bool = False

    def __post_init__(self) -> None:
        if self.pooling not in ("gated", "plain", "max") or (
            self.pooling == "max" and self.multi_branch
        ):
            raise ValueError(f"there is no network of the form {self}")

    @property
    def n_branches(self) -> int:
        """The number of attention scores per patch."""
        return self.n_classes if self.multi_branch else 1

    def shapes(
        self, feature_dim: int, encoding_dim: int, attn_dim: int
    ) -> dict[str, tuple[int, ...]]:
        """Return the shape of each parameter tensor, keyed by name."""
        layers = {
            "fc": (encoding_dim, feature_dim),
            "cls": (self.n_classes, encoding_dim),
        }
        if self.pooling != "max":
            layers |= {
                "att_a": (attn_dim, encoding_dim),
                "att_c": (self.n_branches, attn_dim),
            }
            layers |= {f"inst{c}": (2, encoding_dim) for c in range(self.n_classes)}
        if self.pooling == "gated":
            layers["att_b"] = (attn_dim, encoding_dim)
        weights = {f"{layer}.weight": shape for layer, shape in layers.items()}
        return weights | {f"{layer}.bias": shape[:1] for layer, shape in layers.items()}


class Dropout(NamedTuple):
    """Per-patch multiplicative dropout masks for the encoding and the attention layer, used during training."""

    hidden: np.ndarray | float = 1.0
    gate: np.ndarray | float = 1.0


NO_DROPOUT = Dropout()


class Activations(NamedTuple):
    """Per-patch outputs of the forward pass.

    Attributes:
        hidden: the patch encoding.
        evidence: class logits without the bias. The classifier is linear, so pooling these low-dimensional values
            gives the same logits as pooling the encodings.
        attention: raw attention score per branch; with max pooling, the probability used to rank patches.
        tanh, sigmoid: the activation and the gate of the attention layer.
    """

    hidden: np.ndarray
    evidence: np.ndarray
    attention: np.ndarray
    tanh: np.ndarray | None = None
    sigmoid: np.ndarray | float = 1.0


class Bags(NamedTuple):
    """A grouping of consecutive patches into non-empty bags."""

    sizes: np.ndarray
    starts: np.ndarray
    of_patch: np.ndarray

    @classmethod
    def of_sizes(cls, sizes: np.ndarray) -> Bags:
        """Build the grouping from the number of patches in each bag."""
        return cls(
            sizes, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        )


def linear(
    values: np.ndarray,
    weight: np.ndarray,
    bias: np.ndarray | None = None,
    rectify: bool = False,
) -> np.ndarray:
    """Compute `values @ weight.T` in fixed-size blocks, adding `bias` if given and applying ReLU if `rectify` is set.

    BLAS summation order can depend on the input shape. Fixed-size blocks give identical patches identical results
    regardless of their position in the batch, which preserves ties.
    """
    n, in_dim = values.shape
    n_full = n - n % _MATMUL_BATCH_ROWS
    padded_tail = np.zeros((_MATMUL_BATCH_ROWS, in_dim), values.dtype)
    padded_tail[: n - n_full] = values[n_full:]
    result = np.empty(
        (n_full // _MATMUL_BATCH_ROWS + 1, _MATMUL_BATCH_ROWS, len(weight)),
        np.result_type(values, weight),
    )
    # BLAS is fastest with a C-contiguous transpose, except when there are few outputs and many inputs.
    weight_t = (
        weight.T
        if in_dim >= 32 and len(weight) < 16
        else np.ascontiguousarray(weight.T)
    )
    np.matmul(
        values[:n_full].reshape(-1, _MATMUL_BATCH_ROWS, in_dim),
        weight_t,
        out=result[:-1],
    )
    np.matmul(padded_tail, weight_t, out=result[-1])
    # NumPy broadcasts over whole blocks several times faster than over their short rows.
    if bias is not None:
        result += bias[None].repeat(_MATMUL_BATCH_ROWS, axis=0)
    if rectify:
        np.maximum(result, np.zeros(result.shape[1:], result.dtype), out=result)
    return result.reshape(-1, len(weight))[:n]


def apply_dropout(values: np.ndarray, mask: np.ndarray | float) -> np.ndarray:
    """Multiply the values in place by one layer's `Dropout` mask."""
    if isinstance(mask, np.ndarray) or mask != 1:
        values *= mask
    return values


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    logits_t = np.ascontiguousarray(logits.T)
    exp_logits = np.exp(logits_t - logits_t.max(axis=0))
    return (exp_logits / exp_logits.sum(axis=0)).T


def softmax_pool(
    scores: np.ndarray, values: np.ndarray, bags: Bags
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bag's maximum score, sum of exp(score - maximum), and softmax-weighted mean of `values`.

    `scores` has either one column or one per column of `values`. Partial aggregates of a bag can be merged exactly.
    """
    max_score = np.maximum.reduceat(scores, bags.starts)
    exp_scores = np.exp(scores - np.repeat(max_score, bags.sizes, axis=0))
    sum_exp = np.add.reduceat(exp_scores, bags.starts)
    return (
        max_score,
        sum_exp,
        np.add.reduceat(exp_scores * values, bags.starts) / sum_exp,
    )


@dataclass(frozen=True)
class Network:
    """An architecture and its parameter tensors."""

    form: Architecture
    tensors: Tensors

    @classmethod
    def fresh(
        cls,
        architecture: Architecture,
        feature_dim: int,
        encoding_dim: int,
        attn_dim: int,
        seed: Sequence[int],
    ) -> Network:
        """Create an untrained network with Glorot normal initialisation."""
        rng = np.random.default_rng(list(seed))
        tensors = {
            name: (
                rng.normal(0, np.sqrt(2 / sum(shape)), shape)
                if len(shape) == 2
                else np.zeros(shape)
            )
            for name, shape in architecture.shapes(
                feature_dim, encoding_dim, attn_dim
            ).items()
        }
        return cls(architecture, tensors)

    @property
    def feature_dim(self) -> int:
        """The number of input features per patch."""
        return self.tensors["fc.weight"].shape[1]

    def astype(self, dtype: type) -> Network:
        """Return a copy of the network with its tensors cast to `dtype`."""
        return Network(
            self.form,
            {name: tensor.astype(dtype) for name, tensor in self.tensors.items()},
        )

    def layer(self, name: str, values: np.ndarray, rectify: bool = False) -> np.ndarray:
        """Apply the named linear layer, followed by ReLU if `rectify` is set."""
        return linear(
            values,
            self.tensors[f"{name}.weight"],
            self.tensors[f"{name}.bias"],
            rectify,
        )

    def instance_margins(self, hidden: np.ndarray) -> np.ndarray:
        """Return the positive minus the negative logit of each class's instance classifier, for each encoding."""
        logits = [
            self.layer(f"inst{class_no}", hidden)
            for class_no in range(self.form.n_classes)
        ]
        return np.column_stack([pair[:, 1] - pair[:, 0] for pair in logits])

    def forward(
        self, features: np.ndarray, dropout: Dropout = NO_DROPOUT
    ) -> Activations:
        """Compute the per-patch activations that precede pooling."""
        features = features.astype(self.tensors["fc.weight"].dtype, copy=False)
        hidden = apply_dropout(self.layer("fc", features, rectify=True), dropout.hidden)
        patch_logits = linear(hidden, self.tensors["cls.weight"])
        if self.form.pooling == "max":
            probs = softmax(
                (
                    np.ascontiguousarray(patch_logits.T)
                    + self.tensors["cls.bias"][:, None]
                ).T
            )
            scores = probs[:, 1] if self.form.n_classes == 2 else probs.max(axis=1)
            return Activations(hidden, patch_logits, scores[:, None])
        tanh = self.layer("att_a", hidden)
        np.tanh(tanh, out=tanh)
        sigmoid = (
            _sigmoid(self.layer("att_b", hidden))
            if self.form.pooling == "gated"
            else 1.0
        )
        return Activations(
            hidden,
            patch_logits,
            self.layer("att_c", apply_dropout(tanh * sigmoid, dropout.gate)),
            tanh,
            sigmoid,
        )

"""Tests that a network pass over bags avoids unnecessary computation and array allocations."""

from __future__ import annotations

import tracemalloc

import numpy as np
from slideloom.kernels.network import Architecture, Network


def _measure_peak_memory_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_forward_pass_does_not_copy_hidden_activations():
    network = Network.fresh(Architecture("gated", 2), 8, 64, 4, [0])
    features = np.random.default_rng(0).random((20_000, 8))
    assert (
        _measure_peak_memory_bytes(lambda: network.forward(features))
        < 1.5 * network.forward(features).hidden.nbytes
    )

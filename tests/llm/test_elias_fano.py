from __future__ import annotations

import numpy as np
import pytest

from farebox.llm.elias_fano import EliasFano


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (1, 1 << 63), (500, 40), (5000, 1 << 20), (70_000, (1 << 64) - 1), (3000, 3000)])
def test_same_as_a_sorted_array(size, top):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, top, size, np.uint64, endpoint=True))
    if size > 100:
        values[40:90] = values[40]  # repeats, and a wide gap
        values = np.sort(values)
    sequence = EliasFano(EliasFano.of(values, "x"), "x")
    assert np.array_equal(sequence.at(np.arange(size)), values)
    targets = np.concatenate([values, values[values > 0] - np.uint64(1), rng.integers(0, top, 1000, np.uint64, endpoint=True), [np.uint64(top)]])
    assert np.array_equal(sequence.successor(targets), np.searchsorted(values, targets))

"""Pointer sequences read back at any position (numbers made up for the test)."""

import numpy as np
import pytest

from tagledger.llm import elias_fano


@pytest.mark.parametrize("largest", [1, 3, 40, 100_000])
def test_neighbouring_entries(largest):
    steps = np.random.default_rng(1).integers(0, largest, 3000)
    steps[[5, 1700, 2998]] = 70_000  # gaps over many words
    values = np.append(0, np.cumsum(steps))
    at = np.random.default_rng(2).permutation(3000)
    first, last = elias_fano.read_ranges(elias_fano.encode(values), at)
    assert (first == values[at]).all() and (last == values[at + 1]).all()

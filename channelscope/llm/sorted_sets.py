"""Integer sets represented as sorted NumPy arrays."""

from __future__ import annotations

import numpy as np


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Many times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first_occurrence[1:])
    return values[is_first_occurrence]

"""Helpers for operators that find linked pairs inside tasks."""

from __future__ import annotations

import numpy as np


def spanning_stars(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its group) that connect 0..n-1 just as left-right does.

    There are fewer of them than nodes, however many pairs a dense group has."""
    label = np.arange(n)
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (up := label[label])).any():
            label = up
    nodes = np.flatnonzero(label != np.arange(n))
    return nodes, label[nodes]

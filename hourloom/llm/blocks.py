"""Helpers for comparing the rows of one block with each other."""

from __future__ import annotations

import numpy as np


def linked_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id each row reaches over a symmetric matrix of links."""
    roots = ids.copy()
    rows = np.flatnonzero(linked.any(axis=1))
    if not len(rows):
        return roots
    near = linked[np.ix_(rows, rows)]
    np.fill_diagonal(near, True)
    own, top = ids[rows], np.iinfo(ids.dtype).max
    while True:
        least = np.where(near, own[None, :], top).min(axis=1)
        if (least == own).all():
            break
        own = least
    roots[rows] = own
    return roots

"""Rain areas across radar tiles, storms and the area's outline, against plain searches."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest

from raincanopy.operators import connected


def _sets(nodes, neighbours):
    """Connected sets by breadth-first search."""
    left = set(nodes)
    while left:
        found, todo = [], [left.pop()]
        while todo:
            found.append(todo.pop())
            near = [x for x in neighbours(found[-1]) if x in left]
            left.difference_update(near)
            todo.extend(near)
        yield found


def _around(row, col):
    return [(row, col + 1), (row + 1, col), (row, col - 1), (row - 1, col)]


def test_labels_of_random_cells():
    pick = np.random.default_rng(4)
    for share, across_time in ((0.3, True), (0.6, False), (0.6, True), (1.0, False)):
        there = np.argwhere(pick.random((3, 5, 8)) < share)
        value = pick.integers(1, 3, len(there))
        nodes = {(t, r, c): v for (t, r, c), v in zip(there.tolist(), value.tolist())}
        code = np.array([t * connected.SLOT + r * 900 + c + 1 for t, r, c in nodes])
        steps = [(0, 0, 1), (0, 1, 0)] + [(1, 0, 0)] * across_time

        def near(node, steps=steps, nodes=nodes):
            places = [tuple(a + s * b for a, b in zip(node, step)) for step in steps for s in (1, -1)]
            return [place for place in places if nodes.get(place) == nodes[node]]

        expected = {}
        for found in _sets(nodes, near):
            expected |= dict.fromkeys(found, min(found))
        labels = connected.label_cells(code, value, across_time)
        assert [(x // connected.SLOT, *divmod(x % connected.SLOT - 1, 900)) for x in labels.tolist()] == [expected[node] for node in nodes]

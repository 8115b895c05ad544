"""Cutting series into stretches of constant level at the least total cost.

The cost of a series from each day on is found from the last day to the first: the best first
stretch is the one whose own cost and that of the rest behind it are least together. All series
of a batch are cut at the same time.
"""

from __future__ import annotations

import numpy as np

EQUAL = 1e-9  # costs closer than this share of the larger are equal


def cut_levels(series: np.ndarray, shortest: int, penalty: float) -> list[list[int]]:
    """Starts of each series' (row's) stretches of at least ``shortest`` values.

    A stretch costs the squared differences from its mean, and each one but the first also
    ``penalty`` times the variance of the whole series. Of equally cheap divisions the one with
    the fewest stretches counts, then the one whose second stretch starts first, and so on.
    A series shorter than ``shortest`` stays whole.
    """
    count, days = series.shape
    sums = np.concatenate([np.zeros((count, 1)), np.cumsum(series, axis=1)], axis=1)
    squares = np.concatenate([np.zeros((count, 1)), np.cumsum(series**2, axis=1)], axis=1)

    def own_cost(start: int, ends: np.ndarray) -> np.ndarray:
        sizes = ends - start
        total = sums[:, ends] - sums[:, [start]]
        return np.maximum((squares[:, ends] - squares[:, [start]]) * sizes - total**2, 0) / sizes

    extra = penalty * own_cost(0, np.array([days]))[:, 0] / days
    cost = np.full((count, days + 1), np.inf)
    parts, following = np.zeros((count, days + 1), int), np.full((count, days + 1), days)
    cost[:, days] = 0
    rows = np.arange(count)
    for start in range(days - 1, -1, -1):
        ends = np.arange(start + shortest, days + 1)
        if start == 0 and not len(ends):
            ends = np.array([days])
        if not len(ends):
            continue
        found = own_cost(start, ends) + cost[:, ends] + np.where(ends < days, extra[:, None], 0)
        best = found.min(axis=1, keepdims=True)
        equal = found - best <= EQUAL * np.where(np.isfinite(found), found, 0)
        pieces = np.where(equal, parts[:, ends] + 1, days + 1)
        choice = pieces.argmin(axis=1)  # the first of equals, which ends soonest
        cost[:, start], parts[:, start], following[:, start] = found[rows, choice], pieces[rows, choice], ends[choice]
    starts = []
    for row in following.tolist():
        own = [0]
        while row[own[-1]] < days:
            own.append(row[own[-1]])
        starts.append(own)
    return starts

"""Exact nearest-centre search over many centres, vectorised over blocks of points.

Centres are cut by latitude into strips of equally many, and sorted by longitude in each. A
search begins at a point's own place in its own strip and widens, first within the strip and
then to the next one above or below, until nothing further out can be as near as the best
centre found. Dense and sparse regions need equally few steps.
"""

from __future__ import annotations

import numpy as np

# Centres in a strip for each strip there is.
_SHAPE = 4


class CentreIndex:
    """Finds the place of the nearest of ``(lat, lon)``; of equally near ones the first."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray):
        strips = max(1, round((len(lat) / _SHAPE) ** 0.5))
        strip = np.empty(len(lat), np.int64)
        strip[np.argsort(lat, kind="stable")] = np.arange(len(lat)) * strips // len(lat)
        self.place = np.lexsort((lon, strip))
        self.lat, self.lon = lat[self.place], lon[self.place]
        self.starts = np.searchsorted(strip[self.place], np.arange(strips + 1))
        self.low = np.minimum.reduceat(self.lat, self.starts[:-1])
        self.high = np.maximum.reduceat(self.lat, self.starts[:-1])
        self.values, rank = np.unique(self.lon, return_inverse=True)
        self.keys = strip[self.place] * (len(self.values) + 1) + rank

    def find(self, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(place, squared distance)`` of each point's nearest centre; points must have a position."""
        best, found = np.full(len(lat), np.inf), np.full(len(lat), len(self.lat))
        rank = np.searchsorted(self.values, lon)
        above = np.maximum(np.searchsorted(self.low, lat, "right"), 1)
        below, point = above - 1, np.arange(len(lat))
        while len(point):
            x = lat[point]
            down = np.where(below >= 0, np.maximum(x - self.high[below], 0), np.inf)
            up = np.where(above < len(self.low), np.maximum(self.low[np.minimum(above, len(self.low) - 1)] - x, 0), np.inf)
            go_down, gap = down <= up, np.minimum(down, up)
            near = (gap * gap <= best[point]) & (gap < np.inf)
            point, below, above, go_down = point[near], below[near], above[near], go_down[near]
            self._scan(np.where(go_down, below, above), point, lat, lon, rank, best, found)
            below, above = below - go_down, above + ~go_down
        return found, best

    def _scan(self, strip, point, lat, lon, rank, best, found) -> None:
        """Compare points with the centres of a strip each, from their own longitude outwards."""
        first, last = self.starts[strip], self.starts[strip + 1]
        right = np.searchsorted(self.keys, strip * (len(self.values) + 1) + rank[point])
        left = right - 1
        while len(point):
            y = lon[point]
            west = np.where(left >= first, y - self.lon[left], np.inf)
            east = np.where(right < last, self.lon[np.minimum(right, len(self.lon) - 1)] - y, np.inf)
            go_west, gap = west <= east, np.minimum(west, east)
            near = (gap * gap <= best[point]) & (gap < np.inf)
            point, left, right, first, last, go_west = (v[near] for v in (point, left, right, first, last, go_west))
            at = np.where(go_west, left, right)
            dx, dy = lat[point] - self.lat[at], lon[point] - self.lon[at]
            far, place = dx * dx + dy * dy, self.place[at]
            better = (far < best[point]) | ((far == best[point]) & (place < found[point]))
            best[point[better]], found[point[better]] = far[better], place[better]
            left, right = left - go_west, right + ~go_west

"""Reference neighbourhood algorithms on whole rasters, each stored as a dictionary from ``(y, x)`` to a value."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

from tests.plain.geometry import components


def group_by_product(rows) -> dict[str, dict]:
    """Group ``(product, y, x, value)`` rows into one raster per product."""
    rasters = defaultdict(dict)
    for product, y, x, value in rows:
        rasters[product][y, x] = value
    return rasters


def neighbour_pixels(y: int, x: int) -> list[tuple[int, int]]:
    return [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]


def clouds(mask: dict) -> list[set]:
    cloud_pixels = {pixel for pixel, value in mask.items() if value == 2}
    return components(
        cloud_pixels,
        [
            (pixel, neighbour)
            for pixel in cloud_pixels
            for neighbour in neighbour_pixels(*pixel)
            if neighbour in cloud_pixels
        ],
    )


def cloud_stats(cloud: set) -> tuple:
    ys, xs = zip(*cloud)
    return (
        *min(cloud),
        len(cloud),
        max(ys),
        min(xs),
        max(xs),
        sum(ys) / len(ys),
        sum(xs) / len(xs),
    )


def fill_depressions(heights: dict) -> dict:
    """Fill depressions with priority-flood: start at the boundary and always expand the lowest frontier pixel."""
    frontier = [
        (height, pixel)
        for pixel, height in heights.items()
        if any(p not in heights for p in neighbour_pixels(*pixel))
    ]
    fill_levels = {pixel: height for height, pixel in frontier}
    heapq.heapify(frontier)
    while frontier:
        level, pixel = heapq.heappop(frontier)
        for neighbour in neighbour_pixels(*pixel):
            if neighbour in heights and neighbour not in fill_levels:
                fill_levels[neighbour] = max(level, heights[neighbour])
                heapq.heappush(frontier, (fill_levels[neighbour], neighbour))
    return fill_levels


def find_dark_pixels(heights: dict) -> dict:
    return {
        pixel: level
        for pixel, level in fill_depressions(heights).items()
        if level - heights[pixel] > 200
    }


def best_shadow_match(
    cloud: set, mask: dict, dark_pixels: dict, elevation: float, azimuth: float
) -> tuple:
    """Return the best ``(score, height, dy, dx)`` by projecting every cloud pixel at every candidate height."""

    def round_half_away_from_zero(value: float) -> int:
        return int(math.copysign(math.floor(abs(value) + 0.5), value))

    best = (0.0, None, None, None)
    for height in range(200, 12_001, 100):
        distance = height / math.tan(math.radians(elevation)) / 30
        dy = round_half_away_from_zero(distance * math.cos(math.radians(azimuth)))
        dx = round_half_away_from_zero(-distance * math.sin(math.radians(azimuth)))
        projected_pixels = [
            (y + dy, x + dx) for y, x in cloud if mask.get((y + dy, x + dx)) != 2
        ]
        score = (
            sum(pixel in dark_pixels for pixel in projected_pixels)
            / len(projected_pixels)
            if projected_pixels
            else 0.0
        )
        if score > best[0]:
            best = (score, height, dy, dx)
    return best if best[0] > 0.3 else (best[0], None, None, None)

"""Column expressions shared by the operators."""

from planar.functions.geometry import (
    all_finite,
    bad_reason,
    box_from_corners,
    boxes_meet,
    distance,
    is_finite,
    normalize_zero,
    point_in_box,
    squared_distance,
)

__all__ = [
    "all_finite",
    "bad_reason",
    "box_from_corners",
    "boxes_meet",
    "distance",
    "is_finite",
    "normalize_zero",
    "point_in_box",
    "squared_distance",
]

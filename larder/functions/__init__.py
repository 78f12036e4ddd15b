"""Column expressions with a fixed meaning, shared by every job."""

from larder.functions.geo import EARTH_RADIUS_M, great_circle_m, make_point, point_distance_m, round_km, unit_xyz
from larder.functions.numeric import round_half_away, whole_seconds_between
from larder.functions.payload import payload_fields
from larder.functions.text import title_case

__all__ = [
    "EARTH_RADIUS_M",
    "great_circle_m",
    "make_point",
    "point_distance_m",
    "round_km",
    "unit_xyz",
    "round_half_away",
    "whole_seconds_between",
    "payload_fields",
    "title_case",
]

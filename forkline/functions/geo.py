"""Coordinates and distances on a spherical Earth. Angles are in degrees, lengths in kilometres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# (shift, mask) pairs that spread the bits of a 31-bit integer across the even bit positions of a BIGINT.
_BIT_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def squared_chord_to_km(squared_chord: Column) -> Column:
    """Convert a squared chord length to a great-circle distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(F.sqrt(squared_chord) / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return Earth-centred x, y and z columns, which are continuous across the antimeridian and the poles."""
    parallel_radius = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return {
        "x": parallel_radius * F.cos(F.radians(longitude)),
        "y": parallel_radius * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    }


def distance_km(
    point_a: tuple[Column, Column], point_b: tuple[Column, Column]
) -> Column:
    """Return the great-circle distance between two (latitude, longitude) points."""
    deltas = (
        a - b
        for a, b in zip(
            to_cartesian(*point_a).values(),
            to_cartesian(*point_b).values(),
            strict=True,
        )
    )
    return squared_chord_to_km(sum(delta * delta for delta in deltas))


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return the Z-order (Morton) code. Points with nearby codes are usually geographically close."""

    def spread_bits(degrees: Column) -> Column:
        bits = F.floor((degrees + 180) * ((2**31 - 1) / 360))
        for shift, mask in _BIT_SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(mask)
        return bits

    return F.shiftleft(spread_bits(latitude), 1).bitwiseOR(spread_bits(longitude))

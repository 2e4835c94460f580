"""Pairs of points within a great-circle distance, found with a grid join.

Each point is placed on the sphere as (x, y, z) in kilometres and binned into
cubes whose side is the chord length of the search radius. Two points within
the radius are never more than one cube apart on any axis, so one side is
copied into its 27 surrounding cubes and joined to the other side's cube on
equality: an equi-join that Spark shuffles by cube, never a cross join. The
candidate pairs are then filtered with the exact haversine distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.functions.columns import great_circle_km

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _xyz(lat: Column, lon: Column, radius_km: float) -> tuple[Column, Column, Column]:
    p, q = F.radians(lat), F.radians(lon)
    return (
        F.lit(radius_km) * F.cos(p) * F.cos(q),
        F.lit(radius_km) * F.cos(p) * F.sin(q),
        F.lit(radius_km) * F.sin(p),
    )


def cube_size_km(distance_km: float, radius_km: float = S.EARTH_RADIUS_KM) -> float:
    """Chord length of an arc of ``distance_km``, widened slightly against rounding."""
    chord = 2 * radius_km * math.sin(min(distance_km / (2 * radius_km), math.pi / 2))
    return chord * (1 + 1e-9) + 1e-9


def with_cube(df: DataFrame, distance_km: float, lat: str = "lat", lon: str = "lon", radius_km: float = S.EARTH_RADIUS_KM) -> DataFrame:
    """Adds integer cube coordinates ``_cx``, ``_cy``, ``_cz`` for the search distance."""
    size = cube_size_km(distance_km, radius_km)
    x, y, z = _xyz(F.col(lat), F.col(lon), radius_km)
    return (
        df.withColumn("_cx", F.floor(x / F.lit(size)))
        .withColumn("_cy", F.floor(y / F.lit(size)))
        .withColumn("_cz", F.floor(z / F.lit(size)))
    )


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    distance_km: float,
    left_prefix: str = "a_",
    right_prefix: str = "b_",
    radius_km: float = S.EARTH_RADIUS_KM,
) -> DataFrame:
    """All (left, right) row pairs whose points lie within ``distance_km``.

    Both inputs need ``lat`` and ``lon``; their columns come back with the given
    prefixes, plus ``distance_km``. Rows without a location never pair.
    """
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _OFFSETS])
    lcols = left.columns
    rcols = right.columns
    lhs = with_cube(left.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), distance_km, radius_km=radius_km)
    lhs = lhs.select(
        *[F.col(c).alias(left_prefix + c) for c in lcols],
        F.explode(offsets).alias("_o"),
        "_cx", "_cy", "_cz",
    ).select(
        *[left_prefix + c for c in lcols],
        (F.col("_cx") + F.col("_o.dx")).alias("_kx"),
        (F.col("_cy") + F.col("_o.dy")).alias("_ky"),
        (F.col("_cz") + F.col("_o.dz")).alias("_kz"),
    )
    rhs = with_cube(right.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), distance_km, radius_km=radius_km)
    rhs = rhs.select(
        *[F.col(c).alias(right_prefix + c) for c in rcols],
        F.col("_cx").alias("_kx"), F.col("_cy").alias("_ky"), F.col("_cz").alias("_kz"),
    )
    pairs = lhs.join(rhs, ["_kx", "_ky", "_kz"]).drop("_kx", "_ky", "_kz")
    dist = great_circle_km(
        F.col(left_prefix + "lat"), F.col(left_prefix + "lon"), F.col(right_prefix + "lat"), F.col(right_prefix + "lon"), radius_km
    )
    return pairs.withColumn("distance_km", dist).where(F.col("distance_km") <= F.lit(float(distance_km)))

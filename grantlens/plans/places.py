"""The place that a forecast snapshot belongs to, by its own coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.sources.workspace import shared_root
from grantlens.streaming.feed import FEED_CTE, is_snapshot, parse_snapshot, route_messages

EARTH_RADIUS_KM = 6371.0
# Side of the cubes that the search starts with, as a share of the earth's radius.
FIRST_REACH = 0.01
AXES = ("x", "y", "z")
COORDINATES = T.StructType([T.StructField(c, T.DoubleType()) for c in ("latitude", "longitude")])


def _on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    """Coordinates on a sphere of radius 1, where the 180th meridian and the poles are nothing special."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    points = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [point.alias(axis) for point, axis in zip(points, AXES, strict=True)]


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """(``latitude``, ``longitude``, ``actual``, ``distance_km``): the place nearest to each distinct point.

    ``places`` has ``location``, ``latitude`` and ``longitude``; ties go to the first name by code point.
    Space is cut into cubes. A point looks in its own cube and those around it; what it finds within
    one side's length is the nearest. Points that find nothing look again in larger cubes.
    """
    shared_root(points.sparkSession)
    left = points.select("latitude", "longitude").distinct()
    left = left.select("*", *_on_sphere(F.col("latitude"), F.col("longitude"))).checkpoint()
    sites = places.select("location", *_on_sphere(F.col("latitude"), F.col("longitude"))).checkpoint()
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("best.chord") / 2, F.lit(1.0)))
    found, reach = None, FIRST_REACH
    while found is None or not left.isEmpty():
        cube = lambda axis: F.floor(F.col(axis) / reach)
        around = left
        for axis in AXES:
            around = around.withColumn(f"c{axis}", F.explode(F.array(*(cube(axis) + k for k in (-1, 0, 1)))))
        held = sites.select("location", *(F.col(a).alias(f"p{a}") for a in AXES), *(cube(a).alias(f"c{a}") for a in AXES))
        squares = sum((F.pow(F.col(a) - F.col(f"p{a}"), 2) for a in AXES[1:]), F.pow(F.col("x") - F.col("px"), 2))
        best = (
            around.join(held, [f"c{a}" for a in AXES])
            .groupBy("latitude", "longitude")
            .agg(F.min(F.struct(F.sqrt(squares).alias("chord"), "location")).alias("best"))
            .where(F.col("best.chord") <= reach)
            .select("latitude", "longitude", F.col("best.location").alias("actual"), distance.alias("distance_km"))
            .checkpoint()
        )
        found = best if found is None else found.unionByName(best)
        left = left.join(best, ["latitude", "longitude"], "left_anti").checkpoint()
        if reach > 2:  # as wide as the earth: there are no places
            break
        reach *= 4
    return found


def locate_snapshots(messages: DataFrame, locations: DataFrame) -> DataFrame:
    """partition, offset, filed, actual, distance_km and misfiled for every snapshot of the feed.

    ``filed`` is the location that the message's key or its position in the run gives it, ``actual`` the
    place nearest to the coordinates in the snapshot. After a lost message the later ones of a run
    without keys are filed under the wrong places. Without coordinates there is no ``actual``.
    """
    parsed = parse_snapshot(F.col("value"), COORDINATES)
    facts = {"snapshot": is_snapshot(F.col("value")), "latitude": parsed["latitude"], "longitude": parsed["longitude"]}
    routed = route_messages(messages, locations, facts=facts).where("snapshot").checkpoint()
    places = nearest_places(routed.where("latitude IS NOT NULL AND longitude IS NOT NULL"), locations)
    misfiled = F.when(F.col("actual").isNotNull(), ~F.col("location").eqNullSafe(F.col("actual")))
    return routed.join(places, ["latitude", "longitude"], "left").select(
        "partition", "offset", F.col("location").alias("filed"), "actual", "distance_km", misfiled.alias("misfiled")
    )


# ---------------------------------------------------------------------------------------------
# DuckDB statement over the raw tables: every snapshot against every place.

LOCATE_SNAPSHOTS_SQL = f"""
WITH {FEED_CTE},
s AS (SELECT "partition", "offset", location AS filed, json_extract(v, '$.latitude')::DOUBLE AS a,
             json_extract(v, '$.longitude')::DOUBLE AS b FROM routed
      WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_extract_string(v, '$.current_weather.time') IS NOT NULL),
d AS (SELECT s.*, l.location AS actual, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a - latitude) / 2), 2)
             + cos(radians(a)) * cos(radians(latitude)) * pow(sin(radians(b - longitude) / 2), 2)))) AS km
      FROM s LEFT JOIN locations l ON a IS NOT NULL AND b IS NOT NULL)
SELECT "partition", "offset", filed, actual, km AS distance_km,
       CASE WHEN actual IS NOT NULL THEN filed IS DISTINCT FROM actual END AS misfiled
FROM d QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY km, actual) = 1
"""

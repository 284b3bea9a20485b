"""Text labels for a current weather reading, as ``when`` chains (null input gives null)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weather_label(code: Column) -> Column:
    """WMO-style weather code to a word; first match wins, codes 1 and 2 are undefined."""
    return (
        F.when(code.isNull(), None)
        .when(code == 0, "clear")
        .when((code >= 3) & (code <= 45), "partly cloudy")
        .when((code > 45) & (code <= 50), "fog")
        .when((code > 50) & (code <= 70), "rain")
        .when((code > 70) & (code <= 85), "heavy rain")
        .when((code > 85) & (code <= 90), "snow")
        .when((code > 90) & (code <= 100), "thunderstorm")
        .otherwise("undefined")
    )


def wind_speed_label(kmh: Column) -> Column:
    """Wind speed in km/h to a word; negative speeds fall through to extreme."""
    return (
        F.when(kmh.isNull(), None)
        .when(kmh == 0, "calm")
        .when((kmh > 0) & (kmh <= 45), "moderate")
        .when((kmh > 45) & (kmh <= 90), "strong")
        .when((kmh > 90) & (kmh <= 135), "very strong")
        .otherwise("extreme")
    )


# Compass sectors of 45 degrees, upper bound included: (lower, upper, name).
DIRECTION_SECTORS = (
    (22.5, 67.5, "NE"),
    (67.5, 112.5, "E"),
    (112.5, 157.5, "SE"),
    (157.5, 202.5, "S"),
    (202.5, 247.5, "SW"),
    (247.5, 292.5, "W"),
    (292.5, 337.5, "NW"),
)


def wind_direction_label(degrees: Column, fix_north: bool = False) -> Column:
    """Wind direction in degrees to a compass sector.

    North is left unknown by default; ``fix_north`` names (337.5, 360] and [0, 22.5] N.
    """
    label = F.when(degrees.isNull(), None)
    for lower, upper, name in DIRECTION_SECTORS:
        label = label.when((degrees > lower) & (degrees <= upper), name)
    if fix_north:
        label = label.when(
            ((degrees > 337.5) & (degrees <= 360)) | ((degrees >= 0) & (degrees <= 22.5)), "N"
        )
    return label.otherwise("unknown")

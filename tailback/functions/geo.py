"""Spherical Earth geometry. A location is a struct of `latitude` and `longitude` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_MILE = 1_609.344

_LAT_LON_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?\z"
_Z_ORDER_RESOLUTION = 2**24


def place(latitude: Column, longitude: Column) -> Column:
    """Build a location struct.

    Adding zero normalises -0.0 to 0.0, so equal locations have the same binary representation.
    """
    return F.struct(
        (latitude + 0.0).alias("latitude"), (longitude + 0.0).alias("longitude")
    )


def location_struct(prefix: str = "") -> Column:
    """Build a location struct from the `<prefix>latitude` and `<prefix>longitude` columns."""
    return place(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


def location_columns(col_name: str, prefix: str = "") -> list[Column]:
    """Flatten a location struct into `<prefix>latitude` and `<prefix>longitude` columns."""
    return [
        F.col(col_name)[axis].alias(prefix + axis) for axis in ("latitude", "longitude")
    ]


def is_complete(where: Column) -> Column:
    """Return true if the location's latitude and longitude are both non-null."""
    return where["latitude"].isNotNull() & where["longitude"].isNotNull()


def parse_location(point: Column) -> Column:
    """Parse a `latitude,longitude` string into a location, or null if malformed or out of range."""
    latitude, longitude = (
        F.substring_index(point, ",", n).try_cast("double") for n in (1, -1)
    )
    is_valid = (
        point.rlike(_LAT_LON_PATTERN)
        & (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
    )
    return F.when(is_valid, place(latitude, longitude))


def floor_hundredths(decimal_str: Column) -> Column:
    """Return floor(value * 100) for a decimal string, using its digits to avoid rounding errors."""
    integer_part = F.substring_index(decimal_str, ".", 1)
    fractional_part = F.substring(
        decimal_str, F.length(integer_part) + 2, F.length(decimal_str)
    )
    truncated = F.concat(integer_part, F.rpad(fractional_part, 2, "0")).try_cast("int")
    needs_round_down = decimal_str.startswith("-") & fractional_part.rlike("^..0*[1-9]")
    return truncated - needs_round_down.cast("int")


def distance_m(a: Column, b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    haversine = F.least(
        sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2, F.lit(1.0)
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(haversine))


def path_segments(path: Column) -> Column:
    """Return consecutive pairs of locations in `path` as structs of `src` and `dst`."""
    num_segments = F.greatest(F.size(path) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(path, 1, num_segments).alias("src"),
        F.slice(path, 2, num_segments).alias("dst"),
    )


def length_m(path: Column) -> Column:
    """Compute the length in metres of the polyline through an array of locations."""
    return F.aggregate(
        path_segments(path),
        F.lit(0.0),
        lambda acc, segment: acc + distance_m(segment["src"], segment["dst"]),
    )


def to_ecef(where: Column) -> list[Column]:
    """Convert a location to Earth-centred, Earth-fixed (ECEF) x, y and z in metres.

    These coordinates have no discontinuity at the antimeridian or singularity at the poles.
    """
    latitude = F.radians(where["latitude"])
    longitude = F.radians(where["longitude"])
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return [
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    ]


def z_order(where: Column) -> Column:
    """Compute a location's Z-order (Morton) index, which largely preserves spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        cell_index = (
            F.pmod(degrees + 180, F.lit(360)) / 360 * _Z_ORDER_RESOLUTION
        ).try_cast("long")
        # Parsing the binary digits as base 4 inserts a zero bit between adjacent bits.
        return F.conv(F.bin(cell_index), 4, 10).cast("long")

    return 2 * spread_bits(where["latitude"]) + spread_bits(where["longitude"])

"""Motion measures derived from one sensor reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard gravity in m/s², taken off the vertical axis for net acceleration.
GRAVITY = 9.81
# Seconds per hour and the m/s to km/h factor.
SECONDS_PER_HOUR = 3600.0
KMH_PER_MS = 3.6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into NULL, so comparisons and aggregates skip it."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def clamp(c: Column | str, low: float = 0.0, high: float = 200.0) -> Column:
    """Clamp into ``[low, high]``; a missing value becomes ``low``."""
    x = F.coalesce(_col(c), F.lit(low))
    return F.least(F.greatest(x, F.lit(low)), F.lit(high))


def speed_to_kmh(c: Column | str) -> Column:
    """Metres per second to kilometres per hour."""
    return _col(c) * F.lit(KMH_PER_MS)


def elapsed_hours(c: Column | str) -> Column:
    """Seconds to hours rounded to 2 places, then truncated to an integer (1 from about 3582 s)."""
    return F.round(_col(c).cast("double") / F.lit(SECONDS_PER_HOUR), 2).cast("int")


def vector_magnitude(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Euclidean length of a 3-axis vector; NULL if any axis is NULL."""
    x, y, z = _col(x), _col(y), _col(z)
    return F.sqrt(x * x + y * y + z * z)


def net_acceleration(
    x: Column | str, y: Column | str, z: Column | str, gravity: float = GRAVITY
) -> Column:
    """Acceleration with gravity taken off the y axis: ``sqrt(x² + (|y| - g)² + z²)``."""
    x, y, z = _col(x), _col(y), _col(z)
    vertical = F.abs(y) - F.lit(gravity)
    return F.sqrt(x * x + vertical * vertical + z * z)


def gyro_deviation(
    x: Column | str,
    y: Column | str,
    z: Column | str,
    centre_x: Column,
    centre_y: Column,
    centre_z: Column,
) -> Column:
    """Euclidean distance of a gyroscope reading from a centre; NULL if any axis is NULL."""
    dx = _col(x) - centre_x
    dy = _col(y) - centre_y
    dz = _col(z) - centre_z
    return F.sqrt(dx * dx + dy * dy + dz * dz)

"""Curation of the three tables for analysis.

Readings: drop untimed and late-clock readings, drop whole trips whose mean time offset or mean GPS
accuracy is too large, keep plausible moving speeds and convert them to km/h, fill gaps in each trip
by row position, then add elapsed hours and total acceleration. Trip means are taken after the time
filters and before the speed filter, so a trip is judged on all its timed readings.

Trip filters are one per-trip aggregation (combined map-side, so a trip holding a large share of the
readings is no hotter than any other) and one semi-join; mean tests compare exact decimal sums with
``limit * count``, so a mean that equals the limit is never mis-rounded below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsafe.functions import (
    age_elapsed_years,
    elapsed_hours,
    speed_to_kmh,
    stringify,
    vector_magnitude,
)
from cabsafe.operators.encoding import apply_codes, decode_values, fit_codes
from cabsafe.operators.interpolation import interpolate_linear
from cabsafe.schemas import BRAND_NAMES, INTERPOLATED_MEASURES, SENSOR_SCHEMA

MAX_SEC = 100_000
TRIP_MEAN_SEC_LIMIT = 2500
TRIP_MEAN_ACCURACY_LIMIT = 60
SPEED_LOW = 0.0
SPEED_HIGH = 200.0
CODED_DRIVER_COLUMNS = ["gender", "car_brand"]

_RAW_COLUMNS = [f.name for f in SENSOR_SCHEMA.fields]


def drop_untimed(sensor: DataFrame, max_sec: float = MAX_SEC) -> DataFrame:
    """Readings with a time offset below ``max_sec`` (no lower bound)."""
    return sensor.where(F.col("sec").isNotNull() & (F.col("sec") < F.lit(max_sec)))


def trip_mean_stats(readings: DataFrame) -> DataFrame:
    """Per trip: exact sums and counts of sec and accuracy over the given readings."""
    return readings.groupBy("bookingid").agg(
        F.sum("sec").alias("sec_sum"),
        F.count("sec").alias("sec_n"),
        F.sum("accuracy").alias("acc_sum"),
        F.count("accuracy").alias("acc_n"),
    )


def mean_below(total: str, count: str, limit: float) -> Column:
    """``total / count < limit`` without division; false when there is no value."""
    return (F.col(count) > 0) & (F.col(total) < F.lit(limit) * F.col(count))


def trips_with_mean_below(readings: DataFrame, column: str, limit: float) -> DataFrame:
    """Keys of trips whose mean of ``column`` (NULLs skipped) is strictly below ``limit``."""
    stats = readings.where(F.col("bookingid").isNotNull()).groupBy("bookingid").agg(
        F.sum(column).alias("_sum"), F.count(column).alias("_n")
    )
    return stats.where(mean_below("_sum", "_n", limit)).select("bookingid")


def filter_trips_by_mean(readings: DataFrame, column: str, limit: float) -> DataFrame:
    """All readings of the trips whose mean ``column`` is below ``limit``; NULL trips are dropped.

    The trips are stored first: only a join between two shuffles can be split where one trip is very long.
    """
    trips = trips_with_mean_below(readings, column, limit).checkpoint()
    kept = readings.join(trips, "bookingid", "left_semi")
    return kept.select(*readings.columns)


def timed_trip_stats(sensor: DataFrame) -> DataFrame:
    """Per non-NULL trip: sums and counts of sec and accuracy over its timed readings."""
    return trip_mean_stats(drop_untimed(sensor).where(F.col("bookingid").isNotNull()))


def good_trips(stats: DataFrame) -> DataFrame:
    """Keys of timed trips with mean sec below 2500 and mean accuracy below 60."""
    return stats.where(
        mean_below("sec_sum", "sec_n", TRIP_MEAN_SEC_LIMIT)
        & mean_below("acc_sum", "acc_n", TRIP_MEAN_ACCURACY_LIMIT)
    ).select("bookingid")


def plausible_speed(c: Column) -> Column:
    """Strictly between 0 and 200 m/s: missing, negative, standing and glitch speeds fail."""
    return (c > F.lit(SPEED_LOW)) & (c < F.lit(SPEED_HIGH))


def sensor_drop_outliers(sensor: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Readings that pass every cleaning rule, speed in km/h; accuracy and sec become DOUBLE.

    ``stats`` may carry stored ``timed_trip_stats`` of the same readings; else they are stored first,
    so that the join can be split where one trip is very long.
    """
    if stats is None:
        stats = timed_trip_stats(sensor).checkpoint()
    kept = drop_untimed(sensor).join(good_trips(stats), "bookingid", "left_semi").where(
        plausible_speed(F.col("speed"))
    )
    converted = {"speed": speed_to_kmh("speed"), "accuracy": F.col("accuracy").cast("double"), "sec": F.col("sec").cast("double")}
    return kept.select(*[converted.get(c, F.col(c)).alias(c) for c in _RAW_COLUMNS])


def reading_drop_reasons(sensor: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Readings removed by outlier removal with the first rule that removed them.

    Rules, each applied to the survivors of the ones before: null_sec, sec_too_large, trip_mean_sec,
    trip_mean_accuracy, speed_out_of_range. Columns: sensor_id, bookingid, reason.
    """
    timed_rule = (
        F.when(F.col("sec").isNull(), "null_sec").when(F.col("sec") >= F.lit(MAX_SEC), "sec_too_large")
    )
    if stats is None:
        stats = timed_trip_stats(sensor).checkpoint()
    flagged = sensor.join(stats, "bookingid", "left")
    reason = (
        timed_rule.when(
            ~mean_below("sec_sum", "sec_n", TRIP_MEAN_SEC_LIMIT) | F.col("sec_n").isNull(),
            "trip_mean_sec",
        )
        .when(~mean_below("acc_sum", "acc_n", TRIP_MEAN_ACCURACY_LIMIT), "trip_mean_accuracy")
        .when(~F.coalesce(plausible_speed(F.col("speed")), F.lit(False)), "speed_out_of_range")
    )
    return (
        flagged.select("sensor_id", "bookingid", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def interpolate_trip_gaps(
    readings: DataFrame,
    columns=INTERPOLATED_MEASURES,
    block_rows: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Fill gaps of the measures within each trip, rows ordered by sec (NULL last), then sensor_id."""
    kwargs = {"block_rows": block_rows} if block_rows else {}
    return interpolate_linear(
        readings,
        key="bookingid",
        order=[F.col("sec").asc_nulls_last(), F.col("sensor_id").asc()],
        columns=columns,
        partitions=partitions,
        **kwargs,
    )


def sensor_features(readings: DataFrame) -> DataFrame:
    """Add hours (integer, from sec) and total_acceleration (gravity included)."""
    return readings.withColumns(
        {
            "hours": elapsed_hours("sec"),
            "total_acceleration": vector_magnitude("acc_x", "acc_y", "acc_z"),
        }
    )


def curate_sensors(
    sensor: DataFrame, partitions: int | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """Cleaned, gap-filled readings with derived features, in the curated schema."""
    cleaned = sensor_drop_outliers(sensor, stats)
    filled = interpolate_trip_gaps(cleaned, partitions=partitions)
    return sensor_features(filled).select(
        *_RAW_COLUMNS, "hours", "total_acceleration"
    )


def driver_codes(drivers: DataFrame) -> DataFrame:
    """Fitted code dictionary of gender and car brand: column_name, value, code."""
    return fit_codes(drivers, CODED_DRIVER_COLUMNS)


def curate_drivers(drivers: DataFrame, as_of: str, codes: DataFrame | None = None) -> DataFrame:
    """Curated drivers: name as text, gender boolean, brand code, age in whole elapsed years."""
    codes = codes if codes is not None else driver_codes(drivers)
    coded = apply_codes(drivers, codes, CODED_DRIVER_COLUMNS)
    return coded.select(
        "driver_id",
        stringify("driver_name").alias("driver_name"),
        F.col("no_of_years_driving_exp").cast("tinyint").alias("no_of_years_driving_exp"),
        (F.col("gender") != 0).alias("gender"),
        F.col("car_brand").cast("tinyint").alias("car_brand"),
        F.col("car_model_year").cast("smallint").alias("car_model_year"),
        F.col("driver_rating").cast("float").alias("driver_rating"),
        age_elapsed_years("date_of_birth", as_of).cast("tinyint").alias("age"),
    )


def decode_drivers(curated: DataFrame, brand_names=BRAND_NAMES) -> DataFrame:
    """Curated drivers with gender and brand turned back into names from the fixed brand list."""
    return curated.withColumns(
        {
            "gender": F.when(F.col("gender"), "Male").when(~F.col("gender"), "Female"),
            "car_brand": decode_values("car_brand", brand_names),
        }
    )


def curate_safety(trips: DataFrame) -> DataFrame:
    """Curated trips: label true unless it is 0 (a missing label counts as dangerous)."""
    return trips.select(
        "bookingid",
        "driver_id",
        F.coalesce(F.col("label") != 0, F.lit(True)).alias("label"),
    )

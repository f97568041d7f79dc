"""Profile tables of the curated data: the numbers behind every exploratory chart.

Inputs are the curated tables: ``drivers`` decoded (gender and brand as names), ``trips`` with a
boolean label and ``readings`` curated. Each profile is one aggregation job; only its small result
leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabsafe.operators.histogram import density_curve, histogram
from cabsafe.operators.statistics import correlation_matrix, describe_numeric
from cabsafe.schemas import CURATED_SENSOR_SCHEMA

EXPERIENCE_BINS = 20
MODEL_YEAR_BINS = 30
TRIP_BINS = 20
DRIVER_CORRELATION_COLUMNS = [
    "driver_id",
    "no_of_years_driving_exp",
    "car_model_year",
    "driver_rating",
    "age",
]
SENSOR_COLUMNS = [f.name for f in CURATED_SENSOR_SCHEMA.fields]


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per non-NULL value, largest first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column).asc())
    )


def value_shares(df: DataFrame, column: str, name: str = "drivers") -> DataFrame:
    """Rows and percentage (1 place) per non-NULL value, largest first, ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = df.where(F.col(column).isNotNull()).agg(F.count(F.lit(1))).scalar()
    return counts.select(
        column,
        name,
        F.round(F.col(name).cast("double") / total * F.lit(100.0), 1).alias("percent"),
    ).orderBy(F.col(name).desc(), F.col(column).asc())


def category_counts(df: DataFrame, column: str, name: str = "drivers") -> DataFrame:
    """Rows per non-NULL value, in value order."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(column)
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def rating_means_by_dimension(drivers: DataFrame) -> DataFrame:
    """dimension, value, drivers, mean_rating for gender, car brand and years of experience."""
    parts = []
    for dim in ("gender", "car_brand", "no_of_years_driving_exp"):
        parts.append(
            drivers.where(F.col(dim).isNotNull())
            .groupBy(F.col(dim).cast("string").alias("value"))
            .agg(
                F.count(F.lit(1)).alias("drivers"),
                F.avg(F.col("driver_rating").cast("double")).alias("mean_rating"),
            )
            .select(F.lit(dim).alias("dimension"), "value", "drivers", "mean_rating")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def label_distribution(trips: DataFrame) -> DataFrame:
    """label_name, trips, percent: dangerous and not dangerous trips, named by value."""
    named = trips.select(F.when(F.col("label"), "Dangerous").otherwise("Not Dangerous").alias("label_name"))
    counts = named.groupBy("label_name").agg(F.count(F.lit(1)).alias("trips"))
    total = trips.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "label_name",
        "trips",
        F.round(F.col("trips").cast("double") / total * F.lit(100.0), 1).alias("percent"),
    )


def trips_per_driver(trips: DataFrame) -> DataFrame:
    """driver_id, trips: curated trips per non-NULL driver, largest first, ties by driver_id."""
    return value_counts(trips, "driver_id", "trips")


def count_distinct_keys(trips: DataFrame) -> DataFrame:
    return trips.agg(
        F.count_distinct("driver_id").alias("distinct_drivers"),
        F.count_distinct("bookingid").alias("distinct_bookings"),
    )


def trip_mean_accuracy(readings: DataFrame) -> DataFrame:
    return readings.groupBy("bookingid").agg(F.avg("accuracy").alias("mean_accuracy"))


def trip_duration(readings: DataFrame) -> DataFrame:
    """Largest time offset per trip; the smallest is not subtracted."""
    return readings.groupBy("bookingid").agg(F.max("sec").cast("double").alias("duration_sec"))


def accuracy_histogram(accuracies: DataFrame) -> DataFrame:
    return histogram(accuracies, "mean_accuracy", TRIP_BINS)


def duration_histogram(durations: DataFrame) -> DataFrame:
    return histogram(durations, "duration_sec", TRIP_BINS)


def sensor_column_maxima(readings: DataFrame) -> DataFrame:
    return readings.agg(
        F.max("hours").alias("max_hours"),
        F.round(F.max("speed"), 3).alias("max_speed_kmh"),
        F.round(F.max("total_acceleration"), 3).alias("max_total_acceleration"),
    )


def trip_profile(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per curated trip: counts, time span, speed and acceleration extremes, label."""
    stats = readings.groupBy("bookingid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("sec").cast("double").alias("first_sec"),
        F.max("sec").cast("double").alias("last_sec"),
        F.avg("speed").alias("mean_speed_kmh"),
        F.max("speed").alias("max_speed_kmh"),
        F.max("total_acceleration").alias("max_total_acceleration"),
        F.avg("accuracy").alias("mean_accuracy"),
    )
    return stats.join(trips.select("bookingid", "label"), "bookingid", "left")


def preview_rows(drivers: DataFrame, trips: DataFrame, readings: DataFrame, n: int = 5) -> DataFrame:
    """table_name, position, row_key of the first ``n`` rows of each curated table in key order."""

    def first(df: DataFrame, table: str, order: list[str], key: str) -> DataFrame:
        top = df.select(*dict.fromkeys([*order, key])).orderBy(*order).limit(n)
        # The window numbers the n rows left after the top-n, not the table.
        ranked = Window.orderBy(*order)
        return top.select(
            F.lit(table).alias("table_name"),
            F.row_number().over(ranked).cast("int").alias("position"),
            F.col(key).cast("long").alias("row_key"),
        )

    return (
        first(drivers, "drivers", ["driver_id"], "driver_id")
        .unionByName(first(trips, "safety", ["bookingid"], "bookingid"))
        .unionByName(first(readings, "sensors", ["bookingid", "sec", "sensor_id"], "sensor_id"))
    )


# Profile builders by name: drivers and trip profiles take (decoded drivers, curated trips),
# reading profiles take the curated readings.
DRIVER_PROFILES = {
    "distinct_ratings": lambda d, t: distinct_values(d, "driver_rating"),
    "rating_counts": lambda d, t: category_counts(d, "driver_rating"),
    "age_counts": lambda d, t: category_counts(d, "age"),
    "experience_histogram": lambda d, t: histogram(d, "no_of_years_driving_exp", EXPERIENCE_BINS),
    "experience_density": lambda d, t: density_curve(d, "no_of_years_driving_exp", EXPERIENCE_BINS),
    "model_year_histogram": lambda d, t: histogram(d, "car_model_year", MODEL_YEAR_BINS),
    "model_year_density": lambda d, t: density_curve(d, "car_model_year", MODEL_YEAR_BINS),
    "gender_shares": lambda d, t: value_shares(d, "gender"),
    "brand_shares": lambda d, t: value_shares(d, "car_brand"),
    "distinct_brands": lambda d, t: distinct_values(d, "car_brand"),
    "rating_means_by_dimension": lambda d, t: rating_means_by_dimension(d),
    "driver_correlations": lambda d, t: correlation_matrix(d, DRIVER_CORRELATION_COLUMNS),
    "count_distinct_keys": lambda d, t: count_distinct_keys(t),
    "label_distribution": lambda d, t: label_distribution(t),
    "trips_per_driver": lambda d, t: trips_per_driver(t),
    "bookings_per_driver_histogram": lambda d, t: histogram(trips_per_driver(t), "trips", TRIP_BINS),
}

SENSOR_PROFILES = {
    "sensor_correlations": lambda r: correlation_matrix(r, SENSOR_COLUMNS),
    "sensor_summary": lambda r: describe_numeric(r, SENSOR_COLUMNS),
    "sensor_column_maxima": sensor_column_maxima,
    "trip_mean_accuracy": trip_mean_accuracy,
    "trip_accuracy_histogram": lambda r: accuracy_histogram(trip_mean_accuracy(r)),
    "trip_duration": trip_duration,
    "trip_duration_histogram": lambda r: duration_histogram(trip_duration(r)),
}

#: Profiles that scan the readings several times, so that a stored copy pays.
SCANNED_OFTEN = {"sensor_summary"}

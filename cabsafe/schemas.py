"""Declared schemas of the raw and curated telematics tables.

Raw tables are read with these schemas, never inferred. Column names are lower case; Spark resolves
names case-insensitively, so ``bookingID`` and ``gyro_Z`` of the source DDL refer to the same columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

DRIVERS = "drivers"
SAFETY = "safety_status"
SENSOR = "sensor"
REVIEWS = "trip_reviews"

DRIVERS_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.LongType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("no_of_years_driving_exp", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("car_brand", T.StringType()),
        T.StructField("car_model_year", T.IntegerType()),
        T.StructField("driver_rating", T.DecimalType(2, 1)),
    ]
)

SAFETY_SCHEMA = T.StructType(
    [
        T.StructField("bookingid", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("bookingid", T.LongType()),
        T.StructField("accuracy", T.DecimalType(8, 4)),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("acc_x", T.DoubleType()),
        T.StructField("acc_y", T.DoubleType()),
        T.StructField("acc_z", T.DoubleType()),
        T.StructField("gyro_x", T.DoubleType()),
        T.StructField("gyro_y", T.DoubleType()),
        T.StructField("gyro_z", T.DoubleType()),
        T.StructField("sec", T.DecimalType(12, 1)),
        T.StructField("speed", T.DoubleType()),
    ]
)

REVIEWS_SCHEMA = T.StructType([T.StructField("bookingid", T.LongType()), T.StructField("label", T.IntegerType())])

RAW_SCHEMAS = {DRIVERS: DRIVERS_SCHEMA, SAFETY: SAFETY_SCHEMA, SENSOR: SENSOR_SCHEMA, REVIEWS: REVIEWS_SCHEMA}
PRIMARY_KEYS = {DRIVERS: "driver_id", SAFETY: "bookingid", SENSOR: "sensor_id"}

# Declared varchar limits of the driver roster, in characters.
DRIVER_TEXT_LIMITS = {"driver_name": 255, "gender": 6, "car_brand": 100}

# The ten per-reading measures the reports average, in report order.
TRIP_MEASURES = [
    "accuracy",
    "bearing",
    "acc_x",
    "acc_y",
    "acc_z",
    "gyro_x",
    "gyro_y",
    "gyro_z",
    "sec",
    "speed",
]

# Measures that curation fills by linear interpolation within a trip.
INTERPOLATED_MEASURES = [
    "accuracy",
    "bearing",
    "acc_x",
    "acc_y",
    "acc_z",
    "gyro_x",
    "gyro_y",
    "gyro_z",
    "speed",
]

CURATED_SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("bookingid", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("acc_x", T.DoubleType()),
        T.StructField("acc_y", T.DoubleType()),
        T.StructField("acc_z", T.DoubleType()),
        T.StructField("gyro_x", T.DoubleType()),
        T.StructField("gyro_y", T.DoubleType()),
        T.StructField("gyro_z", T.DoubleType()),
        T.StructField("sec", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("total_acceleration", T.DoubleType()),
    ]
)

CURATED_DRIVERS_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.LongType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("no_of_years_driving_exp", T.ByteType()),
        T.StructField("gender", T.BooleanType()),
        T.StructField("car_brand", T.ByteType()),
        T.StructField("car_model_year", T.ShortType()),
        T.StructField("driver_rating", T.FloatType()),
        T.StructField("age", T.ByteType()),
    ]
)

CURATED_SAFETY_SCHEMA = T.StructType(
    [
        T.StructField("bookingid", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("label", T.BooleanType()),
    ]
)

# Brand names behind the curated codes 0 to 11, in code order (the analysis decodes with this list).
BRAND_NAMES = [
    "Audi",
    "BMW",
    "Honda",
    "Hyundai",
    "Kia",
    "Lexus",
    "Mazda",
    "Mercedes-Benz",
    "Mitsubishi",
    "Nissan",
    "Toyota",
    "Volkswagen",
]

"""Boundary cases of the column functions and the cleaning rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabsafe.functions import (
    age_calendar_years,
    age_elapsed_years,
    clamp,
    elapsed_hours,
    format_fixed,
    vector_magnitude,
)
from cabsafe.plans import curation
from cabsafe.schemas import SENSOR_SCHEMA


def _apply(spark, values, fn, dtype="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_two_ages_differ_before_the_birthday(spark):
    df = spark.createDataFrame([(dt.date(1990, 12, 31),)], "d date")
    row = df.select(
        age_calendar_years("d", "2024-01-01"), age_elapsed_years("d", "2024-01-01")
    ).first()
    assert tuple(row) == (34, 33)


def test_clamp_hours_magnitude_and_fixed_text(spark):
    assert _apply(spark, [None, -1.0, 10.0, 250.0], clamp) == [0.0, 0.0, 10.0, 200.0]
    assert _apply(spark, [3581.0, 3583.0, 7100.0, None], elapsed_hours) == [0, 1, 1, None]
    df = spark.createDataFrame([(3.0, 4.0, 12.0), (3.0, None, 12.0)], "x double, y double, z double")
    assert [r[0] for r in df.select(vector_magnitude("x", "y", "z")).collect()] == [13.0, None]
    assert _apply(spark, [16.0, 1234.5, None, 8.004], format_fixed) == ["16.00", "1234.50", None, "8.00"]


def _readings(spark, rows):
    full = [
        (i + 1, b, a, 0.0, 0.0, 9.81, 0.0, 0.0, 0.0, 0.0, s, v) for i, (b, a, s, v) in enumerate(rows)
    ]
    import decimal

    typed = [
        tuple(decimal.Decimal(str(x)) if j in (2, 10) and x is not None else x for j, x in enumerate(r))
        for r in full
    ]
    return spark.createDataFrame(typed, SENSOR_SCHEMA)


def test_speed_rule_drops_missing_negative_standing_and_glitch_speeds(spark):
    df = _readings(spark, [(1, 5.0, 1.0, v) for v in (None, -1.0, 0.0, 10.0, 200.0)])
    got = curation.sensor_drop_outliers(df).collect()
    assert [r["speed"] for r in got] == [36.0]


def test_row_filter_runs_before_trip_mean(spark):
    df = _readings(spark, [(1, 5.0, 10.0, 5.0), (1, 5.0, 100000.0, 5.0)])
    assert [r["sec"] for r in curation.sensor_drop_outliers(df).collect()] == [10.0]


def test_trip_mean_runs_before_speed_filter(spark):
    df = _readings(spark, [(1, 5.0, 10.0, 5.0), (1, 5.0, 9000.0, 0.0)])
    assert curation.sensor_drop_outliers(df).count() == 0


def test_trip_accuracy_filter_skips_nulls_and_drops_trips_without_accuracy(spark):
    df = _readings(spark, [(1, 59.0, 1.0, 5.0), (1, None, 2.0, 5.0), (2, 60.0, 1.0, 5.0), (3, None, 1.0, 5.0)])
    kept = curation.filter_trips_by_mean(df, "accuracy", 60)
    assert sorted(r["sensor_id"] for r in kept.collect()) == [1, 2]


def test_drop_reasons_and_kept_rows_cover_every_reading(spark):
    df = _readings(
        spark,
        [(1, 5.0, None, 5.0), (1, 5.0, 100000.0, 5.0), (1, 5.0, 3.0, 0.0), (1, 5.0, 4.0, 7.0),
         (2, 5.0, 6000.0, 5.0), (3, 80.0, 1.0, 5.0), (None, 5.0, 1.0, 5.0)],
    )
    reasons = {r["sensor_id"]: r["reason"] for r in curation.reading_drop_reasons(df).collect()}
    kept = {r["sensor_id"] for r in curation.sensor_drop_outliers(df).collect()}
    assert reasons == {
        1: "null_sec",
        2: "sec_too_large",
        3: "speed_out_of_range",
        5: "trip_mean_sec",
        6: "trip_mean_accuracy",
        7: "trip_mean_sec",
    }
    assert kept == {4}


def test_label_codes_follow_code_point_order(spark):
    df = spark.createDataFrame(
        [(1, "Kia"), (2, "Audi"), (3, "Kia"), (4, "BMW"), (5, None)], "driver_id long, car_brand string"
    )
    from cabsafe.operators.encoding import apply_codes, fit_codes

    codes = fit_codes(df, ["car_brand"])
    got = {r["driver_id"]: r["car_brand"] for r in apply_codes(df, codes, ["car_brand"]).collect()}
    assert got == {1: 2, 2: 0, 3: 2, 4: 1, 5: None}


def test_curated_label_treats_missing_as_dangerous(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 1, None)], "bookingid long, driver_id long, label int")
    got = [r["label"] for r in curation.curate_safety(df).orderBy("bookingid").collect()]
    assert got == [False, True, True, True]

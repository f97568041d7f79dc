"""The trip danger classifier: features against a brute-force count, held-out accuracy, coverage."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cabsafe.plans.classifier import classify_trips, holdout_auc, labelled_features, trip_features
from cabsafe.schemas import SAFETY_SCHEMA, SENSOR_SCHEMA

_SENSOR_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SENSOR_SCHEMA.fields)
_SAFETY_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SAFETY_SCHEMA.fields)


def _made_up_trips(trips: int = 240, readings: int = 15, seed: int = 3):
    """Made-up trips for the test: dangerous ones swerve and brake harder (wider gyro and acc spread)."""
    rng = np.random.default_rng(seed)
    sensor_rows, trip_rows = [], []
    sid = 0
    for t in range(trips):
        booking = 1000 + 7 * t
        label = int(t % 3 == 0)
        trip_rows.append((booking, 10 + t % 11, label))
        spread = 2.5 if label else 0.4
        for k in range(readings):
            sid += 3  # sparse keys
            gx, gy, gz = rng.normal(0.0, spread * 0.3, 3)
            ax, ay, az = rng.normal(0.0, spread, 3) + np.array([0.0, 9.8, 0.0])
            speed = float(abs(rng.normal(12.0 + 6.0 * label, 2.0 + 4.0 * label)))
            sensor_rows.append(
                (sid, booking, None, float(rng.uniform(0, 360)), float(ax), float(ay), float(az),
                 float(gx), float(gy), float(gz), None, speed)
            )
    return trip_rows, sensor_rows


def _frames(spark, trip_rows, sensor_rows):
    trips = spark.createDataFrame(trip_rows, _SAFETY_DDL)
    sensor = spark.createDataFrame(sensor_rows, _SENSOR_DDL).withColumns(
        {"accuracy": F.lit(5).cast("decimal(8,4)"), "sec": (F.col("sensor_id") % 1000).cast("decimal(12,1)")}
    )
    return trips, sensor


def test_features_match_a_brute_force_count(spark):
    rows = [
        (1, 10, 4.0, 0.0, 3.0, 0.0, 4.0, 1.0, 2.0, 2.0, 0.0, 5.0),
        (2, 10, 6.0, 90.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 10.0, -1.0),  # no GPS fix: speed left out
        (3, 10, None, 180.0, 1.0, 2.0, 2.0, None, 1.0, 1.0, 20.0, 7.0),
        (4, 11, 9.0, None, 0.0, 3.0, 4.0, 0.0, 0.0, 1.0, 5.0, float("nan")),
        (5, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),  # no trip: ignored
    ]
    sensor = spark.createDataFrame(rows, _SENSOR_DDL.replace("decimal(8,4)", "double").replace(
        "decimal(12,1)", "double"))
    got = {r["bookingid"]: r.asDict() for r in trip_features(sensor).collect()}
    assert set(got) == {10, 11}

    pdf = pd.DataFrame(rows, columns=[f.name for f in SENSOR_SCHEMA.fields])
    pdf = pdf[pdf["bookingid"].notna()]
    for booking, g in pdf.groupby("bookingid"):
        speed = g["speed"].where(g["speed"] >= 0).dropna()
        acc = np.sqrt(g["acc_x"] ** 2 + g["acc_y"] ** 2 + g["acc_z"] ** 2).dropna()
        gyro = np.sqrt(g["gyro_x"] ** 2 + g["gyro_y"] ** 2 + g["gyro_z"] ** 2).dropna()
        want = {
            "readings": float(len(g)),
            "duration": g["sec"].max() - g["sec"].min(),
            "speed_mean": speed.mean() if len(speed) else None,
            "speed_max": speed.max() if len(speed) else None,
            "acc_mean": acc.mean(),
            "acc_max": acc.max(),
            "gyro_mean": gyro.mean() if len(gyro) else None,
            "gyro_std": gyro.std(ddof=1) if len(gyro) > 1 else None,
            "accuracy_mean": g["accuracy"].mean(),
            "bearing_std": g["bearing"].std(ddof=1) if g["bearing"].count() > 1 else None,
        }
        have = got[int(booking)]
        for name, value in want.items():
            if value is None or (isinstance(value, float) and math.isnan(value)):
                assert have[name] is None, (booking, name)
            else:
                assert math.isclose(have[name], value, rel_tol=1e-9, abs_tol=1e-12), (booking, name)


def test_held_out_trips_are_told_apart(spark):
    trips, sensor = _frames(spark, *_made_up_trips())
    rows = labelled_features(trips, trip_features(sensor))
    assert holdout_auc(rows, test_fraction=0.25) > 0.95


def test_every_trip_is_scored_labelled_or_not(spark):
    trip_rows, sensor_rows = _made_up_trips(trips=90)
    extra = [
        (1, 99, None),  # unlabelled, no readings
        (2, 99, 2),  # a label outside 0/1 counts as unlabelled
        (3, 99, 0),  # labelled, no readings
    ]
    extra_readings = [
        (10**9, 2, None, 1.0, 0.1, 9.8, 0.1, 0.0, 0.0, 0.0, None, 11.0),
        (10**9 + 1, 2, None, 1.0, 3.0, 12.0, -2.0, 0.9, -0.7, 0.5, None, 30.0),
    ]
    trips, sensor = _frames(spark, trip_rows + extra, sensor_rows + extra_readings)
    out = classify_trips(trips, sensor)
    assert out.columns == [
        "bookingid", "driver_id", "label", "labelled", "readings", "probability", "predicted"
    ]
    got = {r["bookingid"]: r for r in out.collect()}
    assert len(got) == len(trip_rows) + len(extra)
    assert not got[1]["labelled"] and not got[2]["labelled"] and got[3]["labelled"]
    assert got[1]["readings"] == 0 and got[2]["readings"] == 2
    for r in got.values():
        assert 0.0 <= r["probability"] <= 1.0
        assert r["predicted"] == (r["probability"] > 0.5)
    labelled = [r for r in got.values() if r["labelled"] and r["readings"] > 0]
    accuracy = sum(r["predicted"] == (r["label"] == 1) for r in labelled) / len(labelled)
    assert accuracy > 0.9

"""Hand-worked trips for episodes, exposure, calibration, copies and accuracy profiles; all readings are made up."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from cabsafe.operators.copies import drop_copies
from cabsafe.operators.sequences import running_count
from cabsafe.plans import driving, metrics
from cabsafe.schemas import SAFETY_SCHEMA, SENSOR_SCHEMA

COLUMNS = [f.name for f in SENSOR_SCHEMA.fields]


def readings(spark, rows):
    """Readings from dicts; numbers of decimal columns are converted."""
    def value(row, c):
        v = row.get(c)
        return Decimal(str(v)) if v is not None and c in ("sec", "accuracy") else v

    return spark.createDataFrame([tuple(value({"sensor_id": i, **r}, c) for c in COLUMNS) for i, r in enumerate(rows)], SENSOR_SCHEMA)


def trips(spark, rows):
    return spark.createDataFrame(rows, SAFETY_SCHEMA)


def turning(trip, sec, gyro):
    return {"bookingid": trip, "sec": sec, "gyro_x": gyro, "gyro_y": 0.0, "gyro_z": 0.0}


def test_a_run_over_block_edges_is_one_episode(spark):
    calm = [turning(2, s, 0.01 * (-1) ** s) for s in range(3000)]
    # Trip 1 shakes from second 50 to 250, over several blocks, once more at 400, and twice within second 500.
    shaking = [turning(1, s, 9.0 + s / 1000 if 50 <= s <= 250 or s == 400 else 0.0) for s in range(0, 450, 10)]
    shaking += [turning(1, 500, 9.0), turning(1, 500, 0.0), turning(1, 500, 9.5), turning(1, 500, None), turning(1, 200_000, 9.0), turning(None, 1, 9.0), turning(1, None, 9.0)]
    found = driving.gyro_anomaly_episodes(trips(spark, [(2, 7, 0)]), readings(spark, calm + shaking)).orderBy("episode").collect()
    assert [(r.bookingid, r.episode, r.driver_id, int(r.first_sec), int(r.last_sec), r.readings) for r in found] == [
        (1, 1, None, 50, 250, 21), (1, 2, None, 400, 400, 1), (1, 3, None, 500, 500, 1), (1, 4, None, 500, 500, 1),
    ]
    assert found[0].max_deviation == pytest.approx(9.25, abs=0.2)


def test_running_count_does_not_depend_on_blocks(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS k", "id AS at", "id % 7 = 0 AS hit")
    counts = []
    for width in (1, 10, 10_000):
        found = running_count(rows.selectExpr("*", f"floor(at / {width}) AS block"), "n", "k", "block", ["at"], rows.hit)
        counts.append({r["at"]: r.n for r in found.collect()})
    assert counts[0] == counts[1] == counts[2]
    assert counts[0] == {i: sum(j % 7 == 0 for j in range(i % 3, i + 1, 3)) for i in range(1000)}


def test_exposure_is_worked_out_by_hand_and_ignores_resent_readings(spark):
    def moving(trip, sec, speed):
        return {"bookingid": trip, "sec": sec, "speed": speed}

    # Trip 1: 10 s at a mean of 20 m/s, 60 s standing, then a gap of 60.1 s. Trip 2 stands still. Trip 3 has no driver.
    rows = [moving(1, 0, 10.0), moving(1, 0, 30.0), moving(1, 10, 0.0), moving(1, 70, 5.0), moving(1, 130.1, 5.0), moving(1, 5, -1.0), moving(1, 6, 250.0)]
    rows += [moving(2, 0, 0.0), moving(2, 30, 0.0), moving(3, 0, 9.0), moving(3, 9, 9.0), moving(None, 1, 9.0)]
    drivers = spark.createDataFrame([(5,), (6,)], "driver_id long")
    driven = trips(spark, [(1, 5, 1), (2, 5, 1), (3, None, 1)])
    once = driving.driver_exposure_report(drivers, driven, readings(spark, rows)).collect()
    assert [tuple(r) for r in once] == [(5, 1, 1, 0.2, pytest.approx(70 / 3600), pytest.approx(5000.0))]
    assert driving.driver_exposure_report(drivers, driven, readings(spark, rows * 2)).collect() == once


def test_harsh_manoeuvres_are_worked_out_by_hand_and_ignore_resent_readings(spark):
    def moving(trip, sec, speed, bearing=None):
        return {"bookingid": trip, "sec": sec, "speed": speed, "bearing": bearing}

    # Trip 1 brakes at 5 m/s², turns by 20° across north in 1 s, then speeds up after a gap. Trip 2 has one reading.
    rows = [moving(1, 0, 30.0, 90.0), moving(1, 2, 20.0, 90.0), moving(1, 3, 20.0, 350.0), moving(1, 4, 20.0, 10.0), moving(1, 4, 0.0, 200.0)]
    rows += [moving(1, 14.1, 20.0, 10.0), moving(1, 15.1, 24.5), moving(1, 16.1, 28.5, float("nan")), moving(1, 17, -1.0), moving(2, 5, 9.0), moving(None, 1, 1.0), moving(None, 2, 9.0)]
    # Steps: 0-2, 2-3 (a turn of 100°), 3-4, 14.1-15.1 and 15.1-16.1, whose 4 m/s² are not above the limit.
    assert [tuple(r) for r in driving.trip_harsh_manoeuvres(readings(spark, rows)).collect()] == [(1, 5, 1, 1, 2)]
    assert [tuple(r) for r in driving.trip_harsh_manoeuvres(readings(spark, rows * 2)).collect()] == [(1, 5, 1, 1, 2)]


def test_grid_is_worked_out_by_hand(spark):
    def at(sec, trip=1, **measures):
        return {"bookingid": trip, "sec": sec, **measures}

    rows = [at(0.5, speed=1.0, acc_x=5.0), at(2.5, speed=5.0), at(2.5, speed=7.0), at(2.5, speed=900.0), at(4, gyro_x=2.0), at(4.5, speed=float("nan"))]
    # Speed is known next 60 s later, acceleration only 60.1 s later; trip 2 has no value on a whole second.
    rows += [at(60.6, acc_x=9.0), at(62.5, speed=6.0), at(200, speed=3.0), at(0.5, 2, speed=1.0), at(1, None, speed=1.0), at(None, speed=1.0), at(-1, speed=1.0)]
    found = {r.second: r for r in driving.resample_trips(readings(spark, rows).repartition(3)).collect()}
    assert sorted(found) == [*range(1, 63), 200] and {r.bookingid for r in found.values()} == {1}
    assert [found[t].speed for t in (1, 2, 3, 62, 200)] == [pytest.approx(v) for v in (2.25, 4.75, 6.0, 6.0, 3.0)]
    assert [t for t, r in found.items() if r.gyro_x is not None] == [4] and {r.acc_x for r in found.values()} == {None}


def test_trips_are_dealt_out_with_plain_measures_only(spark):
    """A moment has ten numbers of eight bytes; what is derived from them stays within a task."""
    node = driving.resample_trips(readings(spark, []))._jdf.queryExecution().executedPlan().initialPlan()
    while "Exchange" not in node.nodeName():
        node = node.children().head()
    assert node.schema().defaultSize() == 80


def test_moments_of_several_readings_have_their_mean(spark):
    rows = [{"bookingid": 1, "sec": 5, "acc_x": v, "acc_y": -0.0, "acc_z": z} for v, z in ((0.1, None), (0.1, math.inf), (0.1, -math.inf))]
    rows += [{"bookingid": 1, "sec": 6, "acc_x": v} for v in (1.0, 2.0, None, 6.0)] + [{"bookingid": 1, "sec": 7}]
    first, second = driving.resample_trips(readings(spark, rows)).orderBy("second").collect()
    assert (first.acc_x, math.copysign(1, first.acc_y), first.acc_z, first.speed) == (0.1, -1, math.inf, None)
    assert (second.second, second.acc_x, second.acc_y) == (6, 3.0, None)


def test_calibration_finds_units_and_gravity(spark):
    def at(trip, *axes):
        return {"bookingid": trip, "acc_x": axes[0], "acc_y": axes[1], "acc_z": axes[2]}

    rows = [at(1, 0.0, 0.0, 1.0), at(1, 0.0, 0.5, 1.0), at(1, None, 0.1, 1.0), at(2, 9.0, 3.0, 0.0), at(2, 9.0, 5.0, 2.0), at(3, 0.1, None, 0.2), at(None, 0.1, 0.1, 0.1)]
    got = {r.sensor_id: r for r in driving.calibrate_acceleration(readings(spark, rows)).collect()}
    assert [got[i].recorded_in_g for i in range(7)] == [True, True, True, False, False, None, None]
    assert got[1].acc_y == pytest.approx(4.905) and got[2].acc_x is None and got[2].acc_z == pytest.approx(9.81)
    assert got[0].motion_acceleration == pytest.approx(0.25 * 9.81) and got[3].motion_acceleration == pytest.approx(math.sqrt(2))
    assert [got[i].motion_acceleration for i in (2, 5, 6)] == [None] * 3 and got[5].acc_x == 0.1
    swapped = [r | {"acc_x": r["acc_z"], "acc_z": r["acc_x"]} for r in rows]
    for r in driving.calibrate_acceleration(readings(spark, swapped)).collect():
        assert r.motion_acceleration == (None if got[r.sensor_id].motion_acceleration is None else pytest.approx(got[r.sensor_id].motion_acceleration))


def test_copies_go_and_the_first_stays_as_given(spark):
    rows = [(5, 1, -0.0, None), (3, 1, 0.0, None), (-4, 1, -0.0, None), (9, 1, 0.0, "x"), (8, None, None, None), (7, None, None, None), (6, 2, float("nan"), "")]
    df = spark.createDataFrame(rows, "id long, trip long, speed double, note string")
    kept = drop_copies(df.repartition(5), "id")
    found = {r.id: r for r in kept.collect()}
    assert found.keys() == {-4, 9, 7, 6}
    assert math.copysign(1, found[-4].speed) == -1 and math.copysign(1, found[9].speed) == 1
    assert kept.schema == df.schema and drop_copies(kept, "id").count() == 4


def test_accuracy_profile_includes_drivers_outside_the_roster(spark):
    rows = [{"bookingid": 1, "accuracy": 6.0, "sec": 1}, {"bookingid": 1, "accuracy": None, "sec": 2}, {"bookingid": 2, "accuracy": None, "sec": None}]
    found = metrics.driver_accuracy_profile(trips(spark, [(1, 404, 0), (2, 5, 0), (3, 6, 0)]), readings(spark, rows)).orderBy("driver_id")
    assert [tuple(r) for r in found.collect()] == [(5, None, None, "inaccurate"), (404, 6.0, 3.0, "highly accurate")]

"""What happened on a trip: acceleration, anomalous stretches, harsh manoeuvres, an even time grid, and distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsafe.functions import vector_magnitude
from cabsafe.operators.sequences import running_count
from cabsafe.plans import metrics
from cabsafe.plans.curation import MAX_SEC, SPEED_HIGH

GRAVITY = 9.81
AXES = ("acc_x", "acc_y", "acc_z")
#: Seconds of a trip that one task orders at once.
BLOCK_SECONDS = 60
#: A longer step between two readings is a gap in the recording.
MAX_STEP_SECONDS = 60
#: Two readings further apart say nothing about a manoeuvre between them.
MAX_MANOEUVRE_SECONDS = 10
#: Acceleration along or across the road, in m/s², from which a manoeuvre is harsh.
HARSH = 4.0
#: Measures are drawn straight between two known values at most this many seconds apart.
MAX_BRIDGED_SECONDS = 60
GRID_MEASURES = ("accuracy", *AXES, "gyro_x", "gyro_y", "gyro_z", "speed")
METRES_PER_KM = 1000
SECONDS_PER_HOUR = 3600


# ---------------------------------------------------------------- acceleration


def trip_gravity(sensor: DataFrame) -> DataFrame:
    """Per trip with complete readings: recorded_in_g, and the mean of each axis in m/s² as gravity_x to gravity_z.

    A trip whose mean total acceleration is below half of gravity was recorded in g.
    """
    complete = sensor.where(" AND ".join(f"{a} IS NOT NULL" for a in ("bookingid", *AXES)))
    means = complete.groupBy("bookingid").agg(F.avg(vector_magnitude(*AXES)).alias("total"), *[F.avg(a).alias(a) for a in AXES])
    in_g = F.col("total") < GRAVITY / 2
    return means.select(
        "bookingid", in_g.alias("recorded_in_g"), *[(F.col(a) * _unit(in_g)).alias(a.replace("acc", "gravity")) for a in AXES]
    )


def _unit(in_g: Column) -> Column:
    return F.when(in_g, F.lit(GRAVITY)).otherwise(F.lit(1.0))


def calibrate_acceleration(sensor: DataFrame) -> DataFrame:
    """Every reading's acceleration in m/s², and how far it is from its trip's gravity.

    Motion is a distance between vectors, so it does not depend on how the phone was mounted. It is NULL
    for an incomplete reading; without a trip, or in a trip without complete readings, nothing is known
    about units either. The trips are stored first, so that the join can be split where one is very long.
    """
    read = sensor.select("sensor_id", "bookingid", *AXES).join(trip_gravity(sensor).checkpoint(), "bookingid", "left")
    converted = read.withColumns({a: F.col(a) * _unit(F.col("recorded_in_g")) for a in AXES})
    motion = vector_magnitude(*[F.col(a) - F.col(a.replace("acc", "gravity")) for a in AXES])
    return converted.select("sensor_id", "bookingid", *AXES, "recorded_in_g", motion.alias("motion_acceleration"))


# ---------------------------------------------------------------- anomalous stretches


def gyro_anomaly_episodes(trips: DataFrame, sensor: DataFrame) -> DataFrame:
    """Unbroken runs of readings whose gyroscope deviation is above the anomaly threshold.

    Readings follow one another by sec, then sensor_id; those without a plausible sec or a deviation are
    left out first. Two anomalous readings are in one run when as many normal ones lie before each. The
    count goes across blocks of a trip, so a run over a block's edge stays whole.
    """
    _, threshold = metrics.gyro_analysis(sensor)
    readings = (
        metrics.reading_deviation(sensor)
        .where(F.col("bookingid").isNotNull() & (F.col("sec") < MAX_SEC) & F.col("deviation").isNotNull())
        .select("bookingid", "sec", "sensor_id", "deviation", (F.col("deviation") > threshold).alias("anomalous"))
        .withColumn("block", F.floor(F.col("sec") / BLOCK_SECONDS))
    )
    runs = (
        running_count(readings, "run", "bookingid", "block", ["sec", "sensor_id"], ~F.col("anomalous"))
        .where("anomalous")
        .groupBy("bookingid", "run")
        .agg(
            F.min("block").alias("block"), F.min("sec").alias("first_sec"), F.max("sec").alias("last_sec"),
            F.count(F.lit(1)).alias("readings"), F.max("deviation").alias("max_deviation"),
        )
        .checkpoint()
    )
    numbered = running_count(runs, "episode", "bookingid", "block", ["run"])
    return numbered.join(trips.select("bookingid", "driver_id"), "bookingid", "left").select(
        "bookingid", "episode", "driver_id", "first_sec", "last_sec", "readings", "max_deviation"
    )


# ---------------------------------------------------------------- harsh manoeuvres


def trip_harsh_manoeuvres(sensor: DataFrame) -> DataFrame:
    """Per trip with two readings close in time: steps between them, and how many were harsh.

    Speed along the road and heading come from GPS, so the phone's mounting plays no part. Of several
    readings of one moment the first delivered counts, which leaves at most a million for each trip.
    Without a heading there is no cornering.
    """
    moments = (
        sensor.where(F.col("bookingid").isNotNull())
        .where((F.col("sec") >= 0) & (F.col("sec") < MAX_SEC) & (F.col("speed") >= 0) & (F.col("speed") < SPEED_HIGH))
        .groupBy("bookingid", "sec")
        .agg(F.min_by("speed", "sensor_id").alias("speed"), F.min_by(F.nanvl("bearing", F.lit(None)), "sensor_id").alias("bearing"))
    )
    order = Window.partitionBy("bookingid").orderBy("sec")
    ahead = {f"next_{c}": F.lead(c).over(order) for c in ("sec", "speed", "bearing")}
    steps = moments.withColumns(ahead).where(F.col("next_sec") - F.col("sec") <= MAX_MANOEUVRE_SECONDS)
    seconds = (F.col("next_sec") - F.col("sec")).cast("double")
    along = (F.col("next_speed") - F.col("speed")) / seconds
    apart = F.abs(F.col("next_bearing") - F.col("bearing")) % 360
    across = (F.col("speed") + F.col("next_speed")) / 2 * F.radians(F.least(apart, 360 - apart)) / seconds
    return steps.groupBy("bookingid").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(along < -HARSH).alias("hard_brakings"),
        F.count_if(along > HARSH).alias("hard_accelerations"),
        F.count_if(across > HARSH).alias("hard_cornerings"),
    )


# ---------------------------------------------------------------- even time grid


def resample_trips(sensor: DataFrame) -> DataFrame:
    """Each trip's measures at every whole second at which at least one has a value.

    Readings of one moment are averaged first, so a trip has at most a million moments to order. Each
    moment then knows the last value of a measure up to it and the next one after it, and answers for
    the whole seconds before the next moment. NaN and implausible speeds count as unknown.
    """
    known = {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in GRID_MEASURES}
    known["speed"] = F.when((known["speed"] >= 0) & (known["speed"] < SPEED_HIGH), known["speed"])
    # Measures stand side by side for each function: most moments have one reading, whose equal runs compress well.
    parts = [F.expr(f"{f}({c})").alias(f"{c}_{f}") for f in ("min", "max", "sum", "count") for c in GRID_MEASURES]
    moments = (
        sensor.where(F.col("bookingid").isNotNull() & (F.col("sec") >= 0) & (F.col("sec") < MAX_SEC))
        .select("bookingid", "sec", *[v.alias(c) for c, v in known.items()])
        .groupBy("bookingid", "sec")
        .agg(*parts)
        .select("bookingid", "sec", *[_mean_within(c).alias(c) for c in GRID_MEASURES])
    )
    # Dealt out as they are: what the windows derive from a moment would more than double its size on the way.
    dealt = moments.repartition("bookingid")
    point = {f"{c}_time": F.when(F.col(c).isNotNull(), F.col("sec").cast("double")) for c in GRID_MEASURES}
    point |= {f"{c}_value": F.col(c) for c in GRID_MEASURES}
    trip = Window.partitionBy("bookingid")
    so_far = trip.orderBy("sec").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = trip.orderBy(F.desc("sec")).rowsBetween(Window.unboundedPreceding, -1)
    around = dealt.select(
        "bookingid", "sec", F.lead("sec").over(trip.orderBy("sec")).alias("next_sec"),
        *[F.last(p, ignorenulls=True).over(so_far).alias(f"{c}_before") for c, p in point.items()],
        *[F.last(p, ignorenulls=True).over(to_come).alias(f"{c}_after") for c, p in point.items()],
    )
    # No measure is known across a longer gap, so only the moment itself may fall on a whole second.
    last = F.when(F.col("next_sec") - F.col("sec") <= MAX_BRIDGED_SECONDS, F.ceil("next_sec") - 1).otherwise(F.floor("sec")).cast("int")
    first = F.ceil("sec").cast("int")
    seconds = around.where(first <= last).withColumn("second", F.explode(F.sequence(first, last)))
    return seconds.select("bookingid", "second", *[_at_second(c).alias(c) for c in GRID_MEASURES]).dropna("all", subset=list(GRID_MEASURES))


def _mean_within(measure: str) -> Column:
    """The mean of a moment's values, held within their range, which a rounded mean may leave."""
    low, high, total, n = (F.col(f"{measure}_{f}") for f in ("min", "max", "sum", "count"))
    return F.when(low < high, F.greatest(low, F.least(high, F.try_divide(total, n)))).otherwise(low)


def _at_second(measure: str) -> Column:
    """The value measured at ``second``, or on the straight line between its neighbours."""
    t0, v0, t1, v1 = (F.col(f"{measure}_{c}") for c in ("time_before", "value_before", "time_after", "value_after"))
    line = v0 + (v1 - v0) * ((F.col("second") - t0) / (t1 - t0))
    # Times have one decimal; the margin takes up what their difference loses as a double.
    bridged = t1 - t0 < MAX_BRIDGED_SECONDS + 0.05
    return F.when(t0 == F.col("second"), v0).when(bridged, F.greatest(F.least(v0, v1), F.least(F.greatest(v0, v1), line)))


# ---------------------------------------------------------------- distance and time


def trip_exposure(sensor: DataFrame) -> DataFrame:
    """Per trip with a plausible reading: metres driven and seconds recorded.

    Readings of one moment count once, with their mean speed. Moments have one decimal and end before
    the largest plausible offset, so a trip has at most a million of them, however many readings it has.
    """
    moments = (
        sensor.where(F.col("bookingid").isNotNull())
        .where((F.col("sec") >= 0) & (F.col("sec") < MAX_SEC) & (F.col("speed") >= 0) & (F.col("speed") < SPEED_HIGH))
        .groupBy("bookingid", "sec")
        .agg(F.avg("speed").alias("speed"))
    )
    step = F.lead("sec").over(Window.partitionBy("bookingid").orderBy("sec")) - F.col("sec")
    steps = moments.withColumn("step", step).where(F.col("step") <= MAX_STEP_SECONDS)
    return steps.groupBy("bookingid").agg(
        F.sum(F.col("speed") * F.col("step").cast("double")).alias("metres"), F.sum("step").cast("double").alias("seconds")
    )


def driver_exposure_report(drivers: DataFrame, trips: DataFrame, sensor: DataFrame) -> DataFrame:
    """Distance, time on the road and dangerous trips per 1,000 km of each loaded driver who drove.

    Only trips of a distance above 0 count.
    """
    driven = trip_exposure(sensor).where(F.col("metres") > 0).join(trips.where(F.col("driver_id").isNotNull()), "bookingid")
    totals = driven.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("label") == 1).alias("dangerous_trips"),
        (F.sum("metres") / METRES_PER_KM).alias("distance_km"),
        (F.sum("seconds") / SECONDS_PER_HOUR).alias("recorded_hours"),
    )
    rate = F.col("dangerous_trips") / F.col("distance_km") * 1000
    return totals.join(drivers.select("driver_id"), "driver_id", "left_semi").withColumn("dangerous_trips_per_1000_km", rate)

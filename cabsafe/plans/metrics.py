"""Trip- and driver-level measures the reports are built from.

Readings are always reduced to one row per trip before they meet the trip or driver tables, so joins
run at trip grain and a trip with a large share of the readings only costs map-side combining.
Inputs are the loaded tables: ``drivers`` and ``trips`` with unique keys, ``sensor`` with every reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsafe.functions import gyro_deviation, net_acceleration, percent_ratio
from cabsafe.operators.numbering import number_rows
from cabsafe.schemas import TRIP_MEASURES
from cabsafe.session import checkpoint_dir

CENTRE_LAST_TRIP = "last_trip"
CENTRE_GLOBAL = "global"
SIGMA_K = 2.0


# ---------------------------------------------------------------- trips and danger rates


def danger_rate(trips: DataFrame) -> DataFrame:
    """Per non-NULL driver_id: trips, label_sum (NULL labels add nothing), percent_danger."""
    return (
        trips.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count("bookingid").alias("trips"),
            F.sum("label").cast("long").alias("label_sum"),
        )
        .withColumn("percent_danger", percent_ratio("label_sum", "trips"))
    )


def driver_danger_rate(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Danger rate of the loaded drivers with at least one trip."""
    return danger_rate(trips).join(drivers.select("driver_id"), "driver_id", "left_semi")


def trip_facts(sensor: DataFrame) -> DataFrame:
    """Per bookingid (readings without a trip kept as one group): every per-trip sum and count.

    One aggregation over the readings serves the trip totals, the trip means of the ten measures
    and the gyroscope centres, so jobs that need several of them scan the readings once. Columns:
    readings; ``s_<m>`` (DOUBLE sum) and ``n_<m>`` (count) per measure; net_sum, net_n; acc_sum and
    sec_sum as exact decimal sums.
    """
    net = net_acceleration("acc_x", "acc_y", "acc_z")
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in TRIP_MEASURES:
        x = F.col(m).cast("double")
        aggs += [F.sum(x).alias(f"s_{m}"), F.count(x).alias(f"n_{m}")]
    aggs += [
        F.sum(net).alias("net_sum"),
        F.count(net).alias("net_n"),
        F.sum("accuracy").alias("acc_sum"),
        F.sum("sec").alias("sec_sum"),
    ]
    return sensor.groupBy("bookingid").agg(*aggs)


def stored_trip_facts(sensor: DataFrame) -> DataFrame:
    """``trip_facts`` written once to the checkpoint folder (one row per trip).

    For work that runs several Spark jobs over the trip facts (sampled range partitioning, scalar
    subqueries, checkpoints), so that each job reads the stored trip rows instead of the readings.
    """
    checkpoint_dir(sensor.sparkSession)
    return trip_facts(sensor).checkpoint(eager=True)


def _facts(sensor: DataFrame | None, facts: DataFrame | None) -> DataFrame:
    return facts if facts is not None else trip_facts(sensor)


def trip_reading_totals(sensor: DataFrame | None, facts: DataFrame | None = None) -> DataFrame:
    """Per non-NULL bookingid: reading count and the sums and counts the reports average."""
    return (
        _facts(sensor, facts)
        .where(F.col("bookingid").isNotNull())
        .select(
            "bookingid",
            "readings",
            "net_sum",
            "net_n",
            F.col("s_speed").alias("speed_sum"),
            F.col("n_speed").alias("speed_n"),
            "acc_sum",
            F.col("n_accuracy").alias("acc_n"),
            "sec_sum",
        )
    )


def driver_reading_totals(
    trips: DataFrame, sensor: DataFrame | None, facts: DataFrame | None = None
) -> DataFrame:
    """Per non-NULL driver_id with readings: the trip totals summed over the driver's trips."""
    per_trip = trip_reading_totals(sensor, facts).join(
        trips.select("bookingid", "driver_id").where(F.col("driver_id").isNotNull()), "bookingid"
    )
    return per_trip.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("trips_with_readings"),
        F.sum("readings").alias("readings"),
        F.sum("net_sum").alias("net_sum"),
        F.sum("net_n").alias("net_n"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.sum("acc_sum").alias("acc_sum"),
        F.sum("acc_n").alias("acc_n"),
        F.sum("sec_sum").alias("sec_sum"),
    )


def accuracy_band(acc_sum: str = "acc_sum", acc_n: str = "acc_n") -> Column:
    """Accuracy band of a mean given as an exact sum and count (no rounding at the band edges)."""
    s, n = F.col(acc_sum), F.col(acc_n)
    return (
        F.when((n > 0) & (s < F.lit(7) * n), "highly accurate")
        .when((n > 0) & (s < F.lit(17) * n), "moderately accurate")
        .otherwise("inaccurate")
    )


def driver_accuracy_profile(trips: DataFrame, sensor: DataFrame) -> DataFrame:
    """Per driver with readings: mean_accuracy, total_time (sum of sec), accuracy_category.

    Drivers come from the trips, so one that the roster does not know is profiled too.
    """
    return driver_reading_totals(trips, sensor).select(
        "driver_id",
        F.try_divide(F.col("acc_sum").cast("double"), F.col("acc_n").cast("double")).alias("mean_accuracy"),
        F.col("sec_sum").cast("double").alias("total_time"),
        accuracy_band().alias("accuracy_category"),
    )


# ---------------------------------------------------------------- danger ranking


def trip_averages(
    trips: DataFrame, sensor: DataFrame | None, facts: DataFrame | None = None
) -> DataFrame:
    """Means of the ten raw measures per trip with label 1 and at least one reading."""
    means = (
        _facts(sensor, facts)
        .where(F.col("bookingid").isNotNull())
        .select(
            "bookingid",
            *[
                F.try_divide(F.col(f"s_{m}"), F.col(f"n_{m}").cast("double")).alias(f"avg_{m}")
                for m in TRIP_MEASURES
            ],
        )
    )
    dangerous = trips.where(F.col("label") == 1).select("bookingid", "driver_id")
    return means.join(dangerous, "bookingid")


def danger_score(averages: DataFrame, corrected: bool) -> DataFrame:
    """Add ``score`` to the trip averages.

    As written, each term's minimum and maximum are taken over the trip itself, so every range is 0
    and the score is 0 (NULL if any mean is NULL). Corrected, they are taken over all the trips.
    """
    means = [F.col(f"avg_{m}") for m in TRIP_MEASURES]
    any_null = F.lit(False)
    for m in means:
        any_null = any_null | m.isNull()
    if not corrected:
        return averages.withColumn("score", F.when(~any_null, F.lit(0.0)))
    # One scalar subquery holds every range, so the trip averages are aggregated once for all terms.
    ranges = averages.agg(
        F.struct(
            *[F.min(m).alias(f"lo{i}") for i, m in enumerate(means)],
            *[F.max(m).alias(f"hi{i}") for i, m in enumerate(means)],
        ).alias("r")
    ).scalar()
    total = F.lit(0.0)
    for i, m in enumerate(means):
        lo = ranges.getField(f"lo{i}")
        hi = ranges.getField(f"hi{i}")
        total = total + F.when(hi == lo, F.lit(0.0)).otherwise((m - lo) / (hi - lo))
    return averages.withColumn("score", F.when(~any_null, total))


def trip_danger_rank(
    trips: DataFrame, sensor: DataFrame | None, corrected: bool = True, facts: DataFrame | None = None
) -> DataFrame:
    """bookingid, driver_id, score, danger_level: rank 1 to k, score descending (NULL last), then key.

    Ranking runs several jobs (range sampling, checkpoint, offsets), so the trip facts are stored
    first when none are given.
    """
    facts = facts if facts is not None else stored_trip_facts(sensor)
    scored = danger_score(trip_averages(trips, sensor, facts), corrected).select(
        "bookingid", "driver_id", "score"
    )
    return number_rows(
        scored,
        [F.col("score").desc_nulls_last(), F.col("bookingid").asc()],
        name="danger_level",
    )


def driver_danger_level(ranked: DataFrame) -> DataFrame:
    """Per non-NULL driver_id with ranked trips: ranked_trips and the mean rank danger_level."""
    return (
        ranked.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count("bookingid").alias("ranked_trips"),
            (F.sum("danger_level").cast("double") / F.count("bookingid")).alias("danger_level"),
        )
    )


# ---------------------------------------------------------------- gyroscope deviation


def gyro_centre(
    sensor: DataFrame, centre: str = CENTRE_GLOBAL, facts: DataFrame | None = None
) -> DataFrame:
    """One row: centre_x, centre_y, centre_z.

    ``global`` averages all readings; ``last_trip`` averages the readings of the highest bookingid
    that has readings. Each axis skips its NULLs. Given the trip facts, the centre is merged from
    their per-trip sums and counts instead of reading the readings again.
    """
    if facts is not None:
        rows = facts
        if centre == CENTRE_LAST_TRIP:
            rows = facts.where(F.col("bookingid") == facts.agg(F.max("bookingid")).scalar())
        elif centre != CENTRE_GLOBAL:
            raise ValueError(f"unknown centre {centre!r}")
        return rows.agg(
            *[
                F.try_divide(F.sum(f"s_gyro_{a}"), F.sum(f"n_gyro_{a}").cast("double")).alias(f"centre_{a}")
                for a in ("x", "y", "z")
            ]
        )
    readings = sensor
    if centre == CENTRE_LAST_TRIP:
        last = sensor.agg(F.max("bookingid")).scalar()
        readings = sensor.where(F.col("bookingid") == last)
    elif centre != CENTRE_GLOBAL:
        raise ValueError(f"unknown centre {centre!r}")
    return readings.agg(
        F.avg("gyro_x").alias("centre_x"),
        F.avg("gyro_y").alias("centre_y"),
        F.avg("gyro_z").alias("centre_z"),
    )


def _centre_fields(sensor: DataFrame, centre: str, facts: DataFrame | None) -> tuple[Column, Column, Column]:
    """The three centre coordinates as fields of one struct-valued scalar subquery."""
    c = gyro_centre(sensor, centre, facts).select(F.struct("centre_x", "centre_y", "centre_z")).scalar()
    return c.getField("centre_x"), c.getField("centre_y"), c.getField("centre_z")


def reading_deviation(
    sensor: DataFrame, centre: str = CENTRE_GLOBAL, facts: DataFrame | None = None
) -> DataFrame:
    """Every reading with ``deviation``, its distance from the centre (a scalar subquery)."""
    return sensor.withColumn(
        "deviation", gyro_deviation("gyro_x", "gyro_y", "gyro_z", *_centre_fields(sensor, centre, facts))
    )


def trip_deviation_partials(deviations: DataFrame) -> DataFrame:
    """Per bookingid (NULL trips kept as one group): readings, deviation count, mean, max and M2.

    M2 is the sum of squared distances from the trip mean. The trip table and the reading-level
    threshold both come from this one aggregation, so the readings are scanned once for both.
    """
    return deviations.groupBy("bookingid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("deviation").alias("dev_n"),
        F.avg("deviation").alias("mean_deviation"),
        F.max("deviation").alias("max_deviation"),
        (F.var_pop("deviation") * F.count("deviation")).alias("dev_m2"),
    )


def sigma_threshold_of(partials: DataFrame, k: float = SIGMA_K) -> DataFrame:
    """Mean plus ``k`` sample standard deviations over all readings, from per-trip partials.

    The groups are merged with the pairwise update of Chan et al.: the total M2 is the sum of the
    group M2 plus ``n_i * (mean_i - mean)²``, which keeps the precision of a one-pass variance.
    One row: readings_used, mean_deviation, stddev_deviation, threshold.
    """
    n = F.col("dev_n")
    totals = partials.agg(
        F.sum(n).alias("n"), F.sum(n * F.col("mean_deviation")).alias("s")
    ).select(F.col("n"), (F.col("s") / F.col("n")).alias("mean"))
    mean = totals.select("mean").scalar()
    spread = partials.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("readings_used"),
        F.sum(F.col("dev_m2") + n * (F.col("mean_deviation") - mean) * (F.col("mean_deviation") - mean)).alias("m2"),
    )
    std = F.when(F.col("readings_used") > 1, F.sqrt(F.col("m2") / (F.col("readings_used") - 1)))
    return spread.select(
        "readings_used",
        mean.alias("mean_deviation"),
        std.alias("stddev_deviation"),
    ).withColumn("threshold", F.col("mean_deviation") + F.lit(k) * F.col("stddev_deviation"))


def sigma_threshold(deviations: DataFrame, k: float = SIGMA_K) -> DataFrame:
    """One row over all readings: readings_used, mean_deviation, stddev_deviation, threshold."""
    return sigma_threshold_of(trip_deviation_partials(deviations), k)


def trips_of(partials: DataFrame) -> DataFrame:
    """Per non-NULL bookingid: readings, mean_deviation, max_deviation."""
    return partials.where(F.col("bookingid").isNotNull()).select(
        "bookingid", "readings", "mean_deviation", "max_deviation"
    )


def trip_gyro_deviation(deviations: DataFrame) -> DataFrame:
    """Per non-NULL bookingid: readings, mean_deviation, max_deviation."""
    return trips_of(trip_deviation_partials(deviations))


def driver_gyro_deviation(trip_devs: DataFrame, trips: DataFrame) -> DataFrame:
    """Per non-NULL driver_id: trips_with_readings and the unweighted mean of trip deviations."""
    return (
        trip_devs.join(trips.select("bookingid", "driver_id"), "bookingid")
        .where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("trips_with_readings"),
            F.avg("mean_deviation").alias("mean_trip_deviation"),
        )
    )


def anomalous_trip_summary(trip_devs: DataFrame, trips: DataFrame, threshold: Column) -> DataFrame:
    """Per non-NULL driver_id with trips above ``threshold``: anomalous_trips, max_trip_deviation."""
    return (
        trip_devs.where(F.col("mean_deviation") > threshold)
        .join(trips.select("bookingid", "driver_id"), "bookingid")
        .where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("anomalous_trips"),
            F.max("mean_deviation").alias("max_trip_deviation"),
        )
    )


def deviation_partials_by_centre(
    sensor: DataFrame, centres: tuple[str, ...], facts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Per-trip deviation partials for several centre modes from one pass over the readings.

    Each reading gets one deviation per centre, and one aggregation per trip computes the
    ``trip_deviation_partials`` columns of every mode; the result (one row per trip) is
    checkpointed, and each mode's partials are a projection of it.
    """
    checkpoint_dir(sensor.sparkSession)
    devs = sensor.select(
        "bookingid",
        *[
            gyro_deviation("gyro_x", "gyro_y", "gyro_z", *_centre_fields(sensor, c, facts)).alias(f"dev_{i}")
            for i, c in enumerate(centres)
        ],
    )
    aggs = [F.count(F.lit(1)).alias("readings")]
    for i in range(len(centres)):
        d = F.col(f"dev_{i}")
        aggs += [
            F.count(d).alias(f"dev_n_{i}"),
            F.avg(d).alias(f"mean_deviation_{i}"),
            F.max(d).alias(f"max_deviation_{i}"),
            (F.var_pop(d) * F.count(d)).alias(f"dev_m2_{i}"),
        ]
    stored = devs.groupBy("bookingid").agg(*aggs).checkpoint(eager=True)
    return {
        c: stored.select(
            "bookingid",
            "readings",
            *[F.col(f"{n}_{i}").alias(n) for n in ("dev_n", "mean_deviation", "max_deviation", "dev_m2")],
        )
        for i, c in enumerate(centres)
    }


def gyro_analysis(
    sensor: DataFrame,
    centre: str = CENTRE_GLOBAL,
    k: float = SIGMA_K,
    facts: DataFrame | None = None,
    partials: DataFrame | None = None,
):
    """(trip deviations, threshold column) for one centre mode.

    The per-trip partials (one row per trip) are checkpointed, so the readings are scanned once for
    the trip table and the threshold alike; each later use reads the stored trip rows. Partials made
    for several modes at once (``deviation_partials_by_centre``) may be passed in.
    """
    if partials is None:
        partials = deviation_partials_by_centre(sensor, (centre,), facts)[centre]
    threshold = sigma_threshold_of(partials, k).select("threshold").scalar()
    return trips_of(partials), threshold

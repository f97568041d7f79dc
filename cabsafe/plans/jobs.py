"""Runnable jobs: each takes a session and the folder holding the raw tables, and returns its result.

Raw tables are read with their declared schemas and loaded under the key rules of
``cabsafe.sources.loads`` wherever a job works on loaded data. The reporting date comes from
``spark.cabsafe.asOf`` (default 2024-01-01, see ``cabsafe.session``); stored output goes under the folder of
``spark.cabsafe.store.dir`` (default: the warehouse folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsafe.functions import (
    age_calendar_years,
    age_elapsed_years,
    car_age,
    car_age_category,
    clamp,
    experience_category,
    net_acceleration,
    percent_ratio,
    rating_category,
)
from cabsafe.operators.copies import drop_copies
from cabsafe.operators.numbering import number_rows
from cabsafe.plans import classifier, curation, driving, metrics, pipelines, profiling, reports, roster
from cabsafe.session import as_of_date, checkpoint_dir, new_run_id, store_dir
from cabsafe.operators.statistics import describe_numeric
from cabsafe.schemas import DRIVERS, PRIMARY_KEYS, RAW_SCHEMAS, REVIEWS, SAFETY, SENSOR
from cabsafe.sources import checks, chunks, loads, store, tables

# ---------------------------------------------------------------- inputs


def raw_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.read_drivers(spark, source_dir),
        tables.read_safety(spark, source_dir),
        tables.read_sensor(spark, source_dir),
    )


def loaded_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.load_drivers(tables.read_drivers(spark, source_dir)).accepted


def loaded_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.load_safety_status(tables.read_safety(spark, source_dir)).accepted


def loaded_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Loaded drivers, loaded trips and every reading."""
    return (
        loaded_drivers(spark, source_dir),
        loaded_trips(spark, source_dir),
        tables.read_sensor(spark, source_dir),
    )


def curated_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.curate_drivers(loaded_drivers(spark, source_dir), as_of_date(spark))


def decoded_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.decode_drivers(curated_drivers(spark, source_dir))


def curated_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.curate_safety(loaded_trips(spark, source_dir))


def curated_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.curate_sensors(tables.read_sensor(spark, source_dir))


def _run_base(spark: SparkSession, job: str) -> str:
    return f"{store_dir(spark)}/{job}"


# ---------------------------------------------------------------- loading and checks


def _store(spark: SparkSession, job: str, tables_: dict[str, DataFrame], run_id: str | None = None) -> DataFrame:
    """Store the tables of a job as one run; returns the stored rows of the first."""
    base, run_id = _run_base(spark, job), run_id or new_run_id()
    store.publish(spark, base, tables_, run_id=run_id)
    return spark.read.parquet(store.run_table_path(base, run_id, next(iter(tables_))))


def _store_drivers(spark: SparkSession, raw: DataFrame, run_id: str | None = None) -> DataFrame:
    result = loads.load_drivers(raw)
    return _store(spark, "load_drivers", {"drivers": result.accepted, "drivers_rejected": result.rejected}, run_id)


def _store_trips(spark: SparkSession, raw: DataFrame, raw_drivers: DataFrame, run_id: str | None = None) -> DataFrame:
    result = loads.load_safety_status(raw)
    unknown = loads.unknown_driver_trips(result.accepted, raw_drivers)
    kept = {"safety_status": result.accepted, "safety_status_rejected": result.rejected, "trips_with_unknown_driver": unknown}
    return _store(spark, "load_safety_status", kept, run_id)


def load_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store accepted drivers and quarantine the rejected rows; returns the stored accepted rows."""
    return _store_drivers(spark, tables.read_drivers(spark, source_dir))


def load_safety_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store accepted trips, quarantine key conflicts, report trips of unknown drivers."""
    return _store_trips(spark, tables.read_safety(spark, source_dir), tables.read_drivers(spark, source_dir))


def load_sensor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all readings of the sensor parts, unchanged, as one table; fails when a sensor_id repeats."""
    return _store(spark, "load_sensor", {"sensor": loads.load_sensor(spark, [tables.table_path(source_dir, "sensor")])})


def drop_resent_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings without the copies that a phone sent again under a new sensor_id."""
    return drop_copies(tables.read_sensor(spark, source_dir), PRIMARY_KEYS[SENSOR])


def erase_drivers(spark: SparkSession, source_dir: str, requests: DataFrame) -> DataFrame:
    """Erase the drivers in ``requests`` (driver_id) from all stored tables; table_name, rows_erased, rows_kept.

    What remains of the raw tables is stored, then loaded and curated again, so the newest run of every
    store, its quarantined rows and CSV copies included, has no erased row. The runs that may still have
    some, reports and profiles among them, are stored as ``runs_to_delete`` for the owner of the folder,
    since the store itself deletes nothing. Stopped part way, the job starts again from the raw tables.
    """
    raw = {name: tables.read_table(spark, source_dir, name) for name in RAW_SCHEMAS}
    run_id = new_run_id()
    checkpoint_dir(spark)
    _store(spark, "remaining", roster.without_drivers(raw, requests), run_id)
    left = {name: spark.read.parquet(store.run_table_path(_run_base(spark, "remaining"), run_id, name)) for name in raw}
    drivers = _store_drivers(spark, left[DRIVERS], run_id)
    trips = _store_trips(spark, left[SAFETY], left[DRIVERS], run_id)
    readings = _store(spark, "load_sensor", {"sensor": left[SENSOR]}, run_id)
    pipelines.run_etl(spark, drivers, trips, readings, _run_base(spark, "curated"), as_of_date(spark), run_id)
    _store(spark, "erasures", {"runs_to_delete": store.other_runs(spark, store_dir(spark), [run_id])}, run_id)
    counts = [(name, raw[name].count(), left[name].count()) for name in raw]
    return spark.createDataFrame([(n, given - kept, kept) for n, given, kept in counts], "table_name string, rows_erased long, rows_kept long")


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    drivers, trips, sensor = raw_tables(spark, source_dir)
    return (
        checks.primary_key_violations(drivers, "driver_id", "drivers")
        .unionByName(checks.primary_key_violations(trips, "bookingid", "safety_status"))
        .unionByName(checks.primary_key_violations(sensor, "sensor_id", "sensor"))
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    drivers, trips, sensor = raw_tables(spark, source_dir)
    return checks.foreign_key_violations(trips, drivers, "driver_id", "trip_driver").unionByName(
        checks.foreign_key_violations(sensor, trips, "bookingid", "reading_trip")
    )


def assign_reading_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    sensor = tables.read_sensor(spark, source_dir).select("sensor_id")
    return number_rows(sensor, [F.col("sensor_id").asc()], name="reading_id")


def extract_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract drivers and trips whole, typed as declared, and hand them to driver/trip curation."""
    drivers = tables.read_drivers(spark, source_dir)
    trips = tables.read_safety(spark, source_dir)
    base = _run_base(spark, "extract_source_tables")
    as_of = as_of_date(spark)
    store.publish(
        spark,
        base,
        {
            "drivers": curation.curate_drivers(loads.load_drivers(drivers).accepted, as_of),
            "safety": curation.curate_safety(loads.load_safety_status(trips).accepted),
        },
    )
    return spark.createDataFrame(
        [("drivers", drivers.count()), ("safety_status", trips.count())],
        "table_name string, rows bigint",
    )


def extract_sensor_chunked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract every reading, typed as declared, in key-range chunks of at most 100,000 rows."""
    return tables.read_table_chunked(
        spark, source_dir, SENSOR, PRIMARY_KEYS[SENSOR], chunks.DEFAULT_CHUNK_ROWS
    )


# ---------------------------------------------------------------- readings


def sensor_drop_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.sensor_drop_outliers(tables.read_sensor(spark, source_dir))


def reading_drop_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the readings that outlier removal drops, with their reason, beside the curated readings."""
    return _store(spark, "curated", {"reading_drops": curation.reading_drop_reasons(tables.read_sensor(spark, source_dir))})


def interpolate_trip_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.interpolate_trip_gaps(tables.read_sensor(spark, source_dir))


def sensor_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.sensor_features(tables.read_sensor(spark, source_dir)).select(
        "sensor_id", "bookingid", "hours", "total_acceleration"
    )


def curate_sensors(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_readings(spark, source_dir)


def sort_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_sensor(spark, source_dir).orderBy(
        F.col("bookingid").asc_nulls_last(), F.col("sec").asc_nulls_last(), F.col("sensor_id").asc()
    )


def filter_trips_by_mean_sec(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.filter_trips_by_mean(
        tables.read_sensor(spark, source_dir), "sec", curation.TRIP_MEAN_SEC_LIMIT
    )


def filter_trips_by_mean_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.filter_trips_by_mean(
        tables.read_sensor(spark, source_dir), "accuracy", curation.TRIP_MEAN_ACCURACY_LIMIT
    )


def clamp_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_sensor(spark, source_dir).select(
        "sensor_id", clamp("speed", curation.SPEED_LOW, curation.SPEED_HIGH).alias("speed")
    )


def dangerous_trip_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = loaded_trips(spark, source_dir).where(F.col("label") == 1).select("bookingid").checkpoint()
    sensor = tables.read_sensor(spark, source_dir)
    return sensor.join(trips, "bookingid", "left_semi").select(*sensor.columns)


def readings_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    drivers, trips, sensor = loaded_tables(spark, source_dir)
    cars = drivers.select("driver_id", "car_brand", "car_model_year", "driver_rating")
    driven = trips.join(cars, "driver_id", "left").checkpoint()
    return (
        sensor.join(driven, "bookingid", "left")
        .select(
            "sensor_id",
            "bookingid",
            "driver_id",
            "label",
            "car_brand",
            "car_model_year",
            "driver_rating",
            net_acceleration("acc_x", "acc_y", "acc_z").alias("net_acceleration"),
            "speed",
        )
    )


def calibrate_acceleration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acceleration of every reading in m/s², with motion apart from gravity."""
    checkpoint_dir(spark)
    return driving.calibrate_acceleration(tables.read_sensor(spark, source_dir))


def gyro_anomaly_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the gyroscope stayed anomalous within each trip, for reviewing incidents."""
    return driving.gyro_anomaly_episodes(loaded_trips(spark, source_dir), tables.read_sensor(spark, source_dir))


def trip_harsh_manoeuvres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard braking, acceleration and cornering on each trip, for coaching drivers."""
    return driving.trip_harsh_manoeuvres(tables.read_sensor(spark, source_dir))


def resample_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip's measures on an even grid of whole seconds, for charts and models."""
    return driving.resample_trips(tables.read_sensor(spark, source_dir))


# ---------------------------------------------------------------- drivers and trips


def standardise_driver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the loaded drivers with one spelling per brand and gender, and the values that nobody recognises."""
    drivers = loaded_drivers(spark, source_dir)
    found = {"drivers": roster.standardise_categories(drivers), "unrecognised_categories": roster.unrecognised_categories(drivers)}
    return _store(spark, "driver_categories", found)


def apply_trip_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all loaded trips with the reviewers' labels beside the recorded ones; the effect on each driver."""
    drivers, trips, _ = loaded_tables(spark, source_dir)
    reviewed = _store(spark, "reviews", {"trips": roster.reviewed_trips(trips, tables.read_table(spark, source_dir, REVIEWS))})
    return roster.review_effects(drivers, reviewed)


def driver_exposure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance and time on the road of each driver, and their dangerous trips per 1,000 km."""
    return driving.driver_exposure_report(*loaded_tables(spark, source_dir))


def gender_brand_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.driver_codes(loaded_drivers(spark, source_dir))


def curate_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_drivers(spark, source_dir)


def decode_curated_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return decoded_drivers(spark, source_dir)


def curate_safety(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_trips(spark, source_dir)


def driver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    as_of = as_of_date(spark)
    age = car_age("car_model_year", as_of)
    return loaded_drivers(spark, source_dir).select(
        "driver_id",
        rating_category("driver_rating").alias("rating_category"),
        experience_category("no_of_years_driving_exp").alias("experience_category"),
        age.cast("int").alias("car_age"),
        car_age_category(age).alias("car_age_category"),
        age_calendar_years("date_of_birth", as_of).cast("int").alias("age_calendar"),
        age_elapsed_years("date_of_birth", as_of).alias("age_elapsed"),
    )


# ---------------------------------------------------------------- report parts


def trip_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    _, trips, sensor = loaded_tables(spark, source_dir)
    return metrics.trip_averages(trips, sensor).drop("driver_id")


def trip_danger_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    _, trips, sensor = loaded_tables(spark, source_dir)
    return metrics.trip_danger_rank(trips, sensor, corrected=True).select(
        "bookingid", "score", "danger_level"
    )


def driver_danger_level(spark: SparkSession, source_dir: str) -> DataFrame:
    _, trips, sensor = loaded_tables(spark, source_dir)
    facts = metrics.stored_trip_facts(sensor)
    parts = []
    for mode, corrected in (("as_written", False), ("corrected", True)):
        levels = metrics.driver_danger_level(metrics.trip_danger_rank(trips, sensor, corrected, facts))
        parts.append(levels.select(F.lit(mode).alias("mode"), "driver_id", "ranked_trips", "danger_level"))
    return parts[0].unionByName(parts[1])


def driver_danger_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    drivers, trips, _ = loaded_tables(spark, source_dir)
    return metrics.driver_danger_rate(drivers, trips)


def driver_accuracy_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.driver_accuracy_profile(loaded_trips(spark, source_dir), tables.read_sensor(spark, source_dir))


def brand_accuracy_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.brand_accuracy_counts(*loaded_tables(spark, source_dir))


def brand_car_age_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.brand_car_age_counts(loaded_drivers(spark, source_dir), as_of_date(spark))


def brand_reading_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.brand_reading_means(*loaded_tables(spark, source_dir), as_of_date(spark))


def gyro_centre(spark: SparkSession, source_dir: str) -> DataFrame:
    sensor = tables.read_sensor(spark, source_dir)
    return (
        metrics.gyro_centre(sensor, metrics.CENTRE_LAST_TRIP)
        .select(F.lit(metrics.CENTRE_LAST_TRIP).alias("mode"), "*")
        .unionByName(
            metrics.gyro_centre(sensor, metrics.CENTRE_GLOBAL).select(
                F.lit(metrics.CENTRE_GLOBAL).alias("mode"), "*"
            )
        )
    )


def trip_gyro_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    sensor = tables.read_sensor(spark, source_dir)
    return metrics.trip_gyro_deviation(metrics.reading_deviation(sensor))


def driver_gyro_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    _, trips, sensor = loaded_tables(spark, source_dir)
    return metrics.driver_gyro_deviation(
        metrics.trip_gyro_deviation(metrics.reading_deviation(sensor)), trips
    )


def gyro_sigma_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    sensor = tables.read_sensor(spark, source_dir)
    return metrics.sigma_threshold(metrics.reading_deviation(sensor))


def anomalous_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    _, trips, sensor = loaded_tables(spark, source_dir)
    trip_devs, threshold = metrics.gyro_analysis(sensor)
    return metrics.anomalous_trip_summary(trip_devs, trips, threshold)


# ---------------------------------------------------------------- reports


def driver_risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.driver_risk_report(*loaded_tables(spark, source_dir), as_of_date(spark))


def driver_risk_report_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.driver_risk_report(
        *loaded_tables(spark, source_dir), as_of_date(spark), corrected=True
    )


def brand_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.brand_report(*loaded_tables(spark, source_dir), as_of_date(spark))


def gyro_anomaly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.gyro_anomaly_report(*loaded_tables(spark, source_dir))


def gyro_anomaly_report_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.gyro_anomaly_report(*loaded_tables(spark, source_dir), corrected=True)


def run_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipelines.run_reports(
        spark, *loaded_tables(spark, source_dir), _run_base(spark, "reports"), as_of_date(spark)
    )


# ---------------------------------------------------------------- learning


def trip_danger_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a danger classifier on the reviewed loaded trips and predict every loaded trip.

    Reviewers judged the drive itself; the recorded labels say little about it and are not learned.
    """
    reviewed = roster.reviewed_trips(loaded_trips(spark, source_dir), tables.read_table(spark, source_dir, REVIEWS))
    trips = reviewed.withColumn("label", F.when(F.col("reviewed"), F.col("label")))
    return classifier.classify_trips(trips, tables.read_sensor(spark, source_dir))


# ---------------------------------------------------------------- driver views


def driver_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    drivers, trips, sensor = loaded_tables(spark, source_dir)
    counts = (
        trips.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count("bookingid").alias("trips"),
            F.count_if(F.col("label") == 1).alias("dangerous_trips"),
            F.count_if(F.col("label").isNull()).alias("unlabelled_trips"),
            F.sum("label").cast("long").alias("label_sum"),
        )
    )
    readings = metrics.driver_reading_totals(trips, sensor).select(
        "driver_id", "trips_with_readings", "readings"
    )
    return (
        drivers.select("driver_id")
        .join(counts, "driver_id", "left")
        .join(readings, "driver_id", "left")
        .select(
            "driver_id",
            F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
            F.coalesce("dangerous_trips", F.lit(0)).cast("long").alias("dangerous_trips"),
            F.coalesce("unlabelled_trips", F.lit(0)).cast("long").alias("unlabelled_trips"),
            F.coalesce("trips_with_readings", F.lit(0)).cast("long").alias("trips_with_readings"),
            F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
            percent_ratio("label_sum", "trips").alias("percent_danger"),
        )
    )


def driver_safety_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    drivers, trips, sensor = loaded_tables(spark, source_dir)
    facts = metrics.stored_trip_facts(sensor)
    rates = metrics.danger_rate(trips).select("driver_id", "trips", "percent_danger")
    levels = metrics.driver_danger_level(
        metrics.trip_danger_rank(trips, sensor, True, facts=facts)
    ).select("driver_id", "danger_level")
    trip_devs, threshold = metrics.gyro_analysis(sensor, facts=facts)
    devs = metrics.driver_gyro_deviation(trip_devs, trips).select("driver_id", "mean_trip_deviation")
    anomalous = metrics.anomalous_trip_summary(trip_devs, trips, threshold).select(
        "driver_id", "anomalous_trips"
    )
    accuracy = metrics.driver_reading_totals(trips, sensor, facts).select(
        "driver_id", metrics.accuracy_band().alias("accuracy_category")
    )
    return (
        drivers.select("driver_id", "driver_rating")
        .join(rates, "driver_id", "left")
        .join(levels, "driver_id", "left")
        .join(devs, "driver_id", "left")
        .join(anomalous, "driver_id", "left")
        .join(accuracy, "driver_id", "left")
        .select(
            "driver_id",
            F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
            "percent_danger",
            "danger_level",
            "mean_trip_deviation",
            F.coalesce("anomalous_trips", F.lit(0)).cast("long").alias("anomalous_trips"),
            "accuracy_category",
            rating_category("driver_rating").alias("rating_category"),
        )
    )


def count_distinct_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = tables.read_safety(spark, source_dir)
    sensor = tables.read_sensor(spark, source_dir)
    rsd = 0.01
    t = trips.agg(
        F.approx_count_distinct("driver_id", rsd).alias("approx_drivers"),
        F.approx_count_distinct("bookingid", rsd).alias("approx_bookings"),
    )
    s = sensor.agg(F.approx_count_distinct("bookingid", rsd).alias("approx_trips_with_readings"))
    return t.select(
        F.col("approx_drivers").cast("long"),
        F.col("approx_bookings").cast("long"),
        s.select(F.col("approx_trips_with_readings").cast("long")).scalar().alias("approx_trips_with_readings"),
    )


# ---------------------------------------------------------------- curation and profiling


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    drivers, trips, sensor = loaded_tables(spark, source_dir)
    return pipelines.run_etl(spark, drivers, trips, sensor, _run_base(spark, "curated"), as_of_date(spark))


def run_profiling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate and store the tables, then profile the stored copies."""
    drivers, trips, sensor = loaded_tables(spark, source_dir)
    curated_base = _run_base(spark, "curated")
    run_id = new_run_id()
    pipelines.run_etl(spark, drivers, trips, sensor, curated_base, as_of_date(spark), run_id).count()
    return pipelines.run_profiling(spark, curated_base, _run_base(spark, "profiles"), run_id)


def trip_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.trip_profile(curated_readings(spark, source_dir), curated_trips(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first rows of each curated table; gap filling changes no key, so it is left out."""
    return profiling.preview_rows(
        decoded_drivers(spark, source_dir),
        curated_trips(spark, source_dir),
        sensor_drop_outliers(spark, source_dir),
    )


def _driver_profile(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return profiling.DRIVER_PROFILES[name](
            decoded_drivers(spark, source_dir), curated_trips(spark, source_dir)
        )

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} profile of the curated drivers and trips."
    return job


def materialized_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated readings written once to the checkpoint folder, for profiles that scan them often."""
    checkpoint_dir(spark)
    return curated_readings(spark, source_dir).checkpoint(eager=True)


def _sensor_profile(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        readings = materialized_readings if name in profiling.SCANNED_OFTEN else curated_readings
        return profiling.SENSOR_PROFILES[name](readings(spark, source_dir))

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} profile of the curated readings."
    return job


distinct_ratings = _driver_profile("distinct_ratings")
rating_counts = _driver_profile("rating_counts")
age_counts = _driver_profile("age_counts")
experience_histogram = _driver_profile("experience_histogram")
experience_density = _driver_profile("experience_density")
model_year_histogram = _driver_profile("model_year_histogram")
model_year_density = _driver_profile("model_year_density")
gender_shares = _driver_profile("gender_shares")
brand_shares = _driver_profile("brand_shares")
distinct_brands = _driver_profile("distinct_brands")
rating_means_by_dimension = _driver_profile("rating_means_by_dimension")
driver_correlations = _driver_profile("driver_correlations")
count_distinct_keys = _driver_profile("count_distinct_keys")
label_distribution = _driver_profile("label_distribution")
trips_per_driver = _driver_profile("trips_per_driver")
bookings_per_driver_histogram = _driver_profile("bookings_per_driver_histogram")
sensor_correlations = _sensor_profile("sensor_correlations")
sensor_summary = _sensor_profile("sensor_summary")
sensor_column_maxima = _sensor_profile("sensor_column_maxima")
trip_mean_accuracy = _sensor_profile("trip_mean_accuracy")


def trip_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration of each curated trip; gap filling changes no time offset, so it is left out."""
    return profiling.trip_duration(sensor_drop_outliers(spark, source_dir))


def trip_duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of curated trip durations, from stored trip rows."""
    return profiling.duration_histogram(trip_duration(spark, source_dir).checkpoint())


def trip_accuracy_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of mean GPS accuracy per curated trip, from stored trip rows."""
    return profiling.accuracy_histogram(trip_mean_accuracy(spark, source_dir).checkpoint())


def sensor_summary_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_numeric(materialized_readings(spark, source_dir), profiling.SENSOR_COLUMNS, exact=False)

"""Learning which trips are dangerous from their sensor readings.

Readings are reduced to one feature row per trip in a single aggregation that combines map-side, so a
trip holding a large share of the readings costs no more than any other. The feature rows are
checkpointed to the session's shared checkpoint folder before fitting: the fit passes over them many
times, and a lost executor then recomputes from the stored rows, not from the readings.

The model is a Spark ML pipeline (mean imputation of missing features, a feature vector, logistic
regression with standardised features and class weights that balance dangerous against safe trips),
fitted on the trips labelled 0 or 1 and applied to every trip, labelled or not. Training and scoring
run on the executors; only model coefficients reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsafe.functions.measures import nan_to_null, vector_magnitude
from cabsafe.session import checkpoint_dir

# Per-trip features the model learns from, in vector order.
FEATURES = [
    "readings",
    "duration",
    "speed_mean",
    "speed_std",
    "speed_max",
    "acc_mean",
    "acc_std",
    "acc_max",
    "gyro_mean",
    "gyro_std",
    "gyro_max",
    "accuracy_mean",
    "bearing_std",
]

LABELS = (0, 1)


@dataclass(frozen=True)
class ClassifierSettings:
    """Fitting settings of the trip classifier."""

    max_iter: int = 100
    reg_param: float = 0.01
    elastic_net: float = 0.0
    threshold: float = 0.5
    balance_classes: bool = True


def trip_features(sensor: DataFrame) -> DataFrame:
    """One row per non-NULL bookingid with readings: count, duration and motion statistics.

    A negative speed marks a reading without a GPS fix and is left out of the speed statistics; NaN
    counts as missing. A statistic that has no readings to work on is NULL.
    """
    speed = nan_to_null("speed")
    speed = F.when(speed >= 0, speed)
    acc = nan_to_null(vector_magnitude("acc_x", "acc_y", "acc_z"))
    gyro = nan_to_null(vector_magnitude("gyro_x", "gyro_y", "gyro_z"))
    sec = F.col("sec").cast("double")
    return (
        sensor.where(F.col("bookingid").isNotNull())
        .groupBy("bookingid")
        .agg(
            F.count(F.lit(1)).cast("double").alias("readings"),
            (F.max(sec) - F.min(sec)).alias("duration"),
            F.avg(speed).alias("speed_mean"),
            F.stddev_samp(speed).alias("speed_std"),
            F.max(speed).alias("speed_max"),
            F.avg(acc).alias("acc_mean"),
            F.stddev_samp(acc).alias("acc_std"),
            F.max(acc).alias("acc_max"),
            F.avg(gyro).alias("gyro_mean"),
            F.stddev_samp(gyro).alias("gyro_std"),
            F.max(gyro).alias("gyro_max"),
            F.avg(F.col("accuracy").cast("double")).alias("accuracy_mean"),
            F.stddev_samp(nan_to_null("bearing")).alias("bearing_std"),
        )
    )


def labelled_features(trips: DataFrame, features: DataFrame) -> DataFrame:
    """Every trip with its features (NULL when it has no readings) and ``labelled``.

    ``labelled`` is true for label 0 or 1; any other label, or none, leaves the trip to be predicted.
    """
    return (
        trips.select("bookingid", "driver_id", "label")
        .join(features, "bookingid", "left")
        .withColumn("labelled", F.coalesce(F.col("label").isin(*LABELS), F.lit(False)))
    )


def _class_weights(training: DataFrame) -> DataFrame:
    """Add ``weight`` so that both classes weigh the same in total (counts are scalar subqueries)."""
    n = training.agg(F.count(F.lit(1)).cast("double")).scalar()
    pos = training.agg(F.count(F.when(F.col("label") == 1, 1)).cast("double")).scalar()
    weight = F.when(F.col("label") == 1, n / (F.lit(2.0) * pos)).otherwise(
        n / (F.lit(2.0) * (n - pos))
    )
    return training.withColumn("weight", weight)


def fit_trip_classifier(
    training: DataFrame, settings: ClassifierSettings = ClassifierSettings()
) -> PipelineModel:
    """Fit the pipeline on rows holding the feature columns and ``label`` (0 or 1)."""
    rows = training.where(F.col("label").isin(*LABELS)).withColumn(
        "label", F.col("label").cast("double")
    )
    if settings.balance_classes:
        rows = _class_weights(rows)
    imputed = [f"_imp_{c}" for c in FEATURES]
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="label",
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net,
        threshold=settings.threshold,
        standardization=True,
    )
    if settings.balance_classes:
        regression = regression.setWeightCol("weight")
    stages = [
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_features", handleInvalid="keep"),
        regression,
    ]
    return Pipeline(stages=stages).fit(rows)


def score_trips(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of being dangerous) and ``predicted`` to rows holding the features."""
    keep = rows.columns
    return model.transform(rows).select(
        *keep,
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
    )


def classify_trips(
    trips: DataFrame, sensor: DataFrame, settings: ClassifierSettings = ClassifierSettings()
) -> DataFrame:
    """Fit on the labelled trips and predict every trip.

    Columns: bookingid, driver_id, label, labelled, readings, probability, predicted. A trip without
    readings is scored from the imputed (mean) features.
    """
    checkpoint_dir(sensor.sparkSession)
    rows = labelled_features(trips, trip_features(sensor)).checkpoint(eager=True)
    model = fit_trip_classifier(rows.where("labelled"), settings)
    scored = score_trips(model, rows)
    return scored.select(
        "bookingid",
        "driver_id",
        "label",
        "labelled",
        F.coalesce(F.col("readings"), F.lit(0.0)).cast("long").alias("readings"),
        "probability",
        "predicted",
    )


def holdout_auc(
    rows: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 7,
    settings: ClassifierSettings = ClassifierSettings(),
) -> float:
    """Area under the ROC curve on a held-out share of labelled feature rows.

    The rows are split by a seeded hash of ``bookingid``, so the split does not depend on how the
    rows are partitioned.
    """
    labelled = rows.where(F.col("label").isin(*LABELS))
    bucket = F.abs(F.xxhash64(F.col("bookingid"), F.lit(seed))) % F.lit(1_000_000)
    held = bucket < F.lit(int(test_fraction * 1_000_000))
    model = fit_trip_classifier(labelled.where(~held), settings)
    test = model.transform(labelled.where(held).withColumn("label", F.col("label").cast("double")))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    )
    return float(evaluator.evaluate(test))

"""Equal-width histograms and the Gaussian density curves drawn over them.

Range statistics are uncorrelated scalar subqueries, evaluated once per query; binning and counting
run where the data lies, and only one row per bin (or per curve point) leaves each task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _values(df: DataFrame, column: str | Column) -> DataFrame:
    c = F.col(column) if isinstance(column, str) else column
    return df.select(c.cast("double").alias("x")).where(F.col("x").isNotNull())


def _range(values: DataFrame) -> tuple[Column, Column]:
    """Scalar low and high edges: min and max, widened by 0.5 each way when they are equal."""
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    equal = F.col("lo") == F.col("hi")
    bounds = stats.select(
        F.struct(
            F.when(equal, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("low"),
            F.when(equal, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("high"),
        )
    ).scalar()
    return bounds.getField("low"), bounds.getField("high")


def histogram(df: DataFrame, column: str | Column, bins: int) -> DataFrame:
    """Counts of the non-NULL values in ``bins`` equal-width bins from minimum to maximum.

    Edge ``i`` is ``low + i * ((high - low) / bins)``; bin ``i`` holds ``edge i <= x < edge i+1`` and the
    last bin also holds the maximum. Empty bins are kept. Columns: bin, bin_low, bin_high, count.
    """
    values = _values(df, column)
    low, high = _range(values)
    width = (high - low) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return low + i.cast("double") * width

    guess = F.least(
        F.greatest(F.floor((F.col("x") - low) / width).cast("int"), F.lit(0)), F.lit(bins - 1)
    )
    binned = values.withColumn("_g", guess).select(
        F.when(F.col("x") < edge(F.col("_g")), F.col("_g") - 1)
        .when((F.col("_g") < bins - 1) & (F.col("x") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g"))
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, on="bin", how="left")
        .select(
            "bin",
            edge(F.col("bin")).alias("bin_low"),
            edge(F.col("bin") + 1).alias("bin_high"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .where(low.isNotNull())
    )


def density_curve(df: DataFrame, column: str | Column, bins: int, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the non-NULL values, scaled to overlay a ``bins``-bin histogram.

    Bandwidth ``h = stddev_samp * n^(-1/5)``; ``points`` evenly spaced x from minimum to maximum;
    ``density_j = sum_v exp(-((x_j - v) / h)² / 2) / (h * sqrt(2 pi)) * (high - low) / bins``.
    No rows when fewer than two values or all values are equal. Columns: point, x, density.
    """
    values = _values(df, column)
    counted = values.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    stats = values.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("x").alias("sd"),
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
        )
    ).scalar()
    n, sd, lo, hi = (stats.getField(f) for f in ("n", "sd", "lo", "hi"))
    # NULL bandwidth for fewer than two values or zero spread: such columns get no curve.
    h = F.when(sd > 0, sd * F.pow(n.cast("double"), F.lit(-0.2)))
    step = (hi - lo) / F.lit(float(points - 1))
    norm = (hi - lo) / F.lit(float(bins)) / (h * F.lit(math.sqrt(2.0 * math.pi)))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    # Scalars become columns first: subqueries may not appear inside the lambda.
    framed = counted.select("x", "n", lo.alias("_lo"), step.alias("_step"), h.alias("_h"))
    contributions = framed.select(
        F.posexplode(
            F.transform(
                grid,
                lambda j: F.col("n").cast("double")
                * F.exp(
                    F.lit(-0.5)
                    * F.pow(((F.col("_lo") + j.cast("double") * F.col("_step")) - F.col("x")) / F.col("_h"), 2)
                ),
            )
        ).alias("point", "w")
    )
    return (
        contributions.groupBy("point")
        .agg(F.sum("w").alias("w"))
        .where((n >= 2) & (hi > lo) & (sd > 0))
        .select(
            F.col("point").cast("int").alias("point"),
            (lo + F.col("point").cast("double") * step).alias("x"),
            (F.col("w") * norm).alias("density"),
        )
    )

"""Column profiles: Pearson matrices and numeric summaries with exact or approximate quartiles."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsafe.session import checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)

SUMMARY_SCHEMA = (
    "column_name string, count long, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double"
)


@dataclass
class PairMoments:
    """For each pair (i, j) of columns, over the rows where both have a value: moments of i, and their product.

    Those of j are the same matrices mirrored.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, there: np.ndarray) -> PairMoments:
        """Moments of rows of values; ``there`` marks those that are not NULL. A NaN makes its pairs NaN."""
        broken = np.isnan(values) & there
        # Counted from the first value of its column, a constant column has no spread at all.
        shift = np.nan_to_num(values[there.argmax(0), np.arange(values.shape[1])])
        x, there = np.where(there & ~broken, values - shift, 0.0), there.astype(float)
        n = there.T @ there
        mean = x.T @ there / np.maximum(n, 1)
        products = x.T @ x - n * mean * mean.T
        lost = broken.T.astype(float) @ there
        products[lost + lost.T > 0] = np.nan
        return cls(n, mean + shift[:, None], np.maximum((x * x).T @ there - n * mean**2, 0.0), products)

    def merge(self, other: PairMoments) -> PairMoments:
        n = self.n + other.n
        apart, share = other.mean - self.mean, other.n / np.maximum(n, 1)
        weight = self.n * share
        return PairMoments(
            n, self.mean + apart * share, self.squares + other.squares + apart**2 * weight,
            self.products + other.products + apart * apart.T * weight,
        )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each unordered pair of columns of a task's rows."""
    found = None
    for batch in batches:
        if batch.num_rows:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            moments = PairMoments.of(values, there)
            found = found.merge(moments) if found else moments
    if found:
        i, j = np.triu_indices(len(found.n))
        columns = {
            "i": i.astype(np.int32), "j": j.astype(np.int32), "n": found.n[i, j], "mx": found.mean[i, j], "my": found.mean[j, i],
            "sxx": found.squares[i, j], "syy": found.squares[j, i], "sxy": found.products[i, j],
        }
        yield pa.RecordBatch.from_pydict(columns)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, the diagonal included.

    Each pair uses the rows where both values are non-NULL. Every task reduces its rows to one small matrix
    of co-moments, computed when called; Spark merges these, counting from the smallest mean so that large
    values keep their precision. A pair with fewer than two rows or a constant side gets NULL.
    Columns: column_a, column_b, corr.
    """
    columns = list(columns)
    checkpoint_dir(df.sparkSession)
    read = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    parts = read.mapInArrow(_task_moments, "i int, j int, n double, mx double, my double, sxx double, syy double, sxy double")
    parts = parts.where("n > 0").checkpoint()
    least = parts.groupBy("i", "j").agg(F.min("mx").alias("x0"), F.min("my").alias("y0"))
    n, x, y = F.col("n"), F.col("mx") - F.col("x0"), F.col("my") - F.col("y0")
    totals = parts.join(least, ["i", "j"]).groupBy("i", "j").agg(
        (F.sum(F.col("sxx") + n * x * x) - F.sum(n * x) * F.sum(n * x) / F.sum(n)).alias("sxx"),
        (F.sum(F.col("syy") + n * y * y) - F.sum(n * y) * F.sum(n * y) / F.sum(n)).alias("syy"),
        (F.sum(F.col("sxy") + n * x * y) - F.sum(n * x) * F.sum(n * y) / F.sum(n)).alias("sxy"),
    )
    spread = (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(spread, F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.col("sxy") / F.sqrt("sxx") / F.sqrt("syy")))
    known = totals.select(F.col("i").alias("low"), F.col("j").alias("high"), corr.alias("corr"))
    all_pairs = df.sparkSession.createDataFrame(
        [(min(i, j), max(i, j), a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)],
        "low int, high int, column_a string, column_b string",
    )
    return all_pairs.join(known, ["low", "high"], "left").select("column_a", "column_b", "corr")


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std, min, max per column, in one aggregation over the wide rows."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _cells(df: DataFrame, columns: Sequence[str], wanted: set[int]) -> DataFrame:
    """One row per non-NULL, non-NaN value of the wanted columns: i (column position), x (double)."""
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x"))
            for i, c in enumerate(columns)
            if i in wanted
        ]
    )
    return df.select(F.inline(cells)).where(F.col("x").isNotNull() & ~F.isnan("x"))


def _in_brackets(cells: DataFrame, brackets: list[tuple[int, float, float]], buckets: int) -> DataFrame:
    """The cells inside each bracket (i, lo, hi), with the bracket number j and equal-width bucket b.

    The bracket list holds a few rows per summarised column, so it is broadcast. A bracket whose
    width overflows a double is cut into three buckets: its low end, its inside and its high end.
    """
    spark = cells.sparkSession
    rows = [
        (j, i, lo, hi, buckets if math.isfinite(hi - lo) else 3)
        for j, (i, lo, hi) in enumerate(brackets)
    ]
    table = spark.createDataFrame(rows, "j int, bi int, lo double, hi double, nb int")
    x, lo, hi, nb = F.col("x"), F.col("lo"), F.col("hi"), F.col("nb")
    width = hi - lo
    bucket = (
        F.when(x >= hi, nb - 1)
        .when(x <= lo, 0)
        .when(nb == 3, 1)
        .otherwise(F.least(F.floor((x - lo) / width * nb).cast("int"), nb - 1))
    )
    inside = cells.join(F.broadcast(table), (cells["i"] == table["bi"]) & x.between(lo, hi))
    return inside.select("j", bucket.alias("b"), "x")


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    ranks: dict[int, list[int]],
    bounds: dict[int, tuple[float, float, int]],
    buckets: int = 1024,
) -> dict[tuple[int, int], float]:
    """Exact order statistics of DOUBLE columns by narrowing value brackets, without a sort.

    ``ranks[i]`` lists 0-based ranks among the non-NULL, non-NaN values of ``columns[i]``, and
    ``bounds[i]`` holds their minimum, maximum and count. Each pass scans the rows once and counts
    the values of every open bracket in ``buckets`` equal-width buckets (one partial aggregate per
    task, at most brackets x buckets rows); the bucket holding the wanted rank, bounded by the
    smallest and largest value inside it, becomes the next bracket. The smallest and largest values
    of a bracket always fall in different buckets, so every pass shrinks it, until all its values are equal.
    Returns ``{(i, rank): value}``.
    """
    state = {}
    for i, wanted in ranks.items():
        lo, hi, _ = bounds[i]
        for r in wanted:
            state[(i, r)] = {"lo": lo, "hi": hi, "below": 0}
    found: dict[tuple[int, int], float] = {}

    def settle():
        for t, st in list(state.items()):
            if st["lo"] == st["hi"]:
                found[t] = st["lo"]
                del state[t]

    settle()
    while state:
        brackets = sorted({(i, st["lo"], st["hi"]) for (i, _), st in state.items()})
        index = {b: j for j, b in enumerate(brackets)}
        cells = _cells(df, columns, {i for i, _, _ in brackets})
        counted = (
            _in_brackets(cells, brackets, buckets)
            .groupBy("j", "b")
            .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .collect()
        )
        per_bracket: dict[int, list] = {}
        for row in counted:
            per_bracket.setdefault(row["j"], []).append(row)
        for (i, r), st in state.items():
            j = index[i, st["lo"], st["hi"]]
            need = r - st["below"]
            seen = 0
            for row in sorted(per_bracket[j], key=lambda row: row["b"]):
                if seen + row["n"] > need:
                    st.update(lo=row["lo"], hi=row["hi"], below=st["below"] + seen)
                    break
                seen += row["n"]
        settle()
    return found


def _exact_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The numeric summary with exact interpolated quartiles at ``q * (count - 1)``.

    One aggregation gives the moments and the bounds of every column; the quartiles then come from
    ``order_statistics``. NaN values sort above all others, as in Spark's ordering.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.count(_finite(v)).alias(f"f{i}"),
            F.min(_finite(v)).alias(f"flo{i}"),
            F.max(_finite(v)).alias(f"fhi{i}"),
        ]
    wide = df.agg(*aggs).first()
    ranks, bounds, positions = {}, {}, {}
    for i in range(len(columns)):
        n, finite = wide[f"n{i}"], wide[f"f{i}"]
        if n == 0:
            continue
        bounds[i] = (wide[f"flo{i}"], wide[f"fhi{i}"], finite)
        for q in QUARTILES:
            k = q * (n - 1)
            positions[(i, q)] = (math.floor(k), math.ceil(k), k - math.floor(k))
        ranks[i] = sorted(
            {r for (ci, _), (a, b, _) in positions.items() if ci == i for r in (a, b) if r < finite}
        )
    values = order_statistics(df, columns, ranks, bounds)

    def value(i: int, r: int) -> float:
        return values[(i, r)] if r < bounds[i][2] else float("nan")

    rows = []
    for i, c in enumerate(columns):
        quartiles = []
        for q in QUARTILES:
            if (i, q) not in positions:
                quartiles.append(None)
                continue
            a, b, frac = positions[(i, q)]
            va, vb = value(i, a), value(i, b)
            quartiles.append(va + (vb - va) * frac if frac else va)
        rows.append(
            (c, wide[f"n{i}"], wide[f"m{i}"], wide[f"s{i}"], wide[f"lo{i}"], *quartiles, wide[f"hi{i}"])
        )
    return df.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


def _approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int) -> DataFrame:
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"q{i}")[0].alias("p25"),
            F.col(f"q{i}")[1].alias("p50"),
            F.col(f"q{i}")[2].alias("p75"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column over its non-NULL values.

    ``exact=True`` interpolates quartiles between exact order statistics (``order_statistics``: a few
    scans with small aggregates, computed when called); ``exact=False`` uses ``percentile_approx`` with
    rank error below ``count / accuracy`` and stays lazy.
    Columns: column_name, count, mean, std, min, p25, p50, p75, max.
    """
    columns = list(columns or df.columns)
    if exact:
        return _exact_summary(df, columns)
    moments = _moments(df, columns)
    quartiles = _approx_quartiles(df, columns, accuracy)
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return (
        moments.join(quartiles, on="column_name", how="left")
        .orderBy(order[F.col("column_name")])
        .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")
    )


def first_rows(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-n)."""
    return df.orderBy(*order).limit(n)

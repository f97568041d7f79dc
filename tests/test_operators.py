"""Hand-worked cases and properties of the distributed building blocks."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabsafe.operators.histogram import density_curve, histogram
from cabsafe.operators.interpolation import interpolate_linear
from cabsafe.operators.keys import split_key_conflicts
from cabsafe.operators.numbering import number_rows
from cabsafe.operators.statistics import correlation_matrix, describe_numeric, order_statistics
from cabsafe.sources.chunks import bound_list, read_in_chunks


def _fill(spark, rows, block_rows=1 << 20, partitions=None):
    df = spark.createDataFrame(rows, "g long, t double, id long, v double")
    out = interpolate_linear(
        df, "g", [F.col("t").asc_nulls_last(), F.col("id").asc()], ["v"], block_rows, partitions
    )
    return {r["id"]: r["v"] for r in out.collect()}


def test_interpolation_is_by_position_not_time(spark):
    got = _fill(spark, [(1, 0.0, 1, 0.0), (1, 1.0, 2, None), (1, 100.0, 3, 10.0)])
    assert got == {1: 0.0, 2: 5.0, 3: 10.0}


def test_interpolation_fills_ends_with_nearest_value(spark):
    values = [None, 2.0, None, None, 8.0, None]
    got = _fill(spark, [(1, float(i), i, v) for i, v in enumerate(values)])
    assert [got[i] for i in range(6)] == [2.0, 2.0, 4.0, 6.0, 8.0, 8.0]


def test_interpolation_never_crosses_groups(spark):
    rows = [(1, 0.0, 1, None), (1, 1.0, 2, None), (2, 0.0, 3, 5.0), (2, 1.0, 4, 7.0)]
    assert _fill(spark, rows) == {1: None, 2: None, 3: 5.0, 4: 7.0}


def test_interpolation_runs_windows_over_the_block_summary_only(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 1, None)], "g long, t long, v double")
    out = interpolate_linear(df, "g", [F.col("t").asc()], ["v"])
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # Windows over the rows themselves would be ordered by row position.
    assert not any(re.search(r"_ip_pos#\d+L (ASC|DESC)", line) for line in windows)


def test_interpolation_keeps_nan_and_types_of_other_columns(spark):
    rows = [(None, 0, float("nan"), "a"), (None, 1, None, None), (2**60 + 1, 0, None, "b"), (2**60 + 1, 1, 4.0, "c")]
    df = spark.createDataFrame(rows, "g long, t long, v double, name string")
    out = interpolate_linear(df, "g", [F.col("t").asc()], ["v"])
    assert out.dtypes == df.dtypes
    got = {(r["g"], r["t"], str(r["v"]), r["name"]) for r in out.collect()}
    assert got == {(None, 0, "nan", "a"), (None, 1, "nan", None), (2**60 + 1, 0, "4.0", "b"), (2**60 + 1, 1, "4.0", "c")}


def test_bearing_is_a_plain_number(spark):
    got = _fill(spark, [(1, 0.0, 1, 350.0), (1, 1.0, 2, None), (1, 2.0, 3, 10.0)])
    assert got[2] == 180.0


def _pandas_fill(rows):
    pdf = pd.DataFrame(rows, columns=["g", "t", "id", "v"]).sort_values(["g", "t", "id"])
    pdf["v"] = pdf["v"].astype(float)
    pdf["v"] = pdf.groupby("g")["v"].transform(
        lambda s: s.interpolate(method="linear", limit_direction="both")
    )
    return {int(i): (None if pd.isna(v) else float(v)) for i, v in zip(pdf["id"], pdf["v"])}


group_rows = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 20),
        st.one_of(st.none(), st.integers(-50, 50)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(group_rows, st.integers(1, 7))
def test_interpolation_matches_pandas_across_block_edges(spark, rows, block_rows):
    # Small blocks force long groups across several blocks, so the carried values are exercised.
    data = [(g, float(t), i, None if v is None else float(v)) for i, (g, t, v) in enumerate(rows)]
    got = _fill(spark, data, block_rows=block_rows, partitions=3)
    want = _pandas_fill(data)
    assert got.keys() == want.keys()
    for k in want:
        if want[k] is None:
            assert got[k] is None
        else:
            assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 5), min_size=1, max_size=80), st.integers(1, 9))
def test_row_numbers_are_exactly_one_to_n(spark, keys, partitions):
    # A heavily repeated key forces one key across several range partitions.
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, id long")
    out = number_rows(df, [F.col("k").asc(), F.col("id").asc()], "n", partitions).collect()
    expected = sorted((k, i) for i, k in enumerate(keys))
    got = sorted(out, key=lambda r: r["n"])
    assert [r["n"] for r in got] == list(range(1, len(keys) + 1))
    assert [(r["k"], r["id"]) for r in got] == expected


def test_key_conflicts_reject_every_row_of_the_key(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "x"), (2, "y"), (3, None), (3, None)], "k long, v string"
    )
    single, conflicting = split_key_conflicts(df, "k")
    assert sorted(tuple(r) for r in single.collect()) == [(1, "a"), (3, None)]
    assert sorted(tuple(r) for r in conflicting.collect()) == [(2, "x"), (2, "y")]


def test_histogram_edges_and_closed_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    got = [tuple(r) for r in histogram(df, "x", 2).orderBy("bin").collect()]
    assert got == [(0, 0.0, 5.0, 1), (1, 5.0, 10.0, 2)]


def test_histogram_widens_a_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    got = [tuple(r) for r in histogram(df, "x", 2).orderBy("bin").collect()]
    assert got == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-30, 30)), min_size=1, max_size=50), st.integers(1, 12))
def test_histogram_matches_numpy(spark, values, bins):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    got = [r["count"] for r in histogram(df, "x", bins).orderBy("bin").collect()]
    known = [v for v in values if v is not None]
    if not known:
        assert got == []
        return
    lo, hi = min(known), max(known)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    want, _ = np.histogram(known, bins=bins, range=(lo, hi))
    assert got == list(want)
    assert sum(got) == len(known)


def test_density_matches_direct_sum(spark):
    values = [1.0, 2.0, 2.0, 4.0, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = density_curve(df, "x", bins=3, points=5).orderBy("point").collect()
    n = len(values)
    h = float(np.std(values, ddof=1)) * n ** (-0.2)
    xs = np.linspace(1.0, 7.0, 5)
    width = (7.0 - 1.0) / 3
    for r, x in zip(got, xs):
        want = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in values) / (h * math.sqrt(2 * math.pi))
        assert math.isclose(r["density"], want * width, rel_tol=1e-9)


def test_density_is_empty_for_a_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert density_curve(df, "x", bins=2).count() == 0


def test_correlation_uses_pairwise_complete_rows(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 5.0, 5.0), (7.0, 6.0, 5.0)], "x double, y double, z double"
    )
    got = {(r["column_a"], r["column_b"]): r["corr"] for r in correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert math.isclose(got[("x", "y")], 0.891042, abs_tol=1e-6)
    assert got[("x", "y")] == got[("y", "x")]
    assert got[("x", "x")] == 1.0
    assert got[("x", "z")] is None and got[("z", "z")] is None
    assert len(got) == 9


def test_correlation_of_large_and_broken_values_in_many_tasks(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, (3000, 4)) @ rng.normal(0, 1, (4, 4)) + [1e12, 0, -5, 0.1]
    x[:, 3] = 0.1
    missing = rng.random(x.shape) < 0.2
    rows = [[None if m else float(v) for v, m in zip(r, gone)] + [float("nan") if i == 7 else float(i)] for i, (r, gone) in enumerate(zip(x, missing))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(9)
    got = {(r["column_a"], r["column_b"]): r["corr"] for r in correlation_matrix(df, df.columns).collect()}
    for i, p in enumerate("abc"):
        for j, q in enumerate("abc"):
            both = ~missing[:, i] & ~missing[:, j]
            assert math.isclose(got[p, q], np.corrcoef(x[both, i], x[both, j])[0, 1], abs_tol=1e-6)
    assert all(got["d", q] is None for q in "abcd")
    assert all((got["e", q] is not None and math.isnan(got["e", q])) or rows[7]["abc".index(q)] is None for q in "abc")


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    row = describe_numeric(df, ["x"]).first()
    assert (row["count"], row["p25"], row["p50"], row["p75"]) == (4, 1.75, 2.5, 3.25)
    assert math.isclose(row["std"], float(np.std([1, 2, 3, 4], ddof=1)))


def test_approx_quartiles_stay_ordered(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1000)], "x double")
    row = describe_numeric(df, ["x"], exact=False).first()
    assert row["min"] <= row["p25"] <= row["p50"] <= row["p75"] <= row["max"]
    assert abs(row["p50"] - 499.5) <= 0.001 * 1000 + 1


def test_chunked_read_returns_every_row_once_in_bounded_chunks(spark):
    # Sparse, unevenly spaced keys; one chunk size that does not divide the row count.
    keys = [1, 2, 3, 10, 11, 500, 501, 502, 10_000, 10_001, 2**40]
    df = spark.createDataFrame([(k, float(k) / 2) for k in keys], "k long, v double")
    bounds = bound_list(df, "k", chunk_rows=3)
    assert len(bounds) == 4
    chunk_sizes = [df.where(F.col("k").between(lo, hi)).count() for lo, hi in bounds]
    assert chunk_sizes == [3, 3, 3, 2]
    whole = read_in_chunks(lambda lo, hi: df.where(F.col("k").between(lo, hi)), bounds)
    assert sorted(r["k"] for r in whole.collect()) == keys
    assert whole.schema == df.schema


def test_chunked_read_of_an_empty_table_keeps_the_schema(spark):
    df = spark.createDataFrame([], "k long, v double")
    bounds = bound_list(df, "k", chunk_rows=3)
    whole = read_in_chunks(lambda lo, hi: df.where(F.col("k").between(lo, hi)), bounds)
    assert bounds == [] and whole.count() == 0 and whole.schema == df.schema


def test_exact_quartiles_match_numpy_on_skewed_repeated_values(spark):
    # Heavy repeats, a wide spread and a NULL, with few buckets so that narrowing takes many passes.
    rng = np.random.default_rng(7)
    xs = np.concatenate([np.full(300, 3.0), rng.lognormal(0, 3, 700), [-1e9, 1e-12, 1e9]])
    df = spark.createDataFrame([(float(v),) for v in xs] + [(None,)], "x double")
    bounds = {0: (float(xs.min()), float(xs.max()), len(xs))}
    ranks = {0: [0, 1, 250, 500, 501, 800, len(xs) - 1]}
    got = order_statistics(df, ["x"], ranks, bounds, buckets=4)
    ordered = np.sort(xs)
    assert got == {(0, r): float(ordered[r]) for r in ranks[0]}
    row = describe_numeric(df, ["x"]).first()
    for name, q in (("p25", 25), ("p50", 50), ("p75", 75)):
        assert row[name] == float(np.percentile(xs, q))


def test_exact_quartiles_of_empty_and_single_columns(spark):
    df = spark.createDataFrame([(None, 2.5), (None, None)], "x double, y double")
    rows = {r["column_name"]: r for r in describe_numeric(df, ["x", "y"]).collect()}
    assert rows["x"]["count"] == 0 and rows["x"]["p50"] is None
    assert (rows["y"]["p25"], rows["y"]["p50"], rows["y"]["p75"]) == (2.5, 2.5, 2.5)


def test_threshold_from_trip_partials_equals_the_reading_level_one(spark):
    from cabsafe.plans.metrics import sigma_threshold_of, trip_deviation_partials

    # One large group, singletons, a NULL trip and NULL deviations.
    rng = np.random.default_rng(3)
    rows = [(1, float(v)) for v in rng.normal(50, 5, 500)]
    rows += [(b, float(v)) for b, v in zip(range(2, 40), rng.exponential(3, 38))]
    rows += [(None, 7.5), (None, None), (5, None)]
    df = spark.createDataFrame(rows, "bookingid long, deviation double")
    got = sigma_threshold_of(trip_deviation_partials(df)).first()
    values = np.array([v for _, v in rows if v is not None])
    assert got["readings_used"] == len(values)
    assert math.isclose(got["mean_deviation"], values.mean(), rel_tol=1e-12)
    assert math.isclose(got["stddev_deviation"], values.std(ddof=1), rel_tol=1e-12)
    one = sigma_threshold_of(trip_deviation_partials(df.where(F.col("bookingid") == 2))).first()
    assert one["readings_used"] == 1 and one["stddev_deviation"] is None and one["threshold"] is None


def test_code_dictionary_numbers_any_count_of_values(spark):
    from cabsafe.operators.encoding import fit_codes

    df = spark.createDataFrame([(f"brand {i:04}", "x") for i in range(1000)] + [(None, "x")], "car_brand string, gender string")
    codes = {(r["column_name"], r["value"]): r["code"] for r in fit_codes(df, ["gender", "car_brand"]).collect()}
    assert codes == {("car_brand", f"brand {i:04}"): i for i in range(1000)} | {("gender", "x"): 0}

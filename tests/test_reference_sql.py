"""Each job against the reference SQL that states its result, on the test tables."""

from __future__ import annotations

import pytest

from cabsafe.plans import jobs, oracles
from tests.compare import duckdb_rows, mismatches

ORDERED = {
    "driver_risk_report",
    "driver_risk_report_corrected",
    "gyro_anomaly_report",
    "gyro_anomaly_report_corrected",
    "sort_readings",
    "distinct_ratings",
    "rating_counts",
    "age_counts",
    "distinct_brands",
    "gender_shares",
    "brand_shares",
    "trips_per_driver",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    source = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, source)
    got = df.collect()
    names, expected = duckdb_rows(source, oracles.ORACLE_SQL[name])
    assert df.columns == names
    problems = mismatches(got, expected, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)

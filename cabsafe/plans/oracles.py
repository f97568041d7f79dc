"""Reference SQL (DuckDB dialect) stating what the jobs compute, over the raw tables as views.

The views are ``drivers``, ``safety_status``, ``sensor`` and ``trip_reviews``. Each statement is written directly at
the grain the definition uses (often reading grain, with plain window functions), independent of the
distributed plans in the jobs, so that the two can be compared. The reporting date is 2024-01-01.
"""

from __future__ import annotations

from cabsafe.schemas import INTERPOLATED_MEASURES, TRIP_MEASURES

AS_OF_YEAR = 2024

# Drivers and trips as loaded: exact repeats once, conflicting keys and over-long text removed.
LOADED_TABLES_SQL = """
d_rows AS (SELECT DISTINCT * FROM drivers),
loaded_drivers AS (
    SELECT r.* FROM d_rows r
    JOIN (SELECT driver_id FROM d_rows GROUP BY driver_id HAVING count(*) = 1) k
      ON r.driver_id = k.driver_id
    WHERE coalesce(length(r.driver_name) <= 255, true)
      AND coalesce(length(r.gender) <= 6, true)
      AND coalesce(length(r.car_brand) <= 100, true)
),
s_rows AS (SELECT DISTINCT * FROM safety_status),
loaded_trips AS (
    SELECT r.* FROM s_rows r
    JOIN (SELECT bookingid FROM s_rows GROUP BY bookingid HAVING count(*) = 1) k
      ON r.bookingid = k.bookingid
)"""

RATING_BAND_SQL = """CASE WHEN {r} = 5 THEN 'Perfect rating' WHEN {r} >= 4.5 THEN 'Very high rating'
    WHEN {r} >= 4 THEN 'High rating' WHEN {r} >= 3.5 THEN 'Medium high rating'
    WHEN {r} >= 3 THEN 'Medium low rating' WHEN {r} >= 2.5 THEN 'Low rating'
    WHEN {r} > 2 THEN 'Very low rating' ELSE 'Worse rating' END"""

EXPERIENCE_BAND_SQL = """CASE WHEN {y} < 10 THEN 'Beginner' WHEN {y} < 15 THEN 'Intermediate'
    WHEN {y} < 20 THEN 'Experienced' ELSE 'Veteran' END"""

DANGER_RATE_CTE = """
rate AS (
    SELECT driver_id, count(bookingid) AS trips, CAST(sum(label) AS BIGINT) AS label_sum,
           CAST(sum(label) AS DOUBLE) / count(bookingid) * 100 AS percent_danger
    FROM loaded_trips WHERE driver_id IN (SELECT driver_id FROM loaded_drivers)
    GROUP BY driver_id
)"""

DRIVER_DANGER_RATE_SQL = f"WITH {LOADED_TABLES_SQL},{DANGER_RATE_CTE} SELECT * FROM rate"

_AVG_COLUMNS = ",\n".join(
    f"    avg(CAST(s.{m} AS DOUBLE)) AS avg_{m}" for m in TRIP_MEASURES
)
TRIP_AVERAGES_CTE = f"""
ta AS (
    SELECT s.bookingid, any_value(t.driver_id) AS driver_id,
{_AVG_COLUMNS}
    FROM sensor s JOIN loaded_trips t ON s.bookingid = t.bookingid
    WHERE t.label = 1
    GROUP BY s.bookingid
)"""

TRIP_AVERAGES_SQL = (
    f"WITH {LOADED_TABLES_SQL},{TRIP_AVERAGES_CTE} SELECT * EXCLUDE (driver_id) FROM ta"
)

_ANY_NULL = " OR ".join(f"avg_{m} IS NULL" for m in TRIP_MEASURES)
_RANGES = ",\n".join(
    f"    min(avg_{m}) AS lo_{m}, max(avg_{m}) AS hi_{m}" for m in TRIP_MEASURES
)
_TERMS = " +\n".join(
    f"    (CASE WHEN hi_{m} = lo_{m} THEN 0 ELSE (avg_{m} - lo_{m}) / (hi_{m} - lo_{m}) END)"
    for m in TRIP_MEASURES
)
RANKED_CORRECTED_CTE = f"""
ranges AS (SELECT
{_RANGES}
    FROM ta),
scored AS (
    SELECT bookingid, driver_id,
           CASE WHEN {_ANY_NULL} THEN NULL ELSE
{_TERMS}
           END AS score
    FROM ta, ranges
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, bookingid) AS danger_level
    FROM scored
)"""
RANKED_AS_WRITTEN_CTE = f"""
scored AS (
    SELECT bookingid, driver_id, CASE WHEN {_ANY_NULL} THEN NULL ELSE 0.0 END AS score FROM ta
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, bookingid) AS danger_level
    FROM scored
)"""

TRIP_DANGER_RANK_SQL = f"""WITH {LOADED_TABLES_SQL},{TRIP_AVERAGES_CTE},{RANKED_CORRECTED_CTE}
SELECT bookingid, score, danger_level FROM ranked"""


def _driver_risk_sql(ranked_cte: str) -> str:
    return f"""WITH {LOADED_TABLES_SQL},{TRIP_AVERAGES_CTE},{ranked_cte},{DANGER_RATE_CTE},
lvl AS (
    SELECT driver_id, CAST(sum(danger_level) AS DOUBLE) / count(*) AS lvl
    FROM ranked WHERE driver_id IS NOT NULL GROUP BY driver_id
)
SELECT d.driver_id, d.driver_name,
       {RATING_BAND_SQL.format(r="d.driver_rating")} AS rating_category,
       {EXPERIENCE_BAND_SQL.format(y="d.no_of_years_driving_exp")} AS driver_experience,
       round(r.percent_danger, 2) AS average_percent_danger_trip,
       round(coalesce(l.lvl, 0), 2) AS average_danger_level,
       CAST({AS_OF_YEAR} - year(d.date_of_birth) AS INT) AS driver_age
FROM loaded_drivers d
JOIN rate r ON d.driver_id = r.driver_id
LEFT JOIN lvl l ON d.driver_id = l.driver_id
ORDER BY coalesce(l.lvl, 0) DESC, d.driver_id"""


DRIVER_RISK_REPORT_SQL = _driver_risk_sql(RANKED_AS_WRITTEN_CTE)
DRIVER_RISK_REPORT_CORRECTED_SQL = _driver_risk_sql(RANKED_CORRECTED_CTE)

DRIVER_DANGER_LEVEL_SQL = f"""WITH {LOADED_TABLES_SQL},{TRIP_AVERAGES_CTE},
w_scored AS (
    SELECT bookingid, driver_id, CASE WHEN {_ANY_NULL} THEN NULL ELSE 0.0 END AS score FROM ta
),
w_ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, bookingid) AS danger_level
    FROM w_scored
),{RANKED_CORRECTED_CTE}
SELECT 'as_written' AS mode, driver_id, count(*) AS ranked_trips,
       CAST(sum(danger_level) AS DOUBLE) / count(*) AS danger_level
FROM w_ranked WHERE driver_id IS NOT NULL GROUP BY driver_id
UNION ALL
SELECT 'corrected', driver_id, count(*), CAST(sum(danger_level) AS DOUBLE) / count(*)
FROM ranked WHERE driver_id IS NOT NULL GROUP BY driver_id"""

_BRAND_CTES = f"""{LOADED_TABLES_SQL},
brate AS (
    SELECT driver_id, CAST(sum(label) AS DOUBLE) / count(bookingid) * 100 AS pd
    FROM loaded_trips GROUP BY driver_id
),
acc AS (
    SELECT t.driver_id, sum(s.accuracy) AS sa, count(s.accuracy) AS na
    FROM loaded_trips t JOIN sensor s ON t.bookingid = s.bookingid
    GROUP BY t.driver_id
),
band AS (
    SELECT driver_id,
           CASE WHEN na > 0 AND sa < 7 * na THEN 'highly accurate'
                WHEN na > 0 AND sa < 17 * na THEN 'moderately accurate'
                ELSE 'inaccurate' END AS b
    FROM acc
),
ca AS (
    SELECT d.car_brand,
           count(*) FILTER (WHERE b = 'highly accurate') AS highly_accurate,
           count(*) FILTER (WHERE b = 'moderately accurate') AS moderately_accurate,
           count(*) FILTER (WHERE b = 'inaccurate') AS inaccurate
    FROM band JOIN loaded_drivers d ON band.driver_id = d.driver_id
    WHERE d.car_brand IS NOT NULL GROUP BY d.car_brand
),
cac AS (
    SELECT car_brand,
           count(*) FILTER (WHERE car_age < 15) AS modern_cars,
           count(*) FILTER (WHERE car_age >= 15 AND car_age < 30) AS classic_cars,
           count(*) FILTER (WHERE car_age IS NULL OR car_age >= 30) AS vintage_cars
    FROM (SELECT car_brand, {AS_OF_YEAR} - car_model_year AS car_age FROM loaded_drivers
          WHERE car_brand IS NOT NULL)
    GROUP BY car_brand
),
base AS (
    SELECT d.car_brand, {AS_OF_YEAR} - d.car_model_year AS car_age,
           sqrt(s.acc_x * s.acc_x + (abs(s.acc_y) - 9.81) * (abs(s.acc_y) - 9.81) + s.acc_z * s.acc_z) AS net,
           s.speed, r.pd
    FROM loaded_drivers d
    JOIN loaded_trips t ON d.driver_id = t.driver_id
    JOIN sensor s ON t.bookingid = s.bookingid
    JOIN brate r ON d.driver_id = r.driver_id
    WHERE d.car_brand IS NOT NULL
),
m AS (
    SELECT car_brand, count(*) AS readings, avg(car_age) AS car_age_mean, avg(net) AS net,
           avg(speed) AS speed, avg(pd) AS pd
    FROM base GROUP BY car_brand
)"""

BRAND_READING_MEANS_SQL = f"""WITH {_BRAND_CTES}
SELECT car_brand, readings, car_age_mean, CAST(trunc(car_age_mean) AS INT) AS car_age_truncated,
       net AS net_acceleration, speed, pd AS danger_rate
FROM m"""

BRAND_ACCURACY_COUNTS_SQL = f"WITH {_BRAND_CTES} SELECT * FROM ca"
BRAND_CAR_AGE_COUNTS_SQL = f"WITH {_BRAND_CTES} SELECT * FROM cac"


def _fixed2(x: str) -> str:
    return f"CAST(CAST(round({x}, 2) AS DECIMAL(38,2)) AS VARCHAR)"


BRAND_REPORT_SQL = f"""WITH {_BRAND_CTES}
SELECT m.car_brand,
       CAST(trunc(m.car_age_mean) AS INT) AS average_car_age,
       {_fixed2("m.net")} AS average_net_acceleration,
       {_fixed2("m.speed")} AS average_speed,
       ca.highly_accurate AS num_of_highly_accurate_driving_instances,
       ca.moderately_accurate AS num_of_moderately_accurate_driving_instances,
       ca.inaccurate AS num_of_inaccurate_driving_instances,
       {_fixed2("m.pd")} AS average_percentage_of_dangerous_driving,
       cac.modern_cars AS num_of_modern_cars,
       cac.classic_cars AS num_of_classic_cars,
       cac.vintage_cars AS num_of_vintage_cars
FROM m JOIN ca ON m.car_brand = ca.car_brand JOIN cac ON m.car_brand = cac.car_brand"""


def _gyro_ctes(last_trip: bool) -> str:
    where = "WHERE bookingid = (SELECT max(bookingid) FROM sensor)" if last_trip else ""
    return f"""
c AS (SELECT avg(gyro_x) AS cx, avg(gyro_y) AS cy, avg(gyro_z) AS cz FROM sensor {where}),
dev AS (
    SELECT s.bookingid,
           sqrt((s.gyro_x - c.cx) * (s.gyro_x - c.cx) + (s.gyro_y - c.cy) * (s.gyro_y - c.cy)
                + (s.gyro_z - c.cz) * (s.gyro_z - c.cz)) AS d
    FROM sensor s, c
),
thr AS (SELECT count(d) AS n, avg(d) AS m, stddev_samp(d) AS sd, avg(d) + 2 * stddev_samp(d) AS th FROM dev),
trip AS (
    SELECT bookingid, count(*) AS readings, avg(d) AS mean_deviation, max(d) AS max_deviation
    FROM dev WHERE bookingid IS NOT NULL GROUP BY bookingid
)"""


GYRO_CENTRE_SQL = """
SELECT 'last_trip' AS mode, avg(gyro_x) AS centre_x, avg(gyro_y) AS centre_y, avg(gyro_z) AS centre_z
FROM sensor WHERE bookingid = (SELECT max(bookingid) FROM sensor)
UNION ALL
SELECT 'global', avg(gyro_x), avg(gyro_y), avg(gyro_z) FROM sensor"""

TRIP_GYRO_DEVIATION_SQL = f"WITH {_gyro_ctes(False)} SELECT * FROM trip"

GYRO_SIGMA_THRESHOLD_SQL = f"""WITH {_gyro_ctes(False)}
SELECT n AS readings_used, m AS mean_deviation, sd AS stddev_deviation, th AS threshold FROM thr"""

DRIVER_GYRO_DEVIATION_SQL = f"""WITH {LOADED_TABLES_SQL},{_gyro_ctes(False)}
SELECT t.driver_id, count(*) AS trips_with_readings, avg(tr.mean_deviation) AS mean_trip_deviation
FROM trip tr JOIN loaded_trips t ON tr.bookingid = t.bookingid
WHERE t.driver_id IS NOT NULL GROUP BY t.driver_id"""

ANOMALOUS_TRIP_SUMMARY_SQL = f"""WITH {LOADED_TABLES_SQL},{_gyro_ctes(False)}
SELECT t.driver_id, count(*) AS anomalous_trips, max(tr.mean_deviation) AS max_trip_deviation
FROM trip tr JOIN loaded_trips t ON tr.bookingid = t.bookingid, thr
WHERE t.driver_id IS NOT NULL AND tr.mean_deviation > thr.th GROUP BY t.driver_id"""


def _gyro_report_sql(corrected: bool) -> str:
    share = "CAST(an.n AS DOUBLE) / r.trips * 100" if corrected else "CAST(1 AS DOUBLE) / r.trips * 100"
    return f"""WITH {LOADED_TABLES_SQL},{_gyro_ctes(not corrected)},{DANGER_RATE_CTE},
tt AS (
    SELECT t.driver_id, tr.mean_deviation
    FROM trip tr JOIN loaded_trips t ON tr.bookingid = t.bookingid WHERE t.driver_id IS NOT NULL
),
gd AS (SELECT driver_id, avg(mean_deviation) AS avgdev FROM tt GROUP BY driver_id),
an AS (
    SELECT driver_id, count(*) AS n, max(mean_deviation) AS mx
    FROM tt, thr WHERE mean_deviation > thr.th GROUP BY driver_id
)
SELECT d.driver_id, d.driver_name,
       round(gd.avgdev, 2) AS average_gyro_deviation,
       round(an.mx, 2) AS max_gyro_deviation,
       an.n AS number_of_trips_with_anomalous_gyro,
       round({share}, 2) AS percent_of_trips_with_anomalous_gyro,
       round(r.percent_danger, 2) AS percentage_of_dangerous_trips,
       {RATING_BAND_SQL.format(r="d.driver_rating")} AS rating
FROM loaded_drivers d
JOIN an ON d.driver_id = an.driver_id
JOIN gd ON d.driver_id = gd.driver_id
JOIN rate r ON d.driver_id = r.driver_id
ORDER BY an.mx DESC, d.driver_id"""


GYRO_ANOMALY_REPORT_SQL = _gyro_report_sql(False)
GYRO_ANOMALY_REPORT_CORRECTED_SQL = _gyro_report_sql(True)

DRIVER_ACCURACY_PROFILE_SQL = f"""WITH {LOADED_TABLES_SQL}
SELECT t.driver_id,
       CAST(sum(s.accuracy) AS DOUBLE) / count(s.accuracy) AS mean_accuracy,
       CAST(sum(s.sec) AS DOUBLE) AS total_time,
       CASE WHEN count(s.accuracy) > 0 AND sum(s.accuracy) < 7 * count(s.accuracy) THEN 'highly accurate'
            WHEN count(s.accuracy) > 0 AND sum(s.accuracy) < 17 * count(s.accuracy) THEN 'moderately accurate'
            ELSE 'inaccurate' END AS accuracy_category
FROM loaded_trips t JOIN sensor s ON t.bookingid = s.bookingid
WHERE t.driver_id IS NOT NULL
GROUP BY t.driver_id"""

DROP_RESENT_READINGS_SQL = """
SELECT s.* FROM sensor s WHERE NOT EXISTS (
    SELECT 1 FROM sensor e
    WHERE e.sensor_id < s.sensor_id AND e.bookingid IS NOT DISTINCT FROM s.bookingid AND e.sec IS NOT DISTINCT FROM s.sec
      AND e.accuracy IS NOT DISTINCT FROM s.accuracy AND e.bearing IS NOT DISTINCT FROM s.bearing
      AND e.acc_x IS NOT DISTINCT FROM s.acc_x AND e.acc_y IS NOT DISTINCT FROM s.acc_y AND e.acc_z IS NOT DISTINCT FROM s.acc_z
      AND e.gyro_x IS NOT DISTINCT FROM s.gyro_x AND e.gyro_y IS NOT DISTINCT FROM s.gyro_y AND e.gyro_z IS NOT DISTINCT FROM s.gyro_z
      AND e.speed IS NOT DISTINCT FROM s.speed)"""

CALIBRATE_ACCELERATION_SQL = """
WITH whole AS (
    SELECT *, avg(sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z)) OVER (PARTITION BY bookingid) < 4.905 AS in_g
    FROM sensor WHERE bookingid IS NOT NULL AND acc_x + acc_y + acc_z IS NOT NULL
),
trip AS (
    SELECT bookingid, any_value(in_g) AS in_g, CASE WHEN any_value(in_g) THEN 9.81::DOUBLE ELSE 1 END AS f,
           avg(acc_x) AS x, avg(acc_y) AS y, avg(acc_z) AS z
    FROM whole GROUP BY bookingid
)
SELECT s.sensor_id, s.bookingid, acc_x * coalesce(f, 1) AS acc_x, acc_y * coalesce(f, 1) AS acc_y, acc_z * coalesce(f, 1) AS acc_z,
       t.in_g AS recorded_in_g, f * sqrt((acc_x - x) ^ 2 + (acc_y - y) ^ 2 + (acc_z - z) ^ 2) AS motion_acceleration
FROM sensor s LEFT JOIN trip t ON s.bookingid = t.bookingid"""

GYRO_ANOMALY_EPISODES_SQL = f"""WITH {LOADED_TABLES_SQL},{_gyro_ctes(False)},
r AS (
    SELECT s.*, sqrt((gyro_x - cx) * (gyro_x - cx) + (gyro_y - cy) * (gyro_y - cy) + (gyro_z - cz) * (gyro_z - cz)) AS d
    FROM sensor s, c
),
flagged AS (
    SELECT *, d > th AS hit, row_number() OVER (PARTITION BY bookingid ORDER BY sec, sensor_id) AS place
    FROM r, thr WHERE bookingid IS NOT NULL AND sec < 100000 AND d IS NOT NULL
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY bookingid ORDER BY place) AS run FROM flagged WHERE hit
)
SELECT u.bookingid, row_number() OVER (PARTITION BY u.bookingid ORDER BY min(place)) AS episode, any_value(t.driver_id) AS driver_id,
       min(sec) AS first_sec, max(sec) AS last_sec, count(*) AS readings, max(d) AS max_deviation
FROM runs u LEFT JOIN loaded_trips t ON u.bookingid = t.bookingid
GROUP BY u.bookingid, run"""

DRIVER_EXPOSURE_REPORT_SQL = f"""WITH {LOADED_TABLES_SQL},
moments AS (
    SELECT bookingid, sec, avg(speed) AS speed FROM sensor
    WHERE sec >= 0 AND sec < 100000 AND speed >= 0 AND speed < 200 GROUP BY bookingid, sec
),
steps AS (SELECT *, lead(sec) OVER (PARTITION BY bookingid ORDER BY sec) - sec AS step FROM moments),
driven AS (
    SELECT bookingid, sum(speed * step::DOUBLE) AS metres, sum(step)::DOUBLE AS seconds
    FROM steps WHERE step <= 60 GROUP BY bookingid HAVING metres > 0
)
SELECT t.driver_id, count(*) AS trips, count(*) FILTER (label = 1) AS dangerous_trips, sum(metres) / 1000 AS distance_km,
       sum(seconds) / 3600 AS recorded_hours, count(*) FILTER (label = 1) / (sum(metres) / 1000) * 1000 AS dangerous_trips_per_1000_km
FROM driven d JOIN loaded_trips t ON d.bookingid = t.bookingid
WHERE t.driver_id IN (SELECT driver_id FROM loaded_drivers)
GROUP BY t.driver_id"""

STANDARDISE_DRIVER_CATEGORIES_SQL = f"""WITH {LOADED_TABLES_SQL},
bare AS (
    SELECT *, translate(gender, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz') AS g,
           translate(car_brand, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz') AS b
    FROM loaded_drivers
)
SELECT driver_id, driver_name, date_of_birth, no_of_years_driving_exp,
       CASE g WHEN 'male' THEN 'Male' WHEN 'm' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'f' THEN 'Female'
           WHEN '' THEN NULL ELSE gender END AS gender,
       CASE b WHEN 'audi' THEN 'Audi' WHEN 'bmw' THEN 'BMW' WHEN 'honda' THEN 'Honda' WHEN 'hyundai' THEN 'Hyundai' WHEN 'kia' THEN 'Kia'
           WHEN 'lexus' THEN 'Lexus' WHEN 'mazda' THEN 'Mazda' WHEN 'mercedesbenz' THEN 'Mercedes-Benz' WHEN 'mitsubishi' THEN 'Mitsubishi'
           WHEN 'nissan' THEN 'Nissan' WHEN 'toyota' THEN 'Toyota' WHEN 'volkswagen' THEN 'Volkswagen' WHEN 'vw' THEN 'Volkswagen'
           WHEN '' THEN NULL ELSE car_brand END AS car_brand,
       car_model_year, driver_rating
FROM bare"""

APPLY_TRIP_REVIEWS_SQL = f"""WITH {LOADED_TABLES_SQL},
trips AS (
    SELECT t.*, r.label IN (0, 1) AS reviewed, CASE WHEN r.label IN (0, 1) THEN r.label ELSE t.label END AS new
    FROM loaded_trips t LEFT JOIN trip_reviews r ON t.bookingid = r.bookingid
)
SELECT driver_id, count(bookingid) AS trips, count(*) FILTER (reviewed) AS reviewed_trips,
       count(*) FILTER (new IS DISTINCT FROM label) AS changed_trips,
       CAST(sum(label) AS DOUBLE) / count(bookingid) * 100 AS percent_danger_before,
       CAST(sum(new) AS DOUBLE) / count(bookingid) * 100 AS percent_danger_after
FROM trips WHERE driver_id IN (SELECT driver_id FROM loaded_drivers)
GROUP BY driver_id"""

LOAD_DRIVERS_SQL = f"WITH {LOADED_TABLES_SQL} SELECT * FROM loaded_drivers"
LOAD_SAFETY_STATUS_SQL = f"WITH {LOADED_TABLES_SQL} SELECT * FROM loaded_trips"
LOAD_SENSOR_SQL = "SELECT * FROM sensor"

# The chunked extraction returns the readings table unchanged.
EXTRACT_SENSOR_CHUNKED_SQL = "SELECT * FROM sensor"

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'drivers' AS table_name, driver_id AS key_value, count(*) AS rows, 'repeated' AS reason
FROM drivers WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1
UNION ALL
SELECT 'safety_status', bookingid, count(*), 'repeated'
FROM safety_status WHERE bookingid IS NOT NULL GROUP BY bookingid HAVING count(*) > 1
UNION ALL
SELECT 'sensor', sensor_id, count(*), 'repeated'
FROM sensor WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(*) > 1
UNION ALL
SELECT 'drivers', NULL, count(*), 'null' FROM drivers WHERE driver_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'safety_status', NULL, count(*), 'null' FROM safety_status WHERE bookingid IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'sensor', NULL, count(*), 'null' FROM sensor WHERE sensor_id IS NULL HAVING count(*) > 0"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'trip_driver' AS relation, driver_id AS missing_value, count(*) AS rows
FROM safety_status
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
GROUP BY driver_id
UNION ALL
SELECT 'reading_trip', bookingid, count(*)
FROM sensor
WHERE bookingid IS NOT NULL AND bookingid NOT IN (SELECT bookingid FROM safety_status WHERE bookingid IS NOT NULL)
GROUP BY bookingid"""

ASSIGN_READING_IDS_SQL = "SELECT sensor_id, row_number() OVER (ORDER BY sensor_id) AS reading_id FROM sensor"

CLAMP_SPEED_SQL = "SELECT sensor_id, least(greatest(coalesce(speed, 0), 0), 200) AS speed FROM sensor"

SENSOR_FEATURES_SQL = """
SELECT sensor_id, bookingid, CAST(trunc(round(CAST(sec AS DOUBLE) / 3600, 2)) AS INT) AS hours,
       sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS total_acceleration
FROM sensor"""

_TIMED_CTES = """
timed AS (SELECT * FROM sensor WHERE sec IS NOT NULL AND sec < 100000),
good AS (
    SELECT bookingid FROM timed WHERE bookingid IS NOT NULL GROUP BY bookingid
    HAVING sum(sec) < 2500 * count(sec) AND count(accuracy) > 0 AND sum(accuracy) < 60 * count(accuracy)
),
cleaned AS (
    SELECT sensor_id, bookingid, CAST(accuracy AS DOUBLE) AS accuracy, bearing, acc_x, acc_y, acc_z,
           gyro_x, gyro_y, gyro_z, CAST(sec AS DOUBLE) AS sec, speed * 3.6 AS speed
    FROM timed WHERE bookingid IN (SELECT bookingid FROM good) AND speed > 0 AND speed < 200
)"""

SENSOR_DROP_OUTLIERS_SQL = f"WITH {_TIMED_CTES} SELECT * FROM cleaned"

FILTER_TRIPS_BY_MEAN_SEC_SQL = """
SELECT * FROM sensor WHERE bookingid IN (
    SELECT bookingid FROM sensor WHERE bookingid IS NOT NULL GROUP BY bookingid
    HAVING count(sec) > 0 AND sum(sec) < 2500 * count(sec))"""

FILTER_TRIPS_BY_MEAN_ACCURACY_SQL = """
SELECT * FROM sensor WHERE bookingid IN (
    SELECT bookingid FROM sensor WHERE bookingid IS NOT NULL GROUP BY bookingid
    HAVING count(accuracy) > 0 AND sum(accuracy) < 60 * count(accuracy))"""

READING_DROP_REASONS_SQL = """
WITH timed AS (SELECT * FROM sensor WHERE sec IS NOT NULL AND sec < 100000),
stats AS (
    SELECT bookingid, sum(sec) AS ss, count(sec) AS ns, sum(accuracy) AS sa, count(accuracy) AS na
    FROM timed WHERE bookingid IS NOT NULL GROUP BY bookingid
),
flagged AS (
    SELECT s.sensor_id, s.bookingid,
           CASE WHEN s.sec IS NULL THEN 'null_sec'
                WHEN s.sec >= 100000 THEN 'sec_too_large'
                WHEN st.bookingid IS NULL OR NOT (st.ss < 2500 * st.ns) THEN 'trip_mean_sec'
                WHEN st.na = 0 OR NOT (st.sa < 60 * st.na) THEN 'trip_mean_accuracy'
                WHEN s.speed IS NULL OR NOT (s.speed > 0 AND s.speed < 200) THEN 'speed_out_of_range'
           END AS reason
    FROM sensor s LEFT JOIN stats st ON s.bookingid = st.bookingid
)
SELECT * FROM flagged WHERE reason IS NOT NULL"""


def _interpolation_sql(source: str, columns, sec_cast: str) -> str:
    window = "PARTITION BY bookingid ORDER BY pos"
    prev = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    nxt = "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    scans = []
    fills = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        p = f"CASE WHEN {c} IS NOT NULL THEN pos END"
        scans.append(
            f"last_value({v} IGNORE NULLS) OVER ({window} {prev}) AS pv_{c}, "
            f"last_value({p} IGNORE NULLS) OVER ({window} {prev}) AS pp_{c}, "
            f"first_value({v} IGNORE NULLS) OVER ({window} {nxt}) AS nv_{c}, "
            f"first_value({p} IGNORE NULLS) OVER ({window} {nxt}) AS np_{c}"
        )
        fills.append(
            f"CASE WHEN {c} IS NOT NULL THEN CAST({c} AS DOUBLE) "
            f"WHEN pp_{c} IS NOT NULL AND np_{c} IS NOT NULL "
            f"THEN pv_{c} + (nv_{c} - pv_{c}) * (pos - pp_{c}) / (np_{c} - pp_{c}) "
            f"WHEN pp_{c} IS NOT NULL THEN pv_{c} ELSE nv_{c} END AS {c}"
        )
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bookingid ORDER BY sec NULLS LAST, sensor_id) AS pos
    FROM {source}
),
scanned AS (SELECT *, {", ".join(scans)} FROM numbered),
filled AS (
    SELECT sensor_id, bookingid, {", ".join(fills)}, {sec_cast} AS sec
    FROM scanned
)"""


INTERPOLATE_TRIP_GAPS_SQL = f"""WITH {_interpolation_sql("sensor", INTERPOLATED_MEASURES, "sec")}
SELECT sensor_id, bookingid, accuracy, bearing, acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z, sec, speed
FROM filled"""

CURATE_SENSORS_SQL = f"""WITH {_TIMED_CTES},{_interpolation_sql("cleaned", INTERPOLATED_MEASURES, "sec")}
SELECT sensor_id, bookingid, accuracy, bearing, acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z, sec, speed,
       CAST(trunc(round(sec / 3600, 2)) AS INT) AS hours,
       sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS total_acceleration
FROM filled"""

_CURATED_READINGS_CTE = f"""{_TIMED_CTES},{_interpolation_sql("cleaned", INTERPOLATED_MEASURES, "sec")},
curated AS (
    SELECT sensor_id, bookingid, accuracy, bearing, acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z, sec, speed,
           CAST(trunc(round(sec / 3600, 2)) AS INT) AS hours,
           sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS total_acceleration
    FROM filled
)"""

# The fourteen curated reading columns, in stored order.
CURATED_READING_COLUMNS = (
    "sensor_id", "bookingid", "accuracy", "bearing", "acc_x", "acc_y", "acc_z",
    "gyro_x", "gyro_y", "gyro_z", "sec", "speed", "hours", "total_acceleration",
)

_SUMMARY_ROWS = "\nUNION ALL\n".join(
    f"""SELECT {i} AS o, '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM curated"""
    for i, c in enumerate(CURATED_READING_COLUMNS)
)
SENSOR_SUMMARY_SQL = f"""WITH {_CURATED_READINGS_CTE}
SELECT column_name, count, mean, std, min, p25, p50, p75, max FROM ({_SUMMARY_ROWS}) ORDER BY o"""

_CORRELATION_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_name_a, '{b}' AS column_name_b,
       CASE WHEN '{a}' = '{b}' THEN CASE WHEN var_pop({a}::DOUBLE) > 0 THEN 1.0 END
            ELSE corr({b}::DOUBLE, {a}::DOUBLE) END AS corr
FROM curated"""
    for a in CURATED_READING_COLUMNS
    for b in CURATED_READING_COLUMNS
)
SENSOR_CORRELATIONS_SQL = f"""WITH {_CURATED_READINGS_CTE}
SELECT column_name_a AS column_a, column_name_b AS column_b, CAST(corr AS DOUBLE) AS corr
FROM ({_CORRELATION_ROWS})"""

SENSOR_COLUMN_MAXIMA_SQL = f"""WITH {_CURATED_READINGS_CTE}
SELECT max(hours) AS max_hours, round(max(speed), 3) AS max_speed_kmh,
       round(max(total_acceleration), 3) AS max_total_acceleration
FROM curated"""

TRIP_MEAN_ACCURACY_SQL = f"""WITH {_CURATED_READINGS_CTE}
SELECT bookingid, avg(accuracy) AS mean_accuracy FROM curated GROUP BY bookingid"""

TRIP_DURATION_SQL = f"""WITH {_CURATED_READINGS_CTE}
SELECT bookingid, CAST(max(sec) AS DOUBLE) AS duration_sec FROM curated GROUP BY bookingid"""

DANGEROUS_TRIP_READINGS_SQL = f"""WITH {LOADED_TABLES_SQL}
SELECT * FROM sensor WHERE bookingid IN (SELECT bookingid FROM loaded_trips WHERE label = 1)"""

READINGS_ENRICHED_SQL = f"""WITH {LOADED_TABLES_SQL}
SELECT s.sensor_id, s.bookingid, t.driver_id, t.label, d.car_brand, d.car_model_year, d.driver_rating,
       sqrt(s.acc_x * s.acc_x + (abs(s.acc_y) - 9.81) * (abs(s.acc_y) - 9.81) + s.acc_z * s.acc_z)
           AS net_acceleration,
       s.speed
FROM sensor s
LEFT JOIN loaded_trips t ON s.bookingid = t.bookingid
LEFT JOIN loaded_drivers d ON t.driver_id = d.driver_id"""

GENDER_BRAND_CODES_SQL = f"""WITH {LOADED_TABLES_SQL},
vals AS (
    SELECT DISTINCT 'gender' AS column_name, gender AS value FROM loaded_drivers WHERE gender IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'car_brand', car_brand FROM loaded_drivers WHERE car_brand IS NOT NULL
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INT) AS code
FROM vals"""

CURATE_SAFETY_SQL = f"""WITH {LOADED_TABLES_SQL}
SELECT bookingid, driver_id, coalesce(label <> 0, true) AS label FROM loaded_trips"""

_CURATED_DRIVERS_CTE = f"""{LOADED_TABLES_SQL},
gcodes AS (
    SELECT value, row_number() OVER (ORDER BY value COLLATE "binary") - 1 AS code
    FROM (SELECT DISTINCT gender AS value FROM loaded_drivers WHERE gender IS NOT NULL)
),
bcodes AS (
    SELECT value, row_number() OVER (ORDER BY value COLLATE "binary") - 1 AS code
    FROM (SELECT DISTINCT car_brand AS value FROM loaded_drivers WHERE car_brand IS NOT NULL)
),
curated AS (
    SELECT d.driver_id, coalesce(d.driver_name, 'None') AS driver_name,
           CAST(d.no_of_years_driving_exp AS TINYINT) AS no_of_years_driving_exp,
           g.code <> 0 AS gender,
           CAST(b.code AS TINYINT) AS car_brand,
           CAST(d.car_model_year AS SMALLINT) AS car_model_year,
           CAST(d.driver_rating AS FLOAT) AS driver_rating,
           CAST(floor((DATE '2024-01-01' - d.date_of_birth) / 365.2425) AS TINYINT) AS age
    FROM loaded_drivers d
    LEFT JOIN gcodes g ON d.gender = g.value
    LEFT JOIN bcodes b ON d.car_brand = b.value
),
decoded AS (
    SELECT driver_id, driver_name, no_of_years_driving_exp,
           CASE WHEN gender THEN 'Male' WHEN NOT gender THEN 'Female' END AS gender,
           CASE car_brand WHEN 0 THEN 'Audi' WHEN 1 THEN 'BMW' WHEN 2 THEN 'Honda' WHEN 3 THEN 'Hyundai'
                WHEN 4 THEN 'Kia' WHEN 5 THEN 'Lexus' WHEN 6 THEN 'Mazda' WHEN 7 THEN 'Mercedes-Benz'
                WHEN 8 THEN 'Mitsubishi' WHEN 9 THEN 'Nissan' WHEN 10 THEN 'Toyota' WHEN 11 THEN 'Volkswagen'
                ELSE CAST(car_brand AS VARCHAR) END AS car_brand,
           car_model_year, driver_rating, age
    FROM curated
)"""

CURATE_DRIVERS_SQL = f"WITH {_CURATED_DRIVERS_CTE} SELECT * FROM curated"
DECODE_CURATED_DRIVERS_SQL = f"WITH {_CURATED_DRIVERS_CTE} SELECT * FROM decoded"

DRIVER_CATEGORIES_SQL = f"""WITH {LOADED_TABLES_SQL}
SELECT driver_id,
       {RATING_BAND_SQL.format(r="driver_rating")} AS rating_category,
       {EXPERIENCE_BAND_SQL.format(y="no_of_years_driving_exp")} AS experience_category,
       CAST({AS_OF_YEAR} - car_model_year AS INT) AS car_age,
       CASE WHEN {AS_OF_YEAR} - car_model_year < 15 THEN 'modern car'
            WHEN {AS_OF_YEAR} - car_model_year < 30 THEN 'classic car' ELSE 'vintage car' END AS car_age_category,
       CAST({AS_OF_YEAR} - year(date_of_birth) AS INT) AS age_calendar,
       CAST(floor((DATE '2024-01-01' - date_of_birth) / 365.2425) AS INT) AS age_elapsed
FROM loaded_drivers"""

DISTINCT_RATINGS_SQL = f"""WITH {_CURATED_DRIVERS_CTE}
SELECT DISTINCT driver_rating FROM decoded WHERE driver_rating IS NOT NULL ORDER BY driver_rating"""

RATING_COUNTS_SQL = f"""WITH {_CURATED_DRIVERS_CTE}
SELECT driver_rating, count(*) AS drivers FROM decoded WHERE driver_rating IS NOT NULL
GROUP BY driver_rating ORDER BY driver_rating"""

AGE_COUNTS_SQL = f"""WITH {_CURATED_DRIVERS_CTE}
SELECT age, count(*) AS drivers FROM decoded WHERE age IS NOT NULL GROUP BY age ORDER BY age"""

DISTINCT_BRANDS_SQL = f"""WITH {_CURATED_DRIVERS_CTE}
SELECT DISTINCT car_brand FROM decoded WHERE car_brand IS NOT NULL ORDER BY car_brand COLLATE "binary\""""


def _shares_sql(column: str) -> str:
    return f"""WITH {_CURATED_DRIVERS_CTE}
SELECT {column}, count(*) AS drivers,
       round(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM decoded WHERE {column} IS NOT NULL) * 100, 1)
           AS percent
FROM decoded WHERE {column} IS NOT NULL GROUP BY {column}
ORDER BY drivers DESC, {column} COLLATE "binary\""""


GENDER_SHARES_SQL = _shares_sql("gender")
BRAND_SHARES_SQL = _shares_sql("car_brand")

RATING_MEANS_BY_DIMENSION_SQL = f"""WITH {_CURATED_DRIVERS_CTE}
SELECT 'gender' AS dimension, gender AS value, count(*) AS drivers, avg(CAST(driver_rating AS DOUBLE)) AS mean_rating
FROM decoded WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'car_brand', car_brand, count(*), avg(CAST(driver_rating AS DOUBLE))
FROM decoded WHERE car_brand IS NOT NULL GROUP BY car_brand
UNION ALL
SELECT 'no_of_years_driving_exp', CAST(no_of_years_driving_exp AS VARCHAR), count(*), avg(CAST(driver_rating AS DOUBLE))
FROM decoded WHERE no_of_years_driving_exp IS NOT NULL GROUP BY no_of_years_driving_exp"""

COUNT_DISTINCT_KEYS_SQL = f"""WITH {LOADED_TABLES_SQL}
SELECT count(DISTINCT driver_id) AS distinct_drivers, count(DISTINCT bookingid) AS distinct_bookings
FROM loaded_trips"""

TRIPS_PER_DRIVER_SQL = f"""WITH {LOADED_TABLES_SQL}
SELECT driver_id, count(*) AS trips FROM loaded_trips WHERE driver_id IS NOT NULL
GROUP BY driver_id ORDER BY trips DESC, driver_id"""

LABEL_DISTRIBUTION_SQL = f"""WITH {LOADED_TABLES_SQL},
c AS (SELECT CASE WHEN coalesce(label <> 0, true) THEN 'Dangerous' ELSE 'Not Dangerous' END AS label_name
      FROM loaded_trips)
SELECT label_name, count(*) AS trips,
       round(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM c) * 100, 1) AS percent
FROM c GROUP BY label_name"""

DRIVER_TRIP_SUMMARY_SQL = f"""WITH {LOADED_TABLES_SQL},
tc AS (
    SELECT driver_id, count(*) AS trips, count(*) FILTER (WHERE label = 1) AS dangerous_trips,
           count(*) FILTER (WHERE label IS NULL) AS unlabelled_trips, sum(label) AS label_sum
    FROM loaded_trips WHERE driver_id IS NOT NULL GROUP BY driver_id
),
rc AS (
    SELECT t.driver_id, count(DISTINCT t.bookingid) AS trips_with_readings, count(*) AS readings
    FROM loaded_trips t JOIN sensor s ON t.bookingid = s.bookingid GROUP BY t.driver_id
)
SELECT d.driver_id, coalesce(tc.trips, 0) AS trips, coalesce(tc.dangerous_trips, 0) AS dangerous_trips,
       coalesce(tc.unlabelled_trips, 0) AS unlabelled_trips,
       coalesce(rc.trips_with_readings, 0) AS trips_with_readings, coalesce(rc.readings, 0) AS readings,
       CAST(tc.label_sum AS DOUBLE) / tc.trips * 100 AS percent_danger
FROM loaded_drivers d LEFT JOIN tc ON d.driver_id = tc.driver_id LEFT JOIN rc ON d.driver_id = rc.driver_id"""

def _histogram_sql(ctes: str, values: str, bins: int) -> str:
    """Equal-width bins from minimum to maximum (widened by 0.5 each way when equal); the last bin is
    closed. ``values`` is a query with one column ``x``."""
    return f"""WITH {ctes},
hv AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values}) WHERE x IS NOT NULL),
hr AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS low,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS high
    FROM hv
),
hb AS (
    SELECT CAST(b.range AS INT) AS bin,
           low + CAST(b.range AS DOUBLE) * ((high - low) / {float(bins)}) AS bin_low,
           low + CAST(b.range + 1 AS DOUBLE) * ((high - low) / {float(bins)}) AS bin_high,
           b.range = {bins - 1} AS last_bin
    FROM range({bins}) b, hr WHERE low IS NOT NULL
)
SELECT hb.bin, hb.bin_low, hb.bin_high, count(hv.x) AS count
FROM hb LEFT JOIN hv ON hv.x >= hb.bin_low AND (hv.x < hb.bin_high OR hb.last_bin)
GROUP BY hb.bin, hb.bin_low, hb.bin_high"""


EXPERIENCE_HISTOGRAM_SQL = _histogram_sql(
    _CURATED_DRIVERS_CTE, "SELECT no_of_years_driving_exp AS x FROM curated", 20
)
MODEL_YEAR_HISTOGRAM_SQL = _histogram_sql(_CURATED_DRIVERS_CTE, "SELECT car_model_year AS x FROM curated", 30)
BOOKINGS_PER_DRIVER_HISTOGRAM_SQL = _histogram_sql(
    LOADED_TABLES_SQL,
    "SELECT count(*) AS x FROM loaded_trips WHERE driver_id IS NOT NULL GROUP BY driver_id",
    20,
)
TRIP_ACCURACY_HISTOGRAM_SQL = _histogram_sql(
    _CURATED_READINGS_CTE, "SELECT avg(accuracy) AS x FROM curated GROUP BY bookingid", 20
)
TRIP_DURATION_HISTOGRAM_SQL = _histogram_sql(
    _CURATED_READINGS_CTE, "SELECT max(sec) AS x FROM curated GROUP BY bookingid", 20
)

TRIP_PROFILE_SQL = f"""WITH {_CURATED_READINGS_CTE}, {LOADED_TABLES_SQL.strip()},
trip_labels AS (SELECT bookingid, coalesce(label <> 0, true) AS label FROM loaded_trips)
SELECT c.bookingid, count(*) AS readings, CAST(min(c.sec) AS DOUBLE) AS first_sec,
       CAST(max(c.sec) AS DOUBLE) AS last_sec, avg(c.speed) AS mean_speed_kmh, max(c.speed) AS max_speed_kmh,
       max(c.total_acceleration) AS max_total_acceleration, avg(c.accuracy) AS mean_accuracy,
       any_value(t.label) AS label
FROM curated c LEFT JOIN trip_labels t ON c.bookingid = t.bookingid
GROUP BY c.bookingid"""

# The numeric curated driver columns that are correlated.
DRIVER_CORRELATION_COLUMNS = ("driver_id", "no_of_years_driving_exp", "car_model_year", "driver_rating", "age")

DRIVER_CORRELATIONS_SQL = f"""WITH {_CURATED_DRIVERS_CTE}
SELECT column_a, column_b, CAST(corr AS DOUBLE) AS corr FROM (""" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN '{a}' = '{b}' THEN CASE WHEN var_pop({a}::DOUBLE) > 0 THEN 1.0 END
            ELSE corr({b}::DOUBLE, {a}::DOUBLE) END AS corr
FROM curated"""
    for a in DRIVER_CORRELATION_COLUMNS
    for b in DRIVER_CORRELATION_COLUMNS
) + ")"

SORT_READINGS_SQL = "SELECT * FROM sensor ORDER BY bookingid NULLS LAST, sec NULLS LAST, sensor_id"

TRIP_HARSH_MANOEUVRES_SQL = """
WITH first_readings AS (
    SELECT * FROM sensor
    WHERE bookingid IS NOT NULL AND sec >= 0 AND sec < 100000 AND speed >= 0 AND speed < 200
    QUALIFY row_number() OVER (PARTITION BY bookingid, sec ORDER BY sensor_id) = 1
), steps AS (
    SELECT bookingid, speed AS v, lead(speed) OVER trip AS w, (lead(sec) OVER trip - sec)::DOUBLE AS seconds,
        abs(lead(bearing) OVER trip - bearing) AS apart
    FROM first_readings WINDOW trip AS (PARTITION BY bookingid ORDER BY sec)
)
SELECT bookingid, count(*) AS steps,
    count(*) FILTER (WHERE (w - v) / seconds < -4) AS hard_brakings,
    count(*) FILTER (WHERE (w - v) / seconds > 4) AS hard_accelerations,
    count(*) FILTER (WHERE (v + w) / 2 * radians(CASE WHEN apart > 180 THEN 360 - apart ELSE apart END) / seconds > 4) AS hard_cornerings
FROM steps WHERE seconds <= 10 GROUP BY bookingid
"""

RESAMPLE_TRIPS_SQL = """
WITH measured AS (
    UNPIVOT (
        SELECT bookingid, sec, accuracy::DOUBLE AS accuracy, acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z, speed
        FROM sensor WHERE bookingid IS NOT NULL AND sec >= 0 AND sec < 100000
    ) ON accuracy, acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z, speed INTO NAME measure VALUE v
), known AS (
    SELECT bookingid, measure, sec, avg(v) AS v FROM measured
    WHERE NOT isnan(v) AND (measure <> 'speed' OR (v >= 0 AND v < 200)) GROUP BY ALL
), pairs AS (
    SELECT *, lead(sec) OVER trip AS next_sec, lead(v) OVER trip AS next_v
    FROM known WINDOW trip AS (PARTITION BY bookingid, measure ORDER BY sec)
), between_pairs AS (
    SELECT *, unnest(range(floor(sec)::INT + 1, ceil(next_sec)::INT))::INT AS second FROM pairs WHERE next_sec - sec <= 60
), grid AS (
    SELECT bookingid, measure, sec::INT AS second, v FROM known WHERE sec = floor(sec)
    UNION ALL
    SELECT bookingid, measure, second, v + (next_v - v) * (second - sec)::DOUBLE / (next_sec - sec)::DOUBLE FROM between_pairs
)
SELECT bookingid, second,
    max(v) FILTER (WHERE measure = 'accuracy') AS accuracy,
    max(v) FILTER (WHERE measure = 'acc_x') AS acc_x,
    max(v) FILTER (WHERE measure = 'acc_y') AS acc_y,
    max(v) FILTER (WHERE measure = 'acc_z') AS acc_z,
    max(v) FILTER (WHERE measure = 'gyro_x') AS gyro_x,
    max(v) FILTER (WHERE measure = 'gyro_y') AS gyro_y,
    max(v) FILTER (WHERE measure = 'gyro_z') AS gyro_z,
    max(v) FILTER (WHERE measure = 'speed') AS speed
FROM grid GROUP BY bookingid, second
"""

ORACLE_SQL = {
    "load_drivers": LOAD_DRIVERS_SQL,
    "load_safety_status": LOAD_SAFETY_STATUS_SQL,
    "load_sensor": LOAD_SENSOR_SQL,
    "extract_sensor_chunked": EXTRACT_SENSOR_CHUNKED_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "assign_reading_ids": ASSIGN_READING_IDS_SQL,
    "sensor_drop_outliers": SENSOR_DROP_OUTLIERS_SQL,
    "reading_drop_reasons": READING_DROP_REASONS_SQL,
    "interpolate_trip_gaps": INTERPOLATE_TRIP_GAPS_SQL,
    "sensor_features": SENSOR_FEATURES_SQL,
    "curate_sensors": CURATE_SENSORS_SQL,
    "sort_readings": SORT_READINGS_SQL,
    "filter_trips_by_mean_sec": FILTER_TRIPS_BY_MEAN_SEC_SQL,
    "filter_trips_by_mean_accuracy": FILTER_TRIPS_BY_MEAN_ACCURACY_SQL,
    "clamp_speed": CLAMP_SPEED_SQL,
    "dangerous_trip_readings": DANGEROUS_TRIP_READINGS_SQL,
    "readings_enriched": READINGS_ENRICHED_SQL,
    "gender_brand_codes": GENDER_BRAND_CODES_SQL,
    "curate_drivers": CURATE_DRIVERS_SQL,
    "decode_curated_drivers": DECODE_CURATED_DRIVERS_SQL,
    "curate_safety": CURATE_SAFETY_SQL,
    "driver_categories": DRIVER_CATEGORIES_SQL,
    "trip_averages": TRIP_AVERAGES_SQL,
    "trip_danger_rank": TRIP_DANGER_RANK_SQL,
    "driver_danger_level": DRIVER_DANGER_LEVEL_SQL,
    "driver_danger_rate": DRIVER_DANGER_RATE_SQL,
    "driver_accuracy_profile": DRIVER_ACCURACY_PROFILE_SQL,
    "brand_accuracy_counts": BRAND_ACCURACY_COUNTS_SQL,
    "brand_car_age_counts": BRAND_CAR_AGE_COUNTS_SQL,
    "brand_reading_means": BRAND_READING_MEANS_SQL,
    "gyro_centre": GYRO_CENTRE_SQL,
    "trip_gyro_deviation": TRIP_GYRO_DEVIATION_SQL,
    "driver_gyro_deviation": DRIVER_GYRO_DEVIATION_SQL,
    "gyro_sigma_threshold": GYRO_SIGMA_THRESHOLD_SQL,
    "anomalous_trip_summary": ANOMALOUS_TRIP_SUMMARY_SQL,
    "driver_risk_report": DRIVER_RISK_REPORT_SQL,
    "driver_risk_report_corrected": DRIVER_RISK_REPORT_CORRECTED_SQL,
    "brand_report": BRAND_REPORT_SQL,
    "gyro_anomaly_report": GYRO_ANOMALY_REPORT_SQL,
    "gyro_anomaly_report_corrected": GYRO_ANOMALY_REPORT_CORRECTED_SQL,
    "driver_trip_summary": DRIVER_TRIP_SUMMARY_SQL,
    "distinct_ratings": DISTINCT_RATINGS_SQL,
    "rating_counts": RATING_COUNTS_SQL,
    "age_counts": AGE_COUNTS_SQL,
    "gender_shares": GENDER_SHARES_SQL,
    "brand_shares": BRAND_SHARES_SQL,
    "distinct_brands": DISTINCT_BRANDS_SQL,
    "rating_means_by_dimension": RATING_MEANS_BY_DIMENSION_SQL,
    "count_distinct_keys": COUNT_DISTINCT_KEYS_SQL,
    "label_distribution": LABEL_DISTRIBUTION_SQL,
    "trips_per_driver": TRIPS_PER_DRIVER_SQL,
    "sensor_summary": SENSOR_SUMMARY_SQL,
    "sensor_correlations": SENSOR_CORRELATIONS_SQL,
    "sensor_column_maxima": SENSOR_COLUMN_MAXIMA_SQL,
    "trip_mean_accuracy": TRIP_MEAN_ACCURACY_SQL,
    "trip_duration": TRIP_DURATION_SQL,
    "trip_profile": TRIP_PROFILE_SQL,
    "driver_correlations": DRIVER_CORRELATIONS_SQL,
    "experience_histogram": EXPERIENCE_HISTOGRAM_SQL,
    "model_year_histogram": MODEL_YEAR_HISTOGRAM_SQL,
    "bookings_per_driver_histogram": BOOKINGS_PER_DRIVER_HISTOGRAM_SQL,
    "trip_accuracy_histogram": TRIP_ACCURACY_HISTOGRAM_SQL,
    "trip_duration_histogram": TRIP_DURATION_HISTOGRAM_SQL,
    "drop_resent_readings": DROP_RESENT_READINGS_SQL,
    "calibrate_acceleration": CALIBRATE_ACCELERATION_SQL,
    "gyro_anomaly_episodes": GYRO_ANOMALY_EPISODES_SQL,
    "trip_harsh_manoeuvres": TRIP_HARSH_MANOEUVRES_SQL,
    "resample_trips": RESAMPLE_TRIPS_SQL,
    "driver_exposure_report": DRIVER_EXPOSURE_REPORT_SQL,
    "standardise_driver_categories": STANDARDISE_DRIVER_CATEGORIES_SQL,
    "apply_trip_reviews": APPLY_TRIP_REVIEWS_SQL,
}

-- Exact count, sum and rounded mean of temperature per station-day over all valid readings.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS day
    FROM synop_readings
),
v AS (SELECT numer_sta, day, CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END AS x FROM timed WHERE obs_time IS NOT NULL)
SELECT numer_sta AS insee, day AS date, count(x) AS n, CAST(sum(x) AS DECIMAL(18,2)) AS t_sum, CASE WHEN count(x) > 0 THEN (CASE WHEN CAST(sum(x) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(x) * 1000000 AS HUGEINT)) + count(x) * 10000) // (2 * count(x) * 10000)) / 100.0 END AS t_mean
FROM v WHERE x IS NOT NULL GROUP BY numer_sta, day

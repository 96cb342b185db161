-- Every calendar day from the first to the last valid reading day.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS day
    FROM synop_readings
),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM timed WHERE obs_time IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b WHERE lo <= hi)
SELECT day, strftime(day, '%Y%m') AS month_key, CAST(dayofmonth(day) AS INTEGER) AS day_of_month FROM d

-- Days with readings and days with 8 or more readings per site station and month of the span.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS day
    FROM synop_readings
),
per_day AS (SELECT numer_sta, day, count(*) AS n FROM timed WHERE obs_time IS NOT NULL GROUP BY ALL),
per_month AS (
    SELECT numer_sta AS insee, CAST(date_trunc('month', day) AS DATE) AS month,
        count(*) AS days_with_readings, count(*) FILTER (WHERE n >= 8) AS full_days
    FROM per_day GROUP BY ALL
),
grid AS (
    SELECT s.insee, CAST(m.month AS DATE) AS month
    FROM weather_sites s,
         (SELECT unnest(generate_series(DATE '2017-12-01', DATE '2020-02-01', INTERVAL 1 MONTH)) AS month) m
)
SELECT g.insee, g.month, CAST(dayofmonth(last_day(g.month)) AS INTEGER) AS days_in_month,
    coalesce(p.days_with_readings, 0) AS days_with_readings, coalesce(p.full_days, 0) AS full_days,
    coalesce(p.days_with_readings, 0) / dayofmonth(last_day(g.month)) AS coverage
FROM grid g LEFT JOIN per_month p ON p.insee = g.insee AND p.month = g.month

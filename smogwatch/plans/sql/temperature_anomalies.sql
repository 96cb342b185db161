-- Each station-day's mean temperature against the station's climate for that calendar month.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS day
    FROM synop_readings
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY numer_sta, day
        ORDER BY obs_time, pmer NULLS FIRST, tend NULLS FIRST, cod_tend NULLS FIRST, rr6 NULLS FIRST, pres NULLS FIRST, td NULLS FIRST, t NULLS FIRST, ff NULLS FIRST, dd NULLS FIRST, u NULLS FIRST, vv NULLS FIRST, nbas NULLS FIRST, hbas NULLS FIRST) AS rn
    FROM timed WHERE obs_time IS NOT NULL
),
daily AS (
    SELECT numer_sta AS insee, day AS date,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS t
    FROM ranked WHERE rn <= 8
    GROUP BY numer_sta, day
),
d AS (
    SELECT insee, date, CAST(month(date) AS INTEGER) AS month_of_year, t FROM daily WHERE t IS NOT NULL
),
clim AS (
    SELECT insee, month_of_year, count(*) AS n_days, avg(t) AS clim_mean, stddev_samp(t) AS clim_std
    FROM d GROUP BY insee, month_of_year
)
SELECT d.insee, d.date, d.month_of_year, d.t, c.n_days, c.clim_mean, c.clim_std,
    CASE WHEN c.clim_std > 0 THEN (d.t - c.clim_mean) / c.clim_std END AS z
FROM d JOIN clim c USING (insee, month_of_year)

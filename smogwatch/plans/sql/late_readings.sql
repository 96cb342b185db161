-- Valid-time readings landed in a file of another month than the one they were observed in.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS day
    FROM synop_readings
),
v AS (SELECT numer_sta, date, day, CAST(try_strptime(regexp_extract(source_file, '([0-9]{6})', 1) || '01', '%Y%m%d') AS DATE) AS file_month, CAST(date_trunc('month', day) AS DATE) AS obs_month
      FROM timed WHERE obs_time IS NOT NULL)
SELECT numer_sta, date, day, file_month, obs_month,
    CAST((year(file_month) - year(obs_month)) * 12 + month(file_month) - month(obs_month) AS INTEGER) AS lag_months
FROM v WHERE file_month <> obs_month

-- Missing (mq) and malformed measure texts per station and measure over valid-time readings.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS day
    FROM synop_readings
),
s AS (
    SELECT numer_sta, 'pmer' AS measure, CASE WHEN pmer = 'mq' THEN 'mq' WHEN regexp_full_match(trim(pmer), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'tend' AS measure, CASE WHEN tend = 'mq' THEN 'mq' WHEN regexp_full_match(trim(tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'cod_tend' AS measure, CASE WHEN cod_tend = 'mq' THEN 'mq' WHEN regexp_full_match(trim(cod_tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'rr6' AS measure, CASE WHEN rr6 = 'mq' THEN 'mq' WHEN regexp_full_match(trim(rr6), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'pres' AS measure, CASE WHEN pres = 'mq' THEN 'mq' WHEN regexp_full_match(trim(pres), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'td' AS measure, CASE WHEN td = 'mq' THEN 'mq' WHEN regexp_full_match(trim(td), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 't' AS measure, CASE WHEN t = 'mq' THEN 'mq' WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'ff' AS measure, CASE WHEN ff = 'mq' THEN 'mq' WHEN regexp_full_match(trim(ff), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'dd' AS measure, CASE WHEN dd = 'mq' THEN 'mq' WHEN regexp_full_match(trim(dd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'u' AS measure, CASE WHEN u = 'mq' THEN 'mq' WHEN regexp_full_match(trim(u), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'vv' AS measure, CASE WHEN vv = 'mq' THEN 'mq' WHEN regexp_full_match(trim(vv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'nbas' AS measure, CASE WHEN nbas = 'mq' THEN 'mq' WHEN regexp_full_match(trim(nbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
    UNION ALL SELECT numer_sta, 'hbas' AS measure, CASE WHEN hbas = 'mq' THEN 'mq' WHEN regexp_full_match(trim(hbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value' ELSE 'bad' END AS state FROM timed WHERE obs_time IS NOT NULL
)
SELECT numer_sta, measure, count(*) AS n_rows,
    count(*) FILTER (WHERE state = 'mq') AS n_mq,
    count(*) FILTER (WHERE state = 'bad') AS n_bad,
    count(*) FILTER (WHERE state = 'value') AS n_value,
    (count(*) FILTER (WHERE state <> 'value')) / count(*) AS missing_share
FROM s GROUP BY numer_sta, measure

-- At most the first 8 valid-time readings per station and day, by time then measure texts.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS day
    FROM synop_readings
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY numer_sta, day
        ORDER BY obs_time, pmer NULLS FIRST, tend NULLS FIRST, cod_tend NULLS FIRST, rr6 NULLS FIRST, pres NULLS FIRST, td NULLS FIRST, t NULLS FIRST, ff NULLS FIRST, dd NULLS FIRST, u NULLS FIRST, vv NULLS FIRST, nbas NULLS FIRST, hbas NULLS FIRST) AS rn
    FROM timed WHERE obs_time IS NOT NULL
)
SELECT numer_sta, day, CAST(rn AS INTEGER) AS rn, obs_time, CASE WHEN regexp_full_match(trim(pmer), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pmer) AS DOUBLE) END AS pmer, CASE WHEN regexp_full_match(trim(tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(tend) AS DOUBLE) END AS tend, CASE WHEN regexp_full_match(trim(cod_tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(cod_tend) AS DOUBLE) END AS cod_tend, CASE WHEN regexp_full_match(trim(rr6), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(rr6) AS DOUBLE) END AS rr6, CASE WHEN regexp_full_match(trim(pres), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pres) AS DOUBLE) END AS pres, CASE WHEN regexp_full_match(trim(td), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(td) AS DOUBLE) END AS td, CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DOUBLE) END AS t, CASE WHEN regexp_full_match(trim(ff), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ff) AS DOUBLE) END AS ff, CASE WHEN regexp_full_match(trim(dd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(dd) AS DOUBLE) END AS dd, CASE WHEN regexp_full_match(trim(u), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(u) AS DOUBLE) END AS u, CASE WHEN regexp_full_match(trim(vv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(vv) AS DOUBLE) END AS vv, CASE WHEN regexp_full_match(trim(nbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(nbas) AS DOUBLE) END AS nbas, CASE WHEN regexp_full_match(trim(hbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(hbas) AS DOUBLE) END AS hbas
FROM ranked WHERE rn <= 8

-- Exact means of the first 8 readings per station-day, rounded half away from zero to 2 places.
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
        CASE WHEN count(CASE WHEN regexp_full_match(trim(pmer), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pmer) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(pmer), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pmer) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(pmer), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pmer) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(pmer), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pmer) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(pmer), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pmer) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS pmer,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(tend) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(tend) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(tend) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(tend) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(tend) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS tend,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(cod_tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(cod_tend) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(cod_tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(cod_tend) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(cod_tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(cod_tend) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(cod_tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(cod_tend) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(cod_tend), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(cod_tend) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS cod_tend,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(rr6), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(rr6) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(rr6), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(rr6) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(rr6), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(rr6) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(rr6), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(rr6) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(rr6), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(rr6) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS rr6,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(pres), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pres) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(pres), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pres) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(pres), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pres) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(pres), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pres) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(pres), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pres) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS pres,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(td), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(td) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(td), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(td) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(td), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(td) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(td), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(td) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(td), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(td) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS td,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS t,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(ff), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ff) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(ff), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ff) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(ff), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ff) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(ff), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ff) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(ff), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ff) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS ff,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(dd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(dd) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(dd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(dd) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(dd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(dd) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(dd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(dd) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(dd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(dd) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS dd,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(u), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(u) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(u), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(u) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(u), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(u) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(u), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(u) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(u), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(u) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS u,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(vv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(vv) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(vv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(vv) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(vv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(vv) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(vv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(vv) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(vv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(vv) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS vv,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(nbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(nbas) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(nbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(nbas) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(nbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(nbas) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(nbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(nbas) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(nbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(nbas) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS nbas,
        CASE WHEN count(CASE WHEN regexp_full_match(trim(hbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(hbas) AS DECIMAL(18,6)) END) > 0 THEN (CASE WHEN CAST(sum(CASE WHEN regexp_full_match(trim(hbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(hbas) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(CASE WHEN regexp_full_match(trim(hbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(hbas) AS DECIMAL(18,6)) END) * 1000000 AS HUGEINT)) + count(CASE WHEN regexp_full_match(trim(hbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(hbas) AS DECIMAL(18,6)) END) * 10000) // (2 * count(CASE WHEN regexp_full_match(trim(hbas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(hbas) AS DECIMAL(18,6)) END) * 10000)) / 100.0 END AS hbas
    FROM ranked WHERE rn <= 8
    GROUP BY numer_sta, day
)
SELECT * FROM daily

-- Stretches of more than 24 hours between two reports of a station, or after its last one.
WITH timed AS (
    SELECT numer_sta AS insee, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS seen,
        list_filter([pmer, tend, cod_tend, rr6, pres, td, t, ff, dd, u, vv, nbas, hbas],
            lambda x: coalesce(regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)) AS numbers
    FROM synop_readings WHERE numer_sta IN (SELECT insee FROM weather_sites)
),
reports AS (SELECT DISTINCT insee, seen FROM timed WHERE seen IS NOT NULL AND len(numbers) > 0),
followed AS (
    SELECT insee, seen AS silent_from, lead(seen) OVER (PARTITION BY insee ORDER BY seen) AS back_at, max(seen) OVER () AS latest
    FROM reports
)
SELECT insee, silent_from, back_at FROM followed
WHERE coalesce(back_at, latest) > silent_from + INTERVAL 24 HOUR

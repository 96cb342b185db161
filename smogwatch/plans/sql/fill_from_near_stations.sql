-- Each site station's daily weather; a missing value comes from the nearest station within 100 km that has one.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time
    FROM synop_readings
),
first_eight AS (
    SELECT *, CAST(obs_time AS DATE) AS day FROM timed WHERE obs_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY numer_sta, CAST(obs_time AS DATE)
        ORDER BY obs_time, pmer NULLS FIRST, tend NULLS FIRST, cod_tend NULLS FIRST, rr6 NULLS FIRST, pres NULLS FIRST,
            td NULLS FIRST, t NULLS FIRST, ff NULLS FIRST, dd NULLS FIRST, u NULLS FIRST, vv NULLS FIRST,
            nbas NULLS FIRST, hbas NULLS FIRST) <= 8
),
measured AS (
    SELECT numer_sta AS insee, day, measure, CAST(trim(txt) AS DECIMAL(18, 6)) AS x
    FROM (UNPIVOT first_eight ON rr6, td, dd, ff, vv INTO NAME measure VALUE txt)
    WHERE regexp_full_match(trim(txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
sums AS (
    SELECT insee, day, measure, CAST(sum(x) * 1000000 AS HUGEINT) AS s, count(*) AS n FROM measured GROUP BY ALL
),
daily AS (
    SELECT insee, day, measure,
        (CASE WHEN s < 0 THEN -1 ELSE 1 END) * ((2 * abs(s) + n * 10000) // (2 * n * 10000)) / 100.0 AS x
    FROM sums
),
placed AS (
    SELECT insee, radians(latitude) AS lat, radians(longitude) AS lon FROM weather_sites
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
near AS (
    SELECT insee, insee AS giver, -1.0 AS km FROM weather_sites
    UNION ALL
    SELECT a.insee, b.insee, 2 * 6371 * asin(sqrt(
        pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) AS km
    FROM placed a JOIN placed b ON a.insee <> b.insee
),
nearest AS (
    SELECT n.insee, d.day, d.measure, d.x, n.giver
    FROM near n JOIN daily d ON d.insee = n.giver
    WHERE n.km <= 100
    QUALIFY row_number() OVER (PARTITION BY n.insee, d.day, d.measure ORDER BY n.km, n.giver) = 1
)
SELECT s.insee, CAST(c.day AS DATE) AS date,
    max(x) FILTER (measure = 'rr6') AS rr6, max(x) FILTER (measure = 'td') AS td, max(x) FILTER (measure = 'dd') AS dd,
    max(x) FILTER (measure = 'ff') AS ff, max(x) FILTER (measure = 'vv') AS vv,
    max(giver) FILTER (measure = 'rr6') AS rr6_from, max(giver) FILTER (measure = 'td') AS td_from,
    max(giver) FILTER (measure = 'dd') AS dd_from, max(giver) FILTER (measure = 'ff') AS ff_from,
    max(giver) FILTER (measure = 'vv') AS vv_from
FROM weather_sites s
CROSS JOIN (SELECT unnest(generate_series(DATE '2017-12-01', DATE '2020-02-29', INTERVAL 1 DAY)) AS day) c
LEFT JOIN nearest n ON n.insee = s.insee AND n.day = CAST(c.day AS DATE)
WHERE s.commune IS NOT NULL
GROUP BY s.insee, c.day

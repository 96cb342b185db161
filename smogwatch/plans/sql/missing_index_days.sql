-- Station-days with readings but no usable index, with the first reason that applies.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS obs_time, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS day
    FROM synop_readings
),
days AS (SELECT DISTINCT numer_sta AS insee, day AS date FROM timed WHERE obs_time IS NOT NULL),
per_day AS (
    SELECT commune, date, bool_or(status = 200 AND indices IS NOT NULL) AS ok, bool_or(status = 200) AS any_200
    FROM index_responses GROUP BY ALL
),
j AS (
    SELECT d.insee, d.date, s.commune, s.insee IS NOT NULL AS is_site, p.ok, p.any_200
    FROM days d LEFT JOIN weather_sites s ON s.insee = d.insee
    LEFT JOIN per_day p ON p.commune = s.commune AND p.date = d.date
)
SELECT insee, date, commune, reason FROM (
    SELECT *, CASE WHEN NOT is_site THEN 'no_site' WHEN commune IS NULL THEN 'no_commune'
        WHEN ok IS NULL THEN 'no_answer' WHEN NOT any_200 THEN 'failed' WHEN NOT ok THEN 'no_index' END AS reason
    FROM j
) WHERE reason IS NOT NULL

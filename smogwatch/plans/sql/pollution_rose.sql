-- Readings, mean index value and alert share per commune and the wind's sector.
WITH wind AS (
    SELECT numer_sta, CAST(CASE WHEN regexp_full_match(date, '[0-9]{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS DATE) AS date,
        CASE WHEN regexp_full_match(trim(dd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(dd) AS DOUBLE) END AS dd, CASE WHEN regexp_full_match(trim(ff), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ff) AS DOUBLE) END AS ff
    FROM (SELECT DISTINCT * FROM synop_readings)
),
sectors AS (
    SELECT numer_sta, date, CASE WHEN ff = 0 THEN 'calm'
        WHEN ff > 0 AND dd >= 0 AND dd <= 360 THEN CASE WHEN dd >= 337.5 OR dd < 22.5 THEN 'N' WHEN dd < 67.5 THEN 'NE' WHEN dd < 112.5 THEN 'E'
            WHEN dd < 157.5 THEN 'SE' WHEN dd < 202.5 THEN 'S' WHEN dd < 247.5 THEN 'SW' WHEN dd < 292.5 THEN 'W' ELSE 'NW' END END AS sector
    FROM wind WHERE date IS NOT NULL
),
chosen AS (
    SELECT *, CASE WHEN regexp_full_match(trim(indices.valeur), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(indices.valeur) AS DOUBLE) END AS valeur FROM index_responses WHERE status = 200 AND indices IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY commune, date ORDER BY fetched_at DESC, indices.date DESC NULLS LAST, indices.valeur DESC NULLS LAST, indices.couleur_html DESC NULLS LAST, indices.qualificatif DESC NULLS LAST, indices.type_valeur DESC NULLS LAST) = 1
)
SELECT s.commune, sector, count(*) AS n_readings, avg(valeur) AS mean_valeur,
    avg(CASE WHEN indices.qualificatif IS NOT NULL THEN CAST(starts_with(indices.qualificatif, 'M') AS INTEGER) END) AS alert_share
FROM sectors r JOIN weather_sites s ON s.insee = r.numer_sta JOIN chosen c ON c.commune = s.commune AND c.date = r.date
WHERE sector IS NOT NULL GROUP BY ALL

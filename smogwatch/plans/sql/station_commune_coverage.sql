-- Per commune and month: how many of its site stations had weather on each of its index days.
WITH chosen AS (
    SELECT commune, date, CASE WHEN regexp_full_match(trim(indices.valeur), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(indices.valeur) AS DOUBLE) END AS valeur, indices.couleur_html AS couleur_html,
        indices.qualificatif AS word, indices.type_valeur AS type_valeur, CASE WHEN regexp_full_match(indices.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(indices.date, '%Y-%m-%d') AS DATE) END AS date_indice
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY commune, date
            ORDER BY fetched_at DESC, indices.date DESC NULLS LAST, indices.valeur DESC NULLS LAST,
                indices.couleur_html DESC NULLS LAST, indices.qualificatif DESC NULLS LAST,
                indices.type_valeur DESC NULLS LAST) AS pick
        FROM index_responses WHERE status = 200 AND indices IS NOT NULL
    ) WHERE pick = 1
),
index_days AS (
    SELECT DISTINCT commune, date FROM chosen WHERE date IS NOT NULL
),
sites AS (SELECT insee, commune FROM weather_sites WHERE commune IS NOT NULL),
n_st AS (SELECT commune, count(*) AS n_stations FROM sites GROUP BY commune),
reading_days AS (
    SELECT DISTINCT numer_sta AS insee, CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS date
    FROM synop_readings
    WHERE regexp_full_match(date, '[0-9]{14}') AND try_strptime(date, '%Y%m%d%H%M%S') IS NOT NULL
),
per_day AS (
    SELECT s.commune, d.date, count(r.insee) AS with_weather
    FROM sites s JOIN index_days d ON d.commune = s.commune
    LEFT JOIN reading_days r ON r.insee = s.insee AND r.date = d.date
    GROUP BY s.commune, d.date
)
SELECT p.commune, CAST(date_trunc('month', p.date) AS DATE) AS month, n.n_stations,
    count(*) AS index_days, sum(p.with_weather) AS station_days_with_weather,
    count(*) FILTER (WHERE p.with_weather = 0) AS days_no_weather,
    count(*) FILTER (WHERE p.with_weather = 1) AS days_one_station,
    count(*) FILTER (WHERE p.with_weather = n.n_stations) AS days_all_stations
FROM per_day p JOIN n_st n ON n.commune = p.commune
GROUP BY p.commune, month, n.n_stations

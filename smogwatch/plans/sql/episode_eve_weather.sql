-- Per commune: its stations' mean weather on the eve of pollution episodes against all other days.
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
),
chosen AS (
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
alerts AS (
    SELECT commune, date, valeur FROM chosen WHERE word IS NOT NULL AND starts_with(word, 'M')
),
runs AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY commune ORDER BY date) AS INTEGER) AS run FROM alerts
),
episodes AS (
    SELECT commune, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, max(valeur) AS max_valeur
    FROM runs GROUP BY commune, run
),
eves AS (SELECT commune, start_date - 1 AS date FROM episodes),
weather AS (
    SELECT s.commune, d.*, (e.date IS NOT NULL) AS is_eve
    FROM daily d JOIN weather_sites s ON s.insee = d.insee AND s.commune IS NOT NULL
    LEFT JOIN eves e ON e.commune = s.commune AND e.date = d.date
)
SELECT commune, count(*) FILTER (WHERE is_eve) AS n_eve_days, count(*) FILTER (WHERE NOT is_eve) AS n_other_days,
    avg(t) FILTER (WHERE is_eve) AS eve_t, avg(t) FILTER (WHERE NOT is_eve) AS other_t,
    avg(td) FILTER (WHERE is_eve) AS eve_td, avg(td) FILTER (WHERE NOT is_eve) AS other_td,
    avg(u) FILTER (WHERE is_eve) AS eve_u, avg(u) FILTER (WHERE NOT is_eve) AS other_u,
    avg(ff) FILTER (WHERE is_eve) AS eve_ff, avg(ff) FILTER (WHERE NOT is_eve) AS other_ff,
    avg(pmer) FILTER (WHERE is_eve) AS eve_pmer, avg(pmer) FILTER (WHERE NOT is_eve) AS other_pmer,
    avg(rr6) FILTER (WHERE is_eve) AS eve_rr6, avg(rr6) FILTER (WHERE NOT is_eve) AS other_rr6
FROM weather GROUP BY commune

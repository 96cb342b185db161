-- Scored live records, alerts and stations per record day.
WITH decoded AS (
    SELECT topic, kafka_partition, kafka_offset, msg_ts, value,
        json_extract_string(value, '$.insee') AS insee, CASE WHEN regexp_full_match(json_extract_string(value, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(value, '$.date'), '%Y-%m-%d') AS DATE) END AS date,
        CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.pmer')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.pmer')) AS DOUBLE) END AS pmer, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.tend')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.tend')) AS DOUBLE) END AS tend, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.cod_tend')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.cod_tend')) AS DOUBLE) END AS cod_tend, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.rr6')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.rr6')) AS DOUBLE) END AS rr6, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.pres')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.pres')) AS DOUBLE) END AS pres, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.td')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.td')) AS DOUBLE) END AS td, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.t')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.t')) AS DOUBLE) END AS t, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.ff')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.ff')) AS DOUBLE) END AS ff, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.dd')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.dd')) AS DOUBLE) END AS dd, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.u')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.u')) AS DOUBLE) END AS u, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.vv')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.vv')) AS DOUBLE) END AS vv, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.nbas')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.nbas')) AS DOUBLE) END AS nbas, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.hbas')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.hbas')) AS DOUBLE) END AS hbas,
        CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.valeur')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.valeur')) AS DOUBLE) END AS valeur, json_extract_string(value, '$.couleur_html') AS couleur_html,
        CASE WHEN CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.qualificatif')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.qualificatif')) AS DOUBLE) END = floor(CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.qualificatif')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.qualificatif')) AS DOUBLE) END) THEN CAST(CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.qualificatif')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.qualificatif')) AS DOUBLE) END AS INTEGER) END AS qualificatif,
        json_extract_string(value, '$.type_valeur') AS type_valeur, CASE WHEN regexp_full_match(json_extract_string(value, '$.date_indice'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(value, '$.date_indice'), '%Y-%m-%d') AS DATE) END AS date_indice
    FROM topic_messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
ex AS (
    SELECT insee, date_indice, CAST(qualificatif AS DOUBLE) AS label,
        CAST(rr6 AS DOUBLE) AS rr6, CAST(td AS DOUBLE) AS td, CAST(dd AS DOUBLE) AS dd, CAST(ff AS DOUBLE) AS ff, CAST(valeur AS DOUBLE) AS valeur, CAST(vv AS DOUBLE) AS vv
    FROM pollution_archive
    WHERE rr6 IS NOT NULL AND rr6 >= 0 AND td IS NOT NULL AND td >= 0 AND dd IS NOT NULL AND dd >= 0 AND ff IS NOT NULL AND ff >= 0 AND valeur IS NOT NULL AND valeur >= 0 AND vv IS NOT NULL AND vv >= 0 AND qualificatif IN ('0', '1')
),
split AS (
    SELECT *, CASE WHEN CAST(('0x' || substr(md5('13|' || coalesce(insee, '') || '|' ||
        coalesce(strftime(date_indice, '%Y-%m-%d'), '')), 1, 8)) AS BIGINT) % 100 < 85
        THEN 'train' ELSE 'test' END AS split
    FROM ex
),
sums AS (SELECT CAST(label AS INTEGER) AS class, count(*) AS n, sum(rr6) AS s_rr6, sum(td) AS s_td, sum(dd) AS s_dd, sum(ff) AS s_ff, sum(valeur) AS s_valeur, sum(vv) AS s_vv FROM split WHERE split = 'train' GROUP BY 1),
params AS (
    SELECT class, n, ln(n + 1) - ln((SELECT sum(n) FROM sums) + 2) AS prior,
        ln(s_rr6 + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_rr6, ln(s_td + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_td, ln(s_dd + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_dd, ln(s_ff + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_ff, ln(s_valeur + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_valeur, ln(s_vv + 1) - ln(s_rr6 + s_td + s_dd + s_ff + s_valeur + s_vv + 6) AS theta_vv
    FROM sums
),
p0 AS (SELECT * FROM params WHERE class = 0),
p1 AS (SELECT * FROM params WHERE class = 1),
live AS (
    SELECT * FROM decoded
    WHERE topic = 'airq.live' AND rr6 IS NOT NULL AND NOT isnan(rr6) AND rr6 >= 0 AND td IS NOT NULL AND NOT isnan(td) AND td >= 0 AND dd IS NOT NULL AND NOT isnan(dd) AND dd >= 0 AND ff IS NOT NULL AND NOT isnan(ff) AND ff >= 0 AND valeur IS NOT NULL AND NOT isnan(valeur) AND valeur >= 0 AND vv IS NOT NULL AND NOT isnan(vv) AND vv >= 0
),
live_scored AS (
    SELECT l.*, p0.prior + l.rr6 * p0.theta_rr6 + l.td * p0.theta_td + l.dd * p0.theta_dd + l.ff * p0.theta_ff + l.valeur * p0.theta_valeur + l.vv * p0.theta_vv AS s0, p1.prior + l.rr6 * p1.theta_rr6 + l.td * p1.theta_td + l.dd * p1.theta_dd + l.ff * p1.theta_ff + l.valeur * p1.theta_valeur + l.vv * p1.theta_vv AS s1 FROM live l, p0, p1
)
SELECT date, count(*) AS n_scored, count(*) FILTER (WHERE s1 <= s0) AS n_alert, count(DISTINCT insee) AS n_stations
FROM live_scored GROUP BY date

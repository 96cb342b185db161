-- The archive table after appending the history topic's rows.
WITH decoded AS (
    SELECT topic, kafka_partition, kafka_offset, msg_ts, value,
        json_extract_string(value, '$.insee') AS insee, CASE WHEN regexp_full_match(json_extract_string(value, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(value, '$.date'), '%Y-%m-%d') AS DATE) END AS date,
        CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.pmer')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.pmer')) AS DOUBLE) END AS pmer, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.tend')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.tend')) AS DOUBLE) END AS tend, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.cod_tend')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.cod_tend')) AS DOUBLE) END AS cod_tend, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.rr6')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.rr6')) AS DOUBLE) END AS rr6, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.pres')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.pres')) AS DOUBLE) END AS pres, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.td')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.td')) AS DOUBLE) END AS td, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.t')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.t')) AS DOUBLE) END AS t, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.ff')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.ff')) AS DOUBLE) END AS ff, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.dd')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.dd')) AS DOUBLE) END AS dd, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.u')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.u')) AS DOUBLE) END AS u, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.vv')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.vv')) AS DOUBLE) END AS vv, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.nbas')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.nbas')) AS DOUBLE) END AS nbas, CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.hbas')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.hbas')) AS DOUBLE) END AS hbas,
        CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.valeur')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.valeur')) AS DOUBLE) END AS valeur, json_extract_string(value, '$.couleur_html') AS couleur_html,
        CASE WHEN CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.qualificatif')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.qualificatif')) AS DOUBLE) END = floor(CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.qualificatif')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.qualificatif')) AS DOUBLE) END) THEN CAST(CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.qualificatif')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(value, '$.qualificatif')) AS DOUBLE) END AS INTEGER) END AS qualificatif,
        json_extract_string(value, '$.type_valeur') AS type_valeur, CASE WHEN regexp_full_match(json_extract_string(value, '$.date_indice'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(value, '$.date_indice'), '%Y-%m-%d') AS DATE) END AS date_indice
    FROM topic_messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT date_indice, rr6, t, td, tend, u, dd, ff, hbas, insee, nbas, pmer, pres, valeur, vv, couleur_html, qualificatif, type_valeur FROM pollution_archive
UNION ALL
SELECT coalesce(date_indice, date) AS date_indice, CAST(CASE WHEN rr6 < 0 THEN -round(-rr6) ELSE round(rr6) END AS DECIMAL(10,0)) AS rr6, CAST(CASE WHEN t < 0 THEN -round(-t) ELSE round(t) END AS DECIMAL(10,0)) AS t, CAST(CASE WHEN td < 0 THEN -round(-td) ELSE round(td) END AS DECIMAL(10,0)) AS td, CAST(CASE WHEN tend < 0 THEN -round(-tend) ELSE round(tend) END AS DECIMAL(10,0)) AS tend, CAST(CASE WHEN u < 0 THEN -round(-u) ELSE round(u) END AS DECIMAL(10,0)) AS u, CAST(CASE WHEN dd < 0 THEN -round(-dd) ELSE round(dd) END AS DECIMAL(10,0)) AS dd, CAST(CASE WHEN ff < 0 THEN -round(-ff) ELSE round(ff) END AS DECIMAL(10,0)) AS ff, CAST(CASE WHEN hbas < 0 THEN -round(-hbas) ELSE round(hbas) END AS DECIMAL(10,0)) AS hbas, insee, CAST(CASE WHEN nbas < 0 THEN -round(-nbas) ELSE round(nbas) END AS DECIMAL(10,0)) AS nbas, CAST(CASE WHEN pmer < 0 THEN -round(-pmer) ELSE round(pmer) END AS DECIMAL(10,0)) AS pmer, CAST(CASE WHEN pres < 0 THEN -round(-pres) ELSE round(pres) END AS DECIMAL(10,0)) AS pres, CAST(CASE WHEN valeur < 0 THEN -round(-valeur) ELSE round(valeur) END AS DECIMAL(10,0)) AS valeur, CAST(CASE WHEN vv < 0 THEN -round(-vv) ELSE round(vv) END AS DECIMAL(10,0)) AS vv, couleur_html, CAST(qualificatif AS VARCHAR) AS qualificatif, type_valeur FROM decoded WHERE topic = 'airq.history'

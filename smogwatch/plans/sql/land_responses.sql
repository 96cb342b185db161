-- Every answer as a flat typed row with its requested month.
SELECT commune, date, status, fetched_at, indices IS NOT NULL AS has_index,
    CASE WHEN regexp_full_match(trim(indices.valeur), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(indices.valeur) AS DOUBLE) END AS valeur, indices.couleur_html AS couleur_html, indices.qualificatif AS word,
    indices.type_valeur AS type_valeur, CASE WHEN regexp_full_match(indices.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(indices.date, '%Y-%m-%d') AS DATE) END AS date_indice,
    CAST(date_trunc('month', date) AS DATE) AS month
FROM index_responses

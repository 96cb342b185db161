-- Runs of consecutive alert days per commune, with first and last day, length and peak index value.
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
alerts AS (
    SELECT commune, date, valeur FROM chosen WHERE word IS NOT NULL AND starts_with(word, 'M')
),
runs AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY commune ORDER BY date) AS INTEGER) AS run FROM alerts
)
SELECT commune, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, max(valeur) AS max_valeur
FROM runs GROUP BY commune, run

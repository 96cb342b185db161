-- Index days, alert days and measured days per commune and month.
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
)
SELECT commune, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS index_days,
    count(*) FILTER (WHERE (CASE WHEN word IS NULL THEN NULL WHEN starts_with(word, 'M') THEN 0 ELSE 1 END) = 0) AS alert_days,
    count(*) FILTER (WHERE type_valeur = 'réelle') AS measured_days,
    max(valeur) AS max_valeur,
    min(date) FILTER (WHERE (CASE WHEN word IS NULL THEN NULL WHEN starts_with(word, 'M') THEN 0 ELSE 1 END) = 0) AS first_alert
FROM chosen GROUP BY ALL

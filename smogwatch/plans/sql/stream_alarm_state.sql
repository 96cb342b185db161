-- Alarms per commune: on at the second alert day running, off at the second good day running.
WITH chosen AS (
    SELECT commune, date, indices.qualificatif AS word FROM index_responses
    WHERE status = 200 AND indices IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY commune, date
        ORDER BY fetched_at DESC, indices.date DESC NULLS LAST, indices.valeur DESC NULLS LAST,
            indices.couleur_html DESC NULLS LAST, indices.qualificatif DESC NULLS LAST, indices.type_valeur DESC NULLS LAST) = 1
),
labelled AS (SELECT commune, date, starts_with(word, 'M') AS alert FROM chosen WHERE word IS NOT NULL),
paired AS (SELECT *, lag(alert) OVER (PARTITION BY commune ORDER BY date) AS before FROM labelled),
switches AS (
    SELECT commune, date, alert, coalesce(last_value(CASE WHEN alert = before THEN alert END IGNORE NULLS) OVER (
        PARTITION BY commune ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS is_on
    FROM paired
),
days AS (SELECT *, coalesce(lag(is_on) OVER (PARTITION BY commune ORDER BY date), false) AS was_on FROM switches)
SELECT r.commune, r.date AS raised_on,
    (SELECT min(c.date) FROM days c WHERE c.commune = r.commune AND c.date > r.date AND c.was_on AND NOT c.is_on) AS cleared_on
FROM days r WHERE r.is_on AND NOT r.was_on

-- Per model feature: correlation with the label and the feature's mean in each class.
WITH ex AS (
    SELECT CAST(qualificatif AS DOUBLE) AS label,
        CAST(rr6 AS DOUBLE) AS rr6, CAST(td AS DOUBLE) AS td, CAST(dd AS DOUBLE) AS dd, CAST(ff AS DOUBLE) AS ff, CAST(valeur AS DOUBLE) AS valeur, CAST(vv AS DOUBLE) AS vv
    FROM pollution_archive
    WHERE rr6 IS NOT NULL AND rr6 >= 0 AND td IS NOT NULL AND td >= 0 AND dd IS NOT NULL AND dd >= 0 AND ff IS NOT NULL AND ff >= 0 AND valeur IS NOT NULL AND valeur >= 0 AND vv IS NOT NULL AND vv >= 0 AND qualificatif IN ('0', '1')
),
long AS (
    SELECT label, 'rr6' AS feature, rr6 AS x FROM ex
    UNION ALL SELECT label, 'td', td FROM ex
    UNION ALL SELECT label, 'dd', dd FROM ex
    UNION ALL SELECT label, 'ff', ff FROM ex
    UNION ALL SELECT label, 'valeur', valeur FROM ex
    UNION ALL SELECT label, 'vv', vv FROM ex
),
stats AS (
    SELECT feature, count(*) AS n,
        corr(x, label) AS r, var_pop(x) AS vx, var_pop(label) AS vy,
        avg(x) FILTER (WHERE label = 0) AS mean_alert, avg(x) FILTER (WHERE label = 1) AS mean_ok
    FROM long GROUP BY feature
),
features AS (
    SELECT * FROM (VALUES ('rr6'), ('td'), ('dd'), ('ff'), ('valeur'), ('vv')) AS f(feature)
)
SELECT f.feature, coalesce(s.n, (SELECT count(*) FROM ex)) AS n,
    CASE WHEN s.vx > 0 AND s.vy > 0 THEN s.r END AS corr,
    s.mean_alert, s.mean_ok
FROM features f LEFT JOIN stats s USING (feature)
